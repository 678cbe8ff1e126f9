"""Futures queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.numeric import finite_or_null, all_not_null
from modelyard.operators.profiling import describe_values, unpivot_finite_values
from modelyard.plans.futures import candles, search
from modelyard.plans.futures.job import run_search_job
from modelyard.plans.futures.panel import CLOSE_COLUMNS, SCALED_COLUMNS, Panel
from modelyard.sources.scratch import materialize, scratch_path
from modelyard.sources.tables import read_table


def _load_panel(spark: SparkSession, data_dir: str) -> Panel:
    return Panel.align(read_table(spark, data_dir, "futures_candles"))


def describe_ticker_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, moments and exact quartiles of each ticker's raw closing prices."""
    ticker_df = read_table(spark, data_dir, "futures_candles").where(
        all_not_null("ticker")
    )
    return describe_values(
        ticker_df.withColumn("value", finite_or_null("close_price")),
        candles.TICKER_KEYS,
    )


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and daily mean closing prices for each ticker."""
    return candles.hourly_and_daily_means(
        read_table(spark, data_dir, "futures_candles")
    )


def ticker_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ticker's daily mean price for stationarity."""
    return candles.ticker_stationarity(
        candles.daily_means(read_table(spark, data_dir, "futures_candles"))
    )


def align_candle_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each basket's three tickers by timestamp, interpolating interior gaps and scaling prices."""
    panel = _load_panel(spark, data_dir)
    ticker_exprs = (
        f"tickers[{i}] AS ticker_{i + 1}" for i in range(candles.BASKET_SIZE)
    )
    return panel.with_tickers(panel.rows).selectExpr(
        "basket_id", "candle_time", *ticker_exprs, *CLOSE_COLUMNS, *SCALED_COLUMNS
    )


def panel_lag_features(
    spark: SparkSession, data_dir: str, depth: int = 60
) -> DataFrame:
    """Build an hourly training table with lag features and a chronological 90/10 split for each ticker."""
    return _load_panel(spark, data_dir).hourly_lag_table(depth)


def distributed_lag_fit(
    spark: SparkSession, data_dir: str, lags: tuple[int, int] = (55, 20)
) -> DataFrame:
    """Regress each ticker's daily price on lags of the other two; return metrics and stationarity test results."""
    fits = search.LagStudies.of(
        _load_panel(spark, data_dir), ["day"], {"all": None}
    ).fit([lags])
    return fits.drop("period", "grain", "col1_t", "col2_t")


def cointegration_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full futures job and return all 3,042 lag regressions for each basket."""
    return run_search_job(spark, data_dir, output_dir or scratch_path(spark, "search"))


def describe_lag_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, moments and exact quartiles of all fits' lags and metrics, for choosing screening thresholds."""
    fits = materialize(
        search.LagStudies.of(_load_panel(spark, data_dir)).fit(search.LAG_PAIRS)
    )
    columns = [
        "col1_t",
        "col2_t",
        "r2",
        "r2_adj",
        "mae",
        "mape",
        "mae_valid",
        "mape_valid",
        "df_test",
    ]
    group_keys = ["basket_id", "period"]
    return describe_values(
        unpivot_finite_values(fits, columns, group_keys), [*group_keys, "column_name"]
    )


def cointegration_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lags between tickers, using only fits with stationary residuals and low error."""
    return search.summarise_passing_fits(
        search.LagStudies.of(_load_panel(spark, data_dir)).passing_fits()
    )


def best_lag_model_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual, predicted and residual series of each basket's best daily lag model."""
    return search.best_daily_series(_load_panel(spark, data_dir))
