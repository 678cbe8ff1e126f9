"""Gas queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.numeric import all_not_null
from modelyard.operators import series
from modelyard.operators.stationarity import adf_test
from modelyard.plans.gas import capped, forecasts, job, offtake, prices
from modelyard.plans.gas.prices import HUB_KEYS, WEEKS_PER_YEAR
from modelyard.sources.scratch import materialize, scratch_path
from modelyard.sources.tables import read_table


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gas_quotes")


def _read_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gas_contracts")


def _collect_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.collect_series(
        weekly_gas_prices(spark, data_dir), HUB_KEYS, "week_end", "price_change"
    )


def repair_zero_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per hub and date, imputing missing prices from adjacent quotes."""
    return prices.daily_prices(_read_quotes(spark, data_dir))


def describe_hub_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, moments and exact quartiles of each hub's prices before and after cleaning."""
    return prices.describe_prices(_read_quotes(spark, data_dir))


def quote_calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hub's distinct quote dates by weekday and by day of month to show its trading calendar."""
    dates = (
        _read_quotes(spark, data_dir)
        .select("hub_id", "quote_date")
        .where(all_not_null("quote_date"))
        .distinct()
    )
    return series.calendar_counts(
        dates, HUB_KEYS, "quote_date", ["weekday", "day"]
    ).withColumnRenamed("n", "n_dates")


def weekly_gas_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly mean prices per hub, including empty weeks, forward-filled prices and week-over-week changes."""
    return prices.weekly_prices(_read_quotes(spark, data_dir))


def gas_price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient of variation of each hub's daily and weekly prices."""
    return prices.price_variation(_read_quotes(spark, data_dir))


def gas_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each hub's weekly prices into multiplicative trend, annual seasonal and residual components."""
    weekly = weekly_gas_prices(spark, data_dir).selectExpr(
        "hub_id", "week_end", "filled_price AS price"
    )
    return series.seasonal_decompose(
        weekly, HUB_KEYS, "week_end", "price", WEEKS_PER_YEAR
    )


def gas_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 142
) -> DataFrame:
    """Compute the autocorrelation of each hub's weekly price changes, with 95% confidence bands."""
    return series.acf(_collect_weekly_changes(spark, data_dir), HUB_KEYS, max_lag)


def gas_partial_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 70
) -> DataFrame:
    """Compute the partial autocorrelation of each hub's weekly price changes, for model order selection."""
    return series.pacf(_collect_weekly_changes(spark, data_dir), HUB_KEYS, max_lag)


def gas_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an augmented Dickey-Fuller test on each hub's weekly price changes, with up to a year of lags."""
    return adf_test(
        _collect_weekly_changes(spark, data_dir), [*HUB_KEYS, "n"], WEEKS_PER_YEAR
    )


def seasonal_forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 256 seasonal ARIMA models per hub, each forecasting to the end of the delivery season."""
    return forecasts.forecast_members(
        forecasts.collect_price_history(weekly_gas_prices(spark, data_dir))
    ).drop("errors")


def forecast_ensemble_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2, MSE and RMSE for the mean one-week-ahead prediction of each hub's forecast ensemble."""
    history = materialize(
        forecasts.collect_price_history(weekly_gas_prices(spark, data_dir))
    )
    return forecasts.evaluate_ensemble(
        forecasts.filter_fitted_members(forecasts.forecast_members(history)), history
    )


def contract_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly hub price that applies to each delivery day of every capped contract."""
    weekly = prices.aggregate_weekly_prices(repair_zero_quotes(spark, data_dir))
    return capped.delivery_prices(_read_contracts(spark, data_dir), weekly)


def capped_contract_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each capped contract's profit at historical weekly prices."""
    return capped.backtest(
        _read_contracts(spark, data_dir),
        prices.aggregate_weekly_prices(repair_zero_quotes(spark, data_dir)),
    )


def value_supply_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the valuation job and return each capped contract's profit under the low, mean and high forecasts."""
    return job.run_valuation_job(
        spark, data_dir, output_dir or scratch_path(spark, "valuation")
    )


def offtake_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flexible contract's feasibility, with the rate switch day and total of its low and high paths."""
    validated = offtake.validate_offtake_limits(_read_contracts(spark, data_dir))
    return validated.select(
        "contract_id",
        "status",
        "days",
        "low_days",
        "high_days",
        "low_total",
        "high_total",
    )


def offtake_envelope(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the offtake job and return the cumulative offtake bounds per feasible flexible contract and day."""
    return job.run_offtake_job(
        spark, data_dir, output_dir or scratch_path(spark, "offtake")
    )
