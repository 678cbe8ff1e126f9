"""Validate and resample raw minute candles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    row_number,
    sort_array,
    when,
)

from modelyard.functions.dates import day_start
from modelyard.functions.numeric import is_finite, stable_mean
from modelyard.operators.reshape import stack_columns
from modelyard.operators.series import collect_series, resample_mean
from modelyard.operators.stationarity import adf_test

TICKER_KEYS = ["basket_id", "ticker"]
BASKET_SIZE = 3


def candle_status() -> Column:
    """Return ``loaded`` for a valid row, otherwise the reason for its first validation failure."""
    return (
        when(isnull("candle_time"), "no_time")
        .when(isnull("ticker"), "no_ticker")
        .when(~is_finite("close_price"), "bad_price")
        .otherwise("loaded")
    )


def filter_valid_candles(candles: DataFrame) -> DataFrame:
    """Keep rows with a timestamp, a ticker and a finite price."""
    return candles.where(
        isnotnull("candle_time") & isnotnull("ticker") & is_finite("close_price")
    )


def hourly_and_daily_means(candles: DataFrame) -> DataFrame:
    """Return each ticker's hourly and daily row count and mean price; daily values are rolled up from hourly ones."""
    hourly_df = resample_mean(
        filter_valid_candles(candles),
        TICKER_KEYS,
        "candle_time",
        ["close_price"],
        "hour",
    )
    stacked_df = hourly_df.select(
        "*",
        stack_columns(
            {"hour": "bucket", "day": day_start("bucket")}, "grain", "bucket_start"
        ),
    )
    return stacked_df.groupBy(*TICKER_KEYS, "grain", "bucket_start").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_rows * close_price) / sum(n_rows) AS mean_close"),
    )


def daily_means(candles: DataFrame) -> DataFrame:
    """Average ``close_price`` per ticker and ``day``; invalid rows collapse into one null-ticker row per basket."""
    columns = {
        "ticker": col("ticker"),
        "day": day_start("candle_time"),
        "close_price": col("close_price"),
    }
    masked_df = candles.withColumns(
        {
            name: when(candle_status() == "loaded", column)
            for name, column in columns.items()
        }
    )
    return masked_df.groupBy(*TICKER_KEYS, "day").agg(
        stable_mean("close_price").alias("close_price")
    )


def ticker_stationarity(daily_df: DataFrame) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each ticker's ``daily_means``."""
    return adf_test(
        collect_series(
            daily_df.where("ticker IS NOT NULL"), TICKER_KEYS, "day", "close_price"
        ),
        [*TICKER_KEYS, "n"],
    )


def get_basket_tickers(candles: DataFrame) -> DataFrame:
    """Return the sorted ``tickers`` of each basket that has exactly three."""
    # A fourth ticker is enough to reject a basket, so collect at most four per basket.
    rank = row_number().over(Window.partitionBy("basket_id").orderBy("ticker"))
    ranked_df = (
        filter_valid_candles(candles)
        .select(*TICKER_KEYS)
        .distinct()
        .withColumn("rank", rank)
        .where(f"rank <= {BASKET_SIZE + 1}")
    )
    baskets = ranked_df.groupBy("basket_id").agg(
        sort_array(collect_list("ticker")).alias("tickers")
    )
    return baskets.where(f"size(tickers) = {BASKET_SIZE}")


def irregular_baskets(daily_df: DataFrame) -> DataFrame:
    """Return the baskets whose ``daily_means`` do not have exactly three tickers, with ``n_tickers``."""
    ticker_counts = daily_df.groupBy("basket_id").agg(
        count_distinct("ticker").alias("n_tickers")
    )
    return ticker_counts.where(f"n_tickers != {BASKET_SIZE}")
