"""Wide-format price panel that aligns each basket's three tickers by timestamp."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, row_number

from modelyard.functions.numeric import stable_mean, min_max_scale
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordered import interpolate_linear
from modelyard.operators.sampling import chronological_split
from modelyard.operators.series import lag_features, resample_mean
from modelyard.plans.futures.candles import (
    BASKET_SIZE,
    get_basket_tickers,
    filter_valid_candles,
)
from modelyard.session import run_concurrently
from modelyard.sources.scratch import Stored

BASKET_KEYS = ["basket_id"]
CLOSE_COLUMNS = [f"close_{i + 1}" for i in range(BASKET_SIZE)]
SCALED_COLUMNS = [f"scaled_{i + 1}" for i in range(BASKET_SIZE)]


@dataclass(frozen=True)
class Panel:
    """Prices per basket and timestamp (``rows``), with a basket-to-tickers lookup table (``baskets``)."""

    rows: DataFrame
    baskets: Stored

    @classmethod
    def align(cls, candles: DataFrame) -> "Panel":
        """Average prices at duplicate timestamps, interpolate interior gaps by position, and scale each ticker to [0, 1]."""
        baskets = Stored.write(get_basket_tickers(candles))
        prices = (
            expr(f"IF(ticker = tickers[{i}], close_price, NULL)")
            for i in range(BASKET_SIZE)
        )
        grouped = lookup_join(
            filter_valid_candles(candles), baskets, BASKET_KEYS, "inner"
        ).groupBy(*BASKET_KEYS, "candle_time")
        pivoted = Stored.write(
            grouped.agg(
                *(
                    stable_mean(price).alias(name)
                    for price, name in zip(prices, CLOSE_COLUMNS)
                )
            )
        )
        # Interpolated prices lie between observed ones, so min and max can be computed before interpolation.
        min_max_exprs = (
            expr(f"{agg}({name}) AS {name}_{agg}")
            for name in CLOSE_COLUMNS
            for agg in ("min", "max")
        )
        filled_df, ranges = run_concurrently(
            candles.sparkSession,
            lambda: interpolate_linear(
                pivoted.rows,
                BASKET_KEYS,
                ["candle_time"],
                CLOSE_COLUMNS,
                sized_by=pivoted,
            ),
            lambda: Stored.write(
                pivoted.rows.groupBy(*BASKET_KEYS).agg(*min_max_exprs)
            ),
        )
        scaled = (
            min_max_scale(name, f"{name}_min", f"{name}_max").alias(alias)
            for name, alias in zip(CLOSE_COLUMNS, SCALED_COLUMNS)
        )
        return cls(
            lookup_join(filled_df, ranges, BASKET_KEYS).select(
                *pivoted.rows.columns, *scaled
            ),
            baskets,
        )

    def with_tickers(self, df: DataFrame) -> DataFrame:
        """Join the ``tickers`` array onto ``df`` by ``basket_id``."""
        return lookup_join(df, self.baskets, BASKET_KEYS)

    def resampled(self, grain: str) -> DataFrame:
        """Return the mean scaled prices per ``bucket``, dropping buckets where any ticker has no price."""
        return (
            resample_mean(self.rows, BASKET_KEYS, "candle_time", SCALED_COLUMNS, grain)
            .drop("n_rows")
            .dropna()
        )

    def hourly_lag_table(self, depth: int) -> DataFrame:
        """Return the scaled price, ``depth`` lagged values and chronological split ``role`` per ticker and hour."""
        lags = {f"lags_{i}": name for i, name in enumerate(SCALED_COLUMNS)}
        window = Window.partitionBy(*BASKET_KEYS).orderBy("bucket")
        n_hours = count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        role = chronological_split(row_number().over(window) - depth, n_hours - depth)
        lagged_df = lag_features(
            self.resampled("hour"), BASKET_KEYS, "bucket", lags, depth
        ).withColumn("role", role)
        stack_args = ", ".join(
            f"tickers[{i}], {name}, lags_{i}" for i, name in enumerate(SCALED_COLUMNS)
        )
        return (
            self.with_tickers(lagged_df.where(f"size(lags_0) = {depth}"))
            .selectExpr(
                "*", f"stack({BASKET_SIZE}, {stack_args}) AS (ticker, scaled, lags)"
            )
            .selectExpr(
                *BASKET_KEYS, "ticker", "bucket AS hour_start", "scaled", "lags", "role"
            )
        )
