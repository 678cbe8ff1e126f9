"""Operators for multiple time series on a calendar grid: at most one row per key and hour, day or week.

Series length depends on the time range rather than the input size, so each key's window or array stays small
regardless of its raw row count. Raw rows are resampled onto the grid with map-side partial aggregation.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    expr,
    isnull,
    lead,
    lit,
    nullif,
    pandas_udf,
    posexplode,
    reverse,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from modelyard.functions.arrays import collect_list_ordered
from modelyard.functions.dates import (
    CALENDAR_PARTS,
    date_range,
    day_start,
    hour_start,
    week_end,
)
from modelyard.functions.numeric import (
    ColumnOrName,
    finite_or_null,
    stable_mean,
    varies,
)
from modelyard.operators.reshape import stack_columns

BUCKETS = {"hour": hour_start, "day": day_start, "week": week_end}
# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959964
# A series whose standard deviation is below this threshold is treated as constant.
CONSTANT_TOLERANCE = 1e-9


def resample_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    grain: str,
) -> DataFrame:
    """Return ``n_rows`` and each column's mean per non-empty ``bucket``; weeks are labelled by their Sunday."""
    means = (stable_mean(name).alias(name) for name in columns)
    return df.groupBy(*keys, BUCKETS[grain](time_col).alias("bucket")).agg(
        count("*").alias("n_rows"), *means
    )


def fill_calendar(
    df: DataFrame, keys: Sequence[str], date_col: str, step_days: int
) -> DataFrame:
    """Forward-fill missing grid dates between consecutive rows, flagging the added rows with ``is_gap``."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    filled_df = df.withColumn(
        "_until", coalesce(date_sub(next_date, step_days), date_col)
    )
    filled_df = filled_df.withColumn(
        "_day", explode(date_range(date_col, "_until", step_days))
    )
    return filled_df.withColumns(
        {"is_gap": col("_day") > col(date_col), date_col: col("_day")}
    ).drop("_until", "_day")


def difference(
    keys: Sequence[str], order_col: str, column: str, periods: int = 1
) -> Column:
    """Return the difference between each value and the value ``periods`` rows earlier."""
    return col(column) - F.lag(column, periods).over(
        Window.partitionBy(*keys).orderBy(order_col)
    )


def lag_features(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    lags: Mapping[str, str],
    depth: int,
) -> DataFrame:
    """Add arrays of up to ``depth`` lagged values, most recent first. The source columns must be non-null."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(-depth, Window.currentRow)
    )
    return df.withColumns(
        {
            name: F.slice(reverse(collect_list(column).over(window)), 2, depth)
            for name, column in lags.items()
        }
    )


def impute_sentinel_values(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    column: str,
    sentinel: float = 0.0,
    decimals: int = 3,
) -> DataFrame:
    """Replace sentinel and non-finite values with the mean of both neighbours, and flag ``was_missing``.

    The imputed value is null unless both neighbours are valid. The mean uses decimal arithmetic and half-even
    rounding, because floating-point error would break most ties arbitrarily.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    masked_df = df.withColumn(column, nullif(finite_or_null(column), lit(sentinel)))
    prev_value = F.lag(column).over(window)
    next_value = lead(column).over(window)
    decimal_mean = (
        prev_value.try_cast("decimal(35,19)") + next_value.try_cast("decimal(35,19)")
    ) * expr("0.5BD")
    imputed = coalesce(
        column,
        bround(decimal_mean, decimals).cast("double"),
        prev_value / 2 + next_value / 2,
    )
    return masked_df.withColumns({"was_missing": isnull(column), column: imputed})


def calendar_counts(
    df: DataFrame, keys: Sequence[str], date_col: str, parts: Sequence[str]
) -> DataFrame:
    """Return the row count ``n`` per ``calendar_part`` and ``part_value``, e.g. per weekday."""
    stacked = stack_columns(
        {part: CALENDAR_PARTS[part](date_col) for part in parts},
        "calendar_part",
        "part_value",
    )
    return (
        df.select(*keys, stacked)
        .groupBy(*keys, "calendar_part", "part_value")
        .agg(count("*").alias("n"))
    )


def coefficient_of_variation(
    df: DataFrame, keys: Sequence[ColumnOrName], column: str
) -> DataFrame:
    """Return ``n``, ``mean``, population ``std`` and ``variation`` (std / mean, or null if the mean is 0)."""
    std = when(varies(column), stddev_pop(column)).otherwise(0.0)
    stats_df = df.groupBy(*keys).agg(
        count(column).alias("n"), avg(column).alias("mean"), std.alias("std")
    )
    return stats_df.withColumn("variation", try_divide("std", "mean"))


def seasonal_decompose(
    df: DataFrame, keys: Sequence[str], order_col: str, column: str, period: int
) -> DataFrame:
    """Decompose gap-free series into multiplicative ``trend``, ``seasonal`` and ``residual`` components.

    Only strictly positive series spanning at least two periods are returned. The trend is a centred moving
    average over one period, so the trend and residual are null for half a period at either end.
    """
    value, half_period = col(column), period // 2
    window = Window.partitionBy(*keys).orderBy(order_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    endpoint_sum = F.lag(column, half_period).over(window) + lead(
        column, half_period
    ).over(window)
    correction = endpoint_sum * (0.0 if period % 2 else 0.5)
    trend_df = df.select(
        *keys,
        order_col,
        column,
        (
            (
                F.sum(column).over(window.rowsBetween(-half_period, half_period))
                - correction
            )
            / period
        ).alias("trend"),
        (row_number().over(window) - 1).alias("_place"),
        (
            (count("*").over(full_window) >= 2 * period)
            & (F.min(column).over(full_window) > 0)
        ).alias("_suits"),
    ).where("_suits")
    phase_window = Window.partitionBy(*keys, col("_place") % period)
    trend_df = trend_df.withColumn(
        "_factor", avg(try_divide(value, "trend")).over(phase_window)
    )
    mean_factor = avg(when(col("_place") < period, col("_factor"))).over(full_window)
    return (
        trend_df.withColumn("seasonal", try_divide("_factor", mean_factor))
        .withColumn("residual", try_divide(value, expr("trend * seasonal")))
        .drop("_place", "_suits", "_factor")
    )


def collect_series(
    df: DataFrame, keys: Sequence[str], order_col: str, column: str
) -> DataFrame:
    """Collect each key's ordered non-null ``values``, their count ``n``, and the maximum ``order_col`` as ``last``."""
    return df.groupBy(*keys).agg(
        collect_list_ordered(order_col, column).alias("values"),
        count(column).alias("n"),
        F.max(order_col).alias("last"),
    )


def acf(series: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """Compute each collected series' autocorrelation ``acf`` from ``lag`` 0, with Bartlett's 95% confidence ``band``."""

    @pandas_udf("acf array<double>, band array<double>")
    def acf_udf(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for values in batch:
            correlations = _autocorrelations(values, min(max_lag, len(values) - 1))
            variance = (2 * np.cumsum(correlations**2) - 1) / max(len(values), 1)
            rows.append((correlations, np.append(0.0, Z_95 * np.sqrt(variance))[:-1]))
        return pd.DataFrame(rows, columns=["acf", "band"], dtype=object)

    return (
        series.select(*keys, "n", acf_udf.asNondeterministic()("values").alias("found"))
        .select(
            *keys,
            "n",
            posexplode(arrays_zip("found.acf", "found.band")).alias("lag", "cell"),
        )
        .select(*keys, "lag", "n", "cell.acf", "cell.band")
    )


def pacf(series: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """Compute the Yule-Walker ``pacf`` and its 95% confidence ``band``, from ``lag`` 1 to below half the series length."""

    @pandas_udf("array<double>")
    def pacf_udf(batch: pd.Series) -> pd.Series:
        acfs = (
            _autocorrelations(values, min(max_lag, len(values) // 2 - 1))
            for values in batch
        )
        return pd.Series(
            [_durbin_levinson(correlations) for correlations in acfs], dtype=object
        )

    pacf_df = series.select(
        *keys, "n", posexplode(pacf_udf("values")).alias("at", "pacf")
    )
    return pacf_df.selectExpr(
        *keys, "at + 1 AS lag", "n", "pacf", f"{Z_95}D / sqrt(n) AS band"
    )


def _autocorrelations(values: np.ndarray, max_lag: int) -> np.ndarray:
    if max_lag < 1 or not values.std() >= CONSTANT_TOLERANCE:
        return np.empty(0)
    centred = values - values.mean()
    sums = np.correlate(np.pad(centred, (0, max_lag)), centred)
    return sums / sums[0]


def _durbin_levinson(correlations: np.ndarray) -> np.ndarray:
    ar_coefs = np.empty(0)
    error_variance = 1.0
    pacf_values = []
    for lag in range(1, len(correlations)):
        partial_corr = (
            correlations[lag] - ar_coefs @ correlations[lag - 1 : 0 : -1]
        ) / error_variance
        ar_coefs = np.append(ar_coefs - partial_corr * ar_coefs[::-1], partial_corr)
        error_variance = error_variance * (1 - partial_corr**2)
        pacf_values.append(partial_corr)
    return np.array(pacf_values, dtype=float)


def asof_spans(observations: str, start_date: str, end_date: str) -> Column:
    """Split a date range into ``(first_day, last_day, day, value)`` spans, each matched to its next observation.

    ``observations`` is a sorted array of ``(day, value)``, or null. Observations outside the range are ignored;
    the final span has no observation and may be empty. This is a forward as-of join without a shuffle.
    """
    in_range = (
        f"filter({observations}, seen -> seen.day BETWEEN {start_date} AND {end_date})"
    )
    span = f"""named_struct(
        'first_day', coalesce(date_add(get(inside, at - 1).day, 1), {start_date}),
        'last_day', coalesce(get(inside, at).day, {end_date}),
        'day', get(inside, at).day,
        'value', get(inside, at).value)"""
    spans = f"transform(sequence(0, coalesce(array_size(inside), 0)), at -> {span})"
    return expr(f"flatten(transform(array({in_range}), inside -> {spans}))")
