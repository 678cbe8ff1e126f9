"""Column expressions for doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

# Lower bound for the denominator of a percentage error: double-precision machine epsilon.
MIN_DENOMINATOR = 2.0**-52

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers and false for null, NaN or infinity. The result is never null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def varies(value: ColumnOrName) -> Column:
    """Check whether a group has more than one distinct value. Rounding error makes variance unreliable for this."""
    return F.min(value) < F.max(value)


def stable_mean(value: ColumnOrName) -> Column:
    """Return the group mean, or the exact value for a constant group to avoid rounding error."""
    return when(varies(value), avg(value)).otherwise(F.min(value))


def min_max_scale(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Scale ``[low, high]`` to ``[0, 1]``, preserving nulls. A zero-width range and near-zero noise give 0."""
    value = as_column(value)
    low = as_column(low)
    high = as_column(high)
    scaled = try_divide(value - low, high - low)
    return when(scaled >= 1e-12, scaled).when(value.isNotNull(), 0.0)


def grid_point(
    start: ColumnOrName, end: ColumnOrName, index: ColumnOrName, n_points: int
) -> Column:
    """Return the point at ``index`` on an evenly spaced grid of ``n_points`` that includes both endpoints exactly."""
    start = as_column(start)
    end = as_column(end)
    index = as_column(index)
    return when(index == n_points - 1, end).otherwise(
        start + index * ((end - start) / (n_points - 1))
    )


def deterministic_uniform(seed: str, *key_columns: ColumnOrName) -> Column:
    """Hash the seed and key columns to a uniform value in ``[0, 1)`` that is stable across reruns and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / float(2**53)
