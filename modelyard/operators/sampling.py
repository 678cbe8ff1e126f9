"""Sampling, top-N selection and dataset splits. Randomness comes from hashed row IDs, so reruns are deterministic."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    greatest,
    lit,
    negative,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from modelyard.functions.numeric import ColumnOrName, as_column, deterministic_uniform
from modelyard.operators.ordered import add_row_numbers


def sample_rows(df: DataFrame, id_col: str, n: int, seed: str = "sample") -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer."""
    random_value = deterministic_uniform(seed, id_col)
    # Pre-filter at 12 standard deviations above the expected cutoff, so only about n rows reach the final sort.
    threshold = (n + 12 * math.sqrt(n) + 100) / max(df.count(), 1)
    return df.where(random_value < threshold).orderBy(random_value, id_col).limit(n)


def top_n_rows(df: DataFrame, by: str, id_col: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the highest ``by`` and their 1-based ``rank``, breaking ties by lowest ID."""
    top_df = df.orderBy(desc(by), id_col).limit(n)
    sorted_entries = sort_array(
        collect_list(struct(negative(by), id_col, struct("*").alias("row")))
    )
    ranked_df = top_df.agg(sorted_entries["row"].alias("rows")).select(
        posexplode("rows").alias("place", "row")
    )
    return ranked_df.selectExpr("place + 1 AS rank", "row.*")


def random_holdout_split(
    id_col: ColumnOrName, valid_fraction: float = 0.2, seed: str = "holdout"
) -> Column:
    """Label a random fraction of rows ``valid`` and the rest ``train``, without stratification."""
    return when(
        deterministic_uniform(seed, id_col) < valid_fraction, "valid"
    ).otherwise("train")


def chronological_split(
    position: ColumnOrName, total: ColumnOrName, denominator: int = 10
) -> Column:
    """Label the last ``ceil(total / denominator)`` rows ``valid`` and the rest ``train``. Positions are 1-based."""
    is_recent = (as_column(total) - as_column(position)) * denominator < as_column(
        total
    )
    return when(is_recent, "valid").otherwise("train")


def shuffled_fold(
    id_col: ColumnOrName, num_folds: int = 5, seed: str = "fold"
) -> Column:
    """Assign each row a random 0-based fold index."""
    return floor(deterministic_uniform(seed, id_col) * num_folds).cast("int")


def contiguous_fold(df: DataFrame, order_col: str, num_folds: int = 5) -> Column:
    """Assign contiguous 0-based folds ordered by ``order_col``, which must be unique.

    The first ``n % num_folds`` folds each get one extra row.
    """
    position = col("position") - 1
    total = col("total")
    base_size = floor(total / num_folds)
    remainder = total % num_folds
    fold = greatest(
        floor(position / (base_size + 1)),
        floor(try_divide(position - remainder, base_size)),
    )
    return _assign_by_cut_points(df, order_col, fold)


def is_in_latest_fraction(
    df: DataFrame, order_col: str, denominator: int = 5
) -> Column:
    """Flag the ``ceil(n / denominator)`` rows with the highest ``order_col``, which must be unique."""
    is_latest = chronological_split("position", "total", denominator) == "valid"
    return _assign_by_cut_points(df, order_col, is_latest.cast("int")) == 1


def _assign_by_cut_points(df: DataFrame, order_col: str, bucket_expr: Column) -> Column:
    """Convert a non-decreasing function of row position to cut point comparisons, so only ``order_col`` is sorted."""
    numbered_df = add_row_numbers(df.select(order_col), [], [order_col], total="total")
    cut_points = numbered_df.groupBy(bucket_expr).agg(F.min(order_col)).collect()
    cases = (
        when(col(order_col) >= start, bucket)
        for bucket, start in sorted(cut_points, reverse=True)
    )
    return coalesce(*cases, lit(0))
