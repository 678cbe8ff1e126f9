"""Drop, impute and replace missing values and outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    negative,
    spark_partition_id,
    struct,
    when,
)

from modelyard.functions.numeric import (
    ColumnOrName,
    finite_or_null,
    is_finite,
    all_not_null,
)
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordered import fill_gaps
from modelyard.operators.quantiles import group_medians
from modelyard.operators.skew import SizeBound
from modelyard.sources.scratch import Stored

FILL_COLUMN = "_fill"


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def drop_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all of ``columns`` are finite."""
    for name in columns:
        df = df.where(is_finite(name))
    return df


def fit_group_medians(
    df: DataFrame,
    by: Sequence[str],
    medians: Mapping[str, ColumnOrName],
    size_bound: SizeBound = None,
    many_groups: bool = False,
) -> Stored:
    """Build a lookup table of exact medians per group, excluding rows with a null key."""
    return Stored.write(
        group_medians(
            df.where(all_not_null(*by)),
            by,
            medians,
            sized_by=size_bound,
            many_groups=many_groups,
        )
    )


def fit_median_imputer(
    df: DataFrame, column: str, by: str, size_bound: SizeBound = None
) -> Stored:
    """Compute each group's median for ``impute``; groups without values are forward-filled in key order."""
    medians = fit_group_medians(df, [by], {FILL_COLUMN: column}, size_bound)
    if not medians.is_small:
        return Stored.write(fill_gaps(medians.rows, [], [by], forward=[FILL_COLUMN]))
    # A table that is small enough to broadcast can be forward-filled in a single partition.
    window = Window.partitionBy("_task").orderBy(by)
    coalesced_df = medians.rows.coalesce(1).withColumn("_task", spark_partition_id())
    return medians.narrowed(
        coalesced_df.select(by, last(FILL_COLUMN, True).over(window).alias(FILL_COLUMN))
    )


def fit_mode_imputer(df: DataFrame, column: str, by: Sequence[str]) -> Stored:
    """Compute each group's mode for ``impute``, breaking ties by the lowest value."""
    counts = df.where(all_not_null(*by, column)).groupBy(*by, column).count()
    return Stored.write(
        counts.groupBy(*by).agg(
            F.min(struct(negative("count"), column))[column].alias(FILL_COLUMN)
        )
    )


def impute(df: DataFrame, column: str, fill_values: Stored) -> DataFrame:
    """Fill nulls with their group's fill value, if it has one; ``fill_values`` may be fitted on other data."""
    join_keys = [name for name in fill_values.rows.columns if name != FILL_COLUMN]
    return (
        lookup_join(df, fill_values, join_keys)
        .withColumn(column, coalesce(column, FILL_COLUMN))
        .select(*df.columns)
    )


def replace_outliers(
    df: DataFrame, by: str, is_outlier: Mapping[str, Column], medians: Stored
) -> DataFrame:
    """Join ``medians`` and replace flagged values with the corresponding ``median_<column>_in_<by>`` column."""
    replacements = {
        name: when(flag, col(f"median_{name}_in_{by}")).otherwise(col(name))
        for name, flag in is_outlier.items()
    }
    return lookup_join(df, medians, [by]).withColumns(replacements)
