"""Data profiling and summary statistics. Null, NaN and infinite values are treated as missing."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    kurtosis,
    least,
    length,
    lit,
    negative,
    posexplode,
    skewness,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from modelyard.functions.numeric import ColumnOrName, finite_or_null, varies
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordered import running_sum
from modelyard.operators.quantiles import group_quantiles
from modelyard.operators.reshape import (
    count_pivot,
    create_small_table,
    stack_columns,
    union_all,
)
from modelyard.operators.skew import SizeBound
from modelyard.sources.scratch import Stored

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
ROUNDING_TOLERANCE = 1e-9


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, replacing non-finite values with null."""
    value_exprs = {name: finite_or_null(name).cast("double") for name in columns}
    return df.select(*by, stack_columns(value_exprs, "column_name", "value"))


def _with_quartiles(
    values_df: DataFrame,
    by: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    sized_by: SizeBound = None,
) -> DataFrame:
    stats_df = group_quantiles(
        values_df,
        by,
        {"_quartiles": "value"},
        list(QUARTILES.values()),
        extra_aggs,
        sized_by,
    )
    quartile_exprs = {name: get("_quartiles", i) for i, name in enumerate(QUARTILES)}
    return stats_df.withColumns(quartile_exprs).drop("_quartiles")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with counts, plus moments and exact quartiles if numeric or the mode otherwise."""
    numeric_cols = [name for name in numeric_columns(df) if name in columns]
    string_cols = [name for name in columns if name not in numeric_cols]
    defaults_df = create_small_table(
        df.sparkSession,
        [
            (name, 0, 0, *[None] * 7, 0 if name in string_cols else None, None, None)
            for name in columns
        ],
        """column_name string, n bigint, n_missing bigint, mean_value double, std_value double,
        min_value double, q25 double, q50 double, q75 double, max_value double, n_distinct bigint,
        top_value string, top_count bigint""",
    )
    dfs = [defaults_df]
    if numeric_cols:
        dfs.append(
            describe_values(unpivot_finite_values(df, numeric_cols), ["column_name"])
        )
    if string_cols:
        dfs.append(_describe_string_columns(df, string_cols))
    # The default rows only affect the result when the input is empty.
    return (
        union_all(dfs)
        .groupBy("column_name")
        .agg(*(F.max(name).alias(name) for name in defaults_df.columns[1:]))
    )


def describe_values(
    values_df: DataFrame, by: Sequence[str], sized_by: SizeBound = None
) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles of ``value`` per group."""
    aggs = [
        F.expr("count(value) AS n"),
        F.expr("count_if(value IS NULL) AS n_missing"),
        F.expr("avg(value) AS mean_value"),
        F.expr("stddev_samp(value) AS std_value"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    ]
    stats_df = _with_quartiles(values_df, by, aggs, sized_by)
    return stats_df.select(
        *by,
        "n",
        "n_missing",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _describe_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long_df = df.select(
        stack_columns(
            {name: col(name).cast("string") for name in columns}, "column_name", "value"
        )
    )
    most_frequent = F.min(
        when(isnotnull("value"), struct(negative("count"), "value", "count"))
    )
    return (
        long_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, 0, count)) AS n"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS n_missing"),
            F.expr("count(value) AS n_distinct"),
            most_frequent["value"].alias("top_value"),
            most_frequent["count"].alias("top_count"),
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the row count, null count, exact distinct count and maximum string length of each column.

    Values are profiled as stored, so NaN counts as a distinct value rather than as missing.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    # Adding 0 normalises -0.0 to 0.0, so they count as one distinct value.
    exprs = {
        name: col(name) + 0 if name in numeric_columns(df) else col(name)
        for name in df.columns
    }
    long_df = df.select(
        stack_columns(
            {name: expr.cast("string") for name, expr in exprs.items()},
            "column_name",
            "value",
        )
    )
    defaults_df = create_small_table(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        "column_name string, value string, count bigint",
    )
    return (
        defaults_df.union(long_df.groupBy("column_name", "value").count())
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.max(when(col("column_name").isin(string_cols), length("value"))).alias(
                "max_length"
            ),
        )
    )


def missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` and ``share`` for each observed combination of ``no_<column>`` flags."""
    numeric_cols = numeric_columns(df)
    flags = [
        isnull(finite_or_null(name) if name in numeric_cols else name).alias(
            f"no_{name}"
        )
        for name in columns
    ]
    patterns_df = df.groupBy(*flags).agg(F.expr("count(*) AS n"))
    return patterns_df.withColumn("share", col("n") / df.agg(count("*")).scalar())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n``, ``share`` and ``rank`` of every non-null ``category`` in each ``field``."""
    counts = Stored.write(count_pivot(df, [], columns))
    order_by = [negative("n"), "category"]
    ranked_df = running_sum(
        counts.rows, ["field"], order_by, {"rank": lit(1)}, {"total": "n"}, counts.count
    )
    return ranked_df.selectExpr("field", "category", "n", "n / total AS share", "rank")


def moments(value: ColumnOrName) -> list[Column]:
    """Return aggregates for count, mean, sample standard deviation, min, max, skewness and excess kurtosis."""
    return [
        count(value).alias("n"),
        avg(value).alias("mean_value"),
        when(varies(value), stddev_samp(value)).otherwise(0.0).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        when(varies(value), skewness(value)).alias("skew"),
        when(varies(value), kurtosis(value)).alias("kurtosis"),
    ]


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair in one scan, using pairwise complete rows."""

    def correlate(a: str, b: str) -> Column:
        x, y = (f"`{name}`" for name in sorted((a, b)))
        paired = (f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})")
        both_vary = " AND ".join(f"min({value}) < max({value})" for value in paired)
        pearson_r = f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x})))"
        correlation = "1D" if a == b else f"greatest(-1D, least(1D, {pearson_r}))"
        return struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            F.expr(f"count({x}, {y}) AS n"),
            F.expr(f"IF({both_vary}, {correlation}, NULL) AS correlation"),
        )

    numeric_df = df.select(
        *(finite_or_null(name).cast("double").alias(name) for name in columns)
    )
    correlations = array(*(correlate(a, b) for a, b in product(columns, repeat=2)))
    return numeric_df.agg(correlations.alias("cells")).select(inline("cells"))


def histogram(
    df: DataFrame, by: Sequence[str], column: str, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram per group, including empty bins. The last bin includes its upper edge."""
    values_df = df.select(
        *by, finite_or_null(column).cast("double").alias("value")
    ).dropna()
    padding = when(varies("value"), 0.0).otherwise(0.5)
    bounds_df = values_df.groupBy(*by).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    counts_df = (
        lookup_join(values_df, bounds_df, by)
        .withColumn(
            "bin",
            F.expr(
                f"least({bins - 1}, floor(try_divide({bins} * (value - low), high - low)))"
            ),
        )
        .groupBy(*by, "low", F.expr(f"(high - low) / {bins} AS width"))
        .agg(
            F.expr("count(*) AS total"),
            array(*(F.expr(f"count_if(bin = {i})") for i in range(bins))).alias(
                "counts"
            ),
        )
    )
    return counts_df.select("*", posexplode("counts").alias("bin", "n")).selectExpr(
        *by,
        "bin",
        "low + bin * width AS lower_edge",
        "low + (bin + 1) * width AS upper_edge",
        "n",
        "try_divide(n, total * width) AS density",
    )


def box_plot_stats(
    df: DataFrame, by: Sequence[str], column: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers extending at most ``iqr_factor`` * IQR, and the outlier count per group."""
    values_df = df.select(
        *by, finite_or_null(column).cast("double").alias("value")
    ).dropna()
    value = col("value")
    q25 = col("q25")
    q75 = col("q75")
    is_inlier = value.between(
        q25 - iqr_factor * (q75 - q25), q75 + iqr_factor * (q75 - q25)
    )
    stats_df = (
        lookup_join(values_df, _with_quartiles(values_df, by), by)
        .groupBy(*by, *QUARTILES)
        .agg(
            count("*").alias("n"),
            least(F.min(when(is_inlier, value)), q25).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q75).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )
    return stats_df.select(
        *by, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
    )


def profile_values(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    bins: int = 10,
    iqr_factor: float = 1.5,
) -> DataFrame:
    """Compute the ``describe_values`` statistics, box plot whiskers and ``bin_counts`` per group and column.

    Infinite values are counted separately from missing ones. Values within ``ROUNDING_TOLERANCE`` of an IQR fence
    are not outliers, and values just below a bin edge go to the upper bin. If all values are equal, they fall in
    the middle bin. If there are no finite values, everything but ``n``, ``n_infinite`` and ``n_missing`` is null.
    """
    keys = [*by, "column_name"]
    raw_df = df.select(
        *by,
        stack_columns(
            {name: col(name).cast("double") for name in columns}, "column_name", "raw"
        ),
    )
    values_df = raw_df.select(
        *keys,
        finite_or_null("raw").alias("value"),
        (F.abs("raw") == math.inf).alias("infinite"),
    )
    stats = Stored.write(describe_values(values_df, keys))
    bounds = stats.narrowed(
        stats.rows.select(*keys, "q25", "q75", "min_value", "max_value")
    )
    is_inlier = f"greatest(q25 - value, value - q75) <= {iqr_factor}D * (q75 - q25) + {ROUNDING_TOLERANCE}"
    bin_index = f"floor(try_divide({bins} * (value - min_value), max_value - min_value) + {ROUNDING_TOLERANCE})"
    binned_df = lookup_join(values_df, bounds, keys).withColumn(
        "bin",
        F.expr(
            f"IF(value IS NULL, NULL, least({bins - 1}, coalesce({bin_index}, {bins // 2})))"
        ),
    )
    distribution_df = binned_df.groupBy(*keys).agg(
        F.expr("count_if(infinite) AS n_infinite"),
        F.expr(
            f"least(min(value) FILTER (WHERE {is_inlier}), min(q25)) AS whisker_low"
        ),
        F.expr(
            f"greatest(max(value) FILTER (WHERE {is_inlier}), max(q75)) AS whisker_high"
        ),
        F.expr(f"sum(int(NOT {is_inlier})) AS n_outliers"),
        array(*(F.expr(f"count_if(bin = {i})") for i in range(bins))).alias(
            "bin_counts"
        ),
    )
    return stats.rows.join(distribution_df, keys).selectExpr(
        *keys,
        "n",
        "n_infinite",
        "n_missing - n_infinite AS n_missing",
        *(
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
            "whisker_low",
            "whisker_high",
            "n_outliers",
        ),
        "IF(n > 0, bin_counts, NULL) AS bin_counts",
    )
