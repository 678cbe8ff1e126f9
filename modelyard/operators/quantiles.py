"""Exact per-group quantiles that never load a heavy (skewed) group into a single task.

Spark's built-in ``percentile`` buffers every distinct value of a group. For a value far from a requested quantile,
only whether it lies above or below matters. In heavy groups, such values are therefore first clamped to a few
pivots (Floyd and Rivest, 1975), which does not change the quantiles. If too many distinct values would still
remain, the quantiles are computed from a distributed cumulative count instead.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    get,
    greatest,
    lit,
    percentile,
    posexplode,
    rand,
    shiftright,
    sort_array,
    sqrt,
    when,
)

from modelyard.functions.arrays import literal_array, collect_list_ordered
from modelyard.functions.numeric import ColumnOrName, as_column
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordered import running_sum
from modelyard.operators.skew import (
    HeavyGroups,
    SizeBound,
    apply_by_group_size,
    group_key,
)
from modelyard.session import max_group_rows
from modelyard.sources.scratch import materialize

# For a sample of size s, the pivots for probability p are the sample quantiles at p +/- sqrt(PIVOT_SAFETY_FACTOR / s).
# By the Dvoretzky-Kiefer-Wolfowitz inequality, they fail to bracket the true quantile with probability below 1e-17.
PIVOT_SAFETY_FACTOR = 20
MIN_PIVOT_SAMPLES = 20_000


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, ColumnOrName],
    probabilities: Sequence[float],
    extra_aggs: Sequence[Column] = (),
    sized_by: SizeBound = None,
) -> DataFrame:
    """Return one row per group with an array of quantiles for each entry of ``values``, plus ``extra_aggs``.

    The quantile for probability ``p`` is linearly interpolated at position ``(n - 1) * p`` of the sorted non-null
    values. The array is null for a group with no non-null values.
    """
    value_exprs = {
        name: as_column(value).cast("double") for name, value in values.items()
    }
    heavy_groups = HeavyGroups.find(df, keys, sized_by)
    max_rows = max_group_rows(df.sparkSession)
    if heavy_groups is None:
        return _quantiles_in_memory(df, keys, value_exprs, probabilities, extra_aggs)

    # With this sample size, at most max_rows values are expected between the pivots of any group.
    required_sample_size = (
        PIVOT_SAFETY_FACTOR
        * (2 * len(probabilities) * heavy_groups.largest() / max_rows) ** 2
    )
    sample_size = min(max(required_sample_size, MIN_PIVOT_SAMPLES), max_rows)
    if 2 * len(probabilities) * math.sqrt(PIVOT_SAFETY_FACTOR / sample_size) < 1:
        df, value_exprs = _bucket_by_pivots(
            df, heavy_groups, value_exprs, probabilities, sample_size
        )
        if sample_size >= required_sample_size:
            return _quantiles_in_memory(
                df, keys, value_exprs, probabilities, extra_aggs
            )
    return heavy_groups.split(
        df,
        lambda light_df: _quantiles_in_memory(
            light_df, keys, value_exprs, probabilities, extra_aggs
        ),
        lambda heavy_df: _quantiles_from_counts(
            heavy_df, keys, value_exprs, probabilities, extra_aggs
        ),
    )


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, ColumnOrName],
    extra_aggs: Sequence[Column] = (),
    sized_by: SizeBound = None,
    many_groups: bool = False,
) -> DataFrame:
    """Return one row per group with the exact median of each entry of ``values``, plus ``extra_aggs``.

    Spark's ``percentile`` has a high fixed overhead per group and task. Set ``many_groups`` to compute the medians
    of non-heavy groups from sorted arrays instead.
    """
    if many_groups:
        return apply_by_group_size(
            df,
            keys,
            lambda light_df: _medians_from_sorted_lists(
                light_df, keys, values, extra_aggs
            ),
            lambda heavy_df: group_medians(heavy_df, keys, values, extra_aggs),
            sized_by,
        )
    quantiles_df = group_quantiles(df, keys, values, [0.5], extra_aggs, sized_by)
    return quantiles_df.withColumns({name: get(name, 0) for name in values})


def _medians_from_sorted_lists(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, ColumnOrName],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    def get_median(name: str) -> Column:
        low, high = (
            get(name, shiftright(F.size(name) - offset, 1)) for offset in (1, 0)
        )
        return when(low == high, low).otherwise(low / 2 + high / 2)

    sorted_lists = (
        sort_array(collect_list(as_column(values[name]).cast("double"))).alias(name)
        for name in values
    )
    return (
        df.groupBy(*keys)
        .agg(*sorted_lists, *extra_aggs)
        .withColumns({name: get_median(name) for name in values})
    )


def _quantiles_in_memory(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    probs: Sequence[float],
    aggs: Sequence[Column],
) -> DataFrame:
    probs_array = lit([float(p) for p in probs])
    quantiles = (
        percentile(value, probs_array).alias(name) for name, value in values.items()
    )
    return df.groupBy(*keys).agg(*quantiles, *aggs)


def _bucket_by_pivots(
    df: DataFrame,
    heavy_groups: HeavyGroups,
    values: Mapping[str, Column],
    probs: Sequence[float],
    sample_size: float,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` joined to its group's pivots, and expressions that clamp values outside the pivot intervals."""
    sampled_df = heavy_groups.tag(df).where(rand(0) * col("_heavy_rows") < sample_size)
    sample_aggs = (
        sort_array(collect_list(value)).alias(name) for name, value in values.items()
    )
    group_samples_df = sampled_df.groupBy(*heavy_groups.keys).agg(*sample_aggs)

    def select_pivots(name: str) -> Column:
        """Return a lower and an upper pivot per probability, using +/- infinity for pivots outside the sample."""
        size = F.size(name)
        margin = sqrt(PIVOT_SAFETY_FACTOR * size) + 1
        bounds = []
        for p in sorted(probs):
            bounds.append(
                coalesce(
                    get(name, floor(p * size - margin).cast("int")), lit(-math.inf)
                )
            )
            bounds.append(
                coalesce(get(name, ceil(p * size + margin).cast("int")), lit(math.inf))
            )
        return array(*bounds).alias(f"_pivots_{name}")

    def clamp_to_pivots(name: str) -> Column:
        value = values[name]
        pivots = col(f"_pivots_{name}")
        result = when(value.isNull() | pivots.isNull(), value)
        for i in range(0, 2 * len(probs), 2):
            result = result.when(value <= pivots[i + 1], greatest(value, pivots[i]))
        return result.otherwise(pivots[2 * len(probs) - 1])

    key = group_key(heavy_groups.keys).alias("_pivot_key")
    joined_df = lookup_join(
        df.select("*", key),
        group_samples_df.select(key, *map(select_pivots, values)),
        ["_pivot_key"],
    )
    return joined_df, {name: clamp_to_pivots(name) for name in values}


def _quantiles_from_counts(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    probs: Sequence[float],
    aggs: Sequence[Column],
) -> DataFrame:
    measure_keys = ["_key", "measure"]
    key = group_key(keys).alias("_key")
    long_df = df.select(
        key, posexplode(array(*values.values())).alias("measure", "value")
    )
    counts_df = materialize(
        long_df.where("value IS NOT NULL").groupBy(*measure_keys, "value").count()
    )
    bounds_df = (
        running_sum(
            counts_df, measure_keys, ["value"], {"upto": "count"}, {"n": "count"}
        )
        .select("*", posexplode(literal_array(probs)).alias("at", "share"))
        .withColumn("place", expr("share * (n - 1)"))
        .where("place > upto - count - 1 AND place < upto")
        .groupBy(*measure_keys, "at", "place")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    quantile = expr(
        "IF(low = high, low, (ceil(place) - place) * low + (place - floor(place)) * high)"
    )

    def collect_quantiles(measure_index: int) -> Column:
        quantiles = collect_list_ordered(
            "at", when(col("measure") == measure_index, quantile)
        )
        return when(F.size(quantiles) > 0, quantiles)

    quantiles_df = bounds_df.groupBy("_key").agg(
        *(collect_quantiles(i).alias(name) for i, name in enumerate(values))
    )
    return (
        df.groupBy(*keys)
        .agg(key, *aggs)
        .join(quantiles_df, "_key", "left")
        .drop("_key")
    )
