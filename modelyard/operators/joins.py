"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import AtomicType

from modelyard.operators.skew import HeavyGroups
from modelyard.session import max_group_rows
from modelyard.sources.scratch import Stored


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Stored,
    keys: Sequence[str],
    how: str = "left",
    suffix: str = "_lookup",
) -> DataFrame:
    """Join a lookup table with one row per key. By default unmatched rows get nulls; null keys never match.

    The lookup is materialized first, unless it already is. If it is small it is broadcast; otherwise both sides
    are shuffled. Rows with keys that are skewed in ``df`` then skip the shuffle and use a broadcast join with the
    matching lookup rows, or are salted if that subset is also large. Conflicting lookup columns get ``suffix``.
    """
    stored_lookup = lookup if isinstance(lookup, Stored) else Stored.write(lookup)
    conflicting_columns = (set(df.columns) & set(stored_lookup.rows.columns)) - set(
        keys
    )
    if conflicting_columns:
        stored_lookup = stored_lookup.narrowed(
            stored_lookup.rows.withColumnsRenamed(
                {name: name + suffix for name in conflicting_columns}
            )
        )
    skewed_groups = None if stored_lookup.is_small else HeavyGroups.find(df, keys)
    if skewed_groups is None:
        return df.join(stored_lookup.for_join(), list(keys), how)

    skewed_lookup = Stored.write(
        skewed_groups.tag(stored_lookup.rows)
        .where("_heavy_rows IS NOT NULL")
        .drop("_heavy_rows")
    )
    if skewed_lookup.is_small:
        return skewed_groups.split(
            df,
            lambda unskewed_df: unskewed_df.join(stored_lookup.rows, list(keys), how),
            lambda skewed_df: skewed_df.join(skewed_lookup.for_join(), list(keys), how),
        )

    num_salts = ceil(coalesce("_heavy_rows", lit(1)) / max_group_rows(df.sparkSession))
    row_hash = xxhash64(
        *(field.name for field in df.schema if isinstance(field.dataType, AtomicType))
    )
    salted_df = skewed_groups.tag(df).select(
        *df.columns, pmod(row_hash, num_salts).alias("_salt")
    )
    replicated_lookup = (
        skewed_groups.tag(stored_lookup.rows)
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_heavy_rows")
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
