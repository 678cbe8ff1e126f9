"""Data skew handling: separate groups that fit in one task from those that must be split across tasks."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, expr, lit, struct, when

from modelyard.session import max_group_rows
from modelyard.sources.scratch import Stored

# Maximum number of heavy keys inlined in the plan as literals; larger sets are materialized and joined.
MAX_INLINE_HEAVY_KEYS = 16

Transform = Callable[[DataFrame], DataFrame]

# An upper bound on group sizes that is cheaper than counting the table itself: another table with at least
# as many rows per key, or a maximum row count per group. A ``Stored`` table provides both.
SizeBound = DataFrame | Stored | int | None


def group_key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a struct for null-safe equality comparisons."""
    return struct(*keys) if keys else struct(lit(0).alias("whole_table"))


@dataclass(frozen=True)
class HeavyGroups:
    """Keys and sizes of groups above the row limit: collected rows if few, otherwise a materialized table."""

    keys: Sequence[str]
    sizes: list[Row] | Stored

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        sized_by: SizeBound = None,
        limit: int | None = None,
    ) -> "HeavyGroups | None":
        """Return the heavy groups, or None if there are none. Reads only the keys and shuffles only partial counts."""
        limit = limit or max_group_rows(df.sparkSession)
        if isinstance(sized_by, Stored):
            return cls.find(sized_by.rows, keys, sized_by.count, limit)
        if isinstance(sized_by, int) and sized_by <= limit:
            return None
        sizing_df = sized_by if isinstance(sized_by, DataFrame) else df
        sizes = (
            sizing_df.groupBy(*keys)
            .agg(expr("count(*) AS _heavy_rows"))
            .where(f"_heavy_rows > {limit}")
        )
        head = sizes.take(MAX_INLINE_HEAVY_KEYS + 1)
        if len(head) <= MAX_INLINE_HEAVY_KEYS and all(
            isinstance(value, int | str | None) for row in head for value in row
        ):
            return cls(keys, head) if head else None
        return cls(
            keys,
            Stored.write(
                sizes.select(group_key(keys).alias("_heavy_key"), "_heavy_rows")
            ),
        )

    def largest(self) -> int:
        """Return the row count of the largest group."""
        if isinstance(self.sizes, Stored):
            return self.sizes.rows.agg(F.max("_heavy_rows")).first()[0]
        return max(row[-1] for row in self.sizes)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``_heavy_rows``: the group size for rows in heavy groups, otherwise null."""
        if isinstance(self.sizes, Stored):
            join_condition = group_key(self.keys) == col("_heavy_key")
            return df.join(self.sizes.for_join(), join_condition, "left").drop(
                "_heavy_key"
            )

        def in_group(group: Row) -> Column:
            matches = (
                equal_null(key, lit(value)) for key, value in zip(self.keys, group)
            )
            return reduce(operator.and_, matches, lit(True))

        return df.withColumn(
            "_heavy_rows",
            coalesce(*(when(in_group(group), group[-1]) for group in self.sizes)),
        )

    def split(self, df: DataFrame, light: Transform, heavy: Transform) -> DataFrame:
        """Apply ``heavy`` to rows in heavy groups and ``light`` to the rest, then union the results."""
        tagged_df = self.tag(df)
        light_df, heavy_df = (
            tagged_df.where(f"_heavy_rows IS {null_check}")
            for null_check in ("NULL", "NOT NULL")
        )
        return light(light_df.drop("_heavy_rows")).unionByName(
            heavy(heavy_df.drop("_heavy_rows"))
        )


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    light: Transform,
    heavy: Transform,
    sized_by: SizeBound = None,
    limit: int | None = None,
) -> DataFrame:
    """Apply ``light`` to groups that fit in one task and ``heavy`` to the rest; the two must be equivalent.

    ``limit`` is the maximum group size for a single task and defaults to the session setting.
    """
    heavy_groups = HeavyGroups.find(df, keys, sized_by, limit)
    return light(df) if heavy_groups is None else heavy_groups.split(df, light, heavy)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as a model's classes, raising ValueError if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return rows
