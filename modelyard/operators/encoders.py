"""Feature encoders that are fitted on one dataset and can then be applied to any other."""

import math
import sys
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    equal_null,
    expr,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    transform,
    try_element_at,
)

from modelyard.functions.arrays import literal_array, index_of
from modelyard.functions.numeric import ColumnOrName
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordered import running_sum
from modelyard.operators.reshape import count_pivot
from modelyard.operators.skew import collect_bounded
from modelyard.sources.scratch import Stored

# Maximum number of classes or indicator levels that one array column can represent.
MAX_LEVELS = 4096
# Added before taking logarithms, so that the result is defined for a count of 0.
LOG_SHIFT = 0.01
# Up to this many keys, native map lookups are cheaper than a Python UDF.
SMALL_MAP_THRESHOLD = 16


def collect_levels(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct non-null values of a low-cardinality column, in code point order."""
    rows = collect_bounded(
        df.select(column).dropna().distinct(), MAX_LEVELS, f"values of {column}"
    )
    return sorted(row[0] for row in rows)


def one_hot(column: str, levels: Sequence[str]) -> dict[str, Column]:
    """Return an indicator ``<column>=<level>`` for every level; null and unseen values encode as all zeros."""
    return {
        f"{column}={level}": equal_null(column, lit(level)).cast("double")
        for level in levels
    }


def dense_from_map(map_column: ColumnOrName, defaults: Mapping[str, float]) -> Column:
    """Convert a numeric map to a dense array in the key order of ``defaults``, which also fills missing entries."""
    names = list(defaults)
    default_values = np.array([*defaults.values()], float)
    if len(names) <= SMALL_MAP_THRESHOLD:
        elements = (
            coalesce(try_element_at(map_column, lit(name)), lit(defaults[name]))
            for name in names
        )
        return array(*elements).cast("array<double>")

    # Spark scans the map linearly for every lookup, whereas Arrow hashes each key once.
    @arrow_udf("array<double>")
    def scatter(maps: pa.Array) -> pa.Array:
        offsets = maps.offsets.to_numpy()
        keys, values = (
            arr[offsets[0] : offsets[-1]] for arr in (maps.keys, maps.items)
        )
        column_indices = (
            pc.index_in(keys, pa.array(names)).fill_null(len(names)).to_numpy()
        )
        dense = np.full((len(maps), len(names) + 1), np.nan)
        dense[np.arange(len(maps)).repeat(np.diff(offsets)), column_indices] = (
            values.to_numpy(zero_copy_only=False)
        )
        dense = np.where(np.isnan(dense[:, :-1]), default_values, dense[:, :-1]).ravel()
        return pa.ListArray.from_arrays(np.arange(len(maps) + 1) * len(names), dense)

    return scatter(map_column)


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each ``field``'s non-null ``category`` values from 0 in code point order, with no cardinality limit.

    ``weight`` is the balanced class weight ``N / (K * n)``, which gives a field's categories equal total weight.
    """
    counts = Stored.write(count_pivot(df, [], columns))
    totals = {"total": "n", "levels": lit(1)}
    numbered = running_sum(
        counts.rows, ["field"], ["category"], {"position": lit(1)}, totals, counts.count
    )
    return numbered.selectExpr(
        "field",
        "category",
        "CAST(position - 1 AS int) AS code",
        "total / (CAST(levels AS double) * n) AS weight",
    )


def _join_vocabulary(
    df: DataFrame, vocabularies: Stored, field: str, join_key: str, **aliases: str
) -> DataFrame:
    vocabulary_df = (
        vocabularies.rows.where(col("field") == field)
        .select(*aliases)
        .toDF(*aliases.values())
    )
    return lookup_join(df, vocabularies.narrowed(vocabulary_df), [join_key])


def label_encode(
    df: DataFrame, vocabularies: Stored, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code``, which is null for null and out-of-vocabulary values."""
    for name in columns:
        df = _join_vocabulary(
            df, vocabularies, name, name, category=name, code=f"{name}_code"
        )
    return df


def label_decode(
    df: DataFrame, vocabularies: Stored, columns: Sequence[str]
) -> DataFrame:
    """Restore each of ``columns`` from its ``<column>_code``."""
    for name in columns:
        df = _join_vocabulary(
            df, vocabularies, name, f"{name}_code", category=name, code=f"{name}_code"
        )
    return df


def add_class_weights(df: DataFrame, vocabularies: Stored, label: str) -> DataFrame:
    """Add ``class_weight``, which gives every class of ``label`` the same total weight."""
    return _join_vocabulary(
        df, vocabularies, label, label, category=label, weight="class_weight"
    )


def power_log_features(
    columns: Sequence[str], skip_square: Collection[str] = ()
) -> dict[str, Column]:
    """Return each column as a double with its ``_sqr``, ``_sqrt`` and ``_log`` features; undefined results are null."""
    features = {}
    for name in columns:
        value = f"CAST(`{name}` AS double)"
        features[name] = value
        if name not in skip_square:
            features[f"{name}_sqr"] = f"nullif({value} * {value}, double('inf'))"
        features[f"{name}_sqrt"] = f"IF({value} >= 0, sqrt({value}), NULL)"
        features[f"{name}_log"] = f"ln({value} + {LOG_SHIFT}D)"
    return {name: expr(sql_expr) for name, sql_expr in features.items()}


def has_power_log_features(columns: Sequence[str]) -> Column:
    """Check whether all ``power_log_features`` are defined, without computing them."""
    return expr(
        " AND ".join(
            f"`{name}` BETWEEN 0 AND {math.sqrt(sys.float_info.max)}D"
            for name in columns
        )
    )


@dataclass(frozen=True)
class StandardScale:
    """Standardizes each position of an array column using its mean and population standard deviation."""

    means: list[float]
    factors: list[float]

    @classmethod
    def fit(cls, df: DataFrame, column: str, num_features: int) -> "StandardScale":
        """Compute each position's mean and scale factor, ignoring nulls; constant positions scale to 0."""
        exploded_df = df.select(posexplode_outer(column).alias("at", "value")).dropna()
        factor = expr(
            "IF(min(value) < max(value), try_divide(1, stddev_pop(value)), NULL)"
        )
        means = [0.0] * num_features
        factors = [0.0] * num_features
        for index, mean, inv_stddev in (
            exploded_df.groupBy("at").agg(avg("value"), factor).collect()
        ):
            means[index], factors[index] = mean, inv_stddev or 0.0
        return cls(means, factors)

    def scale_at(self, value: Column, index: Column) -> Column:
        """Scale a single value using the statistics for position ``index``; nulls are preserved."""
        return (value - get(literal_array(self.means), index)) * get(
            literal_array(self.factors), index
        ) + 0.0

    def scale(self, column: str) -> Column:
        """Scale a whole array; null elements become 0, the scaled mean."""
        return transform(
            column, lambda value, index: coalesce(self.scale_at(value, index), lit(0.0))
        )


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder for tree models: one code per fitted value, then one for null and one for unseen values."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryCodes":
        """Collect each column's levels, most frequent first; raise if any column has more than ``MAX_LEVELS``."""
        levels = {name: [] for name in columns}
        level_counts = (
            collect_bounded(
                count_pivot(df, [], columns), MAX_LEVELS * len(columns), "levels"
            )
            if columns
            else []
        )
        for row in sorted(level_counts, key=lambda row: (-row.n, row.category)):
            levels[row.field].append(row.category)
        if high_cardinality_columns := [
            name for name, values in levels.items() if len(values) > MAX_LEVELS
        ]:
            raise ValueError(
                f"found more than {MAX_LEVELS} levels of {high_cardinality_columns}"
            )
        return cls(levels)

    @property
    def arities(self) -> list[int]:
        """The number of codes for each column."""
        return [len(values) + 2 for values in self.levels.values()]

    def codes(self) -> Column:
        """Return an array with one code per column."""
        codes = (
            coalesce(index_of(name, values), len(values) + isnotnull(name).cast("int"))
            for name, values in self.levels.items()
        )
        return array(*codes).cast("array<double>")
