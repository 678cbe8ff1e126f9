"""Reshaping between wide and long formats. Count matrices stay long, so their width never affects the query plan."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    stack,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.arrays import literal_array
from modelyard.functions.numeric import ColumnOrName, all_not_null

# Value columns for a composite key of up to three columns; unused ones are padded with empty strings.
KEY_VALUE_COLUMNS = ("value_1", "value_2", "value_3")
# Rows per partial aggregation, which bounds a task's memory use regardless of partition size.
ROWS_PER_TALLY = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def stack_columns(values: Mapping[str, ColumnOrName], label: str, value: str) -> Column:
    """Return a generator expression that unpivots ``values`` into one ``(label, value)`` row per entry."""
    stack_args = (arg for name, column in values.items() for arg in (lit(name), column))
    return stack(lit(len(values)), *stack_args).alias(label, value)


def key_name(columns: Sequence[str]) -> str:
    """Return the name of a single-column or composite key."""
    return "+".join(columns)


def count_pivot(
    df: DataFrame, index: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return a sparse, long-format matrix of row counts ``n`` per ``index``, ``field`` and non-null ``category``."""
    str_exprs = {field: col(field).cast("string") for field in fields}
    long_df = df.select(*index, stack_columns(str_exprs, "field", "category")).where(
        all_not_null(*index, "category")
    )
    if not index:
        return long_df.groupBy(*long_df.columns).agg(F.expr("count(*) AS n"))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in partial_counts(batches, index, fields):
            yield from counts.to_batches()

    # With an index there are about as many groups as rows, and map-side aggregation would buffer all of a task's groups.
    wide_df = df.where(all_not_null(*index)).select(
        *index, *(expr.alias(f"_{name}") for name, expr in str_exprs.items())
    )
    schema = long_df.withColumn("n", lit(0).cast("long")).schema
    partial_counts_df = wide_df.mapInArrow(count_partition, schema).repartition(
        *long_df.columns
    )
    return partial_counts_df.groupBy(*long_df.columns).agg(F.expr("sum(n) AS n"))


def partial_counts(
    batches: Iterator[pa.RecordBatch], index: Sequence[str], fields: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield partial ``count_pivot`` results for each bounded chunk of rows within a task.

    The batches must contain the non-null ``index`` columns, followed by one string column for each of ``fields``.
    """
    for chunk in _chunk_batches(batches):
        tables = []
        for field, column in zip(fields, chunk.column_names[len(index) :], strict=True):
            counts = (
                chunk.group_by([*index, column], use_threads=False)
                .aggregate([([], "count_all")])
                .drop_null()
            )
            arrays = {
                "field": pa.repeat(field, len(counts)),
                "category": counts[column],
                "n": counts["count_all"],
            }
            tables.append(pa.table({name: counts[name] for name in index} | arrays))
        yield pa.concat_tables(tables)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PER_TALLY:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def target_count_pivot(
    df: DataFrame,
    key_sets: Sequence[Sequence[str]],
    target: str,
    classes: Sequence[str],
) -> DataFrame:
    """Count rows per target class for every value of several string keys in a single scan.

    Returns ``key_name``, the ``KEY_VALUE_COLUMNS``, and a dense ``counts`` array in the order of ``classes``.
    A row with a null in one of a key's columns is excluded for that key only.
    """
    stack_args = []
    for columns in key_sets:
        stack_args += [
            lit(key_name(columns)),
            *columns,
            *[lit("")] * (len(KEY_VALUE_COLUMNS) - len(columns)),
        ]
    keyed_df = df.select(
        stack(lit(len(key_sets)), *stack_args).alias("key_name", *KEY_VALUE_COLUMNS),
        target,
    )
    counts_df = (
        keyed_df.where(all_not_null(*KEY_VALUE_COLUMNS, target))
        .groupBy(*keyed_df.columns)
        .count()
        .groupBy("key_name", *KEY_VALUE_COLUMNS)
        .agg(map_from_entries(collect_list(struct(target, "count"))).alias("counts"))
    )
    dense_counts = transform(
        literal_array(classes, "string"),
        lambda label: coalesce(try_element_at("counts", label), lit(0)),
    )
    return counts_df.withColumn("counts", dense_counts)
