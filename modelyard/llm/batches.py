"""Helpers to apply vectorized functions to texts in bounded batches and join the results back to their rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.llm.arrays import sizes_to_offsets, find_runs

# Soft limit: a batch ends with the text that crosses it. Keeps intermediate arrays small enough for the CPU cache.
BATCH_BYTES = 2**20
BATCH_ROWS = 4096

Columns = dict[str, np.ndarray | pa.Array | list]


def sanitised_text() -> Column:
    """Return the ``text`` column as all operators read it, with nulls as empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash that tolerates null or duplicate ids. Equal rows share a key."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def flat_map_texts(
    docs: DataFrame,
    func: Callable[..., tuple[np.ndarray, Columns]],
    schema: str,
    carry: Sequence[str] = ("doc_id",),
    given: Sequence[str] = (),
    piece_bytes: int = BATCH_BYTES,
    piece_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Map each text to zero or more output rows, without a shuffle.

    ``func`` receives a batch of texts followed by the extra input columns named in ``given``. It returns the index
    of the source text for each output row, and the columns defined by ``schema``. These are appended after the
    pass-through columns in ``carry`` and replace any with the same name.
    """
    added_schema = StructType.fromDDL(schema)
    carry = [
        name for name in carry if name.lower() not in map(str.lower, added_schema.names)
    ]
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_offsets = sizes_to_offsets(
                pc.binary_length(batch[len(carry)]).to_numpy()
            )[:-1]
            for start, size in zip(
                *find_runs(
                    byte_offsets // piece_bytes, np.arange(len(batch)) // piece_rows
                )
            ):
                input_columns = batch.slice(start, size).columns
                row_indices, outputs = func(*input_columns[len(carry) :])
                passthrough_columns = [
                    column.take(row_indices) for column in input_columns[: len(carry)]
                ]
                added_columns = [
                    pa.array(outputs[field.name], field.type) for field in arrow_schema
                ]
                yield pa.record_batch(
                    passthrough_columns + added_columns,
                    names=carry + arrow_schema.names,
                )

    output_schema = StructType([*docs.select(*carry).schema, *added_schema])
    return docs.select(
        *carry, sanitised_text().alias("_whole_text"), *given
    ).mapInArrow(process_batches, output_schema)


def map_texts(
    docs: DataFrame, func: Callable[..., Columns], schema: str, **kwargs
) -> DataFrame:
    """Map each text to exactly one output row. Keyword arguments are forwarded to ``flat_map_texts``."""
    return flat_map_texts(
        docs,
        lambda texts, *args: (np.arange(len(texts)), func(texts, *args)),
        schema,
        **kwargs
    )
