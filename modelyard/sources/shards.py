"""Read and write NumPy array shards: ``<shard>.<part>.npy`` files whose records are aligned by index."""

import io
import math
import posixpath
import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.session import max_broadcast_bytes, spread
from modelyard.sources.folders import make_folder

# Maps each part name to the shape of a single record.
ArrayShapes = Mapping[str, tuple[int, ...]]


def read_tensor_shards(
    spark: SparkSession, folder: str, parts: ArrayShapes, schema: str
) -> DataFrame:
    """Read one row per record: its ``shard`` and a flattened array per part, with non-finite values as null.

    Files are decoded on the executors. The first part should be the largest: it is not shuffled as long as the
    others are small enough to broadcast. Missing files, invalid shapes or types, mismatched lengths and pickled
    objects raise errors.
    """
    output_schema = StructType.fromDDL(f"shard string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in (row for batch in batches for row in batch.to_pylist()):
            shard = files["shard"]
            arrays = {
                part: np.load(io.BytesIO(files[part]), allow_pickle=False)
                for part in parts
            }
            shapes = {part: array.shape for part, array in arrays.items()}
            leading_dim = next(iter(shapes.values()))[:1]
            if not leading_dim or any(
                shapes[part] != (*leading_dim, *shape) for part, shape in parts.items()
            ):
                raise ValueError(f"the files of {shard} have the shapes {shapes}")
            columns = [
                _to_list_array(array, arrow_schema.field(part).type)
                for part, array in arrays.items()
            ]
            yield pa.record_batch(
                [pa.repeat(shard, *leading_dim), *columns], names=["shard", *parts]
            )

    def read_part_files(part: str) -> DataFrame:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{part}.npy"
        )
        shard_expr = f"left(path, length(path) - {len(f'.{part}.npy')}) AS shard"
        return reader.load(folder).selectExpr(
            shard_expr, "length", f"content AS {part}"
        )

    main_df, *other_dfs = (read_part_files(part) for part in parts)
    listing_df = main_df.selectExpr("shard", "0L AS length")
    for other_df in other_dfs:
        listing_df = listing_df.union(other_df.select("shard", "length"))
    sizes_df = listing_df.groupBy("shard").agg(
        expr("count(*) AS files"), expr("sum(length) AS length")
    )
    incomplete_shard, other_bytes = sizes_df.selectExpr(
        f"min(shard) FILTER (WHERE files < {len(parts)})", "sum(length)"
    ).first()
    if incomplete_shard:
        raise ValueError(f"{incomplete_shard} lacks one of the files {list(parts)}")
    for other_df in (other_df.drop("length") for other_df in other_dfs):
        main_df = main_df.join(
            (
                broadcast(other_df)
                if (other_bytes or 0) <= max_broadcast_bytes(spark)
                else other_df
            ),
            "shard",
        )
    return main_df.select("shard", *parts).mapInArrow(decode, output_schema)


def _to_list_array(array: np.ndarray, list_type: pa.DataType) -> pa.Array:
    flat = array.astype(array.dtype.newbyteorder("="), copy=False).ravel()
    values = pa.array(flat, mask=~np.isfinite(flat)).cast(list_type.value_type)
    return pa.ListArray.from_arrays(
        np.arange(len(array) + 1) * math.prod(array.shape[1:]), values
    )


def write_tensor_shards(df: DataFrame, folder: str, parts: ArrayShapes) -> None:
    """Write each ``shard`` from a single task, encoding nulls as NaN. A shard must fit in a task's memory.

    Rows are sorted by the last part and files are written atomically, so task retries are idempotent.
    Tasks write through PyArrow, which must support the folder's file system.
    """
    folder_uri = make_folder(df.sparkSession, folder)

    def write_shard(table: pa.Table) -> pa.Table:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        stem = f"{root}/{table['shard'][0].as_py()}"
        filesystem.create_dir(posixpath.dirname(stem))
        arrays = [
            table[part].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            for part in parts
        ]
        order = np.lexsort(arrays[-1].reshape(len(table), -1).T)
        for (part, shape), array in zip(parts.items(), arrays):
            temp_path = f"{stem}.{uuid.uuid4().hex}.draft"
            with filesystem.open_output_stream(temp_path) as stream:
                np.save(
                    stream, array.reshape(len(table), *shape)[order], allow_pickle=False
                )
            filesystem.move(temp_path, f"{stem}.{part}.npy")
        return table.select(["shard"]).slice(0, 1)

    spread(df, "shard").groupBy("shard").applyInArrow(
        write_shard, "shard string"
    ).count()
