"""Helpers for small files and folders on any Hadoop file system that Spark is configured to access."""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if needed and return its fully qualified URI, which resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_parquet_rows(
    spark: SparkSession, path: str, max_files: int = 32
) -> int | None:
    """Count rows from Parquet footers, or return None if the folder has more than ``max_files`` entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    if len(entries) > max_files:
        return None
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    row_count = 0
    for file in (entry.getPath() for entry in entries):
        if file.getName().endswith(".parquet"):
            with closing(reader_class.open(fs.getConf(), file)) as reader:
                row_count += reader.getRecordCount()
    return row_count


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/modelyard-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete it on context exit."""
    path = make_temp_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_checkpoint(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df``, preserving its partitioning and ordering, and delete the checkpoint on context exit."""
    checkpointed_df = df.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    try:
        yield checkpointed_df
    finally:
        if checkpoint_file.isDefined():
            fs, hadoop_path = _resolve_hadoop_path(
                df.sparkSession, checkpoint_file.get()
            )
            fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file atomically by renaming a temporary file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not finish writing {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: Iterable[str], *settings: object) -> str:
    """Return a short hash of input file metadata and settings, so checkpoints are reused only if both match."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    metadata_hash = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(repr((metadata_hash, settings)).encode()).hexdigest()[:16]
