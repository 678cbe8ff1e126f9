"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates its lineage in a way that tolerates executor loss, and provides its on-disk size.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from modelyard.session import is_local, max_broadcast_bytes
from modelyard.sources.folders import (
    make_temp_folder,
    get_size_bytes,
    count_parquet_rows,
    temporary_folder,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_run_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured shared checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not folder:
            if not is_local(spark):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="modelyard-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path on shared storage, inside a temporary folder that this application cleans up."""
    parent = checkpoint_folder(spark)
    run_key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = make_temp_folder(spark, parent)
    return f"{_scope_folder.get() or _run_folders[run_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit; results must be written to a path allocated outside it."""
    with temporary_folder(spark, checkpoint_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, so it is computed only once."""
    path = path or scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete its files on exit; derived results must be written inside the context."""
    with temporary_folder(
        df.sparkSession, checkpoint_folder(df.sparkSession)
    ) as folder:
        yield materialize(df, f"{folder}/table")


@dataclass(frozen=True)
class Stored:
    """A materialized table and its on-disk size, which determines whether joins broadcast it."""

    rows: DataFrame
    path: str
    size: int

    @classmethod
    def write(cls, df: DataFrame, path: str | None = None) -> "Stored":
        """Write ``df`` to ``path``, which defaults to a new scratch path."""
        path = path or scratch_path(df.sparkSession)
        return cls(materialize(df, path), path, get_size_bytes(df.sparkSession, path))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Stored":
        """Load a previously written table."""
        return cls(spark.read.parquet(path), path, get_size_bytes(spark, path))

    def narrowed(self, df: DataFrame) -> "Stored":
        """Wrap a filter or projection of this table, keeping the original size as an upper bound."""
        return Stored(df, self.path, self.size)

    @property
    def count(self) -> int | None:
        """The number of rows written, or None if counting them would require a Spark job."""
        return count_parquet_rows(self.rows.sparkSession, self.path)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.size <= max_broadcast_bytes(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows
