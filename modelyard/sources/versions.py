"""Append-only, versioned output folders with atomic commits.

Every write goes to a new numbered subfolder and is committed only once its marker file exists. An interrupted
write therefore leaves the previous version readable, and a rerun supersedes it without deleting anything.
Only one application may write to a folder at a time.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from modelyard.session import parallel_map
from modelyard.sources.folders import exists, list_names, read_json, write_json
from modelyard.sources.scratch import materialize

COMPLETION_MARKER = "_COMPLETE.json"

# Number of upserts between full snapshots of a keyed table, which bounds read amplification.
SNAPSHOT_INTERVAL = 16

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A numbered version subfolder containing named tables and reports."""

    spark: SparkSession
    folder: str

    @cached_property
    def label(self) -> str:
        """The label of a committed version, loaded lazily from its completion marker."""
        return read_json(self.spark, self.path(COMPLETION_MARKER))["label"]

    def path(self, name: str) -> str:
        """Return the path of the named entry."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        return materialize(df, self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the materialized DataFrames by name."""
        written_dfs = parallel_map(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def write_report(self, **metrics: Any) -> None:
        """Log a run's summary metrics and save them to ``report.json``."""
        log.info("%s: %s", self.folder, metrics)
        write_json(self.spark, self.path("report.json"), metrics)

    def read_report(self) -> dict[str, Any]:
        """Return the metrics saved by ``write_report``."""
        return read_json(self.spark, self.path("report.json"))


class VersionedFolder:
    """Tracks a folder's committed versions, oldest first, and commits new ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        names = [
            name
            for name in list_names(spark, folder)
            if re.fullmatch(r"v[0-9]{8}", name)
        ]
        self._last_number = int(names[-1][1:]) if names else 0
        all_versions = (Version(spark, f"{folder}/{name}") for name in names)
        self.versions = [
            version
            for version in all_versions
            if exists(spark, version.path(COMPLETION_MARKER))
        ]

    def has(self, label: str) -> bool:
        """Return whether a version with this label was committed; used to detect replays."""
        return any(version.label == label for version in reversed(self.versions))

    def current(self) -> Version:
        """Return the latest committed version."""
        if not self.versions:
            raise FileNotFoundError(f"{self.folder} holds no complete version")
        return self.versions[-1]

    def read_all(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the named table from all committed versions as a single append-only table."""
        return self.spark.read.schema(schema).parquet(
            *(version.path(name) for version in self.versions)
        )

    @contextmanager
    def add(self, label: str = "run") -> Iterator[Version]:
        """Yield the next version and commit it only if the context exits without an error."""
        self._last_number += 1
        version = Version(self.spark, f"{self.folder}/v{self._last_number:08d}")
        yield version
        write_json(self.spark, version.path(COMPLETION_MARKER), {"label": label})
        self.versions.append(version)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent deltas."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | str,
    ):
        self.history = VersionedFolder(spark, folder)
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``among``."""
        versions = self.history.versions
        active_versions = versions[
            max(len(versions) - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL :
        ]
        versioned_schema = StructType(list(self.schema)).add("_version", "long")
        df = self.history.spark.read.schema(versioned_schema).parquet(
            *(version.path("rows") for version in active_versions)
        )
        if among is not None:
            df = df.join(among, self.keys, "left_semi").select(*versioned_schema.names)
        if len(active_versions) <= 1:
            return df.drop("_version")
        latest_row = max_by(struct(*self.schema.names), "_version")
        return df.groupBy(*self.keys).agg(latest_row.alias("_row")).select("_row.*")

    def upsert(
        self, updates_df: DataFrame, label: str, **extra_tables: DataFrame
    ) -> None:
        """Upsert rows and write any extra tables in the same commit; a no-op if ``label`` is already committed."""
        if self.history.has(label):
            return
        version_index = len(self.history.versions)
        if version_index and version_index % SNAPSHOT_INTERVAL == 0:
            updates_df, existing_df = materialize(updates_df), self.read()
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key]) for key in self.keys
            ]
            updates_df = updates_df.unionByName(
                existing_df.join(updates_df, join_condition, "left_anti")
            )
        with self.history.add(label) as version:
            version.write_all(
                rows=updates_df.withColumn("_version", lit(version_index).cast("long")),
                **extra_tables,
            )
