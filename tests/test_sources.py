"""Tests for file round trips, rejection of invalid files, and recovery from interrupted writes."""

from types import SimpleNamespace

import numpy as np
import pytest

from modelyard.operators.reshape import create_small_table
from modelyard.plans.sensors.shards import export_shards, load_shards
from modelyard.session import parallel_map
from modelyard.sources import versions
from modelyard.sources.folders import exists, fingerprint
from modelyard.sources.progress import compute_with_checkpoints
from modelyard.sources.scratch import (
    checkpoint_folder,
    materialize,
    scratch_scope,
    temporary_table,
)
from modelyard.sources.shards import read_tensor_shards
from modelyard.sources.tables import read_validated_table, read_table
from modelyard.sources.versions import KeyedTable, VersionedFolder
from tests.compare import assert_rows_equal
from tests.tables import read_rows


def test_rejects_table_with_missing_column(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "listings").drop("price").write.parquet(
        f"{tmp_path}/listings.parquet"
    )
    with pytest.raises(ValueError, match="price"):
        read_validated_table(spark, str(tmp_path), "listings")


def test_segments_round_trip_through_shards(spark, odd_dir, tmp_path):
    segments = read_rows(odd_dir, "sensor_segments")
    expected = []
    for segment_id, split, samples, onehot in segments:
        if (
            [len(step or []) for step in samples or []] == [9] * 128
            and len(onehot or []) == 6
            and None not in onehot
        ):
            readings = [
                value if np.isfinite(value) else None
                for value in np.array(samples, float).ravel().tolist()
            ]
            expected.append((segment_id, split, readings, onehot, readings.count(None)))
    num_rejected = export_shards(
        read_table(spark, odd_dir, "sensor_segments"), f"{tmp_path}/the shards", 3
    )
    assert num_rejected == len(segments) - len(expected)
    assert_rows_equal(
        load_shards(spark, f"{tmp_path}/the shards", f"{tmp_path}/out"),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("labels", "message"),
    [
        (np.zeros(3), "have the shapes"),
        (np.array([{}, {}]), "allow_pickle"),
        (None, "lacks one of the files"),
    ],
)
def test_rejects_invalid_shards(spark, tmp_path, labels, message):
    np.save(tmp_path / "one.signals.npy", np.zeros((2, 4)))
    if labels is not None:
        np.save(tmp_path / "one.labels.npy", labels)
    tensor_shapes = {"signals": (4,), "labels": ()}
    schema = "signals array<double>, labels array<int>"
    with pytest.raises(Exception, match=message):
        read_tensor_shards(spark, str(tmp_path), tensor_shapes, schema).collect()


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    with VersionedFolder(spark, str(tmp_path)).add() as version:
        version.write("rows", spark.range(1))
    with pytest.raises(KeyboardInterrupt), VersionedFolder(
        spark, str(tmp_path)
    ).add() as version:
        version.write("rows", spark.range(2))
        raise KeyboardInterrupt
    assert VersionedFolder(spark, str(tmp_path)).current().read("rows").count() == 1
    with VersionedFolder(spark, str(tmp_path)).add() as version:
        version.write("rows", spark.range(3))
    assert VersionedFolder(spark, str(tmp_path)).current().read("rows").count() == 3


def test_upserts_are_idempotent_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "SNAPSHOT_INTERVAL", 2)
    schema, expected = "key string, value int", {}
    for batch_id, keys in enumerate([["a", None], ["a", "b"], [None, "c"], ["b"]]):
        table = KeyedTable(spark, str(tmp_path), ["key"], schema)
        table.upsert(
            create_small_table(spark, [(key, batch_id) for key in keys], schema),
            f"change {batch_id}",
        )
        table.upsert(create_small_table(spark, [("a", -1)], schema), "change 0")
        expected |= dict.fromkeys(keys, batch_id)
        assert_rows_equal(table.read(), expected.items())


def test_resumes_from_checkpoint_without_recomputing_keys(spark, tmp_path):
    computed_batches = []

    def compute_squares(keys_df, stop_after=None):
        if len(computed_batches) == stop_after:
            raise KeyboardInterrupt
        computed_batches.append([row.id for row in keys_df.collect()])
        return keys_df.selectExpr("id", "id * id AS square")

    with pytest.raises(KeyboardInterrupt):
        compute_with_checkpoints(
            spark.range(12),
            ["id"],
            lambda keys_df: compute_squares(keys_df, 1),
            str(tmp_path),
            1,
        )
    for _ in range(2):
        squares_df = compute_with_checkpoints(
            spark.range(12), ["id"], compute_squares, str(tmp_path), 1
        )
        assert_rows_equal(squares_df, [(n, n * n) for n in range(12)])
    assert sorted(key for batch in computed_batches for key in batch) == list(range(12))


def test_fingerprint_changes_with_files_and_settings(spark, tmp_path):
    (tmp_path / "part-0").write_text("a")
    baseline = fingerprint(spark, [str(tmp_path)], 1)
    assert (
        baseline
        == fingerprint(spark, [str(tmp_path)], 1)
        != fingerprint(spark, [str(tmp_path)], 2)
    )
    (tmp_path / "part-1").write_text("b")
    assert baseline != fingerprint(spark, [str(tmp_path)], 1)


def test_only_temporary_and_scoped_tables_are_cleaned_up(spark):
    with temporary_table(spark.range(3)) as temp_df:
        unscoped_df = materialize(temp_df)
        with scratch_scope(spark):
            files = [
                file
                for df in (temp_df, *parallel_map(spark, materialize, [temp_df]))
                for file in df.inputFiles()
            ]
    assert files
    assert not any(exists(spark, file) for file in files)
    assert materialize(unscoped_df).count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert checkpoint_folder(configured_session) == "/shared"
