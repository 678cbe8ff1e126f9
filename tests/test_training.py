"""Tests that training data is partitioned by core count, regardless of the shuffle partition setting."""

import pytest

from modelyard import session
from modelyard.models.training import (
    MAX_VALUES_PER_TASK,
    choose_num_partitions,
    training_set,
)


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session that chooses partition counts as if it were running on a cluster."""
    monkeypatch.setattr(session, "is_local", lambda _: False)
    cluster_session = spark.newSession()
    cluster_session.conf.set("spark.sql.shuffle.partitions", 200)
    return cluster_session


def test_training_partition_count_matches_core_count(cluster):
    df = cluster.range(1000).selectExpr(
        "id", "array(double(id)) AS features", "id AS label", "'train' AS role"
    )
    with training_set(df, "id", 1, values_per_task=10) as data:
        assert (
            data.rows.rdd.getNumPartitions() == cluster.sparkContext.defaultParallelism
        )
        assert data.rows.count() == 1000


def test_partition_count_grows_in_multiples_of_cores_to_bound_task_size(cluster):
    cores = cluster.sparkContext.defaultParallelism
    assert choose_num_partitions(cluster, 0) == 1
    assert choose_num_partitions(cluster, cores * MAX_VALUES_PER_TASK) == cores
    assert choose_num_partitions(cluster, cores * MAX_VALUES_PER_TASK + 1) == 2 * cores
