"""Tests for mode classifiers against exact optima and held-out accuracy."""

import math
from dataclasses import replace

import numpy as np
import pytest
from modelyard.plans.sensors import queries, sql
from modelyard.sources.tables import read_table
from tests.compare import close, run_sql


def collect_validated_predictions(predictions_df) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(predictions_df.collect())
    probabilities = np.array([row.probabilities for row in rows])
    assert probabilities.min() >= 0
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert [row.predicted_mode for row in rows] == probabilities.argmax(axis=1).tolist()
    return np.array([row.mode for row in rows]), probabilities


def test_sensor_densities_match_exact_kde(spark, odd_dir):
    train_sql = f"SELECT mode, flat FROM ({sql.PACKED_SEGMENTS}) WHERE split = 'train' AND mode IS NOT NULL"
    _, segments = run_sql(train_sql, odd_dir)
    curves = (
        queries.mode_sensor_density(spark, odd_dir)
        .orderBy("point")
        .toPandas()
        .groupby(["mode", "sensor"])
    )
    assert curves.ngroups == 5 * 9
    for (mode, sensor), curve in curves:
        readings = np.concatenate(
            [flat[sensor::9] for label, flat in segments if label == mode]
        )
        bandwidth = readings.std(ddof=1) * len(readings) ** -0.2
        grid = np.linspace(
            readings.min() - 3 * bandwidth, readings.max() + 3 * bandwidth, 200
        )
        exact = np.exp(-(((grid[:, None] - readings) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        assert np.allclose(curve["reading"], grid)
        assert np.abs(curve["density"] - exact).max() < 1e-3 * exact.max()
