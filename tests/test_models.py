"""Tests for solver convergence, the Dickey-Fuller test and model explanations."""

from itertools import permutations

import numpy as np
import pytest

from modelyard.models import explain
from modelyard.models.least_squares import levenberg_marquardt
from modelyard.operators.reshape import create_small_table
from modelyard.operators.stationarity import dickey_fuller, adf_p_value
from tests import brute_force
from tests.compare import close


@pytest.fixture(scope="module")
def collinear() -> tuple[np.ndarray, np.ndarray]:
    """Return collinear features (including a sum of two columns, a duplicate and a constant) and a noisy label."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(80, 4))
    x = np.column_stack([x, x[:, 0] + x[:, 1], x[:, 2], np.ones(80)])
    return x, 3 * x[:, 0] - 2 * x[:, 2] + 10 + rng.normal(size=80)


@pytest.fixture
def examples(spark, collinear):
    rows = zip(range(80), collinear[0].tolist(), collinear[1].tolist())
    return create_small_table(
        spark, rows, "id int, features array<double>, label double"
    )


def test_levenberg_marquardt_respects_bounds_and_isolates_failures():
    x = np.linspace(0, 1, 20)
    rates = np.array([0.5, 3.0, np.nan])

    def compute_gram_matrices(indices, params):
        curve = np.exp(params * x)
        augmented_jacobian = np.stack(
            [x * curve, curve - np.exp(rates[indices, None] * x)], axis=1
        )
        return augmented_jacobian @ augmented_jacobian.mT

    params, _, converged = levenberg_marquardt(
        compute_gram_matrices, np.zeros((3, 1)), 1e-12, 200, bound=1.0
    )
    assert close(params[:2, 0].tolist(), [0.5, 1.0])
    assert converged.tolist() == [True, True, False]


def test_dickey_fuller_matches_reference():
    noise = np.random.default_rng(0).normal(size=150)
    for values in (
        noise[:20],
        noise.cumsum() + 500,
        np.convolve(noise, [1, -0.9, 0.5, 0.4]),
    ):
        assert close(dickey_fuller(values), brute_force.dickey_fuller(values))
    for values in (
        noise[:19],
        np.zeros(50),
        np.full(50, 0.1),
        np.arange(50) / 7,
        0.9 ** np.arange(50),
    ):
        assert np.isnan(dickey_fuller(values)).all()
    assert [round(adf_p_value(tau), 2) for tau in (-20, -3.43, -2.86, -2.57, 3)] == [
        0,
        0.01,
        0.05,
        0.1,
        1,
    ]


def test_donor_rows_are_permuted_independently_per_repeat(
    examples, collinear, group_limit
):
    pairs = explain.with_donors(examples, "id", 3).orderBy("repeat", "id").collect()
    permuted = np.array([row.donor[0] for row in pairs]).reshape(3, 80)
    assert (np.sort(permuted) == np.sort(collinear[0][:, 0])).all()
    assert (permuted[0] == permuted[1]).mean() < 0.1
    assert (permuted == collinear[0][:, 0]).mean() < 0.1


def test_sampled_shapley_values_approximate_exact_values_for_tree(examples, collinear):
    tree_expr = "IF(features[0] > 0, IF(features[1] > 0, IF(features[2] > 0, 9D, 4), 1), IF(features[2] > 1, -2, 0))"

    def predict(x):
        return np.where(
            x[0] > 0,
            np.where(x[1] > 0, np.where(x[2] > 0, 9, 4), 1),
            np.where(x[2] > 1, -2, 0),
        )

    x, exact = collinear[0][:, :4], np.zeros((80, 4))
    for order in permutations(range(4)):
        coalition_inputs = (
            [x[:, i, None] if i in order[:step] else x[None, :, i] for i in range(4)]
            for step in range(5)
        )
        means = [
            np.broadcast_to(predict(inputs), (80, 80)).mean(axis=1)
            for inputs in coalition_inputs
        ]
        exact[:, order] += np.diff(means, axis=0).T / 24

    def estimate_shapley(n_samples: int):
        shapley_df = explain.shapley_values(
            examples,
            "id",
            lambda df: df.selectExpr("*", f"{tree_expr} AS prediction"),
            examples,
            4,
            n_samples,
        )
        return map(np.array, zip(*sorted(shapley_df.collect())))

    *_, values = estimate_shapley(80)
    assert np.abs(values - exact).max() < 0.15
    _, base_values, predictions, values = estimate_shapley(8)
    assert np.allclose(base_values + values.sum(axis=1), predictions)
    assert np.abs(values.mean(axis=0) - exact.mean(axis=0)).max() < 0.2
    assert not values[:, 3].any()
