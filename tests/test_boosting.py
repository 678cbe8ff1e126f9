"""Test early stopping patience, best-round selection and categorical encoding for boosted trees."""

from dataclasses import replace
from inspect import signature

import numpy as np
import pytest

from modelyard.models.boosting import (
    BoostedClassifier,
    BoostedRegressor,
    Boosting,
    best_round,
    fit_with_early_stopping,
)
from modelyard.models.training import training_set
from modelyard.operators.encoders import MAX_LEVELS, CategoryCodes
from modelyard.operators.reshape import create_small_table
from modelyard.session import parallel_map
from tests.brute_force import one_vs_one_auc
from tests.compare import assert_rows_equal, close


@pytest.fixture(scope="module")
def examples(spark):
    """Return a noisy binary dataset with a diagonal decision boundary that no single shallow tree can fit."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 2))
    labels = (x.sum(axis=1) + rng.normal(size=400) > 0).astype(int)
    rows = zip(
        range(400), x.tolist(), labels.tolist(), ["train"] * 300 + ["valid"] * 100
    )
    return create_small_table(
        spark, rows, "id int, features array<double>, label int, role string"
    )


@pytest.mark.parametrize(
    ("losses", "rounds_tried"),
    [
        ([5, 6, 7, 4, 9, 9, 9, 0], 7),
        ([5, 5, 5, 5, 0], 4),
        (list(np.linspace(1, 0.9999, 60)), 40),
    ],
    ids=["a late gain", "no gain", "tiny gains"],
)
def test_training_stops_only_at_patience_or_max_trees(losses, rounds_tried):
    n_trees, loss_curve = fit_with_early_stopping(
        int, lambda n_trees: losses[:n_trees], Boosting(patience=3, max_trees=40)
    )
    assert loss_curve == losses[:rounds_tried]
    assert rounds_tried <= n_trees <= 40


def test_early_stopping_respects_patience_at_low_learning_rates(spark, examples):
    config = Boosting(max_depth=1, patience=4, max_trees=30)
    with training_set(examples, "id", 2, classes=2) as data:
        trials = [replace(config, learning_rate=rate) for rate in (0.001, 0.02)]
        results = parallel_map(
            spark, lambda trial: BoostedClassifier.fit_by_auc(data, trial), trials
        )
    for model, aucs in results:
        validation_rows = (
            model.predict(examples.where("role = 'valid'"))
            .select("label", "probabilities")
            .collect()
        )
        assert len(aucs) == min(model.n_trees + config.patience, config.max_trees)
        assert model.n_trees == np.argmax(aucs) + 1 > 1
        assert close(max(aucs), one_vs_one_auc(*map(np.array, zip(*validation_rows))))


def test_regressor_keeps_best_round_or_all_trees_without_validation(examples, tmp_path):
    config = Boosting(max_depth=2, learning_rate=1.0, patience=3, max_trees=12)
    with training_set(examples, "id", 2) as data:
        model, full_model = (
            BoostedRegressor.fit(data, config, keep_all=keep_all)
            for keep_all in (False, True)
        )
        rmse_curve = full_model.staged_rmse(data.rows.where("is_valid"))
    assert model.n_trees == best_round(rmse_curve) == full_model.n_trees - 3
    model.save(f"{tmp_path}/model")
    validation_pdf = (
        BoostedRegressor.load(f"{tmp_path}/model")
        .predict(examples.where("role = 'valid'"))
        .toPandas()
    )
    assert close(
        min(rmse_curve),
        np.sqrt(np.mean((validation_pdf["label"] - validation_pdf["prediction"]) ** 2)),
    )
    with training_set(examples.where("role = 'train'"), "id", 2) as data:
        assert BoostedRegressor.fit(data, config).n_trees == 12


def test_distinguishes_rare_null_and_unseen_categories(spark):
    levels = [f"level {rank}" for rank in range(1, 101) for _ in range(103 - rank)] + [
        None
    ] * 3
    labels = {"level 60": 1.0, None: -1.0}
    rows = [
        (i, level, labels.get(level, 0.0), "train") for i, level in enumerate(levels)
    ]
    df = create_small_table(
        spark,
        [*rows, (-1, "unseen", 0.0, "new")],
        "id int, kind string, label double, role string",
    )
    encoder = CategoryCodes.fit(df.where("role = 'train'"), ["kind"])
    encoded_df = df.withColumn("features", encoder.codes())
    with training_set(encoded_df, "id", 1, arities=encoder.arities) as data:
        model = BoostedRegressor.fit(data, Boosting(max_depth=2, max_trees=1))
    assert encoded_df.select("features").distinct().count() == 102
    assert_rows_equal(
        model.predict(encoded_df.where("id >= 0")).select("id", "prediction"),
        [row[::2] for row in rows],
    )
    with pytest.raises(ValueError, match="more than"):
        CategoryCodes.fit(spark.range(MAX_LEVELS + 1), ["id"])
