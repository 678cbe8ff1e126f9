"""Tests that refitting a classifier computes validation AUC only once per boosting round."""

import pytest

from modelyard.models.boosting import BoostedClassifier, Boosting, best_round
from modelyard.models.training import training_set


def test_refit_scores_only_new_rounds(spark, monkeypatch):
    calls = []
    staged_auc = BoostedClassifier.staged_auc

    def spy_staged_auc(model, *args):
        calls.append((model, staged_auc(model, *args)))
        return calls[-1][1]

    monkeypatch.setattr(BoostedClassifier, "staged_auc", spy_staged_auc)
    terms = [f"sin({frequency} * id)" for frequency in (1, 2.3, 3.7, 5.9)]
    features = f"array({', '.join(terms)}) AS features"
    label = f"int({' + '.join(terms)} > 0) AS label"
    df = spark.range(600).selectExpr(
        "id", features, label, "IF(id < 300, 'valid', 'train') AS role"
    )
    with training_set(df, "id", 4, classes=2) as data:
        model, aucs = BoostedClassifier.fit_by_auc(
            data, Boosting(max_depth=1, patience=2, max_trees=9)
        )
        all_aucs = staged_auc(calls[-1][0], data.rows.where("is_valid"))
    assert [len(scores) for _, scores in calls] == [4, 5]
    assert aucs == pytest.approx(all_aucs[: len(aucs)], abs=1e-12)
    assert model.n_trees == best_round([-auc for auc in aucs]) > 2
