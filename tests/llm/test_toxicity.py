"""Test classifier chains on held-out texts. The "toxic" words and all labels are synthetic."""

import random

import numpy as np

from modelyard.llm.arrays import Ragged
from modelyard.llm.toxicity import (
    ChainTrainingConfig,
    LinearModel,
    fit_classifier_chain,
    predict_out_of_fold,
)
from modelyard.operators.reshape import create_small_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_rows_with_edge_cases, generate_text, create_corpus_df

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def test_later_classifiers_learn_from_earlier_categories(spark):
    rng, texts, true_labels = random.Random(0), [], []
    for i in range(900):
        insult = rng.random() < 0.2
        threat = rng.random() < 0.2
        toxic_words = [f"{rng.randrange(8)}Dolt!"] * insult + [
            f"{rng.randrange(8)}smite"
        ] * threat
        texts.append(
            " ".join([generate_text(i, 20_000 if i == 899 else 30), *toxic_words])
        )
        true_labels.append((int(insult), int(threat), int(insult or threat)))
    # Too few rows have a "toxic" label to learn that category from word features alone.
    labels = [
        (i, *flags[:2], flags[2] if i < 40 else None)
        for i, flags in enumerate(true_labels[:700])
    ]
    labels += [labels[0], (None, 1, 1, 1), (-5, 1, 1, 1), (900, 1, None, None)]
    rows = make_rows_with_edge_cases(texts)
    docs_df = create_corpus_df(spark, rows)
    predictions = (
        fit_classifier_chain(
            docs_df, create_small_table(spark, labels, LABELS_SCHEMA), CATEGORIES
        )
        .predict(docs_df)
        .collect()
    )
    flags = {row.doc_id: (row.insult, row.threat, row.toxic) for row in predictions}
    assert len(predictions) == len(rows)
    assert np.mean([flags[i] == true_labels[i] for i in range(700, 900)]) >= 0.98
    assert flags[900] == flags[901] == flags[None] == (False, False, False)


def test_detects_spam_by_style_regardless_of_vocabulary(spark):
    styles = [
        " ".join,
        lambda words: "!! ".join(words).upper(),
        " | ".join,
        lambda words: " ".join(word for word in words for _ in range(3)),
    ]
    style_ids = [0 if i % 2 else i // 2 % 4 for i in range(400)]
    docs_df = create_corpus_df(
        spark,
        [
            (i, styles[style_id](generate_text(i, 40).split()))
            for i, style_id in enumerate(style_ids)
        ],
    )
    labels_df = create_small_table(
        spark,
        [(i, int(style_id > 0)) for i, style_id in enumerate(style_ids[:300])],
        "doc_id long, spam int",
    )
    held_out_df = (
        fit_classifier_chain(docs_df, labels_df, ["spam"])
        .predict(docs_df)
        .where("doc_id >= 300")
    )
    assert_rows_equal(
        held_out_df.select("doc_id", "spam"),
        [(i, style_ids[i] > 0) for i in range(300, 400)],
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    folds = np.arange(300) % 3
    labels = (np.arange(300) % 4 == 0).astype(float)
    # Each fold has a fold-specific feature that leaks its labels.
    features = Ragged((labels * (1 + folds)).astype(np.int32), np.arange(301))
    empty_dense = np.zeros((300, 0))
    config = ChainTrainingConfig()
    assert (
        np.abs(
            LinearModel.fit(features, empty_dense, labels, config).predict(
                features, empty_dense
            )
            - labels
        ).max()
        < 0.1
    )
    assert predict_out_of_fold(features, empty_dense, labels, folds, config).max() < 0.1


def test_flags_nothing_when_labels_are_empty(spark):
    docs_df = create_corpus_df(spark, [(1, "words"), (2, None)])
    chain = fit_classifier_chain(
        docs_df, create_small_table(spark, [], LABELS_SCHEMA), ["threat", "toxic"]
    )
    assert_rows_equal(
        chain.predict(docs_df),
        [(1, False, 0.5, False, 0.5), (2, False, 0.5, False, 0.5)],
    )
