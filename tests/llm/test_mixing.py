"""Tests for mixture sampling, with raked probabilities checked against iterative proportional fitting in NumPy."""

import itertools
import logging

import numpy as np
from pyspark.sql.functions import col

from modelyard.llm.mixing import Mixture, TemperatureSampling, keyword_topic, word_count
from modelyard.session import MAX_GROUP_ROWS
from tests.compare import assert_rows_equal, close
from tests.conftest import session_settings
from tests.llm.corpus import (
    make_rows_with_edge_cases,
    generate_text,
    create_corpus_df,
    split_words,
)

SCHEMA = "doc_id long, source string, lang string, theme string, size long"
TARGETS = {
    "source": {"web": 1, "books": 1, "": 2},
    "lang": {"en": 0.6, "fr": 0.4},
    "theme": TemperatureSampling(0),
}


def make_cell_rows(token_counts: np.ndarray) -> list[tuple]:
    cells = itertools.product(["web", "books", None], ["en", "fr"], ["art", "law"])
    return [
        (doc_id, *cell, size)
        for doc_id, (cell, size) in enumerate(zip(cells, token_counts.ravel().tolist()))
    ]


def compute_raking_rates(
    token_counts: np.ndarray, token_budget: float, n_iterations: int
) -> np.ndarray:
    fitted = token_counts.astype(float)
    for axis, target_shares in [
        *enumerate([[0.25, 0.25, 0.5], [0.6, 0.4], [0.5, 0.5]])
    ] * n_iterations:
        marginals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= token_budget * np.reshape(target_shares, marginals.shape) / marginals
    return fitted / token_counts


def test_probabilities_match_iterative_proportional_fitting(spark):
    token_counts = np.random.default_rng(0).integers(100, 1000, (3, 2, 2))
    docs = create_corpus_df(spark, make_cell_rows(token_counts), SCHEMA)
    mixture = Mixture.fit(docs, TARGETS, col("size"), token_share=0.1, tolerance=1e-9)
    expected = enumerate(
        compute_raking_rates(token_counts, 0.1 * token_counts.sum(), 100)
        .ravel()
        .tolist()
    )
    assert_rows_equal(
        mixture.assign(docs).select("doc_id", "probability"), expected, 1e-7
    )


def test_distributed_raking_matches_single_task_result(spark):
    docs = create_corpus_df(spark, make_cell_rows(np.arange(1, 13) * 10), SCHEMA)

    def compute_probabilities():
        return (
            Mixture.fit(docs, {"source": TemperatureSampling(0.5)}, col("size"))
            .assign(docs)
            .select("doc_id", "probability")
        )

    single_task_rows = compute_probabilities().collect()
    with session_settings(spark, {MAX_GROUP_ROWS: 2}):
        assert_rows_equal(compute_probabilities(), single_task_rows)


def test_sample_meets_targets_when_cell_probability_is_capped(spark):
    sizes = {
        ("web", "en"): 9000,
        ("web", "fr"): 2500,
        ("books", "en"): 3000,
        ("books", "fr"): 500,
    }
    cells = [cell for cell, size in sizes.items() for _ in range(size)]
    docs = create_corpus_df(
        spark, [(doc_id, *cell, None, 1) for doc_id, cell in enumerate(cells)], SCHEMA
    )
    mixture = Mixture.fit(
        docs,
        dict.fromkeys(["source", "lang"], TemperatureSampling(0)),
        col("size"),
        token_share=1 / 3,
    )
    assignments = (
        mixture.assign(docs)
        .select("source", "lang", "probability", "selected")
        .toPandas()
    )
    assert assignments["probability"].max() == 1
    for column in ("source", "lang"):
        assert np.allclose(
            assignments.groupby(column)["probability"].sum(), 2500, rtol=1e-3
        )
        assert np.allclose(
            assignments.groupby(column)["selected"].sum(), 2500, rtol=0.04
        )


def test_warns_when_targets_exceed_available_tokens(spark, caplog):
    rows = [
        (1, "web", None, None, 90),
        (None, "books", None, None, 10),
        (3, "spam", None, None, 100),
    ]
    docs = create_corpus_df(
        spark,
        [*rows, (4, "web", None, None, None), (5, "void", None, None, -3)],
        SCHEMA,
    )
    with caplog.at_level(logging.WARNING, "modelyard"):
        mixture = Mixture.fit(
            docs,
            {"source": {"web": 1, "books": 1, "void": 1, "absent": 1}},
            col("size"),
        )
    assert "cannot meet" in caplog.text
    assert close(mixture.error, 0.4)
    expected = [(1, 5 / 9), (None, 1.0), (3, 0.0), (4, 5 / 9), (5, 0.0)]
    assert_rows_equal(mixture.assign(docs).select("doc_id", "probability"), expected)


def test_counts_words_and_assigns_topic_by_most_frequent_long_word(spark):
    rows = make_rows_with_edge_cases(
        [f"harbour {generate_text(seed, 9)} harbour, harbour" for seed in range(6)]
        + [generate_text("long", 50_000)]
    )
    actual = (
        create_corpus_df(spark, rows)
        .select("text", word_count(), keyword_topic(1000))
        .collect()
    )
    topics = {text: topic for text, _, topic in actual}
    assert all(count == len(split_words(text)) for text, count, _ in actual)
    assert len({topics[text] for _, text in rows[:6]}) == 1
    assert topics[rows[6][1]] not in (None, topics[rows[0][1]])
    assert topics[None] is topics["a"] is None
