"""Test passage deduplication against brute-force window counts, and the consistency of its recompression anchors."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from modelyard.llm.arrays import mix_hash
from modelyard.llm.recompression import select_anchors
from modelyard.llm.substrings import remove_repeated_passages
from modelyard.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.compare import assert_rows_equal
from tests.conftest import session_settings
from tests.llm.corpus import (
    make_rows_with_edge_cases,
    generate_text,
    create_corpus_df,
    split_words,
)


def expected_deduplicated_rows(rows: list[tuple], window: int) -> list[tuple]:
    doc_words = [split_words(text) for _, text in rows]
    doc_passages = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(passage for passages in doc_passages for passage in passages)
    expected = []
    for (doc_id, _), words, passages in zip(rows, doc_words, doc_passages):
        removed_positions = {
            i + offset
            for i, passage in enumerate(passages)
            if counts[passage] > 1
            for offset in range(window)
        }
        remaining_words = (
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return expected


def generate_sequence_with_repeats(
    rng: random.Random, vocab_size: int, n_segments: int
) -> list[int]:
    """Generate a token sequence from random segments, periodic segments and copies of earlier subsequences."""
    words = []
    for _ in range(n_segments):
        start = rng.randint(0, len(words))
        random_segment = rng.choices(range(vocab_size), k=rng.randint(1, 40))
        periodic_segment = random_segment[: rng.randint(1, 5)] * rng.randint(2, 20)
        words += rng.choice(
            [
                random_segment,
                periodic_segment,
                words[start : start + rng.randint(1, 70)],
            ]
        )
    return words


@pytest.mark.parametrize("window", [1, 2, 7, 35])
@pytest.mark.parametrize("letters", [1, 2, 5, 1000])
def test_equal_windows_share_anchor_hash_at_distinct_positions(window, letters):
    rng = random.Random(0)
    for n_segments in (0, 1, 2, 3, 5, 300):
        words = generate_sequence_with_repeats(rng, letters, n_segments)
        hashes, positions = select_anchors(mix_hash(np.array(words)), window)
        starts_by_window = defaultdict(list)
        for i in range(len(words) - window + 1):
            starts_by_window[tuple(words[i : i + window])].append(i)
        assert all(
            len(set(hashes[starts])) == 1 and len(set(positions[starts])) == len(starts)
            for starts in starts_by_window.values()
        )


def test_anchors_are_sparse_and_rarely_collide():
    hashes, positions = select_anchors(
        mix_hash(np.random.default_rng(0).zipf(1.3, 100_000)), 35
    )
    assert len(set(positions)) < 100_000 / 7
    assert len(set(hashes)) > 0.98 * len(set(positions))


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        pytest.param(35, {}, id="usual"),
        pytest.param(
            6, {MAX_GROUP_ROWS: 30, MAX_BROADCAST_BYTES: 0}, id="no broadcast"
        ),
        pytest.param(
            9,
            {MAX_GROUP_ROWS: 2, "spark.sql.execution.arrow.maxRecordsPerBatch": 3},
            id="hot passages",
        ),
    ],
)
def test_passage_removal_matches_brute_force(spark, window, settings):
    rng = random.Random(window)
    source_words = generate_text("long", 20_000).split()
    excerpts = (
        source_words[100 * size : 100 * size + size]
        for size in range(window - 2, window + 3)
    )
    texts = [
        " ".join(source_words),
        *(
            f"{generate_text(excerpt, 20)}\n{'  '.join(excerpt)}\tÉ😀"
            for excerpt in excerpts
        ),
    ]
    words = [f"w{word}" for word in generate_sequence_with_repeats(rng, 300, 400)]
    texts += [" ".join(words[i : i + 150]) for i in range(0, len(words), 150)]
    rows = (
        make_rows_with_edge_cases([*texts, "a " * window, "b " * (window + 1)])
        + [(-1, generate_text("hot", 40))] * 100
    )
    with session_settings(spark, settings):
        assert_rows_equal(
            remove_repeated_passages(create_corpus_df(spark, rows), window),
            expected_deduplicated_rows(rows, window),
        )
