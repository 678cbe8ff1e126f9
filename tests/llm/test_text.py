"""Test the vectorised text splitting and hashing helpers against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.batches import map_texts
from modelyard.llm.text import RollingHash, Tokens
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_rows_with_edge_cases, create_corpus_df, split_words

property_test_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@property_test_settings
@given(st.lists(st.text("ab \n\0é😀", max_size=40) | st.text(), max_size=6))
def test_word_counts_lengths_and_hashes_match_reference(texts):
    tokens = Tokens.words(pa.array(["cut off", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    assert tokens.characters().tolist() == list(map(len, words))
    assert (
        len(set(zip(words, tokens.hashes())))
        == len(set(words))
        == len(set(tokens.hashes()))
    )
    assert tokens.joined(np.ones(len(words), bool)).to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]


def test_terms_ignore_case_and_punctuation():
    hashes = Tokens.terms(pa.array(["“ÉTÉ”—it's\xa02!", "été it s 2"])).hashes()
    assert hashes[:4].tolist() == hashes[4:].tolist()


@property_test_settings
@given(st.lists(st.sampled_from("ab"), min_size=5, max_size=60))
def test_rolling_hashes_match_iff_windows_are_equal(words):
    starts = np.arange(len(words) - 4)
    hashes = RollingHash(Tokens.words(pa.array([" ".join(words)])).hashes()).windows(
        starts, 5
    )
    windows = [tuple(words[start : start + 5]) for start in starts]
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_map_texts_limits_batch_size_and_preserves_rows(spark):
    rows = make_rows_with_edge_cases(["x" * 30] * 40)

    def measure_batch(texts):
        sizes = [len(text.encode()) for text in texts.to_pylist()]
        return {
            "score": sizes,
            "fits": [sum(sizes[:-1]) < 100 and len(sizes) <= 3] * len(sizes),
        }

    limits = {"piece_bytes": 100, "piece_rows": 3}
    result_df = map_texts(
        create_corpus_df(spark, rows),
        measure_batch,
        "score long, fits boolean",
        carry=["doc_id", "score"],
        **limits
    )
    assert_rows_equal(
        result_df, [(doc_id, len((text or "").encode()), True) for doc_id, text in rows]
    )
