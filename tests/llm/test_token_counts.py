"""Test token counts against the Hugging Face tokenizers library, using the same vocabulary file."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm.queries import TOKENIZER_FILE
from modelyard.llm.token_counts import Vocabulary, count_tokens
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_rows_with_edge_cases, generate_text, create_corpus_df


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary.read(path)


@pytest.fixture(scope="module")
def expected(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_match_reference_for_edge_case_and_long_texts(spark, path, expected):
    special_texts = [
        "<|endoftext|>",
        "a  <|endoftext|><|endoftext|> b <|endoftext|",
        "it's 'S ''ll  \n\n x  ",
    ]
    long_texts = [
        generate_text("long", 30_000),
        generate_text("unbroken", 4000).replace(" ", ""),
        "a" * 9999,
        "=" * 777,
        "0" * 101,
    ]
    rows = make_rows_with_edge_cases(special_texts + long_texts)
    expected_rows = [
        (doc_id, len((text or "").encode()), expected(text)) for doc_id, text in rows
    ]
    assert_rows_equal(count_tokens(create_corpus_df(spark, rows), path), expected_rows)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aeilst' \n\xa0.01"), min_size=1, max_size=8))
def test_counts_match_reference_for_arbitrary_text(vocabulary, expected, texts):
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(expected, texts))


def test_character_classes_match_reference(vocabulary, expected):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x40000, 37),
    ]
    texts = [f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points]
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(expected, texts))


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(path.replace(TOKENIZER_FILE, "word_bpe_49k.json"))
