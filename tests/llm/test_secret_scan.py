"""Test secret spans against reference regular expressions, and password strength against exhaustive segmentation.

All keys and passwords are synthetic.
"""

import hashlib
import random
import re
from functools import cache

import pytest

from modelyard.llm.guessing import (
    SEGMENT_PENALTY,
    PasswordStrengthEstimator,
    brute_force_cost,
    total_log10_guesses,
)
from modelyard.llm.secret_scan import (
    SECRET_PATTERNS,
    get_most_frequent_words,
    find_secrets,
)
from modelyard.llm.spans import summarise_spans
from tests.compare import assert_rows_equal, close
from tests.llm.corpus import make_rows_with_edge_cases, generate_text, create_corpus_df

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def expected_span_summary(text: str) -> tuple:
    matches = {
        "assign": [
            match for match in ASSIGNMENT_PATTERN.finditer(text) if len(match[2]) >= 12
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }
    spans = sorted(
        (
            (match.start(), kind, match.end())
            for kind in matches
            for match in matches[kind]
        ),
        key=lambda s: s[0],
    )
    serialised = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
    return *map(len, matches.values()), hashlib.sha256(serialised.encode()).hexdigest()


def test_secret_patterns_match_reference_regexes(spark):
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "QX7Z42M",
        "0a1b2c3d",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(150)]
    rows = make_rows_with_edge_cases(
        [
            *texts,
            generate_text("long", 100_000) + " token=" + "0a1b2c3d" * 2000,
            "AKIA" + "Q" * 13,
            "f" * 16,
        ]
    )
    expected = [(doc_id, *expected_span_summary(text or "")) for doc_id, text in rows]
    assert all(sum(row[col_index] for row in expected) > 5 for col_index in (1, 2, 3))
    assert_rows_equal(
        summarise_spans(
            find_secrets(create_corpus_df(spark, rows)), list(SECRET_PATTERNS)
        ).drop("spans"),
        expected,
    )


def test_flags_only_strong_passwords_as_credentials(spark):
    strong_password = "v8#Qz!4rT"
    templates = [
        "😀 pwd: {}.",
        "the passphrase is {}",
        "secret => '{}'",
        "db://admin:{}@host",
    ]
    weak_passwords = [
        "Summer2019",
        "qwerty123456",
        "xxxxxxxxxxx",
        "P@ssw0rd",
        "lighthouse",
        "12/31/1999",
    ]
    texts = [
        template.format(value)
        for value in (strong_password, *weak_passwords)
        for template in templates
    ]
    spans_by_doc = dict(
        find_secrets(
            create_corpus_df(spark, enumerate(texts)), ["lighthouse"]
        ).collect()
    )
    for i, text in enumerate(texts):
        assert [text[span.start : span.end] for span in spans_by_doc[i]] == [
            strong_password
        ] * (strong_password in text)


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("Dr4gon", ["word"]),
        ("monkey1987-06-24", ["word", "date"]),
        ("zxcvfr4xkxkxkxk", ["keyboard_walk", "repeat"]),
        ("j%7winter", ["brute_force", "word"]),
        ("", []),
    ],
)
def test_segments_passwords_into_expected_patterns(value, patterns):
    assert [
        segment.pattern for segment in PasswordStrengthEstimator().segment(value)
    ] == patterns


def test_segmentation_has_minimum_cost():
    estimator = PasswordStrengthEstimator(["ass", "word", "sword", "as"])
    rng = random.Random(1)

    @cache
    def find_min_cost(value: str, start: int) -> float:
        candidates = [
            (segment.end, segment.cost)
            for segment in estimator.matches(value)
            if segment.start == start
        ]
        candidates += [
            (end, sum(map(brute_force_cost, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        return min(
            (
                cost + SEGMENT_PENALTY + find_min_cost(value, end)
                for end, cost in candidates
            ),
            default=-SEGMENT_PENALTY,
        )

    for _ in range(100):
        value = "".join(
            rng.choices(
                ["pas", "sword", "19", "99", "asd", "f", "!", "abab", "É", "0101"], k=5
            )
        )
        segments = estimator.segment(value)
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )
        assert close(total_log10_guesses(segments), find_min_cost(value, 0))


def test_dictionary_ranks_words_by_frequency_then_alphabetically(spark):
    docs_df = create_corpus_df(
        spark, enumerate(["Oak, oak elm", "ash ELM fir of", None, "x" * 40])
    )
    assert get_most_frequent_words(docs_df, 3) == ["elm", "oak", "ash"]
