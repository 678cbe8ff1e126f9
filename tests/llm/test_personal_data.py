"""Test PII detection against reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from modelyard.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)
from modelyard.llm.spans import summarise_spans
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_rows_with_edge_cases,
    create_corpus_df,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def is_address(value: str) -> bool:
    return all(float(octet) <= 255 for octet in value.split("."))


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_span_summary(text: str) -> tuple:
    spans_by_kind = {
        kind: [
            match.span() for match in re.finditer(pattern, text) if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    }
    spans = sorted(
        ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
        key=lambda span: span[1],
    )
    serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialised.encode()).hexdigest(),
    )


def test_base_kinds_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        ".1",
        ".0255",
        "256",
        "+1",
        "4111",
        "0000",
        " ",
        "-",
        "(",
        "😀",
        "٣",
        "x",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=400)) for _ in range(150)]
    rows = make_rows_with_edge_cases(
        [*texts, "é a@b.c 10.0.0.1;" * 3000, "a@b.c_d@e.f", "0" * 30 + "1.2.3.4"]
    )
    expected = [(doc_id, *expected_span_summary(text or "")) for doc_id, text in rows]
    assert all(
        sum(row[col_index] for row in expected) > 5 for col_index in (1, 2, 3, 4)
    )
    assert_rows_equal(
        summarise_spans(
            find_personal_data(create_corpus_df(spark, rows)), BASE_KINDS
        ).drop("spans"),
        expected,
    )


def test_long_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "1 " * 200_000,
        "7" * 400_000,
        "a" * 400_000 + " @",
        "+1" + "(" * 400_000,
        "a@b" + ".c" * 200_000,
    ]
    result_df = find_personal_data(create_corpus_df(spark, enumerate(texts))).select(
        "doc_id", "spans.end"
    )
    assert_rows_equal(result_df, [(0, []), (1, []), (2, []), (3, []), (4, [400_003])])


def test_validates_checksums_and_scores_by_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "my SSN: 219-09-9999": [("ssn", 0.7)],
        "part 219-09-9999": [],
        "my SSN: 666-09-9999": [],
        "Visa 4111 1111 1111 1111": [("card", 1.0)],
        "order 4111 1111 1111 1111": [("card", 0.4)],
        "4111111111111111 4111111111111112": [("card_number", 0.6)],
        "(017) 555-0113 is the fax": [("phone_number", 0.8)],
        "serial 017-555-0113": [],
    }
    spans_by_doc = dict(
        find_personal_data(create_corpus_df(spark, enumerate(expected))).collect()
    )
    assert {
        text: [(span.kind, span.score) for span in spans_by_doc[i]]
        for i, text in enumerate(expected)
    } == expected


def test_redaction_replaces_only_detected_spans(spark):
    expected = {
        "﻿😀 a@b.org﻿, é 10.0.0.1": "﻿😀 [EMAIL]﻿, é [IP]",
        "x+123456789.1.2.3y@b.org!": "[EMAIL]!",
        "+1 (017) 555-0113 4111111111111111": "[PHONE_NUMBER] [CARD_NUMBER]",
        "é a@b.c;" * 1000: "é [EMAIL];" * 1000,
        **dict(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)),
    }
    docs_df = create_corpus_df(spark, enumerate(expected))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"), enumerate(expected.values())
    )
