"""Secret scanning: detect keys and passwords by fixed patterns and by hard-to-guess values near credential keywords."""

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from modelyard.llm.batches import Columns, map_texts, sanitised_text
from modelyard.llm.guessing import (
    MAX_SEGMENT_LENGTH,
    PasswordStrengthEstimator,
    total_log10_guesses,
)
from modelyard.sources.scratch import temporary_table

# Maps each kind to (regex, minimum value length). Matches are reported regardless of password strength.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
CREDENTIAL = "credential"

CREDENTIAL_NAMES = "pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|private)[_ -]?key"
# Captures a value after a credential keyword, in an authorization header, or in the userinfo part of a URL.
CREDENTIAL_CONTEXT = re.compile(
    rf"""(?:{CREDENTIAL_NAMES})["']?(?:[ \t]*+(?:=>|:=|[:=])|[ ]is[ :])[ \t]*+"""
    r"""(?:"([^"\n]++)"|'([^'\n]++)'|["']?([^\s"']*[^\s"'.,;)]))"""
    r"|bearer ++([\w.~+/=-]++)"
    r"|://[^\s:/@]++:([^\s/@]++)@",
    re.ASCII | re.IGNORECASE,
)
# Matches every text that could contain a finding. Arrow evaluates this much faster than a Python regex search.
PREFILTER_PATTERN = f"(?i:{CREDENTIAL_NAMES}|bearer )|://[^\\s/@]+@|AKIA|[0-9a-f]{{16}}"

SPAN_SCHEMA = "struct<kind: string, start: int, end: int, log10_guesses: double, patterns: array<string>>"


def get_most_frequent_words(docs: DataFrame, size: int = 30_000) -> list[str]:
    """Return the most frequent words in the corpus for use as an attack dictionary, breaking ties alphabetically."""
    word_pattern = lit(f"(?<![A-Za-z])[A-Za-z]{{3,{MAX_SEGMENT_LENGTH}}}+(?![A-Za-z])")
    words = docs.select(
        explode(regexp_extract_all(sanitised_text(), word_pattern, 0)).alias("word")
    )
    with temporary_table(
        words.groupBy(lower("word").alias("word")).agg(count("*").alias("uses"))
    ) as counts:
        # Compute the frequency cutoff first so that each partition does not have to send its own full top-k list.
        histogram = counts.groupBy("uses").count().orderBy(desc("uses")).take(size)
        running_totals = accumulate(n_words for _, n_words in histogram)
        cutoff = next(
            (
                frequency
                for (frequency, _), n_words in zip(histogram, running_totals)
                if n_words >= size
            ),
            0,
        )
        return [
            row.word
            for row in counts.where(col("uses") >= cutoff)
            .orderBy(desc("uses"), "word")
            .take(size)
        ]


def find_secrets(
    docs: DataFrame, dictionary: Sequence[str] = (), min_log10_guesses: float = 8.0
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for each row, sorted by start offset and then by kind.

    Offsets are in code points and end-exclusive. ``SECRET_PATTERNS`` matches are leftmost and non-overlapping within
    a kind. A value in a credential context adds a ``credential`` span if its minimum-cost segmentation into
    ``dictionary`` words, dates, repeats, keyboard walks and brute force reaches ``min_log10_guesses``, which filters
    out placeholders and prose. These spans also include ``log10_guesses`` and the ``patterns`` of their segments.
    Null or empty text has no spans.
    """
    estimator = PasswordStrengthEstimator(dictionary)

    def scan_text(text: str) -> list[dict]:
        strong_spans = (
            span
            for span in _score_credential_values(text, estimator)
            if span["log10_guesses"] >= min_log10_guesses
        )
        return sorted(
            [*_find_pattern_spans(text), *strong_spans], key=lambda span: span["start"]
        )

    def scan_batch(texts: pa.Array) -> Columns:
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        return {
            "spans": [
                scan_text(texts[i].as_py()) if is_candidate else []
                for i, is_candidate in enumerate(candidate_mask)
            ]
        }

    return map_texts(docs, scan_batch, f"spans array<{SPAN_SCHEMA}>")


def _find_pattern_spans(text: str) -> Iterator[dict]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield {"kind": kind, "start": match.start(), "end": match.end()}


def _score_credential_values(
    text: str, estimator: PasswordStrengthEstimator
) -> Iterator[dict]:
    for match in CREDENTIAL_CONTEXT.finditer(text):
        start, end = match.span(match.lastindex)
        segments = estimator.segment(text[start:end])
        strength = {
            "log10_guesses": total_log10_guesses(segments),
            "patterns": [segment.pattern for segment in segments],
        }
        yield {"kind": CREDENTIAL, "start": start, "end": end, **strength}
