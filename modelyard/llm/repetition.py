"""Repetition quality filters based on the fraction of each document made up of duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, array_join, col, size, when

from modelyard.llm.arrays import combine_hashes, coverage_mask, count_occurrences
from modelyard.llm.batches import Columns, map_texts
from modelyard.llm.text import RollingHash, Tokens

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maximum character fractions by n-gram length, from Rae et al. (2021).
TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
DUPLICATE_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for the repetition filter. Character fractions count only word characters and exclude first occurrences."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_duplicate_line_share: float = 0.2
    max_top_ngram_shares: Mapping[int, float] = field(
        default_factory=TOP_NGRAM_LIMITS.copy
    )
    max_duplicate_ngram_shares: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_LIMITS.copy
    )

    @property
    def limits(self) -> dict[str, float]:
        """Mapping from each character fraction column to its upper limit."""
        return {
            "dup_line_share": self.max_duplicate_line_share,
            **{
                f"top_{n}gram_share": limit
                for n, limit in self.max_top_ngram_shares.items()
            },
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.max_duplicate_ngram_shares.items()
            },
        }


def evaluate_repetition(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics and a pass/fail flag for each row, in a single pass without a shuffle.

    ``n_repeat_words`` counts words in trigrams that occur at least twice. ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line. ``base_failed`` flags documents with too few words or too many repeated words.
    ``dup_<n>gram_share`` is the fraction of characters in repeats of any n-gram. ``top_<n>gram_share`` is the
    fraction in repeats of the n-gram that covers the most characters, counting overlaps once per occurrence.
    ``broken_rules`` lists the fractions that exceed their limits, and ``kept`` is true if all checks pass.
    Null or empty text scores zero on every metric and fails the minimum word count.
    """
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in thresholds.limits),
        ]
    )
    metrics_df = map_texts(
        docs, lambda texts: _compute_repetition_metrics(texts, thresholds), schema
    )
    too_repetitive = 100 * col(
        "n_repeat_words"
    ) > thresholds.max_repeat_word_percent * col("n_words")
    base_failed = (col("n_words") < thresholds.min_words) | too_repetitive
    violations = array_compact(
        array(
            *(
                when(col(name) > limit, name)
                for name, limit in thresholds.limits.items()
            )
        )
    )
    return metrics_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (size(violations) == 0)).alias("kept"),
        array_join(violations, ",").alias("broken_rules"),
        *thresholds.limits,
    )


def _find_repeated_ngrams(
    words: Tokens, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, counts, is_first)`` for the n-grams repeated within a document, for each length ``n``.

    A repeated n-gram must begin with a shorter repeated n-gram, so each length prunes the candidates for the next.
    """
    rolling_hash = RollingHash(words.hashes())
    starts = np.arange(len(words))
    for n in sorted(lengths):
        starts = starts[words.remaining[starts] >= n]
        counts, is_first = count_occurrences(
            combine_hashes(rolling_hash.windows(starts, n), words.owners[starts])
        )
        starts = starts[is_repeated := counts > 1]
        yield n, starts, counts[is_repeated], is_first[is_repeated]


def _compute_repetition_metrics(
    texts: pa.Array, thresholds: RepetitionThresholds
) -> Columns:
    words = Tokens.words(texts)
    lines = Tokens.lines(texts)
    word_lengths = words.characters()
    word_chars = words.per_text(word_lengths)

    def char_fraction(word_mask: np.ndarray) -> np.ndarray:
        return words.per_text(word_lengths * word_mask) / np.maximum(word_chars, 1)

    words_per_line = lines.count_inside(words.starts)
    _, is_first_occurrence = count_occurrences(
        combine_hashes(lines.hashes(), lines.owners)
    )
    columns = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.per_text(
            words.count_inside(np.flatnonzero(IS_SYMBOL[words.data]))
        ),
        "n_dup_lines": lines.per_text(~is_first_occurrence & (words_per_line > 0)),
        "dup_line_share": char_fraction(
            np.repeat(~is_first_occurrence, words_per_line)
        ),
    }
    ngram_lengths = {
        REPEAT_WINDOW,
        *thresholds.max_top_ngram_shares,
        *thresholds.max_duplicate_ngram_shares,
    }
    for n, starts, counts, is_first in _find_repeated_ngrams(words, ngram_lengths):
        if n == REPEAT_WINDOW:
            columns["n_repeat_words"] = words.per_text(
                coverage_mask(starts, starts + n, len(words))
            )
        if n in thresholds.max_top_ngram_shares:
            first_starts, max_repeat_chars = starts[is_first], np.zeros(
                len(texts), np.int64
            )
            repeat_chars = (counts[is_first] - 1) * sum(
                word_lengths[first_starts + offset] for offset in range(n)
            )
            np.maximum.at(max_repeat_chars, words.owners[first_starts], repeat_chars)
            columns[f"top_{n}gram_share"] = np.minimum(
                max_repeat_chars / np.maximum(word_chars, 1), 1
            )
        if n in thresholds.max_duplicate_ngram_shares:
            duplicate_starts = starts[~is_first]
            columns[f"dup_{n}gram_share"] = char_fraction(
                coverage_mask(duplicate_starts, duplicate_starts + n, len(words))
            )
    return columns
