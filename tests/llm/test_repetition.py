"""Test repetition metrics against brute-force n-gram counts in plain Python."""

from collections import Counter

from modelyard.llm.repetition import RepetitionThresholds, evaluate_repetition
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_rows_with_edge_cases,
    generate_text,
    create_corpus_df,
    split_words,
)


def expected_repetition_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_chars = sum(map(len, words))
    duplicate_lines = Counter(lines) - Counter(set(lines))
    shares = [
        sum(
            count * len("".join(split_words(line)))
            for line, count in duplicate_lines.items()
        )
    ]
    for n in range(2, 11):
        ngrams = list(zip(*(words[i:] for i in range(n))))
        counts, first_index = Counter(ngrams), {
            ngram: i for i, ngram in reversed(list(enumerate(ngrams)))
        }
        if n == 3:
            n_repeated_words = len(
                {
                    i + offset
                    for i, ngram in enumerate(ngrams)
                    if counts[ngram] > 1
                    for offset in range(n)
                }
            )
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if first_index[ngram] < i
            for offset in range(n)
        }
        top_ngram_chars = max(
            ((count - 1) * len("".join(ngram)) for ngram, count in counts.items()),
            default=0,
        )
        shares.append(
            top_ngram_chars
            if n < 5
            else sum(len(words[i]) for i in duplicate_positions)
        )
    shares = [min(share / max(n_chars, 1), 1.0) for share in shares]
    broken_rules = ",".join(
        name
        for (name, limit), share in zip(RepetitionThresholds().limits.items(), shares)
        if share > limit
    )
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    filter_result = base_failed, not (base_failed or broken_rules), broken_rules
    return (
        len(words),
        n_chars,
        n_symbols,
        duplicate_lines.total(),
        n_repeated_words,
        *filter_result,
        *shares,
    )


def test_metrics_match_brute_force_counts(spark):
    texts = [
        generate_text(seed, 10 + 9 * seed, ["a", "é\n", "#b "][: 2 + seed % 2])
        for seed in range(20)
    ]
    rows = make_rows_with_edge_cases(
        [
            *texts,
            generate_text("long", 30_000),
            "same " * 70,
            "<a> | & $ % *\n \n \n<a> | & $ % *",
        ]
    )
    assert_rows_equal(
        evaluate_repetition(create_corpus_df(spark, rows)),
        [(doc_id, *expected_repetition_metrics(text)) for doc_id, text in rows],
    )


def test_filter_results_at_threshold_boundaries(spark):
    def make_text(n_unique: int, n_repeated: int) -> str:
        passage = [f"p{i:03}" for i in range(n_repeated)]
        return " ".join([*passage, *(f"u{i:03}" for i in range(n_unique)), *passage])

    texts = [
        make_text(49, 0),
        make_text(50, 0),
        make_text(80, 10),
        make_text(78, 11),
        make_text(50, 25),
        make_text(48, 26),
    ]
    results = (
        evaluate_repetition(create_corpus_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in results] == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert [row.kept for row in results] == [False, True, True, False, False, False]
    assert results[3].broken_rules == "dup_10gram_share"
