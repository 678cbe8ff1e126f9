"""Tests for retrieval against exhaustive scoring, and for detection of injected synthetic benchmark items."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from modelyard.llm.arrays import Ragged, sizes_to_offsets
from modelyard.llm.bm25 import Bm25Index
from modelyard.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
    split_benchmark_items,
)
from modelyard.operators.reshape import create_small_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_rows_with_edge_cases, generate_text, create_corpus_df

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) for _ in range(150)]
    queries = [rng.zipf(1.3, size) for size in range(60)] + entries[::7]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    expected = []
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (
            0.25 + 0.75 * len(entry) / np.mean(list(map(len, entries)))
        )
        weights = {
            term: math.log(1 + (150 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        scores = (
            sum(weights.get(term, 0) for term in set(query)) / sum(weights.values())
            for query in queries
        )
        expected += [
            (query_id, entry_id, float(score))
            for query_id, score in enumerate(scores)
            if round(score, 9) >= threshold
        ]
    index = Bm25Index.build(
        Ragged(np.concatenate(entries), sizes_to_offsets(list(map(len, entries))))
    )
    sizes = np.array(list(map(len, queries)))
    hits = index.search(
        np.concatenate(queries), sizes_to_offsets(sizes)[:-1], sizes, threshold
    )
    assert len(expected) >= 22
    assert_rows_equal(zip(*(column.tolist() for column in hits)), expected)


@pytest.mark.parametrize(
    "rules",
    [ContaminationRules(), ContaminationRules(shard_bytes=3000)],
    ids=["one index", "shards"],
)
def test_detects_injected_items_at_any_position(spark, rules):
    items = [
        (i, generate_text(("question", i), 25), generate_text(("answer", i), 8))
        for i in range(12)
    ]
    items += [
        (12, generate_text("essay", 300), None),
        (13, "yes", None),
        (14, None, None),
        items[0],
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items[:12]]
    texts = [
        f"{generate_text(i, 23 * i)} {item_texts[i]} {generate_text(-i, 40 * (i % 2))}"
        for i in range(12)
    ]
    expected = [(i, [i], 1.0, 1.0) for i in range(12)]
    contaminated_cases = {
        f"{generate_text('long', 30_000)} {item_texts[3].upper().replace(' ', '—')} {item_texts[1]}": (
            [1, 3],
            1.0,
            1.0,
        ),
        items[4][1]: ([4], 1.0, 0.0),
        " ".join(
            "changed" if i == 10 else word
            for i, word in enumerate(item_texts[5].split())
        ): ([5], 0.96, 1.0),
        items[12][1]: ([12], 1.0, None),
    }
    expected += [
        (i, *values) for i, values in enumerate(contaminated_cases.values(), start=12)
    ]
    clean_texts = [
        " ".join(sorted(item_texts[6].split())),
        " ".join(item_texts[7].split()[:6]),
        "yes",
        generate_text("clean", 5000),
    ]
    rows = make_rows_with_edge_cases([*texts, *contaminated_cases, *clean_texts]) + [
        (None, item_texts[2]),
        (10_000, item_texts[2]),
    ]
    expected += [(None, [2], 1.0, 1.0), (10_000, [2], 1.0, 1.0)]

    docs = create_corpus_df(spark, rows)
    benchmark = create_small_table(spark, items, ITEMS_SCHEMA)
    flags = flag_contaminated(docs, benchmark, rules).drop("score").collect()
    assert len(flags) == len(rows)
    assert_rows_equal(
        [(row[0], *row[2:]) for row in flags if row.contaminated], expected
    )
    clean_df = drop_contaminated(docs, benchmark, rules)
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), rows[16:-2])


def test_flags_short_question_or_answer_without_rest_of_item(spark):
    items = [
        (0, generate_text("question", 15), generate_text("long answer", 45)),
        (1, generate_text("long question", 45), generate_text("answer", 15)),
    ]
    excerpts = [items[0][1], items[1][2], " ".join(items[0][1].split()[:9])]
    docs = create_corpus_df(
        spark, [(i, f"before {excerpt} after") for i, excerpt in enumerate(excerpts)]
    )
    benchmark = create_small_table(spark, items, ITEMS_SCHEMA)
    flags = flag_contaminated(docs, benchmark).drop("score")
    assert_rows_equal(
        flags,
        [
            (0, True, [0], 1.0, 0.0),
            (1, True, [1], 0.0, 1.0),
            (2, False, [], None, None),
        ],
    )
    assert_rows_equal(drop_contaminated(docs, benchmark).select("doc_id"), [(2,)])


def overlaps_if_leaked(
    doc_words: list[str],
    question: list[str],
    answer: list[str],
    rules: ContaminationRules,
) -> list | None:
    item_words, n = question + answer, rules.ngram
    doc_ngrams = {tuple(doc_words[i : i + n]) for i in range(len(doc_words) - n + 1)}
    matched_positions = {
        i + offset
        for i in range(len(item_words))
        if tuple(item_words[i : i + n]) in doc_ngrams
        for offset in range(n)
    }
    spans = range(len(question)), range(len(question), len(item_words))
    overlaps = [
        len(matched_positions.intersection(span)) / len(span) if span else None
        for span in spans
    ]
    has_enough_words = matched_positions and len(matched_positions) >= min(
        rules.min_words, len(item_words)
    )
    return (
        overlaps
        if has_enough_words
        and max(overlap or 0 for overlap in overlaps) >= rules.min_overlap
        else None
    )


@pytest.mark.parametrize(
    "rules",
    [
        ContaminationRules(),
        ContaminationRules(ngram=3, min_overlap=0.3, min_words=6, shard_bytes=9000),
    ],
)
def test_find_contamination_matches_brute_force(spark, rules):
    rng = random.Random(0)
    sizes = (0, 1, 3, 8, 24, 150)
    items = [
        (generate_text((a, b, "q"), a).split(), generate_text((a, b, "a"), b).split())
        for a in sizes
        for b in sizes
    ]
    # Terms shared by many items, or repeated within one item, get the lowest BM25 weight.
    items += [
        (
            f"{generate_text('stem', 12)} {generate_text(i, 12)}".split(),
            generate_text(-i, 40).split(),
        )
        for i in range(1, 9)
    ]
    items += [(["again"] * 20 + generate_text("rest", 20).split(), ["yes"])]
    texts = [["again"] * 4, generate_text("stem", 12).split()]
    for question, answer in items:
        words = question + answer
        texts += [
            words,
            question,
            answer,
            words[-10:],
            words[:10],
            question[: len(question) // 2],
        ]
        for gap in (1, 1, 1, 130):
            starts = [
                i for i in range(0, len(words), rules.ngram) if rng.random() < 0.55
            ]
            texts.append(
                [
                    word
                    for i in starts
                    for word in words[i : i + rules.ngram] + ["filler"] * gap
                ]
            )
    expected = [
        (doc_id, item_id, *overlaps)
        for doc_id, text in enumerate(texts)
        for item_id, parts in enumerate(items)
        if (overlaps := overlaps_if_leaked(text, *parts, rules))
    ]
    benchmark = create_small_table(
        spark,
        [(i, *map(" ".join, parts)) for i, parts in enumerate(items)],
        ITEMS_SCHEMA,
    )
    matches = find_contamination(
        create_corpus_df(spark, enumerate(map(" ".join, texts))), benchmark, rules
    )
    assert len(expected) > 200
    assert_rows_equal(
        matches.select(
            "row_key.doc_id", "item_id", "question_overlap", "answer_overlap"
        ),
        expected,
    )


def test_empty_benchmark_flags_no_documents(spark):
    flags = flag_contaminated(
        create_corpus_df(spark, [(1, "some text")]),
        create_small_table(spark, [], ITEMS_SCHEMA),
    )
    assert_rows_equal(flags, [(1, False, [], None, None, None)])


def test_items_are_split_into_question_and_answer(spark):
    qa_pairs = [
        ("Why? So. ", "Answer: A. B."),
        ("One.\nTwo?", " Yes. No."),
        ("One. Two.", " Three."),
        ("Alone.", ""),
    ]
    benchmark = create_small_table(
        spark,
        [*enumerate(map("".join, qa_pairs)), (None, None)],
        "item_id long, text string",
    )
    assert_rows_equal(
        split_benchmark_items(benchmark),
        [*((i, *pair) for i, pair in enumerate(qa_pairs)), (None, "", "")],
    )
