"""Detect benchmark contamination by querying a BM25 n-gram index with each training text and verifying the hits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    substr,
    xxhash64,
)

from modelyard.llm.arrays import (
    Ragged,
    coverage_mask,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from modelyard.llm.batches import Columns, flat_map_texts, row_key, sanitised_text
from modelyard.llm.bm25 import SCORE_TOLERANCE, Bm25Index
from modelyard.llm.text import RollingHash, Tokens
from modelyard.operators.joins import lookup_join
from modelyard.operators.reshape import union_all
from modelyard.sources.scratch import Stored, materialize

# In order of precedence, the question ends before "answer:", at the last question mark, or before the last sentence.
QUESTION_PATTERN = r"(?is)^(?:.*(?=\banswer\s*:)|.*\?|.*[.!](?=\s++\S)|.*)"

CONTAMINATION_COLUMNS = ("item_id", "score", "question_overlap", "answer_overlap")
CONTAMINATION_SCHEMA = (
    "item_id long, score double, question_overlap double, answer_overlap double"
)

WHOLE, QUESTION, ANSWER = ENTRY_KINDS = range(3)


@dataclass(frozen=True)
class ContaminationRules:
    """Criteria for deciding whether a text is contaminated by a benchmark item. Case and punctuation are ignored.

    A word of an item is matched if it is part of an n-gram of length ``ngram`` that occurs anywhere in the text.
    Contamination requires matching at least ``min_overlap`` of the question or the answer, and at least ``min_words``
    words overall (every word, if the item is shorter). Retrieval thresholds are derived from these rules, so
    retrieval saves work without changing the results.
    """

    ngram: int = 4
    min_overlap: float = 0.5
    min_words: int = 10
    shard_bytes: int = 2**23


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text``, returning ``item_id``, ``question`` and ``answer``."""
    question = regexp_extract(sanitised_text(), QUESTION_PATTERN, 0)
    answer = substr(sanitised_text(), length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Return one row per document and matched item, with the document's ``row_key`` and ``CONTAMINATION_COLUMNS``.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. A null question or answer is treated as
    empty and has a null overlap; items shorter than one n-gram never match. The index is shipped in the task closure,
    so the corpus is never shuffled. A benchmark larger than ``shard_bytes`` is hash-partitioned into shards of about
    that size. Each shard takes one pass over the corpus, and its matches are materialized before the next shard is
    indexed, so memory usage does not grow with the benchmark.
    """
    keyed_df = docs.select(row_key().alias("row_key"), "text")
    empty_df = docs.sparkSession.createDataFrame(
        [], f"row_key {dict(keyed_df.dtypes)['row_key']}, {CONTAMINATION_SCHEMA}"
    )
    shard_dfs = (
        flat_map_texts(keyed_df, shard.leaks, CONTAMINATION_SCHEMA, carry=["row_key"])
        for shard in _build_shards(items, rules)
    )
    match_dfs = [materialize(shard_df) for shard_df in shard_dfs]
    return union_all(match_dfs) if match_dfs else empty_df


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and the maximum score and overlaps for each row.

    Uncontaminated rows have empty ``item_ids`` and null metrics. Null and empty texts are never contaminated.
    """
    grouped_matches = find_contamination(docs, items, rules).groupBy("row_key")
    max_metrics = (F.max(name).alias(name) for name in CONTAMINATION_COLUMNS[1:])
    summary_df = grouped_matches.agg(
        sort_array(collect_set("item_id")).alias("item_ids"), *max_metrics
    )
    return lookup_join(
        docs.select("doc_id", row_key().alias("row_key")), summary_df, ["row_key"]
    ).select(
        "doc_id",
        col("score").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *CONTAMINATION_COLUMNS[1:],
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all columns."""
    contaminated_keys = Stored.write(
        find_contamination(docs, items, rules).select("row_key").distinct()
    ).for_join()
    return docs.join(
        contaminated_keys, row_key() == contaminated_keys["row_key"], "left_anti"
    )


def _build_shards(items: DataFrame, rules: ContaminationRules) -> Iterator["_Shard"]:
    text_columns = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("question", "answer")
    )
    items = items.select(col("item_id").cast("long"), *text_columns).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("question") + octet_length("answer"))).first()[0]
        or 0
    )
    n_shards = -(-total_bytes // rules.shard_bytes)
    for shard_id in range(n_shards):
        shard_table = items.where(
            pmod(xxhash64(*items.columns), lit(n_shards)) == shard_id
        ).toArrow()
        if shard := _Shard.build(
            *(column.combine_chunks() for column in shard_table.columns), rules
        ):
            yield shard


@dataclass(frozen=True)
class _Shard:
    """A benchmark shard: its items' n-grams (question, then answer) and a BM25 index over them.

    Each item has three index entries: full text, question and answer. An entry contains every n-gram that overlaps
    one of its words, so even a single-word question or answer is retrievable. An n-gram matches at most ``ngram``
    words, which gives the minimum number of n-grams needed for contamination. The entry's threshold is the lowest
    score that this many n-grams can produce.
    """

    rules: ContaminationRules
    item_ids: pa.Array
    ngrams: Ragged
    question_sizes: np.ndarray
    index: Bm25Index
    thresholds: np.ndarray

    @classmethod
    def build(
        cls,
        item_ids: pa.Array,
        questions: pa.Array,
        answers: pa.Array,
        rules: ContaminationRules,
    ) -> "_Shard | None":
        """Build a shard, or return None if no item is long enough to contain an n-gram."""
        terms = Tokens.terms(
            pc.binary_join_element_wise(
                questions, answers, pa.scalar(" ", questions.type)
            )
        )
        ngrams = _hash_ngrams(terms, rules.ngram)
        question_sizes = Tokens.terms(questions).counts
        if not len(ngrams.values):
            return None
        item_idx, kinds = np.divmod(
            np.arange(len(ngrams) * len(ENTRY_KINDS)), len(ENTRY_KINDS)
        )
        word_starts = np.where(kinds == ANSWER, question_sizes[item_idx], 0)
        word_ends = np.where(
            kinds == QUESTION, question_sizes[item_idx], terms.counts[item_idx]
        )
        ngram_starts = np.maximum(word_starts - rules.ngram + 1, 0)
        n_words = word_ends - word_starts
        sizes = np.where(
            n_words > 0, np.minimum(word_ends, ngrams.sizes[item_idx]) - ngram_starts, 0
        )
        entries = Ragged(
            ngrams.values[
                concat_ranges(ngrams.offsets[item_idx] + ngram_starts, sizes)
            ],
            sizes_to_offsets(sizes),
        )
        index = Bm25Index.build(entries)
        required_words = np.where(
            kinds == WHOLE,
            np.minimum(rules.min_words, n_words),
            rules.min_overlap * n_words,
        )
        thresholds = index.least_scores(
            entries, np.ceil(required_words / rules.ngram - SCORE_TOLERANCE)
        )
        return cls(rules, item_ids, ngrams, question_sizes, index, thresholds)

    def leaks(self, texts: pa.Array) -> tuple[np.ndarray, Columns]:
        """Retrieve candidate items for each text and return the verified matches.

        An item is a candidate if the text retrieves its full-text entry and at least one of its question and answer.
        """
        ngrams = _hash_ngrams(Tokens.terms(texts), self.rules.ngram)
        rows, entry_ids, scores = self.index.search(
            ngrams.values, ngrams.offsets[:-1], ngrams.sizes, self.thresholds
        )
        item_idx, kinds = np.divmod(entry_ids, len(ENTRY_KINDS))
        ngrams_by_row = {
            row: np.unique(ngrams.values[ngrams.offsets[row] : ngrams.offsets[row + 1]])
            for row in np.unique(rows)
        }

        order, matches = np.lexsort((entry_ids, rows)), []
        starts, sizes = find_runs(rows[order], item_idx[order])
        is_candidate = (kinds[order[starts]] == WHOLE) & (sizes > 1)
        for start, size in zip(starts[is_candidate], sizes[is_candidate]):
            hits = order[start : start + size]
            if overlaps := self._verify(
                item_idx[hits[0]], ngrams_by_row[rows[hits[0]]]
            ):
                matches.append((hits[0], scores[hits].max(), *overlaps))
        verified_hits = np.array([hit for hit, *_ in matches], int)
        metrics = {
            name: [match[i] for match in matches]
            for i, name in enumerate(CONTAMINATION_COLUMNS[1:], 1)
        }
        return rows[verified_hits], {
            "item_id": self.item_ids.take(item_idx[verified_hits]),
            **metrics,
        }

    def _verify(
        self, item_idx: int, text_ngrams: np.ndarray
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios, or None if the text is not contaminated by the item.

        ``text_ngrams`` must be sorted.
        """
        rules = self.rules
        item_ngrams = self.ngrams.values[
            self.ngrams.offsets[item_idx] : self.ngrams.offsets[item_idx + 1]
        ]
        match_starts = np.flatnonzero(
            text_ngrams.take(np.searchsorted(text_ngrams, item_ngrams), mode="clip")
            == item_ngrams
        )
        is_matched = coverage_mask(
            match_starts, match_starts + rules.ngram, len(item_ngrams) + rules.ngram - 1
        )
        overlaps = [
            part.mean() if len(part) else None
            for part in np.split(is_matched, [self.question_sizes[item_idx]])
        ]
        has_enough_words = is_matched.sum() >= min(rules.min_words, len(is_matched))
        return (
            overlaps
            if has_enough_words
            and any((overlap or 0) >= rules.min_overlap for overlap in overlaps)
            else None
        )


def _hash_ngrams(terms: Tokens, n: int) -> Ragged:
    sizes = np.maximum(terms.counts - n + 1, 0)
    return Ragged(
        RollingHash(terms.hashes()).windows(
            concat_ranges(terms.offsets[:-1], sizes), n
        ),
        sizes_to_offsets(sizes),
    )
