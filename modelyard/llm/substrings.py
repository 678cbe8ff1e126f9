"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Recompression assigns each sliding window of words an anchor, a high-level symbol shared by identical windows.
Adjacent windows usually share an anchor and are grouped into one span, so the first shuffle has far fewer rows than
there are words. When an anchor recurs with the same surrounding words, whole spans are confirmed as duplicates at
once. When the surrounding words differ, as at the edges of a duplicate, a second shuffle compares individual windows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnull, row_number, struct

from modelyard.llm.arrays import (
    Ragged,
    combine_hashes,
    coverage_mask,
    mix_hash,
    count_occurrences,
    find_runs,
)
from modelyard.llm.batches import Columns, flat_map_texts, map_texts, row_key
from modelyard.llm.recompression import select_anchors
from modelyard.llm.text import RollingHash, Tokens
from modelyard.operators.joins import lookup_join
from modelyard.operators.skew import apply_by_group_size
from modelyard.sources.scratch import Stored, materialize, temporary_table

# A span represents a document's windows that start in [start, end). It holds either a classification flag or the
# hashes (key, check) used to classify it. A key with a null check represents several spans with different checksums.
# Each batch emits a key at most once and sets opens_piece on its first keyed row, so counting those flags gives an
# upper bound on the spans per key without a shuffle.
SPAN_SCHEMA = "start int, end int, repeated boolean, suspect boolean, key long, check long, opens_piece boolean"
FLAG_COLUMNS = ("repeated", "suspect")
CLASSIFIED_COLUMNS = ("row_key", "start", "end", *FLAG_COLUMNS)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicated passages and return ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for each row.

    A word is removed if it belongs to ``window`` consecutive words that also occur elsewhere in the input, in the
    same document or another. All occurrences are removed, including the first and those in duplicate rows.
    ``kept_text`` is the remaining words joined by spaces. Passages are compared using two 64-bit hashes. Null or
    empty text has no words, and a document shorter than the window keeps all its words.
    """
    keyed_df = docs.select("doc_id", row_key().alias("row_key"), "text")
    anchor_spans = flat_map_texts(
        keyed_df,
        lambda texts: _build_anchor_spans(texts, window),
        SPAN_SCHEMA,
        carry=["row_key"],
    )
    window_spans = flat_map_texts(
        lookup_join(keyed_df, _classify_spans(anchor_spans), ["row_key"], "inner"),
        lambda *batch: _build_window_spans(*batch, window),
        SPAN_SCHEMA,
        carry=["row_key"],
        given=FLAG_COLUMNS,
    )
    return map_texts(
        lookup_join(keyed_df, _classify_spans(window_spans), ["row_key"]),
        lambda *batch: _remove_repeated_windows(*batch, window),
        "n_words long, n_removed long, kept_text string",
        given=["repeated"],
    )


def _classify_spans(stretches: DataFrame) -> Stored:
    """Classify spans and return their ``starts`` and ``ends`` per ``row_key`` and flag, merging adjacent spans.

    Spans with the same key and checksum are marked ``repeated``. If a key has several checksums, one span per
    checksum is marked ``suspect``, meaning that it needs a window-level comparison.
    """
    agg_exprs = (
        expr(f"sort_array(collect_set((start, end)) FILTER (WHERE {name})) AS {name}")
        for name in FLAG_COLUMNS
    )
    merge_template = """struct(
        filter({0}, (it, at) -> NOT it.start <=> get({0}, at - 1).end).start AS starts,
        filter({0}, (it, at) -> NOT it.end <=> get({0}, at + 1).start).end AS ends) AS {0}"""
    # Materialize the spans, because row order determines which span in a batch represents a shared key.
    with temporary_table(stretches) as spans_df:
        n_batches = spans_df.where("opens_piece").count()
        classified = apply_by_group_size(
            spans_df.where("key IS NOT NULL"),
            ["key"],
            _classify_in_task,
            _classify_skewed_keys,
            n_batches,
        )
        by_row = (
            classified.union(spans_df.where("key IS NULL").select(*CLASSIFIED_COLUMNS))
            .groupBy("row_key")
            .agg(*agg_exprs)
        )
        return Stored.write(
            by_row.selectExpr("row_key", *map(merge_template.format, FLAG_COLUMNS))
        )


def _classify_in_task(stretches: DataFrame) -> DataFrame:
    key_window = Window.partitionBy("key")
    checksum_window = Window.partitionBy("key", "check")
    checksums_differ = F.min("check").over(key_window) < F.max("check").over(key_window)
    key_stats = {
        "holders": count("*").over(key_window),
        "contested": bool_or(isnull("check")).over(key_window) | checksums_differ,
    }
    flags = {
        "repeated": count("check").over(checksum_window) > 1,
        "suspect": col("contested")
        & (row_number().over(checksum_window.orderBy("row_key", "start")) == 1),
    }
    return (
        stretches.withColumns(key_stats)
        .where("holders > 1")
        .withColumns(flags)
        .select(*CLASSIFIED_COLUMNS)
    )


def _classify_skewed_keys(stretches: DataFrame) -> DataFrame:
    """Compute the same flags as ``_classify_in_task`` using partial aggregation, for keys too large for one task.

    Spans with a null checksum need no classification here because their batch has already marked them suspect.
    """
    position = struct("row_key", "start")
    checksum_stats = materialize(
        stretches.groupBy("key", "check").agg(
            count("*").alias("twins"), F.min(position).alias("first")
        )
    )
    key_stats = checksum_stats.groupBy("key").agg(
        expr("count(*) > 1 OR count(check) = 0 AS contested")
    )
    joined_df = lookup_join(
        stretches,
        lookup_join(checksum_stats, key_stats, ["key"]),
        ["key", "check"],
        "inner",
    )
    flags = {
        "repeated": col("twins") > 1,
        "suspect": col("contested") & (position == col("first")),
    }
    return joined_df.withColumns(flags).select(*CLASSIFIED_COLUMNS)


def _build_anchor_spans(texts: pa.Array, window: int) -> tuple[np.ndarray, Columns]:
    """Build one span per anchor occurrence, from the first to the last window that selects it, with a word checksum.

    The texts are compressed as a single sequence, which is safe because an anchor depends only on its own window.
    """
    words = Tokens.words(texts)
    starts = np.flatnonzero(words.remaining >= window)
    hashes = words.hashes()
    anchor_names, anchor_ids = select_anchors(hashes, window)
    starts = starts[np.argsort(anchor_ids[starts], kind="stable")]
    run_starts, run_lengths = find_runs(anchor_ids[starts])
    first = starts[run_starts]
    last = starts[run_starts + run_lengths - 1]
    checksums = RollingHash(hashes).windows(first, last - first + window)
    return _preaggregate_spans(
        words,
        first,
        last + 1,
        anchor_names[first],
        checksums,
        np.zeros(len(words), bool),
    )


def _build_window_spans(
    texts: pa.Array, repeated: pa.Array, suspect: pa.Array, window: int
) -> tuple[np.ndarray, Columns]:
    """Build one span per suspect window, using two rolling hashes of its words as the key and checksum."""
    words = Tokens.words(texts)
    starts = np.flatnonzero(_span_word_mask(words, suspect))
    hashes = words.hashes()
    keys, checksums = (
        RollingHash(variant).windows(starts, window)
        for variant in (hashes, mix_hash(hashes))
    )
    return _preaggregate_spans(
        words, starts, starts + 1, keys, checksums, _span_word_mask(words, repeated)
    )


def _preaggregate_spans(
    words: Tokens,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray,
    checksums: np.ndarray,
    repeated: np.ndarray,
) -> tuple[np.ndarray, Columns]:
    """Classify and deduplicate spans within a batch, so that even a hot key is shuffled only once per batch."""
    span_counts, is_first_span = count_occurrences(combine_hashes(keys, checksums))
    repeated = repeated | coverage_mask(
        starts[span_counts > 1], ends[span_counts > 1], len(words)
    )
    starts = starts[is_first_span]
    ends = ends[is_first_span]
    keys = keys[is_first_span]
    checksums = checksums[is_first_span]
    n_checksums, is_first_key = count_occurrences(keys)
    suspect = coverage_mask(starts[n_checksums > 1], ends[n_checksums > 1], len(words))

    hash_columns = {
        "key": keys.view(np.int64),
        "check": pa.array(checksums.view(np.int64), mask=n_checksums > 1),
    }
    keyed_spans = pa.table({"start": starts, "end": ends, **hash_columns}).filter(
        is_first_key
    )
    tables = [
        keyed_spans.append_column(
            "opens_piece", pa.array(np.arange(len(keyed_spans)) == 0)
        )
    ]
    for flag, mask in zip(FLAG_COLUMNS, (repeated, suspect)):
        windows = np.flatnonzero(mask)
        run_starts, run_lengths = find_runs(
            windows - np.arange(len(windows)), words.owners[windows]
        )
        tables.append(
            pa.table(
                {
                    "start": windows[run_starts],
                    "end": windows[run_starts] + run_lengths,
                    flag: run_lengths > 0,
                }
            )
        )
    table = pa.concat_tables(tables, promote_options="default")
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    row_indices = words.owners[columns["start"].to_numpy()]
    return row_indices, columns | {
        name: columns[name].to_numpy() - words.offsets[row_indices]
        for name in ("start", "end")
    }


def _span_word_mask(
    words: Tokens, stretches: pa.StructArray, reach: int = 0
) -> np.ndarray:
    """Return a mask of the words covered by their document's spans, extending each span's end by ``reach`` words."""
    starts, ends = (
        lists.values + words.offsets[lists.owners]
        for lists in map(Ragged.from_arrow, stretches.flatten())
    )
    return coverage_mask(starts, ends + reach, len(words))


def _remove_repeated_windows(
    texts: pa.Array, repeated: pa.StructArray, window: int
) -> Columns:
    words = Tokens.words(texts)
    is_removed = _span_word_mask(words, repeated, reach=window - 1)
    return {
        "n_words": words.counts,
        "n_removed": words.per_text(is_removed),
        "kept_text": words.joined(~is_removed),
    }
