"""Column expressions for arrays of spans: structs with ``kind``, ``start`` and ``end``, sorted by ``start``.

Offsets are in code points, zero-based and end-exclusive. No expression here is quadratic in the number of spans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    size,
    transform,
    upper,
    when,
    zip_with,
)

SCAN_BLOCK_SIZE = 128
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate an expression used inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the exclusive prefix scan of an integer array with the associative function ``merge``, starting from 0.

    Appending to an array copies it, so the scan runs in small blocks, each seeded from the preceding blocks' totals.
    """

    def fold(numbers: Column) -> Column:
        return aggregate(numbers, lit(0), merge)

    def scan_block(block: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, x: Column) -> Column:
            return array_append(acc, merge(element_at(acc, -1), x))

        return F.slice(aggregate(block, array(initial), append_prefix), 1, size(block))

    def scan_blocks(blocks: Column) -> Column:
        return let(
            transform(blocks, fold),
            lambda totals: transform(
                blocks,
                lambda block, index: scan_block(block, fold(F.slice(totals, 1, index))),
            ),
        )

    def split_into_blocks(numbers: Column) -> Column:
        block_starts = sequence(lit(1), size(numbers) + 1, lit(SCAN_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(numbers, start, SCAN_BLOCK_SIZE)
        )

    return flatten(let(let(values, split_into_blocks), scan_blocks))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder.
    """

    def replace_spans(
        bound_spans: Column, utf32_text: Column, previous_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            utf32_slice = utf32_text.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(UTF32_BYTE_ORDER_MARK), utf32_slice), "UTF-32")

        def render_segment(span: Column, previous_end: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), placeholder),
            )

        suffix = slice_text(array_max(bound_spans["end"]), length(text))
        return concat(
            array_join(zip_with(bound_spans, previous_ends, render_segment), ""), suffix
        )

    def apply_redactions(bound_spans: Column) -> Column:
        previous_ends = exclusive_scan(bound_spans["end"], lambda a, b: greatest(a, b))
        # Fixed-width UTF-32 allows constant-time indexing, whereas UTF-8 must be scanned from the start.
        redacted = let(
            encode(text, "UTF-32"),
            lambda utf32_text: replace_spans(bound_spans, utf32_text, previous_ends),
        )
        return when(size(bound_spans) > 0, redacted).otherwise(text)

    return let(spans, apply_redactions)


def summarise_spans(
    spans_df: DataFrame, base_kinds: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Summarise each document's ``spans`` as a count per base kind, a hash of the base spans and a list of all spans.

    Spans are serialised as comma-separated ``kind:start:end`` values, so no matched text is exposed. The hash covers
    only the base kinds, so it is unaffected by changes to the heuristics that detect other kinds.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        *extra_columns,
    )
