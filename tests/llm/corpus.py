"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.operators.reshape import create_small_table

# Covers null, empty and blank texts, whitespace that is not a word delimiter, and characters of every UTF-8 length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "a\xa0b c \x00 \x1c\x85",
    "É é 😀 中文 ﻿",
    "\n\nx\r\nx\r\nx\n",
]

# Column names that the operators use themselves.
CONFLICTING_COLUMN_NAMES = """
    spans score rejected lang_pred n_words n_tokens kept row_key row node weight region items marks starts ends start
    end key probability selected topic tokens total features fold toxic draw place count word component_id item_id
""".split()

Row = tuple[int | None, str | None]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ner", "sut", "va", "ez"),
) -> str:
    """Generate a text of random synthetic words. Different seeds give unrelated texts."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_rows_with_edge_cases(texts: Iterable[str]) -> list[Row]:
    """Assign ids from 0, then append the edge-case texts, a duplicate row, a duplicate id and two null-id rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate_row = (10_000, generate_text("repeated", 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (10_000, generate_text("reused", 60)),
        (None, generate_text("nameless", 60)),
        (None, None),
    ]


def create_corpus_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions in operators."""
    df = create_small_table(spark, rows, schema).repartition(3, "doc_id")
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )
