"""Test the corpus queries and pipeline on the supplied tables, edge-case rows and empty tables."""

import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from modelyard.llm import queries, sql
from modelyard.llm.tables import (
    DOCUMENT_COLUMNS,
    SCHEMAS,
    read_corpus_table,
    read_documents,
)
from modelyard.llm.toxicity import fit_classifier_chain
from modelyard.session import parallel_map
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, create_corpus_df
from tests.plans import UNSCALABLE_PLAN_PATTERN, recorded_plans
from tests.tables import read_rows
from tests.test_recovery import simulate_executor_loss

NATIVE_QUERIES = [queries.source_mixture, queries.personal_data_spans]
QUERIES = [
    *NATIVE_QUERIES,
    queries.secret_spans,
    queries.benchmark_leaks,
    queries.repetition_quality,
    queries.token_counts,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.document_languages,
]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    results = parallel_map(
        spark,
        lambda query: query(spark, data_dir).collect(),
        [corpus_pipeline.run, *QUERIES],
    )
    assert results == [[]] * 11


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicates, sql.NEAR_DUPLICATE_GROUPS_SQL, id="near duplicates"
        ),
        pytest.param(
            queries.repeated_passages, sql.REMOVE_REPEATED_PASSAGES_SQL, id="passages"
        ),
    ],
)
def test_deduplication_matches_sql_after_executor_loss(
    spark, medium_dir, query, statement
):
    with recorded_plans(spark) as plans:
        result_df = query(spark, medium_dir)
        result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, statement, medium_dir)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, "".join(plans))


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_queries_run_no_python_on_executors(spark, small_dir, query):
    with recorded_plans(spark) as plans:
        assert sorted(row.doc_id for row in query(spark, small_dir).collect()) == list(
            range(200)
        )
    assert not re.search(
        f"EvalPython|InPandas|InArrow|ExistingRDD|{UNSCALABLE_PLAN_PATTERN}",
        "".join(plans),
    )


def test_benchmark_leaks_match_substring_search(spark, medium_dir):
    items = read_rows(medium_dir, "benchmark")
    texts = (
        (doc_id, text.lower())
        for doc_id, text, *_ in read_rows(medium_dir, "documents")
    )
    expected = [
        (doc_id, [item_id for item_id, passage in items if passage.lower() in text])
        for doc_id, text in texts
    ]
    assert sum(bool(item_ids) for _, item_ids in expected) > 10
    assert_rows_equal(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "item_ids"),
        expected,
    )


def test_predicts_held_out_languages_without_label_leakage(spark, medium_dir, tmp_path):
    documents = read_rows(medium_dir, "documents")
    held_out = {
        row[0]: row[2] for row in documents if zlib.crc32(str(row[0]).encode()) % 3 == 1
    }
    masked = [
        (*row[:2], "masked", *row[3:]) if row[0] in held_out else row
        for row in documents
    ]
    predictions = (
        queries.document_languages(spark, write_corpus(tmp_path, documents=masked))
        .where("held_out")
        .collect()
    )
    assert {row.doc_id for row in predictions} == held_out.keys()
    assert sum(
        row.lang_pred == held_out[row.doc_id] and not row.rejected
        for row in predictions
    ) >= 0.98 * len(predictions)


def test_classifier_chain_has_high_recall_and_low_false_positive_rate(spark, large_dir):
    docs_df = read_documents(spark, large_dir)
    labels_df = read_corpus_table(spark, large_dir, "labels")
    labels_df = labels_df.selectExpr("doc_id", "1 - quality AS spam", "toxic")
    chain = fit_classifier_chain(
        docs_df, labels_df.where("doc_id % 4 > 0"), ["spam", "toxic"]
    )
    held_out_labels_df = labels_df.where("doc_id % 4 = 0").toDF(
        "doc_id", "is_spam", "is_toxic"
    )
    predictions_pdf = (
        chain.predict(docs_df).join(held_out_labels_df, "doc_id").toPandas()
    )
    for category in ("spam", "toxic"):
        positive_rate = predictions_pdf.groupby(f"is_{category}")[category].mean()
        assert positive_rate[1] >= 0.85
        assert positive_rate[0] <= 0.01


def test_each_stage_applies_its_transform_and_preserves_clean_rows(spark, tmp_path):
    benchmark_item = f"{generate_text('question', 30)}? {generate_text('answer', 6)}"
    data_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_item), (None, None)])
    clean = [
        (i, generate_text(i, 150), "one", ["web", "web", "books", None][i % 4], None)
        for i in range(200)
    ]
    edge_cases = [
        (None, generate_text("long", 10_000), None, None, None),
        (300, f"{generate_text(300, 99)} a@b.org", "one", "web", 0),
    ]
    unknown_lang = [
        (400, text, None, "web", 0)
        for text in [generate_text(0, 200, ["ж", "ю", "щ"]), *EDGE_CASE_TEXTS[:3]]
    ]
    duplicates = [(500, f"{clean[0][1]} kalo", "one", "web", 0), clean[1], clean[1]]
    contaminated = [
        (600, f"{generate_text(600, 80)} {benchmark_item}", "one", "web", 0)
    ]
    rows = clean + edge_cases + contaminated + duplicates + unknown_lang
    for (_, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, [unknown_lang, duplicates, contaminated, []]
    ):
        result_df = stage(
            spark, create_corpus_df(spark, rows, SCHEMAS["documents"]), data_dir
        )
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        output_rows = result_df.collect()
        assert_rows_equal(
            [row[:1] for row in output_rows + expected_dropped],
            [row[:1] for row in rows],
        )
        rows = output_rows
    redacted_row = (300, f"{generate_text(300, 99)} [EMAIL]")
    assert_rows_equal(
        [row[:2] for row in rows],
        [row[:2] for row in [*clean, edge_cases[0], redacted_row]],
    )
    assert all(row.lang == "one" and row.n_chars == len(row.text) for row in rows)
    sample = corpus_pipeline.STAGES[-1][1](
        spark, create_corpus_df(spark, rows, SCHEMAS["documents"]), data_dir
    ).collect()
    assert {row[:5] for row in sample} < set(map(tuple, rows))
    assert 70 <= len(sample) <= 150


def test_every_stage_accepts_nulls_in_every_column(spark, small_dir):
    rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS * 2]

    def count_output_rows(stage) -> int:
        return len(
            stage(
                spark, create_corpus_df(spark, rows, SCHEMAS["documents"]), small_dir
            ).collect()
        )

    *filtered_counts, sample_count = parallel_map(
        spark, count_output_rows, [stage for _, stage in corpus_pipeline.STAGES]
    )
    assert filtered_counts == [8, 7, 14, 14]
    assert sample_count in (0, 14)
