"""From raw documents to a training sample: language, near duplicates, benchmark leaks, personal data and the mix.

A stage takes what the stage before it kept, ignores columns other than those of ``documents``, and gives no rows
for no rows. Its result is written to the shared checkpoint folder, so losing an executor never repeats a stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, nullif

from modelyard.llm.decontamination import drop_contaminated, split_benchmark_items
from modelyard.llm.language import UNDETERMINED, fit_language_model
from modelyard.llm.mixing import Mixture, TemperatureSampling, keyword_topic, word_count
from modelyard.llm.near_duplicates import drop_near_duplicates
from modelyard.llm.personal_data import redact_personal_data
from modelyard.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, read_documents
from modelyard.session import build_session
from modelyard.sources.scratch import materialize, scratch_path, scratch_scope
from modelyard.sources.versions import VersionedFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match none of the labelled languages, and set ``lang`` to the prediction.

    If no row has a language label, there is no training data and all texts with letters pass through unchanged.
    """
    accepted_df = (
        fit_language_model(docs)
        .identify(docs, carry=DOCUMENT_COLUMNS)
        .where("NOT rejected")
    )
    language = coalesce(nullif("lang_pred", lit(UNDETERMINED)), "lang")
    return accepted_df.withColumn("lang", language).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity threshold 0.8 on five-word shingles).

    Duplicate rows are collapsed into one. Texts without words are never clustered with other texts.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain the question or answer of a benchmark item. Null and empty texts are kept."""
    items_df = split_benchmark_items(read_corpus_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), items_df)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def sample_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, using temperature sampling over source, language and topic.

    Adds ``topic`` and ``probability`` columns. A null source or language is treated as its own category, and rows
    with the same id share one random draw.
    """
    docs = docs.select(*DOCUMENT_COLUMNS, keyword_topic().alias("topic"))
    mixture = Mixture.fit(
        docs,
        dict.fromkeys(["source", "lang", "topic"], TemperatureSampling()),
        word_count(),
    )
    return mixture.assign(docs).where("selected").drop("selected")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", sample_target_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain the ``benchmark`` table."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write ``sample`` to a new version of the output directory."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--input-dir", required=True)
    parser.add_argument("--output-dir", required=True)
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with VersionedFolder(spark, args.output_dir).add() as version:
        version.write("sample", run(spark, args.input_dir))


if __name__ == "__main__":
    main()
