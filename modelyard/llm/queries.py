"""Queries that run each corpus operator on a data directory with production settings, returning one row per document."""

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, sha2

from modelyard.llm.decontamination import flag_contaminated, split_benchmark_items
from modelyard.llm.language import fit_language_model
from modelyard.llm.mixing import Mixture, TemperatureSampling, keyword_topic, word_count
from modelyard.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from modelyard.llm.personal_data import BASE_KINDS, find_personal_data
from modelyard.llm.repetition import evaluate_repetition
from modelyard.llm.secret_scan import (
    SECRET_PATTERNS,
    get_most_frequent_words,
    find_secrets,
)
from modelyard.llm.spans import summarise_spans
from modelyard.llm.substrings import remove_repeated_passages
from modelyard.llm.tables import read_corpus_table, read_documents
from modelyard.llm.token_counts import count_tokens
from modelyard.llm.toxicity import fit_classifier_chain
from modelyard.sources.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key and password spans, with the log10 guess count of its strongest credential."""
    docs = read_documents(spark, data_dir)
    max_guesses = array_max("spans.log10_guesses").alias("max_log10_guesses")
    return summarise_spans(
        find_secrets(docs, get_most_frequent_words(docs)),
        list(SECRET_PATTERNS),
        max_guesses,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a budget of half the corpus's words.

    Temperature sampling flattens the distribution over source, language and topic.
    """
    features = (keyword_topic().alias("topic"), word_count().alias("n_tokens"))
    docs = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", "lang", *features)
    )
    return Mixture.fit(
        docs,
        dict.fromkeys(["source", "lang", "topic"], TemperatureSampling()),
        col("n_tokens"),
    ).assign(docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their question and answer overlap."""
    items = split_benchmark_items(read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contaminated(read_documents(spark, data_dir), items)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return evaluate_repetition(read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a classifier chain that predicts spam first. Spam is labelled as ``quality == 0``."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", col("quality") == 0
    )
    scores = fit_classifier_chain(docs, labels, ["spam", "toxic"]).predict(docs)
    return scores.select("doc_id", "toxic", "toxic_score", "spam_score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count at Jaccard similarity >= 0.9 on 3-word shingles."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(3, Fraction(90, 100))
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and return each document's word counts and a hash of the remaining text."""
    cleaned_df = remove_repeated_passages(read_documents(spark, data_dir), window=35)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, excluding the third of documents marked ``held_out`` from training."""
    held_out = expr("coalesce(crc32(CAST(doc_id AS string)) % 3 = 1, false)")
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    return fit_language_model(docs.where("NOT held_out")).identify(
        docs, carry=["doc_id", "held_out"]
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans (email, IP, card, phone, IBAN and SSN) and their highest confidence score."""
    max_score = array_max("spans.score").alias("max_score")
    return summarise_spans(
        find_personal_data(read_documents(spark, data_dir)), BASE_KINDS, max_score
    )
