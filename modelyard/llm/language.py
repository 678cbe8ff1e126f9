"""Nearest-centroid language identification over TF-IDF vectors of byte n-grams, with multiple centroids per language."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    row_number,
    when,
)

from modelyard.functions.numeric import deterministic_uniform
from modelyard.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from modelyard.llm.batches import Columns, map_texts
from modelyard.llm.text import normalise_text, is_letter, text_bytes
from modelyard.operators.skew import collect_bounded
from modelyard.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 13
NUM_BUCKETS = 2**BUCKET_BITS
# Knuth's multiplicative hash constant for 32-bit integers.
BUCKET_MULTIPLIER = 2654435761
# Keep batches small because the vectors are dense.
BATCH_ROWS = 64

TEXTS_PER_CENTROID = 20
KMEANS_ITERATIONS = 50


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids and their language labels.

    A text of ``n`` letters is a noisy sample of its language, so its squared cosine similarity to the correct
    centroid is only about ``n / (n + noise)``. Each centroid stores the ``noise`` estimated for its language.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    noise: np.ndarray

    def identify(
        self,
        docs: DataFrame,
        strictness: float = 0.5,
        carry: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``carry`` columns plus ``lang_pred``, ``score`` and ``rejected``, using only each row's text.

        The score is the cosine similarity to the nearest centroid, with ties broken alphabetically by language. A
        text is rejected if its score is below ``strictness * n / (n + noise)``, so the threshold is lower for short
        texts. Texts without letters are labelled ``und``, scored 0 and rejected. A model with no centroids labels
        every text ``und`` and rejects only texts without letters.
        """

        def classify(texts: pa.Array) -> Columns:
            counts, n_letters = _ngram_counts(texts)
            no_letters = n_letters == 0
            if not len(self.centroids):
                return {
                    "lang_pred": [UNDETERMINED] * len(texts),
                    "score": np.zeros(len(texts)),
                    "rejected": no_letters,
                }
            similarities = (
                _to_tfidf_vectors(counts.astype(float), self.idf) @ self.centroids.T
            )
            nearest = similarities.argmax(axis=1)
            score = np.where(
                no_letters, 0, similarities.max(axis=1).clip(0, 1).round(9)
            )
            below_threshold = (
                score * (n_letters + self.noise[nearest]) < strictness * n_letters
            )
            predicted = np.where(no_letters, UNDETERMINED, self.languages[nearest])
            return {
                "lang_pred": predicted,
                "score": score,
                "rejected": no_letters | below_threshold,
            }

        schema = "lang_pred string, score double, rejected boolean"
        return map_texts(docs, classify, schema, carry=carry, piece_rows=BATCH_ROWS)


def fit_language_model(
    docs: DataFrame, centroids_per_language: int = 6, max_texts_per_language: int = 1500
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    Up to ``max_texts_per_language`` distinct, untruncated texts are sampled by hash for each language, and each
    language is clustered within a single task. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    sample = _sample_per_language(
        docs.select("lang", "text").where("lang IS NOT NULL"), max_texts_per_language
    )
    schema = "n_letters long, buckets array<int>, counts array<int>"
    vectors = map_texts(
        sample, _sparse_counts, schema, carry=["lang", "draw"], piece_rows=BATCH_ROWS
    )
    vectors = materialize(vectors.where("n_letters > 0"))
    doc_frequencies = np.zeros(NUM_BUCKETS)
    for bucket, count in (
        vectors.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    ):
        doc_frequencies[bucket] = count
    idf = (1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))).astype(np.float32)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("draw")
        buckets, counts = (
            Ragged.from_arrow(texts[name].combine_chunks())
            for name in ("buckets", "counts")
        )
        dense_counts = np.zeros((len(texts), NUM_BUCKETS), np.float32)
        dense_counts[buckets.owners, buckets.values] = counts.values
        n_clusters = int(
            np.clip(len(texts) // TEXTS_PER_CENTROID, 1, centroids_per_language)
        )
        centroids, similarities = _spherical_kmeans(
            _to_tfidf_vectors(dense_counts, idf), n_clusters
        )
        noise = float(
            np.median(
                texts["n_letters"].to_numpy()
                * (1 / np.clip(similarities, 1e-6, 1) ** 2 - 1)
            )
        )
        language_fields = {"lang": texts["lang"][0].as_py(), "noise": noise}
        return pa.Table.from_pylist(
            [
                language_fields | {"centroid": centroid.tobytes()}
                for centroid in centroids
            ]
        )

    rows = sorted(
        vectors.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, noise double, centroid binary")
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(-1, NUM_BUCKETS)
    return LanguageModel(
        idf,
        centroids,
        np.array([row.lang for row in rows]),
        np.array([row.noise for row in rows]),
    )


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` distinct texts per language, taking those with the lowest ``draw``.

    A pre-filter limits the shuffle to about twice that many texts. Duplicates have the same ``draw``, so the
    pre-filter fraction is based on the distinct count rather than the row count.
    """
    labelled = labelled.withColumn("draw", deterministic_uniform("language", "text"))
    counts = collect_bounded(
        labelled.groupBy("lang").agg(count_distinct("draw")), MAX_LANGUAGES, "languages"
    )
    fraction = coalesce(
        *(when(col("lang") == lang, 2 * sample_size / count) for lang, count in counts),
        lit(0.0)
    )
    candidates = labelled.where(col("draw") < fraction).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", rank).where(col("place") <= sample_size)


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hashed n-gram counts (over letters and single spaces) and its number of letter bytes."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = text_bytes(
        pc.binary_join_element_wise(space, normalise_text(texts), space, empty)
    )
    letter_mask = is_letter(data)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[offsets[:-1]] = True
    stream = np.where(letter_mask, data, np.uint8(ord(" ")))[keep_mask]
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    discard_bin = len(texts) * NUM_BUCKETS
    bin_offsets = np.repeat(
        np.arange(0, discard_bin, NUM_BUCKETS, dtype=np.uint32), sizes
    )
    counts = np.zeros(discard_bin + 1, np.int64)
    ngrams = np.zeros(len(stream), np.uint32)
    for lookback in range(MAX_NGRAM_LENGTH):
        ngrams = np.roll(ngrams, 1) << 8 | stream
        bins = bin_offsets + (ngrams * BUCKET_MULTIPLIER >> 32 - BUCKET_BITS)
        # Send n-grams that overlap the previous text to the discard bin.
        bins[
            concat_ranges(sizes_to_offsets(sizes)[:-1], np.minimum(sizes, lookback))
        ] = discard_bin
        counts += np.bincount(bins, minlength=discard_bin + 1)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return (
        counts[:-1].reshape(-1, NUM_BUCKETS),
        np.add.reduceat(letter_mask, offsets[:-1], dtype=np.int64) * has_letter,
    )


def _sparse_counts(texts: pa.Array) -> Columns:
    counts, n_letters = _ngram_counts(texts)
    rows, buckets = np.nonzero(counts)
    offsets = sizes_to_offsets(np.count_nonzero(counts, axis=1))
    return {
        "n_letters": n_letters,
        "buckets": Ragged(buckets, offsets).to_arrow(),
        "counts": Ragged(counts[rows, buckets], offsets).to_arrow(),
    }


def _normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place."""
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    return vectors


def _to_tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert counts to TF-IDF vectors in place. Square-root scaling stops frequent n-grams from dominating."""
    np.sqrt(counts, out=counts)
    counts *= idf
    return _normalise(counts)


def _spherical_kmeans(
    vectors: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit-length centroids and each vector's leave-one-out cosine similarity to its cluster.

    Rows must be in random order, because the first ``n_clusters`` rows are the initial centroids.
    """
    labels = (vectors @ vectors[:n_clusters].T).argmax(axis=1)
    for _ in range(KMEANS_ITERATIONS):
        cluster_ids, assignments = np.unique(labels, return_inverse=True)
        cluster_sums = (labels == cluster_ids[:, None]).astype(np.float32) @ vectors
        centroids = _normalise(cluster_sums.copy())
        similarities = vectors @ centroids.T
        labels = similarities.argmax(axis=1)
        if (labels == assignments).all():
            break
    norms = np.linalg.norm(cluster_sums.astype(float), axis=1)[assignments]
    dot_products = similarities[np.arange(len(vectors)), assignments] * norms
    return centroids, (dot_products - 1) / np.sqrt(
        (norms**2 - 2 * dot_products + 1).clip(1)
    )
