"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each model is a sparse logistic regression over hashed words, style features and the predicted probabilities of
the preceding categories. Training uses out-of-fold probabilities, so that later models do not rely on them more
than their accuracy on unseen text justifies.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, signum, size, xxhash64

from modelyard.functions.numeric import deterministic_uniform
from modelyard.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    is_run_start,
    find_runs,
    segment_sums,
)
from modelyard.llm.batches import Columns, map_texts
from modelyard.llm.text import Tokens, text_bytes
from modelyard.operators.sampling import sample_rows
from modelyard.sources.scratch import Stored, materialize

# Word prefixes are also features, so that inflections and compounds of a learnt word match.
STEM_BYTES = 6
# Word features miss capitalisation, symbols and repeated words. Each threshold their ratio reaches is a feature.
STYLE_ALPHABETS = (string.ascii_uppercase, string.digits, "!?", "#*$%&|<>=_~^")
STYLE_LEVELS = 0.02 * 2 ** np.arange(6)
# Minimum z-score for a feature to be selected.
MIN_Z_SCORE = 3
# Penalty factor for the intercept and preceding categories, which cannot have been selected by chance.
MIN_UNCERTAINTY = 0.01


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Training parameters for a classifier chain.

    Training uses the full text of at most ``max_rows`` labelled documents, downsampled further if their total
    feature count exceeds roughly ``max_features``. Each model uses the top ``vocabulary`` features for its
    category, with ``lasso`` and ``ridge`` penalties on the summed log loss. Features with higher z-scores are
    penalised less (Zou, 2006), because with so many candidates some are marginally significant by chance.
    """

    max_rows: int = 20_000
    max_features: int = 8_000_000
    folds: int = 3
    vocabulary: int = 2000
    lasso: float = 0.1
    ridge: float = 1.0
    steps: int = 400


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression with weights for the intercept, preceding categories' probabilities and binary features."""

    features: pd.Index
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        doc_features: Ragged,
        previous_probs: np.ndarray,
        labels: np.ndarray,
        config: ChainTrainingConfig,
    ) -> "LinearModel":
        """Fit by accelerated proximal gradient descent (Beck and Teboulle, 2009), ignoring rows with a NaN label."""
        is_labelled = ~np.isnan(labels)
        is_positive = labels == 1
        features, z_scores = _select_features(
            doc_features, is_labelled, is_positive, config.vocabulary
        )
        rows, columns, values = _build_design_matrix(
            features, doc_features, previous_probs
        )
        values = values * is_labelled[rows]
        penalty_factors = np.concatenate(
            [
                np.full(1 + previous_probs.shape[1], MIN_UNCERTAINTY),
                (MIN_Z_SCORE / z_scores) ** 2,
            ]
        )
        n_weights = len(penalty_factors)
        ridge = config.ridge * penalty_factors
        # A diagonal upper bound on the Hessian gives a safe step size for each weight.
        step_sizes = 1 / (
            np.bincount(columns, values * np.bincount(rows, values)[rows], n_weights)
            / 4
            + ridge
        )
        shrinkage = config.lasso * penalty_factors * step_sizes
        weights = lookahead = np.zeros(n_weights)
        for step in range(config.steps):
            errors = (
                _sigmoid(
                    np.bincount(rows, values * lookahead[columns], len(doc_features))
                )
                - is_positive
            )
            updated = lookahead - step_sizes * (
                np.bincount(columns, values * errors[rows], n_weights)
                + ridge * lookahead
            )
            weights, previous_weights = (
                updated - updated.clip(-shrinkage, shrinkage),
                weights,
            )
            lookahead = weights + step / (step + 3) * (weights - previous_weights)
        return cls(features, weights)

    def predict(self, doc_features: Ragged, previous_probs: np.ndarray) -> np.ndarray:
        """Return the probability of the category for each document."""
        rows, columns, values = _build_design_matrix(
            self.features, doc_features, previous_probs
        )
        return _sigmoid(
            np.bincount(rows, values * self.weights[columns], len(doc_features))
        )


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    links: dict[str, LinearModel]

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id`` and, per category, a flag for probability above ``threshold`` and ``<category>_score``.

        Runs in a single pass without a shuffle. Null or empty texts are scored like texts with no known words.
        """

        def score_batch(texts: pa.Array) -> Columns:
            doc_features = _extract_features(texts)
            previous_probs = np.zeros((len(texts), 0))
            columns = {}
            for category, model in self.links.items():
                probabilities = model.predict(doc_features, previous_probs)
                previous_probs = np.column_stack([previous_probs, probabilities])
                columns |= {
                    category: probabilities > threshold,
                    f"{category}_score": probabilities,
                }
            return columns

        return map_texts(
            docs,
            score_batch,
            ", ".join(
                f"`{name}` boolean, `{name}_score` double" for name in self.links
            ),
        )


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``, which has ``doc_id`` and a column of 0, 1 or null per category.

    A null label excludes the row from that category only, and duplicate labels resolve to their maximum. Rows
    with a null id or text are ignored. A category with no labels predicts 0.5 for every document.
    """
    sample = _sample_training_data(docs, labels, categories, config)
    doc_features = Ragged.from_arrow(sample["features"].combine_chunks())
    folds = sample["fold"].to_numpy()
    previous_probs = np.zeros((len(doc_features), 0))
    models = {}
    for i, category in enumerate(categories):
        targets = sample[f"label_{i}"].to_numpy()
        models[category] = LinearModel.fit(
            doc_features, previous_probs, targets, config
        )
        if len(models) < len(categories):
            previous_probs = np.column_stack(
                [
                    previous_probs,
                    predict_out_of_fold(
                        doc_features, previous_probs, targets, folds, config
                    ),
                ]
            )
    return ClassifierChain(models)


def predict_out_of_fold(
    doc_features: Ragged,
    previous_probs: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    config: ChainTrainingConfig,
) -> np.ndarray:
    """Return out-of-fold probabilities, holding out each fold's labels from both feature selection and fitting."""
    probabilities = np.zeros(len(doc_features))
    for fold in range(config.folds):
        is_held_out = folds == fold
        model = LinearModel.fit(
            doc_features, previous_probs, np.where(is_held_out, np.nan, labels), config
        )
        probabilities[is_held_out] = model.predict(doc_features, previous_probs)[
            is_held_out
        ]
    return probabilities


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig,
) -> pa.Table:
    """Collect the sample's ``fold``, ``features`` and labels, ordered by ``doc_id``. Duplicate texts share a fold."""
    label_columns = [f"label_{i}" for i in range(len(categories))]
    max_label_exprs = (
        signum(F.max(name).cast("double")).alias(label_column)
        for name, label_column in zip(categories, label_columns)
    )
    labels_by_doc = (
        labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(*max_label_exprs)
    )
    sampled_labels = Stored.write(sample_rows(labels_by_doc, "doc_id", config.max_rows))
    labelled = (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(sampled_labels.for_join(), "doc_id")
    )
    labelled = labelled.groupBy("doc_id", *label_columns).agg(
        F.max("text").alias("text")
    )
    labelled = labelled.withColumn("fold", pmod(xxhash64("text"), lit(config.folds)))

    def featurise_batch(texts: pa.Array) -> Columns:
        return {"features": _extract_features(texts).to_arrow()}

    sample = materialize(
        map_texts(
            labelled,
            featurise_batch,
            "features array<int>",
            carry=["doc_id", "fold", *label_columns],
        )
    )
    n_features = sample.agg(F.sum(size("features"))).first()[0] or 1
    sample = sample.where(
        deterministic_uniform("thinning", "doc_id") < config.max_features / n_features
    )
    return sample.orderBy("doc_id").toArrow()


def _extract_features(texts: pa.Array) -> Ragged:
    """Return each text's feature set: 32-bit hashes of words and word prefixes, plus style feature indices."""
    terms = Tokens.terms(texts)
    term_hashes = np.column_stack([terms.hashes(), terms.hashes(STEM_BYTES)]).astype(
        np.int32
    )
    repeat_ratio = terms.per_text(
        ~is_run_start(term_hashes[:, 0], terms.owners)
    ) / terms.counts.clip(1)
    style_flags = np.hstack(
        [
            ratio[:, None] >= STYLE_LEVELS
            for ratio in [repeat_ratio, *_char_class_ratios(texts)]
        ]
    )
    rows, style_indices = np.nonzero(style_flags)
    features = np.insert(term_hashes.ravel(), 2 * terms.offsets[rows], style_indices)
    return Ragged(
        features, sizes_to_offsets(2 * terms.counts + style_flags.sum(axis=1))
    ).as_sets()


def _char_class_ratios(texts: pa.Array) -> list[np.ndarray]:
    """Return the fraction of each text's bytes that belongs to each of the ``STYLE_ALPHABETS``."""
    data, byte_offsets = text_bytes(texts)
    lookup_tables = (
        np.isin(np.arange(256), list(alphabet.encode())) for alphabet in STYLE_ALPHABETS
    )
    return [
        segment_sums(is_member[data], byte_offsets) / np.diff(byte_offsets).clip(1)
        for is_member in lookup_tables
    ]


def _select_features(
    doc_features: Ragged, is_labelled: np.ndarray, is_positive: np.ndarray, top_k: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the top features and their z-scores, which measure how far their positive rate exceeds the base rate."""

    def get_sorted_features(row_mask: np.ndarray) -> np.ndarray:
        return np.sort(doc_features.values[np.repeat(row_mask, doc_features.sizes)])

    positive_features = get_sorted_features(is_positive)
    labelled_features = get_sorted_features(is_labelled)
    starts, positive_counts = find_runs(positive_features)
    candidates = positive_features[starts]
    doc_counts = np.searchsorted(
        labelled_features, candidates, "right"
    ) - np.searchsorted(labelled_features, candidates)
    base_rate = (is_positive.sum() + 1) / (is_labelled.sum() + 2)
    z_scores = (positive_counts - 0.5 - doc_counts * base_rate) / np.sqrt(
        doc_counts * base_rate * (1 - base_rate)
    )
    top_indices = np.argsort(-z_scores, kind="stable")[:top_k]
    top_indices = top_indices[z_scores[top_indices] >= MIN_Z_SCORE]
    return pd.Index(candidates[top_indices]), z_scores[top_indices]


def _build_design_matrix(
    features: pd.Index, doc_features: Ragged, previous_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse design matrix in COO format, as row indices, column indices and values."""
    dense = np.column_stack([np.ones(len(doc_features)), previous_probs])
    dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
    feature_indices = features.get_indexer(doc_features.values)
    matched_positions = np.flatnonzero(feature_indices >= 0)
    return (
        np.concatenate(
            [
                dense_rows,
                np.searchsorted(doc_features.offsets, matched_positions, "right") - 1,
            ]
        ),
        np.concatenate(
            [dense_columns, dense.shape[1] + feature_indices[matched_positions]]
        ),
        np.concatenate([dense.ravel(), np.ones(len(matched_positions))]),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
