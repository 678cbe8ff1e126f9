"""Global permutation importance and per-row Shapley values, computed by scoring perturbed copies of the rows."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lag,
    lit,
    transform,
    xxhash64,
)

from modelyard.functions.arrays import literal_array, collect_list_ordered
from modelyard.models.boosting import MIN_SHARE, BoostedClassifier
from modelyard.models.leaves import (
    LeafSets,
    leaf_values,
    leaves_by_tree,
    split_features,
)
from modelyard.models.linear import LinearModel
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordered import add_row_numbers
from modelyard.session import spread
from modelyard.sources.scratch import Stored, materialize

# Sentinel feature index for the baseline copy of a row, in which no feature is permuted.
UNSHUFFLED = -1
VARIANT_KEYS = ["shuffled", "repeat"]
# Maximum number of leaf values (rows times trees) held in memory while permuting features.
MAX_BUFFERED_LEAF_VALUES = 2**22


@dataclass(frozen=True)
class PermutationImportance:
    """The drop in model score for each independent permutation of one feature."""

    feature: str
    losses: list[float]

    @property
    def mean(self) -> float:
        """Mean score drop; a positive value means the feature is worth keeping."""
        return fmean(self.losses)

    @property
    def deviation(self) -> float:
        """Population standard deviation of the score drops."""
        return pstdev(self.losses)


def with_donors(df: DataFrame, id_col: str, n_repeats: int) -> DataFrame:
    """For each ``repeat``, add a ``donor`` column holding a uniform random permutation of ``features`` across rows.

    Rows are numbered in two independent hash orders and joined on the row number, so values are permuted
    across the whole table rather than only within a partition.
    """
    exploded_df = df.select(
        "*", expr(f"explode(sequence(0, {2 * n_repeats - 1})) AS _order")
    )
    numbered_df = add_row_numbers(
        exploded_df, ["_order"], [xxhash64(id_col, "_order"), id_col], "_place"
    )
    recipients_df = numbered_df.where(f"_order < {n_repeats}").withColumnRenamed(
        "_order", "repeat"
    )
    donors_df = numbered_df.where(f"_order >= {n_repeats}").selectExpr(
        f"_order - {n_repeats} AS repeat", "_place", "features AS donor"
    )
    return (
        spread(recipients_df, "repeat", "_place")
        .join(donors_df, ["repeat", "_place"])
        .drop("_place")
    )


def shuffled_copies(pairs_df: DataFrame, feature_indices: Sequence[int]) -> DataFrame:
    """Return copies of the ``with_donors`` rows with the feature at index ``shuffled`` taken from the donor."""
    return _swap_in_donor_feature(_expand_variants(pairs_df, feature_indices))


def shuffled_gain_losses(
    df: DataFrame, id_col: str, model: BoostedClassifier, k: int, n_repeats: int
) -> DataFrame:
    """Return the total drop in DCG@``k`` of the true ``label`` as ``lost``, grouped by ``VARIANT_KEYS``.

    The model must use squared loss. Only the features it splits on are shuffled, and rows are not copied per
    feature: after a feature is permuted, only the trees that split on it are re-evaluated.
    """
    class_trees = {
        class_id: [(tree, split_features(tree)) for tree in leaves_by_tree(member)]
        for class_id, member in model.members.items()
    }
    class_features = {
        class_id: set().union(*(tree_features for _, tree_features in trees))
        for class_id, trees in class_trees.items()
    }
    used_features = sorted(set().union(*class_features.values()))
    class_ids = np.arange(model.classes)[:, None]
    chunk_size = max(
        MAX_BUFFERED_LEAF_VALUES // max(sum(map(len, class_trees.values())), 1), 1
    )

    def compute_dcg(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        label_scores = scores[labels, np.arange(len(labels))]
        ranks = np.where(
            class_ids < labels, scores >= label_scores, scores > label_scores
        ).sum(axis=0)
        return (ranks < k) / np.log2(ranks + 2)

    def score_permutations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            n, labels, repeat_ids = (
                len(chunk),
                chunk["label"].to_numpy(),
                chunk["repeat"].to_numpy(),
            )
            matrices = (
                chunk[name].flatten().to_numpy().reshape(n, len(used_features)).T.copy()
                for name in ("features", "donor")
            )
            original, donor = (dict(zip(used_features, matrix)) for matrix in matrices)
            tree_outputs = {
                class_id: [leaf_values(tree, original, n) for tree, _ in trees]
                for class_id, trees in class_trees.items()
            }
            scores = np.zeros((len(class_ids), n))
            for class_id in class_trees:
                scores[class_id] = sum(tree_outputs[class_id]).clip(MIN_SHARE)
            baseline_dcg = compute_dcg(scores, labels)
            for feature_idx in used_features:
                permuted, permuted_scores = (
                    original | {feature_idx: donor[feature_idx]},
                    scores.copy(),
                )
                for class_id in (
                    class_id
                    for class_id in class_trees
                    if feature_idx in class_features[class_id]
                ):
                    permuted_scores[class_id] = sum(
                        (
                            leaf_values(tree, permuted, n)
                            if feature_idx in tree_features
                            else cached_output
                        )
                        for (tree, tree_features), cached_output in zip(
                            class_trees[class_id], tree_outputs[class_id]
                        )
                    ).clip(MIN_SHARE)
                dcg_drop = np.bincount(
                    repeat_ids,
                    baseline_dcg - compute_dcg(permuted_scores, labels),
                    n_repeats,
                )
                yield pa.record_batch(
                    {
                        "shuffled": np.full(n_repeats, feature_idx),
                        "repeat": np.arange(n_repeats),
                        "lost": dcg_drop,
                    }
                )

    pruned_features = transform(
        literal_array(used_features, "int"), lambda i: get("features", i)
    )
    pruned_df = materialize(
        df.select(id_col, "label", pruned_features.alias("features"))
    )
    pairs_df = (
        with_donors(pruned_df, id_col, n_repeats).where(isnotnull("label")).drop(id_col)
    )
    losses_df = pairs_df.mapInArrow(
        score_permutations, "shuffled long, repeat long, lost double"
    )
    return losses_df.groupBy(*VARIANT_KEYS).agg(F.sum("lost").alias("lost"))


def shuffled_linear_predictions(pairs_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return the predictions for ``shuffled_copies`` without building them, by adjusting only the permuted term."""
    variants_df = _expand_variants(model.predict(pairs_df), range(len(model.slopes)))
    delta = get(literal_array(model.slopes), "shuffled") * expr(
        "get(donor, shuffled) - get(features, shuffled)"
    )
    return variants_df.withColumn(
        "prediction", col("prediction") + coalesce(delta, lit(0.0))
    )


def _swap_in_donor_feature(variants_df: DataFrame) -> DataFrame:
    swap_expr = "concat(slice(features, 1, shuffled), array(donor[shuffled]), slice(features, shuffled + 2, size(donor)))"
    return variants_df.withColumn(
        "features", expr(f"IF(shuffled < 0, features, {swap_expr})")
    ).drop("donor")


def _expand_variants(pairs_df: DataFrame, feature_indices: Sequence[int]) -> DataFrame:
    variants_df = pairs_df.withColumn(
        "shuffled", explode(literal_array([UNSHUFFLED, *feature_indices], "int"))
    )
    return variants_df.where("shuffled >= 0 OR repeat = 0")


def permutation_importance(
    scores_df: DataFrame, feature_names: Sequence[str], n_repeats: int
) -> tuple[float | None, list[PermutationImportance]]:
    """Return the baseline score and the feature importances in descending order of mean score drop.

    ``scores_df`` has one score per ``VARIANT_KEYS`` pair. Features not permuted because the model ignores them get 0.
    """
    scores = {
        (feature_idx, repeat): score
        for feature_idx, repeat, score in scores_df.dropna().collect()
    }
    baseline = scores.get((UNSHUFFLED, 0))

    def get_score_drop(variant: tuple[int, int]) -> float:
        return (
            round(baseline - scores[variant], 14) + 0.0
            if baseline is not None and variant in scores
            else 0.0
        )

    importances = [
        PermutationImportance(
            name, [get_score_drop((i, repeat)) for repeat in range(n_repeats)]
        )
        for i, name in enumerate(feature_names)
    ]
    return baseline, sorted(importances, key=lambda entry: (-entry.mean, entry.feature))


def shapley_values(
    df: DataFrame,
    id_col: str,
    predict_fn: Callable[[DataFrame], DataFrame],
    background_df: DataFrame,
    n_features: int,
    n_samples: int = 16,
) -> DataFrame:
    """Return each row's ``base_value``, ``prediction`` and ``shapley`` array of ``n_features`` attributions.

    Uses permutation sampling (Strumbelj and Kononenko, 2014): a background row's features are replaced by the
    explained row's one at a time, and each change in the prediction is attributed to the replaced feature.
    Every row draws its own ``n_samples`` rows from the full background set, each with a random feature order
    and its reverse, so sampling errors average out across rows. The attributions sum to the prediction minus
    the base value, which is the mean prediction of the sampled background rows.
    """
    permutations_df = (
        _with_background_samples(df, id_col, background_df, n_features, n_samples)
        .withColumn(
            "_order", expr("sort_array(transform(_lots, (lot, at) -> (lot, at))).at")
        )
        .selectExpr("*", "posexplode(array(_order, reverse(_order))) AS (_way, walk)")
    )
    feature_exprs = ", ".join(
        f"IF(array_position(walk, {i}) <= step, features[{i}], donor[{i}])"
        for i in range(n_features)
    )
    steps_df = permutations_df.withColumn(
        "step", expr(f"explode(sequence(0, {n_features}))")
    ).selectExpr(
        id_col,
        "_draw",
        "_way",
        "step",
        "get(walk, step - 1) AS entered",
        f"array({feature_exprs}) AS features",
    )
    # Taking differences within each permutation gives unused features an attribution of exactly 0.
    prev_prediction = lag("prediction").over(
        Window.partitionBy(id_col, "_draw", "_way").orderBy("step")
    )
    shapley_exprs = ", ".join(
        f"avg(gain) FILTER (WHERE entered = {i})" for i in range(n_features)
    )
    return (
        predict_fn(steps_df)
        .withColumn("gain", col("prediction") - prev_prediction)
        .groupBy(id_col)
        .agg(
            expr("avg(prediction) FILTER (WHERE step = 0) AS base_value"),
            expr(f"max(prediction) FILTER (WHERE step = {n_features}) AS prediction"),
            expr(f"array({shapley_exprs}) AS shapley"),
        )
    )


def tree_shapley_values(
    df: DataFrame,
    id_col: str,
    model: GBTRegressionModel,
    background_df: DataFrame,
    n_samples: int = 16,
) -> DataFrame:
    """Compute ``shapley_values`` for boosted trees from the same permutations, without exploding to a row per step."""
    leaf_sets = LeafSets.of(model)
    n_features = model.numFeatures

    def compute_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *matrices, sort_keys = (
                column.flatten().to_numpy().reshape(len(batch), n_features)
                for column in batch.columns[1:]
            )
            permutations = sort_keys.argsort(axis=1, kind="stable")
            forward, backward = leaf_sets.along_walks(*matrices, permutations)
            contributions = np.empty((n_features, len(batch)))
            np.put_along_axis(
                contributions,
                permutations.T,
                (np.diff(forward, axis=0) + np.diff(backward, axis=0)[::-1]) / 2,
                axis=0,
            )
            yield pa.record_batch(
                [batch[id_col], forward[0], forward[-1], *contributions],
                names=[id_col, *output_cols],
            )

    output_cols = [
        "base_value",
        "prediction",
        *(f"gain_{i}" for i in range(n_features)),
    ]
    schema = df.select(id_col, *(lit(0.0).alias(name) for name in output_cols)).schema
    samples_df = _with_background_samples(
        df, id_col, background_df, n_features, n_samples
    ).select(id_col, "features", "donor", "_lots")
    return (
        samples_df.mapInArrow(compute_contributions, schema)
        .groupBy(id_col)
        .agg(
            avg("base_value").alias("base_value"),
            F.max("prediction").alias("prediction"),
            array(*map(avg, output_cols[2:])).alias("shapley"),
        )
    )


def _with_background_samples(
    df: DataFrame,
    id_col: str,
    background_df: DataFrame,
    n_features: int,
    n_samples: int,
) -> DataFrame:
    """Repeat each row per ``_draw``, adding a background row as ``donor`` and random feature sort keys as ``_lots``.

    A row's samples are consecutive rows of the randomly ordered background set, wrapping around at the end. They
    are joined as one of several overlapping blocks and exploded afterwards, so the exploded rows avoid a shuffle.
    """
    hash_order = [xxhash64(id_col), id_col]
    numbered_df = add_row_numbers(
        background_df.select(id_col, "features"), [], hash_order, "_place"
    )
    n_background = background_df.count() or 1
    blocks = Stored.write(
        numbered_df.withColumn(
            "_at",
            expr(
                f"explode(sequence(_place - 1, {n_background + n_samples - 1}, {n_background}L))"
            ),
        )
        .withColumn(
            "_run",
            expr(f"explode(array(_at DIV {n_samples}, _at DIV {n_samples} - 1))"),
        )
        .groupBy("_run")
        .agg(collect_list_ordered("_at", "features").alias("_donors"))
    )
    start_expr = (
        f"pmod(shiftrightunsigned(xxhash64({id_col}, 'donor'), 2) + 1, {n_background})"
    )
    keyed_df = df.selectExpr(
        id_col,
        "features",
        f"{start_expr} DIV {n_samples} AS _run",
        f"int({start_expr} % {n_samples}) AS _skip",
    )
    # Repartition both sides of the join, since Spark may broadcast either one.
    keyed_df = spread(keyed_df, id_col if blocks.is_small else "_run")
    blocks = blocks.narrowed(spread(blocks.rows, "_run"))
    return (
        lookup_join(keyed_df, blocks, ["_run"], "inner")
        .selectExpr(
            id_col,
            "features",
            f"posexplode(slice(_donors, _skip + 1, {n_samples})) AS (_draw, donor)",
        )
        .withColumn("_draw", col("_draw") + 1)
        .withColumn(
            "_lots",
            array(*(xxhash64(id_col, "_draw", lit(i)) for i in range(n_features))),
        )
    )
