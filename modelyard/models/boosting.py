"""Gradient-boosted trees with early stopping on MLlib, for regression and multiclass classification.

Models read an array column ``features`` and add ``prediction`` or ``probabilities``.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, get, greatest, lit

from modelyard.functions.arrays import normalise_scores
from modelyard.models.training import TrainingSet
from modelyard.operators.metrics import log_loss, one_vs_one_auc
from modelyard.session import parallel_map
from modelyard.sources.folders import read_json, write_json
from modelyard.sources.scratch import scratch_scope

# Lower bound for class scores, which can be zero or negative under squared loss.
MIN_SHARE = 1e-4
# Batch size, in rows times rounds, for computing staged probabilities.
STAGED_ROWS = 2**17
# Below these row counts (total or per leaf), the validation loss plateaus within ``usual_rounds``.
SMALL_DATASET_ROWS = 1000
SMALL_DATASET_ROWS_PER_LEAF = 32
# Safety factor for round estimates based on another model, since too few rounds force a full refit.
ROUND_ESTIMATE_MARGIN = 1.5

Ensemble = GBTClassificationModel | GBTRegressionModel


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees.

    Training stops after ``patience`` consecutive rounds without a better validation score, and the model is
    truncated to the best round. Without validation rows, training runs to ``max_trees``.
    """

    max_depth: int = 5
    learning_rate: float = 0.1
    max_trees: int = 500
    patience: int = 20
    min_leaf_rows: int = 1
    feature_fraction: float = 1.0
    bins: int = 32
    seed: int = 128

    @property
    def usual_rounds(self) -> int:
        """Approximate number of rounds until the loss plateaus at this learning rate."""
        return math.ceil(4 / self.learning_rate)

    def rounds_on(self, n_rows: int) -> int:
        """Estimate the best round for a strong signal; it grows with sqrt(rows), as more data delays overfitting."""
        size_ratio = n_rows / max(
            SMALL_DATASET_ROWS, SMALL_DATASET_ROWS_PER_LEAF * 2**self.max_depth
        )
        return math.ceil(self.usual_rounds * math.sqrt(max(size_ratio, 1)))

    def rounds_like(self, best_rounds: Mapping["Boosting", int]) -> int:
        """Estimate the best round from the same-depth model with the closest learning rate, or return 0 if none."""
        ratios = {
            other: other.learning_rate / self.learning_rate for other in best_rounds
        }
        same_depth = (
            other for other in best_rounds if other.max_depth == self.max_depth
        )
        nearest = min(
            same_depth, key=lambda other: abs(math.log(ratios[other])), default=None
        )
        return (
            math.ceil(
                ROUND_ESTIMATE_MARGIN
                * best_rounds[nearest]
                * math.sqrt(ratios[nearest])
            )
            if nearest
            else 0
        )

    def fit_trees(
        self, data: TrainingSet, label_expr: str, n_trees: int, squared_loss: bool
    ) -> Ensemble:
        """Fit exactly ``n_trees`` trees on the training rows, with the SQL expression ``label_expr`` as the target."""
        estimator = (GBTRegressor if squared_loss else GBTClassifier)(
            featuresCol="vector",
            weightCol="weight",
            maxDepth=self.max_depth,
            # MLlib fits trees to twice the residual under squared loss.
            stepSize=self.learning_rate / 2 if squared_loss else self.learning_rate,
            maxIter=n_trees,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=(
                "all" if self.feature_fraction >= 1 else str(self.feature_fraction)
            ),
            maxBins=max(self.bins, data.widest_arity),
            seed=self.seed,
        )
        with data.turns:
            return estimator.fit(
                data.rows.where("NOT is_valid").withColumn(
                    "label", expr(f"double({label_expr})")
                )
            )


def fit_with_early_stopping[Model](
    fit_fn: Callable[[int], Model],
    loss_fn: Callable[[Model], Sequence[float]],
    settings: Boosting,
    guess: int = 1,
) -> tuple[Model, list[float]]:
    """Fit until early stopping triggers; return the model and its per-round validation losses up to that point.

    MLlib supports neither patience nor warm starts, so the model is refitted with more trees each time; each fit
    reproduces the previous one's trees. A good ``guess`` of the best round saves refits without changing the result.
    """
    n_trees = guess + settings.patience
    while True:
        # Near max_trees, fitting the remaining trees now is cheaper than risking another full refit.
        n_trees = (
            settings.max_trees if 3 * n_trees > 2 * settings.max_trees else n_trees
        )
        model = fit_fn(n_trees)
        losses, best_idx = loss_fn(model), 0
        for i, loss in enumerate(losses):
            best_idx = i if loss < losses[best_idx] else best_idx
            if i - best_idx == settings.patience or i + 1 == settings.max_trees:
                return model, list(losses[: i + 1])
        n_trees = 2 * best_idx + settings.patience + 1


def best_round(losses: Sequence[float]) -> int:
    """Return the 1-based round with the lowest loss, choosing the earliest on ties."""
    return int(np.argmin(losses)) + 1


@dataclass(frozen=True)
class BoostedRegressor:
    """Gradient-boosted tree regressor with squared loss."""

    trees: GBTRegressionModel

    @classmethod
    def fit(
        cls,
        data: TrainingSet,
        settings: Boosting,
        label_expr: str = "label",
        keep_all: bool = False,
        guess: int = 0,
    ) -> "BoostedRegressor":
        """Fit on the training rows; ``keep_all`` also keeps the trees between the best round and the stopping round.

        If no ``guess`` of the best round is given, it is estimated from the row count.
        """
        if not data.n_train:
            raise ValueError("there are no training rows")

        def fit_n_trees(n_trees: int) -> "BoostedRegressor":
            return cls(settings.fit_trees(data, label_expr, n_trees, squared_loss=True))

        if not data.n_valid:
            return fit_n_trees(settings.max_trees)
        valid_df = data.rows.where("is_valid").withColumn(
            "label", expr(f"double({label_expr})")
        )
        guess = guess or settings.rounds_on(data.n_train)
        model, losses = fit_with_early_stopping(
            fit_n_trees, lambda model: model.staged_rmse(valid_df), settings, guess
        )
        return cls(
            _truncate_ensemble(
                model.trees, len(losses) if keep_all else best_round(losses)
            )
        )

    @property
    def n_trees(self) -> int:
        """Number of trees in the ensemble."""
        return self.trees.getNumTrees

    def gain_shares(self) -> list[float]:
        """Return the normalised gain-based importance of each feature."""
        return self.trees.featureImportances.toArray().tolist()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.trees.transform(_with_vector(df)).drop("vector")

    def staged_rmse(self, df: DataFrame) -> list[float]:
        """Return the RMSE on ``TrainingSet`` rows after each round, computed in a single pass."""
        return np.sqrt(self.trees.evaluateEachIteration(df, "squared")).tolist()

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.trees.save(path)

    @classmethod
    def load(cls, path: str) -> "BoostedRegressor":
        """Load a saved model."""
        return cls(GBTRegressionModel.load(path))


@dataclass(frozen=True)
class BoostedClassifier:
    """One-vs-rest gradient-boosted classifier, since MLlib's ``GBTClassifier`` only supports binary labels.

    Logistic loss suits well-separated classes; the per-class log odds are combined with a softmax. Squared
    loss starts each class at its prior instead of converging to it tree by tree, which suits rare classes
    and weak signals. Classes without training rows have no model in ``members``.
    """

    classes: int
    members: dict[int, Ensemble]
    squared_loss: bool

    @classmethod
    def of_length(
        cls,
        data: TrainingSet,
        settings: Boosting,
        n_trees: int | Mapping[int, int],
        squared_loss: bool = False,
    ) -> "BoostedClassifier":
        """Fit with a fixed number of trees, given either as one count for all classes or per class."""

        def fit_member(class_id: int) -> Ensemble:
            class_n_trees = n_trees if isinstance(n_trees, int) else n_trees[class_id]
            return settings.fit_trees(
                data, f"label = {class_id}", class_n_trees, squared_loss
            )

        return cls._of_members(data, fit_member, squared_loss)

    @classmethod
    def fit_by_auc(
        cls, data: TrainingSet, settings: Boosting, guess: int = 0
    ) -> tuple["BoostedClassifier", list[float]]:
        """Fit with logistic loss and joint early stopping on validation AUC; return the model and per-round AUCs.

        AUC needs at least two classes in the validation set; with one, log loss is used and no scores are returned.
        Ranking the validation rows is expensive, so each refit is evaluated only on the rounds it adds. A good
        ``guess`` of the best round saves refits without changing the result.
        """
        if not (data.n_train and data.n_valid):
            return cls.of_length(data, settings, settings.max_trees), []
        valid_df = data.rows.where("is_valid")
        loss_history = []
        model_by_round = []

        def evaluate(model: "BoostedClassifier") -> list[float]:
            if data.valid_varies:
                new_losses = [
                    -auc for auc in model.staged_auc(valid_df, len(loss_history))
                ]
            else:
                new_losses = model.staged_log_loss(valid_df, len(loss_history))
            loss_history.extend(new_losses)
            model_by_round.extend([model] * len(new_losses))
            return loss_history

        guess = max(guess, settings.patience // 2 + 1)
        _, losses = fit_with_early_stopping(
            partial(cls.of_length, data, settings), evaluate, settings, guess
        )
        model = model_by_round[best_round(losses) - 1]
        truncated = {
            class_id: _truncate_ensemble(member, best_round(losses))
            for class_id, member in model.members.items()
        }
        return replace(model, members=truncated), (
            [-loss for loss in losses] if data.valid_varies else []
        )

    @classmethod
    def fit_shares(
        cls, data: TrainingSet, settings: Boosting, guess: int = 0
    ) -> "BoostedClassifier":
        """Fit with squared loss, early stopping each per-class model on its own validation error.

        The ``guess`` of the best round defaults to ``usual_rounds``, which assumes a weak signal that plateaus early.
        """
        guess = guess or settings.usual_rounds

        def fit_member(class_id: int) -> Ensemble:
            return BoostedRegressor.fit(
                data, settings, f"label = {class_id}", guess=guess
            ).trees

        return cls._of_members(data, fit_member, True)

    @classmethod
    def _of_members(
        cls, data: TrainingSet, fit_fn: Callable[[int], Ensemble], squared_loss: bool
    ) -> "BoostedClassifier":
        present_classes = [
            class_id for class_id, weight in enumerate(data.class_weights) if weight
        ]
        members = parallel_map(data.rows.sparkSession, fit_fn, present_classes)
        return cls(
            len(data.class_weights), dict(zip(present_classes, members)), squared_loss
        )

    @property
    def n_trees(self) -> int:
        """Number of trees in the largest per-class model."""
        return max((member.getNumTrees for member in self.members.values()), default=0)

    def used_features(self) -> list[int]:
        """Return the indices of the features used in at least one split."""
        importances = (
            member.featureImportances.toArray() for member in self.members.values()
        )
        return np.flatnonzero(sum(importances)).tolist()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` in class order; they sum to 1 and are uniform if no per-class model was fitted."""
        scored_df = _with_vector(df)
        class_scores = [lit(0.0 if self.members else 1.0)] * self.classes
        for class_id, member in self.members.items():
            output_col = f"_member_{class_id}"
            if self.squared_loss:
                scored_df = _transform_with_outputs(
                    member, scored_df, predictionCol=output_col
                )
                class_scores[class_id] = greatest(output_col, lit(MIN_SHARE))
            else:
                scored_df = _transform_with_outputs(
                    member, scored_df, rawPredictionCol=output_col
                )
                class_scores[class_id] = exp(
                    2 * get(vector_to_array(col(output_col)), 1)
                )
        scored_df = scored_df.withColumn(
            "_shares", array(*class_scores).cast("array<double>")
        )
        return scored_df.select(
            *df.columns, normalise_scores("_shares").alias("probabilities")
        )

    def staged_log_loss(self, df: DataFrame, skip_rounds: int = 0) -> list[float]:
        """Return the log loss on ``TrainingSet`` rows for each round after the first ``skip_rounds``."""
        by_round = (
            self._staged(df, skip_rounds)
            .groupBy("round")
            .agg(log_loss("probabilities", "label"))
        )
        return [loss for _, loss in sorted(by_round.collect())]

    def staged_auc(self, df: DataFrame, skip_rounds: int = 0) -> list[float]:
        """Return the one-vs-one ROC AUC on ``TrainingSet`` rows for each round after the first ``skip_rounds``."""
        with scratch_scope(df.sparkSession):
            by_round = one_vs_one_auc(
                self._staged(df, skip_rounds),
                ["round"],
                "label",
                "probabilities",
                self.classes,
            )
            return [auc for _, auc in sorted(by_round.collect())]

    def _staged(self, df: DataFrame, skip_rounds: int) -> DataFrame:
        """Compute per-round probabilities from cumulative sums of leaf values, traversing each tree once per row."""
        n_classes = self.classes
        n_rounds = self.n_trees - skip_rounds
        squared_loss = self.squared_loss
        leaf_tables = {
            class_id: _weighted_leaf_values(member)
            for class_id, member in self.members.items()
        }
        chunk_size = max(STAGED_ROWS // n_rounds, 1)

        def predict_staged(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch.slice(i, chunk_size)
                for batch in batches
                for i in range(0, len(batch), chunk_size)
            ):
                scores = np.zeros((len(chunk), n_rounds, n_classes))
                for (class_id, leaf_table), leaves in zip(
                    leaf_tables.items(), chunk.columns[1:]
                ):
                    leaf_indices = (
                        leaves.flatten().to_numpy().astype(int).reshape(len(chunk), -1)
                    )
                    margins = leaf_table[
                        np.arange(len(leaf_table)), leaf_indices
                    ].cumsum(axis=1)
                    margins = margins.take(
                        range(skip_rounds, skip_rounds + n_rounds), axis=1, mode="clip"
                    )
                    scores[..., class_id] = (
                        margins.clip(MIN_SHARE) if squared_loss else np.exp(2 * margins)
                    )
                probs = (scores / scores.sum(axis=2, keepdims=True)).ravel()
                yield pa.record_batch(
                    {
                        "round": np.tile(np.arange(n_rounds), len(chunk)),
                        "label": chunk["label"].to_numpy().repeat(n_rounds),
                        "probabilities": pa.ListArray.from_arrays(
                            np.arange(0, len(probs) + 1, n_classes), probs
                        ),
                    }
                )

        for class_id, member in self.members.items():
            df = _transform_with_outputs(member, df, leafCol=f"_leaves_{class_id}")
        leaf_cols = (
            vector_to_array(col(f"_leaves_{class_id}")).alias(f"leaves_{class_id}")
            for class_id in self.members
        )
        leaves_df = df.select(col("label").cast("int"), *leaf_cols)
        return leaves_df.mapInArrow(
            predict_staged, "round long, label int, probabilities array<double>"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        parallel_map(
            spark,
            lambda class_id: self.members[class_id].save(f"{path}/class-{class_id}"),
            self.members,
        )
        metadata = {
            "classes": self.classes,
            "members": list(self.members),
            "squared_loss": self.squared_loss,
        }
        write_json(spark, f"{path}/layout.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedClassifier":
        """Load a saved model."""
        metadata = read_json(spark, f"{path}/layout.json")
        model_cls = (
            GBTRegressionModel if metadata["squared_loss"] else GBTClassificationModel
        )
        members = parallel_map(
            spark,
            lambda class_id: model_cls.load(f"{path}/class-{class_id}"),
            metadata["members"],
        )
        return cls(
            metadata["classes"],
            dict(zip(metadata["members"], members)),
            metadata["squared_loss"],
        )


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector(col("features")))


def _transform_with_outputs(
    model: Ensemble, df: DataFrame, **output_cols: str
) -> DataFrame:
    """Apply the model, adding only the requested output columns."""
    columns = (
        dict.fromkeys(["predictionCol", "rawPredictionCol", "probabilityCol"], "")
        | output_cols
    )
    return model.transform(
        df,
        {
            model.getParam(name): columns[name]
            for name in columns
            if model.hasParam(name)
        },
    )


def _truncate_ensemble[Model: Ensemble](model: Model, n_trees: int) -> Model:
    """Return a model with only the first ``n_trees`` trees, using the JVM constructor that PySpark does not expose."""
    java_model = model._java_obj
    args = (
        java_model.uid(),
        java_model.trees()[:n_trees],
        java_model.treeWeights()[:n_trees],
        java_model.numFeatures(),
    )
    constructor = getattr(SparkSession.active()._jvm, java_model.getClass().getName())
    return type(model)(constructor(*args).setFeaturesCol("vector")).setFeaturesCol(
        "vector"
    )


def _weighted_leaf_values(model: Ensemble) -> np.ndarray:
    """Return weighted leaf values as a (tree, leaf) array. Relies on ``toDebugString`` listing leaves by index."""
    tree_dumps = re.split(r"Tree \d+ \(weight", model.toDebugString)[1:]
    leaves = [
        [float(value) for value in re.findall(r"Predict: (\S+)", dump)]
        for dump in tree_dumps
    ]
    leaf_table = np.zeros((len(leaves), max(map(len, leaves))))
    for row, values, weight in zip(leaf_table, leaves, model.treeWeights, strict=True):
        row[: len(values)] = np.multiply(values, weight)
    return leaf_table
