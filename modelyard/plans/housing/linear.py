"""Linear price models: a baseline with building fixed effects, and models fitted on the design matrix."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from modelyard.models import explain, tuning
from modelyard.models.fixed_effects import held_out_predictions
from modelyard.models.linear import (
    LinearModel,
    Moments,
    Penalty,
    cross_validate,
    mean_score,
)
from modelyard.operators.encoders import StandardScale, collect_levels, one_hot
from modelyard.operators.joins import lookup_join
from modelyard.operators.metrics import r_squared
from modelyard.operators.reshape import create_small_table
from modelyard.operators.sampling import (
    contiguous_fold,
    random_holdout_split,
    is_in_latest_fraction,
    shuffled_fold,
)
from modelyard.plans.housing.features import ATTRIBUTES, TEXT_COLUMNS, DesignMatrix
from modelyard.session import run_concurrently
from modelyard.sources.scratch import Stored, materialize

NUM_FOLDS = 5
NUM_PERMUTATIONS = 5
MODEL_FAMILIES = ["lasso", "ridge", "elastic_net"]
SEARCH_SPACE = {
    "family": tuning.one_of(MODEL_FAMILIES),
    "alpha": tuning.uniform(0.1, 10),
    "l1_ratio": tuning.uniform(0.1, 0.9),
}


def baseline_cross_validation(cleaned_df: DataFrame) -> DataFrame:
    """Compute R2 per contiguous fold for a model of size, rooms, neighbourhood and building fixed effects.

    The prediction is undetermined for a neighbourhood and building pair absent from the training folds, so
    those listings are counted in ``n_unseen`` instead of scored.
    """
    spark = cleaned_df.sparkSession
    complete_df = materialize(cleaned_df.select("listing_id", *ATTRIBUTES).dropna())
    fold, neighbourhoods = run_concurrently(
        spark,
        lambda: contiguous_fold(complete_df, "listing_id", NUM_FOLDS),
        lambda: collect_levels(complete_df, "neighbourhood"),
    )
    numeric_cols = ["size", "bedrooms", "bathrooms"]
    features = array(*numeric_cols, *one_hot("neighbourhood", neighbourhoods).values())
    df = complete_df.select(*TEXT_COLUMNS, fold, "price", features).toDF(
        *TEXT_COLUMNS, "fold", "label", "features"
    )
    predictions, fold_coverage = run_concurrently(
        spark,
        lambda: held_out_predictions(
            df, "building", len(numeric_cols) + len(neighbourhoods), NUM_FOLDS
        ),
        lambda: Stored.write(
            df.groupBy(*TEXT_COLUMNS).agg(
                expr("min(fold) < max(fold) AS in_other_folds")
            )
        ),
    )
    role = expr(
        "CASE WHEN fold != held_out THEN 'train' WHEN in_other_folds THEN 'valid' ELSE 'unseen' END"
    )
    grouped = lookup_join(predictions, fold_coverage, TEXT_COLUMNS).groupBy(
        "held_out", role
    )
    metrics = {
        row[:2]: row[2:]
        for row in grouped.agg(count("*"), r_squared("label", "prediction")).collect()
    }
    results = []
    for fold_id in range(NUM_FOLDS):
        counts, scores = zip(
            *(
                metrics.get((fold_id, name), (0, None))
                for name in ("train", "valid", "unseen")
            )
        )
        results.append((fold_id, *counts, *scores[:2]))
    mean_valid_r2 = mean_score(result[-1] for result in results)
    schema = """fold int, n_train bigint, n_valid bigint, n_unseen bigint, train_r2 double, valid_r2 double,
        mean_valid_r2 double"""
    return create_small_table(
        spark, [(*result, mean_valid_r2) for result in results], schema
    )


@dataclass(frozen=True)
class LinearStudy:
    """Fits and evaluates linear models on the standardised features of complete design matrix rows."""

    rows: DataFrame
    names: list[str]
    scale: StandardScale

    @classmethod
    def of(cls, features_df: DataFrame) -> "LinearStudy":
        """Fit the scaler on all listings, then keep those with a price and no missing features."""
        design = DesignMatrix.fit(features_df)
        return cls(
            design.complete_rows(features_df).select("listing_id", "features", "label"),
            design.names,
            design.scale,
        )

    def moments(self) -> Moments:
        """Compute the moments over all rows."""
        return Moments.measure(self.rows, self.scale)[0]

    def coefficients(self, model: LinearModel) -> dict[str, float]:
        """Return the model's coefficients by feature name, plus its ``intercept``."""
        return {**dict(zip(self.names, model.slopes)), "intercept": model.intercept}

    def shuffled_cross_validation(self) -> DataFrame:
        """Compute the training and validation R2 of a least-squares model for each shuffled fold."""
        folds = Moments.measure(
            self.rows, self.scale, shuffled_fold("listing_id", NUM_FOLDS), NUM_FOLDS
        )
        row_count = Moments.pooled(folds).rows
        rows = [
            (fold_id, row_count - fold.rows, fold.rows, *scores)
            for fold_id, (fold, scores) in enumerate(zip(folds, cross_validate(folds)))
        ]
        schema = (
            "fold int, n_train bigint, n_valid bigint, train_r2 double, valid_r2 double"
        )
        return create_small_table(self.rows.sparkSession, rows, schema)

    def penalized_models(self) -> DataFrame:
        """Return the coefficients and objective of each model family at its default regularisation strength."""
        moments, rows = self.moments(), []
        for family in MODEL_FAMILIES if moments.rows else []:
            penalty = Penalty.of_family(family, moments.rows)
            model = moments.fit(penalty)
            objective = moments.objective(model, penalty)
            rows += [
                (family, name, value, objective)
                for name, value in self.coefficients(model).items()
            ]
        schema = "model string, feature string, coefficient double, objective double"
        return create_small_table(self.rows.sparkSession, rows, schema)

    def permutation_importance(self) -> DataFrame:
        """Rank features by the drop in least-squares R2 on the latest 20% of listings when each is permuted."""
        is_validation = is_in_latest_fraction(self.rows, "listing_id")
        model, pairs = run_concurrently(
            self.rows.sparkSession,
            lambda: Moments.measure(self.rows.where(~is_validation), self.scale)[
                0
            ].fit(),
            lambda: explain.with_donors(
                self.rows.where(is_validation), "listing_id", NUM_PERMUTATIONS
            ),
        )
        predictions = explain.shuffled_linear_predictions(
            pairs, model.unscaled(self.scale)
        )
        scores = predictions.groupBy(*explain.VARIANT_KEYS).agg(
            r_squared("label", "prediction")
        )
        _, importances = explain.permutation_importance(
            scores, self.names, NUM_PERMUTATIONS
        )
        coefficients = self.coefficients(model)
        rows = [
            (
                entry.feature,
                coefficients[entry.feature],
                entry.mean,
                entry.deviation,
                rank,
                entry.mean > 0,
            )
            for rank, entry in enumerate(importances, start=1)
        ]
        schema = """feature string, coefficient double, importance_mean double, importance_std double, rank int,
            selected boolean"""
        return create_small_table(self.rows.sparkSession, rows, schema)

    def holdout_prices(self, trial: dict) -> DataFrame:
        """Fit on the ``train`` split with a trial's penalty and predict all prices, adding the metrics to each row."""
        df = self.rows.withColumn("role", random_holdout_split("listing_id"))
        train, validation = Moments.measure(df, self.scale, col("role") == "valid", 2)
        params = {name: trial[name] for name in SEARCH_SPACE}
        model = train.fit(Penalty.of_family(rows=train.rows, **params))
        train_rmse = math.sqrt(train.squared_error(model) / max(train.rows, 1))
        summary = params | {
            "train_rmse": train_rmse,
            "valid_r2": validation.r_squared(model),
        }
        predictions = model.unscaled(self.scale).predict(
            df if train.rows else df.limit(0)
        )
        prices_df = predictions.selectExpr(
            "listing_id", "role", "label AS price", "prediction AS predicted_price"
        )
        return prices_df.withColumns(
            {
                name: lit(value).cast("string" if name == "family" else "double")
                for name, value in summary.items()
            }
        )

    def tune(self, trials_dir: str, num_trials: int) -> tuning.Search[LinearModel]:
        """Tune the regularisation hyperparameters by cross-validated R2, recording the trials in ``trials_dir``."""
        folds = Moments.measure(
            self.rows,
            self.scale,
            contiguous_fold(self.rows, "listing_id", NUM_FOLDS),
            NUM_FOLDS,
        )
        pooled_moments = Moments.pooled(folds)
        candidate_params = [
            params if params["family"] == "elastic_net" else params | {"l1_ratio": None}
            for params in tuning.draw_settings(SEARCH_SPACE, num_trials)
        ]
        return tuning.tune_models(
            self.rows.sparkSession,
            trials_dir,
            candidate_params,
            fit=lambda params: pooled_moments.fit(
                Penalty.of_family(rows=pooled_moments.rows, **params)
            ),
            assess=lambda params, _: {
                "cv_r2": mean_score(r2 for _, r2 in cross_validate(folds, **params))
            },
            score="cv_r2",
            workers=2,
        )
