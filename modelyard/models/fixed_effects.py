"""Cross-validated least squares with fixed effects for a high-cardinality key.

The dummy variables are never built. By the Frisch-Waugh-Lovell theorem, the remaining coefficients follow
from cross-products demeaned within each key, and a key's fixed effect is then its mean residual.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    expr,
    get,
    posexplode_outer,
)

from modelyard.functions.arrays import dot, literal_array
from modelyard.models.linear import COLLINEAR, cross_products, smallest_norm_solution
from modelyard.operators.joins import lookup_join
from modelyard.session import parallel_map
from modelyard.sources.scratch import Stored


def held_out_predictions(
    df: DataFrame, key_col: str, n_features: int, n_folds: int
) -> DataFrame:
    """Repeat every row for each ``held_out`` fold, adding the ``prediction`` of a model fitted on the other folds.

    ``df`` must contain ``key_col``, ``fold``, ``label`` and a ``features`` array of length ``n_features``. The
    prediction is null for keys that occur only in the held-out fold.
    """
    vectors_df = df.withColumn("_vector", array_append("features", col("label")))
    fold_sums_df = vectors_df.groupBy(key_col, "fold").agg(
        expr("count(*) AS n"),
        *(expr(f"sum(_vector[{i}]) AS sum_{i}") for i in range(n_features + 1)),
    )
    mean_exprs = ", ".join(f"sum(sum_{i}) / sum(n)" for i in range(n_features + 1))
    key_means = Stored.write(
        fold_sums_df.withColumn(
            "held_out", expr(f"explode(sequence(0, {n_folds - 1}))")
        )
        .where("fold != held_out")
        .groupBy(key_col, "held_out")
        .agg(expr("sum(n) AS n"), expr(f"array({mean_exprs}) AS centre"))
    )
    fold_products, between_products = parallel_map(
        df.sparkSession,
        lambda args: cross_products(*args),
        [
            (vectors_df, col("_vector"), n_features + 1, col("fold"), n_folds),
            (
                key_means.rows,
                col("centre"),
                n_features + 1,
                col("held_out"),
                n_folds,
                col("n"),
            ),
        ],
    )
    train_products = [
        np.delete(fold_products, fold, axis=0).sum(axis=0) for fold in range(n_folds)
    ]
    slopes = np.array(
        [
            _within_slopes(total, between)
            for total, between in zip(train_products, between_products)
        ]
    )
    slopes_col = literal_array(slopes.tolist(), "array<double>")
    linear_terms_df = key_means.rows.withColumn(
        "_sloped", dot(F.slice("centre", 1, n_features), get(slopes_col, "held_out"))
    )
    effects = key_means.narrowed(
        linear_terms_df.selectExpr(
            key_col, "held_out", f"centre[{n_features}] - _sloped AS _effect"
        )
    )

    @arrow_udf("array<double>")
    def compute_linear_terms(features: pa.Array) -> pa.Array:
        linear_terms = features.flatten().to_numpy().reshape(-1, n_features) @ slopes.T
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * n_folds, linear_terms.ravel()
        )

    exploded_df = df.select(
        "*",
        posexplode_outer(compute_linear_terms("features")).alias("held_out", "_sloped"),
    )
    joined_df = lookup_join(exploded_df, effects, [key_col, "held_out"])
    return joined_df.selectExpr(
        *df.columns, "held_out", "_effect + _sloped AS prediction"
    )


def _within_slopes(total: np.ndarray, between: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.diag(total))
    scale[scale == 0] = 1
    within = (total - between) / np.outer(scale, scale)
    return (
        smallest_norm_solution(within[:-1, :-1], within[:-1, -1], COLLINEAR)
        * scale[-1]
        / scale[:-1]
    )
