"""Fits ``al*ln(2*(x-xl0)) + yl0 + ac*cos(pi*(x-xc0)*wc) + yx*x + yc0`` to each of many curves.

The log term is fitted first, then the periodic and linear terms are fitted to its residuals. Curves small
enough for a single task are fitted there in batches. Larger curves stay distributed: the same optimiser is
used, but each iteration runs as one Spark aggregation over all their points.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_distinct,
    col,
    cos,
    expr,
    isnotnull,
    log,
    size,
    when,
)

from modelyard.functions.numeric import ColumnOrName, as_column, is_finite
from modelyard.models.least_squares import levenberg_marquardt
from modelyard.models.sums import sum_over_rows
from modelyard.operators.cleaning import drop_non_finite
from modelyard.operators.joins import lookup_join
from modelyard.operators.reshape import union_all
from modelyard.operators.skew import apply_by_group_size
from modelyard.session import spread, task_count
from modelyard.sources.scratch import materialize

# Initial parameter values: the log term first, then the periodic and linear terms.
INITIAL_PARAMS = {
    "al": 0.5,
    "xl0": 0.0,
    "yl0": 0.0,
    "ac": 3.0,
    "xc0": 1.0,
    "wc": 0.5,
    "yx": 0.1,
    "yc0": 0.0,
}
NUM_LOG_PARAMS = 3
MIN_DISTINCT_X = 10
TOLERANCE = 1e-10
MAX_ITERATIONS = 500

LARGE_CURVES_PER_BATCH = 20_000
POINTS_PER_BATCH = 50_000

FIT_SCHEMA = "curve_id bigint, n_points bigint, status string, " + ", ".join(
    f"{name} double" for name in (*INITIAL_PARAMS, "rmse", "r2")
)
CURVE_STATS_EXPRS = (
    "count(x) AS n_points",
    "min(x) AS low",
    "max(x) AS high",
    "IF(min(y) < max(y), var_pop(y), NULL) AS variance",
)

# Maps curve indices and the parameters of one or both stages to the last stage's cross-product matrices.
CurveProducts = Callable[[np.ndarray, np.ndarray], np.ndarray]


def evaluate_curve(x: ColumnOrName) -> Column:
    """Evaluate the fitted curve at ``x`` using the parameter columns; null where the logarithm is undefined."""
    x = as_column(x)
    al, xl0, yl0, ac, xc0, wc, yx, yc0 = map(col, INITIAL_PARAMS)
    return (
        al * log(2 * (x - xl0))
        + yl0
        + ac * cos(math.pi * (x - xc0) * wc)
        + yx * x
        + yc0
    )


def fit_curves_by_key(points: DataFrame) -> DataFrame:
    """Fit each curve and return one row per ``curve_id`` with its ``status``, parameters, ``rmse`` and ``r2``.

    Points must have a unique ``point_id`` and are ignored unless ``x`` and ``y`` are finite. ``status`` is
    ``too_few``, ``failed`` or ``ok``.
    """
    is_valid = is_finite("x") & is_finite("y")
    masked_df = points.select(
        "curve_id",
        "point_id",
        *(when(is_valid, col(name)).alias(name) for name in ("x", "y")),
    )
    return apply_by_group_size(masked_df, ["curve_id"], _fit_in_tasks, _fit_distributed)


def curve_residuals(points: DataFrame) -> DataFrame:
    """Return ``curve_id`` and ``residual`` for every finite point of the successfully fitted curves."""
    fits_df = fit_curves_by_key(points).where("status = 'ok'")
    joined_df = lookup_join(
        drop_non_finite(points, ["x", "y"]), fits_df, ["curve_id"], "inner"
    )
    return joined_df.select(
        "curve_id", (col("y") - evaluate_curve("x")).alias("residual")
    )


def _fit_in_tasks(points: DataFrame) -> DataFrame:
    def fit_batch(curves: pa.RecordBatch) -> pa.RecordBatch:
        x, y = (field.to_numpy() for field in curves["points"].flatten().flatten())
        sizes = curves["n_points"].to_numpy()
        point_to_curve = np.arange(len(sizes)).repeat(sizes)

        def compute_products(indices: np.ndarray, params: np.ndarray) -> np.ndarray:
            mask = np.isin(np.arange(len(sizes)), indices)[point_to_curve]
            return _sum_products(x[mask], y[mask], sizes[indices], params)

        with np.errstate(all="ignore"):
            return _fit_two_stages(curves, compute_products)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = batch["n_points"].to_numpy().cumsum() // POINTS_PER_BATCH
            for offset, count in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
            ):
                yield fit_batch(batch.slice(offset, count))

    points_expr = (
        "sort_array(collect_list(IF(x IS NULL, NULL, struct(x, y)))) AS points"
    )
    curves_df = (
        spread(points, "curve_id")
        .groupBy("curve_id")
        .agg(*map(expr, (*CURVE_STATS_EXPRS, points_expr)))
    )
    return curves_df.withColumn(
        "distinct_x", size(array_distinct("points.x"))
    ).mapInArrow(fit_partition, FIT_SCHEMA)


def _fit_distributed(points: DataFrame) -> DataFrame:
    spark = points.sparkSession
    # Range-partition before materialising so each iteration can skip the files of curves it does not need.
    points = materialize(
        points.repartitionByRange(task_count(spark), "curve_id", "point_id").drop(
            "point_id"
        )
    )
    stats_df = points.groupBy("curve_id").agg(
        *map(expr, (*CURVE_STATS_EXPRS, "count(DISTINCT x) AS distinct_x"))
    )

    def fit_batch(rows: Sequence[Row]) -> DataFrame:
        curves = pa.RecordBatch.from_pylist([row.asDict() for row in rows])
        curve_ids = curves["curve_id"].to_numpy()
        with np.errstate(all="ignore"):
            fits = _fit_two_stages(
                curves,
                lambda indices, params: _sum_products_distributed(
                    points, curve_ids[indices], params
                ),
            )
        return spark.createDataFrame(pa.Table.from_batches([fits]))

    sorted_stats = materialize(stats_df).orderBy("curve_id").toLocalIterator()
    return union_all(map(fit_batch, batched(sorted_stats, LARGE_CURVES_PER_BATCH)))


def _sum_products_distributed(
    points: DataFrame, curve_ids: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Aggregate ``_sum_products`` over all points of the given curves. ``curve_ids`` must be sorted ascending."""

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        batch = batch.filter(np.isin(batch["curve_id"], curve_ids)).sort_by("curve_id")
        if len(batch):
            batch_curve_ids, sizes = np.unique(batch["curve_id"], return_counts=True)
            indices = np.searchsorted(curve_ids, batch_curve_ids)
            sums[indices] += _sum_products(
                batch["x"].to_numpy(), batch["y"].to_numpy(), sizes, params[indices]
            )

    n_free_params = (
        NUM_LOG_PARAMS
        if params.shape[1] == NUM_LOG_PARAMS
        else len(INITIAL_PARAMS) - NUM_LOG_PARAMS
    )
    filtered_df = points.where(
        col("curve_id").between(int(curve_ids[0]), int(curve_ids[-1])) & isnotnull("x")
    )
    return sum_over_rows(
        filtered_df, accumulate, (len(curve_ids), n_free_params + 1, n_free_params + 1)
    )


def _sum_products(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Return the cross-products of the Jacobian and residuals for each contiguous group of ``sizes`` points."""
    al, xl0, yl0, *periodic_params = params.T.repeat(sizes, axis=1)
    log_term = np.log(2 * (x - xl0))
    residual = al * log_term + yl0 - y
    if periodic_params:
        ac, xc0, wc, yx, yc0 = periodic_params
        angle = np.pi * (x - xc0)
        cos_term = np.cos(angle * wc)
        sin_term = ac * np.sin(angle * wc)
        augmented = np.stack(
            [
                cos_term,
                sin_term * np.pi * wc,
                -sin_term * angle,
                x,
                x**0,
                residual + ac * cos_term + yx * x + yc0,
            ],
            axis=1,
        )
    else:
        augmented = np.stack([log_term, -al / (x - xl0), x**0, residual], axis=1)
    ends = sizes.cumsum()
    return np.stack(
        [
            augmented[start:end].T @ augmented[start:end]
            for start, end in zip(ends - sizes, ends)
        ]
    )


def _fit_log_stage(
    products_fn: CurveProducts,
    curve_indices: np.ndarray,
    x_min: np.ndarray,
    x_max: np.ndarray,
) -> tuple:
    """Fit the log term (stage one) and return its parameters and convergence flags.

    ``xl0`` is reparameterised as ``log(x_min - xl0)`` so that it always stays below the smallest x.
    """

    def to_model_params(
        trial_params: np.ndarray, curve_x_min: np.ndarray
    ) -> np.ndarray:
        return np.column_stack(
            [
                trial_params[:, 0],
                curve_x_min - np.exp(trial_params[:, 1]),
                trial_params[:, 2],
            ]
        )

    def compute_products(indices: np.ndarray, trial_params: np.ndarray) -> np.ndarray:
        chain_factors = np.ones((len(indices), NUM_LOG_PARAMS + 1))
        chain_factors[:, 1] = -np.exp(trial_params[:, 1])
        return (
            products_fn(
                curve_indices[indices], to_model_params(trial_params, x_min[indices])
            )
            * chain_factors[:, :, None]
            * chain_factors[:, None, :]
        )

    initial_params = np.tile(
        list(INITIAL_PARAMS.values())[:NUM_LOG_PARAMS], (len(curve_indices), 1)
    )
    initial_params[:, 1] = np.log(
        np.where(
            x_min > INITIAL_PARAMS["xl0"],
            x_min - INITIAL_PARAMS["xl0"],
            (x_max - x_min) / 100,
        )
    )
    solution, _, converged = levenberg_marquardt(
        compute_products, initial_params, TOLERANCE, MAX_ITERATIONS
    )
    return to_model_params(solution, x_min), converged


def _fit_periodic_stage(
    products_fn: CurveProducts, curve_indices: np.ndarray, log_params: np.ndarray
) -> tuple:
    """Fit the periodic and linear terms (stage two) and return their parameters, SSE and convergence flags."""

    def compute_products(indices: np.ndarray, trial_params: np.ndarray) -> np.ndarray:
        return products_fn(
            curve_indices[indices], np.hstack([log_params[indices], trial_params])
        )

    initial_params = np.tile(
        list(INITIAL_PARAMS.values())[NUM_LOG_PARAMS:], (len(curve_indices), 1)
    )
    return levenberg_marquardt(
        compute_products, initial_params, TOLERANCE, MAX_ITERATIONS
    )


def _fit_two_stages(
    curves: pa.RecordBatch, products_fn: CurveProducts
) -> pa.RecordBatch:
    """Fit a batch of curves from their ``CURVE_STATS_EXPRS`` columns and ``products_fn``; return one row each."""
    x_min, x_max, variance = (
        np.array(curves[name].to_pylist(), dtype=float)
        for name in ("low", "high", "variance")
    )
    has_enough_points = curves["distinct_x"].to_numpy() >= MIN_DISTINCT_X
    params = np.full((len(curves), len(INITIAL_PARAMS)), np.nan)
    sse = np.full(len(curves), np.nan)

    active = np.flatnonzero(has_enough_points)
    if active.size:
        params[active, :NUM_LOG_PARAMS], converged = _fit_log_stage(
            products_fn, active, x_min[active], x_max[active]
        )
        active = active[converged]
    if active.size:
        params[active, NUM_LOG_PARAMS:], sse[active], converged = _fit_periodic_stage(
            products_fn, active, params[active, :NUM_LOG_PARAMS]
        )
        active = active[converged]

    ok = np.isin(np.arange(len(curves)), active)
    mse = sse / curves["n_points"].to_numpy()
    results = {
        **dict(zip(INITIAL_PARAMS, params.T)),
        "rmse": np.sqrt(mse),
        "r2": 1 - mse / variance,
    }
    return pa.record_batch(
        {
            "curve_id": curves["curve_id"],
            "n_points": curves["n_points"],
            "status": np.where(
                ok, "ok", np.where(has_enough_points, "failed", "too_few")
            ),
            **{
                name: pa.array(value, mask=~(ok & np.isfinite(value)))
                for name, value in results.items()
            },
        }
    )
