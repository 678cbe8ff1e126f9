"""Gaussian kernel density estimation (KDE) with Scott's rule for the bandwidth.

Values are first aggregated into bins (cells) much narrower than the bandwidth, and only the bins are evaluated
on the grid. The cost is therefore two aggregations of the input rather than rows times grid points.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    stddev_samp,
    when,
)

from modelyard.functions.arrays import literal_array
from modelyard.functions.numeric import grid_point, varies
from modelyard.operators.joins import lookup_join
from modelyard.operators.reshape import create_small_table
from modelyard.session import spread

# The grid extends this many bandwidths beyond the minimum and maximum values.
GRID_MARGIN = 3
# A kernel is below 1e-21 of its peak beyond this many bandwidths.
KERNEL_CUTOFF = 10
CELLS_PER_BANDWIDTH = 4
CELLS_PER_BANDWIDTH_2D = 16


def kde_grid(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    num_points: int = 200,
    terms: int = 11,
) -> DataFrame:
    """Estimate a finite column's density per group, returning ``point``, ``location``, ``bandwidth`` and ``density``.

    Each bin stores ``terms`` Taylor coefficients of its kernels (Greengard and Strain, 1991). Eleven terms are
    accurate to about 1e-14 of a kernel's peak, four to about 1e-4. Groups with constant values produce no rows.
    """
    values = df.select(*by, col(column).alias("value"))
    bandwidth = stddev_samp("value") * F.pow(count("*"), -1 / 5)
    grids = values.groupBy(*by).agg(
        when(varies("value"), bandwidth).alias("bandwidth"),
        (F.min("value") - GRID_MARGIN * bandwidth).alias("low"),
        (F.max("value") + GRID_MARGIN * bandwidth).alias("high"),
    )
    grid_columns = [*by, "bandwidth", "low", "high"]
    binned_df = (
        lookup_join(values, grids.where("bandwidth > 0"), by, "inner")
        .withColumn("place", expr("(value - low) / bandwidth"))
        .withColumn(
            "centre",
            expr(f"rint(place * {CELLS_PER_BANDWIDTH}) / {CELLS_PER_BANDWIDTH}"),
        )
        .withColumn("offset", expr("place - centre"))
        .withColumn("damping", expr("exp(-offset * offset / 2)"))
    )
    bins = binned_df.groupBy(*grid_columns, "centre").agg(
        expr("count(*) AS n"),
        *(
            expr(f"sum(damping{' * offset' * k}) / {math.factorial(k)} AS term_{k}")
            for k in range(terms)
        ),
    )
    taylor_series = f"term_{terms - 1}"
    for k in reversed(range(terms - 1)):
        taylor_series = f"term_{k} + gap * ({taylor_series})"
    kernel_sum = F.sum(
        expr(
            f"IF(abs(gap) > {KERNEL_CUTOFF}, 0, exp(-gap * gap / 2) * ({taylor_series}))"
        )
    )
    density = kernel_sum / (F.sum("n") * col("bandwidth") * math.sqrt(2 * math.pi))
    return (
        bins.withColumn("point", expr(f"explode(sequence(0, {num_points - 1}))"))
        .withColumn("location", grid_point("low", "high", "point", num_points))
        .withColumn("gap", expr("(location - low) / bandwidth - centre"))
        .groupBy(*by, "point", "location", "bandwidth")
        .agg(greatest(density, lit(0.0)).alias("density"))
    )


def kde_grid_2d(df: DataFrame, x: str, y: str, num_points: int = 200) -> DataFrame:
    """Estimate two finite columns' joint density, returning ``x_point``, ``y_point``, ``x``, ``y`` and ``density``.

    Each bin is approximated by its centroid, with an error of at most about 0.1% of a kernel's peak. The result
    is empty if there are fewer than three points or the points are collinear.
    """
    pairs = df.select(x, y).toDF("x", "y")
    stats = pairs.selectExpr(
        "count(*) AS n",
        "min(x) < max(x) AND min(y) < max(y) AS varies",
        "array(min(x), min(y)) AS low",
        "array(max(x), max(y)) AS high",
        "array(var_samp(x), covar_samp(x, y), var_samp(y)) AS spread",
    ).first()
    var_x, cov_xy, var_y = stats.spread
    if (
        stats.n < 3
        or not stats.varies
        or cov_xy * cov_xy >= var_x * var_y * (1 - 1e-12)
    ):
        return create_small_table(
            df.sparkSession,
            [],
            "x_point int, y_point int, x double, y double, density double",
        )

    kernel_cov = np.array([[var_x, cov_xy], [cov_xy, var_y]]) * stats.n ** (-1 / 3)
    margin = GRID_MARGIN * np.sqrt(np.diag(kernel_cov))
    x_axis, y_axis = np.linspace(stats.low - margin, stats.high + margin, num_points).T
    whitening = np.linalg.inv(np.linalg.cholesky(kernel_cov))
    whitened = pairs.select(
        *(col("x") * a + col("y") * b for a, b in whitening.tolist())
    ).toDF("u", "v")
    bin_keys = [
        expr(f"floor({name} * {CELLS_PER_BANDWIDTH_2D}) AS {name}_cell")
        for name in ("u", "v")
    ]
    bins = whitened.groupBy(*bin_keys).agg(
        avg("u").alias("u"), avg("v").alias("v"), count("*").alias("n")
    )

    def sum_kernels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grid_u = whitening[0, 0] * x_axis
        grid_v = whitening[1, 0] * x_axis[:, None] + whitening[1, 1] * y_axis
        for batch in batches:
            kernel_sum = np.zeros((num_points, num_points))
            for u, v, n in zip(batch["u"], batch["v"], batch["n"]):
                in_range = np.abs(grid_u - u) <= KERNEL_CUTOFF
                kernel_sum[in_range] += n * np.exp(
                    -((grid_u[in_range, None] - u) ** 2 + (grid_v[in_range] - v) ** 2)
                    / 2
                )
            yield pd.DataFrame(
                {
                    "x_point": np.arange(num_points, dtype=np.int32),
                    "mass": list(kernel_sum),
                }
            )

    partial_sums = spread(bins, "u_cell").mapInPandas(
        sum_kernels, "x_point int, mass array<double>"
    )
    normalizer = stats.n * 2 * math.pi * math.sqrt(np.linalg.det(kernel_cov))
    return (
        partial_sums.select("x_point", posexplode("mass").alias("y_point", "mass"))
        .groupBy("x_point", "y_point")
        .agg(
            get(literal_array(x_axis), "x_point").alias("x"),
            get(literal_array(y_axis), "y_point").alias("y"),
            (F.sum("mass") / normalizer).alias("density"),
        )
    )
