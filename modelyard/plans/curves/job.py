"""Curve extrapolation job: reads the input tables and writes a new version to the output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, max_by, when

from modelyard.functions.numeric import grid_point, is_finite
from modelyard.models.curves import fit_curves_by_key, evaluate_curve
from modelyard.session import run_concurrently
from modelyard.sources.delimited import csv_sink
from modelyard.sources.tables import read_validated_table
from modelyard.sources.versions import VersionedFolder


def summarise_points(points: DataFrame) -> DataFrame:
    """Return each curve's non-finite point count (``n_dropped``) and the x of its last finite point (``last_x``)."""
    is_valid = is_finite("x") & is_finite("y")
    last_x = max_by("x", when(is_valid, col("point_id")))
    return points.groupBy("curve_id").agg(
        count_if(~is_valid).alias("n_dropped"), last_x.alias("last_x")
    )


def extrapolate_fits(fits: DataFrame, x_end: float, steps: int) -> DataFrame:
    """Extrapolate each fitted curve from ``last_x`` to ``x_end``, with an error band of +/- one RMSE."""
    grid = fits.where("status = 'ok'").withColumn(
        "step", expr(f"explode(sequence(0, {steps - 1}))")
    )
    return (
        grid.withColumn("x", grid_point("last_x", lit(float(x_end)), "step", steps))
        .withColumn("y", evaluate_curve("x"))
        .selectExpr(
            "curve_id", "step", "x", "y", "y - rmse AS y_low", "y + rmse AS y_high"
        )
    )


def run_extrapolation_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    x_end: float = 15.0,
    steps: int = 100,
) -> DataFrame:
    """Fit every curve, then write ``fits`` (with metrics and dropped point counts) and the ``forecast`` CSV."""
    points = read_validated_table(spark, input_dir, "curve_points")
    fits = (
        fit_curves_by_key(points)
        .withColumn("mse", expr("rmse * rmse"))
        .join(summarise_points(points), "curve_id")
    )
    with VersionedFolder(spark, output_dir).add() as version:
        fits = version.write("fits", fits)
        forecast = extrapolate_fits(fits, x_end, steps)
        status_counts, _ = run_concurrently(
            spark,
            lambda: fits.groupBy("status")
            .agg(F.count("*"), F.sum("n_dropped"))
            .collect(),
            lambda: csv_sink(forecast, version.path("forecast")),
        )
        version.write_report(
            curves={status: count for status, count, _ in status_counts},
            dropped_points=sum(row[-1] for row in status_counts),
        )
    return forecast
