"""Curve queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.numeric import is_finite
from modelyard.models.curves import fit_curves_by_key, curve_residuals
from modelyard.operators.metrics import residual_qq
from modelyard.operators.ordered import running_sum
from modelyard.operators.profiling import histogram, profile_values
from modelyard.plans.curves.job import run_extrapolation_job
from modelyard.sources.scratch import scratch_path
from modelyard.sources.tables import read_table


def profile_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary and box plot statistics and a ten-bin histogram of each curve's raw, uncleaned x and y values."""
    return profile_values(
        read_table(spark, data_dir, "curve_points"), ["curve_id"], ["x", "y"]
    )


def clean_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop non-finite points, number the rest in source order, and add each curve's dropped point count."""
    is_valid = is_finite("x") & is_finite("y")
    points = read_table(spark, data_dir, "curve_points")
    running_counts = {"position": is_valid.cast("int")}
    total_counts = {"n_dropped": (~is_valid).cast("int")}
    numbered_df = running_sum(
        points, ["curve_id"], ["point_id"], running_counts, total_counts
    )
    return numbered_df.where(is_valid).select(
        "point_id", "curve_id", "position", "x", "y", "n_dropped"
    )


def fit_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log + cosine + linear model to each curve by least squares and return its parameters and metrics."""
    return fit_curves_by_key(read_table(spark, data_dir, "curve_points"))


def curve_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q points for each fitted curve's residuals, to check whether only noise remains."""
    points = read_table(spark, data_dir, "curve_points")
    return residual_qq(
        curve_residuals(points), ["curve_id"], "residual", sized_by=points
    )


def curve_residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of each fitted curve's residuals."""
    return histogram(
        curve_residuals(read_table(spark, data_dir, "curve_points")),
        ["curve_id"],
        "residual",
    )


def extrapolate_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full curve job and return each fitted curve extrapolated to x = 15, with an error band."""
    return run_extrapolation_job(
        spark, data_dir, output_dir or scratch_path(spark, "curves")
    )
