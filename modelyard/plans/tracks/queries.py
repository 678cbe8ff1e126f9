"""Track queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.tracks.hausdorff import pack_shapes, rank_by_outlier_score
from modelyard.plans.tracks.job import run_comparison_job, run_matching_job
from modelyard.plans.tracks.nearest import find_nearest_tracks
from modelyard.plans.tracks.routes import cluster_routes
from modelyard.plans.tracks.warping import pack_sequences, scene_alignment_distances
from modelyard.sources.scratch import scratch_path
from modelyard.sources.tables import read_table


def compare_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the comparison job and return the Hausdorff and mean distance of every track pair in each scene."""
    return run_comparison_job(
        spark, data_dir, output_dir or scratch_path(spark, "tracks")
    )


def similar_track_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all track pairs at most 100 pixels apart, within or across scenes, with their Hausdorff distance."""
    return run_matching_job(spark, data_dir, output_dir or scratch_path(spark, "pairs"))


def track_warping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise time-warping distances per scene, which are direction-sensitive but tolerate speed differences."""
    return scene_alignment_distances(
        pack_sequences(read_table(spark, data_dir, "track_points"))
    )


def unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's nearest neighbour and outlier rank within its scene."""
    return rank_by_outlier_score(
        pack_shapes(read_table(spark, data_dir, "track_points"))
    )


def track_route_groups(
    spark: SparkSession, data_dir: str, reach: int = 100
) -> DataFrame:
    """Cluster each scene's tracks into routes, linking tracks within ``reach`` pixels of each other."""
    return cluster_routes(
        pack_shapes(read_table(spark, data_dir, "track_points")), reach
    )


def approx_nearest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's approximate nearest neighbour across all scenes without comparing all pairs."""
    return find_nearest_tracks(pack_shapes(read_table(spark, data_dir, "track_points")))
