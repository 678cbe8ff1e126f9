"""Track jobs that read a directory of input tables and write a new version to an output directory."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.tracks.hausdorff import pack_shapes, scene_distances
from modelyard.plans.tracks.points import is_valid_point
from modelyard.plans.tracks.similar import find_similar_pairs
from modelyard.session import run_concurrently
from modelyard.sources.tables import read_validated_table
from modelyard.sources.versions import VersionedFolder


def run_comparison_job(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write pairwise track ``distances`` per scene and report the number of incomplete points dropped."""
    points = read_validated_table(spark, input_dir, "track_points")
    with VersionedFolder(spark, output_dir).add() as version:
        distances, dropped_count = run_concurrently(
            spark,
            lambda: version.write("distances", scene_distances(pack_shapes(points))),
            points.where(~is_valid_point()).count,
        )
        version.write_report(incomplete_points=dropped_count)
    return distances


def run_matching_job(
    spark: SparkSession, input_dir: str, output_dir: str, reach: int = 100
) -> DataFrame:
    """Write the track ``pairs``, within or across scenes, whose Hausdorff distance is at most ``reach``."""
    tracks = pack_shapes(read_validated_table(spark, input_dir, "track_points"))
    with VersionedFolder(spark, output_dir).add() as version:
        return version.write("pairs", find_similar_pairs(tracks, reach))
