"""Validation and ingestion of raw track points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from modelyard.functions.dates import parse_time_of_day
from modelyard.operators.ordered import add_row_numbers
from modelyard.sources.delimited import MALFORMED, csv_scan
from modelyard.sources.scratch import materialize
from modelyard.sources.versions import VersionedFolder

SCENE_KEYS = ["scene_id"]
TRACK_KEYS = ["scene_id", "track_id"]

# Header columns of a track file.
FILE_COLUMNS = ["scene", "track", "time", "x", "y"]


def is_valid_point() -> Column:
    """Return a predicate that is true when ``track_id``, ``x`` and ``y`` are all non-null."""
    return expr("track_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")


def load_track_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load semicolon-delimited files into deduplicated, numbered ``points``, writing invalid rows to ``quarantine``.

    Fields are read as strings and cast afterwards, so quarantined rows keep their raw values.
    Lines with too few or too many fields are also quarantined unchanged.
    """
    raw_schema = ", ".join(f"{name} string" for name in FILE_COLUMNS)
    raw = csv_scan(spark, input_dir, raw_schema, sep=";", keep_malformed=True)
    parsed = raw.select(
        struct(*FILE_COLUMNS, MALFORMED).alias("written"),
        expr("try_cast(scene AS bigint) AS scene_id"),
        expr("try_cast(track AS bigint) AS track_id"),
        parse_time_of_day("time").alias("second_of_day"),
        expr("try_cast(x AS int) AS x"),
        expr("try_cast(y AS int) AS y"),
    )
    rejection_reason = f"""CASE WHEN written.{MALFORMED} IS NOT NULL THEN 'malformed'
        WHEN scene_id IS NULL OR track_id IS NULL THEN 'no_track'
        WHEN x IS NULL OR y IS NULL THEN 'no_position' WHEN second_of_day IS NULL THEN 'bad_clock' END"""
    validated = parsed.withColumn("reason", expr(rejection_reason))
    validated = materialize(
        validated.withColumn("written", expr("IF(reason IS NULL, NULL, written)"))
    )

    order_by = ["second_of_day", "x", "y"]
    valid_points = validated.where("reason IS NULL")
    deduplicated = valid_points.groupBy(*TRACK_KEYS, *order_by).agg(
        expr("count(*) AS copies")
    )
    points = add_row_numbers(
        deduplicated, TRACK_KEYS, order_by, "point_no", sized_by=valid_points
    ).select(*TRACK_KEYS, "point_no", *order_by, "copies")
    with VersionedFolder(spark, output_dir).add() as version:
        rejected = validated.where("reason IS NOT NULL").select("written.*", "reason")
        return version.write_all(points=points, quarantine=rejected)["points"]
