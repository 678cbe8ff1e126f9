"""Sensor queries over a directory of input tables."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, map_from_arrays

from modelyard.functions.arrays import literal_array
from modelyard.operators import metrics
from modelyard.operators.density import kde_grid
from modelyard.operators.profiling import describe_values, moments
from modelyard.operators.reshape import union_all
from modelyard.plans.sensors import segments
from modelyard.plans.sensors.segments import FEATURE_NAMES, MODES, STATISTICS
from modelyard.session import run_concurrently
from modelyard.sources.scratch import Stored, materialize, scratch_path
from modelyard.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_segments")


def segment_label_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segments by split and one-hot label sum. Valid labels always sum to 1."""
    validated_df = segments.validate_segments(_read_segments(spark, data_dir))
    return (
        validated_df.groupBy("split", "label_sum")
        .count()
        .withColumnRenamed("count", "n_segments")
    )


def explode_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per second of telemetry, with a column per sensor."""
    return segments.explode_steps(_read_segments(spark, data_dir))


def pack_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each valid signal into one array per sensor and one flattened vector."""
    return segments.pack_sensors(_read_segments(spark, data_dir))


def segment_features(
    spark: SparkSession, data_dir: str, statistics: Collection[str] = STATISTICS
) -> DataFrame:
    """Return the selected statistics (all six by default) of each of the nine sensors for every valid signal."""
    columns = (
        f"statistics[{FEATURE_NAMES.index(name)}] AS {name}"
        for name in segments.feature_names(statistics)
    )
    return segments.summarise_segments(_read_segments(spark, data_dir)).selectExpr(
        "segment_id", "split", "mode", *columns
    )


def describe_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, moments and exact quartiles of each of the 54 features over the training segments."""
    features_df = segments.summarise_segments(
        _read_segments(spark, data_dir).where("split = 'train'")
    )
    stored = Stored.write(features_df.select("statistics"))
    feature_entries = explode(
        map_from_arrays(literal_array(FEATURE_NAMES, "string"), "statistics")
    )
    return describe_values(
        stored.rows.select(feature_entries.alias("feature", "value")),
        ["feature"],
        stored.count,
    )


def mode_sensor_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments of the training readings per mode and sensor, to assess class separability."""
    readings = segments.explode_training_readings(_read_segments(spark, data_dir))
    return readings.groupBy("mode", "sensor").agg(*moments("reading"))


def mode_sensor_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the training readings per mode and sensor."""
    readings = segments.explode_training_readings(_read_segments(spark, data_dir))
    return kde_grid(readings, ["mode", "sensor"], "reading", terms=4).withColumnRenamed(
        "location", "reading"
    )
