"""Streaming job that predicts the operating mode of telemetry segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from modelyard.functions.arrays import array_argmax
from modelyard.models.softmax import LogisticClassifier
from modelyard.plans.sensors.segments import model_features, signal_statistics
from modelyard.sources.versions import VersionedFolder
from modelyard.streaming.files import FILES_PER_BATCH, append_stream, read_table_stream


def score_arriving_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score new segments with the latest saved model and append their mode probabilities. Labels are not read."""
    model = LogisticClassifier.load(
        spark, VersionedFolder(spark, model_dir).current().path("model.json")
    )
    segments = read_table_stream(spark, input_dir, "sensor_segments", files_per_batch)
    stats_df = segments.select("segment_id", signal_statistics().alias("statistics"))
    scored_df = model.predict(
        stats_df.withColumn("features", model_features(col("statistics")))
    )
    is_valid = isnotnull("statistics")
    output_df = scored_df.select(
        "segment_id",
        when(is_valid, "scored").otherwise("rejected").alias("status"),
        when(is_valid, array_argmax("probabilities")).alias("predicted_mode"),
        when(is_valid, col("probabilities")).alias("probabilities"),
    )
    return append_stream(output_df, output_dir)
