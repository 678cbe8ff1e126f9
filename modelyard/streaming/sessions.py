"""Streaming job that updates per-user session statistics as log files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from modelyard.plans.bookings.sessions import SECONDS, time_statistics, user_rows
from modelyard.streaming.files import FILES_PER_BATCH, read_table_stream, upsert_stream


def maintain_session_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each user's counts and time statistics from new log files. State is only a few values per user."""
    sessions = user_rows(
        read_table_stream(spark, input_dir, "user_sessions", files_per_batch)
    )
    count_exprs = (count(name).alias(f"{name}_count") for name in ("action", SECONDS))
    user_stats = sessions.groupBy("user_id").agg(
        count("*").alias("n_rows"), *count_exprs, *time_statistics()
    )
    return upsert_stream(user_stats, ["user_id"], output_dir)
