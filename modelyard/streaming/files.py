"""Structured Streaming helpers for file sources and exactly-once table sinks.

Each job processes the available data and then stops. Progress is tracked in the ``checkpoint`` folder of
its output directory, so the next run, whether scheduled or a restart, resumes where the last one left off.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from modelyard.sources.tables import SCHEMAS
from modelyard.sources.versions import KeyedTable

FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    """Process all data that has arrived since the last run, blocking until the query finishes."""
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def append_stream(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to the Parquet ``table`` in the output directory and return that table."""
    path = f"{output_dir}/table"
    run_available_now(
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        output_dir,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Upsert each micro-batch's updated groups into the keyed ``table`` in the output directory and return it."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{output_dir}/table", keys, aggregated_df.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.history.has(f"batch {batch_id}"):
            # Already committed before a restart, but Spark only saves a batch's state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, f"batch {batch_id}")

    run_available_now(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
    )
    return table.read()
