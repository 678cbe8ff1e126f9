"""Streaming jobs for futures candles: CSV ingestion and hourly averages that incorporate late-arriving data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from modelyard.functions.dates import hour_start
from modelyard.functions.numeric import all_not_null
from modelyard.plans.futures.candles import TICKER_KEYS, candle_status
from modelyard.sources.delimited import MALFORMED, read_options
from modelyard.streaming.files import (
    FILES_PER_BATCH,
    append_stream,
    read_table_stream,
    upsert_stream,
)

# Maps each CSV header field to its column name and data type.
FILE_COLUMNS = {
    "basket_id": ("basket_id", "bigint"),
    "Timestamp": ("candle_time", "timestamp_ntz"),
    "Ticker Full Name": ("ticker", "string"),
    "Close Candle": ("close_price", "double"),
}

log = logging.getLogger(__name__)


def load_candle_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally load new CSV files and return a summary of the full table by basket, month and status.

    The table is partitioned by ``status`` and ``month``. Valid candles have ``status = 'loaded'``; all other
    rows are quarantined, with their raw fields preserved in ``written``. Unparseable fields are treated as
    null, and lines with too few or too many fields are marked ``malformed``.
    """
    raw_schema = ", ".join(
        f"`{header}` string" for header in [*FILE_COLUMNS, MALFORMED]
    )
    reader = spark.readStream.options(
        **read_options(keep_malformed=True), maxFilesPerTrigger=files_per_batch
    )
    raw_df = (
        reader.schema(raw_schema)
        .csv(input_dir)
        .toDF(*(name for name, _ in FILE_COLUMNS.values()), MALFORMED)
    )
    typed_cols = (
        col(name).try_cast(dtype).alias(name) for name, dtype in FILE_COLUMNS.values()
    )
    candles = raw_df.select(*typed_cols, struct("*").alias("written"))
    status = when(isnotnull(f"written.{MALFORMED}"), "malformed").otherwise(
        candle_status()
    )
    month = expr("coalesce(date_format(to_date(candle_time), 'yyyy-MM'), 'unknown')")
    raw_fields = when(status != "loaded", col("written"))
    output_df = candles.withColumns(
        {"status": status, "month": month, "written": raw_fields}
    )
    stored_df = append_stream(output_df, output_dir, ["status", "month"])
    return stored_df.groupBy("basket_id", "month", "status").agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT ticker) AS n_tickers"),
        expr("min(candle_time) AS first_time"),
        expr("max(candle_time) AS last_time"),
        expr("avg(IF(status = 'loaded', close_price, NULL)) AS mean_close"),
    )


def maintain_hourly_candles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each ticker's hourly mean close. There is no watermark, so late data is never dropped.

    Invalid rows are also counted exactly once, in one stored row per basket with a null ticker.
    """
    candles = read_table_stream(spark, input_dir, "futures_candles", files_per_batch)
    is_valid = candle_status() == "loaded"
    masked_df = candles.withColumns(
        {name: when(is_valid, col(name)) for name in candles.columns[1:]}
    )
    hourly_df = masked_df.groupBy(
        *TICKER_KEYS, hour_start("candle_time").alias("hour_start")
    ).agg(
        expr("count(*) AS n_rows"),
        expr("avg(close_price) AS mean_close"),
        expr("max(candle_time) AS last_time"),
    )
    stored_df = upsert_stream(hourly_df, [*TICKER_KEYS, "hour_start"], output_dir)
    log.info(
        "unusable candles so far: %d",
        stored_df.where("ticker IS NULL").agg(F.sum("n_rows")).first()[0] or 0,
    )
    return stored_df.where(all_not_null("ticker"))
