"""Streaming job that rates listings and maintains running counts per neighbourhood and price band."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.plans.housing.comparables import Comparables
from modelyard.sources.versions import KeyedTable, VersionedFolder
from modelyard.streaming.files import (
    FILES_PER_BATCH,
    run_available_now,
    read_table_stream,
)

PRICE_BAND_KEYS = ["neighbourhood", "price_evaluation"]
BAND_TOTALS_SCHEMA = (
    "neighbourhood string, price_evaluation string, n_listings bigint, total_gap double"
)


def rate_arriving_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Rate new listings, without cleaning them, against the latest saved comparables; return the running counts.

    Each micro-batch commits its ``rated`` listings and updated counts as a single version, so the two stay
    consistent and replaying a batch is idempotent.
    """
    comparables = Comparables.load(
        spark, VersionedFolder(spark, model_dir).current().path("comparables")
    )
    totals_table = KeyedTable(
        spark, f"{output_dir}/table", PRICE_BAND_KEYS, BAND_TOTALS_SCHEMA
    )

    def sum_by_band(df: DataFrame) -> DataFrame:
        return df.groupBy(*PRICE_BAND_KEYS).agg(
            F.sum("n_listings").alias("n_listings"),
            F.sum("total_gap").alias("total_gap"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        rated_df = comparables.rate(batch_df).fillna({"price_evaluation": "Unrated"})
        price_gaps = rated_df.selectExpr(
            *PRICE_BAND_KEYS,
            "1L AS n_listings",
            "actual_price - average_price AS total_gap",
        )
        batch_totals = sum_by_band(price_gaps.fillna({"neighbourhood": ""}))
        totals_table.upsert(
            sum_by_band(batch_totals.union(totals_table.read(among=batch_totals))),
            f"batch {batch_id}",
            rated=rated_df,
        )

    run_available_now(
        read_table_stream(
            spark, input_dir, "listings", files_per_batch
        ).writeStream.foreachBatch(upsert_batch),
        output_dir,
    )
    return totals_table.read().selectExpr(
        *PRICE_BAND_KEYS, "n_listings", "total_gap / n_listings AS mean_gap"
    )
