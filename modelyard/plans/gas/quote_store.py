"""A persisted table of the latest quote per hub and date, upserted from batches that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from modelyard.functions.numeric import all_not_null
from modelyard.sources.folders import list_names
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import SCHEMAS
from modelyard.sources.versions import KeyedTable

MERGE_KEYS = ["hub_id", "quote_date"]
SCHEMA = "hub_id bigint, quote_date date, quote_id bigint, first_quote_id bigint, versions bigint, price double"


class QuoteStore:
    """Versioned quote table. Each merge atomically commits only the changed keys and the processed quote ids."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, MERGE_KEYS, SCHEMA)

    def quotes(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the deduplicated quotes that were quarantined for a missing date."""
        return self.table.history.read_all("quarantine", SCHEMAS["gas_quotes"])

    def merge(self, batch_name: str, batch: DataFrame) -> None:
        """Upsert a batch idempotently, ignoring quotes already processed in any earlier batch."""
        if self.table.history.has(batch_name):
            return
        # Ids increase with arrival, so filtering on the batch's id range lets Parquet skip most processed ids.
        in_range = col("quote_id").between(
            *batch.agg(F.min("quote_id"), F.max("quote_id")).first()
        )
        processed_ids = self.table.history.read_all(
            "quote_ids", "quote_id bigint"
        ).where(in_range)
        duplicate_ids = processed_ids.join(batch, "quote_id", "left_semi")
        new_quotes = materialize(
            batch.dropDuplicates(["quote_id"]).join(
                duplicate_ids, "quote_id", "left_anti"
            )
        )
        valid_quotes = new_quotes.where(all_not_null("quote_date")).selectExpr(
            *MERGE_KEYS,
            "quote_id",
            "quote_id AS first_quote_id",
            "1L AS versions",
            "price",
        )
        # Pre-aggregate the batch so a hot key with many corrections does not skew the join.
        changes = _merge_quote_versions(valid_quotes)
        merged = _merge_quote_versions(
            changes.unionByName(self.table.read(among=changes))
        )
        undated_quotes = new_quotes.where("quote_date IS NULL")
        self.table.upsert(
            merged,
            batch_name,
            quote_ids=new_quotes.select("quote_id"),
            quarantine=undated_quotes,
        )


def _merge_quote_versions(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(*MERGE_KEYS).agg(
        expr("max(quote_id) AS quote_id"),
        expr("min(first_quote_id) AS first_quote_id"),
        expr("sum(versions) AS versions"),
        expr("max_by(price, quote_id) AS price"),
    )


def merge_deliveries(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge each unprocessed Parquet file or folder in ``input_dir`` and return the current snapshot."""
    store = QuoteStore(spark, output_dir)
    for name in list_names(spark, input_dir):
        if not name.startswith(("_", ".")):
            store.merge(
                name,
                spark.read.schema(SCHEMAS["gas_quotes"]).parquet(f"{input_dir}/{name}"),
            )
    return store.quotes()
