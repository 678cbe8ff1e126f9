"""Ingest the six booking CSV sources into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from modelyard.operators.profiling import null_profile
from modelyard.operators.reshape import union_all
from modelyard.plans.bookings.users import DESTINATION
from modelyard.session import parallel_map
from modelyard.sources.delimited import csv_scan
from modelyard.sources.tables import SCHEMAS
from modelyard.sources.versions import VersionedFolder

# Maps each source to the table that defines its schema. Test users have no destination column.
SOURCES = {
    "train_users": "site_users",
    "test_users": "site_users",
    "user_sessions": "user_sessions",
    "countries": "countries",
    "age_gender_buckets": "age_gender_buckets",
    "feature_scores": "feature_scores",
}

# Maps feature_scores CSV headers to schema column names where they differ.
HEADER_RENAMES = {"": "row_no", "importance-mean": "importance_mean"}


def source_schema(source: str) -> StructType:
    """Return the declared schema of a source."""
    table_schema = StructType.fromDDL(SCHEMAS[SOURCES[source]])
    return StructType(
        [
            field
            for field in table_schema
            if (source, field.name) != ("test_users", DESTINATION)
        ]
    )


def load_booking_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load every ``<source>.csv`` into a new version of ``output_dir`` and return a per-column null profile.

    The six tables replace the previous version atomically: if any load fails, none are replaced.
    """
    with VersionedFolder(spark, output_dir).add() as version:

        def load_source(source: str) -> DataFrame:
            df = csv_scan(
                spark,
                f"{input_dir}/{source}.csv",
                source_schema(source),
                headers=HEADER_RENAMES,
            )
            return null_profile(version.write(source, df)).select(
                lit(source).alias("source"), "*"
            )

        return version.write(
            "columns", union_all(parallel_map(spark, load_source, SOURCES))
        )
