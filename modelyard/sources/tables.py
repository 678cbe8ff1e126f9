"""Declared schemas of the input tables, and readers that apply them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "site_users": """
        id string, date_account_created string, timestamp_first_active bigint, date_first_booking string,
        gender string, age double, signup_method string, signup_flow int, language string,
        affiliate_channel string, affiliate_provider string, first_affiliate_tracked string,
        signup_app string, first_device_type string, first_browser string, country_destination string""",
    "user_sessions": """
        user_id string, action string, action_type string, action_detail string, device_type string,
        secs_elapsed double""",
    "countries": """
        country_destination string, lat_destination double, lng_destination double, distance_km double,
        destination_km2 double, destination_language string, language_levenshtein_distance double""",
    "age_gender_buckets": """
        country_destination string, age_bucket string, gender string, population_in_thousands double""",
    "feature_scores": "row_no bigint, features string, importance_mean double",
    "sensor_segments": "segment_id bigint, split string, samples array<array<double>>, onehot array<int>",
    "gas_quotes": "quote_id bigint, hub_id bigint, quote_date date, price double",
    "gas_contracts": """
        contract_id bigint, kind string, hub_id bigint, start_date date, end_date date, premium double,
        price_cap double, daily_volume double, daily_min decimal(18,7), daily_max decimal(18,7),
        total_min decimal(18,7), total_max decimal(18,7)""",
    "curve_points": "point_id bigint, curve_id bigint, x double, y double",
    "futures_candles": "basket_id bigint, candle_time timestamp_ntz, ticker string, close_price double",
    "listings": """
        listing_id bigint, neighbourhood string, building string, size double, bedrooms int,
        bathrooms double, price double""",
    "track_points": "scene_id bigint, track_id bigint, clock string, x int, y int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder, named ``<name>.parquet``."""
    return f"{data_dir}/{name}.parquet"


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``source``."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise ValueError(f"{source} lacks the columns {missing}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but fail on missing columns, which the Parquet reader would fill with nulls."""
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    require_columns(spark.read.parquet(path).columns, df.columns, path)
    return df
