"""Data cleaning and feature engineering for housing listings."""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, isnotnull, lit, try_divide, when

from modelyard.functions.numeric import all_not_null
from modelyard.operators.cleaning import (
    fit_group_medians,
    impute,
    fit_median_imputer,
    fit_mode_imputer,
    nullify_non_finite,
    replace_outliers,
)
from modelyard.operators.encoders import (
    StandardScale,
    has_power_log_features,
    collect_levels,
    one_hot,
    power_log_features,
)
from modelyard.operators.joins import lookup_join
from modelyard.operators.quantiles import group_medians
from modelyard.session import parallel_map
from modelyard.sources.scratch import Stored

TEXT_COLUMNS = ["neighbourhood", "building"]
NUMERIC_COLUMNS = ["size", "bedrooms", "bathrooms", "price"]
ATTRIBUTES = [*TEXT_COLUMNS, *NUMERIC_COLUMNS]

# Sizes below MIN_SIZE and prices above MAX_PRICE are treated as data entry errors.
MIN_SIZE = 10
MAX_PRICE = 8_000_000

BUILDING_MEDIANS = ["median_size_in_building", "median_price_in_building"]
ADDED_FEATURES = [
    "building_count",
    "building_count_in_region",
    "total_rooms",
    "average_room_size",
    "median_meter_price_in_building",
    "median_meter_price_in_region",
]
BASE_FEATURES = ["size", "bedrooms", "bathrooms", *BUILDING_MEDIANS, *ADDED_FEATURES]
UNSQUARED_FEATURES = [
    "size",
    *(name for name in BASE_FEATURES if name.startswith("median_")),
]

# Join keys for each lookup table.
LOOKUP_KEYS = {
    "buildings": ["building"],
    "placements": TEXT_COLUMNS,
    "regions": ["neighbourhood"],
}


@dataclass(frozen=True)
class Repairs:
    """Fitted lookups for cleaning bathrooms, building, size and price, in that order, as each step feeds the next."""

    bathrooms: Stored
    buildings: Stored
    medians: Stored

    @classmethod
    def fit(cls, listings: DataFrame) -> "Repairs":
        """Fit the lookup tables on raw listings. Building medians are computed with outliers included."""
        row_count = listings.count()
        bathrooms = fit_median_imputer(
            nullify_non_finite(listings, ["bathrooms"]),
            "bathrooms",
            "bedrooms",
            row_count,
        )
        df = _impute_bathrooms(listings, bathrooms)
        buildings = fit_mode_imputer(df, "building", ["neighbourhood", "bathrooms"])
        median_cols = dict(zip(BUILDING_MEDIANS, ["size", "price"]))
        df = impute(df, "building", buildings)
        return cls(
            bathrooms,
            buildings,
            fit_group_medians(
                df, ["building"], median_cols, row_count, many_groups=True
            ),
        )

    def save(self, path: str) -> None:
        """Write the lookup tables as Parquet to a new directory."""
        for name, table in vars(self).items():
            table.rows.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Repairs":
        """Load saved lookup tables from ``path``."""
        return cls(
            *(Stored.read(spark, f"{path}/{field.name}") for field in fields(cls))
        )

    def apply(self, listings: DataFrame) -> DataFrame:
        """Impute missing values and replace outliers in any raw listings, and add ``BUILDING_MEDIANS``."""
        df = impute(
            _impute_bathrooms(listings, self.bathrooms), "building", self.buildings
        )
        outliers = {"size": col("size") < MIN_SIZE, "price": col("price") > MAX_PRICE}
        return replace_outliers(df, "building", outliers, self.medians).select(
            *listings.columns, *BUILDING_MEDIANS
        )


def _impute_bathrooms(listings: DataFrame, fill_values: Stored) -> DataFrame:
    df = impute(
        nullify_non_finite(listings, ["size", "bathrooms", "price"]),
        "bathrooms",
        fill_values,
    )
    return df.withColumn("bathrooms", expr("try_cast(bathrooms AS int)"))


def clean_listings(listings: DataFrame) -> DataFrame:
    """Clean listings using lookup tables fitted on the same data."""
    return Repairs.fit(listings).apply(listings)


@dataclass(frozen=True)
class ListingLookups:
    """Listing counts and median prices per building and neighbourhood."""

    tables: dict[str, Stored]

    @classmethod
    def fit(
        cls,
        cleaned: Stored,
        price_filter: Column | None = None,
        path: str | None = None,
    ) -> "ListingLookups":
        """Fit the lookup tables on cleaned listings and save them to ``path``.

        If ``price_filter`` is given, all price statistics, including the building's median price, use only
        the matching rows, so that held-out prices cannot leak into features.
        """
        price = (
            col("price") if price_filter is None else when(price_filter, col("price"))
        )
        price_per_sqm = try_divide(price, "size")
        region_medians = {"median_meter_price_in_region": price_per_sqm}
        building_medians = {"median_meter_price_in_building": price_per_sqm}
        if price_filter is not None:
            building_medians["median_price_in_building"] = price

        def fit_table(name: str) -> Stored:
            keys = LOOKUP_KEYS[name]
            df = cleaned.rows.where(all_not_null(*keys))
            if name == "buildings":
                count = expr("count(*) AS building_count")
                table = group_medians(
                    df, keys, building_medians, [count], cleaned.count, many_groups=True
                )
            elif name == "regions":
                table = group_medians(df, keys, region_medians, sized_by=cleaned.count)
            else:
                table = df.groupBy(*keys).agg(
                    expr("count(*) AS building_count_in_region")
                )
            return Stored.write(
                table.withColumn(f"in_{name}", lit(True)), path and f"{path}/{name}"
            )

        return cls(
            dict(
                zip(
                    LOOKUP_KEYS,
                    parallel_map(cleaned.rows.sparkSession, fit_table, LOOKUP_KEYS),
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ListingLookups":
        """Load saved lookup tables from ``path``."""
        return cls({name: Stored.read(spark, f"{path}/{name}") for name in LOOKUP_KEYS})

    def transform(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``ADDED_FEATURES``, and flags such as ``in_buildings`` that are null for unseen keys."""
        df = cleaned_df
        for name, table in self.tables.items():
            value_cols = set(table.rows.columns) - set(LOOKUP_KEYS[name])
            df = lookup_join(df.drop(*value_cols), table, LOOKUP_KEYS[name])
        total_rooms = expr("CAST(bedrooms AS bigint) + bathrooms")
        return df.withColumns(
            {
                "total_rooms": total_rooms,
                "average_room_size": try_divide("size", total_rooms),
            }
        )


def add_features(cleaned_df: DataFrame) -> DataFrame:
    """Add ``ADDED_FEATURES`` using lookup tables fitted on the same listings."""
    stored = Stored.write(cleaned_df)
    return ListingLookups.fit(stored).transform(stored.rows)


@dataclass(frozen=True)
class DesignMatrix:
    """Base features, their square, square root and log transforms, and one-hot encoded neighbourhoods."""

    names: list[str]
    raw: Column
    scale: StandardScale

    @classmethod
    def fit(cls, features_df: DataFrame) -> "DesignMatrix":
        """Collect the distinct neighbourhoods and compute each feature's mean and standard deviation."""
        features = power_log_features(BASE_FEATURES, UNSQUARED_FEATURES)
        features |= one_hot(
            "neighbourhood", collect_levels(features_df, "neighbourhood")
        )
        raw = array(*features.values())
        return cls(
            list(features),
            raw,
            StandardScale.fit(
                features_df.select(raw.alias("raw")), "raw", len(features)
            ),
        )

    def expand(self, features_df: DataFrame) -> DataFrame:
        """Add the unscaled ``features`` array, and the price as ``label``."""
        return features_df.withColumns({"features": self.raw, "label": col("price")})

    def complete_rows(self, features_df: DataFrame) -> DataFrame:
        """Apply ``expand`` to the listings that have a price and no missing features."""
        return self.expand(
            features_df.where(
                isnotnull("price") & has_power_log_features(BASE_FEATURES)
            )
        )
