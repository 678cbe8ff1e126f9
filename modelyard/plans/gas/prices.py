"""Build clean daily and weekly price series from raw quotes.

The first step deduplicates to one row per hub and date using map-side aggregation. After that, a hub's row
count is bounded by the date range, and all later steps reuse a single partitioning by hub.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, max_by

from modelyard.functions.numeric import finite_or_null, all_not_null
from modelyard.operators import series
from modelyard.operators.profiling import describe_values
from modelyard.operators.reshape import union_all

HUB_KEYS = ["hub_id"]
WEEKS_PER_YEAR = 52


def daily_prices(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per hub and date, imputing missing prices from the previous and next quotes."""
    grouped = quotes.where(all_not_null("quote_date")).groupBy("hub_id", "quote_date")
    latest = grouped.agg(max_by("price", "quote_id").alias("price"))
    return series.impute_sentinel_values(latest, HUB_KEYS, "quote_date", "price")


def describe_prices(quotes: DataFrame) -> DataFrame:
    """Compute price summary statistics per hub and ``stage``: ``raw`` (including zeros) and ``repaired``."""
    stages = {"raw": quotes, "repaired": daily_prices(quotes)}
    values = union_all(
        df.select(
            *HUB_KEYS, lit(stage).alias("stage"), finite_or_null("price").alias("value")
        )
        for stage, df in stages.items()
    )
    # A hub's raw row count is an upper bound on its repaired row count and is much cheaper to compute.
    sizing_df = quotes.withColumn("stage", explode(lit(list(stages))))
    return describe_values(values, [*HUB_KEYS, "stage"], sized_by=sizing_df)


def aggregate_weekly_prices(daily: DataFrame) -> DataFrame:
    """Return ``week_end``, ``n_quotes`` and the mean ``price`` for each hub and week with at least one price."""
    weeks = series.resample_mean(
        daily.where(all_not_null("price")), HUB_KEYS, "quote_date", ["price"], "week"
    )
    return weeks.selectExpr(
        "hub_id", "bucket AS week_end", "int(n_rows) AS n_quotes", "price"
    )


def weekly_prices(quotes: DataFrame) -> DataFrame:
    """Return every week from a hub's first price to its last, with forward-filled prices and week-over-week changes."""
    weeks = series.fill_calendar(
        aggregate_weekly_prices(daily_prices(quotes)), HUB_KEYS, "week_end", 7
    ).selectExpr(
        "hub_id",
        "week_end",
        "IF(is_gap, 0, n_quotes) AS n_quotes",
        "IF(is_gap, NULL, price) AS price",
        "price AS filled_price",
    )
    return weeks.withColumn(
        "price_change", series.difference(HUB_KEYS, "week_end", "price")
    )


def price_variation(quotes: DataFrame) -> DataFrame:
    """Compute each hub's coefficient of variation at daily and weekly ``grain``."""
    daily = daily_prices(quotes).where(all_not_null("price"))
    days = daily.selectExpr("hub_id", "'day' AS grain", "price")
    weeks = aggregate_weekly_prices(daily).selectExpr(
        "hub_id", "'week' AS grain", "price"
    )
    stats = series.coefficient_of_variation(
        days.union(weeks), ["hub_id", "grain"], "price"
    )
    return stats.withColumnsRenamed({"mean": "mean_price", "std": "std_price"})
