"""Reference implementations of the housing queries in DuckDB SQL, used to verify results in tests."""

from modelyard.plans.housing.features import (
    ATTRIBUTES,
    BASE_FEATURES,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    UNSQUARED_FEATURES,
)
from modelyard.plans.sql_text import comma_join, union_all_sql

_FINITE_LISTINGS = f"""
SELECT * REPLACE ({comma_join("if(isfinite({0}), {0}, NULL) AS {0}", ["size", "bathrooms", "price"])}) FROM listings
"""

_UNPIVOTED_VALUES = union_all_sql(
    f"SELECT listing_id, '{{0}}' AS column_name, {{0}}::DOUBLE AS v FROM ({_FINITE_LISTINGS})",
    NUMERIC_COLUMNS,
)

_DESCRIBE_NUMERIC = f"""
SELECT '{{0}}' AS column_name, count({{0}}) AS n, count(*) - count({{0}}) AS n_missing, avg({{0}}) AS mean_value,
    stddev_samp({{0}}) AS std_value, min({{0}})::DOUBLE AS min_value, quantile_cont({{0}}, 0.25) AS q25,
    quantile_cont({{0}}, 0.5) AS q50, quantile_cont({{0}}, 0.75) AS q75, max({{0}})::DOUBLE AS max_value,
    NULL::BIGINT AS n_distinct, NULL::VARCHAR AS top_value, NULL::BIGINT AS top_count
FROM ({_FINITE_LISTINGS})
"""

_DESCRIBE_TEXT = """
SELECT '{0}', count({0}), count(*) - count({0}), NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(DISTINCT {0}),
    first({0} ORDER BY alike DESC, {0}), nullif(max(alike), 0)
FROM (SELECT {0}, count({0}) OVER (PARTITION BY {0}) AS alike FROM listings)
"""

LISTING_DESCRIPTION = f"{union_all_sql(_DESCRIBE_NUMERIC, NUMERIC_COLUMNS)} UNION ALL {union_all_sql(_DESCRIBE_TEXT, TEXT_COLUMNS)}"

LISTING_MISSING_PATTERNS = f"""
SELECT {comma_join("{0} IS NULL AS no_{0}", ATTRIBUTES)}, count(*) AS n_listings,
    count(*) / (SELECT count(*) FROM listings) AS share
FROM ({_FINITE_LISTINGS}) GROUP BY {comma_join("no_{0}", ATTRIBUTES)}
"""

LISTING_VALUE_COUNTS = union_all_sql(
    """SELECT '{0}' AS column_name, {0}::VARCHAR AS category, count(*) AS n_listings,
        count(*) / sum(count(*)) OVER () AS share, row_number() OVER (ORDER BY count(*) DESC, {0}::VARCHAR) AS rank
    FROM listings WHERE {0} IS NOT NULL GROUP BY {0}""",
    [*TEXT_COLUMNS, "bedrooms"],
)

BUILDING_PRICE_SUMMARY = f"""
SELECT building, count(*) AS n_listings, count(price) AS n_priced, median(price) AS median_price
FROM ({_FINITE_LISTINGS}) WHERE building IS NOT NULL GROUP BY building
"""

LISTING_CORRELATIONS = f"""
WITH cells AS ({_UNPIVOTED_VALUES})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n,
    if(isfinite(corr(a.v, b.v)), corr(a.v, b.v), NULL) AS correlation
FROM cells a JOIN cells b USING (listing_id) GROUP BY column_a, column_b
"""

LISTING_HISTOGRAMS = f"""
WITH cells AS (SELECT * FROM ({_UNPIVOTED_VALUES}) WHERE v IS NOT NULL),
ranges AS (
    SELECT column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM cells GROUP BY column_name)
SELECT column_name, range::INT AS bin, lo + range * ((hi - lo) / 10) AS lower_edge,
    lo + (range + 1) * ((hi - lo) / 10) AS upper_edge,
    count(*) FILTER (least(9, floor(10 * (v - lo) / (hi - lo))) = range) AS n,
    n / (count(*) * (hi - lo) / 10) AS density
FROM cells JOIN ranges USING (column_name), range(10) GROUP BY column_name, range, lo, hi
"""

LISTING_BOX_STATS = f"""
WITH cells AS (
    SELECT column_name, 'all' AS bedroom_group, v FROM ({_UNPIVOTED_VALUES}) WHERE v IS NOT NULL
    UNION ALL SELECT 'bathrooms', bedrooms::VARCHAR, bathrooms FROM listings
    WHERE isfinite(bathrooms) AND bedrooms IS NOT NULL),
boxes AS (
    SELECT column_name, bedroom_group, count(*) AS n, quantile_cont(v, 0.25) AS q25, median(v) AS q50,
        quantile_cont(v, 0.75) AS q75
    FROM cells GROUP BY ALL)
SELECT column_name, bedroom_group, n, q25, q50, q75,
    least(q25, min(v) FILTER (v >= q25 - 1.5 * (q75 - q25))) AS whisker_low,
    greatest(q75, max(v) FILTER (v <= q75 + 1.5 * (q75 - q25))) AS whisker_high,
    count(*) FILTER (v < q25 - 1.5 * (q75 - q25) OR v > q75 + 1.5 * (q75 - q25)) AS n_outliers
FROM cells JOIN boxes USING (column_name, bedroom_group) GROUP BY column_name, bedroom_group, n, q25, q50, q75
"""

NEIGHBOURHOOD_PRICE_DENSITY = f"""
WITH logs AS (SELECT neighbourhood, log10(price) AS v FROM ({_FINITE_LISTINGS}) WHERE price > 0),
grids AS (
    SELECT neighbourhood, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 3 * h AS lo, max(v) + 3 * h AS hi
    FROM logs GROUP BY neighbourhood HAVING min(v) < max(v)),
points AS (SELECT *, range::INT AS point, lo + range * (hi - lo) / 199 AS log_price FROM grids, range(200))
SELECT neighbourhood, point, log_price, h AS bandwidth,
    avg(exp(-pow((log_price - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN logs USING (neighbourhood) GROUP BY ALL
"""

TOP_PRICED_LISTINGS = """
SELECT row_number() OVER (ORDER BY price DESC, listing_id)::INT AS rank, *
FROM listings WHERE isfinite(price) QUALIFY rank <= 100
"""

REPAIRED_LISTINGS = f"""
WITH finite AS ({_FINITE_LISTINGS}),
typical AS (SELECT bedrooms AS rooms, median(bathrooms) AS baths FROM finite GROUP BY bedrooms),
bathed AS (
    SELECT * REPLACE (try_cast(trunc(coalesce(
        bathrooms, (SELECT arg_max(baths, rooms) FROM typical WHERE rooms <= bedrooms))) AS INT) AS bathrooms)
    FROM finite),
commonest AS (
    SELECT neighbourhood, bathrooms, building AS usual FROM bathed WHERE building IS NOT NULL
    GROUP BY neighbourhood, bathrooms, building
    QUALIFY row_number() OVER (PARTITION BY neighbourhood, bathrooms ORDER BY count(*) DESC, building) = 1),
housed AS (
    SELECT * REPLACE (coalesce(building, usual) AS building)
    FROM bathed LEFT JOIN commonest USING (neighbourhood, bathrooms))
SELECT listing_id, neighbourhood, building, if(size < 10, median_size_in_building, size) AS size, bedrooms, bathrooms,
    if(price > 8e6, median_price_in_building, price) AS price, median_size_in_building, median_price_in_building
FROM housed LEFT JOIN (
    SELECT building, median(size) AS median_size_in_building, median(price) AS median_price_in_building
    FROM housed GROUP BY building) USING (building)
"""

LISTING_FEATURES = f"""
SELECT listing_id,
    if(building IS NULL, NULL, count(*) OVER (PARTITION BY building)) AS building_count,
    if(building || neighbourhood IS NULL, NULL, count(*) OVER (PARTITION BY neighbourhood, building))
        AS building_count_in_region,
    bedrooms::BIGINT + bathrooms AS total_rooms, size / nullif(total_rooms, 0) AS average_room_size,
    if(building IS NULL, NULL, median(price / nullif(size, 0)) OVER (PARTITION BY building))
        AS median_meter_price_in_building,
    if(neighbourhood IS NULL, NULL, median(price / nullif(size, 0)) OVER (PARTITION BY neighbourhood))
        AS median_meter_price_in_region
FROM ({REPAIRED_LISTINGS})
"""

_LISTINGS_WITH_FEATURES = (
    f"SELECT * FROM ({REPAIRED_LISTINGS}) JOIN ({LISTING_FEATURES}) USING (listing_id)"
)
_SQUARED_FEATURES = [name for name in BASE_FEATURES if name not in UNSQUARED_FEATURES]

LISTING_DESIGN_MATRIX = f"""
WITH featured AS MATERIALIZED ({_LISTINGS_WITH_FEATURES}),
base AS ({union_all_sql("SELECT listing_id, '{0}' AS feature, {0}::DOUBLE AS v FROM featured", BASE_FEATURES)}),
cells AS (
    SELECT * FROM base
    UNION ALL SELECT listing_id, feature || '_sqr', v * v FROM base WHERE feature IN {_SQUARED_FEATURES}
    UNION ALL SELECT listing_id, feature || '_sqrt', sqrt(if(v >= 0, v, NULL)) FROM base
    UNION ALL SELECT listing_id, feature || '_log', ln(if(v + 0.01 > 0, v + 0.01, NULL)) FROM base
    UNION ALL SELECT listing_id, 'neighbourhood=' || place, (neighbourhood IS NOT DISTINCT FROM place)::INT
    FROM featured, (SELECT DISTINCT neighbourhood AS place FROM featured WHERE neighbourhood IS NOT NULL))
SELECT listing_id, feature, v AS raw_value, if(varies, (v - mean) / deviation, v * 0) AS scaled_value
FROM cells JOIN (
    SELECT feature, avg(v) AS mean, stddev_pop(v) AS deviation, min(v) < max(v) AS varies
    FROM cells GROUP BY feature) USING (feature)
"""

MEDIAN_PRICE_METRICS = f"""
WITH errors AS (
    SELECT neighbourhood, price, unnest(['building_price', 'building_rate', 'region_rate']) AS estimator,
        price - unnest([median_price_in_building, median_meter_price_in_building * size,
            median_meter_price_in_region * size]) AS e
    FROM ({_LISTINGS_WITH_FEATURES}))
SELECT estimator, neighbourhood, count(*) AS n, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
    avg(abs(e) / greatest(abs(price), pow(2, -52))) AS mape,
    if(min(price) < max(price), 1 - mse / var_pop(price), NULL) AS r2,
    if(n > 2, 1 - (1 - r2) * (n - 1) / (n - 2), NULL) AS r2_adj
FROM errors WHERE e IS NOT NULL AND neighbourhood IS NOT NULL GROUP BY estimator, neighbourhood
"""

MEDIAN_VALUATION_BANDS = f"""
WITH compared AS (
    SELECT listing_id, price AS actual_price,
        if(building IS NULL OR bedrooms IS NULL, NULL, median(price) OVER (PARTITION BY building, bedrooms))
            AS average_price
    FROM ({REPAIRED_LISTINGS}))
SELECT *, CASE WHEN actual_price + average_price IS NULL THEN NULL
    WHEN actual_price > average_price + sd THEN 'Overpriced'
    WHEN actual_price < average_price - sd THEN 'Underpriced' ELSE 'Fairly priced' END AS price_evaluation
FROM (SELECT *, sqrt(avg(pow(actual_price - average_price, 2)) OVER ()) AS sd FROM compared)
"""
