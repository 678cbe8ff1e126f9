"""DuckDB reference SQL used by the tests to verify the booking queries."""

from modelyard.plans.bookings.lookups import (
    AGE_KEYS,
    COUNT_KEYS,
    GEOGRAPHY,
    POPULATION,
    SINGLE_KEYS,
)
from modelyard.plans.bookings.sessions import SESSION_FIELDS
from modelyard.plans.bookings.users import (
    CATEGORIES,
    DATE_PARTS,
    DESTINATION,
    PROFILE_CATEGORIES,
)
from modelyard.plans.sql_text import comma_join, union_all_sql

CLEAN_USERS = """
WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date_account_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(date_account_created, '%Y-%m-%d')::DATE END AS date_account_created,
        CASE WHEN regexp_full_match(timestamp_first_active::VARCHAR, '[0-9]{14}')
            THEN try_strptime(timestamp_first_active::VARCHAR, '%Y%m%d%H%M%S') END AS timestamp_first_active,
        CASE WHEN regexp_full_match(date_first_booking, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(date_first_booking, '%Y-%m-%d')::DATE END AS date_first_booking,
        lower(gender) AS gender,
        CASE WHEN age BETWEEN 15 AND 100 THEN age WHEN age BETWEEN 1915 AND 2000 THEN 2015 - age END AS age,
        if(language = 'ca', 'en', language) AS language)
    FROM site_users)
SELECT *,
    if(age >= 100, '100+', (floor(age / 5) * 5)::INT || '-' || (floor(age / 5) * 5 + 4)::INT) AS age_group,
    CASE WHEN first_device_type IN ('Mac Desktop', 'Windows Desktop', 'Desktop (Other)') THEN 'pc'
        WHEN first_device_type IN ('iPhone', 'iPad', 'Android Phone', 'Android Tablet', 'SmartPhone (Other)')
            THEN 'mobile'
        WHEN first_device_type = 'Other/Unknown' THEN 'other' END AS global_device,
    year(date_account_created)::INT AS year_account_created,
    month(date_account_created)::INT AS month_account_created,
    day(date_account_created)::INT AS day_account_created,
    (isodow(date_account_created) - 1)::INT AS weekday_account_created,
    year(timestamp_first_active)::INT AS year_first_active,
    month(timestamp_first_active)::INT AS month_first_active,
    day(timestamp_first_active)::INT AS day_first_active,
    (isodow(timestamp_first_active) - 1)::INT AS weekday_first_active
FROM parsed
"""

SESSION_USER_STATS = f"""
SELECT user_id,
    coalesce(min(secs), 0) AS secs_elapsed_min, coalesce(max(secs), 0) AS secs_elapsed_max,
    coalesce(avg(secs), 0) AS secs_elapsed_mean, coalesce(median(secs), 0) AS secs_elapsed_median,
    coalesce(stddev_samp(secs), 0) AS secs_elapsed_std,
    {comma_join("count({0}) AS {0}_count", SESSION_FIELDS)}, count(secs) AS secs_elapsed_count
FROM (SELECT *, if(isfinite(secs_elapsed), secs_elapsed, NULL) AS secs FROM user_sessions)
WHERE user_id IS NOT NULL GROUP BY user_id
"""

SESSION_CATEGORY_COUNTS = union_all_sql(
    """SELECT user_id, '{0}' AS field, {0} AS category, count(*) AS n FROM user_sessions
    WHERE user_id IS NOT NULL AND {0} IS NOT NULL GROUP BY user_id, {0}""",
    SESSION_FIELDS,
)

_KEY_VALUES = " UNION ALL ".join(
    "SELECT id, country_destination, '{}' AS key_name, {} AS value_1, {} AS value_2, {} AS value_3 FROM users".format(
        "+".join(columns), *columns, "''", "''"
    )
    for columns in COUNT_KEYS
)

DESTINATION_COUNTS_BY_CATEGORY = f"""
WITH users AS ({CLEAN_USERS} WHERE country_destination IS NOT NULL)
SELECT key_name, value_1, value_2, value_3, destination,
    count(*) FILTER (country_destination = destination) AS n_users
FROM ({_KEY_VALUES}), (SELECT DISTINCT country_destination AS destination FROM users)
WHERE value_1 || value_2 || value_3 IS NOT NULL GROUP BY ALL
"""

_LABELLED_MEDIAN_AGE = """(SELECT median(age) FROM users peer
    WHERE peer.country_destination IS NOT NULL AND peer.{0} = users.{0}) AS age_{0}"""

MEDIAN_AGE_BY_CATEGORY = f"WITH users AS ({CLEAN_USERS}) SELECT id, {comma_join(_LABELLED_MEDIAN_AGE, AGE_KEYS)} FROM users"

ENRICHED_BOOKED_USERS = f"""
SELECT id, country_destination, {POPULATION}, {comma_join("if(isfinite({0}), {0}, NULL) AS {0}", GEOGRAPHY)}
FROM site_users JOIN countries USING (country_destination) JOIN (
    SELECT country_destination, coalesce(sum({POPULATION}) FILTER (isfinite({POPULATION})), 0) AS {POPULATION}
    FROM age_gender_buckets GROUP BY country_destination) USING (country_destination)
"""

DESTINATION_ATTRIBUTE_MEDIANS = f"""
WITH booked AS (SELECT * FROM ({ENRICHED_BOOKED_USERS}) JOIN ({CLEAN_USERS}) USING (id, country_destination)),
fields AS ({union_all_sql("SELECT id, country_destination, '{0}' AS field, {0} AS category FROM booked", SINGLE_KEYS)}),
facts AS ({union_all_sql("SELECT id, '{0}' AS attribute, {0} AS fact FROM booked", [POPULATION, *GEOGRAPHY])})
SELECT field, category, attribute, destination,
    coalesce(median(fact) FILTER (country_destination = destination), 0) AS median_value
FROM fields JOIN facts USING (id), (SELECT DISTINCT country_destination AS destination FROM booked)
WHERE category IS NOT NULL GROUP BY ALL
"""

_CATEGORY_CODE = """(list_position((SELECT list(DISTINCT {0} ORDER BY {0}) FROM known WHERE {0} IS NOT NULL), {0}) - 1)::INT
    AS {0}_code"""

ENCODED_USER_CATEGORIES = f"""
WITH users AS ({CLEAN_USERS}), known AS (SELECT * FROM users WHERE country_destination IS NOT NULL)
SELECT id, {comma_join(_CATEGORY_CODE, [*PROFILE_CATEGORIES, DESTINATION])}, class_weight
FROM users LEFT JOIN (
    SELECT country_destination, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
    FROM known GROUP BY country_destination) USING (country_destination)
"""

_RANKING_KEYS = [*SINGLE_KEYS, "overall"]

DESTINATION_NDCG = f"""
WITH known AS (SELECT *, '' AS overall FROM site_users WHERE country_destination IS NOT NULL),
keyed AS ({union_all_sql("SELECT id, '{0}' AS ranker, {0} AS seen, country_destination AS truth FROM known", _RANKING_KEYS)}),
tallies AS (
    SELECT ranker, seen, class, count(*) FILTER (truth = class) AS n
    FROM keyed, (SELECT DISTINCT country_destination AS class FROM known) GROUP BY ALL),
ranked AS (
    SELECT id, keyed.ranker, truth, class, n - (truth = class)::INT AS score,
        row_number() OVER (PARTITION BY id, keyed.ranker ORDER BY n - (truth = class)::INT DESC) AS place
    FROM keyed JOIN tallies ON keyed.ranker = tallies.ranker AND keyed.seen IS NOT DISTINCT FROM tallies.seen),
gains AS (
    SELECT ranker, avg(if(place <= 5, 1 / log2(place + 1), 0)) OVER (PARTITION BY id, ranker, score) AS gain
    FROM ranked QUALIFY truth = class)
SELECT ranker, count(gain) AS n_users, avg(gain) AS ndcg
FROM (SELECT unnest({_RANKING_KEYS}) AS ranker) LEFT JOIN gains USING (ranker) GROUP BY ranker
"""

TOP_DESTINATIONS_BY_LANGUAGE = f"""
WITH users AS ({CLEAN_USERS}),
tallies AS (
    SELECT language AS spoken, country_destination AS booked, count(*) AS n
    FROM users WHERE country_destination IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT id, country, coalesce(
        sum(if(booked = country, n, 0)) FILTER (spoken = language) / sum(n) FILTER (spoken = language),
        sum(if(booked = country, n, 0)) / sum(n)) AS share
    FROM users, tallies, (SELECT DISTINCT booked AS country FROM tallies)
    WHERE country_destination IS NULL GROUP BY id, country)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY share DESC, country)::INT AS rank, country, share
FROM shares QUALIFY rank <= 5
"""

USER_FEATURE_TABLE = f"""
WITH users AS ({CLEAN_USERS}),
keyed AS ({_KEY_VALUES}),
plain AS (
    SELECT id, COLUMNS(* EXCLUDE (id, user_id))::DOUBLE
    FROM (SELECT id, age, signup_flow, {comma_join("{0}", DATE_PARTS)} FROM users)
    JOIN ({MEDIAN_AGE_BY_CATEGORY}) USING (id) LEFT JOIN ({SESSION_USER_STATS}) ON id = user_id),
numbers AS (
    SELECT * FROM (UNPIVOT plain ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE amount)
    UNION ALL SELECT user_id, field || '=' || category, n FROM ({SESSION_CATEGORY_COUNTS})
    UNION ALL SELECT id, key_name || ':' || destination, n_users
        FROM keyed JOIN ({DESTINATION_COUNTS_BY_CATEGORY}) USING (key_name, value_1, value_2, value_3)
    UNION ALL SELECT id, field || ':' || attribute || ':' || destination, median_value
        FROM keyed JOIN ({DESTINATION_ATTRIBUTE_MEDIANS}) ON key_name = field AND value_1 = category),
texts AS ({union_all_sql("SELECT id, '{0}' AS field, {0} AS category FROM users WHERE {0} IS NOT NULL", CATEGORIES)})
SELECT id, coalesce(categories, MAP()) AS categories, coalesce(features, MAP()) AS features
FROM users
LEFT JOIN (SELECT id, map_from_entries(list((field, category))) AS categories FROM texts GROUP BY id) USING (id)
LEFT JOIN (SELECT id, map_from_entries(list((feature, amount))) AS features FROM numbers GROUP BY id) USING (id)
"""
