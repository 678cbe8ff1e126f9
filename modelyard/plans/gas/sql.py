"""DuckDB reference SQL for the gas queries, used by the tests to verify their results."""

from modelyard.plans.sql_text import SUMMARY_STATS_SQL

REPAIRED_QUOTES = """
WITH latest AS (
    SELECT hub_id, quote_date, if(isfinite(price) AND price != 0, price, NULL) AS price
    FROM gas_quotes WHERE quote_date IS NOT NULL
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY hub_id, quote_date)),
flanked AS (
    SELECT *, ((lag(price) OVER days)::VARCHAR::DECIMAL(30, 18) + (lead(price) OVER days)::VARCHAR::DECIMAL(30, 18))
        * 500 AS mills
    FROM latest WINDOW days AS (PARTITION BY hub_id ORDER BY quote_date))
SELECT hub_id, quote_date,
    coalesce(price, if(mills - floor(mills) = 0.5, floor(mills) + abs(floor(mills) % 2), round(mills))::DOUBLE / 1000)
        AS price,
    price IS NULL AS was_missing
FROM flanked
"""

HUB_PRICE_DESCRIPTION = f"""
SELECT hub_id, stage, {SUMMARY_STATS_SQL}
FROM (
    SELECT hub_id, 'raw' AS stage, if(isfinite(price), price, NULL) AS v FROM gas_quotes
    UNION ALL SELECT hub_id, 'repaired', price FROM ({REPAIRED_QUOTES}))
GROUP BY hub_id, stage
"""

QUOTE_CALENDAR_COUNTS = """
SELECT hub_id, calendar_part, part_value::INT AS part_value, count(DISTINCT quote_date) AS n_dates
FROM (
    SELECT *, unnest(['weekday', 'day']) AS calendar_part,
        unnest([isodow(quote_date) - 1, day(quote_date)]) AS part_value
    FROM gas_quotes WHERE quote_date IS NOT NULL)
GROUP BY ALL
"""

WEEKLY_PRICES = f"""
WITH means AS (
    SELECT hub_id, quote_date + (7 - isodow(quote_date))::INT AS week_end, count(*) AS n, avg(price) AS price
    FROM ({REPAIRED_QUOTES}) WHERE price IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT hub_id, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM means GROUP BY hub_id)
SELECT hub_id, week_end, coalesce(n, 0)::INT AS n_quotes, price,
    last_value(price IGNORE NULLS) OVER weeks AS filled_price, price - lag(price) OVER weeks AS price_change
FROM calendar LEFT JOIN means USING (hub_id, week_end) WINDOW weeks AS (PARTITION BY hub_id ORDER BY week_end)
"""

PRICE_VARIATION = f"""
SELECT hub_id, grain, count(*) AS n, avg(price) AS mean_price, stddev_pop(price) AS std_price,
    std_price / nullif(mean_price, 0) AS variation
FROM (
    SELECT hub_id, 'day' AS grain, price FROM ({REPAIRED_QUOTES})
    UNION ALL SELECT hub_id, 'week', price FROM ({WEEKLY_PRICES}))
WHERE price IS NOT NULL GROUP BY hub_id, grain
"""

SEASONAL_DECOMPOSITION = f"""
WITH weeks AS (
    SELECT hub_id, week_end, filled_price AS price, row_number() OVER (PARTITION BY hub_id ORDER BY week_end) - 1 AS t
    FROM ({WEEKLY_PRICES})
    QUALIFY count(*) OVER (PARTITION BY hub_id) >= 104 AND min(filled_price) OVER (PARTITION BY hub_id) > 0),
trends AS (
    SELECT own.hub_id, own.week_end, own.price, own.t % 52 AS phase,
        if(count(*) = 53, sum(near.price / if(abs(near.t - own.t) = 26, 104, 52)), NULL) AS trend
    FROM weeks own JOIN weeks near ON own.hub_id = near.hub_id AND abs(near.t - own.t) <= 26 GROUP BY ALL),
seasons AS (
    SELECT hub_id, phase, avg(price / trend) / avg(avg(price / trend)) OVER (PARTITION BY hub_id) AS seasonal
    FROM trends GROUP BY hub_id, phase)
SELECT hub_id, week_end, price, trend, seasonal, price / (trend * seasonal) AS residual
FROM trends JOIN seasons USING (hub_id, phase)
"""

AUTOCORRELATION = f"""
WITH centred AS (
    SELECT hub_id, row_number() OVER (PARTITION BY hub_id ORDER BY week_end) AS t, count(*) OVER hub AS n,
        price_change - avg(price_change) OVER hub AS y, stddev_pop(price_change) OVER hub AS deviation
    FROM ({WEEKLY_PRICES}) WHERE price_change IS NOT NULL WINDOW hub AS (PARTITION BY hub_id)),
lags AS (
    SELECT a.hub_id, (a.t - b.t)::INT AS lag, a.n, sum(a.y * b.y / (a.n * a.deviation * a.deviation)) AS acf
    FROM centred a JOIN centred b ON a.hub_id = b.hub_id AND a.t - b.t BETWEEN 0 AND 142
    WHERE a.n >= 2 AND a.deviation >= 1e-9 GROUP BY ALL)
SELECT *, if(lag = 0, 0, 1.959964 * sqrt((1 + 2 * sum(if(lag = 0, 0, acf * acf)) OVER (
    PARTITION BY hub_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / n)) AS band
FROM lags
"""

CONTRACT_DAILY_PRICES = f"""
WITH days AS (
    SELECT contract_id, hub_id, end_date,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS delivery_date
    FROM gas_contracts WHERE kind = 'capped' AND start_date <= end_date)
SELECT contract_id, delivery_date, min(week_end) AS week_end, arg_min(price, week_end) AS price
FROM days LEFT JOIN (SELECT * FROM ({WEEKLY_PRICES}) WHERE price IS NOT NULL) weeks
    ON days.hub_id = weeks.hub_id AND week_end BETWEEN delivery_date AND end_date
WHERE isodow(delivery_date) <= 5 GROUP BY contract_id, delivery_date
"""

CAPPED_CONTRACT_BACKTEST = f"""
SELECT contract_id, count(delivery_date)::INT AS days, count(price)::INT AS priced_days,
    coalesce(sum(daily_volume * greatest(price - least(price + premium, price_cap), 0)), 0) AS total_profit,
    total_profit / nullif(count(delivery_date), 0) AS mean_profit
FROM gas_contracts LEFT JOIN ({CONTRACT_DAILY_PRICES}) USING (contract_id)
WHERE kind = 'capped' AND start_date <= end_date
    AND isfinite(premium) AND isfinite(price_cap) AND isfinite(daily_volume)
GROUP BY contract_id
"""

OFFTAKE_FEASIBILITY = """
WITH checked AS (
    SELECT *, (end_date - start_date + 1)::INT AS n, CASE
        WHEN n IS NULL OR daily_min + daily_max + total_min + total_max IS NULL THEN 'incomplete'
        WHEN n < 1 OR daily_min < 0 OR daily_min > daily_max OR total_min > total_max THEN 'contradictory'
        WHEN n * daily_max < total_min THEN 'minimum_unreachable'
        WHEN n * daily_min > total_max THEN 'maximum_exceeded' ELSE 'feasible' END AS status
    FROM gas_contracts WHERE kind = 'flexible'),
mixes AS (
    SELECT *, k * daily_min + (n - k) * daily_max AS low, k * daily_max + (n - k) * daily_min AS high
    FROM (SELECT *, unnest(range(n + 1))::INT AS k FROM checked WHERE status = 'feasible'))
SELECT contract_id, status, days, low_days, high_days, low_total, high_total
FROM checked LEFT JOIN (
    SELECT contract_id, n AS days, max(k) FILTER (low >= total_min) AS low_days,
        max(k) FILTER (high <= total_max) AS high_days,
        (min(low) FILTER (low >= total_min))::DECIMAL(28, 7) AS low_total,
        (max(high) FILTER (high <= total_max))::DECIMAL(28, 7) AS high_total
    FROM mixes GROUP BY ALL) USING (contract_id)
"""

OFFTAKE_ENVELOPE = f"""
WITH RECURSIVE terms AS (
    SELECT * FROM gas_contracts JOIN ({OFFTAKE_FEASIBILITY}) USING (contract_id) WHERE status = 'feasible'),
walk AS (
    SELECT contract_id, 0 AS d, 0::DECIMAL(28, 7) AS low_path, 0::DECIMAL(28, 7) AS high_path FROM terms
    UNION ALL SELECT contract_id, d + 1,
        low_path + if(low_path + daily_min + (days - d - 1) * daily_max >= total_min, daily_min, daily_max),
        high_path + if(high_path + daily_max + (days - d - 1) * daily_min <= total_max, daily_max, daily_min)
    FROM walk JOIN terms USING (contract_id) WHERE d < days)
SELECT contract_id, d AS day_no, start_date + (d - 1) AS delivery_date,
    greatest(d * daily_min, total_min - (days - d) * daily_max)::DECIMAL(28, 7) AS lower_bound,
    least(d * daily_max, total_max - (days - d) * daily_min)::DECIMAL(28, 7) AS upper_bound, low_path, high_path
FROM walk JOIN terms USING (contract_id) WHERE d > 0
"""
