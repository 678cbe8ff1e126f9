"""DuckDB reference SQL for the futures queries, used by the tests to verify their results."""

from modelyard.plans.sql_text import SUMMARY_STATS_SQL, comma_join, union_all_sql

_VALID_CANDLES = "SELECT * FROM futures_candles WHERE candle_time IS NOT NULL AND ticker IS NOT NULL AND isfinite(close_price)"

TICKER_PRICE_DESCRIPTION = f"""
SELECT basket_id, ticker, {SUMMARY_STATS_SQL}
FROM (SELECT *, if(isfinite(close_price), close_price, NULL) AS v FROM futures_candles)
WHERE ticker IS NOT NULL GROUP BY basket_id, ticker
"""

RESAMPLED_CANDLES = union_all_sql(
    f"""SELECT basket_id, ticker, '{{0}}' AS grain, date_trunc('{{0}}', candle_time)::TIMESTAMP AS bucket_start,
        count(*) AS n_rows, avg(close_price) AS mean_close
    FROM ({_VALID_CANDLES}) GROUP BY ALL""",
    ["hour", "day"],
)

_LONG_PANEL = f"""
WITH means AS (
    SELECT basket_id, ticker, candle_time,
        if(min(close_price) = max(close_price), min(close_price), avg(close_price)) AS price
    FROM ({_VALID_CANDLES}) GROUP BY ALL),
tickers AS (
    SELECT basket_id, ticker, row_number() OVER (PARTITION BY basket_id ORDER BY ticker) AS slot
    FROM means GROUP BY basket_id, ticker QUALIFY count(*) OVER (PARTITION BY basket_id) = 3),
times AS (
    SELECT basket_id, candle_time, row_number() OVER (PARTITION BY basket_id ORDER BY candle_time) AS t
    FROM means GROUP BY basket_id, candle_time),
known AS (SELECT basket_id, ticker, t, price FROM means JOIN times USING (basket_id, candle_time)),
cells AS (SELECT * FROM times JOIN tickers USING (basket_id)),
closes AS (
    SELECT cells.*, if(a.t = b.t, a.price, a.price + (b.price - a.price) * (cells.t - a.t) / (b.t - a.t)) AS close
    FROM cells
    ASOF LEFT JOIN known a ON cells.basket_id = a.basket_id AND cells.ticker = a.ticker AND cells.t >= a.t
    ASOF LEFT JOIN known b ON cells.basket_id = b.basket_id AND cells.ticker = b.ticker AND cells.t <= b.t),
ratios AS (
    SELECT *, (close - min(close) OVER own) / nullif(max(close) OVER own - min(close) OVER own, 0) AS ratio
    FROM closes WINDOW own AS (PARTITION BY basket_id, ticker))
SELECT *, CASE WHEN ratio >= 1e-12 THEN ratio WHEN close IS NOT NULL THEN 0 END AS scaled FROM ratios
"""

_PER_SLOT = comma_join("max({{0}}) FILTER (slot = {0}) AS {{0}}_{0}", [1, 2, 3])

CANDLE_PANEL = f"""
SELECT basket_id, candle_time, {comma_join(_PER_SLOT, ["ticker", "close", "scaled"])} FROM ({_LONG_PANEL}) GROUP BY ALL
"""

PANEL_LAG_FEATURES = f"""
WITH means AS (
    SELECT basket_id, ticker, date_trunc('hour', candle_time) AS hour_start, avg(scaled) AS scaled
    FROM ({_LONG_PANEL}) GROUP BY ALL),
complete AS (SELECT * FROM means QUALIFY count(scaled) OVER (PARTITION BY basket_id, hour_start) = 3),
lagged AS (
    SELECT *, [{comma_join("lag(scaled, {0}) OVER own", range(1, 61))}] AS lags FROM complete
    WINDOW own AS (PARTITION BY basket_id, ticker ORDER BY hour_start) QUALIFY row_number() OVER own > 60)
SELECT *, if(row_number() OVER (PARTITION BY basket_id, ticker ORDER BY hour_start DESC)
    <= ceil(count(*) OVER (PARTITION BY basket_id, ticker) / 10), 'valid', 'train') AS role
FROM lagged
"""
