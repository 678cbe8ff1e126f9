"""DuckDB reference SQL for the sensor queries, used by the tests to compute expected results."""

from modelyard.plans.sql_text import SUMMARY_STATS_SQL, comma_join

_MODE = "CASE WHEN list_sort(onehot) = [0, 0, 0, 0, 0, 1] THEN (list_position(onehot, 1) - 1)::INT END"

SEGMENT_CHECKS = f"""
WITH counted AS (
    SELECT *,
        coalesce(len([v FOR v IN flatten(samples) IF v IS NULL OR NOT isfinite(v)]), 0)::INT AS bad_readings,
        if(onehot IS NULL, NULL, coalesce(list_sum(onehot), 0))::BIGINT AS label_sum
    FROM sensor_segments)
SELECT segment_id, split,
    CASE WHEN samples IS NULL THEN 'missing'
        WHEN len(samples) != 128 OR len([step FOR step IN samples IF len(step) = 9]) != 128 THEN 'bad_shape'
        WHEN bad_readings > 0 THEN 'not_finite' ELSE 'ok' END AS signal_status,
    bad_readings,
    CASE WHEN onehot IS NULL THEN 'missing'
        WHEN len(onehot) != 6 OR len([flag FOR flag IN onehot IF flag IN (0, 1)]) != 6 THEN 'bad_shape'
        WHEN label_sum = 0 THEN 'no_mode' WHEN label_sum > 1 THEN 'many_modes' ELSE 'ok' END AS label_status,
    label_sum, {_MODE} AS mode
FROM counted
"""

SEGMENT_LABEL_SUMS = f"SELECT split, label_sum, count(*) AS n_segments FROM ({SEGMENT_CHECKS}) GROUP BY ALL"

SEGMENT_STEPS = f"""
SELECT segment_id, step::INT AS step, split, mode,
    {comma_join("if(isfinite(readings[{0} + 1]), readings[{0} + 1], NULL) AS x{0}", range(9))}
FROM (
    SELECT segment_id, split, {_MODE} AS mode, unnest(range(len(samples))) AS step, unnest(samples) AS readings
    FROM sensor_segments)
"""

PACKED_SEGMENTS = f"""
SELECT segment_id, split, mode, {comma_join("[step[{0} + 1] FOR step IN samples] AS x{0}", range(9))},
    flatten(samples) AS flat
FROM sensor_segments JOIN ({SEGMENT_CHECKS}) USING (segment_id, split) WHERE signal_status = 'ok'
"""

_READINGS = f"""
SELECT segment_id, split, mode, (unnest(range(1152)) % 9)::INT AS sensor, unnest(flat) AS v FROM ({PACKED_SEGMENTS})
"""

_SKEW_AND_KURTOSIS = """
    if(min(v) < max(v), avg(d * d * d) / pow(avg(d * d), 1.5), NULL) AS skew,
    if(min(v) < max(v), avg(d * d * d * d) / pow(avg(d * d), 2) - 3, NULL) AS kurtosis
"""

_STATISTICS = f"""
SELECT segment_id, split, mode, sensor, avg(v) AS mean, if(min(v) < max(v), sqrt(avg(d * d)), 0) AS std,
    min(v) AS min, max(v) AS max, {_SKEW_AND_KURTOSIS}
FROM (SELECT *, v - avg(v) OVER (PARTITION BY segment_id, sensor) AS d FROM ({_READINGS})) GROUP BY ALL
"""

_PER_SENSOR = comma_join(
    "max({0}) FILTER (sensor = {{0}}) AS x{{0}}_{0}",
    ["mean", "std", "min", "max", "skew", "kurtosis"],
)

SEGMENT_FEATURES = f"SELECT segment_id, split, mode, {comma_join(_PER_SENSOR, range(9))} FROM ({_STATISTICS}) GROUP BY ALL"

SEGMENT_FEATURE_DESCRIPTION = f"""
SELECT 'x' || sensor || '_' || statistic AS feature, {SUMMARY_STATS_SQL}
FROM ({_STATISTICS}) UNPIVOT INCLUDE NULLS (v FOR statistic IN (mean, std, min, max, skew, kurtosis))
WHERE split = 'train' GROUP BY feature
"""

MODE_SENSOR_MOMENTS = f"""
SELECT mode, sensor, count(*) AS n, avg(v) AS mean_value, if(min(v) < max(v), stddev_samp(v), 0) AS std_value,
    min(v) AS min_value, max(v) AS max_value, {_SKEW_AND_KURTOSIS}
FROM (
    SELECT *, v - avg(v) OVER (PARTITION BY mode, sensor) AS d
    FROM ({_READINGS}) WHERE split = 'train' AND mode IS NOT NULL)
GROUP BY mode, sensor
"""

_DISTANCES = f"""
WITH described AS (SELECT * FROM ({_STATISTICS}) WHERE mode IS NOT NULL)
SELECT segment_id, mode AS true_mode, candidate, sum(pow(mean - centre_mean, 2) + pow(std - centre_std, 2)) AS distance
FROM described JOIN (
    SELECT mode AS candidate, sensor, avg(mean) AS centre_mean, avg(std) AS centre_std
    FROM described WHERE split = 'train' GROUP BY ALL) USING (sensor)
WHERE split = 'test' GROUP BY ALL
"""

MODE_CONFUSION_MATRIX = f"""
SELECT true_mode, predicted_mode, count(segment_id) AS n
FROM (SELECT (range // 6)::INT AS true_mode, (range % 6)::INT AS predicted_mode FROM range(36))
LEFT JOIN (
    SELECT segment_id, true_mode, first(candidate ORDER BY distance, candidate) AS predicted_mode
    FROM ({_DISTANCES}) GROUP BY ALL) USING (true_mode, predicted_mode)
GROUP BY ALL
"""

MODE_CLASSIFICATION_REPORT = f"""
WITH tallies AS (
    SELECT range AS mode, sum(n) FILTER (true_mode = range) AS support,
        sum(n) FILTER (predicted_mode = range) AS called,
        sum(n) FILTER (true_mode = range AND predicted_mode = range) AS hits
    FROM ({MODE_CONFUSION_MATRIX}), range(6) GROUP BY range),
scores AS (
    SELECT *, if(called = 0, 0, hits / called) AS p, if(support = 0, 0, hits / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM tallies WHERE support + called > 0)
SELECT mode::VARCHAR AS label, p AS precision, r AS recall, f AS f1, support::BIGINT AS support FROM scores
UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores HAVING count(*) > 0
UNION ALL SELECT 'weighted', {comma_join("sum({0} * support) / sum(support)", "prf")}, sum(support)::BIGINT
    FROM scores HAVING count(*) > 0
UNION ALL SELECT 'accuracy', {comma_join("sum(hits) / sum(support)", "prf")}, sum(support)::BIGINT
    FROM scores HAVING count(*) > 0
"""

MODE_ROC_AUC = f"""
WITH distances AS ({_DISTANCES}),
scores AS (
    SELECT true_mode, candidate,
        coalesce(1 / (1 + distance), 0) / sum(1 / (1 + distance)) OVER (PARTITION BY segment_id) AS score
    FROM (SELECT DISTINCT segment_id, true_mode, range AS candidate FROM distances, range(6))
    LEFT JOIN distances USING (segment_id, true_mode, candidate)),
duels AS (
    SELECT yes.true_mode AS own, no.true_mode AS other, yes.candidate = no.candidate AS same_score,
        (sign(round(yes.score - no.score, 14)) + 1) / 2 AS win
    FROM scores yes, scores no WHERE yes.true_mode = yes.candidate AND no.true_mode != no.candidate),
pairs AS (
    SELECT least(own, other) || '-' || greatest(own, other) AS scope, avg(win) AS auc
    FROM duels WHERE same_score GROUP BY ALL)
SELECT * FROM pairs UNION ALL SELECT 'ovo', avg(auc) FROM pairs UNION ALL SELECT 'micro', avg(win) FROM duels
"""
