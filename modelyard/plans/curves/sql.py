"""DuckDB reference SQL used by the tests to verify the curve queries."""

CLEAN_CURVE_POINTS = """
SELECT point_id, curve_id, row_number() OVER (PARTITION BY curve_id ORDER BY point_id) AS position, x, y,
    n_all - count(*) OVER (PARTITION BY curve_id) AS n_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY curve_id) AS n_all FROM curve_points)
WHERE isfinite(x) AND isfinite(y)
"""
