"""Reference implementations of the track queries in DuckDB SQL, used by the tests to verify results."""

_SHAPES = "SELECT DISTINCT scene_id, track_id, x, y FROM track_points WHERE COLUMNS(* EXCLUDE (clock)) IS NOT NULL"

TRACK_DISTANCES = f"""
WITH shapes AS ({_SHAPES}),
gaps AS (
    SELECT p.scene_id, p.track_id AS own, q.track_id AS other,
        sqrt(min(pow(p.x::DOUBLE - q.x, 2) + pow(p.y::DOUBLE - q.y, 2))) AS gap
    FROM shapes p JOIN shapes q ON p.scene_id = q.scene_id AND p.track_id != q.track_id
    GROUP BY p.scene_id, own, other, p.x, p.y),
directed AS (SELECT scene_id, own, other, count(*) AS n, max(gap) AS widest, avg(gap) AS mean FROM gaps GROUP BY ALL)
SELECT scene_id, least(own, other) AS track_a, greatest(own, other) AS track_b, arg_min(n, own) AS points_a,
    arg_max(n, own) AS points_b, max(widest) AS hausdorff, avg(mean) AS mean_distance
FROM directed GROUP BY ALL
"""

_SYMMETRIC_DISTANCES = f"""
SELECT scene_id, unnest([track_a, track_b]) AS track_id, unnest([track_b, track_a]) AS other, hausdorff
FROM ({TRACK_DISTANCES})
"""

UNUSUAL_TRACKS = f"""
SELECT scene_id, track_id, first(other ORDER BY hausdorff, other) AS nearest_track_id,
    min(hausdorff) AS nearest_distance, avg(hausdorff) AS average_distance,
    row_number() OVER (PARTITION BY scene_id ORDER BY round(avg(hausdorff), 6) DESC, track_id)::INT AS rank
FROM ({_SYMMETRIC_DISTANCES}) GROUP BY scene_id, track_id
"""

ROUTE_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ({_SYMMETRIC_DISTANCES}) WHERE hausdorff <= 100),
reached AS (
    SELECT scene_id, track_id AS origin, track_id FROM ({_SHAPES})
    UNION SELECT scene_id, origin, other FROM reached JOIN links USING (scene_id, track_id))
SELECT scene_id, origin AS track_id, min(track_id) AS route_id, count(*) AS route_size
FROM reached GROUP BY scene_id, origin
"""
