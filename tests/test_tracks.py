"""Tests for track distances against brute force, with and without splitting scenes and tracks across tasks."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from modelyard.plans.tracks import queries, similar, sql
from modelyard.plans.tracks.layout import CELL_COLUMNS, Members
from modelyard.plans.tracks.points import load_track_files
from modelyard.session import MAX_GROUP_ROWS, parallel_map
from modelyard.sources.versions import VersionedFolder
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, close
from tests.conftest import session_settings
from tests.tables import read_rows, write_table


def track_points(data_dir: str, timed: bool = False) -> dict[tuple, np.ndarray]:
    tracks = defaultdict(set)
    for scene, track, time, x, y in read_rows(data_dir, "track_points"):
        has_valid_time = re.fullmatch(r"([01][0-9]|2[0-3])(:[0-5][0-9]){2}", time or "")
        if None not in (track, x, y) and (has_valid_time or not timed):
            tracks[scene, track].add((time if timed else "", x, y))
    return {
        key: np.array([point[1:] for point in sorted(points)], float)
        for key, points in sorted(tracks.items())
    }


def test_split_scenes_and_tracks_match_reference_sql(spark, odd_dir):
    sql_by_query = {
        queries.compare_tracks: sql.TRACK_DISTANCES,
        queries.unusual_tracks: sql.UNUSUAL_TRACKS,
        queries.track_route_groups: sql.ROUTE_GROUPS,
    }
    with session_settings(spark, {MAX_GROUP_ROWS: 30}):
        results = parallel_map(spark, lambda query: query(spark, odd_dir), sql_by_query)
    for result, reference_sql in zip(results, sql_by_query.values()):
        assert_matches_sql(result, reference_sql, odd_dir)


def test_dtw_and_frechet_distances_match_brute_force(spark, odd_dir, group_limit):
    pairs = combinations(track_points(odd_dir, timed=True).items(), 2)
    expected = [
        (*a, b[1], *brute_force.dtw_and_frechet(xy_a, xy_b))
        for (a, xy_a), (b, xy_b) in pairs
        if a[0] == b[0]
    ]
    assert_rows_equal(queries.track_warping_distance(spark, odd_dir), expected)


def test_approx_nearest_tracks_reports_exact_distances_and_matches_duplicates(
    spark, odd_dir, group_limit
):
    tracks = track_points(odd_dir)
    matches = sorted(queries.approx_nearest_tracks(spark, odd_dir).collect())
    assert [match[:2] for match in matches] == list(tracks)
    for match in matches:
        query_points = tracks[match[:2]]
        assert match[:2] != match[2:4]
        assert close(
            match.distance, brute_force.hausdorff(query_points, tracks[match[2:4]])
        )
        assert (match.distance == 0) == (
            sum(np.array_equal(query_points, points) for points in tracks.values()) > 1
        )


def test_most_approx_matches_are_within_tolerance_of_nearest_neighbor(spark, large_dir):
    tracks = track_points(large_dir)
    within_tolerance = []
    keys = list(tracks)
    bboxes = np.array(
        [[*points.min(axis=0), *points.max(axis=0)] for points in tracks.values()]
    )
    for i, match in enumerate(
        sorted(queries.approx_nearest_tracks(spark, large_dir).collect())
    ):
        candidates = set(
            np.flatnonzero(
                1.25 * np.abs(bboxes - bboxes[i]).max(axis=1) < match.distance
            )
        ) - {i}
        distances = (
            brute_force.hausdorff(tracks[keys[i]], tracks[keys[candidate]])
            for candidate in candidates
        )
        within_tolerance.append(
            all(match.distance <= 1.25 * dist for dist in distances)
        )
    assert len(within_tolerance) == len(tracks)
    assert np.mean(within_tolerance) >= 0.95


def test_similar_track_pairs_returns_all_pairs_within_threshold(
    spark, odd_dir, medium_dir, tmp_path, group_limit
):
    points = read_rows(
        medium_dir if group_limit == "whole" else odd_dir, "track_points"
    )
    split_scene_points = [
        (2 * scene + (track or 0) % 2, track, *rest) for scene, track, *rest in points
    ]
    data_dir = write_table(tmp_path, "track_points", split_scene_points)
    pairs = combinations(track_points(data_dir).items(), 2)
    candidates = (
        (a, b, xy_a, xy_b)
        for (a, xy_a), (b, xy_b) in pairs
        if np.abs(xy_a.max(axis=0) - xy_b.max(axis=0)).max() <= 100
    )
    expected = [
        (*a, *b, dist)
        for a, b, xy_a, xy_b in candidates
        if (dist := brute_force.hausdorff(xy_a, xy_b)) <= 100
    ]
    assert {pair[0] == pair[2] for pair in expected} == {True, False}
    assert_rows_equal(queries.similar_track_pairs(spark, data_dir), expected)


def test_prunes_dissimilar_tracks_with_similar_bounding_boxes(monkeypatch):
    xs = np.arange(0, 1001, 50)
    shapes = [xs, 1000 - xs, np.abs(2 * xs - 1000)]
    members = [
        {"side": 0, "slack": 0.0, "xs": list(xs), "ys": list(shapes[i % 3] + i)}
        for i in range(90)
    ]
    row = {"diagonal": True, "members": members} | dict(zip(CELL_COLUMNS, [0, 0, 3, 3]))
    (tile,) = Members.unpack([pa.RecordBatch.from_pylist([row])])
    evaluated, distance_fn = [], similar.distances
    monkeypatch.setattr(
        similar,
        "distances",
        lambda *args: evaluated.extend(args[2]) or distance_fn(*args),
    )
    close_pairs = [
        pair
        for left, right, _ in similar._find_close_pairs(tile, 100)
        for pair in zip(left, right)
    ]
    assert close_pairs == [
        (a, b) for a, b in combinations(range(90), 2) if a % 3 == b % 3
    ]
    assert len(evaluated) == len(close_pairs)


def test_single_outlier_in_long_track_determines_nearest_match(
    spark, tmp_path, group_limit
):
    corner = [(x, 0) for x in range(0, 700, 10)] + [(0, y) for y in range(10, 700, 10)]
    shapes = [[*corner, (405, 400)], corner[1:], [*corner[::2], (400, 400)]]
    points = [
        (1, track, None, *point)
        for track, shape in enumerate(shapes)
        for point in shape
    ]
    matches_df = queries.approx_nearest_tracks(
        spark, write_table(tmp_path, "track_points", points)
    )
    assert_rows_equal(matches_df.where("track_id = 0"), [(1, 0, 1, 2, 10.0)])


def test_single_track_has_no_match(spark, tmp_path):
    data_dir = write_table(tmp_path, "track_points", [(1, 1, None, 0, 0)])
    assert_rows_equal(
        queries.approx_nearest_tracks(spark, data_dir), [(1, 1, None, None, None)]
    )


def test_track_files_are_loaded_and_bad_rows_quarantined(spark, tmp_path):
    lines = ["1;1;00:01:00;5;5", "1;1;00:00:09;7;7", "1;1;00:01:00;5;5"]
    lines += ["1;;00:00:00;1;1", "1;1;0:00;1;1", "1;1;;far;1"]
    (tmp_path / "a.csv").write_text("\n".join(["scene;track;time;x;y", *lines]))
    ragged_lines = [
        "scene;track;time;x;y",
        "1;1;00:00:01;2",
        "1;1;00:00:02;3;3;3",
        "1;1;00:01:00;5;5",
        "",
    ]
    (tmp_path / "b.csv").write_bytes("\r\n".join(ragged_lines).encode())
    points_df = load_track_files(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out")
    assert_rows_equal(points_df, [(1, 1, 1, 9, 7, 7, 1), (1, 1, 2, 60, 5, 5, 3)])
    quarantine_df = (
        VersionedFolder(spark, f"{tmp_path}/out").current().read("quarantine")
    )
    expected = [
        ("1", "no_track", None),
        ("1", "bad_clock", None),
        ("far", "no_position", None),
    ]
    expected += [
        ("2", "malformed", ragged_lines[1]),
        ("3", "malformed", ragged_lines[2]),
    ]
    assert_rows_equal(quarantine_df.select("x", "reason", "malformed_line"), expected)
