"""Route clustering: connected components of a scene's tracks under a Hausdorff distance threshold."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    size,
    sort_array,
    struct,
)

from modelyard.operators.components import connected_components
from modelyard.operators.joins import lookup_join
from modelyard.plans.tracks.hausdorff import distances, piecewise_distances
from modelyard.plans.tracks.layout import (
    CELL_COLUMNS,
    Members,
    Tracks,
    assign_grid_cells,
    bucket_by_z_order,
    build_block_pair_tiles,
)
from modelyard.plans.tracks.points import SCENE_KEYS, TRACK_KEYS
from modelyard.session import max_group_rows, spread
from modelyard.sources.scratch import Stored, materialize

# Scenes with at most this many points are clustered in a single task.
MAX_POINTS_PER_SCENE = 150_000
TRACKS_PER_BUCKET = 256


def cluster_routes(tracks: Tracks, max_distance: int) -> DataFrame:
    """Return each track's ``route_id`` (the lowest track ID in its route) and ``route_size``."""
    pieces = tracks.table.rows
    max_points = min(MAX_POINTS_PER_SCENE, max_group_rows(pieces.sparkSession))
    fits_in_task = expr(f"sum(size(xs)) <= {max_points} AND max(pieces) = 1 AS fits")
    large_scenes = Stored.write(
        pieces.groupBy(*SCENE_KEYS).agg(fits_in_task).where("NOT fits")
    )
    if large_scenes.rows.isEmpty():
        return _cluster_small_scenes(pieces, max_distance)
    large_scene_tracks = Tracks(
        Stored.write(pieces.join(large_scenes.for_join(), SCENE_KEYS, "left_semi")),
        tracks.has_long,
    )
    small_scene_routes = _cluster_small_scenes(
        pieces.join(large_scenes.for_join(), SCENE_KEYS, "left_anti"), max_distance
    )
    return small_scene_routes.unionByName(
        _cluster_large_scenes(large_scene_tracks, max_distance)
    )


def _connected_components(members: Members, max_distance: int) -> np.ndarray:
    """Return the lowest index in each member's component. Tracks already assigned are skipped as candidates."""
    boxes = members.boxes()
    roots = np.full(len(members), -1)
    for seed in range(len(members)):
        frontier = [seed] if roots[seed] < 0 else []
        roots[frontier] = seed
        while frontier:
            current = frontier.pop()
            candidates = np.flatnonzero(roots < 0)
            candidates = candidates[
                (np.abs(boxes[candidates] - boxes[current]) <= max_distance).all(axis=1)
            ]
            if candidates.size:
                neighbours = candidates[
                    distances(members, current, candidates)[0] <= max_distance
                ]
                roots[neighbours] = seed
                frontier += neighbours.tolist()
    return roots


def _cluster_small_scenes(pieces: DataFrame, max_distance: int) -> DataFrame:
    def assign_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scene in Members.unpack(batches):
            ids = scene.field("track_id")
            roots = _connected_components(scene, max_distance)
            columns = [
                np.full(len(ids), scene.row["scene_id"]),
                ids,
                ids[roots],
                np.bincount(roots)[roots],
            ]
            yield pa.record_batch(
                columns, names=[*TRACK_KEYS, "route_id", "route_size"]
            )

    members = sort_array(collect_list(struct("track_id", "xs", "ys")))
    scenes = (
        spread(pieces, *SCENE_KEYS).groupBy(*SCENE_KEYS).agg(members.alias("members"))
    )
    return scenes.mapInArrow(
        assign_routes,
        "scene_id bigint, track_id bigint, route_id bigint, route_size bigint",
    )


def _cluster_large_scenes(tracks: Tracks, max_distance: int) -> DataFrame:
    """Compute exact routes for scenes that are too large for a single task.

    An initial linear pass links neighbours along a Z-order curve, merging most tracks of each dense route. The
    exact pass then checks every grid cell, skipping pairs that are already in the cell's largest cluster.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in Members.unpack(batches):
            labels = members.field("label")
            a, b = np.unique(
                [labels, labels[_connected_components(members, max_distance)]], axis=1
            )
            yield pa.record_batch(
                {"scene_id": np.full(len(a), members.row["scene_id"]), "a": a, "b": b}
            )

    def relabel(df: DataFrame, edges: DataFrame) -> DataFrame:
        label_mapping = connected_components(edges, SCENE_KEYS).toDF(
            *SCENE_KEYS, "label", "merged"
        )
        relabelled = lookup_join(df, label_mapping, [*SCENE_KEYS, "label"]).withColumn(
            "label", coalesce("merged", "label")
        )
        return materialize(relabelled.drop("merged"))

    edge_schema = "scene_id bigint, a bigint, b bigint"
    short_tracks = tracks.short.selectExpr(*TRACK_KEYS, "track_id AS label", "xs", "ys")
    short_tracks = relabel(
        short_tracks,
        bucket_by_z_order(short_tracks, SCENE_KEYS, TRACKS_PER_BUCKET, 2).mapInArrow(
            find_edges, edge_schema
        ),
    )

    cell_keys = [*SCENE_KEYS, *CELL_COLUMNS]
    replicated = assign_grid_cells(short_tracks, max_distance)
    largest_clusters = (
        replicated.groupBy(*cell_keys, "label")
        .count()
        .groupBy(*cell_keys)
        .agg(expr("max(struct(count, label)).label AS core"))
    )
    tiles = build_block_pair_tiles(
        lookup_join(replicated, largest_clusters, cell_keys),
        cell_keys,
        size("xs"),
        settled=expr("label = core"),
    )
    edges = tiles.mapInArrow(find_edges, edge_schema)
    labelled = short_tracks.select(*TRACK_KEYS, "label")

    if tracks.has_long:
        close_pairs = piecewise_distances(
            tracks, tracks.long_pairs(max_distance)
        ).where(f"hausdorff <= {max_distance}")
        edges = edges.union(close_pairs.select("scene_a", "track_a", "track_b")).union(
            labelled
        )
        labelled = labelled.union(
            tracks.table.rows.where("piece = 1").select(*TRACK_KEYS, "track_id")
        )
    labelled = relabel(labelled, edges)
    routes = labelled.groupBy(*SCENE_KEYS, "label").agg(
        F.min("track_id").alias("route_id"), count("*").alias("route_size")
    )
    return lookup_join(labelled, routes, [*SCENE_KEYS, "label"]).drop("label")
