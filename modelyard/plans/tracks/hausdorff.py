"""Point-set distances between tracks, ignoring direction and timing."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, pandas_udf, posexplode, struct

from modelyard.operators.ordered import add_row_numbers
from modelyard.plans.tracks.layout import (
    POINTS_PER_BLOCK,
    Members,
    Tracks,
    build_block_pair_tiles,
)
from modelyard.plans.tracks.points import SCENE_KEYS, TRACK_KEYS
from modelyard.sources.scratch import materialize

PAIR_KEYS = ["scene_a", "track_a", "scene_b", "track_b"]
MATCH_COLUMNS = [*PAIR_KEYS, "pieces_a", "pieces_b"]
MATCH_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in MATCH_COLUMNS), "hausdorff double"]
)
POINTS_PER_CHUNK = 64
# Below this limit, sums of coordinate products are integers that doubles represent exactly.
MAX_EXACT_COORDINATE = 2**24


def pack_shapes(points: DataFrame) -> Tracks:
    """Pack each track's distinct positions into coordinate arrays."""
    return Tracks.pack(points, ["x", "y"], POINTS_PER_BLOCK)


def nearest_point_distances(
    points: np.ndarray, other_points: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute nearest-point distances in both directions between one track and several others.

    Return the distance from each of ``points`` to each other track, and from each of ``other_points`` to this track.
    """
    starts = sizes.cumsum() - sizes
    forward = []
    backward = np.inf
    use_matmul = (
        max(np.abs(points).max(), np.abs(other_points).max()) < MAX_EXACT_COORDINATE
    )
    augmented = np.vstack(
        [other_points.T, (other_points**2).sum(axis=1), np.ones(len(other_points))]
    )
    for chunk in (
        points[start : start + POINTS_PER_CHUNK]
        for start in range(0, len(points), POINTS_PER_CHUNK)
    ):
        if use_matmul:
            squared_dists = (
                np.column_stack(
                    [-2 * chunk, np.ones(len(chunk)), (chunk**2).sum(axis=1)]
                )
                @ augmented
            )
        else:
            squared_dists = ((chunk[:, None] - other_points) ** 2).sum(axis=2)
        forward.append(np.minimum.reduceat(squared_dists, starts, axis=1))
        backward = np.minimum(backward, squared_dists.min(axis=0))
    return np.sqrt(np.concatenate(forward)), np.sqrt(backward)


def distances(
    members: Members, index: int, other_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Hausdorff and mean nearest-point distances from member ``index`` to each of ``other_indices``."""
    other_points, sizes = members.gather(other_indices)
    forward, backward = nearest_point_distances(
        members.track(index), other_points, sizes
    )
    starts = sizes.cumsum() - sizes
    hausdorff = np.maximum(forward.max(axis=0), np.maximum.reduceat(backward, starts))
    return (
        hausdorff,
        (forward.mean(axis=0) + np.add.reduceat(backward, starts) / sizes) / 2,
    )


def piecewise_distances(tracks: Tracks, pairs: DataFrame) -> DataFrame:
    """Compute ``hausdorff`` and ``mean_distance`` for the given track pairs.

    Each intermediate row holds one pair of pieces, so tracks can be of any length.
    """

    @pandas_udf("outward array<double>, inward array<double>")
    def compute_point_distances(
        xs_a: pd.Series, ys_a: pd.Series, xs_b: pd.Series, ys_b: pd.Series
    ) -> pd.DataFrame:
        sides = (
            (np.column_stack(coords).astype(float) for coords in zip(*side))
            for side in ((xs_a, ys_a), (xs_b, ys_b))
        )
        results = (
            nearest_point_distances(a, b, np.array([len(b)])) for a, b in zip(*sides)
        )
        return pd.DataFrame(
            [(fwd.ravel(), bwd) for fwd, bwd in results],
            columns=["outward", "inward"],
            dtype=object,
        )

    for suffix in "ab":
        pairs = pairs.withColumn(
            f"piece_{suffix}", expr(f"explode(sequence(0, pieces_{suffix} - 1))")
        )
    piece_distances = tracks.with_pieces(pairs).withColumn(
        "gaps", compute_point_distances("xs_a", "ys_a", "xs_b", "ys_b")
    )
    unpivot_expr = "stack(2, true, piece_a, gaps.outward, false, piece_b, gaps.inward)"
    return (
        piece_distances.selectExpr(*PAIR_KEYS, f"{unpivot_expr} AS (of_a, piece, gaps)")
        .select("*", posexplode("gaps").alias("point", "gap"))
        .groupBy(*PAIR_KEYS, "of_a", "piece", "point")
        .agg(expr("min(gap) AS gap"))
        .groupBy(*PAIR_KEYS)
        .agg(
            expr("count_if(of_a) AS points_a"),
            expr("count_if(NOT of_a) AS points_b"),
            expr("max(gap) AS hausdorff"),
            expr(
                "(avg(gap) FILTER (WHERE of_a) + avg(gap) FILTER (WHERE NOT of_a)) / 2 AS mean_distance"
            ),
        )
    )


def refine_exact_distances(tracks: Tracks, matches: DataFrame) -> DataFrame:
    """Return exact ``hausdorff`` distances for outline-based matches, recomputing pairs with a multi-piece track."""
    if not tracks.has_long:
        return matches.select(*PAIR_KEYS, "hausdorff")
    matches = materialize(matches)
    recomputed = piecewise_distances(
        tracks,
        matches.where("pieces_a + pieces_b > 2").select(*MATCH_COLUMNS).distinct(),
    )
    return (
        matches.where("pieces_a + pieces_b = 2")
        .select(*PAIR_KEYS, "hausdorff")
        .union(recomputed.select(*PAIR_KEYS, "hausdorff"))
    )


def scene_distances(tracks: Tracks) -> DataFrame:
    """Compute pairwise track distances per scene. Only tracks are shuffled; pairs are generated within tiles."""

    def compute_tile_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in Members.unpack(batches):
            results = [
                (np.full(len(others), i), others, *distances(tile, i, others))
                for i, others in tile.meetings()
            ]
            if results:
                left, right, hausdorff, mean = map(np.concatenate, zip(*results))
                ids = tile.field("track_id")
                sizes = tile.field("n")
                a, b = np.where(ids[left] < ids[right], [left, right], [right, left])
                scene_ids = np.full(len(a), tile.row["scene_id"])
                yield pa.record_batch(
                    [scene_ids, ids[a], ids[b], sizes[a], sizes[b], hausdorff, mean],
                    names=columns,
                )

    columns = [
        "scene_id",
        "track_a",
        "track_b",
        "points_a",
        "points_b",
        "hausdorff",
        "mean_distance",
    ]
    schema = ", ".join(
        f"{name} {'bigint' if i < 5 else 'double'}" for i, name in enumerate(columns)
    )
    pairs = build_block_pair_tiles(tracks.short, SCENE_KEYS, col("n")).mapInArrow(
        compute_tile_distances, schema
    )
    if not tracks.has_long:
        return pairs
    return pairs.union(piecewise_distances(tracks, tracks.long_pairs()).drop("scene_b"))


def rank_by_outlier_score(tracks: Tracks) -> DataFrame:
    """Find each track's nearest neighbour and ``rank`` tracks by mean distance to the rest of their scene."""
    directed_pairs = scene_distances(tracks).selectExpr(
        "scene_id",
        "hausdorff",
        "stack(2, track_a, track_b, track_b, track_a) AS (track_id, other)",
    )
    # Pairs are partially aggregated per track in the stage that computes them, so they are never shuffled.
    nearest = F.min(struct("hausdorff", "other"))
    summary = directed_pairs.groupBy(*TRACK_KEYS).agg(
        nearest["other"].alias("nearest_track_id"),
        nearest["hausdorff"].alias("nearest_distance"),
        avg("hausdorff").alias("average_distance"),
    )
    order_by = [-F.round("average_distance", 6), "track_id"]
    ranked = add_row_numbers(
        summary, SCENE_KEYS, order_by, "rank", sized_by=tracks.table
    )
    return ranked.withColumn("rank", col("rank").cast("int"))
