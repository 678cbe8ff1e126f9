"""Approximate nearest-neighbour search across all scenes, with cost linear in the number of tracks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, lit, struct

from modelyard.operators.joins import lookup_join
from modelyard.operators.reshape import union_all
from modelyard.plans.tracks.hausdorff import (
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    distances,
    refine_exact_distances,
)
from modelyard.plans.tracks.layout import Members, Tracks, bucket_by_z_order
from modelyard.plans.tracks.points import TRACK_KEYS
from modelyard.sources.scratch import Stored

TRACKS_PER_BUCKET = 512
NUM_PASSES = 3
NUM_DIRECTIONS = 16
NUM_INITIAL_CANDIDATES = 8

RESULT_COLUMNS = [*TRACK_KEYS, "match_scene_id", "match_track_id", "distance"]


def find_nearest_tracks(
    tracks: Tracks, bucket_size: int = TRACKS_PER_BUCKET, num_passes: int = NUM_PASSES
) -> DataFrame:
    """Return each track's match and the exact Hausdorff ``distance`` to it, or nulls if there is no other track.

    Tracks with duplicate shapes are matched directly. Every other track gets its exact nearest neighbour among
    the tracks that share a Z-order bucket with it in at least one pass.
    """
    outlines = _build_hashed_outlines(tracks)
    first_track = F.min(struct(*TRACK_KEYS, "pieces", "slack", "xs", "ys"))
    shapes = Stored.write(
        outlines.groupBy("shape")
        .agg(first_track.alias("first"), F.max(struct(*TRACK_KEYS)).alias("last"))
        .selectExpr(
            "shape",
            "first.*",
            "last",
            "last != struct(first.scene_id, first.track_id) AS has_copies",
        )
    )
    return _match_duplicates(outlines, shapes).union(
        _match_by_search(tracks, shapes, bucket_size, num_passes)
    )


def _match_duplicates(outlines: DataFrame, shapes: Stored) -> DataFrame:
    """Match each duplicate to the first track with the same shape, and that first track to the last."""
    duplicate_shapes = shapes.rows.where("has_copies").select(
        "shape", struct(*TRACK_KEYS).alias("first"), "last"
    )
    duplicates = lookup_join(
        outlines.select(*TRACK_KEYS, "shape"),
        shapes.narrowed(duplicate_shapes),
        ["shape"],
        "inner",
    )
    matched = duplicates.withColumn(
        "match", expr("IF(struct(scene_id, track_id) = first, last, first)")
    )
    return matched.select(*TRACK_KEYS, "match.*", lit(0.0)).toDF(*RESULT_COLUMNS)


def _match_by_search(
    tracks: Tracks, shapes: Stored, bucket_size: int, num_passes: int
) -> DataFrame:
    """Return the best match across all passes for each track without a duplicate."""
    candidates = shapes.rows.selectExpr(
        *TRACK_KEYS, "pieces", "slack", "xs", "ys", "int(has_copies)"
    )
    candidate_pairs = bucket_by_z_order(
        candidates, [], bucket_size, num_passes
    ).mapInArrow(_search_buckets, MATCH_SCHEMA)
    exact_distances = refine_exact_distances(tracks, candidate_pairs)
    query_tracks = shapes.rows.where("NOT has_copies").selectExpr(
        "scene_id AS scene_a", "track_id AS track_a"
    )
    return (
        union_all([exact_distances, query_tracks])
        .groupBy("scene_a", "track_a")
        .agg(
            expr(
                "min(IF(hausdorff IS NULL, NULL, struct(hausdorff, scene_b, track_b))) AS best"
            )
        )
        .select("scene_a", "track_a", "best.scene_b", "best.track_b", "best.hausdorff")
        .toDF(*RESULT_COLUMNS)
    )


def _build_hashed_outlines(tracks: Tracks) -> DataFrame:
    """Return each track's outline, with a 128-bit hash of the track's full point set as ``shape``."""
    hash_exprs = [f"xxhash64({seed}, piece, xs, ys)" for seed in (0, 1)]
    outlines = tracks.outlines().withColumn("piece", lit(0))
    single_piece_hash = array(*map(expr, hash_exprs))
    if not tracks.has_long:
        return outlines.withColumn("shape", single_piece_hash)
    multi_piece_hash = array(
        *(expr(f"bit_xor({hash_expr})") for hash_expr in hash_exprs)
    )
    long_hashes = (
        tracks.table.rows.where("pieces > 1")
        .groupBy(*TRACK_KEYS)
        .agg(multi_piece_hash.alias("shape"))
    )
    return lookup_join(outlines, long_hashes, TRACK_KEYS).withColumn(
        "shape", coalesce("shape", single_piece_hash)
    )


def _search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    angles = np.arange(NUM_DIRECTIONS) * 2 * np.pi / NUM_DIRECTIONS
    directions = np.column_stack([np.cos(angles), np.sin(angles)])
    for bucket in Members.unpack(batches):
        queries = np.flatnonzero(bucket.field("has_copies") == 0)
        if len(bucket) < 2 or not queries.size:
            continue
        max_projections = np.maximum.reduceat(
            directions @ bucket.points.T, bucket.starts[:-1], axis=1
        )
        queries, matches, dists = map(
            np.concatenate,
            zip(
                *(_find_nearest_candidates(bucket, max_projections, i) for i in queries)
            ),
        )
        scenes, ids, pieces = (bucket.field(name) for name in (*TRACK_KEYS, "pieces"))
        columns = [
            scenes[queries],
            ids[queries],
            scenes[matches],
            ids[matches],
            pieces[queries],
            pieces[matches],
            dists,
        ]
        yield pa.record_batch(columns, names=[*MATCH_COLUMNS, "hausdorff"])


def _find_nearest_candidates(
    bucket: Members, max_projections: np.ndarray, index: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a member's nearest-neighbour candidates and their outline distances, allowing for downsampling error.

    The search is best-first: the difference between two tracks' maximum projections onto any direction is a
    lower bound on their Hausdorff distance.
    """
    slack = bucket.field("slack") + bucket.field("slack")[index]
    lower_bounds = (
        np.abs(max_projections - max_projections[:, index, None]).max(axis=0) - slack
    )
    lower_bounds[index] = np.inf
    queue = np.argsort(lower_bounds)[:-1]
    batch_size = NUM_INITIAL_CANDIDATES
    dists = np.full(len(bucket), np.inf)
    while queue.size:
        batch, queue = np.split(queue, [batch_size])
        dists[batch], _ = distances(bucket, index, batch)
        queue = queue[lower_bounds[queue] <= (dists + slack).min()]
        batch_size *= 4
    candidates = np.flatnonzero(dists - slack <= (dists + slack).min())
    return np.full(len(candidates), index), candidates, dists[candidates]
