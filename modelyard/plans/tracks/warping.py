"""Order-aware distances between tracks: dynamic time warping (DTW) and the discrete Frechet distance.

Both fill a cost matrix over all point pairs, where each cell depends on its upper, left and upper-left neighbours.
A task computes the matrices of many pairs together, one antidiagonal at a time. For very long tracks, the matrix
is split into blocks by piece, and Spark propagates block edges from one antidiagonal of blocks to the next.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, lit
from pyspark.sql.types import StructType

from modelyard.functions.dates import parse_time_of_day
from modelyard.operators.reshape import union_all
from modelyard.plans.tracks.layout import Members, Tracks, build_block_pair_tiles
from modelyard.plans.tracks.points import SCENE_KEYS
from modelyard.sources.scratch import materialize

POINTS_PER_PIECE = 16_384
PAIRS_PER_BATCH = 20_000
# Matrix cells computed per step across all pairs, sized to fit in the CPU cache.
CELLS_PER_STEP = 16_384
POINTS_PER_SWEEP = 1_000_000

SCHEMA = "scene_id bigint, track_a bigint, track_b bigint, warping_distance double, frechet_distance double"


class AlignmentBlock(NamedTuple):
    """A cost matrix block: its row points (``down``), column points (``across``) and incoming edges.

    An edge holds both distances for the corner and each cell along it. None marks the matrix boundary.
    """

    down: np.ndarray
    across: np.ndarray
    top: np.ndarray | None = None
    left: np.ndarray | None = None


def pack_sequences(points: DataFrame) -> Tracks:
    """Pack each track's distinct timestamped positions in time order."""
    return Tracks.pack(
        points.withColumn("second", parse_time_of_day("clock")),
        ["second", "x", "y"],
        POINTS_PER_PIECE,
    )


def scene_alignment_distances(tracks: Tracks) -> DataFrame:
    """Compute the DTW and Frechet distances for every track pair within a scene."""
    schema = StructType.fromDDL(SCHEMA)

    def align_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_pairs() -> Iterator[tuple[tuple, AlignmentBlock]]:
            for tile in Members.unpack(batches):
                ids = tile.field("track_id").tolist()
                sequences = [tile.track(i) for i in range(len(tile))]
                for left, right in (
                    (i, j)
                    for i, right_indices in tile.meetings()
                    for j in right_indices.tolist()
                ):
                    shorter, longer = sorted(
                        (sequences[left], sequences[right]), key=len
                    )
                    yield (
                        tile.row["scene_id"],
                        *sorted((ids[left], ids[right])),
                    ), AlignmentBlock(shorter, longer)

        for pair_batch in batched(iter_pairs(), PAIRS_PER_BATCH):
            keys, blocks = zip(*pair_batch)
            distances = np.empty((2, len(blocks)))
            for i, bottom, _ in _compute_block_edges(blocks):
                distances[:, i] = bottom[:, -1]
            yield pa.record_batch([*np.array(keys).T, *distances], names=schema.names)

    short_pairs_df = build_block_pair_tiles(
        tracks.short, SCENE_KEYS, col("n")
    ).mapInArrow(align_tiles, schema)
    return (
        union_all([short_pairs_df, *_align_long_pairs(tracks)])
        if tracks.has_long
        else short_pairs_df
    )


def _align_long_pairs(tracks: Tracks) -> Iterator[DataFrame]:
    """Yield distances for pairs that include a long track, as their last antidiagonal of blocks completes."""
    pair_keys = ["scene_a", "track_a", "scene_b", "track_b", "pieces_a", "pieces_b"]
    block_keys = [*pair_keys, "piece_a", "piece_b"]

    def row_to_block(row: tuple) -> AlignmentBlock:
        edges = (
            None if edge is None else edge.reshape(2, -1)
            for edge in (row.top_edge, row.left_edge)
        )
        return AlignmentBlock(
            np.column_stack([row.xs_a, row.ys_a]),
            np.column_stack([row.xs_b, row.ys_b]),
            *edges,
        )

    def compute_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            order, bottom_edges, right_edges = zip(
                *_compute_block_edges([row_to_block(row) for row in pdf.itertuples()])
            )
            edges = {
                "bottom_edge": list(map(np.ravel, bottom_edges)),
                "right_edge": list(map(np.ravel, right_edges)),
            }
            yield pdf[block_keys].iloc[list(order)].assign(**edges)

    schema = (
        ", ".join(f"{name} bigint" for name in block_keys)
        + ", bottom_edge array<double>, right_edge array<double>"
    )
    null_edge = lit(None).cast("array<double>")
    first_piece = lit(0).cast("bigint")
    pairs_df = materialize(tracks.long_pairs())
    frontier_df = pairs_df.withColumns(
        {
            "piece_a": first_piece,
            "piece_b": first_piece,
            "top_edge": null_edge,
            "left_edge": null_edge,
        }
    )
    last_diagonals = {
        row[0]
        for row in pairs_df.selectExpr("pieces_a + pieces_b - 2").distinct().collect()
    }
    for diagonal in range(max(last_diagonals, default=-1) + 1):
        edges_df = materialize(
            tracks.with_pieces(frontier_df).mapInPandas(compute_edges, schema)
        )
        if diagonal in last_diagonals:
            yield edges_df.where(f"pieces_a + pieces_b - 2 = {diagonal}").selectExpr(
                "scene_a AS scene_id",
                "track_a",
                "track_b",
                "element_at(bottom_edge, int(size(bottom_edge) / 2)) AS warping_distance",
                "element_at(bottom_edge, -1) AS frechet_distance",
            )
        next_blocks_expr = "stack(2, piece_a + 1, piece_b, bottom_edge, NULL, piece_a, piece_b + 1, NULL, right_edge)"
        frontier_df = (
            edges_df.selectExpr(
                *pair_keys,
                f"{next_blocks_expr} AS (piece_a, piece_b, top_edge, left_edge)",
            )
            .where("piece_a < pieces_a AND piece_b < pieces_b")
            .groupBy(*block_keys)
            .agg(
                *(
                    any_value(edge, ignoreNulls=True).alias(edge)
                    for edge in ("top_edge", "left_edge")
                )
            )
        )


def _compute_block_edges(
    blocks: Sequence[AlignmentBlock],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's index with its bottom and right edges. Blocks of similar size are batched together."""
    shapes = [(len(block.down), len(block.across)) for block in blocks]
    padded_shapes = 2 ** (np.ceil(2 * np.log2(shapes).clip(3)) / 2)
    indices_by_shape = defaultdict(list)
    for i, shape in enumerate(padded_shapes.tolist()):
        indices_by_shape[tuple(shape)].append(i)
    for shape, indices in indices_by_shape.items():
        batch_size = math.ceil(
            min(CELLS_PER_STEP / min(shape), POINTS_PER_SWEEP / max(shape))
        )
        for batch in batched(indices, batch_size):
            yield from zip(batch, *_sweep_antidiagonals([blocks[i] for i in batch]))


def _pad_and_stack(
    blocks: Sequence[AlignmentBlock], num_rows: int, num_cols: int
) -> AlignmentBlock:
    """Pad the blocks to a common size and stack them along the last axis; padding never affects a real cell."""
    row_points, col_points = (
        np.zeros((2, length, len(blocks))) for length in (num_rows, num_cols)
    )
    left, top = (
        np.full((2, length + 1, len(blocks)), np.inf) for length in (num_rows, num_cols)
    )
    for i, block in enumerate(blocks):
        row_points[:, : len(block.down), i] = block.down.T
        col_points[:, : len(block.across), i] = block.across.T
        if block.top is not None:
            top[:, : len(block.across) + 1, i] = block.top
        if block.left is not None:
            left[:, : len(block.down) + 1, i] = block.left
        if block.top is None and block.left is None:
            top[:, 0, i] = 0
    return AlignmentBlock(row_points, col_points, top, left)


def _sweep_antidiagonals(
    blocks: Sequence[AlignmentBlock],
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Compute the blocks' bottom and right edges, storing only three antidiagonals, each indexed by metric and row."""
    heights, widths = np.array(
        [(len(block.down), len(block.across)) for block in blocks]
    ).T
    num_rows, num_cols = heights.max(), widths.max()
    row_points, col_points, top, left = _pad_and_stack(blocks, num_rows, num_cols)
    block_indices = np.arange(len(blocks))
    prev2, prev, current = np.full((3, 2, num_rows + 1, len(blocks)), np.inf)
    bottom_edges, right_edges = np.empty((2, 2, num_rows + num_cols + 1, len(blocks)))
    for diagonal in range(num_rows + num_cols + 1):
        start = max(diagonal - num_cols, 1)
        stop = min(diagonal, num_rows + 1)
        if start < stop:
            deltas = (
                row_points[:, start - 1 : stop - 1]
                - col_points[:, diagonal - stop : diagonal - start][:, ::-1]
            )
            point_distances = np.sqrt(np.square(deltas, out=deltas).sum(axis=0))
            min_cost = np.minimum(
                prev[:, start - 1 : stop - 1],
                prev[:, start:stop],
                out=current[:, start:stop],
            )
            warping, frechet = np.minimum(
                min_cost, prev2[:, start - 1 : stop - 1], out=min_cost
            )
            warping += point_distances
            np.maximum(frechet, point_distances, out=frechet)
        if diagonal <= num_cols:
            current[:, 0] = top[:, diagonal]
        if 0 < diagonal <= num_rows:
            current[:, diagonal] = left[:, diagonal]
        # Record the cells in each block's last row and column; out-of-range entries are sliced off below.
        bottom_edges[:, diagonal] = current[:, heights, block_indices]
        right_edges[:, diagonal] = current[
            :, (diagonal - widths) % (num_rows + 1), block_indices
        ]
        prev2, prev, current = prev, current, prev2
    shapes = list(enumerate(zip(heights.tolist(), widths.tolist())))
    return (
        [
            bottom_edges[:, height : height + width + 1, i]
            for i, (height, width) in shapes
        ],
        [
            right_edges[:, width : height + width + 1, i]
            for i, (height, width) in shapes
        ],
    )
