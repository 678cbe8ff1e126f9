"""Similarity self-join of tracks across all scenes by Hausdorff distance, pruned to avoid a full cross join."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, size

from modelyard.plans.tracks.hausdorff import (
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    PAIR_KEYS,
    refine_exact_distances,
)
from modelyard.plans.tracks.layout import (
    CELL_COLUMNS,
    Members,
    Tracks,
    cell_width,
    assign_grid_cells,
    build_block_pair_tiles,
)
from modelyard.plans.tracks.points import TRACK_KEYS

# Blocks are large because a track is shuffled once per block in its cell, and most pairs in a tile are pruned.
POINTS_PER_PRUNED_BLOCK = 2**19
# Shorter tracks count as this many points when sizing blocks, which bounds the number of pairs per tile.
MIN_TRACK_WEIGHT = 32
# Number of landmarks along each axis of the landmark grid.
LANDMARKS_PER_AXIS = 6
# Upper bound on the rounding error in a distance between 32-bit coordinates.
ROUNDING_TOLERANCE = 1e-3
# Number of equal-frequency bins used to index each pruning feature.
LEVELS = 256
TRACKS_PER_CHUNK = 64
PAIRS_PER_BATCH = 2**17
# Points of the pairs' longer tracks processed per step, sized to fit in the CPU cache.
POINTS_PER_STEP = 2**15
# float32 represents every integer below this value exactly.
MAX_EXACT_FLOAT32 = 2**24


def find_similar_pairs(tracks: Tracks, reach: int) -> DataFrame:
    """Return all track pairs, lower key first, whose ``hausdorff`` distance is at most ``reach``.

    Matching tracks have bounding boxes within ``reach`` on every side, so they share a cell in a grid over boxes.
    A pair that shares several cells is evaluated only in the lowest. Skewed cells are split into tiles.
    """

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in Members.unpack(batches):
            for left, right, pair_distances in _find_close_pairs(tile, reach):
                scenes, ids, pieces = (
                    tile.field(name) for name in (*TRACK_KEYS, "pieces")
                )
                in_order = np.where(
                    scenes[left] == scenes[right],
                    ids[left] < ids[right],
                    scenes[left] < scenes[right],
                )
                a, b = np.where(in_order, [left, right], [right, left])
                columns = [
                    scenes[a],
                    ids[a],
                    scenes[b],
                    ids[b],
                    pieces[a],
                    pieces[b],
                    pair_distances,
                ]
                yield pa.record_batch(columns, names=[*MATCH_COLUMNS, "hausdorff"])

    cells_df = assign_grid_cells(tracks.outlines(), reach)
    weight = greatest(size("xs"), lit(MIN_TRACK_WEIGHT))
    candidates_df = build_block_pair_tiles(
        cells_df, CELL_COLUMNS, weight, size=POINTS_PER_PRUNED_BLOCK
    ).mapInArrow(match_tiles, MATCH_SCHEMA)
    return (
        refine_exact_distances(tracks, candidates_df)
        .where(col("hausdorff") <= reach)
        .select(*PAIR_KEYS, "hausdorff")
    )


def _find_close_pairs(
    tile: Members, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    slack = tile.field("slack")
    for left, right in _generate_candidate_pairs(tile, reach):
        thresholds = reach + slack[left] + slack[right]
        pair_distances = distances(tile, left, right, thresholds.max())
        is_close = pair_distances <= thresholds
        yield left[is_close], right[is_close], pair_distances[is_close]


def distances(
    tile: Members, one: np.ndarray, two: np.ndarray, limit: float
) -> np.ndarray:
    """Compute each track pair's Hausdorff distance; values above ``limit`` may be rounded but stay above it.

    Pairs of similar length are batched together, with each track padded by repeating its last point.
    """
    fits_float32 = max(2 * np.abs(tile.points).max(), limit**2) < MAX_EXACT_FLOAT32
    points = np.ascontiguousarray(tile.points.T, np.float32 if fits_float32 else float)
    sizes = np.diff(tile.starts)
    pad_multiple = np.maximum(2 ** np.frexp(sizes)[1] // 8, 8)
    padded_sizes = -(-sizes // pad_multiple) * pad_multiple
    shorter, longer = np.where(sizes[one] <= sizes[two], [one, two], [two, one])
    bucket_keys = (
        padded_sizes[shorter] * (padded_sizes.max() + 1) + padded_sizes[longer]
    )
    order = bucket_keys.argsort()

    def gather_padded(track_indices: np.ndarray) -> np.ndarray:
        offsets = np.minimum(
            np.arange(padded_sizes[track_indices[0]])[:, None], sizes[track_indices] - 1
        )
        return points.take(tile.starts[track_indices] + offsets, axis=1)

    squared_distances = np.empty(len(order))
    for bucket in np.split(order, np.flatnonzero(np.diff(bucket_keys[order])) + 1):
        batch_size = max(POINTS_PER_STEP // padded_sizes[longer[bucket[0]]], 1)
        for pairs in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            squared_distances[pairs] = _squared_hausdorff(
                gather_padded(shorter[pairs]), gather_padded(longer[pairs])
            )
    return np.sqrt(squared_distances)


def _squared_hausdorff(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Hausdorff distances from coordinate arrays of shape (axis, point, pair)."""
    deltas = np.empty_like(right)
    right_to_left = np.full_like(right[0], np.inf)
    left_to_right = np.empty_like(left[0])
    for i, nearest in enumerate(left_to_right):
        squared_distances, dy_squared = np.square(
            np.subtract(right, left[:, i, None], out=deltas), out=deltas
        )
        squared_distances += dy_squared
        squared_distances.min(axis=0, out=nearest)
        np.minimum(right_to_left, squared_distances, out=right_to_left)
    return np.maximum(left_to_right.max(axis=0), right_to_left.max(axis=0))


def _generate_candidate_pairs(tile: Members, reach: int) -> Iterator[np.ndarray]:
    """Yield batches of track index pairs that are assigned to this tile and pass the cheap lower-bound filters."""
    left_count = int((tile.field("side") == 0).sum())
    right_start = 0 if tile.row["diagonal"] else left_count
    boxes, slack = tile.boxes(), tile.field("slack")
    starts_in_cell = boxes // cell_width(reach) == [
        tile.row[name] for name in CELL_COLUMNS
    ]
    if (
        len(tile) < 2
        or right_start == len(tile)
        or not starts_in_cell.any(axis=0).all()
    ):
        return
    features = np.vstack([boxes.T, _landmark_distances(tile, boxes)])
    bitmasks = _candidate_bitmasks(
        features[:, :left_count],
        features[:, right_start:],
        reach + slack[:left_count] + slack.max() + ROUNDING_TOLERANCE,
    )
    side_bits = starts_in_cell @ (1 << np.arange(len(CELL_COLUMNS)))
    all_side_bits = 2 ** len(CELL_COLUMNS) - 1
    dedup_masks = _pack_bits(
        (np.arange(all_side_bits + 1)[:, None] | side_bits[right_start:])
        == all_side_bits
    )
    buffer, buffered_count = [], 0
    for start, mask in zip(range(0, left_count, TRACKS_PER_CHUNK), bitmasks):
        mask = (mask & dedup_masks[side_bits[start : start + len(mask)]]).view(np.uint8)
        rows, columns = np.divmod(np.flatnonzero(mask != 0), mask.shape[1])
        byte_indices, bit_indices = np.divmod(
            np.flatnonzero(np.unpackbits(mask[rows, columns]) != 0), 8
        )
        pairs = np.array(
            [
                start + rows[byte_indices],
                right_start + 8 * columns[byte_indices] + bit_indices,
            ]
        )
        buffer.append(pairs.compress(pairs[0] < pairs[1], axis=1))
        buffered_count += buffer[-1].shape[1]
        if buffered_count >= PAIRS_PER_BATCH or start + len(mask) == left_count:
            pairs, buffer, buffered_count = np.hstack(buffer), [], 0
            boxes_match = np.all(
                [np.abs(side[pairs[0]] - side[pairs[1]]) <= reach for side in boxes.T],
                axis=0,
            )
            if boxes_match.any():
                yield pairs.compress(boxes_match, axis=1)


def _landmark_distances(tile: Members, boxes: np.ndarray) -> np.ndarray:
    """Compute each track's minimum distance to each landmark in a grid over the median bounding box.

    For any landmark, the difference between two tracks' distances is a lower bound on their Hausdorff distance.
    """
    axes = np.linspace(*np.median(boxes, axis=0).reshape(2, 2), LANDMARKS_PER_AXIS).T
    dx_squared, dy_squared = (
        (grid_coords[:, None] - coords) ** 2
        for grid_coords, coords in zip(axes, tile.points.T)
    )
    return np.sqrt(
        [
            np.minimum.reduceat(x + y, tile.starts[:-1])
            for x, y in product(dx_squared, dy_squared)
        ]
    )


def _candidate_bitmasks(
    left: np.ndarray, right: np.ndarray, thresholds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield chunked bitmasks, one per ``left`` track, of ``right`` tracks that may be in range on every feature."""
    right_count = right.shape[1]
    bin_size = -(-right_count // LEVELS)
    range_filters = []
    for left_values, right_values in zip(left, right):
        order = right_values.argsort()
        sorted_values = right_values[order]
        bins = np.empty(right_count, np.int16)
        bins[order] = np.arange(right_count) // bin_size
        prefix_masks = _pack_bits(
            bins < np.arange(bins.max() + 2, dtype=np.int16)[:, None]
        )
        low = sorted_values.searchsorted(left_values - thresholds)
        high = sorted_values.searchsorted(left_values + thresholds, "right")
        range_filters.append((prefix_masks, low // bin_size, -(-high // bin_size)))
    for start in range(0, left.shape[1], TRACKS_PER_CHUNK):
        chunk = slice(start, start + TRACKS_PER_CHUNK)
        mask = ~np.uint64(0)
        for prefix_masks, low, high in range_filters:
            mask &= prefix_masks[high[chunk]] ^ prefix_masks[low[chunk]]
        yield mask


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into zero-padded 64-bit words."""
    words = np.zeros((len(flags), -(-flags.shape[1] // 64)), np.uint64)
    words.view(np.uint8)[:, : -(-flags.shape[1] // 8)] = np.packbits(flags, axis=1)
    return words
