"""Track partitioning strategies: size-bounded pieces, block-pair tiles and Z-order buckets.

These bound row and task sizes, so neither has to hold an entire scene or a very long track.
"""

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from modelyard.functions.arrays import literal_array, z_order
from modelyard.functions.numeric import all_not_null
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordered import add_row_numbers
from modelyard.operators.skew import HeavyGroups
from modelyard.plans.tracks.points import SCENE_KEYS, TRACK_KEYS
from modelyard.session import max_group_rows, spread
from modelyard.sources.scratch import Stored

POINTS_PER_BLOCK = 4096
# The bounds of a track's bounding box. Each differs between two tracks by at most their Hausdorff distance.
BBOX_BOUNDS = [("min", "x"), ("min", "y"), ("max", "x"), ("max", "y")]
BBOX_EXPRS = [f"array_{agg}({axis}s)" for agg, axis in BBOX_BOUNDS]
Z_ORDER_BITS = 15
# Cell width of the bounding-box grid, as a multiple of the distance threshold.
CELL_WIDTH_FACTOR = 3
CELL_COLUMNS = [f"cell_{i}" for i in range(len(BBOX_EXPRS))]
# Long tracks are downsampled to one point per cell of a grid this many cells wide.
OUTLINE_GRID_SIZE = 60


@dataclass(frozen=True)
class Tracks:
    """Packed tracks, stored as one row per ``piece`` with coordinate arrays ``xs`` and ``ys``.

    ``n`` and ``pieces`` are the point count and piece count of the whole track.
    """

    table: Stored
    has_long: bool

    @classmethod
    def pack(
        cls, points: DataFrame, order_by: Sequence[str], points_per_piece: int
    ) -> "Tracks":
        """Deduplicate and sort each track's points, splitting long tracks into pieces.

        ``order_by`` must include ``x`` and ``y``.
        """
        piece_size = min(points_per_piece, max_group_rows(points.sparkSession))
        sorted_points = sort_array(collect_set(struct(*order_by))).alias("points")

        def pack_short_tracks(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*TRACK_KEYS)
                .agg(sorted_points)
                .selectExpr("*", "bigint(size(points)) AS n", "0L AS piece")
            )

        def pack_long_tracks(df: DataFrame) -> DataFrame:
            numbered = add_row_numbers(
                df.distinct(), TRACK_KEYS, order_by, total="n", sized_by=df
            )
            return numbered.groupBy(
                *TRACK_KEYS, "n", expr(f"(position - 1) DIV {piece_size} AS piece")
            ).agg(sorted_points)

        valid_points = points.select(*TRACK_KEYS, *order_by).where(
            all_not_null(*TRACK_KEYS, *order_by)
        )
        long_tracks = HeavyGroups.find(
            valid_points, TRACK_KEYS, points, limit=piece_size
        )
        pieces = (
            pack_short_tracks(valid_points)
            if long_tracks is None
            else long_tracks.split(valid_points, pack_short_tracks, pack_long_tracks)
        )
        columns = [
            "n",
            "piece",
            f"(n - 1) DIV {piece_size} + 1 AS pieces",
            "points.x AS xs",
            "points.y AS ys",
        ]
        table = Stored.write(pieces.selectExpr(*TRACK_KEYS, *columns))
        return cls(
            table,
            long_tracks is not None and not table.rows.where("pieces > 1").isEmpty(),
        )

    @property
    def short(self) -> DataFrame:
        """Tracks that fit in a single piece."""
        return self.table.rows.where("pieces = 1")

    def outlines(self) -> DataFrame:
        """Downsample each track to a single size-bounded row, preserving its exact bounding box.

        Every dropped point is within ``slack`` of a retained point, so the error in the distance between two
        outlines is at most the sum of their ``slack`` values. Single-piece tracks keep all their points.
        """
        short_outlines = self.short.selectExpr(
            *TRACK_KEYS, "pieces", "0D AS slack", "xs", "ys"
        )
        if not self.has_long:
            return short_outlines
        long_tracks = self.table.rows.where("pieces > 1")
        extent = "greatest(box[2] - box[0], box[3] - box[1])"
        cell_sizes = _bounding_boxes(long_tracks).selectExpr(
            *TRACK_KEYS, f"{extent} DIV {OUTLINE_GRID_SIZE} + 1 AS side"
        )
        points = lookup_join(long_tracks, cell_sizes, TRACK_KEYS).selectExpr(
            "*", "inline(arrays_zip(xs, ys)) AS (x, y)"
        )
        cell_extremes = points.groupBy(
            *TRACK_KEYS,
            "pieces",
            "side",
            expr("floor(x / side)"),
            expr("floor(y / side)"),
        ).agg(
            *(
                expr(f"{agg}(({axis} AS at, (x, y) AS point)) AS {agg}_{axis}")
                for agg, axis in BBOX_BOUNDS
            )
        )
        track_extremes = ", ".join(
            f"{agg}({agg}_{axis}).point" for agg, axis in BBOX_BOUNDS
        )
        sampled_points = expr(
            f"sort_array(array_union(collect_list(min_x.point), array({track_extremes}))) AS kept"
        )
        downsampled = cell_extremes.groupBy(*TRACK_KEYS, "pieces", "side").agg(
            sampled_points
        )
        return short_outlines.union(
            downsampled.selectExpr(
                *TRACK_KEYS, "pieces", "1.5D * (side - 1)", "kept.x", "kept.y"
            )
        )

    def long_pairs(self, max_distance: float = math.inf) -> DataFrame:
        """Return same-scene pairs with ``track_a < track_b`` that include at least one multi-piece track.

        Pairs are pruned when their bounding boxes show they are more than ``max_distance`` apart.
        """
        boxes = _bounding_boxes(self.table.rows)
        candidates = (
            build_block_pair_tiles(
                boxes, SCENE_KEYS, lit(1), settled=col("pieces") == 1
            )
            .withColumn(
                "long", expr("explode(filter(members, member -> member.pieces > 1))")
            )
            .withColumn("other", explode("members"))
            .where(
                "(diagonal OR long.side != other.side) AND (other.pieces = 1 OR long.track_id < other.track_id)"
            )
            .where(
                expr("array_max(zip_with(long.box, other.box, (a, b) -> abs(a - b)))")
                <= max_distance
            )
        )
        is_ordered = "long.track_id < other.track_id"
        pairs = candidates.selectExpr(
            "scene_id",
            f"IF({is_ordered}, long, other) AS a",
            f"IF({is_ordered}, other, long) AS b",
        )
        templates = (
            "scene_id AS scene_{0}",
            "{0}.track_id AS track_{0}",
            "{0}.pieces AS pieces_{0}",
        )
        return pairs.selectExpr(
            *(template.format(suffix) for suffix in "ab" for template in templates)
        )

    def with_pieces(self, piece_pairs: DataFrame) -> DataFrame:
        """Join the coordinate arrays ``xs_a``, ``ys_a``, ``xs_b`` and ``ys_b`` onto each pair of piece keys."""
        partition_keys = []
        for suffix in "ab":
            join_keys = [f"scene_{suffix}", f"track_{suffix}", f"piece_{suffix}"]
            coords = self.table.rows.select(*TRACK_KEYS, "piece", "xs", "ys").toDF(
                *join_keys, f"xs_{suffix}", f"ys_{suffix}"
            )
            piece_pairs = lookup_join(
                piece_pairs, self.table.narrowed(coords), join_keys
            )
            partition_keys += join_keys
        return spread(piece_pairs, *partition_keys)


def _bounding_boxes(pieces: DataFrame) -> DataFrame:
    bounds = (
        expr(f"bigint({agg}({bound}))")
        for (agg, _), bound in zip(BBOX_BOUNDS, BBOX_EXPRS)
    )
    return pieces.groupBy(*TRACK_KEYS, "pieces").agg(array(*bounds).alias("box"))


def cell_width(max_distance: int) -> int:
    """Return the grid cell width used by ``assign_grid_cells``."""
    return CELL_WIDTH_FACTOR * max(max_distance, 1)


def assign_grid_cells(df: DataFrame, max_distance: int) -> DataFrame:
    """Replicate tracks across grid cells (``CELL_COLUMNS``) so bounding boxes within ``max_distance`` share a cell.

    For each bound of two nearby boxes, the track with the lower value is also assigned to the higher value's cell.
    """
    for name, bound in zip(CELL_COLUMNS, BBOX_EXPRS):
        low, high = (
            f"floor((bigint({bound}) + {shift}) / {cell_width(max_distance)})"
            for shift in (0, max_distance)
        )
        df = df.withColumn(name, expr(f"explode(sequence({low}, {high}))"))
    return df


def build_block_pair_tiles(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    settled: Column | None = None,
    size: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Hash each group into blocks with a total ``weight`` of about ``size`` and collect ``members`` per block pair.

    Any two rows of a group are paired in exactly one tile: either with opposite ``side`` values, or within a
    ``diagonal`` tile, which holds a single block. Pairs in which both rows match ``settled`` need no
    comparison and are skipped.
    """
    size = min(size, max_group_rows(df.sparkSession))
    weighted = df.withColumns(
        {"_weight": weight, "_settled": lit(False) if settled is None else settled}
    )
    block_counts = weighted.groupBy(*keys).agg(
        expr(f"ceil(sum(IF(_settled, 0, _weight)) / {size}) AS _open"),
        expr(f"ceil(sum(IF(_settled, _weight, 0)) / {size}) AS _closed"),
    )
    block_expr = "IF(_settled, _open, 0) + pmod(xxhash64(scene_id, track_id), IF(_settled, _closed, _open))"
    replicated = (
        lookup_join(weighted, block_counts.where("_open > 0"), keys, "inner")
        .withColumn("_block", expr(block_expr))
        .withColumn(
            "_other", expr("explode(sequence(0, _open + IF(_settled, 0, _closed) - 1))")
        )
        .selectExpr(
            "*", "least(_block, _other) AS _low", "greatest(_block, _other) AS _high"
        )
    )
    member = struct(
        expr("int(_block > _low) AS side"),
        *(name for name in df.columns if name not in keys),
    )
    tile_keys = [*keys, "_low", "_high"]
    tiles = (
        spread(replicated, *tile_keys)
        .groupBy(*tile_keys)
        .agg(sort_array(collect_list(member)).alias("members"))
    )
    return tiles.selectExpr(*keys, "_low = _high AS diagonal", "members")


def bucket_by_z_order(
    df: DataFrame, keys: Sequence[str], bucket_size: int, num_passes: int
) -> DataFrame:
    """Collect each group's tracks into buckets of ``members`` with similar bounding boxes, over several passes.

    Each pass sorts the boxes along a differently shifted Z-order curve, so tracks separated by a cell
    boundary in one pass are likely to share a bucket in another (Chan, 2002).
    """
    bucket_size = min(bucket_size, max_group_rows(df.sparkSession))
    rng = random.Random(0)
    shifts = literal_array(
        (
            [rng.getrandbits(Z_ORDER_BITS) for _ in BBOX_EXPRS]
            for _ in range(num_passes)
        ),
        "array<bigint>",
    )
    z_indexed = (
        df.select("*", posexplode(shifts).alias("_pass", "_shift"))
        .withColumn(
            "_box",
            array(
                *(expr(f"{bound} + _shift[{i}]") for i, bound in enumerate(BBOX_EXPRS))
            ),
        )
        .select(
            *df.columns,
            "_pass",
            z_order("_box", len(BBOX_EXPRS), Z_ORDER_BITS).alias("_z"),
        )
    )
    order_by = ["_z", xxhash64(*TRACK_KEYS, "_pass"), *TRACK_KEYS]
    numbered = (
        add_row_numbers(z_indexed, [*keys, "_pass"], order_by, "_place", "_total")
        .where(f"_pass = 0 OR _total > {bucket_size}")
        .withColumn(
            "_run", expr(f"floor((_place - 1) / _total * ceil(_total / {bucket_size}))")
        )
    )
    bucket_keys = [*keys, "_pass", "_run"]
    member = struct(*(name for name in df.columns if name not in keys))
    buckets = (
        spread(numbered, *bucket_keys)
        .groupBy(*bucket_keys)
        .agg(sort_array(collect_list(member)).alias("members"))
    )
    return buckets.select(*keys, "members")


@dataclass(frozen=True)
class Members:
    """The tracks of one tile or bucket within a task, held as one concatenated point array plus per-track fields."""

    points: np.ndarray
    starts: np.ndarray
    fields: pa.StructArray
    row: dict

    @classmethod
    def unpack(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Members"]:
        """Yield one instance per output row of ``build_block_pair_tiles`` or ``bucket_by_z_order``."""
        for batch in batches:
            other_columns = {
                name: batch[name].to_pylist()
                for name in batch.schema.names
                if name != "members"
            }
            for i, members in enumerate(batch["members"]):
                xs = members.values.field("xs")
                ys = members.values.field("ys")
                points = np.column_stack([xs.flatten(), ys.flatten()]).astype(float)
                starts = np.concatenate([[0], np.cumsum(xs.value_lengths())])
                yield cls(
                    points,
                    starts,
                    members.values,
                    {name: values[i] for name, values in other_columns.items()},
                )

    def __len__(self) -> int:
        return len(self.starts) - 1

    def field(self, name: str) -> np.ndarray:
        """Return the named field as an array with one value per member."""
        return self.fields.field(name).to_numpy()

    def boxes(self) -> np.ndarray:
        """Return each member's bounding box, with bounds in ``BBOX_EXPRS`` order."""
        return np.hstack(
            [
                ufunc.reduceat(self.points, self.starts[:-1])
                for ufunc in (np.minimum, np.maximum)
            ]
        )

    def track(self, index: int) -> np.ndarray:
        """Return the points of the member at ``index``."""
        return self.points[self.starts[index] : self.starts[index + 1]]

    def gather(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated points and the point counts of the members at ``indices``."""
        sizes = self.starts[indices + 1] - self.starts[indices]
        offsets = self.starts[indices + 1] - sizes.cumsum()
        return self.points[np.arange(sizes.sum()) + offsets.repeat(sizes)], sizes

    def meetings(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member's index and the indices of the later members it is paired with in this tile."""
        left_count = int((self.field("side") == 0).sum())
        for i in range(left_count):
            other_indices = np.arange(
                i + 1 if self.row["diagonal"] else left_count, len(self)
            )
            if other_indices.size:
                yield i, other_indices
