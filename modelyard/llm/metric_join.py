"""Exact set similarity self-join under Jaccard distance, using recursive Voronoi partitioning (Silva and Reed, 2012).

Each set in a region is assigned to the cell of its nearest pivot. By the triangle inequality, a set can only match
sets in another cell if that cell's pivot is at most two radii (the join's distance threshold) further away than its
own. The set is replicated to every such cell with a lower index. Cells are split recursively: by Spark while they
are too large for one task, then locally within the task.

Regions overlap, so members carry exclusion marks: two members that share a mark are never compared in that region.
For example, all replicas in a cell share a mark. Each pair is therefore compared in only one region, which allows
links (matching pairs) to be counted.

A region that pivots cannot split is a dense cluster. Sets near its centre are linked by the triangle inequality
without pairwise comparison, and only the outer sets are compared with all others, in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from modelyard.llm.arrays import Ragged, combine_hashes, mix_hash, sizes_to_offsets
from modelyard.operators.joins import lookup_join
from modelyard.operators.reshape import union_all
from modelyard.session import spread
from modelyard.sources.scratch import Stored, materialize

# Block dimensions (rows and columns) for computing set intersections as products of binary matrices.
BLOCK_SETS = 256
BLOCK_ITEMS = 8192
# A split must leave at most this fraction of a region's pairs. In a dense cluster, most sets are replicated to
# every eligible cell, so splitting does not help.
MAX_USEFUL_PAIR_RATIO = 0.9
# Distances have floating-point error, so a bound that holds by less than this is treated as inconclusive.
DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning settings for joining non-empty sets with a Jaccard similarity of at least ``threshold``.

    A task handles a region of up to ``task_items`` items and ``task_sets`` sets. Regions of at most ``leaf_sets``
    sets are not split further. If ``count_links`` is false, only the connected components must be exact, so more
    comparisons can be skipped.
    """

    threshold: Fraction
    count_links: bool = True
    pivots: int = 8
    leaf_sets: int = 16
    task_sets: int = 8192
    task_items: int = 2**22

    def place(
        self, sets: Ragged, pivots: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign sets to pivot cells, returning the set index, cell index and replica flag of each assignment."""
        intersection_sizes = np.concatenate(
            [
                _overlaps(sets.take(block), pivots)
                for block in _split_into_blocks(len(sets))
            ]
        )
        distances = 1 - intersection_sizes / (
            sets.sizes[:, None] + pivots.sizes - intersection_sizes
        )
        nearest = distances.argmin(axis=1)
        max_distance = (
            distances.min(axis=1, keepdims=True)
            + 2 * float(1 - self.threshold)
            + DISTANCE_TOLERANCE
        )
        rows, cells = np.nonzero(
            (distances <= max_distance) & (np.arange(len(pivots)) <= nearest[:, None])
        )
        return rows, cells, cells != nearest[rows]

    def _pairs(
        self, sets: Ragged, marks: Ragged, names: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching pairs of one region in bounded batches, identifying sets by their ids in ``names``."""
        if len(sets) > self.leaf_sets:
            pivot_indices = np.argsort(mix_hash(names + len(sets)))[: self.pivots]
            rows, cells, is_replica = self.place(sets, sets.take(pivot_indices))
            if (np.bincount(cells) ** 2).sum() <= MAX_USEFUL_PAIR_RATIO * len(
                sets
            ) ** 2:
                unused_mark = marks.values.min(initial=0) - 1
                for cell in np.unique(cells):
                    cell_rows = rows[cells == cell]
                    replica_mask = is_replica[cells == cell]
                    cell_marks = _append_mark(
                        marks.take(cell_rows), replica_mask, unused_mark
                    )
                    yield from self._pairs(
                        sets.take(cell_rows), cell_marks, names[cell_rows]
                    )
                return
        for left, right in combinations_with_replacement(
            _split_into_blocks(len(sets)), 2
        ):
            is_candidate = (left[:, None] < right) & (
                _overlaps(marks.take(left), marks.take(right)) == 0
            )
            if is_candidate.any():
                intersection_sizes = _overlaps(sets.take(left), sets.take(right))
                union_sizes = (
                    sets.sizes[left, None] + sets.sizes[right] - intersection_sizes
                )
                a, b = np.nonzero(
                    is_candidate
                    & (
                        intersection_sizes * self.threshold.denominator
                        >= union_sizes * self.threshold.numerator
                    )
                )
                yield names[left[a]], names[right[b]]

    def join(self, region: pa.Table) -> pa.Table:
        """Self-join a region that fits in one task, returning rows in the ``join_regions`` output schema."""
        region = region.sort_by("node")
        nodes = region["node"].to_numpy()
        weights = region["weight"].to_numpy()
        roots = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for a, b in self._pairs(
            _read_list_column(region, "items"),
            _read_list_column(region, "marks"),
            np.arange(len(nodes)),
        ):
            np.add.at(link_counts, a, weights[b])
            np.add.at(link_counts, b, weights[a])
            roots = _union_components(roots, a, b)
        has_links = link_counts > 0
        return pa.table(
            {
                "node": nodes[has_links],
                "root": nodes[roots[has_links]],
                "links": link_counts[has_links],
            }
        )


def join_regions(members: DataFrame, partitioning: PartitioningConfig) -> DataFrame:
    """Self-join ``members`` within each ``region``, using the ``node``, ``weight``, ``items`` and ``marks`` columns.

    Input marks must be non-negative. Pairs are aggregated within each task and never shuffled. For each region in
    which a ``node`` has links, the result contains the ``root`` of its component in that region and, in ``links``,
    the total weight of its neighbours. ``links`` is exact only if ``count_links`` is enabled.
    """
    members = materialize(members.select("region", "node", "weight", "items", "marks"))
    leaf_regions, core_links = [], []
    for depth in count():
        oversized = Stored.write(
            _compute_region_sizes(members, partitioning, "region").where("tasks > 1")
        )
        leaf_regions.append(members.join(oversized.for_join(), "region", "left_anti"))
        if oversized.rows.isEmpty():
            break
        members = lookup_join(members, oversized, ["region"], "inner")
        cells = materialize(_split_into_cells(members, partitioning, depth))
        cells_by_parent = _compute_region_sizes(
            cells, partitioning, "parent", "region"
        ).groupBy(col("parent").alias("region"))
        pair_counts = cells_by_parent.agg(F.sum(F.pow("sets", 2)).alias("pairs")).join(
            oversized.rows, "region"
        )
        unsplittable = Stored.write(
            pair_counts.where(f"pairs > {MAX_USEFUL_PAIR_RATIO} * pow(sets, 2)").select(
                "region"
            )
        )
        if not unsplittable.rows.isEmpty():
            dense_members = members.join(unsplittable.for_join(), "region", "left_semi")
            cores = _find_core_sets(dense_members, partitioning, depth)
            core_links.append(cores.rows.where("links > 0").drop("region"))
            leaf_regions.append(_tiles(dense_members, cores, partitioning, depth))
        members = cells.join(
            unsplittable.for_join().toDF("parent"), "parent", "left_anti"
        ).drop("parent")
    regions = spread(union_all(leaf_regions), "region", finer=2).groupBy("region")
    leaf_links = regions.applyInArrow(
        lambda region: partitioning.join(region), "node long, root long, links long"
    )
    return union_all([leaf_links, *core_links])


def _compute_region_sizes(
    members: DataFrame, partitioning: PartitioningConfig, *keys: str
) -> DataFrame:
    load = greatest(
        F.count("*") / partitioning.task_sets,
        F.sum(size("items")) / partitioning.task_items,
    )
    return members.groupBy(*keys).agg(
        F.count("*").alias("sets"), ceil(load).alias("tasks")
    )


def _sampling_hash(depth: int) -> Column:
    return xxhash64("node", lit(depth))


def _sample_pivots(
    members: DataFrame, partitioning: PartitioningConfig, depth: int
) -> DataFrame:
    slots = members.groupBy(
        "region",
        "tasks",
        pmod(_sampling_hash(depth), lit(partitioning.pivots)).alias("slot"),
    )
    return slots.agg(min_by("items", _sampling_hash(depth)).alias("pivot"))


def _split_into_cells(
    members: DataFrame, partitioning: PartitioningConfig, depth: int
) -> DataFrame:
    """Split regions that span multiple ``tasks`` into cells, replicating each region's pivots to all of its tasks."""
    pivots = _sample_pivots(members, partitioning, depth)
    pivots = pivots.selectExpr(
        "region AS pivot_region",
        "explode(sequence(0, tasks - 1)) AS task",
        "slot",
        "pivot",
    )

    def assign_cells(partition: pa.Table, pivot_table: pa.Table) -> pa.Table:
        rows, cells, is_replica = partitioning.place(
            _read_list_column(partition, "items"),
            _read_list_column(pivot_table.sort_by("slot"), "pivot"),
        )
        assigned = partition.take(rows)
        region = combine_hashes(mix_hash(assigned["region"].to_numpy()), cells).view(
            np.int64
        )
        marks = _append_mark(
            _read_list_column(assigned, "marks"), is_replica, -1 - depth
        ).to_arrow()
        passthrough = {name: assigned[name] for name in ("node", "weight", "items")}
        return pa.table(
            {
                "parent": assigned["region"],
                "region": region,
                **passthrough,
                "marks": marks,
            }
        )

    partitions = members.withColumn(
        "part", pmod(_sampling_hash(depth), col("tasks"))
    ).groupBy("region", "part")
    schema = "parent long, region long, node long, weight long, items array<long>, marks array<long>"
    return partitions.cogroup(pivots.groupBy("pivot_region", "task")).applyInArrow(
        assign_cells, schema
    )


def _find_core_sets(
    members: DataFrame, partitioning: PartitioningConfig, depth: int
) -> Stored:
    """Return ``region``, ``node``, ``root`` and ``links`` for sets near enough to their region's centre to be linked.

    The centre consists of the items present in a majority of pivots. All sets within half a radius of it match each
    other. If links are not counted, a set only needs to match the set nearest the centre, so the core extends to
    almost a full radius and may include sets whose marks assign their pairs to another region.
    """
    pivots = _sample_pivots(members, partitioning, depth).withColumn(
        "drawn", F.count("*").over(Window.partitionBy("region"))
    )
    item_counts = (
        pivots.selectExpr("region", "drawn", "explode(pivot) AS item")
        .groupBy("region", "drawn", "item")
        .count()
    )
    centres = (
        item_counts.where("2 * count > drawn")
        .groupBy("region")
        .agg(collect_list("item").alias("centre"))
    )

    distance_expr = "1 - size(array_intersect(items, centre)) / size(array_union(items, centre)) AS distance"
    eligible = members.where("size(marks) = 0") if partitioning.count_links else members
    distances = lookup_join(eligible, centres, ["region"], "inner").selectExpr(
        "region", "node", "weight", distance_expr
    )
    distances = materialize(distances)
    if partitioning.count_links:
        distances = distances.withColumn("onward", col("distance"))
    else:
        distances = lookup_join(
            distances,
            distances.groupBy("region").agg(F.min("distance").alias("onward")),
            ["region"],
        )
    core = distances.where(
        col("distance") + col("onward")
        <= float(1 - partitioning.threshold) - DISTANCE_TOLERANCE
    )
    totals = core.groupBy("region").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    core = lookup_join(core, totals, ["region"])
    return Stored.write(
        core.selectExpr("region", "node", "root", "total - weight AS links")
    )


def _tiles(
    members: DataFrame, cores: Stored, partitioning: PartitioningConfig, depth: int
) -> DataFrame:
    """Partition each unsplittable region into task-sized tiles, one per pair of member blocks.

    Core sets are given a shared mark. Members with the region's most frequent mark (usually the core mark) go into
    blocks that are paired only with the ``open`` blocks of the remaining members, never with each other.
    """

    def with_mark(mark: Column) -> Column:
        return array_compact(array_append("marks", mark.cast("long")))

    members = lookup_join(members, cores, ["region", "node"])
    members = members.withColumn(
        "marks", with_mark(when(isnotnull("root"), -3 - depth))
    )
    mark_counts = (
        members.select("region", explode("marks").alias("mark"))
        .groupBy("region", "mark")
        .count()
    )
    top_marks = mark_counts.groupBy("region").agg(
        F.max(struct("count", "mark"))["mark"].alias("commonest")
    )
    members = lookup_join(members, top_marks, ["region"])
    members = members.withColumn(
        "open", expr("array_contains(marks, commonest) IS NOT TRUE")
    )
    open_blocks = _compute_region_sizes(
        members.where("open"), partitioning, "region"
    ).selectExpr("region", "2 * tasks AS open_blocks")
    replicated = lookup_join(members, open_blocks, ["region"], "inner").selectExpr(
        "*",
        "IF(open, pmod(xxhash64(node), open_blocks), open_blocks + pmod(xxhash64(node), 2 * tasks)) AS block",
        "explode(sequence(0, open_blocks - 1 + IF(open, 2 * tasks, 0))) AS other",
    )
    block = col("block")
    other_block = col("other")
    return replicated.select(
        xxhash64(
            "region", least(block, other_block), greatest(block, other_block)
        ).alias("region"),
        "node",
        "weight",
        "items",
        with_mark(
            when(block < other_block, -1 - depth).when(block > other_block, -2 - depth)
        ).alias("marks"),
    )


def _read_list_column(table: pa.Table, name: str) -> Ragged:
    return Ragged.from_arrow(table[name].combine_chunks())


def _split_into_blocks(n_sets: int) -> list[np.ndarray]:
    return np.array_split(np.arange(n_sets), max(-(-n_sets // BLOCK_SETS), 1))


def _append_mark(marks: Ragged, mask: np.ndarray, mark: int) -> Ragged:
    return Ragged(
        np.insert(marks.values, marks.offsets[1:][mask], mark),
        sizes_to_offsets(marks.sizes + mask),
    )


def _overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` sets."""
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    if not (len(left.values) and len(right.values)):
        return intersection_sizes
    codes, items = pd.factorize(np.concatenate([left.values, right.values]))
    rows = np.concatenate([left.owners, len(left) + right.owners])
    in_side = np.zeros((2, len(items)), bool)
    in_side[(rows >= len(left)).astype(int), codes] = True
    in_both = in_side.all(axis=0)
    column_offsets = sizes_to_offsets(in_both)
    rows = rows[in_both[codes]]
    columns = column_offsets[codes[in_both[codes]]]
    for start in range(0, column_offsets[-1], BLOCK_ITEMS):
        incidence = np.zeros(
            (len(left) + len(right), min(column_offsets[-1] - start, BLOCK_ITEMS)),
            np.float32,
        )
        in_block = columns // BLOCK_ITEMS == start // BLOCK_ITEMS
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection_sizes += (
            incidence[: len(left)] @ incidence[len(left) :].T
        ).astype(np.int64)
    return intersection_sizes


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find to the edges from ``a`` to ``b`` and return the smallest index in each node's component."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
