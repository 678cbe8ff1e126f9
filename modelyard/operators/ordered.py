"""Row numbers, running sums, null filling and interpolation over ordered groups of any size.

A group that fits in one task uses a regular window function. A larger group, or an ungrouped table, is range
partitioned into consecutive slices. The window then runs within each slice, and one summary row per slice
carries sums and neighbouring values across slice boundaries.

``order_by`` is always ascending and must be unique within a group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from modelyard.functions.numeric import ColumnOrName
from modelyard.operators.skew import SizeBound, apply_by_group_size, group_key
from modelyard.session import task_count
from modelyard.sources.scratch import materialize

SLICE_KEYS = ["_group", "_slice"]


def _cumulative_frame(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _cumulative_frame(window, Window.unboundedFollowing)


def _next_non_null(name: str, window: WindowSpec) -> Column:
    return expr(f"lead(`{name}`) IGNORE NULLS").over(window)


@dataclass(frozen=True)
class _WholeGroupScanner:
    """Computes running sums and null fills for groups that each fit in a single task."""

    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    def add_up(
        self, df: DataFrame, running: Mapping[str, Column], totals: Mapping[str, Column]
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return df.withColumns(
            {
                name: F.sum(value).over(_cumulative_frame(window))
                for name, value in running.items()
            }
            | {
                name: F.sum(value).over(_unbounded_frame(window))
                for name, value in totals.items()
            }
        )

    def fill(
        self, df: DataFrame, forward: Sequence[str], backward: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return df.withColumns(
            {
                name: last(name, ignorenulls=True).over(_cumulative_frame(window))
                for name in forward
            }
            | {name: coalesce(name, _next_non_null(name, window)) for name in backward}
        )


@dataclass(frozen=True)
class _SlicedGroupScanner:
    """Computes running sums and null fills for groups that are range partitioned into slices."""

    order: Sequence[ColumnOrName]

    def add_up(
        self, df: DataFrame, running: Mapping[str, Column], totals: Mapping[str, Column]
    ) -> DataFrame:
        slice_window = Window.partitionBy("_group").orderBy("_slice")
        result_df = self._with_carry(
            df,
            {name: F.sum(value) for name, value in {**running, **totals}.items()},
            {
                name: F.sum(name).over(_cumulative_frame(slice_window, -1))
                for name in running
            }
            | {
                name: F.sum(name).over(_unbounded_frame(slice_window))
                for name in totals
            },
        )
        result_df = _WholeGroupScanner(SLICE_KEYS, self.order).add_up(
            result_df, running, {}
        )
        carry = col("_carry")
        return result_df.withColumns(
            {
                name: coalesce(col(name) + carry[name], name, carry[name])
                for name in running
            }
            | {name: carry[name] for name in totals}
        ).drop("_carry")

    def fill(
        self, df: DataFrame, forward: Sequence[str], backward: Sequence[str]
    ) -> DataFrame:
        def non_null_sort_key(name: str) -> Column:
            return when(isnotnull(name), struct(*self.order))

        slice_window = Window.partitionBy("_group").orderBy("_slice")
        result_df = self._with_carry(
            df,
            {name: max_by(name, non_null_sort_key(name)) for name in forward}
            | {name: min_by(name, non_null_sort_key(name)) for name in backward},
            {
                name: last(name, ignorenulls=True).over(
                    _cumulative_frame(slice_window, -1)
                )
                for name in forward
            }
            | {name: _next_non_null(name, slice_window) for name in backward},
        )
        result_df = _WholeGroupScanner(SLICE_KEYS, self.order).fill(
            result_df, forward, backward
        )
        fill_exprs = {
            name: coalesce(name, col("_carry")[name]) for name in (*forward, *backward)
        }
        return result_df.withColumns(fill_exprs).drop("_carry")

    @staticmethod
    def _with_carry(
        df: DataFrame,
        slice_aggs: Mapping[str, Column],
        carry_exprs: Mapping[str, Column],
    ) -> DataFrame:
        summary_df = df.groupBy(*SLICE_KEYS).agg(
            *(value.alias(name) for name, value in slice_aggs.items())
        )
        carry_struct = struct(
            *(value.alias(name) for name, value in carry_exprs.items())
        )
        return df.join(
            summary_df.select(*SLICE_KEYS, carry_struct.alias("_carry")), SLICE_KEYS
        )


_Scanner = _WholeGroupScanner | _SlicedGroupScanner


def _run_ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    scan_fn: Callable[[DataFrame, _Scanner], DataFrame],
    sized_by: SizeBound,
) -> DataFrame:
    def scan_whole(groups_df: DataFrame) -> DataFrame:
        return scan_fn(groups_df, _WholeGroupScanner(keys, order_by))

    def scan_sliced(groups_df: DataFrame) -> DataFrame:
        ranged_df = groups_df.repartitionByRange(
            task_count(df.sparkSession), *keys, *order_by
        )
        # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
        sliced_df = materialize(
            ranged_df.withColumns(
                {"_group": group_key(keys), "_slice": spark_partition_id()}
            )
        )
        return scan_fn(sliced_df, _SlicedGroupScanner(order_by)).drop(*SLICE_KEYS)

    return (
        apply_by_group_size(df, keys, scan_whole, scan_sliced, sized_by)
        if keys
        else scan_sliced(df)
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName],
    totals: Mapping[str, ColumnOrName] | None = None,
    sized_by: SizeBound = None,
) -> DataFrame:
    """Add cumulative sums up to and including the current row, and optionally group totals."""
    return _run_ordered_scan(
        df,
        keys,
        order_by,
        lambda d, scanner: scanner.add_up(d, running, totals or {}),
        sized_by,
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    position: str = "position",
    total: str | None = None,
    sized_by: SizeBound = None,
) -> DataFrame:
    """Add 1-based row numbers within each group, and optionally the group's row count as ``total``."""
    return running_sum(
        df,
        keys,
        order_by,
        {position: lit(1)},
        {total: lit(1)} if total else {},
        sized_by,
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    forward: Sequence[str] = (),
    backward: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill nulls in the ``forward`` columns and backward-fill nulls in the ``backward`` columns."""
    return _run_ordered_scan(
        df, keys, order_by, lambda d, scanner: scanner.fill(d, forward, backward), None
    )


def interpolate_linear(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    sized_by: SizeBound = None,
) -> DataFrame:
    """Linearly interpolate nulls by row position, leaving leading and trailing nulls unfilled."""
    prev_cols = {name: f"_before_{name}" for name in columns}
    next_cols = {name: f"_after_{name}" for name in columns}
    anchors = {
        anchor_cols[name]: expr(
            f"IF(`{name}` IS NULL, NULL, named_struct('at', _position, 'value', `{name}`))"
        )
        for anchor_cols in (prev_cols, next_cols)
        for name in columns
    }

    def interpolate(name: str) -> Column:
        start = col(prev_cols[name])
        end = col(next_cols[name])
        slope = try_divide(end["value"] - start["value"], end["at"] - start["at"])
        return coalesce(name, start["value"] + slope * (col("_position") - start["at"]))

    def interpolate_groups(groups_df: DataFrame, scanner: _Scanner) -> DataFrame:
        anchored_df = scanner.add_up(groups_df, {"_position": lit(1)}, {}).withColumns(
            anchors
        )
        filled_df = scanner.fill(
            anchored_df, list(prev_cols.values()), list(next_cols.values())
        )
        return filled_df.withColumns(
            {name: interpolate(name) for name in columns}
        ).drop("_position", *anchors)

    return _run_ordered_scan(df, keys, order_by, interpolate_groups, sized_by)
