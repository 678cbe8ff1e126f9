"""Tests that session categories are counted in bounded chunks whose partial counts sum to exact totals."""

import pyarrow as pa

from modelyard.operators import reshape
from tests.compare import assert_rows_equal


def test_partial_counts_are_emitted_incrementally(monkeypatch):
    monkeypatch.setattr(reshape, "ROWS_PER_TALLY", 6)
    batches = iter(
        [pa.record_batch({"user": ["a", "a", "b"], "action": ["", None, "view"]})] * 5
    )
    counts = reshape.partial_counts(batches, ["user"], ["action"])
    assert_rows_equal(
        map(dict.values, next(counts).to_pylist()),
        [("a", "action", "", 2), ("b", "action", "view", 2)],
    )
    assert [batch["n"].to_pylist() for batch in counts] == [[2, 2], [1, 1]]


def test_count_pivot_sums_counts_across_partitions(spark):
    df = spark.range(0, 12, 1, 3).selectExpr(
        "nullif(id % 3, 2) AS user", "id % 2 AS kind", "string(NULL) AS blank"
    )
    expected = [(user, "kind", kind, 2) for user in (0, 1) for kind in "01"]
    assert_rows_equal(reshape.count_pivot(df, ["user"], ["kind", "blank"]), expected)
