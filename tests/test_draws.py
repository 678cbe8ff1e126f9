"""Test that each explained row gets consecutive background samples, with wraparound and no shuffle after the explode."""

import pytest
from pyspark.sql.functions import xxhash64

from modelyard.models.explain import _with_background_samples
from modelyard.session import MAX_BROADCAST_BYTES
from tests.compare import assert_rows_equal
from tests.conftest import session_settings


@pytest.mark.parametrize(("size", "broadcast_bytes"), [(1, 2**20), (3, 2**20), (22, 0)])
def test_background_samples_follow_hash_order(spark, capsys, size, broadcast_bytes):
    df = spark.range(60).selectExpr("id", "array(double(id)) AS features")
    background_df = df.where(f"id < {size}")
    pool = [row.features[0] for row in background_df.orderBy(xxhash64("id")).collect()]
    offsets = df.selectExpr(
        "id", "shiftrightunsigned(xxhash64(id, 'donor'), 2)"
    ).collect()
    with session_settings(spark, {MAX_BROADCAST_BYTES: broadcast_bytes}):
        samples_df = _with_background_samples(df, "id", background_df, 1, 5).selectExpr(
            "id", "_draw", "donor[0]"
        )
    samples_df.explain()
    assert "Generate" in capsys.readouterr().out.split("Exchange")[0]
    assert_rows_equal(
        samples_df,
        [
            (row_id, i, pool[(offset + i) % size])
            for row_id, offset in offsets
            for i in range(1, 6)
        ],
    )
