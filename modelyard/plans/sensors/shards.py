"""Read and write telemetry as NumPy shards: ``split=<name>/<shard>.{signals,labels,ids}.npy``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from modelyard.plans.sensors.segments import MODES, SENSORS, STEPS, has_expected_shape
from modelyard.sources.shards import read_tensor_shards, write_tensor_shards
from modelyard.sources.versions import VersionedFolder

# Per-segment array shape for each file in a shard, ordered largest first.
SHARD_ARRAY_SHAPES = {"signals": (STEPS, SENSORS), "labels": (MODES,), "ids": ()}


def has_exportable_shape() -> Column:
    """Check whether a segment has the fixed shape required for export. Its values may still be invalid."""
    return has_expected_shape() & expr(
        f"array_size(onehot) <=> {MODES} AND array_size(array_compact(onehot)) = {MODES}"
    )


def export_shards(segments: DataFrame, output_dir: str, num_shards: int) -> int:
    """Write ``num_shards`` shards per split and return the number of segments skipped for an invalid shape."""
    exportable_df = segments.where(has_exportable_shape()).selectExpr(
        f"concat('split=', url_encode(split), '/shard-', pmod(xxhash64(segment_id), {num_shards})) AS shard",
        "flatten(samples) AS signals",
        "onehot AS labels",
        "array(segment_id) AS ids",
    )
    write_tensor_shards(exportable_df, output_dir, SHARD_ARRAY_SHAPES)
    return segments.where(~has_exportable_shape()).count()


def load_shards(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load shards into the ``segments`` table, one row per segment. Non-finite readings become null."""
    df = read_tensor_shards(
        spark,
        input_dir,
        SHARD_ARRAY_SHAPES,
        "signals array<double>, labels array<int>, ids array<bigint>",
    )
    segments = df.selectExpr(
        "ids[0] AS segment_id",
        "url_decode(regexp_extract(shard, 'split=([^/]*)/[^/]*$')) AS split",
        "signals AS readings",
        "labels AS onehot",
        "size(signals) - size(array_compact(signals)) AS n_missing",
    )
    with VersionedFolder(spark, output_dir).add() as version:
        return version.write("segments", segments)
