"""SparkSession setup, group and broadcast size limits, and concurrent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

MAX_GROUP_ROWS = "spark.modelyard.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.modelyard.maxBroadcastBytes"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Every stage allocates a full block for a task binary of a few kilobytes, and boosting runs thousands of stages.
    "spark.broadcast.blockSize": "256k",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state never expires here, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    name: str = "modelyard",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings; the library also works with any other session."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "1000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size of a table that may be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(16 * 2**20)))


def task_count(spark: SparkSession) -> int:
    """Return the default parallelism, raised on a cluster to at least the number of shuffle partitions."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    )


def spread(df: DataFrame, *keys: str | Column, finer: int = 1) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions for compute-intensive work.

    Adaptive query execution coalesces partitions by size, which would leave most cores idle for such work.
    ``finer`` multiplies the partition count to balance the load when the cost per key is high and skewed.
    """
    return df.repartition(task_count(df.sparkSession) * finer, *keys)


def parallel_map[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 12,
) -> list[Result]:
    """Run one Spark action per item concurrently, inheriting the caller's job group and context."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)
