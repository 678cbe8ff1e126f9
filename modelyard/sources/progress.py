"""Resumable, checkpointed execution of long computations over many independent keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from modelyard.session import task_count
from modelyard.sources.scratch import Stored, scratch_path, scratch_scope
from modelyard.sources.versions import VersionedFolder


def compute_with_checkpoints(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame], DataFrame],
    folder: str,
    keys_per_task: int,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return the result of ``compute`` for all of ``df``, reusing results already checkpointed in ``folder``.

    Pending keys are split into batches (the ``wave`` column), and each batch commits its ``rows`` and ``keys``
    atomically. A batch has about ``keys_per_task`` keys per task, so its duration is independent of cluster size.
    An interruption loses only the current batch, and no key's result is committed twice. The folder must not be
    shared between inputs. Passing a ``summary`` with the same keys as ``df`` avoids scanning ``df`` to list them.
    """
    spark = df.sparkSession
    checkpoints = VersionedFolder(spark, folder)
    pending_keys_df = (df if summary is None else summary).select(*keys).distinct()
    if checkpoints.versions:
        pending_keys_df = pending_keys_df.join(
            checkpoints.read_all("keys", pending_keys_df.schema),
            list(keys),
            "left_anti",
        )
    pending = Stored.write(pending_keys_df)
    if checkpoints.versions:
        df = df.join(pending.for_join(), list(keys), "left_semi")

    # The first run processes one batch even for empty input, to record the result schema.
    num_batches = max(
        math.ceil(pending.rows.count() / (keys_per_task * task_count(spark))),
        0 if checkpoints.versions else 1,
    )
    batch_id_expr = (
        pmod(xxhash64(*keys), lit(num_batches)) if num_batches > 1 else lit(0)
    )
    df = df.withColumn("wave", batch_id_expr)
    if num_batches > 1:
        # Write the input partitioned by batch once, so partition pruning avoids a full scan per batch.
        path = scratch_path(spark, "waves")
        df.write.partitionBy("wave").parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    for batch_id in range(num_batches):
        with checkpoints.add("wave") as version, scratch_scope(spark):
            result_df = compute(df.where(col("wave") == batch_id).drop("wave"))
            version.write_all(
                rows=result_df, keys=pending.rows.where(batch_id_expr == batch_id)
            )
    return checkpoints.read_all("rows", checkpoints.current().read("rows").schema)
