"""Partitioned, checkpointed training data for MLlib's iterative estimators."""

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from modelyard.session import task_count
from modelyard.sources.folders import temporary_checkpoint
from modelyard.sources.scratch import checkpoint_folder

# Estimators run several stages per iteration, so each task needs enough work to outweigh its launch overhead.
VALUES_PER_TASK = 2_000_000
# Once every core is busy, partitions grow to this size before more are added.
MAX_VALUES_PER_TASK = 16_000_000
# Concurrent fits beyond this limit would only queue in Spark's scheduler.
MAX_CONCURRENT_FITS = 24


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows of ``vector``, ``label``, ``weight`` and ``is_valid``, with summary statistics.

    A tree fit caches a binned copy of the rows, so it must first acquire the ``turns`` semaphore. There is one
    permit per copy that fits in the cluster's tasks: many for a small table and one for a large table.
    """

    rows: DataFrame
    n_train: int
    n_valid: int
    valid_varies: bool
    class_weights: list[float]
    widest_arity: int
    turns: threading.Semaphore


def choose_num_partitions(
    spark: SparkSession, num_values: int, values_per_task: int = VALUES_PER_TASK
) -> int:
    """Return the training partition count: at most one per core, or whole task waves if those would be too large.

    On every iteration, each task sends a full histogram or gradient and reports to the driver, however small it is.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(num_values / MAX_VALUES_PER_TASK / num_cores)
    return max(min(math.ceil(num_values / values_per_task), num_waves * num_cores), 1)


@contextmanager
def training_set(
    df: DataFrame,
    identity: str,
    width: int,
    classes: int = 0,
    arities: Sequence[int] = (),
    values_per_task: int = VALUES_PER_TASK,
) -> Iterator[TrainingSet]:
    """Checkpoint the ``train`` and ``valid`` rows of a table with ``features``, ``label`` and ``role``.

    ``features`` holds ``width`` numbers, starting with one category code per entry of ``arities``. A
    ``weight`` column is optional. Rows are partitioned and sorted by ``identity``, so a model does not
    depend on the input order or file layout.

    Caching would retain the lineage. Each of an estimator's thousands of tasks would then deserialize that
    plan and report its metrics to the driver, and all fits on a small table would queue on one executor.
    """
    checkpoint_folder(df.sparkSession)
    labelled_df = df.where("role IN ('train', 'valid') AND label IS NOT NULL")
    if "weight" not in df.columns:
        labelled_df = labelled_df.withColumn("weight", lit(1.0))
    n_train, n_valid, valid_varies, *class_weights = labelled_df.selectExpr(
        "count_if(role = 'train')",
        "count_if(role = 'valid')",
        "(min(label) FILTER (WHERE role = 'valid') < max(label) FILTER (WHERE role = 'valid')) IS TRUE",
        *(
            f"coalesce(sum(weight) FILTER (WHERE role = 'train' AND label = {k}), 0)"
            for k in range(classes)
        ),
    ).first()
    # MLlib rejects features with more categories than training rows, so treat those as continuous.
    nominal_attrs = [
        {"idx": i, "num_vals": arity}
        for i, arity in enumerate(arities)
        if arity <= n_train
    ]
    metadata = {
        "ml_attr": {
            "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
            "num_attrs": width,
        }
    }
    num_values = (n_train + n_valid) * width
    vectorized_df = (
        labelled_df.repartition(
            choose_num_partitions(df.sparkSession, num_values, values_per_task),
            identity,
        )
        .sortWithinPartitions(identity)
        .select(
            array_to_vector(col("features")).alias("vector", metadata=metadata),
            expr("CAST(label AS double) AS label"),
            "weight",
            expr("role = 'valid' AS is_valid"),
        )
    )
    max_copies = task_count(df.sparkSession) * MAX_VALUES_PER_TASK // max(num_values, 1)
    semaphore = threading.Semaphore(min(max(max_copies, 1), MAX_CONCURRENT_FITS))
    with temporary_checkpoint(vectorized_df) as checkpointed_df:
        yield TrainingSet(
            checkpointed_df,
            n_train,
            n_valid,
            valid_varies,
            class_weights,
            max(arities, default=0),
            semaphore,
        )
