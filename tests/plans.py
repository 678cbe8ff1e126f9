"""Capture every physical plan Spark executes for a query, including writes of intermediate tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Operators that do not scale: Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|windowspecdefinition\(([^,]* (ASC|DESC)|spec)"


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each action run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        past_executions = status_store.executionsList()
        return (
            past_executions.last().executionId() + 1
            if past_executions.nonEmpty()
            else 0
        )

    plans = []
    first_execution_id = get_next_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(first_execution_id, get_next_execution_id())
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    assert plans
