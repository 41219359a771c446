"""Helpers for inspecting the physical plans and jobs that Spark executes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Matches the header of the initial plan (before adaptive query execution) and all lines indented below it.
_INITIAL_PLAN = re.compile(r"^(.*)\+- == Initial Plan ==\n(?:\1 .*\n)*", re.MULTILINE)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final physical plan of each statement run in the block."""
    last_execution_id = max(_get_sql_executions(spark, -1), default=-1)
    plans = []
    yield plans
    for execution in _get_sql_executions(spark, last_execution_id).values():
        plans.append(_INITIAL_PLAN.sub("", execution.physicalPlanDescription()))


def get_job_count(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def _get_sql_executions(spark: SparkSession, after_id: int) -> dict[int, object]:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    recent_executions = status_store.executionsList(
        max(status_store.executionsCount() - 100, 0), 100
    )
    executions = (
        recent_executions.apply(index) for index in range(recent_executions.size())
    )
    return {
        execution.executionId(): execution
        for execution in executions
        if execution.executionId() > after_id
    }
