"""Test helpers for inspecting Spark plans and execution metrics, including intermediate writes and collects."""

import re
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import get_physical_plan


@contextmanager
def each_frame(inspect):
    """Call ``inspect`` with every DataFrame just before it is written, streamed or collected, in any thread."""

    def with_inspection(action):
        def wrapper(df):
            inspect(df)
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("write", "writeStream"):
            patch.setattr(
                DataFrame,
                name,
                property(with_inspection(getattr(DataFrame, name).fget)),
            )
        for name in ("collect", "toArrow"):
            patch.setattr(DataFrame, name, with_inspection(getattr(DataFrame, name)))
        yield


def assert_native_plan(df):
    """Assert that the query plan has no Python operators, Cartesian products or nested loop joins."""
    plan = (
        df._jdf.queryExecution().analyzed().toJSON()
        if df.isStreaming
        else get_physical_plan(df)
    )
    match = re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
    assert not match, f"the plan has a {match[0]} step"


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df._jdf.collectAsList()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_job_shuffled_rows(job):
    """Count the rows shuffled by all batch DataFrames that ``job`` writes, collects or returns."""
    counts = []
    with each_frame(
        lambda df: df.isStreaming or counts.append(count_shuffled_rows(df.select("*")))
    ):
        job().collect()
    return sum(counts)


def count_spark_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    job_group_id = uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))
