"""Helpers for reading shuffle metrics from a query's executed plan."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total number of shuffle records written when the DataFrame was collected."""
    return _count_shuffle_rows_written(
        collected_df._jdf.queryExecution().executedPlan()
    )


def _count_shuffle_rows_written(node: JavaObject) -> int:
    node_type = node.getClass().getSimpleName()
    children = node.children()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_shuffle_rows_written(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_shuffle_rows_written(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return rows_written + sum(
        _count_shuffle_rows_written(children.apply(i)) for i in range(children.size())
    )
