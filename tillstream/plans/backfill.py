"""Batch backfill of per-source totals from the full topic, used to repair a table that has drifted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.operators.rules import METRIC_RULE, ValidationRule
from tillstream.operators.totals import SOURCE_TOTALS_SQL, compute_source_totals
from tillstream.sources import scratch
from tillstream.sources.datasets import STORED_METRICS, load, load_messages
from tillstream.sources.tables import KeyedTable


def rebuild_totals(
    messages: DataFrame, table: KeyedTable, rule: ValidationRule = METRIC_RULE
) -> DataFrame:
    """Overwrite the totals table and return the new totals with each source's previous event count."""
    previous_counts = table.read().select(
        "source", col("event_count").alias("previous_count")
    )
    table.replace(compute_source_totals(messages, rule))
    return table.read().join(previous_counts, "source", "left")


def source_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count and revenue per traffic source from a topic dump, without writing anything."""
    return compute_source_totals(load_messages(spark, data_dir))


def source_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a copy of the stored totals from the topic and return the new totals with the previous counts."""
    table = KeyedTable(spark, scratch.create_scratch_folder(spark), STORED_METRICS)
    table.replace(load(spark, data_dir, STORED_METRICS))
    return rebuild_totals(load_messages(spark, data_dir), table)


REBUILT_TOTALS_SQL = f"""
SELECT t.*, m.event_count AS previous_count FROM ({SOURCE_TOTALS_SQL}) t LEFT JOIN stored_metrics m USING (source)
"""
