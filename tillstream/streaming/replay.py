"""Replay a file of events to the topic, optionally after resetting the deployment."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from tillstream.functions.numbers import null_to_zero
from tillstream.operators.parsing import parse_messages, to_payload
from tillstream.operators.rules import VALIDATED_REPLAY_SQL
from tillstream.schema import TOTALS_FIELDS
from tillstream.sources.datasets import (
    REPLAY_EVENTS,
    STORED_EVENTS,
    STORED_METRICS,
    load,
)
from tillstream.sources.topics import Topic
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.ingest import start_events_job, start_metrics_job


def events_to_payloads(events: DataFrame) -> DataFrame:
    """Serialize events (`line_no` and seven string fields) to JSON payloads without validating them."""
    return events.select("line_no", "event_id", to_payload().alias("payload"))


def lines_to_payloads(lines: DataFrame) -> DataFrame:
    """Convert the lines of a text file to payloads, leaving their content unchanged."""
    payloads = lines.select(
        col("line_id").alias("line_no"), col("text").cast("binary").alias("payload")
    )
    return parse_messages(payloads).select("line_no", "event_id", "payload")


def publish_payloads(topic: Topic, payloads: DataFrame) -> None:
    """Publish the payloads in `line_no` order, keyed by event id.

    Empty ids get a null key to avoid skew: unrelated events would otherwise all go to one task and partition.
    """
    relative_offset = col("line_no") - payloads.select(F.min("line_no")).scalar()
    messages = payloads.select(
        lit(0).cast("bigint").alias("partition_no"),
        (relative_offset + topic.next_offset(payloads.sparkSession)).alias(
            "log_offset"
        ),
        lit(datetime.now(UTC)).alias("arrived_at"),
        nullif("event_id", lit("")).alias("msg_key"),
        "payload",
    )
    topic.publish(messages)


def reset_and_replay(deployment: Deployment, payloads: DataFrame) -> DataFrame:
    """Reset the deployment, replay the payloads through both core jobs and summarize both tables per source."""
    deployment.reset()
    publish_payloads(deployment.topic, payloads)
    deployment.run(start_events_job, start_metrics_job)
    stored_counts = (
        deployment.store_table(STORED_EVENTS).read().groupBy("source").count()
    )
    totals = deployment.store_table(STORED_METRICS).read()
    return totals.join(stored_counts, "source", "left").select(
        *TOTALS_FIELDS, null_to_zero("count").alias("stored_rows")
    )


def clean_reset_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a copy of the store and replay `replay_events` into it. No pre-reset data should remain."""
    deployment = Deployment.temporary(spark)
    for spec in (STORED_EVENTS, STORED_METRICS):
        deployment.keyed_table(spec).replace(load(spark, data_dir, spec))
    return reset_and_replay(
        deployment, events_to_payloads(load(spark, data_dir, REPLAY_EVENTS))
    )


REPLAYED_TOTALS_SQL = f"""
WITH ranked AS (
    SELECT *, line_no = max(line_no) FILTER (raw_holds) OVER (PARTITION BY event_id) AS is_stored
    FROM ({VALIDATED_REPLAY_SQL})
)
SELECT source, count(*) AS event_count, sum(price_value) AS total_revenue, count(*) FILTER (is_stored) AS stored_rows
FROM ranked WHERE metric_holds GROUP BY source
"""
