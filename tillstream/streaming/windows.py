"""Streaming aggregations over time windows.

Windows are upserted on every change and have no watermark, because one partition can lag arbitrarily far behind the
others. The state for each window is one small row, stored on disk.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import HOUR, MINUTE, SECOND
from tillstream.operators.parsing import filter_on_time_events
from tillstream.operators.rules import (
    INVALID,
    VALIDATED_MESSAGES_SQL,
    ON_TIME_MESSAGES_SQL,
)
from tillstream.operators.totals import count_and_revenue_aggs
from tillstream.schema import PURCHASE
from tillstream.sources.tables import TableSpec
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.runner import StateSize

HOURLY_TOTALS = TableSpec(
    "hourly_totals",
    {
        "source": "string",
        "hour_start": "timestamp",
        "event_count": "bigint",
        "purchases": "bigint",
        "total_revenue": "double",
    },
    key=["source", "hour_start"],
)
ERROR_WINDOWS = TableSpec(
    "error_windows",
    {
        "window_start": "timestamp",
        "messages": "bigint",
        "invalid_rows": "bigint",
        "error_rate": "double",
        "alert": "boolean",
    },
    key=["window_start"],
)


def _format_interval(duration: timedelta) -> str:
    return f"{duration // SECOND} seconds"


def start_hourly_totals(deployment: Deployment) -> StreamingQuery:
    """Maintain counts and revenue per source and event-time hour for events that arrive on time."""
    job = deployment.job("hourly_totals")
    table = deployment.keyed_table(HOURLY_TOTALS)
    hourly_totals = (
        filter_on_time_events(
            deployment.settings.metric_rule.read_valid(job.messages, "event_time")
        )
        .groupBy("source", window("event_instant", _format_interval(HOUR)))
        .agg(
            *count_and_revenue_aggs(),
            count_if(col("event_type") == PURCHASE).alias("purchases"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    return job.start(
        hourly_totals,
        lambda df, batch: table.upsert(df, batch.label),
        table,
        StateSize.LARGE,
    )


def start_error_alerts(
    deployment: Deployment, min_messages: int = 20, max_error_rate: float = 0.2
) -> StreamingQuery:
    """Track the error rate over one-hour sliding windows of arrival time, and flag windows above the threshold."""
    job = deployment.job("error_alerts")
    table = deployment.keyed_table(ERROR_WINDOWS)
    rule = deployment.settings.raw_rule
    error_rate = col("invalid_rows") / col("messages")
    windows = (
        rule.read(job.messages)
        .groupBy(
            window("arrived_at", _format_interval(HOUR), _format_interval(15 * MINUTE))
        )
        .agg(count("*").alias("messages"), rule.count(INVALID).alias("invalid_rows"))
        .withColumns(
            {
                "window_start": col("window.start"),
                "error_rate": error_rate,
                "alert": (col("messages") >= min_messages)
                & (error_rate > max_error_rate),
            }
        )
    )
    return job.start(
        windows, lambda df, batch: table.upsert(df, batch.label), table, StateSize.LARGE
    )


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into counts and revenue per source and hour, excluding late and clock-skewed events."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_hourly_totals)
    return deployment.keyed_table(HOURLY_TOTALS).read()


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into error rates per one-hour sliding window, flagging those that suggest a bad producer release."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_error_alerts)
    return deployment.keyed_table(ERROR_WINDOWS).read()


HOURLY_TOTALS_SQL = f"""
SELECT source, date_trunc('hour', event_instant) AS hour_start, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(price_value) AS total_revenue
FROM ({ON_TIME_MESSAGES_SQL}) WHERE metric_holds GROUP BY 1, 2
"""

ERROR_WINDOWS_SQL = f"""
SELECT window_start, count(*) AS messages, count(*) FILTER (NOT raw_holds) AS invalid_rows,
       invalid_rows / messages AS error_rate, messages >= 20 AND 5 * invalid_rows > messages AS alert
FROM (SELECT raw_holds,
             time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM ({VALIDATED_MESSAGES_SQL}))
GROUP BY window_start
"""
