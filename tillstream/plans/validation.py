"""Batch parsing and validation jobs for topic dumps, and for event files before they are published."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.operators.parsing import (
    PARSED_MESSAGES_SQL,
    parse_messages,
    with_price_value,
)
from tillstream.operators.rules import VALIDATED_REPLAY_SQL, METRIC_RULE, RAW_RULE
from tillstream.schema import EVENT_FIELDS, EVENT_TYPES, MESSAGE_ID
from tillstream.sources.datasets import REPLAY_EVENTS, load, load_messages


def parse_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic message into seven string columns, with `body_kind` classifying unparseable payloads."""
    return parse_messages(load_messages(spark, data_dir)).select(
        *MESSAGE_ID, "body_kind", *EVENT_FIELDS
    )


def validate_replay_events(
    spark: SparkSession, data_dir: str, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return each replay event's validation result under the raw rule and the less strict metric rule."""
    rules = (
        replace(rule, event_types=tuple(event_types))
        for rule in (RAW_RULE, METRIC_RULE)
    )
    events = with_price_value(load(spark, data_dir, REPLAY_EVENTS))
    return events.select(
        "line_no",
        "event_id",
        *(rule.verdict().alias(f"{rule.name}_verdict") for rule in rules),
    )


def apply_rule_filter(
    events: DataFrame, rule_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a rule filter, such as `RAW_RULE.valid`, to string-typed events and convert `price` to a number."""
    return (
        rule_filter(with_price_value(events))
        .withColumn("price", col("price_value"))
        .select(*events.columns)
    )


def valid_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay events that would be written to the events table."""
    return apply_rule_filter(load(spark, data_dir, REPLAY_EVENTS), RAW_RULE.valid)


def invalid_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay events that the events job would report as invalid."""
    return apply_rule_filter(load(spark, data_dir, REPLAY_EVENTS), RAW_RULE.invalid)


def valid_metric_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay events that would be included in the running totals."""
    return apply_rule_filter(load(spark, data_dir, REPLAY_EVENTS), METRIC_RULE.valid)


def invalid_metric_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay events that the metrics job would report as invalid."""
    return apply_rule_filter(load(spark, data_dir, REPLAY_EVENTS), METRIC_RULE.invalid)


MESSAGE_FIELDS_SQL = rf"""
SELECT partition_no, log_offset,
       CASE WHEN payload IS NULL THEN 'missing' WHEN regexp_full_match(body, '[\s\v]*') THEN 'blank'
            WHEN object IS NOT NULL THEN 'object' ELSE 'malformed' END AS body_kind,
       event_id, user_id, event_type, product_id, price, event_time, source
FROM ({PARSED_MESSAGES_SQL})
"""

REPLAY_VERDICTS_SQL = f"SELECT line_no, event_id, raw_verdict, metric_verdict FROM ({VALIDATED_REPLAY_SQL})"

_REPLAY_EVENTS_SQL = f"""
SELECT line_no, event_id, user_id, event_type, product_id, price_value AS price, event_time, source
FROM ({VALIDATED_REPLAY_SQL})
"""

VALID_RAW_EVENTS_SQL = f"{_REPLAY_EVENTS_SQL} WHERE raw_holds"
INVALID_RAW_EVENTS_SQL = f"{_REPLAY_EVENTS_SQL} WHERE NOT raw_holds"
VALID_METRIC_EVENTS_SQL = f"{_REPLAY_EVENTS_SQL} WHERE metric_holds"
INVALID_METRIC_EVENTS_SQL = f"{_REPLAY_EVENTS_SQL} WHERE NOT metric_holds"
