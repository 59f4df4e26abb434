"""Streaming jobs that count messages rejected by validation and quarantine them for their producers."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.rules import (
    VALIDATED_MESSAGES_SQL,
    METRIC_RULE,
    RAW_RULE,
    VERDICTS,
)
from tillstream.schema import MESSAGE_ID
from tillstream.sources.datasets import TOPIC_MESSAGES
from tillstream.sources.tables import TableSpec
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.runner import Batch
from tillstream.streaming.verdicts import VerdictLog, sum_verdict_counts

REJECT_COUNTS_JOB = "reject_counts"

_DIAGNOSTIC_COLUMNS = {
    "event_id": "string",
    "faults": "string",
    "verdict": "string",
    "counted_in_metrics": "boolean",
}
QUARANTINE = TableSpec("quarantine", {**TOPIC_MESSAGES.columns, **_DIAGNOSTIC_COLUMNS})


def build_quarantine_rows(deployment: Deployment, messages: DataFrame) -> DataFrame:
    """Return the messages rejected by the deployment's raw rule, in the quarantine table's schema."""
    rule = deployment.settings.raw_rule
    return rule.refused(rule.read(messages)).select(
        *TOPIC_MESSAGES.columns,
        "event_id",
        concat_ws(",", *rule.faults()).alias("faults"),
        rule.verdict().alias("verdict"),
        deployment.settings.metric_rule.passes().alias("counted_in_metrics"),
    )


def start_quarantine(deployment: Deployment) -> StreamingQuery:
    """Append each message rejected by the raw rule to the quarantine table, with its payload and failing fields."""
    job = deployment.job("quarantine")
    table = deployment.append_table(QUARANTINE)
    return job.start(
        build_quarantine_rows(deployment, job.messages),
        lambda df, batch: table.append(df, batch.label),
        table,
    )


def start_reject_counts(deployment: Deployment) -> StreamingQuery:
    """Record the number of valid, invalid and undecided messages per batch and rule."""
    job = deployment.job(REJECT_COUNTS_JOB)
    rules = (deployment.settings.raw_rule, deployment.settings.metric_rule)
    verdict_log = VerdictLog(deployment, REJECT_COUNTS_JOB)

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        count_aggs = [
            struct(
                *(
                    count_if(col(rule.name) == verdict).alias(verdict)
                    for verdict in VERDICTS
                )
            ).alias(rule.name)
            for rule in rules
        ]
        return verdict_log.record(
            batch, batch_df.agg(*count_aggs).first().asDict(recursive=True)
        )

    events = deployment.settings.raw_rule.read(
        job.messages, *deployment.settings.metric_rule.fields
    )
    verdicts = events.select(*(rule.verdict().alias(rule.name) for rule in rules))
    return job.start(verdicts, write_batch, verdict_log.table)


def read_reject_counts(deployment: Deployment) -> DataFrame:
    """Return verdict counts summed over all batches, with one row per rule even if no batch has run."""
    rule_names = deployment.spark.createDataFrame(
        pa.table({"rule_name": [RAW_RULE.name, METRIC_RULE.name]})
    )
    batch_counts = (
        VerdictLog(deployment, REJECT_COUNTS_JOB)
        .read()
        .unionByName(rule_names, allowMissingColumns=True)
    )
    return batch_counts.groupBy("rule_name").agg(*sum_verdict_counts())


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's rejected messages and return them with the fields that failed validation."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_quarantine)
    return (
        deployment.append_table(QUARANTINE)
        .read()
        .select(*MESSAGE_ID, *_DIAGNOSTIC_COLUMNS)
    )


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's valid, invalid and undecided messages under both the raw and metric rules."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_reject_counts)
    return read_reject_counts(deployment)


QUARANTINE_SQL = f"""
SELECT partition_no, log_offset, event_id, faults, raw_verdict AS verdict,
       metric_verdict = 'valid' AS counted_in_metrics
FROM ({VALIDATED_MESSAGES_SQL}) WHERE faults <> ''
"""

REJECT_COUNTS_SQL = f"""
WITH judged AS ({VALIDATED_MESSAGES_SQL}), verdicts AS (
    SELECT 'raw' AS rule_name, raw_verdict AS verdict FROM judged
    UNION ALL SELECT 'metric', metric_verdict FROM judged
    UNION ALL VALUES ('raw', NULL), ('metric', NULL)
)
SELECT rule_name, count(verdict) AS messages, count(*) FILTER (verdict = 'valid') AS valid_rows,
       count(*) FILTER (verdict = 'invalid') AS invalid_rows, count(*) FILTER (verdict = 'undecided') AS undecided_rows
FROM verdicts GROUP BY rule_name
"""
