"""Restart drills: stop and resume the core jobs on a dump to verify checkpoint recovery."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillstream.operators.rules import VALIDATED_MESSAGES_SQL
from tillstream.sources.datasets import STORED_EVENTS, STORED_METRICS, load_messages
from tillstream.streaming.deployment import Deployment, JobStarter
from tillstream.streaming.ingest import EVENTS_JOB, start_events_job, start_metrics_job
from tillstream.streaming.verdicts import VerdictLog, sum_verdict_counts

OUTAGE_START = datetime(2025, 3, 17, tzinfo=UTC)


def run_restart_drill(
    deployment: Deployment, job: JobStarter, messages: DataFrame, stop_at: datetime
) -> Iterator[int]:
    """Run a job three times on the same checkpoint, yielding the run number after each run.

    Messages that arrived before `stop_at` are published for the first run and the rest for the second.
    The third run has no new input.
    """
    is_before_stop = col("arrived_at") < stop_at
    for run_no, input_df in enumerate(
        [messages.where(is_before_stop), messages.where(~is_before_stop), None], start=1
    ):
        if input_df is not None:
            deployment.topic.publish(input_df)
        deployment.run(job)
        yield run_no


def ingest_events_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = OUTAGE_START
) -> DataFrame:
    """Restart the events job twice and return per-run counts, to verify that no messages are lost or reprocessed."""
    deployment = Deployment.temporary(spark)
    verdict_log = VerdictLog(deployment, EVENTS_JOB)
    run_summaries = []
    previous_log = verdict_log.read()
    for run_no in run_restart_drill(
        deployment, start_events_job, load_messages(spark, data_dir), stop_at
    ):
        current_log = verdict_log.read()
        counts = current_log.join(previous_log, "batch_id", "left_anti").agg(
            *sum_verdict_counts()
        )
        row_count = (
            deployment.keyed_table(STORED_EVENTS).read().select(count("*")).scalar()
        )
        run_summaries.append(
            counts.select(
                lit(run_no).alias("run_no"),
                col("messages").alias("messages_read"),
                "valid_rows",
                "invalid_rows",
                row_count.alias("table_rows"),
            )
        )
        previous_log = current_log
    return reduce(DataFrame.unionByName, run_summaries)


def source_metrics_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = OUTAGE_START
) -> DataFrame:
    """Restart the metrics job twice and return each source's totals after the first and last runs."""
    deployment = Deployment.temporary(spark)
    runs = run_restart_drill(
        deployment, start_metrics_job, load_messages(spark, data_dir), stop_at
    )
    totals_at_stop, _, final_totals = [
        deployment.keyed_table(STORED_METRICS).read() for _ in runs
    ]
    return totals_at_stop.toDF("source", "count_at_stop", "revenue_at_stop").join(
        final_totals, "source", "right"
    )


EVENTS_RESTART_SQL = f"""
WITH judged AS (SELECT *, if(arrived_at < TIMESTAMP '2025-03-17', 1, 2) AS read_in FROM ({VALIDATED_MESSAGES_SQL}))
SELECT run_no, count(*) FILTER (read_in = run_no) AS messages_read,
       count(*) FILTER (read_in = run_no AND raw_holds) AS valid_rows,
       count(*) FILTER (read_in = run_no AND NOT raw_holds) AS invalid_rows,
       count(DISTINCT event_id) FILTER (raw_holds) AS table_rows
FROM (VALUES (1), (2), (3)) runs(run_no) LEFT JOIN judged ON read_in <= run_no GROUP BY run_no
"""

TOTALS_RESTART_SQL = f"""
SELECT source, nullif(count(*) FILTER (arrived_at < TIMESTAMP '2025-03-17'), 0) AS count_at_stop,
       sum(price_value) FILTER (arrived_at < TIMESTAMP '2025-03-17') AS revenue_at_stop,
       count(*) AS event_count, sum(price_value) AS total_revenue
FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds GROUP BY source
"""
