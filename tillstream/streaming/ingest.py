"""The two core jobs: one upserts valid events by event id, the other maintains running totals per traffic source.

Each job reads and parses the topic once. Its valid output and invalid message count come from the same
pass and share a checkpoint, so they stay consistent.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.parsing import parse_events, select_typed_fields
from tillstream.operators.rules import VALIDATED_MESSAGES_SQL, VALID, VERDICTS
from tillstream.operators.totals import add_totals, count_and_revenue_aggs
from tillstream.schema import ARRIVAL_ORDER, EVENT_FIELDS, TOTALS_FIELDS
from tillstream.sources.datasets import (
    STORED_EVENTS,
    STORED_EVENTS_SQL,
    STORED_METRICS,
    load,
)
from tillstream.sources.scratch import cached
from tillstream.sources.tables import VERSION
from tillstream.streaming.baseline import Baseline
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.runner import Batch, StateSize
from tillstream.streaming.verdicts import VerdictLog, count_by_verdict

EVENTS_JOB = "events"
METRICS_JOB = "metrics"

FIRST_START = datetime(2025, 3, 24, tzinfo=UTC)


def start_events_job(deployment: Deployment) -> StreamingQuery:
    """Upsert the events that pass the raw rule into the events table.

    The table deduplicates each id by arrival order, keeping the latest valid message regardless of batch
    boundaries or retries. Only the first batch needs a shuffle.
    """
    job = deployment.job(EVENTS_JOB)
    rule = deployment.settings.raw_rule
    table = deployment.store_table(STORED_EVENTS)
    verdict_log = VerdictLog(deployment, EVENTS_JOB)

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        counts = Observation()
        table.upsert(
            select_typed_fields(
                rule.valid(batch_df.observe(counts, *count_by_verdict(rule))),
                *ARRIVAL_ORDER,
            )
        )
        verdict_log.record(batch, {rule.name: counts.get})
        return counts.get[VALID]

    events = parse_events(job.messages).select(
        *ARRIVAL_ORDER, *EVENT_FIELDS, "price_value"
    )
    return job.start(events, write_batch, verdict_log.table, target=table)


def start_metrics_job(
    deployment: Deployment, output_mode: str = "update"
) -> StreamingQuery:
    """Maintain per-source count and revenue in the totals table for the events that pass the metric rule.

    The totals are held in streaming state and never expire. Each batch upserts the sources that changed, or
    all of them with `output_mode="complete"`. Rows with a null source hold the running count of each verdict.
    Baseline totals from repairs are added at write time.
    """
    baseline = Baseline.current(deployment)
    job = deployment.job(METRICS_JOB, baseline.until, baseline.named(METRICS_JOB))
    rule = deployment.settings.metric_rule
    table = deployment.store_table(STORED_METRICS)
    verdict_log = VerdictLog(deployment, METRICS_JOB)
    recorded = dict(verdict_log.recorded(job.stream_id))
    is_counter = col("source").isNull()
    counters = [
        F.max(when(is_counter & (col("verdict") == v), col("event_count"))).alias(v)
        for v in VERDICTS
    ]

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        observation = Observation()
        updates = batch_df.observe(observation, *counters).where(~is_counter)
        if baseline.table.is_new():
            n_written = table.upsert(updates)
        else:
            # Count first to force full evaluation of the batch; a join may short-circuit if one side is empty.
            with cached(updates):
                n_written = (
                    table.upsert(add_totals(updates, baseline.table.read()))
                    if updates.count()
                    else 0
                )
        cumulative = {
            verdict: observation.get[verdict] or recorded[verdict]
            for verdict in VERDICTS
        }
        verdict_log.record(
            batch, {rule.name: {v: cumulative[v] - recorded[v] for v in VERDICTS}}
        )
        recorded.update(cumulative)
        return n_written

    validated = rule.read(job.messages).select(
        rule.verdict().alias("verdict"),
        when(rule.passes(), col("source")).alias("source"),
        "price_value",
    )
    totals = validated.groupingSets(
        [["verdict", "source"], ["verdict"]], "verdict", "source"
    ).agg(*count_and_revenue_aggs())
    return job.start(
        totals,
        write_batch,
        verdict_log.table,
        StateSize.SMALL,
        output_mode,
        target=table,
    )


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty events table and return the latest valid event for each id."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_events_job)
    return deployment.keyed_table(STORED_EVENTS).read()


def ingest_source_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty totals table and return the event count and revenue per source."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_metrics_job)
    return deployment.keyed_table(STORED_METRICS).read()


def upsert_into_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the stored events; `origin` labels each row as kept, replaced or inserted."""
    stored_events = load(spark, data_dir, STORED_EVENTS)
    deployment = Deployment.over_dump(spark, data_dir)
    table = deployment.keyed_table(STORED_EVENTS)
    table.replace(stored_events)
    base_version = table.version()
    deployment.run(start_events_job)

    stored_ids = stored_events.select("event_id", lit(True).alias("was_stored"))
    origin = (
        when(col(VERSION) <= base_version, "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        table.read_versioned()
        .join(stored_ids, "event_id", "left")
        .select(*EVENT_FIELDS, origin.alias("origin"))
    )


def source_metrics_from_latest(
    spark: SparkSession, data_dir: str, started_at: datetime = FIRST_START
) -> DataFrame:
    """Run the metrics job without a checkpoint against a copy of the stored totals and return the result.

    The job starts from the latest offsets as of `started_at` with empty state, so the totals of any source
    with new events are overwritten rather than incremented. `written` flags those rows.
    """
    deployment = Deployment.over_dump(spark, data_dir, start=started_at)
    table = deployment.keyed_table(STORED_METRICS)
    table.replace(load(spark, data_dir, STORED_METRICS))
    base_version = table.version()
    deployment.run(start_metrics_job)
    return table.read_versioned().select(
        *TOTALS_FIELDS, (col(VERSION) > base_version).alias("written")
    )


LAST_VALID_EVENTS_SQL = f"""
SELECT event_id, user_id, event_type, product_id, price_value AS price, event_instant AS event_time, source
FROM ({VALIDATED_MESSAGES_SQL}) WHERE raw_holds
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC, partition_no DESC, log_offset DESC) = 1
"""

UPSERTED_STORE_SQL = f"""
WITH sent AS ({LAST_VALID_EVENTS_SQL}), held AS ({STORED_EVENTS_SQL})
SELECT *, if(event_id IN (SELECT event_id FROM held), 'replaced', 'inserted') AS origin FROM sent
UNION ALL
SELECT *, 'kept' FROM held ANTI JOIN sent USING (event_id)
"""

TOTALS_FROM_LATEST_SQL = f"""
WITH fresh AS (
    SELECT source, count(*) AS event_count, sum(price_value) AS total_revenue
    FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds AND arrived_at >= TIMESTAMP '2025-03-24' GROUP BY source
)
SELECT *, true AS written FROM fresh
UNION ALL
SELECT source, event_count, total_revenue, false FROM stored_metrics ANTI JOIN fresh USING (source)
"""
