"""Recovery for a live deployment: rebuild totals or redrive the quarantine, after which its jobs can resume."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillstream.logs import get_job_logger
from tillstream.operators.parsing import (
    parse_messages,
    parse_events,
    select_typed_fields,
)
from tillstream.operators.rules import VALIDATED_MESSAGES_SQL
from tillstream.operators.totals import (
    add_totals,
    count_and_revenue_aggs,
    compute_source_totals,
    fill_null_metrics,
)
from tillstream.schema import ARRIVAL_ORDER
from tillstream.settings import SettingsError
from tillstream.sources.connectors import ConnectorTable
from tillstream.sources.datasets import (
    STORED_EVENTS,
    STORED_METRICS,
    TOPIC_MESSAGES,
    load,
    load_messages,
)
from tillstream.sources.scratch import materialize
from tillstream.sources.tables import TableSpec
from tillstream.streaming.baseline import Baseline
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.ingest import start_events_job, start_metrics_job
from tillstream.streaming.rejects import (
    QUARANTINE,
    build_quarantine_rows,
    start_quarantine,
)

FIRST_START, FIRST_STOP, REPAIR_TIME = (
    datetime(2025, 3, day, tzinfo=UTC) for day in (10, 17, 24)
)

# One row per redrive and source, with the number of recovered events and the resulting totals.
REDRIVES = TableSpec(
    "redrives", {**STORED_METRICS.columns, "recovered_events": "bigint"}
)

log = get_job_logger("recovery")


def repair_totals(deployment: Deployment, cutoff: datetime) -> None:
    """Rebuild the totals from all messages before `cutoff`, and set the stopped metrics job to resume from there.

    The topic or its archive must still retain those messages. Sources with no messages can't be deleted from an
    external store, so their metrics are set to 0. A failed repair can be retried; repeating a completed one is a no-op.
    """
    last_cutoff = Baseline.current(deployment).until
    if last_cutoff == cutoff:
        log.info("the totals were already repaired up to %s", cutoff.isoformat())
        return
    if cutoff > datetime.now(UTC) or (last_cutoff and cutoff < last_cutoff):
        raise SettingsError(
            "A repair must reach beyond the last one, and not into the future."
        )
    baseline = Baseline(deployment, cutoff)
    table = deployment.store_table(STORED_METRICS)
    messages = deployment.topic.read(deployment.spark).where(col("arrived_at") < cutoff)
    n_sources = baseline.table.replace(
        compute_source_totals(messages, deployment.settings.metric_rule)
    )
    if isinstance(table, ConnectorTable):
        stored_sources = table.read().select("source").distinct()
        table.upsert(
            materialize(
                fill_null_metrics(
                    baseline.table.read().join(stored_sources, "source", "full")
                )
            )
        )
    else:
        table.replace(baseline.table.read())
    baseline.make_current()
    log.info(
        "rebuilt %d sources in %s from the topic %s", n_sources, table, deployment.topic
    )


def redrive_quarantine(deployment: Deployment) -> None:
    """Revalidate quarantined messages against the current rules and move those that pass into both tables.

    The events, metrics and quarantine jobs must have been drained under the old rules, and stay stopped until this
    succeeds. A failed redrive can be retried: every step is idempotent, and the quarantine is rewritten last.
    """
    raw_rule = deployment.settings.raw_rule
    metric_rule = deployment.settings.metric_rule
    quarantine = deployment.append_table(QUARANTINE)
    redrives = deployment.append_table(REDRIVES)
    label = f"quarantine_{quarantine.version()}"
    quarantined = quarantine.read().select(
        *TOPIC_MESSAGES.columns, "counted_in_metrics"
    )
    should_count = metric_rule.passes() & ~col("counted_in_metrics")
    recovered = materialize(
        parse_events(quarantined)
        .drop("payload")
        .where(raw_rule.passes() | should_count)
    )
    n_stored, n_counted = recovered.agg(
        count_if(raw_rule.passes()), count_if(should_count)
    ).first()

    if n_counted:
        totals = deployment.store_table(STORED_METRICS)
        deltas = (
            recovered.where(should_count)
            .groupBy("source")
            .agg(*count_and_revenue_aggs())
        )
        redrives.append(
            add_totals(
                deltas.withColumn("recovered_events", col("event_count")), totals.read()
            ),
            label,
        )
        totals.upsert(redrives.read_last_write())
        Baseline.current(deployment).table.accumulate(deltas, label)
    if n_stored:
        _upsert_unless_stale(
            deployment, select_typed_fields(raw_rule.valid(recovered), *ARRIVAL_ORDER)
        )
    if n_stored or n_counted:
        quarantine.replace(
            build_quarantine_rows(deployment, quarantined.drop("counted_in_metrics"))
        )
    log.info(
        "released %d messages from the quarantine and added %d to the totals",
        n_stored,
        n_counted,
    )


def _upsert_unless_stale(deployment: Deployment, events: DataFrame) -> None:
    """An outside store doesn't record when its rows arrived, so there a recovered event never replaces one."""
    table = deployment.store_table(STORED_EVENTS)
    if isinstance(table, ConnectorTable):
        events = materialize(
            events.join(table.read().select("event_id"), "event_id", "left_anti")
        )
    table.upsert(events)


def source_metrics_repair(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = FIRST_START,
    stopped_at: datetime = FIRST_STOP,
    repaired_at: datetime = REPAIR_TIME,
) -> DataFrame:
    """Simulate drift from a lost checkpoint on a copy of the totals, repair them, and resume the metrics job."""
    deployment = Deployment.temporary(spark, start=started_at)
    table = deployment.keyed_table(STORED_METRICS)
    table.replace(load(spark, data_dir, STORED_METRICS))
    messages = load_messages(spark, data_dir)
    arrived_at = col("arrived_at")

    deployment.topic.publish(messages.where(arrived_at < stopped_at))
    deployment.run(start_metrics_job)
    drifted_counts = table.read().select(
        "source", col("event_count").alias("drifted_count")
    )

    deployment.topic.publish(
        messages.where((arrived_at >= stopped_at) & (arrived_at < repaired_at))
    )
    repair_totals(deployment, repaired_at)
    repaired_counts = table.read().select(
        "source", col("event_count").alias("repaired_count")
    )

    deployment.topic.publish(messages.where(arrived_at >= max(stopped_at, repaired_at)))
    deployment.run(start_metrics_job)
    return drifted_counts.join(repaired_counts, "source", "full").join(
        table.read(), "source", "full"
    )


def quarantine_redrive(
    spark: SparkSession, data_dir: str, further_types: Sequence[str] = ("wishlist",)
) -> DataFrame:
    """Stream the topic, allow additional event types, redrive the quarantine, and return recovery counts per source."""
    strict = Deployment.over_dump(spark, data_dir)
    strict.run(start_events_job, start_metrics_job, start_quarantine)
    relaxed = Deployment(
        spark,
        replace(
            strict.settings, event_types=(*strict.settings.event_types, *further_types)
        ),
    )
    redrive_quarantine(relaxed)

    def agg_by_source(df: DataFrame, **aggs: Column) -> DataFrame:
        return df.groupBy("source").agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )

    new_type_count = count_if(col("event_type").isin(*further_types))
    result = relaxed.keyed_table(STORED_METRICS).read()
    for counts in [
        agg_by_source(
            relaxed.append_table(REDRIVES).read(),
            recovered_events=F.sum("recovered_events"),
        ),
        agg_by_source(
            relaxed.keyed_table(STORED_EVENTS).read(),
            stored_rows=count("*"),
            recovered_rows=new_type_count,
        ),
        agg_by_source(
            parse_messages(relaxed.append_table(QUARANTINE).read(), ["source"]),
            still_quarantined=count("*"),
        ),
    ]:
        result = result.join(counts, "source", "left").fillna(0, counts.columns)
    return result


REPAIRED_TOTALS_SQL = f"""
WITH counted AS (
    SELECT source, count(*) AS event_count, sum(price_value) AS total_revenue,
           count(*) FILTER (arrived_at >= TIMESTAMP '2025-03-10' AND arrived_at < TIMESTAMP '2025-03-17') AS streamed,
           count(*) FILTER (arrived_at < TIMESTAMP '2025-03-24') AS repaired
    FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds GROUP BY source
)
SELECT source, coalesce(nullif(streamed, 0), m.event_count) AS drifted_count, nullif(repaired, 0) AS repaired_count,
       c.event_count, c.total_revenue
FROM counted c FULL JOIN stored_metrics m USING (source)
"""

REDRIVEN_TOTALS_SQL = f"""
WITH widened AS (
    SELECT *, event_type = 'wishlist' AS is_further,
           coalesce(metric_holds OR (is_further AND event_id IS NOT NULL AND source IS NOT NULL
                                     AND price_value IS NOT NULL), false) AS counts,
           counts AND user_id IS NOT NULL AND event_time IS NOT NULL AS passes
    FROM ({VALIDATED_MESSAGES_SQL})
), ranked AS (
    SELECT *, passes AND row_number() OVER (
        PARTITION BY event_id, passes ORDER BY arrived_at DESC, partition_no DESC, log_offset DESC) = 1 AS is_stored
    FROM widened
)
SELECT source, count(*) FILTER (counts) AS event_count, sum(price_value) FILTER (counts) AS total_revenue,
       count(*) FILTER (counts AND is_further) AS recovered_events, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (is_stored AND is_further) AS recovered_rows, count(*) FILTER (NOT passes) AS still_quarantined
FROM ranked GROUP BY source HAVING event_count > 0
"""
