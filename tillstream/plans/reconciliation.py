"""Reconciliation of the topic, the events table and the running totals.

Small discrepancies are expected: the totals use a looser validation rule and count duplicate event IDs, while the
events table keeps one row per ID. These audits distinguish that from real data loss. Audits that compare messages
sharing an ID aggregate by ID first, then join back to only the messages of the few affected IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tillstream.functions.numbers import is_finite, null_to_zero
from tillstream.operators.parsing import select_typed_fields
from tillstream.operators.ranking import get_latest_per_key
from tillstream.operators.rules import (
    VALIDATED_MESSAGES_SQL,
    METRIC_RULE,
    RAW_RULE,
    ValidationRule,
)
from tillstream.operators.skew import lookup_join, prefilter_by_keys
from tillstream.schema import ARRIVAL_ORDER, EVENT_VALUE_FIELDS
from tillstream.sources.datasets import (
    STORED_EVENTS,
    STORED_EVENTS_SQL,
    STORED_METRICS,
    load,
    load_messages,
)
from tillstream.sources.scratch import materialize

REVENUE_TOLERANCE = 0.005


def reconcile_totals(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare recomputed and stored totals for each source in either table, assigning the first matching status."""
    recomputed = (
        events.where(col("source").isNotNull())
        .groupBy("source")
        .agg(count("*").alias("stored_rows"), F.sum("price").alias("stored_revenue"))
    )
    stored_rows = null_to_zero("stored_rows")
    stored_revenue = null_to_zero("stored_revenue")
    event_count = col("event_count")
    status = (
        when(col("has_totals").isNull(), "no_metrics")
        .when(stored_rows == 0, "no_events")
        .when(
            event_count.isNull()
            | ~is_finite(stored_revenue)
            | ~is_finite("total_revenue"),
            "unusable",
        )
        .when(event_count > stored_rows, "overcounted")
        .when(event_count < stored_rows, "undercounted")
        .when(
            F.abs(stored_revenue - col("total_revenue")) > REVENUE_TOLERANCE,
            "revenue_differs",
        )
        .otherwise("agrees")
    )
    return recomputed.join(
        totals.withColumn("has_totals", lit(True)), "source", "full"
    ).select(
        "source",
        stored_rows.alias("stored_rows"),
        stored_revenue.alias("stored_revenue"),
        "event_count",
        "total_revenue",
        status.alias("status"),
    )


def explain_metrics_gap(
    messages: DataFrame,
    raw_rule: ValidationRule = RAW_RULE,
    metric_rule: ValidationRule = METRIC_RULE,
) -> DataFrame:
    """Break down each source's counted messages into raw rule failures, latest per event ID, and overwritten."""
    stored_id = when(raw_rule.passes(), col("event_id")).alias("stored_id")
    metric_events = materialize(
        metric_rule.read_valid(messages, *raw_rule.fields).select(
            "source", stored_id, *ARRIVAL_ORDER
        )
    )
    source_counts = metric_events.groupBy("source").agg(
        count("*").alias("event_count"), count("stored_id").alias("storable")
    )
    latest_events = get_latest_per_key(
        metric_events.where(col("stored_id").isNotNull()), ["stored_id"], ARRIVAL_ORDER
    )
    retained_count = null_to_zero("count")
    return source_counts.join(
        latest_events.groupBy("source").count(), "source", "left"
    ).select(
        "source",
        "event_count",
        (col("event_count") - col("storable")).alias("metric_only"),
        retained_count.alias("kept"),
        (col("storable") - retained_count).alias("overwritten"),
    )


def compare_with_store(
    messages: DataFrame, events: DataFrame, rule: ValidationRule = RAW_RULE
) -> DataFrame:
    """Compare each event ID's latest valid message with the stored event and count the outcomes per source."""
    valid_events = select_typed_fields(
        rule.read_valid(messages, *EVENT_VALUE_FIELDS), *ARRIVAL_ORDER
    )
    stored_events = events.select(
        "event_id", struct(*EVENT_VALUE_FIELDS).alias("stored")
    )
    is_missing = col("stored").isNull()
    is_current = col("stored").eqNullSafe(struct(*EVENT_VALUE_FIELDS))
    return (
        get_latest_per_key(valid_events, ["event_id"], ARRIVAL_ORDER)
        .join(stored_events, "event_id", "left")
        .groupBy("source")
        .agg(
            count_if(is_missing).alias("missing_events"),
            count_if(~is_missing & ~is_current).alias("outdated_events"),
            count_if(is_current).alias("current_events"),
            F.min(when(~is_current, col("arrived_at"))).alias("waiting_since"),
        )
    )


def classify_rejected_events(
    messages: DataFrame, rule: ValidationRule = RAW_RULE
) -> DataFrame:
    """Classify each rejected event ID as corrected by a later message, stored by an earlier one, or lost."""
    rejected_ids = materialize(
        rule.refused(rule.read(messages))
        .where(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            count("*").alias("refusals"), F.min("arrived_at").alias("first_refused_at")
        )
    )
    valid_events = _join_events_to_ids(rule.read_valid(messages), rejected_ids)
    corrected_at = F.min(
        when(col("arrived_at") > col("first_refused_at"), col("arrived_at"))
    )
    outcomes = valid_events.groupBy("event_id").agg(
        corrected_at.alias("corrected_at"), count("*").alias("valid")
    )
    status = when(col("corrected_at").isNotNull(), "corrected").when(
        col("valid") > 0, "already_stored"
    )
    return (
        rejected_ids.join(outcomes, "event_id", "left")
        .withColumn("status", status.otherwise("lost"))
        .drop("valid")
    )


def find_duplicate_event_ids(
    messages: DataFrame, rule: ValidationRule = METRIC_RULE
) -> DataFrame:
    """Return one row per event ID with multiple valid messages. `surplus_revenue` sums all but the first."""
    valid_events = rule.read_valid(messages)
    arrival_order = struct(*ARRIVAL_ORDER)
    id_counts = valid_events.groupBy("event_id").agg(
        count("*").alias("copies"), F.min(arrival_order).alias("first")
    )
    version_columns = ("event_type", "source", "price_value")
    return (
        _join_events_to_ids(
            valid_events,
            materialize(id_counts.where(col("copies") > 1)),
            *version_columns,
        )
        .groupBy("event_id", "copies")
        .agg(
            count_distinct(*version_columns).alias("versions"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.sum(when(arrival_order != col("first"), col("price_value"))).alias(
                "surplus_revenue"
            ),
        )
    )


def _join_events_to_ids(events: DataFrame, ids: DataFrame, *fields: str) -> DataFrame:
    """Inner join `events` to `ids` on `event_id`, salting skewed keys."""
    prefiltered = prefilter_by_keys(
        events.select("event_id", *ARRIVAL_ORDER, *fields), ids.select("event_id")
    )
    return lookup_join(materialize(prefiltered), ids, ["event_id"])


def metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored totals with stored events to find totals that are missing, double-counted or reset."""
    return reconcile_totals(
        load(spark, data_dir, STORED_EVENTS), load(spark, data_dir, STORED_METRICS)
    )


def metrics_gap_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each source's running count into events that are retained, overwritten by a resend, or never stored."""
    return explain_metrics_gap(load_messages(spark, data_dir))


def store_backlog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store's lag behind the topic per source: valid events not yet stored or stored with other values."""
    return compare_with_store(
        load_messages(spark, data_dir), load(spark, data_dir, STORED_EVENTS)
    )


def corrected_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected events were resent in valid form and when, and which are still lost."""
    return classify_rejected_events(load_messages(spark, data_dir))


def resent_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event IDs counted more than once in the running totals, with the revenue added by the duplicates."""
    return find_duplicate_event_ids(load_messages(spark, data_dir))


RECONCILED_TOTALS_SQL = """
WITH recounted AS (
    SELECT source, count(*) AS n, sum(price) AS revenue FROM stored_events WHERE source IS NOT NULL GROUP BY source
)
SELECT source, coalesce(n, 0) AS stored_rows, coalesce(revenue, 0) AS stored_revenue, event_count, total_revenue,
       CASE WHEN m.source IS NULL THEN 'no_metrics' WHEN stored_rows = 0 THEN 'no_events'
            WHEN event_count IS NULL OR total_revenue IS NULL OR NOT isfinite(total_revenue)
                 OR NOT isfinite(stored_revenue) THEN 'unusable'
            WHEN event_count > stored_rows THEN 'overcounted' WHEN event_count < stored_rows THEN 'undercounted'
            WHEN abs(total_revenue - stored_revenue) > 0.005 THEN 'revenue_differs' ELSE 'agrees' END AS status
FROM recounted FULL JOIN stored_metrics m USING (source)
"""

METRICS_GAP_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id, raw_holds ORDER BY arrived_at DESC, partition_no DESC, log_offset DESC) AS recency
    FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds
)
SELECT source, count(*) AS event_count, count(*) FILTER (NOT raw_holds) AS metric_only,
       count(*) FILTER (raw_holds AND recency = 1) AS kept, count(*) FILTER (raw_holds AND recency > 1) AS overwritten
FROM ranked GROUP BY source
"""

STORE_BACKLOG_SQL = f"""
WITH sent AS (
    SELECT * FROM ({VALIDATED_MESSAGES_SQL}) WHERE raw_holds
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC, partition_no DESC, log_offset DESC) = 1
), compared AS (
    SELECT t.source, t.arrived_at,
           CASE WHEN s.event_id IS NULL THEN 'missing'
                WHEN row(t.user_id, t.event_type, t.product_id, t.price_value, t.event_instant, t.source)
                     IS NOT DISTINCT FROM row(s.user_id, s.event_type, s.product_id, s.price, s.event_time, s.source)
                THEN 'current' ELSE 'outdated' END AS state
    FROM sent t LEFT JOIN ({STORED_EVENTS_SQL}) s ON s.event_id = t.event_id
)
SELECT source, count(*) FILTER (state = 'missing') AS missing_events,
       count(*) FILTER (state = 'outdated') AS outdated_events, count(*) FILTER (state = 'current') AS current_events,
       min(arrived_at) FILTER (state <> 'current') AS waiting_since
FROM compared GROUP BY source
"""

CORRECTED_RESENDS_SQL = f"""
WITH judged AS ({VALIDATED_MESSAGES_SQL}), refused AS (
    SELECT event_id, count(*) AS refusals, min(arrived_at) AS first_refused_at
    FROM judged WHERE event_id IS NOT NULL AND raw_verdict <> 'valid' GROUP BY event_id
)
SELECT event_id, refusals, first_refused_at, min(arrived_at) FILTER (arrived_at > first_refused_at) AS corrected_at,
       CASE WHEN corrected_at IS NOT NULL THEN 'corrected'
            WHEN count(arrived_at) > 0 THEN 'already_stored' ELSE 'lost' END AS status
FROM refused LEFT JOIN (SELECT event_id, arrived_at FROM judged WHERE raw_holds) USING (event_id) GROUP BY 1, 2, 3
"""

RESENT_EVENTS_SQL = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT row(event_type, source, price_value)) AS versions,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       sum(price_value) FILTER (copy_no > 1) AS surplus_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, partition_no, log_offset) AS copy_no
      FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds)
GROUP BY event_id HAVING copies > 1
"""
