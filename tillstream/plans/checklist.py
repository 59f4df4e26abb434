"""Pipeline health checks, each with a pass/fail status that a scheduler can act on.

Each check compares a metric with a threshold. HealthThresholds lists the queries for diagnosing each failure.
"""

from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    greatest,
    lit,
    max_by,
    try_divide,
    when,
)

from tillstream.functions.clock import seconds_between
from tillstream.operators.rules import (
    INVALID,
    VALIDATED_MESSAGES_SQL,
    RAW_RULE,
    UNDECIDED,
    ValidationRule,
)
from tillstream.plans.job_logs import (
    FAILED,
    FILE,
    PARSED_LINES_SQL,
    WROTE,
    parse_entries,
)
from tillstream.plans.reconciliation import (
    RECONCILED_TOTALS_SQL,
    STORE_BACKLOG_SQL,
    compare_with_store,
    reconcile_totals,
)
from tillstream.sources.datasets import (
    JOB_LOG_LINES,
    STORED_EVENTS,
    STORED_METRICS,
    table_exists,
    load,
    load_messages,
)

PASS, FAIL = "pass", "fail"


@dataclass(frozen=True)
class HealthThresholds:
    """Maximum healthy value for each metric. Diagnostic queries are listed in parentheses.

    invalid_share: fraction of topic messages that are invalid (quality_by_rule, producer_error_rates).
    undecided_share: fraction of messages missing only a type, which the jobs silently drop (stream_quarantine).
    store_lag_seconds: age of the oldest valid message not yet stored (store_backlog_audit).
    sources_without_totals: sources with stored events but no metrics row (metrics_reconciliation).
    undercounted_sources: totals below the stored event count, e.g. after a lost checkpoint (metrics_reconciliation).
    unusable_sources: sources with a null, NaN or infinite count or revenue (stored_event_quality).
    surplus_share: overall overcount relative to the stored events, e.g. after a replay (metrics_gap_explained).
    failing_jobs: jobs with no successful write since their last failure (job_failure_recovery).
    silent_seconds: longest time since a job's last log entry, including heartbeats (job_liveness).
    """

    invalid_share: float = 0.2
    undecided_share: float = 0.05
    store_lag_seconds: float = 900
    sources_without_totals: float = 0
    undercounted_sources: float = 0
    unusable_sources: float = 0
    surplus_share: float = 0.25
    failing_jobs: float = 0
    silent_seconds: float = 900


DEFAULT_THRESHOLDS = HealthThresholds()


def _compute_topic_metrics(messages: DataFrame, rule: ValidationRule) -> DataFrame:
    shares = {
        f"{status}_share": try_divide(rule.count(status), count("*"))
        for status in (INVALID, UNDECIDED)
    }
    return rule.read(messages).agg(
        *(share.alias(name) for name, share in shares.items())
    )


def _compute_lag_metric(
    messages: DataFrame, events: DataFrame, rule: ValidationRule, now: Column
) -> DataFrame:
    """Compute store lag from broker timestamps, so producer clock skew can't hide or inflate it."""
    oldest = compare_with_store(messages, events, rule).agg(
        F.min("waiting_since").alias("waiting_since")
    )
    return oldest.select(
        greatest(seconds_between("waiting_since", now), lit(0.0)).alias(
            "store_lag_seconds"
        )
    )


def _compute_store_metrics(events: DataFrame, totals: DataFrame) -> DataFrame:
    status = col("status")
    return reconcile_totals(events, totals).agg(
        count_if(status == "no_metrics").alias("sources_without_totals"),
        count_if(status == "undercounted").alias("undercounted_sources"),
        count_if(status == "unusable").alias("unusable_sources"),
        (
            try_divide(F.sum(col("event_count").cast("double")), F.sum("stored_rows"))
            - 1
        ).alias("surplus_share"),
    )


def _compute_log_metrics(log_lines: DataFrame, now: Column) -> DataFrame:
    outcome_line_id = when(col("kind").isin(WROTE, FAILED), col("line_id"))
    is_failing = max_by(col("kind") == FAILED, outcome_line_id).alias("is_failing")
    jobs = (
        parse_entries(log_lines)
        .groupBy(*FILE)
        .agg(is_failing, F.max("logged_at").alias("last_entry_at"))
    )
    summary = jobs.agg(
        count_if("is_failing").alias("failing_jobs"),
        F.min("last_entry_at").alias("last_entry_at"),
    )
    return summary.select(
        "failing_jobs", seconds_between("last_entry_at", now).alias("silent_seconds")
    )


def check_health(
    messages: DataFrame,
    events: DataFrame,
    totals: DataFrame,
    log_lines: DataFrame | None = None,
    limits: HealthThresholds = DEFAULT_THRESHOLDS,
    rule: ValidationRule = RAW_RULE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row per health check with its observed value, threshold and status.

    Metrics that can't be computed because the topic or store is empty are null and fail their checks.
    Job checks are skipped without `log_lines`. Ages are measured at `as_of`, which defaults to the topic's
    latest arrival time, as appropriate for a topic dump.
    """
    now = lit(as_of) if as_of else messages.select(F.max("arrived_at")).scalar()
    metric_dfs = [
        _compute_topic_metrics(messages, rule),
        _compute_lag_metric(messages, events, rule, now),
        _compute_store_metrics(events, totals),
    ]
    if log_lines is not None:
        metric_dfs.append(_compute_log_metrics(log_lines, now))
    metrics = reduce(
        DataFrame.unionByName,
        (df.unpivot([], None, "check_name", "observed") for df in metric_dfs),
    )
    limit_map = create_map(
        *(
            lit(item)
            for name, limit in asdict(limits).items()
            for item in (name, float(limit))
        )
    )
    checks = metrics.withColumn("at_most", limit_map[col("check_name")])
    return checks.withColumn(
        "status", when(col("observed") <= col("at_most"), PASS).otherwise(FAIL)
    )


def health_checklist(
    spark: SparkSession, data_dir: str, limits: HealthThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run pass/fail health checks on error rates, data freshness, consistency of totals and job status."""
    events, totals = (
        load(spark, data_dir, spec) for spec in (STORED_EVENTS, STORED_METRICS)
    )
    log_lines = (
        load(spark, data_dir, JOB_LOG_LINES)
        if table_exists(spark, data_dir, JOB_LOG_LINES)
        else None
    )
    return check_health(
        load_messages(spark, data_dir), events, totals, log_lines, limits
    )


HEALTH_CHECKS_SQL = f"""
WITH judged AS ({VALIDATED_MESSAGES_SQL}), sources AS ({RECONCILED_TOTALS_SQL}), last_outcomes AS (
    SELECT kind FROM ({PARSED_LINES_SQL}) WHERE logged_at IS NOT NULL AND kind IN ('wrote', 'failed')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY site, job)
), last_arrival AS (SELECT epoch_us(max(arrived_at)) FROM topic_messages), checks(check_name, observed, at_most) AS (
    SELECT 'invalid_share', avg(if(raw_verdict = 'invalid', 1, 0)), CAST(0.2 AS DOUBLE) FROM judged
    UNION ALL SELECT 'undecided_share', avg(if(raw_verdict = 'undecided', 1, 0)), 0.05 FROM judged
    UNION ALL SELECT 'store_lag_seconds', greatest(((FROM last_arrival) - epoch_us(min(waiting_since))) / 1e6, 0), 900
              FROM ({STORE_BACKLOG_SQL})
    UNION ALL SELECT 'silent_seconds', ((FROM last_arrival) - epoch_us(min(last_entry_at))) / 1e6, 900
              FROM (SELECT max(logged_at) AS last_entry_at FROM ({PARSED_LINES_SQL}) GROUP BY site, job)
    UNION ALL SELECT 'sources_without_totals', count(*), 0 FROM sources WHERE status = 'no_metrics'
    UNION ALL SELECT 'undercounted_sources', count(*), 0 FROM sources WHERE status = 'undercounted'
    UNION ALL SELECT 'unusable_sources', count(*), 0 FROM sources WHERE status = 'unusable'
    UNION ALL SELECT 'surplus_share', sum(event_count) / nullif(sum(stored_rows), 0) - 1, 0.25 FROM sources
    UNION ALL SELECT 'failing_jobs', count(*), 0 FROM last_outcomes WHERE kind = 'failed'
)
SELECT *, if(observed <= at_most, 'pass', 'fail') AS status FROM checks
"""
