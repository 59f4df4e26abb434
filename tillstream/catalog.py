"""Registry of queries by name, used by the CLI.

Each query is a function that takes a SparkSession and a data directory. Queries that can be expressed in SQL also
have an equivalent DuckDB statement, which the tests use as a reference to verify their results.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstream.models import (
    forecast,
    missing_source,
    propensity,
    recommendations,
    segments,
)
from tillstream.operators import totals
from tillstream.plans import (
    backfill,
    checklist,
    estimates,
    expectations,
    export,
    health,
    job_logs,
    job_outages,
    journeys,
    networks,
    quality,
    reconciliation,
    repair,
    report,
    reporting_table,
    revenue,
    validation,
    warehouse,
)
from tillstream.streaming import (
    activity,
    archive,
    audience,
    carts,
    drills,
    flow,
    ingest,
    latency,
    lateness,
    preview,
    recovery,
    rejects,
    replay,
    resends,
    windows,
)


class Query(NamedTuple):
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[..., DataFrame]
    sql: str | None = None

    @property
    def summary(self) -> str:
        return self.run.__doc__.splitlines()[0]


_QUERIES = [
    Query(preview.topic_tail),
    Query(preview.typed_event_preview, preview.TYPED_EVENTS_SQL),
    Query(ingest.ingest_events, ingest.LAST_VALID_EVENTS_SQL),
    Query(ingest.ingest_source_metrics, totals.SOURCE_TOTALS_SQL),
    Query(ingest.upsert_into_event_store, ingest.UPSERTED_STORE_SQL),
    Query(ingest.source_metrics_from_latest, ingest.TOTALS_FROM_LATEST_SQL),
    Query(drills.ingest_events_restart, drills.EVENTS_RESTART_SQL),
    Query(drills.source_metrics_restart, drills.TOTALS_RESTART_SQL),
    Query(replay.clean_reset_replay, replay.REPLAYED_TOTALS_SQL),
    Query(flow.topic_to_warehouse, flow.WAREHOUSE_BY_SOURCE_SQL),
    Query(recovery.source_metrics_repair, recovery.REPAIRED_TOTALS_SQL),
    Query(recovery.quarantine_redrive, recovery.REDRIVEN_TOTALS_SQL),
    Query(archive.topic_archive),
    Query(rejects.stream_quarantine, rejects.QUARANTINE_SQL),
    Query(rejects.stream_reject_counts, rejects.REJECT_COUNTS_SQL),
    Query(resends.stream_deduped_metrics, resends.DEDUPED_TOTALS_SQL),
    Query(resends.stream_corrected_metrics, resends.CORRECTED_TOTALS_SQL),
    Query(windows.stream_hourly_metrics, windows.HOURLY_TOTALS_SQL),
    Query(windows.stream_error_alerts, windows.ERROR_WINDOWS_SQL),
    Query(lateness.stream_late_events, lateness.LATE_EVENTS_SQL),
    Query(activity.stream_user_sessions, activity.USER_SESSIONS_SQL),
    Query(activity.stream_source_silences, activity.SOURCE_GAPS_SQL),
    Query(carts.stream_cart_purchases, carts.CART_PURCHASES_SQL),
    Query(carts.stream_open_carts, carts.OPEN_CARTS_SQL),
    Query(audience.stream_returning_users, audience.AUDIENCE_TOTALS_SQL),
    Query(audience.approx_source_reach),
    Query(latency.batch_latency),
    Query(backfill.source_metrics, totals.SOURCE_TOTALS_SQL),
    Query(backfill.source_metrics_backfill, backfill.REBUILT_TOTALS_SQL),
    Query(validation.parse_topic_messages, validation.MESSAGE_FIELDS_SQL),
    Query(validation.validate_replay_events, validation.REPLAY_VERDICTS_SQL),
    Query(validation.valid_raw_events, validation.VALID_RAW_EVENTS_SQL),
    Query(validation.invalid_raw_events, validation.INVALID_RAW_EVENTS_SQL),
    Query(validation.valid_metric_events, validation.VALID_METRIC_EVENTS_SQL),
    Query(validation.invalid_metric_events, validation.INVALID_METRIC_EVENTS_SQL),
    Query(export.export_events),
    Query(export.export_source_metrics),
    Query(export.warehouse_refused_rows, export.REFUSED_ROWS_SQL),
    Query(report.dashboard_report, report.SUMMARY_SQL),
    Query(report.source_chart_series, report.CHART_SERIES_SQL),
    Query(report.source_options, report.FILTER_CHOICES_SQL),
    Query(report.report_events_for_source, report.SELECTED_EVENTS_SQL),
    Query(report.coerce_event_text, report.COERCED_EVENTS_SQL),
    Query(report.coerce_metrics_dump, report.COERCED_TOTALS_SQL),
    Query(expectations.validation_snapshot, expectations.STORE_CHECKS_SQL),
    Query(expectations.replay_validation, expectations.CHECKED_TOTALS_SQL),
    Query(quality.quality_by_rule, quality.QUALITY_BY_RULE_SQL),
    Query(quality.offending_values, quality.OFFENDING_VALUES_SQL),
    Query(quality.payload_key_drift, quality.PAYLOAD_KEYS_SQL),
    Query(quality.producer_error_rates, quality.SENDER_REFUSALS_SQL),
    Query(quality.reject_sample),
    Query(repair.mended_rejects, repair.REPAIRED_EVENTS_SQL),
    Query(quality.stored_event_quality, quality.STORED_EVENT_QUALITY_SQL),
    Query(quality.source_spelling_variants, quality.SPELLING_VARIANTS_SQL),
    Query(quality.price_outliers, quality.PRICE_OUTLIERS_SQL),
    Query(checklist.health_checklist, checklist.HEALTH_CHECKS_SQL),
    Query(health.hourly_volume_and_errors, health.HOURLY_VOLUME_SQL),
    Query(health.source_freshness, health.SOURCE_FRESHNESS_SQL),
    Query(health.partition_health, health.PARTITION_HEALTH_SQL),
    Query(reconciliation.metrics_reconciliation, reconciliation.RECONCILED_TOTALS_SQL),
    Query(reconciliation.metrics_gap_explained, reconciliation.METRICS_GAP_SQL),
    Query(reconciliation.store_backlog_audit, reconciliation.STORE_BACKLOG_SQL),
    Query(reconciliation.corrected_resends, reconciliation.CORRECTED_RESENDS_SQL),
    Query(reconciliation.resent_event_audit, reconciliation.RESENT_EVENTS_SQL),
    Query(job_logs.parse_job_logs, job_logs.LOG_ENTRIES_SQL),
    Query(job_logs.batch_volume_trend, job_logs.BATCH_VOLUME_TREND_SQL),
    Query(job_logs.job_run_history, job_logs.JOB_RUNS_SQL),
    Query(job_logs.job_alerts, job_logs.JOB_ALERTS_SQL),
    Query(job_outages.job_failure_recovery, job_outages.FAILURE_INCIDENTS_SQL),
    Query(job_outages.job_liveness, job_outages.JOB_LIVENESS_SQL),
    Query(warehouse.warehouse_latest_events, warehouse.LATEST_EVENTS_SQL),
    Query(warehouse.warehouse_merge_export, warehouse.MERGE_DIFFERENCES_SQL),
    Query(warehouse.warehouse_load_audit, warehouse.EXPORT_RUNS_SQL),
    Query(warehouse.warehouse_event_history, warehouse.EVENT_VERSIONS_SQL),
    Query(warehouse.metrics_snapshot_changes, warehouse.SNAPSHOT_CHANGES_SQL),
    Query(warehouse.warehouse_totals_lag, warehouse.TOTALS_LAG_SQL),
    Query(reporting_table.reporting_table_refresh, reporting_table.REFRESHED_DAYS_SQL),
    Query(revenue.source_type_rollup, revenue.SOURCE_TYPE_ROLLUP_SQL),
    Query(revenue.daily_source_revenue, revenue.DAILY_REVENUE_SQL),
    Query(revenue.top_products_per_source, revenue.TOP_PRODUCTS_SQL),
    Query(revenue.revenue_attribution, revenue.ATTRIBUTED_REVENUE_SQL),
    Query(revenue.products_bought_together, revenue.PRODUCT_PAIRS_SQL),
    Query(journeys.source_funnel, journeys.SOURCE_FUNNEL_SQL),
    Query(journeys.source_session_stats, journeys.SESSION_STATS_SQL),
    Query(journeys.abandoned_carts, journeys.ABANDONED_CARTS_SQL),
    Query(journeys.source_retention, journeys.SOURCE_RETENTION_SQL),
    Query(estimates.approx_delay_quantiles),
    Query(estimates.heavy_hitters),
    Query(estimates.approx_rolling_users),
    Query(estimates.approx_audience_overlap),
    Query(estimates.already_stored_filter),
    Query(networks.source_conversion_chain),
    Query(networks.product_browse_rank),
    Query(networks.identity_clusters),
    Query(propensity.purchase_propensity),
    Query(segments.user_segments),
    Query(recommendations.product_recommendations),
    Query(forecast.hourly_volume_forecast),
    Query(forecast.volume_incidents),
    Query(missing_source.infer_missing_source),
]

QUERIES = {query.run.__name__: query for query in _QUERIES}
