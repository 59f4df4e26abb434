"""Dashboard report for the store: health status, summary metrics, chart series and the event list.

Input schemas are not enforced. Numeric columns may be strings and columns may be missing; the report shows
whatever data is available.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, try_sum, when

from tillstream.functions.numbers import null_to_zero
from tillstream.functions.text import NUMBER_SQL, money_text
from tillstream.logs import get_job_logger
from tillstream.operators.coercion import (
    coerce_events,
    coerce_totals,
    replace_nan_with_null,
)
from tillstream.operators.ordered import SUM, annotate, agg_cumulative
from tillstream.operators.rules import VALIDATED_REPLAY_SQL
from tillstream.plans.expectations import STANDARD_REPLAY, Expectation, check_store
from tillstream.sources.datasets import (
    METRICS_DUMP,
    REPLAY_EVENTS,
    STORED_EVENTS,
    STORED_EVENTS_SQL,
    STORED_METRICS,
    load_with_inferred_schema,
)
from tillstream.sources.scratch import materialize

ALL_SOURCES = "All"
CHARTS = ("event_count", "total_revenue")

log = get_job_logger("report")


def build_summary(
    events: DataFrame, totals: DataFrame, expected: Expectation = STANDARD_REPLAY
) -> DataFrame:
    """Build a one-row summary: actual vs. expected row counts, status, total events, revenue and source count."""
    totals = replace_nan_with_null(coerce_totals(totals))

    def column_or_null(name: str) -> Column:
        return col(name) if name in totals.columns else lit(None).cast("double")

    raw_delta = col("raw_rows") - expected.raw_rows
    metric_delta = col("metric_rows") - expected.metric_rows
    status = (
        when((raw_delta == 0) & (metric_delta == 0), "ok")
        .when((col("raw_rows") > 0) | (col("metric_rows") > 0), "mismatch")
        .otherwise("no_output")
    )
    summary = totals.agg(
        count("*").alias("metric_rows"),
        null_to_zero(try_sum(null_to_zero(column_or_null("event_count"))))
        .try_cast("bigint")
        .alias("total_events"),
        null_to_zero(F.sum(column_or_null("total_revenue").cast("double"))).alias(
            "total_revenue"
        ),
        count_distinct(column_or_null("source")).alias("sources"),
    )
    return summary.withColumn("raw_rows", events.select(count("*")).scalar()).select(
        "raw_rows",
        "metric_rows",
        raw_delta.alias("raw_delta"),
        metric_delta.alias("metric_delta"),
        status.alias("status"),
        "total_events",
        "total_revenue",
        money_text(col("total_revenue")).alias("revenue_text"),
        "sources",
    )


def build_chart_series(totals: DataFrame) -> DataFrame:
    """Unpivot totals into (chart, source, amount) rows. Charts missing a column are skipped with a warning."""
    charts = [chart for chart in CHARTS if {"source", chart} <= set(totals.columns)]
    for chart in CHARTS:
        if chart not in charts:
            log.warning(
                "the %s chart is left out because the totals lack a column that it needs",
                chart,
            )
    if not charts:
        return totals.select(
            lit("").alias("chart"), lit("").alias("source"), lit(0.0).alias("amount")
        ).limit(0)
    series = replace_nan_with_null(coerce_totals(totals)).unpivot(
        "source", charts, "chart", "amount"
    )
    return series.select("chart", "source", col("amount").cast("double"))


def build_filter_choices(events: DataFrame) -> DataFrame:
    """Build the source filter options, numbered from 0: "All", then each source in code point order."""
    all_option = events.sparkSession.range(1).select(
        col("id").alias("position"), lit(ALL_SOURCES).alias("label")
    )
    if "source" not in events.columns:
        return all_option
    labels = materialize(
        events.select(col("source").alias("label")).dropna().distinct()
    )
    return all_option.unionByName(
        annotate(labels, [], ["label"], position=agg_cumulative(SUM, lit(1)))
    )


def filter_events_by_source(events: DataFrame, selection: str) -> DataFrame:
    """Filter events to the selected source, unless the selection is "All" or there is no `source` column."""
    if selection == ALL_SOURCES or "source" not in events.columns:
        return events
    return events.where(col("source") == selection)


def get_notices(events: DataFrame, totals: DataFrame) -> list[str]:
    """Return notices explaining why parts of the report are empty or can't be filtered."""
    conditions = {
        "There are no events yet.": events.isEmpty(),
        "There are no source metrics yet.": totals.isEmpty(),
        "The events have no source column, so they can't be filtered by source.": "source"
        not in events.columns,
    }
    return [notice for notice, applies in conditions.items() if applies]


def build_sections(
    events: DataFrame,
    totals: DataFrame,
    selection: str = ALL_SOURCES,
    expected: Expectation = STANDARD_REPLAY,
) -> dict[str, DataFrame]:
    """Build all report sections, keyed by title."""
    series = build_chart_series(totals).orderBy(desc("amount"))
    return {
        "Health": build_summary(events, totals, expected),
        "Replay checks": check_store(events, totals, expected),
        "Events by source": series.where(col("chart") == "event_count").drop("chart"),
        "Revenue by source": series.where(col("chart") == "total_revenue").drop(
            "chart"
        ),
        "Totals": coerce_totals(totals),
        "Sources to choose from": build_filter_choices(events).orderBy("position"),
        f"Events ({selection})": filter_events_by_source(
            coerce_events(events), selection
        ),
    }


def dashboard_report(
    spark: SparkSession, data_dir: str, expected: Expectation = STANDARD_REPLAY
) -> DataFrame:
    """Return the report summary: actual vs. expected row counts, a health status and three headline metrics."""
    events, totals = (
        load_with_inferred_schema(spark, data_dir, spec)
        for spec in (STORED_EVENTS, STORED_METRICS)
    )
    return build_summary(events, totals, expected)


def source_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the report's two bar charts: events by source and revenue by source."""
    return build_chart_series(
        load_with_inferred_schema(spark, data_dir, STORED_METRICS)
    )


def source_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the report's source filter."""
    return build_filter_choices(
        load_with_inferred_schema(spark, data_dir, STORED_EVENTS)
    )


def report_events_for_source(
    spark: SparkSession,
    data_dir: str,
    selections: Sequence[str] = ("mobile", ALL_SOURCES),
) -> DataFrame:
    """Return the union of the report's event lists for the given source filter selections."""
    events = coerce_events(load_with_inferred_schema(spark, data_dir, STORED_EVENTS))
    filtered_dfs = (
        filter_events_by_source(events, choice).select(
            lit(choice).alias("selection"), "*"
        )
        for choice in selections
    )
    return reduce(DataFrame.unionByName, filtered_dfs)


def coerce_event_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load string-typed events, casting the price to a number and the event time to a timestamp."""
    return coerce_events(load_with_inferred_schema(spark, data_dir, REPLAY_EVENTS))


def coerce_metrics_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load string-typed totals, casting both metrics to numbers and replacing NaN with null."""
    return replace_nan_with_null(
        coerce_totals(load_with_inferred_schema(spark, data_dir, METRICS_DUMP))
    )


SUMMARY_SQL = """
SELECT (SELECT count(*) FROM stored_events) AS raw_rows, metric_rows,
       (SELECT count(*) FROM stored_events) - 3 AS raw_delta, metric_rows - 2 AS metric_delta,
       CASE WHEN (SELECT count(*) FROM stored_events) = 3 AND metric_rows = 2 THEN 'ok'
            WHEN (SELECT count(*) FROM stored_events) + metric_rows > 0 THEN 'mismatch' ELSE 'no_output' END AS status,
       total_events, total_revenue, printf('$%.2f', total_revenue) AS revenue_text, sources
FROM (SELECT count(*) AS metric_rows, CAST(coalesce(sum(event_count), 0) AS BIGINT) AS total_events,
             coalesce(sum(total_revenue) FILTER (NOT isnan(total_revenue)), 0) AS total_revenue,
             count(DISTINCT source) AS sources
      FROM stored_metrics)
"""

CHART_SERIES_SQL = """
SELECT 'event_count' AS chart, source, CAST(event_count AS DOUBLE) AS amount FROM stored_metrics
UNION ALL
SELECT 'total_revenue', source, if(isnan(total_revenue), NULL, total_revenue) FROM stored_metrics
"""

FILTER_CHOICES_SQL = """
SELECT CAST(0 AS BIGINT) AS position, 'All' AS label
UNION ALL
SELECT row_number() OVER (ORDER BY source), source FROM stored_events WHERE source IS NOT NULL GROUP BY source
"""

SELECTED_EVENTS_SQL = f"""
SELECT 'mobile' AS selection, * FROM ({STORED_EVENTS_SQL}) WHERE source = 'mobile'
UNION ALL
SELECT 'All', * FROM ({STORED_EVENTS_SQL})
"""

COERCED_EVENTS_SQL = f"""
SELECT line_no, event_id, user_id, event_type, product_id, price_value AS price, event_instant AS event_time, source
FROM ({VALIDATED_REPLAY_SQL})
"""

COERCED_TOTALS_SQL = f"""
SELECT source, nullif({NUMBER_SQL.format(text="event_count")}, CAST('NaN' AS DOUBLE)) AS event_count,
       nullif({NUMBER_SQL.format(text="total_revenue")}, CAST('NaN' AS DOUBLE)) AS total_revenue
FROM metrics_dump
"""
