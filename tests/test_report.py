import math

import pytest

from tests.building import BASE_MONDAY, make_event, make_df, make_stored_event
from tests.comparing import assert_rows_equal
from tillstream.operators.coercion import coerce_events, coerce_totals
from tillstream.plans import report
from tillstream.plans.expectations import Expectation, SourceTotal, check_store
from tillstream.sources.connectors import Connector, ConnectorTable
from tillstream.sources.datasets import (
    METRICS_DUMP,
    REPLAY_EVENTS,
    STORED_EVENTS,
    STORED_METRICS,
)
from tillstream.sources.tables import TableUnavailable


@pytest.fixture
def events(spark):
    return make_df(
        spark,
        STORED_EVENTS,
        [
            make_stored_event("a"),
            make_stored_event("b", source=None),
            make_stored_event("c", source="mobile"),
        ],
    )


@pytest.fixture
def text_totals(spark):
    return make_df(
        spark, METRICS_DUMP, [("web", " 2 ", "39.98"), ("mobile", "1.0", "5.95e1")]
    )


def test_accepts_string_typed_totals(events, text_totals):
    assert_rows_equal(
        report.build_summary(events, text_totals),
        [(3, 2, 0, 0, "ok", 3, 99.48, "$99.48", 2)],
    )
    assert_rows_equal(
        check_store(events, text_totals).select("status"), [("match",)] * 4
    )


def test_unparseable_metrics_default_to_zero(spark, events):
    totals_df = make_df(
        spark,
        METRICS_DUMP,
        [("web", "many", "NaN"), (None, "4", "$1"), ("", None, "2")],
    )
    assert_rows_equal(
        report.build_summary(events, totals_df),
        [(3, 3, 0, 1, "mismatch", 4, 2.0, "$2.00", 2)],
    )


def test_metric_defaults_to_zero_when_column_is_missing(spark, events):
    assert_rows_equal(
        report.build_summary(events, spark.range(2)),
        [(3, 2, 0, 0, "ok", 0, 0.0, "$0.00", 0)],
    )


def test_chart_is_skipped_with_warning_when_columns_are_missing(text_totals, job_log):
    series_df = report.build_chart_series(text_totals.drop("total_revenue"))
    assert_rows_equal(
        series_df, [("event_count", "web", 2.0), ("event_count", "mobile", 1.0)]
    )
    assert "total_revenue chart is left out" in job_log.text
    assert_rows_equal(report.build_chart_series(text_totals.drop("source")), [])


def test_source_checks_are_skipped_when_columns_are_missing(events, text_totals):
    checks_df = check_store(events, text_totals.drop("event_count"))
    assert_rows_equal(checks_df.select("check_name"), [("raw_rows",), ("metric_rows",)])


def test_expected_values_are_configurable(spark, events):
    stored_totals = [
        ("noise", 1, 1.000001),
        ("cent", 1, 1.01),
        ("nan", 1, math.nan),
        ("uncounted", None, 1.0),
    ]
    statuses = {
        "noise": "match",
        "cent": "mismatch",
        "nan": "mismatch",
        "uncounted": "mismatch",
        "Noise": "missing",
    }
    expected = Expectation(3, 9, dict.fromkeys(statuses, SourceTotal(1, 1.0)))
    checks_df = check_store(
        events, make_df(spark, STORED_METRICS, stored_totals), expected
    ).select("check_name", "status")
    assert_rows_equal(
        checks_df,
        [("raw_rows", "match"), ("metric_rows", "mismatch"), *statuses.items()],
    )


@pytest.mark.parametrize(
    ("selection", "shown"), [("All", 3), ("mobile", 1), ("MOBILE", 0)]
)
def test_filters_events_by_source(events, selection, shown):
    assert report.filter_events_by_source(events, selection).count() == shown


def test_source_filter_is_skipped_when_column_is_missing(events):
    assert report.filter_events_by_source(events.drop("source"), "mobile").count() == 3
    assert_rows_equal(report.build_filter_choices(events.drop("source")), [(0, "All")])


def test_coerces_only_existing_columns(spark, text_totals):
    raw_events_df = make_df(spark, REPLAY_EVENTS, [make_event()])
    assert_rows_equal(
        coerce_events(raw_events_df.select("event_id", "price")), [("e1", 10.0)]
    )
    assert_rows_equal(
        coerce_events(raw_events_df.select("event_time")), [(BASE_MONDAY,)]
    )
    assert_rows_equal(
        coerce_totals(text_totals.select("source")), [("web",), ("mobile",)]
    )


def test_read_errors_include_table_name(spark, tmp_path):
    with pytest.raises(TableUnavailable, match="no table stored_events"):
        report.dashboard_report(spark, str(tmp_path))
    (tmp_path / "stored_events.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    with pytest.raises(TableUnavailable, match="stored_events .* can't be read"):
        report.dashboard_report(spark, str(tmp_path))
    with pytest.raises(
        TableUnavailable,
        match="stored_metrics can't be read from its store: .*no-such-store",
    ):
        ConnectorTable(spark, Connector("no-such-store"), STORED_METRICS).read()
