"""Boundary-case tests for batch queries, using small synthetic datasets and hand-computed expected results."""

from datetime import date
from math import inf, nan

import pytest

from tests.building import (
    at,
    make_event,
    make_log_lines,
    message,
    messages,
    make_stored_event,
    write_table,
)
from tests.comparing import assert_rows_equal
from tillstream.catalog import QUERIES
from tillstream.sources import datasets

CART, BUY = "add_to_cart", "purchase"
TABLES = {
    "topic": datasets.TOPIC_MESSAGES,
    "events": datasets.STORED_EVENTS,
    "totals": datasets.STORED_METRICS,
    "loads": datasets.WAREHOUSE_EVENTS,
    "snapshots": datasets.WAREHOUSE_METRICS,
    "logs": datasets.JOB_LOG_LINES,
}


@pytest.fixture
def query(spark, tmp_path, foreign_session):
    def run_query(name, **tables):
        for table, rows in tables.items():
            write_table(tmp_path, TABLES[table], rows)
        return QUERIES[name].run(spark, str(tmp_path))

    return run_query


def make_stored_events(column_names, *rows):
    """Build stored events with sequential IDs, overriding the defaults for the space-separated column names."""
    return [
        make_stored_event(
            f"e{i:02d}", **dict(zip(column_names.split(), row, strict=True))
        )
        for i, row in enumerate(rows)
    ]


def test_funnel_step_counts_at_or_after_previous_step(query):
    events = make_stored_events(
        "user_id event_type event_time source",
        ("at once", BUY, at(), "mail"),
        ("at once", CART, at(), "mail"),
        ("at once", "view", at(), "web"),
        ("at once", "view", at(), "mail"),
        ("bought first", "view", at(), "web"),
        ("bought first", BUY, at(hours=1), "web"),
        ("bought first", CART, at(hours=2), "web"),
        ("added first", CART, at(microseconds=-1), "web"),
        ("added first", "view", at(), None),
        (None, "view", at(), "web"),
    )
    assert_rows_equal(
        query("source_funnel", events=events),
        [("web", 2, 2, 1, 0.5), (None, 1, 0, 0, 0.0)],
    )


def test_session_is_not_split_by_gap_of_exactly_thirty_minutes(query):
    events = make_stored_events(
        "user_id event_type event_time source",
        ("u", "view", at(), "web"),
        ("u", "view", at(), "mail"),
        ("u", BUY, at(minutes=30), "mail"),
        ("u", "view", at(minutes=60, microseconds=1), None),
        ("", None, at(), "web"),
    )
    assert_rows_equal(
        query("source_session_stats", events=events),
        [("web", 2, 1, 1, 2.0, 900.0), (None, 1, 1, 0, 1.0, 0.0)],
    )


def test_cart_purchased_after_exactly_one_day_is_not_abandoned(query):
    events = make_stored_events(
        "user_id event_type event_time",
        ("in time", CART, at()),
        ("in time", BUY, at(days=1)),
        ("late", CART, at()),
        ("late", BUY, at(days=1, microseconds=1)),
        ("just due", CART, at(days=13)),
        ("just due", BUY, at(days=14, microseconds=1)),
        ("not due", CART, at(days=13, microseconds=1)),
    )
    result_df = query("abandoned_carts", events=events).select(
        "user_id", "bought_later_at"
    )
    assert_rows_equal(
        result_df, [("late", at(days=1, microseconds=1)), ("just due", None)]
    )


def test_retention_weeks_start_at_midnight_on_monday(query):
    sunday = at(microseconds=-1)
    rows = [
        ("a", sunday, None),
        ("a", sunday, "web"),
        ("a", at(), "web"),
        ("a", at(days=6), "web"),
    ]
    events = make_stored_events(
        "user_id event_time source", *rows, ("b", at(days=-7), None), ("c", at(), "web")
    )
    first_week = date(2025, 2, 10)
    second_week = date(2025, 2, 17)
    expected = [
        (None, first_week, 0, 2, 2, 1.0),
        (None, first_week, 1, 1, 2, 0.5),
        ("web", second_week, 0, 1, 1, 1.0),
    ]
    assert_rows_equal(query("source_retention", events=events), expected)


def test_attribution_lookback_is_seven_days_inclusive(query):
    events = make_stored_events(
        "user_id event_type event_time source price",
        ("u", "view", at(days=-7, microseconds=-1), "too early", 1.0),
        ("u", "view", at(days=-7), "first", 1.0),
        ("u", BUY, at(), "own", 8.0),
        ("u", "view", at(), "tied", 1.0),
        ("u", CART, at(), "last", 1.0),
        ("u", BUY, at(), "unpriced", nan),
        ("untouched", BUY, at(), "own", 0.5),
    )
    expected = [
        ("own", 8.5, 0.5, 0.5),
        ("first", 0.0, 8.0, 0.0),
        ("last", 0.0, 0.0, 8.0),
    ]
    assert_rows_equal(query("revenue_attribution", events=events), expected)


def test_trailing_revenue_window_spans_seven_calendar_days(query):
    rows = [
        (at(), 1.0),
        (at(hours=23), 2.0),
        (at(), nan),
        (at(days=6), 10.0),
        (at(days=7), -0.5),
        (at(days=8), inf),
    ]
    events = make_stored_events(
        "event_type event_time price",
        *((BUY, *row) for row in rows),
        ("view", at(), 9.0),
    )
    metrics_by_day = {
        17: (2, 3.0, 3.0, 3.0),
        23: (1, 10.0, 13.0, 13.0),
        24: (1, -0.5, 9.5, 12.5),
    }
    expected = [
        ("web", date(2025, 2, day), *metrics) for day, metrics in metrics_by_day.items()
    ]
    assert_rows_equal(query("daily_source_revenue", events=events), expected)


def test_top_products_ranks_by_rounded_revenue_and_limits_to_five(query):
    rows = [
        ("a", "u", 5.004),
        ("B", "u", 5.0),
        ("c", "u", 9.0),
        ("c", "u", -2.0),
        ("c", None, 1.0),
        ("d", None, 2.0),
    ]
    rows += [("e", "u", 1.0), ("f", "u", 1.0), ("g", "u", nan), (None, "u", 99.0)]
    events = make_stored_events(
        "event_type product_id user_id price", *((BUY, *row) for row in rows)
    )
    expected = [
        (1, "c", 3, 1, 8.0),
        (2, "B", 1, 1, 5.0),
        (3, "a", 1, 1, 5.0),
        (4, "d", 1, 0, 2.0),
        (5, "e", 1, 1, 1.0),
    ]
    assert_rows_equal(
        query("top_products_per_source", events=events).drop("source"), expected
    )


def test_rollup_distinguishes_null_source_from_subtotal(query):
    rows = [
        ("web", "view", "a", 1.0),
        ("web", None, "a", nan),
        (None, "view", None, 2.0),
    ]
    assert_rows_equal(
        query(
            "source_type_rollup",
            events=make_stored_events("source event_type user_id price", *rows),
        ),
        [
            ("source_type", "web", "view", 1, 1, 1.0),
            ("source_type", "web", None, 1, 1, 0.0),
            ("source_type", None, "view", 1, 0, 2.0),
            ("source", "web", None, 2, 1, 1.0),
            ("source", None, None, 1, 0, 2.0),
            ("type", None, "view", 2, 1, 3.0),
            ("type", None, None, 1, 1, 0.0),
            ("total", None, None, 3, 1, 3.0),
        ],
    )


def test_price_exactly_ten_times_lower_median_is_not_outlier(query):
    events = make_stored_events(
        "price", *zip([0.5, 1.0, 10.0, 12.0, 100.0, 100.5, 0.0, -1.0, nan, inf])
    )
    expected = [
        (0.5, "too_low"),
        (100.5, "too_high"),
        (0.0, "not_positive"),
        (-1.0, "not_positive"),
    ]
    assert_rows_equal(
        query("price_outliers", events=events)
        .where("usual_price = 10")
        .select("price", "flaw"),
        expected,
    )


def test_spelling_variants_differ_only_by_spaces_and_ascii_case(query):
    events = make_stored_events(
        "source", *zip(["web", "web", "Web", "Web", " web ", "web\t", "É", "é", None])
    )
    expected = [
        ("web", "web", 2, 5, "Web"),
        ("Web", "web", 2, 5, "Web"),
        (" web ", "web", 1, 5, "Web"),
    ]
    assert_rows_equal(query("source_spelling_variants", events=events), expected)


def test_stored_event_is_counted_for_each_failed_quality_check(query):
    events = [
        make_stored_event("clean", user_id="", price=0.0),
        make_stored_event("minus", price=-1.0, event_type="View"),
    ]
    events += [
        make_stored_event("nan", price=nan),
        make_stored_event("endless", price=-inf),
        {"event_id": "bare"},
    ]
    expected = [("web", 4, 0, 0, 0, 1, 2, 1, 1), (None, 1, 1, 1, 1, 1, 1, 0, 0)]
    assert_rows_equal(query("stored_event_quality", events=events), expected)


def test_unparsable_payload_fails_all_rules_and_is_not_single_rule_failure(query):
    topic = messages(
        make_event(source=""),
        make_event(price="free"),
        make_event(event_type=None, user_id=None),
        "oops",
    )
    failures = {"price": (2, 1), "event_type": (2, 0), "user_id": (2, 0)}
    failures |= dict.fromkeys(["event_id", "event_time", "source"], (1, 0))
    expected = [
        (date(2025, 2, 17), rule, 4, failed, sole_failures, failed / 4)
        for rule, (failed, sole_failures) in failures.items()
    ]
    assert_rows_equal(query("quality_by_rule", topic=topic), expected)


def test_offending_values_include_empty_strings_but_not_nulls(query):
    first_event = make_event(price="", event_type="View")
    second_event = make_event(
        price="", event_type=None, event_time="2025-02-30 10:00:00"
    )
    topic = [
        message(0, first_event),
        message(1, second_event, at(hours=5)),
        message(2, make_event(price="NaN")),
    ]
    assert_rows_equal(
        query("offending_values", topic=topic),
        [
            ("price", "", 2, at(), at(hours=5)),
            ("event_type", "View", 1, at(), at()),
            ("event_time", "2025-02-30 10:00:00", 1, at(hours=5), at(hours=5)),
        ],
    )


def test_producer_error_rates_report_most_common_first_failed_rule(query):
    records = [
        ("a", make_event()),
        ("a", make_event(user_id=None)),
        ("a", make_event(price="x")),
        ("a", make_event()),
        (None, None),
    ]
    topic = [
        message(i, payload, at(hours=i), msg_key=key)
        for i, (key, payload) in enumerate([*records, ("sound", make_event())])
    ]
    expected = [
        ("a", 4, 2, 0.5, "price", at(hours=1), at(hours=2)),
        (None, 1, 1, 1.0, "event_id", *[at(hours=4)] * 2),
    ]
    assert_rows_equal(query("producer_error_rates", topic=topic), expected)


def test_hourly_volume_includes_empty_hours_and_excludes_null_validity_from_errors(
    query,
):
    topic = [
        *messages(make_event(), make_event(), make_event(event_type=None)),
        message(3, None, at(hours=1, microseconds=-1)),
    ]
    topic.append(message(4, make_event(), at(hours=2)))
    expected = [
        (at(), 4, 2, 1, 0.25, None),
        (at(hours=1), 0, 0, 0, None, -2),
        (at(hours=2), 1, 1, 0, 0.0, 1),
    ]
    assert_rows_equal(query("hourly_volume_and_errors", topic=topic), expected)


def test_reconciliation_assigns_first_matching_status_per_source(query):
    totals = [
        ("agrees", 1, 10.004),
        ("revenue_differs", 1, 10.006),
        ("overcounted", 2, 0.0),
        ("undercounted", 0, 10.0),
    ]
    totals += [("unusable", 2, nan), ("no_events", None, nan)]
    events = make_stored_events(
        "source", *zip([*(row[0] for row in totals[:-1]), "no_metrics", None])
    )
    result_df = query("metrics_reconciliation", events=events, totals=totals).select(
        "source", "status"
    )
    assert_rows_equal(
        result_df,
        [(status, status) for status in [*(row[0] for row in totals), "no_metrics"]],
    )


def test_metrics_gap_keeps_latest_message_per_event_id_across_sources(query):
    topic = [
        message(9, make_event()),
        message(0, make_event(source="mail"), partition_no=1),
    ]
    topic += [
        message(10, make_event(user_id=None), at(hours=1)),
        message(11, make_event(price=None, source="none")),
    ]
    assert_rows_equal(
        query("metrics_gap_explained", topic=topic),
        [("web", 2, 1, 0, 1), ("mail", 1, 0, 1, 0)],
    )


def test_stored_event_with_nan_price_or_unparsable_time_is_not_stale(query):
    payloads = [
        make_event("same", price="NaN", event_time="soon"),
        make_event("changed"),
        make_event("new"),
        make_event("changed", price="2"),
    ]
    topic = [message(i, payload, at(hours=i)) for i, payload in enumerate(payloads)]
    events = [
        make_stored_event("same", price=nan, event_time=None),
        make_stored_event("changed"),
        make_stored_event("older"),
    ]
    assert_rows_equal(
        query("store_backlog_audit", topic=topic, events=events),
        [("web", 1, 1, 1, at(hours=2))],
    )


def test_only_strictly_later_valid_message_corrects_rejection(query):
    records = [
        ("fixed", 0, "1"),
        ("fixed", 1, "x"),
        ("fixed", 2, "1"),
        ("fixed", 3, "x"),
        ("fixed", 4, "1"),
    ]
    records += [("tied", 1, "x"), ("tied", 1, "1"), ("lost", 0, "x"), ("sound", 0, "1")]
    topic = [
        message(i, make_event(event_id, price=price), at(hours=hour))
        for i, (event_id, hour, price) in enumerate(records)
    ]
    expected = [
        ("fixed", 2, at(hours=1), at(hours=2), "corrected"),
        ("tied", 1, at(hours=1), None, "already_stored"),
    ]
    assert_rows_equal(
        query("corrected_resends", topic=topic),
        [*expected, ("lost", 1, at(), None, "lost")],
    )


def test_duplicate_revenue_excludes_first_price_per_event_id_even_if_nan(query):
    topic = messages(
        make_event(price="NaN"),
        make_event(price="2"),
        make_event(price="2.0"),
        make_event("once"),
    )
    assert_rows_equal(
        query("resent_event_audit", topic=topic), [("e1", 3, 2, at(), at(), 4.0)]
    )


def test_export_run_is_not_split_by_gap_of_exactly_thirty_minutes(query):
    after_gap = at(minutes=60, microseconds=1)
    rows = [
        ("a", at()),
        ("a", at()),
        ("b", at(minutes=30)),
        ("b", after_gap),
        ("c", after_gap),
        ("a", at(days=1)),
    ]
    expected = [
        (1, at(), at(minutes=30), 3, 2, 2),
        (2, after_gap, after_gap, 2, 2, 1),
        (3, at(days=1), at(days=1), 1, 1, 0),
    ]
    assert_rows_equal(
        query(
            "warehouse_load_audit",
            loads=[
                make_stored_event(event_id, loaded_at=time) for event_id, time in rows
            ],
        ),
        expected,
    )


def test_reverting_to_previous_values_creates_new_version(query):
    loads = [
        make_stored_event("a", price=price, loaded_at=at(days=day))
        for day, price in enumerate([nan, nan, None, None, nan])
    ]
    result_df = query("warehouse_event_history", loads=loads * 2).select(
        "version_no", "price", "valid_from", "valid_to"
    )
    assert_rows_equal(
        result_df,
        [
            (1, nan, at(), at(days=2)),
            (2, None, at(days=2), at(days=4)),
            (3, nan, at(days=4), None),
        ],
    )


def test_snapshot_changes_flag_restart_only_when_event_count_decreases(query):
    metrics = [(5, 50.0), (5, 49.5), (2, 20.0), (3, nan), (4, 40.0)]
    snapshots = [("web", *row, at(days=day)) for day, row in enumerate(metrics)] * 2
    result_df = query("metrics_snapshot_changes", snapshots=snapshots).select(
        "restarted", "events_added", "revenue_added"
    )
    assert_rows_equal(
        result_df,
        [
            (False, 5, 50.0),
            (False, 0, -0.5),
            (True, 2, 20.0),
            (False, 1, None),
            (False, 1, None),
        ],
    )


def test_log_continuation_lines_attach_to_previous_entry_in_same_file(query):
    logs = make_log_lines(
        ("events", None, "before any entry"),
        ("events", at(milliseconds=7), "batch 3 failed: disk full"),
        ("metrics", at(), "Job started"),
        ("events", None, "  at batch 1 wrote 2 rows"),
        ("events", None, ""),
        ("events", at(), "batch 3 rejected 12 rows"),
    )
    assert_rows_equal(
        query("parse_job_logs", logs=logs).drop("site", "log_level"),
        [
            (1, "events", at(milliseconds=7), "failed", 3, None, 2),
            (2, "metrics", at(), "other", None, None, 0),
            (5, "events", at(), "rejected", 3, 12, 0),
        ],
    )


def test_batches_are_compared_across_restarts_and_backward_clock_jumps(query):
    logs = make_log_lines(
        ("events", at(), "batch 4 wrote 10 rows"),
        ("metrics", at(), "batch 4 wrote 1 rows"),
        ("events", at(), "job started"),
        ("events", at(milliseconds=-1500), "batch 4 wrote 7 rows"),
    )
    expected = [
        (0, 4, 10, None, None, False),
        (1, 4, 1, None, None, False),
        (3, 4, 7, -3, -1.5, True),
    ]
    assert_rows_equal(
        query("batch_volume_trend", logs=logs).drop("site", "job"), expected
    )


def test_alerts_require_over_twenty_percent_invalid_two_failures_or_two_hour_stall(
    query,
):
    logs = make_log_lines(
        ("events", at(), "batch 0 wrote 8 rows"),
        ("events", at(), "batch 0 rejected 2 rows"),
        ("events", at(minutes=59), "batch 1 failed: once"),
        ("metrics", at(hours=2, milliseconds=-1), "batch 0 wrote 0 rows"),
        ("events", at(hours=2), "batch 1 wrote 7 rows"),
        ("events", at(hours=2), "batch 1 rejected 2 rows"),
        ("events", at(hours=2), "batch 2 failed: one"),
        ("metrics", at(hours=2), "batch 1 failed: two"),
        ("metrics", at(hours=4), "batch 1 wrote 1 rows"),
    )
    alerts = {"many_invalid": 2, "repeated_failures": 2, "metrics_stalled": 7}
    assert_rows_equal(
        query("job_alerts", logs=logs),
        [("lab", at(hours=2), *alert) for alert in alerts.items()],
    )


def test_incident_spans_restarts_until_successful_batch(query):
    logs = make_log_lines(
        ("events", at(), "job started"),
        ("events", at(seconds=1), "batch 5 failed: write failed:  twice "),
        ("events", at(seconds=2), "job started"),
        ("metrics", at(seconds=2), "batch 9 wrote 1 rows"),
        ("events", at(seconds=3), "batch 5 failed: other"),
        ("events", at(seconds=4.5), "batch 0 wrote 0 rows"),
        ("events", at(seconds=5), "batch 1 failed: "),
    )
    assert_rows_equal(
        query("job_failure_recovery", logs=logs).drop("site", "job"),
        [
            (
                1,
                5,
                at(seconds=1),
                "write failed:  twice ",
                2,
                1,
                at(seconds=4.5),
                0,
                3.5,
            ),
            (6, 1, at(seconds=5), "", 1, 0, None, None, None),
        ],
    )


def test_idle_job_is_alive_for_exactly_one_hour_and_stopped_if_other_job_keeps_writing(
    query, job_log
):
    def get_check_time(hour_offset):
        return at(days=14, hours=hour_offset)

    logs = make_log_lines(
        ("events", get_check_time(-4), "batch 0 failed: tied"),
        ("events", get_check_time(-4), "job is running"),
        ("metrics", get_check_time(-3), "batch 0 wrote 1 rows"),
        ("metrics", get_check_time(-1.5), "batch 1 wrote 1 rows"),
        ("metrics", get_check_time(0), "batch 2 failed: gone"),
        ("metrics", get_check_time(0.5), "job started"),
        ("export", get_check_time(-9), "job started"),
    )
    statuses = {
        "events": ["alive", "alive", "silent", "stopped", "stopped"],
        "metrics": ["not_started", "alive", "alive", "alive", "failed"],
    }
    expected = [
        (job, get_check_time(hour_offset), status)
        for job in statuses
        for hour_offset, status in enumerate(statuses[job], -4)
    ]
    assert_rows_equal(
        query("job_liveness", logs=logs).select("job", "checked_at", "status"), expected
    )
    assert job_log.messages == [
        "2 jobs are not alive at the last check: lab/events is stopped, lab/metrics is failed"
    ]
