"""Test that health checks detect a stalled store and a killed job regardless of producer clock skew."""

from tests.building import (
    at,
    make_event,
    make_df,
    make_log_lines,
    message,
    make_stored_event,
)
from tillstream.plans.checklist import check_health
from tillstream.sources.datasets import (
    JOB_LOG_LINES,
    STORED_EVENTS,
    STORED_METRICS,
    TOPIC_MESSAGES,
)
from tillstream.streaming import runner
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.ingest import start_events_job


def get_failed_checks(spark, messages, logs, as_of=None):
    events_df = make_df(
        spark, STORED_EVENTS, [make_stored_event("ahead", event_time=at(days=5))]
    )
    totals_df = make_df(spark, STORED_METRICS, [("web", 1, 10.0)])
    logs_df = make_df(spark, JOB_LOG_LINES, logs) if logs else None
    checks_df = check_health(
        make_df(spark, TOPIC_MESSAGES, messages),
        events_df,
        totals_df,
        logs_df,
        as_of=as_of,
    )
    return dict(
        checks_df.where("status = 'fail'").select("check_name", "observed").collect()
    )


def test_future_dated_event_does_not_mask_store_lag(spark):
    messages = [message(0, make_event("ahead", event_time=at(days=5)))]
    assert get_failed_checks(spark, messages, None, as_of=at(days=400)) == {}
    messages += [
        message(1, make_event("waiting"), at(days=1)),
        message(2, make_event("newest"), at(days=5)),
    ]
    assert get_failed_checks(spark, messages, None) == {"store_lag_seconds": 4 * 86400}


def test_job_killed_after_successful_batch_fails_health_check(spark):
    messages = [message(0, make_event("ahead", event_time=at(days=5)))]
    logs = make_log_lines(
        ("events", at(), "batch 0 wrote 1 rows"),
        ("metrics", at(minutes=15), "job is running"),
    )
    assert get_failed_checks(spark, messages, logs, as_of=at(minutes=15)) == {}
    assert get_failed_checks(spark, messages, logs, as_of=at(minutes=20)) == {
        "silent_seconds": 1200
    }


def test_idle_job_logs_heartbeat(spark, job_log, monkeypatch):
    monkeypatch.setattr(runner, "HEARTBEAT_SECONDS", 0)
    Deployment.temporary(spark, drain=False).run(
        start_events_job, on_poll=lambda queries: queries[0].stop()
    )
    assert "job is running" in job_log.messages
