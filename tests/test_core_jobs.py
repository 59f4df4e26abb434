"""End-to-end tests for the events and metrics streaming jobs."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    publish_messages,
    make_event,
    make_df,
    message,
    messages,
    write_topic,
)
from tests.comparing import assert_rows_equal
from tillstream.settings import Settings, SettingsError
from tillstream.sources.connectors import Connector
from tillstream.sources.datasets import REPLAY_EVENTS, STORED_EVENTS, STORED_METRICS
from tillstream.sources.topics import EARLIEST, LATEST, FolderTopic
from tillstream.streaming import replay
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.ingest import (
    EVENTS_JOB,
    METRICS_JOB,
    start_events_job,
    start_metrics_job,
)
from tillstream.streaming.latency import ProgressRecorder, batch_latency
from tillstream.streaming.preview import (
    MESSAGE_TEXTS,
    start_tail,
    topic_tail,
    typed_event_preview,
)
from tillstream.streaming.verdicts import VerdictLog

CORE_JOB_STARTERS = (start_events_job, start_metrics_job)


def totals(deployment):
    return deployment.store_table(STORED_METRICS).read()


def read_event_ids(deployment):
    return sorted(
        row.event_id for row in deployment.store_table(STORED_EVENTS).read().collect()
    )


def test_batches_are_counted_and_logged_and_only_valid_rows_are_written(
    deployment, job_log
):
    publish_messages(
        deployment, messages(make_event(None), make_event(event_type=None))
    )
    deployment.run(*CORE_JOB_STARTERS)
    assert all(
        deployment.keyed_table(spec).is_new()
        for spec in (STORED_EVENTS, STORED_METRICS)
    )

    publish_messages(
        deployment,
        messages(make_event("a"), make_event("b", user_id=None), first_offset=2),
    )
    deployment.run(*CORE_JOB_STARTERS)
    assert read_event_ids(deployment) == ["a"]
    assert_rows_equal(totals(deployment), [("web", 2, 20.0)])

    counts = {
        job: VerdictLog(deployment, job).read().drop("stream_id")
        for job in (EVENTS_JOB, METRICS_JOB)
    }
    assert_rows_equal(
        counts[EVENTS_JOB], [(0, "raw", 2, 0, 1, 1), (1, "raw", 2, 1, 1, 0)]
    )
    assert_rows_equal(
        counts[METRICS_JOB], [(0, "metric", 2, 0, 1, 1), (1, "metric", 2, 2, 0, 0)]
    )
    assert sorted(
        (entry.name, entry.message)
        for entry in job_log.records
        if entry.levelname == "WARNING"
    ) == [
        ("tillstream.events.raw", "batch 0 rejected 1 rows"),
        ("tillstream.events.raw", "batch 1 rejected 1 rows"),
        ("tillstream.metrics.metric", "batch 0 rejected 1 rows"),
    ]
    assert job_log.messages.count("batch 1 wrote 1 rows") == 2


@pytest.mark.parametrize(("output_mode", "rewritten"), [("update", 1), ("complete", 2)])
def test_output_modes_differ_only_in_rows_rewritten(
    deployment, job_log, output_mode, rewritten
):
    for offset, payloads in [
        (0, [make_event(), make_event(source="mobile")]),
        (2, [make_event()]),
    ]:
        publish_messages(deployment, messages(*payloads, first_offset=offset))
        deployment.run(
            lambda job_deployment: start_metrics_job(job_deployment, output_mode)
        )
    assert_rows_equal(totals(deployment), [("web", 2, 20.0), ("mobile", 1, 10.0)])
    assert f"batch 1 wrote {rewritten} rows" in job_log.messages


def test_starting_from_latest_skips_backlog_but_catches_up_after_restart(spark):
    deployment = Deployment.temporary(spark, start=LATEST)
    publish_messages(deployment, [message(0, make_event(source="backlog"))])
    deployment.run(start_metrics_job)
    publish_messages(
        deployment, [message(1, make_event(source="while stopped"), datetime.now(UTC))]
    )
    deployment.run(start_metrics_job)
    assert_rows_equal(totals(deployment), [("while stopped", 1, 10.0)])


def test_long_running_jobs_process_new_messages_and_stop_together(spark):
    deployment = Deployment.temporary(spark, drain=False, trigger_seconds=0.1)
    started_queries = []

    def publish_and_stop_first_query(queries):
        if not started_queries:
            started_queries.extend(queries)
            publish_messages(deployment, messages(make_event("live")))
            for query in queries:
                query.processAllAvailable()
            queries[0].stop()

    deployment.run(*CORE_JOB_STARTERS, on_poll=publish_and_stop_first_query)
    assert not any(query.isActive for query in started_queries)
    assert read_event_ids(deployment) == ["live"]
    assert_rows_equal(totals(deployment), [("web", 1, 10.0)])


def test_job_failure_is_logged_and_stops_all_jobs(spark, job_log):
    deployment = Deployment.temporary(
        spark, drain=False, connectors={STORED_EVENTS.name: Connector("no-such-store")}
    )
    publish_messages(deployment, messages(make_event()))
    with pytest.raises(StreamingQueryException):
        deployment.run(*CORE_JOB_STARTERS)
    assert not spark.streams.active
    assert any(text.startswith("batch 0 failed: ") for text in job_log.messages)


def test_starting_job_does_not_modify_session_config(spark, deployment):
    original_conf = spark.conf.getAll
    deployment.run(start_metrics_job)
    assert spark.conf.getAll == original_conf


def test_reset_clears_all_data_and_is_idempotent(spark, deployment):
    publish_messages(deployment, messages(make_event("old", source="old")))
    deployment.run(*CORE_JOB_STARTERS)
    old_data_dir = Path(deployment.data_dir.removeprefix("file:"))
    deployment.reset()
    assert not old_data_dir.exists()
    assert (
        read_event_ids(deployment) == []
        and totals(deployment).isEmpty()
        and deployment.topic.read(spark).isEmpty()
    )

    replay_rows = [
        {"line_no": 9, **make_event("a", source="mobile")},
        {"line_no": 4, **make_event("a")},
    ]
    for _ in range(2):
        result_df = replay.reset_and_replay(
            deployment,
            replay.events_to_payloads(make_df(spark, REPLAY_EVENTS, replay_rows)),
        )
        assert_rows_equal(result_df, [("web", 1, 10.0, 0), ("mobile", 1, 10.0, 1)])


def test_reset_skips_external_topic_history_and_preserves_existing_data(
    spark, tmp_path
):
    previous_generation_dir = tmp_path / "root" / "generation-000001"
    for folder in (previous_generation_dir, tmp_path / "topic"):
        folder.mkdir(parents=True)
    settings = Settings(
        str(tmp_path / "root"),
        FolderTopic(str(tmp_path / "topic")),
        EARLIEST,
        drain=True,
    )
    deployment = Deployment(spark, settings)
    publish_messages(deployment, messages(make_event("old")))
    deployment.reset()
    replay_df = make_df(spark, REPLAY_EVENTS, [{"line_no": 1, **make_event("new")}])
    replay.publish_payloads(deployment.topic, replay.events_to_payloads(replay_df))

    reopened = Deployment(spark, replace(settings, start=LATEST))
    reopened.run(start_events_job)
    assert read_event_ids(reopened) == ["new"]
    assert previous_generation_dir.exists()
    assert_rows_equal(reopened.topic.read(spark).select("log_offset"), [(0,), (1,)])


def test_external_store_is_written_via_connector_and_cannot_be_reset(spark, tmp_path):
    connector = Connector("parquet", {"path": str(tmp_path / "events")})
    deployment = Deployment.temporary(spark, connectors={STORED_EVENTS.name: connector})
    publish_messages(
        deployment,
        messages(make_event("a"), make_event("a", price="20"), make_event(None)),
    )
    deployment.run(start_events_job)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "events")).select("event_id", "price"),
        [("a", 20.0)],
    )
    assert_rows_equal(
        VerdictLog(deployment, EVENTS_JOB).read().select("valid_rows", "invalid_rows"),
        [(2, 1)],
    )
    with pytest.raises(SettingsError, match="outside store"):
        deployment.reset()


def test_batch_without_valid_events_is_counted_but_skips_connector_write(
    spark, tmp_path
):
    connector = Connector("parquet", {"path": str(tmp_path / "outside")})
    connectors = dict.fromkeys([STORED_EVENTS.name, STORED_METRICS.name], connector)
    deployment = Deployment.temporary(spark, connectors=connectors)
    publish_messages(deployment, messages(make_event(None), make_event(price="free")))
    deployment.run(*CORE_JOB_STARTERS)
    assert not (tmp_path / "outside").exists()
    for job in (EVENTS_JOB, METRICS_JOB):
        assert_rows_equal(
            VerdictLog(deployment, job).read().select("valid_rows", "invalid_rows"),
            [(0, 2)],
        )


def test_tail_prints_and_returns_raw_payload_text(spark, tmp_path, capsys):
    # The invalid UTF-8 payload is synthetic test data.
    payloads = [
        " Two\nlines é ".encode(),
        b"same",
        b"same",
        b"",
        None,
        b"a\xffb",
        b"x" * 50_000,
    ]
    tail_df = topic_tail(spark, write_topic(tmp_path, messages(*payloads)))
    expected = [
        None if payload is None else payload.decode(errors="replace")
        for payload in payloads
    ]
    assert_rows_equal(
        tail_df, [(0, offset, text) for offset, text in enumerate(expected)]
    )
    assert "x" * 50_000 in capsys.readouterr().out


def test_rows_beyond_console_limit_are_stored_and_counted(spark, capsys, job_log):
    deployment = Deployment.temporary(spark, console_rows=2)
    publish_messages(deployment, messages(*["body"] * 5))
    deployment.run(start_tail)
    stdout = capsys.readouterr().out
    table = deployment.append_table(MESSAGE_TEXTS)
    assert f"2 of 5 rows; all in {table}" in stdout and stdout.count("body") == 2
    assert table.read().count() == 5 and "batch 0 wrote 5 rows" in job_log.messages


def test_preview_prints_untruncated(spark, tmp_path, capsys):
    long_source = "campaign-" * 10
    typed_event_preview(
        spark, write_topic(tmp_path, messages(make_event(source=long_source)))
    )
    assert long_source in capsys.readouterr().out


def test_latency_accounts_for_every_message_and_ends_without_backlog(spark, deployment):
    for first_offset in range(0, 80, 20):
        publish_messages(
            deployment, messages(*[make_event(), None] * 10, first_offset=first_offset)
        )
    progress = batch_latency(spark, deployment.data_dir, batches=2).collect()
    for job in (EVENTS_JOB, METRICS_JOB):
        first, second = sorted(
            (row for row in progress if row.job == job), key=lambda row: row.batch_id
        )
        assert first.input_rows + second.input_rows == 80
        assert (first.backlog_rows, second.backlog_rows) == (second.input_rows, 0)
    assert all(
        row.duration_ms >= row.write_ms > 0 and row.processed_rows_per_second > 0
        for row in progress
    )


def test_recorded_backlog_accounts_for_previous_runs(deployment):
    for offset in (0, 1):
        publish_messages(deployment, messages(make_event(), first_offset=offset))
        recorder = ProgressRecorder(deployment)
        deployment.run(start_events_job, on_poll=recorder)
    assert_rows_equal(
        recorder.table.read().select("batch_id", "input_rows", "backlog_rows"),
        [(0, 1, 0), (1, 1, 0)],
    )
