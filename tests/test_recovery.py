"""Test that repairs, redrives, archiving and reporting table refreshes are durable and idempotent."""

import zlib
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, input_file_name

from tests.building import (
    at,
    publish_messages,
    make_event,
    make_df,
    message,
    messages,
    make_stored_event,
)
from tests.comparing import assert_rows_equal, assert_same_result
from tillstream.plans.reporting_table import ReportingTable
from tillstream.settings import SettingsError
from tillstream.sources import files
from tillstream.sources.connectors import Connector
from tillstream.sources.datasets import (
    STORED_EVENTS,
    STORED_METRICS,
    TOPIC_MESSAGES,
    WAREHOUSE_EVENTS,
)
from tillstream.streaming.archive import (
    get_archive_topic,
    read_inventory,
    start_archive,
)
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.ingest import start_events_job, start_metrics_job
from tillstream.streaming.recovery import redrive_quarantine, repair_totals
from tillstream.streaming.rejects import QUARANTINE, start_quarantine


def totals(deployment):
    return deployment.store_table(STORED_METRICS).read()


def retry_with_crash_after_each_write(action):
    """Retry the action until it succeeds, injecting a crash one write later on each attempt."""
    make_marker, crash_index = files.make_marker, 0

    def make_marker_and_crash(spark, path):
        make_marker(spark, path)
        if next(write_counter) == crash_index:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "make_marker", make_marker_and_crash)
        while True:
            write_counter = iter(range(100))
            try:
                return action()
            except InterruptedError:
                crash_index += 1


def test_repaired_totals_persist_across_batches_restarts_and_repeated_repairs(
    spark, job_log
):
    deployment = Deployment.temporary(spark, start=at(days=1))
    deployment.keyed_table(STORED_METRICS).replace(
        make_df(spark, STORED_METRICS, [("stale", 9, 9.0)])
    )
    publish_messages(
        deployment,
        [
            message(0, make_event(source="early")),
            message(1, make_event()),
            message(2, make_event(), at(days=1)),
        ],
    )
    deployment.run(start_metrics_job)
    assert_rows_equal(totals(deployment), [("stale", 9, 9.0), ("web", 1, 10.0)])

    publish_messages(deployment, [message(3, make_event(price="1"), at(days=2))])
    retry_with_crash_after_each_write(lambda: repair_totals(deployment, at(days=2)))
    assert_rows_equal(totals(deployment), [("early", 1, 10.0), ("web", 2, 20.0)])
    for offset, payload in enumerate(
        [make_event(source="new"), make_event(None), make_event(price="2")], 4
    ):
        publish_messages(deployment, [message(offset, payload, at(days=3))])
        deployment.run(start_metrics_job)
        repair_totals(deployment, at(days=2))
    assert_rows_equal(
        totals(deployment), [("early", 1, 10.0), ("web", 4, 23.0), ("new", 1, 10.0)]
    )
    assert (
        job_log.text.count(
            f"reading the topic {deployment.topic} into {deployment.data_dir}/stored_metrics"
        )
        == 4
    )
    for invalid_cutoff in (at(days=1), datetime.max.replace(tzinfo=UTC)):
        with pytest.raises(SettingsError, match="repair"):
            repair_totals(deployment, invalid_cutoff)


def test_repair_writes_totals_to_external_store_and_zeroes_stale_sources(
    spark, tmp_path
):
    make_df(spark, STORED_METRICS, [("stale", 9, 9.0), ("web", 9, 9.0)]).write.parquet(
        str(tmp_path / "totals")
    )
    connector = Connector("parquet", {"path": str(tmp_path / "totals")})
    deployment = Deployment.temporary(
        spark, connectors={STORED_METRICS.name: connector}
    )
    publish_messages(deployment, messages(make_event()))
    repair_totals(deployment, at(days=1))
    assert_rows_equal(
        totals(deployment).where("event_count <> 9"),
        [("stale", 0, 0.0), ("web", 1, 10.0)],
    )


def test_redrive_is_exactly_once_despite_crashes_and_jobs_resume(spark, deployment):
    jobs = (start_events_job, start_metrics_job, start_quarantine)
    wishlist_fields = {"event_type": "wishlist", "price": "1"}
    payloads = [
        make_event("a", **wishlist_fields),
        make_event("a"),
        make_event("b"),
        make_event("b", **wishlist_fields),
        make_event("c", user_id=None, **wishlist_fields),
        None,
    ]
    publish_messages(deployment, messages(*payloads))
    deployment.run(*jobs)
    updated_deployment = Deployment(
        spark, replace(deployment.settings, event_types=("view", "wishlist"))
    )
    retry_with_crash_after_each_write(lambda: redrive_quarantine(updated_deployment))

    events = updated_deployment.keyed_table(STORED_EVENTS)
    quarantine = updated_deployment.append_table(QUARANTINE)
    tables = [events, quarantine, updated_deployment.keyed_table(STORED_METRICS)]
    versions = [table.version() for table in tables]
    redrive_quarantine(updated_deployment)
    assert [table.version() for table in tables] == versions
    assert_rows_equal(totals(updated_deployment), [("web", 5, 23.0)])
    assert_rows_equal(
        events.read().select("event_id", "event_type"),
        [("a", "view"), ("b", "wishlist")],
    )
    assert_rows_equal(
        quarantine.read().select("log_offset", "counted_in_metrics"),
        [(4, True), (5, False)],
    )

    publish_messages(
        updated_deployment, messages(make_event("d", **wishlist_fields), first_offset=6)
    )
    updated_deployment.run(*jobs)
    assert_rows_equal(totals(updated_deployment), [("web", 6, 24.0)])


@pytest.mark.usefixtures("foreign_session")
def test_archive_stores_messages_once_partitioned_by_day_and_is_readable_as_topic(
    spark, deployment
):
    # The non-UTF-8 payload is synthetic test data.
    first_batch = [
        message(0, b"\xff\xfe", msg_key=""),
        message(1, b""),
        message(5, None, at(days=1, microseconds=-1)),
    ]
    second_batch = [message(6, make_event(), at(days=1))]
    reader = Deployment.temporary(spark, topic=get_archive_topic(deployment))
    for batch in (first_batch, second_batch, []):
        publish_messages(deployment, batch)
        deployment.run(start_archive)
        reader.run(start_metrics_job)
    assert_same_result(
        reader.topic.read(spark),
        make_df(spark, TOPIC_MESSAGES, first_batch + second_batch),
    )
    assert_rows_equal(totals(reader), [("web", 1, 10.0)])

    monday = date(2025, 2, 17)
    tuesday = date(2025, 2, 18)
    payload = second_batch[0]["payload"]
    inventory = [(monday, 0, 3, 1, 1, 0, 5, 2, zlib.crc32(b"\xff\xfe"))]
    assert_rows_equal(
        read_inventory(deployment),
        [*inventory, (tuesday, 0, 1, 0, 0, 6, 6, len(payload), zlib.crc32(payload))],
    )
    tuesday_df = reader.topic.read_by_day(spark).where(col("arrival_day") == tuesday)
    assert "arrival_day=2025-02-18" in tuesday_df.select(input_file_name()).first()[0]


def test_refresh_recomputes_only_changed_groups_and_deletes_empty_groups(
    spark, tmp_path
):
    table = ReportingTable(spark, str(tmp_path))
    first_load = [
        make_stored_event("same", source="calm"),
        make_stored_event("moved", source=None, event_time=None),
        make_stored_event("absent later"),
    ]
    second_load = [first_load[0], make_stored_event("moved", price=float("nan"))]
    loaded_rows = [
        {**row, "loaded_at": at(days=day)}
        for day, rows in enumerate([first_load, second_load])
        for row in rows
    ]
    assert table.refresh(make_df(spark, WAREHOUSE_EVENTS, loaded_rows[:3])) == 3
    retry_with_crash_after_each_write(
        lambda: table.refresh(make_df(spark, WAREHOUSE_EVENTS, loaded_rows))
    )
    totals_df = table.totals.read_versioned().select(
        "source", "event_count", "total_revenue", col("_version") > 1
    )
    assert_rows_equal(totals_df, [("calm", 1, 10.0, False), ("web", 2, 10.0, True)])

    version = table.totals.version()
    assert (
        table.refresh(make_df(spark, WAREHOUSE_EVENTS, loaded_rows)) == 0
        and table.totals.version() == version
    )
