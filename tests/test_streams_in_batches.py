"""Test that streaming results are independent of micro-batch boundaries, restarts and crashes."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, publish_messages, make_event, message, read_table
from tests.comparing import assert_rows_equal, assert_same_result, run_sql
from tillstream.operators.totals import SOURCE_TOTALS_SQL
from tillstream.schema import ARRIVAL_ORDER
from tillstream.sources import files, scratch
from tillstream.sources.datasets import STORED_EVENTS, TOPIC_MESSAGES, load
from tillstream.sources.tables import TableSpec
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import (
    activity,
    audience,
    carts,
    ingest,
    lateness,
    rejects,
    resends,
    windows,
)
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.jobs import JOBS
from tillstream.streaming.verdicts import VerdictLog, sum_verdict_counts

EXPECTED_SQL_BY_JOB = {
    "events": ingest.LAST_VALID_EVENTS_SQL,
    "metrics": SOURCE_TOTALS_SQL,
    "quarantine": rejects.QUARANTINE_SQL,
    "reject_counts": rejects.REJECT_COUNTS_SQL,
    "deduped_totals": resends.DEDUPED_TOTALS_SQL,
    "corrected_totals": resends.CORRECTED_TOTALS_SQL,
    "audience_totals": audience.AUDIENCE_TOTALS_SQL,
    "source_reach": audience.EXACT_SOURCE_REACH_SQL,
    "hourly_totals": windows.HOURLY_TOTALS_SQL,
    "error_alerts": windows.ERROR_WINDOWS_SQL,
    "late_events": lateness.LATE_EVENTS_SQL,
    "user_sessions": activity.USER_SESSIONS_SQL,
    "source_activity": activity.SOURCE_GAPS_SQL,
    "cart_purchases": carts.CART_PURCHASES_SQL,
    "open_carts": carts.OPEN_CARTS_SQL,
}
RULE_BY_CORE_JOB = {"events": "raw", "metrics": "metric"}


def split_into_thirds(rows):
    return [
        rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3] for part in range(3)
    ]


def assert_job_result(deployment, name, data_dir):
    expected = run_sql(data_dir, EXPECTED_SQL_BY_JOB[name])
    assert_same_result(
        JOBS[name].read(deployment).select(*expected.column_names), expected
    )


def run_with_crash_after_each_write(deployment, name):
    """Inject a crash after the job's first commit to each table, restarting the job each time."""
    crashed_tables = set()
    make_marker = files.make_marker

    def make_marker_and_crash(spark, path):
        make_marker(spark, path)
        table, is_commit, _ = path.partition("/_commits/")
        if is_commit and table not in crashed_tables:
            crashed_tables.add(table)
            raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "make_marker", make_marker_and_crash)
        while True:
            try:
                deployment.run(JOBS[name].start)
                break
            except StreamingQueryException as error:
                assert "staged crash" in str(error)
    assert crashed_tables


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_JOB)
def test_results_are_unaffected_by_restarts_and_crashes(
    spark, deployment, odd_dir, name
):
    if name == "audience_totals":
        deployment.keyed_table(STORED_EVENTS).replace(
            load(spark, odd_dir, STORED_EVENTS)
        )
    sorted_rows = sorted(
        read_table(odd_dir, TOPIC_MESSAGES),
        key=lambda row: [row[column] for column in ARRIVAL_ORDER],
    )
    for batch_index, rows in enumerate(split_into_thirds(sorted_rows)):
        publish_messages(deployment, rows)
        if batch_index == 1:
            run_with_crash_after_each_write(deployment, name)
        else:
            deployment.run(JOBS[name].start)
    assert_job_result(deployment, name, odd_dir)

    if name in RULE_BY_CORE_JOB:
        counts_df = (
            VerdictLog(deployment, name)
            .read()
            .groupBy("rule_name")
            .agg(*sum_verdict_counts())
        )
        expected_sql = f"SELECT * FROM ({rejects.REJECT_COUNTS_SQL}) WHERE rule_name = '{RULE_BY_CORE_JOB[name]}'"
        assert_same_result(counts_df, run_sql(odd_dir, expected_sql))


# late_events depends on arrival order, and audience_totals needs stored events that these runs don't have.
@pytest.mark.parametrize(
    "name",
    [
        name
        for name in EXPECTED_SQL_BY_JOB
        if name not in ("late_events", "audience_totals")
    ],
)
def test_results_are_unaffected_by_batch_order(spark, odd_dir, name):
    deployment = Deployment.temporary(
        spark,
        topic=FolderTopic(scratch.create_scratch_folder(spark), files_per_batch=1),
    )
    rows = read_table(odd_dir, TOPIC_MESSAGES)
    for batch in [*split_into_thirds(Random(3).sample(rows, len(rows))), []]:
        publish_messages(deployment, batch)
    deployment.run(JOBS[name].start)
    assert_job_result(deployment, name, odd_dir)


def iter_incremental_results(deployment, name, payloads):
    """Publish events one at a time with an arrival time of 00:30, running the job and yielding its result after each."""
    for offset, payload in enumerate(payloads):
        publish_messages(deployment, [message(offset, payload, at(minutes=30))])
        deployment.run(JOBS[name].start)
        yield JOBS[name].read(deployment)


def test_correction_retracts_huge_and_nan_prices(deployment):
    publish_messages(deployment, [message(99, make_event("other", price="0.01"))])
    input_events = [
        make_event(price="1e300"),
        make_event(price="NaN"),
        make_event(price="5", source="mobile"),
    ]
    huge_total_df, nan_total_df, corrected_df = iter_incremental_results(
        deployment, "corrected_totals", input_events
    )
    assert_rows_equal(huge_total_df, [("web", 2, 0, 1e300)])
    assert_rows_equal(nan_total_df, [("web", 2, 1, float("nan"))])
    assert_rows_equal(corrected_df, [("web", 1, 2, 0.01), ("mobile", 1, 0, 5.0)])


def test_late_event_merges_two_sessions(deployment):
    input_events = [
        make_event(event_time=at(minutes=minutes)) for minutes in (0, 60, 30)
    ]
    _, unmerged_df, merged_df = iter_incremental_results(
        deployment, "user_sessions", input_events
    )
    assert unmerged_df.count() == 2
    assert_rows_equal(merged_df, [("u1", at(), at(minutes=60), 3, 0, 0.0)])


def test_late_cart_add_is_matched_to_purchase(deployment):
    input_events = [
        make_event(event_type="purchase", event_time=at(hours=1)),
        make_event(event_type="add_to_cart", event_time=at()),
    ]
    unmatched_df, matched_df = iter_incremental_results(
        deployment, "cart_purchases", input_events
    )
    assert_rows_equal(unmatched_df.select("cart_adds", "seconds_in_cart"), [(0, None)])
    assert_rows_equal(matched_df.select("cart_adds", "seconds_in_cart"), [(1, 3600.0)])


def test_emptied_cart_is_deleted(deployment):
    input_events = [
        make_event(event_type="add_to_cart"),
        make_event(event_type="purchase"),
    ]
    after_add_df, after_purchase_df = iter_incremental_results(
        deployment, "open_carts", input_events
    )
    assert_rows_equal(after_add_df, [("u1", 1, 10.0, at())])
    assert_rows_equal(after_purchase_df, [])


@pytest.mark.parametrize(
    ("name", "windows_per_message"), [("hourly_totals", 1), ("error_alerts", 4)]
)
def test_windowed_jobs_tolerate_arbitrary_partition_lag(
    deployment, name, windows_per_message
):
    for partition, time in enumerate(
        [at(days=300), at(days=301), at(), at(days=-30_000)]
    ):
        publish_messages(
            deployment,
            [message(0, make_event(event_time=time), time, partition_no=partition)],
        )
        deployment.run(JOBS[name].start)
    assert JOBS[name].read(deployment).count() == 4 * windows_per_message


def test_large_price_is_preserved_after_retracting_much_larger_price(deployment):
    publish_messages(
        deployment,
        [
            message(98, make_event("large", price="2e13")),
            message(99, make_event("tiny", price="5e-324")),
        ],
    )
    _, corrected_df = iter_incremental_results(
        deployment,
        "corrected_totals",
        [make_event(price="1e300"), make_event(price="5")],
    )
    assert corrected_df.collect() == [("web", 3, 1, 20_000_000_000_005.0)]


def test_batch_number_increments_across_restarts(deployment):
    output_table = deployment.append_table(
        TableSpec("numbered", {"log_offset": "bigint", "batch_no": "bigint"})
    )

    def start_job(active_deployment):
        job = active_deployment.job("numbering")
        stream_df = job.messages.select(
            "log_offset", job.batch_number().alias("batch_no")
        )
        return job.start(
            stream_df,
            lambda batch_df, batch: output_table.append(batch_df, batch.label),
            output_table,
        )

    for offset in (10, 20):
        publish_messages(deployment, [message(offset, None)])
        deployment.run(start_job)
    assert_rows_equal(output_table.read(), [(10, 0), (20, 1)])
