import math
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, inline, lit
from pyspark.sql.types import StructType

from tests.building import (
    BASE_MONDAY,
    at,
    publish_messages,
    make_event,
    make_df,
    messages,
    make_stored_event,
    write_events,
    write_table,
)
from tests.comparing import assert_rows_equal, assert_same_result, run_sql
from tillstream.operators.declarations import ColumnConstraints
from tillstream.plans import export, warehouse
from tillstream.plans.backfill import rebuild_totals
from tillstream.sources.connectors import Connector, ConnectorTable
from tillstream.sources.datasets import (
    METRICS_DUMP,
    STORED_EVENTS,
    STORED_METRICS,
    TOPIC_MESSAGES,
    WAREHOUSE_EVENTS,
    WAREHOUSE_METRICS,
    load,
)
from tillstream.sources.tables import AppendTable, KeyedTable
from tillstream.streaming.flow import export_changes
from tillstream.streaming.ingest import start_events_job

EXPORTS = [
    (export.export_events, export.EXPORTED_EVENTS_SQL),
    (export.export_source_metrics, export.EXPORTED_TOTALS_SQL),
]


@pytest.mark.usefixtures("foreign_session")
@pytest.mark.parametrize(("run", "sql"), EXPORTS, ids=["events", "totals"])
def test_export_converts_all_rows_and_adds_utc_load_timestamp(spark, odd_dir, run, sql):
    started_at = datetime.now(UTC)
    exported_df = run(spark, odd_dir)
    ((loaded_at,),) = exported_df.select("loaded_at").distinct().collect()
    assert loaded_at.endswith("+00:00") and started_at <= datetime.fromisoformat(
        loaded_at
    ) <= datetime.now(UTC)
    assert_same_result(exported_df.drop("loaded_at"), run_sql(odd_dir, sql))


def test_repeated_export_appends_full_snapshot_of_store(spark, odd_dir, tmp_path):
    first_df, second_df = (
        export.export_events(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert first_df.first().loaded_at < second_df.first().loaded_at
    stored_df = load(spark, odd_dir, STORED_EVENTS)
    assert second_df.count() == stored_df.count()
    assert_same_result(
        load(spark, str(tmp_path), WAREHOUSE_EVENTS).drop("loaded_at"),
        stored_df.union(stored_df),
    )


def test_incremental_export_writes_each_current_row_once(deployment):
    def ingest_and_export(batch):
        publish_messages(deployment, batch)
        deployment.run(start_events_job)
        deployment.keyed_table(STORED_EVENTS).compact()
        return export_changes(deployment, export.EVENTS_EXPORT).rows.select(
            "event_id", "price"
        )

    first_batch = messages(make_event("kept"), make_event("changed"), first_offset=10)
    assert_rows_equal(
        ingest_and_export(first_batch), [("kept", 10.0), ("changed", 10.0)]
    )
    second_batch = messages(
        make_event("changed", price="2"), make_event("new"), first_offset=20
    )
    assert_rows_equal(
        ingest_and_export(second_batch), [("changed", 2.0), ("new", 10.0)]
    )

    publish_messages(
        deployment, messages(make_event("kept", price="3"), first_offset=0)
    )
    deployment.run(start_events_job)
    for _ in range(2):
        assert export_changes(deployment, export.EVENTS_EXPORT).inserted == 0


def test_empty_input_is_logged_and_writes_nothing(spark, empty_dir, tmp_path, job_log):
    assert export.export_source_metrics(spark, empty_dir, str(tmp_path)).isEmpty()
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]
    assert "nothing was written" in job_log.text


@pytest.mark.parametrize("through_connector", [False, True])
def test_export_reports_rejected_rows_and_writes_valid_rows(
    spark, tmp_path, job_log, through_connector
):
    spec = export.EVENTS_EXPORT.target
    external_table = ConnectorTable(
        spark, Connector("parquet", {"path": str(tmp_path / "outside")}), spec
    )
    target = (
        external_table if through_connector else AppendTable(spark, str(tmp_path), spec)
    )
    df = make_df(
        spark,
        STORED_EVENTS,
        [
            make_stored_event("good"),
            make_stored_event("unpriced", price=None),
            make_stored_event(None),
        ],
    )
    result = export.EVENTS_EXPORT.run(
        df.withColumn("other", lit(1)), target, str(tmp_path), accept=col("price") > 0
    )
    assert (result.inserted, result.refused) == (1, 2)
    assert_rows_equal(target.read().select("event_id"), [("good",)])
    rejects_table = AppendTable(spark, str(tmp_path), export.EVENTS_EXPORT.refusals)
    reasons = [("unpriced", None, "unwanted"), (None, "event_id", "missing")]
    assert_rows_equal(
        rejects_table.read().select("event_id", inline("faults")), reasons
    )
    assert (
        job_log.messages[0] == f"warehouse_events refused 2 rows; see {rejects_table}"
    )
    assert job_log.messages[1:] == ["inserted 1 rows into warehouse_events"]


def test_export_to_write_only_warehouse_succeeds(spark, tmp_path):
    target = ConnectorTable(spark, Connector("noop"), export.EVENTS_EXPORT.target)
    assert (
        export.EVENTS_EXPORT.run(
            make_df(spark, STORED_EVENTS, [make_stored_event("a")]),
            target,
            str(tmp_path),
        ).inserted
        == 1
    )


def test_rows_violating_external_warehouse_schema_are_rejected(
    spark, tmp_path, monkeypatch
):
    schema = StructType.fromDDL(
        "source varchar(3), event_count tinyint, total_revenue double, loaded_at string"
    )
    monkeypatch.setattr(
        ConnectorTable, "read_as_found", lambda _: SimpleNamespace(schema=schema)
    )
    target = ConnectorTable(spark, Connector("noop"), export.TOTALS_EXPORT.target)
    totals_df = make_df(
        spark,
        METRICS_DUMP,
        [("wéb", "12.0", "$5"), ("mail", "128", "1"), ("ads", "1", "NaN")],
    )
    result = export.TOTALS_EXPORT.run(
        totals_df, target, str(tmp_path), ColumnConstraints(finite=["total_revenue"])
    )
    reasons = [("mail", "too_long"), ("mail", "wrong_type"), ("ads", "not_finite")]
    assert_rows_equal(
        result.refused_rows.select("source", explode("faults.reason")), reasons
    )
    assert (result.inserted, result.refused) == (1, 2)


def test_merge_sets_load_time_only_on_upserted_rows_and_is_idempotent(spark, tmp_path):
    data_dir = write_events(
        tmp_path / "in",
        [
            make_stored_event("same"),
            make_stored_event("changed", price=2.0),
            make_stored_event("new"),
        ],
    )
    exported = [
        make_stored_event(event_id, loaded_at=BASE_MONDAY)
        for event_id in ("same", "changed", "orphan")
    ]
    write_table(
        tmp_path / "in",
        WAREHOUSE_EVENTS,
        [*exported, make_stored_event("same", price=0.0, loaded_at=at(days=-1))],
    )
    target = KeyedTable(spark, str(tmp_path), warehouse.MERGED_EVENTS)

    first_df = warehouse.warehouse_merge_export(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        first_df.select("event_id", "action"),
        [("changed", "update"), ("new", "insert"), ("orphan", "orphan")],
    )
    merged_df = target.read().select(
        "event_id", "price", col("loaded_at") > BASE_MONDAY
    )
    unchanged = [("same", 10.0, False), ("orphan", 10.0, False)]
    assert_rows_equal(
        merged_df, [("changed", 2.0, True), ("new", 10.0, True), *unchanged]
    )

    version = target.version()
    second_df = warehouse.warehouse_merge_export(spark, data_dir, str(tmp_path))
    assert_rows_equal(second_df.select("event_id", "action"), [("orphan", "orphan")])
    assert target.version() == version


def test_rerun_overwrites_reporting_table(spark, tmp_path):
    for event_id in ("earlier", "later"):
        data_dir = write_table(
            tmp_path / event_id,
            WAREHOUSE_EVENTS,
            [make_stored_event(event_id, loaded_at=BASE_MONDAY)],
        )
        warehouse.warehouse_latest_events(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        KeyedTable(spark, str(tmp_path), warehouse.LATEST_EVENTS)
        .read()
        .select("event_id"),
        [("later",)],
    )


def test_exported_totals_are_current_until_stored_totals_change(spark, tmp_path):
    unchanged = [("nulls", None, None), ("nan", 1, math.nan)]
    exported = [
        *unchanged,
        *(
            (source, 2, 5.0)
            for source in ("noise", "cent", "grown", "restarted", "gone")
        ),
    ]
    export.export_source_metrics(
        spark, write_table(tmp_path / "in", STORED_METRICS, exported), str(tmp_path)
    )
    changed = [
        ("noise", 2, 5.000001),
        ("cent", 2, 5.01),
        ("grown", 3, 5.0),
        ("restarted", 1, 5.0),
        ("new", 1, 1.0),
    ]
    totals_df = make_df(spark, STORED_METRICS, unchanged + changed)
    comparison_df = warehouse.compare_last_export(
        totals_df, load(spark, str(tmp_path), WAREHOUSE_METRICS)
    )
    assert dict(comparison_df.select("source", "status").collect()) == {
        **dict.fromkeys(["nulls", "nan", "noise"], "current"),
        "cent": "revenue_differs",
        "grown": "behind",
        "restarted": "ahead",
        "gone": "left_store",
        "new": "never_exported",
    }


def test_backfill_overwrites_totals_and_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), STORED_METRICS)
    table.replace(make_df(spark, STORED_METRICS, [("web", 99, 1.0), ("stale", 1, 1.0)]))
    topic_df = make_df(spark, TOPIC_MESSAGES, messages(make_event(), make_event()))
    assert_rows_equal(rebuild_totals(topic_df, table), [("web", 2, 20.0, 99)])
    assert_rows_equal(rebuild_totals(topic_df, table), [("web", 2, 20.0, 2)])
