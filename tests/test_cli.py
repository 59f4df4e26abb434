from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.building import columns
from tests.comparing import assert_rows_equal
from tillstream.catalog import QUERIES
from tillstream.cli import main
from tillstream.plans.checklist import health_checklist
from tillstream.plans.expectations import (
    STANDARD_REPLAY,
    Expectation,
    validation_snapshot,
)
from tillstream.plans.job_logs import job_run_history
from tillstream.plans.reconciliation import store_backlog_audit
from tillstream.plans.warehouse import (
    warehouse_latest_events,
    warehouse_merge_export,
    warehouse_totals_lag,
)
from tillstream.session import overridden
from tillstream.settings import Settings, SettingsError
from tillstream.sources.datasets import STORED_EVENTS
from tillstream.sources.text_files import read_lines
from tillstream.sources.topics import FolderTopic, KafkaTopic
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.jobs import JOBS

EXAMPLES = Path(__file__).parent.parent / "examples"
SMOKE_REPLAY = EXAMPLES / "smoke_replay.jsonl"


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def test_smoke_replay_passes_standard_checks_and_exports_to_warehouse(
    spark, tmp_path, capsys
):
    run("reset", "--root", tmp_path, "--replay", SMOKE_REPLAY)
    run("report", "--root", tmp_path, "--source", "mobile")
    output = capsys.readouterr().out
    assert "$99.48" in output and "smoke-c" in output and "smoke-a" not in output

    run("flow", "--root", tmp_path)
    run("export", "events", "--root", tmp_path)
    for command in ("backfill", "redrive", "refresh"):
        run(command, "--root", tmp_path)
    deployment = Deployment(spark, Settings(str(tmp_path)))
    assert_rows_equal(
        validation_snapshot(spark, deployment.data_dir).select("status"),
        [("match",)] * 4,
    )
    assert_rows_equal(
        warehouse_latest_events(spark, deployment.warehouse_dir).select("loads"),
        [(2,)] * 3,
    )

    run("dump", tmp_path / "dump", "--root", tmp_path)
    assert_rows_equal(
        warehouse_totals_lag(spark, str(tmp_path / "dump")).select("status"),
        [("current",)] * 2,
    )
    assert "failing_jobs" not in {
        row.check_name
        for row in health_checklist(spark, str(tmp_path / "dump")).collect()
    }
    assert warehouse_merge_export(spark, str(tmp_path / "dump")).isEmpty()
    assert_rows_equal(
        store_backlog_audit(spark, str(tmp_path / "dump")),
        [("web", 0, 0, 2, None), ("mobile", 0, 0, 1, None)],
    )


def test_job_logs_are_parsed_into_run_history(spark, tmp_path, capsys):
    # The second line is intentionally malformed.
    (tmp_path / "sent.jsonl").write_text(
        SMOKE_REPLAY.read_text().replace('"smoke-b"', "oops")
    )
    root = tmp_path / "root"
    log_dir = tmp_path / "job_log_lines" / "lab"
    run("send", tmp_path / "sent.jsonl", "--root", root)
    monitoring_args = ("--log-dir", log_dir, "--record-progress")
    for _ in range(2):
        run(
            "stream",
            "events",
            "--root",
            root,
            "--start",
            "earliest",
            "--drain",
            *monitoring_args,
        )
    runs_df = job_run_history(spark, str(tmp_path)).select(
        "site", "job", "run_no", "rows_written", "rows_rejected"
    )
    assert_rows_equal(runs_df, [("lab", "events", 1, 2, 1), ("lab", "events", 2, 0, 0)])

    run("show", "events", "--root", root)
    run("show", "progress", "--root", root)
    output = capsys.readouterr().out
    assert "smoke-c" in output and "backlog_rows" in output


def test_health_check_passes_after_replay_and_fails_on_double_counted_totals(
    spark, tmp_path, capsys
):
    root = tmp_path / "root"
    log_dir = tmp_path / "logs"
    check_args = ["check", "--root", str(root)]
    run("reset", "--root", root, "--replay", SMOKE_REPLAY)
    assert main(check_args) == 0

    run("send", SMOKE_REPLAY, "--root", root)
    run(
        "stream",
        "events",
        "metrics",
        "--root",
        root,
        "--drain",
        "--log-dir",
        log_dir / "lab",
    )
    capsys.readouterr()
    assert main([*check_args, "--logs", str(log_dir)]) == 1
    output_lines = capsys.readouterr().out.splitlines()
    assert [line for line in output_lines if line.startswith("fail")] == [
        "fail  surplus_share is 1 (at most 0.25)"
    ]
    assert "pass  failing_jobs is 0 (at most 0)" in output_lines

    run("compact", "--root", root)
    events_df = Deployment(spark, Settings(str(root))).keyed_table(STORED_EVENTS).read()
    assert spark.read.parquet(*events_df.inputFiles()).count() == events_df.count() == 3
    assert capsys.readouterr().out.count("no longer used") == 8


def test_line_ids_preserve_file_order_across_input_splits(spark, tmp_path):
    (tmp_path / "long.log").write_text("".join(f"{i}\n" for i in range(3000)))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [int(line.text) for line in lines] == list(range(3000))


def test_query_accepts_parameters_and_writes_output(spark, small_dir, tmp_path):
    run(
        "query",
        "top_products_per_source",
        small_dir,
        "--set",
        "top=1",
        "--output",
        tmp_path / "best",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "best")).select("position").distinct(), [(1,)]
    )


def test_export_between_directories_does_not_require_deployment(
    spark, small_dir, tmp_path
):
    run("export", "metrics", "--data", small_dir, "--warehouse", tmp_path)
    assert list((tmp_path / "warehouse_metrics").rglob("*.parquet"))


def test_external_store_can_be_exported_before_any_job_has_run(
    spark, odd_dir, tmp_path
):
    connector_config = f'{{ format = "parquet", options = {{ path = "{odd_dir}/stored_events.parquet" }} }}'
    (tmp_path / "own.toml").write_text(
        f'root = "{tmp_path}/new"\nconnectors.stored_events = {connector_config}'
    )
    run("export", "events", "--config", tmp_path / "own.toml")
    assert warehouse_latest_events(spark, f"{tmp_path}/new/warehouse").count() == 500


def test_report_tolerates_external_schema_mismatch_and_flags_missing_columns(
    spark, tmp_path, capsys
):
    columns(spark, event_id=["a"], price=["free"]).write.parquet(
        str(tmp_path / "stored_events")
    )
    totals_df = columns(
        spark, source=["web", "mail"], total_revenue=["$759.62", " 12.5 "]
    )
    totals_df.write.parquet(str(tmp_path / "stored_metrics"))
    config_lines = [f'root = "{tmp_path}/root"']
    for name in ("stored_events", "stored_metrics"):
        config_lines.append(
            f'connectors.{name} = {{ format = "parquet", options.path = "{tmp_path}/{name}" }}'
        )
    (tmp_path / "own.toml").write_text("\n".join(config_lines))
    run("report", "--config", tmp_path / "own.toml")
    output = capsys.readouterr().out
    assert (
        "$12.50" in output
        and "no source column" in output
        and "no events" not in output
    )


@pytest.mark.usefixtures("spark")
def test_report_prints_no_data_messages_for_empty_tables(empty_dir, capsys):
    run("report", "--data", empty_dir)
    assert capsys.readouterr().out.startswith(
        "There are no events yet.\nThere are no source metrics yet.\n"
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["report"], "root"),
        (["report", "--root", "/nowhere"], "no deployment in /nowhere"),
        (["report", "--expected", "/nowhere"], "expected values"),
        (["query", "ingest_events", "/nowhere"], "/nowhere/topic_messages.parquet"),
        (["export", "events", "--changes", "--data", "/nowhere"], "--changes"),
        (["check", "--limit", "mood=1"], "invalid_share"),
        (["report", "--data", "/nowhere"], "no table stored_events"),
        (
            ["query", "source_freshness", "/nowhere", "--set", "when=now"],
            "takes: as_of",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    assert main(arguments) == 2
    assert complaint in capsys.readouterr().err


def test_list_describes_all_jobs_and_queries(capsys):
    run("list")
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in [*JOBS, *QUERIES])


def test_catalog_docs_are_up_to_date():
    docs_text = (EXAMPLES.parent / "docs" / "queries.md").read_text(encoding="utf-8")
    assert all(
        f"`{name}`: {entry.summary}" in docs_text
        for name, entry in [*JOBS.items(), *QUERIES.items()]
    )


def test_example_expectation_matches_standard_replay():
    assert (
        Expectation.from_file(str(EXAMPLES / "smoke_expected.toml")) == STANDARD_REPLAY
    )


def test_settings_load_from_file_with_overrides(tmp_path):
    example_settings = Settings.from_file(str(EXAMPLES / "deployment.toml"), drain=True)
    assert (
        isinstance(example_settings.topic, KafkaTopic)
        and example_settings.drain
        and len(example_settings.connectors) == 4
    )

    (tmp_path / "own.toml").write_text(
        'root = "r"\nstart = 2025-03-24\nevent_types = ["refund"]\ntopic.path = "t"'
    )
    custom_settings = Settings.from_file(str(tmp_path / "own.toml"))
    assert (custom_settings.topic, custom_settings.start) == (
        FolderTopic("t"),
        datetime(2025, 3, 24, tzinfo=UTC),
    )
    assert (
        custom_settings.raw_rule.event_types
        == custom_settings.metric_rule.event_types
        == ("refund",)
    )

    (tmp_path / "wrong.toml").write_text(
        'root = "r"\nconnectors.quarantine.format = "json"'
    )
    with pytest.raises(SettingsError, match="quarantine"):
        Settings.from_file(str(tmp_path / "wrong.toml"))
