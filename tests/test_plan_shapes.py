"""Test physical plan properties that don't affect results but determine performance on large tables."""

import re

import pytest

from tillstream.catalog import QUERIES
from tillstream.operators.rules import METRIC_RULE


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name):
        QUERIES[name].run(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["source_metrics", "quality_by_rule", "offending_values", "store_backlog_audit"],
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_source_totals_read_one_column_and_shuffle_only_partial_sums(plan_of):
    plan = plan_of("source_metrics")
    assert "ReadSchema: struct<payload:binary>" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_sum" in plan


def test_source_totals_parse_only_metric_rule_fields(plan_of):
    assert re.findall(r"StructField\(([a-z]\w+)", plan_of("source_metrics")) == list(
        METRIC_RULE.fields
    )


def test_heavy_hitter_sketches_are_merged_in_two_stages(plan_of):
    first_shuffle_keys, second_shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", plan_of("heavy_hitters")
    )
    assert (first_shuffle_keys.count("#"), second_shuffle_keys.count("#")) == (2, 1)


@pytest.mark.parametrize("name", ["corrected_resends", "resent_event_audit"])
def test_event_id_audits_avoid_window_functions(plan_of, name):
    assert "Window" not in plan_of(name)


@pytest.mark.usefixtures("sliced")
def test_log_lines_are_not_reparsed_for_detail_counts(plan_of):
    assert "log_text" not in plan_of("parse_job_logs")


def test_source_filter_is_pushed_down(plan_of):
    assert "EqualTo(source,mobile)" in plan_of("report_events_for_source")


@pytest.mark.parametrize("name", ["top_products_per_source", "store_backlog_audit"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["warehouse_event_history", "metrics_snapshot_changes"]
)
def test_rows_are_deduplicated_before_first_shuffle(plan_of, name):
    operators = re.findall(
        r"^\(\d+\) (HashAggregate|Exchange)", plan_of(name), re.MULTILINE
    )
    assert operators[0] == "HashAggregate"


@pytest.mark.usefixtures("sliced")
@pytest.mark.parametrize(
    "name",
    ["revenue_attribution", "job_run_history", "partition_health", "source_options"],
)
def test_hot_groups_are_partitioned_by_slice_without_cross_joins_or_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert re.search(r"hashpartitioning\([^)]*_slice", plan)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
