"""Test event version history on synthetic exports: shuffle volume, deduplication and edge cases."""

import re
from math import nan

import pytest

from tests.building import at, make_df, make_stored_event
from tests.comparing import assert_rows_equal
from tests.measuring import count_shuffled_rows
from tests.session_settings import SMALL_SLICE_CONF
from tillstream.plans.warehouse import event_versions
from tillstream.session import overridden
from tillstream.sources.datasets import WAREHOUSE_EVENTS

VERSION_COLUMNS = ["event_id", "version_no", "price", "valid_from", "valid_to"]


def build_event_versions(spark, rows):
    return event_versions(make_df(spark, WAREHOUSE_EVENTS, rows))


def test_each_row_is_shuffled_once_without_redundant_columns(spark, capsys):
    rows = [
        make_stored_event(f"e{i}", loaded_at=at(days=day))
        for i in range(50)
        for day in range(4)
    ]
    versions_df = build_event_versions(spark, rows)
    assert len(versions_df.collect()) == 50
    assert count_shuffled_rows(versions_df) == len(rows)
    versions_df.explain("formatted")
    column_counts = re.findall(
        r"Exchange\nInput \[(\d+)\].*\n.*hashpartitioning\(event_id#\d+, \d",
        capsys.readouterr().out,
    )
    assert set(column_counts) == {"3"}


def test_plan_has_single_sort(spark, capsys):
    build_event_versions(
        spark, [make_stored_event("a", loaded_at=at(days=day)) for day in range(2)]
    ).explain("formatted")
    assert len(re.findall(r"^\(\d+\) Sort", capsys.readouterr().out, re.MULTILINE)) == 1


@pytest.mark.usefixtures("sliced")
@pytest.mark.parametrize("event_id", ["retried", None])
def test_hot_key_duplicates_are_removed_before_shuffle(spark, event_id):
    rows = [make_stored_event(event_id, loaded_at=at())] * 5000 + [
        make_stored_event(event_id, price=2.0, loaded_at=at(days=1))
    ]
    versions_df = event_versions(
        make_df(spark, WAREHOUSE_EVENTS, rows).coalesce(4)
    ).select(*VERSION_COLUMNS)
    assert_rows_equal(
        versions_df,
        [(event_id, 1, 10.0, at(), at(days=1)), (event_id, 2, 2.0, at(days=1), None)],
    )
    assert 0 < count_shuffled_rows(versions_df) <= 4 + 2


@pytest.mark.parametrize("settings", [{}, SMALL_SLICE_CONF], ids=["whole", "sliced"])
def test_deduplication_handles_null_keys_blank_rows_and_hot_keys(spark, settings):
    rows = [
        make_stored_event("hot", price=float(day // 20 % 2), loaded_at=at(days=day))
        for day in range(60)
    ]
    rows += [make_stored_event("hot", price=1.0, loaded_at=at(days=20))] * 40
    rows += [
        make_stored_event(None, price=price, loaded_at=at(days=day))
        for day, price in enumerate([nan, nan, None])
    ]
    rows += [
        make_stored_event("undated", loaded_at=None),
        make_stored_event("undated", price=2.0, loaded_at=at()),
    ]
    rows += [{"event_id": "", "loaded_at": at(days=day)} for day in range(2)]
    expected = [
        ("hot", 1, 0.0, at(), at(days=20)),
        ("hot", 2, 1.0, at(days=20), at(days=40)),
        ("hot", 3, 0.0, at(days=40), None),
        (None, 1, nan, at(), at(days=2)),
        (None, 2, None, at(days=2), None),
        ("undated", 1, 10.0, None, at()),
        ("undated", 2, 2.0, at(), None),
        ("", 1, None, at(), None),
    ]
    with overridden(spark, settings):
        assert_rows_equal(
            build_event_versions(spark, rows * 2).select(*VERSION_COLUMNS), expected
        )
        assert build_event_versions(spark, []).collect() == []


def test_removes_duplicates_when_distinct_rows_share_load_time(spark):
    rows = [
        make_stored_event("a", price=price, loaded_at=at())
        for price in (1.0, 2.0, 1.0, 2.0)
    ]
    assert_rows_equal(
        build_event_versions(spark, rows).select("price"), [(1.0,), (2.0,)]
    )


def test_negative_zero_price_is_normalized(spark):
    rows = [
        make_stored_event("a", price=price, loaded_at=at(days=day))
        for day, price in enumerate([-0.0, 0.0])
    ]
    assert [str(row.price) for row in build_event_versions(spark, rows).collect()] == [
        "0.0"
    ]
