"""Test approximate aggregations and sampling against exact results computed in Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest

from tests.building import (
    at,
    make_event,
    make_df,
    message,
    messages,
    make_stored_event,
    write_events,
    write_topic,
)
from tests.comparing import assert_same_result
from tillstream.operators.bloom import BloomFilter
from tillstream.plans import estimates, quality
from tillstream.sources.datasets import STORED_EVENTS, TOPIC_MESSAGES, load
from tillstream.sources.tables import KeyedTable
from tillstream.streaming.audience import approx_source_reach


def assert_close(estimate, exact, scale=None):
    assert abs(estimate - exact) <= max(3, 0.1 * (exact if scale is None else scale))


@pytest.fixture(scope="module")
def rows():
    """Return events with more users than a sketch counts exactly, a shared account, empty strings, nulls and pre-1970 dates."""
    rng = Random(4)
    return [
        make_stored_event(
            f"e{i}" if i else "",
            user_id=rng.choice(
                ["guest", "", None, *(f"u{rng.randrange(20_000)}" for _ in range(12))]
            ),
            product_id=f"p{int(rng.paretovariate(0.6))}",
            source=rng.choice(
                ["web", "web", "web", "mobile", "", f"s{rng.randrange(12)}"]
            ),
            event_time=at(
                days=rng.choice([0, 1, 2, 6, 7, 9, 30, -30_000]),
                seconds=rng.randrange(86_400),
            ),
        )
        for i in range(30_000)
    ]


@pytest.fixture(scope="module")
def sent(rows):
    return [
        message(offset, make_event(**{**row, "price": "1"}), at(days=5))
        for offset, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, rows, sent):
    folder = tmp_path_factory.mktemp("estimates")
    write_topic(folder, sent)
    return write_events(folder, rows)


def distinct_by_source(rows, field):
    values = defaultdict(set)
    for row in rows:
        values[row["source"]] |= {row[field]} - {None}
    return values


def test_source_reach_is_within_tolerance_and_ignores_duplicates(
    spark, data_dir, rows, sent, tmp_path
):
    reach_df = approx_source_reach(spark, data_dir)
    users, products = (
        distinct_by_source(rows, field) for field in ("user_id", "product_id")
    )
    assert {row.source: row.event_count for row in reach_df.collect()} == Counter(
        row["source"] for row in rows
    )
    for row in reach_df.collect():
        assert_close(row.users, len(users[row.source]))
        assert_close(row.products, len(products[row.source]))
    duplicated_dir = write_topic(
        tmp_path, [*({**row, "partition_no": 1} for row in reversed(sent)), *sent]
    )
    assert_same_result(
        approx_source_reach(spark, duplicated_dir).drop("event_count"),
        reach_df.drop("event_count"),
    )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir, rows):
    delays = defaultdict(list)
    for row in rows:
        if row["user_id"] is not None:
            delays[row["source"]].append(
                (at(days=5) - row["event_time"]).total_seconds()
            )
    result = estimates.approx_delay_quantiles(spark, data_dir).collect()
    assert len(result) == len(delays)
    for row in result:
        sorted_delays = sorted(delays[row.source])
        assert (row.messages, row.max_delay) == (len(sorted_delays), sorted_delays[-1])
        for name, q in estimates.QUANTILES.items():
            min_rank = math.floor((q - 0.005) * len(sorted_delays))
            max_rank = math.ceil((q + 0.005) * len(sorted_delays))
            assert (
                sorted_delays[max(min_rank, 1) - 1]
                <= row[name]
                <= sorted_delays[max_rank - 1]
            )


def test_heavy_hitters_include_all_at_one_percent_and_none_below_half_a_percent(
    spark, data_dir, rows
):
    result = estimates.heavy_hitters(spark, data_dir).collect()
    for field in estimates.MONITORED_FIELDS:
        counts = Counter(row[field] for row in rows if row[field] is not None)
        reported = {row.field_value: row for row in result if row.field_name == field}
        assert {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        } <= set(reported)
        for value, row in reported.items():
            assert row.field_total == counts.total()
            assert (
                counts[value]
                >= 0.005 * counts.total()
                >= abs(row.estimate - counts[value])
            )


def test_rolling_users_counts_distinct_users_over_seven_days(
    spark, data_dir, rows, tmp_path
):
    visits = defaultdict(list)
    for row in rows:
        if row["user_id"] is not None:
            visits[row["source"], row["event_time"].date()].append(row["user_id"])
    result = estimates.approx_rolling_users(spark, data_dir, str(tmp_path)).collect()
    assert (
        len(result)
        == len(visits)
        == KeyedTable(spark, str(tmp_path), estimates.DAILY_USERS).read().count()
    )
    for row in result:
        daily_user_ids = [
            visits.get((row.source, row.event_day - timedelta(days=lag)), [])
            for lag in range(7)
        ]
        assert row.event_count == len(daily_user_ids[0])
        assert_close(row.day_users, len(set(daily_user_ids[0])))
        assert_close(row.week_users, len(set().union(*daily_user_ids)))


def test_audience_overlap_of_the_ten_largest_sources(spark, data_dir, rows):
    event_counts = Counter(row["source"] for row in rows if row["user_id"] is not None)
    top_sources = sorted(
        event_counts, key=lambda source: (-event_counts[source], source)
    )[:10]
    users = distinct_by_source(rows, "user_id")
    result = estimates.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == list(
        combinations(sorted(top_sources), 2)
    )
    for row in result:
        union_size = len(users[row.source_a] | users[row.source_b])
        assert_close(row.either_users, union_size)
        assert_close(
            row.shared_users,
            len(users[row.source_a] & users[row.source_b]),
            scale=union_size,
        )


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_is_reusable(
    spark, rows, sent, tmp_path
):
    write_topic(
        tmp_path / "in",
        [
            *sent,
            message(-1, make_event(None)),
            message(-2, make_event("e1", price="bad")),
        ],
    )
    data_dir = write_events(tmp_path / "in", rows[::2])
    stored_ids = {row["event_id"] for row in rows[::2]}
    flags = {
        row.event_id: row
        for row in estimates.already_stored_filter(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    assert len(flags) == len(rows) and flags["e1"].messages == 2
    assert all(flags[event_id].maybe_stored for event_id in stored_ids)
    assert sum(row.maybe_stored for row in flags.values()) - len(stored_ids) < 0.02 * (
        len(rows) - len(stored_ids)
    )

    filter_bytes = sum(
        path.stat().st_size
        for path in (tmp_path / estimates.STORED_ID_FILTER).rglob("*.parquet")
    )
    assert filter_bytes < sum(map(len, stored_ids))
    bloom_filter = BloomFilter.at(spark, str(tmp_path), estimates.STORED_ID_FILTER)
    assert (
        bloom_filter.probe(load(spark, data_dir, STORED_EVENTS), "event_id", "found")
        .where("NOT found")
        .isEmpty()
    )


def test_reject_sample_is_stratified_by_first_fault_and_preserves_payloads(
    spark, tmp_path
):
    input_messages = messages(
        *[make_event(price="x", source=None)] * 60,
        *[make_event(event_type=None)] * 3,
        None,
        make_event(),
    )
    sample = quality.reject_sample(
        spark, write_topic(tmp_path, input_messages), output_dir=str(tmp_path)
    ).collect()
    assert Counter((row.first_fault, row.fault_messages) for row in sample) == {
        ("price", 60): 25,
        ("event_type", 3): 3,
        ("event_id", 1): 1,
    }
    stored_rows = (
        KeyedTable(spark, str(tmp_path), quality.REJECT_SAMPLE).read().collect()
    )
    assert {row.log_offset: row.payload for row in stored_rows} == {
        row.log_offset: input_messages[row.log_offset]["payload"] for row in sample
    }


def test_reject_sample_is_deterministic_per_seed_and_uniform(spark):
    invalid_messages = messages(*[make_event(price="x")] * 2000)

    def sample_offsets(topic_df, seed):
        return {
            row.log_offset
            for row in quality.sample_rejected_messages(topic_df, 400, seed).collect()
        }

    offsets = sample_offsets(make_df(spark, TOPIC_MESSAGES, invalid_messages), seed=1)
    assert offsets == sample_offsets(
        make_df(spark, TOPIC_MESSAGES, invalid_messages[::-1]).repartition(3), seed=1
    )
    assert offsets != sample_offsets(
        make_df(spark, TOPIC_MESSAGES, invalid_messages), seed=2
    )
    assert all(
        70 < count < 130
        for count in Counter(offset // 500 for offset in offsets).values()
    )
