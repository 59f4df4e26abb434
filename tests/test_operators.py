"""Test the skew-handling operators against pure Python reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.building import at, columns
from tests.comparing import assert_rows_equal
from tillstream.functions.clock import MINUTE
from tillstream.operators import skew
from tillstream.operators.ordered import (
    MAX,
    MIN,
    NEAREST_NON_NULL,
    SUM,
    OrderedGroups,
    annotate,
    agg_preceding,
    agg_following,
    agg_cumulative,
)
from tillstream.operators.pairs import count_pairs
from tillstream.operators.ranking import get_latest_per_key
from tillstream.operators.spans import Sessionizer
from tillstream.plans.health import find_offset_gaps
from tillstream.session import overridden


@pytest.fixture
def skewed(spark):
    """Return (key, position, value) rows and their DataFrame, with two hot keys (one null) and long runs of null values."""
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            n,
            rng.choice([rng.randrange(99), *[None] * 6]),
        )
        for n in range(600)
    ]
    key, position, value = zip(*rng.sample(rows, len(rows)), strict=True)
    return rows, columns(spark, key=key, position=position, value=value)


@pytest.mark.usefixtures("sliced")
@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_aggregates_match_unsliced(skewed, keys):
    rows, df = skewed
    value_col = col("value")
    groups = OrderedGroups.of(df, keys, ["position"])
    assert groups.is_sliced
    result = groups.annotate(
        total=agg_cumulative(SUM, value_col),
        high=agg_preceding(MAX, value_col),
        previous=agg_preceding(NEAREST_NON_NULL, value_col),
        low=agg_following(MIN, value_col),
        upcoming=agg_following(NEAREST_NON_NULL, value_col),
    )

    expected = []
    for key, position, current_value in rows:
        group = [
            (pos, value)
            for other_key, pos, value in rows
            if value is not None and (other_key == key or not keys)
        ]
        preceding = [value for pos, value in group if pos < position]
        following = [value for pos, value in group if pos > position]
        total = (
            sum(preceding) + (current_value or 0)
            if preceding or current_value is not None
            else None
        )
        nearest = (preceding[-1] if preceding else None), (
            following[0] if following else None
        )
        expected.append(
            (
                position,
                total,
                max(preceding, default=None),
                nearest[0],
                min(following, default=None),
                nearest[1],
            )
        )
    assert_rows_equal(result.rows.drop("key", "value"), expected)


@pytest.mark.usefixtures("sliced")
def test_following_min_of_sort_column_ignores_nulls_and_handles_ties(skewed):
    rows, df = skewed
    sorted_rows = sorted(
        rows, key=lambda row: (-1 if row[2] is None else row[2], row[1])
    )
    expected = []
    for row_number, (key, position, _) in enumerate(sorted_rows, 1):
        following = [
            value
            for other_key, _, value in sorted_rows[row_number:]
            if other_key == key and value is not None
        ]
        expected.append((position, min(following, default=None)))
    result = annotate(
        df, ["key"], ["value", "position"], low=agg_following(MIN, col("value"))
    )
    assert_rows_equal(result.select("position", "low"), expected)


@pytest.mark.usefixtures("sliced")
def test_slice_boundaries_are_deterministic(skewed):
    first, second = (
        skew.find_hot_groups(skewed[1], ["key"], ["position"]).table.collect()
        for _ in range(2)
    )
    assert sorted(first) == sorted(second)


def test_small_groups_are_not_sliced(skewed):
    assert not OrderedGroups.of(skewed[1], ["key"], ["position"]).is_sliced


def test_hot_key_is_sliced_evenly_despite_tied_timestamps(spark):
    df = spark.range(90_000).withColumns(
        {"key": when(col("id") % 3 > 0, col("id")), "time": lit(0)}
    )
    with overridden(spark, {skew.SLICE_ROWS_SETTING: "1000"}):
        (hot_group,) = skew.find_hot_groups(df, ["key"], ["time", "id"]).table.collect()
        numbered_df = annotate(
            df, ["key"], ["time", "id"], number=agg_cumulative(SUM, lit(1))
        )
    boundaries = [0, *(boundary.id for boundary in hot_group["_cuts"]), 90_000]
    assert (
        max(end - start for start, end in zip(boundaries, boundaries[1:], strict=False))
        / 3
        < 3000
    )
    assert numbered_df.where(
        col("key").isNull() & (col("number") != col("id") / 3 + 1)
    ).isEmpty()


@pytest.mark.usefixtures("sliced")
def test_slice_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 5)
    assert skew.find_hot_groups(spark.range(10_000), [], ["id"]).most_slices == 5


@pytest.mark.usefixtures("sliced")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = skewed[1]
    lookup_df = columns(spark, key=["hot", "k1", "unused"], label=["H", "K", "U"])
    assert (
        skew.SaltedJoin(df, ["key"]).scatter(df).select("_salt").distinct().count() > 5
    )
    assert_rows_equal(
        skew.lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("sliced")
@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_prefilter_keeps_matching_keys_with_and_without_broadcast(
    spark, skewed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    rows, df = skewed
    keys_df = columns(spark, key=[None, "k1", "k1"])
    expected = [row for row in rows if row[0] in (None, "k1")]
    assert_rows_equal(skew.prefilter_by_keys(df, keys_df), expected)


def test_latest_per_key_returns_entire_row(spark):
    df = columns(
        spark,
        key=["a", "a", "a", "b"],
        version=[1, 2, None, None],
        value=["old", None, "seed", "only"],
    )
    assert_rows_equal(
        get_latest_per_key(df, ["key"], ["version"]),
        [("a", 2, None), ("b", None, "only")],
    )


def test_gap_equal_to_timeout_continues_session(spark):
    times = [
        at(minutes=1),
        at(minutes=31),
        at(minutes=31),
        at(minutes=61, microseconds=1),
    ]
    sessions_df = Sessionizer([], 30 * MINUTE, {"events": F.sum}).find(
        columns(spark, time=times, events=[1] * 4), "time"
    )
    assert_rows_equal(sessions_df, [(times[0], times[1], 3), (times[3], times[3], 1)])


@pytest.mark.usefixtures("sliced")
def test_counts_all_pairs_when_basket_spans_multiple_blocks(spark):
    rng = Random(2)
    baskets = defaultdict(set, {0: set(range(23))})
    for _ in range(120):
        baskets[rng.randrange(1, 40)].add(rng.randrange(8))
    basket, item = zip(
        *((basket_id, item) for basket_id, items in baskets.items() for item in items),
        strict=True,
    )
    expected = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    pair_counts_df = count_pairs(
        columns(spark, basket=basket, item=item), ["basket"], "item", block_items=4
    )
    assert_rows_equal(
        pair_counts_df, [(*pair, count) for pair, count in expected.items()]
    )


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    offsets_by_partition = {
        0: [-66, -1, 0, 63, 64, 127, 129],
        1: range(60, 200),
        2: [128, 191],
        3: [5, 2**62],
        4: [7],
    }
    partition_no, log_offset = zip(
        *(
            (partition, offset)
            for partition, offsets in offsets_by_partition.items()
            for offset in offsets
        ),
        strict=True,
    )
    expected = [
        (0, -66, 129, 4, 64),
        (1, 60, 199, 0, 0),
        (2, 128, 191, 1, 62),
        (3, 5, 2**62, 1, 2**62 - 6),
    ]
    gaps_df = find_offset_gaps(
        columns(spark, partition_no=partition_no, log_offset=log_offset)
    )
    assert_rows_equal(gaps_df, [*expected, (4, 7, 7, 0, 0)])
