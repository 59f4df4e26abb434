"""Test edge cases in the resent-event audits that randomized data may not cover."""

import math

from tests.building import BASE_MONDAY, at, make_event, make_df, message, messages
from tests.comparing import assert_rows_equal
from tillstream.plans.reconciliation import (
    classify_rejected_events,
    find_duplicate_event_ids,
)
from tillstream.sources.datasets import TOPIC_MESSAGES


def test_duplicate_audit_compares_prices_numerically_and_excludes_first_from_surplus(
    spark,
):
    prices_by_id = {
        "zero": ["1", "0", "-0.0", "1.0"],
        "signed zero": ["-0", "0"],
        "nan": ["NaN", "nan"],
        "nan first": ["NaN", "2"],
        "huge first": ["1e300", "0.01"],
        "once": ["5"],
    }
    input_messages = messages(
        *(
            make_event(event_id, price=price)
            for event_id, prices in prices_by_id.items()
            for price in prices
        )
    )
    audit_df = find_duplicate_event_ids(
        make_df(spark, TOPIC_MESSAGES, input_messages)
    ).select("event_id", "copies", "versions", "surplus_revenue")
    equal_price_rows = [
        ("zero", 4, 2, 1.0),
        ("signed zero", 2, 1, 0.0),
        ("nan", 2, 1, math.nan),
    ]
    assert_rows_equal(
        audit_df,
        [*equal_price_rows, ("nan first", 2, 2, 2.0), ("huge first", 2, 2, 0.01)],
    )


def test_only_strictly_later_message_corrects_rejected_event(spark):
    attempts_by_id = {
        "at once": [(0, "x"), (0, "1")],
        "before": [(-1, "1"), (0, "x")],
        "before and after": [(-1, "1"), (0, "x"), (2, "1"), (3, "x"), (4, "1")],
        "never": [(0, "x"), (1, "x")],
    }
    arrivals = [
        (make_event(event_id, price=price), at(seconds=seconds))
        for event_id, attempts in attempts_by_id.items()
        for seconds, price in attempts
    ]
    messages_df = make_df(
        spark,
        TOPIC_MESSAGES,
        [message(offset, *arrival) for offset, arrival in enumerate(arrivals)],
    )
    expected = [
        ("at once", 1, BASE_MONDAY, None, "already_stored"),
        ("before", 1, BASE_MONDAY, None, "already_stored"),
        ("before and after", 2, BASE_MONDAY, at(seconds=2), "corrected"),
        ("never", 2, BASE_MONDAY, None, "lost"),
    ]
    assert_rows_equal(classify_rejected_events(messages_df), expected)
