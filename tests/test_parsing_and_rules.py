"""Test message parsing and validation rules. All payloads, including malformed ones, are synthetic."""

import json
from dataclasses import replace

from tests.building import make_event, make_df, messages, write_table
from tests.comparing import assert_rows_equal
from tillstream.operators.parsing import (
    body_keys,
    parse_messages,
    parse_events,
    to_payload,
)
from tillstream.operators.rules import INVALID, METRIC_RULE, RAW_RULE, UNDECIDED, VALID
from tillstream.plans.validation import apply_rule_filter, validate_replay_events
from tillstream.schema import EVENT_FIELDS
from tillstream.sources.datasets import REPLAY_EVENTS, TOPIC_MESSAGES

VALIDATION_CASES = [
    (make_event(), VALID, VALID),
    (make_event(None), INVALID, INVALID),
    (make_event(user_id=None), INVALID, VALID),
    (make_event(event_type=None), UNDECIDED, UNDECIDED),
    (make_event(event_type=None, user_id=None), INVALID, UNDECIDED),
    (make_event(event_type=None, price=None), INVALID, INVALID),
    (make_event(event_type="refund"), INVALID, INVALID),
    (make_event(event_type="VIEW"), INVALID, INVALID),
    (make_event(event_type="view "), INVALID, INVALID),
    (make_event(product_id=None), VALID, VALID),
    (make_event(price=None), INVALID, INVALID),
    (make_event(price="free"), INVALID, INVALID),
    (make_event(price="-1"), VALID, VALID),
    (make_event(event_time=None), INVALID, VALID),
    (make_event(event_time="whenever"), VALID, VALID),
    (make_event(source=None), INVALID, INVALID),
    (make_event("", user_id="", event_time="", source="", price="NaN"), VALID, VALID),
    ("not json", INVALID, INVALID),
    (None, INVALID, INVALID),
]


def topic(spark, payloads):
    return make_df(spark, TOPIC_MESSAGES, messages(*payloads))


def test_invalid_payloads_are_classified_and_yield_null_fields(spark):
    kind_by_payload = {
        None: "missing",
        **dict.fromkeys([b"", b" \t\r\n", b"\x0b\x0c"], "blank"),
        **dict.fromkeys(
            [b"{}", b'{"Event_ID": "1"}', b'{"nested": {"event_id": "1"}}'], "object"
        ),
        **dict.fromkeys(
            [
                b"null",
                b"5",
                b'"text"',
                b"[]",
                b'[{"event_id": "1"}]',
                b"hello",
                b"\xff",
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [b'{"event_id": "1", "price": NaN}', b'{"event_id": "1", "source": "a\n}'],
            "malformed",
        ),
    }
    parsed_df = parse_messages(topic(spark, kind_by_payload)).select(
        "payload", "body_kind", *EVENT_FIELDS
    )
    assert_rows_equal(
        parsed_df,
        [(payload, kind, *[None] * 7) for payload, kind in kind_by_payload.items()],
    )


def test_truncated_payload_yields_null_fields(spark):
    payload = json.dumps(make_event(price=12.5))
    parsed_df = parse_messages(
        topic(spark, [payload[:length] for length in range(1, len(payload))])
    )
    assert_rows_equal(
        parsed_df.select("body_kind", *EVENT_FIELDS).distinct(),
        [("malformed", *[None] * 7)],
    )


def test_detects_malformed_json_in_unselected_fields(spark):
    suffixes = [b'"a\n"}', b'"\\q"}', b"NaN}", b"01}", b"[1,]}", b'"cut']
    payloads = [b'{"event_id": "1", "source": ' + suffix for suffix in suffixes]
    parsed_df = parse_messages(topic(spark, payloads), ["event_id"])
    assert "source" not in parsed_df.columns
    assert_rows_equal(
        parsed_df.select("body_kind", "event_id"), [("malformed", None)] * len(payloads)
    )


def test_parses_json_objects_leniently(spark):
    prices = {
        b'{"price": 19.99}': "19.99",
        b'{"price": true}': "true",
        b'{"price": {"net":[1,2]}}': '{"net":[1,2]}',
        b'{"price": "1", "price": "2"}': "2",
        b'{"price": "1", "price": null}': None,
        b"{'price': '3'}": "3",
        b'{"price": "4"} and more': "4",
        b'{\n"price":\t" \\u0035\\" "\n}': ' 5" ',
        b'{"_unparsed": "x", "price": "6"}': "6",
        b'{"padding": "' + b"x" * 100_000 + b'", "price": "7"}': "7",
    }
    assert_rows_equal(
        parse_messages(topic(spark, prices)).select("payload", "price"),
        list(prices.items()),
    )


def test_body_keys_returns_distinct_top_level_keys(spark):
    keys_df = topic(
        spark, [b'{"a": null, "b": {"c": 1}, "a": 2}', b'[{"a": 1}]']
    ).select("log_offset", body_keys())
    assert_rows_equal(keys_df, [(0, ["a", "b"]), (1, None)])


def test_events_round_trip_through_json(spark):
    input_events = [
        make_event('q"\\\n\U0001f6d2', price=" 1e3 ", source=""),
        dict.fromkeys(EVENT_FIELDS),
    ]
    payloads_df = make_df(spark, REPLAY_EVENTS, input_events).select(
        to_payload().alias("payload")
    )
    assert_rows_equal(
        parse_messages(payloads_df).select(*EVENT_FIELDS),
        [tuple(event.values()) for event in input_events],
    )


def test_raw_and_metric_rule_verdicts(spark):
    events_df = parse_events(
        topic(spark, [payload for payload, *_ in VALIDATION_CASES])
    )
    verdicts_df = events_df.select(
        "log_offset",
        RAW_RULE.verdict().alias("raw"),
        METRIC_RULE.verdict().alias("metric"),
    )
    assert_rows_equal(
        verdicts_df,
        [
            (offset, raw, metric)
            for offset, (_, raw, metric) in enumerate(VALIDATION_CASES)
        ],
    )


def test_undecided_events_match_neither_filter_unless_reject_undecided_is_set(spark):
    events_df = make_df(
        spark,
        REPLAY_EVENTS,
        [
            make_event("good"),
            make_event("bad", price="x"),
            make_event("open", event_type=None),
        ],
    )
    strict_rule = replace(RAW_RULE, reject_undecided=True)
    assert_rows_equal(
        apply_rule_filter(events_df, RAW_RULE.valid).select("event_id", "price"),
        [("good", 10.0)],
    )
    assert_rows_equal(
        apply_rule_filter(events_df, RAW_RULE.invalid).select("event_id", "price"),
        [("bad", None)],
    )
    assert_rows_equal(
        apply_rule_filter(events_df, strict_rule.invalid).select("event_id"),
        [("bad",), ("open",)],
    )


def test_allowed_event_types_are_configurable(spark, tmp_path):
    events_df = make_df(
        spark,
        REPLAY_EVENTS,
        [make_event("seen"), make_event("returned", event_type="refund")],
    )
    refund_rule = replace(METRIC_RULE, event_types=("refund",))
    assert_rows_equal(
        apply_rule_filter(events_df, refund_rule.valid).select("event_id"),
        [("returned",)],
    )

    data_dir = write_table(tmp_path, REPLAY_EVENTS, events_df.collect())
    verdicts_df = validate_replay_events(spark, data_dir, event_types=["refund"]).drop(
        "line_no"
    )
    assert_rows_equal(
        verdicts_df, [("seen", INVALID, INVALID), ("returned", VALID, VALID)]
    )
