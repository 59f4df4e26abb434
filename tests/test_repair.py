"""Test the repair of rejected events. All malformed values are synthetic."""

from tests.building import columns, publish_messages, make_event, messages
from tests.comparing import assert_rows_equal
from tillstream.plans.repair import repair_rejected_events, normalize_price
from tillstream.sources.datasets import STORED_EVENTS, STORED_METRICS
from tillstream.streaming import replay
from tillstream.streaming.ingest import start_events_job, start_metrics_job


def test_normalizes_only_unambiguous_prices(spark):
    repairable = {
        "$14.50": "14.50",
        "14,5 $": "14.5",
        "-1,249,000.00": "-1249000.00",
        "7": "7",
    }
    ambiguous = ["1,249", "1.249,00", "12,34.5", "1 2", "free", "10 €", "£10"]
    prices_df = columns(spark, sent=[*repairable, *ambiguous])
    expected = [*repairable.items(), *((text, text) for text in ambiguous)]
    assert_rows_equal(
        prices_df.select("sent", normalize_price(prices_df.sent)), expected
    )


def test_currency_symbol_is_configurable(spark):
    prices_df = columns(spark, sent=["10 €", "$10"])
    assert_rows_equal(
        prices_df.select(normalize_price(prices_df.sent, "€")), [("10",), ("$10",)]
    )


def test_replaying_repaired_events_stores_each_missing_id_once(spark, deployment):
    input_events = [
        make_event("lost", event_type="add-to-cart", price="$1"),
        make_event("lost", event_type="Purchase", price="2,50"),
        make_event("lost", price="free"),
        make_event("corrected by its producer", event_type="VIEW"),
        make_event("corrected by its producer"),
        make_event("beyond repair", event_type="VIEW", user_id=None),
    ]
    publish_messages(deployment, messages(*input_events))
    replay.publish_payloads(
        deployment.topic,
        replay.events_to_payloads(repair_rejected_events(deployment.topic.read(spark))),
    )
    deployment.run(start_events_job, start_metrics_job)

    stored_df = (
        deployment.keyed_table(STORED_EVENTS)
        .read()
        .select("event_id", "event_type", "price")
    )
    assert_rows_equal(
        stored_df,
        [("lost", "purchase", 2.5), ("corrected by its producer", "view", 10.0)],
    )
    assert_rows_equal(deployment.keyed_table(STORED_METRICS).read(), [("web", 2, 12.5)])
    assert repair_rejected_events(deployment.topic.read(spark)).isEmpty()
