"""Test the graph queries against pure Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest

from tests.building import make_event, message, read_table, write_topic
from tests.comparing import assert_rows_equal
from tillstream.plans import networks
from tillstream.schema import EVENT_TYPES
from tillstream.sources.datasets import STORED_EVENTS


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("sliced")
    return request.getfixturevalue(request.param)


def read_user_histories(data_dir, required_column, event_types):
    """Return each user's matching events, sorted by event time and event ID."""
    by_user = defaultdict(list)
    for row in read_table(data_dir, STORED_EVENTS):
        if row["event_type"] in event_types and None not in (
            row["user_id"],
            row["event_time"],
            row[required_column],
        ):
            by_user[row["user_id"]].append(row)
    return [
        sorted(rows, key=lambda row: (row["event_time"], row["event_id"]))
        for rows in by_user.values()
    ]


def test_conversion_chain(spark, data_dir):
    transitions = defaultdict(list)
    for history in read_user_histories(data_dir, "source", EVENT_TYPES):
        for row, next_row in pairwise([*history, None]):
            within_window = next_row and next_row["event_time"] - row[
                "event_time"
            ] <= timedelta(days=1)
            if row["event_type"] != "purchase":
                transitions[row["source"]].append(next_row if within_window else None)

    def get_conversion_probability(next_row):
        return (
            0
            if next_row is None
            else (
                1
                if next_row["event_type"] == "purchase"
                else probabilities[next_row["source"]]
            )
        )

    probabilities = dict.fromkeys(transitions, 0.0)
    for _ in range(20):
        probabilities = {
            source: sum(map(get_conversion_probability, targets)) / len(targets)
            for source, targets in transitions.items()
        }
    expected = [
        (source, len(targets), probabilities[source])
        for source, targets in transitions.items()
    ]
    assert_rows_equal(networks.source_conversion_chain(spark, data_dir), expected)


def test_browse_rank(spark, data_dir):
    views = read_user_histories(data_dir, "product_id", ["view"])
    out_links = {row["product_id"]: [] for history in views for row in history}
    for first, second in (pair for history in views for pair in pairwise(history)):
        within_window = second["event_time"] - first["event_time"] <= timedelta(
            minutes=30
        )
        if within_window and first["product_id"] != second["product_id"]:
            out_links[first["product_id"]].append(second["product_id"])

    scores = dict.fromkeys(out_links, 1 / len(out_links))
    for _ in range(20):
        contributions = Counter()
        for product, targets in out_links.items():
            for target in targets or out_links:
                contributions[target] += scores[product] / len(targets or out_links)
        scores = {
            product: 0.15 / len(out_links) + 0.85 * contributions[product]
            for product in out_links
        }
    in_degrees = Counter(target for targets in out_links.values() for target in targets)
    assert_rows_equal(
        networks.product_browse_rank(spark, data_dir),
        [(product, in_degrees[product], scores[product]) for product in out_links],
    )


@pytest.mark.usefixtures("sliced")
def test_identity_clusters_handle_long_chains_and_high_degree_devices(spark, tmp_path):
    chain = Random(5).sample([f"c{number:02d}" for number in range(40)], 40)
    gateway_users = ["", *(f"g{number}" for number in range(60))]
    user_device_pairs = [
        *(
            (user, f"link{index + side}")
            for index, user in enumerate(chain)
            for side in (0, 1)
        ),
        *((user, "") for user in gateway_users * 2),
        ("\U0001f6d2", "shared"),
        ("～", "shared"),
        ("shared", "own"),
        ("keyless", None),
        ("also keyless", None),
        (None, "own"),
    ]
    input_messages = [
        message(n, make_event(None, user_id=user), msg_key=key)
        for n, (user, key) in enumerate(user_device_pairs)
    ]
    clusters = [
        chain,
        gateway_users,
        ["\U0001f6d2", "～"],
        ["shared"],
        ["keyless"],
        ["also keyless"],
    ]
    expected = [
        (user, min(cluster), len(cluster)) for cluster in clusters for user in cluster
    ]
    assert_rows_equal(
        networks.identity_clusters(spark, write_topic(tmp_path, input_messages)),
        expected,
    )
