"""Test the ML jobs for model quality on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice
from random import Random

import numpy as np
import pytest

from tests.building import (
    at,
    make_event,
    message,
    read_table,
    make_stored_event,
    write_events,
    write_topic,
)
from tests.comparing import assert_rows_equal, assert_same_result, run_sql
from tillstream.models import (
    forecast,
    missing_source,
    propensity,
    recommendations,
    segments,
)
from tillstream.sources.datasets import STORED_EVENTS, TOPIC_MESSAGES, load


def read_complete_events(data_dir):
    rows = read_table(data_dir, STORED_EVENTS)
    return [
        row
        for row in rows
        if None not in (row["user_id"], row["product_id"], row["event_time"])
    ]


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, large_dir, job_log):
    scored = propensity.purchase_propensity(spark, large_dir).toPandas()
    positives = scored.bought.sum()
    ranks = scored.probability.rank()
    auc = (
        (ranks[scored.bought].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(scored) - positives)
    )
    assert auc > 0.65
    assert abs(scored.probability.mean() - scored.bought.mean()) < 0.03
    assert "area_under_roc=0." in job_log.text


@pytest.mark.usefixtures("sliced")
def test_propensity_labels_edge_cases_and_does_not_leak_future_events(
    spark, odd_dir, tmp_path
):
    rows = read_complete_events(odd_dir)

    def is_converted(cart_add):
        return any(
            row["event_type"] == "purchase"
            and (row["user_id"], row["product_id"])
            == (cart_add["user_id"], cart_add["product_id"])
            and timedelta()
            <= row["event_time"] - cart_add["event_time"]
            <= timedelta(days=1)
            for row in rows
        )

    scoring_rows = (
        row
        for row in rows
        if propensity.SCORE_FROM <= row["event_time"] < propensity.SCORE_UNTIL
    )
    cart_adds = [row for row in scoring_rows if row["event_type"] == "add_to_cart"]
    scored = {
        row.event_id: row
        for row in propensity.purchase_propensity(spark, odd_dir).collect()
    }
    assert {event_id: row.bought for event_id, row in scored.items()} == {
        row["event_id"]: is_converted(row) for row in cart_adds
    }
    assert all(0 <= row.probability <= 1 for row in scored.values())

    first_add = min(
        (row for row in cart_adds if row["user_id"] == "guest"),
        key=lambda row: row["event_time"],
    )
    history_dir = write_events(
        tmp_path,
        [
            first_add,
            *(row for row in rows if row["event_time"] < first_add["event_time"]),
        ],
    )
    (rescored,) = propensity.purchase_propensity(spark, history_dir).collect()
    assert rescored.probability == pytest.approx(
        scored[first_add["event_id"]].probability
    )


def test_propensity_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_events(
        tmp_path,
        [
            make_stored_event(
                "a", event_type="add_to_cart", event_time=propensity.SCORE_FROM
            )
        ],
    )
    assert_rows_equal(
        propensity.purchase_propensity(spark, data_dir), [("a", False, 0.5)]
    )


def test_segments_converge_with_low_within_cluster_variance(spark, large_dir):
    users = segments.user_segments(spark, large_dir).toPandas()
    points = np.log1p(users[list(segments.PROFILE_FEATURES)].to_numpy())
    assert sorted(users.segment.unique()) == list(range(5))
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() > 0.98
    assert (
        distances[range(len(users)), users.segment].sum()
        < 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segment_profiles_match_sql_on_edge_cases(spark, odd_dir):
    profiles_df = segments.user_segments(spark, odd_dir).drop("segment")
    assert_same_result(profiles_df, run_sql(odd_dir, segments.USER_PROFILES_SQL))


def test_identical_profiles_share_segment_with_fewer_points_than_segments(
    spark, tmp_path
):
    data_dir = write_events(
        tmp_path, [make_stored_event(user_id, user_id=user_id) for user_id in "abc"]
    )
    assert_rows_equal(
        segments.user_segments(spark, data_dir).select("segment"), [(0,)] * 3
    )


def test_user_with_overflowing_spend_gets_separate_segment(spark, tmp_path):
    outliers = [
        make_stored_event(
            event_id, user_id="whale", event_type="purchase", price=1.7e308
        )
        for event_id in "ab"
    ]
    users = segments.user_segments(
        spark, write_events(tmp_path, [*outliers, make_stored_event("c")])
    ).collect()
    assert {user.spend for user in users} == {0.0, float("inf")} and len(
        {user.segment for user in users}
    ) == 2


def check_recommendations(spark, data_dir):
    """Assert each user gets a full list of unseen products; return hit counts for the model and popularity baseline."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_complete_events(data_dir):
        (train if row["event_time"] < recommendations.TRAIN_UNTIL else holdout)[
            row["user_id"]
        ].add(row["product_id"])
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    by_popularity = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )

    rankings = defaultdict(dict)
    for user, position, product in recommendations.product_recommendations(
        spark, data_dir
    ).collect():
        rankings[user][position] = product
    assert set(rankings) <= set(train)
    hits = baseline_hits = 0
    for user, seen in train.items():
        popular = set(
            islice((product for product in by_popularity if product not in seen), 10)
        )
        recommended = set(rankings[user].values())
        assert sorted(rankings[user]) == list(range(1, len(popular) + 1))
        assert (
            len(recommended) == len(popular)
            and recommended <= user_counts.keys()
            and not recommended & seen
        )
        hits += len(recommended & holdout[user])
        baseline_hits += len(popular & holdout[user])
    return recommendations.HitMetrics(hits, baseline_hits)


def test_recommendations_outperform_popularity_baseline(spark, large_dir, job_log):
    hits = check_recommendations(spark, large_dir)
    assert hits.model > 1.8 * hits.popularity_baseline
    assert str(hits) in job_log.text


@pytest.mark.usefixtures("sliced")
def test_recommendations_are_complete_for_sparse_and_dense_histories(spark, tmp_path):
    histories = {
        "knows all": range(30),
        "knows most": range(27),
        "": [29],
        "other": [3, 4, 5],
    }
    rows = [
        make_stored_event(
            f"{user}{n}",
            user_id=user,
            product_id=f"p{n}" if n else "",
            event_time=at(seconds=n % 3),
        )
        for user, product_numbers in histories.items()
        for n in product_numbers
    ]
    rows += [
        make_stored_event(
            "late", user_id="newcomer", product_id="new", event_time=at(days=9)
        ),
        make_stored_event("x", product_id=None),
    ]
    check_recommendations(spark, write_events(tmp_path, rows))


def recommend_by_brute_force(histories):
    """Rank all unseen products per user and yield the top 10, given histories ordered by first interaction."""
    user_counts = Counter(
        product for history in histories.values() for product in history
    )
    by_popularity = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    radius = recommendations.NEARBY_STEPS
    cooccurrences = defaultdict(Counter)
    for history in histories.values():
        for step, product in enumerate(history):
            cooccurrences[product].update(
                history[max(step - radius, 0) : step]
                + history[step + 1 : step + radius + 1]
            )

    def get_top_product(scores):
        return max(
            scores, key=lambda product: (scores[product], -by_popularity.index(product))
        )

    def get_parent(product):
        baseline = recommendations.CHANCE_MARGIN * 2 * radius * user_counts[product]
        excess_counts = {
            other: count - baseline * (user_counts[other] / user_counts.total())
            for other, count in cooccurrences[product].items()
        }
        return min(product, get_top_product(excess_counts), key=by_popularity.index)

    clusters = {
        user: get_top_product(
            Counter(get_parent(get_parent(product)) for product in history)
        )
        for user, history in histories.items()
    }
    for user, seen in histories.items():
        cluster_popularity = Counter(
            product
            for other in histories
            if clusters[other] == clusters[user]
            for product in histories[other]
        )
        ranking = sorted(
            (product for product in by_popularity if product not in seen),
            key=lambda candidate: -cluster_popularity[candidate],
        )
        yield from (
            (user, position, product)
            for position, product in enumerate(ranking[:10], start=1)
        )


@pytest.mark.usefixtures("sliced")
def test_recommendations_match_brute_force_ranking(spark, tmp_path):
    rng = Random(6)
    categories = [
        ["", *(f"{category}{i}" for i in range(12))]
        for category in ("tea", "tool", "toy")
    ]
    histories = {
        f"u{i}": rng.sample(rng.choice(categories), rng.randint(1, 8))
        for i in range(60)
    }
    histories["guest"] = rng.sample(sorted(set().union(*categories)), 33)
    rows = [
        make_stored_event(
            f"{user}-{step}-{repeat}",
            user_id=user,
            product_id=product,
            event_time=at(minutes=step, hours=repeat),
        )
        for user, history in histories.items()
        for step, product in enumerate(history)
        for repeat in range(1 + step % 2)
    ]
    recommendations_df = recommendations.product_recommendations(
        spark, write_events(tmp_path, rows)
    )
    assert_rows_equal(recommendations_df, list(recommend_by_brute_force(histories)))


def test_forecast_halves_mae_of_mean_baseline(spark, large_dir):
    hourly = forecast.hourly_volume_forecast(spark, large_dir).toPandas()
    arrivals = [row["arrived_at"] for row in read_table(large_dir, TOPIC_MESSAGES)]
    train_count = sum(time < forecast.FORECAST_FROM for time in arrivals)
    assert len(hourly) == 168 and hourly.messages.sum() == len(arrivals) - train_count
    assert (hourly.forecast - hourly.messages).abs().mean() < 0.5 * (
        train_count / 504 - hourly.messages
    ).abs().mean()


def seasonal_volume(hour):
    return (40 if hour % 24 >= 12 else 20) * (2 if hour // 24 % 7 == 5 else 1)


def forecast_hour_start(hour):
    return forecast.FORECAST_FROM + timedelta(hours=hour)


def write_volumes(folder, volumes):
    times = [
        forecast_hour_start(hour)
        for hour, volume in volumes.items()
        for _ in range(volume)
    ]
    return write_topic(
        folder, [message(offset, None, time) for offset, time in enumerate(times)]
    )


@pytest.mark.usefixtures("foreign_session")
def test_forecast_learns_seasonality_and_ignores_incidents_and_holdout_week(
    spark, tmp_path
):
    volumes = (
        {hour: seasonal_volume(hour) for hour in range(-504, 0)}
        | dict.fromkeys(range(-300, -260), 0)
        | {-7: 3000, 5: 999}
    )
    expected = [
        (forecast_hour_start(hour), volumes.get(hour, 0), float(seasonal_volume(hour)))
        for hour in range(168)
    ]
    assert_rows_equal(
        forecast.hourly_volume_forecast(spark, write_volumes(tmp_path, volumes)),
        expected,
    )


def test_incidents_group_consecutive_anomalous_hours(spark, tmp_path):
    volume_overrides = {-48: 0, -47: 1, -46: 0, -45: 500, -44: 0, 5: 999}
    # These deviations are below the incident threshold and cancel out over two weeks.
    volume_overrides |= {30: 35, 31: 10, 30 - 168: 5, 31 - 168: 30}
    data_dir = write_volumes(
        tmp_path,
        {hour: seasonal_volume(hour) for hour in range(-504, 168)} | volume_overrides,
    )
    incidents = [
        (-48, -45, "outage", 1, 120.0),
        (-45, -44, "flood", 500, 40.0),
        (-44, -43, "outage", 0, 40.0),
    ]
    incidents.append((5, 6, "flood", 999, 20.0))
    expected = [
        (forecast_hour_start(start), forecast_hour_start(end), *details)
        for start, end, *details in incidents
    ]
    assert_rows_equal(forecast.volume_incidents(spark, data_dir), expected)


def test_incidents_use_topic_time_range_and_trailing_outage_requires_elapsed_time(
    spark, tmp_path
):
    shift = 50 * 168
    volumes = {shift + hour: seasonal_volume(hour) for hour in range(-504, 60)} | {
        shift - 48: 0,
        shift + 60: 1,
    }
    data_dir = write_volumes(tmp_path, volumes)
    outage = (
        forecast_hour_start(shift - 48),
        forecast_hour_start(shift - 47),
        "outage",
    )
    assert_rows_equal(
        forecast.volume_incidents(spark, data_dir).select(
            "began_at", "ended_at", "kind"
        ),
        [outage],
    )
    as_of_df = forecast.volume_incidents(
        spark, data_dir, forecast_hour_start(shift + 63)
    ).select("began_at", "ended_at", "kind")
    assert_rows_equal(
        as_of_df,
        [
            outage,
            (
                forecast_hour_start(shift + 60),
                forecast_hour_start(shift + 63),
                "outage",
            ),
        ],
    )


def test_sample_topic_has_one_outage_followed_by_spike_and_no_false_positives(
    spark, large_dir
):
    outage, spike = sorted(forecast.volume_incidents(spark, large_dir).collect())
    assert (outage.kind, outage.messages, outage.ended_at - outage.began_at) == (
        "outage",
        0,
        timedelta(hours=3),
    )
    assert (spike.kind, spike.began_at) == ("flood", outage.ended_at)


def test_source_inference_outperforms_majority_class_baseline(spark, large_dir):
    accuracy = missing_source.compute_holdout_accuracy(
        missing_source.infer_sources(load(spark, large_dir, TOPIC_MESSAGES))
    )
    assert accuracy["model"] > 0.8 > 2 * accuracy["baseline"]


def test_revenue_without_source_is_attributed_to_session_source(spark, tmp_path):
    payloads = [
        make_event(user_id=source, source=source, event_time=at(seconds=10 * i))
        for source, event_count in (("web", 30), ("mail", 12))
        for i in range(event_count)
    ]
    for price in ("7", "NaN", "bad"):
        payloads.append(
            make_event(
                user_id="mail", source=None, price=price, event_time=at(seconds=55)
            )
        )
    payloads += [make_event(user_id=None, source=None, price="3"), None]
    data_dir = write_topic(
        tmp_path, [message(offset, payload) for offset, payload in enumerate(payloads)]
    )
    result_df = missing_source.infer_missing_source(spark, data_dir).drop(
        "held_out_events", "held_out_recall"
    )
    assert_rows_equal(
        result_df, [("web", 30, 300.0, 1, 3.0), ("mail", 12, 120.0, 2, 7.0)]
    )
