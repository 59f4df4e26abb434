"""Impute missing event sources and estimate each source's unreported revenue.

Events occur in sessions, and a session usually has one source. Each event therefore has three candidates: the
source of the sender's previous event, the source of their next event, and the most common source overall. The best
candidate is learned from valid messages for each feature combination (`situation`): the time gaps to those two
events, whether their sources agree, and whether the event is a purchase.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    floor,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.clock import seconds_between
from tillstream.functions.numbers import is_finite, sum_if, round_to_cents
from tillstream.logs import get_job_logger
from tillstream.operators.ordered import (
    NEAREST_NON_NULL,
    annotate,
    agg_preceding,
    agg_following,
)
from tillstream.operators.parsing import with_event_timestamp
from tillstream.operators.rules import METRIC_RULE
from tillstream.schema import MESSAGE_ID, PURCHASE
from tillstream.sources.datasets import load_messages
from tillstream.sources.scratch import materialize

SENDER_KEYS = ("user_id", "msg_key")
CANDIDATE_COLUMNS = ("previous_source", "next_source", "commonest_source")
HOLDOUT_FRACTION = 0.1
# Time gaps are binned by powers of four seconds, up to about twelve days.
DISTANCE_BINS = 10

log = get_job_logger("missing_source")


def _distance_bin(neighbour_col: str) -> Column:
    """Return the log-scale bin of the time gap to a neighbouring event, or -1 if there is no neighbour."""
    seconds = F.abs(seconds_between(f"{neighbour_col}.moment", "moment"))
    exponent = floor(F.log(4.0, seconds + 1))
    return when(col(neighbour_col).isNull(), -1).otherwise(
        least(exponent, lit(DISTANCE_BINS))
    )


def _with_candidate_sources(events: DataFrame) -> DataFrame:
    labelled = when(col("is_training"), struct("moment", "source"))
    with_neighbours = annotate(
        events,
        SENDER_KEYS,
        ["moment", *MESSAGE_ID],
        previous=agg_preceding(NEAREST_NON_NULL, labelled),
        next=agg_following(NEAREST_NON_NULL, labelled),
    )
    source_counts = events.where("is_training").groupBy("source").count()
    features = struct(
        _distance_bin("previous").alias("since"),
        _distance_bin("next").alias("until"),
        col("previous.source").eqNullSafe(col("next.source")).alias("agree"),
        "is_purchase",
    )
    return with_neighbours.select(
        *events.columns,
        features.alias("situation"),
        col("previous.source").alias("previous_source"),
        col("next.source").alias("next_source"),
        source_counts.select(max_by("source", struct("count", "source")))
        .scalar()
        .alias("commonest_source"),
    )


def infer_sources(messages: DataFrame, seed: int = 0) -> DataFrame:
    """Return `inferred_source` for every event that passes METRIC_RULE or fails it only for a missing source.

    A random fraction of valid events is held out for evaluation (`is_training` is false). Their sources are hidden
    from both the model and neighbouring events to prevent label leakage.
    """
    split_value = xxhash64(lit(seed), *MESSAGE_ID) / 2.0**64 + 0.5
    parsed = METRIC_RULE.read(messages, "user_id", "event_time")
    events = with_event_timestamp(
        parsed.where(METRIC_RULE.passes(apart_from="source"))
    ).select(
        *MESSAGE_ID,
        *SENDER_KEYS,
        "source",
        "price_value",
        coalesce("event_instant", "arrived_at").alias("moment"),
        (col("event_type") == PURCHASE).alias("is_purchase"),
        (col("source").isNotNull() & (split_value >= HOLDOUT_FRACTION)).alias(
            "is_training"
        ),
    )
    with_candidates = materialize(
        _with_candidate_sources(materialize(events)).drop(*SENDER_KEYS, "moment")
    )

    correct_counts = array(
        *(count_if(col(candidate) == col("source")) for candidate in CANDIDATE_COLUMNS)
    )
    best_candidate = (
        array_position(correct_counts, array_max(correct_counts))
        .cast("int")
        .alias("best_guess")
    )
    # Safe to broadcast: one row per feature combination, and only a few hundred are possible.
    model = broadcast(
        with_candidates.where("is_training").groupBy("situation").agg(best_candidate)
    )
    inferred_source = coalesce(
        element_at(array(*CANDIDATE_COLUMNS), col("best_guess")), *CANDIDATE_COLUMNS
    )
    return with_candidates.join(model, "situation", "left").select(
        *MESSAGE_ID,
        "source",
        "price_value",
        "is_training",
        "commonest_source",
        inferred_source.alias("inferred_source"),
    )


def compute_holdout_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the holdout accuracy of the model and of a baseline that always predicts the most common source."""
    holdout = predictions.where(col("source").isNotNull() & ~col("is_training"))
    accuracies = (
        avg(col(prediction_col).eqNullSafe(col("source")).cast("double")).alias(name)
        for name, prediction_col in (
            ("model", "inferred_source"),
            ("baseline", "commonest_source"),
        )
    )
    return holdout.agg(*accuracies).first().asDict()


def infer_missing_source(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the reported and imputed event counts and revenue for each source.

    Revenue includes only finite prices. `held_out_recall` is the fraction of the source's held-out events that the
    model correctly attributed to it.
    """
    predictions = infer_sources(load_messages(spark, data_dir), seed)
    log.info("accuracy on held-out events: %s", compute_holdout_accuracy(predictions))
    is_reported = col("is_reported")
    price = col("price_value")
    is_held_out = is_reported & ~col("is_training")
    return (
        predictions.withColumns(
            {
                "is_reported": col("source").isNotNull(),
                "is_traced": col("source").eqNullSafe(col("inferred_source")),
                "source": coalesce("source", "inferred_source"),
            }
        )
        .groupBy("source")
        .agg(
            count_if(is_reported).alias("reported_events"),
            round_to_cents(sum_if(is_reported & is_finite(price), price)).alias(
                "reported_revenue"
            ),
            count_if(~is_reported).alias("inferred_events"),
            round_to_cents(sum_if(~is_reported & is_finite(price), price)).alias(
                "unreported_revenue"
            ),
            count_if(is_held_out).alias("held_out_events"),
            avg(when(is_held_out, col("is_traced").cast("double"))).alias(
                "held_out_recall"
            ),
        )
    )
