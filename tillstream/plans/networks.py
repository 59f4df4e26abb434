"""Graph analytics on events: source transitions, product links and devices shared between users."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillstream.functions.clock import DAY, is_within
from tillstream.functions.numbers import null_to_zero
from tillstream.operators.graph import (
    find_connected_components,
    compute_page_rank,
    propagate,
)
from tillstream.operators.ordered import (
    NEAREST_NON_NULL,
    annotate,
    agg_preceding,
    agg_following,
)
from tillstream.operators.parsing import parse_messages
from tillstream.operators.skew import lookup_join
from tillstream.schema import EVENT_ORDER, EVENT_TYPES, PURCHASE, VIEW, SESSION_GAP
from tillstream.sources.datasets import STORED_EVENTS, load, load_messages
from tillstream.sources.scratch import materialize


def count_source_transitions(events: DataFrame, patience: timedelta) -> DataFrame:
    """Count transitions from each source to a purchase (`converts`), a next source or a drop-off.

    A drop-off means the user has no next event within `patience`.
    """
    valid_events = events.where(col("event_type").isin(*EVENT_TYPES)).dropna(
        subset=["user_id", "event_time", "source"]
    )
    next_event_agg = agg_following(
        NEAREST_NON_NULL, struct("event_time", "event_type", "source")
    )
    next_event = when(
        is_within("upcoming.event_time", "event_time", patience), col("upcoming")
    )
    converts = next_event["event_type"].eqNullSafe(PURCHASE)
    return (
        annotate(valid_events, ["user_id"], EVENT_ORDER, upcoming=next_event_agg)
        .where(col("event_type") != PURCHASE)
        .groupBy(
            "source",
            converts.alias("converts"),
            when(~converts, next_event["source"]).alias("next_source"),
        )
        .count()
    )


def compute_conversion_probabilities(
    events: DataFrame, steps: int, patience: timedelta
) -> DataFrame:
    """Compute each source's probability of conversion within `steps` transitions, using a Markov chain."""
    transitions = materialize(count_source_transitions(events, patience))
    sources = transitions.groupBy("source").agg(F.sum("count").alias("moves"))
    probability = col("count") / col("moves")
    # Reverse the edges, since conversion probability propagates backwards. A terminal transition (purchase or
    # drop-off) becomes a zero-weight self-loop that contributes only its constant term.
    edges = lookup_join(transitions, sources, ["source"]).select(
        coalesce("next_source", "source").alias("origin"),
        col("source").alias("target"),
        when(col("next_source").isNotNull(), probability)
        .otherwise(0.0)
        .alias("weight"),
        when(col("converts"), probability).otherwise(0.0).alias("constant"),
    )
    initial = sources.select(col("source").alias("node"), lit(0.0).alias("value"))
    return sources.join(
        propagate(materialize(edges), initial, steps).toDF(
            "source", "conversion_chance"
        ),
        "source",
    )


def count_product_transitions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count consecutive views of different products within `gap`; `came_from` is null for all other views."""
    views = events.where(col("event_type") == VIEW).dropna(
        subset=["user_id", "product_id", "event_time"]
    )
    previous_product = col("previous.product_id")
    is_link = is_within("previous.event_time", "event_time", gap) & (
        previous_product != col("product_id")
    )
    return (
        annotate(
            views,
            ["user_id"],
            EVENT_ORDER,
            previous=agg_preceding(
                NEAREST_NON_NULL, struct("event_time", "product_id")
            ),
        )
        .groupBy(when(is_link, previous_product).alias("came_from"), "product_id")
        .count()
    )


def rank_products(events: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each viewed product with its incoming link count and PageRank score. The scores sum to 1."""
    transitions = materialize(count_product_transitions(events))
    is_link = col("came_from").isNotNull()
    products = transitions.groupBy("product_id").agg(
        null_to_zero(F.sum(when(is_link, col("count")))).alias("links_in")
    )
    links = transitions.where(is_link).toDF("origin", "target", "count")
    scores = compute_page_rank(
        products.select(col("product_id").alias("node")), links, iterations, damping
    )
    return products.join(scores.toDF("product_id", "score"), "product_id")


def cluster_users(messages: DataFrame) -> DataFrame:
    """Cluster users by shared message keys, returning each user's cluster ID (its minimum user ID) and cluster size.

    A device's users are linked to its minimum user ID rather than pairwise, so a gateway adds one edge per user.
    """
    user_messages = parse_messages(messages, ["user_id"]).where(
        col("user_id").isNotNull()
    )
    user_keys = materialize(user_messages.select("user_id", "msg_key").distinct())
    keyed = user_keys.where(col("msg_key").isNotNull())
    devices = keyed.groupBy("msg_key").agg(
        F.min("user_id").alias("root"), count("*").alias("users")
    )
    edges = lookup_join(keyed, devices.where(col("users") > 1), ["msg_key"]).where(
        col("user_id") != col("root")
    )
    roots = find_connected_components(
        edges.select(col("user_id").alias("node"), "root")
    ).toDF("user_id", "cluster_id")

    members = user_keys.select("user_id").distinct().join(roots, "user_id", "left")
    sizes = roots.groupBy("cluster_id").agg(count("*").alias("others"))
    members_with_sizes = lookup_join(
        members.withColumn("cluster_id", coalesce("cluster_id", "user_id")),
        sizes,
        ["cluster_id"],
        "left",
        like=roots,
    )
    return members_with_sizes.select(
        "user_id", "cluster_id", (null_to_zero("others") + 1).alias("cluster_size")
    )


def source_conversion_chain(
    spark: SparkSession, data_dir: str, steps: int = 20, patience: timedelta = DAY
) -> DataFrame:
    """Report the probability that a user starting from each source purchases within `steps` steps, via any source."""
    return compute_conversion_probabilities(
        load(spark, data_dir, STORED_EVENTS), steps, patience
    )


def product_browse_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank products by PageRank over consecutive product views."""
    return rank_products(load(spark, data_dir, STORED_EVENTS), iterations, damping)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user IDs that are connected by shared devices, directly or transitively."""
    return cluster_users(load_messages(spark, data_dir))
