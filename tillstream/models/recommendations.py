"""Product recommendations based on the interactions of users with similar preferences.

Each product's parent is the product it co-occurs with most in excess of chance, if that one is more popular.
This groups products into clusters, and a user's `taste` is the cluster they interacted with most. Products are then
ranked for each user by popularity among users with that taste, then by overall popularity. Since rankings are shared,
looking up a few ranks per user gives the exact top unseen products without a user-product cross join.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tillstream.functions.numbers import null_to_zero
from tillstream.logs import get_job_logger
from tillstream.operators.ordered import (
    SUM,
    OrderedGroups,
    annotate,
    agg_following,
    agg_cumulative,
)
from tillstream.operators.ranking import get_top_n_per_group
from tillstream.operators.skew import lookup_join
from tillstream.sources.datasets import STORED_EVENTS, load
from tillstream.sources.scratch import materialize

TRAIN_UNTIL = datetime(2025, 2, 24, tzinfo=UTC)

# The next two values were tuned on the last four days before TRAIN_UNTIL, using a model trained on earlier days.
# Two products co-occur if a user's first interactions with them are at most this many steps apart.
NEARBY_STEPS = 6
# Discount this multiple of the expected co-occurrence count, or the bestseller would be every product's parent.
CHANCE_MARGIN = 1.25

log = get_job_logger("recommendations")


class HitMetrics(NamedTuple):
    """Counts of recommended products that users later interacted with."""

    model: int
    popularity_baseline: int


class Recommender:
    """Recommender trained on (user, product, time) events. A product's internal `item` ID is its popularity rank."""

    def __init__(self, train_df: DataFrame):
        interactions = materialize(
            train_df.groupBy("user_id", "product_id").agg(
                F.min("event_time").alias("met_at")
            )
        )
        ranked = _rank_by_user_count(interactions, [], "product_id")
        self._items = materialize(
            ranked.select("product_id", col("rank").alias("item"), "users")
        )
        self._item_count, self._steps = self._items.agg(
            F.count("*"), null_to_zero(F.sum("users"))
        ).first()

        histories = OrderedGroups.of(
            lookup_join(interactions, self._items, ["product_id"]),
            ["user_id"],
            ["met_at", "product_id"],
            like=interactions,
        ).annotate(
            step=agg_cumulative(SUM, lit(1)), steps_left=agg_following(SUM, lit(1))
        )
        num_seen = col("step") + null_to_zero("steps_left")
        self._trails = materialize(
            histories.rows.select(
                "user_id", "item", "users", "step", num_seen.alias("known")
            )
        )

    def recommend(self, count: int) -> DataFrame:
        """Return each user's top `count` unseen products with their positions."""
        histories = materialize(
            lookup_join(self._trails.drop("users"), self._tastes(), ["user_id"])
        )
        rankings = _rank_by_user_count(histories, ["taste"], "item")
        candidates = lookup_join(
            self._with_ranks(histories, count, "user_id", "taste"),
            rankings,
            ["taste", "rank"],
        )
        return self._best(
            self._popular_items(count).unionByName(
                candidates.select("user_id", "item", "users")
            ),
            count,
        )

    def most_popular(self, count: int) -> DataFrame:
        """Return each user's top `count` unseen products by overall popularity, as a baseline."""
        return self._best(self._popular_items(count), count)

    def _leaders(self) -> DataFrame:
        """Return each item's parent (`leader`): its most associated item, or itself if that item is less popular."""
        offsets = [
            offset for offset in range(-NEARBY_STEPS, NEARBY_STEPS + 1) if offset
        ]
        nearby = self._trails.select(
            "user_id",
            col("item").alias("companion"),
            (col("users") / self._steps).alias("share"),
            explode(array(*(col("step") + offset for offset in offsets))).alias("step"),
        )
        pair_counts = (
            self._trails.join(nearby, ["user_id", "step"])
            .groupBy("item", "users", "companion", "share")
            .count()
        )
        excess_count = col("count") - CHANCE_MARGIN * len(offsets) * col("users") * col(
            "share"
        )
        best_match = max_by("companion", struct(excess_count, -col("companion")))
        return pair_counts.groupBy("item").agg(
            least(best_match, "item").alias("leader")
        )

    def _tastes(self) -> DataFrame:
        """Return the cluster each user interacted with most. An item's cluster ID is its parent's parent."""
        parents = materialize(self._leaders())
        clusters = lookup_join(parents, parents.toDF("leader", "taste"), ["leader"])
        counts = (
            lookup_join(self._trails, clusters, ["item"])
            .groupBy("user_id", "taste")
            .count()
        )
        return counts.groupBy("user_id").agg(
            max_by("taste", struct("count", -col("taste"))).alias("taste")
        )

    def _with_ranks(self, histories: DataFrame, count: int, *columns: str) -> DataFrame:
        """Generate enough ranks per user that `count` remain in any ranking after excluding seen items.

        Each history row yields one rank and the last yields `count` more, so a long history stays distributed.
        """
        step = col("step")
        last_rank = when(
            step == col("known"), least(step + count, lit(self._item_count))
        ).otherwise(step)
        return histories.select(
            *columns, explode(sequence(step, last_rank)).alias("rank")
        )

    def _popular_items(self, count: int) -> DataFrame:
        return (
            self._with_ranks(self._trails, count, "user_id")
            .toDF("user_id", "item")
            .withColumn("users", lit(0))
        )

    def _best(self, candidates: DataFrame, count: int) -> DataFrame:
        """Return each user's top unseen candidates, ranked by the number of `users` with the same taste."""
        seen = self._trails.select("user_id", "item", lit(True).alias("is_known"))
        unseen = (
            candidates.unionByName(seen, allowMissingColumns=True)
            .groupBy("user_id", "item")
            .agg(F.max("users").alias("users"), F.max("is_known").alias("is_known"))
            .where(col("is_known").isNull())
        )
        top_items = get_top_n_per_group(
            unseen, ["user_id"], [desc("users"), "item"], count
        )
        top_products = lookup_join(
            materialize(top_items.select("user_id", "position", "item")),
            self._items,
            ["item"],
        )
        return top_products.select("user_id", "position", "product_id")


def _rank_by_user_count(
    interactions: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Count `users` per item and `rank` each group's items by that count. Expects one row per user and item."""
    user_counts = materialize(
        interactions.groupBy(*group_cols, item_col).agg(F.count("*").alias("users"))
    )
    sortable = user_counts.withColumn("obscurity", -col("users"))
    return annotate(
        sortable, group_cols, ["obscurity", item_col], rank=agg_cumulative(SUM, lit(1))
    ).drop("obscurity")


def count_hits(recommendations: DataFrame, holdout_df: DataFrame) -> int:
    """Count the recommendations whose user and product match a holdout event."""
    join_keys = ["user_id", "product_id"]
    return recommendations.join(
        holdout_df.select(*join_keys).distinct(), join_keys
    ).count()


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = TRAIN_UNTIL,
    count: int = 10,
) -> DataFrame:
    """Recommend the top unseen products for each user, ranked by relevance."""
    events = (
        load(spark, data_dir, STORED_EVENTS)
        .select("user_id", "product_id", "event_time")
        .dropna()
    )
    is_training = col("event_time") < train_until
    recommender = Recommender(events.where(is_training))
    recommendations = recommender.recommend(count)
    holdout_df = events.where(~is_training)
    hits = HitMetrics(
        count_hits(recommendations, holdout_df),
        count_hits(recommender.most_popular(count), holdout_df),
    )
    log.info("hits in the later period: %s", hits)
    return recommendations
