"""Running audience segment totals and reach metrics per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, theta_sketch_estimate, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.sketches import theta_sketch
from tillstream.operators.rules import VALIDATED_MESSAGES_SQL
from tillstream.operators.totals import count_and_revenue_aggs
from tillstream.schema import PURCHASE
from tillstream.session import get_shuffle_partitions
from tillstream.sources.datasets import STORED_EVENTS, load
from tillstream.sources.scratch import cached, materialize
from tillstream.sources.tables import TableSpec
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.runner import Batch, StateSize

AUDIENCE_TOTALS = TableSpec(
    "audience_totals",
    {
        "source": "string",
        "audience": "string",
        "event_count": "bigint",
        "total_revenue": "double",
    },
    key=["source", "audience"],
)
SOURCE_REACH = TableSpec(
    "source_reach",
    {
        "source": "string",
        "event_count": "bigint",
        "users": "bigint",
        "products": "bigint",
    },
    key=["source"],
)


def start_audience_totals(
    deployment: Deployment, history: DataFrame | None = None
) -> StreamingQuery:
    """Start the job that maintains totals per source and audience segment: anonymous, buyer, visitor or new.

    Users are classified from a startup snapshot of `history` (by default, the deployment's stored events).
    Each batch is pre-aggregated by source and user before the join, so a shared account yields one row per source.
    Known users are partitioned and cached once, so the join shuffles only the batch's aggregates.
    """
    job = deployment.job("audience_totals")
    totals = deployment.keyed_table(AUDIENCE_TOTALS)
    history = (
        deployment.store_table(STORED_EVENTS).read() if history is None else history
    )
    has_bought = bool_or(col("event_type").eqNullSafe(PURCHASE)).alias("has_bought")
    users = materialize(
        history.where(col("user_id").isNotNull()).groupBy("user_id").agg(has_bought)
    )
    partitioned = users.repartition(
        get_shuffle_partitions(deployment.spark), "user_id"
    ).sortWithinPartitions("user_id")
    known_users = deployment.cache_while_running(partitioned)
    audience = (
        when(col("user_id").isNull(), "anonymous")
        .when(col("has_bought"), "buyer")
        .when(~col("has_bought"), "visitor")
        .otherwise("new")
    )

    def write_batch(events: DataFrame, batch: Batch) -> int:
        with cached(
            events.groupBy("source", "user_id").agg(*count_and_revenue_aggs())
        ) as user_totals:
            changes = (
                user_totals.join(known_users, "user_id", "left")
                .groupBy("source", audience.alias("audience"))
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("event_count", "total_revenue")
                    )
                )
            )
            return totals.accumulate(changes, batch.label)

    valid_events = deployment.settings.metric_rule.read_valid(job.messages, "user_id")
    return job.start(
        valid_events.select("source", "user_id", "price_value"), write_batch, totals
    )


def start_source_reach(deployment: Deployment) -> StreamingQuery:
    """Start the job that counts events and approximate distinct users and products per source, in bounded state."""
    job = deployment.job("source_reach")
    table = deployment.keyed_table(SOURCE_REACH)
    valid_events = deployment.settings.metric_rule.read_valid(
        job.messages, "user_id", "product_id"
    )
    reach = valid_events.groupBy("source").agg(
        count("*").alias("event_count"),
        theta_sketch_estimate(theta_sketch("user_id")).alias("users"),
        theta_sketch_estimate(theta_sketch("product_id")).alias("products"),
    )
    return job.start(
        reach,
        lambda updates, batch: table.upsert(updates, batch.label),
        table,
        StateSize.LARGE,
    )


def stream_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into totals per source and audience segment, classifying users by their stored events."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(
        lambda active_deployment: start_audience_totals(
            active_deployment, load(spark, data_dir, STORED_EVENTS)
        )
    )
    return deployment.keyed_table(AUDIENCE_TOTALS).read()


def approx_source_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into event counts and approximate distinct user and product counts per source."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_source_reach)
    return deployment.keyed_table(SOURCE_REACH).read()


AUDIENCE_TOTALS_SQL = f"""
SELECT source,
       CASE WHEN user_id IS NULL THEN 'anonymous'
            WHEN user_id IN (SELECT user_id FROM stored_events WHERE event_type = 'purchase') THEN 'buyer'
            WHEN user_id IN (SELECT user_id FROM stored_events) THEN 'visitor' ELSE 'new' END AS audience,
       count(*) AS event_count, sum(price_value) AS total_revenue
FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds GROUP BY 1, 2
"""

EXACT_SOURCE_REACH_SQL = f"""
SELECT source, count(*) AS event_count, count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products
FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds GROUP BY source
"""
