"""Streaming jobs that track cart contents and the time from add-to-cart to purchase."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import HOUR, seconds_between, shift_timestamp
from tillstream.functions.numbers import is_finite
from tillstream.operators.lookback import (
    WINDOW_CLOSE,
    WINDOW_OPEN,
    TIMELINE_ORDER,
    build_timeline,
)
from tillstream.operators.ordered import MAX, SUM, annotate, agg_cumulative
from tillstream.operators.parsing import filter_on_time_events, with_event_timestamp
from tillstream.operators.rules import VALIDATED_MESSAGES_SQL, ON_TIME_MESSAGES_SQL
from tillstream.schema import ADD_TO_CART, MESSAGE_ID, PURCHASE
from tillstream.sources.scratch import cached
from tillstream.sources.tables import TableSpec
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.horizon import Horizon
from tillstream.streaming.runner import Batch

_CART_LINE_KEY = ("user_id", "product_id")
_PURCHASE_COLUMNS = {
    **dict.fromkeys(MESSAGE_ID, "bigint"),
    **dict.fromkeys(("event_id", *_CART_LINE_KEY), "string"),
}

CART_ACTIVITY = TableSpec(
    "cart_activity",
    {**_PURCHASE_COLUMNS, "event_type": "string", "event_instant": "timestamp"},
)
CART_PURCHASES = TableSpec(
    "cart_purchases",
    {**_PURCHASE_COLUMNS, "cart_adds": "bigint", "seconds_in_cart": "double"},
    key=MESSAGE_ID,
)
CART_LINES = TableSpec(
    "cart_lines",
    {
        **dict.fromkeys(_CART_LINE_KEY, "string"),
        "added": "struct<at: timestamp, price: double>",
        "bought_at": "timestamp",
    },
    key=_CART_LINE_KEY,
    bucket_by="user_id",
)
OPEN_CARTS = TableSpec(
    "open_carts",
    {
        "user_id": "string",
        "products": "bigint",
        "cart_value": "double",
        "last_added_at": "timestamp",
    },
    key=["user_id"],
)


def _extract_cart_events(deployment: Deployment, messages: DataFrame) -> DataFrame:
    valid_events = deployment.settings.raw_rule.read_valid(messages, "product_id")
    return valid_events.where(
        col("event_type").isin(ADD_TO_CART, PURCHASE) & col("product_id").isNotNull()
    )


def match_purchases(events: DataFrame, lookback: timedelta) -> DataFrame:
    """For each purchase, count cart adds for the same user and product in the lookback window and find the latest.

    The count is the difference between the cumulative counts at the purchase and at the window start, which
    avoids a range join between cart adds and purchases.
    """
    is_cart_add = col("event_type") == ADD_TO_CART
    cumulative = annotate(
        build_timeline(events, "event_instant", ~is_cart_add, lookback),
        _CART_LINE_KEY,
        [*TIMELINE_ORDER, *MESSAGE_ID],
        additions=agg_cumulative(SUM, is_cart_add.cast("long")),
        last_added_at=agg_cumulative(MAX, when(is_cart_add, col("event_instant"))),
    )
    bounds = cumulative.where(col("role").isin(WINDOW_OPEN, WINDOW_CLOSE)).groupBy(
        *_PURCHASE_COLUMNS, "event_instant"
    )
    matched = bounds.agg(
        (F.max("additions") - F.min("additions")).alias("cart_adds"),
        F.max("last_added_at").alias("last_added_at"),
    )
    in_window = col("last_added_at") >= shift_timestamp("event_instant", -lookback)
    return matched.withColumn(
        "seconds_in_cart",
        when(in_window, seconds_between("last_added_at", "event_instant")),
    )


def start_cart_purchases(
    deployment: Deployment, lookback: timedelta = HOUR
) -> StreamingQuery:
    """Start the job that maintains a table of purchases matched to their preceding cart adds.

    A purchase is written immediately and upserted again if a matching cart add arrives later. To support this,
    each batch reads the recent history for its own users and products.
    """
    job = deployment.job("cart_purchases")
    purchases = deployment.keyed_table(CART_PURCHASES)
    history = deployment.append_table(CART_ACTIVITY)
    event_time = col("event_instant")

    def write_batch(events: DataFrame, batch: Batch) -> int:
        with cached(events):
            horizon = Horizon.of(events, "event_instant", "event_instant")
            if horizon is None:
                return 0
            in_range = event_time.between(
                horizon.start(lookback), horizon.end(lookback)
            )
            combined = events.unionByName(
                history.read(in_range, among=events.select(*_CART_LINE_KEY))
            )
            rows_written = purchases.upsert(
                match_purchases(combined, lookback).where(
                    event_time >= horizon.start()
                ),
                batch.label,
            )
            history.append(events, batch.label)
        return rows_written

    events = filter_on_time_events(
        _extract_cart_events(deployment, job.messages)
    ).select(*CART_ACTIVITY.columns)
    return job.start(events, write_batch, history, target=purchases)


def _aggregate_cart_lines(updates: DataFrame) -> DataFrame:
    value_cols = (name for name in updates.columns if name not in _CART_LINE_KEY)
    return updates.groupBy(*_CART_LINE_KEY).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def _aggregate_carts(cart_lines: DataFrame) -> DataFrame:
    """Aggregate cart lines to one row per user. `products` is 0 if every item has been purchased."""
    added_at = col("added.at")
    is_open = added_at.isNotNull() & (
        col("bought_at").isNull() | (added_at > col("bought_at"))
    )
    return cart_lines.groupBy("user_id").agg(
        count_if(is_open).alias("products"),
        F.sum(when(is_open, col("added.price"))).alias("cart_value"),
        F.max(when(is_open, added_at)).alias("last_added_at"),
    )


def start_open_carts(deployment: Deployment) -> StreamingQuery:
    """Start the job that maintains a table of non-empty carts: those with products added and not purchased since.

    The `cart_lines` state table stores the latest cart add and purchase per user and product. Both are max
    aggregates, so duplicates and arrival order don't affect the result. Each batch recomputes only its own users'
    carts and scans only their buckets.
    """
    job = deployment.job("open_carts")
    carts = deployment.keyed_table(OPEN_CARTS)
    cart_lines = deployment.keyed_table(CART_LINES)

    def write_batch(events: DataFrame, batch: Batch) -> int:
        with cached(_aggregate_cart_lines(events)) as updates:
            stored = cart_lines.read(among=updates.select("user_id")).withColumn(
                "is_touched", lit(False)
            )
            with cached(
                _aggregate_cart_lines(
                    updates.withColumn("is_touched", lit(True)).unionByName(stored)
                )
            ) as merged:
                rows_written = carts.upsert(
                    _aggregate_carts(merged),
                    batch.label,
                    remove_if=col("products") == 0,
                )
                cart_lines.upsert(merged.where("is_touched"), batch.label)
        return rows_written

    is_cart_add = col("event_type") == ADD_TO_CART
    cart_add = struct(
        col("event_instant").alias("at"), col("price_value").alias("price")
    )
    events = (
        with_event_timestamp(_extract_cart_events(deployment, job.messages))
        .where(is_finite("price_value") & col("event_instant").isNotNull())
        .select(
            *_CART_LINE_KEY,
            when(is_cart_add, cart_add).alias("added"),
            when(~is_cart_add, col("event_instant")).alias("bought_at"),
        )
    )
    return job.start(events, write_batch, cart_lines, target=carts)


def stream_cart_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to match each purchase with cart adds from the preceding hour."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_cart_purchases)
    return deployment.keyed_table(CART_PURCHASES).read()


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into each user's current cart: product count, value and latest add-to-cart time."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_open_carts)
    return deployment.keyed_table(OPEN_CARTS).read()


CART_PURCHASES_SQL = f"""
WITH kept AS (SELECT * FROM ({ON_TIME_MESSAGES_SQL}) WHERE raw_holds AND product_id IS NOT NULL)
SELECT p.partition_no, p.log_offset, p.event_id, p.user_id, p.product_id, count(a.log_offset) AS cart_adds,
       min(epoch_us(p.event_instant) - epoch_us(a.event_instant)) / 1e6 AS seconds_in_cart
FROM kept p LEFT JOIN (SELECT * FROM kept WHERE event_type = 'add_to_cart') a
  ON a.user_id = p.user_id AND a.product_id = p.product_id
 AND a.event_instant BETWEEN p.event_instant - INTERVAL 1 HOUR AND p.event_instant
WHERE p.event_type = 'purchase' GROUP BY ALL
"""

OPEN_CARTS_SQL = f"""
WITH kept AS (
    SELECT * FROM ({VALIDATED_MESSAGES_SQL})
    WHERE raw_holds AND product_id IS NOT NULL AND isfinite(price_value) AND event_instant IS NOT NULL
), latest AS (
    SELECT * FROM kept WHERE event_type = 'add_to_cart'
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_instant DESC, price_value DESC) = 1
)
SELECT user_id, count(*) AS products, sum(price_value) AS cart_value, max(event_instant) AS last_added_at
FROM latest a
WHERE NOT EXISTS (SELECT 1 FROM kept p WHERE p.event_type = 'purchase' AND p.user_id = a.user_id
                  AND p.product_id = a.product_id AND p.event_instant >= a.event_instant)
GROUP BY user_id
"""
