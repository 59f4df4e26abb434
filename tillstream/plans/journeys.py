"""User journey analytics: funnels, sessions, abandoned carts and retention."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    first,
    lit,
    min_by,
    struct,
    when,
)

from tillstream.functions.clock import DAY, seconds_between, shift_timestamp, utc_monday
from tillstream.operators.ordered import MIN, annotate, agg_following
from tillstream.operators.spans import Sessionizer
from tillstream.schema import (
    ADD_TO_CART,
    EVENT_FIELDS,
    EVENT_ORDER,
    EVENT_TYPES,
    PURCHASE,
    VIEW,
    SESSION_GAP,
)
from tillstream.sources.datasets import (
    STORE_SNAPSHOT_TIME,
    STORED_EVENTS,
    STORED_EVENTS_SQL,
    load,
)

JOURNEY_KEYS = ("user_id", "product_id")


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def with_next_event_time(
    events: DataFrame, event_type: str, output_col: str
) -> DataFrame:
    """Add the time of the user's next `event_type` event for the same product as `output_col`.

    Timestamp ties are broken by funnel order, so a later step with the same timestamp counts as next.
    """
    steps = events.dropna(subset=[*JOURNEY_KEYS, "event_time"]).withColumn(
        "step", array_position(lit(list(EVENT_TYPES)), col("event_type"))
    )
    next_time = agg_following(MIN, when(_is_event_type(event_type), col("event_time")))
    return annotate(
        steps,
        JOURNEY_KEYS,
        ["event_time", "step", "event_id"],
        **{output_col: next_time},
    ).drop("step")


def get_cart_additions(events: DataFrame) -> DataFrame:
    """Return cart additions with `bought_at`, the time of the user's next purchase of the product, if any."""
    cart_events = events.where(col("event_type").isin(ADD_TO_CART, PURCHASE))
    return with_next_event_time(cart_events, PURCHASE, "bought_at").where(
        _is_event_type(ADD_TO_CART)
    )


def compute_funnel_by_source(events: DataFrame) -> DataFrame:
    """Count the journeys per source that progress from view to add-to-cart to purchase.

    A journey is a user and a product they viewed, attributed to the source of the first view. Later steps may
    come from any source, at any time.
    """
    journeys = (
        with_next_event_time(
            events.where(col("event_type").isin(*EVENT_TYPES)), ADD_TO_CART, "carted_at"
        )
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.min(
                when(_is_event_type(VIEW), struct(*EVENT_ORDER, "source", "carted_at"))
            ).alias("first_view"),
            F.max(when(_is_event_type(PURCHASE), col("event_time"))).alias(
                "last_purchase"
            ),
        )
        .where(col("first_view").isNotNull())
        .select("first_view.source", "first_view.carted_at", "last_purchase")
    )
    funnel = journeys.groupBy("source").agg(
        count("*").alias("journeys"),
        count("carted_at").alias("carted"),
        count_if(col("last_purchase") >= col("carted_at")).alias("purchased"),
    )
    return funnel.withColumn("conversion", col("purchased") / col("journeys"))


def compute_session_stats(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity longer than `gap`, and aggregate by entry source."""
    inputs = events.dropna(subset=["user_id", "event_time"]).withColumns(
        {
            "entry": struct(*EVENT_ORDER, "source"),
            "events": lit(1),
            "buys": _is_event_type(PURCHASE),
        }
    )
    sessions = Sessionizer(
        ["user_id"], gap, {"entry": F.min, "events": F.sum, "buys": F.max}
    ).find(inputs, "event_time")
    return sessions.groupBy(col("entry.source").alias("source")).agg(
        count("*").alias("sessions"),
        count_if(col("events") == 1).alias("bounces"),
        count_if("buys").alias("buying_sessions"),
        avg("events").alias("mean_events"),
        avg(seconds_between("span_start", "span_end")).alias("mean_seconds"),
    )


def find_abandoned_cart_additions(
    events: DataFrame, as_of: datetime, patience: timedelta
) -> DataFrame:
    """Return cart additions whose conversion window (`patience`) expired by `as_of` without a purchase.

    `bought_later_at` is the time of the first purchase after the window, if there was one by `as_of`.
    """
    events_as_of = events.where(col("event_time") <= as_of)
    deadline = shift_timestamp("event_time", patience)
    bought_at = col("bought_at")
    return (
        get_cart_additions(events_as_of)
        .where((deadline <= as_of) & (bought_at.isNull() | (bought_at > deadline)))
        .select(*EVENT_FIELDS, bought_at.alias("bought_later_at"))
        .drop("event_type")
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention per cohort, defined by the source and week of each user's first event."""
    active_weeks = (
        events.dropna(subset=["user_id", "event_time"])
        .groupBy("user_id", utc_monday("event_time").alias("week"))
        .agg(min_by("source", struct(*EVENT_ORDER)).alias("entry_source"))
    )
    # Each window partition holds at most one row per week, regardless of user activity or cohort size.
    user_window = Window.partitionBy("user_id").orderBy("week")
    cohort_window = Window.partitionBy("source", "cohort_week").orderBy("week_no")
    cohorts = active_weeks.withColumns(
        {
            "source": first("entry_source").over(user_window),
            "cohort_week": first("week").over(user_window),
        }
    )
    return (
        cohorts.groupBy(
            "source",
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", first("active_users").over(cohort_window))
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def source_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the view, cart, purchase funnel, attributed to the source of the user's first view of the product."""
    return compute_funnel_by_source(load(spark, data_dir, STORED_EVENTS))


def source_session_stats(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Report session count, average length, bounces and purchasing sessions per entry source."""
    return compute_session_stats(load(spark, data_dir, STORED_EVENTS), gap)


def abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_SNAPSHOT_TIME,
    patience: timedelta = DAY,
) -> DataFrame:
    """Report cart additions with no purchase of the product within `patience`, using events up to `as_of`."""
    return find_abandoned_cart_additions(
        load(spark, data_dir, STORED_EVENTS), as_of, patience
    )


def source_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly user retention by acquisition source and cohort week."""
    return compute_weekly_retention(load(spark, data_dir, STORED_EVENTS))


_JOURNEY_EVENTS_SQL = f"""
SELECT * FROM ({STORED_EVENTS_SQL}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
"""

SOURCE_FUNNEL_SQL = f"""
WITH known AS ({_JOURNEY_EVENTS_SQL}), first_views AS (
    SELECT * FROM known WHERE event_type = 'view'
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time, event_id) = 1
), with_carts AS (
    SELECT *, (SELECT min(a.event_time) FROM known a WHERE a.event_type = 'add_to_cart' AND a.user_id = v.user_id
               AND a.product_id = v.product_id AND a.event_time >= v.event_time) AS carted_at
    FROM first_views v
), with_purchases AS (
    SELECT *, EXISTS (SELECT 1 FROM known p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
                      AND p.product_id = c.product_id AND p.event_time >= c.carted_at) AS is_purchased
    FROM with_carts c
)
SELECT source, count(*) AS journeys, count(carted_at) AS carted, count(*) FILTER (is_purchased) AS purchased,
       purchased / journeys AS conversion
FROM with_purchases GROUP BY source
"""

SESSION_STATS_SQL = f"""
WITH flagged AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM ({STORED_EVENTS_SQL}) WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), visits AS (
    SELECT first(source ORDER BY event_time, event_id) AS source, count(*) AS n,
           bool_or(event_type = 'purchase') AS buys,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS took
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no FROM flagged)
    GROUP BY user_id, visit_no
)
SELECT source, count(*) AS sessions, count(*) FILTER (n = 1) AS bounces, count(*) FILTER (buys) AS buying_sessions,
       avg(n) AS mean_events, avg(took) AS mean_seconds
FROM visits GROUP BY source
"""

ABANDONED_CARTS_SQL = f"""
WITH known AS (SELECT * FROM ({_JOURNEY_EVENTS_SQL}) WHERE event_time <= TIMESTAMP '2025-03-03')
SELECT a.event_id, a.user_id, a.product_id, a.price, a.event_time, a.source, min(p.event_time) AS bought_later_at
FROM known a LEFT JOIN (SELECT * FROM known WHERE event_type = 'purchase') p
  ON p.user_id = a.user_id AND p.product_id = a.product_id AND p.event_time >= a.event_time
WHERE a.event_type = 'add_to_cart' AND a.event_time <= TIMESTAMP '2025-03-02'
GROUP BY ALL HAVING bought_later_at IS NULL OR bought_later_at > a.event_time + INTERVAL 24 HOUR
"""

SOURCE_RETENTION_SQL = f"""
WITH known AS (
    SELECT *, CAST(date_trunc('week', event_time) AS DATE) AS monday
    FROM ({STORED_EVENTS_SQL}) WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), members AS (
    SELECT user_id, source, monday AS cohort_week FROM known
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) = 1
), sized AS (SELECT *, count(*) OVER (PARTITION BY source, cohort_week) AS cohort_users FROM members)
SELECT m.source, cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS week_no,
       count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM sized m JOIN known USING (user_id) GROUP BY 1, 2, 3, 5
"""
