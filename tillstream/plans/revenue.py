"""Revenue aggregations by source, day and product, and revenue attribution to traffic sources."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    struct,
    unix_date,
    when,
)

from tillstream.functions.clock import WEEK, shift_timestamp, utc_day
from tillstream.functions.numbers import is_finite, null_to_zero, sum_if, round_to_cents
from tillstream.operators.lookback import (
    WINDOW_CLOSE,
    WINDOW_EVENT,
    WINDOW_OPEN,
    TIMELINE_ORDER,
    build_timeline,
)
from tillstream.operators.ordered import (
    NEAREST_NON_NULL,
    annotate,
    agg_preceding,
    agg_following,
)
from tillstream.operators.pairs import count_pairs
from tillstream.operators.ranking import get_top_n_per_group
from tillstream.operators.skew import lookup_join
from tillstream.schema import ADD_TO_CART, PURCHASE, VIEW
from tillstream.sources.datasets import STORED_EVENTS, STORED_EVENTS_SQL, load
from tillstream.sources.scratch import materialize

CHECKOUT_KEYS = ("user_id", "event_time")


def _is_paid_purchase() -> Column:
    return (col("event_type") == PURCHASE) & is_finite("price")


def build_revenue_cube(events: DataFrame) -> DataFrame:
    """Build a cube over source and event type. `grain` distinguishes subtotals from groups with a null key."""
    per_user = events.groupBy("source", "event_type", "user_id").agg(
        count("*").alias("events"),
        sum_if(is_finite("price"), col("price")).alias("prices"),
    )
    grain = get(
        lit(["source_type", "source", "type", "total"]), grouping_id().cast("int")
    )
    cube_df = per_user.cube("source", "event_type").agg(
        grain.alias("grain"),
        F.sum("events").alias("event_count"),
        count_distinct("user_id").alias("users"),
        F.sum("prices").alias("price_sum"),
    )
    # A cube over empty input has no grand total row, so always union in a placeholder.
    empty_total = events.sparkSession.range(1).select(lit("total").alias("grain"))
    with_total = cube_df.unionByName(empty_total, allowMissingColumns=True)
    agg_exprs = (
        null_to_zero(F.sum(name)).alias(name)
        for name in ("event_count", "users", "price_sum")
    )
    return with_total.groupBy("grain", "source", "event_type").agg(*agg_exprs)


def compute_daily_revenue(events: DataFrame) -> DataFrame:
    """Aggregate purchases per source and UTC day, skipping non-finite prices and rounding only after summing."""
    daily_totals = (
        events.where(_is_paid_purchase())
        .dropna(subset=["source", "event_time"])
        .groupBy("source", utc_day("event_time").alias("event_day"))
        .agg(count("*").alias("purchases"), F.sum("price").alias("takings"))
    )
    source_window = Window.partitionBy("source").orderBy("day_no")
    return daily_totals.withColumn("day_no", unix_date("event_day")).select(
        "source",
        "event_day",
        "purchases",
        round_to_cents("takings").alias("revenue"),
        round_to_cents(F.sum("takings").over(source_window.rangeBetween(-6, 0))).alias(
            "week_revenue"
        ),
        round_to_cents(F.sum("takings").over(source_window)).alias("running_revenue"),
    )


def get_top_products(events: DataFrame, top: int) -> DataFrame:
    """Return each source's `top` products by purchase revenue rounded to cents, breaking ties by product id."""
    product_totals = (
        events.where(_is_paid_purchase())
        .dropna(subset=["source", "product_id"])
        .groupBy("source", "product_id")
        .agg(
            count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            round_to_cents(F.sum("price")).alias("revenue"),
        )
    )
    top_products = get_top_n_per_group(
        product_totals, ["source"], [desc("revenue"), "product_id"], top
    )
    return top_products.select(
        "source", "position", "product_id", "purchases", "buyers", "revenue"
    )


def attribute_revenue(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute each source's own, first-touch and last-touch purchase revenue.

    Touches are the buyer's view and add-to-cart events within the lookback window. A purchase without any is
    attributed entirely to its own source.
    """
    funnel_events = events.dropna(subset=["user_id", "event_time", "source"]).where(
        col("event_type").isin(VIEW, ADD_TO_CART) | _is_paid_purchase()
    )
    role = col("role")
    touch = when(role == WINDOW_EVENT, struct("event_time", "source"))
    boundaries = annotate(
        build_timeline(
            funnel_events, "event_time", col("event_type") == PURCHASE, lookback
        ),
        ["user_id"],
        [*TIMELINE_ORDER, "event_id"],
        touch_after=agg_following(NEAREST_NON_NULL, touch),
        touch_before=agg_preceding(NEAREST_NON_NULL, touch),
    ).where(role != WINDOW_EVENT)

    nearest_touch = when(role == WINDOW_OPEN, col("touch_after")).otherwise(
        col("touch_before")
    )
    in_window = nearest_touch["event_time"].between(
        shift_timestamp("event_time", -lookback), col("event_time")
    )
    models = when(role == WINDOW_CLOSE, lit(["own", "last_touch"])).otherwise(
        lit(["first_touch"])
    )
    attributed_source = when(
        (col("way") != "own") & in_window, nearest_touch["source"]
    ).otherwise(col("source"))
    agg_exprs = (
        round_to_cents(sum_if(col("way") == model, col("price"))).alias(
            f"{model}_revenue"
        )
        for model in ("own", "first_touch", "last_touch")
    )
    return (
        boundaries.withColumn("way", explode(models))
        .groupBy(attributed_source.alias("source"))
        .agg(*agg_exprs)
    )


def compute_product_pairs(events: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for products in the same checkout (a user's purchases at one timestamp)."""
    purchases = events.where(col("event_type") == PURCHASE)
    items = materialize(
        purchases.select(*CHECKOUT_KEYS, "product_id").dropna().distinct()
    )
    pairs = materialize(
        count_pairs(items, CHECKOUT_KEYS, "product_id").toDF(
            "product_a", "product_b", "together"
        )
    )
    product_counts = items.groupBy("product_id").count()
    with_count_a = lookup_join(
        pairs, product_counts.toDF("product_a", "checkouts_a"), ["product_a"]
    )
    with_counts = lookup_join(
        with_count_a,
        product_counts.toDF("product_b", "checkouts_b"),
        ["product_b"],
        like=pairs,
    )
    total_checkouts = items.select(count_distinct(*CHECKOUT_KEYS)).scalar()
    lift = (
        col("together").cast("double")
        * total_checkouts
        / col("checkouts_a")
        / col("checkouts_b")
    )
    return with_counts.select(
        *pairs.columns, "checkouts_a", "checkouts_b", lift.alias("lift")
    )


def source_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, exact distinct users and price sums by source and event type, with all subtotals."""
    return build_revenue_cube(load(spark, data_dir, STORED_EVENTS))


def daily_source_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase revenue per source and day, with rolling 7-day and running totals."""
    return compute_daily_revenue(load(spark, data_dir, STORED_EVENTS))


def top_products_per_source(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the products with the highest purchase revenue for each traffic source."""
    return get_top_products(load(spark, data_dir, STORED_EVENTS), top)


def revenue_attribution(
    spark: SparkSession, data_dir: str, lookback: timedelta = WEEK
) -> DataFrame:
    """Attribute purchase revenue under three models: the purchase's own source, first touch and last touch."""
    return attribute_revenue(load(spark, data_dir, STORED_EVENTS), lookback)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same checkout, with their lift (observed over expected co-occurrence)."""
    return compute_product_pairs(load(spark, data_dir, STORED_EVENTS))


SOURCE_TYPE_ROLLUP_SQL = """
SELECT ['source_type', 'source', 'type', 'total'][1 + grouping(source, event_type)] AS grain, source, event_type,
       count(*) AS event_count, count(DISTINCT user_id) AS users,
       coalesce(sum(price) FILTER (isfinite(price)), 0) AS price_sum
FROM stored_events GROUP BY CUBE (source, event_type)
"""

DAILY_REVENUE_SQL = f"""
WITH days AS (
    SELECT source, CAST(event_time AS DATE) AS event_day, count(*) AS purchases, sum(price) AS takings
    FROM ({STORED_EVENTS_SQL})
    WHERE event_type = 'purchase' AND source IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) GROUP BY 1, 2
)
SELECT d.source, d.event_day, d.purchases, round(d.takings, 2) AS revenue,
       round(sum(e.takings) FILTER (e.event_day > d.event_day - 7), 2) AS week_revenue,
       round(sum(e.takings), 2) AS running_revenue
FROM days d JOIN days e ON e.source = d.source AND e.event_day <= d.event_day GROUP BY ALL
"""

TOP_PRODUCTS_SQL = """
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY revenue DESC, product_id) AS INTEGER) AS position,
       product_id, purchases, buyers, revenue
FROM (SELECT source, product_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
             round(sum(price), 2) AS revenue
      FROM stored_events
      WHERE event_type = 'purchase' AND source IS NOT NULL AND product_id IS NOT NULL AND isfinite(price) GROUP BY 1, 2)
QUALIFY position <= 5
"""

ATTRIBUTED_REVENUE_SQL = """
WITH known AS (
    SELECT * FROM stored_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND source IS NOT NULL
), credited AS (
    SELECT p.event_id, p.price, p.source AS own,
           coalesce(first(t.source ORDER BY t.event_time, t.event_id), p.source) AS first_touch,
           coalesce(last(t.source ORDER BY t.event_time, t.event_id), p.source) AS last_touch
    FROM known p LEFT JOIN (SELECT * FROM known WHERE event_type IN ('view', 'add_to_cart')) t
      ON t.user_id = p.user_id AND t.event_time BETWEEN p.event_time - INTERVAL 168 HOUR AND p.event_time
    WHERE p.event_type = 'purchase' AND isfinite(p.price) GROUP BY p.event_id, p.price, p.source
), credits(source, own, first_touch, last_touch) AS (
    SELECT own, price, 0, 0 FROM credited
    UNION ALL SELECT first_touch, 0, price, 0 FROM credited
    UNION ALL SELECT last_touch, 0, 0, price FROM credited
)
SELECT source, round(sum(own), 2) AS own_revenue, round(sum(first_touch), 2) AS first_touch_revenue,
       round(sum(last_touch), 2) AS last_touch_revenue
FROM credits GROUP BY source
"""

PRODUCT_PAIRS_SQL = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS checkouts
    FROM (SELECT DISTINCT user_id, event_time, product_id FROM stored_events
          WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.checkouts AS checkouts_a, b.checkouts AS checkouts_b,
       count(*) * (SELECT count(DISTINCT row(user_id, event_time)) FROM bought) / a.checkouts / b.checkouts AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.event_time = b.event_time AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
"""
