"""Approximate metrics computed from sketches, where exact results would require a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_estimate,
    theta_union,
    when,
)

from tillstream.functions.clock import seconds_between, utc_day
from tillstream.functions.sketches import hll_sketch, theta_sketch
from tillstream.operators.bloom import BloomFilter
from tillstream.operators.parsing import parse_messages, with_event_timestamp
from tillstream.operators.rules import RAW_RULE, ValidationRule
from tillstream.sources import scratch
from tillstream.sources.datasets import STORED_EVENTS, load, load_messages
from tillstream.sources.tables import KeyedTable, TableSpec

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

MONITORED_FIELDS = ("user_id", "product_id", "source")
# This many counters keep the count error below 0.1% of the total. With a 0.75% threshold, values with
# a true share of at least 1% are always reported, and those below 0.5% never are.
MAX_TRACKED_VALUES = 3000
HEAVY_HITTER_THRESHOLD = 0.0075
MERGE_GROUPS = 1000

DAILY_USERS = TableSpec(
    "daily_users",
    {
        "source": "string",
        "event_day": "date",
        "event_count": "bigint",
        "users": "binary",
    },
    key=["source", "event_day"],
)
STORED_ID_FILTER = "stored_id_filter"


def estimate_delay_quantiles(
    messages: DataFrame, rule: ValidationRule = RAW_RULE
) -> DataFrame:
    """Return the maximum delay and approximate quantiles per source for valid messages with a parseable time."""
    timestamped = with_event_timestamp(rule.read_valid(messages))
    delay = seconds_between("event_instant", "arrived_at")
    quantiles = percentile_approx(delay, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        timestamped.where(col("event_instant").isNotNull())
        .groupBy("source")
        .agg(
            count("*").alias("messages"),
            F.max(delay).alias("max_delay"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(messages: DataFrame) -> DataFrame:
    """Return the heavy hitters among each monitored field's non-null values, with estimated counts.

    Sketches are merged in two stages, first into MERGE_GROUPS groups, so no reducer receives every task's sketch.
    """
    top_k = int(1 / HEAVY_HITTER_THRESHOLD) * 2
    merged_sketch_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})"
    return (
        parse_messages(messages, MONITORED_FIELDS)
        .unpivot([], list(MONITORED_FIELDS), "field_name", "field_value")
        .where(col("field_value").isNotNull())
        .groupBy("field_name", spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("*").alias("values"),
            expr(f"approx_top_k_accumulate(field_value, {MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
        .groupBy("field_name")
        .agg(
            F.sum("values").alias("field_total"),
            expr(f"approx_top_k_estimate({merged_sketch_sql}, {top_k})").alias(
                "frequent"
            ),
        )
        .select(
            "field_name",
            "field_total",
            inline("frequent").alias("field_value", "estimate"),
        )
        .where(col("estimate") >= HEAVY_HITTER_THRESHOLD * col("field_total"))
        .select("field_name", "field_value", "field_total", "estimate")
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and an HLL sketch of user IDs per source and day."""
    return (
        events.dropna(subset=["source", "user_id", "event_time"])
        .groupBy("source", utc_day("event_time").alias("event_day"))
        .agg(count("*").alias("event_count"), hll_sketch("user_id").alias("users"))
    )


def estimate_rolling_users(daily_sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct users per source for each input day and the rolling window of `days` days ending on it."""
    is_current_day = col("days_ago") == 0
    return (
        daily_sketches.withColumn("days_ago", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("source", date_add("event_day", "days_ago").alias("event_day"))
        .agg(
            F.max(when(is_current_day, col("event_count"))).alias("event_count"),
            F.max(when(is_current_day, hll_sketch_estimate("users"))).alias(
                "day_users"
            ),
            hll_sketch_estimate(hll_union_agg("users")).alias("rolling_users"),
        )
        .where(col("event_count").isNotNull())
    )


def estimate_audience_overlap(events: DataFrame, largest: int) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of the top sources by event count."""
    visits = events.select("source", "user_id").dropna()
    top_sources = (
        visits.groupBy("source").count().orderBy(desc("count"), "source").limit(largest)
    )
    top_source_visits = visits.join(broadcast(top_sources), "source", "left_semi")
    sketches = top_source_visits.groupBy("source").agg(
        theta_sketch("user_id").alias("users")
    )
    # Safe to collect into one array: at most `largest` rows remain, each with a sketch of bounded size.
    collected_sketches = sketches.agg(
        sort_array(collect_list(struct("source", "users"))).alias("all")
    )
    pairs = collected_sketches.select(
        "all", posexplode("all").alias("index", "a")
    ).select("a", explode(F.slice("all", col("index") + 2, largest)).alias("b"))
    union_size = theta_sketch_estimate(theta_union("a.users", "b.users"))
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return pairs.select(
        col("a.source").alias("source_a"),
        col("b.source").alias("source_b"),
        union_size.alias("either_users"),
        least(intersection_size, union_size).alias("shared_users"),
    )


def flag_stored_ids(messages: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    """Count messages per event ID and flag the IDs that the Bloom filter might contain."""
    event_ids = parse_messages(messages, ["event_id"]).where(
        col("event_id").isNotNull()
    )
    message_counts = event_ids.groupBy("event_id").agg(count("*").alias("messages"))
    return bloom_filter.probe(message_counts, "event_id", "maybe_stored")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles and the maximum of the event-to-arrival delay per source, in seconds."""
    return estimate_delay_quantiles(load_messages(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, products and sources that make up about 1% or more of the topic, such as shared accounts."""
    return find_heavy_hitters(load_messages(spark, data_dir))


def approx_rolling_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and rolling seven-day distinct users per source.

    Rebuilds the `daily_users` table, whose sketches can be merged over any date range.
    """
    table = KeyedTable(
        spark, output_dir or scratch.create_scratch_folder(spark), DAILY_USERS
    )
    table.replace(build_daily_user_sketches(load(spark, data_dir, STORED_EVENTS)))
    return estimate_rolling_users(table.read(), days=7).withColumnRenamed(
        "rolling_users", "week_users"
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, largest: int = 10
) -> DataFrame:
    """Estimate pairwise user overlap between the largest traffic sources."""
    return estimate_audience_overlap(load(spark, data_dir, STORED_EVENTS), largest)


def already_stored_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag incoming event IDs that may already be stored, to detect replays of old data.

    Rebuilds and probes the `stored_id_filter` table, a Bloom filter using two bytes per stored ID.
    """
    bloom_filter = BloomFilter.at(
        spark, output_dir or scratch.create_scratch_folder(spark), STORED_ID_FILTER
    )
    bloom_filter.rebuild(load(spark, data_dir, STORED_EVENTS), "event_id")
    return flag_stored_ids(load_messages(spark, data_dir), bloom_filter)
