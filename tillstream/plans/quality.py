"""Data quality checks for incoming topic messages and stored events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from tillstream.functions.clock import utc_day
from tillstream.functions.numbers import is_finite, null_to_zero, sum_if
from tillstream.operators.ordered import (
    SUM,
    OrderedGroups,
    agg_following,
    agg_cumulative,
)
from tillstream.operators.parsing import (
    PARSED_MESSAGES_SQL,
    body_keys,
    with_event_timestamp,
)
from tillstream.operators.ranking import get_top_n_per_group
from tillstream.operators.rules import VALIDATED_MESSAGES_SQL, RAW_RULE, ValidationRule
from tillstream.operators.skew import lookup_join
from tillstream.schema import EVENT_FIELDS, MESSAGE_ID
from tillstream.sources import scratch
from tillstream.sources.datasets import (
    STORED_EVENTS,
    TOPIC_MESSAGES,
    load,
    load_messages,
)
from tillstream.sources.scratch import materialize
from tillstream.sources.tables import KeyedTable, TableSpec

REJECT_SAMPLE = TableSpec(
    "reject_sample",
    {**TOPIC_MESSAGES.columns, "first_fault": "string", "fault_messages": "bigint"},
    key=MESSAGE_ID,
)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _occurrence_aggs() -> list[Column]:
    return [
        count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    ]


def count_failures_by_day(
    messages: DataFrame, rule: ValidationRule = RAW_RULE
) -> DataFrame:
    """Count validation failures per UTC arrival day and validated field, including zero counts."""
    failed_field_count = sum(
        (~rule.is_sound(field)).cast("int") for field in rule.fields
    )
    field_stats = (
        struct(
            lit(field).alias("field_name"),
            count("*").alias("messages"),
            count_if(~rule.is_sound(field)).alias("failures"),
            count_if(~rule.is_sound(field) & col("has_one_fault")).alias(
                "sole_failures"
            ),
        )
        for field in rule.fields
    )
    return (
        rule.read(messages)
        .withColumn("has_one_fault", failed_field_count == 1)
        .groupBy(utc_day("arrived_at").alias("arrival_day"))
        .agg(array(*field_stats).alias("checks"))
        .select("arrival_day", inline("checks"))
        .withColumn("failure_rate", col("failures") / col("messages"))
    )


def find_invalid_values(
    messages: DataFrame, rule: ValidationRule = RAW_RULE
) -> DataFrame:
    """Return one row per field and distinct invalid raw value. Missing fields are excluded."""
    validity_checks = {
        "event_type": rule.is_sound("event_type"),
        "price": rule.is_sound("price"),
        "event_time": col("event_instant").isNotNull(),
    }
    return (
        with_event_timestamp(rule.read(messages, *validity_checks))
        .select(
            "arrived_at",
            *(
                when(~is_valid, col(field)).alias(field)
                for field, is_valid in validity_checks.items()
            ),
        )
        .unpivot("arrived_at", list(validity_checks), "field_name", "bad_value")
        .where(col("bad_value").isNotNull())
        .groupBy("field_name", "bad_value")
        .agg(*_occurrence_aggs())
    )


def count_payload_keys(messages: DataFrame) -> DataFrame:
    """Count each top-level key across JSON object payloads, whether or not they pass validation."""
    keys = messages.select("arrived_at", explode(body_keys()).alias("json_key"))
    return keys.groupBy(
        "json_key", col("json_key").isin(*EVENT_FIELDS).alias("in_schema")
    ).agg(*_occurrence_aggs())


def count_rejections_by_sender(
    messages: DataFrame, rule: ValidationRule = RAW_RULE
) -> DataFrame:
    """Return rejection statistics for each message key with at least one rejected message.

    `main_fault` is the key's most frequent first validation error, with ties broken by name.
    """
    first_error = col("first_fault")
    message_count = col("messages")
    is_rejected = first_error.isNotNull()
    by_sender_and_error = rule.read(messages).groupBy(
        "msg_key", coalesce(*rule.faults()).alias("first_fault")
    )
    by_sender = by_sender_and_error.agg(*_occurrence_aggs()).groupBy("msg_key")
    return by_sender.agg(
        F.sum(message_count).alias("messages"),
        sum_if(is_rejected, message_count).alias("refused"),
        (sum_if(is_rejected, message_count) / F.sum(message_count)).alias(
            "refused_share"
        ),
        min_by(
            first_error, when(is_rejected, struct(-message_count, first_error))
        ).alias("main_fault"),
        F.min(when(is_rejected, col("first_seen"))).alias("first_refused_at"),
        F.max(when(is_rejected, col("last_seen"))).alias("last_refused_at"),
    ).where(col("refused") > 0)


def sample_rejected_messages(
    messages: DataFrame, per_fault: int, seed: int, rule: ValidationRule = RAW_RULE
) -> DataFrame:
    """Sample up to `per_fault` rejected messages for each first validation error.

    Taking the smallest seeded hashes of the message ID gives a uniform sample that is independent of input order
    and partitioning.
    """
    rejected = materialize(
        rule.refused(rule.read(messages)).select(
            *messages.columns, coalesce(*rule.faults()).alias("first_fault")
        )
    )
    sampled = get_top_n_per_group(
        rejected,
        ["first_fault"],
        [xxhash64(lit(seed), *MESSAGE_ID), *MESSAGE_ID],
        per_fault,
    )
    return sampled.join(
        rejected.groupBy("first_fault").agg(count("*").alias("fault_messages")),
        "first_fault",
    )


def count_quality_issues_by_source(
    events: DataFrame, rule: ValidationRule = RAW_RULE
) -> DataFrame:
    """Count clean events and events with each quality issue, per source. An event may have several issues."""
    issue_conditions = {
        "no_user": col("user_id").isNull(),
        "no_product": col("product_id").isNull(),
        "no_time": col("event_time").isNull(),
        "bad_type": ~rule.is_sound("event_type"),
        "bad_price": ~is_finite("price"),
        "negative_price": is_finite("price") & (col("price") < 0),
    }
    return events.groupBy("source").agg(
        count("*").alias("stored_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
        count_if(~greatest(*issue_conditions.values())).alias("clean_rows"),
    )


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Find sources that differ only in surrounding spaces or ASCII case, each with its most frequent spelling."""
    spellings = materialize(
        events.where(col("source").isNotNull())
        .groupBy("source")
        .agg(count("*").alias("stored_rows"))
        .withColumn(
            "family",
            translate(trim("source"), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        )
    )
    spelling_groups = spellings.groupBy("family").agg(
        count("*").alias("spellings"),
        F.sum("stored_rows").alias("family_rows"),
        min_by("source", struct(-col("stored_rows"), "source")).alias("main_spelling"),
    )
    variants = lookup_join(
        spellings, spelling_groups.where(col("spellings") > 1), ["family"]
    )
    return variants.select(
        "source", "family", "stored_rows", "family_rows", "main_spelling"
    )


def compute_median_prices(events: DataFrame) -> DataFrame:
    """Compute each product's exact lower median price using cumulative counts over its distinct prices."""
    price_counts = events.groupBy("product_id", "price").count()
    ranked = OrderedGroups.of(
        price_counts, ["product_id"], ["price"], like=events
    ).annotate(
        up_to=agg_cumulative(SUM, col("count")), above=agg_following(SUM, col("count"))
    )
    upper_half = ranked.rows.where(col("up_to") >= null_to_zero("above"))
    return upper_half.groupBy("product_id").agg(F.min("price").alias("usual_price"))


def find_price_outliers(events: DataFrame, factor: float) -> DataFrame:
    """Find events whose finite price is non-positive or more than `factor` times above or below the product median."""
    price = col("price")
    median_price = col("usual_price")
    priced_events = events.select("event_id", "product_id", "source", "price").where(
        col("product_id").isNotNull() & is_finite(price)
    )
    outlier_reason = (
        when(price <= 0, "not_positive")
        .when(price > factor * median_price, "too_high")
        .when(median_price > factor * price, "too_low")
    )
    with_median = lookup_join(
        priced_events,
        materialize(compute_median_prices(priced_events.where(price > 0))),
        ["product_id"],
    )
    return with_median.select(
        *priced_events.columns, median_price, outlier_reason.alias("flaw")
    ).where(col("flaw").isNotNull())


def quality_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field check fails per arrival day, and how often it is the only failure."""
    return count_failures_by_day(load_messages(spark, data_dir))


def offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid event types, prices and timestamps, with counts and first and last seen times."""
    return find_invalid_values(load_messages(spark, data_dir))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the JSON keys producers send, when they appeared and whether they are in the schema."""
    return count_payload_keys(load_messages(spark, data_dir))


def producer_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List producer devices with rejected messages, with rejection rate, most frequent error and time range."""
    return count_rejections_by_sender(load_messages(spark, data_dir))


def reject_sample(
    spark: SparkSession,
    data_dir: str,
    per_fault: int = 25,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample rejected messages deterministically per error type, writing payloads to the `reject_sample` table."""
    table = KeyedTable(
        spark, output_dir or scratch.create_scratch_folder(spark), REJECT_SAMPLE
    )
    table.replace(
        sample_rejected_messages(load_messages(spark, data_dir), per_fault, seed)
    )
    return table.read().drop("msg_key", "payload")


def stored_event_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events with missing fields, unexpected event types or invalid prices, per source."""
    return count_quality_issues_by_source(load(spark, data_dir, STORED_EVENTS))


def source_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sources whose totals are split by inconsistent case or padding in the source name."""
    return find_spelling_variants(load(spark, data_dir, STORED_EVENTS))


def price_outliers(spark: SparkSession, data_dir: str, factor: float = 10) -> DataFrame:
    """List prices that pass validation but distort revenue: non-positive or far from the product median."""
    return find_price_outliers(load(spark, data_dir, STORED_EVENTS), factor)


QUALITY_BY_RULE_SQL = f"""
SELECT CAST(arrived_at AS DATE) AS arrival_day, field_name, count(*) AS messages,
       count(*) FILTER (list_contains(string_split(faults, ','), field_name)) AS failures,
       count(*) FILTER (faults = field_name) AS sole_failures, failures / messages AS failure_rate
FROM (SELECT arrived_at, faults,
             unnest(['event_id', 'user_id', 'event_type', 'price', 'event_time', 'source']) AS field_name
      FROM ({VALIDATED_MESSAGES_SQL}))
GROUP BY 1, 2
"""

OFFENDING_VALUES_SQL = f"""
WITH parsed AS ({PARSED_MESSAGES_SQL}), offences(field_name, bad_value, arrived_at) AS (
    SELECT 'event_type', event_type, arrived_at FROM parsed WHERE event_type NOT IN ('view', 'add_to_cart', 'purchase')
    UNION ALL SELECT 'price', price, arrived_at FROM parsed WHERE price_value IS NULL
    UNION ALL SELECT 'event_time', event_time, arrived_at FROM parsed WHERE event_instant IS NULL
)
SELECT field_name, bad_value, count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM offences WHERE bad_value IS NOT NULL GROUP BY 1, 2
"""

PAYLOAD_KEYS_SQL = f"""
SELECT json_key, json_key IN {EVENT_FIELDS} AS in_schema, count(*) AS messages,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (SELECT arrived_at, unnest(list_distinct(json_keys(object))) AS json_key FROM ({PARSED_MESSAGES_SQL}))
GROUP BY json_key
"""

SENDER_REFUSALS_SQL = f"""
WITH judged AS (
    SELECT msg_key, arrived_at, nullif(split_part(faults, ',', 1), '') AS fault FROM ({VALIDATED_MESSAGES_SQL})
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY msg_key) AS messages, count(*) OVER (PARTITION BY msg_key, fault) AS alike
    FROM judged
)
SELECT msg_key, messages, count(*) AS refused, refused / messages AS refused_share,
       first(fault ORDER BY alike DESC, fault) AS main_fault,
       min(arrived_at) AS first_refused_at, max(arrived_at) AS last_refused_at
FROM counted WHERE fault IS NOT NULL GROUP BY msg_key, messages
"""

STORED_EVENT_QUALITY_SQL = """
SELECT source, count(*) AS stored_rows, count(*) - count(user_id) AS no_user,
       count(*) - count(product_id) AS no_product, count(*) - count(event_time) AS no_time,
       count(*) - count(*) FILTER (event_type IN ('view', 'add_to_cart', 'purchase')) AS bad_type,
       count(*) - count(*) FILTER (isfinite(price)) AS bad_price,
       count(*) FILTER (isfinite(price) AND price < 0) AS negative_price,
       count(*) FILTER (user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(price)
                        AND price >= 0 AND event_type IN ('view', 'add_to_cart', 'purchase')) AS clean_rows
FROM stored_events GROUP BY source
"""

SPELLING_VARIANTS_SQL = f"""
SELECT source, family, stored_rows, CAST(sum(stored_rows) OVER (PARTITION BY family) AS BIGINT) AS family_rows,
       first_value(source) OVER (PARTITION BY family ORDER BY stored_rows DESC, source) AS main_spelling
FROM (SELECT source, translate(trim(source, ' '), '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}') AS family,
             count(*) AS stored_rows
      FROM stored_events WHERE source IS NOT NULL GROUP BY source)
QUALIFY count(*) OVER (PARTITION BY family) > 1
"""

PRICE_OUTLIERS_SQL = """
WITH priced AS (SELECT * FROM stored_events WHERE product_id IS NOT NULL AND isfinite(price)), usual AS (
    SELECT product_id, price AS usual_price FROM priced WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price)
            = ceil(count(*) OVER (PARTITION BY product_id) / 2)
)
SELECT event_id, product_id, source, price, usual_price,
       CASE WHEN price <= 0 THEN 'not_positive' WHEN price > 10 * usual_price THEN 'too_high'
            WHEN usual_price > 10 * price THEN 'too_low' END AS flaw
FROM priced JOIN usual USING (product_id) WHERE flaw IS NOT NULL
"""
