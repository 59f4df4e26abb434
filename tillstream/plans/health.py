"""Ingestion health metrics: volume, error rate, freshness and topic partition statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bit_or,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    min_by,
    nullif,
    octet_length,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from tillstream.functions.clock import HOUR, period_index, period_start, seconds_between
from tillstream.functions.numbers import null_to_zero, bit_mask
from tillstream.operators.ordered import MAX, annotate, agg_preceding
from tillstream.operators.rules import (
    INVALID,
    VALIDATED_MESSAGES_SQL,
    RAW_RULE,
    VALID,
    ValidationRule,
)
from tillstream.sources.datasets import (
    STORE_SNAPSHOT_TIME,
    STORED_EVENTS,
    STORED_EVENTS_SQL,
    TOPIC_MESSAGES,
    load,
    load_messages,
)
from tillstream.sources.scratch import materialize


def compute_hourly_volume(
    messages: DataFrame, rule: ValidationRule = RAW_RULE
) -> DataFrame:
    """Compute message counts, error rate and the change in valid messages for each hour.

    Includes every hour from the first arrival to the last, even those with no messages.
    """
    hour = col("hour")
    hourly_counts = materialize(
        rule.read(messages)
        .groupBy(period_index("arrived_at", HOUR).alias("hour"))
        .agg(
            count("*").alias("messages"),
            rule.count(VALID).alias("valid_rows"),
            rule.count(INVALID).alias("invalid_rows"),
        )
    )
    start_hour, end_hour = hourly_counts.agg(
        null_to_zero(F.min(hour)), null_to_zero(F.max(hour) + 1)
    ).first()
    previous_counts = hourly_counts.select(
        (hour + 1).alias("hour"), col("valid_rows").alias("valid_before")
    )
    return (
        messages.sparkSession.range(start_hour, end_hour)
        .toDF("hour")
        .join(hourly_counts, "hour", "left")
        .join(previous_counts, "hour", "left")
        .select(
            period_start(hour, HOUR).alias("hour_start"),
            *(
                null_to_zero(name).alias(name)
                for name in ("messages", "valid_rows", "invalid_rows")
            ),
            (col("invalid_rows") / col("messages")).alias("error_rate"),
            when(
                hour > start_hour,
                null_to_zero("valid_rows") - null_to_zero("valid_before"),
            ).alias("valid_change"),
        )
    )


def compute_source_freshness(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each source's latest event time at or before `as_of`, and that event's age.

    Rows with a future or null event time are counted separately.
    """
    event_time = col("event_time")
    cutoff = lit(as_of)
    latest_event_time = F.max(when(event_time <= cutoff, event_time))
    return events.groupBy("source").agg(
        latest_event_time.alias("newest_event"),
        seconds_between(latest_event_time, cutoff).alias("age_seconds"),
        count_if(event_time > cutoff).alias("future_rows"),
        count_if(event_time.isNull()).alias("untimed_rows"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's offset range, number of offset gaps and longest gap.

    Offsets are first packed into 64-bit bitmap words, so only one row per word is shuffled and sorted. A gap is
    then either a run of zeros within a word or a missing range between two words.
    """
    offset = col("log_offset")
    offset_bitmaps = materialize(
        messages.groupBy("partition_no", shiftright(offset, 6).alias("word_no")).agg(
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            bit_or(bit_mask(offset)).alias("bits"),
        )
    )
    gaps_within_word = transform(
        regexp_extract_all(F.bin("bits"), lit("0++(?=1)"), 0), length
    )
    gap_before_word = nullif(col("first") - col("previous") - 1, lit(0))
    return (
        annotate(
            offset_bitmaps,
            ["partition_no"],
            ["word_no"],
            previous=agg_preceding(MAX, col("last")),
        )
        .withColumn(
            "holes", array_compact(concat(gaps_within_word, array(gap_before_word)))
        )
        .groupBy("partition_no")
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum(size("holes")).alias("gaps"),
            null_to_zero(F.max(array_max("holes"))).alias("longest_gap"),
        )
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, payload bytes and most frequent message key."""
    has_key = col("msg_key").isNotNull()
    key_totals = messages.groupBy("partition_no", "msg_key").agg(
        count("*").alias("sent"), F.sum(octet_length("payload")).alias("bytes")
    )
    return key_totals.groupBy("partition_no").agg(
        F.sum("sent").alias("messages"),
        null_to_zero(F.sum("bytes")).alias("payload_bytes"),
        min_by("msg_key", when(has_key, struct(-col("sent"), "msg_key"))).alias(
            "top_key"
        ),
        null_to_zero(F.max(when(has_key, col("sent")))).alias("top_key_messages"),
    )


def describe_partitions(messages: DataFrame) -> DataFrame:
    """Join each partition's load metrics with its offset statistics."""
    gaps = find_offset_gaps(messages)
    return (
        compute_partition_load(messages)
        .join(gaps, "partition_no")
        .select(
            "partition_no",
            "messages",
            "payload_bytes",
            *gaps.columns[1:],
            "top_key",
            "top_key_messages",
        )
    )


def hourly_volume_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly message volume and error rate, including hours with no messages."""
    return compute_hourly_volume(load_messages(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_SNAPSHOT_TIME
) -> DataFrame:
    """Report the age of each source's latest stored event at `as_of`, ignoring future timestamps from clock skew."""
    return compute_source_freshness(load(spark, data_dir, STORED_EVENTS), as_of)


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's load, offset gaps and most frequent key, to detect skew and data loss."""
    return describe_partitions(load(spark, data_dir, TOPIC_MESSAGES))


HOURLY_VOLUME_SQL = f"""
WITH judged AS (SELECT date_trunc('hour', arrived_at) AS hour_start, * FROM ({VALIDATED_MESSAGES_SQL})), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM judged
), counted AS (
    SELECT hour_start, count(log_offset) AS messages, count(*) FILTER (raw_holds) AS valid_rows,
           count(*) FILTER (NOT raw_holds) AS invalid_rows
    FROM hours LEFT JOIN judged USING (hour_start) GROUP BY hour_start
)
SELECT *, invalid_rows / nullif(messages, 0) AS error_rate,
       valid_rows - lag(valid_rows) OVER (ORDER BY hour_start) AS valid_change
FROM counted
"""

SOURCE_FRESHNESS_SQL = f"""
SELECT source, max(event_time) FILTER (event_time <= TIMESTAMP '2025-03-03') AS newest_event,
       (epoch_us(TIMESTAMP '2025-03-03') - epoch_us(newest_event)) / 1e6 AS age_seconds,
       count(*) FILTER (event_time > TIMESTAMP '2025-03-03') AS future_rows,
       count(*) - count(event_time) AS untimed_rows
FROM ({STORED_EVENTS_SQL}) GROUP BY source
"""

PARTITION_HEALTH_SQL = """
WITH steps AS (
    SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY partition_no ORDER BY log_offset) - 1 AS missing
    FROM topic_messages
), top_keys AS (
    SELECT partition_no, msg_key AS top_key, count(*) AS sent FROM topic_messages WHERE msg_key IS NOT NULL
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY count(*) DESC, msg_key) = 1
)
SELECT partition_no, count(*) AS messages, CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) FILTER (missing > 0) AS gaps,
       coalesce(max(missing), 0) AS longest_gap, any_value(top_key) AS top_key,
       coalesce(any_value(sent), 0) AS top_key_messages
FROM steps LEFT JOIN top_keys USING (partition_no) GROUP BY partition_no
"""
