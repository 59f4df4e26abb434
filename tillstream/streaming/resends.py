"""Running totals that handle re-sent events, which the standard metrics job double-counts.

Both jobs track every event, so their state is large. They use streaming aggregations, which unlike
`dropDuplicates` are partially aggregated before the shuffle. Hot keys, such as a message sent a billion times
or an id shared by a third of all events, therefore cause no skew. Each state row stores the number of the
first batch that updated it, to distinguish a first occurrence from later ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import is_finite, null_to_zero, sum_if, round_to_cents
from tillstream.operators.rules import VALIDATED_MESSAGES_SQL
from tillstream.operators.totals import count_and_revenue_aggs
from tillstream.schema import ARRIVAL_ORDER, EVENT_FIELDS
from tillstream.sources.datasets import STORED_METRICS
from tillstream.sources.scratch import cached
from tillstream.sources.tables import KeyedTable, TableSpec
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.runner import Batch, StateSize

DEDUPED_TOTALS = TableSpec("deduped_totals", STORED_METRICS.columns, key=["source"])

# Retracting a price requires an exact sum, so each price is split into a `unit` (a power of two based on its magnitude)
# and an integer number of `units`, which are summed per unit. NaN and the infinities each get their own unit.
CORRECTED_TOTALS = TableSpec(
    "corrected_totals",
    {
        "source": "string",
        "unit": "double",
        "messages": "bigint",
        "event_count": "bigint",
        "units": "decimal(38, 0)",
    },
    key=["source", "unit"],
)
RESENT_EVENTS = TableSpec(
    "resent_events",
    {"event_id": "string", "source": "string", "price": "double"},
    key=["event_id"],
    bucket_by="event_id",
)

# A double has 53 bits of precision; one extra bit covers the case where log2 rounds up.
_PRICE_BITS = 54
_MIN_EXPONENT = -1074


def start_deduped_totals(deployment: Deployment) -> StreamingQuery:
    """Maintain totals per source, deduplicating messages on all seven event fields with no time limit."""
    job = deployment.job("deduped_totals")
    totals = deployment.keyed_table(DEDUPED_TOTALS)
    digest = unhex(sha2(to_json(array(*EVENT_FIELDS)), 256))
    distinct_events = (
        deployment.settings.metric_rule.read_valid(job.messages, *EVENT_FIELDS)
        .withColumn("batch_no", job.batch_number())
        .groupBy(digest, "source", "price_value")
        .agg((F.min("batch_no") == F.max("batch_no")).alias("is_first"))
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        return totals.accumulate(
            batch_df.groupBy("source").agg(*count_and_revenue_aggs()), batch.label
        )

    return job.start(
        distinct_events.where("is_first").select("source", "price_value"),
        write_batch,
        totals,
        StateSize.LARGE,
    )


def start_corrected_totals(deployment: Deployment) -> StreamingQuery:
    """Maintain totals per source using only the latest message for each event id.

    When an id recurs in a later batch, its previous contribution is retracted. On the second occurrence that
    contribution comes from the state store, and after that from `resent_events`. A batch therefore scans only
    the few ids that have ever been re-sent, and only in the buckets that its own ids map to.
    """
    job = deployment.job("corrected_totals")
    totals = deployment.keyed_table(CORRECTED_TOTALS)
    resent_table = deployment.keyed_table(RESENT_EVENTS)

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        with cached(batch_df):
            resent_events = batch_df.where(
                col("returned_id").isNotNull()
            ).withColumnRenamed("returned_id", "event_id")
            retractions = _get_previous_contributions(
                resent_events, resent_table
            ).withColumn("sign", lit(-1))
            changes = batch_df.unionByName(retractions, allowMissingColumns=True)
            rows_written = totals.accumulate(
                _compute_total_deltas(changes), batch.label, messages=F.max
            )
            resent_table.upsert(resent_events, batch.label)
        return rows_written

    valid_events = deployment.settings.metric_rule.read_valid(job.messages).withColumn(
        "batch_no", job.batch_number()
    )
    return job.start(
        _get_current_contributions(valid_events),
        write_batch,
        resent_table,
        StateSize.LARGE,
        target=totals,
    )


def _get_current_contributions(valid_events: DataFrame) -> DataFrame:
    """Return one row per source with its `messages` count, and one per event id with its latest source and price.

    Ids seen in multiple batches also have `returned_id`, and their source and price as of the end of their first batch.
    """
    version_cols = (*ARRIVAL_ORDER, "source", col("price_value").alias("price"))
    versions = valid_events.withColumns(
        {
            "standing": struct(*version_cols),
            "first": struct((-col("batch_no")).alias("seniority"), *version_cols),
        }
    )
    aggregated = versions.groupingSets(
        [["event_id"], ["source"]], "event_id", "source"
    ).agg(
        count("*").alias("messages"),
        *(F.max(name).alias(name) for name in ("standing", "first", "batch_no")),
    )
    is_event = col("event_id").isNotNull()
    is_resent = is_event & (col("batch_no") > -col("first.seniority"))
    return aggregated.select(
        col("standing.source").alias("source"),
        when(~is_event, col("messages")).alias("messages"),
        when(is_event, col("standing.price")).alias("price"),
        when(is_event, 1).alias("sign"),
        when(is_resent, col("event_id")).alias("returned_id"),
        when(is_resent, col("first.source")).alias("first_source"),
        when(is_resent, col("first.price")).alias("first_price"),
    )


def _get_previous_contributions(
    resent_events: DataFrame, resent_table: KeyedTable
) -> DataFrame:
    """Return the source and price that each re-sent event id had before this batch."""
    first_batch_values = resent_events.select("event_id", "first_source", "first_price")
    joined = first_batch_values.join(
        resent_table.read(among=resent_events.select("event_id")), "event_id", "left"
    )
    return joined.select(
        *(coalesce(name, f"first_{name}").alias(name) for name in ("source", "price"))
    )


def _compute_total_deltas(changes: DataFrame) -> DataFrame:
    """Compute deltas to the totals from added (sign 1) and retracted (sign -1) prices."""
    price, sign = col("price"), col("sign")
    exponent = greatest(floor(log2(F.abs(price))) - _PRICE_BITS, lit(_MIN_EXPONENT))
    unit = when(is_finite(price), F.pow(2.0, exponent)).otherwise(price)
    units = when(is_finite(price), (price / unit).cast("bigint")).otherwise(1)
    return changes.withColumns(
        {"unit": unit, "event_count": sign, "units": sign * units}
    )


def read_corrected_totals(deployment: Deployment) -> DataFrame:
    """Return current and retracted message counts per source, with the current revenue rounded to cents."""
    event_count = null_to_zero(F.sum("event_count"))
    revenue = sum_if(col("units") != 0, col("units") * col("unit"))
    by_source = deployment.keyed_table(CORRECTED_TOTALS).read().groupBy("source")
    return by_source.agg(
        event_count.alias("event_count"),
        (F.max("messages") - event_count).alias("withdrawn"),
        round_to_cents(revenue).alias("total_revenue"),
    )


def stream_deduped_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into totals per source, excluding duplicates from retries and replays."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_deduped_totals)
    return deployment.keyed_table(DEDUPED_TOTALS).read()


def stream_corrected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into totals per source, where a corrected event replaces its earlier version."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_corrected_totals)
    return read_corrected_totals(deployment)


DEDUPED_TOTALS_SQL = f"""
SELECT source, count(*) AS event_count, sum(price_value) AS total_revenue
FROM (SELECT DISTINCT event_id, user_id, event_type, product_id, price, event_time, source, price_value
      FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds)
GROUP BY source
"""

CORRECTED_TOTALS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id ORDER BY arrived_at DESC, partition_no DESC, log_offset DESC) = 1 AS stands
    FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds
)
SELECT source, count(*) FILTER (stands) AS event_count, count(*) FILTER (NOT stands) AS withdrawn,
       round(coalesce(sum(price_value) FILTER (stands), 0), 2) AS total_revenue
FROM ranked GROUP BY source
"""
