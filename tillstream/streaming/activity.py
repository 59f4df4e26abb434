"""Incremental sessionization of the stream into user sessions and source inactivity periods.

Spark's session windows don't emit open sessions, and they shuffle all rows for a key to one task. Instead,
each batch is aggregated into partial spans and merged into a span table, which is the jobs' only state. The
table includes open spans, and the result is independent of batch order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import HOUR, seconds_between, shift_timestamp
from tillstream.operators.parsing import filter_on_time_events
from tillstream.operators.rules import VALIDATED_MESSAGES_SQL, ON_TIME_MESSAGES_SQL
from tillstream.operators.spans import Sessionizer
from tillstream.schema import PURCHASE, SESSION_GAP
from tillstream.sources.scratch import cached
from tillstream.sources.tables import KeyedTable, TableSpec
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.horizon import Horizon

INACTIVITY_GAP = 2 * HOUR

_SPAN_COLUMNS = {"span_start": "timestamp", "span_end": "timestamp"}
USER_SESSIONS = TableSpec(
    "user_sessions",
    {
        "user_id": "string",
        **_SPAN_COLUMNS,
        "event_count": "bigint",
        "purchases": "bigint",
        "purchase_revenue": "double",
    },
    key=["user_id", "span_start"],
)
SOURCE_ACTIVITY = TableSpec(
    "source_activity",
    {"source": "string", **_SPAN_COLUMNS},
    key=["source", "span_start"],
)


def merge_spans(
    table: KeyedTable,
    sessionizer: Sessionizer,
    df: DataFrame,
    time_col: str,
    label: str,
) -> int:
    """Merge new rows into a span table, deleting superseded spans in the same commit."""
    if table.is_new():
        return table.upsert(sessionizer.find(df, time_col), label)
    with cached(sessionizer.fragments(df, time_col)) as fragments:
        horizon = Horizon.of(fragments, "span_start", "span_end")
        if horizon is None:
            return 0
        in_range = (col("span_end") >= horizon.start(sessionizer.gap)) & (
            col("span_start") <= horizon.end(sessionizer.gap)
        )
        stored = table.read(
            in_range, among=fragments.select(*sessionizer.keys)
        ).withColumn("was_stored", lit(True))
        with cached(
            sessionizer.assign(fragments.unionByName(stored, allowMissingColumns=True))
        ) as assigned:
            superseded = assigned.where(
                col("was_stored") & (col("span_start") != col("merged_start"))
            )
            changes = sessionizer.merge(assigned).unionByName(
                superseded, allowMissingColumns=True
            )
            return table.upsert(changes, label, remove_if=col("was_stored").isNotNull())


def start_user_sessions(
    deployment: Deployment, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Start the job that maintains the user sessions table. An out-of-order event may merge two sessions."""
    job = deployment.job("user_sessions")
    table = deployment.keyed_table(USER_SESSIONS)
    is_purchase = col("event_type") == PURCHASE
    events = filter_on_time_events(
        deployment.settings.raw_rule.read_valid(job.messages)
    ).select(
        "user_id",
        "event_instant",
        lit(1).alias("event_count"),
        is_purchase.cast("int").alias("purchases"),
        when(is_purchase, col("price_value")).otherwise(0.0).alias("purchase_revenue"),
    )
    sessionizer = Sessionizer(
        ["user_id"],
        gap,
        dict.fromkeys(["event_count", "purchases", "purchase_revenue"], F.sum),
    )
    return job.start(
        events,
        lambda df, batch: merge_spans(
            table, sessionizer, df, "event_instant", batch.label
        ),
        table,
    )


def read_user_sessions(deployment: Deployment) -> DataFrame:
    """Read all user sessions so far, each bounded by its first and last event."""
    sessions = deployment.keyed_table(USER_SESSIONS).read()
    return sessions.withColumnsRenamed(
        {"span_start": "session_start", "span_end": "session_end"}
    )


def start_source_activity(
    deployment: Deployment, silence: timedelta = INACTIVITY_GAP
) -> StreamingQuery:
    """Start the job that tracks the periods in which each source sent valid messages.

    Rejected messages are tracked under a null source: they advance the latest arrival time without ending any gap.
    """
    job = deployment.job("source_activity")
    table = deployment.keyed_table(SOURCE_ACTIVITY)
    rule = deployment.settings.metric_rule
    arrivals = rule.read(job.messages).select(
        when(rule.passes(), col("source")).alias("source"), "arrived_at"
    )
    sessionizer = Sessionizer(["source"], silence)
    return job.start(
        arrivals,
        lambda df, batch: merge_spans(
            table, sessionizer, df, "arrived_at", batch.label
        ),
        table,
    )


def read_source_silences(
    deployment: Deployment, silence: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Return each source's inactivity gaps longer than `silence`, including any ongoing gap since its last span."""
    activity = deployment.keyed_table(SOURCE_ACTIVITY).read()
    latest_arrival = activity.select(F.max("span_end")).scalar()
    return (
        activity.where(col("source").isNotNull())
        .withColumn(
            "resumed_at",
            lead("span_start").over(Window.partitionBy("source").orderBy("span_start")),
        )
        .withColumn("until", coalesce("resumed_at", latest_arrival))
        .where(col("until") > shift_timestamp("span_end", silence))
        .select(
            "source",
            col("span_end").alias("silent_from"),
            "resumed_at",
            seconds_between("span_end", "until").alias("silent_seconds"),
        )
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into user sessions, including those still open at the end of the input."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_user_sessions)
    return read_user_sessions(deployment)


def stream_source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to detect when sources were inactive for over two hours, and when they resumed."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_source_activity)
    return read_source_silences(deployment)


USER_SESSIONS_SQL = f"""
WITH flagged AS (
    SELECT *, event_instant > lag(event_instant) OVER (PARTITION BY user_id ORDER BY event_instant)
              + INTERVAL 30 MINUTE AS opens
    FROM ({ON_TIME_MESSAGES_SQL}) WHERE raw_holds
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_instant) AS session_no FROM flagged
)
SELECT user_id, min(event_instant) AS session_start, max(event_instant) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price_value) FILTER (event_type = 'purchase'), 0) AS purchase_revenue
FROM numbered GROUP BY user_id, session_no
"""

SOURCE_GAPS_SQL = f"""
WITH arrivals AS (
    SELECT source, arrived_at AS silent_from,
           lead(arrived_at) OVER (PARTITION BY source ORDER BY arrived_at) AS resumed_at
    FROM (SELECT DISTINCT source, arrived_at FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds)
), pauses AS (
    SELECT *, (coalesce(epoch_us(resumed_at), (SELECT epoch_us(max(arrived_at)) FROM topic_messages))
               - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM arrivals
)
SELECT * FROM pauses WHERE silent_seconds > 7200
"""
