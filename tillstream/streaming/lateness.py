"""Detection of out-of-order events. Their lateness shows how long event-time results must wait for late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import MINUTE, seconds_between, shift_timestamp
from tillstream.operators.ordered import MAX, annotate, agg_preceding
from tillstream.operators.parsing import with_event_timestamp
from tillstream.operators.rules import VALIDATED_MESSAGES_SQL
from tillstream.schema import ARRIVAL_ORDER
from tillstream.sources.scratch import cached
from tillstream.sources.tables import TableSpec
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.runner import Batch

ALLOWED_DELAY = 10 * MINUTE
# An event time further in the future indicates clock skew and would make all subsequent events look late.
ALLOWED_LEAD = 5 * MINUTE

LATE_EVENTS = TableSpec(
    "late_events",
    {
        "partition_no": "bigint",
        "log_offset": "bigint",
        "event_id": "string",
        "source": "string",
        "event_time": "timestamp",
        "high_mark": "timestamp",
        "behind_seconds": "double",
    },
)
HIGH_WATERMARKS = TableSpec(
    "high_marks",
    {"partition_no": "bigint", "event_time": "timestamp"},
    key=["partition_no"],
)


def find_late_events(
    events: DataFrame, watermarks: DataFrame, allowed_delay: timedelta
) -> DataFrame:
    """Return the events more than `allowed_delay` behind the maximum event time previously seen in their partition.

    High watermarks from earlier batches are unioned in as rows with a null arrival time, so they sort first.
    """
    annotated_events = annotate(
        events.unionByName(watermarks, allowMissingColumns=True),
        ["partition_no"],
        ["arrived_at", "log_offset"],
        high_mark=agg_preceding(MAX, col("event_time")),
    )
    late_events = annotated_events.where(
        col("high_mark") > shift_timestamp("event_time", allowed_delay)
    )
    return late_events.withColumn(
        "behind_seconds", seconds_between("event_time", "high_mark")
    )


def start_late_events(
    deployment: Deployment, allowed_delay: timedelta = ALLOWED_DELAY
) -> StreamingQuery:
    """Append late events to a side table, persisting each partition's high watermark between batches."""
    job = deployment.job("late_events")
    late_table = deployment.append_table(LATE_EVENTS)
    watermarks = deployment.keyed_table(HIGH_WATERMARKS)

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        with cached(batch_df):
            n_written = late_table.append(
                find_late_events(batch_df, watermarks.read(), allowed_delay),
                batch.label,
            )
            max_event_times = batch_df.groupBy("partition_no").agg(
                F.max("event_time").alias("event_time")
            )
            watermarks.accumulate(max_event_times, batch.label, event_time=F.max)
        return n_written

    events = (
        with_event_timestamp(deployment.settings.raw_rule.read_valid(job.messages))
        .where(col("event_instant") <= shift_timestamp("arrived_at", ALLOWED_LEAD))
        .select(
            *ARRIVAL_ORDER,
            "event_id",
            "source",
            col("event_instant").alias("event_time"),
        )
    )
    return job.start(events, write_batch, watermarks, target=late_table)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the events more than ten minutes behind their partition's high watermark."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_late_events)
    return deployment.append_table(LATE_EVENTS).read()


LATE_EVENTS_SQL = f"""
WITH marked AS (
    SELECT partition_no, log_offset, event_id, source, event_instant AS event_time,
           max(event_instant) OVER (PARTITION BY partition_no ORDER BY arrived_at, log_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM ({VALIDATED_MESSAGES_SQL}) WHERE raw_holds AND event_instant <= arrived_at + INTERVAL 5 MINUTE
)
SELECT *, (epoch_us(high_mark) - epoch_us(event_time)) / 1e6 AS behind_seconds
FROM marked WHERE event_time < high_mark - INTERVAL 10 MINUTE
"""
