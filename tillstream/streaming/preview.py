"""Jobs that print topic messages to the console, for manually checking a connection or a new producer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.text import decode_utf8
from tillstream.operators.parsing import (
    PARSED_MESSAGES_SQL,
    parse_events,
    select_typed_fields,
)
from tillstream.schema import MESSAGE_ID
from tillstream.sources.datasets import STORED_EVENTS
from tillstream.sources.tables import TableSpec
from tillstream.sources.topics import EARLIEST
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.runner import Batch, Job

_ID_COLUMNS = dict.fromkeys(MESSAGE_ID, "bigint")
MESSAGE_TEXTS = TableSpec("message_texts", {**_ID_COLUMNS, "value": "string"})
PREVIEWED_EVENTS = TableSpec(
    "previewed_events", {**_ID_COLUMNS, **STORED_EVENTS.columns}
)


def start_tail(deployment: Deployment) -> StreamingQuery:
    """Print untruncated message payloads as text, and append all of them to a table."""
    job = deployment.job("tail")
    payloads = job.messages.select(
        *MESSAGE_ID, decode_utf8(col("payload")).alias("value")
    )
    return _start_preview_stream(deployment, job, payloads, MESSAGE_TEXTS)


def start_preview(deployment: Deployment) -> StreamingQuery:
    """Print typed, unvalidated events that have an id, from the earliest offset, and append them to a table."""
    job = deployment.job("preview", start=EARLIEST)
    events = select_typed_fields(
        parse_events(job.messages).where(col("event_id").isNotNull()), *MESSAGE_ID
    )
    return _start_preview_stream(deployment, job, events, PREVIEWED_EVENTS)


def _start_preview_stream(
    deployment: Deployment, job: Job, stream_df: DataFrame, spec: TableSpec
) -> StreamingQuery:
    """Store each batch and print it with `show`, which avoids collecting the whole batch as the console sink does."""
    table = deployment.append_table(spec)

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        n_written = table.append(batch_df, batch.label)
        n_shown = min(n_written, deployment.settings.console_rows)
        print(
            f"{job.name}, batch {batch.number}: {n_shown} of {n_written} rows; all in {table}"
        )
        if n_shown:
            table.read_last_write().limit(n_shown).show(n_shown, truncate=False)
        return n_written

    return job.start(stream_df, write_batch, table, output_mode="append")


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the topic on the console and return every message payload as text."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_tail)
    return deployment.append_table(MESSAGE_TEXTS).read()


def typed_event_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the topic from the earliest offset and return every event that has an id, with typed price and time."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_preview)
    return deployment.append_table(PREVIEWED_EVENTS).read()


TYPED_EVENTS_SQL = f"""
SELECT partition_no, log_offset, event_id, user_id, event_type, product_id, price_value AS price,
       event_instant AS event_time, source
FROM ({PARSED_MESSAGES_SQL}) WHERE event_id IS NOT NULL
"""
