"""Builders for small synthetic test inputs."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.datasets import STORED_EVENTS, TOPIC_MESSAGES
from tillstream.sources.tables import TableSpec
from tillstream.streaming.deployment import Deployment

BASE_MONDAY = datetime(2025, 2, 17, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Record = Mapping[str, Any]


def at(**offset: float) -> datetime:
    return BASE_MONDAY + timedelta(**offset)


def make_event(event_id: str | None = "e1", **changes: Any) -> dict[str, Any]:
    """Build a valid event in the producer's format, with optional field overrides."""
    event = {
        "event_id": event_id,
        "user_id": "u1",
        "event_type": "view",
        "product_id": "p1",
        "price": "10",
        "event_time": BASE_MONDAY,
        "source": "web",
        **changes,
    }
    return {
        name: value.isoformat() if isinstance(value, datetime) else value
        for name, value in event.items()
    }


def message(
    offset: int,
    body: Record | str | bytes | None,
    arrived_at: datetime = BASE_MONDAY,
    **envelope: Any,
) -> Record:
    text = json.dumps(body) if isinstance(body, Mapping) else body
    payload = text.encode() if isinstance(text, str) else text
    return {
        "partition_no": 0,
        "log_offset": offset,
        "arrived_at": arrived_at,
        "payload": payload,
        **envelope,
    }


def messages(
    *bodies: Record | str | bytes | None, first_offset: int = 0
) -> list[Record]:
    return [message(offset, body) for offset, body in enumerate(bodies, first_offset)]


def make_stored_event(event_id: str, **changes: Any) -> Record:
    """Build a row of the events table."""
    return {**make_event(event_id), "price": 10.0, "event_time": BASE_MONDAY, **changes}


def make_log_lines(*lines: tuple[str, datetime | None, str]) -> list[tuple]:
    """Build one site's log lines from (job, timestamp, message) tuples. Lines with no timestamp get no entry header."""
    return [
        (
            line_id,
            "lab",
            job,
            (
                f"{time:%F %T},{time.microsecond // 1000:03d} INFO {job} {text}"
                if time
                else text
            ),
        )
        for line_id, (job, time, text) in enumerate(lines)
    ]


def to_arrow_table(spec: TableSpec, rows: Iterable[Record | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(spec.columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Record | Sequence]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(spec, rows))


def columns(spark: SparkSession, **values: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def write_table(
    data_dir: Path, spec: TableSpec, rows: Iterable[Record | Sequence]
) -> str:
    """Write a table to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(spec, rows), data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def write_topic(data_dir: Path, rows: Iterable[Record]) -> str:
    return write_table(data_dir, TOPIC_MESSAGES, rows)


def write_events(data_dir: Path, rows: Iterable[Record]) -> str:
    return write_table(data_dir, STORED_EVENTS, rows)


def read_table(data_dir: str, spec: TableSpec) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def publish_messages(deployment: Deployment, rows: Iterable[Record]) -> None:
    """Atomically publish one file of messages to the deployment's topic."""
    topic_dir = Path(deployment.topic.path.removeprefix("file:"))
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(to_arrow_table(TOPIC_MESSAGES, rows), topic_dir / f"_{filename}")
    (topic_dir / f"_{filename}").rename(topic_dir / filename)
