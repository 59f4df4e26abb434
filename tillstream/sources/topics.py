"""Message topics backed by Kafka or by Parquet files.

Both return the columns partition_no, log_offset, arrived_at, msg_key and payload.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, Literal, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamReader

from tillstream.schema import ARRIVAL_ORDER
from tillstream.session import get_shuffle_partitions
from tillstream.sources import files
from tillstream.sources.datasets import TOPIC_MESSAGES

EARLIEST = "earliest"
LATEST = "latest"

StartPosition = Literal["earliest", "latest"] | datetime

INSTANT_FORMAT = "%Y%m%dT%H%M%S.%fZ"

# A folder topic may be partitioned by day, as the archive is.
DAY_COLUMN = "arrival_day"
_FOLDER_SCHEMA = f"{TOPIC_MESSAGES.schema}, {DAY_COLUMN} date"


class ReadPosition(NamedTuple):
    """A job's position after a batch: its source progress report and the total number of messages read."""

    report: Mapping[str, Any]
    messages_read: int


def get_or_store_start_position(
    spark: SparkSession, folder: str, start: StartPosition
) -> StartPosition:
    """Return the start position persisted in `folder`. On first use, store `start` with `latest` resolved to now."""
    resolved = datetime.now(UTC) if start == LATEST else start
    serialized = (
        EARLIEST
        if resolved == EARLIEST
        else resolved.astimezone(UTC).strftime(INSTANT_FORMAT)
    )
    stored = files.get_or_store_value(spark, folder, serialized)
    return EARLIEST if stored == EARLIEST else datetime.fromisoformat(stored)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a single Parquet file or a directory of incoming Parquet files.

    Each batch reads all new files unless limited by `files_per_batch`. Jobs that detect late events expect
    batches in arrival order, so set a limit for them only if the files were written in that order.
    """

    path: str
    files_per_batch: int | None = None
    _counted: dict[frozenset[str], int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __str__(self) -> str:
        return self.path

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint: str
    ) -> DataFrame:
        """Stream messages from `start`. Restarting from the same checkpoint reuses the original start position."""
        reader = spark.readStream.schema(_FOLDER_SCHEMA).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source requires a directory or glob, so wrap a single file's name in a glob.
        parent, slash, name = self.path.rpartition("/")
        messages = reader.parquet(
            f"{parent}{slash}{{{name}}}"
            if files.is_file(spark, self.path)
            else self.path
        )
        initial_position = get_or_store_start_position(
            spark, f"{checkpoint}/start", start
        )
        if initial_position != EARLIEST:
            messages = messages.where(col("arrived_at") >= initial_position)
        return messages.drop(DAY_COLUMN)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_by_day(spark).drop(DAY_COLUMN)

    def read_by_day(self, spark: SparkSession) -> DataFrame:
        """Read messages with their day partition value, if any. Filtering on it enables partition pruning."""
        return spark.read.schema(_FOLDER_SCHEMA).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        messages.select(*TOPIC_MESSAGES.columns).write.mode("append").parquet(self.path)

    def next_offset(self, spark: SparkSession) -> int:
        """Return the highest existing offset plus one, or 0 if the topic is empty."""
        return (
            self.read(spark).agg(coalesce(F.max("log_offset") + 1, lit(0))).first()[0]
        )

    def backlogs(
        self, spark: SparkSession, positions: Sequence[ReadPosition]
    ) -> list[int]:
        """Return the consumer lag, in messages, for each position. Counts are cached, so each file is counted once."""
        if new_files := frozenset(
            map(unquote, self.read(spark).inputFiles())
        ).difference(*self._counted):
            self._counted[new_files] = (
                spark.read.schema(TOPIC_MESSAGES.schema).parquet(*new_files).count()
            )
        total_messages = sum(self._counted.values())
        return [
            max(0, total_messages - position.messages_read) for position in positions
        ]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"{self.name} at {self.servers}"

    def reader_options(self, start: StartPosition) -> dict[str, str]:
        """Build Kafka source options. Partitions with no message after a start time begin at their latest offset."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **self.options,
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(int(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        else:
            options["startingOffsets"] = start
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint: str
    ) -> DataFrame:
        """Stream messages from `start`. The connector itself persists the original start position in the checkpoint."""
        return self._load(spark, spark.readStream, start)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read, EARLIEST)

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def next_offset(self, spark: SparkSession) -> int:
        """Return 0. The broker assigns offsets, so those on outgoing messages are used only for ordering."""
        return 0

    def backlogs(
        self, spark: SparkSession, positions: Sequence[ReadPosition]
    ) -> list[int]:
        """Return the consumer lag, in messages, for each position against the latest offsets when its batch began."""
        return [self._backlog(position.report) for position in positions]

    def _backlog(self, report: Mapping[str, Any]) -> int:
        latest_offsets, end_offsets = (
            self._offsets(report[name]) for name in ("latestOffset", "endOffset")
        )
        return sum(
            max(0, offset - end_offsets.get(partition, 0))
            for partition, offset in latest_offsets.items()
        )

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        start: StartPosition,
    ) -> DataFrame:
        """Load messages, splitting large Kafka partitions across tasks unless the options override `minPartitions`."""
        options = {
            "minPartitions": str(get_shuffle_partitions(spark)),
            **self.reader_options(start),
        }
        return from_kafka_records(reader.format("kafka").options(**options).load())

    def _offsets(
        self, raw_offsets: str | Mapping[str, Any] | None
    ) -> Mapping[str, int]:
        offsets_by_topic = (
            json.loads(raw_offsets) if isinstance(raw_offsets, str) else raw_offsets
        )
        return (offsets_by_topic or {}).get(self.name, {})


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert to Kafka records, partitioned by key and sorted, since Kafka keeps order only per producer and key."""
    partitioned = messages.repartition(
        coalesce("msg_key", col("log_offset").cast("string"))
    )
    return partitioned.sortWithinPartitions(*ARRIVAL_ORDER).select(
        col("msg_key").alias("key"), col("payload").alias("value")
    )
