"""Start checkpointed streaming queries, pass their micro-batches to a writer and await termination."""

import time
from collections.abc import Callable, Sequence
from enum import Enum, auto
from typing import NamedTuple
from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.logs import get_job_logger
from tillstream.session import (
    TIMESTAMP_PUSHDOWN_CONF,
    overridden,
    get_shuffle_partitions,
)
from tillstream.settings import Settings
from tillstream.sources import files
from tillstream.sources.connectors import ConnectorTable
from tillstream.sources.tables import ParquetTable
from tillstream.sources.topics import StartPosition, Topic

POLL_SECONDS = 1
HEARTBEAT_SECONDS = 300

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, Spark's default checkpoint file manager spawns several shell processes per rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class StateSize(Enum):
    """Expected size of a stream's state. Large state is stored on disk in RocksDB instead of on the heap."""

    NONE = auto()
    SMALL = auto()
    LARGE = auto()


class Batch(NamedTuple):
    """A micro-batch identifier. Batch numbers restart on a new checkpoint, so the stream id disambiguates them."""

    stream_id: str
    number: int

    @property
    def label(self) -> str:
        """The idempotency key that a table stores to detect a retried batch."""
        return f"{self.stream_id}_{self.number}"


BatchWriter = Callable[[DataFrame, Batch], int]


class Job:
    """A named topic consumer with its own checkpoint and logger."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        topic: Topic,
        start: StartPosition,
        checkpoint: str,
        settings: Settings,
    ):
        self.spark = spark
        self.name = name
        self.log = get_job_logger(name)
        self.stream_id = files.get_or_store_value(
            spark, f"{checkpoint}/stream_id", uuid4().hex[:16]
        )
        self.messages = topic.stream(spark, start, checkpoint)
        self._topic = topic
        self._checkpoint = checkpoint
        self._settings = settings

    def batch_number(self) -> Column:
        """Return the current batch number as a column, for use upstream of a stateful operator.

        Spark only exposes it to tasks, so a single-row, single-task subquery reads it in each batch.
        """
        batch_id_udf = udf(
            lambda: int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
            "bigint",
        )
        return self.spark.range(0, 1, numPartitions=1).select(batch_id_udf()).scalar()

    def start(
        self,
        rows: DataFrame,
        write_batch: BatchWriter,
        last_output: ParquetTable,
        state_size: StateSize = StateSize.NONE,
        output_mode: str = "update",
        target: ParquetTable | ConnectorTable | None = None,
    ) -> StreamingQuery:
        """Stream `rows`, derived from `messages`, to `write_batch`, which returns the number of rows written.

        The checkpoint covers every output of `write_batch`. `last_output` is the table it writes last: a
        batch retried after a crash is skipped if that table already contains it. If `target` is given,
        it is logged as the destination instead of `last_output`.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch(self.stream_id, batch_id)
            if last_output.holds(batch.label):
                if state_size is not StateSize.NONE:
                    # Force evaluation, since the state store only advances when the batch is computed.
                    batch_df.write.format("noop").mode("append").save()
                self.log.info("batch %d was already written", batch_id)
                return
            try:
                self.log.info(
                    "batch %d wrote %d rows", batch_id, write_batch(batch_df, batch)
                )
            except Exception as error:
                self.log.exception(
                    "batch %d failed: %s", batch_id, type(error).__name__
                )
                raise

        return self._launch(
            rows.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            target or last_output,
            state_size,
        )

    def start_files(
        self, rows: DataFrame, output_dir: str, partition_by: str
    ) -> StreamingQuery:
        """Stream `rows` to a partitioned Parquet directory using Spark's exactly-once file sink."""
        writer = (
            rows.writeStream.format("parquet")
            .option("path", output_dir)
            .partitionBy(partition_by)
        )
        return self._launch(writer, output_dir, StateSize.NONE)

    def _launch(
        self, writer: DataStreamWriter, target: object, state_size: StateSize
    ) -> StreamingQuery:
        writer = writer.queryName(f"{self.name}-{self.stream_id}").option(
            "checkpointLocation", self._checkpoint
        )
        if self._settings.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(self._settings.trigger_seconds * 1000)} milliseconds"
            )
        self.log.info("job started")
        self.log.info("reading the topic %s into %s", self._topic, target)
        # A streaming query copies the session config when it starts.
        with overridden(self.spark, self._stream_settings(state_size)):
            return writer.start()

    def _stream_settings(self, state_size: StateSize) -> dict[str, str]:
        return {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark)),
            **TIMESTAMP_PUSHDOWN_CONF,
            **(_ROCKSDB_STATE_CONF if state_size is StateSize.LARGE else {}),
            **(
                _LOCAL_CHECKPOINT_CONF
                if files.is_on_local_disk(self.spark, self._checkpoint)
                else {}
            ),
        }


def get_stream_identity(query: StreamingQuery) -> tuple[str, str]:
    """Return the job name and stream id of a query started by a Job."""
    name, stream_id = query.name.rsplit("-", 1)
    return name, stream_id


def await_streams(
    queries: Sequence[StreamingQuery],
    *,
    all_of_them: bool,
    on_poll: Callable[[Sequence[StreamingQuery]], None] | None,
) -> None:
    """Block until any query terminates, or until all do if `all_of_them` is set. Raise failures as soon as detected.

    Running jobs log a heartbeat so that an idle topic can be distinguished from a killed job.
    """
    last_heartbeat = time.monotonic()
    while True:
        active_queries = [query for query in queries if query.isActive]
        if time.monotonic() - last_heartbeat >= HEARTBEAT_SECONDS:
            last_heartbeat = time.monotonic()
            for query in active_queries:
                get_job_logger(get_stream_identity(query)[0]).info("job is running")
        if on_poll:
            on_poll(queries)
        for query in queries:
            if query not in active_queries:
                query.awaitTermination()
        if not active_queries or (
            len(active_queries) < len(queries) and not all_of_them
        ):
            return
        active_queries[0].awaitTermination(POLL_SECONDS)
