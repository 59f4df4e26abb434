"""A monitoring table with the duration, input rate and backlog of every micro-batch."""

import json
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.datasets import TOPIC_MESSAGES, get_dump_path, load_messages
from tillstream.sources.tables import TableSpec
from tillstream.sources.topics import FolderTopic, ReadPosition
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.ingest import start_events_job, start_metrics_job
from tillstream.streaming.runner import get_stream_identity

BATCH_PROGRESS = TableSpec(
    "batch_progress",
    {
        "job": "string",
        "stream_id": "string",
        "batch_id": "bigint",
        "started_at": "timestamp",
        "duration_ms": "bigint",
        "write_ms": "bigint",
        "input_rows": "bigint",
        "input_rows_per_second": "double",
        "processed_rows_per_second": "double",
        "backlog_rows": "bigint",
        "state_memory_bytes": "bigint",
    },
    key=["stream_id", "batch_id"],
)


class ProgressRecorder:
    """An `on_poll` callback for Deployment.run that writes the progress of each non-empty batch to `batch_progress`.

    `backlog_rows` is the number of unread messages on the topic after the batch. For a folder topic, it also
    includes messages from batches that were never recorded.
    """

    def __init__(self, deployment: Deployment):
        self._deployment = deployment
        self.table = deployment.keyed_table(BATCH_PROGRESS)
        self._consumed: Counter[str] = Counter()
        self._last_batch: dict[str, int] = {}

    def __call__(self, queries: Sequence[StreamingQuery]) -> None:
        batches = [batch for query in queries for batch in self._new_batches(query)]
        if not batches:
            return
        spark = self._deployment.spark
        metrics, positions = zip(*batches, strict=True)
        backlogs = pa.array(self._deployment.topic.backlogs(spark, positions))
        arrow_table = pa.Table.from_pylist(metrics).append_column(
            "backlog_rows", backlogs
        )
        self.table.upsert(spark.createDataFrame(arrow_table).coalesce(1))

    def _new_batches(
        self, query: StreamingQuery
    ) -> Iterator[tuple[dict[str, Any], ReadPosition]]:
        job_name, stream_id = get_stream_identity(query)
        if stream_id not in self._last_batch:
            self._resume(stream_id)
        for progress in query.recentProgress:
            if progress.numInputRows and progress.batchId > self._last_batch[stream_id]:
                self._last_batch[stream_id] = progress.batchId
                self._consumed[stream_id] += progress.numInputRows
                report = json.loads(progress.json)
                metrics = {
                    "job": job_name,
                    "stream_id": stream_id,
                    **_extract_progress_metrics(report),
                }
                yield metrics, ReadPosition(
                    report["sources"][0], self._consumed[stream_id]
                )

    def _resume(self, stream_id: str) -> None:
        self._last_batch[stream_id] = -1
        if not self.table.is_new():
            recorded_batches = self.table.read(where=col("stream_id") == stream_id)
            last_batch_id, n_consumed = recorded_batches.agg(
                F.max("batch_id"), F.sum("input_rows")
            ).first()
            if last_batch_id is not None:
                self._last_batch[stream_id], self._consumed[stream_id] = (
                    last_batch_id,
                    n_consumed,
                )


def _extract_progress_metrics(report: Mapping[str, Any]) -> dict[str, Any]:
    state_operators = report["stateOperators"]
    return {
        "batch_id": report["batchId"],
        "started_at": report["timestamp"],
        "duration_ms": report["durationMs"]["triggerExecution"],
        "write_ms": report["durationMs"]["addBatch"],
        "input_rows": report["numInputRows"],
        "input_rows_per_second": float(report.get("inputRowsPerSecond", 0)),
        "processed_rows_per_second": float(report.get("processedRowsPerSecond", 0)),
        "state_memory_bytes": sum(
            operator["memoryUsedBytes"] for operator in state_operators
        ),
    }


def batch_latency(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Return progress metrics per job and batch as both core jobs process a backlog, as they would after an outage.

    The topic's files are streamed in place, in `batches` micro-batches if there are enough files.
    """
    n_files = len(load_messages(spark, data_dir).inputFiles())
    topic = FolderTopic(
        get_dump_path(data_dir, TOPIC_MESSAGES),
        files_per_batch=math.ceil(n_files / batches),
    )
    deployment = Deployment.temporary(spark, topic=topic)
    recorder = ProgressRecorder(deployment)
    deployment.run(start_events_job, start_metrics_job, on_poll=recorder)
    return recorder.table.read().drop("stream_id")
