"""A pipeline deployment: its topic, working tables, checkpoints and warehouse.

ROOT/generation-000001/stored_events, stored_metrics, ...    working tables
ROOT/generation-000001/checkpoints/JOB
ROOT/generation-000001/topic_messages.parquet                default topic, if none is configured
ROOT/warehouse/warehouse_events, warehouse_metrics, ...      preserved across resets
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.logs import get_job_logger
from tillstream.settings import Settings, SettingsError
from tillstream.sources import files, scratch
from tillstream.sources.connectors import ConnectorTable
from tillstream.sources.datasets import (
    STORED_EVENTS,
    STORED_METRICS,
    TOPIC_MESSAGES,
    WAREHOUSE_EVENTS,
    WAREHOUSE_METRICS,
    to_export_spec,
    get_dump_path,
    cast_exported_rows,
)
from tillstream.sources.tables import AppendTable, KeyedTable, TableSpec
from tillstream.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    StartPosition,
    Topic,
    get_or_store_start_position,
)
from tillstream.streaming.runner import Job, await_streams

_GENERATION_PREFIX = "generation-"

JobStarter = Callable[["Deployment"], StreamingQuery]


def _list_generations(spark: SparkSession, root: str) -> list[int]:
    names = files.list_names(spark, root)
    return [
        int(name.removeprefix(_GENERATION_PREFIX))
        for name in names
        if name.startswith(_GENERATION_PREFIX)
    ]


class Deployment:
    """Runs streaming jobs and provides their topic, checkpoints and tables."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.warehouse_dir = f"{settings.root}/warehouse"
        self._streams: list[StreamingQuery] = []
        self._caches = ExitStack()
        self._enter_generation(max(_list_generations(spark, settings.root), default=1))

    @classmethod
    def existing(cls, spark: SparkSession, settings: Settings) -> Self:
        """A deployment that has been used or has outside stores, so that a mistyped root isn't taken as empty."""
        if not settings.connectors and not _list_generations(spark, settings.root):
            raise SettingsError(f"There is no deployment in {settings.root}.")
        return cls(spark, settings)

    @classmethod
    def temporary(cls, spark: SparkSession, **settings: Any) -> Self:
        """Create an empty deployment in the shared scratch folder. Its jobs drain the topic and then stop."""
        return cls(
            spark,
            Settings(
                scratch.create_scratch_folder(spark),
                **{"start": EARLIEST, "drain": True, **settings},
            ),
        )

    @classmethod
    def over_dump(cls, spark: SparkSession, data_dir: str, **settings: Any) -> Self:
        """Create a temporary deployment that streams `topic_messages` from `data_dir`."""
        return cls.temporary(
            spark,
            topic=FolderTopic(get_dump_path(data_dir, TOPIC_MESSAGES)),
            **settings,
        )

    @property
    def topic(self) -> Topic:
        return self.settings.topic or FolderTopic(
            get_dump_path(self.data_dir, TOPIC_MESSAGES)
        )

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, self.data_dir, spec)

    def append_table(self, spec: TableSpec) -> AppendTable:
        return AppendTable(self.spark, self.data_dir, spec)

    def store_table(self, spec: TableSpec) -> KeyedTable | ConnectorTable:
        """Return the events or totals table, backed by an external store if one is configured."""
        return self._connected(spec) or self.keyed_table(spec)

    def store_as_found(self, spec: TableSpec) -> DataFrame:
        """The events or the totals, with whatever columns and types an outside store has for them."""
        table = self.store_table(spec)
        return (
            table.read_as_found() if isinstance(table, ConnectorTable) else table.read()
        )

    def warehouse_table(self, spec: TableSpec) -> AppendTable | ConnectorTable:
        return self._connected(spec) or AppendTable(
            self.spark, self.warehouse_dir, spec
        )

    def job(
        self,
        name: str,
        start: StartPosition | None = None,
        checkpoint_name: str | None = None,
    ) -> Job:
        """Create a named topic consumer. Without a checkpoint, it reads from `start` or the deployment's default."""
        checkpoint_dir = f"{self.data_dir}/checkpoints/{checkpoint_name or name}"
        return Job(
            self.spark,
            name,
            self.topic,
            start or self._start_position(),
            checkpoint_dir,
            self.settings,
        )

    def start(self, *starters: JobStarter) -> Sequence[StreamingQuery]:
        """Start jobs in the background and return all queries started since the last stop."""
        for starter in starters:
            self._streams.append(starter(self))
        return tuple(self._streams)

    def stop(self) -> None:
        """Stop the streaming queries started by this instance."""
        while self._streams:
            self._streams.pop().stop()
        self._caches.close()

    def cache_while_running(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame for reuse across micro-batches until the jobs are stopped."""
        return self._caches.enter_context(scratch.cached(df))

    def run(
        self,
        *starters: JobStarter,
        on_poll: Callable[[Sequence[StreamingQuery]], None] | None = None,
    ) -> None:
        """Run jobs concurrently until all finish (in drain mode) or any one stops (otherwise)."""
        try:
            await_streams(
                self.start(*starters), all_of_them=self.settings.drain, on_poll=on_poll
            )
        finally:
            self.stop()

    def dump(self, output_dir: str) -> None:
        """Copy the topic, store and warehouse from their backends to a new data folder that any query can run on.

        Downstream tables are copied first, so none contains rows that are missing from its upstream source.
        """
        for spec in (WAREHOUSE_EVENTS, WAREHOUSE_METRICS):
            cast_exported_rows(
                self.warehouse_table(to_export_spec(spec)).read(), spec
            ).write.parquet(get_dump_path(output_dir, spec))
        for spec in (STORED_EVENTS, STORED_METRICS):
            self.store_table(spec).read().write.parquet(get_dump_path(output_dir, spec))
        self.topic.read(self.spark).write.parquet(
            get_dump_path(output_dir, TOPIC_MESSAGES)
        )

    def reset(self) -> None:
        """Start a new generation with empty working tables, no checkpoints and no topic history.

        Truncating the tables is not enough: checkpoints would restore the old totals, and the topic would replay
        the old events. All three therefore move to a new generation together. Stop jobs in other processes first.
        """
        self.stop()
        for table in filter(
            None, map(self._connected, (STORED_EVENTS, STORED_METRICS))
        ):
            if not table.read().isEmpty():
                raise SettingsError(
                    f"{table.spec.name} lives in an outside store; empty it there before the reset."
                )
        previous_dir = self.data_dir
        self._enter_generation(self._generation + 1)
        self._start_position()
        if not files.remove_if_owned(self.spark, previous_dir):
            get_job_logger("reset").info(
                "%s is no longer used and can be removed", previous_dir
            )

    def _enter_generation(self, generation: int) -> None:
        self._generation = generation
        self.data_dir = f"{self.settings.root}/{_GENERATION_PREFIX}{generation:06d}"
        files.make_folder(self.spark, self.data_dir)
        for spec in (STORED_EVENTS, STORED_METRICS):
            if spec.name not in self.settings.connectors:
                files.make_folder(self.spark, f"{self.data_dir}/{spec.name}")
        if self.settings.topic is None:
            files.make_folder(self.spark, get_dump_path(self.data_dir, TOPIC_MESSAGES))

    def _start_position(self) -> StartPosition:
        """Return the default start position. After a reset, this is the reset point no matter when a job starts."""
        if self._generation == 1:
            return self.settings.start
        if self.settings.topic is None:
            return EARLIEST
        return get_or_store_start_position(
            self.spark, f"{self.data_dir}/reset_at", LATEST
        )

    def _connected(self, spec: TableSpec) -> ConnectorTable | None:
        connector = self.settings.connectors.get(spec.name)
        return ConnectorTable(self.spark, connector, spec) if connector else None
