"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_local_mode
from tillstream.sources import files


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster shares, from `spark.checkpoint.dir`."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique folder on shared storage that is deleted on application exit."""
    path = f"{get_shared_root(spark)}/tillstream-{uuid.uuid4().hex}"
    files.make_folder(spark, path, until_exit=True)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage and read them back.

    This avoids recomputation on reuse, truncates the lineage, and gives the optimizer
    accurate size statistics.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


class IterationState:
    """Materializes each state of an iterative computation. Only the latest state is retained and readable."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, which may depend on the previous one, then delete the previous state."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        state = _write_and_reload(rows, self._folder)
        if previous_folder:
            files.remove_if_owned(rows.sparkSession, previous_folder)
        return state


def write_parquet(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write Parquet to a library-managed folder. It is only read once complete, so no `_SUCCESS` marker is needed."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, "append", list(partition_by) or None)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    write_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame in memory or on disk, and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
