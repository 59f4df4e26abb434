"""Run vectorised functions over a text column in batches of similar byte size.

Spark sizes Arrow batches mostly by row count, but document lengths vary a thousandfold. Rebatching by byte size
keeps a worker's memory usage stable and its arrays in the CPU cache.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tillstream.session import get_shuffle_partitions

BATCH_BYTES = 1 << 20
# For actions that an operator triggers itself: by default the executor and its worker each buffer 64 MB per task.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}
# Up to this many groups each get a dedicated task, even if the session has fewer shuffle partitions.
DEDICATED_TASK_GROUPS = 4096


def text_or_empty(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def byte_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most `batch_bytes`. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        consumed_bytes = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, consumed_bytes + batch_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop
    release_memory()


def release_memory() -> None:
    """Return unused memory to the OS. Workers outlive tasks, and Arrow and libc don't share their freed memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def rebatch(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in byte_slices(batch["text"], batch_bytes):
            yield batch[row_slice]


def map_texts(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to batches of `text`, which must not be null."""

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in byte_slices(texts, batch_bytes):
                yield batch_fn(texts[row_slice])

    return map_batches(text)


def group_round_robin(df: DataFrame, n_groups: int) -> GroupedData:
    """Group by the zero-based int column `group`, assigning groups of similar cost to partitions round-robin.

    Hash partitioning would give some tasks several times the average load, and AQE would coalesce them by byte size.
    """
    n_partitions = min(
        n_groups, max(DEDICATED_TASK_GROUPS, get_shuffle_partitions(df.sparkSession))
    )
    return df.repartitionById(n_partitions, "group").groupBy("group")
