"""Corpus-wide counts and lookups for 64-bit keys extracted from texts, such as words or byte n-grams.

These tables grow with the corpus, and key frequencies are heavily skewed. A bounded number of the most frequent keys
are therefore broadcast and looked up map-side. The remaining keys are joined, so the join has no hot keys.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, log2, pmod, xxhash64

from tillstream.llm.arrays import to_list_array, list_sums, run_offsets
from tillstream.llm.batches import rebatch, text_or_empty
from tillstream.sources.scratch import materialize

KEYS_HELD_PER_TASK = 1 << 20
MAX_BROADCAST_KEYS = 1 << 20
# Keys below this share of all occurrences aren't worth broadcasting to every executor. A relative threshold also
# means that small and large corpora join about the same fraction of their keys.
MIN_BROADCAST_SHARE = 2.0**-24

# Maps a batch of texts to a flat array of keys and the offsets delimiting each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_keys(
    docs: DataFrame, train_filter: Column, extract_keys: KeyExtractor
) -> DataFrame:
    """Count the occurrences of each `key` in all documents (`uses`) and in those matching `train_filter` (`count`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch(batches):
            keys, offsets = extract_keys(batch["text"])
            is_train = np.repeat(
                batch["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            for weight, mask in enumerate([~is_train, is_train]):
                unique_keys, uses = np.unique(keys[mask], return_counts=True)
                buffer.append(np.stack([unique_keys, uses, uses * weight]))
            if sum(part.shape[1] for part in buffer[1:]) > KEYS_HELD_PER_TASK // 2:
                buffer = [_merge_key_counts(buffer)]
                if buffer[0].shape[1] > KEYS_HELD_PER_TASK:
                    yield pa.record_batch(list(buffer.pop()), ["key", "uses", "count"])
        if buffer:
            yield pa.record_batch(
                list(_merge_key_counts(buffer)), ["key", "uses", "count"]
            )

    texts = docs.select(
        text_or_empty().alias("text"), train_filter.eqNullSafe(True).alias("learn")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "key long, uses long, count long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _merge_key_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    keys, *counts = np.concatenate(partial_counts, axis=1)
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    return np.stack(
        [
            keys[order[offsets[:-1]]],
            *(list_sums(count[order], offsets) for count in counts),
        ]
    )


def select_most_used(table: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `uses`, using a histogram cutoff to avoid a single-task sort."""
    bucket = floor(log2("uses") * 16) * 16 + pmod(xxhash64("key"), lit(16))
    histogram = sorted(table.groupBy(bucket).count().collect(), reverse=True)
    cutoff_idx = np.searchsorted(
        np.cumsum([size for _, size in histogram]), limit, "right"
    )
    return (
        table
        if cutoff_idx == len(histogram)
        else table.where(bucket > histogram[cutoff_idx][0])
    )


def sum_over_keys(
    docs: DataFrame, extract_keys: KeyExtractor, table: DataFrame, broadcast_keys: int
) -> DataFrame:
    """Return `n_keys` and the sum of each value column over the text's keys, per distinct `doc_id` and `text_hash`.

    `table` should be cheap to read. It must have `key`, `uses` and double value columns for every key in `docs`.
    """
    value_cols = [name for name in table.columns if name not in ("key", "uses")]
    frequent = table.where(
        col("uses") >= MIN_BROADCAST_SHARE * (table.agg(F.sum("uses")).first()[0] or 0)
    )
    hot_keys = (
        select_most_used(frequent, broadcast_keys).select("key", *value_cols).toArrow()
    )
    hot_keys_bc = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in hot_keys.columns]
    )

    def look_up_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_index = pd.Index(hot_keys_bc.value[0])
        # Missing keys get index -1, which selects the appended 0.
        columns = [np.append(column, 0.0) for column in hot_keys_bc.value[1:]]
        for batch in rebatch(batches):
            keys, offsets = extract_keys(batch["text"])
            indices = key_index.get_indexer(keys)
            misses = np.flatnonzero(indices < 0)
            rare_keys = to_list_array(keys[misses], np.searchsorted(misses, offsets))
            sums = [list_sums(column[indices], offsets) for column in columns]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["text_hash"],
                    np.diff(offsets),
                    rare_keys,
                    *sums,
                ],
                ["doc_id", "text_hash", "n_keys", "rare_keys", *value_cols],
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, text_hash long, n_keys long, rare_keys array<long>"
    schema += "".join(f", {name} double" for name in value_cols)
    hot_sums = materialize(
        texts.withColumn("text_hash", xxhash64("text")).mapInArrow(
            look_up_hot_keys, schema
        )
    )
    rare_values = hot_sums.select(
        "doc_id", "text_hash", explode("rare_keys").alias("key")
    ).join(table, "key")
    partial_sums = hot_sums.drop("rare_keys").unionByName(
        rare_values.drop("key", "uses"), allowMissingColumns=True
    )
    n_copies = F.count("n_keys")
    return partial_sums.groupBy("doc_id", "text_hash").agg(
        F.max("n_keys").alias("n_keys"),
        *((F.sum(name) / n_copies).alias(name) for name in value_cols),
    )
