"""TF-IDF vectors over the word shingles of a corpus.

Most shingles occur in only one text. They all have the same IDF and match nothing, so a vector stores only the shared
shingles and the total weight. Finding the shared shingles takes the only corpus-sized shuffle, which moves packed
batches of hashes, never text.

A *node* represents all texts with the same words. It counts once toward document frequency, regardless of duplicates.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    run_offsets,
)
from tillstream.llm.batches import (
    group_round_robin,
    map_texts,
    rebatch,
    release_memory,
    text_or_empty,
)
from tillstream.llm.key_tables import select_most_used
from tillstream.llm.words import PUNCTUATION_TRANSLATION, Words
from tillstream.sources.scratch import materialize

POSTINGS_PER_GROUP = 1 << 20
MAX_HOT_SHINGLES = 1 << 20
TEXTS_PER_SAMPLE = 500
MAX_SEEN_NODES = 1 << 18

_POSTING_TYPES = {"shingle": np.int64, "node": np.int64, "tf": np.int32}


def compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `n_shingles`, 128-bit word `digest`, and its first 64 bits as `node`."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        _, offsets, digests = _extract_shingles(texts, shingle_size)
        columns = [
            np.diff(offsets),
            to_binary_array(digests, 16 * np.arange(len(offsets))),
            digests[:, 0],
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "node"])

    fingerprint = map_texts(
        fingerprint_batch, "n_shingles long, digest binary, node long", text_or_empty()
    )
    fingerprinted_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), fingerprint.alias("words")
    )
    return fingerprinted_docs.select("doc_id", "text_hash", "words.*")


def compute_tf_idf_vectors(
    docs: DataFrame, fingerprints: DataFrame, shingle_size: int
) -> DataFrame:
    """Return the sorted `shingles`, `weights`, `dfs`, and `shared` and `total` weight of each node with shared shingles.

    `fingerprints` must be computed from `docs`. A shingle that occurs in df of n nodes has an IDF of 1 + log(n / df) in
    base n, which ranges from 1 to 2. A steeper IDF would downweight the content shared by a large cluster of near
    duplicates until their small edits outweighed it.
    """
    nodes = fingerprints.groupBy("node").agg(
        F.max("n_shingles").alias("n_shingles"), F.sum("n_shingles").alias("read")
    )
    n_nodes, total_shingles = nodes.agg(
        count("*"), coalesce(F.sum("read"), lit(0))
    ).first()
    postings = materialize(
        _find_shared_postings(
            docs, shingle_size, total_shingles // POSTINGS_PER_GROUP + 1
        )
    )
    hot_doc_freqs = (
        postings.where(col("df").isNull())
        .groupBy("shingle")
        .agg(count("*").alias("hot_df"))
    )
    with_doc_freqs = postings.join(
        broadcast(hot_doc_freqs), "shingle", "left"
    ).withColumn("df", coalesce("df", "hot_df"))
    weight = col("tf") * (2 - log("df") / math.log(max(n_nodes, 2)))
    # Partial aggregation doesn't shrink lists, so collect them only after the shuffle.
    by_node = (
        with_doc_freqs.drop("hot_df")
        .repartition("node")
        .withColumn("weight", weight)
        .groupBy("node")
    )
    vectors = by_node.agg(
        sort_array(collect_list(struct("shingle", "weight", "df"))).alias("entries"),
        F.sum("tf").alias("n_shared"),
        F.sum(col("weight").cast("decimal(20, 10)")).cast("double").alias("shared"),
    )
    return vectors.join(nodes, "node").select(
        "node",
        col("entries.shingle").alias("shingles"),
        col("entries.weight").alias("weights"),
        col("entries.df").alias("dfs"),
        "shared",
        (col("shared") + 2 * (col("n_shingles") - col("n_shared"))).alias("total"),
    )


def _extract_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles, offsets = Words.split(texts, PUNCTUATION_TRANSLATION).shingles(
        shingle_size
    )
    digests = b"".join(
        hashlib.sha256(text_shingles).digest()[:16]
        for text_shingles in np.split(shingles, offsets[1:-1])
    )
    return (
        shingles.view(np.int64),
        offsets,
        np.frombuffer(digests, np.int64).reshape(-1, 2),
    )


def _build_postings(
    texts: pa.Array, shingle_size: int, seen_nodes: set[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle, node and term frequency arrays, skipping `seen_nodes` to deduplicate within a task."""
    shingles, offsets, digests = _extract_shingles(texts, shingle_size)
    is_new_node = ~pd.Index(digests[:, 0]).duplicated() & [
        node not in seen_nodes for node in digests[:, 0].tolist()
    ]
    seen_nodes.update(digests[:, 0].tolist())
    shingles = shingles[np.repeat(is_new_node, np.diff(offsets))]
    nodes = np.repeat(digests[:, 0], np.diff(offsets) * is_new_node)
    pair_codes, _ = pd.factorize(shingles ^ nodes)
    first_indices = run_offsets(np.maximum.accumulate(pair_codes))[:-1]
    return (
        shingles[first_indices],
        nodes[first_indices],
        np.bincount(pair_codes).astype(np.int32),
    )


def _find_hot_shingles(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Return up to MAX_HOT_SHINGLES shingles that recur in a sample. They only affect partitioning, never results."""

    def extract_shingle_lists(batch: pa.Array) -> pa.Array:
        return to_list_array(*_extract_shingles(batch, shingle_size)[:2])

    sample = texts.where(xxhash64("text") % TEXTS_PER_SAMPLE == 0)
    keys = sample.select(
        explode(
            array_distinct(map_texts(extract_shingle_lists, "array<long>", col("text")))
        ).alias("key")
    )
    recurring_keys = materialize(
        keys.groupBy("key").agg(count("*").alias("uses")).where(col("uses") > 1)
    )
    return (
        select_most_used(recurring_keys, MAX_HOT_SHINGLES).toArrow()["key"].to_numpy()
    )


def _find_shared_postings(
    docs: DataFrame, shingle_size: int, n_groups: int
) -> DataFrame:
    """Return distinct `shingle`, `node` and `tf` rows for shingles with `df` above 1, and for hot ones with a null `df`.

    Postings are partitioned by shingle and counted per group. Hot shingles are salted by node instead, to avoid skew.
    """
    texts = docs.select(text_or_empty().alias("text"))
    hot_shingles = docs.sparkSession.sparkContext.broadcast(
        pd.Index(_find_hot_shingles(texts, shingle_size))
    )

    def pack_postings(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        shingles, nodes, _ = columns = [
            np.concatenate(parts) for parts in zip(*buffer, strict=True)
        ]
        group_ids = (
            shingles ^ (nodes * (hot_shingles.value.get_indexer(shingles) >= 0))
        ) % n_groups
        # A stable sort keeps each node's postings adjacent, so the repeated node ids compress well in the shuffle.
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(n_groups)), kind="stable"
        )
        offsets = run_offsets(group_ids[order])
        packed = [
            to_binary_array(column[order], offsets * column.itemsize)
            for column in columns
        ]
        return pa.record_batch(
            [group_ids[order[offsets[:-1]]].astype(np.int32), *packed],
            ["group", *_POSTING_TYPES],
        )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, seen_nodes = [], set()
        for batch in rebatch(batches):
            buffer.append(_build_postings(batch["text"], shingle_size, seen_nodes))
            if len(seen_nodes) > MAX_SEEN_NODES:
                seen_nodes.clear()
            if (
                sum(len(shingles) for shingles, _, _ in buffer)
                >= POSTINGS_PER_GROUP // 2
            ):
                yield pack_postings(buffer)
                buffer = []
        if buffer:
            yield pack_postings(buffer)

    def filter_shared_postings(group: pa.Table) -> pa.Table:
        release_memory()
        columns = {
            name: flatten_bytes(group[name].combine_chunks())[0].view(dtype)
            for name, dtype in _POSTING_TYPES.items()
        }
        postings = pd.DataFrame(
            {**columns, "hot": hot_shingles.value.get_indexer(columns["shingle"]) >= 0},
            copy=False,
        )
        postings = postings[
            postings.hot | postings.shingle.duplicated(keep=False)
        ].drop_duplicates(["shingle", "node"])
        doc_freqs = postings.groupby("shingle", sort=False).node.transform("size")
        table = pa.table(
            {
                **postings[list(_POSTING_TYPES)],
                "df": pa.array(doc_freqs, pa.int64(), postings.hot.to_numpy()),
            }
        )
        return table.filter((postings.hot | (doc_freqs > 1)).to_numpy())

    packed_postings = texts.mapInArrow(
        partition_postings, "group int, shingle binary, node binary, tf binary"
    )
    return group_round_robin(packed_postings, n_groups).applyInArrow(
        filter_shared_postings, "shingle long, node long, tf int, df long"
    )
