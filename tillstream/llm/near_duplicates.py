"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

Texts that share an LSH band are candidates, and are connected by an edge if their exact weighted Jaccard similarity
meets the threshold. Buckets are never expanded into all pairs. Each member is first compared with the bucket's pivot,
which connects a group of near-duplicates in linear time. If a bucket still spans several clusters, an exact prefix
filter finds the few pairs that could merge them, so no connection between candidates is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tillstream.llm.batches import SMALL_ARROW_BATCHES
from tillstream.llm.expressions import unused_column_name
from tillstream.llm.shingles import compute_fingerprints, compute_tf_idf_vectors
from tillstream.llm.weighted_minhash import (
    WeightedMinHashSampler,
    compute_weighted_intersection,
)
from tillstream.operators.graph import find_connected_components
from tillstream.operators.skew import lookup_join, size_aware_lookup_join
from tillstream.session import overridden
from tillstream.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5
SAMPLER = WeightedMinHashSampler()
MEMBERS_PER_SLICE = 250
FLOAT_TOLERANCE = 1e-9

# Every step is materialized to shared storage, so keeping its shuffle files would only fill the executors' disks.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    sampler: WeightedMinHashSampler = SAMPLER,
) -> DataFrame:
    """Assign each row to a cluster, returning `doc_id`, `text_hash`, `class_id`, `class_size` and a `kept` flag.

    A cluster is a connected component of similar documents, and `class_id` is its smallest id. Words are split on
    non-alphanumeric ASCII characters, and ASCII case is ignored. A text shorter than a shingle counts as one shingle,
    and all texts without words, including nulls, are duplicates of each other. Texts are never truncated.

    The row with the smallest id is kept, with null ids last and ties broken by text hash. Duplicate rows each count
    as a member and get the same result. Empty input gives empty output, and other columns are ignored.
    """
    with overridden(docs.sparkSession, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCHES):
        fingerprints = materialize(compute_fingerprints(docs, shingle_words))
        roots = _find_cluster_roots(
            compute_tf_idf_vectors(docs, fingerprints, shingle_words),
            threshold - FLOAT_TOLERANCE,
            sampler,
        )
        label = coalesce(col("root").cast("string").cast("binary"), "digest").alias(
            "label"
        )
        labelled = materialize(
            lookup_join(fingerprints, roots, ["node"], "left").select(
                "doc_id", "text_hash", label
            )
        )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    clusters = materialize(
        labelled.groupBy("label").agg(
            F.min(sort_key).alias("first"), count("*").alias("class_size")
        )
    )
    return lookup_join(labelled, clusters, ["label"]).select(
        "doc_id",
        "text_hash",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("first") == sort_key).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one full row per cluster. Among rows with the same id and text, keep the one with the smallest row hash."""
    id_key, text_key, keep_col = (
        unused_column_name(docs, name) for name in ("_id", "_text", "_stays")
    )
    join_keys = [id_key, text_key]
    non_singletons = clusters.where(col("class_size") > 1).withColumn(
        id_key, xxhash64("doc_id")
    )
    key_counts = non_singletons.groupBy(
        id_key, col("text_hash").alias(text_key), col("kept").alias(keep_col)
    ).count()
    duplicate_keys = materialize(
        key_counts.where(~col(keep_col) | (col("count") > 1)).drop("count")
    )
    keyed_docs = docs.withColumns(
        {id_key: xxhash64("doc_id"), text_key: xxhash64("text")}
    )
    flagged_docs = size_aware_lookup_join(keyed_docs, duplicate_keys, join_keys, "left")
    unique_docs = flagged_docs.where(col(keep_col).isNull()).drop(*join_keys, keep_col)
    if duplicate_keys.where(keep_col).isEmpty():
        return unique_docs
    exact_duplicates = (
        flagged_docs.where(keep_col)
        .drop(*join_keys, keep_col)
        .select(struct("*").alias("row"))
    )
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unique_docs.union(
        exact_duplicates.groupBy("row.doc_id", xxhash64("row.text"))
        .agg(min_hash_row)
        .select("row.*")
    )


def _find_cluster_roots(
    vectors: DataFrame, threshold: float, sampler: WeightedMinHashSampler
) -> DataFrame:
    """Map every `node` that has an edge to the `root` that identifies its cluster."""
    # A text's overlap with the whole corpus is an upper bound on its overlap with any single text.
    eligible = vectors.where(col("shared") >= threshold * col("total"))
    vectors = materialize(eligible.withColumn("buckets", _band_keys(sampler)))

    members = vectors.select(
        explode("buckets").alias("bucket"), "node", "shared", "total"
    )
    centrality = struct(col("shared") / col("total"), "node")
    pivots = members.groupBy("bucket").agg(
        max_by("node", centrality).alias("other"), count("*").alias("size")
    )
    pivots = materialize(pivots.where(col("size") > 1).drop("size"))
    pivot_pairs = materialize(
        lookup_join(members, pivots, ["bucket"]).where(col("node") != col("other"))
    )
    roots = find_connected_components(_verify_pairs(pivot_pairs, vectors, threshold))

    candidate_pairs = _find_candidate_pairs(
        vectors.join(_filter_cross_cluster_members(pivot_pairs, roots), "node"),
        threshold,
    )
    cross_cluster_edges = materialize(
        _verify_pairs(candidate_pairs, vectors, threshold)
    )
    if not cross_cluster_edges.isEmpty():
        roots = find_connected_components(roots.unionByName(cross_cluster_edges))
    return materialize(
        roots.unionByName(roots.select(col("root").alias("node"), "root").distinct())
    )


def _filter_cross_cluster_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the `node` and `root` of each member that shares a bucket with a member of another cluster."""
    members = materialize(
        members.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    buckets = members.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("is_mixed")
    )
    return (
        lookup_join(members, materialize(buckets.where("is_mixed")), ["bucket"])
        .select("node", "root")
        .distinct()
    )


def _find_candidate_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the cross-cluster pairs that pass prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008).

    Two similar texts join on their rarest shared shingle, where each one's total weight is at most the other's `reach`.
    Near-duplicates differ in their rare shingles, so texts that narrowly miss a cluster are pruned before the join.
    One side of each pair is always outside the shingle's largest cluster, which is never joined with itself.
    """
    postings = materialize(
        vectors.select("node", "root", "total", inline(_shingle_prefix(threshold)))
    )
    cluster_stats = postings.groupBy("shingle", "root").agg(
        count("*").alias("size"), F.min("total").alias("total")
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        max_by("root", struct("size", "root")).alias("largest"),
        F.min("total").alias("lightest"),
        ceil(F.sum("size") / MEMBERS_PER_SLICE).alias("slices"),
        count("*").alias("classes"),
    )
    postings_with_stats = lookup_join(
        postings, materialize(shingle_stats.where(col("classes") > 1)), ["shingle"]
    )
    postings = materialize(postings_with_stats.where(col("lightest") <= col("reach")))
    smaller_cluster_postings = postings.where(col("root") != col("largest"))
    left = smaller_cluster_postings.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    ).alias("one")
    right = postings.withColumn("slice", pmod("node", "slices")).alias("other")
    is_canonical_order = (col("other.root") == col("other.largest")) | (
        col("one.root") < col("other.root")
    )
    within_weight_bounds = (col("one.total") <= col("other.reach")) & (
        col("other.total") <= col("one.reach")
    )
    pairs = left.join(right, ["shingle", "slice"]).where(
        is_canonical_order & within_weight_bounds
    )
    return pairs.select(
        least("one.node", "other.node"), greatest("one.node", "other.node")
    ).toDF("node", "other")


def _shingle_prefix(threshold: float) -> Column:
    """Return a text's prefix: the shingles that could be the rarest one it shares with a similar text.

    Each shingle's `reach` is an upper bound on that similar text's total weight.
    """

    @arrow_udf("array<struct<shingle long, reach double>>")
    def compute_prefixes(
        vectors: pa.Array, frequencies: pa.Array, totals: pa.Array
    ) -> pa.Array:
        prefixes = []
        for (shingles, weights), doc_freqs, total in zip(
            _unpack_vectors(vectors), frequencies, totals.to_numpy(), strict=True
        ):
            desc_freq_order = np.argsort(doc_freqs.values.to_numpy(), kind="stable")[
                ::-1
            ]
            weight_bounds = (
                weights[desc_freq_order].cumsum() * (1 + 1 / threshold) - total
            )
            in_prefix = weight_bounds >= threshold * total
            prefixes.append(
                list(
                    zip(
                        shingles[desc_freq_order][in_prefix],
                        weight_bounds[in_prefix],
                        strict=True,
                    )
                )
            )
        return pa.array(
            prefixes,
            pa.list_(pa.struct({"shingle": pa.int64(), "reach": pa.float64()})),
        )

    return compute_prefixes(struct("shingles", "weights"), "dfs", "total")


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the (`node`, `other`) pairs that meet the threshold, as edges from larger `node` to smaller `root`."""
    vector = struct("shingles", "weights", "total")
    pairs = materialize(pairs.select("node", "other").distinct())
    with_other_vector = lookup_join(
        pairs,
        vectors.select(col("node").alias("other"), vector.alias("second")),
        ["other"],
    )
    with_both_vectors = with_other_vector.join(
        vectors.select("node", vector.alias("first")), "node"
    )

    @arrow_udf("double")
    def compute_intersections(first: pa.Array, second: pa.Array) -> pa.Array:
        intersections = [
            compute_weighted_intersection(*left, *right)
            for left, right in zip(
                _unpack_vectors(first), _unpack_vectors(second), strict=True
            )
        ]
        return pa.array(intersections, pa.float64())

    intersection = compute_intersections("first", "second")
    edges = with_both_vectors.where(
        intersection / (col("first.total") + col("second.total") - intersection)
        >= threshold
    )
    return edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )


def _band_keys(sampler: WeightedMinHashSampler) -> Column:
    @arrow_udf("array<long>")
    def compute_band_keys(
        vectors: pa.Array, nodes: pa.Array, unshared_weights: pa.Array
    ) -> pa.Array:
        keys = []
        for vector, node, unshared_weight in zip(
            _unpack_vectors(vectors),
            nodes.to_numpy(),
            unshared_weights.to_numpy(),
            strict=True,
        ):
            # Merging the shingles unique to this text into one feature preserves their total sampling probability.
            full_vector = (
                (np.append(vector[0], node), np.append(vector[1], unshared_weight))
                if unshared_weight > 0
                else vector
            )
            keys.append(sampler.band_keys(*full_vector))
        return pa.array(keys, pa.list_(pa.int64()))

    return compute_band_keys(
        struct("shingles", "weights"), "node", col("total") - col("shared")
    )


def _unpack_vectors(vectors: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for shingles, weights in zip(
        vectors.field("shingles"), vectors.field("weights"), strict=True
    ):
        yield shingles.values.to_numpy(), weights.values.to_numpy()
