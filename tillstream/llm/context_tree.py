"""Text scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions, and each bit prefix has a context tree over the preceding bytes. Every
node holds a Krichevsky-Trofimov (KT) estimate, which is mixed with its children's according to their likelihood on the
training text. This depends only on counts, so training is an aggregation over *n-grams*: a byte with its context.

An n-gram is encoded as an integer with the current byte in the high bits and older bytes below it. A node uses the
same encoding, with the byte replaced by the bit prefix with a leading 1. A node's parent is therefore `node >> 8`, and
siblings are adjacent in sorted order.

The *top tree*, the nodes with up to two bytes of context, is bounded by the alphabet size and is broadcast. The
subtrees below it are independent and are partitioned across tasks. They hold distinct n-grams, so frequent text does
not cause skew.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

from tillstream.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sliding_uint64,
    flatten_bytes,
    list_sums,
    parent_indices,
    run_offsets,
)
from tillstream.llm.batches import group_round_robin
from tillstream.llm.key_tables import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from tillstream.llm.words import WHITESPACE_TRANSLATION, SPACE, Words
from tillstream.sources.scratch import materialize

TOP_TREE_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_GROUP = 40_000
# Sentinel that pads the start of a text and marks its end. This byte never occurs in UTF-8.
BOUNDARY_BYTE = b"\xff"


def compute_code_lengths(
    docs: DataFrame,
    train_filter: Column,
    depth: int = 5,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score every document with a model trained on those matching `train_filter`, using `depth` bytes of context.

    Each text is normalized to its words, with A-Z lower-cased and one space after each, followed by an end marker. The
    result has `doc_id`, `text_hash`, `coded_bytes` (the normalized length), `score` (the log10 probability) and
    `bits_per_byte`. `broadcast_keys` only controls where n-grams are looked up and does not affect scores.

    A null or empty text is encoded as just the end marker, and texts are never truncated. Rows with the same id and
    text all count in training but are deduplicated in the output; a null id is treated like any other. With no
    training data, every byte costs eight bits. Empty input returns no rows, and other columns are ignored.
    """
    if not TOP_TREE_DEPTH < depth <= MAX_DEPTH:
        raise ValueError(
            f"The depth must be from {TOP_TREE_DEPTH + 1} to {MAX_DEPTH}, not {depth}."
        )
    extract_keys = partial(_extract_ngrams, depth=depth)
    costs = materialize(
        _compute_ngram_costs(
            materialize(count_keys(docs, train_filter, extract_keys)), depth
        )
    )
    return sum_over_keys(docs, extract_keys, costs, broadcast_keys).select(
        "doc_id",
        "text_hash",
        col("n_keys").alias("coded_bytes"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_keys")).alias("bits_per_byte"),
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, WHITESPACE_TRANSLATION)
    keep_mask = words.data != SPACE
    keep_mask[words.ends] = True
    sizes = list_sums(words.lengths + 1, words.bounds)
    normalized = to_binary_array(words.data[keep_mask], sizes_to_offsets(sizes))
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            BOUNDARY_BYTE * depth, normalized, BOUNDARY_BYTE, b""
        )
    )
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = sliding_uint64(data) & np.uint64(256 ** (depth + 1) - 1)
    return ngrams.view(np.int64)[within_text], sizes_to_offsets(sizes + 1)


def _compute_ngram_costs(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return `key`, `uses` and `bits` for each n-gram, where `bits` is the code length of its byte given its context."""
    subtree_key = shiftright("key", 8 * (depth - TOP_TREE_DEPTH - 1)) % 256 ** (
        TOP_TREE_DEPTH + 1
    )
    n_groups = ngrams.count() // GRAMS_PER_GROUP + 1
    subtrees = group_round_robin(
        ngrams.withColumn("group", pmod(F.hash(subtree_key), lit(n_groups))), n_groups
    )

    def aggregate_subtrees(table: pa.Table) -> pa.Table:
        top = _build_ancestor_levels(
            _BitDecisions(table, depth).leaves, depth - TOP_TREE_DEPTH
        )[0]
        return pa.table(
            {
                "node": top.nodes,
                "zeros": top.counts[0],
                "ones": top.counts[1],
                "below": top.below,
            }
        )

    sums = subtrees.applyInArrow(
        aggregate_subtrees, "node long, zeros double, ones double, below double"
    )
    top_tree_bc = ngrams.sparkSession.sparkContext.broadcast(
        _mix_top_tree(sums.groupBy("node").sum("zeros", "ones", "below"))
    )

    def compute_costs(table: pa.Table) -> pa.Table:
        decisions = _BitDecisions(table, depth)
        top, *levels = _build_ancestor_levels(decisions.leaves, depth - TOP_TREE_DEPTH)
        nodes, probs, remaining_weight = top_tree_bc.value
        indices = np.searchsorted(nodes, top.nodes)
        probs, _ = _propagate_mixture(
            levels, probs[:, indices], remaining_weight[indices]
        )
        bits = -np.log2(probs[decisions.outcomes, decisions.places]).sum(axis=0)
        return pa.table({"key": table["key"], "uses": table["uses"], "bits": bits})

    return subtrees.applyInArrow(compute_costs, "key long, uses long, bits double")


@dataclass(frozen=True)
class _Level:
    """The sorted nodes at one depth, with their zero and one counts and their children's joint log probability."""

    nodes: np.ndarray
    counts: np.ndarray
    below: np.ndarray | None

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's weighted log probability of its training bits, and the mixture weight of its KT estimate."""
        zeros, ones = self.counts
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if self.below is None:
            return log_kt, np.ones(len(log_kt))
        log_total = np.logaddexp(log_kt, self.below)
        return log_total - math.log(2), np.exp(log_kt - log_total)

    def parents(self) -> "_Level":
        sibling_offsets = run_offsets(self.nodes >> 8)
        counts = np.stack([list_sums(count, sibling_offsets) for count in self.counts])
        return _Level(
            self.nodes[sibling_offsets[:-1]] >> 8,
            counts,
            list_sums(self.weigh()[0], sibling_offsets),
        )


class _BitDecisions:
    """The eight bit `outcomes` of each n-gram, and the indices (`places`) of the `leaves` that predict them."""

    def __init__(self, ngrams: pa.Table, depth: int):
        byte, context = np.divmod(ngrams["key"].to_numpy(), 256**depth)
        remaining_bits = np.arange(8, 0, -1)[:, None]
        self.outcomes = (byte >> (remaining_bits - 1)) & 1
        nodes, self.places = np.unique(
            ((byte | 256) >> remaining_bits) * 256**depth + context, return_inverse=True
        )
        weights = [
            ngrams["count"].to_numpy() * (self.outcomes == outcome)
            for outcome in (0, 1)
        ]
        self.leaves = _Level(
            nodes,
            np.stack([np.bincount(self.places.ravel(), w.ravel()) for w in weights]),
            None,
        )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array([math.lgamma(value) for value in uniques])[codes]


def _build_ancestor_levels(level: _Level, n_ancestors: int) -> list[_Level]:
    """Return `level` and the `n_ancestors` levels above it, ordered top-down."""
    return (
        [*_build_ancestor_levels(level.parents(), n_ancestors - 1), level]
        if n_ancestors
        else [level]
    )


def _propagate_mixture(
    levels: list[_Level], probs: np.ndarray, remaining_weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the mixture probabilities of 0 and 1, and the weight remaining for deeper nodes, down the levels."""
    for level in levels:
        parent = parent_indices(run_offsets(level.nodes >> 8))
        weight = remaining_weight[parent] * level.weigh()[1]
        probs = probs[:, parent] + weight * (level.counts + 0.5) / (
            level.counts.sum(axis=0) + 1
        )
        remaining_weight = remaining_weight[parent] - weight
    return probs, remaining_weight


def _mix_top_tree(node_stats: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top tree's leaves (at most 255 * 256 ** TOP_TREE_DEPTH) and the mixture state their subtrees inherit."""
    nodes, zeros, ones, child_log_probs = (
        column.to_numpy() for column in node_stats.toArrow().sort_by("node").columns
    )
    levels = _build_ancestor_levels(
        _Level(nodes, np.stack([zeros, ones]), child_log_probs), TOP_TREE_DEPTH
    )
    return nodes, *_propagate_mixture(levels, np.zeros((2, 1)), np.ones(1))
