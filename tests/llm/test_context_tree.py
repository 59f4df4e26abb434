import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    collect_sorted,
    spaced_words,
    with_conflicting_columns,
)
from tillstream.llm import context_tree, key_tables
from tillstream.llm.context_tree import compute_code_lengths
from tillstream.llm.unigrams import compute_unigram_scores


def get_bit_decisions(text, depth):
    """Yield (bit prefix, context bytes, bit value) for each bit of the text, with the nearest context byte first."""
    data = (
        b"\xff" * depth
        + "".join(f"{word} " for word in spaced_words(text)).encode()
        + b"\xff"
    )
    for pos in range(depth, len(data)):
        bits = format(data[pos], "08b")
        for length in range(8):
            yield bits[:length], data[pos - depth : pos][::-1], bits[length]


def log_weighted(seen):
    """Return the log probability under the textbook definition of context tree weighting (CTW).

    Each internal node averages its own Krichevsky-Trofimov (KT) estimate with the product over its children.
    """
    counts = Counter()
    node_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in seen:
        node_log_prob += math.log((counts[bit] + 0.5) / (counts.total() + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return node_log_prob
    children_log_prob = sum(map(log_weighted, children.values()))
    return (
        max(node_log_prob, children_log_prob)
        + math.log1p(math.exp(-abs(node_log_prob - children_log_prob)))
        - math.log(2)
    )


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(3, 1000), (5, 10), (6, 0)])
def test_code_lengths_match_reference_ctw(spark, monkeypatch, depth, broadcast_keys):
    monkeypatch.setattr(context_tree, "GRAMS_PER_GROUP", 20)
    training = ["the cat sat on the mat", "The  CAT\nsät", None]
    held_out = ["the mat sat", "中 dog", ""]
    trees = defaultdict(list)
    for prefix, context, bit in (
        decision for text in training for decision in get_bit_decisions(text, depth)
    ):
        trees[prefix].append((context, bit))

    def compute_expected(text):
        log_probs = [
            log_weighted([*trees[p], (c, bit)]) - log_weighted(trees[p])
            for p, c, bit in get_bit_decisions(text, depth)
        ]
        return (
            len(log_probs) // 8,
            sum(log_probs) / math.log(10),
            -sum(log_probs) / math.log(2) / (len(log_probs) // 8),
        )

    scored_df = compute_code_lengths(
        make_documents_df(spark, training + held_out),
        col("doc_id") < 3,
        depth,
        broadcast_keys,
    )
    assert_rows_equal(
        scored_df.drop("text_hash"),
        [
            (doc_id, *compute_expected(text))
            for doc_id, text in enumerate(training + held_out)
        ],
    )


def test_held_out_prose_compresses_better_than_other_language_or_junk(spark):
    generator = TextGenerator()
    texts = [
        generator.write(),
        TextGenerator("de").write(),
        generator.junk(0),
        *(generator.write(400) for _ in range(30)),
    ]
    prose, other_lang, junk, *_ = collect_sorted(
        compute_code_lengths(make_documents_df(spark, texts), col("doc_id") > 2)
    )
    assert (
        prose.bits_per_byte < 2.5
        and min(other_lang.bits_per_byte, junk.bits_per_byte) > 4
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "word " * 300_000]),
        "key learn score text_hash",
    )
    scored_rows = collect_sorted(compute_code_lengths(docs, lit(None).cast("boolean")))
    assert [row.bits_per_byte for row in scored_rows] == pytest.approx(
        [8.0] * (len(EDGE_CASE_TEXTS) + 1)
    )
    assert (scored_rows[0].coded_bytes, scored_rows[-1].coded_bytes) == (1, 1_500_001)


def test_duplicate_rows_count_twice_in_training_and_appear_once_in_output(
    spark, monkeypatch
):
    monkeypatch.setattr(key_tables, "KEYS_HELD_PER_TASK", 1)
    docs = make_documents_df(
        spark, ["a B", "a B", "b", "c", "a z"], ids=[1, 1, 1, None, 2]
    )
    scored_df = compute_unigram_scores(
        docs, ~col("doc_id").eqNullSafe(2), broadcast_keys=1
    ).drop("text_hash")
    a, b, c, z, end = (
        math.log10((count + 1) / (10 + 4 + 1)) for count in (2, 3, 1, 0, 4)
    )
    expected_training_rows = [
        (1, 3, 3, 10, a + b + end),
        (1, 2, 2, 10, b + end),
        (None, 2, 2, 10, c + end),
    ]
    assert_rows_equal(scored_df, [*expected_training_rows, (2, 3, 2, 10, a + z + end)])


def test_broadcast_key_selection_respects_limit_with_ties(spark):
    key_counts_df = spark.range(1000).select(
        col("id").alias("key"), when(col("id") < 5, 99).otherwise(1).alias("uses")
    )
    selected_keys = {
        row.key for row in key_tables.select_most_used(key_counts_df, 200).collect()
    }
    assert set(range(5)) < selected_keys and len(selected_keys) <= 200


def test_rejects_invalid_depth(spark):
    with pytest.raises(ValueError, match="depth"):
        compute_code_lengths(make_documents_df(spark, []), lit(True), depth=7)
