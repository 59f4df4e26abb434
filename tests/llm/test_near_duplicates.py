import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from tests.comparing import assert_rows_equal
from tests.llm.building import (
    TextGenerator,
    make_documents_df,
    collect_sorted,
    plain_words,
    with_conflicting_columns,
)
from tillstream.llm import near_duplicates, shingles
from tillstream.llm.arrays import mix64
from tillstream.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillstream.llm.weighted_minhash import WeightedMinHashSampler


@pytest.mark.parametrize("size", [3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(bands=1000, rows=4)
    elements = mix64(np.arange(1, size + 2, dtype=np.uint64)).view(np.int64)
    weights_a = np.append(rng.gamma(2, 3, size), 0)
    weights_b = np.append(0, rng.gamma(2, 3, size))
    collisions = sampler.samples(elements[:-1], weights_a[:-1]) == sampler.samples(
        elements[1:], weights_b[1:]
    )
    assert collisions.mean() == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


def brute_force_clusters(texts):
    """Return the lowest index in each text's connected component, linking pairs with weighted Jaccard >= 0.8."""
    tokenized_texts = [tuple(plain_words(text)) for text in texts]
    counts = {
        words: Counter(
            words[start : start + 5] for start in range(max(len(words) - 4, 1))
        )
        for words in tokenized_texts
    }
    doc_freq = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    idf = {
        shingle: 1 + math.log(len(counts) / n, len(counts))
        for shingle, n in doc_freq.items()
    }
    vectors = [
        Counter({shingle: tf * idf[shingle] for shingle, tf in counts[words].items()})
        for words in tokenized_texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(vectors), 2):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if intersection >= 0.8 * (left.total() + right.total() - intersection):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_near_duplicate_texts():
    generator = TextGenerator()
    boilerplate, texts = generator.write(70), []
    for size in (60, 150, 400):
        original = generator.write(size)
        texts += [
            original,
            original.upper(),
            *(
                generator.edit(original, n_edits)
                for n_edits in [1, 1, 2, 3, 5, 8, 12] * 3
            ),
        ]
    edit_chain = [generator.write(300)]
    for _ in range(12):
        edit_chain.append(generator.edit(edit_chain[-1], 4))
    with_footer = [f"{generator.write(size)} {boilerplate}" for size in range(2, 60, 2)]
    return [*texts, *edit_chain, *with_footer, "ha " * 50, "ha " * 58]


@pytest.mark.usefixtures("sliced")
def test_clusters_match_brute_force_with_splitting_and_salting(spark, monkeypatch):
    monkeypatch.setattr(shingles, "POSTINGS_PER_GROUP", 2000)
    monkeypatch.setattr(shingles, "TEXTS_PER_SAMPLE", 5)
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_SLICE", 3)
    texts = make_near_duplicate_texts()
    assert [
        row.class_id
        for row in collect_sorted(
            cluster_near_duplicates(make_documents_df(spark, texts))
        )
    ] == brute_force_clusters(texts)


def test_clusters_match_brute_force_when_all_texts_share_one_lsh_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_band_keys", lambda _: array(lit(0)))
    texts = make_near_duplicate_texts()
    assert [
        row.class_id
        for row in collect_sorted(
            cluster_near_duplicates(make_documents_df(spark, texts))
        )
    ] == brute_force_clusters(texts)


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    generator = TextGenerator()
    long_text = generator.write(200_000)
    rows = [
        (5, None),
        (4, ""),
        (6, "?!"),
        (None, "Two words"),
        (9, "two, WORDS"),
        (8, "twice"),
        (8, "twice"),
    ]
    rows += [
        (8, "same id"),
        (None, "no id"),
        (2, long_text),
        (1, generator.edit(long_text, 500)),
        (3, long_text[: len(long_text) // 2]),
    ]
    ids, texts = zip(*rows, strict=True)
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "node kept class_id label row _id _stays"
    )
    clusters_df = cluster_near_duplicates(docs)
    expected = [
        (5, 4, 3),
        (4, 4, 3),
        (6, 4, 3),
        (None, 9, 2),
        (9, 9, 2),
        (8, 8, 2),
        (8, 8, 2),
    ]
    expected += [(8, 8, 1), (None, None, 1), (2, 1, 2), (1, 1, 2), (3, 3, 1)]
    assert_rows_equal(clusters_df.select("doc_id", "class_id", "class_size"), expected)
    deduplicated_df = drop_near_duplicates(docs, clusters_df)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [rows[i] for i in (1, 4, 5, 7, 8, 10, 11)],
    )
