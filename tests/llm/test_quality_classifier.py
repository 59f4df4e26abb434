import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    collect_sorted,
    make_labels_df,
    with_conflicting_columns,
)
from tillstream.llm.additive_model import fit_additive_model
from tillstream.llm.examples import sample_labelled_examples
from tillstream.llm.quality_classifier import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)


def accuracy(model, features, labels):
    return ((model.probabilities(features) >= 0.5) == labels).mean()


def test_main_effects_learn_interval_but_xor_requires_pairwise_term():
    features = np.random.default_rng(0).random((3000, 4))
    interval_labels = abs(features[:, 0] - 0.5) < 0.2
    xor_labels = (features[:, 1] < 0.5) != (features[:, 3] < 0.5)
    assert (
        accuracy(
            fit_additive_model(features[:2000], interval_labels[:2000], max_pairs=0),
            features[2000:],
            interval_labels[2000:],
        )
        > 0.97
    )
    assert (
        accuracy(
            fit_additive_model(features[:2000], xor_labels[:2000], max_pairs=0),
            features[2000:],
            xor_labels[2000:],
        )
        < 0.6
    )
    pairwise_model = fit_additive_model(features[:2000], xor_labels[:2000])
    assert (
        pairwise_model.terms[4].features == (1, 3)
        and accuracy(pairwise_model, features[2000:], xor_labels[2000:]) > 0.97
    )


def test_features_are_normalized_per_document():
    _, features, empty_features = extract_text_features(
        pa.array(["go", "Go go GO go | 12!", ""])
    )
    features_by_name = dict(zip(FEATURES, features, strict=True))
    expected = {
        "upper_case": 3 / 17,
        "digits": 2 / 17,
        "symbols": 1 / 17,
        "exclamations": 1 / 17,
        "mean_word_bytes": 2,
    }
    expected |= {
        "one_byte_words": 1 / 6,
        "doubled_words": 3 / 6,
        "top_word": 3 / 6,
        "repeated_triples": 1 / 6,
    }
    assert {name: features_by_name[name] for name in expected} == pytest.approx(
        expected
    )
    assert not empty_features.any()


def test_separates_junk_from_prose_on_held_out_documents(spark):
    generator = TextGenerator()
    labels = [int(i % 4 > 0) for i in range(300)]
    docs = make_documents_df(
        spark,
        [
            generator.write(20 + i) if is_prose else generator.junk(i)
            for i, is_prose in enumerate(labels)
        ],
    )
    model = train_quality_model(
        with_conflicting_columns(docs, "label features"),
        make_labels_df(spark, labels[:200]),
    )
    assert [
        int(row.score >= 0.5) for row in collect_sorted(score_quality(docs, model))
    ][200:] == labels[200:]


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000] * 2
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [*range(len(texts) // 2)] * 2), "score"
    )
    model = train_quality_model(docs, make_labels_df(spark, [0, 1] * 5))
    scores = [
        row.score for row in collect_sorted(score_quality(docs, model).drop("text"))
    ]
    assert (
        all(0 < score < 1 for score in scores)
        and scores[::2] == scores[1::2]
        and scores[0] == scores[2]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([None, 7], 0.5), ([1, 1], 2.5 / 3)]
)
def test_model_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, ["a", "b c"])
    assert_rows_equal(
        score_quality(
            docs, train_quality_model(docs, make_labels_df(spark, labels))
        ).select("score"),
        [(score,)] * 2,
    )


def test_sample_respects_limit_and_is_independent_of_partitioning(spark):
    docs = make_documents_df(spark, ["a"] * 300)
    labels = make_labels_df(spark, [1] * 900)
    first, second = (
        sorted(sample_labelled_examples(docs.repartition(n), labels, 40).collect())
        for n in (1, 5)
    )
    assert len(first) == 40 and first == second
