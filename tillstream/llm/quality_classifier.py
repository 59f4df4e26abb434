"""Score document quality with an additive model over language-agnostic surface features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.llm.additive_model import AdditiveModel, fit_additive_model
from tillstream.llm.arrays import (
    to_list_array,
    flatten_bytes,
    list_sums,
    parent_indices,
    run_starts,
)
from tillstream.llm.batches import map_texts, text_or_empty
from tillstream.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from tillstream.llm.words import WHITESPACE_TRANSLATION, Words

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "blanks": b" \t\r",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "beyond_ascii": bytes(range(128, 256)),
    "symbols": bytes(range(256)),
}
FEATURES = [
    *BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "one_byte_words",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "top_word",
    "repeated_triples",
    "top_triple",
]

_BYTE_CLASS_LOOKUP = bytes(
    [code in members for members in BYTE_CLASSES.values()].index(True)
    for code in range(256)
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Fit a model on at most `max_examples` documents. `labels` has `doc_id` and a `label` that is 1 for high quality.

    Only the features are collected to the driver, one row per id. Null ids, null labels and ids with conflicting labels
    are excluded. The model predicts a constant if all examples belong to one class, and 0.5 if there are no examples.
    """

    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_text_features(texts).ravel(),
            len(FEATURES) * np.arange(len(texts) + 1),
        )

    features = map_texts(extract_feature_vectors, "array<double>", col("text")).alias(
        "features"
    )
    featurized = sample_labelled_examples(docs, labels, max_examples).select(
        "doc_id", "label", features
    )
    examples = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability that the full text is high quality.

    The score depends only on the text, so identical texts get the same score. Duplicate rows are preserved and empty
    input gives empty output. Null and empty texts are scored with every feature set to 0.
    """
    return docs.withColumn("score", quality_score_column(model))


def quality_score_column(model: AdditiveModel) -> Column:
    """Return an expression that computes the quality score of the `text` column."""
    return map_texts(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
        text_or_empty(),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of FEATURES per text.

    All features except the log word count and mean word length are fractions of the text's bytes or words.
    """
    data, offsets = flatten_bytes(texts)
    flat_class_indices = parent_indices(offsets) * len(BYTE_CLASSES) + np.frombuffer(
        data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    byte_class_counts = np.bincount(
        flat_class_indices, minlength=len(texts) * len(BYTE_CLASSES)
    ).reshape(len(texts), -1)

    words = Words.split(texts, WHITESPACE_TRANSLATION)
    hashes, lengths = words.hashes(), words.lengths
    repeats_previous = ~run_starts(hashes, parent_indices(words.bounds))
    word_metrics = [
        lengths,
        lengths == 1,
        (lengths > 1) & (lengths <= 4),
        lengths > 20,
        repeats_previous,
    ]
    word_stats = [list_sums(metric, words.bounds) for metric in word_metrics]
    word_stats += [
        *_count_repeats(hashes, words.bounds),
        *_count_repeats(*words.shingles(3)),
    ]
    return np.column_stack(
        [
            byte_class_counts / np.maximum(np.diff(offsets), 1)[:, None],
            np.log1p(words.counts),
            np.column_stack(word_stats) / np.maximum(words.counts, 1)[:, None],
        ]
    )


def _count_repeats(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each list's duplicate hashes, in total and for its most frequent hash, excluding first occurrences."""
    index_bits = len(offsets).bit_length()
    composite_keys = (parent_indices(offsets).view(np.uint64) << (64 - index_bits)) | (
        hashes >> index_bits
    )
    unique_keys, counts = np.unique(composite_keys, return_counts=True)
    list_indices = (unique_keys >> (64 - index_bits)).view(np.int64)
    max_repeats = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_repeats, list_indices, counts - 1)
    return np.bincount(list_indices, counts - 1, len(max_repeats)), max_repeats
