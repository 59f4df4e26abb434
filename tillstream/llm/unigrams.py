"""Unigram model with add-one (Laplace) smoothing, used as the baseline for language model scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from tillstream.llm.key_tables import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from tillstream.llm.words import WHITESPACE_TRANSLATION, Words
from tillstream.sources.scratch import materialize

END_OF_TEXT = 0


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, WHITESPACE_TRANSLATION)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], END_OF_TEXT)
    return tokens, words.bounds + np.arange(len(words.bounds))


def compute_unigram_scores(
    docs: DataFrame, is_training: Column, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_tokens`, `n_known`, `train_tokens` and the log10 probability `base_score`.

    Tokens are whitespace-delimited words, identified by a 64-bit hash, plus one end-of-text token per text. A null or
    empty text has only that token. Rows with the same id and text all contribute to the counts, but are deduplicated
    in the output.
    """
    counts = materialize(count_keys(docs, is_training, _tokenize))
    is_known = col("count") > 0
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count_if(is_known)
    ).first()
    probability = (col("count") + 1) / (train_tokens + vocab_size + 1)
    token_scores = counts.select(
        "key",
        "uses",
        is_known.cast("double").alias("known"),
        log10(probability).alias("score"),
    )
    return sum_over_keys(docs, _tokenize, token_scores, broadcast_keys).select(
        "doc_id",
        "text_hash",
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("score").alias("base_score"),
    )
