"""Convert raw documents to packed training sequences: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`.

Each stage is materialized as Parquet in shared storage and read back by the next, so losing an executor requires
recomputing at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when, xxhash64

from tillstream.llm.decontamination import remove_overlap
from tillstream.llm.expressions import unused_column_name
from tillstream.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillstream.llm.packing import tokenize_into_pieces, pack_pieces
from tillstream.llm.quality_classifier import quality_score_column, train_quality_model
from tillstream.llm.quality_rules import learn_references, evaluate_quality_rules
from tillstream.llm.queries import (
    END_ID,
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    TOKENIZER,
    load_training_labels,
)
from tillstream.llm.tables import BENCHMARK, DOCUMENTS
from tillstream.llm.tokens import tokenizer_path
from tillstream.session import build_session
from tillstream.sources.datasets import load_with_inferred_schema
from tillstream.sources.scratch import materialize


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents that score below MIN_QUALITY.

    Null text is scored as empty, and identical texts get the same score. If there are no labels, all rows are kept.
    Retained rows are unchanged, including any extra columns.
    """
    model = train_quality_model(docs, load_training_labels(spark, sf_dir, "quality"))
    return docs.where(quality_score_column(model) >= MIN_QUALITY)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or match none of the corpus's languages.

    Null and empty texts are dropped, text with no language is evaluated on its characters, and duplicate rows get the
    same result. Retained rows are unchanged, including any extra columns.
    """
    return docs.where(evaluate_quality_rules(learn_references(docs)).kept)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates.

    Null IDs sort last, texts with no words form a single cluster, and duplicate rows are reduced to one. Retained rows
    are unchanged, including any extra columns.
    """
    return drop_near_duplicates(docs, cluster_near_duplicates(docs))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts, recompute `n_chars`, and drop documents left with no words.

    Documents with no benchmark overlap pass through unchanged, including null texts, duplicate rows and extra columns.
    """
    original_hash_col = unused_column_name(docs, "_uncut_hash")
    cleaned_df = remove_overlap(
        docs.withColumn(original_hash_col, xxhash64("text")),
        load_with_inferred_schema(spark, sf_dir, BENCHMARK),
    )
    n_chars = when(
        xxhash64("text") == col(original_hash_col), col("n_chars")
    ).otherwise(length("text"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its `offset` in sequence `sequence_id`.

    Null or empty text yields only the end token, and long text is split into several pieces. Every row is packed,
    including duplicates. Extra columns are ignored.
    """
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_rule_abiding),
    ("near_dedup", keep_one_of_each),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each reads full texts and returns no rows for empty input."""
    docs = load_with_inferred_schema(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
