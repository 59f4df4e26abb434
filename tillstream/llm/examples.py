"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tillstream.llm.batches import text_or_empty

MAX_EXAMPLES = 50_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_examples` ids, sampled uniformly by id hash.

    `labels` has `doc_id` and `label`. An id is eligible if it is labelled 0 or 1, but not both. Texts are fetched
    with a broadcast join, so the corpus is not shuffled.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    labels_by_id = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).groupBy("doc_id")
    consistent_labels = labels_by_id.agg(avg("label").alias("label")).where(
        col("label").isin(0, 1)
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter within each partition to drop most excess rows before the limit gathers the rest in a single task.
    candidates = consistent_labels.where(
        sample_key <= 2 * max_examples / max(consistent_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy(sample_key).limit(max_examples)
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return examples.withColumn("label", col("label").cast("int"))
