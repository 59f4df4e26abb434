"""Specs for the corpus tables in a data directory."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from tillstream.sources.tables import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec(
    "labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"}
)
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
