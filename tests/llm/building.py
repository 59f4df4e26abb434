"""Builders for small test corpora. All prose, low-quality text and toxic content is synthetic."""

import re
import string
from collections.abc import Sequence
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import write_table
from tillstream.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "one",
    "Été À\x00B 中文 🙂 x",
    "a\vb\fc\r\nd",
    "x" * 5000,
    "ha " * 3000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "en": "th er on an re he in ed ing st",
    "de": "sch en ge be ung keit ü ä ver zu",
}


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


class TextGenerator:
    """Generates sentences in a synthetic language whose word frequencies follow Zipf's law."""

    def __init__(self, lang: str = "en", seed: int = 0):
        vocab_rng = Random(lang)
        self._words = [
            "".join(vocab_rng.choices(_SYLLABLES[lang].split(), k=1 + len(str(n))))
            for n in range(3000)
        ]
        self._weights = list(accumulate(1 / (rank + 1) for rank in range(3000)))
        self._random = Random(seed)

    def write(self, n_words: int = 120) -> str:
        words = self._random.choices(self._words, cum_weights=self._weights, k=n_words)
        return "\n".join(
            " ".join(words[start : start + 12]).capitalize() + "."
            for start in range(0, n_words, 12)
        )

    def edit(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for i in self._random.sample(range(len(words)), n_edits):
            words[i] += f"x{self._random.randrange(10**6)}"
        return " ".join(words)

    def junk(self, kind: int) -> str:
        words = self.write().split()
        corrupted_variants = [
            [f"{word}#$%" for word in words],
            [f"{word.upper()}!!" for word in words],
            words[:3] * 40,
        ]
        return " ".join(corrupted_variants[kind % 3])


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).withColumn("lang", lit("en"))


def make_labels_df(
    spark: SparkSession,
    labels: Sequence[int | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    ids = range(len(labels)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(labels, pa.int32())}
        )
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with operators' output or internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("mine")))


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_corpus(
    data_dir: Path,
    docs: Sequence,
    labels: Sequence = (),
    items: Sequence = (),
    pages: Sequence = (),
) -> str:
    for spec, rows in (
        (DOCUMENTS, docs),
        (LABELS, labels),
        (BENCHMARK, items),
        (PAGES, pages),
    ):
        write_table(data_dir, spec, rows)
    return str(data_dir)
