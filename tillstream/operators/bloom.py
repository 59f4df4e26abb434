"""A Bloom filter stored as a table, so it can scale with the set it represents.

Each value sets a few bits of one 64-bit word (a blocked filter: Putze, Sanders and Singler, 2007). Building
aggregates by word index and probing joins on it, so the filter is never collected on a single node.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, lit, pmod, shiftright, xxhash64

from tillstream.functions.numbers import null_to_zero, bit_mask
from tillstream.sources.tables import KeyedTable, TableSpec

# Four values per word and six bits per value give a false positive rate of about 0.4%.
VALUES_PER_WORD = 4
BITS_PER_VALUE = 6

_COLUMNS = {"word_no": "bigint", "bits": "bigint", "word_count": "bigint"}


def _word_index(value: Column, word_count: int) -> Column:
    return pmod(xxhash64(value), lit(word_count))


def _bit_mask(value: Column) -> Column:
    """Build a value's bit mask. Each six-bit chunk of a second hash selects one of the 64 positions."""
    hashed = xxhash64(lit("bits"), value)
    return reduce(
        Column.bitwiseOR,
        (bit_mask(shiftright(hashed, 6 * index)) for index in range(BITS_PER_VALUE)),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A persisted set membership filter that can return false positives but never false negatives."""

    table: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, directory: str, name: str) -> Self:
        return cls(
            KeyedTable(spark, directory, TableSpec(name, _COLUMNS, key=["word_no"]))
        )

    def rebuild(self, df: DataFrame, column: str) -> None:
        """Rebuild the filter from a column's values, sizing it by the row count."""
        word_count = max(1, math.ceil(df.count() / VALUES_PER_WORD))
        value = col(column)
        words = df.groupBy(_word_index(value, word_count).alias("word_no")).agg(
            bit_or(_bit_mask(value)).alias("bits")
        )
        self.table.replace(
            words.withColumn("word_count", lit(word_count)).sortWithinPartitions(
                "word_no"
            )
        )

    def probe(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add `flag_col`, which is false only for values definitely not in the set. Values should be distinct."""
        words = self.table.read()
        first_row = words.select("word_count").first()
        value = col(column)
        indexed = df.withColumn(
            "word_no", _word_index(value, first_row[0] if first_row else 1)
        )
        joined = indexed.join(
            words.select("word_no", "bits"), "word_no", "left"
        ).withColumn("wanted", _bit_mask(value))
        return joined.select(
            *df.columns,
            (null_to_zero("bits").bitwiseAND(col("wanted")) == col("wanted")).alias(
                flag_col
            )
        )
