"""Co-occurrence counts for pairs of items in the same basket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tillstream.operators.ordered import SUM, annotate, agg_cumulative
from tillstream.session import get_shuffle_partitions
from tillstream.sources.scratch import materialize

BLOCK_ITEMS = 256


def count_pairs(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each item pair (`first` < `second`) with its basket count as `together`. Input rows must be distinct.

    Every pair must be generated, but a large basket is never collected or exploded all at once. Baskets are
    split into sorted blocks of bounded size. Identical blocks are exploded once and weighted by their count,
    and the block pairs of a large basket are distributed across shuffle partitions.
    """
    numbered = annotate(
        df, basket_cols, [item_col], position=agg_cumulative(SUM, lit(1))
    )
    block_index = floor((col("position") - 1) / block_items).alias("block")
    blocks = materialize(
        numbered.groupBy(*basket_cols, block_index).agg(
            sort_array(collect_list(item_col)).alias("items")
        )
    )
    pairs = _pairs_within_blocks(blocks).unionByName(
        _pairs_across_blocks(blocks, basket_cols)
    )
    return pairs.groupBy("first", "second").agg(F.sum("count").alias("together"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    distinct_blocks = blocks.where(size("items") > 1).groupBy("items").count()
    exploded = distinct_blocks.select(
        "items", "count", posexplode("items").alias("index", "first")
    )
    following_items = F.slice("items", col("index") + 2, size("items"))
    return exploded.select("first", explode(following_items).alias("second"), "count")


def _pairs_across_blocks(blocks: DataFrame, basket_cols: Sequence[str]) -> DataFrame:
    later_blocks = blocks.where(col("block") > 0).select(
        *basket_cols,
        col("block").alias("later_block"),
        col("items").alias("later_items"),
        explode(sequence(lit(0), col("block") - 1)).alias("block"),
    )
    block_pairs = blocks.join(later_blocks, [*basket_cols, "block"])
    # Use an explicit partition count, because block pairs are small when shuffled and large only once exploded.
    repartitioned = block_pairs.repartition(
        get_shuffle_partitions(blocks.sparkSession),
        *basket_cols,
        "block",
        "later_block",
    )
    exploded = repartitioned.select(explode("items").alias("first"), "later_items")
    return exploded.select(
        "first", explode("later_items").alias("second"), lit(1).alias("count")
    )
