"""Latest-row and top-N selection per group. Both prune rows before the shuffle, so large groups stay cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by `order_by`, ranking nulls lowest. Nulls are never filled from older rows."""
    return get_top_n_per_group(
        df, keys, [desc(name) for name in order_by], 1, "_recency"
    ).drop("_recency")


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark pushes the row number filter down as a per-task limit, for `n` up to 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
