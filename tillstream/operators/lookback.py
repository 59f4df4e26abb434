"""Lookback window queries without a range join.

A range join pairs every query event with every row in its window, which is quadratic for a hot key. Instead,
each query event appears twice on a timeline, at the start and end of its window, and running
aggregates (see tillstream.operators.ordered) summarize the rows between the two.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from tillstream.functions.clock import shift_timestamp

# Roles break timestamp ties in this order, so both window bounds are inclusive.
WINDOW_OPEN = 0
WINDOW_EVENT = 1
WINDOW_CLOSE = 2

TIMELINE_ORDER = ("moment", "role")


def build_timeline(
    df: DataFrame, time_col: str, is_query: Column, lookback: timedelta
) -> DataFrame:
    """Add `moment` and `role`. Rows matching `is_query` become window open and close markers; others appear once."""
    roles = when(is_query, array(lit(WINDOW_OPEN), lit(WINDOW_CLOSE))).otherwise(
        array(lit(WINDOW_EVENT))
    )
    timestamp = when(
        col("role") == WINDOW_OPEN, shift_timestamp(time_col, -lookback)
    ).otherwise(col(time_col))
    return df.withColumn("role", explode(roles)).withColumn("moment", timestamp)
