"""Distinct-count sketches over string columns.

Values are hashed first because Spark's sketches skip empty strings, which must be counted here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, theta_sketch_agg, when, xxhash64

# With 2^12 entries both sketch types have a relative error of about 1.6%, and small sets are counted exactly.
SIZE_LOG2 = 12


def _hash_or_null(col_name: str) -> Column:
    return when(col(col_name).isNotNull(), xxhash64(col_name))


def hll_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch, which is smaller than a Theta sketch and supports unions."""
    return hll_sketch_agg(_hash_or_null(col_name), SIZE_LOG2)


def theta_sketch(col_name: str) -> Column:
    """Build a Theta sketch, which also supports intersections and depends only on the set of values."""
    return theta_sketch_agg(_hash_or_null(col_name), SIZE_LOG2)
