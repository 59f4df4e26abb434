"""Skew handling: hot key detection and salted joins.

A single key, such as a guest account, gateway or bestseller, can account for a third of a table. Aggregations
tolerate this because Spark partially aggregates before the shuffle. Joins and windows don't, so they first detect
hot groups in a bounded sample and split them into slices. Sampling only affects partitioning, never results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.sources.scratch import cached, materialize

SLICE_ROWS_SETTING = "spark.tillstream.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
SAMPLES_PER_SLICE = 8
MAX_SLICES = 25_000
MAX_BROADCAST_ROWS = 2_000_000


def group_hash(keys: Sequence[str]) -> Column:
    """Return a non-null 64-bit hash of the grouping keys."""
    return xxhash64(*keys) if keys else lit(0).cast("long")


@dataclass(frozen=True)
class HotGroups:
    """Skewed groups to split into slices. `table` has at most MAX_SLICES rows regardless of input size."""

    keys: Sequence[str]
    table: DataFrame
    most_slices: int

    def attach(self, rows: DataFrame, column: str) -> DataFrame:
        """Add `_slices` (slice count) or `_cuts` (slice boundaries). The value is null outside the hot groups."""
        if not self.keys:
            return rows.withColumn(column, self.table.select(column).scalar())
        slice_info = broadcast(self.table.select("_group", column))
        return (
            rows.withColumn("_group", group_hash(self.keys))
            .join(slice_info, "_group", "left")
            .drop("_group")
        )


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> HotGroups | None:
    """Return the groups estimated to exceed the target slice size, or None if there are none.

    With `order_by`, also compute range boundaries that split each group into similarly sized slices.
    Once the sample reaches its size limit, slices grow in proportion to the input.
    """
    spark = rows.sparkSession
    slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    sort_key = struct(*order_by) if order_by else lit(0)
    keys_df = rows.select(group_hash(keys).alias("_group"), sort_key.alias("position"))
    # PySpark ignores the seed unless `fraction` is also passed by keyword.
    with cached(
        keys_df.sample(fraction=min(1.0, SAMPLES_PER_SLICE / slice_rows), seed=1)
    ) as sample:
        sample_size = sample.count()
        if sample_size <= SAMPLES_PER_SLICE:
            return None
        hot_groups = _compute_slice_boundaries(
            _downsample(sample, sample_size, MAX_SLICES * SAMPLES_PER_SLICE)
        ).toArrow()
    if hot_groups.num_rows == 0:
        return None
    return HotGroups(
        keys, spark.createDataFrame(hot_groups), max(hot_groups["_slices"].to_pylist())
    )


def _downsample(sample: DataFrame, sample_size: int, max_rows: int) -> DataFrame:
    """Uniformly sample at most `max_rows` rows, dropping most of the excess before the shuffle."""
    oversampled = sample.sample(fraction=min(1.0, 2 * max_rows / sample_size), seed=2)
    return oversampled.orderBy(xxhash64(monotonically_increasing_id())).limit(max_rows)


def _compute_slice_boundaries(sample: DataFrame) -> DataFrame:
    sorted_positions = sort_array(collect_list("position"))
    boundaries = F.filter(
        sorted_positions,
        lambda _, index: (index > 0) & (index % SAMPLES_PER_SLICE == 0),
    )
    groups = (
        sample.groupBy("_group")
        .agg(boundaries.alias("_cuts"))
        .withColumn("_slices", size("_cuts") + 1)
    )
    return groups.where(col("_slices") > 1)


def deduplicate_hot_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows whose key frequency exceeds the target slice size. Other duplicates may remain.

    Identical rows share a sort key, so range slicing can't distribute them. Unlike `distinct`, this shuffles only
    rows with hot `keys`, after map-side deduplication. At most MAX_SLICES hashes are broadcast.
    """
    slice_rows = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    sample = rows.select(*keys).sample(
        fraction=min(1.0, SAMPLES_PER_SLICE / slice_rows), seed=1
    )
    frequent_keys = (
        sample.groupBy(group_hash(keys).alias("_group"))
        .count()
        .where(col("count") > SAMPLES_PER_SLICE)
    )
    # Materialize so that both joins see the same sample; otherwise rows could be lost.
    hot_keys = broadcast(
        materialize(
            frequent_keys.orderBy(desc("count")).limit(MAX_SLICES).select("_group")
        )
    )
    is_hot = group_hash(keys) == col("_group")
    return (
        rows.join(hot_keys, is_hot, "left_semi")
        .distinct()
        .unionByName(rows.join(hot_keys, is_hot, "left_anti"))
    )


class SaltedJoin:
    """Balances a skewed many-to-one join by salting hot keys and replicating their lookup rows for each salt."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._hot = find_hot_groups(rows, keys)
        self.join_keys = [*keys, "_salt"] if self._hot else list(keys)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt hot keys using a row hash, so that task retries are deterministic. Rows should be distinct."""
        if not self._hot:
            return rows
        salt = pmod(F.hash(*rows.columns), coalesce("_slices", lit(1)))
        return (
            self._hot.attach(rows, "_slices").withColumn("_salt", salt).drop("_slices")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        if not self._hot:
            return lookup
        salts = sequence(lit(0), coalesce("_slices", lit(1)) - 1)
        return (
            self._hot.attach(lookup, "_slices")
            .withColumn("_salt", explode(salts))
            .drop("_slices")
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join distinct rows to a lookup table of any size with one row per key, salting skewed keys.

    Detecting hot keys requires a scan. If `rows` is expensive to compute, pass a cheaper DataFrame to sample as `like`.
    """
    salted_join = SaltedJoin(rows if like is None else like, keys)
    return (
        salted_join.scatter(rows)
        .join(salted_join.replicate(lookup), salted_join.join_keys, how)
        .drop("_salt")
    )


def size_aware_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, otherwise fall back to `lookup_join`.

    Broadcasting avoids shuffling `rows`. Size is estimated from the row count, so the lookup should have
    only a few numeric columns.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup.distinct(), keys, how)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `rows` with a null-safe semi join on all columns of `keys_df`.

    Keys are matched by a 64-bit hash, so a rare collision can also include all rows of another key.
    """
    key = group_hash(keys_df.columns).alias("_wanted")
    return size_aware_lookup_join(
        rows.select("*", key), keys_df.select(key), ["_wanted"], "left_semi"
    ).drop("_wanted")
