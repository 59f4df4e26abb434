"""Skew-tolerant running aggregates and lag/lead lookups over ordered groups of any size.

A window function sends each group to one task. Here a hot group is split into consecutive slices, and the
window runs per slice. The contribution of the other slices (their sum, their last value) is computed from
one summary row per slice and joined back. All other groups are a single slice and cost the same as a plain window.

    annotate(events, ["user_id"], ["event_time", "event_id"],
             previous_time=agg_preceding(NEAREST_NON_NULL, F.col("event_time")),
             spent=agg_cumulative(SUM, F.col("price")))
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    last,
    least,
    max_by,
    min_by,
    struct,
    when,
)

from tillstream.operators.skew import HotGroups, find_hot_groups


@dataclass(frozen=True)
class Aggregator:
    """Functions to aggregate over a window (`along`) and merge a slice's result with other slices' (`combine`)."""

    along: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(
    F.sum, lambda partial, carry: coalesce(partial + carry, partial, carry)
)
MIN = Aggregator(F.min, least)
MAX = Aggregator(F.max, greatest)
NEAREST_NON_NULL = Aggregator(lambda value: last(value, ignorenulls=True), coalesce)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the non-null values preceding or following a row. Evaluates to null if there are none."""

    fold: Aggregator
    value: Column
    ahead: bool = False
    includes_own: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a window expression, limited to the row's window partition."""
        if self._is_least_later(order_by[0]):
            # Rows are sorted by this column, so the following minimum is the next value; lead avoids a second sort.
            return expr(f"lead(`{order_by[0]}`) IGNORE NULLS").over(
                Window.partitionBy(*partition_by).orderBy(*order_by)
            )
        # Reverse the sort to look ahead, because unbounded-following frames take quadratic time.
        window = Window.partitionBy(*partition_by).orderBy(
            *(desc(name) if self.ahead else name for name in order_by)
        )
        frame_end = Window.currentRow if self.includes_own else -1
        return self.fold.along(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate expression that summarizes a whole slice."""
        if self.fold is not NEAREST_NON_NULL:
            return self.fold.along(self.value)
        agg_fn = min_by if self.ahead else max_by
        return agg_fn(self.value, when(self.value.isNotNull(), struct(*order_by)))

    def _is_least_later(self, name: str) -> bool:
        return (
            self.fold is MIN
            and self.ahead
            and not self.includes_own
            and str(self.value) == str(col(name))
        )


def agg_preceding(aggregator: Aggregator, value: Column) -> WindowAggregate:
    """Aggregate the rows before the current row."""
    return WindowAggregate(aggregator, value)


def agg_cumulative(aggregator: Aggregator, value: Column) -> WindowAggregate:
    """Aggregate the rows up to and including the current row."""
    return WindowAggregate(aggregator, value, includes_own=True)


def agg_following(aggregator: Aggregator, value: Column) -> WindowAggregate:
    """Aggregate the rows after the current row."""
    return WindowAggregate(aggregator, value, ahead=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows that are sliced once so several window operations can share one shuffle."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Group by `keys` (empty for a global ordering). `order_by` must be unique within each group.

        Detecting hot groups requires a scan. If `rows` is expensive, pass a cheaper DataFrame to sample as `like`.
        """
        hot_groups = find_hot_groups(rows if like is None else like, keys, order_by)
        return cls(
            _with_slice_index(rows, hot_groups, order_by) if hot_groups else rows,
            keys,
            order_by,
            hot_groups is not None,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def where(self, condition: Column) -> Self:
        return replace(self, _rows=self._rows.where(condition))

    def annotate(self, **aggs: WindowAggregate) -> Self:
        """Add one column per window aggregate."""
        partition_by = [*self.keys, "_slice"] if self.is_sliced else self.keys
        rows = self._rows.withColumns(
            {name: agg.over(partition_by, self.order) for name, agg in aggs.items()}
        )
        return replace(
            self, _rows=self._across_slices(rows, aggs) if self.is_sliced else rows
        )

    def _across_slices(
        self, rows: DataFrame, aggs: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        slice_id = struct(*self.keys, "_slice")
        summaries = (
            self._rows.where(col("_slice").isNotNull())
            .groupBy(*self.keys, "_slice")
            .agg(*(agg.summary(self.order).alias(name) for name, agg in aggs.items()))
        )
        carry_df = summaries.select(
            slice_id.alias("_slice_id"),
            *(
                WindowAggregate(agg.fold, col(name), agg.ahead)
                .over(self.keys, ["_slice"])
                .alias(f"_beyond_{name}")
                for name, agg in aggs.items()
            ),
        )
        combined = {
            name: agg.fold.combine(col(name), col(f"_beyond_{name}"))
            for name, agg in aggs.items()
        }
        # Safe to broadcast: one row per slice of a hot group, and find_hot_groups bounds the number of slices.
        joined = rows.join(broadcast(carry_df), slice_id == col("_slice_id"), "left")
        return joined.withColumns(combined).select(*rows.columns)


def annotate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate; see OrderedGroups."""
    return OrderedGroups.of(rows, keys, order_by).annotate(**aggs).rows


def _with_slice_index(
    rows: DataFrame, hot_groups: HotGroups, order_by: Sequence[str]
) -> DataFrame:
    """Add `_slice`, the number of the group's slice boundaries at or before the row, using binary search."""
    boundaries = col("_cuts")
    slice_index = col("_passed")
    search_df = hot_groups.attach(rows, "_cuts").withColumns(
        {"_position": struct(*order_by), "_passed": when(boundaries.isNotNull(), 0)}
    )
    for power in reversed(range(hot_groups.most_slices.bit_length())):
        stride = 2**power
        should_advance = get(boundaries, slice_index + (stride - 1)) <= col("_position")
        search_df = search_df.withColumn(
            "_passed", slice_index + when(should_advance, stride).otherwise(0)
        )
    # The explode stops the optimizer from inlining the search into every filter on its result.
    return search_df.select(*rows.columns, explode(array(slice_index)).alias("_slice"))
