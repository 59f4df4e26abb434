"""Sessionization: group timestamps into activity spans, splitting where inactivity exceeds a given gap."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillstream.functions.clock import period_index, shift_timestamp


@dataclass(frozen=True)
class Sessionizer:
    """Computes activity spans per key, returning the keys, `span_start`, `span_end` and the measures.

    Rows are pre-aggregated by key and time bucket of width `gap`, since rows in one bucket always belong
    to the same span. The window that merges these partial spans therefore sees at most one row per bucket,
    even for hot keys. Each measure maps an input column to an aggregate function that can be reapplied to
    its partial results, such as sum, min or max.
    """

    keys: Sequence[str]
    gap: timedelta
    measures: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def find(self, df: DataFrame, time_col: str) -> DataFrame:
        """Sessionize `df` by `time_col`, returning one row per span."""
        return self.merge(self.assign(self.fragments(df, time_col)))

    def fragments(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return one partial span per key and time bucket. These share the span schema and can be mixed with spans."""
        return self._aggregate(df, period_index(time_col, self.gap), time_col, time_col)

    def assign(self, partial_spans: DataFrame) -> DataFrame:
        """Add `merged_start`, the start of the span containing each partial span. Partial spans may overlap."""
        window = Window.partitionBy(*self.keys).orderBy("span_start")
        max_previous_end = F.max("span_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_span = coalesce(
            col("span_start") > shift_timestamp(max_previous_end, self.gap), lit(True)
        )
        return (
            partial_spans.withColumn("_opening", when(is_new_span, col("span_start")))
            .withColumn("merged_start", F.max("_opening").over(window))
            .drop("_opening")
        )

    def merge(self, assigned_spans: DataFrame) -> DataFrame:
        """Merge the partial spans returned by `assign` into one row per span."""
        return self._aggregate(
            assigned_spans, col("merged_start"), "span_start", "span_end"
        )

    def _aggregate(
        self, df: DataFrame, group_expr: Column, start_col: str, end_col: str
    ) -> DataFrame:
        measures = (
            aggregate(name).alias(name) for name, aggregate in self.measures.items()
        )
        return (
            df.groupBy(*self.keys, group_expr.alias("_part"))
            .agg(
                F.min(start_col).alias("span_start"),
                F.max(end_col).alias("span_end"),
                *measures
            )
            .drop("_part")
        )
