"""Event count and revenue metrics per traffic source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillstream.functions.numbers import null_to_zero
from tillstream.operators.rules import (
    VALIDATED_MESSAGES_SQL,
    METRIC_RULE,
    ValidationRule,
)

METRIC_COLUMNS = ("event_count", "total_revenue")


def count_and_revenue_aggs() -> list[Column]:
    """Return the event count and revenue aggregations.

    Revenue is the unrounded sum of prices across all event types. NaN and infinite values propagate.
    """
    return [
        count("*").alias("event_count"),
        F.sum("price_value").alias("total_revenue"),
    ]


def compute_source_totals(
    messages: DataFrame, rule: ValidationRule = METRIC_RULE
) -> DataFrame:
    """Aggregate valid messages by source. Re-sent events are not deduplicated."""
    return rule.read_valid(messages).groupBy("source").agg(*count_and_revenue_aggs())


def fill_null_metrics(totals: DataFrame) -> DataFrame:
    return totals.withColumns({name: null_to_zero(name) for name in METRIC_COLUMNS})


def add_totals(totals: DataFrame, increments: DataFrame) -> DataFrame:
    """Add the metrics in `increments` to `totals` by source. Sources missing from `totals` are ignored."""
    nested_increments = increments.select(
        "source", struct(*METRIC_COLUMNS).alias("_more")
    )
    sums = {
        name: col(name) + null_to_zero(col("_more")[name]) for name in METRIC_COLUMNS
    }
    return (
        totals.join(nested_increments, "source", "left").withColumns(sums).drop("_more")
    )


SOURCE_TOTALS_SQL = f"""
SELECT source, count(*) AS event_count, sum(price_value) AS total_revenue
FROM ({VALIDATED_MESSAGES_SQL}) WHERE metric_holds GROUP BY source
"""
