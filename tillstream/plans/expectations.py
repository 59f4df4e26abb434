"""Validate the store against expected row counts and totals after a replay."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillstream.functions.numbers import equal_to_the_cent
from tillstream.logs import get_job_logger
from tillstream.operators.coercion import coerce_totals
from tillstream.schema import TOTALS_FIELDS
from tillstream.settings import SettingsError
from tillstream.sources.datasets import (
    EXPECTED_TOTALS,
    STORED_EVENTS,
    STORED_METRICS,
    load,
    load_with_inferred_schema,
)

log = get_job_logger("report")


class SourceTotal(NamedTuple):
    events: int
    revenue: float


@dataclass(frozen=True)
class Expectation:
    """Expected row counts for the events and totals tables, and expected totals for selected sources."""

    raw_rows: int
    metric_rows: int
    sources: Mapping[str, SourceTotal]

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a TOML file with both row counts and a `sources` table whose entries have `events` and `revenue`."""
        try:
            config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            sources = {
                name: SourceTotal(**total)
                for name, total in config.pop("sources", {}).items()
            }
            return cls(**config, sources=sources)
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(
                f"The expected values can't be used: {error}"
            ) from error


# Expected result of the three-event smoke test replay after a clean reset.
STANDARD_REPLAY = Expectation(
    3, 2, {"web": SourceTotal(2, 39.98), "mobile": SourceTotal(1, 59.50)}
)


def check_totals(expected: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each expected source with its stored totals and a status: match, mismatch or missing.

    Revenue is compared to the cent to tolerate floating-point error. Sources not in `expected` are ignored.
    """
    is_match = (col("event_count") == col("expected_events")) & equal_to_the_cent(
        "total_revenue", "expected_revenue"
    )
    status = (
        when(col("is_stored").isNull(), "missing")
        .when(is_match, "match")
        .otherwise("mismatch")
    )
    actual = totals.select(*TOTALS_FIELDS, lit(True).alias("is_stored"))
    return (
        expected.join(actual, "source", "left")
        .withColumn("status", status)
        .drop("is_stored")
    )


def _check_row_count(check_name: str, df: DataFrame, expected_count: int) -> DataFrame:
    null_revenue = lit(None).cast("double")
    return df.select(
        lit(check_name).alias("check_name"),
        lit(expected_count).cast("bigint").alias("expected_count"),
        count("*").alias("actual_count"),
        null_revenue.alias("expected_revenue"),
        null_revenue.alias("actual_revenue"),
        when(count("*") == expected_count, "match")
        .otherwise("mismatch")
        .alias("status"),
    )


def check_store(
    events: DataFrame, totals: DataFrame, expected: Expectation = STANDARD_REPLAY
) -> DataFrame:
    """Validate table row counts and per-source totals, returning one row per check.

    Source checks are skipped if `totals` is missing a required column.
    """
    row_count_checks = _check_row_count(
        "raw_rows", events, expected.raw_rows
    ).unionByName(_check_row_count("metric_rows", totals, expected.metric_rows))
    if not set(TOTALS_FIELDS) <= set(totals.columns):
        log.warning(
            "the source checks are skipped because the totals lack a column that they need"
        )
        return row_count_checks
    expected_totals = pa.table(
        {
            "source": pa.array(list(expected.sources), pa.string()),
            "expected_events": pa.array(
                [total.events for total in expected.sources.values()], pa.int64()
            ),
            "expected_revenue": pa.array(
                [total.revenue for total in expected.sources.values()], pa.float64()
            ),
        }
    )
    source_checks = check_totals(
        totals.sparkSession.createDataFrame(expected_totals), coerce_totals(totals)
    ).select(
        col("source").alias("check_name"),
        col("expected_events").alias("expected_count"),
        col("event_count").try_cast("bigint").alias("actual_count"),
        "expected_revenue",
        col("total_revenue").alias("actual_revenue"),
        "status",
    )
    return row_count_checks.unionByName(source_checks)


def validation_snapshot(
    spark: SparkSession, data_dir: str, expected: Expectation = STANDARD_REPLAY
) -> DataFrame:
    """Run the standard post-replay checks on both row counts and the web and mobile source totals."""
    events, totals = (
        load_with_inferred_schema(spark, data_dir, spec)
        for spec in (STORED_EVENTS, STORED_METRICS)
    )
    return check_store(events, totals, expected)


def replay_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored totals of every source listed in `expected_totals`."""
    return check_totals(
        load(spark, data_dir, EXPECTED_TOTALS), load(spark, data_dir, STORED_METRICS)
    )


_CHECKED_TOTALS_SQL = """
SELECT e.source, expected_events, expected_revenue, event_count, total_revenue,
       CASE WHEN m.source IS NULL THEN 'missing'
            WHEN event_count = expected_events AND isfinite(total_revenue)
                 AND round_even(total_revenue, 2) = round_even(expected_revenue, 2) THEN 'match'
            ELSE 'mismatch' END AS status
FROM {expected} e LEFT JOIN stored_metrics m ON e.source = m.source
"""

CHECKED_TOTALS_SQL = _CHECKED_TOTALS_SQL.format(expected="expected_totals")

STORE_CHECKS_SQL = f"""
WITH watched(source, expected_events, expected_revenue) AS (
    VALUES ('web', CAST(2 AS BIGINT), CAST(39.98 AS DOUBLE)), ('mobile', 1, 59.5)
)
SELECT source AS check_name, expected_events AS expected_count, event_count AS actual_count, expected_revenue,
       total_revenue AS actual_revenue, status
FROM ({_CHECKED_TOTALS_SQL.format(expected="watched")})
UNION ALL SELECT 'raw_rows', 3, count(*), NULL, NULL, if(count(*) = 3, 'match', 'mismatch') FROM stored_events
UNION ALL SELECT 'metric_rows', 2, count(*), NULL, NULL, if(count(*) = 2, 'match', 'mismatch') FROM stored_metrics
"""
