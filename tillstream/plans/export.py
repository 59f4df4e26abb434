"""Append-only exports from the store to the warehouse, with a load timestamp.

Exports are not idempotent: a rerun appends every row again. See tillstream.plans.warehouse for a merge-based
load. All rows from a run share the same `loaded_at`, which identifies that run.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillstream.functions.text import iso_text
from tillstream.logs import get_job_logger
from tillstream.operators.coercion import coerce_events, coerce_totals
from tillstream.operators.declarations import ColumnConstraints
from tillstream.operators.totals import fill_null_metrics
from tillstream.sources import scratch
from tillstream.sources.connectors import ConnectorTable
from tillstream.sources.datasets import (
    STORED_EVENTS,
    STORED_EVENTS_SQL,
    STORED_METRICS,
    WAREHOUSE_EVENTS,
    WAREHOUSE_METRICS,
    to_export_spec,
    load,
)
from tillstream.sources.tables import AppendTable, TableSpec, TableUnavailable

log = get_job_logger("export")


@dataclass(frozen=True)
class ExportResult:
    """Result of an export run. `refused_rows` holds the rejected rows, with their violations in `faults`."""

    warehouse: AppendTable | ConnectorTable
    loaded_at: str
    inserted: int
    refused: int
    refused_rows: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows inserted by this run, read back from the warehouse only on access."""
        if not self.inserted:
            return self.refused_rows.drop("faults").limit(0)
        return self.warehouse.read().where(col("loaded_at") == self.loaded_at)


@dataclass(frozen=True)
class Export:
    """Export definition: a source table in the store, a target table in the warehouse and a transformation."""

    source: TableSpec
    target: TableSpec
    convert: Callable[[DataFrame], DataFrame]

    @property
    def refusals(self) -> TableSpec:
        violations_type = "array<struct<column_name: string, reason: string>>"
        return TableSpec(
            f"{self.target.name}_refused",
            {**self.target.columns, "faults": violations_type},
        )

    def run(
        self,
        source_df: DataFrame,
        warehouse: AppendTable | ConnectorTable,
        rejects_dir: str,
        constraints: ColumnConstraints | None = None,
        accept: Column | None = None,
    ) -> ExportResult:
        """Append valid rows to the warehouse and write rejected rows to a table in `rejects_dir`.

        A row is rejected if it has a null key, fails `accept`, or violates `constraints` or an external
        warehouse's schema. Neither rejected rows nor a write-only warehouse cause the run to fail.
        """
        loaded_at = datetime.now(UTC).isoformat(timespec="microseconds")
        df = self.convert(source_df.select(*self.source.columns)).withColumn(
            "loaded_at", lit(loaded_at)
        )
        constraints = self._declaration(warehouse, constraints or ColumnConstraints())
        passes_filter = lit(True) if accept is None else accept.eqNullSafe(True)
        is_valid = constraints.holds(df.columns) & passes_filter

        observation = Observation()
        inserted = warehouse.append(
            df.observe(observation, count_if(~is_valid).alias("refused")).where(
                is_valid
            )
        )
        reject_table = AppendTable(source_df.sparkSession, rejects_dir, self.refusals)
        if rejected := observation.get["refused"]:
            filter_violation = when(
                ~passes_filter,
                struct(lit(None).alias("column_name"), lit("unwanted").alias("reason")),
            )
            violations = array_compact(
                concat(constraints.faults(df.columns), array(filter_violation))
            )
            reject_table.append(df.where(~is_valid).withColumn("faults", violations))
            log.warning(
                "%s refused %d rows; see %s", self.target.name, rejected, reject_table
            )
        if inserted:
            log.info("inserted %d rows into %s", inserted, self.target.name)
        else:
            log.info("no rows to export to %s; nothing was written", self.target.name)
        return ExportResult(
            warehouse,
            loaded_at,
            inserted,
            rejected,
            reject_table.read(col("loaded_at") == loaded_at),
        )

    def _declaration(
        self, warehouse: AppendTable | ConnectorTable, constraints: ColumnConstraints
    ) -> ColumnConstraints:
        if isinstance(warehouse, ConnectorTable):
            with suppress(TableUnavailable):
                constraints = constraints.with_schema(warehouse.read_as_found().schema)
        return replace(constraints, required=[*constraints.required, *self.source.key])


def _with_time_as_text(events: DataFrame) -> DataFrame:
    return coerce_events(events).withColumn("event_time", iso_text("event_time"))


def _with_integer_counts(totals: DataFrame) -> DataFrame:
    return fill_null_metrics(
        coerce_totals(totals).withColumn(
            "event_count", col("event_count").try_cast("bigint")
        )
    )


EVENTS_EXPORT = Export(
    STORED_EVENTS, to_export_spec(WAREHOUSE_EVENTS), _with_time_as_text
)
TOTALS_EXPORT = Export(
    STORED_METRICS, to_export_spec(WAREHOUSE_METRICS), _with_integer_counts
)


def _export_folder(
    spark: SparkSession,
    export: Export,
    data_dir: str,
    warehouse_dir: str | None,
    constraints: ColumnConstraints | None = None,
) -> ExportResult:
    folder = warehouse_dir or scratch.create_scratch_folder(spark)
    return export.run(
        load(spark, data_dir, export.source),
        AppendTable(spark, folder, export.target),
        folder,
        constraints,
    )


def export_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append stored events to the warehouse with ISO event times and a load timestamp, and return the new rows."""
    return _export_folder(spark, EVENTS_EXPORT, data_dir, warehouse_dir).rows


def export_source_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append stored totals to the warehouse with zero-filled nulls and a load timestamp, and return the new rows."""
    return _export_folder(spark, TOTALS_EXPORT, data_dir, warehouse_dir).rows


def warehouse_refused_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    optional: Sequence[str] = ("product_id",),
    finite: Sequence[str] = ("price", "total_revenue"),
    max_length: int = 255,
) -> DataFrame:
    """Export events and totals with column constraints enforced, and return each violation with its reason."""

    def export_and_list_violations(table_name: str, export: Export) -> DataFrame:
        columns = export.source.columns
        max_lengths = {
            name: max_length
            for name, data_type in columns.items()
            if data_type == "string"
        }
        constraints = ColumnConstraints(
            [name for name in columns if name not in optional], finite, max_lengths
        )
        result = _export_folder(spark, export, data_dir, warehouse_dir, constraints)
        return result.refused_rows.select(
            lit(table_name).alias("table_name"),
            col(export.source.key[0]).alias("row_key"),
            inline("faults"),
            lit(result.inserted).cast("bigint").alias("inserted_rows"),
            lit(result.refused).cast("bigint").alias("refused_rows"),
        )

    return export_and_list_violations("events", EVENTS_EXPORT).unionByName(
        export_and_list_violations("source_metrics", TOTALS_EXPORT)
    )


# The exported rows, excluding `loaded_at`.
EXPORTED_EVENTS_SQL = f"""
SELECT * REPLACE (replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS event_time)
FROM ({STORED_EVENTS_SQL})
"""

EXPORTED_TOTALS_SQL = """
SELECT source, coalesce(event_count, 0) AS event_count, coalesce(total_revenue, 0) AS total_revenue FROM stored_metrics
"""

REFUSED_ROWS_SQL = """
WITH cells AS (
    SELECT 'events' AS table_name, event_id AS row_key,
           unnest(['event_id', 'user_id', 'event_type', 'product_id', 'price', 'event_time', 'source']) AS column_name,
           unnest([event_id, user_id, event_type, product_id, price::TEXT, epoch_us(event_time)::TEXT, source]) AS value
    FROM stored_events
    UNION ALL
    SELECT 'source_metrics', source, unnest(['source', 'total_revenue']),
           unnest([source, coalesce(total_revenue, 0)::TEXT])
    FROM stored_metrics
), judged AS (
    SELECT * EXCLUDE (value),
           CASE WHEN value IS NULL AND column_name <> 'product_id' THEN 'missing'
                WHEN column_name IN ('price', 'total_revenue') AND value SIMILAR TO '-?(nan|inf)' THEN 'not_finite'
                WHEN length(value) > 255 THEN 'too_long' END AS reason
    FROM cells
), tables AS (
    SELECT table_name, count(DISTINCT row_key) AS total, count(DISTINCT row_key) FILTER (reason IS NOT NULL) AS refused
    FROM judged GROUP BY table_name
)
SELECT judged.*, total - refused AS inserted_rows, refused AS refused_rows
FROM judged JOIN tables USING (table_name) WHERE reason IS NOT NULL
"""
