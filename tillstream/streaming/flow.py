"""Full and incremental warehouse exports, and the end-to-end pipeline from topic to warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillstream.functions.numbers import null_to_zero
from tillstream.operators.totals import SOURCE_TOTALS_SQL
from tillstream.plans.export import EVENTS_EXPORT, TOTALS_EXPORT, Export, ExportResult
from tillstream.schema import TOTALS_FIELDS
from tillstream.settings import SettingsError
from tillstream.sources import files
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.ingest import (
    LAST_VALID_EVENTS_SQL,
    start_events_job,
    start_metrics_job,
)


def export_to_warehouse(
    deployment: Deployment, export: Export, source_df: DataFrame | None = None
) -> ExportResult:
    """Append the events or totals table to the warehouse. Pass `source_df` to export only a subset of its rows."""
    return export.run(
        deployment.store_as_found(export.source) if source_df is None else source_df,
        deployment.warehouse_table(export.target),
        deployment.warehouse_dir,
        deployment.settings.declarations.get(export.target.name),
    )


def export_changes(deployment: Deployment, export: Export) -> ExportResult:
    """Append only the rows written since the last incremental export, to avoid re-exporting a large table.

    The latest warehouse row for each key is the same as after a full export. If a run fails, the next one
    picks up its changes and may append some rows again.
    """
    if export.source.name in deployment.settings.connectors:
        raise SettingsError(
            f"{export.source.name} lives in an outside store, which doesn't tell what has changed."
        )
    table = deployment.keyed_table(export.source)
    checkpoint_dir = f"{deployment.data_dir}/checkpoints/export_{export.source.name}"
    exported_version = max(
        map(int, files.list_names(deployment.spark, checkpoint_dir)), default=0
    )
    current_version = table.version()
    result = export_to_warehouse(
        deployment, export, table.changed_since(exported_version)
    )
    if current_version > exported_version:
        files.make_marker(deployment.spark, f"{checkpoint_dir}/{current_version}")
    return result


def ingest_and_export(deployment: Deployment) -> DataFrame:
    """Run both jobs until they stop, export both tables, and compare the two exports per source."""
    deployment.run(start_events_job, start_metrics_job)
    events = export_to_warehouse(deployment, EVENTS_EXPORT).rows
    totals = export_to_warehouse(deployment, TOTALS_EXPORT).rows
    event_totals = events.groupBy("source").agg(
        count("*").alias("events"), F.sum("price").alias("revenue")
    )
    return totals.join(event_totals, "source", "left").select(
        *TOTALS_FIELDS,
        null_to_zero("events").alias("exported_events"),
        null_to_zero("revenue").alias("exported_revenue"),
    )


def topic_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with both jobs, export to an empty warehouse, and return the exported totals per source."""
    return ingest_and_export(Deployment.over_dump(spark, data_dir))


WAREHOUSE_BY_SOURCE_SQL = f"""
SELECT source, any_value(event_count) AS event_count, any_value(total_revenue) AS total_revenue,
       count(event_id) AS exported_events, coalesce(sum(price), 0) AS exported_revenue
FROM ({SOURCE_TOTALS_SQL}) LEFT JOIN ({LAST_VALID_EVENTS_SQL}) USING (source) GROUP BY source
"""
