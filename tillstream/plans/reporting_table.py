"""A daily reporting table, refreshed incrementally from the append-only warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, timestamp_micros, unix_micros

from tillstream.functions.clock import utc_day
from tillstream.functions.numbers import is_finite, null_to_zero, sum_if
from tillstream.operators.ranking import get_latest_per_key
from tillstream.operators.skew import prefilter_by_keys
from tillstream.sources import files, scratch
from tillstream.sources.datasets import WAREHOUSE_EVENTS, WAREHOUSE_EVENTS_SQL, load
from tillstream.sources.tables import KeyedTable, TableSpec

FIRST_REFRESH = datetime(2025, 2, 20, tzinfo=UTC)

_GROUP_COLUMNS = {"event_day": "date", "source": "string"}
DAILY_TOTALS = TableSpec(
    "daily_totals",
    {**_GROUP_COLUMNS, "event_count": "bigint", "total_revenue": "double"},
    list(_GROUP_COLUMNS),
)
COUNTED_EVENTS = TableSpec(
    "counted_events",
    {"event_id": "string", **_GROUP_COLUMNS, "price": "double"},
    ["event_id"],
)


class ReportingTable:
    """Daily `totals` per source, stored in a folder with each event's last counted values and a load watermark."""

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = KeyedTable(spark, folder, DAILY_TOTALS)
        self._counted = KeyedTable(spark, folder, COUNTED_EVENTS)
        self._marks = f"{folder}/refreshed_until"

    def refresh(self, warehouse: DataFrame) -> int:
        """Merge rows loaded since the last refresh and return the number of groups upserted or deleted.

        Run this between exports, since loads are identified by timestamp. The totals are written first, computed from
        the previous event state and the new rows, so the next refresh recovers from an interrupted one.
        """
        spark = warehouse.sparkSession
        loaded_at_micros = unix_micros("loaded_at")
        if watermarks := files.list_names(spark, self._marks):
            warehouse = warehouse.where(
                col("loaded_at") > timestamp_micros(lit(max(map(int, watermarks))))
            )
        new_events = warehouse.withColumn("event_day", utc_day("event_time")).select(
            *COUNTED_EVENTS.columns, "loaded_at"
        )
        latest_events = scratch.materialize(
            get_latest_per_key(new_events, ["event_id"], ["loaded_at"])
        )
        (new_watermark,) = latest_events.agg(F.max(loaded_at_micros)).first()
        if new_watermark is None:
            return 0
        affected_count = self._count(latest_events.drop("loaded_at"))
        files.make_marker(spark, f"{self._marks}/{new_watermark}")
        return affected_count

    def _count(self, events: DataFrame) -> int:
        if self._counted.is_new():
            affected_count = self.totals.replace(_compute_daily_totals(events))
            self._counted.upsert(events)
            return affected_count
        event_state = struct(*_GROUP_COLUMNS, "price")
        previous_state = self._counted.read(among=events.select("event_id")).select(
            "event_id", event_state.alias("before")
        )
        joined = events.join(previous_state, "event_id", "left")
        changed = scratch.materialize(
            joined.where(~event_state.eqNullSafe(col("before")))
        )
        previous_groups = changed.where(col("before").isNotNull()).select(
            "before.event_day", "before.source"
        )
        affected_groups = scratch.materialize(
            changed.select(*_GROUP_COLUMNS).unionByName(previous_groups).distinct()
        )
        unchanged = prefilter_by_keys(self._counted.read(), affected_groups).join(
            changed, "event_id", "left_anti"
        )
        # Add a placeholder row per group so that groups with no remaining events get a zero count and are deleted.
        group_rows = unchanged.unionByName(changed.drop("before")).unionByName(
            affected_groups, allowMissingColumns=True
        )
        affected_count = self.totals.upsert(
            _compute_daily_totals(group_rows), remove_if=col("event_count") == 0
        )
        self._counted.upsert(changed)
        return affected_count


def _compute_daily_totals(events: DataFrame) -> DataFrame:
    revenue = sum_if(is_finite("price"), col("price"))
    return events.groupBy(*_GROUP_COLUMNS).agg(
        count("event_id").alias("event_count"), revenue.alias("total_revenue")
    )


def reporting_table_refresh(
    spark: SparkSession, data_dir: str, first_refresh: datetime = FIRST_REFRESH
) -> DataFrame:
    """Return each group's totals after an initial load up to `first_refresh` and after an incremental refresh."""
    warehouse = load(spark, data_dir, WAREHOUSE_EVENTS)
    table = ReportingTable(spark, scratch.create_scratch_folder(spark))
    table.refresh(warehouse.where(col("loaded_at") < first_refresh))
    initial_totals = table.totals.read().toDF(
        *_GROUP_COLUMNS, "previous_count", "previous_revenue"
    )
    table.refresh(warehouse)
    combined = initial_totals.unionByName(table.totals.read(), allowMissingColumns=True)
    return combined.groupBy(*_GROUP_COLUMNS).agg(
        *(
            null_to_zero(F.sum(name)).alias(name)
            for name in combined.columns[len(_GROUP_COLUMNS) :]
        )
    )


REFRESHED_DAYS_SQL = f"""
WITH states AS (
    SELECT *, if(isfinite(price), price, 0) AS revenue
    FROM (SELECT *, unnest(if(loaded_at < TIMESTAMP '2025-02-20', [1, 2], [2])) AS state FROM ({WAREHOUSE_EVENTS_SQL}))
    QUALIFY row_number() OVER (PARTITION BY state, event_id ORDER BY loaded_at DESC) = 1
)
SELECT CAST(event_time AS DATE) AS event_day, source,
       count(*) FILTER (state = 1) AS previous_count, coalesce(sum(revenue) FILTER (state = 1), 0) AS previous_revenue,
       count(*) FILTER (state = 2) AS event_count, coalesce(sum(revenue) FILTER (state = 2), 0) AS total_revenue
FROM states GROUP BY 1, 2
"""
