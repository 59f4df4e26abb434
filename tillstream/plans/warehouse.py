"""Deduplication, auditing and reconciliation for a warehouse where each export appends a full store snapshot."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    try_subtract,
    when,
)

from tillstream.functions.clock import MINUTE, period_index
from tillstream.functions.numbers import (
    is_finite,
    null_to_zero,
    equal_to_the_cent,
    round_to_cents,
)
from tillstream.operators.ordered import (
    MIN,
    NEAREST_NON_NULL,
    SUM,
    OrderedGroups,
    agg_preceding,
    agg_following,
    agg_cumulative,
)
from tillstream.operators.ranking import get_latest_per_key
from tillstream.operators.skew import deduplicate_hot_rows, size_aware_lookup_join
from tillstream.operators.spans import Sessionizer
from tillstream.schema import EVENT_FIELDS, EVENT_VALUE_FIELDS
from tillstream.sources import scratch
from tillstream.sources.datasets import (
    STORED_EVENTS,
    STORED_EVENTS_SQL,
    STORED_METRICS,
    WAREHOUSE_EVENTS,
    WAREHOUSE_EVENTS_SQL,
    WAREHOUSE_METRICS,
    load,
)
from tillstream.sources.scratch import materialize
from tillstream.sources.tables import KeyedTable, TableSpec

LATEST_EVENTS = TableSpec(
    "latest_events",
    {**WAREHOUSE_EVENTS.columns, "first_loaded_at": "timestamp", "loads": "bigint"},
    key=["event_id"],
)
MERGED_EVENTS = TableSpec("merged_events", WAREHOUSE_EVENTS.columns, key=["event_id"])


def get_latest_events(exported: DataFrame) -> DataFrame:
    """Return each event's latest exported row, with its first load time and load count. Duplicates count once."""
    by_event = exported.distinct().groupBy("event_id")
    return by_event.agg(
        F.max(struct("loaded_at", *EVENT_VALUE_FIELDS)).alias("newest"),
        F.min("loaded_at").alias("first_loaded_at"),
        count("*").alias("loads"),
    ).select("event_id", "newest.*", "first_loaded_at", "loads")


def merge_events(events: DataFrame, target: KeyedTable) -> DataFrame:
    """Upsert the store's events into a warehouse table by `event_id`, and return the rows that differed.

    Inserted and updated rows get a new load time. Orphans (rows found only in the target) are reported and kept.
    """
    source_df = events.select("event_id", struct(*EVENT_VALUE_FIELDS).alias("offered"))
    target_df = target.read().select(
        "event_id",
        struct(*EVENT_VALUE_FIELDS).alias("held"),
        col("loaded_at").alias("previous_loaded_at"),
    )
    action = (
        when(col("held").isNull(), "insert")
        .when(col("offered").isNull(), "orphan")
        .otherwise("update")
    )
    differences = materialize(
        source_df.join(target_df, "event_id", "full")
        .where(~col("offered").eqNullSafe(col("held")))
        .withColumn("shown", coalesce("offered", "held"))
        .select("event_id", "shown.*", action.alias("action"), "previous_loaded_at")
    )
    upserts = differences.where(col("action") != "orphan")
    target.upsert(
        upserts.select(*EVENT_FIELDS, lit(datetime.now(UTC)).alias("loaded_at"))
    )
    return differences


def summarize_export_runs(exported: DataFrame, pause: timedelta) -> DataFrame:
    """Sessionize load times into export runs, and count each run's rows, distinct events and new events.

    A gap longer than `pause` starts a new run. Runs are detected and numbered on data pre-aggregated to one row
    per `pause`-sized time bucket, never on the raw rows.
    """
    sessionizer = Sessionizer([], pause, {"loaded_rows": F.sum})
    with_row_count = exported.withColumn("loaded_rows", lit(1))
    fragments = materialize(
        sessionizer.assign(sessionizer.fragments(with_row_count, "loaded_at"))
    )
    bucket_to_run = fragments.select(
        period_index("span_start", pause), "merged_start"
    ).toDF("stretch", "run")
    bucketed = exported.select(
        "event_id", period_index("loaded_at", pause).alias("stretch")
    )
    event_runs = materialize(
        size_aware_lookup_join(bucketed, bucket_to_run, ["stretch"])
        .drop("stretch")
        .distinct()
    )

    distinct_counts = event_runs.groupBy("run").agg(count("*").alias("distinct_events"))
    new_event_counts = (
        event_runs.groupBy("event_id")
        .agg(F.min("run").alias("run"))
        .groupBy("run")
        .count()
    )
    runs = (
        sessionizer.merge(fragments)
        .withColumnRenamed("span_start", "run")
        .join(distinct_counts, "run")
    )
    return runs.join(new_event_counts, "run", "left").select(
        row_number().over(Window.orderBy("run")).cast("bigint").alias("run_no"),
        col("run").alias("began_at"),
        col("span_end").alias("ended_at"),
        "loaded_rows",
        "distinct_events",
        null_to_zero("count").alias("new_events"),
    )


def event_versions(exported: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per change to an event, valid until its next change.

    Duplicates sort next to each other, so comparing with the previous row drops them without an extra shuffle.
    """
    # Adding zero normalizes -0.0 to 0.0, so it doesn't matter which of two equal rows starts a version.
    snapshots = deduplicate_hot_rows(exported, ["event_id", "loaded_at"]).withColumn(
        "price", col("price") + 0
    )
    # Build the struct first: inside the window expression, it would be shuffled along with its input columns.
    snapshots = snapshots.select(
        "event_id", "loaded_at", struct(*EVENT_VALUE_FIELDS).alias("held")
    )
    # Hot keys are split by load time only, so computing the split points doesn't need to read the value columns.
    load_times = snapshots.withColumn(
        "held", lit(None).cast(dict(snapshots.dtypes)["held"])
    )
    versions = (
        OrderedGroups.of(
            snapshots, ["event_id"], ["loaded_at", "held"], like=load_times
        )
        .annotate(previous=agg_preceding(NEAREST_NON_NULL, col("held")))
        .where(~col("previous").eqNullSafe(col("held")))
        .annotate(
            version_no=agg_cumulative(SUM, lit(1)),
            valid_to=agg_following(MIN, col("loaded_at")),
        )
    )
    valid_from = col("loaded_at").alias("valid_from")
    return versions.rows.select(
        "event_id", "version_no", "held.*", valid_from, "valid_to"
    )


def compute_snapshot_growth(exported: DataFrame) -> DataFrame:
    """Compute deltas between each source's consecutive snapshots, treating a lower count as a reset to zero."""
    snapshots = OrderedGroups.of(
        exported.distinct(), ["source"], ["loaded_at"], like=exported
    ).annotate(
        previous=agg_preceding(NEAREST_NON_NULL, struct("event_count", "total_revenue"))
    )
    is_reset = coalesce(col("event_count") < col("previous.event_count"), lit(False))
    baseline = when(~is_reset, col("previous"))
    revenue_added = col("total_revenue") - null_to_zero(baseline["total_revenue"])
    return snapshots.rows.select(
        "source",
        "loaded_at",
        "event_count",
        "total_revenue",
        is_reset.alias("restarted"),
        try_subtract("event_count", null_to_zero(baseline["event_count"])).alias(
            "events_added"
        ),
        when(is_finite(revenue_added), round_to_cents(revenue_added)).alias(
            "revenue_added"
        ),
    )


def compare_last_export(totals: DataFrame, exported: DataFrame) -> DataFrame:
    """Reconcile stored totals with the latest exported totals, for every source in the store or the warehouse.

    The status is the first that applies: never_exported, left_store, behind (the store's count is higher), ahead (the
    store's count is lower), revenue_differs (by a cent or more) or current. As in an export, null totals count as 0.
    """
    stored = totals.select(
        "source",
        *(null_to_zero(name).alias(name) for name in ("event_count", "total_revenue")),
    )
    latest_export = get_latest_per_key(
        exported, ["source"], ["loaded_at"]
    ).withColumnsRenamed(
        {"event_count": "exported_count", "total_revenue": "exported_revenue"}
    )
    stored_count = col("event_count")
    exported_count = col("exported_count")
    stored_revenue = col("total_revenue")
    exported_revenue = col("exported_revenue")
    status = (
        when(exported_count.isNull(), "never_exported")
        .when(stored_count.isNull(), "left_store")
        .when(stored_count > exported_count, "behind")
        .when(stored_count < exported_count, "ahead")
        .when(
            (stored_revenue == exported_revenue)
            | equal_to_the_cent(stored_revenue, exported_revenue),
            "current",
        )
        .otherwise("revenue_differs")
    )
    return stored.join(latest_export, "source", "full").withColumn("status", status)


def warehouse_latest_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `latest_events` reporting table with the latest exported row for each event."""
    table = KeyedTable(
        spark, output_dir or scratch.create_scratch_folder(spark), LATEST_EVENTS
    )
    table.replace(get_latest_events(load(spark, data_dir, WAREHOUSE_EVENTS)))
    return table.read()


def warehouse_merge_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an idempotent export: merge the store into the `merged_events` table and return the differences.

    On the first run, the table is initialized with the latest appended row for each event.
    """
    target = KeyedTable(
        spark, output_dir or scratch.create_scratch_folder(spark), MERGED_EVENTS
    )
    if target.is_new():
        target.replace(
            get_latest_per_key(
                load(spark, data_dir, WAREHOUSE_EVENTS), ["event_id"], ["loaded_at"]
            )
        )
    return merge_events(load(spark, data_dir, STORED_EVENTS), target)


def warehouse_load_audit(
    spark: SparkSession, data_dir: str, pause: timedelta = 30 * MINUTE
) -> DataFrame:
    """Reconstruct export runs from per-row load times, and report how much of each was new or reloaded."""
    return summarize_export_runs(load(spark, data_dir, WAREHOUSE_EVENTS), pause)


def warehouse_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the stored events' change history from the exports, with each version's validity interval."""
    return event_versions(load(spark, data_dir, WAREHOUSE_EVENTS))


def metrics_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert exported running totals to deltas between exports, accounting for counter resets."""
    return compute_snapshot_growth(load(spark, data_dir, WAREHOUSE_METRICS))


def warehouse_totals_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check warehouse freshness by comparing each source's stored totals with its latest export."""
    return compare_last_export(
        load(spark, data_dir, STORED_METRICS), load(spark, data_dir, WAREHOUSE_METRICS)
    )


LATEST_EVENTS_SQL = f"""
SELECT *, min(loaded_at) OVER (PARTITION BY event_id) AS first_loaded_at,
       count(DISTINCT loaded_at) OVER (PARTITION BY event_id) AS loads
FROM ({WAREHOUSE_EVENTS_SQL}) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
"""

MERGE_DIFFERENCES_SQL = f"""
WITH held AS ({LATEST_EVENTS_SQL}), offered AS ({STORED_EVENTS_SQL}), differing AS (
    SELECT * FROM offered EXCEPT SELECT * EXCLUDE (loaded_at, first_loaded_at, loads) FROM held
)
SELECT d.*, if(h.event_id IS NULL, 'insert', 'update') AS action, h.loaded_at AS previous_loaded_at
FROM differing d LEFT JOIN held h ON d.event_id = h.event_id
UNION ALL
SELECT * EXCLUDE (loaded_at, first_loaded_at, loads), 'orphan', loaded_at FROM held ANTI JOIN offered USING (event_id)
"""

EXPORT_RUNS_SQL = f"""
WITH flagged AS (
    SELECT *, loaded_at > lag(loaded_at) OVER (ORDER BY loaded_at) + INTERVAL 30 MINUTE AS opens
    FROM ({WAREHOUSE_EVENTS_SQL})
), numbered AS (
    SELECT *, 1 + count(*) FILTER (opens) OVER (ORDER BY loaded_at) AS run_no,
           loaded_at = min(loaded_at) OVER (PARTITION BY event_id) AS is_debut
    FROM flagged
)
SELECT run_no, min(loaded_at) AS began_at, max(loaded_at) AS ended_at, count(*) AS loaded_rows,
       count(DISTINCT event_id) AS distinct_events, count(DISTINCT event_id) FILTER (is_debut) AS new_events
FROM numbered GROUP BY run_no
"""

EVENT_VERSIONS_SQL = f"""
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT *, row(user_id, event_type, product_id, price, event_time, source) AS held
                   FROM ({WAREHOUSE_EVENTS_SQL}))
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY event_id ORDER BY loaded_at)
)
SELECT event_id, row_number() OVER along AS version_no, user_id, event_type, product_id, price, event_time, source,
       loaded_at AS valid_from, lead(loaded_at) OVER along AS valid_to
FROM changes WINDOW along AS (PARTITION BY event_id ORDER BY loaded_at)
"""

SNAPSHOT_CHANGES_SQL = """
WITH compared AS (
    SELECT *, coalesce(event_count < lag(event_count) OVER along, false) AS restarted,
           lag(event_count, 1, 0) OVER along AS count_before, lag(total_revenue, 1, 0) OVER along AS revenue_before
    FROM (SELECT DISTINCT * FROM warehouse_metrics) WINDOW along AS (PARTITION BY source ORDER BY loaded_at)
), grown AS (SELECT *, total_revenue - if(restarted, 0, revenue_before) AS growth FROM compared)
SELECT source, make_timestamp(epoch_us(loaded_at)) AS loaded_at, event_count, total_revenue, restarted,
       event_count - if(restarted, 0, count_before) AS events_added,
       if(isfinite(growth), round(growth, 2), NULL) AS revenue_added
FROM grown
"""

TOTALS_LAG_SQL = """
WITH held AS (
    SELECT source, coalesce(event_count, 0) AS event_count, coalesce(total_revenue, 0) AS total_revenue
    FROM stored_metrics
), sent AS (
    SELECT source, arg_max(event_count, loaded_at) AS exported_count,
           arg_max(total_revenue, loaded_at) AS exported_revenue, make_timestamp(epoch_us(max(loaded_at))) AS loaded_at
    FROM warehouse_metrics GROUP BY source
)
SELECT source, event_count, total_revenue, exported_count, exported_revenue, loaded_at,
       CASE WHEN sent.source IS NULL THEN 'never_exported' WHEN held.source IS NULL THEN 'left_store'
            WHEN event_count > exported_count THEN 'behind' WHEN event_count < exported_count THEN 'ahead'
            WHEN round_even(total_revenue, 2) = round_even(exported_revenue, 2) THEN 'current'
            ELSE 'revenue_differs' END AS status
FROM held FULL JOIN sent USING (source)
"""
