"""Job outage detection from logs: failure incidents, recovery and hourly liveness checks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillstream.functions.clock import (
    HOUR,
    period_index,
    period_start,
    seconds_between,
    shift_timestamp,
)
from tillstream.logs import get_job_logger
from tillstream.operators.ordered import (
    MAX,
    OrderedGroups,
    agg_preceding,
    agg_cumulative,
)
from tillstream.plans.job_logs import (
    FAILED,
    FILE,
    PARSED_LINES_SQL,
    STARTED,
    WROTE,
    parse_entries,
)
from tillstream.sources.datasets import JOB_LOG_LINES, STORE_SNAPSHOT_TIME, load
from tillstream.sources.scratch import materialize

OTHER_JOB = {"events": "metrics", "metrics": "events"}
ALIVE = "alive"
MAX_LOGGED_JOBS = 20
_HOURS_PER_STRIDE = 1000

log = get_job_logger("liveness")


def find_failure_incidents(lines: DataFrame) -> DataFrame:
    """Return one row per incident, which runs from a failure to the next written batch or the end of the log file."""
    kind, line_id = F.col("kind"), F.col("line_id")
    entries = OrderedGroups.of(
        parse_entries(lines).where(kind.isin(STARTED, FAILED, WROTE)),
        FILE,
        ["line_id"],
        lines,
    )
    annotated = entries.annotate(
        last_failure=agg_cumulative(MAX, when(kind == FAILED, line_id)),
        last_success=agg_preceding(MAX, when(kind == WROTE, line_id)),
    )
    is_down = coalesce(
        F.col("last_failure") > F.col("last_success"), F.col("last_failure").isNotNull()
    )
    incidents = (
        annotated.rows.where(is_down)
        .groupBy(*FILE, "last_success")
        .agg(
            F.min(
                struct(
                    "line_id",
                    "batch_no",
                    F.col("logged_at").alias("failed_at"),
                    "cause",
                )
            ).alias("first"),
            count_if(kind == FAILED).alias("failures"),
            count_if(kind == STARTED).alias("restarts"),
            F.max(when(kind == WROTE, F.col("logged_at"))).alias("recovered_at"),
            F.max(when(kind == WROTE, F.col("batch_no"))).alias("resumed_batch"),
        )
    )
    return incidents.select(
        "first.line_id",
        *FILE,
        "first.batch_no",
        "first.failed_at",
        "first.cause",
        "failures",
        "restarts",
        "recovered_at",
        "resumed_batch",
        seconds_between("first.failed_at", "recovered_at").alias("down_seconds"),
    )


def compute_hourly_liveness(
    lines: DataFrame, until: datetime, allowed_silence: timedelta
) -> DataFrame:
    """Return the status of each site's events and metrics jobs on the hour, from the site's first entry to `until`.

    Entries are pre-aggregated by site and hour, so each window partition holds at most one row per hour.
    """
    first_check = period_index(
        shift_timestamp("logged_at", HOUR - timedelta.resolution), HOUR
    ).alias("hour")
    last_check = period_index(lit(until), HOUR)
    activity_cols = {}
    for job in OTHER_JOB:
        matches_job = F.col("job") == job
        activity_cols[f"{job}_entry"] = when(
            matches_job, struct("logged_at", "line_id", "kind")
        )
        activity_cols[f"{job}_wrote_at"] = when(
            matches_job & (F.col("kind") == WROTE), F.col("logged_at")
        )
    entries = parse_entries(lines.where(F.col("job").isin(*OTHER_JOB))).where(
        first_check <= last_check
    )
    hourly = entries.groupBy("site", first_check).agg(
        *(F.max(col).alias(name) for name, col in activity_cols.items())
    )

    site_window = Window.partitionBy("site").orderBy("hour")
    last_hour = coalesce(lead("hour").over(site_window) - 1, last_check)
    latest = hourly.withColumns(
        {
            "last": last_hour,
            **{name: F.max(name).over(site_window) for name in activity_cols},
        }
    )
    # Forward-fill missing hours in fixed-size strides, so that a bad timestamp cannot produce a huge array.
    strides = latest.withColumn(
        "hour", explode(sequence("hour", "last", lit(_HOURS_PER_STRIDE)))
    )
    hours = sequence("hour", least(F.col("hour") + _HOURS_PER_STRIDE - 1, "last"))
    checks = strides.withColumn("hour", explode(hours)).withColumn(
        "checked_at", period_start(F.col("hour"), HOUR)
    )
    statuses = inline(
        array(*(_job_status_struct(job, allowed_silence) for job in OTHER_JOB))
    )
    return checks.select("site", "checked_at", statuses).select(
        *FILE, "checked_at", "last_entry_at", "status"
    )


def _job_status_struct(job: str, allowed_silence: timedelta) -> Column:
    entry = F.col(f"{job}_entry")
    deadline = shift_timestamp(entry.logged_at, allowed_silence)
    status = (
        when(entry.isNull(), "not_started")
        .when(entry.kind == FAILED, "failed")
        .when(F.col("checked_at") <= deadline, ALIVE)
        .when(F.col(f"{OTHER_JOB[job]}_wrote_at") > deadline, "stopped")
        .otherwise("silent")
    )
    return struct(
        lit(job).alias("job"),
        entry.logged_at.alias("last_entry_at"),
        status.alias("status"),
    )


def job_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged batch failures into incidents, with cause, failure and restart counts, and time to recovery."""
    return find_failure_incidents(load(spark, data_dir, JOB_LOG_LINES))


def job_liveness(
    spark: SparkSession,
    data_dir: str,
    until: datetime = STORE_SNAPSHOT_TIME,
    allowed_silence: timedelta = HOUR,
) -> DataFrame:
    """Report hourly liveness per job, and log a warning for jobs that are not alive at the last check."""
    checks = materialize(
        compute_hourly_liveness(
            load(spark, data_dir, JOB_LOG_LINES), until, allowed_silence
        )
    )
    down_jobs = checks.where(
        (F.col("checked_at") > until - HOUR) & (F.col("status") != ALIVE)
    )
    if details := [
        f"{row.site}/{row.job} is {row.status}"
        for row in down_jobs.orderBy(*FILE).take(MAX_LOGGED_JOBS)
    ]:
        log.warning(
            "%d jobs are not alive at the last check: %s",
            down_jobs.count(),
            ", ".join(details),
        )
    return checks


FAILURE_INCIDENTS_SQL = f"""
WITH entries AS (
    SELECT *, count(*) FILTER (kind = 'wrote') OVER (PARTITION BY site, job ORDER BY line_id DESC) AS stretch
    FROM ({PARSED_LINES_SQL}) JOIN job_log_lines USING (line_id, site, job) WHERE logged_at IS NOT NULL
), down AS (
    SELECT * FROM entries
    QUALIFY line_id >= min(line_id) FILTER (kind = 'failed') OVER (PARTITION BY site, job, stretch)
)
SELECT min(line_id) AS line_id, site, job, arg_min(batch_no, line_id) AS batch_no,
       arg_min(logged_at, line_id) AS failed_at,
       regexp_extract(arg_min(log_text, line_id), '(?s)^(?:[^ ]+ ){{6}}failed: (.*)', 1) AS cause,
       count(*) FILTER (kind = 'failed') AS failures, count(*) FILTER (kind = 'started') AS restarts,
       max(logged_at) FILTER (kind = 'wrote') AS recovered_at, max(batch_no) FILTER (kind = 'wrote') AS resumed_batch,
       (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS down_seconds
FROM down GROUP BY site, job, stretch
"""

JOB_LIVENESS_SQL = f"""
WITH entries AS (
    SELECT * FROM ({PARSED_LINES_SQL}) WHERE logged_at IS NOT NULL AND job IN ('events', 'metrics')
), hours AS (
    SELECT site, unnest(generate_series(date_trunc('hour', min(logged_at) + INTERVAL 3599999 MILLISECOND),
                                        TIMESTAMP '2025-03-03', INTERVAL 1 HOUR)) AS checked_at
    FROM entries GROUP BY site
), checks AS (SELECT *, unnest(['events', 'metrics']) AS job, unnest(['metrics', 'events']) AS other FROM hours),
moments AS (SELECT site, job, logged_at, arg_max(kind, line_id) AS kind FROM entries GROUP BY ALL)
SELECT c.site, c.job, checked_at, m.logged_at AS last_entry_at,
       CASE WHEN m.logged_at IS NULL THEN 'not_started' WHEN m.kind = 'failed' THEN 'failed'
            WHEN checked_at <= m.logged_at + INTERVAL 1 HOUR THEN 'alive'
            WHEN w.logged_at > m.logged_at + INTERVAL 1 HOUR THEN 'stopped' ELSE 'silent' END AS status
FROM checks c ASOF LEFT JOIN moments m ON m.site = c.site AND m.job = c.job AND checked_at >= m.logged_at
ASOF LEFT JOIN (SELECT * FROM entries WHERE kind = 'wrote') w
  ON w.site = c.site AND w.job = c.other AND checked_at >= w.logged_at
"""
