"""Job monitoring based on log files.

An entry is a line `YYYY-MM-DD HH:MM:SS,mmm LEVEL logger message` with a valid UTC timestamp; other lines are
detail lines of the preceding entry, such as stack traces. Each file covers one site and job, ordered by `line_id`.
There are few files and each can be huge, so all per-file window aggregations use `OrderedGroups`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    min_by,
    split,
    struct,
    translate,
    when,
)

from tillstream.functions.clock import HOUR, period_index, period_start, seconds_between
from tillstream.functions.numbers import null_to_zero, sum_if
from tillstream.operators.ordered import (
    MAX,
    NEAREST_NON_NULL,
    SUM,
    WindowAggregate,
    OrderedGroups,
    agg_preceding,
    agg_cumulative,
)
from tillstream.sources.datasets import JOB_LOG_LINES, load
from tillstream.sources.scratch import materialize

FILE = ("site", "job")
STARTED = "started"
WROTE = "wrote"
REJECTED = "rejected"
FAILED = "failed"
OTHER = "other"

_ENTRY_PREFIX_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} [A-Z]++ [^ ]++ "
_MESSAGE_PATTERNS = {
    WROTE: r"\Abatch \d{1,18} wrote \d{1,18} rows\z",
    REJECTED: r"\Abatch \d{1,18} rejected \d{1,18} rows\z",
    FAILED: r"\Abatch \d{1,18} failed: ",
    STARTED: r"\Ajob started\z",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines into logged_at, log_level, kind, batch_no, row_count and cause.

    `logged_at` is null for lines that are not entries.
    """
    text = col("log_text")
    day, time, level, _, message = (get("parts", index) for index in range(5))
    split_lines = lines.withColumn(
        "parts", when(text.rlike(_ENTRY_PREFIX_PATTERN), split(text, " ", 5))
    )
    kind = coalesce(
        *(
            when(message.rlike(regex), name)
            for name, regex in _MESSAGE_PATTERNS.items()
        ),
        lit(OTHER),
    )
    entry = struct(
        concat(day, lit("T"), translate(time, ",", "."), lit("Z"))
        .try_cast("timestamp")
        .alias("logged_at"),
        level.alias("log_level"),
        kind.alias("kind"),
        split(message, " ", 5).alias("words"),
    )
    # Use a generator (`inline`) so the regexes are evaluated once, regardless of how many filters follow.
    return split_lines.select("line_id", *FILE, inline(array(entry))).select(
        "line_id",
        *FILE,
        "logged_at",
        "log_level",
        "kind",
        when(
            _is_kind(WROTE, REJECTED, FAILED), get("words", 1).try_cast("bigint")
        ).alias("batch_no"),
        when(_is_kind(WROTE, REJECTED), get("words", 3).try_cast("bigint")).alias(
            "row_count"
        ),
        when(_is_kind(FAILED), array_join(F.slice("words", 4, 2), " ")).alias("cause"),
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse log lines and keep only the entries, dropping detail lines."""
    return parse_lines(lines).where(col("logged_at").isNotNull())


def _is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def _sum_row_counts(condition: Column) -> Column:
    """Sum `row_count` over matching rows as a decimal, since 18-digit counts can overflow a bigint sum."""
    return sum_if(condition, col("row_count").cast("decimal(20, 0)"))


def _annotate_per_file(
    df: DataFrame, lines: DataFrame, **aggregates: WindowAggregate
) -> DataFrame:
    return (
        OrderedGroups.of(df, FILE, ["line_id"], like=lines).annotate(**aggregates).rows
    )


def count_entry_detail_lines(lines: DataFrame) -> DataFrame:
    """Return log entries with `detail_lines`, the number of lines between each entry and the next in its file."""
    entry_id = when(col("logged_at").isNotNull(), col("line_id")).alias("entry_id")
    parsed = materialize(parse_lines(lines).drop("cause"))
    line_keys = parsed.select(*FILE, "line_id", entry_id)
    detail_counts = (
        _annotate_per_file(
            line_keys, line_keys, owner=agg_cumulative(MAX, col("entry_id"))
        )
        .where(col("entry_id").isNull())
        .groupBy(col("owner").alias("line_id"), *FILE)
        .agg(count("*").alias("detail_lines"))
    )
    entries = parsed.where(col("logged_at").isNotNull())
    return entries.join(detail_counts, ["line_id", *FILE], "left").fillna(
        {"detail_lines": 0}
    )


def compare_written_batches(lines: DataFrame) -> DataFrame:
    """Compare each written batch with the previous one in the same log file."""
    batches = parse_entries(lines).where(_is_kind(WROTE))
    previous_batch = agg_preceding(
        NEAREST_NON_NULL, struct("batch_no", "row_count", "logged_at")
    )
    return _annotate_per_file(batches, lines, previous=previous_batch).select(
        "line_id",
        *FILE,
        "batch_no",
        "row_count",
        (col("row_count") - col("previous.row_count")).alias("row_change"),
        seconds_between("previous.logged_at", "logged_at").alias("seconds_since"),
        col("batch_no").eqNullSafe(col("previous.batch_no")).alias("redone"),
    )


def summarize_job_runs(lines: DataFrame) -> DataFrame:
    """Aggregate log entries into one row per job run, from one job start to the next."""
    entries = _annotate_per_file(
        parse_entries(lines),
        lines,
        run_no=agg_cumulative(SUM, when(_is_kind(STARTED), 1)),
        highest_batch_before=agg_preceding(MAX, col("batch_no")),
    )
    first_batch = min_by("batch_no", when(col("batch_no").isNotNull(), col("line_id")))
    has_prior_progress = null_to_zero(min_by("highest_batch_before", "line_id")) > 0
    return (
        entries.where(col("run_no").isNotNull())
        .groupBy(*FILE, "run_no")
        .agg(
            min_by("logged_at", "line_id").alias("started_at"),
            max_by("logged_at", "line_id").alias("last_entry_at"),
            count_if(_is_kind(WROTE)).alias("batches"),
            count_if(_is_kind(FAILED)).alias("failures"),
            _sum_row_counts(_is_kind(WROTE)).try_cast("bigint").alias("rows_written"),
            _sum_row_counts(_is_kind(REJECTED))
            .try_cast("bigint")
            .alias("rows_rejected"),
            first_batch.alias("first_batch"),
            (first_batch.eqNullSafe(0) & has_prior_progress).alias("was_reset"),
        )
    )


def compute_hourly_alerts(
    lines: DataFrame, min_failures: int, max_invalid_percent: int
) -> DataFrame:
    """Return one row per site, hour and triggered alert, with the associated row or failure count.

    The metrics job is stalled if events were written in an hour but no metrics were written in that hour or the next.
    """
    is_events_job = col("job") == "events"
    is_metrics_job = col("job") == "metrics"
    hourly_stats = (
        parse_entries(lines)
        .groupBy("site", period_index("logged_at", HOUR).alias("hour"))
        .agg(
            _sum_row_counts(is_events_job & _is_kind(WROTE)).alias("written"),
            _sum_row_counts(is_events_job & _is_kind(REJECTED)).alias("rejected"),
            count_if(_is_kind(FAILED)).alias("failures"),
            bool_or(is_metrics_job & _is_kind(WROTE)).alias("totals_moved"),
        )
    )
    written = col("written")
    rejected = col("rejected")
    failures = col("failures")
    this_hour_and_next = Window.partitionBy("site").orderBy("hour").rangeBetween(0, 1)
    alerts = {
        "metrics_stalled": when(
            (written > 0) & ~F.max("totals_moved").over(this_hour_and_next), written
        ),
        "repeated_failures": when(failures >= min_failures, failures),
        "many_invalid": when(
            100 * rejected > max_invalid_percent * (rejected + written), rejected
        ),
    }
    return (
        hourly_stats.withColumns(
            {"hour_start": period_start(col("hour"), HOUR), **alerts}
        )
        .unpivot(["site", "hour_start"], list(alerts), "alert", "amount")
        .where(col("amount").isNotNull())
        .withColumn("amount", col("amount").try_cast("bigint"))
    )


def parse_job_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log files into a typed table of entries, each with its detail line count."""
    return count_entry_detail_lines(load(spark, data_dir, JOB_LOG_LINES))


def batch_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows written and time between batches from the logs, flagging reprocessed batches."""
    return compare_written_batches(load(spark, data_dir, JOB_LOG_LINES))


def job_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the logs by job run to identify crashes, restart loops and runs that started without a checkpoint."""
    return summarize_job_runs(load(spark, data_dir, JOB_LOG_LINES))


def job_alerts(
    spark: SparkSession,
    data_dir: str,
    min_failures: int = 2,
    max_invalid_percent: int = 20,
) -> DataFrame:
    """Report alerts per site and hour for stalled metrics, repeated failures and a high invalid row rate."""
    return compute_hourly_alerts(
        load(spark, data_dir, JOB_LOG_LINES), min_failures, max_invalid_percent
    )


PARSED_LINES_SQL = r"""
WITH split AS (
    SELECT line_id, site, job,
           regexp_extract(log_text, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([A-Z]+) [^ ]+ (.*)$',
                          ['time', 'level', 'message']) AS part
    FROM job_log_lines
)
SELECT line_id, site, job, try_strptime(part.time, '%Y-%m-%d %H:%M:%S,%g') AS logged_at, part.level AS log_level,
       CASE WHEN part.message = 'job started' THEN 'started'
            WHEN regexp_full_match(part.message, 'batch \d{1,18} wrote \d{1,18} rows') THEN 'wrote'
            WHEN regexp_full_match(part.message, 'batch \d{1,18} rejected \d{1,18} rows') THEN 'rejected'
            WHEN regexp_matches(part.message, '^batch \d{1,18} failed: ') THEN 'failed' ELSE 'other' END AS kind,
       if(kind IN ('wrote', 'rejected', 'failed'), TRY_CAST(split_part(part.message, ' ', 2) AS BIGINT), NULL)
           AS batch_no,
       if(kind IN ('wrote', 'rejected'), TRY_CAST(split_part(part.message, ' ', 4) AS BIGINT), NULL) AS row_count
FROM split
"""

LOG_ENTRIES_SQL = f"""
WITH owned AS (
    SELECT *, count(logged_at) OVER (PARTITION BY site, job ORDER BY line_id) AS entry_no FROM ({PARSED_LINES_SQL})
)
SELECT * EXCLUDE (entry_no), count(*) OVER (PARTITION BY site, job, entry_no) - 1 AS detail_lines
FROM owned QUALIFY logged_at IS NOT NULL
"""

BATCH_VOLUME_TREND_SQL = f"""
SELECT line_id, site, job, batch_no, row_count, row_count - lag(row_count) OVER along AS row_change,
       (epoch_us(logged_at) - epoch_us(lag(logged_at) OVER along)) / 1e6 AS seconds_since,
       batch_no IS NOT DISTINCT FROM lag(batch_no) OVER along AS redone
FROM ({PARSED_LINES_SQL}) WHERE logged_at IS NOT NULL AND kind = 'wrote'
WINDOW along AS (PARTITION BY site, job ORDER BY line_id)
"""

JOB_RUNS_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (kind = 'started') OVER along AS run_no, max(batch_no) OVER along AS highest_batch
    FROM ({PARSED_LINES_SQL}) WHERE logged_at IS NOT NULL WINDOW along AS (PARTITION BY site, job ORDER BY line_id)
)
SELECT site, job, run_no, arg_min(logged_at, line_id) AS started_at, arg_max(logged_at, line_id) AS last_entry_at,
       count(*) FILTER (kind = 'wrote') AS batches, count(*) FILTER (kind = 'failed') AS failures,
       TRY_CAST(coalesce(sum(row_count) FILTER (kind = 'wrote'), 0) AS BIGINT) AS rows_written,
       TRY_CAST(coalesce(sum(row_count) FILTER (kind = 'rejected'), 0) AS BIGINT) AS rows_rejected,
       arg_min(batch_no, line_id) AS first_batch,
       coalesce(first_batch = 0 AND max(highest_batch) FILTER (kind = 'started') > 0, false) AS was_reset
FROM numbered WHERE run_no > 0 GROUP BY site, job, run_no
"""

JOB_ALERTS_SQL = f"""
WITH hours AS (
    SELECT site, date_trunc('hour', logged_at) AS hour_start,
           coalesce(sum(row_count) FILTER (job = 'events' AND kind = 'wrote'), 0) AS written,
           coalesce(sum(row_count) FILTER (job = 'events' AND kind = 'rejected'), 0) AS rejected,
           count(*) FILTER (kind = 'failed') AS failures,
           count(*) FILTER (job = 'metrics' AND kind = 'wrote') AS metric_batches
    FROM ({PARSED_LINES_SQL}) WHERE logged_at IS NOT NULL GROUP BY 1, 2
)
SELECT site, hour_start, 'metrics_stalled' AS alert, TRY_CAST(written AS BIGINT) AS amount FROM hours h
WHERE written > 0 AND NOT EXISTS (SELECT 1 FROM hours m WHERE m.site = h.site AND m.metric_batches > 0
                                  AND m.hour_start IN (h.hour_start, h.hour_start + INTERVAL 1 HOUR))
UNION ALL SELECT site, hour_start, 'repeated_failures', failures FROM hours WHERE failures >= 2
UNION ALL SELECT site, hour_start, 'many_invalid', TRY_CAST(rejected AS BIGINT) FROM hours
WHERE 5 * rejected > rejected + written
"""
