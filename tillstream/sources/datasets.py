"""Specs and loaders for the input tables, which are resolved by name in a data folder.

A table is either plain Parquet at `NAME.parquet` (a file or a folder of files) or a table `NAME` written
by this library's jobs, so every batch job can run on either a dump or a live deployment. Logs can also be
read from raw files at `job_log_lines/SITE/JOB.log`.
"""

from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.text import read_time
from tillstream.schema import EVENT_FIELDS, TOTALS_FIELDS
from tillstream.sources import files
from tillstream.sources.tables import (
    AppendTable,
    KeyedTable,
    TableSpec,
    TableUnavailable,
)
from tillstream.sources.text_files import read_log_files

TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    {
        "partition_no": "bigint",
        "log_offset": "bigint",
        "arrived_at": "timestamp",
        "msg_key": "string",
        "payload": "binary",
    },
)
REPLAY_EVENTS = TableSpec(
    "replay_events", {"line_no": "bigint", **dict.fromkeys(EVENT_FIELDS, "string")}
)
STORED_EVENTS = TableSpec(
    "stored_events",
    {
        **dict.fromkeys(EVENT_FIELDS, "string"),
        "price": "double",
        "event_time": "timestamp",
    },
    key=["event_id"],
    precedence={
        "arrived_at": "timestamp",
        "partition_no": "bigint",
        "log_offset": "bigint",
    },
)
STORED_METRICS = TableSpec(
    "stored_metrics",
    {"source": "string", "event_count": "bigint", "total_revenue": "double"},
    key=["source"],
)
EXPECTED_TOTALS = TableSpec(
    "expected_totals",
    {"source": "string", "expected_events": "bigint", "expected_revenue": "double"},
    key=["source"],
)
METRICS_DUMP = TableSpec("metrics_dump", dict.fromkeys(TOTALS_FIELDS, "string"))
WAREHOUSE_EVENTS = TableSpec(
    "warehouse_events", {**STORED_EVENTS.columns, "loaded_at": "timestamp"}
)
WAREHOUSE_METRICS = TableSpec(
    "warehouse_metrics", {**STORED_METRICS.columns, "loaded_at": "timestamp"}
)
JOB_LOG_LINES = TableSpec(
    "job_log_lines",
    {"line_id": "bigint", "site": "string", "job": "string", "log_text": "string"},
)

# When the store's tables were dumped; the default as-of time for checks that need one.
STORE_SNAPSHOT_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def to_export_spec(spec: TableSpec) -> TableSpec:
    """Return the table's export spec, in which timestamps are ISO 8601 strings."""
    columns = {
        name: "string" if dtype == "timestamp" else dtype
        for name, dtype in spec.columns.items()
    }
    return TableSpec(spec.name, columns)


def cast_exported_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse exported timestamp strings back to the types declared in `spec`."""
    timestamp_columns = (
        name for name, dtype in spec.columns.items() if dtype == "timestamp"
    )
    return df.withColumns({name: read_time(col(name)) for name in timestamp_columns})


def get_dump_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir.rstrip('/')}/{spec.name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    return files.exists(spark, get_dump_path(data_dir, spec)) or files.exists(
        spark, f"{data_dir}/{spec.name}"
    )


def load(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Load the table with its declared schema."""
    if files.exists(spark, get_dump_path(data_dir, spec)):
        return spark.read.schema(spec.schema).parquet(get_dump_path(data_dir, spec))
    if not table_exists(spark, data_dir, spec):
        raise TableUnavailable(f"There is no table {spec.name} in {data_dir}.")
    if spec == JOB_LOG_LINES:
        return read_log_files(spark, f"{data_dir}/{spec.name}")
    if spec.key:
        return KeyedTable(spark, data_dir, spec).read()
    return cast_exported_rows(
        AppendTable(spark, data_dir, to_export_spec(spec)).read(), spec
    )


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TOPIC_MESSAGES)


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Load the table with the schema inferred from its Parquet dump, falling back to `load` if there is no dump."""
    if not files.exists(spark, get_dump_path(data_dir, spec)):
        return load(spark, data_dir, spec)
    try:
        return spark.read.parquet(get_dump_path(data_dir, spec))
    except (PySparkException, Py4JJavaError) as error:
        raise TableUnavailable(
            f"The table {spec.name} in {data_dir} can't be read as Parquet."
        ) from error


STORED_EVENTS_SQL = "SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM stored_events"

WAREHOUSE_EVENTS_SQL = """
SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(loaded_at)) AS loaded_at)
FROM warehouse_events
"""
