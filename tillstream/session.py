"""SparkSession helpers. The library runs on any session it is given and leaves its configuration unchanged."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Unlike the default Parquet timestamp encoding, this one supports predicate pushdown, so filters can skip whole files.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for an entry point. Leave `master` unset when running under spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Lets streaming queries share generated code instead of each recompiling it.
            "spark.sql.artifact.isolation.enabled": "false",
            # Capturing the Python call site of every expression slows down the planning of each batch.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **TIMESTAMP_PUSHDOWN_CONF,
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE can't resize, such as those in stateful streaming.

    Uses the configured value, with the core count as an upper bound in local mode and a lower bound on a cluster.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return min(configured, cores) if is_local_mode(spark) else max(configured, cores)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
