"""Readers for text files where line order matters: job logs and handwritten JSON Lines events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_extract


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as `line_id`, `file_path` and `text`. IDs are unique and increase within each file, with gaps.

    Spark plans a file's splits in order, so assigning the IDs requires no shuffle.
    """
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        "_metadata.file_path",
        col("value").alias("text"),
    )


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read log lines from the `SITE/JOB.log` files under `log_dir`, extracting the site and job from each path."""
    site, job = (
        regexp_extract("file_path", r"([^/]+)/([^/]+)\.log$", group) for group in (1, 2)
    )
    lines = read_lines(spark, f"{log_dir}/*/*.log")
    return lines.select(
        "line_id", site.alias("site"), job.alias("job"), col("text").alias("log_text")
    )
