"""Archive the topic's raw messages so replays, repairs and audits remain possible beyond its retention period.

The archive is itself a folder topic: pass its path as `--topic` to any other job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, crc32, length
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import utc_day
from tillstream.functions.numbers import null_to_zero
from tillstream.sources.topics import DAY_COLUMN, EARLIEST, FolderTopic
from tillstream.streaming.deployment import Deployment


def get_archive_topic(deployment: Deployment) -> FolderTopic:
    return FolderTopic(f"{deployment.data_dir}/archive")


def start_archive(deployment: Deployment) -> StreamingQuery:
    """Start the job that archives all messages unchanged from the earliest offset, partitioned by UTC arrival day."""
    job = deployment.job("archive", start=EARLIEST)
    messages_with_day = job.messages.withColumn(DAY_COLUMN, utc_day("arrived_at"))
    return job.start_files(
        messages_with_day, get_archive_topic(deployment).path, DAY_COLUMN
    )


def read_inventory(deployment: Deployment) -> DataFrame:
    """Return archive counts, offsets and checksums per day and topic partition, for reconciliation with the broker."""
    archived = get_archive_topic(deployment).read_by_day(deployment.spark)
    return archived.groupBy(DAY_COLUMN, "partition_no").agg(
        count("*").alias("messages"),
        count("msg_key").alias("keyed_messages"),
        count_if(col("payload").isNull()).alias("null_payloads"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        null_to_zero(F.sum(length("payload"))).alias("payload_bytes"),
        null_to_zero(F.sum(crc32("payload"))).alias("payload_checksum"),
    )


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty archive and summarize its contents per day and topic partition."""
    deployment = Deployment.over_dump(spark, data_dir)
    deployment.run(start_archive)
    return read_inventory(deployment)
