"""Write web pages to WARC archives and read archives as DataFrames.

Executors open the files directly through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm.batches import BATCH_BYTES, rebatch, text_or_empty
from tillstream.llm.warc import (
    MAX_RECORD_BYTES,
    encode_record,
    encode_headers,
    read_records,
    format_sha1_digest,
)
from tillstream.operators.skew import lookup_join
from tillstream.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
FILE_BUFFER_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each `page_id`, `url` and `html`, one file per partition, and return `path` and `n_records`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest id gets the response record and the others
    get revisit records. A file is visible only once complete, and a retried task overwrites its own file.

    Null html becomes an empty payload, a null url becomes `about:blank`, and characters not allowed in a header are
    percent-encoded. Every row produces a record, so duplicate response rows are all written. Null ids sort last.
    Empty input produces no files, and other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_id = uuid.uuid4()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in rebatch(batches) for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        task_context = TaskContext.get()
        path = f"{folder.rstrip('/')}/pages-{run_id.hex[:12]}-{task_context.partitionId():06d}.warc.gz"
        file_system, final_path = _locate(path)
        temp_path = f"{final_path}.{task_context.taskAttemptId()}.open"
        n_records = 0
        file_system.create_dir(final_path.rpartition("/")[0])
        with file_system.open_output_stream(
            temp_path, None, FILE_BUFFER_BYTES
        ) as stream:
            for page in chain([first_row], rows):
                stream.write(_encode_page_record(page, run_id, warc_date))
                n_records += 1
        file_system.move(temp_path, final_path)
        yield pa.record_batch({"path": [path], "n_records": [n_records]})

    url = coalesce(make_valid_utf8("url"), lit("about:blank")).alias("url")
    records_df = _with_revisit_targets(
        pages.select("page_id", url, text_or_empty("html").alias("text")),
        min_revisit_bytes,
    )
    return materialize(
        records_df.mapInArrow(write_partition, "path string, n_records long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every completed archive in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    return reader.load(folder).select("path")


def read_archives(
    archives_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the records of the files in the `path` column, streaming each file in its own task.

    Returns `path`, `offset`, `headers`, `http_headers` and `payload`, plus columns for the common headers. For a
    revisit record, `payload_bytes` and `payload_digest` describe the original payload. Corrupt data and length or
    digest mismatches produce a row with `problem` set and never fail the job.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, file_path = _locate(path)
            with io.BufferedReader(
                file_system.open_input_file(file_path), FILE_BUFFER_BYTES
            ) as stream:
                rows, buffered_bytes = [], 0
                for record in read_records(stream, max_record_bytes):
                    rows.append({"path": path, **vars(record)})
                    buffered_bytes += len(record.payload or b"") + 64 * (
                        len(record.headers) + 1
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    paths_df = archives_df.select("path").dropna()
    partitioned_df = paths_df.repartitionByRange(max(paths_df.count(), 1), "path")
    records_df = partitioned_df.mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )
    headers = col("headers")
    content_length = col("http_headers")["content-length"].try_cast("long")
    return records_df.withColumns(
        {
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("long"),
            "refers_to": headers["refers-to-page-id"].try_cast("long"),
            "payload_bytes": when(
                headers["warc-type"] == "revisit", content_length
            ).otherwise(length("payload")),
            "payload_digest": headers["warc-payload-digest"],
        }
    )


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and path. Spark paths look like URIs but aren't percent-encoded."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` page's id and url to each page that duplicates its payload.

    The digest join carries only identifiers and salts hot keys. Pages are then joined on their own id, which spreads
    duplicates evenly, and aren't shuffled as long as the revisits table is small enough to broadcast.
    """
    join_keys = ["id_hash", "digest"]
    pages = pages.withColumns(
        {"id_hash": xxhash64("page_id"), "digest": unhex(sha2("text", 256))}
    )
    eligible_df = materialize(
        pages.where(octet_length("text") >= min_revisit_bytes).drop("text")
    )
    original = F.min(
        struct(col("page_id").isNull().alias("nameless"), "page_id", "url")
    ).alias("original")
    payloads_df = eligible_df.groupBy("digest").agg(
        original, count("*").alias("copies")
    )
    duplicates_df = lookup_join(
        eligible_df.drop("url"),
        materialize(payloads_df.where(col("copies") > 1)),
        ["digest"],
    )
    non_original_df = duplicates_df.where(
        ~col("page_id").eqNullSafe(col("original.page_id"))
    )
    revisits_df = materialize(non_original_df.select(*join_keys, "original").distinct())
    estimated_bytes = (
        revisits_df.agg(F.sum(octet_length("original.url") + 128)).first()[0] or 0
    )
    return pages.join(
        (
            broadcast(revisits_df)
            if estimated_bytes <= MAX_BROADCAST_BYTES
            else revisits_df
        ),
        join_keys,
        "left",
    ).drop(*join_keys)


def _encode_page_record(
    page: dict[str, Any], run_id: uuid.UUID, warc_date: str
) -> bytes:
    payload = page["text"].encode()
    original = page["original"]
    digest = format_sha1_digest(payload)

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(run_id, f'{page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return encode_record(headers, http_headers + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original["page_id"]),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(headers, http_headers)


def _encode_uri(url: str) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=")
