"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
from random import Random

import pytest

from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import with_conflicting_columns
from tillstream.llm import archives
from tillstream.llm.archives import list_archives, read_archives, write_archives
from tillstream.llm.tables import PAGES
from tillstream.llm.warc import encode_record, read_records, format_sha1_digest

EDGE_CASE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def make_resource_record(block, **headers):
    return encode_record({"WARC-Type": "resource", **headers}, block)


def read(*members, **limits):
    return list(read_records(io.BytesIO(b"".join(members)), **limits))


def test_records_are_length_delimited_and_readable_by_offset():
    blocks = [b"", EDGE_CASE_PAYLOAD.encode(), Random(0).randbytes(200_000), b"last"]
    members = [make_resource_record(block) for block in blocks]
    records = read(*members)
    assert [(record.payload, record.problem) for record in records] == [
        (block, None) for block in blocks
    ]
    assert all(
        read(b"".join(members)[record.offset :])[0].payload == record.payload
        for record in records
    )


def test_reader_accepts_folded_headers_and_hex_digests():
    digest = hashlib.sha256(b"body").hexdigest().encode()
    header = (
        b"WARC/1.0\r\nNote: two\r\n\tlines\r\nwarc-block-digest: sha256:"
        + digest
        + b"\r\ncontent-length:4\r\n\r\n"
    )
    (record,) = read(gzip.compress(header + b"body\r\n\r\n"))
    assert (record.headers["note"], record.payload, record.problem) == (
        "two lines",
        b"body",
        None,
    )


@pytest.mark.parametrize(
    ("member", "problem"),
    [
        (
            gzip.compress(
                gzip.decompress(make_resource_record(b"body")).replace(b"body", b"b0dy")
            ),
            "block digest",
        ),
        (
            gzip.compress(
                gzip.decompress(make_resource_record(b"body")).replace(
                    b"body", b"bodies"
                )
            ),
            "declared length",
        ),
        (
            make_resource_record(
                b"body", **{"WARC-Payload-Digest": format_sha1_digest(b"other")}
            ),
            "payload digest",
        ),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (make_resource_record(b"body")[:-20], "unreadable"),
        (b"\x1f\x8b\x08 noise " * 5000, "unreadable"),
        (make_resource_record(bytes(5000)), "more than 1000 bytes"),
    ],
    ids=[
        "altered",
        "lengthened",
        "other payload",
        "foreign",
        "cut off",
        "noise",
        "oversized",
    ],
)
def test_reader_reports_corrupt_record_once_and_continues(member, problem):
    before, corrupt, after = read(
        make_resource_record(b"before"),
        member,
        make_resource_record(b"after"),
        max_record_bytes=1000,
    )
    assert problem in corrupt.problem
    assert [(record.payload, record.problem) for record in (before, after)] == [
        (b"before", None),
        (b"after", None),
    ]


def test_reader_handles_empty_and_truncated_files():
    assert read() == []
    assert "ends inside" in read(make_resource_record(b"body")[:-3])[0].problem


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
@pytest.mark.usefixtures("sliced")
def test_pages_round_trip_and_duplicates_become_revisits_of_lowest_id(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(archives, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_html = "ü" * 1_000_000
    pages = [
        (1, "http://a.invalid/x y\r\nWARC-Type: revisit", EDGE_CASE_PAYLOAD),
        (2, None, None),
        (3, "u", ""),
        (4, "u", long_html),
    ]
    pages += [
        (None, "u", "hot"),
        *((page_id, "u", "hot") for page_id in [10, 11, *range(10, 60)]),
    ]
    write_archives(
        with_conflicting_columns(make_df(spark, PAGES, pages), "text digest original"),
        str(tmp_path / "new folder"),
    )
    records_df = read_archives(list_archives(spark, str(tmp_path)))

    def make_row(page_id, html, refers_to=None):
        record_type, payload = (
            ("revisit", b"") if refers_to else ("response", html.encode())
        )
        return (
            page_id,
            record_type,
            refers_to,
            payload,
            len(html.encode()),
            format_sha1_digest(html.encode()),
            None,
        )

    expected = [
        make_row(1, EDGE_CASE_PAYLOAD),
        make_row(2, ""),
        make_row(3, "", 2),
        make_row(4, long_html),
        make_row(10, "hot"),
        make_row(10, "hot"),
    ]
    expected += [make_row(page_id, "hot", 10) for page_id in [None, 11, *range(11, 60)]]
    column_names = [
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
        "problem",
    ]
    assert_rows_equal(records_df.select(*column_names), expected)
    expected_urls = [
        ("http://a.invalid/x%20y%0D%0AWARC-Type:%20revisit",),
        ("about:blank",),
    ]
    assert_rows_equal(records_df.where("page_id < 3").select("url"), expected_urls)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path), min_revisit_bytes=4)
    )
    assert_rows_equal(
        records_df.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, None), (4, 3)],
    )
    headers = dict(records_df.select("page_id", "headers").collect())
    assert headers[4]["warc-refers-to"] == headers[3]["warc-record-id"]
