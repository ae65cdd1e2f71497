"""Tests for reading and writing WARC files. All pages, URLs and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import octet_length

from millwright.llm.queries import archived_pages, read_table
from millwright.llm.warc_records import RecordReader, WarcError, gzip_record, split_http
from millwright.llm.warc_source import WarcReader, read_warc, write_warc
from millwright.llm.web_archive import archive_pages, restore_pages
from tests.building import collect_column, make_df, collect_tuples
from tests.llm.corpora import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    b"",
    b"short",
    random.Random(11).randbytes(200_000),
    b"\r\n\r\nWARC/1.1\r\n\r\n" * 500,
    b"last",
]


def sha1_base32(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_archive(layout: str) -> bytes:
    members = [
        gzip_record({"WARC-Type": "resource", "Number": str(n)}, block, 1)
        for n, block in enumerate(BLOCKS)
    ]
    records = list(map(gzip.decompress, members))
    return {
        "skippable members": b"".join(members),
        "bare members": b"".join(map(gzip.compress, records)),
        "one member": gzip.compress(b"".join(records)),
        "plain": b"".join(records),
    }[layout]


@pytest.mark.parametrize(
    "layout", ["skippable members", "bare members", "one member", "plain"]
)
def test_reads_any_block_subset_and_rejects_truncated_file(layout):
    data = make_archive(layout)
    for block_mask in range(2 ** len(BLOCKS)):
        reader = RecordReader(io.BytesIO(data))
        actual = [
            reader.block() if block_mask >> int(headers["number"]) & 1 else None
            for headers in reader
        ]
        assert actual == [
            block if block_mask >> index & 1 else None
            for index, block in enumerate(BLOCKS)
        ]
    with pytest.raises(WarcError):
        list(RecordReader(io.BytesIO(data[:100_000])))


def test_split_http_extracts_status_and_payload():
    chunked_headers = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert split_http(chunked_headers + b"3\r\nabc\r\n2;x\r\nde\r\n0\r\n\r\n") == (
        404,
        b"abcde",
    )
    assert split_http(chunked_headers + b"joined\r\nalready") == (
        404,
        b"joined\r\nalready",
    )
    assert split_http(b"GET / HTTP/1.1\r\n\r\n") == (None, b"")


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        gzip_record({"WARC-Type": "resource"}, random.Random(12).randbytes(50_000), 1)
    )
    corrupt_record[-20_000:] = bytes(20_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + gzip_record({"WARC-Type": "metadata"}, b"fine", 1)
    )
    path = str(tmp_path)
    assert collect_column(
        read_warc(spark, path, where="record_type = 'metadata'"), "payload"
    ) == [b"fine"]
    assert collect_column(read_warc(spark, path, "record_type"), "record_type") == [
        "metadata",
        "resource",
    ]
    with pytest.raises(Exception, match="a.warc.gz: damaged"):
        read_warc(spark, path).collect()


def test_predicate_pushdown_matches_spark_and_does_not_leak_across_queries(
    spark, tmp_path
):
    rows = [
        ("response", "http://a.example/1", b"x" * 40),
        ("request", "http://b.example/", b"y"),
    ]
    rows.append(("warcinfo", None, None))
    write_warc(
        make_df(spark, rows, "record_type string, target_uri string, block binary"),
        str(tmp_path),
        file_bytes=1,
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) == len(list(tmp_path.iterdir())) == 3
    columns = "record_type", "target_uri", "content_length"
    unfiltered_df = read_warc(spark, str(tmp_path), *columns)
    for predicate, expected_count in {
        "record_type IN ('request', 'response') AND content_length > 1": 1,
        "NOT startswith(target_uri, 'http://a')": 1,
        "target_uri IS NULL OR length(target_uri) = 17": 2,
    }.items():
        actual = sorted(
            read_warc(spark, str(tmp_path), *columns, where=predicate).collect()
        )
        assert len(actual) == expected_count and actual == sorted(
            unfiltered_df.filter(predicate).collect()
        )
    assert unfiltered_df.count() == 3


def test_small_files_share_a_partition(spark, tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 30,
        "c.warc": 30,
        "d.warc": 300,
        "e.warc.gz.open": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        {"path": str(tmp_path), "partitionBytes": "100"}, spark.range(0).schema
    )
    partition_files = [
        [path.rpartition("/")[2][0] for path in partition.paths]
        for partition in reader.partitions()
    ]
    assert partition_files == [["d"], ["a"], ["b", "c"]]


@pytest.mark.usefixtures("large_cluster")
def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    long_page = "<p>é😀\r\n\r\nWARC/1.1\r\n" * 50_000
    expected = [
        ((3, "http://a.example/3", long_page), "revisit", 2),
        ((2, "http://a.example/2", long_page), "response", None),
        ((None, "http://a.example/0", long_page), "revisit", 2),
        ((4, None, None), "response", None),
        ((5, "http://a.example/5", ""), "revisit", 4),
        ((5, "http://a.example/5", ""), "revisit", 4),
        ((6, "http://a.example/é", "alone"), "response", None),
    ]
    archive_pages(
        with_conflicting_columns(
            make_df(spark, [page for page, *_ in expected], PAGES_SCHEMA)
        ),
        str(tmp_path),
    )
    columns = (
        "page_id",
        "url",
        "html",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert Counter(
        map(tuple, restore_pages(spark, str(tmp_path)).select(*columns).collect())
    ) == Counter(
        (
            page_id,
            url,
            html or "",
            len((html or "").encode()),
            sha1_base32(html),
            record_type,
            refers_to,
        )
        for (page_id, url, html), record_type, refers_to in expected
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        archive_bytes.count(long_page.encode()) == 1
        and f"sha1:{sha1_base32('alone')}".encode() in archive_bytes
    )


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    pages = make_df(
        spark, [(1, "a\r\nWARC-Type: revisit", "same"), (2, "b", "same")], PAGES_SCHEMA
    )
    archive_pages(pages, str(tmp_path), min_revisit_bytes=5)
    records = read_warc(
        spark, str(tmp_path), "record_type", "target_uri", "http_status"
    )
    assert collect_tuples(records) == [
        ("response", "a%0D%0AWARC-Type: revisit", 200),
        ("response", "b", 200),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert restore_pages(spark, str(tmp_path / "none")).isEmpty()


def test_query_returns_every_page(spark, small_dir):
    pages = (
        read_table(spark, small_dir, "pages")
        .select("page_id", octet_length("html"), "html")
        .collect()
    )
    actual = collect_tuples(
        archived_pages(spark, small_dir), "page_id", "payload_bytes", "payload_digest"
    )
    assert actual == sorted(
        (page_id, size, sha1_base32(html)) for page_id, size, html in pages
    )
