import gzip
import io
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from covermart.definitions import get_definition
from covermart.llm.page_archive import archive_pages, archived_pages, restore_pages
from covermart.llm.warc_format import MalformedArchive, RecordCursor, compress_record
from covermart.llm.warc_source import read_warc, write_warc
from tests.llm.support import prose, run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_table, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic records mimicking a third-party crawler. One embeds a WARC record in its payload.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 31\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
]


def make_cursor(data):
    return RecordCursor(io.BufferedReader(io.BytesIO(data)))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_pages_round_trip(spark, tmp_path):
    large = "é" * 500
    small = "é" * 499 + "e"
    long = prose(1, 300_000)
    rows = [
        (1, "http://a.example/", large, "revisit", 3),
        (1, "http://a.example/", large, "revisit", 3),
        (None, "http://b.example/", large, "revisit", 3),
        (3, "http://c.example/ \r\nWARC-Type: x", large, "response", None),
        (3, "http://c.example/ \r\nWARC-Type: x", large, "response", None),
        (4, None, small, "response", None),
        (5, "", small, "response", None),
        (6, "http://d.example/ü", None, "response", None),
        (7, "http://e.example/", THIRD_PARTY_RECORDS[1].decode(), "response", None),
        (None, None, long, "response", None),
    ]
    pages = spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA)
    archive_pages(with_conflicting_columns(pages), str(tmp_path))
    restored = restore_pages(spark, str(tmp_path)).toArrow()
    expected = Counter(
        (n, html or "", kind, refers_to) for n, _, html, kind, refers_to in rows
    )
    assert (
        Counter(rows_of(restored, "page_id", "html", "record_type", "refers_to"))
        == expected
    )
    assert {"about:blank", "http://d.example/ü"} < set(restored["url"].to_pylist())
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert decompressed.count(large.encode()) == 2


def test_query_matches_sql_definition(spark, corpus_dir):
    expected = run_corpus_sql(corpus_dir, get_definition("archived_pages"))
    assert_same_table(archived_pages(spark, corpus_dir), expected)


def test_reads_third_party_archives_with_header_filter_pushdown(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    records = read_warc(spark, str(tmp_path))
    filtered_df = records.filter(
        "record_type IN ('response', 'x') AND NOT target_uri LIKE 'ftp%'"
    )
    assert "Filter (" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert rows_of(filtered_df, "payload") == [(b"WARC/1.0\r\n\r\n",)] * 3
    assert records.count() == 6
    folded_df = records.filter(col("headers")["note"] == "one two").filter(
        "content_length < 3"
    )
    actual = rows_of(folded_df, "record_type", "target_uri", "payload")
    assert actual == [("warcinfo", None, b"hi")] * 3


def test_files_roll_over_and_are_packed_into_partitions(spark, tmp_path):
    records = spark.range(40, numPartitions=1).selectExpr(
        "binary(string(id)) AS payload"
    )
    write_warc(records, str(tmp_path), file_bytes=1)
    assert len(list(tmp_path.glob("*.warc.gz"))) == len(list(tmp_path.iterdir())) == 40
    rows = rows_of(
        read_warc(spark, str(tmp_path)).select("payload", spark_partition_id())
    )
    assert sorted(int(payload) for payload, _ in rows) == list(range(40))
    assert (
        len({partition for _, partition in rows})
        <= 2 * spark.sparkContext.defaultParallelism
    )


def test_skipped_payload_is_not_decompressed():
    record = bytearray(
        compress_record({"WARC-Type": "resource"}, prose(2, 9000).encode(), 1)
    )
    # Deliberately corrupt the payload, well past the headers.
    record[-3000:-2000] = bytes(1000)
    data = bytes(record) + compress_record({"WARC-Type": "metadata"}, b"", 1)
    assert [headers["warc-type"] for headers in make_cursor(data)] == [
        "resource",
        "metadata",
    ]
    cursor = make_cursor(data)
    with pytest.raises(MalformedArchive):
        [cursor.read_block() for _ in cursor]


@pytest.mark.parametrize(
    "data",
    [
        b"<html>",
        THIRD_PARTY_RECORDS[1][:-9],
        compress_record({}, prose(3, 900).encode(), 1)[:-30],
    ],
)
def test_corrupt_file_raises_malformed_archive(data):
    with pytest.raises(MalformedArchive):
        list(make_cursor(data))


def test_empty_input_returns_no_rows(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/new")
    assert restore_pages(spark, f"{tmp_path}/new").collect() == []
