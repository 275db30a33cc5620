"""Tests for reading WARC archives with a standalone parser and through the capture index."""

import gzip
import re
from datetime import UTC, datetime

from pyspark import TaskContext
from pyspark.sql import functions as F

from panelfit.llm.capture_index import CaptureIndex, url_key
from panelfit.llm.warc import read_records, write_archive
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

LARGE_TEXT = "é" * 500


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def read_warc_records(folder):
    for file in folder.glob("warc/*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            yield fields, remaining[:length]
            remaining = remaining[length + 4 :]


def test_writes_standard_warc_files(spark, tmp_path):
    pages = make_pages(
        spark,
        [
            (1, "http://a.test/ é", LARGE_TEXT),
            (2, "http://b.test/", LARGE_TEXT),
            (3, "http://c.test/", ""),
        ],
    )
    write_archive(
        pages.coalesce(1), str(tmp_path), captured_at=datetime(2020, 1, 2, tzinfo=UTC)
    )
    (warcinfo, _), (revisit, headers), (response, block), (empty_response, _) = (
        read_warc_records(tmp_path)
    )
    assert [fields["WARC-Type"] for fields in (warcinfo, revisit, response)] == [
        "warcinfo",
        "revisit",
        "response",
    ]
    assert block == headers + LARGE_TEXT.encode() and headers.endswith(
        b"Content-Length: 1000\r\n\r\n"
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (revisit["WARC-Target-URI"], revisit["WARC-Date"]) == (
        "http://a.test/%20%C3%A9",
        "2020-01-02T00:00:00Z",
    )
    assert (
        empty_response["WARC-Payload-Digest"] == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )


def test_duplicate_rows_get_unique_record_ids(spark, tmp_path):
    repeated_rows = [
        (1, "a", LARGE_TEXT),
        (2, "b", LARGE_TEXT),
        (3, "c", "small"),
        (None, "d", LARGE_TEXT),
        (4, "e", LARGE_TEXT + "!"),
    ]
    pages = make_pages(
        spark, [*repeated_rows * 3, (5, "f", LARGE_TEXT + "!")]
    ).repartition(3)
    index = write_archive(pages, str(tmp_path))
    records = [fields for fields, _ in read_warc_records(tmp_path)]
    records_by_id = {fields["WARC-Record-ID"]: fields for fields in records}
    assert len(records_by_id) == len(records)
    assert [
        records_by_id[fields["WARC-Refers-To"]]["Page-ID"]
        for fields in records
        if "WARC-Refers-To" in fields
    ] == ["5"] * 3
    revisits = read_records(index.find_urls(pages), index).where(
        "record_type = 'revisit'"
    )
    assert_same_rows(
        revisits.select("page_id", "refers_to").collect(), [(1, 2), (4, 5)] * 3
    )


def test_edge_case_pages_round_trip_across_files_and_blocks(
    spark, tmp_path, either_limits
):
    duplicates = [(i, "http://hot.test/", LARGE_TEXT) for i in range(60)]
    edge_cases = [
        (None, None, LARGE_TEXT),
        (59, "http://hot.test/", LARGE_TEXT),
        (70, "", None),
        (71, "x", "s"),
        (72, "x", "s"),
    ]
    edge_cases += [
        (80 + i, f"http://long.test/{'p' * 300}{i}", "\r\n\r\n" * 10**i)
        for i in range(7)
    ]
    pages = with_conflicting_columns(
        make_pages(spark, duplicates + edge_cases),
        "payload",
        "content",
        "original",
        "prefix",
    )
    write_archive(pages, str(tmp_path), file_bytes=3000, block_captures=3)
    index = CaptureIndex.open(str(tmp_path))
    expected = [
        (i, url, "revisit", 59, LARGE_TEXT.encode()) for i, url, _ in duplicates[:-1]
    ]
    expected += [
        (i, url or "", "response", None, (html or "").encode())
        for i, url, html in [duplicates[-1], *edge_cases]
    ]
    assert_same_rows(read_records(index.find_urls(pages), index).collect(), expected)
    assert len(index.shards) > 1 and len(list(tmp_path.glob("warc/*"))) > 8


def test_lookups_read_only_candidate_blocks(spark, tmp_path):
    hosts = [
        "example.com",
        "www.example.com",
        "example.com:8080",
        "example.community",
        "an-example.com",
        "b.org",
    ]
    pages = make_pages(
        spark, [(i, f"https://{hosts[i % 6]}/{i}", "x") for i in range(600)]
    )
    index = write_archive(pages, str(tmp_path), block_captures=10)
    sites = spark.createDataFrame(
        [("Example.com",), ("www.example.com",), ("absent.net",), (None,)],
        "host string",
    )
    assert sorted(row.page_id for row in index.find_sites(sites).collect()) == [
        i for i in range(600) if i % 6 < 3
    ]

    reader = index.reader()
    assert [capture.page_id for capture in reader.starting_with("org,b)/59 ")] == [59]
    assert list(reader.starting_with("zz")) == []
    assert reader._block.cache_info().misses == 1


def test_url_key_reverses_host(spark):
    expected = {
        "https://u@WWW.Example.com:80/A?b#c": "com,example,www):80/A?b",
        "": ")",
        "a b\né": ")a%20b%0A%C3%A9",
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == expected


def test_ignores_output_of_failed_task_attempts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise SystemExit(1)

    pages = make_pages(spark, [(i, f"http://a.test/{i}", str(i)) for i in range(40)])
    index = write_archive(
        pages.mapInArrow(fail_first_attempt, pages.schema), str(tmp_path), file_bytes=1
    )
    assert sorted(
        row.page_id for row in read_records(index.find_urls(pages), index).collect()
    ) == list(range(40))
