"""Tests for writing, normalising and reading WARC files, verified with the standard library's gzip."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from screentide.equivalents import get_equivalent_sql
from screentide.llm.__main__ import main
from screentide.llm.queries import archived_pages
from screentide.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.comparing import assert_matches_sql, make_df
from tests.llm.samples import to_multiset, generate_text

SCHEMA = "page_id long, url string, html string"

# Synthetic test pages. One mimics a WARC record and one attempts header injection.
PAGES = [
    (5, "http://example.com/a", "é" * 50),
    (3, "http://example.com/b", "é" * 50),
    (3, "http://example.com/b", "é" * 50),
    (None, None, "é" * 50),
    (6, "http://example.com/short", "x" * 99),
    (7, "http://example.com/short", "x" * 99),
    (8, "http://example.com/é \r\nWARC-Type: revisit", None),
    (9, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (10, "http://example.com/long", generate_text(400_000, 0)),
]

# Synthetic archive simulating the output of a third-party WARC writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\ncontent-length: 3\r\n\r\n"
    b"\xff\x00\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def _read_bytes(path: str) -> bytes:
    return Path(path.removeprefix("file:")).read_bytes()


def test_archived_pages_cli_matches_reference_sql(spark, small_dir, tmp_path):
    main(
        f"archived_pages --data {small_dir} --target {tmp_path} --output {tmp_path}/out".split()
    )
    assert list(tmp_path.glob("files/*.warc.gz.index.jsonl"))
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(result_df, get_equivalent_sql("archived_pages"), small_dir)


def test_edge_case_pages_match_reference_sql(spark, tmp_path):
    columns = dict(zip(("page_id", "url", "html"), zip(*PAGES)))
    conflicting_columns = dict.fromkeys(("payload", "digest", "size"), columns["url"])
    pq.write_table(pa.table(columns | conflicting_columns), tmp_path / "pages.parquet")
    result_df = archived_pages(spark, str(tmp_path))
    assert_matches_sql(result_df, get_equivalent_sql("archived_pages"), str(tmp_path))


def test_normalise_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, tmp_path
):
    pages_df = make_df(spark, PAGES[::-1], SCHEMA).coalesce(1)
    archives_df = write_archives(pages_df, f"{tmp_path}/whole", archive_bytes=10_000)
    entries = (
        normalise_archives(archives_df, f"{tmp_path}/split").sort("offset").collect()
    )
    content_by_path = {}
    for entry in entries:
        record = gzip.decompress(
            _read_bytes(entry.path)[entry.offset :][: entry.length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        content_by_path[entry.path] = content_by_path.get(entry.path, b"") + record
    originals = [
        gzip.decompress(_read_bytes(archive.path)) for archive in archives_df.collect()
    ]
    assert (len(entries), len(originals)) == (len(PAGES), 2)
    assert sorted(content_by_path.values()) == sorted(originals)

    (tmp_path / "split/files/stray.index.jsonl").write_text(
        '{"file": "stray", "offset": 0}\n{"fi'
    )
    index_df = read_index(spark, f"{tmp_path}/split")
    assert to_multiset(index_df) == to_multiset(entries)
    revisits = read_records(index_df.where("record_type = 'revisit'")).collect()
    response_ids = {
        entry.record_id for entry in entries if entry.url == "http://example.com/b"
    }
    assert [record.payload for record in revisits] == [b"", b""]
    assert {record.headers["warc-refers-to"] for record in revisits} == response_ids
    with pytest.raises(FileExistsError):
        write_archives(pages_df, f"{tmp_path}/whole")


def test_reads_compressed_and_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "plain").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "packed").write_bytes(
        gzip.compress(THIRD_PARTY_WARC[:30]) + gzip.compress(THIRD_PARTY_WARC[30:])
    )
    paths = [
        (f"{tmp_path}/plain",),
        (f"{tmp_path}/packed",),
        (f"{tmp_path}/packed",),
        (None,),
    ]
    index_df = normalise_archives(
        make_df(spark, paths, "path string"), f"{tmp_path}/split"
    )
    records_df = read_records(index_df).selectExpr(
        "headers['warc-type']", "headers.note", "payload"
    )
    expected = [("warcinfo", "one two", b"\xff\x00\n"), ("metadata", None, b"")]
    assert to_multiset(records_df) == to_multiset(2 * expected)


def test_preserves_payloads_with_malformed_http_headers(spark, tmp_path):
    # Synthetic HTTP messages as (header block, payload, expected value of header `x`).
    messages = [
        (b"HTTP/1.0 200 OK\nX: 1\n\n", b"one\r\n\r\ntwo", "1"),
        (b"HTTP/1.1 200 OK\r\nX: 2\r\n\r\n", b"\n\nthree", "2"),
        (b"HTTP/1.1 304 Not Modified\r\nX: 3\r\n", b"", "3"),
        (b"POST /form HTTP/1.1\r\nX: 4\r\n\r\n", b"a=b", "4"),
        (b"", b"<p>no head\nX: 5\r\n\r\nat all", None),
    ]
    template = b"WARC/1.0\r\nContent-Type: Application/HTTP\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    blocks = [headers + payload for headers, payload, _ in messages]
    (tmp_path / "crawl").write_bytes(
        b"".join(template % (len(block), block) for block in blocks)
    )
    paths_df = make_df(spark, [(f"{tmp_path}/crawl",)], "path string")
    records_df = read_records(normalise_archives(paths_df, f"{tmp_path}/split"))
    assert to_multiset(
        records_df.selectExpr("payload", "http_headers.x")
    ) == to_multiset(m[1:] for m in messages)


def test_truncated_archive_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "short").write_bytes(gzip.compress(THIRD_PARTY_WARC)[:-20])
    with pytest.raises(PythonException, match="short is damaged"):
        normalise_archives(
            make_df(spark, [(f"{tmp_path}/short",)], "path string"), f"{tmp_path}/out"
        )


def test_empty_input_returns_no_records(spark, tmp_path):
    archives_df = write_archives(make_df(spark, [], SCHEMA), f"{tmp_path}/whole")
    assert read_records(normalise_archives(archives_df, f"{tmp_path}/split")).isEmpty()
