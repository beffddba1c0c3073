"""Write, index and read web archives (WARC 1.1).

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. `normalise_archives` decompresses it once and rewrites each record as a separate gzip member,
with a sidecar index of offsets. The index is an ordinary DataFrame that can be filtered and
repartitioned, and `read_records` decompresses only the requested records.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from screentide.functions.expressions import named, quoted
from screentide.llm import task_files
from screentide.llm.arrays import slice_batch
from screentide.llm.tasks import SLICE_BYTES, Batches, map_batches
from screentide.operators.combining import join_lookup
from screentide.workspace import materialize

ARCHIVE_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
# Archives store HTTP responses verbatim, and some servers end lines with LF instead of CRLF.
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
# Matches a status line or a request line. The oldest servers omit it and send only the body.
_HTTP_START = re.compile(rb"\s*+(?:[\w-]++ \S++ )?HTTP/\d", re.IGNORECASE)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_COPY_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SIDECAR_SUFFIX = ".index.jsonl"
_MANIFEST_SCHEMA = "file string, records long"
_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_RECORD_SCHEMA = (
    "headers map<string, string>, http_headers map<string, string>, payload binary"
)


def _format_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the headers after the first line, lowercasing names and keeping the last duplicate."""
    text = raw_headers.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, colon, value in parts if colon}


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"


def _build_record(page: dict, date: str) -> bytes:
    """Build a page's WARC record. Revisits keep the HTTP headers, including the payload length."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + page["payload"]
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["original"] is not None:
        warc_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"], page["digest"]),
            "Refers-To-Page-ID": page["original"],
        }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _write_streams(
    batches: Batches, folder: str, date: str, archive_bytes: int
) -> Batches:
    chunks = (
        chunk
        for batch in batches
        for chunk in slice_batch(batch, "payload", SLICE_BYTES)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for first_page in pages:
        file_name = task_files.new_file_name(".warc.gz")
        record_count = 0
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WINDOW)
        with task_files.open_for_writing(f"{folder}/{file_name}") as archive:
            for page in chain([first_page], pages):
                archive.write(compressor.compress(_build_record(page, date)))
                record_count += 1
                if archive.tell() >= archive_bytes:
                    break
            archive.write(compressor.flush())
        yield pa.record_batch({"file": [file_name], "records": [record_count]})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to single-stream gzip archives and return their `path`s.

    Payloads of at least `min_revisit_bytes` are deduplicated: pages with the smallest id become
    response records and the rest, including null ids, become revisit records referring to that id.
    Duplicate rows produce duplicate records. Null HTML becomes an empty payload and a null URL
    becomes `about:blank`. Characters that are invalid in a header are percent-encoded. Fails if
    `folder` already contains archives.
    """
    spark = pages.sparkSession
    files_folder = task_files.create_files_folder(spark, folder)
    hashed_pages = pages.selectExpr(
        f"{quoted(id_column)} AS page_id",
        f"{quoted(url_column)} AS url",
        f"binary(coalesce({quoted(html_column)}, '')) AS payload",
    ).selectExpr("*", "length(payload) AS size", "sha2(payload, 256) AS digest")
    duplicate_digests = materialize(
        hashed_pages.where(f"size >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(*named(first_id="min(page_id)", pages="count(*)"))
        .where("pages > 1 AND first_id IS NOT NULL")
    )
    records = join_lookup(hashed_pages, duplicate_digests, ["digest"]).selectExpr(
        *("page_id", "url", "size", "digest"),
        "nullif(first_id, page_id) AS original",
        "if(original IS NULL, payload, X'') AS payload",
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_streams, folder=files_folder, date=date, archive_bytes=archive_bytes
    )
    task_files.write_manifest(map_batches(records, write, _MANIFEST_SCHEMA), folder)
    return task_files.read_manifest(spark, folder)


def _iter_record_headers(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record's raw headers. The caller must consume its block before advancing."""
    lines = iter(partial(stream.readline, _COPY_BYTES), b"")
    for raw_headers in lines:
        if not raw_headers.strip():
            continue
        if not raw_headers.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {raw_headers[:20]!r}")
        while not raw_headers.endswith((b"\n\r\n", b"\n\n")):
            if not (line := next(lines, b"")) or len(raw_headers) > _COPY_BYTES:
                raise ValueError("the head of a record does not end")
            raw_headers += line
        yield raw_headers


def _rewrite_records(
    stream: BinaryIO, archive: pa.NativeFile, level: int
) -> Iterator[dict]:
    """Copy each record to its own gzip member in 1 MiB chunks and yield its index entry."""
    for raw_headers in _iter_record_headers(stream):
        headers = _parse_headers(raw_headers)
        offset = archive.tell()
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record states no length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
        archive.write(compressor.compress(raw_headers))
        remaining_bytes = int(headers["content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _COPY_BYTES))):
                raise ValueError("the last record is cut off")
            archive.write(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        archive.write(compressor.compress(_BLANK_LINE) + compressor.flush())
        yield {
            "offset": offset,
            "length": archive.tell() - offset,
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "url": headers.get("warc-target-uri"),
        }


def _normalise_partition(batches: Batches, folder: str, level: int) -> Batches:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        file_name = task_files.new_file_name(".warc.gz")
        record_count = 0
        with (
            task_files.open_for_reading(path) as source,
            task_files.open_for_writing(f"{folder}/{file_name}") as archive,
            task_files.open_for_writing(
                f"{folder}/{file_name}{_SIDECAR_SUFFIX}"
            ) as sidecar,
        ):
            stream = io.BufferedReader(source, _COPY_BYTES)
            decompressed = (
                gzip.open(stream) if stream.peek().startswith(_GZIP_MAGIC) else stream
            )
            try:
                for entry in _rewrite_records(decompressed, archive, level):
                    sidecar.write(
                        f"{json.dumps({'file': file_name, **entry})}\n".encode()
                    )
                    record_count += 1
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
                raise ValueError(
                    f"{path} is damaged after {record_count} records: {exc}"
                ) from exc
        yield pa.record_batch(
            {"file": [file_name], "records": [record_count], "source": [path]}
        )


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite the archives listed in the `path` column to `folder` and return their record index.

    Inputs may be single-member gzip, multi-member gzip or uncompressed. Record bytes are preserved,
    and memory use is independent of record size. Null and duplicate paths are ignored. A corrupt
    archive fails the job with its path in the error, rather than silently dropping records. Fails
    if `folder` already contains archives.
    """
    spark = archives.sparkSession
    files_folder = task_files.create_files_folder(spark, folder)
    paths = task_files.repartition_by_file(archives.select("path").dropna().distinct())
    normalise = partial(_normalise_partition, folder=files_folder, level=level)
    task_files.write_manifest(
        map_batches(paths, normalise, f"{_MANIFEST_SCHEMA}, source string"), folder
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record: `path`, `offset`, `length`, `record_type`, `record_id`, `url`."""
    files_folder = task_files.get_files_folder(spark, folder)
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        files_folder, pathGlobFilter=f"*{_SIDECAR_SUFFIX}"
    )
    committed_files = task_files.read_manifest(spark, folder).select("file", "path")
    return join_lookup(entries, committed_files, ["file"], "inner").select(
        "path", *entries.columns[1:]
    )


def _parse_member(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WINDOW))
    headers = _parse_headers(next(_iter_record_headers(stream)))
    block = stream.read(int(headers["content-length"]))
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    if not (is_http and _HTTP_START.match(block)):
        return headers, {}, block
    raw_http_headers, payload = _HTTP_HEADER_END.split(block, maxsplit=1)
    return headers, _parse_headers(raw_http_headers), payload


def _read_members(batches: Batches) -> Batches:
    headers_type = pa.map_(pa.string(), pa.string())
    schema = pa.schema(
        {"headers": headers_type, "http_headers": headers_type, "payload": pa.binary()}
    )
    for members in chain.from_iterable(map(task_files.fetch, batches)):
        columns = zip(*(_parse_member(member) for _, member in members))
        yield pa.record_batch(list(map(list, columns)), schema=schema)


def read_records(index: DataFrame) -> DataFrame:
    """Read `headers`, `http_headers` and the raw `payload` for the given index rows.

    Header names are lowercased. For records without HTTP headers, the payload is the whole block.
    """
    return map_batches(
        index.select("path", "offset", "length"), _read_members, _RECORD_SCHEMA
    )
