"""Write pages as WARC 1.1 archives, read archives back, and assemble their records into captures.

A capture is one response or revisit record together with the request and metadata records linked to it by
``WARC-Concurrent-To``. The records of a capture may appear in any order and span multiple files.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import accumulate, groupby, tee
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.taskcontext import TaskContext

from loadledger.llm.arrays import split_batches
from loadledger.llm.frames import (
    broadcast_if_small,
    salted_join,
    map_batches,
    deduplicate_by_id,
    materialise,
    text_or_empty,
)
from loadledger.operators.rows import stack
from loadledger.sources.folders import HadoopFileSystem

MAX_FILE_BYTES = 1 << 30

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, headers string, http_status int, http_headers string, payload binary, payload_bytes long, "
    "payload_digest string, fields array<struct<name:string,value:string>>, error string"
)

_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Punctuation allowed unescaped in a URI.
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_PLACEHOLDER_URI = "about:blank"
_ANCHOR_TYPES = ("response", "revisit")
_BATCH_BYTES = 4 << 20


def _base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def _serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    """Encode a record as its own gzip member, so that a reader can seek to any record."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE, 1, wbits=31
    )


def _serialize_capture(page: dict, crawl_uri: str, date: str) -> bytes:
    """Encode a page as a request, a response or revisit, and a metadata record."""

    def build_record_id(page_id: int, role: str) -> str:
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{crawl_uri}/{page_id}/{role}')}>"

    def build_headers(record_type: str, role: str, content_type: str) -> dict[str, str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(page["page_id"], role),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }

    uri = quote(page["url"] or _PLACEHOLDER_URI, _URI_PUNCTUATION)
    payload = page["payload"]
    host, _, path = uri.partition("#")[0].partition("//")[2].partition("/")
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    response_headers = build_headers(
        "response", "answer", "application/http; msgtype=response"
    )
    response_headers["WARC-Payload-Digest"] = f"sha1:{_base32(sha1(payload).digest())}"
    if page["original_id"] is not None:
        refers_to = build_record_id(page["original_id"], "answer")
        response_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
        }
        payload = b""
    concurrent_to = {"WARC-Concurrent-To": response_headers["WARC-Record-ID"]}
    request_headers = (
        build_headers("request", "request", "application/http; msgtype=request")
        | concurrent_to
    )
    metadata_headers = (
        build_headers("metadata", "metadata", "application/warc-fields") | concurrent_to
    )
    return (
        _serialize_record(
            request_headers, f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
        )
        + _serialize_record(response_headers, http_head.encode() + payload)
        + _serialize_record(
            metadata_headers, f"page-id: {page['page_id']}\r\n".encode()
        )
    )


def _with_original_id(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original_id``, the smallest id with the same payload, to duplicate pages. Groups digests, not payloads."""
    large_pages = pages.filter(F.length("payload") >= min_revisit_bytes)
    digests = materialise(
        large_pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")),
        "payloads",
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("pages")
    )
    duplicates = salted_join(
        digests, originals.filter("pages > 1"), "digest", "page_id"
    ).filter("page_id != original_id")
    return pages.join(
        broadcast_if_small(
            materialise(duplicates.select("page_id", "original_id"), "revisits")
        ),
        "page_id",
        "left",
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as ``.warc.gz`` files to a new or empty ``output_dir``.

    Each page becomes a request, a response, and a metadata record with its ``page-id``. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as the response and the
    rest as revisit records that refer to it. A null html becomes an empty payload, a null url becomes ``about:blank``,
    and invalid URI characters are percent-encoded. Null and duplicate ids are handled by :func:`deduplicate_by_id`,
    other columns are ignored, and empty input writes no files.

    Tasks write hidden temporary files through ``pyarrow.fs`` and rename them to names that are stable across retries,
    so a lost executor leaves no partial or duplicate archive. Returns ``(file, captures, bytes)``.
    """
    hadoop_fs = HadoopFileSystem(pages.sparkSession, output_dir)
    if hadoop_fs.names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    crawl_uri = hadoop_fs.arrow_uri(output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (arrow_fs, root), task = FileSystem.from_uri(crawl_uri), TaskContext.get()
        rows = (
            page
            for batch in split_batches(batches, "payload", _BATCH_BYTES)
            for page in batch.to_pylist()
        )
        captures, captures_copy = tee(
            _serialize_capture(page, crawl_uri, date) for page in rows
        )
        file_indices = (
            offset // max_file_bytes
            for offset in accumulate(map(len, captures_copy), initial=0)
        )
        for file_index, file_captures in groupby(
            zip(captures, file_indices), key=lambda pair: pair[1]
        ):
            name = f"part-{task.partitionId():05d}-{file_index:04d}.warc.gz"
            temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
            arrow_fs.create_dir(root)
            with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                sizes = [stream.write(capture) for capture, _ in file_captures]
            arrow_fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(
                {
                    "file": [f"{crawl_uri}/{name}"],
                    "captures": [len(sizes)],
                    "bytes": [sum(sizes)],
                }
            )

    manifest = map_batches(
        _with_original_id(pages, min_revisit_bytes),
        write_partition,
        "file string, captures long, bytes long",
    )
    return materialise(manifest, "archives")


def _parse_header_fields(text: str) -> list[tuple[str, str]]:
    """Parse ``Name: value`` lines, lower-casing names and unfolding continuation lines."""
    lines = text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    return [
        (name.lower(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]


def _parse_record(
    raw_headers: str, header_fields: list[tuple[str, str]], block: bytes
) -> dict:
    headers = dict(header_fields)
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "headers": raw_headers,
    }
    content_type = headers.get("content-type", "")
    payload = block
    if content_type.startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        status = http_head.partition(b" ")[2][:3]
        record["http_headers"] = http_head.decode("latin-1")
        record["http_status"] = (
            int(status) if http_head.startswith(b"HTTP/") and status.isdigit() else None
        )
    elif content_type.startswith("application/warc-fields"):
        record["fields"] = _parse_header_fields(block.decode(errors="replace"))

    record |= {"payload": payload, "payload_bytes": len(payload)}
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if record["record_type"] == "revisit":
        record["payload_digest"] = declared_digest if algorithm == "SHA1" else None
    elif record["record_type"] in ("response", "resource"):
        digest = sha1(payload).digest()
        record["payload_digest"] = _base32(digest)
        if algorithm == "SHA1" and declared_digest not in (
            record["payload_digest"],
            digest.hex().upper(),
        ):
            record["error"] = "the payload does not match its digest"
    return record


def _parse_file(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse the records of one file from chunks split at every apparent record boundary.

    A payload may itself contain the record separator. ``Content-Length`` is used to detect and rejoin such splits.
    """
    for index, chunk in enumerate(chunks):
        raw_headers, _, block = (_VERSION + chunk if index else chunk).partition(
            _BLANK_LINE
        )
        raw_headers = raw_headers.decode(errors="replace")
        header_fields = _parse_header_fields(raw_headers)
        length = dict(header_fields).get("content-length", "")
        if not (
            raw_headers.startswith("WARC/") and length.isascii() and length.isdigit()
        ):
            yield {"error": "not a WARC record"}
            continue
        parts = [block]
        remaining_bytes = int(length) - len(block)
        while remaining_bytes > 0 and (next_chunk := next(chunks, None)) is not None:
            parts.append(_BLANK_LINE + _VERSION + next_chunk)
            remaining_bytes -= len(parts[-1])
        record = _parse_record(
            raw_headers, header_fields, b"".join(parts)[: int(length)]
        )
        yield (
            record | {"error": "the record is cut off"}
            if remaining_bytes > 0
            else record
        )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc.gz`` files under ``input_dir`` as one row per record; see ``RECORD_SCHEMA``.

    Spark streams each file through one task, from any file system, so memory use scales with the largest record.
    ``payload_digest`` is the base32 SHA-1 of the payload as read, or the declared digest for a revisit. ``error`` is
    set for malformed or truncated records and digest mismatches. A missing or empty directory returns no rows.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    if not HadoopFileSystem(spark, input_dir).exists(input_dir):
        return spark.createDataFrame([], schema)
    arrow_schema = to_arrow_schema(schema)
    separator = (_BLANK_LINE + _VERSION).decode()
    raw_df = spark.read.text(
        input_dir,
        lineSep=separator,
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "piece", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        records, buffered_bytes = [], 0
        for file_path, file_rows in groupby(rows, key=lambda row: row["file_path"]):
            for record in _parse_file(row["piece"] for row in file_rows):
                records.append(record | {"file": file_path})
                buffered_bytes += record.get("payload_bytes", 0) + len(
                    record.get("headers", file_path)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    chunks = raw_df.select(
        "_metadata.file_path", F.col("value").cast("binary").alias("piece")
    )
    return map_batches(chunks, parse_partition, RECORD_SCHEMA)


def _capture_ids(records: DataFrame) -> DataFrame:
    """Return ``(record_id, capture_id)`` for records linked, in either direction, to a response or revisit."""
    is_anchor = F.col("record_type").isin(*_ANCHOR_TYPES)
    target = F.explode("concurrent_to").alias("other_id")
    anchors = (
        records.filter(is_anchor)
        .select(F.col("record_id").alias("other_id"))
        .distinct()
    )
    links = records.filter(~is_anchor).select("record_id", target)
    anchors = anchors.withColumn("capture_id", F.col("other_id"))
    links = materialise(
        salted_join(links, anchors, "other_id", "record_id", "left"), "links"
    )
    reverse_links = records.filter(is_anchor).select(target, "record_id")
    direct = (
        links.dropna(subset="capture_id")
        .select("record_id", "capture_id")
        .union(reverse_links)
    )

    # Some crawlers link the metadata to the request, and only the request to the response.
    unmatched = links.filter("capture_id IS NULL").select("record_id", "other_id")
    matched = direct.groupBy(F.col("record_id").alias("other_id")).agg(
        F.min("capture_id").alias("capture_id")
    )
    if unmatched.isEmpty():
        return matched.withColumnRenamed("other_id", "record_id")
    indirect = salted_join(
        unmatched.union(unmatched.select("other_id", "record_id")),
        matched,
        "other_id",
        "record_id",
    )
    combined = stack(
        direct, indirect.selectExpr("record_id", "capture_id AS indirect_id")
    )
    return combined.groupBy("record_id").agg(
        F.coalesce(F.min("capture_id"), F.min("indirect_id")).alias("capture_id")
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one nested row per capture: ``capture_id``, ``request``, ``response`` and ``metadata``.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``, plus any other :func:`read_warc` columns
    to include in the nested records. It is scanned several times, so materialise it first.

    ``response`` is the response or revisit record, whose id is the capture id. ``metadata`` is sorted by record id,
    and if there are several requests the one with the smallest id is kept. A record linked to no response becomes its
    own capture with a null ``response``; one linked to several is assigned to the smallest id. Duplicate records are
    removed, and records with a null id or any other type are dropped.
    """
    record_type = F.col("record_type")
    columns = [
        name
        for name in StructType.fromDDL(RECORD_SCHEMA).names
        if name in records.columns
    ]
    record = F.struct(
        *(name for name in columns if name not in ("file", "concurrent_to"))
    ).alias("record")
    records = records.filter(
        F.isnotnull("record_id")
        & record_type.isin("request", "metadata", *_ANCHOR_TYPES)
    )[columns]
    # Responses hold most of the bytes and already have their capture id, so they skip the join and shuffle only once.
    responses = records.filter(record_type.isin(*_ANCHOR_TYPES)).select(
        F.col("record_id").alias("capture_id"), record
    )
    non_responses = records.filter(~record_type.isin(*_ANCHOR_TYPES)).join(
        _capture_ids(records), "record_id", "left"
    )
    keyed_records = responses.union(
        non_responses.select(F.coalesce("capture_id", "record_id"), record)
    )

    def filter_by_type(*types: str) -> Column:
        return F.filter("records", lambda rec: rec.record_type.isin(*types))

    captures = keyed_records.groupBy("capture_id").agg(
        F.sort_array(F.collect_set("record")).alias("records")
    )
    return captures.select(
        "capture_id",
        F.get(filter_by_type("request"), 0).alias("request"),
        F.get(filter_by_type(*_ANCHOR_TYPES), 0).alias("response"),
        filter_by_type("metadata").alias("metadata"),
    )


def metadata_field(name: str) -> Column:
    """Return the first value of field ``name`` in a capture's metadata records. ``name`` must be lower-case."""
    return F.get(
        F.filter(F.flatten("metadata.fields"), lambda field: field["name"] == name), 0
    ).value


def resolve_revisits(captures: DataFrame, **expressions: Column) -> DataFrame:
    """Add ``original``, a struct of ``expressions`` evaluated on the capture that stores each capture's payload.

    That is the capture itself, or the referenced capture for a revisit. ``original`` is null if that capture is
    missing. ``captures`` is scanned several times, so materialise it first.
    """
    original = F.struct(
        *(column.alias(name) for name, column in expressions.items())
    ).alias("original")
    responses = captures.filter("response.record_type = 'response'")
    originals = responses.select(F.col("capture_id").alias("_holder"), original)
    keyed_captures = captures.drop("original").withColumn(
        "_holder", F.coalesce("response.refers_to", "capture_id")
    )
    return salted_join(keyed_captures, originals, "_holder", "capture_id", "left").drop(
        "_holder"
    )
