"""Test that WARC archives round-trip losslessly. All pages, URLs and corrupt records are synthetic."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from loadledger.llm.frames import materialise
from loadledger.llm.warc import (
    assemble_captures,
    metadata_field,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.builders import make_df, rows_of
from tests.llm.corpora import prose

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nb\r\n\r\nWARC/1."
HTML = dict(
    enumerate(
        [
            None,
            "",
            "é\x00",
            "é\x00",
            WARC_LIKE_PAYLOAD,
            "\r\n",
            "x\r\n\r\n\r",
            prose(1, 300_000),
        ]
    )
)
HTML |= dict.fromkeys(range(10, 200), "<p>a payload that most pages share</p>")


def record(kind, name, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        f"WARC-Record-ID: <{name}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archives(output_dir, *files):
    for index, records in enumerate(files):
        (output_dir / f"{index}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    return str(output_dir)


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_pages_round_trip_and_duplicates_become_revisits_of_the_lowest_id(
    spark, tmp_path, min_revisit_bytes
):
    rows = [
        (
            page_id,
            f"https://site.invalid/{page_id} é\r\nX: y" if page_id else None,
            html,
        )
        for page_id, html in HTML.items()
    ]
    pages = make_df(
        spark, PAGE_SCHEMA, [*rows, rows[2], (None, None, "no id")]
    ).withColumn("payload", F.lit(0))
    output_dir = str(tmp_path / "a crawl")
    manifest_df = write_warc(
        pages.repartition(2), output_dir, min_revisit_bytes, max_file_bytes=40_000
    )
    assert manifest_df.count() > 2 and manifest_df.agg(F.sum("captures")).first()[
        0
    ] == len(HTML)

    page_id_col = metadata_field("page-id").cast("long")
    captures = materialise(
        assemble_captures(materialise(read_warc(spark, output_dir), "records")),
        "captures",
    )
    captures = resolve_revisits(
        captures, page=page_id_col, payload=F.col("response.payload")
    ).withColumn("page", page_id_col)
    captures_by_page = {capture.page: capture for capture in captures.collect()}
    assert sorted(captures_by_page) == sorted(HTML)
    for page_id, capture in captures_by_page.items():
        payload = (HTML[page_id] or "").encode()
        lowest_id = min(
            other_id
            for other_id in HTML
            if (HTML[other_id] or "") == (HTML[page_id] or "")
        )
        original_id = lowest_id if len(payload) >= min_revisit_bytes else page_id
        assert tuple(capture.original) == (original_id, payload)
        assert capture.response.record_type == (
            "response" if original_id == page_id else "revisit"
        )
        assert (
            capture.response.payload_digest
            == b32encode(sha1(payload).digest()).decode()
        )
        assert capture.response.error is None
        assert (
            capture.request.http_headers.startswith("GET /")
            and capture.response.http_status == 200
        )
    assert captures_by_page[0].response.target_uri == "about:blank"
    assert (
        captures_by_page[1].request.target_uri
        == "https://site.invalid/1%20%C3%A9%0D%0AX:%20y"
    )


def test_writes_one_gzip_member_per_record_and_rejects_non_empty_directory(
    spark, tmp_path
):
    pages = make_df(spark, PAGE_SCHEMA, [(1, "https://site.invalid/", "x")])
    write_warc(pages, str(tmp_path))
    (archive,) = tmp_path.iterdir()
    first_member = zlib.decompressobj(31).decompress(archive.read_bytes())
    assert (
        first_member.count(b"WARC/1.1") == 1
        and gzip.decompress(archive.read_bytes()).count(b"WARC/1.1") == 3
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


def test_concurrent_records_are_linked_in_either_direction_and_across_files(
    spark, tmp_path
):
    response = record(
        "response", "b", "WARC-Concurrent-To: <b-request>", block=b"\xff\xfe"
    )
    first_file = [
        record("warcinfo", "info"),
        record("metadata", "a-2", "WARC-Concurrent-To:\r\n <a>"),
    ]
    first_file += [record("request", "b-request")]
    first_file += [response, record("request", "lost", "WARC-Concurrent-To: <absent>")]
    second_file = [
        record("metadata", "b-1", "WARC-Concurrent-To: <b-request>"),
        record("response", "a"),
        response,
    ]
    second_file += [
        record("metadata", "a-1", "WARC-Concurrent-To: <b>", "WARC-Concurrent-To: <a>")
    ] * 2
    captures = assemble_captures(
        materialise(
            read_warc(spark, archives(tmp_path, first_file, second_file)), "records"
        )
    )
    assert rows_of(
        captures,
        "capture_id",
        "request.record_id",
        "response.payload",
        "metadata.record_id",
    ) == [
        ("<a>", None, b"", ["<a-1>", "<a-2>"]),
        ("<b>", "<b-request>", b"\xff\xfe", ["<b-1>"]),
        ("<lost>", "<lost>", None, []),
    ]


def test_reports_corrupt_records_and_reads_valid_ones(spark, tmp_path):
    records = [
        b"rubbish\r\n\r\n",
        record("response", "a", "WARC-Payload-Digest: sha1:AAAA", block=b"x"),
    ]
    records += [
        record("response", "b", block=b"y"),
        record("response", "c", block=b"cut off here")[:-9],
    ]
    assert rows_of(
        read_warc(spark, archives(tmp_path, records)), "record_id", "error"
    ) == [
        (None, "not a WARC record"),
        ("<a>", "the payload does not match its digest"),
        ("<b>", None),
        ("<c>", "the record is cut off"),
    ]


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert (
        write_warc(make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "none")).count() == 0
    )
    assert assemble_captures(read_warc(spark, str(tmp_path / "none"))).count() == 0
