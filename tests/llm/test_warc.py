"""Tests for WARC reading and writing. All data is synthetic, and some is deliberately corrupt."""

import gzip
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from careroll.errors import RegistryError
from careroll.llm.queries import archived_pages
from careroll.llm.warc import HTTP_HEAD, read_archives, resolve_revisits, write_archives
from careroll.llm.warc_format import (
    decode_chunks,
    encode_chunks,
    format_record,
    format_segments,
    parse_archive,
    parse_records,
)
from careroll.sources.tables import create_local_dataframe
from tests.llm.support import assert_matches_sql, generate_text
from tests.support import RUN_TIME, assert_rows

BODY = bytes(range(256))


def pages(spark, rows):
    df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(3)
    return df.selectExpr("*", "1 AS payload", "1 AS sha1", "1 AS original")


def response(name, **extra_headers):
    content_type = "application/http;msgtype=response"
    return {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": content_type,
        **extra_headers,
    }


def segments(name):
    return list(
        format_segments(response(name), HTTP_HEAD + encode_chunks(BODY, 50), 33)
    )


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips_and_detects_truncation(body, chunk_size):
    encoded = encode_chunks(body, chunk_size)
    assert decode_chunks(encoded) == body
    assert decode_chunks(encoded[:-5]) is None


def test_decoding_ignores_chunk_extensions_and_trailers():
    encoded = (
        b"4;name=value\r\nWiki\r\nA \r\n0\r\n\r\npedia\r\n000\r\nExpires: never\r\n\r\n"
    )
    assert decode_chunks(encoded) == b"Wiki0\r\n\r\npedia"


def test_format_record_uses_standard_warc_layout():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert format_record({"WARC-Type": "resource", "WARC-Date": None}, b"hi") == record


def test_parser_unfolds_headers_and_resumes_after_malformed_data():
    record = b"WARC/1.0\r\nwarc-type:resource\r\nNote: a\r\n  b\r\n"
    record += b"CONTENT-LENGTH: 2\r\n\r\nhi\r\n\r\n"
    expected_record = (
        {"warc-type": "resource", "note": "a b", "content-length": "2"},
        b"hi",
    )
    actual = list(parse_records(io.BytesIO(record + b"junk\nmore junk\n" + record)))
    assert actual == [expected_record, ({}, None), expected_record]


def parse_blocks(archive):
    return [block for _, block in parse_archive(io.BufferedReader(io.BytesIO(archive)))]


@given(st.lists(st.integers(0, 70_000), min_size=1, max_size=5), st.booleans())
def test_reads_gzip_members_of_any_size(sizes, compressible):
    blocks = [
        bytes(size) if compressible else random.Random(0).randbytes(size)
        for size in sizes
    ]
    records = [format_record({}, block) for block in blocks]
    assert parse_blocks(b"".join(map(gzip.compress, [b"", *records, b""]))) == blocks
    assert parse_blocks(gzip.compress(b"".join(records))) == blocks


def test_truncated_or_corrupt_gzip_member_does_not_affect_other_members():
    blocks = [generate_text(n, 40).encode() for n in range(4)]
    first, second, *rest = (
        gzip.compress(format_record({}, block), mtime=0) for block in blocks
    )
    for offset in range(10, len(second)):
        flipped = (
            second[:offset] + bytes([second[offset] ^ 0xFF]) + second[offset + 1 :]
        )
        for corrupted in (second[:offset], flipped, flipped + bytes(50_000)):
            actual = parse_blocks(b"".join([first, corrupted, *rest]))
            assert (
                actual[0] == blocks[0] and None in actual and actual[-2:] == blocks[2:]
            )


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_text = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n😀"
    long_text = generate_text(1, 100_000)
    rows = [
        (1, "http://a/", None),
        (2, None, ""),
        (3, "http://b/é x\r\nWARC-Type: y", warc_like_text),
    ]
    rows += [
        (4, "", long_text),
        (5, "c", long_text),
        (5, "c", long_text),
        (None, "d", long_text),
        (None, None, "only"),
    ]
    output_dir = f"{tmp_path}/a b"
    write_archives(
        pages(spark, rows), output_dir, RUN_TIME, segment_bytes=100, chunk_bytes=7
    )
    records_df = resolve_revisits(
        read_archives(spark, output_dir), ["page_id", "payload"]
    )
    html_expr = "string(coalesce(payload, original.payload))"
    actual_df = records_df.selectExpr(
        "page_id", "url", html_expr, "original.page_id", "status"
    )
    expected = [(1, "http://a/", "", 2), (2, None, "", None), (4, "", long_text, 5)]
    expected += [
        (3, "http://b/é%20x%0D%0AWARC-Type:%20y", warc_like_text, None),
        (None, "d", long_text, 5),
    ]
    expected += [
        (5, "c", long_text, None),
        (5, "c", long_text, None),
        (None, None, "only", None),
    ]
    assert_rows(actual_df, [(*row, "ok") for row in expected])


def test_deduplicates_payloads_unless_below_min_revisit_bytes(
    spark, tmp_path, set_conf
):
    set_conf("spark.careroll.rowsPerLane", "20")
    rows = [(n, f"http://a/{n}", "tiny" if n % 2 else "not found") for n in range(200)]
    write_archives(pages(spark, rows), str(tmp_path), RUN_TIME, min_revisit_bytes=5)
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)), ["page_id"])
    expected = [(n, "response", None) for n in (*range(1, 200, 2), 198)]
    expected += [(n, "revisit", 198) for n in range(0, 198, 2)]
    assert_rows(
        records_df.select("page_id", "record_type", "original.page_id"), expected
    )


def test_reassembles_segments_across_files_and_reports_error_statuses(spark, tmp_path):
    short_segments = segments("short")
    short_segments[1] = (
        short_segments[1].replace(b"Content-Length: 33", b"Content-Length: 32")[:-5]
        + b"\r\n\r\n"
    )
    records = [*segments("whole")[::-1], segments("whole")[10], *short_segments]
    records += [
        *segments("no head")[1:],
        *segments("no end")[:-1],
        segments("alone")[0],
    ]
    records += [*segments("gap")[:2], *segments("gap")[3:]]
    records += [
        format_record(response("chunks"), HTTP_HEAD + b"5\r\nab"),
        format_record(
            response("digest", **{"WARC-Payload-Digest": f"sha1:{'A' * 32}"}), HTTP_HEAD
        ),
        format_record(response("plain"), b"HTTP/1.0 404 Gone\r\n\r\n5\r\nab"),
        format_record({"WARC-Type": "warcinfo", "WARC-Record-ID": "info"}, b"a: b"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(format_record(response("cut"), BODY))[:-40]
    )
    expected = [
        ("whole", "ok", BODY),
        ("short", "wrong_length", None),
        ("cut", "damaged", None),
    ]
    expected += [
        (name, "missing_segment", None)
        for name in ("no head", "no end", "alone", "gap")
    ]
    expected += [("chunks", "bad_chunks", None), ("digest", "wrong_digest", b"")]
    expected += [("plain", "ok", b"5\r\nab"), ("info", "ok", b"a: b")]
    actual_df = read_archives(spark, str(tmp_path))
    assert_rows(actual_df.select("record_id", "status", "payload"), expected)


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path), RUN_TIME).count() == 0
    assert resolve_revisits(read_archives(spark, str(tmp_path))).count() == 0


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(RegistryError, match="not empty"):
        write_archives(pages(spark, []), str(tmp_path), RUN_TIME)


def test_archived_pages_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, archived_pages, sample_dir)
