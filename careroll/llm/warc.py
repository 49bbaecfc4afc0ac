"""Write pages as WARC archives, and read archives that may contain segmented records.

Each archive is streamed by one task. A record's segments may span files, so continuation records
are grouped by origin id, sorted by segment number and joined to the first segment. Segment numbers
and total length are validated before the chunked transfer encoding is decoded, since a segment can
end in the middle of a chunk. Unsegmented records are never shuffled.
"""

import base64
import gzip
import io
import re
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from careroll.functions.columns import format_iso_timestamp
from careroll.llm.files import (
    BUFFER_BYTES,
    list_files,
    open_file,
    task_output_path,
    write_file_atomic,
)
from careroll.llm.warc_format import (
    encode_chunks,
    format_segments,
    parse_archive,
    parse_http,
    payload_digest,
)
from careroll.operators.ranking import deduplicate_by_key
from careroll.operators.skew import HotKeys, broadcast_if_small
from careroll.sources import filesystem
from careroll.sources.scratch import materialize, materialize_with_metrics

SEGMENT_BYTES = 2**14
CHUNK_BYTES = 2**12
GZIP_LEVEL = 1

# A task flushes its parsed records as a batch once they reach this size.
BATCH_BYTES = 2**22
HEADER_BYTES = 512

HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PARSED_SCHEMA = "file string, headers map<string, string>, block binary"
_DECODED_SCHEMA = "http_status int, payload binary, payload_digest string"


def _record_id(*values: Column | str) -> Column:
    """Build a deterministic name-based UUID, so task retries and revisits compute the same id."""
    digest = F.md5(F.to_json(F.struct(*values)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    url, original_id = page["url"], page["refers_to"]
    headers = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "WARC-Profile": original_id and REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "Content-Type": "application/http; msgtype=response",
    }
    body = b"" if original_id else encode_chunks(page["payload"], chunk_bytes)
    return format_segments(headers, HTTP_HEAD + body, segment_bytes)


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``: the original's record id for duplicate payloads, otherwise null."""
    original_id = F.max(F.struct("page_id", "record_id"))["record_id"]
    duplicates, metrics = materialize_with_metrics(
        pages.where(F.length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(original_id.alias("original"), F.count("*").alias("copies"))
        .where("copies > 1"),
        payloads=F.count("*"),
        most_copies=F.zeroifnull(F.max("copies")),
    )
    hot_keys = HotKeys.of(pages, ["sha1"], at_most=metrics["most_copies"])
    joined = hot_keys.join(
        pages, broadcast_if_small(duplicates, metrics["payloads"]), ["sha1"], "left"
    )
    return joined.select(
        *pages.columns, F.nullif("original", "record_id").alias("refers_to")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    crawl_time: datetime,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` into a new folder; return each ``file`` and ``size``.

    Each task writes one archive, compressing every record separately. The payload is the UTF-8 HTML
    (empty for null) with chunked transfer encoding. Blocks longer than ``segment_bytes`` are split
    into continuation records. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest id is written as a response and the others as revisit records.

    Null ids rank lowest, and rows identical in all three columns produce identical records. A null
    id or URL is omitted from the headers, and spaces and control characters in a URL are
    percent-encoded. Other columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    date = f"{format_iso_timestamp(crawl_time)}Z"
    folder = filesystem.make_new_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(record, GZIP_LEVEL, mtime=0)
            for batch in batches
            for page in batch.to_pylist()
            for record in _format_page_records(page, date, segment_bytes, chunk_bytes)
        )
        if first_member := next(members, None):
            file = task_output_path(folder, ".warc.gz")
            size = write_file_atomic(file, chain([first_member], members))
            yield pa.record_batch({"file": [file], "size": [size]})

    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages_with_ids = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("sha1", F.sha1("payload"))
        .withColumn("record_id", _record_id("page_id", "url", "sha1"))
    )
    marked_pages = _mark_revisits(pages_with_ids, min_revisit_bytes)
    return materialize(
        marked_pages.mapInArrow(write_partition, "file string, size long")
    )


def _scan_archives(spark: SparkSession, path: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_PARSED_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with io.BufferedReader(open_file(file), BUFFER_BYTES) as stream:
                for headers, block in parse_archive(stream):
                    records.append(
                        {"file": file, "headers": list(headers.items()), "block": block}
                    )
                    buffered_bytes += HEADER_BYTES + len(block or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return list_files(spark, path).mapInArrow(parse_partition, _PARSED_SCHEMA)


def _header(name: str, data_type: str = "string") -> Column:
    return F.col("headers")[name.lower()].try_cast(data_type)


def _logical_id() -> Column:
    return F.coalesce(_header("WARC-Segment-Origin-ID"), _header("WARC-Record-ID"))


def _reassemble_segments(records: DataFrame) -> DataFrame:
    """Return each logical record's ``file``, ``headers``, ordered ``blocks`` and any ``fault``."""
    number = _header("WARC-Segment-Number", "long")
    is_continuation = _header("WARC-Type").eqNullSafe("continuation")
    is_segment = F.col("block").isNotNull() & (is_continuation | number.isNotNull())
    unsegmented = records.where(~is_segment).select(
        "file",
        "headers",
        F.array("block").alias("blocks"),
        F.when(F.col("block").isNull(), "damaged").alias("fault"),
    )

    declared_length = _header("WARC-Segment-Total-Length", "long")
    segments = records.where(is_segment).select(
        # Fall back to the block hash so unrelated segments without an id are not grouped together.
        F.coalesce(_logical_id(), F.md5("block")).alias("origin"),
        is_continuation.alias("continues"),
        F.struct(number.alias("number"), declared_length.alias("total"), "block").alias(
            "part"
        ),
        F.struct("file", "headers").alias("record"),
    )
    continuations = (
        deduplicate_by_key(
            segments.where("continues"), ["origin", "part.number"], "record.file"
        )
        .groupBy("origin")
        .agg(
            F.collect_list("part").alias("tail"),
            F.min_by("record", "part").alias("orphan"),
        )
    )
    parts = F.col("parts")
    in_sequence = parts["number"] == F.sequence(F.lit(1).cast("long"), F.size(parts))
    total = F.element_at(parts, -1)["total"]
    length = F.aggregate(
        parts, F.lit(0).cast("long"), lambda acc, x: acc + F.length(x["block"])
    )
    fault = (
        F.when(
            F.col("record").isNull() | ~in_sequence | total.isNull(), "missing_segment"
        )
        .when(total != length, "wrong_length")
        .alias("fault")
    )
    all_parts = F.array_compact(
        F.array_prepend(F.coalesce("tail", F.array()), F.col("part"))
    )
    reassembled = (
        segments.where("NOT continues")
        .join(continuations, "origin", "full")
        .withColumns(
            {"parts": F.sort_array(all_parts), "known": F.coalesce("record", "orphan")}
        )
        .select("known.*", parts["block"].alias("blocks"), fault)
    )
    return unsegmented.unionByName(reassembled)


def _decode(blocks: Column, is_http: Column) -> Column:
    decoded_type = to_arrow_type(StructType.fromDDL(_DECODED_SCHEMA))

    def decode_record(parts: list[bytes] | None, is_http: bool | None) -> tuple:
        if parts is None:
            return None, None, None
        status, payload = (
            parse_http(b"".join(parts)) if is_http else (None, b"".join(parts))
        )
        return status, payload, None if payload is None else payload_digest(payload)

    @F.arrow_udf(_DECODED_SCHEMA)
    def decode(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_record, blocks.to_pylist(), is_http.to_pylist()), decoded_type
        )

    return decode(blocks, is_http)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one row per logical record.

    The columns are ``file``, ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to``,
    ``headers`` (keyed by lowercase name), ``segments``, ``http_status``, ``payload``,
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1) and ``status``. Content encoding is not
    decoded. Revisit records have no payload of their own; see ``resolve_revisits``.

    No record is dropped silently. The status is ``ok`` or ``wrong_digest``, or, with a null payload,
    ``damaged``, ``missing_segment``, ``wrong_length`` or ``bad_chunks``. After corrupt data, reading
    resumes at the next record or gzip member. Duplicate records each produce a row, but duplicate
    continuations count once. Missing headers are null. An empty folder gives no rows.
    """
    fault = F.col("fault")
    payload = F.col("decoded.payload")
    is_http = F.lower(_header("Content-Type")).startswith("application/http")
    has_payload = ~_header("WARC-Type").eqNullSafe("revisit")
    declared = F.regexp_extract(
        F.upper(_header("WARC-Payload-Digest")), r"^SHA-?1:(\w{32})$", 1
    )
    mismatch = (
        has_payload & (declared != "") & (declared != F.col("decoded.payload_digest"))
    )
    status = (
        F.when(payload.isNull(), "bad_chunks")
        .when(mismatch, "wrong_digest")
        .otherwise("ok")
    )
    return (
        _reassemble_segments(materialize(_scan_archives(spark, path)))
        .withColumn(
            "decoded", _decode(F.when(fault.isNull(), F.col("blocks")), is_http)
        )
        .select(
            "file",
            _logical_id().alias("record_id"),
            _header("WARC-Type").alias("record_type"),
            _header("WARC-Target-URI").alias("url"),
            _header("WARC-Page-ID", "long").alias("page_id"),
            _header("WARC-Refers-To").alias("refers_to"),
            "headers",
            F.size("blocks").alias("segments"),
            "decoded.http_status",
            F.when(has_payload, payload).alias("payload"),
            F.when(has_payload, F.length(payload).cast("long")).alias("payload_bytes"),
            F.when(has_payload, F.col("decoded.payload_digest")).alias(
                "payload_digest"
            ),
            F.coalesce(fault, status).alias("status"),
        )
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit refers to.

    The struct is null for non-revisit records and when the original is not found. Only the revisits
    and the requested columns are shuffled, and the join key is salted for heavily revisited records.
    """
    is_revisit = (
        F.col("record_type").eqNullSafe("revisit") & F.col("refers_to").isNotNull()
    )
    revisits = records.where(is_revisit)
    others = records.where(~is_revisit)
    originals = deduplicate_by_key(
        others.where("status = 'ok'"), ["record_id"], "file"
    ).select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    resolved = HotKeys.of(revisits, ["refers_to"]).join(
        revisits, originals, ["refers_to"], "left"
    )
    return others.unionByName(resolved, allowMissingColumns=True)
