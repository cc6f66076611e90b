"""Build WARC 1.1 records as DataFrame rows, and read and write WARC files.

A record consists of its ``head``, its ``payload`` and two CRLFs. The head is every byte before the
payload: the WARC header and, for HTTP message records, the HTTP header.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.folders import list_names, resolve_path
from lobbyledger.llm.frames import (
    Batches,
    map_batches,
    shuffle_cleanup,
    store,
    text_or_empty,
)
from lobbyledger.operators.joins import skew_join

RECORD_END = "\r\n\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_BATCH = 500
GZIP_LEVEL = 3

_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_MESSAGE = re.compile(rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE)
_BLANK_LINE = re.compile(rb"\n\r?\n")


def page_payload() -> Column:
    """Return the ``html`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("html").cast("binary"), F.lit(b""))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(RECORD_END))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    name_hash = F.md5(F.concat_ws(":", page_id_col, F.hex("digest")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri() -> Column:
    uri = F.coalesce(F.nullif(text_or_empty("url"), F.lit("")), F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def build_record_headers(
    pages: DataFrame, min_revisit_bytes: int = 1000, date: str = UNKNOWN_DATE
) -> DataFrame:
    """Build the record ``head`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes the response record and its duplicates become revisit records. Payloads are
    compared by SHA-256 and are not shuffled.

    A null ``page_id`` ranks lowest, and all rows that tie for the largest are responses. Rows with
    the same id and payload share a record id. A null or empty ``url`` becomes ``about:blank``, and
    whitespace in a URL is percent-encoded.

    Returns:
        ``head`` and the payload's SHA-256 ``digest``. The digest is null for revisit records.
    """
    payload = page_payload()
    page_metadata = store(
        pages.select(
            F.col("page_id").cast("long"),
            _target_uri().alias("uri"),
            F.octet_length(payload).alias("size"),
            F.sha1(payload).alias("sha1"),
            F.unhex(F.sha2(payload, 256)).alias("digest"),
        )
    )
    size = F.col("size")
    by_digest = page_metadata.where(size >= min_revisit_bytes).groupBy("digest")
    responses = by_digest.agg(
        F.max("page_id").alias("response"), F.count("*").alias("copies")
    )
    joined_pages = skew_join(
        page_metadata, responses.where(F.col("copies") > 1), "digest", "left"
    )
    is_revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("response")
    )

    media_type = F.lit("text/html; charset=utf-8")
    http_header = _build_header(
        "HTTP/1.1 200 OK", {"Content-Type": media_type, "Content-Length": size}
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("response")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    head = F.concat(_build_header("WARC/1.1", fields), http_header).cast("binary")
    return joined_pages.select(
        head.alias("head"), F.when(~is_revisit, F.col("digest")).alias("digest")
    )


def header_field(name: str) -> Column:
    """Extract a WARC header field from ``head``, or null if it is missing."""
    pattern = rf"(?i)\A(?:[^\r\n]++\r?\n)*?{name}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.col("head").cast("string"), pattern, 1), F.lit("")
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Extract metadata from ``records`` (``head``, ``payload``), resolving revisits to responses.

    Returns:
        ``page_id``, ``url``, ``record_type``, the ``payload_bytes`` and SHA-1 ``payload_digest``
        computed from the full payload, and the page that a revisit ``refers_to``. The last three
        are null for a revisit whose response is not among the records.
    """
    metadata = store(
        records.select(
            header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("target"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_info = F.struct("page_id", "payload_bytes", "payload_digest")
    by_id = metadata.where(~is_revisit).groupBy(F.col("record_id").alias("target"))
    responses = by_id.agg(F.max(payload_info).alias("full"))
    resolved_revisits = skew_join(
        metadata.where(is_revisit), responses, "target", "left"
    )
    non_revisits = metadata.where(~is_revisit).withColumn("full", payload_info)
    return non_revisits.unionByName(resolved_revisits).select(
        "page_id",
        "url",
        "record_type",
        "full.payload_bytes",
        "full.payload_digest",
        F.when(is_revisit, F.col("full.page_id")).alias("refers_to"),
    )


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which the writer's line separator restores.

    A gzip member ends with the high byte of its uncompressed size, which is 0 below 16 MB. If that
    byte is nonzero, an empty member is appended so that the output still ends in 0.
    """
    member = gzip.compress(record, GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write ``records`` to a new directory of ``.warc.gz`` files, gzipping each record separately.

    This lets a reader seek to any record. Spark's text writer passes bytes through unchanged and
    commits each file only once it is complete. Its line separator supplies each record's last byte.
    """

    def compress(batches: Batches) -> Batches:
        for batch in batches:
            members = [
                _gzip_without_trailing_zero(record.as_py())
                for record in batch["record"]
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    spark = records.sparkSession
    serialized = records.select(
        F.concat("head", "payload", F.lit(RECORD_END.encode())).alias("record")
    )
    members = map_batches(serialized, compress, "member binary").select(
        F.col("member").cast("string")
    )
    with shuffle_cleanup(spark):
        members.write.option("maxRecordsPerFile", records_per_file).text(
            path, "none", lineSep="\0"
        )
    for name in list_names(spark, path):
        if name.endswith(".txt"):
            fs, source_path = resolve_path(spark, f"{path}/{name}")
            _, target_path = resolve_path(
                spark, f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )
            if not fs.rename(source_path, target_path):
                raise OSError(f"Could not rename {source_path} to {target_path}")


def _split_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    for line in stream:
        if not line.strip():
            continue
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{file_path} has no WARC header at {header[:60]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"{file_path} has a record that is not as long as its header says"
            )
        payload_start = 0
        if _HTTP_MESSAGE.search(header):
            payload_start = (
                blank_line.end()
                if (blank_line := _BLANK_LINE.search(block))
                else len(block)
            )
        yield header + block[:payload_start], block[payload_start:]


def _read_file_records(
    content: pa.Buffer, file_path: str
) -> Iterator[tuple[bytes, bytes]]:
    is_gzipped = content[:2].to_pybytes() == b"\x1f\x8b"
    stream = pa.input_stream(content, compression="gzip" if is_gzipped else None)
    try:
        yield from _split_records(io.BufferedReader(stream, 1 << 18), file_path)
    except OSError as error:
        raise ValueError(f"{file_path} cannot be inflated: {error}") from error


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``head`` and ``payload`` of each record in the WARC files under ``path``.

    Files may be uncompressed, gzipped as a whole or gzipped per record. A task loads the raw file
    into memory, so it must be under 2 GB, and decompresses it incrementally. A corrupt file raises
    an error that includes its path.
    """

    def parse_files(batches: Batches) -> Batches:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = _read_file_records(content.as_buffer(), file_path)
                while chunk := list(islice(records, RECORDS_PER_BATCH)):
                    yield pa.record_batch(
                        list(map(pa.array, zip(*chunk))), ["head", "payload"]
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, parse_files, "head binary, payload binary")
