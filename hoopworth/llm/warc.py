"""A content-addressed web archive with WARC 1.1 import and export.

An archive is a directory with two Parquet tables. ``payloads`` holds the deduplicated payloads, keyed by
SHA-256 digest. ``headers`` holds the exact bytes that precede each record's payload, the payload
``digest``, and whether the payload is ``inline``: embedded in the record, as in a response, rather than
referenced, as in a revisit. Joining the tables reconstructs the original records byte for byte. Digests
are computed from the payload bytes on write and verified on every read.
"""

import gzip
import re
from collections.abc import Iterator
from io import BufferedReader, BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring_index,
    when,
)

from hoopworth.llm.documents import freeing_shuffles, materialize, to_utf8_bytes
from hoopworth.operators.relational import skew_aware_join

RECORD_TERMINATOR = b"\r\n\r\n"
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_BATCH_BYTES = 2**23
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)\s*$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def archive_pages(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among pages with identical payloads
    of at least ``min_revisit_bytes``, the one with the smallest id becomes a response record and the rest
    become revisit records. Smaller payloads are always responses. Rows that tie for the smallest id are all
    responses, and null ids sort last. A null URL becomes ``about:blank``; whitespace in a URL is percent-encoded.
    """
    payload = to_utf8_bytes("html")
    uri = coalesce(col("url"), lit("about:blank"))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    page_metadata = materialize(
        pages.select(
            "page_id",
            uri.alias("uri"),
            sha2(payload, 256).alias("digest"),
            length(payload).alias("n_bytes"),
        )
    )
    originals = (
        page_metadata.filter(
            col("page_id").isNotNull() & (col("n_bytes") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(F.min(struct("page_id", "uri")).alias("original"))
    )
    headers = (
        skew_aware_join(page_metadata, originals, ["digest"], "left")
        .withColumn(
            "original", expr("if(page_id <=> original.page_id, NULL, original)")
        )
        .select(
            _build_page_header(captured_at).alias("header"),
            "digest",
            isnull("original").alias("inline"),
        )
    )
    _write_archive(headers, pages.select(payload.alias("payload")), location)


def archive_records(records: DataFrame, location: str) -> None:
    """Write ``records`` (``header`` and ``payload`` bytes, as returned by :func:`read_warc_files`) to a new archive."""
    records = records.select("header", to_utf8_bytes("payload").alias("payload"))
    headers = records.select(
        "header", sha2("payload", 256).alias("digest"), lit(True).alias("inline")
    )
    _write_archive(headers, records, location)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per record: the exact ``record`` bytes, ``header``, full ``payload`` and payload ``digest``.

    The read fails if a payload is missing or does not match its digest.
    """
    digest_matches = sha2("payload", 256) == col("digest")
    payloads = (
        spark.read.schema("digest string, payload binary")
        .parquet(f"{location}/payloads")
        .filter(digest_matches)
    )
    headers = spark.read.schema("header binary, digest string, inline boolean").parquet(
        f"{location}/headers"
    )
    missing_payload_error = raise_error(
        concat(lit("the archive has no intact payload with the digest "), "digest")
    )
    joined = skew_aware_join(headers, payloads, ["digest"], "left").withColumn(
        "payload", coalesce("payload", missing_payload_error)
    )
    inline_payload = when(col("inline"), col("payload")).otherwise(lit(b""))
    return joined.select(
        concat("header", inline_payload, lit(RECORD_TERMINATOR)).alias("record"),
        "header",
        "payload",
        "digest",
    )


def extract_header_field(header_col: str, name: str) -> Column:
    """Extract a WARC field from a column of headers or full records; null if the field is missing or empty."""
    fields = substring_index(
        col(header_col).cast("string"), RECORD_TERMINATOR.decode(), 1
    )
    return nullif(
        regexp_extract(fields, rf"\r\n(?i:\Q{name}\E):[ \t]*([^\r\n]*)", 1), lit("")
    )


def write_warc_files(
    records: DataFrame, location: str, records_per_file: int = 10_000
) -> None:
    """Write the ``record`` column to a new directory as gzipped WARC files, which Spark names ``part-*.txt.gz``."""
    # The text writer preserves raw bytes, and its commit protocol discards the output of failed tasks.
    unterminated_record = expr(
        f"string(substring(record, 1, length(record) - {len(RECORD_TERMINATOR)}))"
    )
    writer = records.select(unterminated_record).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(location, compression="gzip", lineSep=RECORD_TERMINATOR.decode())


def read_warc_files(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record: ``header`` (including any HTTP header) and ``payload``.

    Each task holds one raw file in memory and decompresses it record by record. A malformed or truncated
    file fails the job.
    """
    files = spark.read.format("binaryFile").load(location).select("path", "content")
    return files.mapInArrow(_parse_files, "header binary, payload binary")


def _write_archive(headers: DataFrame, payloads: DataFrame, location: str) -> None:
    """Write the deduplicated payloads, then the headers, so that an archive with headers is complete."""
    spark = headers.sparkSession
    distinct_payloads = payloads.select(
        sha2("payload", 256).alias("digest"), "payload"
    ).distinct()
    with freeing_shuffles(spark):
        distinct_payloads.write.parquet(f"{location}/payloads", compression="zstd")
        digest_counts = (
            spark.read.schema("digest string")
            .parquet(f"{location}/payloads")
            .groupBy("digest")
            .count()
        )
        if not digest_counts.filter("count > 1").isEmpty():
            raise ValueError("two different payloads have the same digest")
        headers.write.parquet(f"{location}/headers", compression="zstd")


def _build_record_id(page_id_col: str, uri_col: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same bytes."""
    hex_digest = sha2(concat_ws(" ", page_id_col, uri_col, "digest"), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_page_header(captured_at: str) -> Column:
    """Build the WARC fields and HTTP header from a page's metadata. ``original`` is null for a response record."""
    is_revisit = col("original").isNotNull()
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        col("n_bytes").cast("string"),
        lit("\r\n\r\n"),
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id", "uri"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": when(
            is_revisit, _build_record_id("original.page_id", "original.uri")
        ),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(is_revisit, captured_at),
        PAGE_ID: col("page_id"),
        REFERS_TO_PAGE_ID: col("original.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header).cast("bigint")
        + when(is_revisit, 0).otherwise(col("n_bytes")),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"header": pa.binary(), "payload": pa.binary()})
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for header, payload in _parse_file(path.as_py(), content.as_py()):
                records.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_file(path: str, content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = BufferedReader(
        gzip.open(BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else BytesIO(content)
    )
    while version := stream.readline():
        lines = [version]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        fields = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(fields)
        block = (
            stream.read(int(length_match[1]))
            if length_match and version.startswith(b"WARC/")
            else None
        )
        if block is None or stream.read(len(RECORD_TERMINATOR)) != RECORD_TERMINATOR:
            raise ValueError(
                f"{path} has a malformed or truncated record: {fields[:200]!r}"
            )
        http_header, blank_line, body = block.partition(b"\r\n\r\n")
        yield (
            (fields + http_header + blank_line, body)
            if blank_line and _HTTP_CONTENT_TYPE_PATTERN.search(fields)
            else (fields, block)
        )
