import gzip
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from hoopworth.llm import jobs, plain_sql, warc
from tests.llm.corpus import (
    make_corpus_df,
    generate_text,
    run_duckdb_query,
    write_corpus,
)
from tests.support.tables import assert_same_rows

# Page 6 embeds WARC syntax in its body and URL to test record and header injection.
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Refers-To-Page-ID: 9\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
PAGES = [
    (7, "http://a.example/7", "é" * 50),
    (3, "http://a.example/3", "é" * 50),
    (3, "http://a.example/3", "é" * 50),
    (None, None, "é" * 50),
    (4, "http://a.example/4", "x" * 99),
    (5, "http://a.example/5", "x" * 99),
    (6, "http://a.example/\r\nWARC-Page-ID: 9", FAKE_WARC_RECORD),
    (8, "http://a.example/8", None),
    (9, "http://a.example/9", ""),
    (None, "http://a.example/long", generate_text(1, 300_000)),
]


def read_record_counts(spark, archive_path):
    return Counter(
        bytes(row.record)
        for row in warc.read_archive(spark, str(archive_path))
        .select("record")
        .collect()
    )


def test_job_lists_edge_case_pages(spark, tmp_path):
    rows = jobs.warc_archive(spark, write_corpus(tmp_path, pages=PAGES)).collect()
    payloads = [(html or "").encode() for _, _, html in PAGES]
    types_and_refs = [
        ("revisit", 3) if i in (0, 3) else ("response", None) for i in range(len(PAGES))
    ]
    assert Counter(rows) == Counter(
        (page[0], len(payload), sha256(payload).hexdigest(), *type_and_ref)
        for page, payload, type_and_ref in zip(PAGES, payloads, types_and_refs)
    )


def test_records_round_trip_through_warc_files(spark, tmp_path):
    first_archive, warc_dir, second_archive = (
        str(tmp_path / name) for name in ("first", "files", "second")
    )
    warc.archive_pages(make_corpus_df(spark, PAGES, "pages"), first_archive)
    assert spark.read.parquet(f"{first_archive}/payloads").count() == 5
    warc.write_warc_files(
        warc.read_archive(spark, first_archive), warc_dir, records_per_file=3
    )
    warc.archive_records(warc.read_warc_files(spark, warc_dir), second_archive)

    record_counts = read_record_counts(spark, first_archive)
    assert (
        record_counts.total() == len(PAGES)
        and read_record_counts(spark, second_archive) == record_counts
    )
    written_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "files").glob("part-*")
    )
    assert len(written_bytes) == sum(map(len, record_counts.elements())) and all(
        record in written_bytes for record in record_counts
    )

    field_names = ("WARC-Record-ID", "WARC-Refers-To", warc.PAGE_ID)
    fields = (
        warc.read_archive(spark, first_archive)
        .select(*(warc.extract_header_field("header", name) for name in field_names))
        .collect()
    )
    assert {refers_to for _, refers_to, _ in fields if refers_to} == {
        record_id for record_id, _, page_id in fields if page_id == "3"
    }


def test_third_party_records_are_preserved_byte_for_byte(spark, tmp_path):
    body = bytes(range(256))
    headers = [
        b"WARC/1.0\r\nwarc-type:resource\r\nX-Note: a\r\n  folded \xff\r\ncontent-length:  256\r\n\r\n",
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: 272\r\n\r\nHTTP/1.0 200\r\n\r\n",
    ]
    records = [header + body + warc.RECORD_TERMINATOR for header in headers]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive_path = str(tmp_path / "archive")
    warc_dir = str(tmp_path / "files")
    warc.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/*.warc*"), archive_path
    )
    assert read_record_counts(spark, archive_path) == Counter(records * 2)
    assert spark.read.parquet(f"{archive_path}/payloads").count() == 1
    warc.write_warc_files(warc.read_archive(spark, archive_path), warc_dir)
    assert [row.payload for row in warc.read_warc_files(spark, warc_dir).collect()] == [
        body
    ] * 4


def test_raises_on_corrupt_input(spark, tmp_path):
    # Both inputs are corrupted on purpose.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="malformed or truncated"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()

    warc.archive_pages(make_corpus_df(spark, PAGES[:1], "pages"), f"{tmp_path}/good")
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    corrupted_df = spark.read.parquet(f"{tmp_path}/good/payloads").withColumn(
        "payload", lit(b"other")
    )
    corrupted_df.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="no intact payload"):
        read_record_counts(spark, tmp_path / "bad")


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    duplicate_pages = [
        (
            page_id,
            f"http://a.example/{page_id}",
            generate_text(page_id % 7, page_id % 7 * 8),
        )
        for page_id in range(60)
    ]
    for data_dir in (sample_dir, write_corpus(tmp_path, pages=duplicate_pages)):
        assert_same_rows(
            jobs.warc_archive(spark, data_dir),
            run_duckdb_query(plain_sql.ARCHIVED_PAGES_SQL, data_dir),
        )
