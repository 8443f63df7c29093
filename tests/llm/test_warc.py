"""WARC read/write tests. All pages and archives are synthetic; some are deliberately corrupted."""

import gzip
from hashlib import sha1
from io import BytesIO

import pytest
from pyspark.errors import PySparkException

from shelfledger.llm.corpus_jobs import archive_pages
from shelfledger.llm.warc_records import encode_record, read_records
from shelfledger.llm.warc_sink import write_warc
from shelfledger.llm.warc_source import WarcReader, read_warc
from tests.comparison import assert_same_rows, query_rows, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns

LARGE, SMALL = "é" * 500, "é" * 499 + "x"
PAGES = [
    (1, "http://a.example/1", LARGE),
    *[(9, "http://a.example/9", LARGE)] * 2,
    (-3, None, LARGE),
    (None, "http://a.example/no-id", LARGE),
    (4, "http://a.example/\r\nWARC-Type: revisit", SMALL),
    (5, "", SMALL),
    (6, "http://a.example/ü", None),
    (7, "http://a.example/7", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (2**62, "http://a.example/long", prose(1, 200_000)),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df)


def expected_warc_rows(rows) -> list[tuple]:
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            row[0] for row in rows if row[2] == html and row[0] is not None
        )
        is_revisit = len(payload) >= 1000 and page_id not in (None, canonical_id)
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference)
        )
    return expected


def test_job_returns_response_and_revisit_records(spark, sample):
    for rows in (PAGES, [], query_rows(sample, "SELECT page_id, url, html FROM pages")):
        assert_same_rows(
            archive_pages(spark, {"pages": pages(spark, rows)}),
            expected_warc_rows(rows),
        )


def test_job_computes_size_and_digest_from_stored_payloads_not_headers(
    spark, tmp_path, monkeypatch
):
    # Simulate corruption: overwrite the stored body and extend it two bytes into the HTTP header.
    corrupt_payload = b"?" * 1002

    def write_and_corrupt(df, folder):
        write_warc(df, folder, gzip_level=None)
        for path in (tmp_path / "warc").glob("part-*"):
            original_bytes = b"1000\r\n\r\n" + LARGE.encode()
            path.write_bytes(
                path.read_bytes().replace(
                    original_bytes, b"10\r\n\r\n" + corrupt_payload
                )
            )

    monkeypatch.setattr("shelfledger.llm.corpus_jobs.write_warc", write_and_corrupt)
    records_df = archive_pages(spark, {"pages": pages(spark, PAGES[:2])}, str(tmp_path))
    size_and_digest = (len(corrupt_payload), sha1(corrupt_payload).hexdigest())
    assert_same_rows(
        records_df,
        [(1, *size_and_digest, "revisit", 9), (9, *size_and_digest, "response", None)],
    )


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_payloads_round_trip_directly_or_via_revisit_records(
    spark, tmp_path, gzip_level
):
    output_dir = tmp_path / "my crawl"
    write_warc(
        pages(spark, PAGES).coalesce(1),
        str(output_dir),
        gzip_level=gzip_level,
        file_bytes=900,
    )
    records = read_warc(spark, str(output_dir)).collect()
    payloads = {record.record_id: record.payload for record in records}
    assert_same_rows(
        [
            (record.page_id, payloads[record.refers_to_record or record.record_id])
            for record in records
        ],
        [(page_id, (html or "").encode()) for page_id, _, html in PAGES],
    )
    assert "http://a.example/%0D%0AWARC-Type:%20revisit" in {
        record.url for record in records
    }
    file_contents = [path.read_bytes() for path in output_dir.glob("part-*")]
    assert len(file_contents) > 2
    assert all(
        (gzip.decompress(data) if gzip_level else data)[:8] == b"WARC/1.1"
        for data in file_contents
    )


def test_predicate_pushdown_matches_spark_and_does_not_leak_across_queries(
    spark, tmp_path
):
    write_warc(pages(spark, PAGES).coalesce(1), str(tmp_path / "crawl"))
    records_df = read_warc(spark, str(tmp_path / "crawl"))
    reference_df = spark.createDataFrame(records_df.collect(), records_df.schema)
    for predicate in (
        "record_type = 'revisit' AND page_id > 0",
        "url NOT LIKE '%/9' AND page_id NOT IN (4, 5)",
        "url IS NULL OR payload_bytes = 0",
        "page_id IS NULL AND length(payload) > 5",
    ):
        pushdown_df = read_warc(spark, str(tmp_path / "crawl"), where=predicate)
        assert_same_rows(pushdown_df, reference_df.filter(predicate))
        assert_same_rows(records_df.filter(predicate), reference_df.filter(predicate))
    assert records_df.count() == len(PAGES)
    revisits_df, responses_df = (
        records_df.filter(records_df.record_type == t) for t in ("revisit", "response")
    )
    assert_same_rows(revisits_df.union(responses_df), reference_df)


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, prose(1, 9000).encode(), 6)
    )
    corrupt_record[-3000:-2000] = bytes(1000)
    path = tmp_path / "a.warc.gz"
    path.write_bytes(
        corrupt_record + encode_record({"WARC-Type": "metadata"}, b"sound", 6)
    )
    metadata_df = read_warc(spark, str(path), where="record_type = 'metadata'")
    assert collect_rows(metadata_df.select("payload")) == [(b"sound",)]
    assert read_warc(spark, str(path), ["record_type"]).count() == 2
    with pytest.raises(PySparkException, match="decompressing"):
        read_warc(spark, str(path)).collect()


THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    b"Content-Length: 65\r\n\r\nHTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    b"2\r\nab\r\n1\r\nc\r\n0\r\n\r\n\r\n\r\n"
)


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC) * 2)
    records_df = read_warc(spark, str(tmp_path), ["record_type", "page_id", "payload"])
    assert_same_rows(
        records_df, [("warcinfo", None, b"info"), ("response", None, b"abc")] * 3
    )


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_WARC[:-9],
        THIRD_PARTY_WARC[:20],
        b"<html>\n\n",
        encode_record({}, b"block", 1)[:-1],
    ],
)
def test_corrupt_archive_raises_value_error(content):
    with pytest.raises(ValueError):
        list(read_records(BytesIO(content), len(content)))


def test_files_are_grouped_into_partitions_by_size(tmp_path):
    for name, size in {"a": 40, "b": 50, "c": 300, "d": 10}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    partitions = WarcReader(
        str(tmp_path), [], partition_bytes=100, min_partitions=1
    ).partitions()
    assert [len(partition.value) for partition in partitions] == [2, 1, 1]
