"""Write pages to WARC archives, deduplicating large payloads."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, sha1

from shelfledger.llm import storage
from shelfledger.llm.batches import prepare_session
from shelfledger.llm.warc_records import encode_record
from shelfledger.llm.warc_source import HEADER_COLUMNS
from shelfledger.operators.joins import as_lookup
from shelfledger.tasks import map_rows

# The standard WARC profile for a record whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_ORDER = ("page_id", "url", "digest")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 1,
    file_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row to a new folder, with UTF-8 encoded ``html`` as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes a response record and the others become revisit records that reference it.
    All other rows are responses, including rows with a null ``page_id`` and duplicates of a
    response's row. Null HTML becomes an empty payload. The header for a null ID or URL is omitted,
    and spaces and control characters in URLs are percent-encoded.

    Each task rolls over to a new file after ``file_bytes``. The ``_index`` Parquet table lists each
    ``file`` with its ``n_records``. It is committed last, so it serves as a completion marker, even
    for empty input.
    """
    prepare_session(pages.sparkSession)
    folder = storage.validate_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    archive_id = uuid4()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple[str, int]]:
        records = (
            encode_record(headers, block, gzip_level)
            for headers, block in _build_records(rows, archive_id, date)
        )
        for file_index, first_record in enumerate(records):
            name = storage.part_file_name(file_index, suffix)
            size = 0
            count = 0
            with storage.whole_file(f"{folder}/{name}") as archive:
                for record in chain([first_record], records):
                    size, count = size + archive.write(record), count + 1
                    if size >= file_bytes:
                        break
            yield name, count

    # Sort so that task retries are idempotent, writing identical files under the same names.
    sorted_df = _with_revisit_target(pages, min_revisit_bytes).sortWithinPartitions(
        *_RECORD_ORDER
    )
    map_rows(sorted_df, write_partition, "file string, n_records long").write.parquet(
        f"{folder}/_index"
    )


def _with_revisit_target(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the largest ``page_id`` among pages that share the same large payload."""
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("digest", sha1("payload"))
    originals = as_lookup(
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("lowest"))
        .filter("lowest < original")
        .drop("lowest")
    )
    return payloads.join(originals, "digest", "left").select(
        *payloads.columns, "original"
    )


def _build_records(
    rows: Iterator[tuple], archive_id: UUID, date: str
) -> Iterator[tuple[dict, bytes]]:
    partition_id = TaskContext.get().partitionId()
    for row_index, (page_id, url, payload, digest, original) in enumerate(rows):
        # Derive an original's ID from its digest so that revisits in other tasks can reference it.
        is_original = original is not None and page_id == original
        record_id = uuid5(
            archive_id, digest if is_original else f"{partition_id}-{row_index}"
        )
        values = {
            "record_type": "response",
            "record_id": f"<{record_id.urn}>",
            "date": date,
            "url": url and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
            "payload_digest": f"sha1:{digest}",
            "content_type": "application/http; msgtype=response",
            "page_id": page_id,
            "payload_bytes": len(payload),
        }
        block = _HTTP_HEADER_TEMPLATE % len(payload)
        if is_original or None in (page_id, original):
            block += payload
        else:
            values |= {
                "record_type": "revisit",
                "profile": REVISIT_PROFILE,
                "refers_to_record": f"<{uuid5(archive_id, digest).urn}>",
                "refers_to_page": original,
            }
        yield {HEADER_COLUMNS[column]: value for column, value in values.items()}, block
