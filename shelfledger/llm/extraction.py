"""Extract the main text of web pages by diffing each page against the one with the nearest URL.

Pages with adjacent URLs on a host share a template. Their text lines are aligned by the longest
common subsequence, and the shared lines are removed.

Diffing alone keeps an advert or a comment that changes from page to page, and removes a paragraph
that two articles both quote. Explicit markup therefore takes precedence: lines marked as
boilerplate are always dropped, and the prose of a marked article is always kept (see ``html_lines``).

Pages are paired using fingerprints of a few bytes per line. All hosts are sorted together and
range-partitioned, so a large host is spread over many tasks instead of causing skew.
"""

import zlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lag, lead, spark_partition_id, struct, xxhash64

from shelfledger.llm.alignment import longest_common_subsequence
from shelfledger.llm.batches import map_text_batches
from shelfledger.llm.html_lines import LineRole, extract_text_lines
from shelfledger.sources import scratch
from shelfledger.tasks import map_rows

# A page fingerprint (the "outline" column) holds each line's checksum and capped length.
_LINE_FINGERPRINT_DTYPE = np.dtype([("crc", "<u4"), ("chars", "<u2")])
_URL_PATTERN = r"r'^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)'"


def extract_main_text(pages: DataFrame, min_unique_ratio: float = 0.1) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, and the ``n_shared_lines`` removed.

    Lines are separated by a blank line. Each page is diffed against whichever of its two neighbours
    in URL order has the longer common prefix, or the earlier one on a tie. If less than
    ``min_unique_ratio`` of the page remains, that neighbour is probably a revision of the same
    article, and the neighbour that leaves more text is used. A neighbour that would leave no text
    is never used, and identical pages of a host count as one.

    A page with no URL, or the only page of its host, is cleaned using its markup only. Null or empty
    HTML gives empty text, duplicate rows give identical results, and empty input gives empty output.
    """
    keyed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "url",
        f"lower(regexp_extract(url, {_URL_PATTERN}, 1)) AS host",
        f"regexp_extract(url, {_URL_PATTERN}, 2) AS path",
        "coalesce(html, '') AS html",
    ).withColumn("version", xxhash64("host", "html"))
    shared_masks = scratch.save(
        _find_shared_lines(
            _with_neighbours(_fingerprint_pages(keyed_pages)), min_unique_ratio
        )
    )

    lines = map_text_batches(
        keyed_pages.select("page_id", "url", "version", "html"),
        _extract_candidate_lines,
        "page_id long, url string, version long, lines array<string>, prose array<boolean>",
        column="html",
    )
    is_removed = "(get(shared, i) AND NOT prose[i]) IS TRUE"
    return lines.join(shared_masks, "version", "left").selectExpr(
        "page_id",
        "url",
        rf"array_join(filter(lines, (line, i) -> NOT ({is_removed})), '\n\n') AS text",
        f"size(filter(prose, (flag, i) -> {is_removed})) AS n_shared_lines",
    )


def _extract_candidate_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each page's HTML with its lines (null for boilerplate) and a prose flag per line."""
    pages = [extract_text_lines(html) for html in batch["html"].to_pylist()]
    texts = [
        [None if role is LineRole.FURNITURE else text for text, role in page]
        for page in pages
    ]
    prose_flags = [[role is LineRole.PROSE for _, role in page] for page in pages]
    return (
        batch.drop_columns("html")
        .append_column("lines", pa.array(texts, pa.list_(pa.string())))
        .append_column("prose", pa.array(prose_flags, pa.list_(pa.bool_())))
    )


def _fingerprint_pages(pages: DataFrame) -> DataFrame:
    """Fingerprint pages that have text and deduplicate them per host, keeping the smallest path."""

    def compute_fingerprint(html: str) -> bytes:
        texts = [line.text for line in extract_text_lines(html)]
        lines = [(zlib.crc32(text.encode()), min(len(text), 0xFFFF)) for text in texts]
        return np.array(lines, _LINE_FINGERPRINT_DTYPE).tobytes()

    def add_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = pa.array(
            map(compute_fingerprint, batch["html"].to_pylist()), pa.binary()
        )
        return batch.drop_columns("html").append_column("outline", fingerprints)

    fingerprints = map_text_batches(
        pages.filter("host != ''").select("host", "path", "version", "html"),
        add_fingerprints,
        "host string, path string, version long, outline binary",
        column="html",
    )
    return (
        fingerprints.filter("length(outline) > 0")
        .groupBy("host", "version")
        .agg(F.min("path").alias("path"), first("outline").alias("outline"))
    )


def _with_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Return each ``page`` with the pages ``before`` and ``after`` it, ordered by host and path."""
    sort_keys = ["host", "path", "version"]
    # Materialized because the range partitioner samples different bounds each time it is planned.
    partitioned = scratch.save(
        fingerprints.repartitionByRange(*sort_keys).select(
            spark_partition_id().alias("range"),
            struct(*sort_keys, "outline").alias("page"),
        )
    )
    global_window = Window.orderBy("range")
    local_window = Window.partitionBy("range").orderBy("page")
    boundaries = (
        partitioned.groupBy("range")
        .agg(F.min("page").alias("first"), F.max("page").alias("last"))
        .select(
            "range",
            lag("last").over(global_window).alias("before_range"),
            lead("first").over(global_window).alias("after_range"),
        )
    )
    return (
        partitioned.withColumns(
            {
                "lag": lag("page").over(local_window),
                "lead": lead("page").over(local_window),
            }
        )
        .join(boundaries, "range")
        .selectExpr(
            "page",
            "coalesce(lag, before_range) AS before",
            "coalesce(lead, after_range) AS after",
        )
    )


def _find_shared_lines(neighbours: DataFrame, min_unique_ratio: float) -> DataFrame:
    """Return a per-line mask for each page ``version`` that shares lines with its chosen neighbour."""

    def diff_pages(rows: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
        for page, *adjacent_pages in rows:
            same_host = [
                other
                for other in adjacent_pages
                if other and other["host"] == page["host"]
            ]
            same_host.sort(
                key=lambda other: -len(commonprefix([page["path"], other["path"]]))
            )
            fingerprints = [other["outline"] for other in same_host]
            shared_mask = _compute_shared_line_mask(
                page["outline"], fingerprints, min_unique_ratio
            )
            if shared_mask.any():
                yield page["version"], shared_mask

    return map_rows(neighbours, diff_pages, "version long, shared array<boolean>")


def _compute_shared_line_mask(
    fingerprint: bytes, neighbours: list[bytes], min_unique_ratio: float
) -> np.ndarray:
    lines = np.frombuffer(fingerprint, _LINE_FINGERPRINT_DTYPE)
    best_mask = np.zeros(len(lines), bool)
    max_unique_chars = 0
    for neighbour in neighbours:
        shared_mask = np.zeros(len(lines), bool)
        neighbour_crcs = np.frombuffer(neighbour, _LINE_FINGERPRINT_DTYPE)[
            "crc"
        ].tolist()
        shared_mask[
            longest_common_subsequence(lines["crc"].tolist(), neighbour_crcs)
        ] = True
        unique_chars = lines["chars"][~shared_mask].sum()
        if unique_chars > max_unique_chars:
            best_mask = shared_mask
            max_unique_chars = unique_chars
        if max_unique_chars >= min_unique_ratio * lines["chars"].sum():
            break
    return best_mask
