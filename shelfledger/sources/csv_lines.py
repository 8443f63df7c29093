"""Assemble CSV lines into records, one input split at a time.

A split's own text does not show whether it begins inside a quoted field. The first pass therefore
computes a small summary of each split for both cases. Chaining the summaries resolves each split's
initial quote state. The second pass then joins lines within each split, so only records that cross
a split boundary are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from shelfledger.functions import csv_fields
from shelfledger.sources import scratch
from shelfledger.tasks import map_rows

IS_BLANK = r"text RLIKE r'\A *+\r?\z'"

_SPLIT_KEY = itemgetter(0, 1)
_QUOTE_STATE_COLUMNS = ("size", "if_outside", "if_inside", "restarts")
_TAIL_TYPE = "struct<inside: boolean, start: long, size: long>"
_SUMMARY_SCHEMA = f"""file string, block long, lines long, first_filled long, head_size long,
    head_closes boolean, tail_if_outside {_TAIL_TYPE}, tail_if_inside {_TAIL_TYPE}"""


def assemble_records(lines_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble ``(file, block, text)`` lines into records, skipping a file's leading blank lines.

    Each record has a ``record_no`` and ``csv_text``; a file's first record also has the file path
    in ``header_of``. Lines after an opening quote are not joined if it is never closed, if it is
    not closed within ``max_record_bytes``, or if the next quote clearly opens another field.
    """
    states_df = _with_quote_states(lines_df)
    summaries_df = map_rows(
        states_df.select("file", "block", "blank", *_QUOTE_STATE_COLUMNS),
        _summarise_splits,
        _SUMMARY_SCHEMA,
    )
    # Safe to collect: one small row per split is no more than the driver needs to schedule the scan.
    broadcast_plans = lines_df.sparkSession.sparkContext.broadcast(
        _build_split_plans(summaries_df.collect())
    )
    segments_df = scratch.save(
        map_rows(
            states_df.select("file", "block", "text", *_QUOTE_STATE_COLUMNS),
            lambda rows: _assemble_partition_records(
                rows, broadcast_plans.value, max_record_bytes
            ),
            "header_of string, record_no long, fragment_no long, text string",
        )
    )
    sorted_fragments_expr = "sort_array(collect_list(struct(fragment_no, text))).text"
    boundary_records_df = (
        segments_df.filter("fragment_no IS NOT NULL")
        .groupBy("header_of", "record_no")
        .agg(expr(rf"concat_ws('\n', {sorted_fragments_expr}) AS text"))
    )
    return (
        segments_df.filter("fragment_no IS NULL")
        .drop("fragment_no")
        .unionByName(boundary_records_df)
        .selectExpr(
            "header_of",
            "record_no",
            r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS csv_text",
        )
    )


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes, per start state (``if_outside``, ``if_inside``).

    ``restarts`` marks a line that cannot continue a quoted field and whose first quote opens a
    field. Any other misplaced quote belongs to the open record, which stays one malformed record.
    """
    continuation_expr = """concat('"', text)"""
    has_quote_expr = """contains(text, '"')"""
    return lines_df.selectExpr(
        "*",
        f"{has_quote_expr} AND {csv_fields.ends_inside_quotes('text')} AS if_outside",
        f"NOT {has_quote_expr} OR {csv_fields.ends_inside_quotes(continuation_expr)} AS stays_inside",
        f"{has_quote_expr} AND {csv_fields.is_complete_record(continuation_expr)} AS closes",
    ).selectExpr(
        "*",
        f"{IS_BLANK} AS blank",
        "octet_length(text) + 1 AS size",
        "stays_inside OR (if_outside AND NOT closes) AS if_inside",
        f"NOT (stays_inside OR closes) AND {csv_fields.first_quote_starts_field('text')} AS restarts",
    )


@dataclass
class _RecordCursor:
    """Tracks the current record's ``start``, ``size`` and quote state while scanning a split.

    ``start`` is a line index within the split, or -1 if the record began in an earlier split.
    """

    inside: bool
    start: int = -1
    size: int = 0

    def advance(
        self,
        line_index: int,
        size: int,
        if_outside: bool,
        if_inside: bool,
        restarts: bool,
    ):
        if self.inside and not restarts:
            self.inside, self.size = if_inside, self.size + size
        else:
            self.inside, self.start, self.size = if_outside, line_index, size


@dataclass
class _BoundaryRecord:
    """A record that is still open at the end of a split."""

    record_no: int
    size: int
    closes: bool = False


@dataclass
class _SplitPlan:
    """A split's first line number, its file's header line number, and its boundary records."""

    first_line: int
    header_line: int | None
    head: _BoundaryRecord | None
    tail: _BoundaryRecord | None


def _summarise_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
    for split_key, lines in groupby(rows, _SPLIT_KEY):
        outside_cursor = _RecordCursor(False)
        inside_cursor = _RecordCursor(True)
        first_non_blank = None
        head_size = 0
        head_closes = False
        for line_index, (_, _, is_blank, *quote_state) in enumerate(lines):
            outside_cursor.advance(line_index, *quote_state)
            inside_cursor.advance(line_index, *quote_state)
            if inside_cursor.start < 0:
                head_size = inside_cursor.size
                head_closes = not inside_cursor.inside
            if first_non_blank is None and not is_blank:
                first_non_blank = line_index
        tails = astuple(outside_cursor), astuple(inside_cursor)
        yield *split_key, line_index + 1, first_non_blank, head_size, head_closes, *tails


def _build_split_plans(summaries: Iterable[Row]) -> dict[tuple[str, int], _SplitPlan]:
    plans, first_line = {}, 1
    for _, splits in groupby(sorted(summaries, key=_SPLIT_KEY), itemgetter(0)):
        header_line = head = None
        for split in splits:
            if header_line is None and split.first_filled is not None:
                header_line = first_line + split.first_filled
            if head:
                head.size, head.closes = head.size + split.head_size, split.head_closes
            in_quotes, start, size = (
                split.tail_if_inside if head else split.tail_if_outside
            )
            tail = None
            if in_quotes:
                tail = head if start < 0 else _BoundaryRecord(first_line + start, size)
            plans[_SPLIT_KEY(split)] = _SplitPlan(first_line, header_line, head, tail)
            first_line, head = first_line + split.lines, tail
    return plans


def _assemble_partition_records(
    rows: Iterator[tuple], plans: dict, max_record_bytes: int
) -> Iterator[tuple]:
    for (file, block), lines in groupby(rows, _SPLIT_KEY):
        plan = plans[file, block]
        for record_no, is_fragment, text in _pieces(lines, plan, max_record_bytes):
            if plan.header_line and record_no >= plan.header_line:
                header_of = file if record_no == plan.header_line else None
                yield header_of, record_no, block if is_fragment else None, text


def _pieces(
    lines: Iterator[tuple], plan: _SplitPlan, max_record_bytes: int
) -> Iterator[tuple[int, bool, str]]:
    """Yield ``(record_no, is_fragment, text)`` for each record or record fragment in a split."""
    cursor = _RecordCursor(plan.head is not None)
    buffer = {}

    def flush(
        join_lines: bool, boundary_record: _BoundaryRecord | None = None
    ) -> list[tuple[int, bool, str]]:
        if join_lines and buffer:
            record_no = boundary_record.record_no if boundary_record else min(buffer)
            segments = [(record_no, bool(boundary_record), "\n".join(buffer.values()))]
        else:
            segments = [(line_no, False, text) for line_no, text in buffer.items()]
        buffer.clear()
        return segments

    for line_index, (_, _, text, *quote_state) in enumerate(lines):
        cursor.advance(line_index, *quote_state)
        if buffer and cursor.start == line_index:
            yield from flush(join_lines=False)
        buffer[plan.first_line + line_index] = text
        boundary_record = plan.head if cursor.start < 0 else None
        if (boundary_record or cursor).size > max_record_bytes:
            yield from flush(join_lines=False)
        elif not cursor.inside:
            yield from flush(True, boundary_record)
    if plan.tail:
        yield from flush(
            plan.tail.closes and plan.tail.size <= max_record_bytes, plan.tail
        )
