"""Read and write CSV files with a header and multiline quoted fields.

Spark reads a multiline CSV file in a single task, because a split can begin inside a quoted field.
This module reads files as splittable plain text and then assembles the lines into records, so a
single large export can be read in parallel across the cluster.
"""

import csv
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfledger.functions import csv_fields
from shelfledger.functions.missing import nan_as_null
from shelfledger.functions.sql_text import literals, quoted
from shelfledger.operators import csv_records
from shelfledger.sources import csv_lines, files

MAX_RECORD_BYTES = 64 << 20

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


class CsvRecords(NamedTuple):
    """Header column names and the unparsed ``(record_no, csv_text)`` data rows."""

    names: list[str]
    rows: DataFrame


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the valid records of CSV files into a typed DataFrame.

    If ``types`` is omitted, the schema is inferred. Otherwise, unlisted columns are strings.
    """
    records = read_records(spark, path)
    known_types = (
        {} if types is None else dict.fromkeys(records.names, "string") | dict(types)
    )
    return csv_records.select_valid_rows(parse(records, known_types))


def parse(records: CsvRecords, known: Mapping[str, str]) -> DataFrame:
    """Run ``parse_records`` with the ``known`` column types, inferring the rest."""
    if set(records.names) - known.keys():
        inferred_df = csv_records.infer_types(records.rows, records.names)
        known = dict(
            inferred_df.select("column_name", "inferred_type").collect()
        ) | dict(known)
    return csv_records.parse_records(
        records.rows, {name: known[name] for name in records.names}
    )


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> CsvRecords:
    """Read unparsed records from a CSV file, folder or glob. All files must have the same header.

    ``record_no`` is the record's starting line number, counted across files in name order. Lines
    end in LF or CRLF, and blank lines before a header are skipped. A quote that is not closed
    within ``max_record_bytes`` invalidates only its own line. Text after a closing quote
    invalidates the whole record, which is not split.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS text",
    )
    first_line = lines_df.filter(f"block = 0 AND NOT {csv_lines.IS_BLANK}").first()
    if first_line is None:
        raise ValueError(f"No CSV header found in {path}.")
    column_names = next(csv.reader([first_line.text]))
    if len({name.lower() for name in column_names}) < len(column_names):
        raise ValueError(f"The header of {path} repeats a column name.")
    records_df = csv_lines.assemble_records(lines_df, max_record_bytes)
    return CsvRecords(
        column_names, _validate_and_drop_headers(records_df, column_names)
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header, replacing any existing output, and read them back.

    Null and NaN are written as empty fields, and strings that match a missing-value token are read
    back as null. All other values round-trip unchanged.
    """
    field_exprs = [
        f"{_csv_value_expr(name, data_type)} AS {quoted(name)}"
        for name, data_type in df.dtypes
    ]
    with files.replacing(df.sparkSession, path) as folder:
        df.selectExpr(*field_exprs).write.options(**_DIALECT).csv(
            folder, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    # Each file is a single task's well-formed output, so Spark's built-in reader is sufficient.
    written_df = df.sparkSession.read.options(**_DIALECT).csv(
        path, df.schema, multiLine=True
    )
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return written_df.withColumns(
        {
            name: expr(csv_fields.null_if_missing(quoted(name)))
            for name in string_columns
        }
    )


def _csv_value_expr(name: str, data_type: str) -> str:
    value_expr = nan_as_null(name, data_type)
    if data_type in ("double", "float"):
        # The dialect has no infinity literal, so write a number that overflows when parsed.
        return f"replace(CAST({value_expr} AS STRING), 'Infinity', '1e999')"
    return value_expr


def _validate_and_drop_headers(
    records_df: DataFrame, column_names: list[str]
) -> DataFrame:
    header_expr = f"transform({csv_fields.split_fields('csv_text')}, f -> {csv_fields.unquote_field('f')})"
    return records_df.filter(
        f"""CASE WHEN header_of IS NULL THEN true
                 WHEN {header_expr} = array({literals(column_names)}) THEN false
                 ELSE raise_error(concat('This file has a different header: ', header_of)) END"""
    ).select("record_no", "csv_text")
