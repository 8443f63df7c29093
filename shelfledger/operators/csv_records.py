"""Parse raw CSV records, ``(record_no, csv_text)``, into typed rows. Also supports streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.functions import csv_fields
from shelfledger.functions.sql_text import literal, quoted

GOOD, BLANK, BAD = "good", "blank", "bad"


def parse_records(records: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse each record into ``record_no``, ``verdict``, ``bad_text`` and the typed ``row``.

    A record is blank if it contains only spaces. It is bad if it has malformed quoting, too many
    fields, or a value that cannot be cast to its type; ``bad_text`` then holds the raw text. All
    other records are good. Missing-value tokens and omitted trailing fields become null.

    The row is a struct, so its column names cannot collide with the metadata columns.
    """
    typed = _split_records(records, len(column_types)).selectExpr(
        "*",
        *(
            f"{csv_fields.try_cast_text(f'text_{i}', data_type)} AS value_{i}"
            for i, data_type in enumerate(column_types.values())
        ),
    )
    cast_checks = [
        f"(text_{i} IS NULL OR value_{i} IS NOT NULL)"
        for i, data_type in enumerate(column_types.values())
        if data_type != "string"
    ]
    verdict_expr = f"""
        CASE WHEN blank THEN '{BLANK}' WHEN {" AND ".join(["well_formed", *cast_checks])}
             THEN '{GOOD}' ELSE '{BAD}' END"""
    struct_fields = ", ".join(
        f"value_{i} AS {quoted(name)}" for i, name in enumerate(column_types)
    )
    return typed.selectExpr(
        "*", f"{_with_pushdown_barrier(verdict_expr)} AS verdict"
    ).selectExpr(
        "record_no",
        "verdict",
        f"IF(verdict = '{BAD}', csv_text, NULL) AS bad_text",
        f"struct({struct_fields}) AS row",
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of the valid records."""
    return parsed.filter(col("verdict") == GOOD).select("row.*")


def bad_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records with their raw text."""
    return parsed.filter(col("verdict") == BAD).selectExpr(
        "record_no", "bad_text AS csv_text"
    )


def infer_types(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer each column's type from its counts of missing, integer, fractional and text values.

    There is no sampling: a single non-numeric value makes the column a string.
    """
    int_cast, double_cast = (
        csv_fields.try_cast_text("{0}", data_type) for data_type in ("bigint", "double")
    )
    positions = range(len(column_names))
    counts = (
        _split_records(records, len(column_names))
        .selectExpr(
            "*", f"{_with_pushdown_barrier('well_formed AND NOT blank')} AS usable"
        )
        .filter("usable")
        .selectExpr(
            "count(*) AS records",
            *(f"count(text_{i}) AS present_{i}" for i in positions),
            *(f"count({int_cast.format(f'text_{i}')}) AS whole_{i}" for i in positions),
            *(
                f"count({double_cast.format(f'text_{i}')}) AS numbers_{i}"
                for i in positions
            ),
        )
    )
    column_structs = (
        f"""struct({literal(name)} AS column_name, {i + 1} AS column_no,
                   records - present_{i} AS missing_count, whole_{i} AS whole_count,
                   numbers_{i} - whole_{i} AS fraction_count,
                   present_{i} - numbers_{i} AS text_count)"""
        for i, name in enumerate(column_names)
    )
    return counts.selectExpr(f"inline(array({', '.join(column_structs)}))").selectExpr(
        "*",
        """CASE WHEN text_count > 0 OR whole_count + fraction_count = 0 THEN 'string'
                WHEN fraction_count > 0 THEN 'double' ELSE 'bigint' END AS inferred_type""",
    )


def _split_records(records: DataFrame, column_count: int) -> DataFrame:
    """Split records into ``text_0``, ``text_1``, etc., with ``blank`` and ``well_formed`` flags."""
    unquoted = f"transform(fields, field -> {csv_fields.unquote_field('field')})"
    fully_parsed = csv_fields.is_fully_parsed("fields", "csv_text")
    return (
        records.selectExpr("*", f"{csv_fields.split_fields('csv_text')} AS fields")
        .selectExpr(
            "record_no",
            "csv_text",
            "trim(csv_text) = '' AS blank",
            f"size(fields) <= {column_count} AND {fully_parsed} AS well_formed",
            f"transform({unquoted}, text -> {csv_fields.null_if_missing('text')}) AS texts",
        )
        .selectExpr(
            "* EXCEPT (texts)",
            *(f"get(texts, {i}) AS text_{i}" for i in range(column_count)),
        )
    )


def _with_pushdown_barrier(expression: str) -> str:
    """Wrap the expression in a single-row generator to block predicate pushdown.

    A filter on an ordinary column is pushed below the projections that compute it, which would
    re-split each record for every field it references. Filters on generator output are not pushed.
    """
    return f"explode(array({expression}))"
