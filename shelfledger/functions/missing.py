"""Missing-value handling. Null and NaN count as missing; empty strings and infinities do not."""

from shelfledger.functions.sql_text import literal, quoted


def nan_as_null(column: str, data_type: str) -> str:
    """Return SQL that normalizes a column's NaN values to null."""
    if data_type in ("double", "float"):
        return f"nanvl({quoted(column)}, CAST(NULL AS {data_type}))"
    return quoted(column)


def fill_missing_sql(
    column: str, data_type: str, fill_value: str | int | float | None
) -> str:
    """Return SQL that replaces a column's missing values with ``fill_value``.

    A string fill value casts the column to string, whereas ``fillna`` would silently skip a numeric
    column.
    """
    expr = nan_as_null(column, data_type)
    if isinstance(fill_value, str):
        return f"coalesce(string({expr}), {literal(fill_value)})"
    return (
        expr
        if fill_value is None
        else f"coalesce({expr}, CAST({fill_value} AS {data_type}))"
    )


def row_hash(schema: dict[str, str]) -> str:
    """Return SQL for a 64-bit row hash that treats NaN as null and -0.0 as 0.0.

    Each column is hashed separately first. Hashing the values directly would skip nulls, so the
    rows ('a', null) and (null, 'a') would collide.
    """
    hashes = (
        f"xxhash64({nan_as_null(name, data_type)})"
        for name, data_type in schema.items()
    )
    return f"xxhash64({', '.join(hashes)})"
