"""SQL expressions that parse raw string values into their columns' declared types.

Spark's casts are too lenient, accepting the date '2025' or the decimal '1e3', so the text is first
validated against a pattern for its type. These expressions never raise an error at runtime.
"""

from shelfledger.functions.sql_text import matches_pattern, literal
from shelfledger.schema import Field

DEFAULT_MARKER = "DEFAULT"
CURRENT_DATE_MARKER = "CURRENT_DATE"

# The boolean literals documented by PostgreSQL, matched case-insensitively (ASCII only).
_TRUE_PATTERN = "(?i:true|t|yes|y|on|1)"
_FALSE_PATTERN = "(?i:false|f|no|n|off|0)"

_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "decimal": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def with_default(text: str, field: Field) -> str:
    """Replace the ``DEFAULT`` marker with the field's default, if any. Nulls are preserved."""
    if field.default is None:
        return text
    return f"IF({text} = '{DEFAULT_MARKER}', {literal(field.default)}, {text})"


def parse_value(text: str, field: Field, today: str) -> str:
    """Parse the text as the field's type, yielding null if it is malformed or does not fit.

    Decimals are rounded to their scale, half away from zero. Strings are never trimmed or
    truncated. ``today`` is the date substituted for ``CURRENT_DATE`` in fields that allow it.
    """
    expr = _cast_text(with_default(text, field), field)
    return (
        f"IF({text} = '{CURRENT_DATE_MARKER}', {today}, {expr})"
        if field.today_from
        else expr
    )


def format_numeric_value(number: str, field: Field) -> str:
    """Format a number as a string, rounding half away from zero to a numeric field's scale."""
    if _get_base_type(field) not in ("int", "bigint", "decimal"):
        return f"string({number})"
    scale = field.type.removesuffix(")").partition(",")[2] or 0
    return f"coalesce(string(try_cast({number} AS decimal(38, {scale}))), string({number}))"


def classify_type_error(text: str, field: Field) -> str:
    """Classify a ``parse_value`` failure as 'too_long', 'overflow' or 'unreadable'."""
    base_type = _get_base_type(field)
    if base_type == "string":
        return "'too_long'"
    if base_type in ("date", "boolean"):
        return "'unreadable'"
    return f"IF({matches_pattern(text, _TYPE_PATTERNS[base_type])}, 'overflow', 'unreadable')"


def _cast_text(text: str, field: Field) -> str:
    base_type = _get_base_type(field)
    if field.max_length:
        return f"IF(length({text}) <= {field.max_length}, {text}, NULL)"
    if base_type == "string":
        return text
    if base_type == "boolean":
        return f"IF({matches_pattern(text, _TRUE_PATTERN)}, true, IF({matches_pattern(text, _FALSE_PATTERN)}, false, NULL))"
    return f"IF({matches_pattern(text, _TYPE_PATTERNS[base_type])}, try_cast({text} AS {field.type}), NULL)"


def _get_base_type(field: Field) -> str:
    return field.type.partition("(")[0]
