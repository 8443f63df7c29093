"""SQL expressions for parsing the strict CSV dialect of listing files.

A field that starts with a quote may contain commas and line breaks, and escapes quotes by doubling
them. Quotes elsewhere are literal, backslashes are always literal, and text is never trimmed.
Spark's ``from_csv`` silently repairs malformed quoting and cannot distinguish too few fields from
too many, so the dialect is defined with regular expressions. Possessive quantifiers keep matching
linear and non-recursive for fields of any length.
"""

from shelfledger.functions.sql_text import matches_pattern, literal, literals

# The default NA values that pandas recognizes when reading CSV.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

NUMBER_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}

_OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^",][^,]*+)?+'


def split_fields(record: str) -> str:
    """Split a record into fields, keeping quotes and stopping at the first malformed field."""
    pattern = literal(rf"\G({_FIELD}),")
    return f"regexp_extract_all(concat({record}, ','), {pattern}, 1)"


def is_fully_parsed(fields: str, record: str) -> str:
    """Check whether splitting consumed the whole record, meaning its quoting is valid."""
    return f"(octet_length(concat_ws(',', {fields})) = octet_length({record}))"


def unquote_field(field: str) -> str:
    """Unquote and unescape a field. Slicing by bytes avoids counting characters."""
    inner = f"string(substring(binary({field}), 2, octet_length({field}) - 2))"
    return f"""CASE WHEN NOT startswith({field}, '"') THEN {field}
                    WHEN contains({field}, '""') THEN replace({inner}, '""', '"')
                    ELSE {inner} END"""


def null_if_missing(text: str) -> str:
    """Replace the text with null if it exactly matches a missing-value token."""
    is_short = f"octet_length({text}) <= {max(map(len, MISSING_TOKENS))}"
    return f"IF({is_short} AND {text} IN ({literals(MISSING_TOKENS)}), NULL, {text})"


def try_cast_text(text: str, data_type: str) -> str:
    """Cast the text to ``data_type``, yielding null if it cannot be parsed."""
    if data_type == "string":
        return text
    cast_expr = f"try_cast({text} AS {data_type})"
    if data_type in NUMBER_PATTERNS:
        return f"IF({matches_pattern(text, NUMBER_PATTERNS[data_type])}, {cast_expr}, NULL)"
    return cast_expr


def ends_inside_quotes(text: str) -> str:
    """Check whether the text, parsed as the start of a record, ends inside a quoted field."""
    pattern = literal(rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z")
    return f"({text} RLIKE {pattern})"


def is_complete_record(text: str) -> str:
    """Check whether the text is a validly quoted record, allowing a trailing carriage return."""
    pattern = literal(rf"\A(?:{_FIELD},)*+{_FIELD}\r?\z")
    return f"({text} RLIKE {pattern})"


def first_quote_starts_field(text: str) -> str:
    """Check whether the text contains a quote and the first one starts a field."""
    pattern = literal(r'\A[^"]*+(?<![^,])"')
    return f"({text} RLIKE {pattern})"
