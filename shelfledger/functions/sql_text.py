"""Quoting and escaping of identifiers, string literals and patterns in generated SQL."""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(texts: Iterable[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, texts))


def matches_pattern(expr: str, pattern: str) -> str:
    """Check whether ``expr`` fully matches the regex, ignoring leading and trailing spaces."""
    anchored = rf"\A *+(?:{pattern}) *+\z"
    return f"({expr} RLIKE {literal(anchored)})"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
