"""Row-level constraint validation: NOT NULL, data type, length and CHECK constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfledger.functions import sent_values
from shelfledger.schema import Field, Rule, TableSpec

# Only the NOT NULL part of a primary key constraint can be checked at row level.
ROW_RULE_KINDS = ("primary_key", "not_null", "type", "check")


def add_missing_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each missing column, set to the default marker if it has a default and null otherwise."""
    missing_columns = {
        field.name: lit(
            None if field.default is None else sent_values.DEFAULT_MARKER
        ).cast("string")
        for field in spec.fields
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply defaults and cast columns to the table's declared types.

    Returns ``txn_id`` (null if the input has none), the typed columns, the raw row in ``sent``,
    and ``broken_rule``: the name of the first row-level rule violated, or null.
    """
    when_clauses = " ".join(
        f"WHEN {_violation_condition(rule, spec)} THEN '{rule.name}'"
        for rule in spec.rules(*ROW_RULE_KINDS)
    )
    typed_df = _parse_columns(
        add_missing_columns(df, spec), spec.fields, "struct(*) AS sent"
    )
    return typed_df.selectExpr("*", f"CASE {when_clauses} END AS broken_rule")


def select_key_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select ``txn_id``, the typed ids, and the raw unique columns (even if they are too long)."""
    id_fields = [field for field in spec.fields if spec.is_id(field)]
    unique_columns = [field.name for field in spec.fields if field.unique]
    return _parse_columns(add_missing_columns(df, spec), id_fields, *unique_columns)


def find_row_violations(
    conformed_df: DataFrame, spec: TableSpec, kinds: Sequence[str] = ROW_RULE_KINDS
) -> DataFrame:
    """Return one row per conformed row and violated rule, using a single scan.

    The columns are ``txn_id``, ``row_key``, ``column_name``, ``rule``, ``problem`` (only for type
    rules) and ``bad_value`` (the raw input value).
    """
    has_violation = " OR ".join(
        _violation_condition(rule, spec) for rule in spec.rules(*kinds)
    )
    return conformed_df.filter(has_violation).selectExpr(
        "txn_id", f"{spec.key} AS row_key", f"inline({violations_sql(spec, kinds)})"
    )


def violations_sql(spec: TableSpec, kinds: Sequence[str] = ROW_RULE_KINDS) -> str:
    """Build a SQL expression for the array of a conformed row's violations."""
    rule_exprs = (
        f"IF({_violation_condition(rule, spec)}, {_violation_struct_sql(rule)}, NULL)"
        for rule in spec.rules(*kinds)
    )
    return f"array_compact(array({', '.join(rule_exprs)}))"


def _parse_columns(
    df: DataFrame, fields: Sequence[Field], *extra_exprs: str
) -> DataFrame:
    input_types = dict(df.dtypes)

    def build_cast_expr(field: Field) -> str:
        if field.type != "string" and input_types[field.name] == field.type:
            return field.name
        today = (
            f"date({field.today_from})"
            if field.today_from in input_types
            else "current_date()"
        )
        return sent_values.parse_value(f"string({field.name})", field, today)

    txn_id = "txn_id" if "txn_id" in input_types else "bigint(NULL) AS txn_id"
    columns = [f"{build_cast_expr(field)} AS {field.name}" for field in fields]
    return df.selectExpr(txn_id, *columns, *extra_exprs)


def _violation_struct_sql(rule: Rule) -> str:
    raw_value = f"string(sent.{rule.field.name})"
    problem = (
        sent_values.classify_type_error(raw_value, rule.field)
        if rule.kind == "type"
        else "string(NULL)"
    )
    return f"""struct('{rule.field.name}' AS column_name, '{rule.kind}' AS rule,
                      {problem} AS problem, {raw_value} AS bad_value)"""


def _violation_condition(rule: Rule, spec: TableSpec) -> str:
    name = rule.field.name
    if rule.kind == "check":
        return f"(NOT ({rule.field.check.format(name)}))"
    if rule.kind == "type":
        return f"(sent.{name} IS NOT NULL AND {name} IS NULL)"
    return f"({name} IS NULL)" if spec.is_id(rule.field) else f"(sent.{name} IS NULL)"
