"""DuckDB reference queries for the data quality checks on the incoming tables.

The rules are deliberately duplicated here rather than derived from the table specs, so that a
mistake in either place shows up as a mismatch.
"""

PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}

# Columns that arrive as text, mapped to their target type or, for strings, their maximum length.
_TEXT_COLUMN_TYPES = {
    "customers": {
        "first_name": 50,
        "last_name": 50,
        "email": 100,
        "city": 50,
        "state": 50,
        "join_date": "DATE",
        "is_premium": "BOOLEAN",
    },
    "products": {
        "product_name": 100,
        "category": 50,
        "brand": 50,
        "unit_price": "DECIMAL(10,2)",
        "stock_qty": "INT",
    },
    "orders": {"order_date": "DATE", "status": 20, "total_amount": "DECIMAL(12,2)"},
    "order_items": {
        "quantity": "INT",
        "unit_price": "DECIMAL(10,2)",
        "discount_pct": "DECIMAL(5,2)",
    },
}
_PARENTS = {
    "customers": [],
    "products": [],
    "orders": ["customers"],
    "order_items": ["orders", "products"],
}
_NULLABLE = ("is_premium", "discount_pct")
_DEFAULTS = {
    "is_premium": "false",
    "stock_qty": "0",
    "status": "Pending",
    "discount_pct": "0",
}
_CHECKS = {
    "unit_price": "> 0",
    "stock_qty": ">= 0",
    "status": "IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')",
    "total_amount": ">= 0",
    "quantity": "> 0",
    "discount_pct": "BETWEEN 0 AND 100",
}


def _is_number(text: str, data_type: str) -> str:
    pattern = "[0-9]+" if data_type == "INT" else r"([0-9]+\.?[0-9]*|\.[0-9]+)"
    return f"regexp_full_match({text}, ' *[+-]?{pattern} *')"


def _cast_expr(column: str, data_type: str | int) -> str:
    text = f"sent.{column}"
    if column in _DEFAULTS:
        text = f"if({text} = 'DEFAULT', '{_DEFAULTS[column]}', {text})"
    if column == "order_date":
        text = f"if({text} = 'CURRENT_DATE', strftime(sent.submitted_at, '%Y-%m-%d'), {text})"
    if isinstance(data_type, int):
        return f"if(length({text}) <= {data_type}, {text}, NULL)"
    if data_type == "BOOLEAN":
        normalized = f"lower(trim({text}, ' '))"
        return f"""CASE WHEN {normalized} IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                        WHEN {normalized} IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END"""
    is_parseable = _is_number(text, data_type)
    if data_type == "DATE":
        has_date_format = rf"regexp_full_match({text}, ' *\d\d\d\d-\d\d-\d\d *')"
        is_parseable = f"{has_date_format} AND {text} NOT LIKE '%0000%'"
    return f"if({is_parseable}, try_cast(trim({text}, ' ') AS {data_type}), NULL)"


def _type_error_expr(column: str, data_type: str | int) -> str:
    if isinstance(data_type, int):
        return "'too_long'"
    if data_type in ("DATE", "BOOLEAN"):
        return "'unreadable'"
    return f"if({_is_number(f'sent.{column}', data_type)}, 'overflow', 'unreadable')"


def _row_rules(table: str) -> dict[tuple[str, str], str]:
    """Map each (column, row-level rule) pair to its violation condition on a typed row."""
    column_types = _TEXT_COLUMN_TYPES[table]
    columns = [*(PRIMARY_KEYS[parent] for parent in _PARENTS[table]), *column_types]
    check_columns = [name for name in column_types if name in _CHECKS]
    return {
        **{
            (name, "not_null"): f"sent.{name} IS NULL"
            for name in columns
            if name not in _NULLABLE
        },
        **{
            (name, "type"): f"(sent.{name} IS NOT NULL AND {name} IS NULL)"
            for name in column_types
        },
        **{
            (name, "check"): f"({name} {_CHECKS[name]}) IS FALSE"
            for name in check_columns
        },
    }


def _duplicate_condition(table: str, column: str) -> str:
    return f"""sent.{column} IN (
        SELECT {column} FROM shop_{table} UNION ALL
        SELECT {column} FROM incoming_{table} GROUP BY ALL HAVING count(*) > 1)"""


def _orphan_condition(parent: str) -> str:
    key = PRIMARY_KEYS[parent]
    return f"""{key} IS NOT NULL AND {key} NOT IN (
        SELECT {key} FROM shop_{parent} UNION ALL
        SELECT {key} FROM incoming_{parent} WHERE {key} IS NOT NULL)"""


def _all_rules(table: str) -> dict[tuple[str, str], str]:
    key = PRIMARY_KEYS[table]
    return {
        (key, "primary_key"): f"{key} IS NULL OR {_duplicate_condition(table, key)}",
        **(
            {("email", "unique"): _duplicate_condition(table, "email")}
            if table == "customers"
            else {}
        ),
        **_row_rules(table),
        **{
            (PRIMARY_KEYS[parent], "foreign_key"): _orphan_condition(parent)
            for parent in _PARENTS[table]
        },
    }


def _typed_table_cte(table: str) -> str:
    id_columns = ", ".join(
        [PRIMARY_KEYS[table], *(PRIMARY_KEYS[parent] for parent in _PARENTS[table])]
    )
    column_types = _TEXT_COLUMN_TYPES[table]
    cast_exprs = ", ".join(
        f"{_cast_expr(name, data_type)} AS {name}"
        for name, data_type in column_types.items()
    )
    has_violation = " OR ".join(
        [f"{PRIMARY_KEYS[table]} IS NULL", *_row_rules(table).values()]
    )
    return f"""typed_{table} AS (
        SELECT *, NOT ({has_violation}) AS valid
        FROM (SELECT txn_id, {id_columns}, {cast_exprs}, sent FROM incoming_{table} sent))"""


def _violations_query(kind: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT 'incoming_{table}' AS table_name, txn_id, {key} AS row_key,
                   '{column}' AS column_name,
                   {_type_error_expr(column, _TEXT_COLUMN_TYPES[table][column]) if kind == "type" else "NULL"}
                       AS problem,
                   sent.{column} AS bad_value
            FROM typed_{table} WHERE {condition}"""
        for table, key in PRIMARY_KEYS.items()
        for (column, rule), condition in _all_rules(table).items()
        if rule == kind
    )


# One CTE per incoming table: typed values, the raw row as ``sent``, and a row-level ``valid`` flag.
TYPED_TABLES = "WITH " + ",\n".join(map(_typed_table_cte, PRIMARY_KEYS))

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""SELECT 'incoming_{table}' AS table_name, i.{key} AS row_key, count(*) AS incoming_rows,
               count(s.{key}) > 0 AS already_stored
        FROM incoming_{table} i LEFT JOIN shop_{table} s ON i.{key} = s.{key}
        GROUP BY i.{key} HAVING row_key IS NULL OR incoming_rows > 1 OR already_stored"""
    for table, key in PRIMARY_KEYS.items()
)

CHECK_UNIQUE_EMAILS = """
SELECT txn_id, customer_id, email, count(*) OVER (PARTITION BY email) AS incoming_rows,
       email IN (SELECT email FROM shop_customers) AS already_stored
FROM incoming_customers WHERE email IS NOT NULL QUALIFY incoming_rows > 1 OR already_stored"""

CHECK_REQUIRED_VALUES = f"""{TYPED_TABLES}
SELECT * EXCLUDE (problem, bad_value) FROM ({_violations_query("not_null")})"""

CHECK_VALUE_RULES = (
    f"{TYPED_TABLES} SELECT * EXCLUDE (problem) FROM ({_violations_query('check')})"
)

CHECK_TYPE_BOUNDS = f"{TYPED_TABLES} {_violations_query('type')}"

CHECK_FOREIGN_KEYS = f"""{TYPED_TABLES}
SELECT * EXCLUDE (problem, bad_value), bad_value AS missing_id FROM ({_violations_query("foreign_key")})"""

APPLY_COLUMN_DEFAULTS = " UNION ALL ".join(
    f"""SELECT 'incoming_{table}' AS table_name, txn_id, {key} AS row_key,
               '{column}' AS column_name,
               if({column} = 'DEFAULT', '{default}', {column}) AS final_value,
               ({column} = 'DEFAULT') IS TRUE AS defaulted
        FROM incoming_{table}"""
    for (table, key), (column, default) in zip(PRIMARY_KEYS.items(), _DEFAULTS.items())
)

INTEGRITY_AUDIT = TYPED_TABLES + " UNION ALL ".join(
    f"""SELECT 'incoming_{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
               count(*) AS rows_checked, count(*) FILTER ({condition}) AS violating_rows
        FROM typed_{table}"""
    for table in PRIMARY_KEYS
    for (column, rule), condition in _all_rules(table).items()
)
