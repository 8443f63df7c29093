"""DuckDB reference query for the database build summary. Assumes the source tables are valid."""

# Per table: (primary key, column count, sole nullable column or else the key, amount to sum).
_TABLES = {
    "customers": ("customer_id", 8, "is_premium", "0"),
    "products": ("product_id", 6, "product_id", "unit_price"),
    "orders": ("order_id", 5, "order_id", "total_amount"),
    "order_items": ("item_id", 6, "discount_pct", "unit_price"),
}

BUILD_SHOP_DATABASE = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {column_count} AS column_count, count(*) AS row_count,
               min({key}) AS min_key, max({key}) AS max_key,
               count(*) - count({nullable_col}) AS null_cells,
               CAST(coalesce(sum({amount_expr}), 0) AS DECIMAL(38,2)) AS amount_total
        FROM shop_{name}"""
    for name, (key, column_count, nullable_col, amount_expr) in _TABLES.items()
)
