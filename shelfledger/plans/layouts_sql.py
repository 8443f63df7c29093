"""DuckDB SQL that computes each layout's expected control totals from its source table."""

_ORDER_AGGREGATES = """
    count(*) AS row_count, min(order_id) AS min_order_id, max(order_id) AS max_order_id,
    sum(total_amount) AS amount_total"""

ORDERS_LAYOUT_BY_STATUS = (
    f"SELECT status, {_ORDER_AGGREGATES} FROM shop_orders GROUP BY ALL"
)

ORDERS_LAYOUT_BY_DATE = (
    f"SELECT order_date, {_ORDER_AGGREGATES} FROM shop_orders GROUP BY ALL"
)

CUSTOMERS_LAYOUT_BY_PLACE = """
SELECT state, city, count(*) AS row_count, min(customer_id) AS min_customer_id,
       max(customer_id) AS max_customer_id
FROM shop_customers GROUP BY ALL"""

PRODUCTS_LAYOUT_BY_CATEGORY = """
SELECT category, count(*) AS row_count, min(product_id) AS min_product_id,
       max(product_id) AS max_product_id
FROM shop_products GROUP BY ALL"""
