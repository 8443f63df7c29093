"""DuckDB SQL equivalents of table changes that do not depend on a chain of earlier statements."""

from shelfledger.plans.data_quality_sql import PRIMARY_KEYS, TYPED_TABLES

ACCEPTABLE_ORDERS = """
SELECT order_id, customer_id, order_date, status, total_amount, txn_id
FROM typed_orders
SEMI JOIN shop_customers USING (customer_id)
ANTI JOIN shop_orders USING (order_id)
WHERE valid"""

INSERT_ORDERS = f"""{TYPED_TABLES}
SELECT * FROM ({ACCEPTABLE_ORDERS}) QUALIFY txn_id = min(txn_id) OVER (PARTITION BY order_id)
UNION ALL
SELECT *, NULL FROM shop_orders"""


def _load_outcomes(
    table: str, unique_columns: list[str], parent_tables: list[str]
) -> str:
    is_duplicate = " OR ".join(
        f"""{column} IN (SELECT {column} FROM shop_{table})
            OR count(*) OVER (PARTITION BY valid, {column} ORDER BY txn_id) > 1"""
        for column in unique_columns
    )
    is_orphan = " OR ".join(
        f"""{PRIMARY_KEYS[parent]} NOT IN (
                SELECT {PRIMARY_KEYS[parent]} FROM shop_{parent} UNION ALL
                SELECT row_key FROM {parent}_outcomes WHERE outcome = 'loaded')"""
        for parent in parent_tables
    )
    return f"""{table}_outcomes AS (
        SELECT 'incoming_{table}' AS table_name, txn_id, {PRIMARY_KEYS[table]} AS row_key,
               CASE WHEN NOT valid THEN 'invalid' WHEN {is_duplicate} THEN 'duplicate'
                    WHEN {is_orphan or "false"} THEN 'orphan' ELSE 'loaded' END AS outcome
        FROM typed_{table})"""


LOAD_INCOMING_WITH_QUARANTINE = f"""{TYPED_TABLES},
{_load_outcomes("customers", ["customer_id", "email"], [])},
{_load_outcomes("products", ["product_id"], [])},
{_load_outcomes("orders", ["order_id"], ["customers"])},
{_load_outcomes("order_items", ["item_id"], ["orders", "products"])}
{" UNION ALL ".join(f"SELECT * FROM {table}_outcomes" for table in PRIMARY_KEYS)}"""

APPLY_STOCK_UPDATES = """
WITH summed AS (
    SELECT product_id, stock_qty AS stock_before, count(qty_change) AS updates,
           CAST(coalesce(sum(qty_change), 0) AS BIGINT) AS net_change,
           stock_before + net_change BETWEEN 0 AND 2147483647 AS allowed
    FROM shop_products LEFT JOIN (SELECT DISTINCT * FROM stock_updates) USING (product_id)
    GROUP BY product_id, stock_qty)
SELECT product_id, stock_before, net_change,
       CAST(stock_before + if(allowed, net_change, 0) AS INT) AS stock_qty,
       CASE WHEN updates = 0 THEN 'untouched' WHEN allowed THEN 'updated' ELSE 'refused' END
           AS outcome
FROM summed"""

CATALOG_UPSERT = f"""{TYPED_TABLES},
winners AS (
    SELECT product_id, product_name, category, brand, unit_price, stock_qty
    FROM typed_products WHERE valid
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY txn_id DESC, unit_price DESC,
                               stock_qty DESC, product_name DESC, category DESC, brand DESC) = 1),
changed AS (SELECT * FROM winners EXCEPT SELECT * FROM shop_products)
SELECT *, if(product_id IN (SELECT product_id FROM shop_products), 'updated', 'inserted') AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM shop_products ANTI JOIN changed USING (product_id)"""

UPDATE_ROWS = (
    "SELECT * REPLACE (greatest(stock_qty - 1, 0) AS stock_qty) FROM shop_products"
)
