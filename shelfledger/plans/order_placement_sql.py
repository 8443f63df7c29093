"""DuckDB SQL equivalents of the order batch and stock shortfall jobs."""

from shelfledger.plans.data_quality_sql import TYPED_TABLES

_VALID_TRANSACTIONS = f"""{TYPED_TABLES},
judged_items AS (
    SELECT *, valid AND count(*) OVER (PARTITION BY item_id) = 1
              AND item_id NOT IN (SELECT item_id FROM shop_order_items)
              AND product_id IN (SELECT product_id FROM shop_products) AS fine
    FROM typed_order_items),
judged_orders AS (
    SELECT *, valid AND count(*) OVER (PARTITION BY order_id) = 1
              AND order_id NOT IN (SELECT order_id FROM shop_orders)
              AND customer_id IN (SELECT customer_id FROM shop_customers) AS fine
    FROM typed_orders),
sound_orders AS (
    SELECT * FROM judged_orders o
    WHERE o.fine AND NOT EXISTS (
        SELECT 1 FROM judged_items i
        WHERE i.txn_id = o.txn_id AND (NOT i.fine OR i.order_id <> o.order_id))),
sound_items AS (SELECT * FROM judged_items SEMI JOIN sound_orders USING (txn_id)),
demand AS (
    SELECT product_id, sum(quantity) > stock_qty AS oversold
    FROM sound_items JOIN shop_products USING (product_id) GROUP BY product_id, stock_qty)
"""

ORDER_BATCH_COMMIT = f"""{_VALID_TRANSACTIONS}
SELECT o.order_id, customer_id, order_date, status, total_amount, item_id, product_id, quantity,
       i.unit_price, discount_pct,
       CAST(stock_qty - sum(quantity) OVER (PARTITION BY product_id) AS INT) AS stock_qty
FROM sound_orders o
LEFT JOIN sound_items i USING (txn_id)
LEFT JOIN shop_products USING (product_id)
WHERE txn_id NOT IN (
    SELECT txn_id FROM sound_items JOIN demand USING (product_id) WHERE oversold)"""

ORDER_BATCH_ROLLBACK = f"""{_VALID_TRANSACTIONS},
figures(table_name, stored_rows, stored_total, staged_rows, added_rows, added_total) AS (
    SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
           (SELECT sum(total_amount) FROM shop_orders), count(*), count(*), sum(total_amount)
    FROM sound_orders
    UNION ALL
    SELECT 'shop_order_items', (SELECT count(*) FROM shop_order_items),
           (SELECT sum(quantity)::BIGINT FROM shop_order_items), count(*), count(*),
           sum(quantity)::BIGINT
    FROM sound_items
    UNION ALL
    SELECT 'shop_products', (SELECT count(*) FROM shop_products),
           (SELECT sum(stock_qty)::BIGINT FROM shop_products), count(DISTINCT product_id), 0,
           -sum(quantity)::BIGINT
    FROM sound_items)
SELECT table_name, short_products = 0 AS committed, short_products, staged_rows,
       stored_rows + if(committed, added_rows, 0) AS row_count,
       CAST(coalesce(stored_total, 0) + if(committed, coalesce(added_total, 0), 0) AS DECIMAL(38,2))
           AS control_total
FROM (SELECT *, (SELECT count(*) FROM demand WHERE oversold) AS short_products FROM figures)"""

STOCK_SHORTFALL = f"""{TYPED_TABLES}
SELECT product_id, product_name, stock_qty, sum(quantity)::BIGINT AS units_asked,
       units_asked - stock_qty AS shortfall, count(DISTINCT txn_id) AS txn_count
FROM typed_order_items JOIN shop_products USING (product_id)
WHERE quantity > 0 GROUP BY product_id, product_name, stock_qty HAVING shortfall > 0"""
