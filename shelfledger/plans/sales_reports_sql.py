"""DuckDB SQL equivalents of the sales reports, using their default parameters."""

# DuckDB averages decimals as doubles, so compute the rounded mean in integer cents.
_MEAN_PRICE = """
    CAST((2 * CAST(sum(unit_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) * 0.01
         AS DECIMAL(10,2))"""

PRICE_TIER = """
    CASE WHEN unit_price > 3000 THEN 'Premium' WHEN unit_price >= 1000 THEN 'Mid-Range'
         ELSE 'Budget' END"""

ALL_CUSTOMERS = "SELECT * FROM shop_customers"

CUSTOMER_NAMES_AND_CITIES = "SELECT first_name, last_name, city FROM shop_customers"

PRODUCT_CATEGORIES = "SELECT DISTINCT category FROM shop_products"

DELIVERED_ORDERS = "SELECT * FROM shop_orders WHERE status = 'Delivered'"

COSTLY_ELECTRONICS = """
SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"""

STATE_SIGNUPS_IN_RANGE = """
SELECT * FROM shop_customers WHERE state = 'Maharashtra' AND year(join_date) = 2024"""

UNCANCELLED_ORDERS_IN_RANGE = """
SELECT * FROM shop_orders
WHERE order_date >= DATE '2024-08-10' AND order_date <= DATE '2024-08-25'
  AND status <> 'Cancelled'"""

ORDERS_ON_DAY = "SELECT * FROM shop_orders WHERE order_date = DATE '2024-08-15'"

CUSTOMERS_JOINED_IN_YEAR = "SELECT * FROM shop_customers WHERE year(join_date) = 2024"

PRODUCT_PRICE_TIERS = f"""
SELECT product_name, unit_price, {PRICE_TIER} AS price_tier FROM shop_products"""

ORDER_COUNT = "SELECT count(*) AS total_orders FROM shop_orders"

DELIVERED_REVENUE = """
SELECT sum(total_amount) FILTER (status = 'Delivered') AS total_revenue FROM shop_orders"""

DELIVERY_COUNTS = """
SELECT count(*) FILTER (status = 'Delivered') AS delivered,
       count(*) FILTER (status <> 'Delivered') AS not_delivered
FROM shop_orders"""

REVENUE_BY_STATUS = """
SELECT status, count(*) AS total_orders, sum(total_amount) AS total_revenue
FROM shop_orders GROUP BY ALL"""

CATEGORY_AVERAGE_PRICE = f"""
SELECT category, {_MEAN_PRICE} AS average_price FROM shop_products GROUP BY ALL"""

CATEGORY_PRICE_RANGE = """
SELECT category, max(unit_price) AS most_expensive, min(unit_price) AS cheapest
FROM shop_products GROUP BY ALL"""

COSTLY_CATEGORIES = f"{CATEGORY_AVERAGE_PRICE} HAVING sum(unit_price - 2000) > 0"

ORDERS_WITH_CUSTOMER_NAMES = """
SELECT order_id, order_date, first_name, last_name, total_amount
FROM shop_orders JOIN shop_customers USING (customer_id)"""

CUSTOMERS_WITH_ANY_ORDERS = """
SELECT customer_id, first_name, last_name, order_id, order_date, status
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)"""

ORDER_ITEM_DETAILS = """
SELECT order_id, product_name, quantity, item.unit_price, discount_pct
FROM shop_order_items item
JOIN shop_orders USING (order_id)
JOIN shop_products USING (product_id)"""

INCOMING_ORDERS_WITH_CUSTOMERS = """
SELECT c.*, txn_id, order_id, o.customer_id AS order_customer_id, order_date, status, total_amount,
       submitted_at
FROM incoming_orders o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id"""

CUSTOMER_ORDER_MATCHING = """
SELECT c.customer_id, first_name, last_name, txn_id, order_id, o.customer_id AS order_customer_id,
       CASE WHEN c.customer_id = o.customer_id THEN 'matched'
            WHEN c.customer_id IS NULL THEN 'order_only' ELSE 'customer_only' END AS match_kind
FROM shop_customers c FULL JOIN incoming_orders o ON c.customer_id = o.customer_id"""
