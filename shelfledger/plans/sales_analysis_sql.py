"""DuckDB SQL equivalents of the exact (non-approximate) sales analyses."""

from shelfledger.plans.sales_reports_sql import PRICE_TIER

_ITEMS = """
WITH items AS (
    SELECT *, quantity * CAST(unit_price AS DECIMAL(28,2)) AS gross,
           gross * (100 - coalesce(discount_pct, 0)) * 0.01 AS net
    FROM shop_order_items),
sold AS (SELECT * FROM items JOIN shop_orders USING (order_id) WHERE status <> 'Cancelled')
"""


def _money(amount: str) -> str:
    return f"CAST(round(coalesce({amount}, 0), 2) AS DECIMAL(38,2))"


_DELIVERED_REVENUE = _money("sum(total_amount) FILTER (status = 'Delivered')")

SALES_FACT_EXPORT = f"""{_ITEMS}
SELECT item_id, order_id, order_date, status, customer_id, city, state, is_premium, product_id,
       category, brand, quantity, items.unit_price, discount_pct, {_money("net")} AS net_amount
FROM items
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
JOIN shop_products USING (product_id)"""

ORDER_TOTAL_RECONCILIATION = f"""{_ITEMS}
SELECT order_id, total_amount, count(item_id) AS item_count,
       {_money("sum(gross)")} AS gross_amount, {_money("sum(net)")} AS net_amount,
       CASE WHEN item_count = 0 THEN 'no_items' WHEN net_amount = total_amount THEN 'matches_net'
            WHEN gross_amount = total_amount THEN 'matches_gross' ELSE 'differs' END AS verdict
FROM shop_orders LEFT JOIN items USING (order_id) GROUP BY order_id, total_amount"""

PRODUCT_PERFORMANCE = f"""{_ITEMS}
SELECT product_id, product_name, category, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS buyer_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       {_money("sum(net)")} AS net_sales,
       count(*) FILTER (sold.unit_price <> p.unit_price) AS repriced_items
FROM shop_products p LEFT JOIN sold USING (product_id) GROUP BY ALL"""

TOP_PRODUCTS_PER_CATEGORY = f"""{_ITEMS}
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY sum(quantity) DESC, product_id)::INT
           AS place,
       product_id, product_name, sum(quantity)::BIGINT AS units
FROM shop_products JOIN sold USING (product_id)
WHERE status = 'Delivered' GROUP BY category, product_id, product_name QUALIFY place <= 10"""

CATEGORY_TIER_SALES = f"""{_ITEMS}
SELECT category, price_tier, count(DISTINCT product_id) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, {_money("sum(gross)")} AS gross_sales,
       {_money("sum(net)")} AS net_sales
FROM (SELECT *, {PRICE_TIER} AS price_tier FROM shop_products) LEFT JOIN sold USING (product_id)
GROUP BY ALL"""

CUSTOMER_ORDER_SUMMARY = f"""
SELECT customer_id, is_premium, count(order_id) AS total_orders,
       count(*) FILTER (status = 'Delivered') AS delivered_orders,
       count(*) FILTER (status = 'Cancelled') AS cancelled_orders,
       {_DELIVERED_REVENUE} AS delivered_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY ALL"""

MONTHLY_REVENUE_BY_STATE = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, state, count(*) AS total_orders,
       count(DISTINCT customer_id) AS buyer_count, {_DELIVERED_REVENUE} AS delivered_revenue,
       {_money("sum(total_amount) FILTER (status = 'Delivered' AND is_premium)")} AS premium_revenue
FROM shop_orders JOIN shop_customers USING (customer_id) GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION = f"""
WITH members AS (
    SELECT customer_id, date_trunc('month', join_date)::DATE AS cohort_month FROM shop_customers),
counted AS (
    SELECT *, date_diff('month', cohort_month, order_date)::INT AS month_no,
           min(month_no) OVER (PARTITION BY customer_id) AS first_month_no
    FROM shop_orders JOIN members USING (customer_id) WHERE status <> 'Cancelled'),
months AS (SELECT cohort_month, month_no FROM counted UNION SELECT cohort_month, 0 FROM members),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, month_no, cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (month_no > first_month_no) AS returning_customers,
       {_money("sum(total_amount)")} AS revenue, active_customers / cohort_size AS retention
FROM months JOIN sizes USING (cohort_month) LEFT JOIN counted USING (cohort_month, month_no)
GROUP BY cohort_month, month_no, cohort_size"""
