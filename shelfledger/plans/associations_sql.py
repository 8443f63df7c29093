"""Brute-force DuckDB reference queries for duplicate listings and products bought together."""

from string import ascii_lowercase, ascii_uppercase

_NORMALIZE_TEMPLATE = (
    f"translate(trim({{}}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
)

DUPLICATE_LISTING_GROUPS = f"""
WITH RECURSIVE offers AS (
    SELECT DISTINCT product_id, {_NORMALIZE_TEMPLATE.format("title")} AS title,
           {_NORMALIZE_TEMPLATE.format("seller_name")} AS seller
    FROM listings WHERE product_id IS NOT NULL),
links AS (
    SELECT one.product_id AS here, other.product_id AS there
    FROM offers one JOIN offers other USING (title, seller) WHERE title <> '' AND seller <> ''),
reachable(product_id, here) AS (
    SELECT product_id, product_id FROM offers
    UNION
    SELECT product_id, there FROM reachable JOIN links USING (here))
SELECT product_id, min(here) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id) WHERE status <> 'Cancelled'),
pairs AS (
    SELECT order_id, a.product_id AS product_a, b.product_id AS product_b
    FROM baskets a JOIN baskets b USING (order_id) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY product_a, product_b) >= 10)
SELECT product_a, product_b, product_id AS product_c, count(*) AS order_count
FROM pairs JOIN baskets USING (order_id) WHERE product_b < product_id
GROUP BY ALL HAVING order_count >= 10
UNION ALL
SELECT product_a, product_b, NULL, count(*) FROM pairs GROUP BY product_a, product_b"""
