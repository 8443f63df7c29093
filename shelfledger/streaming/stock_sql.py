"""DuckDB reference queries for the final output of the stock streams, run over the full feed."""

_UPDATES = "(SELECT DISTINCT * FROM stock_updates WHERE qty_change IS NOT NULL)"

STREAM_STOCK_LEVELS = f"""
SELECT product_id, count(update_id) AS update_count,
       (stock_qty + coalesce(sum(qty_change), 0))::BIGINT AS balance, balance < 0 AS oversold
FROM shop_products LEFT JOIN {_UPDATES} USING (product_id) GROUP BY product_id, stock_qty"""

STREAM_DAILY_STOCK_MOVEMENT = f"""
SELECT issued_at::DATE AS movement_date, category, count(*) AS update_count,
       coalesce(sum(qty_change) FILTER (qty_change > 0), 0)::BIGINT AS units_in,
       coalesce(-sum(qty_change) FILTER (qty_change < 0), 0)::BIGINT AS units_out
FROM {_UPDATES} JOIN shop_products USING (product_id) WHERE issued_at IS NOT NULL GROUP BY ALL"""
