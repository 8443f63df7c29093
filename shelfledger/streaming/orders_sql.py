"""DuckDB reference SQL for the order streams' expected final results over the full input."""

from shelfledger.plans.data_quality_sql import TYPED_TABLES
from shelfledger.plans.sales_reports_sql import REVENUE_BY_STATUS
from shelfledger.plans.table_changes_sql import ACCEPTABLE_ORDERS

STREAM_REVENUE_BY_STATUS = REVENUE_BY_STATUS

STREAM_ORDER_INTAKE = f"""{TYPED_TABLES}
SELECT *, count(*) OVER same_order AS times_sent FROM ({ACCEPTABLE_ORDERS})
WINDOW same_order AS (PARTITION BY order_id) QUALIFY txn_id = min(txn_id) OVER same_order"""
