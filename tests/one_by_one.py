"""Reference implementations that run statements and transactions serially to validate Spark jobs."""

from collections import Counter, defaultdict
from dataclasses import dataclass, field

from shelfledger.plans.data_quality_sql import TYPED_TABLES
from shelfledger.schema import TableSpec
from tests.comparison import query_rows


def simulate_serial_inserts(
    data_dir: str, spec: TableSpec, unique_columns: list[str]
) -> list[tuple]:
    """Apply inserts in order and return all rows with their inserting txn_id (None if pre-existing)."""
    key_indices = [spec.columns.index(column) for column in unique_columns]
    table_rows = query_rows(data_dir, f"SELECT *, NULL FROM {spec.stored}")
    existing_keys = {(index, row[index]) for row in table_rows for index in key_indices}
    for txn_id, rows in sorted(
        _group_by_transaction(data_dir, spec.name, ", ".join(spec.columns)).items()
    ):
        incoming_keys = [
            (index, row[index]) for _, *row in rows for index in key_indices
        ]
        keys_are_unique = len(set(incoming_keys) - existing_keys) == len(incoming_keys)
        if keys_are_unique and all(is_valid for is_valid, *_ in rows):
            existing_keys.update(incoming_keys)
            table_rows += [(*row, txn_id) for _, *row in rows]
    return table_rows


@dataclass
class ShopState:
    customers: set
    orders: set
    items: set
    stock: dict
    outcomes: list = field(default_factory=list)
    sales: Counter = field(default_factory=Counter)


def simulate_serial_orders(data_dir: str) -> ShopState:
    """Return the shop state after all order transactions; ``sales`` counts commits per product."""

    def query_keys(sql: str) -> set:
        return {key for (key,) in query_rows(data_dir, sql)}

    shop = ShopState(
        customers=query_keys("SELECT customer_id FROM shop_customers"),
        orders=query_keys("SELECT order_id FROM shop_orders"),
        items=query_keys("SELECT item_id FROM shop_order_items"),
        stock=dict(
            query_rows(data_dir, "SELECT product_id, stock_qty FROM shop_products")
        ),
    )
    items_by_txn = _group_by_transaction(
        data_dir, "order_items", "item_id, order_id, product_id, quantity"
    )
    headers_by_txn = _group_by_transaction(data_dir, "orders", "order_id, customer_id")
    for txn_id, [header] in sorted(headers_by_txn.items()):
        failed_step = _try_order(shop, *header, items_by_txn[txn_id])
        shop.outcomes.append(
            (
                txn_id,
                header[1],
                "rolled_back" if failed_step else "committed",
                failed_step,
            )
        )
    return shop


def simulate_serial_sales(data_dir: str) -> list[tuple]:
    """Return initial stock, units sold, committed transaction count and final stock per product."""
    shop = simulate_serial_orders(data_dir)
    return [
        (
            key,
            initial_stock,
            initial_stock - shop.stock[key],
            shop.sales[key],
            shop.stock[key],
        )
        for key, initial_stock in query_rows(
            data_dir, "SELECT product_id, stock_qty FROM shop_products"
        )
    ]


def _try_order(
    shop: ShopState, is_valid: bool, order_id: int, customer_id: int, line_items: list
) -> str | None:
    if not is_valid or order_id in shop.orders or customer_id not in shop.customers:
        return "order"
    item_ids, units_by_product = set(), Counter()
    for item_valid, item_id, item_order_id, product_id, quantity in line_items:
        is_new = item_id not in shop.items and item_id not in item_ids
        has_order = item_order_id == order_id or item_order_id in shop.orders
        if not (item_valid and is_new and has_order and product_id in shop.stock):
            return "items"
        item_ids.add(item_id)
        units_by_product[product_id] += quantity
    if any(
        units > shop.stock[product_id] for product_id, units in units_by_product.items()
    ):
        return "stock"
    shop.orders.add(order_id)
    shop.items.update(item_ids)
    shop.sales.update(units_by_product.keys())
    for product_id, units in units_by_product.items():
        shop.stock[product_id] -= units
    return None


def _group_by_transaction(data_dir: str, table: str, columns: str) -> dict[int, list]:
    rows_by_txn = defaultdict(list)
    sql = f"{TYPED_TABLES} SELECT txn_id, valid, {columns} FROM typed_{table}"
    for txn_id, *row in query_rows(data_dir, sql):
        rows_by_txn[txn_id].append(row)
    return rows_by_txn
