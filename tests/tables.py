"""Helpers for building small Parquet test tables. All people, addresses and texts are fictional."""

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfledger.schema import (
    CSV_RECORD_TYPES,
    LISTING_TYPES,
    SHOP_TABLES,
    STOCK_UPDATE_TYPES,
)

TYPES = {
    **{spec.stored: spec.types for spec in SHOP_TABLES},
    **{spec.incoming: spec.incoming_types for spec in SHOP_TABLES},
    "stock_updates": STOCK_UPDATE_TYPES,
    "listings": LISTING_TYPES,
    "listing_csv": CSV_RECORD_TYPES,
}

SUBMITTED = datetime(2025, 7, 1, 23, 59)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (5, 10, 12)
    },
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every shop table as Parquet; tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TYPES:
        pq.write_table(
            arrow_table(name, tables.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def append_feed_file(data_dir: Path, name: str, rows: list[tuple]) -> str:
    """Append a Parquet file to a feed, with a later modification time than the existing files."""
    feed_dir = data_dir / f"{name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    pq.write_table(arrow_table(name, rows), feed_dir / f"{file_index}.parquet")
    os.utime(feed_dir / f"{file_index}.parquet", (1_750_000_000 + file_index,) * 2)
    return str(data_dir)


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TYPES[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def customer(
    customer_id, state="Tarn", city="Oss", joined=date(2024, 1, 1), premium=False
):
    return (
        customer_id,
        "Ada",
        "Vel",
        f"c{customer_id}@shop.example",
        city,
        state,
        joined,
        premium,
    )


def product(product_id, price="10.00", stock=10, category="Toys"):
    return (product_id, f"Kite {product_id}", category, "Zeb", Decimal(price), stock)


def order(
    order_id, customer_id=1, day=date(2024, 8, 15), status="Delivered", total="10.00"
):
    return (order_id, customer_id, day, status, Decimal(total))


def item(item_id, order_id, product_id, quantity=1, price="10.00", discount="0"):
    return (
        item_id,
        order_id,
        product_id,
        quantity,
        Decimal(price),
        discount and Decimal(discount),
    )


def incoming_customer(
    txn_id, customer_id, email, joined="2025-07-01", premium="DEFAULT"
):
    return (txn_id, customer_id, "Bo", "Lin", email, "Oss", "Tarn", joined, premium)


def incoming_product(txn_id, product_id, price="5", stock="DEFAULT"):
    return (txn_id, product_id, "Top", "Toys", "Zeb", price, stock)


def incoming_order(
    txn_id, order_id, customer_id=1, day="CURRENT_DATE", status="DEFAULT", total="5"
):
    return (txn_id, order_id, customer_id, day, status, total, SUBMITTED)


def incoming_item(
    txn_id, item_id, order_id, product_id=1, quantity="1", price="5", discount="DEFAULT"
):
    return (txn_id, item_id, order_id, product_id, quantity, price, discount)


def listing(product_id=1, title="Kite", price=9.5, discount=5.0, seller="Zeb"):
    return (
        product_id,
        title,
        "Toys",
        price,
        discount,
        4.0,
        "fine",
        seller,
        "[]",
        "Oss",
    )
