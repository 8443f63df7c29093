"""Shop table schemas: columns, types, defaults, integrity constraints and storage layouts.

Parquet enforces no constraints, so they are declared here once. Validation, loading, inserts and
table creation are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
PENDING, SHIPPED, DELIVERED, CANCELLED = ORDER_STATUSES


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``default`` is given in raw input format. ``check`` is a SQL predicate with ``{}`` as a
    placeholder for the value. ``today_from`` names the timestamp column of incoming rows whose
    date is substituted for the literal string ``CURRENT_DATE``.
    """

    name: str
    type: str
    max_length: int | None = None
    nullable: bool = False
    default: str | None = None
    check: str | None = None
    unique: bool = False
    parent: TableSpec | None = None
    today_from: str | None = None


@dataclass(frozen=True)
class Rule:
    """A column constraint: primary_key, unique, not_null, type, check or foreign_key."""

    kind: str
    field: Field

    @property
    def name(self) -> str:
        """Constraint name used in reports, such as ``check(unit_price)``."""
        return f"{self.kind}({self.field.name})"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    cluster_by: tuple[str, ...] = ()

    @property
    def stored(self) -> str:
        """Name of the table of accepted rows."""
        return f"shop_{self.name}"

    @property
    def incoming(self) -> str:
        """Name of the table of raw, unvalidated rows."""
        return f"incoming_{self.name}"

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def parents(self) -> list[TableSpec]:
        return [field.parent for field in self.fields if field.parent]

    @property
    def incoming_types(self) -> dict[str, str]:
        """Schema of the incoming table: id fields keep their types and other fields are strings."""
        raw = {
            field.name: field.type if self.is_id(field) else "string"
            for field in self.fields
        }
        timestamps = {
            field.today_from: "timestamp_ntz"
            for field in self.fields
            if field.today_from
        }
        return {"txn_id": "bigint", **raw, **timestamps}

    def is_id(self, field: Field) -> bool:
        return field.name == self.key or field.parent is not None

    def rules(self, *kinds: str) -> list[Rule]:
        """Return the table's constraints in column order, optionally filtered by kind."""
        rules = []
        for field in self.fields:
            is_primary_key = field.name == self.key
            declared = {
                "primary_key": is_primary_key,
                "not_null": not is_primary_key and not field.nullable,
                "type": not self.is_id(field),
                "check": field.check is not None,
                "unique": field.unique,
                "foreign_key": field.parent is not None,
            }
            rules += [
                Rule(kind, field) for kind, applies in declared.items() if applies
            ]
        return [rule for rule in rules if not kinds or rule.kind in kinds]


CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("first_name", "string", max_length=50),
        Field("last_name", "string", max_length=50),
        Field("email", "string", max_length=100, unique=True),
        Field("city", "string", max_length=50),
        Field("state", "string", max_length=50),
        Field("join_date", "date"),
        Field("is_premium", "boolean", nullable=True, default="false"),
    ),
    cluster_by=("state", "city"),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", "bigint"),
        Field("product_name", "string", max_length=100),
        Field("category", "string", max_length=50),
        Field("brand", "string", max_length=50),
        Field("unit_price", "decimal(10,2)", check="{} > 0"),
        Field("stock_qty", "int", default="0", check="{} >= 0"),
    ),
    cluster_by=("category",),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", parent=CUSTOMERS),
        Field("order_date", "date", today_from="submitted_at"),
        Field(
            "status",
            "string",
            max_length=20,
            default=PENDING,
            check=f"{{}} IN {ORDER_STATUSES}",
        ),
        Field("total_amount", "decimal(12,2)", check="{} >= 0"),
    ),
    cluster_by=("status", "order_date"),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("item_id", "bigint"),
        Field("order_id", "bigint", parent=ORDERS),
        Field("product_id", "bigint", parent=PRODUCTS),
        Field("quantity", "int", check="{} > 0"),
        Field("unit_price", "decimal(10,2)", check="{} > 0"),
        Field(
            "discount_pct",
            "decimal(5,2)",
            nullable=True,
            default="0",
            check="{} BETWEEN 0 AND 100",
        ),
    ),
)

# In dependency order: parent tables come before the tables that reference them.
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# Scraped marketplace listings. They have no primary key or constraints; all columns are nullable.
LISTING_TYPES = {
    "product_id": "bigint",
    "title": "string",
    "category": "string",
    "initial_price": "double",
    "discount": "double",
    "rating": "double",
    "what_customers_said": "string",
    "seller_name": "string",
    "videos": "string",
    "seller_information": "string",
}
LISTING_CORE_COLUMNS = (
    "product_id",
    "title",
    "category",
    "initial_price",
    "discount",
    "rating",
)

# Unparsed CSV records, numbered in file order.
CSV_RECORD_TYPES = {"record_no": "bigint", "csv_text": "string"}

# Product stock update requests, with at-least-once delivery.
STOCK_UPDATE_TYPES = {
    "update_id": "bigint",
    "product_id": "bigint",
    "qty_change": "int",
    "issued_at": "timestamp_ntz",
}
