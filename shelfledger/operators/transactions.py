"""Atomic order transactions: insert a header, insert its items and decrement stock.

A transaction is an incoming order header plus any incoming items with the same ``txn_id``. Items
without a header are ignored. Each step is validated against the table state after the preceding
steps, so an item may reference the header inserted by its own transaction.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfledger.functions.sql_text import literals
from shelfledger.operators import claims
from shelfledger.operators.joins import (
    as_lookup,
    join_aggregate,
    union_all,
    prefilter_by_keys,
)
from shelfledger.operators.key_rules import check_against_stored, find_key_conflicts
from shelfledger.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from shelfledger.session import run_concurrently
from shelfledger.sources.scratch import checkpoint, save
from shelfledger.sources.tables import NamedTables

STEPS = ("order", "items", "stock")
_ORDER_STEP, _ITEMS_STEP, _STOCK_STEP = range(len(STEPS))

_ORDER_PK_RULE = "primary_key(order_id)"
_ITEM_PK_RULE = "primary_key(item_id)"
_ORDER_FK_RULE = "foreign_key(order_id)"
_PRODUCT_FK_RULE = "foreign_key(product_id)"
_STOCK_CHECK_RULE = "check(stock_qty)"


class Transactions(NamedTuple):
    """The typed ``headers`` and ``items`` of a batch of transactions, and its ``failures``.

    ``failures`` has one row per failed ``txn_id``: its first ``failed_step`` and a ``broken_rule``.
    Items include their product's stored ``stock_qty``.
    """

    headers: DataFrame
    items: DataFrame
    failures: DataFrame

    def new_orders(self) -> DataFrame:
        return self.headers.join(self.failures, "txn_id", "anti").select(
            *ORDERS.columns, "txn_id"
        )

    def new_items(self) -> DataFrame:
        return self._passing_items().select(*ORDER_ITEMS.columns, "txn_id")

    def demand(self) -> DataFrame:
        """Aggregate new items by product, returning its stored ``stock_qty`` and ``units`` ordered."""
        by_product = self._passing_items().groupBy("product_id", "stock_qty")
        return by_product.agg(F.sum("quantity").alias("units"))

    def outcomes(self) -> DataFrame:
        """Return one row per transaction, with outcome 'committed' or 'rolled_back'."""
        return self.headers.join(self.failures, "txn_id", "left").selectExpr(
            "txn_id",
            "order_id",
            "IF(failed_step IS NULL, 'committed', 'rolled_back') AS outcome",
            "failed_step",
        )

    def _passing_items(self) -> DataFrame:
        return self.items.join(self.failures, "txn_id", "anti")


def validate_serially(
    raw_headers: DataFrame,
    raw_items: DataFrame,
    tables: NamedTables,
    keep: Callable[[DataFrame], DataFrame] = save,
) -> Transactions:
    """Validate transactions as if they ran serially in ``txn_id`` order.

    A failed transaction has no effect, so its ids and stock remain available to later ones.

    ``keep`` materializes the validated rows, which are scanned repeatedly, a few columns at a time.
    A scratch table suits that best but lasts as long as the application, so streaming jobs pass
    ``checkpoint``.
    """
    headers, items = _validate_rows(raw_headers, raw_items, tables, keep)
    row_failures = _find_row_failures(headers, items)
    valid_headers, valid_items = (
        df.filter("broken_rule IS NULL") for df in (headers, items)
    )
    cross_txn_refs = _find_cross_txn_references(valid_items, tables[ORDERS.stored])
    all_claims = union_all(
        [
            claims.take(valid_headers, "order_id", _ORDER_PK_RULE),
            claims.take(valid_items, "item_id", _ITEM_PK_RULE),
            claims.require_prior_claim(cross_txn_refs, "order_id", _ORDER_FK_RULE),
            claims.take(
                valid_items, "product_id", _STOCK_CHECK_RULE, "quantity", "stock_qty"
            ),
        ]
    )
    conflicts = claims.find_violated_claims(all_claims, row_failures).selectExpr(
        "*",
        f"""CASE rule WHEN '{_ORDER_PK_RULE}' THEN {_ORDER_STEP}
                      WHEN '{_STOCK_CHECK_RULE}' THEN {_STOCK_STEP} ELSE {_ITEMS_STEP} END AS step""",
    )
    return Transactions(
        headers, items, _get_first_failures(row_failures.unionByName(conflicts))
    )


def validate_independent(
    raw_headers: DataFrame, raw_items: DataFrame, tables: NamedTables
) -> Transactions:
    """Accept transactions whose header and items can be inserted in any order, ignoring stock.

    In addition to the table constraints, their ids must be unique across the whole input, and their
    items must reference their own header.
    """
    headers, items = _validate_rows(raw_headers, raw_items, tables, save)

    def find_duplicates(df: DataFrame, raw_df: DataFrame, key: str) -> DataFrame:
        return join_aggregate(
            df, find_key_conflicts(raw_df, key, stored=None), key, "semi"
        )

    failures = [
        _find_row_failures(headers, items),
        _build_failures(
            find_duplicates(headers, raw_headers, "order_id"),
            _ORDER_STEP,
            _ORDER_PK_RULE,
        ),
        _build_failures(
            find_duplicates(items, raw_items, "item_id"), _ITEMS_STEP, _ITEM_PK_RULE
        ),
        _build_failures(
            items.filter("order_id != own_order_id"), _ITEMS_STEP, _ORDER_FK_RULE
        ),
    ]
    return Transactions(headers, items, _get_first_failures(union_all(failures)))


def reject_oversold(transactions: Transactions) -> Transactions:
    """Fail every passing transaction that contains a product whose total demand exceeds its stock."""
    oversold = as_lookup(transactions.demand().filter("units > stock_qty"))
    stock_failures = (
        transactions.items.join(oversold, "product_id", "semi")
        .select("txn_id")
        .distinct()
        .join(transactions.failures, "txn_id", "left")
        .filter("failed_step IS NULL")
        .withColumns(
            {
                "failed_step": lit(STEPS[_STOCK_STEP]),
                "broken_rule": lit(_STOCK_CHECK_RULE),
            }
        )
    )
    return transactions._replace(
        failures=as_lookup(transactions.failures.unionByName(stock_failures))
    )


def find_stock_violations(demand: DataFrame) -> DataFrame:
    """Return the products whose stock would go negative, with the resulting stock level."""
    return demand.filter("units > stock_qty").selectExpr(
        "product_id AS row_key",
        f"'{_STOCK_CHECK_RULE}' AS broken_rule",
        "string(stock_qty - units) AS bad_value",
    )


def lower_stock(products: DataFrame, demand: DataFrame) -> DataFrame:
    """Subtract the ``units`` in ``demand`` from each product's stock."""
    return (
        products.join(demand.select("product_id", "units"), "product_id", "left")
        .withColumn("stock_qty", expr("int(stock_qty - coalesce(units, 0))"))
        .select(*PRODUCTS.columns)
    )


def _validate_rows(
    raw_headers: DataFrame,
    raw_items: DataFrame,
    tables: NamedTables,
    keep: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Validate headers and items against the stored tables only, adding ``broken_rule`` to each."""
    headers = check_against_stored(raw_headers, ORDERS, tables)
    product_fk_violation = f"IF(stock_qty IS NULL, '{_PRODUCT_FK_RULE}', NULL)"
    items = (
        check_against_stored(
            raw_items, ORDER_ITEMS, tables, ORDER_ITEMS.rules("primary_key")
        )
        .join(
            tables[PRODUCTS.stored].select("product_id", "stock_qty"),
            "product_id",
            "left",
        )
        .join(raw_headers.selectExpr("txn_id", "order_id AS own_order_id"), "txn_id")
        .withColumn(
            "broken_rule", expr(f"coalesce(broken_rule, {product_fk_violation})")
        )
    )
    return run_concurrently(
        raw_headers.sparkSession,
        [lambda: keep(headers.drop("sent")), lambda: keep(items.drop("sent"))],
    )


def _find_cross_txn_references(items: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Return ``txn_id`` and ``order_id`` of items referencing neither their own nor a stored order."""
    other_order_refs = items.filter("order_id != own_order_id").select(
        "txn_id", "order_id"
    )
    stored_order_ids = prefilter_by_keys(
        stored_orders.select("order_id"),
        other_order_refs.select("order_id"),
        other_order_refs.count(),
    )
    return checkpoint(other_order_refs.join(stored_order_ids, "order_id", "anti"))


def _find_row_failures(headers: DataFrame, items: DataFrame) -> DataFrame:
    return union_all(
        df.filter("broken_rule IS NOT NULL").selectExpr(
            "txn_id", f"{step} AS step", "broken_rule AS rule"
        )
        for step, df in ((_ORDER_STEP, headers), (_ITEMS_STEP, items))
    )


def _build_failures(df: DataFrame, step: int, rule: str) -> DataFrame:
    return df.selectExpr("txn_id", f"{step} AS step", f"'{rule}' AS rule")


def _get_first_failures(failures: DataFrame) -> DataFrame:
    first_failures = failures.groupBy("txn_id").agg(
        expr("min(struct(step, rule)) AS fault")
    )
    return as_lookup(
        first_failures.selectExpr(
            "txn_id",
            f"array({literals(STEPS)})[fault.step] AS failed_step",
            "fault.rule AS broken_rule",
        )
    )
