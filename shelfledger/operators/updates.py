"""Update operators for stored tables: conditional updates, bulk stock changes and upserts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from shelfledger.schema import TableSpec

MAX_STOCK = 2**31 - 1


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Return all rows, updating those that match ``condition``. Assignments read pre-update values."""
    if missing_columns := assignments.keys() - set(rows.columns):
        raise ValueError(
            f"No such column to update: {', '.join(sorted(missing_columns))}."
        )
    return rows.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def validate_stock_updates(updates: DataFrame, products: DataFrame) -> DataFrame:
    """Join stock updates to products and add ``problem``: the rejection reason, or null if valid."""
    known_products = products.withColumn("known", lit(True))
    return updates.join(known_products, "product_id", "left").selectExpr(
        *updates.columns,
        *(name for name in products.columns if name != "product_id"),
        """CASE WHEN qty_change IS NULL THEN 'no_quantity' WHEN product_id IS NULL THEN 'no_product'
                WHEN known IS NULL THEN 'unknown_product' END AS problem""",
    )


def change_stock(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply net stock changes to products, adding ``stock_before``, ``net_change`` and ``outcome``.

    A product whose stock would go out of range is 'refused' and left unchanged. Products without
    updates are 'untouched', and the rest are 'updated'.
    """
    net_changes = updates.groupBy("product_id").agg(F.sum("qty_change").alias("change"))
    in_range = f"stock_qty + change BETWEEN 0 AND {MAX_STOCK}"
    outcomes = products.join(net_changes, "product_id", "left").selectExpr(
        *products.columns,
        "stock_qty AS stock_before",
        "coalesce(change, 0) AS net_change",
        f"""CASE WHEN change IS NULL THEN 'untouched' WHEN {in_range} THEN 'updated'
                 ELSE 'refused' END AS outcome""",
    )
    new_stock = {"stock_qty": expr("int(stock_qty + net_change)")}
    return update_where(outcomes, expr("outcome = 'updated'"), new_stock)


def upsert(
    target_df: DataFrame, rows: DataFrame, spec: TableSpec, precedence: Sequence[str]
) -> DataFrame:
    """Merge typed rows into a table, setting ``action`` to 'inserted', 'updated' or 'unchanged'.

    Rows are deduplicated by key, keeping the greatest by ``precedence``, which must list every
    non-key column so that the result does not depend on row order.
    """
    value_columns = spec.columns[1:]
    deduplicated_df = rows.groupBy(spec.key).agg(
        F.max(struct(*precedence)).alias("new")
    )
    is_unchanged = " AND ".join(f"new.{name} <=> old.{name}" for name in value_columns)
    return (
        target_df.select(spec.key, struct(*value_columns).alias("old"))
        .join(deduplicated_df, spec.key, "full")
        .selectExpr(
            spec.key,
            *(
                f"IF(new IS NULL, old.{name}, new.{name}) AS {name}"
                for name in value_columns
            ),
            f"""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL OR ({is_unchanged}) THEN 'unchanged'
                     ELSE 'updated' END AS action""",
        )
    )
