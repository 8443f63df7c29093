"""Single-table copies, each partitioned or clustered for one query pattern.

Every job writes its copy to the table folder ``target``, overwriting any previous copy, and returns
control totals computed from the written files. Reports use that folder as their source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfledger.functions.money import as_money
from shelfledger.schema import CUSTOMERS, ORDERS, PRODUCTS, TableSpec
from shelfledger.sources import scratch
from shelfledger.sources.layout import write_layout
from shelfledger.sources.tables import Source, read_table, table_path


def orders_layout_by_status(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write orders partitioned by status."""
    return _write_and_summarise_layout(
        spark, source, target, ORDERS, partition_by=("status",)
    )


def orders_layout_by_date(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write orders clustered by date, so that date and date-range filters read few files."""
    return _write_and_summarise_layout(
        spark, source, target, ORDERS, cluster_by=("order_date",)
    )


def customers_layout_by_place(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write customers clustered by state and city, with Bloom filters for city-only lookups."""
    return _write_and_summarise_layout(
        spark, source, target, CUSTOMERS, cluster_by=("state", "city")
    )


def products_layout_by_category(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write products clustered by category."""
    return _write_and_summarise_layout(
        spark, source, target, PRODUCTS, cluster_by=("category",)
    )


def _write_and_summarise_layout(
    spark: SparkSession,
    source: Source,
    target: str | None,
    spec: TableSpec,
    partition_by: tuple[str, ...] = (),
    cluster_by: tuple[str, ...] = (),
) -> DataFrame:
    target = target or scratch.create_scratch_folder(spark, f"{spec.name}_layout")
    df = read_table(spark, source, spec.stored)
    path = table_path(target, spec.stored)
    written_df = write_layout(df, path, spec.key, partition_by, cluster_by)
    agg_exprs = [
        count("*").alias("row_count"),
        F.min(spec.key).alias(f"min_{spec.key}"),
        F.max(spec.key).alias(f"max_{spec.key}"),
    ]
    if "total_amount" in spec.columns:
        agg_exprs.append(as_money(F.sum("total_amount")).alias("amount_total"))
    return written_df.groupBy(*partition_by, *cluster_by).agg(*agg_exprs)
