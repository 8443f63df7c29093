"""Ad hoc SQL queries over the shop tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.schema import SHOP_TABLES
from shelfledger.sources.tables import Source, open_tables


def run_sql(spark: SparkSession, source: Source, *, query: str) -> DataFrame:
    """Run Spark SQL over the views ``customers``, ``products``, ``orders`` and ``order_items``."""
    tables = open_tables(spark, source)
    for spec in SHOP_TABLES:
        tables[spec.stored].createOrReplaceTempView(spec.name)
    return spark.sql(query)
