"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, expr, lit

from shelfledger.functions.money import as_money
from shelfledger.schema import CANCELLED
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import Source, read_table

# Order count and revenue are long-tailed, so log-transform them before computing distances.
_AXES = ("double(recency_days)", "ln(order_count)", "log1p(revenue)")


def customer_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return recency, order count, revenue and ``segment`` per customer with uncancelled orders.

    Recency is measured in days relative to the latest order date in the whole table.
    """
    orders = read_table(spark, source, "shop_orders")
    as_of_date = orders.agg(F.max("order_date")).scalar()
    customers = checkpoint(
        orders.filter(col("status") != CANCELLED)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            as_money(F.sum("total_amount")).alias("revenue"),
        )
        .select(
            "customer_id",
            datediff(as_of_date, "last_order").alias("recency_days"),
            "order_count",
            "revenue",
        )
    )
    stat_exprs = [f"array(avg({feature}), stddev({feature}))" for feature in _AXES]
    stats = customers.selectExpr(*stat_exprs).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", lit(0))

    scaled_features = [
        (expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_AXES, stats)
        if stddev
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
