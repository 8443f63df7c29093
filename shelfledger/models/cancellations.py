"""Predict order cancellations with logistic regression.

The features are order amount, customer tenure, premium status and state. Amount and tenure are
bucketed, so historical orders aggregate into weighted training rows in a single scan, and the
regression iterates over those rows instead of individual orders.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfledger.schema import CANCELLED
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import Source, open_tables

# String features are treated as categorical. Tenure uses 30-day buckets, capped at one year.
_INPUTS = {
    "log_amount": "rint(log1p(total_amount) * 4) / 4",
    "tenure": "string(greatest(0, least(datediff(order_date, join_date) DIV 30, 12)))",
    "premium": "coalesce(string(is_premium), 'unknown')",
    "region": "trim(state)",
}


def order_cancellation_risk(
    spark: SparkSession, source: Source, *, score_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Score cancellation ``risk`` for orders since ``score_from``, training on earlier orders."""
    tables = open_tables(spark, source)
    orders = (
        tables["shop_orders"]
        .join(tables["shop_customers"], "customer_id", "left")
        .selectExpr(
            "order_id",
            "order_date",
            f"status = '{CANCELLED}' AS cancelled",
            *(f"{expr} AS {name}" for name, expr in _INPUTS.items()),
        )
    )
    is_training = col("order_date") < score_from
    training_df = orders.filter(is_training)
    scoring_df = orders.filter(~is_training)
    weighted_df = training_df.groupBy(
        *_INPUTS, F.expr("double(cancelled) AS label")
    ).count()
    # Sort so that floating-point sums, and therefore the model, are reproducible across runs.
    weighted_df = checkpoint(weighted_df.sortWithinPartitions(*weighted_df.columns))
    if weighted_df.isEmpty():
        return scoring_df.selectExpr("order_id", "cancelled", "0.5D AS risk")

    hasher = FeatureHasher(
        inputCols=list(_INPUTS), outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, maxIter=30, tol=1e-5
    )
    scored = (
        Pipeline(stages=[hasher, regression]).fit(weighted_df).transform(scoring_df)
    )
    return scored.select(
        "order_id", "cancelled", vector_to_array("probability")[1].alias("risk")
    )
