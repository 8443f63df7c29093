"""Predict listing ratings from category, seller, price and discount.

The model is additive: the global mean rating plus one effect per feature, each shrunk towards 0
when few ratings support it. It is cross-fitted to prevent target leakage: listings are assigned to
folds by ``product_id``, and each fold is scored using only the other folds' ratings. A single
aggregation fits the models for all folds, with no iterative training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from shelfledger.operators.cleaning import normalize_missing
from shelfledger.operators.joins import as_lookup
from shelfledger.sources import scratch
from shelfledger.sources.tables import Source, read_table

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
FOLDS = 5

# Smoothing pseudo-count: each level is given this many extra ratings equal to the global mean.
_SHRINKAGE = 5

# SQL expression for each feature's categorical level. Null is treated as a separate level.
_LEVELS = {
    "by_category": "trim(category)",
    "by_seller": "trim(seller_name)",
    "by_price": "floor(ln(initial_price))",
    "by_discount": "floor(discount / 10)",
}


def predict_listing_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return every listing with an out-of-fold ``predicted_rating`` between 1 and 5."""
    columns = [
        "product_id",
        "category",
        "seller_name",
        "initial_price",
        "discount",
        "rating",
    ]
    listings = normalize_missing(
        read_table(spark, source, "listings").select(*columns)
    ).selectExpr(
        "*",
        f"int(pmod(xxhash64(product_id), {FOLDS})) AS fold",
        *(f"xxhash64({level}) AS {name}" for name, level in _LEVELS.items()),
    )
    stats = scratch.save(_compute_out_of_fold_stats(listings))
    # Use one lookup per feature so that high seller cardinality does not inflate the others.
    for name in _LEVELS:
        lookup = stats.filter(col("input") == name).select(
            col("level").alias(name), "outside"
        )
        joined = listings.join(as_lookup(lookup), name, "left")
        listings = joined.withColumn(name, expr("outside[fold]")).drop("outside")

    global_stats = (
        stats.filter("input = 'overall'").select("outside").scalar()[col("fold")]
    )
    midpoint = lit((LOWEST_RATING + HIGHEST_RATING) / 2)
    mean = coalesce(try_divide(global_stats["total"], global_stats["size"]), midpoint)
    effects = " + ".join(
        f"nvl(({name}.total - mean * {name}.size) / ({name}.size + {_SHRINKAGE}), 0)"
        for name in _LEVELS
    )
    estimate = f"greatest({LOWEST_RATING}, least({HIGHEST_RATING}, mean + {effects}))"
    return listings.withColumn("mean", mean).selectExpr(
        *columns, f"{estimate} AS predicted_rating"
    )


def _compute_out_of_fold_stats(listings: DataFrame) -> DataFrame:
    """Compute out-of-fold rating sums (``total``) and counts (``size``) per feature and level."""
    out_of_fold_aggs = ", ".join(
        f"struct(sum(IF(fold = {fold}, 0, rating)) AS total, count_if(fold != {fold}) AS size)"
        for fold in range(FOLDS)
    )
    levels = ", ".join(f"'{name}', {name}" for name in _LEVELS)
    return (
        listings.filter(col("rating").between(LOWEST_RATING, HIGHEST_RATING))
        .selectExpr(
            "fold", "rating", f"explode(map('overall', 0L, {levels})) AS (input, level)"
        )
        .groupBy("input", "level")
        .agg(expr(f"array({out_of_fold_aggs}) AS outside"))
    )
