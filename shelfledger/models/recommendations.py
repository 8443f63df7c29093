"""Recommend products based on popularity and each customer's category affinity.

A product's score is its buyer count, boosted by how much the customer buys from its category
relative to other customers. Products are ranked within groups (the ``shelf`` column): one per
category and one global. A customer's best unpurchased products are near the top of the global
ranking or of a category they have bought from. Only those candidates are scored, but the result is
still the model's exact top N.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log2,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from shelfledger.operators.joins import as_lookup
from shelfledger.operators.ranking import top_n_per_group
from shelfledger.operators.running_totals import with_prefix_sums
from shelfledger.plans.sales_analysis import get_sold_items
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import Source, open_tables

# Affinity prior: this many pseudo-purchases per customer, following the overall category mix.
PRIOR_PURCHASES = 6

# Every customer needs the top rank buckets of a group; only heavy buyers need the rest.
_FIRST_SECTIONS = 4
_SALTS = 16

_WHOLE_SHOP = "*"
_SHELVES = f"explode(array('{_WHOLE_SHOP}', concat('category ', category))) AS shelf"


def product_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    learn_before: date = date(2025, 1, 1),
    limit: int = 10,
) -> DataFrame:
    """Return each past buyer's top ``limit`` products among those only others have purchased."""
    tables = open_tables(spark, source)
    purchases = checkpoint(
        get_sold_items(tables)
        .filter(col("order_date") < learn_before)
        .select("customer_id", "product_id")
        .distinct()
        .join(tables["shop_products"].select("product_id", "category"), "product_id")
    )
    rankings = checkpoint(_rank_products_by_group(purchases))
    affinities = checkpoint(_compute_customer_affinities(purchases, rankings, limit))
    top_ranked = rankings.filter(
        col("position") <= affinities.agg(F.max("depth")).scalar()
    )
    candidates = (
        _generate_candidates(
            _with_score_threshold(affinities, top_ranked, limit), top_ranked, limit
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "product_id"], "anti")
    )
    top_n = top_n_per_group(
        candidates, ["customer_id"], [desc("score"), asc("product_id")], limit
    )
    return top_n.select("customer_id", "place", "product_id")


def _rank_products_by_group(purchases: DataFrame) -> DataFrame:
    """Rank products by ``buyers`` globally and per category, with a zero-based ``position``."""
    # Break ties with a hash-based fraction, since tied groups are too large to sort together.
    sort_key = "pmod(xxhash64(product_id), 1073741824) / 1073741824D - buyers AS rarity"
    products = purchases.groupBy("product_id", "category").agg(
        count("*").alias("buyers")
    )
    exploded = checkpoint(
        products.selectExpr("product_id", "buyers", sort_key, _SHELVES)
    )
    return with_prefix_sums(exploded, ["shelf"], "rarity", {"position": lit(1)}).drop(
        "rarity"
    )


def _compute_customer_affinities(
    purchases: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Compute the score ``boost`` and search ``depth`` for each group a customer has bought from.

    Positions up to ``depth`` include at least ``limit`` products the customer has not purchased.
    """
    group_totals = rankings.groupBy("shelf").agg(F.sum("buyers").alias("shelf_total"))
    baseline_share = col("shelf_total") / purchases.count()
    affinity = when(
        col("shelf") != _WHOLE_SHOP, col("bought") / baseline_share
    ).otherwise(0)
    return (
        purchases.selectExpr("customer_id", _SHELVES)
        .groupBy("customer_id", "shelf")
        .agg(count("*").alias("bought"))
        .join(as_lookup(group_totals), "shelf")
        .withColumns(
            {"boost": PRIOR_PURCHASES + affinity, "depth": col("bought") + limit - 1}
        )
        .select("customer_id", "shelf", "boost", "depth")
    )


def _with_score_threshold(
    affinities: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Add ``score_to_beat``, a lower bound on the customer's top-N scores.

    The bound is the highest score at position ``depth`` across the customer's groups.
    """
    buyers_at_depth = rankings.selectExpr("shelf", "position AS depth", "buyers")
    is_top_bucket = _rank_bucket("depth", limit) < _FIRST_SECTIONS
    join_keys = ["shelf", "depth"]
    joined = (
        affinities.filter(is_top_bucket)
        .join(as_lookup(buyers_at_depth.filter(is_top_bucket)), join_keys, "left")
        .union(
            affinities.filter(~is_top_bucket).join(buyers_at_depth, join_keys, "left")
        )
    )
    # Each window partition has one row per category the customer has bought from.
    threshold = F.max(expr("buyers * boost")).over(Window.partitionBy("customer_id"))
    return checkpoint(
        joined.withColumn("score_to_beat", zeroifnull(threshold)).drop("buyers")
    )


def _generate_candidates(
    affinities: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Return products ranked within ``depth`` whose ``score`` meets the customer's threshold.

    The top rank buckets are joined as a lookup table whose size is bounded regardless of how much a
    customer buys. The rest use a salted join to spread their customers across tasks and avoid skew.
    """
    probes = affinities.withColumn(
        "section", explode(sequence(lit(0), _rank_bucket("depth", limit)))
    )
    buckets = rankings.withColumn("section", _rank_bucket("position", limit))
    is_top_bucket = col("section") < _FIRST_SECTIONS
    join_keys = ["shelf", "section"]
    salted_probes = probes.filter(~is_top_bucket).withColumn(
        "salt", pmod(F.hash("customer_id"), _SALTS)
    )
    replicated = buckets.filter(~is_top_bucket).withColumn(
        "salt", explode(lit(list(range(_SALTS))))
    )
    return (
        probes.filter(is_top_bucket)
        .join(as_lookup(buckets.filter(is_top_bucket)), join_keys)
        .unionByName(salted_probes.join(replicated, [*join_keys, "salt"]).drop("salt"))
        .withColumn("score", expr("buyers * boost"))
        .filter("position <= depth AND score >= score_to_beat")
    )


def _rank_bucket(position: str, limit: int) -> Column:
    """Map a rank to its bucket. Bucket sizes double, so any depth needs only a few join keys."""
    return log2(1 + col(position) / (2 * limit)).cast("int")
