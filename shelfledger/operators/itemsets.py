"""Exact frequent itemset mining for product pairs and triples, in baskets of any size.

Candidates are generated level-wise, as in Apriori: pairs only from frequent products, and a triple
only from three frequent pairs. No basket is ever collected into one row.

An itemset that occurs in ``min_count`` baskets must occur outside the ``min_count - 1`` largest, so
those are excluded from candidate generation. Each product has a bitmask of the excluded baskets
that contain it, and the number of bits shared by an itemset's products is added to its support.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, count, desc, expr

from shelfledger.operators.joins import as_lookup, join_aggregate
from shelfledger.operators.ranking import top_n
from shelfledger.sources import scratch

_MASK_BITS = 64
# Approximate number of products per salted join key when self-joining a basket to generate pairs.
_PART_PRODUCTS = 256


def find_frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return every itemset of two or three products found in at least ``min_count`` baskets.

    ``basket_items`` has distinct ``(basket, product)`` rows. The result has the sorted array
    ``products`` and its support count, ``baskets``.
    """

    def filter_by_support(candidates: DataFrame, *product_columns: str) -> DataFrame:
        return (
            candidates.groupBy(*product_columns, "held")
            .agg(expr("count(*) + bit_count(held) AS baskets"))
            .filter(f"baskets >= {min_count}")
        )

    pairs = scratch.save(
        _generate_pairs(
            _select_candidate_members(scratch.save(basket_items), min_count)
        )
    )
    frequent_pairs = as_lookup(filter_by_support(pairs, "a", "b"))
    pruned_pairs = scratch.save(pairs.join(frequent_pairs, ["a", "b"], "semi"))
    canonical_pairs = frequent_pairs.selectExpr("least(a, b)", "greatest(a, b)").toDF(
        "b", "c"
    )
    triples = (
        pruned_pairs.join(
            pruned_pairs.withColumnsRenamed({"b": "c", "held": "held_too"}),
            ["basket", "a"],
        )
        .filter("b < c")
        .join(canonical_pairs, ["b", "c"], "semi")
        .withColumn("held", expr("held & held_too"))
    )
    return frequent_pairs.selectExpr(
        "sort_array(array(a, b)) AS products", "baskets"
    ).union(
        filter_by_support(triples, "a", "b", "c").selectExpr(
            "sort_array(array(a, b, c))", "baskets"
        )
    )


def _select_candidate_members(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return frequent products in non-excluded baskets, with ``support`` and bitmask ``held``."""
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    largest = top_n(
        sizes, [desc("size"), asc("basket")], min(min_count - 1, _MASK_BITS)
    )
    basket_bits = as_lookup(
        largest.selectExpr("basket", "shiftleft(1L, place - 1) AS bit")
    )
    items_with_bits = basket_items.join(basket_bits, "basket", "left")
    product_support = items_with_bits.groupBy("product").agg(
        count("*").alias("support"), expr("coalesce(bit_or(bit), 0L) AS held")
    )
    candidate_items = items_with_bits.filter("bit IS NULL").join(
        as_lookup(product_support.filter(f"support >= {min_count}")), "product"
    )
    salt_counts = sizes.selectExpr(
        "basket", f"ceil(size / {_PART_PRODUCTS}) AS parts"
    ).filter("parts > 1")
    return join_aggregate(candidate_items, salt_counts, "basket", "left").fillna(
        {"parts": 1}
    )


def _generate_pairs(candidate_items: DataFrame) -> DataFrame:
    """Generate each basket's product pairs, with the lower-support product first."""
    salted = candidate_items.selectExpr(
        "basket",
        "pmod(xxhash64(product), parts) AS part",
        "struct(support, product, held) AS a",
    )
    replicated = candidate_items.selectExpr(
        "basket",
        "explode(sequence(0, parts - 1)) AS part",
        "struct(support, product, held) AS b",
    )
    return (
        salted.join(replicated, ["basket", "part"])
        .filter("a < b")
        .selectExpr("basket", "a.product", "b.product", "a.held & b.held")
        .toDF("basket", "a", "b", "held")
    )
