from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from shelfledger.operators.components import connected_components
from shelfledger.operators.itemsets import find_frequent_itemsets
from shelfledger.plans.associations import duplicate_listing_groups
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import listing, write_tables


def test_chains_stars_and_cycles_each_form_one_component(spark):
    shuffled_nodes = Random(1).sample(range(1000, 1100), 100)
    subgraphs = [
        list(pairwise(range(200))),
        list(pairwise(shuffled_nodes)),
        [(2**62, 2**62 + leaf) for leaf in range(1, 100)],
        [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (-1, -1)],
    ]
    edges_df = spark.createDataFrame(
        [edge for subgraph in subgraphs for edge in subgraph], "a long, b long"
    )
    nodes_by_component = defaultdict(list)
    for node, component_id in collect_rows(connected_components(edges_df)):
        nodes_by_component[component_id].append(node)
    expected = [{node for edge in subgraph for node in edge} for subgraph in subgraphs]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_duplicate_listings_link_transitively_by_title_and_ignore_blank_keys(
    spark, tmp_path
):
    linked = [
        listing(5),
        listing(3, " KITE ", seller="zeb"),
        listing(3, "Pan"),
        listing(9, "pan"),
    ]
    unmatched = [
        listing(6, seller="Other"),
        listing(7, "Ö"),
        listing(8, "ö"),
        listing(None, "Ö"),
    ]
    blank_key_rows = [
        listing(1, " "),
        listing(2, " "),
        listing(1, seller=None),
        listing(2, seller=None),
    ]
    listings = linked + unmatched + blank_key_rows
    groups_df = duplicate_listing_groups(
        spark, write_tables(tmp_path, listings=listings)
    )
    singletons = [(product_id, product_id, 1) for product_id in (1, 2, 6, 7, 8)]
    assert_same_rows(groups_df, [(3, 3, 3), (5, 3, 3), (9, 3, 3), *singletons])


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    return spark.createDataFrame(rows, "basket long, product long")


@pytest.mark.parametrize("min_count", [1, 5, 70])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, min_count):
    monkeypatch.setattr("shelfledger.operators.itemsets._PART_PRODUCTS", 6)
    rng = Random(4)
    basket_sizes = rng.choices([1, 2, 3, 3, 5, 8, 20], k=12 * min_count)
    baskets = [sorted(rng.sample(range(25), size)) for size in basket_sizes]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(basket, size)
    )
    assert_same_rows(
        find_frequent_itemsets(make_baskets_df(spark, baskets), min_count),
        [
            (list(itemset), count)
            for itemset, count in support_counts.items()
            if count >= min_count
        ],
    )


def test_full_catalog_baskets_count_toward_support_without_pair_explosion(spark):
    catalog_df = spark.range(200_000)
    full_baskets_df = catalog_df.selectExpr(
        "explode(array(-1L, -2L)) AS basket", "id AS product"
    )
    singletons_df = catalog_df.selectExpr("id + 10", "id")
    itemsets_df = find_frequent_itemsets(
        full_baskets_df.union(singletons_df).union(make_baskets_df(spark, [[4, 5, 6]])),
        min_count=3,
    )
    assert_same_rows(
        itemsets_df, [([4, 5], 3), ([4, 6], 3), ([5, 6], 3), ([4, 5, 6], 3)]
    )
