"""Connect the similar members of arbitrarily large groups without enumerating all pairs.

Members are compared in *tiles* of bounded size. Within a tile, a graph traversal compares each
member only with those it is not yet connected to, and emits one edge per member rather than per pair.

A group that fits in one tile needs a single pass. A larger one is hash-partitioned into several
tiles, and its most central member, the *hub*, is replicated to each. Members connected to the hub
are connected to each other, so a group of a billion near-duplicates costs one comparison per member.
Only the *unmatched* members, which do not connect to the hub, are then compared across blocks,
wherever they could have a match, so that no connection is lost.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, collect_set, count, explode, expr, lit

from shelfledger.operators.joins import join_aggregate
from shelfledger.sources import scratch
from shelfledger.tasks import map_rows

# Takes a tile's payloads and returns a predicate that marks which candidates are similar to a member.
Similarity = Callable[[Sequence], Callable[[int, np.ndarray], np.ndarray]]


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    similarity: Similarity,
    with_blocking_keys: Callable[[DataFrame], DataFrame] = lambda df: df.withColumn(
        "key", lit(0)
    ),
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all similar pairs within groups.

    ``members`` has a ``group``, a ``node``, its ``centrality``, and the ``load`` it adds to a
    block, whose capacity is about 1. ``payloads`` has the ``payload`` of each ``node``. Both are
    read several times, so they should be materialized.

    ``with_blocking_keys`` can reduce the comparisons for unmatched members. Given all members of some
    groups, it emits each row under any number of ``key`` values, such that similar members share one.
    """
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"),
        expr("bigint(ceil(sum(load))) AS blocks"),
        expr("max_by(node, struct(centrality, node)) AS centre"),
    )
    group_members = scratch.save(
        join_aggregate(members, group_stats.filter("size > 1"), "group").selectExpr(
            "group", "node", "load", "blocks", "node = centre AS central"
        )
    )
    tile_ids_expr = (
        "IF(central, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    initial_tiles = group_members.selectExpr(
        "group",
        f"explode({tile_ids_expr}) AS tile",
        "node",
        "0 AS side",
        "central AND blocks > 1 AS hub",
    )
    edges = scratch.save(_link_tiles(initial_tiles, payloads, similarity))
    unmatched = edges.filter("stray_in IS NOT NULL").selectExpr(
        "stray_in AS group", "a AS node"
    )
    if not unmatched.isEmpty():
        cross_block_tiles = _tiles_with_strays(
            group_members.filter("blocks > 1"), unmatched, with_blocking_keys
        )
        edges = edges.unionByName(_link_tiles(cross_block_tiles, payloads, similarity))
    return edges.select("a", "b")


def _tiles_with_strays(
    members: DataFrame,
    unmatched: DataFrame,
    with_blocking_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build tiles pairing each block of unmatched members with itself and its group's other blocks.

    A member is assigned to a tile only if it shares a blocking key with the opposite block.
    """
    flagged = members.join(
        unmatched.withColumn("stray", lit(True)), ["group", "node"], "left"
    )
    block_counts = flagged.groupBy("group").agg(
        expr("bigint(ceil(sum(IF(stray, load, 0)))) AS stray_blocks"),
        expr("bigint(ceil(sum(IF(stray, 0, load)))) AS other_blocks"),
    )
    block_expr = """IF(stray, pmod(xxhash64(node), stray_blocks),
                  stray_blocks + pmod(xxhash64(node), other_blocks)) AS block"""
    unresolved = join_aggregate(
        flagged, block_counts.filter("stray_blocks > 0"), "group"
    )
    block_assignments = scratch.save(
        unresolved.selectExpr("group", "node", "stray", block_expr)
    )
    keyed_members = scratch.save(with_blocking_keys(block_assignments))
    blocks_by_key = keyed_members.groupBy("group", "key").agg(
        collect_set("block").alias("any_blocks"),
        expr("collect_set(IF(stray, block, NULL)) AS stray_blocks"),
    )
    return (
        join_aggregate(keyed_members, blocks_by_key, ["group", "key"])
        .groupBy("group", "node", "block")
        .agg(
            expr(
                "flatten(collect_set(IF(stray, any_blocks, stray_blocks))) AS partners"
            )
        )
        .withColumn("partner", explode(array_distinct("partners")))
        .selectExpr(
            "group",
            "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile",
            "node",
            "int(sign(block - partner)) AS side",
            "false AS hub",
        )
    )


def _link_tiles(
    tiles: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Link each member to the smallest node of its connected component within its tile.

    Members on ``side`` 1 are compared with those on side -1, and those on side 0 with each other. In
    a tile with a ``hub``, members not connected to it have ``stray_in`` set to their group.
    """

    def generate_edges(
        members: Iterator[tuple],
    ) -> Iterator[tuple[int, int, int | None]]:
        for (group, _), rows in groupby(members, itemgetter(0, 1)):
            _, _, nodes, sides, hub_flags, tile_payloads = zip(*rows)
            roots = _find_component_roots(np.array(sides), similarity(tile_payloads))
            hub_root = roots[hub_flags.index(True)] if True in hub_flags else None
            for node, root in zip(nodes, roots):
                is_unmatched = hub_root not in (None, root)
                if is_unmatched or node != nodes[root]:
                    yield node, nodes[root], group if is_unmatched else None

    def generate_deduplicated_edges(
        members: Iterator[tuple],
    ) -> Iterator[tuple[int, int, int | None]]:
        edges = generate_edges(members)
        while batch := set(islice(edges, 100_000)):
            yield from batch

    sorted_members = (
        tiles.join(payloads, "node")
        .select("group", "tile", "node", "side", "hub", "payload")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "node")
    )
    return map_rows(
        sorted_members, generate_deduplicated_edges, "a long, b long, stray_in long"
    )


def _find_component_roots(
    sides: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> list[int]:
    """Return, for each member, the index of the first member of its connected component."""
    roots = np.full(len(sides), -1)
    for root in range(len(sides)):
        if roots[root] >= 0:
            continue
        roots[root] = root
        stack = [root]
        while stack and len(unvisited := np.flatnonzero(roots < 0)):
            member = stack.pop()
            candidates = unvisited[sides[unvisited] == -sides[member]]
            if len(candidates):
                matches = candidates[is_similar(member, candidates)]
                roots[matches] = root
                stack += matches.tolist()
    return roots.tolist()
