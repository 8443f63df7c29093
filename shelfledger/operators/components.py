"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass relabels every node with the lowest-ranked node among itself and its neighbours. With
hashes as ranks, this shrinks any graph by a constant fraction, including long chains and large
stars, using one aggregation and two joins. Passes repeat until no edges remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfledger.sources import scratch

# The first passes rank nodes by id, which contracts a clique, or a star centred on its lowest node,
# in a single pass. Most duplicate graphs consist almost entirely of these shapes.
_PASSES_BY_VALUE = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for every ``node`` linked to another by the edges ``(a, b)``.

    Nodes are integers. Two nodes share a label if and only if they are connected, and the label is
    a node of their component.
    """
    edges = scratch.save(_deduplicate_edges(edges))
    contractions = []
    while not edges.isEmpty():
        contractions.append(
            scratch.save(_find_min_neighbours(edges, len(contractions)))
        )
        edges = scratch.save(_contract_edges(edges, contractions[-1]))

    labels = contractions.pop() if contractions else edges.toDF("node", "label")
    for contraction in reversed(contractions):
        labels = contraction.join(
            labels.toDF("label", "final"), "label", "left"
        ).selectExpr("node", "coalesce(final, label) AS label")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, pass_index: int) -> DataFrame:
    def rank_expr(node: str) -> str:
        return (
            node if pass_index < _PASSES_BY_VALUE else f"xxhash64({pass_index}, {node})"
        )

    min_endpoint = f"IF({rank_expr('a')} < {rank_expr('b')}, a, b)"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS offer")
        .groupBy("node")
        .agg(expr(f"min_by(offer, {rank_expr('offer')}) AS label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges.join(labels.toDF("a", "new_a"), "a").join(
        labels.toDF("b", "new_b"), "b"
    )
    return _deduplicate_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
