"""Validate transactions in parallel with the same outcome as serial execution.

Transactions interact only through *claims* on resources. A claim either consumes an amount of a
limited supply (one for an id, the stock level for a product), or requires that an earlier
transaction has consumed the resource (an item that references a new order). A transaction commits
if all its claims hold, given the commits with a lower ``txn_id``. A failed one consumes nothing.

Claims on an uncontended resource always hold, and are filtered out with a single aggregation. The
rest are resolved iteratively. For each claim, a prefix sum gives an upper bound on what earlier
unresolved transactions could consume. A claim is resolved if its result is the same whether they
consume all of that amount or none of it.

Iteration continues while each pass resolves enough of the remaining claims. It stalls on conflict
chains, where each outcome depends on the previous one. The remaining transactions are then split
into connected components that share no resource. Components are replayed in parallel, each in
``txn_id`` order.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from math import inf
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from shelfledger.operators.components import connected_components
from shelfledger.operators.joins import as_lookup, join_aggregate, union_all
from shelfledger.operators.running_totals import prefix_sums_across_slices, with_slice
from shelfledger.sources import scratch
from shelfledger.tasks import map_rows

# The key comes first because sorting is only fast when the leading column has high cardinality.
_RESOURCE = ["key", "kind"]
# A pass has stalled if it leaves more than this fraction of its claims unresolved.
_STALLED_SHARE = 0.75
_HOLDS = """CASE WHEN at_most < 0 OR at_least > pending THEN false
                 WHEN at_least <= 0 AND pending <= at_most THEN true END AS holds"""


def take(
    rows: DataFrame, column: str, rule: str, amount: str = "1", supply: str = "1"
) -> DataFrame:
    """Build one claim per row to consume ``amount`` of the resource identified by ``column``."""
    return _build_claims(rows, column, rule, amount, supply, at_least=0)


def require_prior_claim(rows: DataFrame, column: str, rule: str) -> DataFrame:
    """Build claims that require an earlier transaction to have consumed the resource.

    The claiming transaction must not also consume that resource.
    """
    return _build_claims(rows, column, rule, amount="0", supply="1", at_least=1)


def find_violated_claims(claims: DataFrame, failed: DataFrame) -> DataFrame:
    """Return the ``txn_id`` and ``rule`` of every claim violated under serial execution.

    ``failed`` holds the ``txn_id`` of transactions that fail for other reasons. They consume
    nothing, but their claims are still evaluated.
    """
    active_claims = with_slice(
        scratch.checkpoint(_with_bounds(_filter_contended_claims(claims), failed)),
        "txn_id",
    )
    violations, prev_unresolved_count = [], inf
    while True:
        evaluated = scratch.save(_deduct_commits(active_claims).selectExpr("*", _HOLDS))
        violations.append(evaluated.filter("NOT holds").select("txn_id", "rule"))
        unresolved_count = evaluated.filter("holds IS NULL").count()
        if not unresolved_count:
            return union_all(violations)
        active_claims = scratch.checkpoint(_filter_active_claims(evaluated))
        if unresolved_count > _STALLED_SHARE * prev_unresolved_count:
            return union_all([*violations, _play_groups(active_claims)])
        prev_unresolved_count = unresolved_count


def _build_claims(
    rows: DataFrame, column: str, rule: str, amount: str, supply: str, at_least: int
) -> DataFrame:
    return rows.selectExpr(
        "txn_id",
        f"'{column}' AS kind",
        f"{column} AS key",
        f"'{rule}' AS rule",
        f"bigint({amount}) AS amount",
        f"bigint({supply}) AS supply",
        f"{at_least}L AS at_least",
    )


def _filter_contended_claims(claims: DataFrame) -> DataFrame:
    contended_resources = (
        claims.groupBy(*_RESOURCE)
        .agg(expr("sum(amount) > max(supply) OR max(at_least) > 0 AS contested"))
        .filter("contested")
    )
    return claims.join(
        as_lookup(contended_resources.select(*_RESOURCE)), _RESOURCE, "semi"
    )


def _with_bounds(claims: DataFrame, failed: DataFrame) -> DataFrame:
    """Merge claims per transaction and resource, and add the bounds on prior consumption."""
    merged = claims.groupBy("txn_id", *_RESOURCE, "rule", "supply", "at_least").agg(
        F.sum("amount").alias("wanted")
    )
    failed_txns = failed.groupBy("txn_id").agg(lit(True).alias("failed"))
    return join_aggregate(merged, failed_txns, "txn_id", "left").selectExpr(
        "txn_id",
        *_RESOURCE,
        "rule",
        "IF(failed, 0L, wanted) AS amount",
        "at_least",
        "supply - wanted AS at_most",
        "false AS committed",
    )


def _deduct_commits(claims: DataFrame) -> DataFrame:
    """Subtract committed amounts from later claims' bounds and add the ``pending`` prefix sum."""
    amounts = {
        "taken": expr("IF(committed, amount, 0L)"),
        "pending": expr("IF(committed, 0L, amount)"),
    }
    return (
        prefix_sums_across_slices(claims, _RESOURCE, "txn_id", amounts)
        .filter("NOT committed")
        .withColumns(
            {bound: expr(f"{bound} - taken") for bound in ("at_least", "at_most")}
        )
        .drop("taken", "committed")
    )


def _filter_active_claims(evaluated: DataFrame) -> DataFrame:
    """Keep the claims that are unresolved or may consume supply."""
    txn_statuses = evaluated.groupBy("txn_id").agg(
        expr("bool_and(holds IS TRUE) AS committed"),
        expr("bool_or(holds IS FALSE) AS failed"),
    )
    return (
        join_aggregate(evaluated, txn_statuses, "txn_id")
        .withColumn("amount", expr("IF(failed, 0L, amount)"))
        .filter("holds IS NULL OR amount > 0")
        .drop("holds", "failed", "pending")
    )


def _play_groups(active_claims: DataFrame) -> DataFrame:
    """Replay each connected component of transactions in order and return the violated claims."""
    claims = scratch.save(_deduct_commits(active_claims))
    txn_ranges = claims.groupBy(*_RESOURCE).agg(
        F.min("txn_id").alias("first_txn"), F.max("txn_id").alias("last_txn")
    )
    with_ranges = join_aggregate(claims, txn_ranges, _RESOURCE)
    labels = connected_components(
        with_ranges.selectExpr("txn_id AS a", "first_txn AS b")
    )
    sorted_claims = (
        with_ranges.join(
            labels.select("node", "label").toDF("txn_id", "label"), "txn_id", "left"
        )
        .withColumn("group", coalesce("label", "txn_id"))
        .repartition("group")
        .sortWithinPartitions("group", "txn_id")
        .select(
            "txn_id", *_RESOURCE, "amount", "last_txn", "rule", "at_least", "at_most"
        )
    )
    return map_rows(sorted_claims, _replay_claims, "txn_id long, rule string")


def _replay_claims(claims: Iterator[tuple]) -> Iterator[tuple[int, str]]:
    """Replay sorted claims and yield ``(txn_id, rule)`` for each violation.

    A resource's state is evicted after its last claim, so a conflict chain uses constant memory.
    """
    consumed = Counter()
    for txn_id, txn_claims in groupby(claims, itemgetter(0)):
        requests, can_commit = [], True
        for _, key, kind, amount, last_txn, rule, at_least, at_most in txn_claims:
            requests.append(((kind, key), amount, last_txn))
            if not at_least <= consumed[kind, key] <= at_most:
                can_commit = False
                yield txn_id, rule
        for resource, amount, last_txn in requests:
            if txn_id == last_txn:
                consumed.pop(resource, None)
            elif can_commit:
                consumed[resource] += amount
