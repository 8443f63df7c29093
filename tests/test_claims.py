from collections import Counter
from itertools import groupby
from random import Random

import pytest

from shelfledger.operators import claims
from tests.comparison import assert_same_rows, collect_rows


def resolve_claims(spark, demands, supplies, requirements=(), failed=()):
    rows = [
        (txn_id, resource, n, supplies[resource]) for txn_id, resource, n in demands
    ]
    demands_df = spark.createDataFrame(
        rows, "txn_id long, thing long, n long, supply long"
    )
    requirements_df = spark.createDataFrame(
        list(requirements), "txn_id long, thing long"
    )
    claims_df = claims.take(demands_df, "thing", "short", "n", "supply").union(
        claims.require_prior_claim(requirements_df, "thing", "absent")
    )
    failed_df = spark.createDataFrame([(txn_id,) for txn_id in failed], "txn_id long")
    return claims.find_violated_claims(claims_df, failed_df)


def resolve_claims_serially(demands, supplies, requirements=(), failed=()):
    allocated, violations = Counter(), []
    all_claims = sorted(
        [*demands, *((*requirement, 0) for requirement in requirements)]
    )
    for txn_id, txn_claims in groupby(all_claims, key=lambda claim: claim[0]):
        requested = Counter()
        for _, resource, amount in txn_claims:
            requested[resource] += amount
        txn_violations = [
            (txn_id, "short" if amount else "absent")
            for resource, amount in requested.items()
            if (
                allocated[resource] + amount > supplies[resource]
                if amount
                else not allocated[resource]
            )
        ]
        violations += txn_violations
        if not txn_violations and txn_id not in failed:
            allocated.update(requested)
    return violations


def test_failed_transaction_does_not_consume_supply(spark):
    demands = [
        (1, 7, 2),
        (1, 8, 9),
        (2, 7, 3),
        (3, 7, 1),
        (4, 8, 1),
        (5, 8, 1),
        (6, 8, 1),
    ]
    violations_df = resolve_claims(spark, demands, {7: 3, 8: 1}, failed=[4])
    assert_same_rows(violations_df, [(1, "short"), (3, "short"), (6, "short")])


def test_requirement_needs_an_earlier_commit(spark):
    violations_df = resolve_claims(
        spark,
        [(2, 7, 1), (4, 8, 1)],
        {7: 1, 8: 1},
        [(1, 7), (3, 7), (5, 8), (6, 9)],
        failed=[4],
    )
    assert_same_rows(violations_df, [(1, "absent"), (5, "absent"), (6, "absent")])


@pytest.mark.parametrize("stalled_share", [0.01, 0.75, 1])
def test_iterative_and_grouped_resolution_match_serial_execution(
    spark, monkeypatch, stalled_share
):
    monkeypatch.setattr(claims, "_STALLED_SHARE", stalled_share)
    rng = Random(5)
    supplies = {
        0: 90,
        **dict.fromkeys(range(1, 30), 12),
        **dict.fromkeys(range(100, 400), 1),
    }
    ids = [rng.choice([0, 2**45]) + txn_id for txn_id in range(-50, 200)]
    demands = [(txn_id, rng.randrange(100, 400), 1) for txn_id in ids[:200]]
    demands += [
        (txn_id, rng.choice([0, rng.randrange(30)]), rng.randint(1, 4))
        for txn_id in ids
    ]
    demands += demands[-10:]
    requirements = [(txn_id, rng.randrange(100, 400)) for txn_id in ids[200:]]
    case = (demands, supplies, requirements, ids[::9])
    assert_same_rows(resolve_claims(spark, *case), resolve_claims_serially(*case))


def test_long_conflict_chains_are_replayed_in_parallel(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    claims_per_task = []
    original_map_rows = claims.map_rows

    def spy_map_rows(df, *args):
        claims_per_task.extend(
            Counter(collect_rows(df.selectExpr("spark_partition_id()"))).values()
        )
        return original_map_rows(df, *args)

    monkeypatch.setattr(claims, "map_rows", spy_map_rows)
    num_chains, length = 40, 150
    demands = [
        (n, n + step, 1) for n in range(num_chains * length) for step in (0, num_chains)
    ]
    violations_df = resolve_claims(
        spark, demands, dict.fromkeys(range(num_chains * (length + 1)), 1)
    )
    rejected_ids = [
        txn_id for txn_id in range(num_chains * length) if txn_id // num_chains % 2
    ]
    assert_same_rows(violations_df, [(txn_id, "short") for txn_id in rejected_ids])
    assert max(claims_per_task) < sum(claims_per_task) / 3


def test_hot_key_is_resolved_without_serial_replay(spark, monkeypatch):
    monkeypatch.delattr(claims, "_play_groups")
    rng = Random(2)
    keys = [
        (txn_id, resource)
        for txn_id in range(3000)
        for resource in (0, -txn_id - 1, txn_id + 1)
    ]
    demands = [(txn_id, resource, rng.randint(1, 3)) for txn_id, resource in keys]
    supplies = dict.fromkeys(range(-3000, 3001), 3) | {0: 3001}
    assert_same_rows(
        resolve_claims(spark, demands, supplies),
        resolve_claims_serially(demands, supplies),
    )
