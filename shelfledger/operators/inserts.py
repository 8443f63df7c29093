"""Insert incoming rows into a table, either per statement or per row with a quarantine."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, min_by

from shelfledger.operators import claims
from shelfledger.operators.joins import (
    as_lookup,
    join_aggregate,
    union_all,
    with_match_flag,
)
from shelfledger.operators.key_rules import UNIQUE_KINDS, check_against_stored
from shelfledger.operators.row_rules import conform_to_schema
from shelfledger.schema import TableSpec
from shelfledger.sources.scratch import checkpoint, save
from shelfledger.sources.tables import NamedTables

LOADED = "loaded"


class InsertResult(NamedTuple):
    """The typed rows of accepted statements and the raw rows of rejected statements."""

    accepted: DataFrame
    rejected: DataFrame


def insert_statements(
    sent: DataFrame, spec: TableSpec, tables: NamedTables
) -> InsertResult:
    """Accept or reject insert statements, one per ``txn_id``, as if run in ``txn_id`` order.

    One invalid row rejects its whole statement, leaving its keys available to later statements.
    Rejected rows carry a ``broken_rule`` that their statement violated.
    """
    checked = save(check_against_stored(sent, spec, tables))
    violations = checked.filter("broken_rule IS NOT NULL").selectExpr(
        "txn_id", "broken_rule AS rule"
    )
    valid_rows = checked.filter("broken_rule IS NULL")
    key_claims = union_all(
        claims.take(valid_rows, rule.field.name, rule.name).withColumn(
            "key", expr("string(key)")
        )
        for rule in spec.rules(*UNIQUE_KINDS)
    )
    rejected_txns = as_lookup(
        violations.unionByName(claims.find_violated_claims(key_claims, violations))
        .groupBy("txn_id")
        .agg(F.min("rule").alias("broken_rule"))
    )
    checked = checked.drop("broken_rule")
    return InsertResult(
        accepted=checked.join(rejected_txns, "txn_id", "anti").select(
            *spec.columns, "txn_id"
        ),
        rejected=checked.join(rejected_txns, "txn_id").select("sent.*", "broken_rule"),
    )


def insert_single_rows(
    sent: DataFrame, spec: TableSpec, tables: NamedTables
) -> InsertResult:
    """Like ``insert_statements``, for single-row statements on a table with one unique column.

    Rejections cannot cascade in this case, so the earliest valid row for each key is accepted.
    """
    (unique_rule,) = spec.rules(*UNIQUE_KINDS)
    checked = checkpoint(check_against_stored(sent, spec, tables))
    duplicate_keys = (
        checked.filter("broken_rule IS NULL")
        .groupBy(spec.key)
        .agg(F.min("txn_id").alias("first_txn"), count("*").alias("sendings"))
        .filter("sendings > 1")
    )
    flagged = join_aggregate(checked, duplicate_keys, spec.key, "left").withColumn(
        "broken_rule",
        expr(f"nvl(broken_rule, IF(txn_id > first_txn, '{unique_rule.name}', NULL))"),
    )
    return InsertResult(
        accepted=flagged.filter("broken_rule IS NULL").select(*spec.columns, "txn_id"),
        rejected=flagged.filter("broken_rule IS NOT NULL").select(
            "sent.*", "broken_rule"
        ),
    )


def screen_rows(sent: DataFrame, spec: TableSpec, stored: DataFrame) -> DataFrame:
    """Conform rows to the schema and add an ``outcome``: 'invalid', 'duplicate' or 'loaded'.

    An invalid row violates a row rule. A duplicate has a key or unique value that is already
    stored, or that appears in another valid row of the same or an earlier transaction.
    """
    conformed = conform_to_schema(sent, spec)
    flagged, unique_flags = conformed, []
    for column in (rule.field.name for rule in spec.rules(*UNIQUE_KINDS)):
        first_txns = _find_unique_first_txns(
            conformed.filter("broken_rule IS NULL"), column
        )
        new_keys = first_txns.join(stored, column, "anti").withColumn(
            f"owns_{column}", lit(True)
        )
        flagged = flagged.join(new_keys, [column, "txn_id"], "left")
        unique_flags.append(f"owns_{column}")
    outcome = f"""CASE WHEN broken_rule IS NOT NULL THEN 'invalid'
                       WHEN {" AND ".join(unique_flags)} THEN '{LOADED}' ELSE 'duplicate' END AS outcome"""
    return checkpoint(flagged.selectExpr(*conformed.columns, outcome))


def flag_orphans(
    screened: DataFrame, spec: TableSpec, parent_keys: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Change 'loaded' to 'orphan' for rows whose foreign key is not in ``parent_keys``."""
    if not spec.parents:
        return screened
    df = screened
    outcome = expr(f"IF(outcome = '{LOADED}' AND NOT found, 'orphan', outcome)")
    for field in (rule.field for rule in spec.rules("foreign_key")):
        flagged = with_match_flag(df, field.name, parent_keys[field.parent], "found")
        df = flagged.withColumn("outcome", outcome).drop("found")
    return checkpoint(df)


def _find_unique_first_txns(df: DataFrame, column: str) -> DataFrame:
    """Return each value's first transaction, omitting values duplicated in that transaction."""
    return (
        df.groupBy(column, "txn_id")
        .agg(count("*").alias("copies"))
        .groupBy(column)
        .agg(
            F.min("txn_id").alias("txn_id"), min_by("copies", "txn_id").alias("copies")
        )
        .filter("copies = 1")
        .drop("copies")
    )
