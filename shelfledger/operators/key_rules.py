"""Cross-row constraint checks: primary keys, unique columns and foreign keys."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from shelfledger.operators import id_blocks
from shelfledger.operators.joins import (
    as_lookup,
    join_aggregate,
    union_all,
    with_match_flag,
)
from shelfledger.operators.row_rules import (
    conform_to_schema,
    select_key_columns,
    find_row_violations,
)
from shelfledger.schema import Rule, TableSpec
from shelfledger.session import run_concurrently
from shelfledger.sources.tables import NamedTables

UNIQUE_KINDS = ("primary_key", "unique")


def find_key_conflicts(
    df: DataFrame, column: str, stored: DataFrame | None
) -> DataFrame:
    """Return the values of a column that are null, duplicated or already stored.

    Each value has an ``incoming_rows`` count and an ``already_stored`` flag.
    """
    counts = df.groupBy(column).agg(count("*").alias("incoming_rows"))
    if stored is None:
        flagged = counts.withColumn("already_stored", lit(False))
    else:
        flagged = with_match_flag(
            counts, column, stored.select(column), "already_stored"
        )
    return flagged.filter(f"{column} IS NULL OR incoming_rows > 1 OR already_stored")


def find_conflicting_rows(
    df: DataFrame, column: str, stored: DataFrame | None
) -> DataFrame:
    """Return the rows whose value is duplicated or already stored.

    The result includes the columns from ``find_key_conflicts``. Nulls never conflict.
    """
    return join_aggregate(df, find_key_conflicts(df, column, stored), column)


def find_orphans(df: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return the rows whose foreign key has no matching parent. Null foreign keys are allowed."""
    return df.filter(f"{column} IS NOT NULL").join(
        parent_keys.toDF(column), column, "anti"
    )


def violations(
    df: DataFrame,
    spec: TableSpec,
    stored: DataFrame | None,
    parent_keys: Mapping[TableSpec, DataFrame],
) -> DataFrame:
    """Like ``find_row_violations``, but for all declared rules, each evaluated independently.

    ``stored`` is the existing target table, if any. Key rules are checked eagerly, each using only
    its own column. Rows are shuffled only if there are too many violating values to broadcast.
    """
    keys = select_key_columns(df, spec)

    def find_rule_violations(rule: Rule) -> DataFrame:
        column = rule.field.name
        if rule.kind == "foreign_key":
            invalid = id_blocks.find_unmatched_rows(
                keys, column, parent_keys[rule.field.parent]
            )
        else:
            candidates = keys
            if stored is None and spec.is_id(rule.field):
                candidates = id_blocks.filter_blocks_with_duplicates(keys, column)
            conflicts = as_lookup(
                find_key_conflicts(candidates, column, stored).select(column)
            )
            invalid = keys.join(conflicts, column, "semi")
        return invalid.selectExpr(
            "txn_id",
            f"{spec.key} AS row_key",
            f"'{column}' AS column_name",
            f"'{rule.kind}' AS rule",
            "string(NULL) AS problem",
            f"string({column}) AS bad_value",
        )

    checks = [
        partial(find_rule_violations, rule)
        for rule in spec.rules(*UNIQUE_KINDS, "foreign_key")
    ]
    key_violations = run_concurrently(df.sparkSession, checks)
    return union_all(
        [find_row_violations(conform_to_schema(df, spec), spec), *key_violations]
    )


def check_against_stored(
    df: DataFrame,
    spec: TableSpec,
    tables: NamedTables,
    rules: Iterable[Rule] | None = None,
) -> DataFrame:
    """Conform rows to the schema and flag existing keys or missing parents in ``broken_rule``.

    This covers every check that does not depend on the other incoming rows.
    """
    checked = conform_to_schema(df, spec)
    for rule in spec.rules(*UNIQUE_KINDS, "foreign_key") if rules is None else rules:
        column = rule.field.name
        parent = rule.field.parent
        if rule.kind == "foreign_key":
            keys = tables[parent.stored].select(parent.key)
            violation_expr = "NOT found"
        else:
            keys = tables[spec.stored].select(column)
            violation_expr = "found"
        checked = with_match_flag(checked, column, keys, "found").selectExpr(
            "txn_id",
            *spec.columns,
            "sent",
            f"coalesce(broken_rule, IF({violation_expr}, '{rule.name}', NULL)) AS broken_rule",
        )
    return checked
