"""Pre-load data quality checks of the four incoming tables against the declared rules.

Every incoming row is checked regardless of its other violations, and duplicate rows produce
duplicate violations. Each violation identifies the incoming table, the row's ``txn_id``, and its
primary key as ``row_key``.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfledger.functions import sent_values
from shelfledger.operators import key_rules, row_rules
from shelfledger.operators.joins import union_all
from shelfledger.schema import CUSTOMERS, SHOP_TABLES, TableSpec
from shelfledger.sources import scratch
from shelfledger.sources.layout import write_table
from shelfledger.sources.tables import NamedTables, Source, open_tables, table_path


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming primary keys that are null, duplicated or already stored, one row per value."""
    tables = open_tables(spark, source)

    def find_conflicts(spec: TableSpec) -> DataFrame:
        conflicts = key_rules.find_key_conflicts(
            tables[spec.incoming], spec.key, tables[spec.stored]
        )
        return conflicts.withColumnRenamed(spec.key, "row_key")

    return _union_per_table(find_conflicts)


def check_unique_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming customers whose email exactly matches another incoming or stored customer's."""
    tables = open_tables(spark, source)
    conflicts = key_rules.find_conflicting_rows(
        tables[CUSTOMERS.incoming], "email", tables[CUSTOMERS.stored]
    )
    return conflicts.select(
        "txn_id", "customer_id", "email", "incoming_rows", "already_stored"
    )


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns, excluding primary keys."""
    return _row_violations(spark, source, "not_null").drop("problem", "bad_value")


def check_value_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find parseable values that violate a CHECK constraint, such as a price that rounds to 0."""
    return _row_violations(spark, source, "check").drop("problem")


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Find values that do not fit their declared type: 'too_long', 'overflow' or 'unreadable'."""
    return _row_violations(spark, source, "type")


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find references to a customer, order or product that is neither stored nor incoming."""
    tables = open_tables(spark, source)

    def find_orphaned_rows(spec: TableSpec) -> DataFrame:
        incoming_df = tables[spec.incoming]
        return union_all(
            key_rules.find_orphans(
                incoming_df, field.name, _stored_and_incoming_keys(tables, field.parent)
            ).selectExpr(
                "txn_id",
                f"{spec.key} AS row_key",
                f"'{field.name}' AS column_name",
                f"{field.name} AS missing_id",
            )
            for field in spec.fields
            if field.parent
        )

    return _union_per_table(
        find_orphaned_rows, (spec for spec in SHOP_TABLES if spec.parents)
    )


def apply_column_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return the final value and a ``defaulted`` flag per incoming row and column with a default.

    The default applies if the value is the string ``DEFAULT`` or the column is missing. Explicit
    nulls are preserved.
    """
    tables = open_tables(spark, source)

    def resolve_defaults(spec: TableSpec) -> DataFrame:
        incoming_df = row_rules.add_missing_columns(tables[spec.incoming], spec)
        return union_all(
            incoming_df.selectExpr(
                "txn_id",
                f"{spec.key} AS row_key",
                f"'{field.name}' AS column_name",
                f"{sent_values.with_default(field.name, field)} AS final_value",
                f"{field.name} <=> '{sent_values.DEFAULT_MARKER}' AS defaulted",
            )
            for field in spec.fields
            if field.default is not None
        )

    return _union_per_table(resolve_defaults)


def integrity_audit(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the incoming rows that violate each declared rule.

    Individual violations are written to the ``violations`` table in ``target``.
    """
    tables = open_tables(spark, source)
    target = target or scratch.create_scratch_folder(spark, "integrity_audit")

    def find_violations(spec: TableSpec) -> DataFrame:
        parent_keys = {
            parent: _stored_and_incoming_keys(tables, parent) for parent in spec.parents
        }
        return key_rules.violations(
            tables[spec.incoming], spec, tables[spec.stored], parent_keys
        )

    def count_checked_rows(spec: TableSpec) -> DataFrame:
        rule_tuples = ", ".join(
            f"('{rule.field.name}', '{rule.kind}')" for rule in spec.rules()
        )
        row_count_df = tables[spec.incoming].selectExpr("count(*) AS rows_checked")
        return row_count_df.selectExpr(
            f"inline(array({rule_tuples})) AS (column_name, rule)", "rows_checked"
        )

    saved_violations = write_table(
        _union_per_table(find_violations), table_path(target, "violations")
    )
    rule_key = ["table_name", "column_name", "rule"]
    violation_counts = saved_violations.groupBy(*rule_key).agg(
        count("*").alias("violating_rows")
    )
    return (
        _union_per_table(count_checked_rows)
        .join(violation_counts, rule_key, "left")
        .fillna({"violating_rows": 0})
    )


def _union_per_table(
    build_report: Callable[[TableSpec], DataFrame],
    specs: Iterable[TableSpec] = SHOP_TABLES,
) -> DataFrame:
    return union_all(
        build_report(spec).selectExpr(f"'{spec.incoming}' AS table_name", "*")
        for spec in specs
    )


def _row_violations(spark: SparkSession, source: Source, kind: str) -> DataFrame:
    tables = open_tables(spark, source)

    def find_violations(spec: TableSpec) -> DataFrame:
        conformed_df = row_rules.conform_to_schema(tables[spec.incoming], spec)
        return row_rules.find_row_violations(conformed_df, spec, [kind])

    return _union_per_table(
        find_violations, (spec for spec in SHOP_TABLES if spec.rules(kind))
    ).drop("rule")


def _stored_and_incoming_keys(tables: NamedTables, spec: TableSpec) -> DataFrame:
    """Union the stored keys (already unique) with the incoming keys, deduplicated to avoid skew."""
    incoming_keys = tables[spec.incoming].select(spec.key).distinct()
    return tables[spec.stored].select(spec.key).union(incoming_keys)
