"""Register the shop tables under their SQL names in the session catalog.

A new namespace has four typed tables. A catalog table has a single location, while a published
snapshot spans several folders, so the first change replaces the tables with read-only views. These
all select from one view of the whole snapshot, so replacing it updates them all atomically.
"""

from pyspark.sql import SparkSession

from shelfledger.functions.sql_text import literal, quoted
from shelfledger.schema import SHOP_TABLES, Field, TableSpec
from shelfledger.sources import files, layout
from shelfledger.sources.tables import Tables, table_path

_STATE_NAME = "published_state"


def table_name(namespace: str, spec: TableSpec) -> str:
    return f"{quoted(namespace)}.{spec.name}"


def create_tables(spark: SparkSession, namespace: str, folder: str) -> None:
    """Create the namespace and its external tables in a folder, with declared types and defaults."""
    _create_namespace(spark, namespace, folder)
    views = _list_views(spark, namespace)
    for spec in SHOP_TABLES:
        if spec.name in views:
            spark.sql(f"DROP VIEW {table_name(namespace, spec)}")
        options = layout.write_options(spec.cluster_by)
        option_list = ", ".join(
            f"{literal(key)} = {literal(options[key])}" for key in options
        )
        options_clause = f"OPTIONS ({option_list})" if options else ""
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {table_name(namespace, spec)}
                ({", ".join(map(_column_definition, spec.fields))})
                USING parquet {options_clause}
                LOCATION {literal(table_path(folder, spec.stored))}""")
    spark.sql(f"DROP VIEW IF EXISTS {quoted(namespace)}.{_STATE_NAME}")


def sync_namespace(tables: Tables) -> None:
    """Point the database's namespace, if any, at this snapshot once its tables have changed."""
    spark = tables.spark
    namespace = tables.manifest.namespace
    if not (namespace and tables.manifest.paths):
        return

    def build_select(spec: TableSpec) -> str:
        row_struct = f"struct({', '.join(spec.columns)})"
        select_list = ", ".join(
            f"{row_struct if table is spec else 'NULL'} AS {table.name}"
            for table in SHOP_TABLES
        )
        pattern = files.build_glob_pattern(tables.paths(spec.stored))
        return f"SELECT '{spec.name}' AS table_name, {select_list} FROM parquet.{quoted(pattern)}"

    _create_namespace(spark, namespace, tables.manifest.origin)
    snapshot_view = f"{quoted(namespace)}.{_STATE_NAME}"
    views = _list_views(spark, namespace)
    ddl_command = "ALTER" if _STATE_NAME in views else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {snapshot_view} AS {' UNION ALL '.join(map(build_select, SHOP_TABLES))}"
    )
    for spec in SHOP_TABLES:
        if spec.name not in views:
            # The table is external, so dropping it does not delete its files.
            spark.sql(f"DROP TABLE IF EXISTS {table_name(namespace, spec)}")
            spark.sql(
                f"""CREATE VIEW {table_name(namespace, spec)}
                    AS SELECT {spec.name}.* FROM {snapshot_view} WHERE table_name = '{spec.name}'"""
            )


def _create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION {literal(folder)}"
    )
    location = spark.catalog.getDatabase(quoted(namespace)).locationUri
    if files.from_uri(location) != folder:
        raise ValueError(f"The namespace {namespace} exists already, in {location}.")


def _list_views(spark: SparkSession, namespace: str) -> set[str]:
    views = spark.sql(f"SHOW VIEWS IN {quoted(namespace)}").collect()
    return {view.viewName for view in views if not view.isTemporary}


def _column_definition(field: Field) -> str:
    parts = [
        field.name,
        f"varchar({field.max_length})" if field.max_length else field.type,
    ]
    if not field.nullable:
        parts.append("NOT NULL")
    if field.default is not None:
        parts.append(f"DEFAULT CAST({literal(field.default)} AS {field.type})")
    return " ".join(parts)
