"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return _tuples(df.toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Sum a metric over plan nodes whose name starts with ``node_prefix``. Collect ``df`` first."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        children = node.children()
        return value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def get_reference_sql(job) -> str | None:
    """Return the job's DuckDB reference query from its sibling ``_sql`` module, if any."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def query_rows(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the tables in ``folder`` and return the rows."""
    return _connect(folder).sql(sql).fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``result`` has the same schema and rows as the DuckDB query."""
    connection = _connect(folder)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(data_type, data_type.lower()))
        for name, data_type, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, connection.sql(sql).fetchall())


_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _connect(folder: str):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0.0:.9g}" if isinstance(value, float) else str(value)
        for value in row
    )


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
