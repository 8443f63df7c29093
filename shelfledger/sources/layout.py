"""Write tables with a layout that supports partition pruning and data skipping.

``partition_by`` creates one directory per value and suits small, fixed value sets such as order
statuses. ``cluster_by`` sorts rows across files, so that Parquet min/max statistics can skip most
files. Free text must be clustered: partition directories cannot distinguish empty strings from null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfledger.sources import files


def cluster_rows(rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Range-partition and sort rows by ``columns``.

    The unique ``key`` is the last sort column, so skewed values are spread over many files.
    """
    if not columns:
        return rows
    return rows.repartitionByRange(*columns, key).sortWithinPartitions(*columns, key)


def write_options(cluster_by: Sequence[str]) -> dict[str, str]:
    """Return the Parquet write options for the given clustering columns.

    Only the first clustering column has tight min/max ranges, so the others get Bloom filters.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in cluster_by[1:]
    }


def check_no_input_overwrite(rows: DataFrame, path: str) -> None:
    """Raise if ``path`` contains input files of ``rows``, since jobs must not modify their input."""
    target_prefix = f"{files.qualify_path(rows.sparkSession, path)}/"
    if any(
        f"{files.from_uri(uri)}/".startswith(target_prefix) for uri in rows.inputFiles()
    ):
        raise ValueError(
            f"Writing {path} would replace its own source; choose another target."
        )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet, replacing any existing output, and read them back."""
    with files.replacing(rows.sparkSession, path) as folder:
        rows.write.parquet(folder)
    return _read_back(rows, path)


def write_layout(
    rows: DataFrame,
    path: str,
    key: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Write partitioned and clustered rows, replacing any existing output, and read them back."""
    check_no_input_overwrite(rows, path)
    writer = cluster_rows(rows, [*partition_by, *cluster_by], key).write.partitionBy(
        *partition_by
    )
    with files.replacing(rows.sparkSession, path) as folder:
        writer.options(**write_options(cluster_by)).parquet(folder)
    return _read_back(rows, path).select(*rows.columns)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
