"""Find the few duplicate or unmatched ids in a large table without shuffling its rows.

Each id maps to one bit in the bitmap of its block of 64 consecutive integers. Bitmaps are merged
map-side, so each task shuffles at most one row per id, and fewer the denser the ids are. Results
are exact for all 64-bit integers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfledger.operators.joins import as_lookup


def filter_blocks_with_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose block contains a duplicate id. Rows with a null id are dropped."""
    duplicate_blocks = (
        _build_id_bitmaps(df.select(column))
        .groupBy("block")
        .agg(expr("count(*) > bit_count(bit_or(bit)) AS has_repeat"))
        .filter("has_repeat")
    )
    return df.join(
        as_lookup(duplicate_blocks), expr(f"{_block(column)} = block"), "semi"
    )


def find_unmatched_rows(df: DataFrame, column: str, known_ids: DataFrame) -> DataFrame:
    """Return the rows with a non-null id that is not in ``known_ids``.

    ``known_ids`` has a single column and may contain duplicates.
    """
    missing_bitmaps = (
        _build_id_bitmaps(df.select(column))
        .selectExpr("block", "bit AS wanted", "0L AS known")
        .union(_build_id_bitmaps(known_ids).selectExpr("block", "0L", "bit"))
        .groupBy("block")
        .agg(expr("bit_or(wanted) & ~bit_or(known) AS missing"))
        .filter("missing != 0")
    )
    join_condition = (
        f"{_block(column)} = block AND ({_bit_mask(column)} & missing) != 0"
    )
    return df.join(as_lookup(missing_bitmaps), expr(join_condition), "semi")


def _build_id_bitmaps(ids: DataFrame) -> DataFrame:
    """Map ids to ``block`` and ``bit``. Nulls and non-integers match no id and get no bit."""
    integer_ids = (
        ids.toDF("id").filter("id % 1 = 0").selectExpr("try_cast(id AS bigint) AS id")
    )
    return integer_ids.selectExpr(
        f"{_block('id')} AS block", f"{_bit_mask('id')} AS bit"
    )


def _block(column: str) -> str:
    return f"shiftright({column}, 6)"


def _bit_mask(column: str) -> str:
    return f"shiftleft(1L, int({column} & 63))"
