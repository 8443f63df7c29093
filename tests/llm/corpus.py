"""Small synthetic corpora for the tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """id key node row group label size count start length slice rank shard slot
    piece kept score host words lines number chars digest version payload found text_hash row_hash
    removed_lines copies place excerpt""".split()
)


def prose(
    seed: int, num_words: int, syllables: str = "ba do ki lu me no pa ri su te vo zy"
) -> str:
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 !!!",
    "İstanbul ß ΟΔΟΣ e\u0301 中文 😀\u00a0 \u2003 end.\n\n  It's, <|endoftext|> \x00 \ufdd0 ",
    "again " * 3000,
    "z" * 30_000,
    prose(1, 40_000),
]

# All edge-case texts, a duplicate row, two rows with the same text, and the min and max IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, prose(2, 60))] * 2,
    (-(2**63), prose(3, 60)),
    (2**63 - 1, prose(3, 60)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def documents(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra columns and all conflicting ones."""
    df = spark.createDataFrame(list(rows), f"doc_id long, text string {extra_schema}")
    return with_conflicting_columns(df.coalesce(3))
