"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last preserve the input columns, including arbitrary extra columns. Texts are processed
in full regardless of length, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelfledger.llm.corpus_jobs import packed_sequences
from shelfledger.llm.decontamination import drop_contaminated
from shelfledger.llm.language import fit_dictionaries, filter_by_language_confidence
from shelfledger.llm.near_duplicates import drop_near_duplicates
from shelfledger.llm.secret_scan import MARKER, redact_secrets
from shelfledger.sources import scratch
from shelfledger.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Texts that are null, contain no letters or tie between two languages are dropped. Unlabeled rows
    are classified like any other, and duplicate rows get the same result. If no row has a label,
    the output is empty.
    """
    return filter_by_language_confidence(docs, fit_dictionaries(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents with at least 80% similarity on five-word shingles.

    Each group keeps its smallest ``doc_id``. Texts that are null or contain no words are not
    grouped and are kept. Rows with the same id and text are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked on its own text, regardless of id. Null and empty texts are kept, duplicate
    rows get the same result, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute ``n_chars`` for the redacted documents.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    redacted_length = when(col("text").contains(MARKER), length("text"))
    return redact_secrets(docs).withColumn(
        "n_chars", redacted_length.otherwise(col("n_chars"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2048 tokens.

    A null or empty text yields one chunk containing only the EOS token. Duplicate rows are packed
    once per copy, and chunks of equal length are placed in ``doc_id`` order.
    """
    return packed_sequences(spark, {"documents": docs})


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
