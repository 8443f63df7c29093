"""Jobs that run each corpus operator on a source's full ``documents`` or ``pages`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha1,
    sha2,
    size,
    struct,
    transform,
)

from shelfledger.llm.decontamination import flag_contaminated
from shelfledger.llm.extraction import extract_main_text
from shelfledger.llm.language import fit_dictionaries, predict_language
from shelfledger.llm.near_duplicates import MinHash, find_near_duplicate_groups
from shelfledger.llm.packing import pack_documents
from shelfledger.llm.quality import assess_documents
from shelfledger.llm.secret_rules import BASE_RULES
from shelfledger.llm.secret_scan import find_secret_spans
from shelfledger.llm.sharding import assign_shards
from shelfledger.llm.token_files import read_token_files, write_token_files
from shelfledger.llm.tokenizing import vocabulary_path
from shelfledger.llm.warc_sink import write_warc
from shelfledger.llm.warc_source import read_warc
from shelfledger.operators.joins import join_aggregate
from shelfledger.sources import scratch
from shelfledger.sources.tables import Source, open_tables, read_table


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item, verbatim or reparameterized."""
    tables = open_tables(spark, source)
    return flag_contaminated(tables["documents"], tables["benchmark"])


def document_secrets(spark: SparkSession, source: Source) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``spans`` lists all matches as comma-separated ``kind:start:end`` entries. Base rule matches are
    also counted by kind, and ``base_sha256`` is the digest of their span list.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return (
        read_table(spark, source, "documents")
        .select("doc_id", find_secret_spans(spark, col("text")).alias("found"))
        .select(
            "doc_id",
            *(
                size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
            format_spans(col("found")).alias("spans"),
        )
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(read_table(spark, source, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def document_shards(
    spark: SparkSession, source: Source, *, shards: int = 8
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts together.

    The ``law`` column identifies this sharding strategy. Adding a shard shifts every boundary, so
    ``grown_shard`` is not predicted and is always null.
    """
    return assign_shards(read_table(spark, source, "documents"), shards).selectExpr(
        "* EXCEPT (shard, slot)",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_sequences(
    spark: SparkSession,
    source: Source,
    *,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize documents with byte-level BPE (EOS id 0) and pack them into training sequences."""
    vocab_path = vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(
        read_table(spark, source, "documents"), vocab_path, 0, capacity
    )


def near_duplicate_documents(
    spark: SparkSession, source: Source, *, min_percent: int = 85
) -> DataFrame:
    """Group near-duplicates by five-word shingle similarity and mark each group's first as kept."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"), MinHash(min_percent)
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, with a fixed 25% ``held_out`` split to measure accuracy."""
    docs = read_table(spark, source, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(binary(string(doc_id))) % 4 <=> 2 AS held_out"
    )
    prediction = predict_language(
        spark, col("text"), fit_dictionaries(docs.filter("NOT held_out"))
    )
    return docs.select("doc_id", "held_out", prediction.alias("verdict")).select(
        "doc_id", "held_out", "verdict.*"
    )


def store_token_ids(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as word-level BPE token ids (EOS id 1) and list the stored entries."""
    folder = (
        f"{target or scratch.create_scratch_folder(spark, 'store_token_ids')}/tokens"
    )
    vocab_path = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(read_table(spark, source, "documents"), folder, vocab_path, 1)
    return read_token_files(spark, folder, with_ids=False)


def archive_pages(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and list the archived records."""
    folder = f"{target or scratch.create_scratch_folder(spark, 'archive_pages')}/warc"
    write_warc(read_table(spark, source, "pages"), folder)
    return _read_archived_pages(spark, folder)


def document_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Assess each document for internal repetition and boilerplate lines from its ``source``."""
    return assess_documents(read_table(spark, source, "documents")).selectExpr(
        "* EXCEPT (row_hash, removed_lines, depleted)",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "depleted",
    )


def _read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read WARC records, computing length and SHA-1 from the payload instead of trusting headers.

    Revisit records inherit the values of the referenced response, or nulls if it is missing.
    """
    header_cols = [
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "refers_to_page",
    ]
    records = scratch.save(
        read_warc(
            spark,
            folder,
            [*header_cols, "payload"],
            "record_type IN ('response', 'revisit')",
        )
        .withColumn("payload_bytes", length("payload").cast("long"))
        .withColumn("payload_digest", sha1("payload"))
        .select(
            *header_cols, struct("payload_bytes", "payload_digest").alias("measured")
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("measured")
    # Duplicate rows of an original share a record id, so deduplicate before joining.
    originals = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("measured").alias("measured")
    )
    resolved_revisits = join_aggregate(revisits, originals, "refers_to_record", "left")
    return responses.unionByName(resolved_revisits).selectExpr(
        "page_id", "measured.*", "record_type", "refers_to_page AS refers_to"
    )
