"""Quality filters for repetition within a document and boilerplate across a host's documents.

Boilerplate such as menus, disclaimers and signatures appears in many documents of one host. Lines
are normalised, hashed and counted per host, then removed if they exceed a frequency threshold.
Documents that are mostly boilerplate are rejected. Only hashes are shuffled, and no Python runs on
the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count_distinct,
    expr,
    sort_array,
    xxhash64,
)

from shelfledger.llm.barrier import stop_filter_pushdown
from shelfledger.operators.joins import join_aggregate
from shelfledger.sources import scratch

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
_SYMBOL_PATTERN = "'[#*$%&|<>]'"
_LINES = r"split(coalesce(text, ''), '\n')"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. A line is removed if it appears in more
    than ``max_line_documents`` of its host's documents, regardless of host size. Setting
    ``max_line_share`` exempts lines that appear in at most that fraction of the host's documents. A
    document is flagged ``depleted`` if less than ``min_kept_share`` of its characters remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.0
    min_kept_share: float = 0.5


def assess_documents(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the ``doc_id``, ``row_hash``, quality metrics and flags for each row.

    - ``n_words``, ``word_chars``: word count (split on ASCII whitespace) and code points in words.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in trigrams that occur more than once.
    - ``base_failed``: whether the document fails the base checks on these metrics.
    - ``removed_lines``: zero-based indices of the lines above the thresholds. Lines are compared by
      their lowercased letters only, and lines without letters are never removed.
    - ``depleted``: whether too little text remains after boilerplate removal.
    - ``kept``: true if neither ``base_failed`` nor ``depleted`` is set.

    Identical texts within a host count as one document, so duplicates are not mistaken for
    boilerplate. Rows with a null host are grouped as one host. Null text is treated as empty and
    fails. A line exactly at a threshold is retained. Duplicate rows get identical results, and
    empty input produces empty output.
    """
    hashed_docs = docs.select(
        "doc_id",
        _row_hash(docs, host_col).alias("row_hash"),
        xxhash64(docs[host_col]).alias("host"),
        expr("coalesce(text, '') AS text"),
    )
    boilerplate = _find_boilerplate_lines(hashed_docs, limits).withColumnRenamed(
        "doc_id", "losing_id"
    )
    metrics = _compute_metrics(hashed_docs).withColumnRenamed(
        "row_hash", "measured_hash"
    )
    join_condition = expr("doc_id <=> losing_id AND measured_hash = row_hash")
    return (
        metrics.join(boilerplate, join_condition, "left")
        .selectExpr(
            "doc_id",
            "measured_hash AS row_hash",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            f"""n_words < {limits.min_words}
                OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words AS base_failed""",
            "coalesce(removed_lines, array()) AS removed_lines",
            f"(chars - removed_chars < {limits.min_kept_share} * chars) IS TRUE AS depleted",
        )
        .withColumn("kept", expr("NOT (base_failed OR depleted)"))
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return rows that pass ``assess_documents``, with all columns and boilerplate removed."""
    passed = assess_documents(docs, host_col, limits).filter("kept")
    assessments = scratch.save(
        passed.select("doc_id", "row_hash", "removed_lines").distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(assessments["doc_id"]) & (
        _row_hash(docs, host_col) == assessments["row_hash"]
    )
    retained_lines = F.filter(
        expr(_LINES),
        lambda _, index: ~array_contains(assessments["removed_lines"], index),
    )
    return (
        docs.join(assessments, join_condition)
        .withColumn("text", array_join(retained_lines, "\n"))
        .drop(*(assessments[name] for name in assessments.columns))
    )


def _row_hash(docs: DataFrame, host_col: str) -> Column:
    """Hash the host and text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(docs[host_col], docs["text"])


def _compute_metrics(docs: DataFrame) -> DataFrame:
    # Sorting each document's trigrams makes duplicates adjacent without a shuffle.
    trigram = "concat_ws(' ', words[i], words[i + 1], words[i + 2])"
    sorted_trigrams = f"""IF(size(words) < 3, array(), sort_array(
        transform(sequence(0, size(words) - 3), i -> struct({trigram} AS words, i AS first))))"""
    repeated_trigrams = """filter(windows, (w, i) ->
        w.words = get(windows, i - 1).words OR w.words = get(windows, i + 1).words)"""
    repeated_positions = f"flatten(transform({repeated_trigrams}, w -> array(w.first, w.first + 1, w.first + 2)))"
    return (
        docs.withColumn("words", expr(f"regexp_extract_all(text, {_WORD_PATTERN}, 0)"))
        .withColumn(
            "lines", expr(f"filter({_LINES}, line -> line RLIKE {_WORD_PATTERN})")
        )
        .withColumn("windows", expr(sorted_trigrams))
        .selectExpr(
            "doc_id",
            "row_hash",
            "length(array_join(lines, '')) AS chars",
            "bigint(size(words)) AS n_words",
            "bigint(length(array_join(words, ''))) AS word_chars",
            f"bigint(regexp_count(text, {_SYMBOL_PATTERN})) AS n_symbols",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint(size(array_distinct({repeated_positions}))) AS n_repeat_words",
        )
        # A metric filter pushed below these projections would re-split the text for every word.
        .transform(stop_filter_pushdown)
    )


def _find_boilerplate_lines(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``removed_lines`` and ``removed_chars`` for each row that contains boilerplate."""
    normalised_line = r"regexp_replace(lower(line), r'\P{L}+', '')"
    lines = scratch.save(
        docs.selectExpr(
            "doc_id", "row_hash", "host", f"posexplode({_LINES}) AS (number, line)"
        ).selectExpr(
            "* EXCEPT (line)",
            "length(line) AS chars",
            f"xxhash64({normalised_line}) AS line_hash",
        )
    )
    # row_hash covers only the host and text, so duplicate documents count once.
    doc_count = count_distinct("row_hash")
    frequent_lines = (
        lines.filter("line_hash != xxhash64('')")
        .groupBy("host", "line_hash")
        .agg(doc_count.alias("documents"))
        .filter(col("documents") > limits.max_line_documents)
    )
    if limits.max_line_share:
        host_sizes = (
            lines.filter("number = 0").groupBy("host").agg(doc_count.alias("host_size"))
        )
        frequent_lines = join_aggregate(
            frequent_lines.hint("rebalance"), host_sizes, "host"
        ).filter(f"documents > {limits.max_line_share} * host_size")
    boilerplate_keys = scratch.save(frequent_lines.select("host", "line_hash"))
    return (
        lines.join(boilerplate_keys, ["host", "line_hash"], "semi")
        .select("doc_id", "row_hash", "number", "chars")
        .distinct()
        .groupBy("doc_id", "row_hash")
        .agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            F.sum("chars").alias("removed_chars"),
        )
    )
