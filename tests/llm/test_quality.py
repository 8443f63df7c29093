import re
from collections import Counter
from random import Random

from shelfledger.llm.corpus_jobs import document_quality
from shelfledger.llm.quality import (
    QualityThresholds,
    apply_quality_rules,
    assess_documents,
)
from tests.comparison import assert_same_rows, get_physical_plan, query_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents_with_source(spark, rows):
    return documents(spark, rows, ", source string")


def expected_quality_metrics(doc_id: int, text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_python_reference(spark, sample):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "😀",
        "#",
        "<",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "\x85",
    ]
    rows = [
        *query_rows(sample, "SELECT doc_id + 1000, text FROM documents"),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (None, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for _ in range(100)
    ]
    rows += [
        (70, prose(1, 49)),
        (71, prose(1, 50)),
        (72, f"{prose(1, 75)} {prose(1, 25)}"),
    ]
    quality_df = document_quality(
        spark,
        {"documents": documents_with_source(spark, [(*row, "h") for row in rows])},
    )
    assert_same_rows(
        quality_df.select(quality_df.columns[:7]),
        [expected_quality_metrics(*row) for row in rows],
    )
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_boilerplate_lines_are_removed_per_host(spark):
    def make_page(doc_id: int) -> str:
        return f"{prose(doc_id, 60)}\n\nPage {doc_id}: ALL rights reserved{'!' * doc_id}\n---"

    over_limit = [(n, make_page(n), "big" if n < 6 else None) for n in range(12)]
    at_limit = [(n, make_page(n), "small") for n in range(20, 25)] + [
        (20, make_page(20), "small")
    ]
    duplicates = [(n, prose(99, 60), "big") for n in range(30, 60)]
    cleaned = [(n, f"{prose(n, 60)}\n\n---", host) for n, _, host in over_limit]
    filtered_df = apply_quality_rules(
        documents_with_source(spark, over_limit + at_limit + duplicates)
    )
    assert_same_rows(
        filtered_df, documents_with_source(spark, cleaned + at_limit + duplicates)
    )


def test_boilerplate_threshold_is_independent_of_host_size(spark):
    boilerplate = prose(0, 60)

    def make_page(doc_id: int) -> str:
        return f"{doc_id}\n{boilerplate}" if doc_id < 20 else str(doc_id)

    sizes = {"small": 500, "large": 20_000}
    docs_df = documents_with_source(
        spark,
        [(n, make_page(n), host) for host, size in sizes.items() for n in range(size)],
    )
    quality_df = document_quality(spark, {"documents": docs_df}).where(
        "NOT base_failed"
    )
    result_df = quality_df.select("doc_id", "n_removed_lines", "depleted", "kept")
    assert_same_rows(result_df, [(doc_id, 1, True, False) for doc_id in range(20)] * 2)


def test_mostly_boilerplate_document_is_rejected(spark):
    boilerplate = prose(0, 60)
    bodies = {
        1: prose(1, 200)[: len(boilerplate) - 1],
        2: prose(2, 200)[: len(boilerplate)],
        3: prose(3, 200),
    }
    docs_df = documents_with_source(
        spark,
        [(doc_id, f"{text}\n{boilerplate}", "h") for doc_id, text in bodies.items()],
    )
    result_columns = ["doc_id", "removed_lines", "depleted", "kept"]
    quality_df = assess_documents(
        docs_df, limits=QualityThresholds(max_line_documents=2)
    ).select(result_columns)
    assert_same_rows(
        quality_df,
        [(1, [1], True, False), (2, [1], False, True), (3, [1], False, True)],
    )
    lenient_thresholds = QualityThresholds(max_line_documents=2, max_line_share=1.0)
    assert (
        assess_documents(docs_df, limits=lenient_thresholds).where("kept").count() == 3
    )


def test_sample_retains_valid_documents_without_python_udfs(spark, sample):
    quality_df = document_quality(spark, sample)
    assert (
        quality_df.where("kept").count()
        >= 0.99 * quality_df.where("NOT base_failed").count()
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(quality_df))


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents_with_source(spark, [])).isEmpty()
