"""Tests for benchmark decontamination, using synthetic questions."""

from shelfledger.llm.corpus_jobs import benchmark_contamination
from shelfledger.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_matches,
    flag_contaminated,
)
from tests.comparison import assert_same_rows, query_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

QUESTION = (
    "{0} buys {4} {6} of rice and gives {1} {5} {6} of it before {7} walks home. "
    "How much rice has {2} left, and how much more than {3} is that?"
)
ORIGINAL = QUESTION.format("Alice", "Bob", "Alice", "Bob", "12", "5", "kg", "she")


def benchmark(spark, *texts):
    items = spark.createDataFrame([*enumerate(texts)], "item_id long, text string")
    return with_conflicting_columns(items)


def test_substituted_values_match_only_when_consistent(spark):
    substituted = QUESTION.format(
        "Omar Lee", "Zoë", "Lee", "Zoë", "1,250.5", "twenty one", "lbs", "he"
    )
    inconsistent = QUESTION.format("Omar", "Zoë", "Ivo", "Kim", "7", "7", "kg", "he")
    texts = {
        1: f"{prose(1, 300)}\n{ORIGINAL} {prose(2, 9000)}",
        2: f"{prose(3, 20_000)}. {substituted}",
        3: ORIGINAL.upper(),
        4: ORIGINAL.lower().replace(" ", "\n").replace(",", ""),
        5: inconsistent,
        6: " ".join(ORIGINAL.split()[:12]),
        7: " ".join(ORIGINAL.split()[:13]),
        8: " ".join(reversed(ORIGINAL.split())),
    }
    matches = find_matches(documents(spark, texts.items()), benchmark(spark, ORIGINAL))
    exact_matches = [(doc_id, 0, 31, 0) for doc_id in (1, 3, 4)]
    assert_same_rows(matches, [*exact_matches, (2, 0, 31, 8), (7, 0, 13, 0)])


def test_short_items_require_full_match_within_one_document(spark):
    items = benchmark(
        spark, "What is 17 times nine squared?", "12 + 7 = ?", "Yes.", "", None
    )
    texts = [
        "So, what is 3 times 4 squared?",
        "What is 3",
        "times 4 squared?",
        "Yes. 12 + 7 = ?",
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    assert collect_rows(find_matches(docs, items)) == [(0, 0, 6, 2)]


def test_mostly_numeric_items_match_by_value(spark):
    def make_items(start: int) -> list[str]:
        values = [*map(str, range(start, start + 19)), "7"]
        return [
            f"Sort these numbers: {', '.join(values)}",
            f"Sort these numbers: {' '.join(values[::2] + values[1::2])}",
            f"{start} kg + 5 g = ?",
        ]

    contaminated = [
        f"{prose(1, 30)}. {item} {prose(2, 30)}" for item in make_items(100)
    ]
    docs = documents(spark, enumerate([*contaminated, *make_items(300)]))
    matches = find_matches(docs, benchmark(spark, *make_items(100)))
    assert_same_rows(matches, [(0, 0, 23, 0), (1, 1, 23, 0), (2, 2, 4, 0)])


def test_ignores_instruction_shared_by_all_items(spark):
    instruction = prose(0, 40)
    items = [f"{instruction} {prose(seed, 15)}" for seed in range(1, 31)]
    docs = documents(spark, [(1, f"{instruction} {prose(99, 15)}"), (2, items[7])])
    matches = find_matches(docs, benchmark(spark, *items))
    assert collect_rows(matches.select("doc_id", "item_id")) == [(2, 7)]


def test_long_passage_matches_all_items_that_share_it(spark):
    passage = prose(0, 200)
    items = benchmark(spark, *(f"{passage} {prose(seed, 15)}" for seed in range(1, 31)))
    clean_rows = [(3, prose(99, 200))]
    docs = documents(
        spark, [(1, passage), (2, " ".join(passage.split()[90:103])), *clean_rows]
    )
    expected = [
        (doc, item, size, 0) for doc, size in ((1, 200), (2, 13)) for item in range(30)
    ]
    assert_same_rows(find_matches(docs, items), expected)
    assert_same_rows(drop_contaminated(docs, items), documents(spark, clean_rows))


def test_shared_passage_matching_equals_per_item_matching(spark):
    def make_item(index: int, stem: str = ORIGINAL) -> str:
        filler = prose(200 + index, 2)
        return f"{prose(index, index)} {stem} {filler} {prose(0, 30)} {prose(100 + index, 15)}"

    substituted = QUESTION.format("Omar", "Zoë", "Omar", "Zoë", "40", "9", "lbs", "he")
    boundary_span = " ".join(make_item(4).split()[-24:-11])
    docs = documents(
        spark,
        enumerate([make_item(3), make_item(5, substituted), boundary_span, ORIGINAL]),
    )
    items = benchmark(spark, *map(make_item, range(1, 31)))
    per_item_matches = collect_rows(
        find_matches(docs, items, MatchRules(instruction_templates=30))
    )
    assert {row[0] for row in per_item_matches} == {0, 1, 2, 3}
    assert_same_rows(find_matches(docs, items), per_item_matches)


def test_saturated_bloom_filter_does_not_change_matches(spark, monkeypatch):
    monkeypatch.setattr("shelfledger.llm.decontamination._MAX_FILTER_BITS", 64)
    docs = documents(spark, [(1, prose(1, 500)), (2, prose(2, 500))])
    assert collect_rows(find_matches(docs, benchmark(spark, prose(2, 300)))) == [
        (2, 0, 300, 0)
    ]


def test_keeps_edge_case_rows_and_drops_all_contaminated_duplicates(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (70, ORIGINAL), (70, ORIGINAL), (None, ORIGINAL)]
    )
    items = benchmark(spark, ORIGINAL, None)
    assert_same_rows(
        drop_contaminated(docs, items.union(items)), documents(spark, EDGE_CASE_ROWS)
    )
    flagged = (
        flag_contaminated(docs, items)
        .filter("contaminated")
        .select("doc_id", "n_items")
    )
    assert_same_rows(flagged, [(70, 1), (70, 1), (None, 1)])


def test_keeps_clean_rows_with_duplicate_or_null_ids(spark):
    clean_rows = [(1, prose(1, 60)), (1, None), (None, prose(2, 60))]
    docs = documents(spark, [*clean_rows, (1, ORIGINAL), (None, ORIGINAL)])
    items = benchmark(spark, ORIGINAL)
    assert_same_rows(drop_contaminated(docs, items), documents(spark, clean_rows))
    flags = flag_contaminated(docs, items).select("doc_id", "contaminated")
    assert_same_rows(
        flags, [(1, False), (1, False), (None, False), (1, True), (None, True)]
    )


def test_short_item_matches_when_sharing_null_id_with_long_item(spark):
    short = "What is 17 times nine squared?"
    items = spark.createDataFrame(
        [(None, short), (None, ORIGINAL)], "item_id long, text string"
    )
    assert collect_rows(find_matches(documents(spark, [(1, short)]), items)) == [
        (1, None, 6, 0)
    ]


def test_empty_inputs_produce_no_matches(spark):
    flags = flag_contaminated(documents(spark, [(1, ORIGINAL)]), benchmark(spark))
    assert collect_rows(flags) == [(1, False, 0, 0, False)]
    assert flag_contaminated(documents(spark, []), benchmark(spark, ORIGINAL)).isEmpty()


def test_flags_exactly_the_sample_documents_containing_an_item(spark, sample):
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    flagged = (
        benchmark_contamination(spark, sample).filter("contaminated").select("doc_id")
    )
    assert_same_rows(flagged, query_rows(sample, reference_sql))
