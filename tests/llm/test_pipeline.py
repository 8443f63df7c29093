"""Corpus pipeline tests. The password in the test data is fake."""

import corpus_pipeline
from shelfledger import open_tables
from shelfledger.sources import scratch
from tests.comparison import query_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents

COLUMNS = ", lang string, source string, n_chars long"


def test_each_stage_removes_only_its_targeted_content(spark, data_root):
    source_dir = str(data_root / "sf0.001")
    sample_rows = query_rows(
        source_dir, "SELECT doc_id + 1000, text, lang, source, n_chars FROM documents"
    )
    ((benchmark_text,),) = query_rows(
        source_dir, "SELECT text FROM benchmark WHERE item_id = 2"
    )
    words = " ".join(row[1] for row in sample_rows if row[2] == "en").split()[::-2]
    text_a, text_b, text_c = (
        " ".join(words[start : start + 300]) for start in (0, 300, 600)
    )
    injected_docs = {
        100: text_a,
        101: "1234 5678 !!!",
        102: f"{text_a} and so on",
        103: f"{text_b} {benchmark_text}",
        104: f"{text_c} password=made-up-value",
    }
    rows = sample_rows + [
        (*row, None, None, None) for row in [*injected_docs.items(), *EDGE_CASE_ROWS]
    ]
    docs_df, ids_by_stage = documents(spark, rows, COLUMNS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = scratch.save(stage(spark, docs_df, source_dir))
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        ids_by_stage.append(
            {key for (key,) in collect_rows(docs_df.select("doc_id"))}
            & injected_docs.keys()
        )
    assert ids_by_stage == [
        {100, 102, 103, 104},
        {100, 103, 104},
        {100, 104},
        {100, 104},
    ]
    redacted_row = docs_df.filter("doc_id = 104").first()
    assert redacted_row.text.endswith(" [REDACTED]") and redacted_row.n_chars == len(
        redacted_row.text
    )

    first_pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, source_dir).filter(
        "piece = 0"
    )
    assert sorted(collect_rows(first_pieces_df.select("doc_id"))) == sorted(
        collect_rows(docs_df.select("doc_id"))
    )


def test_run_retains_most_sample_documents(spark, sample):
    num_packed_docs = corpus_pipeline.run(spark, sample).filter("piece = 0").count()
    assert (
        0.8 < num_packed_docs / open_tables(spark, sample)["documents"].count() < 0.95
    )


def test_run_on_empty_tables_returns_no_rows(spark, sample, tmp_path):
    for name in ("documents", "benchmark"):
        open_tables(spark, sample)[name].limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
