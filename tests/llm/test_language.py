"""Tests for language identification, using two synthetic languages."""

import zlib

import pytest
from pyspark.sql.functions import col, expr

from shelfledger import open_tables
from shelfledger.llm.corpus_jobs import document_languages
from shelfledger.llm.language import (
    fit_dictionaries,
    filter_by_language_confidence,
    predict_language,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

SYLLABLES = {"soft": "la mi no su we ya", "hard": "krä tzo pf ück gr dt"}


@pytest.fixture(scope="module")
def labelled(spark):
    languages = [*SYLLABLES] * 40
    rows = [
        (n, prose(n, 80, SYLLABLES[lang]), lang) for n, lang in enumerate(languages)
    ]
    rows += [(100, None, "void"), (101, "123", "digits"), (102, prose(1, 80), None)]
    return documents(spark, rows, ", lang string")


def classify_texts(spark, dictionaries, texts, **options) -> list[tuple]:
    prediction = predict_language(spark, col("text"), dictionaries, **options)
    return collect_rows(
        documents(spark, enumerate(texts)).select(prediction.alias("v")).select("v.*")
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(labelled):
    dictionaries = fit_dictionaries(labelled, samples_per_language=5, sample_chars=100)
    assert (
        list(dictionaries) == ["hard", "soft"]
        and len(dictionaries["soft"]) == 5 * 101 + 1
    )
    assert fit_dictionaries(labelled.repartition(5), 5, 100) == dictionaries
    with pytest.raises(ValueError, match="labels"):
        fit_dictionaries(labelled, max_languages=1)


def test_classifies_full_text_and_rejects_low_confidence(spark, labelled):
    soft, hard = (prose(500, 3000, syllables) for syllables in SYLLABLES.values())
    texts = [
        soft[:200].upper(),
        f"{soft[:5000]} {hard * 3}",
        "文字" * 40,
        None,
        "",
        "12 + 3 ²",
    ]
    dictionaries = fit_dictionaries(labelled)
    predictions = classify_texts(spark, dictionaries, texts)
    assert [prediction[::2] for prediction in predictions[:2]] == [
        ("soft", False),
        ("hard", False),
    ]
    assert predictions[2:] == [("hard", 0.0, True), *[("und", 0.0, True)] * 3]
    filtered_df = filter_by_language_confidence(
        documents(spark, enumerate(texts)), dictionaries
    )
    assert_same_rows(filtered_df, documents(spark, enumerate(texts[:2])))


def test_predicts_sole_language_or_undetermined_without_dictionaries(spark):
    assert classify_texts(spark, {"only": b"a"}, ["text"]) == [("only", 1.0, False)]
    assert classify_texts(spark, {}, ["text"]) == [("und", 0.0, True)]


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, (None, "no id")], []])
def test_returns_valid_prediction_for_every_edge_case_row(spark, rows):
    labelled_rows = [(*row, ["a", "b", None][i % 3]) for i, row in enumerate(rows)]
    predictions = document_languages(
        spark, {"documents": documents(spark, labelled_rows, ", lang string")}
    )
    valid_df = predictions.filter(
        "lang_pred IN ('a', 'b', 'und') AND score BETWEEN 0 AND 1"
    )
    assert valid_df.count() == len(rows)


def test_held_out_predictions_are_accurate_without_label_leakage(spark, sample):
    docs = open_tables(spark, sample)["documents"]
    predictions = document_languages(spark, sample)
    scored = predictions.join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    is_correct = [row.lang_pred == row.lang for row in scored if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in scored) <= 0.02 * len(scored)

    masked_docs = docs.withColumn(
        "lang", expr("IF(crc32(string(doc_id)) % 4 = 2, 'wrong', lang)")
    )
    assert_same_rows(document_languages(spark, {"documents": masked_docs}), predictions)
