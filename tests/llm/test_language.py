import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from linegauge.llm import queries
from linegauge.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import read_document_column, make_documents_df, random_text
from tests.support import collect_sorted_rows, collect_sorted_values


@pytest.fixture(scope="module")
def model(spark, odd_corpus):
    return fit_language_model(queries.read_documents(spark, odd_corpus))


def test_query_predicts_known_languages_and_is_accurate_on_held_out_documents(
    spark, any_corpus
):
    texts = read_document_column(any_corpus)
    langs = read_document_column(any_corpus, "lang")
    predictions = collect_sorted_rows(queries.document_languages(spark, any_corpus))
    assert [row[:2] for row in predictions] == [
        (d, zlib.crc32(str(d).encode()) % 5 == 0) for d in sorted(texts)
    ]
    for doc_id, _, lang, score in predictions:
        assert lang in (
            set(langs.values())
            if any(map(str.isalpha, texts[doc_id] or ""))
            else {"und"}
        )
        assert 0 <= score <= 1
    is_correct = [
        lang == langs[doc_id]
        for doc_id, held_out, lang, _ in predictions
        if held_out and langs[doc_id]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_model_classifies_by_family_then_pairwise_within_family(model):
    assert model.families.classes == ["Germanic", "Romance"]
    assert [(clf.classes, len(clf.weights)) for clf in model.languages] == [
        (["de", "en"], 1),
        (["es", "fr"], 1),
    ]


def test_ungrouped_language_forms_singleton_family(spark, odd_corpus):
    model = fit_language_model(
        queries.read_documents(spark, odd_corpus), 12, {"Western": ["en", "es", "fr"]}
    )
    assert (
        model.families.classes == ["Western", "de"]
        and len(model.languages[0].weights) == 3
    )
    langs = ["de", "en", "es", "fr"]
    assert (
        model.predict(pa.array([random_text(30, 9, lang) for lang in langs]))
        .field("lang")
        .to_pylist()
        == langs
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        random_text(2000, 1, "de") + " " + random_text(40_000, 2, "es"),
        "th",
        None,
        "ç",
        "",
    ]
    batch_predictions = model.predict(pa.array(texts)).to_pylist()
    assert batch_predictions == [
        model.predict(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert batch_predictions[0]["lang"] == "es"


def test_training_ignores_row_order_and_duplicates(spark, odd_corpus, model):
    documents = queries.read_documents(spark, odd_corpus)
    retrained_model = fit_language_model(
        documents.union(documents).repartition(5).withColumn("doc_id", lit(0))
    )
    assert np.array_equal(retrained_model.families.weights, model.families.weights)


def test_filter_keeps_requested_languages_and_drops_unidentified_text(spark, model):
    documents = make_documents_df(
        spark,
        {1: random_text(9, 1), 2: random_text(9, 2, "fr"), 3: "42", 4: None, 5: "点検"},
    )
    assert collect_sorted_values(filter_by_language(documents, model), "doc_id") == [
        1,
        2,
    ]
    assert collect_sorted_values(
        filter_by_language(documents, model, languages=["fr"]), "doc_id"
    ) == [2]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    documents = make_documents_df(spark, {1: "some words", 2: "42"}).withColumn(
        "lang", lit(None)
    )
    model = fit_language_model(documents)
    assert collect_sorted_values(identify_languages(documents, model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_sorted_values(filter_by_language(documents, model), "doc_id") == [1]


def test_preserves_rows_with_null_ids_duplicate_ids_and_conflicting_columns(
    untidy_documents, model
):
    predictions = identify_languages(untidy_documents, model)
    assert (
        predictions.columns == untidy_documents.columns
        and predictions.count() == untidy_documents.count()
    )
    assert collect_sorted_values(
        predictions.filter("doc_id IS NULL OR doc_id = 1"), "lang_pred"
    ) == ["en", "en", "fr"]
