"""Tests for language identification: held-out accuracy, calibration and rejection."""

import zlib
from statistics import mean

import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.llm.corpus import as_multiset, edge_case_docs, random_text, table
from tillbook.llm import jobs, language
from tillbook.llm.sampling import collect_sample


@pytest.fixture(scope="module")
def model(corpus):
    return jobs.train_default_language_model(corpus)


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpus_dir, corpus):
    predictions = (
        jobs.identify_document_languages(spark, corpus_dir)
        .join(corpus, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    held_out_rows = [row for row in predictions if row.held_out]
    accuracy = mean(row.lang == row.lang_pred for row in held_out_rows)
    assert accuracy > 0.96
    assert mean(row.score for row in held_out_rows) == pytest.approx(accuracy, abs=0.05)
    assert mean(row.rejected for row in held_out_rows) < 0.02


def test_held_out_labels_do_not_leak_into_training(corpus, model):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    relabelled_df = corpus.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    retrained = jobs.train_default_language_model(relabelled_df.repartition(3))
    assert (
        retrained.languages == model.languages
        and (retrained.embeddings == model.embeddings).all()
    )


def test_prediction_uses_full_text_and_rejects_unknown_scripts(spark, corpus, model):
    french, german = (
        corpus.filter(f"lang = '{lang}' AND n_chars > 3000").first().text
        for lang in ("fr", "de")
    )
    texts = [
        french[:2000] + german * 20,
        random_text(0, 300, "абвгдежзиклмнопрст"),
        "12 34 ... ½",
    ]
    predictions = sorted(
        language.identify_languages(table(spark, enumerate(texts)), model).collect()
    )
    assert [row.rejected for row in predictions] == [False, True, True]
    assert (
        predictions[0].lang_pred == "de" and predictions[1].lang_pred in model.languages
    )
    assert (predictions[2].lang_pred, predictions[2].score) == ("und", 0)


def test_edge_case_rows_are_rejected_only_without_letters(odd_docs):
    model = language.train_language_model(odd_docs)
    letter_flags = [
        (doc.doc_id, any(map(str.isalpha, doc.text or ""))) for doc in edge_case_docs()
    ]
    assert as_multiset(language.identify_languages(odd_docs, model)) == as_multiset(
        (doc_id, "en", 1.0, False) if has_letters else (doc_id, "und", 0.0, True)
        for doc_id, has_letters in letter_flags
    )
    identified_df = language.drop_unidentified(odd_docs, model)
    assert identified_df.columns == odd_docs.columns
    assert as_multiset(identified_df.select("doc_id")) == as_multiset(
        (doc_id,) for doc_id, has_letters in letter_flags if has_letters
    )


def test_model_trained_on_empty_input_rejects_only_texts_without_letters(
    spark, no_docs
):
    model = language.train_language_model(no_docs)
    assert language.identify_languages(no_docs, model).collect() == []
    predictions_df = language.identify_languages(
        table(spark, [(1, "word"), (2, "?")]), model
    )
    assert as_multiset(predictions_df) == as_multiset(
        [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    )


def test_sample_is_bounded_and_stratified_by_label(spark):
    df = spark.range(5000).withColumn("label", col("id") < 7)
    sample = collect_sample(df, 40, "label")
    assert as_multiset((row.label,) for row in sample) == {(True,): 7, (False,): 20}


def test_duplicates_do_not_reduce_sample_size(spark):
    df = spark.range(300).withColumn("label", col("id") < 100)
    duplicates_df = spark.range(200_000).select(lit(0).cast("bigint"), lit(True))
    sample = collect_sample(df.union(duplicates_df), 40, "label")
    assert len(sample) == 40 and sample == collect_sample(df, 40, "label")
