"""Test language identification: held-out accuracy, the two-level classifier and edge cases."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from fraudlens.llm import plans
from fraudlens.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from fraudlens.llm.svm import features_of, fit_svm
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

# Synthetic languages. The first two share most of their syllables, and so do the next two.
SYLLABLES = {
    "da": "ska ver hed lig en og ej øj",
    "nb": "ska ver het lig en og ei øy",
    "es": "que la do ra ción ño",
    "pt": "que la do ra ção nho",
    "made-up": "ки ро ту мя",
}


def generate_sentence(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


def labelled(spark, rows):
    records = [
        (doc_id, text, language, None, None)
        for doc_id, (text, language) in enumerate(rows)
    ]
    return with_conflicting_columns(spark.createDataFrame(records, DOCUMENT_SCHEMA))


@pytest.fixture(scope="module")
def lessons():
    invalid_examples = [
        (None, "xx"),
        ("", "xx"),
        ("123 !", "xx"),
        (generate_sentence("da", 0), None),
    ]
    return [
        (generate_sentence(language, seed), language)
        for language in SYLLABLES
        for seed in range(60)
    ] + invalid_examples


@pytest.fixture(scope="module")
def model(spark, lessons):
    return fit_language_model(labelled(spark, lessons), examples_per_language=15)


def test_svm_converges_to_unit_margin():
    examples = [
        features_of(generate_sentence(language, seed))
        for language in ("da", "nb")
        for seed in range(20)
    ]
    labels = [1] * 20 + [-1] * 20
    weights = fit_svm(examples, labels, tolerance=1e-3, epochs=500)
    margins = [
        label * weights[indices] @ values
        for (indices, values), label in zip(examples, labels)
    ]
    assert min(margins) == pytest.approx(1, abs=0.01)


def test_classifies_by_family_then_by_language(model):
    assert model.families == [["da", "nb"], ["es", "pt"], ["made-up"]]
    assert [
        classifier.weights.shape[1] for classifier in (model.between, *model.within)
    ] == [3, 1, 1, 0]
    for language in SYLLABLES:
        assert {
            model.predict(generate_sentence(language, seed))[0]
            for seed in range(100, 150)
        } == {language}


def test_training_ignores_row_order_and_duplicates(spark, lessons, model):
    retrained_model = fit_language_model(
        labelled(spark, lessons[::-1] + lessons[:5] * 50), examples_per_language=15
    )
    assert (retrained_model.between.weights == model.between.weights).all()


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            f"{generate_sentence('da', 1, 5_000)} {generate_sentence('pt', 1, 50_000)}"
        )[0]
        == "pt"
    )


def test_edge_case_rows(spark, model):
    spanish_text = generate_sentence("es", 200)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, spanish_text),
        (50, spanish_text),
        (50, spanish_text),
    ]
    docs, texts = documents(spark, rows), dict(rows)
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(rows)
    for doc_id, language, score in predictions:
        assert (
            (language == "und")
            == (score == 0)
            == (not any(map(str.isalpha, texts[doc_id] or "")))
        )
        assert (language, score) == pytest.approx(
            model.predict(texts[doc_id] or "")
        ) and 0 <= score <= 1
    filtered_df = filter_by_language_score(docs, model, min_score=0.9)
    assert filtered_df.dtypes == docs.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [None, 50, 50]


def test_insufficient_training_data(spark):
    docs = documents(spark, ["some words"])
    empty_model = fit_language_model(labelled(spark, []))
    assert identify_languages(docs, empty_model).collect() == [(0, "und", 0.0)]
    assert [
        row.text
        for row in filter_by_language_score(
            documents(spark, [None, "1", "é"]), empty_model
        ).collect()
    ] == ["é"]
    single_language_model = fit_language_model(labelled(spark, [("only this", "en")]))
    assert identify_languages(docs, single_language_model).collect() == [(0, "en", 1.0)]
    assert (
        identify_languages(documents(spark, []), single_language_model).collect() == []
    )


def test_rejects_model_too_large_to_broadcast(spark):
    training_df = spark.range(200).select(
        lit("text").alias("text"), col("id").cast("string").alias("lang")
    )
    with pytest.raises(ValueError, match="machines"):
        fit_language_model(training_df)


def test_held_out_accuracy(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "documents.parquet")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    predictions = plans.report_document_languages(
        spark, str(data_root / "sf0.01")
    ).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and 0.15 < len(is_correct) / len(true_labels) < 0.25
    )
    assert sum(is_correct) >= 0.98 * len(is_correct)
