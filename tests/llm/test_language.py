"""Test Viterbi against the textbook recurrence, mixed-language spans, and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from evenstep.llm.language import LanguageModel, viterbi
from evenstep.llm.queries import language_id
from tests.llm.corpus import collect_sorted_by_id, documents, generate_prose, table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (None, generate_prose(rng, 80, lang), lang)
        for lang in ["en", "en", "de", "ru"] * 15
    ]
    edge_cases = [
        rows[0],
        (1, None, "de"),
        (2, "no label", None),
        (3, "", "ru"),
        (4, "abc", "und"),
    ]
    return LanguageModel.fit(
        table(spark, LABELLED_SCHEMA, rows + edge_cases), sample_size=20
    )


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, texts).select(
        "doc_id", model.identify(col("text"))
    )
    return [prediction for _, prediction in collect_sorted_by_id(predictions_df)]


@pytest.mark.parametrize("stretch", [1, 7, 1_024])
@pytest.mark.parametrize("n_words", [1, 2, 40, 1_025, 3_000])
def test_viterbi_finds_optimal_path(n_words, stretch):
    scores = np.random.default_rng(n_words).integers(-9, 1, size=(4, n_words))
    best_scores = scores[:, 0]
    for word_scores in scores.T[1:]:
        best_scores = word_scores + np.maximum(best_scores, best_scores.max() - 7)
    spans = viterbi(np.split(scores, range(stretch, n_words, stretch), axis=1), 7)
    assert [start for _, start, _ in spans] + [n_words] == [0] + [
        end for _, _, end in spans
    ]
    assert (
        sum(scores[state, start:end].sum() for state, start, end in spans)
        - 7 * (len(spans) - 1)
        == best_scores.max()
    )


def test_labels_each_span_of_mixed_language_text(spark, model):
    rng = random.Random(1)
    parts = [
        (lang, generate_prose(rng, n_words, lang))
        for lang, n_words in [("en", 30), ("ru", 9), ("de", 60)]
    ]
    text = "😀 " + ". ".join(part for _, part in parts).upper()
    (prediction,) = predict_languages(spark, model, [text])
    assert [
        (lang, text[start:end].lower()) for lang, start, end in prediction.spans
    ] == parts
    assert prediction.lang == "de" and 0.5 < prediction.score < 0.7


def test_edge_case_texts_have_defined_predictions(spark, model):
    long_text = generate_prose(random.Random(2), 200_000, "ru")
    texts = [None, "", "12 + 3 😀", "日本語", "ж", long_text]
    actual = [prediction[:2] for prediction in predict_languages(spark, model, texts)]
    assert actual == [("und", 0)] * 3 + [("en", 0), ("ru", 1), ("ru", 1)]
    input_df = documents(spark, texts)
    assert (
        collect_sorted_by_id(model.filter(input_df))
        == collect_sorted_by_id(input_df)[4:]
    )


def test_untrained_model_predicts_undetermined(spark):
    untrained = LanguageModel.fit(table(spark, LABELLED_SCHEMA, []))
    assert predict_languages(spark, untrained, ["words"]) == [("und", 0, [])]
    assert predict_languages(spark, untrained, []) == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, sample):
    predictions = collect_sorted_by_id(language_id(spark, sample_dir))
    is_correct = []
    for row, document in zip(predictions, sample("documents"), strict=True):
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
        is_correct += [row.lang_pred == document["lang"]] * row.held_out
    assert np.mean(is_correct) > 0.98
