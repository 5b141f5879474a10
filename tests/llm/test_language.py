"""Tests for language identification, evaluated on held-out rows."""

import pyarrow as pa
import pytest

from stallbook.llm import language
from stallbook.llm.queries import document_languages, read_table
from tests.llm.builders import EDGE_CASE_ROWS, documents, generate_text, table

# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ta re mi so lu ne", "bb": "sch ung keit pf zu är"}


def make_labelled_df(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    return language.train(
        make_labelled_df(
            spark, [*rows, (None, "cc"), ("123", "cc"), ("unlabelled", None)]
        ),
        sample_size=100,
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    ground_truth = (
        read_table(spark, sample_dir("sf0.01"), "documents")
        .select("doc_id", "lang")
        .toPandas()
    )
    predictions = (
        document_languages(spark, sample_dir("sf0.01")).toPandas().merge(ground_truth)
    )
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert (
        len(predictions) == len(ground_truth)
        and 0.2 < predictions.held_out.mean() < 0.3
    )
    assert (
        accuracy > 0.97
        and abs(held_out.score.mean() - accuracy) < 0.03
        and held_out.rejected.mean() < 0.05
    )


def test_scores_full_text_and_rejects_unknown_languages_and_non_alphabetic_text(
    spark, model
):
    mixed_language_text = f"{generate_text(1, 2000, SYLLABLES['aa'])} {generate_text(2, 40_000, SYLLABLES['bb'])}"
    rows = [
        (1, generate_text(99, 30, SYLLABLES["aa"]).upper()),
        (2, mixed_language_text),
        (3, "совсем другой язык"),
        (4, "12 ?! ½"),
    ]
    predictions = language.identify(
        documents(spark, rows + EDGE_CASE_ROWS), model
    ).collect()
    by_id = {row.doc_id: (row.lang_pred, row.rejected) for row in predictions}
    assert len(predictions) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (by_id[1], by_id[2]) == (("aa", False), ("bb", False))
    assert by_id[3][0] in SYLLABLES and by_id[3][1]
    assert {by_id[doc_id] for doc_id in (4, 900, 901, 902)} == {("und", True)}


def test_empty_training_set_predicts_und_and_empty_input_returns_no_rows(spark, model):
    empty_model = language.train(make_labelled_df(spark, []))
    assert (
        language.identify(documents(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify(documents(spark, []), model).collect() == []
