import random

import numpy as np
import pytest

from almoner.llm import queries
from almoner.llm.documents import read_documents
from almoner.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import row_multiset, documents, edge_case_rows

# Synthetic languages. The first two have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "far": ["да", "нет", "字"],
}


def generate_text(language, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = ["up"] * 400 + ["down"] * 20 + ["far"] * 20
    rows = [
        (i, generate_text(language, i, 40), language)
        for i, language in enumerate(languages)
    ]
    invalid_rows = [(None, None, "lost"), (None, "", "lost"), (None, "abc", None)]
    return train_language_model(
        documents(spark, rows + invalid_rows), max_examples=45, steps=120
    )


def test_learns_rare_languages_from_a_small_sample(spark, model):
    rows = [
        (i, generate_text(language, -i, 3 + i), "wrong")
        for i, language in enumerate([*SYLLABLES] * 10)
    ]
    assert model.languages == ["down", "far", "up"]
    predictions = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == [*SYLLABLES] * 10


def test_prediction_uses_the_full_text_not_just_a_prefix(spark, model):
    text = f"{generate_text('up', 1, 2000)} {generate_text('down', 2, 6000)}"
    [row] = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert row.lang_pred == "down" and row.score == pytest.approx(0.75, abs=0.05)


def test_edge_case_rows_get_predictions_and_texts_without_letters_are_undetermined(
    spark, model
):
    rows = [*edge_case_rows(), (1, "123 !? ½ _"), (2, "字")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0) for doc_id in (1, 9000, 9001, 9002)}


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("en", ("en", 1.0))]
)
def test_fewer_than_two_languages_yield_a_trivial_model(spark, lang, expected):
    docs = documents(spark, [(1, "some words", lang)])
    assert row_multiset(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == {expected: 1}


def test_accuracy_is_high_on_held_out_sample_documents(spark, medium_dir):
    predictions = (
        queries.language_id(spark, medium_dir)
        .where("held_out")
        .join(read_documents(spark, medium_dir), "doc_id")
    )
    assert (
        np.mean(
            [
                row.lang == row.lang_pred
                for row in predictions.select("lang", "lang_pred").collect()
            ]
        )
        > 0.97
    )
