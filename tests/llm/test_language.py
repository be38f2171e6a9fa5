"""Tests for the n-gram string kernel and the language identification model."""

import math
import re

import pytest

from orderloom.llm.language import (
    Landmarks,
    identify_languages,
    filter_by_language,
    extract_ngrams,
    train_language_model,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    langs = list(ALPHABETS) * 60
    rows = [
        (n, generate_text(n, 5 + n, ALPHABETS[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [(900, None, "dd"), (901, "123", "dd"), (902, "mno", None)]
    rows += [(None, "abc", "aa"), rows[0]]
    docs = with_conflicting_columns(documents(spark, rows))
    return train_language_model(docs, landmarks=30, max_training_rows=160)


def test_kernel_equals_normalized_ngram_overlap():
    def extract_reference_ngrams(text: str) -> set[str]:
        normalized = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text.lower()} ")
        return {
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        } - {" "}

    texts = [
        "a",
        "Über, 12 Äpfel!",
        "😀 apfel",
        "中文 text",
        *(generate_text(n, 9 * n) for n in range(1, 9)),
    ]
    kernel = Landmarks([extract_ngrams(text) for text in texts[1:]]).kernel(texts)
    for row, ngrams in zip(kernel, map(extract_reference_ngrams, texts)):
        landmark_ngrams = map(extract_reference_ngrams, texts[1:])
        assert row == pytest.approx(
            [
                len(ngrams & other) / math.sqrt(len(ngrams) * len(other))
                for other in landmark_ngrams
            ]
        )


def test_identifies_language_of_unseen_texts_regardless_of_label(spark, model):
    langs = list(ALPHABETS) * 20
    texts = [
        generate_text(1000 + n, 30, ALPHABETS[lang]) for n, lang in enumerate(langs)
    ]
    texts.append(
        generate_text(1, 3, ALPHABETS["aa"])
        + " "
        + generate_text(2, 100_000, ALPHABETS["cc"])
    )
    predictions = collect_by_id(
        identify_languages(make_numbered_documents(spark, texts), model)
    )
    assert model.languages == tuple(ALPHABETS)
    assert [predictions[n].lang_pred for n in range(len(texts))] == [*langs, "cc"]
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    result_df = identify_languages(
        make_numbered_documents(spark, [None, "", "12 + 😀", "中文"]), model
    )
    assert to_sorted_rows(result_df) == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "aa", 0),
    ]


def test_filter_drops_rejected_rows_and_corrects_the_language(spark, model):
    text = generate_text(7, 40, ALPHABETS["bb"])
    rows = [
        (1, text),
        (1, text),
        (None, text, None, None),
        (2, None),
        (3, "中文"),
        (4, "где жзаб"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_language(docs, model, languages=["aa", "bb"])
    assert filtered_df.columns == docs.columns
    assert to_sorted_rows(filtered_df, "doc_id", "lang") == [
        (None, "bb"),
        (1, "bb"),
        (1, "bb"),
    ]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    empty_model = train_language_model(empty_df)
    assert (
        identify_languages(empty_df, empty_model).isEmpty()
        and filter_by_language(empty_df, empty_model).isEmpty()
    )
    assert to_sorted_rows(
        identify_languages(make_numbered_documents(spark, ["text"]), empty_model)
    ) == [(0, "und", 0)]
