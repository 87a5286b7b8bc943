import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.language import (
    LanguageFilters,
    filter_identified_languages,
    train_language_filters,
    with_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
)
from tests.support import values

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (seed, prose(seed, 80, lang), lang) for lang in SYLLABLES for seed in range(60)
    ]
    rows += [
        (None, None, "north"),
        (1, "", "south"),
        (2, "qqq www", None),
        (3, "qqq www", "und"),
    ]
    return train_language_filters(
        with_colliding_columns(make_documents(spark, rows, LABELLED_DOCUMENTS_SCHEMA)),
        max_documents=40,
    )


def test_identifies_unseen_documents_case_insensitively_using_full_text(spark, filters):
    rows = [
        (seed, prose(seed, 6, lang).upper(), lang)
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    rows.append(
        (None, f"{prose(1, 5000, 'north')} {prose(2, 30_000, 'south')}", "south")
    )
    predictions_df = with_language(
        with_colliding_columns(
            make_documents(spark, rows * 2, LABELLED_DOCUMENTS_SCHEMA)
        ),
        filters,
    )
    assert [(row.lang_pred, row.score > 0.6) for row in predictions_df.collect()] == [
        (row[2], True) for row in rows * 2
    ]
    assert_colliding_columns_preserved(predictions_df)


def test_texts_without_letters_are_undetermined(spark, filters):
    docs_df = make_documents(spark, enumerate([None, "", " \n", "12 + 3", "😀"]))
    assert (
        values(with_language(docs_df, filters), "lang_pred", "score")
        == [("und", 0.0)] * 5
    )


def test_numbers_and_codes_do_not_affect_score(filters):
    plain, with_codes = filters.predict(
        pa.array([prose(1, 4), f"12345678 {prose(1, 4)} ab12cd34ef56ab78"])
    )
    assert plain == with_codes


def test_tie_resolves_to_majority_language_but_is_filtered_out(spark, filters):
    docs_df = make_documents(spark, enumerate(["漢字", None, prose(1, 9)]))
    assert values(with_language(docs_df, filters), "doc_id", "lang_pred", "score")[
        0
    ] == (0, "north", 0.0)
    assert values(filter_identified_languages(docs_df, filters), "doc_id") == [2]


def test_saturated_filter_false_positives_do_not_bias_prediction(filters):
    noise = (np.random.default_rng(0).random(filters.masks.shape) < 0.9).astype(
        np.uint8
    ) << 3
    noisy_filters = LanguageFilters(
        (*filters.languages, "noise"), filters.masks | noise
    )
    texts = pa.array([f"{prose(1, 300, 'north')} {prose(2, 100, 'south')}"])
    assert noisy_filters.false_positive_rates()[3] > noisy_filters.coverage(texts)[0, 0]
    assert noisy_filters.predict(texts)[0]["lang"].as_py() == "north"


def test_supports_more_than_eight_languages(spark):
    docs_df = make_documents(
        spark,
        [(1, f"{letter * 3} {letter}", letter) for letter in "abcdefghijk"],
        LABELLED_DOCUMENTS_SCHEMA,
    )
    assert values(
        with_language(docs_df, train_language_filters(docs_df)).filter(
            "lang_pred = lang"
        ),
        "lang",
    ) == list("abcdefghijk")


def test_empty_training_set_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    empty_filters = train_language_filters(
        make_documents(spark, [], LABELLED_DOCUMENTS_SCHEMA)
    )
    docs_df = make_documents(spark, enumerate(["word", "1", None]))
    assert values(with_language(docs_df, empty_filters), "lang_pred") == ["und"] * 3
    assert values(filter_identified_languages(docs_df, empty_filters), "text") == [
        "word"
    ]
