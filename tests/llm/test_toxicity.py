import random

import numpy as np
import pytest

from skyledger.llm.recurrent import GruPass, init_parameters
from skyledger.llm.toxicity import train_toxicity_classifier, with_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
)
from tests.support import values

LABELS_SCHEMA = "doc_id long, label int"


def insulting(
    seed: int, words: int, endings: tuple[str, ...] = ("", "s", "ish", "er")
) -> str:
    """Generate text containing synthetic insults built from two nonsense stems."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for index in rng.sample(range(words), 3):
        tokens[index] = rng.choice(["grumbl", "snarf"]) + rng.choice(endings)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (doc_id, (prose if doc_id % 4 else insulting)(doc_id, 10 + 2 * doc_id))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (201, 0),
    ]
    docs_df = with_colliding_columns(
        make_documents(spark, [*rows, rows[0], (201, None)])
    )
    return train_toxicity_classifier(
        docs_df, make_documents(spark, labels, LABELS_SCHEMA)
    )


def test_classifier_generalizes_to_unseen_texts_and_suffixes(spark, classifier):
    toxic_texts = [
        insulting(seed, 150, ("ling", "oid")).upper() for seed in range(1000, 1030)
    ]
    clean_texts = [prose(seed, 150) for seed in range(1000, 1030)]
    scores = values(
        with_toxicity(
            make_documents(spark, enumerate(toxic_texts + clean_texts)), classifier
        ),
        "doc_id",
        "score",
    )
    assert [score >= 0.7 for _, score in scores] == [True] * 30 + [False] * 30


def test_detects_short_toxic_span_anywhere_in_long_text(spark, classifier):
    filler, insult = prose(1, 20_000), insulting(2, 8)
    texts = [
        f"{insult} {filler} {filler}",
        f"{filler} {insult} {filler}",
        f"{filler} {filler} {insult}",
        f"{filler} {filler}",
    ]
    scores = values(
        with_toxicity(make_documents(spark, enumerate(texts)), classifier),
        "doc_id",
        "score",
    )
    assert [score >= 0.7 for _, score in scores] == [True, True, True, False]


def test_edge_case_texts_are_non_toxic_and_duplicates_score_equally(spark, classifier):
    scored_df = with_toxicity(
        with_colliding_columns(
            make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
        ),
        classifier,
    )
    scores = [score for _, score in values(scored_df, "text", "score")]
    assert all(0 <= score < 0.7 for score in scores)
    assert scores[0::2] == pytest.approx(scores[1::2], rel=1e-4)
    assert_colliding_columns_preserved(scored_df)
    assert with_toxicity(make_documents(spark, []), classifier).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4)])
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, score):
    docs_df = make_documents(spark, enumerate(["a b", None]))
    scored_df = with_toxicity(
        docs_df,
        train_toxicity_classifier(
            docs_df, make_documents(spark, labels, LABELS_SCHEMA)
        ),
    )
    assert values(scored_df, "score") == pytest.approx([score] * 2)


def test_gradients_match_finite_differences_and_padding_has_no_effect():
    rng = np.random.default_rng(0)
    parameters = init_parameters(3, 2, rng)
    parameters = {
        name: rng.normal(size=value.shape) for name, value in parameters.items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    weights = np.array([0.7, -1.3])
    result = GruPass(parameters, inputs, mask, learning=True)
    gradients, d_inputs = result.gradients(weights)

    for array, gradient in [
        (inputs, d_inputs),
        *[(parameters[name], gradients[name]) for name in parameters],
    ]:
        for index in np.ndindex(array.shape):
            array[index] += 1e-6
            numerical_gradient = (
                (GruPass(parameters, inputs, mask).logits - result.logits)
                @ weights
                / 1e-6
            )
            array[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)
    assert GruPass(parameters, inputs[:3], mask[:3]).logits[1] == pytest.approx(
        result.logits[1]
    )
