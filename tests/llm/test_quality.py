import numpy as np
import pandas as pd
import pytest

from skyledger.llm.frames import labelled_sample
from skyledger.llm.quality import train_quality_model, with_quality, with_statistics
from skyledger.llm.rules import fit_rules, fit_lasso_logistic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
)
from tests.support import get_query_plan, values

LABELS_SCHEMA = "doc_id long, label int"


def make_example_text(doc_id: int) -> str:
    """Generate synthetic text. Every third ID is low quality: all caps with exclamation marks, or a repeated word."""
    text = prose(doc_id, 20 + doc_id % 90)
    return [
        text.upper().replace(" ", "!! "),
        text,
        text,
        f"{text[:4]} " * 60,
        text,
        text,
    ][doc_id % 6]


def test_rules_generalize_to_held_out_documents_without_python_udfs(spark):
    docs_df = with_colliding_columns(
        make_documents(
            spark, [(doc_id, make_example_text(doc_id)) for doc_id in range(240)]
        )
    )
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(120)] + [
        (1, 1),
        (200, None),
        (None, 0),
        (999, 0),
    ]
    model = train_quality_model(docs_df, make_documents(spark, labels, LABELS_SCHEMA))
    scored_df = with_quality(docs_df, model)

    assert [score >= 0.7 for _, score in values(scored_df, "doc_id", "score")] == [
        doc_id % 3 > 0 for doc_id in range(240)
    ]
    assert 0 < len(model.sql_rules()) < 15
    assert "Python" not in get_query_plan(scored_df)
    assert_colliding_columns_preserved(scored_df)

    edge_case_scores = dict(
        values(
            with_quality(
                make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS]), model
            ),
            "text",
            "score",
        )
    )
    assert all(0 <= edge_case_scores[text] <= 1 for text in EDGE_CASE_TEXTS)
    assert edge_case_scores[None] == edge_case_scores[""]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4), ([(0, 0), (1, 1)], 1 / 2)],
)
def test_insufficient_labels_yield_constant_score(spark, labels, score):
    docs_df = make_documents(spark, enumerate(["a", None]))
    model = train_quality_model(docs_df, make_documents(spark, labels, LABELS_SCHEMA))
    assert values(with_quality(docs_df, model), "score") == pytest.approx([score] * 2)
    assert with_quality(make_documents(spark, []), model).collect() == []


def test_statistics_match_hand_computed_values(spark):
    statistics = (
        with_statistics(make_documents(spark, [(1, "Été 42!\nab.\nab.")]))
        .first()
        .statistics
    )
    assert statistics[:6] == pytest.approx(
        [4, 15 / 4, 4 / 3, 3 / 4, np.log(4) / np.log(5), 2 / 3]
    )
    assert statistics[6:] == pytest.approx([1 / 15, 2 / 15, 1 / 15, 2 / 4])


def test_labelled_sample_respects_limit_and_is_independent_of_partitioning(spark):
    docs_df, labels_df = spark.range(900).selectExpr(
        "id AS doc_id", "'' AS text"
    ), spark.range(900).toDF("doc_id")
    labels_df = labels_df.selectExpr("doc_id", "int(doc_id < 5) AS label")
    assert (
        values(labelled_sample(docs_df, labels_df, 20, per_label=True), "label")
        == [0] * 20 + [1] * 5
    )
    single_partition_ids, multi_partition_ids = (
        values(
            labelled_sample(docs_df, labels_df.repartition(num_partitions), 30),
            "doc_id",
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_ids == multi_partition_ids


def test_compiled_rules_capture_conjunction(spark):
    features = np.random.default_rng(0).random((1500, 3))
    labels = (features[:, 0] > 0.5) & (features[:, 2] <= 0.4)
    model = fit_rules("xyz", features[:1000], labels[:1000].astype(int))
    held_out_df = spark.createDataFrame(
        pd.DataFrame(features[1000:], columns=list("xyz"))
    )
    scores = np.array(
        [score for (score,) in held_out_df.select(model.probability()).collect()]
    )
    assert np.mean((scores > 0.5) == labels[1000:]) > 0.98


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((500, 12)) < 0.5
    labels = (
        2 * features[:, 0] - 3 * features[:, 1] + rng.logistic(size=500) > 0
    ).astype(int)
    intercept, weights = fit_lasso_logistic(features, labels, strength=0.03)

    gradient = (
        (1 / (1 + np.exp(-intercept - features @ weights)) - labels) @ features / 500
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.03, 0.03], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.03
