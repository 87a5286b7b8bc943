import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.multi_index import Codebooks
from skyledger.llm.neighbours import build_index
from tests.llm.corpus import make_documents, with_colliding_columns
from tests.support import values

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
NAN, INFINITY = float("nan"), float("inf")


def test_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), size=9)
    vector = rng.normal(size=7)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    distances = ((centroids - vector / np.linalg.norm(vector)) ** 2).sum(axis=1)
    assert list(codebooks.cells_by_distance(vector)) == np.argsort(distances).tolist()
    assert codebooks.cells(vector[None])[0] == distances.argmin()


@pytest.mark.parametrize(("spread", "most_visited"), [(0.2, 0.1), (50, 0.8)])
def test_meets_recall_target_for_clustered_and_uniform_vectors(
    spark, spread, most_visited
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[
        rng.integers(60, size=4000)
    ] + spread * rng.normal(size=(4000, 16))
    points[1::3] = points[1]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(4000), "embedding": points.tolist()})
    )
    index = build_index(vectors_df, sample_values=16 * 1500, shard_values=16 * 300)

    results = index.search(
        vectors_df.filter("vec_id % 10 = 0"), k=5, sample_queries=150
    )
    results = np.array(values(results, "query_id", "rank", "vec_id", "score")).reshape(
        400, 5, 4
    )

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = (unit_vectors[::10] @ unit_vectors.T).round(12)
    similarities[np.arange(400), np.arange(0, 4000, 10)] = -2
    expected_ids = np.argsort(-similarities, axis=1, kind="stable")[:, :5]
    actual_ids = results[..., 2].astype(int)
    assert (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(actual_ids, expected_ids)
            ]
        )
        / 5
        >= 0.93
    )
    assert results[..., 3] == pytest.approx(
        np.take_along_axis(similarities, actual_ids, axis=1), abs=1e-11
    )
    assert actual_ids[1].tolist() == [1, 4, 7, 13, 16]
    assert (
        index.budget_for(index.entries.filter("id % 30 = 0").toArrow(), 5, 0.9)
        < most_visited * 4000
    )


def test_duplicate_vectors_share_one_index_entry_without_losing_results(spark):
    rng = np.random.default_rng(2)
    group_sizes = [1, 1, 2, 3, 4, 5, 300]
    unit_vectors = rng.normal(size=(7, 6))
    group_ids = rng.permutation(np.repeat(np.arange(7), group_sizes))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    vectors_df = make_documents(
        spark, enumerate(unit_vectors[group_ids].tolist()), VECTORS_SCHEMA
    )
    index = build_index(vectors_df)

    actual = values(
        index.search(vectors_df.filter("vec_id > 0"), k=3), "query_id", "rank", "vec_id"
    )

    similarities = (unit_vectors @ unit_vectors.T)[group_ids][:, group_ids]
    np.fill_diagonal(similarities, -2)
    expected_ids = np.argsort(-similarities, axis=1, kind="stable")
    assert actual == [
        (query_id, rank, expected_ids[query_id, rank - 1])
        for query_id in range(1, len(group_ids))
        for rank in (1, 2, 3)
    ]
    assert (index.entries.count(), index.copies.count()) == (7, len(group_ids) - 7)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [2.0**900, 0.0]), *[(2, [2.0**-900])] * 2, (3, [-3.0, 4.0, 0.0])]
    invalid_rows = [
        (None, [1.0]),
        *enumerate(
            [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, -INFINITY]], start=4
        ),
    ]
    vectors_df = with_colliding_columns(
        make_documents(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    neighbours_df = build_index(vectors_df).search(vectors_df, k=5)
    assert values(neighbours_df, *neighbours_df.columns) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, pytest.approx(-0.6)),
        (2, 1, 1, 1.0),
        (2, 2, 3, pytest.approx(-0.6)),
        (3, 1, 1, pytest.approx(-0.6)),
        (3, 2, 2, pytest.approx(-0.6)),
    ]


def test_search_without_candidates_or_queries_returns_no_rows(spark):
    empty_df = make_documents(spark, [], VECTORS_SCHEMA)
    single_vector_df = make_documents(spark, [(1, [1.0])], VECTORS_SCHEMA)
    index = build_index(single_vector_df)
    assert build_index(empty_df).search(single_vector_df, k=5).collect() == []
    assert (
        index.search(empty_df, k=5).collect()
        == index.search(single_vector_df, k=5).collect()
        == []
    )
