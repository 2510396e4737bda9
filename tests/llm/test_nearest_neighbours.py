import numpy as np
import pytest

from ratehouse.llm import nearest_neighbours
from ratehouse.llm.nearest_neighbours import build_graph, search


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def brute_force_neighbours(vectors, query, query_id, k):
    cosines = vectors @ query / np.linalg.norm(vectors, axis=1) / np.linalg.norm(query)
    order = np.argsort(-cosines.round(12), kind="stable")
    return [vec_id for vec_id in order.tolist() if vec_id != query_id][:k], cosines


def test_recall_for_indexed_and_new_vectors(spark, monkeypatch):
    # Use small initial groups so that recall depends almost entirely on NN-descent.
    monkeypatch.setattr(nearest_neighbours, "GROUP_SIZE", 16)
    monkeypatch.setattr(nearest_neighbours, "HYPERPLANE_TABLES", 2)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3_000, 12)) * rng.uniform(0.1, 9, (3_000, 1))
    vectors[2_000:] = vectors[2_000]
    queries = {i: vectors[i] for i in range(0, 3_000, 20)}
    queries |= {5_000 + i: rng.standard_normal(12) for i in range(50)}

    graph = build_graph(table(spark, list(enumerate(vectors.tolist()))), degree=12)
    queries_df = table(spark, [(i, query.tolist()) for i, query in queries.items()])
    result = search(graph, queries_df, k=5, beam=30).orderBy("rank").collect()

    recalls = {}
    for query_id, query in queries.items():
        expected_ids, cosines = brute_force_neighbours(vectors, query, query_id, 5)
        neighbours = [row for row in result if row.query_id == query_id]
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert [row.score for row in neighbours] == pytest.approx(
            [cosines[r.vec_id] for r in neighbours]
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        recalls[query_id] = (
            len(set(expected_ids) & {row.vec_id for row in neighbours}) / 5
        )
    assert np.mean([recall for i, recall in recalls.items() if i < 2_000]) >= 0.95
    assert np.mean([recall for i, recall in recalls.items() if i >= 5_000]) >= 0.9
    assert {recall for i, recall in recalls.items() if 2_000 <= i < 3_000} == {1}


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [1e300, 0.0]),
        (3, [2.0]),
        (2, [-1e-300, 0.0]),
    ]
    vectors_df = table(
        spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    vectors_df = vectors_df.selectExpr("*", "0 AS node", "0 AS vector", "0 AS score")
    result_df = search(
        build_graph(vectors_df), vectors_df.filter("vec_id NOT IN (3, 4)"), k=5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 2, -1.0),
        (2, 1, 1, -1.0),
        (2, 2, 3, -1.0),
        (2, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_search_returns_no_rows_without_neighbours(spark, rows):
    vectors_df = table(spark, rows)
    assert search(build_graph(vectors_df), vectors_df, k=5).count() == 0
