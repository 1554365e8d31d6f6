from __future__ import annotations

import math

import numpy as np
import pytest

from quayside.llm.documents import read_table
from quayside.llm.neighbours import build_index, nearest_neighbours
from quayside.llm.projection_forest import Forest, build_trees
from quayside.llm.queries import nearest_embeddings
from tests.support import assert_rows


def _create_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'mine' AS vector", "'mine' AS shard", "'mine' AS score")


def _recall(results, matrix, k):
    hits = 0
    for query_id in range(0, len(matrix), 20):
        scores = matrix @ matrix[query_id]
        rows = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, ids, actual_scores = map(list, zip(*rows, strict=True))
        assert ranks == list(range(1, k + 1)) and actual_scores == sorted(
            actual_scores, reverse=True
        )
        assert query_id not in ids and np.allclose(
            actual_scores, scores[ids], rtol=1e-12, atol=1e-12
        )
        scores[query_id] = -math.inf
        hits += len({*ids} & {*np.argsort(-scores, kind="stable")[:k]})
    return hits / len(results)


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_recall_against_brute_force_over_several_shards(
    spark, like_a_cluster, spread_of_lengths
):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((6000, 24)) * rng.lognormal(
        0, spread_of_lengths, (6000, 1)
    )
    matrix[1::3] = matrix[1]
    vectors = _create_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, trees=8, leaf_size=32, shard_bytes=2**19)
    assert index.selectExpr("count(DISTINCT shard)", "sum(size(ids))").first() == (
        3,
        6000,
    )
    result = nearest_neighbours(
        index, vectors.filter("vec_id % 20 = 0"), k=10, block_rows=200
    )
    assert _recall(result.collect(), matrix, 10) >= 0.9


def test_nearest_leaves_contain_query_cluster():
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((400, 32)).repeat(10, 0) + rng.normal(
        0, 0.05, (4000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = Forest.of(*build_trees(matrix, trees=8, leaf_size=32, seed=0))
    leaves = list(forest.leaves_near(matrix[0]))
    assert sorted(leaves) == list(range(len(forest.members)))
    assert {*range(10)} <= {*forest.members[leaves[:10]].ravel()}


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (9, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (7, [2.0, 5.0]),
    ]
    rows += [(8, [-1.0, 0.0]), (None, [9.0, 9.0]), (20, [1.0, 2.0, 3.0])]
    vectors = _create_vectors_df(
        spark,
        rows + [(40 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)],
    )
    index = build_index(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    expected = [(0, 1, 4, 2.0), (0, 2, 7, 2.0), (0, 3, 9, 2.0), (0, 4, 8, -1.0)]
    assert_rows(nearest_neighbours(index, queries), expected)
    assert nearest_neighbours(index, queries.limit(0)).collect() == []
    assert nearest_neighbours(build_index(vectors.limit(0)), queries).collect() == []


def test_nearest_embeddings_meets_recall_target(spark, large_dir):
    rows = read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    matrix = np.array([row.embedding for row in rows])
    assert _recall(nearest_embeddings(spark, large_dir).collect(), matrix, 20) >= 0.9
