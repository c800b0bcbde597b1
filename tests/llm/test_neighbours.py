import math

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.neighbours import LshConfig, find_nearest_neighbours
from tests.llm.corpora import make_df, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(rows, vectors, k):
    """Return mean recall@k against a brute-force search, asserting that scores and ranks are exact."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], rel=1e-12
        )
        recalls.append(
            len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k])) / k
        )
    return np.mean(recalls)


def test_query_meets_recall_threshold(spark, large_dir):
    embedding_rows = (
        queries.read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    assert (
        recall(queries.embedding_neighbours(spark, large_dir).collect(), vectors, 20)
        >= 0.95
    )


@pytest.mark.parametrize("dimension", [2, 200])
def test_recall_with_varying_norms_across_shards(spark, dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(900, dimension)) * rng.lognormal(0, 0.5, (900, 1))
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        LshConfig(shard_rows=400, block_rows=20),
    )
    assert recall(result_df.collect(), vectors, 5) >= 0.95


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (4, [-3.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (6, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_clashing_columns(make_df(spark, rows, VECTORS_SCHEMA))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 5")
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 5, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_identical_vectors_break_ties_by_lowest_id(spark):
    vectors_df = make_df(
        spark, [(vec_id, [0.5, 2.0]) for vec_id in range(300)], VECTORS_SCHEMA
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, LshConfig(shard_rows=100)
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3]


def test_empty_tables(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df).collect()
        == find_nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )
