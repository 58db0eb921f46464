import numpy as np
import pytest

from facetwise.llm import queries
from facetwise.llm.vantage_tree import VantagePointTree
from facetwise.llm.vector_search import IndexConfig, nearest_neighbours, recall
from tests.llm.corpora import make_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_search(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in query_rows:
        scored = sorted(
            (-np.cumsum(np.multiply(query, vec))[-1], vec_id)
            for vec_id, vec in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbours)


def clustered(n_rows: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, dimension))[rng.integers(30, size=n_rows)]
    return (centroids + rng.normal(0, 0.3, centroids.shape)) * rng.uniform(
        0.7, 1.3, (n_rows, 1)
    )


def test_relaxation_of_one_prunes_losslessly_and_higher_values_prune_more():
    vectors, ids = clustered(5000, 6), np.arange(5000)
    dot_products = vectors[:100] @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = np.argsort(-dot_products, axis=1)[:, :10]

    tree = VantagePointTree(ids, vectors, leaf_rows=32)
    exact, relaxed, aggressive = (
        tree.search(ids[:100], vectors[:100], 10, relaxation)
        for relaxation in (1, 1.5, 8)
    )
    assert (exact.ids == expected).all()
    assert (
        aggressive.n_compared
        < relaxed.n_compared
        < exact.n_compared
        < dot_products.size
    )
    assert (
        np.mean([np.isin(*pair) for pair in zip(expected, relaxed.ids, strict=True)])
        >= 0.95
    )


def test_sharded_batched_search_is_exact_with_tied_scores(spark):
    vectors = clustered(900, 5)
    vectors[::3] = vectors[0] * 2
    rows = list(enumerate(vectors.tolist()))
    config = IndexConfig(relaxation=1, shard_rows=200, block_queries=16, leaf_rows=16)
    actual = nearest_neighbours(
        make_df(spark, rows, VECTOR_SCHEMA),
        make_df(spark, rows[:40], VECTOR_SCHEMA),
        7,
        config,
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_search(
        rows, rows[:40], 7
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.5]), (3, [0.0, 2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = make_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 4),
        ],
        VECTOR_SCHEMA,
    )
    actual = nearest_neighbours(df, df, 20)
    assert sorted(map(tuple, actual.collect())) == brute_force_search(
        valid_rows, valid_rows, 20
    )
    assert recall(actual.filter("rank = 1"), actual) == 0.5
    assert nearest_neighbours(make_df(spark, [], VECTOR_SCHEMA), df, 20).collect() == []


def test_rejects_relaxation_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        IndexConfig(relaxation=0.5)


def test_embedding_neighbours_recall_is_at_least_90_percent(spark, medium_dir):
    rows = queries.read_table(spark, medium_dir, "embeddings").collect()
    expected = brute_force_search(
        rows, [row for row in rows if row.vec_id % 20 == 0], 20
    )
    actual = {
        (row.query_id, row.vec_id, row.score)
        for row in queries.embedding_neighbours(spark, medium_dir).collect()
    }
    assert len(actual) == len(expected)
    assert (
        np.mean(
            [
                (query_id, vec_id, score) in actual
                for query_id, _, vec_id, score in expected
            ]
        )
        >= 0.9
    )
