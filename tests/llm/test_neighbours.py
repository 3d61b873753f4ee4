import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import neighbours
from tests.comparing import to_records, run_sql, to_sorted_tuples
from tests.llm.corpora import with_clashing_columns


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def test_sample_recall_is_high_and_scores_are_exact(spark, sample_dir):
    results = run_sql(
        neighbours.EXACT_NEIGHBOURS_SQL, sample_dir
    ), neighbours.nearest_embeddings(spark, sample_dir)
    exact, actual = (
        {(row["query_id"], row["vec_id"]): row for row in to_records(result)}
        for result in results
    )
    assert len(actual) == len(exact) and len(
        actual.keys() & exact.keys()
    ) >= 0.95 * len(exact)
    assert all(
        actual[pair]["score"] == pytest.approx(exact[pair]["score"], abs=1e-14)
        for pair in actual.keys() & exact
    )


@pytest.mark.parametrize("dimension", [3, 24])
def test_relaxation_of_one_is_exact_and_larger_values_trade_recall_for_speed(
    spark, dimension
):
    # Vectors with widely varying norms around a few centroids. A third are identical, which produces many ties.
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(12, dimension))[
        rng.integers(12, size=3000)
    ] + rng.normal(size=(3000, dimension))
    vectors = (
        (vectors * rng.uniform(0.2, 3, (3000, 1))).astype(np.float32).astype(float)
    )
    vectors[::3] = vectors[np.linalg.norm(vectors, axis=1).argmax()]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    trees = neighbours.build_trees(embeddings_df, shard_vectors=1600)
    queries = embeddings_df.filter(F.col("vec_id") % 20 == 0)

    expected = []
    for query in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        nearest = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query
        ][:20]
        expected += [(query, rank, n, scores[n]) for rank, n in enumerate(nearest, 1)]
    assert (
        to_sorted_tuples(
            neighbours.search_trees(trees, queries, 20, relaxation=1, block_queries=60)
        )
        == expected
    )

    def measure_recall_and_cost(relaxation):
        pairs_scored = spark.sparkContext.accumulator(0)
        result_df = neighbours.search_trees(
            trees, queries, 20, relaxation, pairs_scored=pairs_scored
        )
        actual = to_sorted_tuples(result_df, "query_id", "vec_id")
        assert len(set(actual)) == len(expected)
        return (
            len({(row[0], row[2]) for row in expected}.intersection(actual))
            / len(expected),
            pairs_scored.value,
        )

    (relaxed_recall, relaxed_cost), (recall, cost) = measure_recall_and_cost(
        1000
    ), measure_recall_and_cost(neighbours.RELAXATION)
    assert relaxed_recall < recall and relaxed_cost < cost and recall >= 0.99


@pytest.mark.parametrize("dimension", [3, 64])
@pytest.mark.parametrize(
    "shape", ["one_long_vector", "log_normal_lengths", "long_tight_cluster"]
)
def test_recall_stays_high_with_large_norm_vectors(spark, shape, dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(4000, dimension))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "one_long_vector":
        vectors[1] *= 10
    elif shape == "log_normal_lengths":
        vectors *= rng.lognormal(sigma=1.5, size=(4000, 1))
    else:
        vectors[1::2] = 10 * vectors[1] + vectors[1::2]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    trees = neighbours.build_trees(embeddings_df)
    queries = embeddings_df.filter(F.col("vec_id") % 20 == 0)

    expected = set()
    for query in range(0, len(vectors), 20):
        nearest = [
            n for n in np.argsort(-vectors @ vectors[query]).tolist() if n != query
        ][:20]
        expected.update((query, n) for n in nearest)
    actual = to_sorted_tuples(
        neighbours.search_trees(trees, queries, 20, neighbours.RELAXATION),
        "query_id",
        "vec_id",
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) / len(expected) > 0.99


@pytest.mark.parametrize("relaxation", [1, neighbours.RELAXATION])
def test_search_prunes_shards_of_other_clusters(spark, monkeypatch, relaxation):
    monkeypatch.setattr(neighbours, "CONES_PER_PAGE", 32)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 64))[rng.integers(50, size=8000)] + rng.normal(
        0, 0.3, (8000, 64)
    )
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    pairs_scored = spark.sparkContext.accumulator(0)
    trees = neighbours.build_trees(embeddings_df, shard_vectors=400)
    queries = embeddings_df.filter(F.col("vec_id") % 20 == 0)
    actual = to_sorted_tuples(
        neighbours.search_trees(
            trees, queries, 20, relaxation, pairs_scored=pairs_scored
        ),
        "query_id",
        "vec_id",
    )

    nearest = np.argsort(-vectors[::20] @ vectors.T)[:, 1:21].tolist()
    expected = {(20 * query, n) for query, row in enumerate(nearest) for n in row}
    assert len(expected.intersection(actual)) >= (1 if relaxation == 1 else 0.99) * len(
        expected
    )
    assert 0 < pairs_scored.value < 0.06 * 400 * 8000


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [0.5, 9.0]),
        (4, [1.0, 1.0, 1.0]),
        (5, None),
    ]
    rows += [
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
    ]
    embeddings_df = make_embeddings_df(spark, [*rows, (None, [9.0, 9.0])])
    assert to_sorted_tuples(
        neighbours.search_trees(
            neighbours.build_trees(embeddings_df), embeddings_df, k=20
        )
    ) == [
        *[(1, 1, 3, 0.5), (1, 2, 2, -2.0)],
        *[(2, 1, 3, 8.0), (2, 2, 1, -2.0)],
        *[(3, 1, 2, 8.0), (3, 2, 1, 0.5)],
    ]


def test_empty_index_returns_no_rows(spark):
    trees = neighbours.build_trees(make_embeddings_df(spark, []))
    assert (
        to_sorted_tuples(
            neighbours.search_trees(trees, make_embeddings_df(spark, [(1, [1.0])]), k=3)
        )
        == []
    )
