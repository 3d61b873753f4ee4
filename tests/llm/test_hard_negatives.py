import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import hard_negatives as mining
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.llm.corpora import with_clashing_columns


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    )


def brute_force_hard_negatives(vectors, labels, anchors, window_percent=(30, 90)):
    quantized = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    rows = []
    for anchor in anchors:
        scores = (quantized @ quantized[anchor]).tolist()
        ranked_ids = [
            n
            for n in sorted(range(len(scores)), key=lambda n: (-scores[n], n))
            if n != anchor
        ]
        for positive in [n for n in ranked_ids if labels[n] == labels[anchor]][:5]:
            low, high = (percent * scores[positive] for percent in window_percent)
            negatives = [
                n
                for n in ranked_ids
                if labels[n] != labels[anchor] and low <= 100 * scores[n] <= high
            ][:10]
            rows += [
                (anchor, positive, rank, n, scores[positive], scores[n])
                for rank, n in enumerate(negatives, 1)
            ]
    return sorted(rows)


def run_mining(spark, vectors, labels, **options):
    embeddings_df = make_embeddings_df(
        spark, list(zip(range(len(vectors)), labels.tolist(), vectors.tolist()))
    )
    return to_sorted_tuples(
        mining.mine_hard_negatives(embeddings_df, F.col("vec_id") % 50 == 0, **options)
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_same_rows(
        mining.hard_negatives(spark, sample_dir),
        run_sql(mining.HARD_NEGATIVES_SQL, sample_dir),
    )


@pytest.mark.parametrize("dimension", [2, 16])
def test_matches_brute_force_with_varying_norms_ties_and_skew(
    spark, monkeypatch, dimension
):
    monkeypatch.setattr(mining, "TILE_WINDOWS", 64)
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(9, dimension))[rng.integers(9, size=4000)] + rng.normal(
        0, 0.4, (4000, dimension)
    )
    vectors = np.round(vectors * rng.lognormal(-1, 0.7, (4000, 1)) * 32) / 32
    vectors[::3], vectors[100], vectors[7] = vectors[1], 0, 300 * vectors[7]
    labels = np.where(rng.random(4000) < 0.4, 0, rng.integers(900, size=4000))
    assert run_mining(
        spark, vectors, labels, shard_vectors=1200
    ) == brute_force_hard_negatives(vectors, labels, range(0, 4000, 50))


def test_prunes_most_candidates_on_structured_data(spark):
    rng = np.random.default_rng(0)
    angles = rng.uniform(0, 2 * math.pi, 12_000)
    vectors = 8 * np.column_stack([np.cos(angles), np.sin(angles)])
    labels = rng.integers(3, size=12_000)
    pairs_scored = spark.sparkContext.accumulator(0)
    actual = run_mining(
        spark,
        vectors,
        labels,
        window_percent=(80, 90),
        shard_vectors=3000,
        pairs_scored=pairs_scored,
    )
    assert actual == brute_force_hard_negatives(
        vectors, labels, range(0, 12_000, 50), (80, 90)
    )
    # A full scan would score every vector once to find an anchor's positives, then once per positive's score window.
    assert 0 < pairs_scored.value < 0.15 * 240 * 6 * 12_000


def test_invalid_rows_are_ignored_and_window_bounds_are_inclusive(spark):
    rows = [
        (0, 1, [1.0, 0.0]),
        (1, 1, [100.0]),
        (1, 1, [100.0]),
        (2, 1, [-5.0, 1.0]),
        (3, 1, []),
    ]
    rows += [(n, 2, [x, 7.0]) for n, x in enumerate([29.0, 30.0, 90.5, 91.0, 0.0], 10)]
    rows += [
        (20, None, [50.0]),
        (21, 2, None),
        (22, 2, [50.0, None]),
        (23, 2, [50.0, math.nan]),
        (None, 2, [50.0]),
    ]
    embeddings_df = make_embeddings_df(spark, [*rows, (24, 2, [50.0, -math.inf])])
    result_df = mining.mine_hard_negatives(embeddings_df, F.col("vec_id") == 0, scale=1)
    assert to_sorted_tuples(result_df) == [
        (0, 1, 1, 12, 100, 90),
        (0, 1, 2, 11, 100, 30),
        (0, 3, 1, 14, 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, 1, [1.0])], [(0, 1, [1.0])]])
def test_returns_no_rows_without_vectors_anchors_or_positives(spark, rows):
    result_df = mining.mine_hard_negatives(
        make_embeddings_df(spark, rows), F.col("vec_id") == 0
    )
    assert to_sorted_tuples(result_df) == [] and len(result_df.columns) == 6


def test_raises_when_vector_norm_is_too_large_for_exact_scores(spark):
    with pytest.raises(Exception, match="too long for exact scores"):
        mining.mine_hard_negatives(
            make_embeddings_df(spark, [(0, 1, [1e30])]), F.lit(True)
        )
