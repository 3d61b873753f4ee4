import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from millrace.plans import policies, recommender_sql
from tests.comparing import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.inputs import InputTables, split_into_reversed_thirds
from tests.test_linucb import ReferenceLinUCB

ARMS = list(range(5, 25))
TRAIN_ROWS, TEST_ROWS = 8000, 2000
SQL_JOBS = {
    policies.training_log_split: recommender_sql.SPLIT_HISTORY,
    policies.product_click_rates: recommender_sql.CLICK_RATES,
}


def make_synthetic_events():
    """Generate impressions of uniformly sampled products.

    Arms 5 to 9 have a high click rate in the morning and arms 10 to 14 at other times. Arm 24 is never clicked.
    """
    rng = random.Random(21)
    events = []
    for _ in range(TRAIN_ROWS + TEST_ROWS):
        arm = rng.choice(ARMS)
        is_morning = rng.random() < 0.5
        x = (
            [round(rng.random(), 3)]
            + [0.0] * 9
            + [float(is_morning), float(not is_morning), 0.0, 0.0, 1.0]
        )
        click_rate = (
            0.6
            if arm in (ARMS[:5] if is_morning else ARMS[5:10])
            else 0.05 * (arm != 24)
        )
        events.append((np.array(x), arm, int(rng.random() < click_rate)))
    return events


EVENTS = make_synthetic_events()
LINES = [
    (n, ",".join(map(str, [n, *x, arm, reward])))
    for n, (x, arm, reward) in enumerate(EVENTS)
]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return InputTables(tmp_path_factory.mktemp("planted-clicks")).add(
        "training_log", LINES
    )


@pytest.fixture(scope="module")
def models():
    models_by_arm = defaultdict(ReferenceLinUCB)
    for x, arm, reward in EVENTS[:TRAIN_ROWS]:
        models_by_arm[arm].learn(x, reward)
    return models_by_arm


def collect_ranked_lists(result):
    """Return each test line's recommendations in rank order, asserting five distinct arms ranked 1 to 5."""
    rankings = defaultdict(list)
    for row in sorted(to_records(result), key=lambda row: row["rnk"]):
        rankings[row["line_no"]].append(row | {"arm": int(row["product_id"])})
    assert sorted(rankings) == list(range(TRAIN_ROWS, TRAIN_ROWS + TEST_ROWS))
    for rows in rankings.values():
        assert [row["rnk"] for row in rows] == [1, 2, 3, 4, 5] and len(
            {row["arm"] for row in rows}
        ) == 5
    return rankings


def is_within_tolerance(count, expected_count):
    return abs(count - expected_count) <= 2 + 4 * math.sqrt(expected_count)


@pytest.mark.parametrize("job", SQL_JOBS)
def test_sample_and_edge_case_ids_match_sql(spark, sample_dir, inputs, job):
    ids = [
        "17",
        "17.0",
        "+17.99",
        "1.7e1",
        "-0.5",
        ".5",
        "",
        "tea",
        "1e30",
        str(2**63 - 1),
        str(2**63),
    ]
    line_numbers = [-(2**63), *range(-5, 5000, 7), *range(2**40, 2**40 + 30), 2**63 - 1]
    inputs.add(
        "training_log",
        [(n, f"{ids[n % 5]}{',1' * 15},{ids[n % 11]},{n % 3}") for n in line_numbers],
    )
    for data_dir in (sample_dir, inputs.dir):
        assert_same_rows(job(spark, data_dir), run_sql(SQL_JOBS[job], data_dir))


def test_random_policy_is_uniform_at_every_rank(spark, planted_dir):
    rankings = collect_ranked_lists(policies.policy_random(spark, planted_dir)).values()
    rank_arm_counts = Counter(
        (row["rnk"], row["arm"]) for rows in rankings for row in rows
    )
    assert len(rank_arm_counts) == 5 * len(ARMS) and all(
        is_within_tolerance(count, TEST_ROWS / len(ARMS))
        for count in rank_arm_counts.values()
    )
    assert all(1 > rows[0]["score"] >= rows[4]["score"] > 0 for rows in rankings)


def test_popularity_policy_samples_in_proportion_to_click_rates(spark, planted_dir):
    click_rates = {
        arm: np.mean(
            [
                reward
                for _, logged_arm, reward in EVENTS[:TRAIN_ROWS]
                if logged_arm == arm
            ]
        )
        for arm in ARMS
    }
    rankings = collect_ranked_lists(
        policies.policy_popularity(spark, planted_dir)
    ).values()
    top_arm_counts = Counter(rows[0]["arm"] for rows in rankings)
    assert all(
        is_within_tolerance(
            top_arm_counts[arm], TEST_ROWS * rate / sum(click_rates.values())
        )
        for arm, rate in click_rates.items()
    )
    assert all(
        0 < row["score"] == pytest.approx(click_rates[row["arm"]])
        for rows in rankings
        for row in rows
    )


def test_epsilon_greedy_policy_ranks_best_arms_with_ten_percent_exploration(
    spark, planted_dir, models
):
    rankings = collect_ranked_lists(policies.policy_lin_greedy(spark, planted_dir))
    explored = [rows for rows in rankings.values() if rows[0]["explored"]]
    assert is_within_tolerance(len(explored), TEST_ROWS / 10) and {
        row["arm"] for rows in explored for row in rows
    } == set(ARMS)
    for line_no, rows in rankings.items():
        scores = {arm: models[arm].expected(EVENTS[line_no][0]) for arm in ARMS}
        assert [row["score"] for row in rows] == pytest.approx(
            [scores[row["arm"]] for row in rows]
        )
        if not rows[0]["explored"]:
            assert [row["arm"] for row in rows] == sorted(
                ARMS, key=lambda arm: -round(scores[arm], 9)
            )[:5]


def test_thompson_samples_are_near_posterior_mean_and_independent_of_file_layout(
    spark, planted_dir, inputs, models
):
    result = policies.policy_lin_ts(spark, planted_dir)
    for line_no, rows in collect_ranked_lists(result).items():
        x = EVENTS[line_no][0]
        assert [row["score"] for row in rows] == sorted(
            (row["score"] for row in rows), reverse=True
        )
        for row in rows:
            model = models[row["arm"]]
            assert (row["expected"], row["spread"]) == pytest.approx(
                (model.expected(x), model.bonus(x))
            )
            assert 0 < abs(row["score"] - row["expected"]) < 6 * row["spread"]

    for chunk in split_into_reversed_thirds(LINES):
        inputs.add("training_log", chunk)
    assert_same_rows(policies.policy_lin_ts(spark, inputs.dir), result)
    assert to_sorted_tuples(
        policies.policy_lin_ts(spark, inputs.dir, seed=1), "score"
    ) != to_sorted_tuples(result, "score")


def test_cluster_policy_samples_from_nearest_centroid_counts(
    spark, planted_dir, output_dir
):
    rankings = collect_ranked_lists(
        policies.policy_clusters_ts(spark, planted_dir, output_dir)
    )
    centroids = np.array(
        [
            centroid
            for _, centroid in to_sorted_tuples(
                spark.read.parquet(f"{output_dir}/cluster_centres")
            )
        ]
    )
    clusters = [np.linalg.norm(centroids - x, axis=1).argmin() for x, _, _ in EVENTS]
    impressions, clicks = Counter(), Counter()
    for cluster, (_, arm, reward) in zip(clusters, EVENTS[:TRAIN_ROWS]):
        impressions[cluster, arm] += 1
        clicks[cluster, arm] += reward
    for line_no, rows in rankings.items():
        for row in rows:
            key = clusters[line_no], row["arm"]
            assert (row["cluster"], row["shown"], row["clicks"]) == (
                key[0],
                impressions[key],
                clicks[key],
            )
            assert 0 < row["score"] < 1


@pytest.mark.parametrize("shape", [1, 3, 400])
def test_hash_based_samples_have_expected_mean_and_variance(shape):
    states = policies._init_rng_states(7, np.arange(2000), np.arange(100))
    normal = policies._sample_normal(states, 0)
    gamma = policies._sample_gamma(states, np.full(states.shape, shape))
    assert (normal.mean(), normal.var()) == pytest.approx((0, 1), abs=0.02)
    assert (gamma.mean(), gamma.var()) == pytest.approx((shape, shape), rel=0.03)


def test_replay_metrics_match_brute_force_reference(spark, planted_dir, models):
    positive_scores, negative_scores = [], []
    for x, logged_arm, reward in EVENTS[TRAIN_ROWS:]:
        scores = {arm: round(models[arm].score(x), 9) for arm in ARMS}
        if logged_arm in sorted(ARMS, key=lambda arm: -scores[arm])[:5]:
            (positive_scores if reward else negative_scores).append(scores[logged_arm])
    clicks = sum(reward for _, _, reward in EVENTS[TRAIN_ROWS:])
    support = len(positive_scores) + len(negative_scores)
    ctr, recall = len(positive_scores) / support, len(positive_scores) / clicks
    auc = np.mean(
        [
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        ]
    )
    expected = (
        TEST_ROWS,
        clicks,
        support,
        ctr,
        math.sqrt(ctr * (1 - ctr) / support),
        auc,
        recall / 5,
        recall,
    )
    assert to_sorted_tuples(policies.linucb_replay_metrics(spark, planted_dir)) == [
        pytest.approx(expected)
    ]

    benchmark = {
        row[0]: row[1:]
        for row in to_sorted_tuples(policies.policy_benchmark(spark, planted_dir))
    }
    assert benchmark["LinUCB"] == pytest.approx((TRAIN_ROWS, *expected))
    ctr = {policy: row[4] for policy, row in benchmark.items()}
    assert (
        ctr["Random"]
        < ctr["Popularity"]
        < min(ctr[name] for name in ("LinGreedy", "LinUCB", "LinTS", "ClustersTS"))
    )


def test_single_pass_benchmark_matches_per_policy_ranking(spark, inputs, monkeypatch):
    inputs.add("training_log", LINES[:600])
    single_pass_df = policies.policy_benchmark(spark, inputs.dir)
    monkeypatch.setattr(policies, "MAX_BROADCAST_ARMS", 3)
    assert_same_rows(single_pass_df, policies.policy_benchmark(spark, inputs.dir))


@pytest.mark.parametrize("lines", [0, 1])
def test_ctr_and_auc_are_null_without_arms(spark, inputs, lines):
    benchmark_df = policies.policy_benchmark(
        spark, inputs.add("training_log", LINES[:lines])
    )
    assert (
        to_sorted_tuples(benchmark_df, "test_rows", "support", "ctr", "auc")
        == [(lines, 0, None, None)] * 6
    )
