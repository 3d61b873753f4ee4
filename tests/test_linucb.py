import math
import random
from collections import defaultdict
from datetime import UTC

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import ranking
from millrace.plans import linucb, recommender_sql
from millrace.streaming import recommender as streams
from millrace.streaming.final_results_sql import PUBLISHED_FEEDBACK
from tests.comparing import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.inputs import (
    timestamp_at,
    remove_last_checkpoint_commit,
    split_into_reversed_thirds,
)
from tests.test_orders import encode_avro_frame

PRODUCTS = range(1, 12)


class ReferenceLinUCB:
    """Reference LinUCB model for a single product, updated one event at a time."""

    def __init__(self):
        self.a = np.eye(15)
        self.b = np.zeros(15)
        self.events = 0

    def learn(self, x, reward):
        self.a, self.b, self.events = (
            self.a + np.outer(x, x),
            self.b + reward * np.array(x),
            self.events + 1,
        )

    def expected(self, x):
        return x @ np.linalg.solve(self.a, self.b)

    def bonus(self, x):
        return math.sqrt(x @ np.linalg.solve(self.a, x))

    def score(self, x):
        return self.expected(x) + self.bonus(x)


def train_reference_models(data_dir, with_feedback=True):
    events = to_records(run_sql(recommender_sql.HISTORY_EVENTS, data_dir))
    events += (
        to_records(run_sql("FROM feedback_events", data_dir)) if with_feedback else []
    )
    models = defaultdict(ReferenceLinUCB)
    for event in events:
        x = event["context_vector"]
        if x and len(x) == 15 and None not in x and np.isfinite(x).all():
            models[event["product_id"]].learn(x, event["reward"])
    return models


def load_visits(data_dir):
    sql = f"SELECT DISTINCT * FROM shop_visits JOIN ({recommender_sql.VISIT_CONTEXTS}) USING (visit_id) ORDER BY 1"
    return to_records(run_sql(sql, data_dir))


def top_five_products(models, x):
    return sorted(
        PRODUCTS, key=lambda product: -round(models[str(product)].score(x), 9)
    )[:5]


def make_edge_case_history_lines():
    """Generate training log lines, a third of them for one product, followed by edge-case and malformed lines."""
    rng = random.Random(6)
    lines = [
        ",".join(
            [
                str(n),
                *[f"{rng.random():.4f}" for _ in range(15)],
                rng.choice("111234567"),
                rng.choice("001"),
            ]
        )
        for n in range(200)
    ]
    ones = ",1" * 14
    feature_values = [
        "+.5",
        "5.",
        "-1E-2",
        "1e999",
        "nan",
        "Infinity",
        " 1",
        "1d",
        "",
        "\u0663",
    ]
    lines += [f"7,{value}{ones},1,1" for value in feature_values]
    lines += [
        f"7,1{ones},1,{reward}"
        for reward in [
            "+1",
            "-2",
            "1.0",
            "2147483648",
            "",
            "1 ",
            "1\n",
            "0,more,fields",
        ]
    ]
    lines += [f",1{ones},{product},1" for product in ["", "2.0", "02", "tea"]]
    lines += [
        f"event_id,1{ones},1,1",
        f"event_id2,1{ones},1,1",
        f"7{ones},1,1",
        "",
        lines[0],
    ]
    return [(n * 3, line) for n, line in enumerate(lines)]


def make_edge_case_feedback():
    rng = random.Random(12)
    vectors = [[rng.random() for _ in range(15)] for _ in range(90)]
    vectors += [None, [], [1.0] * 14, [1.0] * 16]
    vectors += [
        [1.0] * 14 + [invalid_value]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    events = [
        ("e", rng.choice(["1", "1", "2", "8", "99"]), rng.randrange(2), vector, 0)
        for vector in vectors
    ]
    return events + events[:5]


def make_edge_case_visits():
    rng = random.Random(13)
    impression_pool = [
        None,
        *[
            {"product_id": p, "clicked": c}
            for p in (None, *PRODUCTS, 77)
            for c in (None, False, True)
        ],
    ]
    return [
        (
            n,
            rng.choice([None, 1, 1, 2, 3, 9]),
            timestamp_at(rng.randrange(200_000)),
            rng.choices(impression_pool, k=n % 8) if n else None,
        )
        for n in range(60)
    ]


@pytest.fixture
def shop(inputs):
    """Populate the user, product and training log input tables, without feedback or visits."""
    users = [(1, 20, "F", "Search"), (2, 60, "M", "Email"), (3, 33, None, "Podcast")]
    inputs.add(
        "shop_users",
        [
            dict(zip(["user_id", "age", "gender", "traffic_source"], user))
            for user in users
        ],
    )
    inputs.add("shop_products", [{"product_id": product} for product in PRODUCTS])
    inputs.add("training_log", make_edge_case_history_lines())
    return inputs


@pytest.fixture
def data_dir(shop):
    shop.add("feedback_events", make_edge_case_feedback())
    return shop.add(
        "shop_visits", make_edge_case_visits() + make_edge_case_visits()[:7]
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (linucb.training_log_scan, recommender_sql.HISTORY_EVENTS),
        (linucb.linucb_pretrain, recommender_sql.PRODUCT_STATISTICS),
    ],
    ids=["scan", "pretrain"],
)
def test_history_matches_sql(spark, sample_dir, data_dir, job, sql):
    for input_dir in (sample_dir, data_dir):
        assert_same_rows(job(spark, input_dir), run_sql(sql, input_dir))


def test_incremental_update_matches_full_training(spark, data_dir, output_dir):
    linucb.linucb_pretrain(spark, data_dir, output_dir)
    rows = to_sorted_tuples(
        linucb.linucb_update_models(
            spark, data_dir, statistics_dir=f"{output_dir}/statistics"
        )
    )
    pretrained_models = train_reference_models(data_dir, with_feedback=False)
    models = train_reference_models(data_dir)
    assert [row[0] for row in rows] == list(PRODUCTS)
    for product, history_count, feedback_count, cold_start, b, theta in rows:
        model = models[str(product)]
        assert (history_count, history_count + feedback_count) == (
            pretrained_models[str(product)].events,
            model.events,
        )
        assert cold_start == (product > 8)
        np.testing.assert_allclose(
            [b, theta], [model.b, np.linalg.solve(model.a, model.b)], atol=1e-9
        )


def test_batch_models_match_online_reference(spark, data_dir):
    models = train_reference_models(data_dir)
    rows = to_sorted_tuples(linucb.linucb_models(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (key, models[key].events) for key in sorted(models)
    ]
    for product, _, a_inv, b in rows:
        np.testing.assert_allclose(a_inv, np.linalg.inv(models[product].a), atol=1e-9)
        np.testing.assert_allclose(b, models[product].b, atol=1e-9)


def test_scores_are_unchanged_when_models_exceed_broadcast_limit(spark, data_dir):
    context_col = F.array_repeat(F.col("id") / 40, 15).alias("context_vector")
    candidates_df = spark.range(40).select(
        F.col("id").alias("visit_id"),
        (F.col("id") % 12).alias("product_id"),
        context_col,
    )
    models_df = linucb.linucb_models(spark, data_dir)
    non_broadcast_df = linucb.with_scores(
        candidates_df, models_df, max_broadcast_models=2
    )
    assert_same_rows(non_broadcast_df, linucb.with_scores(candidates_df, models_df))


def test_impression_scores_match_reference_models(spark, data_dir):
    models = train_reference_models(data_dir)
    expected = []
    for visit in load_visits(data_dir):
        for position, impression in enumerate(visit["shown"] or [], 1):
            if impression and impression["product_id"]:
                model = models[str(impression["product_id"])]
                x = visit["context_vector"]
                scores = (model.expected(x), model.bonus(x), model.score(x))
                expected.append(
                    (visit["visit_id"], position, impression["product_id"], *scores)
                )
    np.testing.assert_allclose(
        to_sorted_tuples(linucb.linucb_score_shown(spark, data_dir)),
        expected,
        atol=1e-9,
    )


def test_top_five_matches_full_ranking(spark, data_dir):
    models = train_reference_models(data_dir)
    expected = [
        (
            visit["visit_id"],
            rank,
            product,
            models[str(product)].score(visit["context_vector"]),
        )
        for visit in load_visits(data_dir)
        for rank, product in enumerate(
            top_five_products(models, visit["context_vector"]), 1
        )
    ]
    np.testing.assert_allclose(
        to_sorted_tuples(linucb.recommend_top_five(spark, data_dir)),
        expected,
        atol=1e-9,
    )


def test_ranking_is_unchanged_when_arms_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(ranking, "REQUESTS_PER_BLOCK", 15)
    requests_df = spark.createDataFrame(
        [(n, [n % 7 - 3.0, 1.0]) for n in range(40)], "n int, x array<double>"
    )
    weights = {
        product: [product % 5 * 1.0, math.nan if product == 3 else product % 3 * 1.0]
        for product in range(30)
    }
    arms_df = spark.createDataFrame(
        weights.items(), "product_id bigint, w array<double>"
    )

    def score_arms(requests, arms):
        return dict.fromkeys(["priority", "score"], requests["x"] @ arms["w"].T)

    expected = []
    for n in range(40):
        scores = {
            product: (n % 7 - 3) * w[0] + w[1]
            for product, w in weights.items()
            if product != 3
        }
        top_products = sorted(scores, key=lambda product: -scores[product])[:6]
        expected += [
            (n, rank, product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]
    for limit in (30, 4):
        assert (
            to_sorted_tuples(
                ranking.select_top_k_arms(
                    requests_df,
                    arms_df,
                    score_arms,
                    ["score"],
                    6,
                    max_broadcast_arms=limit,
                )
            )
            == expected
        )


def test_daily_loop_scores_with_models_trained_on_previous_days(spark, data_dir):
    models = train_reference_models(data_dir, with_feedback=False)
    expected = []
    visits_by_day = defaultdict(list)
    for visit in load_visits(data_dir):
        visits_by_day[visit["visit_time"].astimezone(UTC).date()].append(visit)
    for day in sorted(visits_by_day):
        pending_updates = []
        for visit in visits_by_day[day]:
            x = visit["context_vector"]
            impressions = [
                impression
                for impression in visit["shown"] or []
                if impression and impression["product_id"]
            ]
            if impressions:
                selected = max(
                    impressions,
                    key=lambda impression: round(
                        models[str(impression["product_id"])].score(x), 9
                    ),
                )
                model = models[str(selected["product_id"])]
                reward = int(bool(selected["clicked"]))
                expected.append(
                    (
                        visit["visit_id"],
                        day,
                        selected["product_id"],
                        pytest.approx(model.score(x)),
                        reward,
                    )
                )
                pending_updates.append((model, x, reward))
        for model, x, reward in pending_updates:
            model.learn(x, reward)
    assert to_sorted_tuples(linucb.linucb_daily_loop(spark, data_dir)) == sorted(
        expected
    )


def test_feedback_round_trips_through_avro_topic(spark, sample_dir, inputs, output_dir):
    assert_same_rows(
        streams.feedback_publish_avro(spark, sample_dir),
        run_sql(PUBLISHED_FEEDBACK, sample_dir),
    )

    vectors = [[], [0.1, -math.inf], [float(n) for n in range(70)], None, [1.0, None]]
    inputs.add(
        "feedback_events",
        [("e", str(n), -n, vector, 2**40) for n, vector in enumerate(vectors)],
    )
    decoded_df = streams.feedback_publish_avro(spark, inputs.dir, output_dir)
    assert to_sorted_tuples(decoded_df) == [
        (str(n), "e", str(n), -n, vector, 2**40) for n, vector in enumerate(vectors[:3])
    ]

    topic_records = to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/topic"),
        "record_key",
        "outcome",
        "record_value",
    )
    assert topic_records[1] == (
        "1",
        "published",
        encode_avro_frame(3, "e", "1", -1, 2, 0.1, -math.inf, 0, 2**40),
    )
    assert topic_records[3:] == [("3", "rejected", None), ("4", "rejected", None)]


def test_trainer_processes_events_exactly_once_across_restarts(spark, shop, output_dir):
    def run_trainer():
        return streams.stream_linucb_trainer(spark, shop.dir, output_dir)

    rows = to_sorted_tuples(
        shop.feed(
            "feedback_events",
            split_into_reversed_thirds(make_edge_case_feedback()),
            run_trainer,
            output_dir,
        )
    )
    models = train_reference_models(shop.dir)
    assert [row[:3] for row in rows] == [
        (key, f"linucb:{key}", models[key].events) for key in sorted(models)
    ]
    for product, _, _, a_inv, b in rows:
        np.testing.assert_allclose(a_inv @ models[product].a, np.eye(15), atol=1e-9)
        np.testing.assert_allclose(b, models[product].b, atol=1e-9)


def test_training_from_avro_topic_matches_batch_models(spark, data_dir, output_dir):
    streams.feedback_publish_avro(spark, data_dir, output_dir)
    models_df = streams.stream_linucb_trainer(
        spark, data_dir, topic_dir=f"{output_dir}/topic"
    )
    assert_same_rows(models_df.drop("model_key"), linucb.linucb_models(spark, data_dir))


def test_extreme_context_vector_invalidates_only_its_own_model(spark, shop):
    shop.add(
        "feedback_events",
        [("e", "9", 1, [1e30] * 15, 0), ("e", "10", 1, [1e200] * 15, 0)],
    )
    shop.add("shop_visits", make_edge_case_visits())
    assert {
        row[0]
        for row in to_sorted_tuples(
            linucb.recommend_top_five(spark, shop.dir), "product_id"
        )
    }.isdisjoint({9, 10})


def test_live_recommendations_use_feedback_from_earlier_visits(
    spark, shop, output_dir, monkeypatch
):
    trainers = []
    original_start = streams.start_trainer
    monkeypatch.setattr(
        streams,
        "start_trainer",
        lambda *args: trainers.append(original_start(*args)) or trainers[-1],
    )
    shop.add("feedback_events", make_edge_case_feedback())
    simulated_clicks = {
        n: [None, *PRODUCTS[n % 5 :: 5]] if n % 4 else [] for n in range(0, 60, 3)
    }
    shop.add("visit_reactions", [*simulated_clicks.items(), (1, None), (999, [1])])
    batches = [make_edge_case_visits()[:30], make_edge_case_visits()[30:]]
    streams.stream_live_recommendations(
        spark, shop.add("shop_visits", batches[0]), output_dir
    )
    remove_last_checkpoint_commit(output_dir)
    recommendations_df = streams.stream_live_recommendations(
        spark, shop.add("shop_visits", batches[1]), output_dir
    )

    models = train_reference_models(shop.dir)
    visits = load_visits(shop.dir)
    expected = []
    visits_by_batch_and_day = defaultdict(list)
    for visit in visits:
        visits_by_batch_and_day[
            visit["visit_id"] // 30, visit["visit_time"].astimezone(UTC).date()
        ].append(visit)
    for batch_and_day in sorted(visits_by_batch_and_day):
        pending_updates = []
        for visit in visits_by_batch_and_day[batch_and_day]:
            top_products = top_five_products(models, visit["context_vector"])
            impressions = [
                impression for impression in visit["shown"] or [] if impression
            ]
            labeled_impressions = [
                impression
                for product in top_products
                for impression in impressions
                if impression["product_id"] == product
            ]
            if visit["visit_id"] in simulated_clicks:
                labeled_impressions = [
                    {
                        "product_id": arm,
                        "clicked": arm in simulated_clicks[visit["visit_id"]],
                    }
                    for arm in top_products
                ]
            rewards = {}
            if labeled_impressions:
                feedback = max(
                    labeled_impressions,
                    key=lambda impression: bool(impression["clicked"]),
                )
                rewards = {feedback["product_id"]: int(bool(feedback["clicked"]))}
            pending_updates += [
                (product, visit["context_vector"], reward)
                for product, reward in rewards.items()
            ]
            expected += [
                (visit["visit_id"], rank, arm, rewards.get(arm))
                for rank, arm in enumerate(top_products, 1)
            ]
        for product, x, reward in pending_updates:
            models[str(product)].learn(x, reward)

    assert to_sorted_tuples(recommendations_df.drop("score")) == sorted(expected)
    assert len(visits_by_batch_and_day) > len(trainers) == 2 and not any(
        trainer.isActive for trainer in trainers
    )
    published_event_counts = to_sorted_tuples(
        linucb.read_models(spark, f"{output_dir}/models"), "product_id", "events"
    )
    assert dict(published_event_counts) == {
        product: model.events for product, model in models.items() if model.events
    }
