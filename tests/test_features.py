import csv
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from millrace.plans import product_features, recommender_sql, user_features
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.inputs import timestamp_at

JOBS = {
    user_features.users_csv_roundtrip: recommender_sql.ALL_USERS,
    user_features.postal_area_share: recommender_sql.POSTAL_AREA_SHARES,
    user_features.user_features_prepare: recommender_sql.USER_FEATURES,
    user_features.new_user_features: recommender_sql.NEW_USER_FEATURES,
    user_features.visit_context_vectors: recommender_sql.VISIT_CONTEXTS,
    user_features.visit_feedback_publish: recommender_sql.VISIT_FEEDBACK,
}


def make_edge_case_users(count=300):
    """Generate users with CSV special characters in text fields, a constant age and some non-finite coordinates."""
    rng = random.Random(9)
    fragments = [
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "NULL",
        "\\N",
        "#",
        "é",
        "😀",
        "\0",
        "a",
        "\ufeff",
    ]

    def make_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=length)) for length in range(5)]]
        )

    return [
        (
            *(user_id, make_text(), make_text(), make_text(), rng.choice([None, 30])),
            *(
                rng.choice([None, "F", "M", "f", ""]),
                make_text(),
                rng.choice([None, "007", "7"]),
            ),
            *(
                rng.choice([None, "Ash", "ash "]),
                make_text(),
                rng.choice([None, "A", "B"]),
            ),
            rng.choice([None, math.nan, math.inf, rng.uniform(-90, 90)]),
            rng.choice([None, -math.inf, 1e-320, rng.uniform(-180, 180)]),
            rng.choice(
                [
                    None,
                    "Search",
                    "Search ",
                    "a.b`c",
                    "😀",
                    "\uffee",
                    "Podcast" if user_id > 200 else "Email",
                ]
            ),
            rng.choice(
                [
                    make_text(),
                    (
                        "2025-12-01T00:59:59+01:00"
                        if user_id <= 200
                        else "2025-12-01T00:00:00Z"
                    ),
                ]
            ),
        )
        for user_id in range(count)
    ]


def make_edge_case_visits(count=300):
    rng = random.Random(4)
    impression_pool = [
        None,
        *[
            {"product_id": p, "clicked": c}
            for p in (None, 1, 2, 999)
            for c in (None, False, False, True)
        ],
    ]
    visits = []
    for n in range(count):
        impressions = (
            rng.choices(impression_pool, k=n % 6) if rng.random() < 0.9 else None
        )
        visits.append(
            (
                n,
                rng.choice([None, 1, 1, 9999, n]),
                timestamp_at(n * 3600 - n % 2),
                impressions,
            )
        )
    return visits + visits[:20]


def read_csv_header(csv_dir):
    with next(Path(csv_dir).glob("part-*")).open(newline="") as file:
        return next(csv.reader(file))


def reference_embedding(word_counts):
    """Compute reference embeddings using dense TF-IDF and a full SVD."""
    vocabulary = sorted(set().union(*word_counts))
    counts = np.array(
        [
            [doc_counts.get(word, 0) for word in vocabulary]
            for doc_counts in word_counts
        ],
        dtype=float,
    )
    tfidf = counts * (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1)
    normalized = tfidf / np.maximum(
        np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300
    )
    left_vectors, singular_values, _ = np.linalg.svd(normalized, full_matrices=False)
    return (left_vectors * singular_values)[:, :10]


@pytest.mark.parametrize("job", JOBS)
def test_sample_matches_sql(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(JOBS[job], sample_dir))


@pytest.mark.parametrize("job", JOBS)
def test_edge_case_users_and_visits_match_sql(spark, inputs, job):
    inputs.add("shop_users", make_edge_case_users())
    inputs.add("shop_visits", make_edge_case_visits())
    assert_same_rows(job(spark, inputs.dir), run_sql(JOBS[job], inputs.dir))


def test_user_features_have_a_csv_column_per_category(spark, inputs, output_dir):
    inputs.add(
        "shop_users",
        [
            {"user_id": 1, "gender": "f"},
            {"user_id": 2, "gender": "F", "traffic_source": "a, b "},
        ],
    )
    features_df = user_features.user_features_prepare(spark, inputs.dir, output_dir)
    assert to_sorted_tuples(features_df) == [
        (1, None, None, None, [0, 1], [0]),
        (2, None, None, None, [1, 0], [1]),
    ]
    header = read_csv_header(f"{output_dir}/user_features")
    assert header == [
        "user_id",
        "age",
        "latitude",
        "longitude",
        "gender_F",
        "gender_f",
        "traffic_source_a, b ",
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_new_user_features_are_empty_without_existing_users(spark, inputs):
    inputs.add("shop_users", [{"user_id": 1, "age": 30, "gender": "F"}])
    assert to_sorted_tuples(user_features.new_user_features(spark, inputs.dir)) == [
        (1, None, None, None, [], [])
    ]


def test_product_features_match_hand_computed_values(spark, inputs, output_dir):
    products = [
        (1, "Süße Tarte", "warm, WARM", "Cake", 4.0, None),
        (2, "warm warm", "TARTE SÜSSE", "cake", math.nan, None),
        (3, None, None, None, 6.0, None),
        (189, "Espresso", None, "Drinks", 2.0, None),
    ]
    rows = to_sorted_tuples(
        product_features.product_features_prepare(
            spark, inputs.add("shop_products", products), output_dir
        )
    )
    assert [row[2] for row in rows] == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 1, 0]]
    assert [row[3:] for row in rows] == [(0, 0.5), (0, None), (0, 1), (1, 0)]
    expected = [[1] + [0] * 9, [1] + [0] * 9, [0] * 10, [0, 1] + [0] * 8]
    np.testing.assert_allclose([row[1] for row in rows], expected, atol=1e-9)
    header = read_csv_header(f"{output_dir}/product_features")
    assert header[1:] == [
        *[f"txt_{n}" for n in range(10)],
        "cat_Cake",
        "cat_Drinks",
        "cat_cake",
        "is_coffee",
        "price",
    ]


def test_product_embedding_matches_full_svd(spark, sample_dir):
    texts_df = spark.createDataFrame(
        run_sql(
            "SELECT product_id, concat_ws(' ', name, description) AS text FROM shop_products",
            sample_dir,
        )
    )
    expected = reference_embedding(
        [
            dict(zip(*row[1:]))
            for row in to_sorted_tuples(product_features.count_words(texts_df))
        ]
    )
    actual = np.array(
        [
            row[1]
            for row in to_sorted_tuples(
                product_features.product_features_prepare(spark, sample_dir)
            )
        ]
    )
    np.testing.assert_allclose(
        (actual**2).sum(axis=0), (expected**2).sum(axis=0), rtol=1e-3
    )


@pytest.mark.parametrize(
    "directions_kept", [48, 24], ids=["as shipped", "short memory"]
)
def test_text_embedding_matches_full_svd_and_embeds_new_texts(
    spark, inputs, output_dir, monkeypatch, directions_kept
):
    monkeypatch.setattr(product_features, "DIRECTIONS_KEPT", directions_kept)
    rng = random.Random(8)
    topics = [[f"w{topic}x{word}" for word in range(8)] for topic in range(14)]
    texts = [
        rng.choices(topics[n % (1 + n // 25)] + ["the", "of"], k=rng.randrange(1, 40))
        for n in range(350)
    ]
    texts += [[], ["the"] * 20_000 + ["w13x7"] * 9000]
    inputs.add(
        "documents", [(n, " ".join(words) or None) for n, words in enumerate(texts)]
    )

    actual = np.array(
        [
            embedding
            for _, embedding in to_sorted_tuples(
                product_features.text_embedding(spark, inputs.dir, output_dir)
            )
        ]
    )
    expected = reference_embedding([Counter(words) for words in texts])
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=0.02
    )
    np.testing.assert_allclose(
        actual.T @ actual, np.diag((expected**2).sum(axis=0)), rtol=1e-3, atol=1e-6
    )

    new_texts_df = spark.createDataFrame(
        [(0, ", ".join(texts[9][::-1]).upper()), (1, "unheard")], "n int, text string"
    )
    embedded_rows = to_sorted_tuples(
        product_features.embed(
            product_features.count_words(new_texts_df), f"{output_dir}/text_model"
        )
    )
    np.testing.assert_allclose(
        [embedding for _, embedding in embedded_rows],
        [actual[9], np.zeros(10)],
        atol=1e-12,
    )


def test_embeds_every_word_when_vocabulary_exceeds_id_space(spark, inputs, output_dir):
    words = [f"w{n}" for n in range(product_features.WORD_IDS + 10_000)]
    inputs.add("documents", [(n, " ".join(words[n::5])) for n in range(5)])
    norms = [
        np.linalg.norm(embedding)
        for _, embedding in to_sorted_tuples(
            product_features.text_embedding(spark, inputs.dir, output_dir)
        )
    ]
    assert norms == pytest.approx([1] * 5)

    single_words_df = product_features.count_words(
        spark.createDataFrame([(word,) for word in words], "text string")
    )
    assert all(
        any(embedding)
        for (embedding,) in product_features.embed(
            single_words_df, f"{output_dir}/text_model"
        ).collect()
    )


def test_fit_categories_supports_high_cardinality_by_default(spark):
    assert len(user_features.fit_categories(spark.range(12_000), "id")) == 12_000


def test_texts_without_words_embed_as_zero_vectors(spark, inputs):
    inputs.add("documents", [(1, None), (2, "?!")])
    assert to_sorted_tuples(product_features.text_embedding(spark, inputs.dir)) == [
        (1, [0] * 10),
        (2, [0] * 10),
    ]


def test_fit_categories_sorts_by_code_point_and_raises_above_limit(spark):
    values = ["b", "😀", "\uffee", "", "B", "b", None]
    df = spark.createDataFrame([(value,) for value in values], "source string")
    assert user_features.fit_categories(df, "source", max_categories=5) == [
        "",
        "B",
        "b",
        "\uffee",
        "😀",
    ]
    with pytest.raises(ValueError, match="source has more than 4 values"):
        user_features.fit_categories(df, "source", max_categories=4)
