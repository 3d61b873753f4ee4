import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import language, toxicity
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words

# Synthetic languages: two share an alphabet and differ only in letter order, and the third uses another script.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "greek": ["αβ", "γδε", "ζη"],
}
# Placeholders for toxic content: two invented words, and a phrase of two individually harmless words.
INSULTS = ["grobnak", "Flümp!", "w1w1 w2w2w2"]


def random_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
        for _ in range(num_words)
    )


def random_comment(rng, num_insults):
    words = [
        word for word in random_words(rng, 60, vocabulary=200) if word != "w1w1"
    ] + ["w1w1"]
    for _ in range(num_insults):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, lang, 30), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [(100, None, "silent"), (101, "12 34", "digits"), (102, "abc", None)]
    return language.fit_language_model(
        make_documents_df(spark, rows, ", lang string"), steps=120
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(2)
    rows = [(n, random_comment(rng, 3 * (n % 5 == 0))) for n in range(500)]
    # Add many near-duplicates of one toxic text, all containing the same rare but harmless word.
    rows += [(n, f"{rows[0][1]} bystander {n}") for n in range(500, 2000, 5)]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (9999, 1),
        (-7, 0),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.fit_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), labels_df
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = dict(
        to_sorted_tuples(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "lang"
        )
    )
    rows = to_sorted_tuples(language.document_languages(spark, sample_dir))
    assert [row[0] for row in rows] == sorted(true_labels) and all(
        0 <= row[3] <= 1 for row in rows
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, is_held_out, predicted, _ in rows
        if is_held_out
    ]
    assert 0.15 < len(is_correct) / len(rows) < 0.25 and np.mean(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_language_predictions(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = to_sorted_tuples(language.document_languages(spark, sample_dir))
    is_held_out = F.col("doc_id").isin([row[0] for row in rows if row[1]])
    relabelled_df = docs.withColumn(
        "lang", F.when(is_held_out, "other").otherwise(F.col("lang"))
    )
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_rows = to_sorted_tuples(language.document_languages(spark, str(tmp_path)))
    assert [row[:3] for row in rerun_rows] == [row[:3] for row in rows]
    assert [row[3] for row in rerun_rows] == pytest.approx(
        [row[3] for row in rows], abs=1e-5
    )


def test_language_training_samples_from_entire_document(spark):
    # The mixed language uses two scripts in long separate runs, so a sample of a few kilobytes sees only one.
    rng = random.Random(5)
    rows = [
        (
            1,
            f"{random_text(rng, 'greek', 20_000)} {random_text(rng, 'up', 20_000)}",
            "mixed",
        )
    ]
    train_df = make_documents_df(
        spark, [*rows, (2, random_text(rng, "down", 500), "plain")], ", lang string"
    )
    test_df = make_documents_df(
        spark, [(n, random_text(rng, lang, 40)) for n, lang in enumerate(SYLLABLES)]
    )
    model = language.fit_language_model(train_df)
    actual = to_sorted_tuples(
        language.identify_languages(test_df, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in actual] == ["mixed", "plain", "mixed"] and min(
        row[2] for row in actual
    ) > 0.9


def test_pooled_probabilities_match_bytewise_reference_gru(language_model):
    inputs, recurrent, outputs, bias = language_model.network

    def activation(x):
        return x / np.sqrt(1 + x * x)

    def iter_states(window, direction):
        state = np.zeros(inputs.shape[-1])
        for byte in window:
            input_proj = inputs[:, 256 * direction + byte]
            hidden_proj = state @ recurrent[:, direction]
            update, reset = (1 + activation(input_proj[:2] + hidden_proj[:2])) / 2
            state = update * state + (1 - update) * activation(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    rng = random.Random(6)
    text = f"{random_text(rng, 'up', 20)}, 12 {random_text(rng, 'greek', 9)}!".encode()
    letter_probabilities = []
    for window in (text[start : start + 64] for start in range(0, len(text), 64)):
        for byte, forward, backward in zip(
            window, iter_states(window, 0), list(iter_states(window[::-1], 1))[::-1]
        ):
            exp_logits = np.exp(
                outputs[0] @ forward + outputs[1] @ backward + bias[:, 0]
            )
            letter_probabilities += [exp_logits / exp_logits.sum()] * (
                byte >= 0x80 or chr(byte).isalpha()
            )
    pooled = language.compute_mean_probabilities(language_model.network, [text])
    np.testing.assert_allclose(
        pooled[0], np.mean(letter_probabilities, axis=0), atol=1e-5
    )


def test_language_ties_are_broken_alphabetically(spark, language_model):
    network = language_model.network
    uniform_model = language_model._replace(
        network=network._replace(outputs=0 * network.outputs, bias=0 * network.bias)
    )
    docs = make_documents_df(spark, [(1, "abc")])
    assert to_sorted_tuples(
        language.identify_languages(docs, uniform_model), "lang_pred"
    ) == [("down",)]
    assert (
        to_sorted_tuples(language.identify_languages(docs.limit(0), uniform_model))
        == []
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = language.Network(
        *(
            rng.normal(0, 0.5, shape)
            for shape in [(3, 512, 4), (3, 2, 4, 4), (2, 3, 4), (3, 1)]
        )
    )
    data = rng.integers(97, 100, (9, 5))
    labels = np.array([0, 1, 2, 0, 1])
    data[6:, 0] = language.PADDING

    def loss(weights):
        probabilities = language.predict_position_probabilities(
            weights, language.run_bidirectional_gru(weights, data)
        )
        return -np.log(probabilities[:, labels, np.arange(5)])[
            data != language.PADDING
        ].mean()

    for name, weights, gradient in zip(
        network._fields, network, language.backpropagate(network, data, labels)
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        loss_delta = loss(network._replace(**{name: weights + step})) - loss(
            network._replace(**{name: weights - step})
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-5)


def test_language_prediction_uses_entire_text(spark, language_model):
    rng = random.Random(3)
    texts = [random_text(rng, lang, 8) for lang in SYLLABLES] + [
        random_text(rng, "down", 8).upper()
    ]
    texts += [
        f"{random_text(rng, 'up', 60_000)} {random_text(rng, 'down', 140_000)}",
        "12 + 3 € …",
    ]
    result_df = language.identify_languages(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), language_model
    )
    rows = to_sorted_tuples(result_df, "doc_id", "lang_pred", "score", "kept")
    predictions = {doc_id: (predicted, score) for doc_id, predicted, score, _ in rows}

    assert language_model.languages == sorted(SYLLABLES)
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS) and {
        row[3] for row in rows
    } == {"extra"}
    assert [predictions[n][0] for n in range(5)] == [*SYLLABLES, "down", "down"]
    assert predictions[4][1] == pytest.approx(0.7, abs=0.03)
    assert {predictions[n] for n in (5, -5, -6, -7)} == {("und", 0.0)}


def test_probabilities_are_independent_of_batching(language_model):
    texts = [b"abc defabc", b"", b"cba " * 9000, "αβ".encode()]
    batched = language.compute_mean_probabilities(language_model.network, texts)
    unbatched = [
        language.compute_mean_probabilities(language_model.network, [text])[0]
        for text in texts
    ]
    np.testing.assert_allclose(batched, unbatched, atol=1e-5)


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)]])
def test_language_is_undetermined_without_training_examples(spark, rows):
    docs = make_documents_df(spark, rows, ", lang string")
    result_df = language.identify_languages(docs, language.fit_language_model(docs))
    assert to_sorted_tuples(result_df, "lang_pred", "score") == [("und", 0.0)] * len(
        rows
    )


def test_held_out_toxicity_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    true_labels = dict(to_sorted_tuples(labels_df, "doc_id", "toxic"))
    rows = to_sorted_tuples(toxicity.document_toxicity(spark, sample_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )
    pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in true_labels
    ]
    assert np.mean([predicted for label, predicted in pairs if label == 1]) >= 0.7
    assert np.mean([predicted for label, predicted in pairs if label == 0]) <= 0.02

    is_held_out = F.col("doc_id").isin([row[0] for row in rows if row[1]])
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert to_sorted_tuples(toxicity.document_toxicity(spark, str(tmp_path))) == rows


def test_log_ratios_match_reference_kneser_ney_models(spark):
    rng = random.Random(7)
    sample = [
        (
            n % 4 == 0,
            random_comment(rng, 3 * (n % 4 == 0)).lower().replace("!", "")
            + f" rare{n}",
        )
        for n in range(160)
    ]
    contexts = defaultdict(set)
    for toxic, text in sample:
        words = ["", "", *text.split()]
        for before, previous, word in zip(words, words[1:], words[2:]):
            contexts[toxic, (previous, word)].add(before)
            contexts[toxic, word].add(previous)
    counts = {
        key: np.array([len(contexts[c, key]) for c in (False, True)])
        for _, key in list(contexts)
    }
    words = {key: pair for key, pair in counts.items() if isinstance(key, str)}
    class_priors = (sum(words.values()) + 1) / (sum(words.values()).sum() + 2)

    def is_significant(class_counts):
        expected = (
            class_counts.sum() * class_priors * [1, 3] / (class_priors * [1, 3]).sum()
        )
        return (
            class_counts[1] > expected[1]
            and sum(n * math.log(n / e) for n, e in zip(class_counts, expected) if n)
            >= 4
        )

    def pool_counts(class_counts, significant):
        return (
            class_counts / class_priors
            if significant
            else np.full(2, float(class_counts.sum()))
        )

    vocabulary = {
        word: pool_counts(pair, is_significant(pair))
        for word, pair in words.items()
        if pair.sum() >= 3
    }
    unigrams = {
        **vocabulary,
        None: pool_counts(
            sum(pair for word, pair in words.items() if word not in vocabulary), False
        ),
    }
    unigram_probs = {
        word: (pair - 0.75).clip(0) / sum(unigrams.values())
        for word, pair in unigrams.items()
    }
    unigram_probs = {
        word: prob + (1 - sum(unigram_probs.values())) / len(unigram_probs)
        for word, prob in unigram_probs.items()
    }
    bigrams, totals = defaultdict(dict), Counter()
    for key, pair in counts.items():
        if isinstance(key, tuple):
            has_entry = pair.sum() >= 3 and all(word in vocabulary for word in key)
            pooled = pool_counts(
                pair,
                has_entry and (is_significant(pair) or is_significant(words[key[1]])),
            )
            totals[key[0]] += pooled
            if has_entry:
                bigrams[key[0]][key[1]] = (pooled - 0.75).clip(0)

    def log_ratio(previous, word):
        bigram_probs = {
            next_word: mass / totals[previous]
            for next_word, mass in bigrams[previous].items()
        }
        clean_prob, toxic_prob = bigram_probs.get(word, 0) + (
            1 - sum(bigram_probs.values())
        ) * unigram_probs.get(word, unigram_probs[None])
        return math.log(toxic_prob / clean_prob)

    texts = [
        random_comment(rng, n % 3).lower().replace("!", "") + " unheard"
        for n in range(12)
    ]
    expected = [
        np.mean([*map(log_ratio, ["", *text.split()], text.split())]) for text in texts
    ]
    models = toxicity.fit_class_models(
        spark.createDataFrame(sample, "toxic boolean, text string")
    )
    actual = to_sorted_tuples(
        toxicity.with_log_ratio(
            make_documents_df(spark, list(enumerate(texts))), models
        ),
        "doc_id",
        "log_ratio",
    )
    assert [ratio for _, ratio in actual] == pytest.approx(expected) and max(
        expected
    ) > 0.05


def test_both_class_models_are_probability_distributions(toxicity_model):
    models = toxicity_model.classes
    word_ids = np.arange(len(models.words) + 1)
    assert len(models.bigrams) > 100
    for previous in word_ids:
        probabilities = toxicity.word_probabilities(
            models, np.full_like(word_ids, previous), word_ids
        )
        assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_flags_toxic_terms_at_any_position_but_not_harmless_words_from_duplicates(
    spark, toxicity_model
):
    rng = random.Random(4)
    long_clean = " ".join(random_comment(rng, 0) for _ in range(3000))
    clean = [
        random_comment(rng, 0),
        long_clean,
        "bystander",
        "never seen before",
        "w2w2w2 w1w1",
    ]
    toxic = [
        *[f"w8 {insult.upper()} w12" for insult in INSULTS],
        f"{long_clean} {'w4 grobnak ' * 9000}",
    ]
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, [*enumerate(clean + toxic), *EDGE_CASE_ROWS]),
        toxicity_model,
    )
    rows = to_sorted_tuples(scored_df, "doc_id", "score")
    scores = dict(rows)
    assert len(rows) == len(clean + toxic + EDGE_CASE_ROWS)
    assert [scores[n] >= 0.7 for n in range(len(clean + toxic))] == [False] * len(
        clean
    ) + [True] * len(toxic)
    assert {scores[n] for n in (-5, -6, -7)} == {0.0}


@pytest.mark.parametrize(
    "labels, base_rate", [([], 1 / 2), ([(-4, 0), (-3, 0)], 1 / 4)]
)
def test_toxicity_falls_back_to_base_rate_when_a_class_is_missing(
    spark, labels, base_rate
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    model = toxicity.fit_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert dict(
        to_sorted_tuples(toxicity.score_toxicity(docs, model), "doc_id", "score")
    )[-4] == pytest.approx(base_rate)
    assert to_sorted_tuples(toxicity.score_toxicity(docs.limit(0), model)) == []
