"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for ordinary (non-toxic) text.

A text is scored by its per-word log-likelihood ratio. Two independently trained models would differ mostly by
sampling noise: in their rare words, and in their mix of languages and topics. The models therefore pool their counts,
and use per-class counts only for n-grams that are significantly more frequent in toxic text.

All counts are continuation counts: the number of distinct contexts in which an n-gram occurs. Duplicate documents and
repeated lines therefore add no extra weight.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import split_batches_by_size, hash_words
from millrace.sources.tables import ensure_checkpoint_dir

DISCOUNT = 0.75
# For n-grams seen in fewer contexts, both classes back off to the lower-order model.
MIN_CONTEXTS = 3
# Per-class counts require a test statistic of at least MIN_TEST_STATISTIC nats that the rate in toxic text exceeds
# MIN_RATE_RATIO times the rate in ordinary text.
MIN_TEST_STATISTIC = 4.0
MIN_RATE_RATIO = 3.0
PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
TEXT_START = 0
CALIBRATION_FOLDS = 3


class ClassModels(NamedTuple):
    """Per-class bigram models. Each table's last axis is (ordinary, toxic); its last row covers all rare n-grams."""

    words: np.ndarray  # sorted hashes
    word_probabilities: np.ndarray
    backoff_weights: np.ndarray
    bigrams: (
        np.ndarray
    )  # sorted keys: first word's index * number of word rows + second word's index
    bigram_probabilities: np.ndarray


class ToxicityModel(NamedTuple):
    """Per-class models, and the logistic calibration that maps their per-word log-likelihood ratio to a probability."""

    classes: ClassModels
    slope: float
    intercept: float


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels, then score every document and flag scores of at least 0.7."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = fit_toxicity_model(docs, labels.filter(fold != 1))
    return score_toxicity(docs, model).select(
        "doc_id",
        fold.eqNullSafe(1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``log_ratio`` and ``score``, the probability that ``text`` as a whole is toxic.

    Text that is null or has no words gets a null ratio and a score of 0. All rows are preserved, including duplicates,
    and empty input produces empty output.
    """
    log_odds = F.col("log_ratio") * model.slope + model.intercept
    return with_log_ratio(docs, model.classes).withColumn(
        "score", F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    )


def with_log_ratio(docs: DataFrame, class_models: ClassModels) -> DataFrame:
    """Add ``log_ratio``: each text's per-word log-likelihood ratio of the toxic model to the ordinary model."""
    broadcast_models = docs.sparkSession.sparkContext.broadcast(tuple(class_models))

    @F.arrow_udf("double")
    def log_ratio(texts: pa.Array) -> pa.Array:
        models = ClassModels(*broadcast_models.value)
        ratios = []
        for batch in split_batches_by_size([pa.record_batch({"text": texts})]):
            words, offsets = hash_normalized_words(batch["text"].to_pylist())
            indices = lookup_indices(models.words, words)
            start_index = lookup_indices(models.words, np.array([TEXT_START]))[0]
            p_ordinary, p_toxic = word_probabilities(
                models, _lag_within_texts(indices, offsets, start_index), indices
            ).T
            lengths = np.diff(offsets)
            totals = np.bincount(
                np.repeat(np.arange(len(lengths)), lengths),
                np.log(p_toxic / p_ordinary),
                len(lengths),
            )
            ratios.append(pa.array(totals / np.maximum(lengths, 1), mask=lengths == 0))
        return pa.concat_arrays(ratios)

    # Mark the UDF nondeterministic, or a downstream filter on the score makes Spark evaluate it twice.
    return docs.withColumn(
        "log_ratio",
        log_ratio.asNondeterministic()(F.coalesce("text", F.lit("")).cast("binary")),
    )


def word_probabilities(
    models: ClassModels, previous_indices: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return the interpolated probability of each word given the previous word, for each class."""
    bigram_indices = lookup_indices(
        models.bigrams, previous_indices * len(models.word_probabilities) + indices
    )
    backoff = models.backoff_weights.take(
        previous_indices, axis=0
    ) * models.word_probabilities.take(indices, axis=0)
    return models.bigram_probabilities.take(bigram_indices, axis=0) + backoff


def hash_normalized_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and strip punctuation, then return the word hashes and each text's offset in them."""
    normalized = [
        text.decode(errors="replace").lower().encode().translate(PUNCTUATION_TO_SPACE)
        for text in texts
    ]
    words, offsets = hash_words(normalized)
    return words.view(np.int64), offsets


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or ``len(keys)`` if the value is missing."""
    indices = np.searchsorted(keys, values)
    return np.where(np.append(keys, 0)[indices] == values, indices, len(keys))


def _lag_within_texts(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.concatenate([[fill_value], values])
    shifted[offsets] = fill_value
    return shifted[:-1]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, documents_per_class: int = 3000
) -> ToxicityModel:
    """Fit both models to the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels, and labels for null or unknown ids, are ignored. A document with both labels is treated as toxic. If a
    class has no documents, the models are identical and every text with words gets the smoothed base rate.

    Args:
        documents_per_class: Maximum training sample size per class, sampled by a hash of the id. This also bounds the
            size of the broadcast models, which hold at most one entry per three words in the sample.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .checkpoint()
    )
    is_toxic = F.col("toxic")
    ordinary_ids, toxic_ids = (
        valid_labels.filter(class_filter)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(documents_per_class)
        for class_filter in (~is_toxic, is_toxic)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(ordinary_ids.unionByName(toxic_ids)), "doc_id")
        .select("toxic", F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
        .checkpoint()
    )

    # The models fit their training texts better than unseen ones, so calibrate on out-of-fold ratios: each fold is
    # scored by models trained on the other folds.
    fold = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS))
    ratios = reduce(
        DataFrame.unionByName,
        [
            with_log_ratio(
                sample.filter(fold == held_out),
                fit_class_models(sample.filter(fold != held_out)),
            )
            for held_out in range(CALIBRATION_FOLDS)
        ],
    )
    ratios = ratios.select("log_ratio", "toxic").dropna()
    models = fit_class_models(sample)
    ratios = (
        ratios.orderBy(F.xxhash64("log_ratio"), "toxic")
        .limit(2 * documents_per_class)
        .toArrow()
    )
    class_sizes = np.array(
        valid_labels.agg(F.count_if(~is_toxic), F.count_if(is_toxic)).first()
    )
    return ToxicityModel(
        models,
        *fit_platt_scaling(
            ratios["log_ratio"].to_numpy(), ratios["toxic"].to_numpy(), class_sizes
        ),
    )


def fit_class_models(sample: DataFrame) -> ClassModels:
    """Fit both bigram models to a sample with ``text`` and boolean ``toxic`` columns."""
    words, bigrams = count_continuations(sample)
    is_frequent = F.col("ordinary") + F.col("toxic") >= MIN_CONTEXTS
    totals = np.array(
        [total or 0 for total in words.agg(F.sum("ordinary"), F.sum("toxic")).first()]
    )
    return estimate_models(
        words.filter(is_frequent).toArrow(),
        bigrams.filter(is_frequent).toArrow(),
        totals,
    )


def count_continuations(sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count the distinct preceding words of each word and each bigram, per class.

    A word's ``followed`` column sums the counts of the bigrams that start with it, across both classes.
    """

    def extract_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words, offsets = hash_normalized_words(batch["text"].to_pylist())
            previous = _lag_within_texts(words, offsets, TEXT_START)
            is_toxic = np.repeat(
                batch["toxic"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            context = _lag_within_texts(previous, offsets, TEXT_START)
            yield pa.record_batch(
                {
                    "toxic": is_toxic,
                    "context": context,
                    "previous": previous,
                    "word": words,
                }
            )

    bigrams = (
        sample.select("toxic", F.col("text").cast("binary"))
        .mapInArrow(
            extract_trigrams, "toxic boolean, context long, previous long, word long"
        )
        .distinct()
        .groupBy("previous", "word")
        .agg(
            F.count_if(~F.col("toxic")).alias("ordinary"),
            F.count_if("toxic").alias("toxic"),
        )
        .checkpoint()
    )
    prefix_counts = bigrams.select(
        F.col("previous").alias("word"),
        (F.col("ordinary") + F.col("toxic")).alias("both"),
    )
    words = (
        bigrams.unionByName(prefix_counts, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.count_if(F.col("ordinary") > 0).alias("ordinary"),
            F.count_if(F.col("toxic") > 0).alias("toxic"),
            F.coalesce(F.sum("both"), F.lit(0)).alias("followed"),
        )
        .checkpoint()
    )
    return words, bigrams


def estimate_models(
    words: pa.Table, bigrams: pa.Table, class_totals: np.ndarray
) -> ClassModels:
    """Discount and interpolate the counts of frequent words and bigrams. ``class_totals`` includes rare words."""
    class_priors = (class_totals + 1) / (class_totals.sum() + 2)
    words = words.sort_by("word")
    hashes = words["word"].to_numpy()
    vocab_size = words.num_rows + 1
    word_counts = np.column_stack(
        [words["ordinary"].to_numpy(), words["toxic"].to_numpy()]
    )
    is_significant_word = np.append(is_significant(word_counts, class_priors), False)
    word_counts = np.vstack([word_counts, class_totals - word_counts.sum(axis=0)])

    def pool_insignificant_counts(
        counts: np.ndarray, significant: np.ndarray
    ) -> np.ndarray:
        return np.where(
            significant[:, None],
            counts / class_priors,
            counts.sum(axis=1, keepdims=True),
        )

    counts = pool_insignificant_counts(word_counts, is_significant_word)
    discounted = np.maximum(counts - DISCOUNT, 0) / np.maximum(counts.sum(axis=0), 1)
    unigram_probs = discounted + (1 - discounted.sum(axis=0)) / vocab_size

    first = lookup_indices(hashes, bigrams["previous"].to_numpy())
    second = lookup_indices(hashes, bigrams["word"].to_numpy())
    order = np.lexsort((second, first))
    order = order[np.maximum(first, second)[order] < len(hashes)]
    first, second = first[order], second[order]
    bigram_counts = np.column_stack(
        [bigrams["ordinary"].to_numpy(), bigrams["toxic"].to_numpy()]
    )[order]
    counts = pool_insignificant_counts(
        bigram_counts,
        is_significant_word[second] | is_significant(bigram_counts, class_priors),
    )

    # Rare bigrams have no entry. Their counts go to the backoff weights of both classes.
    totals = np.tile(np.append(words["followed"].to_numpy(), 0.0)[:, None], 2)
    np.add.at(totals, first, counts - bigram_counts.sum(axis=1, keepdims=True))
    bigram_probs = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals[first], 1)
    backoff_weights = np.ones((vocab_size, 2))
    np.subtract.at(backoff_weights, first, bigram_probs)
    return ClassModels(
        hashes,
        unigram_probs,
        backoff_weights,
        first * vocab_size + second,
        np.vstack([bigram_probs, [0, 0]]),
    )


def is_significant(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Run a one-sided binomial likelihood-ratio test on each n-gram's ordinary and toxic counts."""
    null_weights = class_priors * [1, MIN_RATE_RATIO]
    expected = counts.sum(axis=1, keepdims=True) * null_weights / null_weights.sum()
    test_statistic = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    return (counts[:, 1] > expected[:, 1]) & (test_statistic >= MIN_TEST_STATISTIC)


def fit_platt_scaling(
    ratios: np.ndarray, is_toxic: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to the sample, then adjust the intercept from the sample's base rate to that of all labels."""
    sample_sizes = np.bincount(is_toxic.astype(int), minlength=2)
    slope = 0.0
    intercept = np.log((sample_sizes[1] + 1) / (sample_sizes[0] + 1))
    if sample_sizes.all() and ratios.std() > 0:
        targets = np.where(
            is_toxic, 1 - 1 / (sample_sizes[1] + 2), 1 / (sample_sizes[0] + 2)
        )
        features = np.column_stack([ratios / ratios.std(), np.ones(len(ratios))])
        weights = np.zeros(2)
        for _ in range(100):
            predictions = 0.5 + 0.5 * np.tanh(features @ weights / 2)
            hessian = (
                features.T * predictions * (1 - predictions)
            ) @ features + 1e-3 * np.eye(2)
            weights -= np.linalg.solve(hessian, features.T @ (predictions - targets))
        slope = weights[0] / ratios.std()
        intercept = weights[1]
    sampling_rates = (sample_sizes + 1) / (class_sizes + 1)
    return float(slope), float(
        intercept + np.log(sampling_rates[0] / sampling_rates[1])
    )
