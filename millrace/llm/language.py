"""Language identification using a byte-level bidirectional gated recurrent unit (GRU) network.

The network processes a window of UTF-8 bytes in both directions and outputs language probabilities at each position.
Each text is split into consecutive windows. All are scored, and the probabilities are averaged over letter positions.
The network is small, and is trained in NumPy by backpropagation through time on a bounded sample.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import split_batches_by_size
from millrace.sources.tables import ensure_checkpoint_dir

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 64
TRAINING_WINDOWS = 64
# Inference batch size, small enough for one time step's arrays to fit in the CPU cache.
PREDICTION_WINDOWS = 384
# This byte never occurs in UTF-8.
PADDING = 0xFF
IS_LETTER = np.array(
    [bytes([value]).isalpha() or 0x80 <= value < PADDING for value in range(256)],
    np.float32,
)


class Network(NamedTuple):
    """GRU weights. Gates are ordered update, reset, candidate; directions are ordered forward, backward."""

    inputs: np.ndarray  # gate, direction * 256 + byte, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, language, unit
    bias: np.ndarray  # language, 1


class LanguageModel(NamedTuple):
    """A network and its language labels, in output order. Without training data, it has no labels and no network."""

    languages: list[str]
    network: Network | None


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the documents, then predict the language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = fit_language_model(docs.filter(fold != 0))
    return identify_languages(docs, model).select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, using the full ``text`` as the only feature.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    Ties are broken by language sort order. All rows are preserved, including duplicates; empty input returns no rows.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        probs = np.concatenate(
            [
                compute_mean_probabilities(model.network, batch["text"].to_pylist())
                for batch in batches
            ]
        )
        columns = [
            pa.array(model.languages).take(probs.argmax(axis=1)),
            pa.array(probs.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    text_bytes = (
        F.when(F.col("text").rlike(LETTER), F.col("text")).otherwise("").cast("binary")
    )
    # Mark the UDF nondeterministic so a downstream filter on the prediction does not make Spark evaluate it twice.
    predictions = docs.withColumn(
        "lang_pred", predict_language.asNondeterministic()(text_bytes)
    )
    language = F.col("lang_pred.language")
    score = F.col("lang_pred.score")
    return predictions.withColumns(
        {
            "lang_pred": F.when(score > 0, language).otherwise(UNDETERMINED),
            "score": score,
        }
    )


def compute_mean_probabilities(network: Network, texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's language probabilities averaged over letter positions, or zeros if it has no letters."""
    window_counts = [math.ceil(len(text) / WINDOW_BYTES) for text in texts]
    padded = [
        text.lower().ljust(count * WINDOW_BYTES, bytes([PADDING]))
        for text, count in zip(texts, window_counts)
    ]
    windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)

    totals = np.zeros((len(texts), len(network.bias)))
    for start in range(0, len(windows), PREDICTION_WINDOWS):
        batch = np.ascontiguousarray(windows[start : start + PREDICTION_WINDOWS].T)
        probs = predict_position_probabilities(
            network, run_bidirectional_gru(network, batch)
        )
        window_sums = (probs * IS_LETTER[batch][:, None]).sum(axis=0)
        np.add.at(
            totals, text_indices[start : start + PREDICTION_WINDOWS], window_sums.T
        )
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def run_bidirectional_gru(
    network: Network, batch: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the GRU in both directions over a batch of bytes with shape (position, window).

    Returns hidden states with shape (step, direction, window, unit), starting with the all-zero initial state.
    If ``cache`` is given, each step's activations are appended to it for backpropagation.
    """
    input_ids = np.stack([batch, batch[::-1].astype(np.intp) + 256], axis=1)
    states = np.zeros(
        (len(batch) + 1, *input_ids.shape[1:], network.inputs.shape[-1]),
        network.inputs.dtype,
    )
    for step, step_ids in enumerate(input_ids):
        prev_state, state = states[step], states[step + 1]
        input_proj = network.inputs.take(step_ids, axis=1)
        hidden_proj = prev_state @ network.recurrent
        # Use in-place operations because this loop runs for every byte of the corpus.
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        apply_activation(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        apply_activation(candidate)
        np.subtract(prev_state, candidate, out=state)
        state *= gates[0]
        state += candidate
        if cache is not None:
            cache.append((*gates, candidate, hidden_proj[2]))
    return states


def apply_activation(values: np.ndarray) -> None:
    """Apply x / sqrt(1 + x**2) in place, as a cheaper approximation of tanh."""
    scale = np.square(values)
    scale += 1
    values /= np.sqrt(scale, out=scale)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    return np.maximum(1 - np.square(activations), 0) ** 1.5


def predict_position_probabilities(network: Network, states: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (position, language, window) from each position's forward and backward states."""
    logits = (
        network.outputs[0] @ states[1:, 0].mT
        + network.outputs[1] @ states[:0:-1, 1].mT
        + network.bias
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 1000,
    max_documents: int = 50_000,
    hidden_size: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on a sample of ``text`` and ``lang``, ignoring rows with a null label or no letters.

    Args:
        documents_per_language: Maximum number of documents per language, sampled by a hash of their id and text.
            Training windows are sampled from the full length of each text.
        max_documents: Maximum total sample size, split evenly across languages when the limit is reached.
        hidden_size: Hidden state size per direction. Increase it, and ``steps``, for more than a dozen languages.
    """
    ensure_checkpoint_dir(labelled_docs.sparkSession)
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER)
    )
    # Pre-filter to hashes low enough to be sampled, so common languages do not skew the shuffle by language.
    language_counts = (
        valid_docs.groupBy("lang").count().orderBy(F.desc("count")).limit(max_documents)
    )
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.coalesce(
        "count", F.lit(0)
    ) <= 2 * documents_per_language + 20
    sample = (
        valid_docs.select(
            "lang", "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
        )
        .join(F.broadcast(language_counts), "lang", "left")
        .filter(is_candidate)
        .select("lang", "draw", F.col("text").cast("binary"))
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("turn") <= documents_per_language)
        .checkpoint()
    )
    sample_keys = (
        sample.select("turn", "lang").orderBy("turn", "lang").limit(max_documents)
    )
    # Collect only as many windows to the driver as training needs, regardless of text length.
    windows_per_doc = math.ceil(steps * TRAINING_WINDOWS / max(sample_keys.count(), 1))
    offset_count = F.greatest(F.length("text") - WINDOW_BYTES + 1, F.lit(1))

    def sample_window(index: Column) -> Column:
        return F.substring(
            "text",
            F.pmod(F.xxhash64("draw", index), offset_count).cast("int") + 1,
            WINDOW_BYTES,
        )

    windows = sample.join(F.broadcast(sample_keys), ["turn", "lang"]).select(
        "lang",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.lit(windows_per_doc)), sample_window)
        ),
    )
    examples = sorted((language, bytes(text)) for language, text in windows.collect())
    if not examples:
        return LanguageModel([], None)
    label_ids = {language: index for index, language in enumerate(dict(examples))}
    labels = np.array([label_ids[language] for language, _ in examples])
    return LanguageModel(
        list(label_ids),
        train_network([text for _, text in examples], labels, hidden_size, steps, seed),
    )


def train_network(
    texts: Sequence[bytes], labels: np.ndarray, hidden_size: int, steps: int, seed: int
) -> Network:
    """Train a network on random windows of the texts using the Adam optimizer."""
    rng = np.random.default_rng(seed)
    lengths = np.array([len(text) for text in texts])
    corpus = np.frombuffer(b"".join(texts).lower(), np.uint8)
    text_offsets = np.cumsum(lengths) - lengths
    class_count = labels.max() + 1
    shapes = [
        (3, 2 * 256, hidden_size),
        (3, 2, hidden_size, hidden_size),
        (2, class_count, hidden_size),
        (class_count, 1),
    ]
    network = Network(
        *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
    )
    # Bias the update gate towards the previous state. Padding saturates the gate: no state change and no gradient.
    network.inputs[0] += 0.5
    network.inputs[0, [PADDING, 256 + PADDING]] = 1e9

    moments1 = [np.zeros_like(weights) for weights in network]
    moments2 = [np.zeros_like(weights) for weights in network]
    positions = np.arange(WINDOW_BYTES)[:, None]
    for step in range(1, steps + 1):
        indices = rng.integers(len(texts), size=TRAINING_WINDOWS)
        # Randomly truncate some windows to match the short texts seen at inference time.
        sizes = np.minimum(
            rng.integers(4, 3 * WINDOW_BYTES, len(indices)).clip(max=WINDOW_BYTES),
            lengths[indices],
        )
        starts = text_offsets[indices] + rng.integers(lengths[indices] - sizes + 1)
        batch = np.where(
            positions < sizes, corpus.take(starts + positions, mode="clip"), PADDING
        )

        grads = backpropagate(network, batch, labels[indices])
        clip_divisor = max(1.0, math.sqrt(sum(np.square(grad).sum() for grad in grads)))
        learning_rate = 0.03 * (1 - (step - 1) / steps)
        for weights, grad, moment1, moment2 in zip(network, grads, moments1, moments2):
            moment1 += 0.1 * (grad / clip_divisor - moment1)
            moment2 += 0.01 * (np.square(grad / clip_divisor) - moment2)
            weights -= (
                learning_rate
                * (moment1 / (1 - 0.9**step))
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
            )
    return network


def backpropagate(network: Network, batch: np.ndarray, labels: np.ndarray) -> Network:
    """Compute the gradients of the mean cross-entropy loss over all non-padding positions."""
    cache = []
    states = run_bidirectional_gru(network, batch, cache)
    logit_grads = predict_position_probabilities(network, states)
    logit_grads[:, labels, np.arange(len(labels))] -= 1
    logit_grads *= (batch != PADDING)[:, None] / np.count_nonzero(batch != PADDING)
    logit_grads_by_step = np.stack([logit_grads, logit_grads[::-1]], axis=1)
    state_grads = logit_grads_by_step.mT @ network.outputs

    input_proj_grads = np.empty((3, *state_grads.shape), states.dtype)
    recurrent_grad = np.zeros_like(network.recurrent)
    next_step_grad = 0
    for step in reversed(range(len(batch))):
        update, reset, candidate, hidden_proj = cache[step]
        state_grad = state_grads[step] + next_step_grad
        candidate_grad = state_grad * (1 - update) * _activation_derivative(candidate)
        update_grad = (
            state_grad
            * (states[step] - candidate)
            * _activation_derivative(2 * update - 1)
            / 2
        )
        reset_grad = (
            candidate_grad * hidden_proj * _activation_derivative(2 * reset - 1) / 2
        )
        gate_grads = np.stack([update_grad, reset_grad, candidate_grad])
        input_proj_grads[:, step] = gate_grads
        gate_grads[2] *= reset
        recurrent_grad += states[step].mT @ gate_grads
        next_step_grad = state_grad * update + (gate_grads @ network.recurrent.mT).sum(
            axis=0
        )

    _, vocab_size, hidden_size = network.inputs.shape
    input_ids = np.stack([batch, batch[::-1].astype(np.intp) + 256], axis=1)
    flat_ids = (input_ids[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    input_grad = np.stack(
        [
            np.bincount(flat_ids, grad.ravel(), vocab_size * hidden_size)
            for grad in input_proj_grads
        ]
    )
    return Network(
        input_grad.reshape(network.inputs.shape),
        recurrent_grad,
        (logit_grads_by_step @ states[1:]).sum(axis=0),
        logit_grads.sum(axis=(0, 2))[:, None],
    )
