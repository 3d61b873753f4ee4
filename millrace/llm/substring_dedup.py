"""Exact substring deduplication: remove long passages found in an earlier document, using word-level suffix automata.

Text that other documents may duplicate is partitioned into reference shards, and a suffix automaton is built for each
shard. Documents are streamed through the automata to find the longest match ending at each word. Maximal spans of
matches that reach the length threshold are removed.

Matching every document against every shard would be quadratic in the corpus size, so two steps prune the candidates
first. A shared window has the same anchor, the minimum hash of its half-length n-grams, in all documents, so text
without a shared anchor is skipped. Fingerprints of the remaining windows then determine which shards a passage is
matched against. The automata compare the actual words, so a hash collision never causes text to be removed.
"""

import math
import pickle
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import (
    split_batches_by_size,
    checkpoint_and_free_shuffles,
    concat_ranges,
    hash_words,
    flag_run_starts,
    reduce_sliding_windows,
)
from millrace.sources.tables import ensure_checkpoint_dir

WINDOWS_PER_PASSAGE = 1024
PASSAGES_PER_BLOCK = 4096
# An automaton needs at most two 20-byte states and three 8-byte edges per word, excluding the words themselves.
AUTOMATON_BYTES_PER_WORD = 64
MAX_BROADCAST_SHARDS = 1024
SPANS = "doc_id long, text_hash long, start long, end long"

TRIMMED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )) AS content
    FROM words
), judged AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def trimmed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word run found in an earlier document; return word counts and a hash of each remaining text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # The pattern matches any run of whitespace except a single space.
    single_spaced = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    trimmed = remove_repeated_spans(docs, window=50)
    return trimmed.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    shard_words: int = 100_000,
    max_broadcast_bytes: int = 2**26,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected in the original
    input, not in the trimmed text. Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed``, and the removed ``spans`` as ``[start, end)`` word indices. A word is removed together with its
    trailing whitespace.

    A null text is treated as empty. Rows with a null id are not compared with any other row, and rows that share an id
    are not compared with each other. Other columns are ignored. Empty input returns an empty DataFrame.

    Args:
        shard_words: Approximate number of reference words per automaton.
        max_broadcast_bytes: Total size limit for broadcasting the automata needed by the most passages. Every other
            shard is shuffled only to the tasks that match against it. Does not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    passages = checkpoint_and_free_shuffles(
        extract_candidate_passages(texts.filter(F.col("doc_id").isNotNull()), window)
    )
    routes = checkpoint_and_free_shuffles(route_passages(passages, window))
    spans = checkpoint_and_free_shuffles(
        match_passages(passages, routes, window, shard_words, max_broadcast_bytes)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )

    def trim_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            results = map(
                _remove_spans, batch["text"].to_pylist(), batch["spans"].to_pylist()
            )
            trimmed_texts, n_words, n_removed, merged_spans = zip(*results)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(trimmed_texts, pa.binary()),
                    "n_words": pa.array(n_words),
                    "n_removed": pa.array(n_removed),
                    "spans": pa.array(merged_spans, batch["spans"].type),
                }
            )

    schema = "doc_id long, text binary, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
    trimmed = texts.join(spans, ["doc_id", "text_hash"], "left").mapInArrow(
        trim_batches, schema
    )
    return trimmed.withColumn("text", F.col("text").cast("string"))


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[bytes, int, int, list[dict]]:
    """Return the text with ``spans`` removed, its original and removed word counts, and the merged spans."""
    if not spans:
        return text, len(text.split()), 0, []
    words = re.findall(rb"\S+\s*", text)
    is_removed = np.zeros(len(words), bool)
    for span in spans:
        is_removed[span["start"] : span["end"]] = True
    trimmed = text[: len(text) - len(text.lstrip())] + b"".join(
        compress(words, (~is_removed).tolist())
    )
    return (
        trimmed,
        len(words),
        int(is_removed.sum()),
        [{"start": start, "end": end} for start, end in _find_true_runs(is_removed)],
    )


def extract_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Extract the spans of text whose windows share an anchor with another document.

    Long spans are split into passages that overlap, so that every window is fully contained in one of them.
    """
    anchor_words = math.ceil(window / 2)

    def find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, 2**22):
            word_hashes, offsets = hash_words(batch["text"].to_pylist())
            window_starts, rows = _find_window_starts(offsets, window)
            min_hashes = reduce_sliding_windows(
                reduce_sliding_windows(word_hashes, anchor_words),
                window - anchor_words + 1,
                np.minimum,
            )[window_starts].view(np.int64)
            run_starts = np.flatnonzero(flag_run_starts(min_hashes, rows))
            anchors = min_hashes[run_starts]
            doc_ids = batch["doc_id"].to_numpy()[rows[run_starts]]
            starts = window_starts[run_starts] - offsets[rows[run_starts]]
            # Resolve anchors shared within the batch map-side; only the earliest document keeps the anchor as its key.
            # This limits skew: a common anchor shuffles one row per batch to its task, instead of one per document.
            first_indices = _find_first_occurrences(anchors, doc_ids)
            is_duplicate = doc_ids > doc_ids[first_indices]
            yield pa.record_batch(
                {
                    "key": np.where(is_duplicate, doc_ids, anchors),
                    "doc_id": doc_ids,
                    "start": starts,
                    "end": starts + np.diff(run_starts, append=len(window_starts)),
                    "is_shared": np.isin(first_indices, first_indices[is_duplicate]),
                }
            )

    def split_into_passages(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            passages = []
            for row in batch.to_pylist():
                words = row["text"].split()
                is_shared = np.zeros(max(len(words) - window + 1, 0), bool)
                for start, end in row["stretches"]:
                    is_shared[start:end] = True
                for start, end in _find_true_runs(is_shared):
                    for first_word in range(start, end, WINDOWS_PER_PASSAGE):
                        chunk = words[
                            first_word : min(first_word + WINDOWS_PER_PASSAGE, end)
                            + window
                            - 1
                        ]
                        passages.append(
                            (
                                row["doc_id"],
                                row["text_hash"],
                                first_word,
                                len(chunk),
                                b" ".join(chunk),
                            )
                        )
            if passages:
                yield pa.record_batch(
                    list(zip(*passages)),
                    ["doc_id", "text_hash", "first_word", "n_words", "text"],
                )

    key_window = Window.partitionBy("key")
    candidate_spans = (
        texts.select("doc_id", "text")
        .mapInArrow(
            find_anchors,
            "key long, doc_id long, start long, end long, is_shared boolean",
        )
        .withColumn(
            "has_others",
            F.min("doc_id").over(key_window) < F.max("doc_id").over(key_window),
        )
        .filter(F.col("is_shared") | F.col("has_others"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.array("start", "end")).alias("stretches"))
    )
    return (
        texts.join(candidate_spans, "doc_id")
        .mapInArrow(
            split_into_passages,
            "doc_id long, text_hash long, first_word long, n_words long, text binary",
        )
        .withColumn("passage_id", F.monotonically_increasing_id())
    )


def route_passages(passages: DataFrame, window: int) -> DataFrame:
    """Map each ``passage_id`` to reference passages from earlier documents that cover all its duplicate windows."""

    def fingerprint_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, 2**22):
            word_hashes, offsets = hash_words(batch["text"].to_pylist())
            window_starts, rows = _find_window_starts(offsets, window)
            fingerprints = reduce_sliding_windows(word_hashes, window)[
                window_starts
            ].view(np.int64)
            doc_ids = batch["doc_id"].to_numpy()[rows]
            passage_ids = batch["passage_id"].to_numpy()[rows]
            # Any earlier document is a valid reference, so a window with one in this batch needs no cross-batch lookup.
            first_indices = _find_first_occurrences(fingerprints, doc_ids)
            is_duplicate = doc_ids > doc_ids[first_indices]
            is_unresolved = ~is_duplicate & (
                (first_indices == np.arange(len(first_indices)))
                | (rows != rows[first_indices])
            )
            yield pa.record_batch(
                {
                    "key": np.where(is_duplicate, passage_ids, fingerprints),
                    "doc_id": doc_ids,
                    "passage_id": passage_ids,
                    "reference_id": pa.array(
                        passage_ids[first_indices], mask=~is_duplicate
                    ),
                }
            ).filter(
                is_unresolved
                | (is_duplicate & flag_run_starts(rows, rows[first_indices]))
            )

    earliest_first = (
        Window.partitionBy("key")
        .orderBy("doc_id", "passage_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_duplicate = F.col("doc_id") > F.first("doc_id").over(earliest_first)
    reference_id = F.coalesce(
        "reference_id", F.when(is_duplicate, F.first("passage_id").over(earliest_first))
    )
    return (
        passages.mapInArrow(
            fingerprint_windows,
            "key long, doc_id long, passage_id long, reference_id long",
        )
        .select("passage_id", reference_id.alias("reference_id"))
        .dropna()
        .distinct()
    )


def _find_window_starts(
    offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index of every full window, and the row index of the text it belongs to."""
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def _find_first_occurrences(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each row, return the index of the row with the same key and the smallest document id."""
    order = np.lexsort((doc_ids, keys))
    is_first = flag_run_starts(keys[order])
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_first][np.cumsum(is_first) - 1]
    return first_indices


def _find_true_runs(flags: np.ndarray) -> list[list[int]]:
    return (
        np.flatnonzero(np.diff(flags, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def match_passages(
    passages: DataFrame,
    routes: DataFrame,
    window: int,
    shard_words: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Match each passage against the automata of the shards it is routed to, and return the duplicate spans."""
    as_reference = passages.withColumnsRenamed(
        {"passage_id": "reference_id", "doc_id": "holder_id", "text": "words"}
    )
    reference_ids = routes.select("reference_id").distinct()
    reference = checkpoint_and_free_shuffles(
        as_reference.join(reference_ids, "reference_id")
    )
    n_shards = max(
        1, math.ceil((reference.agg(F.sum("n_words")).first()[0] or 0) / shard_words)
    )
    reference = reference.withColumn(
        "shard", F.pmod(F.xxhash64("reference_id"), F.lit(n_shards))
    )
    shard_routes = routes.select(
        "passage_id", F.pmod(F.xxhash64("reference_id"), F.lit(n_shards)).alias("shard")
    )
    shard_routes = shard_routes.distinct()
    shard_stats = (
        reference.groupBy("shard")
        .agg(
            F.sum(
                (F.col("n_words") + 1) * AUTOMATON_BYTES_PER_WORD + F.length("words")
            ).alias("bytes")
        )
        .join(
            shard_routes.groupBy("shard").agg(F.count("*").alias("visitors")), "shard"
        )
        .checkpoint()
    )
    hot_shards = (
        shard_stats.orderBy(F.desc("visitors"), "shard")
        .limit(MAX_BROADCAST_SHARDS)
        .collect()
    )
    cumulative_bytes = accumulate(shard["bytes"] for shard in hot_shards)
    is_broadcast = F.col("shard").isin(
        [
            shard["shard"]
            for shard, size in zip(hot_shards, cumulative_bytes)
            if size <= max_broadcast_bytes
        ]
    )
    block_counts = shard_stats.select(
        "shard", F.ceil(F.col("visitors") / PASSAGES_PER_BLOCK).alias("blocks")
    )
    routed_passages = checkpoint_and_free_shuffles(
        shard_routes.join(block_counts, "shard")
        .select(
            "passage_id",
            "shard",
            F.pmod(F.hash("passage_id"), F.col("blocks")).alias("block"),
        )
        .join(passages, "passage_id")
    )

    def serialize_automaton(shard: pa.Table) -> pa.Table:
        compressed = zstandard.compress(pickle.dumps(build_automaton(shard)))
        return pa.table({"shard": shard["shard"][:1], "automaton": [compressed]})

    serialized = (
        reference.filter(is_broadcast)
        .groupBy("shard")
        .applyInArrow(serialize_automaton, "shard long, automaton binary")
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(serialized.collect()))

    def match_broadcast_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for shard_id in np.unique(shard_ids).tolist():
                automaton = pickle.loads(zstandard.decompress(automata.value[shard_id]))
                yield from find_spans(
                    automaton, batch.filter(shard_ids == shard_id), window
                ).to_batches()

    def match_replicated_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return find_spans(build_automaton(shard), block, window)

    replicated_shards = (
        reference.filter(~is_broadcast)
        .join(block_counts, "shard")
        .select(
            "shard",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            "holder_id",
            "words",
        )
    )
    return (
        routed_passages.filter(~is_broadcast)
        .groupBy("shard", "block")
        .cogroup(replicated_shards.groupBy("shard", "block"))
        .applyInArrow(match_replicated_shard, SPANS)
        .unionByName(
            routed_passages.filter(is_broadcast).mapInArrow(
                match_broadcast_shards, SPANS
            )
        )
    )


def build_automaton(passages: pa.Table) -> tuple:
    """Build a word-level suffix automaton, returned as its vocabulary followed by flat state and edge arrays.

    Passages are added in document id order, so each state records the earliest document containing its word sequences.
    """
    vocab = {}
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    first_doc_ids = [0]
    last = 0
    for doc_id, text in sorted(
        zip(passages["holder_id"].to_pylist(), passages["words"].to_pylist())
    ):
        # The empty word is a separator: it never occurs in a text, so matches cannot cross passage boundaries.
        for word in [*text.split(), b""]:
            symbol = vocab.setdefault(word, len(vocab))
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(doc_id)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][symbol]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(first_doc_ids[target])
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]

    degrees = np.array([len(edges) for edges in transitions])
    labels = np.array([symbol for edges in transitions for symbol in edges], np.int32)
    targets = np.array(
        [target for edges in transitions for target in edges.values()], np.int32
    )
    order = np.argsort(
        np.repeat(np.arange(len(transitions)), degrees) * len(vocab) + labels
    )
    edge_offsets = np.concatenate([[0], np.cumsum(degrees)]).astype(np.int32)
    states = (
        np.array(suffix_links, np.int32),
        np.array(lengths, np.int32),
        np.array(first_doc_ids, np.int64),
        edge_offsets,
    )
    return b" ".join(vocab), *states, labels[order], targets[order]


def find_spans(
    automaton: tuple, passages: pa.Table | pa.RecordBatch, window: int
) -> pa.Table:
    """Track each passage's longest match word by word, and return the maximal spans that occur in earlier documents."""
    vocab = {word: symbol for symbol, word in enumerate(automaton[0].split(b" "))}
    suffix_links, lengths, first_doc_ids, edge_offsets, labels, targets = map(
        memoryview, automaton[1:]
    )
    span_rows = []
    for passage in passages.to_pylist():
        doc_id, spans, state, match_length = passage["doc_id"], [], 0, 0
        for end, word in enumerate(passage["text"].split(), passage["first_word"] + 1):
            symbol = vocab.get(word, -1)
            while True:
                edges_end = edge_offsets[state + 1]
                edge = bisect_left(labels, symbol, edge_offsets[state], edges_end)
                if edge < edges_end and labels[edge] == symbol:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if state == 0:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            if match_length < window:
                continue
            # The last window of a long match may occur in an earlier document than the whole match does.
            while lengths[suffix_links[state]] >= window:
                state = suffix_links[state]
                match_length = lengths[state]
            if first_doc_ids[state] < doc_id:
                if spans and spans[-1][1] >= end - window:
                    spans[-1][1] = end
                else:
                    spans.append([end - window, end])
        span_rows += [(doc_id, passage["text_hash"], *span) for span in spans]
    return pa.table(
        list(np.array(span_rows, np.int64).reshape(-1, 4).T),
        ["doc_id", "text_hash", "start", "end"],
    )
