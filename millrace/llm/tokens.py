"""Tokenization, and a compact random-access file format for token ids.

The ids of all documents form one stream, which is split across shard files. A shard is a sequence of fixed-size
chunks of ids. Each chunk is transposed into byte planes or bit planes, and each plane is compressed as a Zstandard
frame: high bits are mostly zero, and compress far better when separated from the noisy low bits.

    OUTPUT/shard-NNNNNN.tokens   the frames; the chunk index (each frame's start offset, then the last frame's end
                                 offset, as little-endian 64-bit integers); the footer
    OUTPUT/documents             Parquet: doc_id, shard, shard_start, n_tokens
    OUTPUT/shards                Parquet: shard, ids_before. Written last, to mark the output as complete.

In a DataFrame, ``ids`` is a binary column of little-endian unsigned 32-bit integers.
"""

import json
import math
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from millrace.llm.common import (
    split_batches_by_size,
    published_file,
    validate_shared_path,
    resolve_filesystem,
)
from millrace.sources.tables import new_run_dir

ID_BYTES = 4
# A task encodes each distinct word once, so a few large tasks do less work than many small ones.
TEXT_BYTES_PER_TASK = 2**28
DOCUMENTS_PER_TASK = 1_000_000
MAX_MEMO_BYTES = 2**25
SLICE_BYTES = 2**22

# Normalizer and pre-tokenizer configs, as declared in a tokenizer file, that never merge text across `split_words`
# boundaries: the byte-level split, and a word split that drops whitespace.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
FOLDING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
SEPARABLE_STEPS = [
    (None, {**BYTE_LEVEL, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": FOLDING},
        {
            "type": "Sequence",
            "pretokenizers": [WORD_SPLIT, {**BYTE_LEVEL, "use_regex": False}],
        },
    ),
]
# The steps above never split a word matching this pattern. At most they strip its leading space and lowercase it.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
WORDS_PER_CALL = 2048

# Footer fields: id count, ids per chunk, planes per chunk, bits per plane, and the file signature.
FOOTER = "<QIBB8s"
SIGNATURE = b"IDPLANE1"
DOCUMENT_INDEX = "doc_id long, shard int, shard_start long, n_tokens long"


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, read them back, and return each document's offset, length and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    output_dir = output_dir or new_run_dir(spark, "token-shards")
    write_token_shards(
        docs, output_dir, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=2
    )
    return read_token_shards(spark, output_dir).select(
        "doc_id",
        "start",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full ``text``, followed by ``end_id``.

    The ids match the ``tokenizers`` library's, so a special token's literal text is encoded as that token. Null text is
    treated as empty. Other columns are dropped unless listed in ``keep``. The tokenizer is broadcast, so executors do
    not need a copy of the file.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(broadcast_tokenizer.value, end_id)
        for batch in split_batches_by_size(batches, SLICE_BYTES):
            ids = encoder.encode(batch["text"].to_pylist())
            yield batch.drop_columns("text").append_column(
                "ids", pa.array(ids, pa.binary())
            )

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), *keep, text)
    schema = f"{texts.drop('text').schema.toDDL()}, ids binary"
    num_partitions, _ = plan_tasks(texts, F.length("text"))
    return texts.coalesce(num_partitions).mapInArrow(encode_batches, schema)


def plan_tasks(df: DataFrame, size: Column) -> tuple[int, int]:
    """Return the task count and mean row size. The count bounds the rows and bytes per task and uses every core."""
    row_count, total_bytes = df.agg(
        F.count("*"), F.coalesce(F.sum(size), F.lit(0))
    ).first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism,
        math.ceil(row_count / DOCUMENTS_PER_TASK),
        math.ceil(total_bytes / TEXT_BYTES_PER_TASK),
    )
    return num_tasks, max(math.ceil(total_bytes / max(row_count, 1)), 1)


def map_sorted_partitions(
    df: DataFrame, order: Sequence[str], size: Column, func: Callable, schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to sorted range partitions that are balanced by both row size and row count.

    Spark balances range partitions by row count, which would send a run of large documents to one task. To avoid that
    skew, each row is followed by one empty padding row per multiple of the mean size. This at most doubles the row
    count, and no task gets much more than twice its share of either rows or bytes.
    """
    num_partitions, mean_size = plan_tasks(df, size)
    weight = (1 + F.floor(size / mean_size)).cast("int")
    payload_cols = [
        F.when(F.col("copy") == 0, F.col(name)).alias(name)
        for name in df.columns
        if name not in order
    ]

    def apply_without_padding(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Filter in Arrow, because Spark would push a DataFrame filter down below the shuffle.
        return func(
            batch.filter(batch["is_row"]).drop_columns("is_row") for batch in batches
        )

    return (
        df.withColumn("copy", F.explode(F.sequence(F.lit(0), weight - 1)))
        .select(*order, *payload_cols, (F.col("copy") == 0).alias("is_row"))
        .repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(apply_without_padding, schema)
    )


class WordEncoder:
    """Tokenizer wrapper that produces the same ids several times faster by caching the ids of each word."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ending = struct.pack("<I", end_id)
        self.known_words = self.known_ids = pa.array([], pa.large_binary())
        # Disable tokenizer parallelism by default, since Spark already uses every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Fall back to encoding whole texts if tokens can span word boundaries.
        self.by_word = is_word_separable(json.loads(tokenizer_json))
        if self.by_word:
            self.bare = Tokenizer(self.tokenizer.model)
            self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            vocabulary = self.bare.get_vocab()
            suffix = self.tokenizer.model.end_of_word_suffix or ""
            self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.token_bytes[list(vocabulary.values())] = [
                len(token.removesuffix(suffix)) for token in vocabulary
            ]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return each text's packed token ids, followed by the end id."""
        # Every call replaces the cache with a larger one, and Arrow would otherwise retain the old arrays' memory.
        pa.default_memory_pool().release_unused()
        words, text_offsets = split_words(texts, self.by_word)
        words = words.dictionary_encode()
        dictionary_indices = pc.index_in(self.known_words, value_set=words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        ).to_numpy()

        cache_misses, plain_count = np.flatnonzero(cache_indices < 0), 0
        if self.by_word:
            uncached_strings = words.dictionary.take(cache_misses).view(
                pa.large_string()
            )
            is_plain = pc.match_substring_regex(uncached_strings, PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            cache_misses, plain_count = (
                np.concatenate([cache_misses[is_plain], cache_misses[~is_plain]]),
                is_plain.sum(),
            )
        cache_indices[cache_misses] = len(self.known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.dictionary.take(cache_misses)
        new_ids = [
            encode_words(group.slice(start, WORDS_PER_CALL))
            for encode_words, group in [
                (self._ask_model, new_words[:plain_count]),
                (self._ask, new_words[plain_count:]),
            ]
            for start in range(0, len(group), WORDS_PER_CALL)
        ]
        all_ids = pa.concat_arrays([self.known_ids, *new_ids])
        if (
            self.known_words.nbytes + new_words.nbytes + all_ids.nbytes
            <= MAX_MEMO_BYTES
        ):
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                all_ids,
            )

        ids_by_word = pa.LargeListArray.from_arrays(
            text_offsets, all_ids.take(cache_indices[words.indices.to_numpy()])
        )
        ids_by_text = pc.binary_join(ids_by_word, pa.scalar(b"", pa.large_binary()))
        return [ids + self.ending for ids in ids_by_text.to_pylist()]

    def _ask(self, words: pa.Array) -> pa.Array:
        strings = [word.decode(errors="replace") for word in words.to_pylist()]
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array(
            [
                struct.pack(f"<{len(encoding)}I", *encoding.ids)
                for encoding in encodings
            ],
            pa.large_binary(),
        )

    def _ask_model(self, words: pa.Array) -> pa.Array:
        """Encode plain words in one model call, skipping the other tokenizer steps, which dominate the run time."""
        strings = words.view(pa.large_string())
        if self.tokenizer.normalizer is not None:
            strings = pc.utf8_lower(pc.utf8_ltrim(strings, " "))
        (encoding,) = self.bare.encode_batch_fast(
            [strings.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        token_ends = np.cumsum(self.token_bytes[ids])
        word_ends = np.cumsum(pc.binary_length(strings))
        if not len(ids) or token_ends[-1] != word_ends[-1]:
            # A byte is missing from the vocabulary, so word boundaries cannot be recovered from token lengths.
            return self._ask(words)
        offsets = ID_BYTES * np.append(
            0, np.searchsorted(token_ends, word_ends, side="right")
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )


def is_word_separable(config: dict) -> bool:
    """Return whether a tokenizer config yields the same ids for a whole text as for its `split_words` pieces."""
    added_tokens_intact = all(
        re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
        and not any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in config["added_tokens"]
    )
    model = config["model"]
    unsupported_options = ["dropout", "unk_token", "continuing_subword_prefix"]
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    return (
        added_tokens_intact
        and is_plain_bpe
        and (config["normalizer"], config["pre_tokenizer"]) in SEPARABLE_STEPS
    )


def split_words(texts: Sequence[bytes], by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a word-level pre-tokenizer always splits. Return the pieces and each text's offset in them."""
    joined = b"".join(texts)
    text_bounds = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(joined) + 1, bool)
    if by_word:
        data = np.frombuffer(joined, np.uint8)
        is_space = data == ord(" ")
        is_newline = data == ord("\n")
        is_visible = (data >= ord("!")) & (data <= ord("~"))
        is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
        # These are the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
        can_start_word = is_letter | ((data >= 0xC3) & (data <= 0xDF))
        is_boundary[1:-1] |= is_visible[:-1] & (is_space | is_newline)[1:]
        is_boundary[1:-1] |= (
            is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
        )
        is_boundary[:-2] |= is_space[:-1] & can_start_word[1:]
        is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & can_start_word[2:]
        # Don't split before a text's last byte, since its lookahead byte belongs to the next text.
        is_boundary[text_bounds - 1] = False
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_bounds)


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_chunk: int = 2**16,
    plane_bits: int = 8,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Null text is treated as empty. Null document ids sort first; rows with duplicate ids are all written, ordered by
    text hash. Other columns are ignored, and empty input produces empty indexes and no shards. A shard's content is
    determined by its range of document ids, so a retried task writes the same file.

    Args:
        output_dir: A new directory shared by all executors. On a cluster, it must be a URI.
        plane_bits: 8 for byte planes or 1 for bit planes. Byte planes compress better for natural-language text.
    """
    if plane_bits not in (1, 8) or ids_per_chunk < 1:
        raise ValueError(
            "A plane holds one bit or one byte of each id, and a chunk at least one id."
        )
    spark = docs.sparkSession
    validate_shared_path(spark, output_dir)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_batches_by_size(batches, SLICE_BYTES)
        first_slice = next(slices, None)
        if first_slice is None:
            return
        shard_id = TaskContext.get().partitionId()
        encoder = WordEncoder(broadcast_tokenizer.value, end_id)
        compressor = zstandard.ZstdCompressor(level=1)
        num_planes = math.ceil(
            max(end_id, *encoder.tokenizer.get_vocab().values()).bit_length()
            / plane_bits
        )
        frame_offsets = [0]
        buffered_ids = np.empty(0, "<u4")
        token_count = 0

        def write_chunk(ids: np.ndarray) -> None:
            for plane in range(num_planes):
                values = (ids >> (plane * plane_bits)).astype(np.uint8)
                frame = compressor.compress(
                    values if plane_bits == 8 else np.packbits(values & 1)
                )
                frame_offsets.append(frame_offsets[-1] + file.write(frame))

        with published_file(f"{output_dir}/shard-{shard_id:06d}.tokens") as file:
            for batch in chain([first_slice], slices):
                encoded = encoder.encode(batch["text"].to_pylist())
                buffered_ids = np.frombuffer(
                    b"".join([buffered_ids.tobytes(), *encoded]), "<u4"
                )
                while len(buffered_ids) >= ids_per_chunk:
                    write_chunk(buffered_ids[:ids_per_chunk])
                    buffered_ids = buffered_ids[ids_per_chunk:]
                lengths = np.array([len(ids) // ID_BYTES for ids in encoded])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(lengths), shard_id, np.int32),
                        "shard_start": token_count + np.cumsum(lengths) - lengths,
                        "n_tokens": lengths,
                    }
                )
                token_count += lengths.sum()
            if len(buffered_ids):
                write_chunk(buffered_ids)
            file.write(np.array(frame_offsets, "<u8").tobytes())
            file.write(
                struct.pack(
                    FOOTER,
                    token_count,
                    ids_per_chunk,
                    num_planes,
                    plane_bits,
                    SIGNATURE,
                )
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    index_df = map_sorted_partitions(
        texts, ["doc_id", "text_hash"], F.length("text"), write_shard, DOCUMENT_INDEX
    )
    index_df.write.parquet(f"{output_dir}/documents")
    (
        spark.read.parquet(f"{output_dir}/documents")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "shard",
            (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias(
                "ids_before"
            ),
        )
        .write.parquet(f"{output_dir}/shards")
    )


def read_token_shards(
    spark: SparkSession, shard_dir: str, selection: Column | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset) and ``ids`` from a directory of token shards.

    ``selection`` is a predicate on ``doc_id``, ``start`` or ``n_tokens``. Only chunks of matching documents are read.
    """
    index_df = (
        spark.read.parquet(f"{shard_dir}/documents")
        .join(spark.read.parquet(f"{shard_dir}/shards"), "shard")
        .withColumn("start", F.col("ids_before") + F.col("shard_start"))
    )
    if selection is not None:
        index_df = index_df.filter(selection)
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})

    def read_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        rows, buffered_bytes = [], 0
        for shard_id, shard_entries in groupby(entries, lambda entry: entry["shard"]):
            filesystem, path = resolve_filesystem(
                f"{shard_dir}/shard-{shard_id:06d}.tokens"
            )
            with filesystem.open_input_file(path) as file:
                reader = ShardReader(file)
                for entry in shard_entries:
                    rows.append(
                        {
                            **entry,
                            "ids": reader.read(
                                entry["shard_start"], entry["n_tokens"]
                            ).tobytes(),
                        }
                    )
                    buffered_bytes += entry["n_tokens"] * ID_BYTES
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # The index is tiny compared with the data it points to, so Spark's default partitioning would use a single task.
    size = F.col("n_tokens") * ID_BYTES
    return map_sorted_partitions(
        index_df, ["start"], size, read_documents, "doc_id long, start long, ids binary"
    )


class ShardReader:
    """Random-access reader for one shard file. Caches the latest chunk, so sequential reads decode each chunk once."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(FOOTER)
        footer = struct.unpack(
            FOOTER, file.read_at(footer_size, file.size() - footer_size)
        )
        self.id_count, self.chunk_ids, self.planes, self.plane_bits, signature = footer
        if signature != SIGNATURE:
            raise ValueError("The file is not a whole token shard.")
        index_size = 8 * (math.ceil(self.id_count / self.chunk_ids) * self.planes + 1)
        index = file.read_at(index_size, file.size() - footer_size - index_size)
        self.frame_offsets = np.frombuffer(index, "<u8").tolist()
        self.file, self.chunk, self.ids = file, None, None

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` token ids, beginning at token offset ``start`` in the shard."""
        parts = []
        for chunk_index in range(
            start // self.chunk_ids, math.ceil((start + count) / self.chunk_ids)
        ):
            if chunk_index != self.chunk:
                self.chunk, self.ids = chunk_index, self._decode(chunk_index)
            relative_offset = start - chunk_index * self.chunk_ids
            parts.append(self.ids[max(relative_offset, 0) : relative_offset + count])
        return np.concatenate(parts)

    def _decode(self, chunk_index: int) -> np.ndarray:
        offsets = self.frame_offsets[
            chunk_index * self.planes : (chunk_index + 1) * self.planes + 1
        ]
        frames = self.file.read_at(offsets[-1] - offsets[0], offsets[0])
        ids = np.zeros(
            min(self.chunk_ids, self.id_count - chunk_index * self.chunk_ids), "<u4"
        )
        for plane, (start, end) in enumerate(pairwise(offsets)):
            values = np.frombuffer(
                zstandard.decompress(frames[start - offsets[0] : end - offsets[0]]),
                np.uint8,
            )
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=len(ids))
            ids |= values.astype("<u4") << (plane * self.plane_bits)
        return ids
