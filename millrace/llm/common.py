"""Shared helpers for corpus operators: NumPy word hashing, size-bounded batches, and fault-tolerant storage."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.tables import is_local

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text`` to limit the size of intermediate arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - step * offsets, lengths) + np.arange(
        0, step * lengths.sum(), step
    )


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for every word in the texts, and the offsets that delimit each text's hashes.

    Words are split on ASCII whitespace and read eight bytes at a time, without creating a Python object per word.
    """
    buffer = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(buffer, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    n_chunks = (ends - starts + 7) // 8
    chunk_starts = concat_ranges(starts, n_chunks, step=8)
    bytes_left = np.repeat(ends, n_chunks) - chunk_starts
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    chunks = uint64_view[chunk_starts] & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    hashes = np.add.reduceat(
        _mix_hash_bits(_mix_hash_bits(chunks) + bytes_left.view(np.uint64)),
        np.cumsum(n_chunks) - n_chunks,
    )
    return hashes, np.searchsorted(
        starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
    )


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return _mix_hash_bits(left * GOLDEN + right)


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, combine: Callable = hash_pairs
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the size covered on each pass."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> 30)
    values *= FIRST_MULTIPLIER
    values ^= values >> 27
    values *= SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, then clean up its upstream shuffle files.

    Otherwise those files remain until the driver's garbage collector runs, and a job with several large steps needs
    disk space for all of them at once. Use only the returned DataFrame afterwards.
    """
    checkpointed_df = df.checkpoint()
    rdd = df.rdd
    # Only resolved dependencies are cleaned up, and toDebugString() resolves the whole lineage.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that deduplication marked as ``kept``, preserving all columns.

    Ids may be null or duplicated, so the join key combines ``doc_id`` and ``text_hash``. Only one row is returned
    per key.
    """
    keyed_df = docs.select(
        F.struct(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
        ).alias("row_key"),
        F.struct("*").alias("document"),
    )
    kept_keys_df = decisions_df.where(F.col("kept")).select(
        F.struct("doc_id", "text_hash").alias("row_key")
    )
    return (
        keyed_df.join(kept_keys_df, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("document.*")
    )


def validate_shared_path(spark: SparkSession, path: str) -> None:
    """Reject a path without a URI scheme on a cluster, where each task would resolve it to its local disk."""
    if ":/" not in path and not is_local(spark):
        raise ValueError(
            f"Give {path} as a full URI, such as hdfs:///data or, for a shared mount, file:///data."
        )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Spark-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    )


@contextmanager
def published_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``uri``."""
    filesystem, path = resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def search_in_tiles(
    requests: DataFrame,
    index: DataFrame,
    keys: Sequence[str],
    search: Callable,
    schema: str,
    requests_per_tile: int,
) -> DataFrame:
    """Cogroup requests with index shards on ``keys`` and call ``search(requests, shard)`` on the Arrow tables.

    To mitigate skew, requests are salted into tiles of about ``requests_per_tile`` rows and each shard is replicated
    once per tile. Shards with no matching requests are skipped. ``requests`` needs a ``query_id`` and is read twice.
    """
    tiles = requests.groupBy(*keys).agg(
        F.ceil(F.count("*") / requests_per_tile).alias("tiles")
    )
    salted = requests.join(tiles, list(keys)).withColumn(
        "tile", F.pmod(F.xxhash64("query_id"), F.col("tiles"))
    )
    replicated = index.join(tiles, list(keys)).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def search_tile(tile: pa.Table, shard: pa.Table) -> pa.Table:
        return search(tile, shard) if tile.num_rows and shard.num_rows else empty_result

    # Both sides derive from `tiles`, so re-alias their columns to avoid ambiguous self-join references.
    salted, replicated = (
        df.toDF(*df.columns).groupBy(*keys, "tile") for df in (salted, replicated)
    )
    return salted.cogroup(replicated).applyInArrow(search_tile, schema)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def update_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge candidates into the given rows of the top-k arrays in place, by descending score, then ascending id."""
    updated_rows = np.unique(rows)
    k = best_scores.shape[1]
    rows = np.concatenate([np.repeat(updated_rows, k), rows])
    scores = np.concatenate([best_scores[updated_rows].ravel(), scores])
    ids = np.concatenate([best_ids[updated_rows].ravel(), ids])
    order = np.lexsort((ids, -scores, rows))
    top_k_indexes = order[
        np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
    ]
    best_scores[updated_rows], best_ids[updated_rows] = (
        scores[top_k_indexes],
        ids[top_k_indexes],
    )
