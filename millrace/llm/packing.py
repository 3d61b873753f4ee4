"""Best-fit bin packing of documents into training sequences, in bulk-synchronous rounds.

Each round sorts the pending pieces and the gaps (free space) of the open sequences together by descending size, and
splits them into ranges that are scanned in parallel. Each piece is assigned to the smallest free gap that fits it. When
several pieces compete for a gap, the longest gets it and the next falls back to the next gap. The gaps are then
updated, and unmatched pieces are retried in the next round. Natural text needs about ten rounds, which shuffle only ids
and lengths.

To preserve an ordering, such as that of a data mixture, the pieces can be grouped into buckets (the ``stretch``
column). Each bucket is packed independently, and all buckets are processed in parallel in the same rounds.
"""

import math
import os
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tokens import ID_BYTES, tokenize
from millrace.operators.running import with_running_aggregates
from millrace.sources.tables import new_run_dir

SEQUENCE_TOKENS = 4096
ROWS_PER_TASK = 500_000
MAX_BROADCAST_BUCKETS = 100_000


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and return each piece's placement and checksum."""
    return build_packing_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))


def build_packing_plan(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    eos_token_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with their checksum, ``ids_crc32``.

    A null or empty text yields one piece containing only ``eos_token_id``. Duplicate rows and rows with null ids are
    packed like any other. Other columns are dropped. Empty input returns an empty DataFrame.
    """
    tokenizer_path = (
        tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    pieces = split_into_pieces(tokenize(docs, tokenizer_path, eos_token_id), capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def pack_in_order(
    docs: DataFrame,
    position: Column,
    stretch_length: int,
    tokenizer_path: str | None = None,
    eos_token_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents into sequences ordered by ``position``, such as a slot in a data mixture.

    Documents share a sequence only within a bucket of ``stretch_length`` positions, so each bucket wastes about half a
    sequence. Returns the columns of `assemble_sequences` and each sequence's minimum ``position``, with ``sequence_id``
    numbered from zero in that order. A null or negative position is treated as zero. Texts and rows are handled as in
    `build_packing_plan`.
    """
    tokenizer_path = (
        tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    texts = docs.select(
        "doc_id", "text", F.greatest(position.cast("long"), F.lit(0)).alias("position")
    )
    pieces = split_into_pieces(
        tokenize(texts, tokenizer_path, eos_token_id, keep=["position"]),
        capacity,
        keep=["position"],
    )
    bucket = F.floor(F.col("position") / stretch_length)
    staged = _stage_pieces(pieces, bucket)
    placements = (
        _assign_sequences(staged, capacity)
        .join(staged.select("id", "piece.position"), "id")
        .checkpoint()
    )

    sequences = placements.groupBy("sequence_id").agg(
        F.min("position").alias("position")
    )
    order = ["position", "sequence_id"]
    numbered = with_running_aggregates(
        sequences, {"number": F.lit(1)}, F.sum, keys=[], order=order, block=bucket
    )
    placements = (
        placements.drop("position")
        .join(numbered, "sequence_id")
        .withColumn("sequence_id", F.col("number") - 1)
    )
    packed = staged.select("id", "piece.doc_id", "piece.ids").join(placements, "id")
    return assemble_sequences(packed, keep=["position"])


def split_into_pieces(
    tokens: DataFrame, capacity: int = SEQUENCE_TOKENS, keep: Sequence[str] = ()
) -> DataFrame:
    """Split each document's ``ids`` into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the ``keep`` columns, ``piece``, ``start``, ``length`` and ``ids``.
    """
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("n_tokens") - 1, F.lit(0)), F.lit(capacity)
    )
    return (
        tokens.select(
            "doc_id",
            *keep,
            "ids",
            (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        )
        .select("*", F.posexplode(starts).alias("piece", "start"))
        .select(
            "doc_id",
            *keep,
            "piece",
            "start",
            F.least(F.col("n_tokens") - F.col("start"), F.lit(capacity)).alias(
                "length"
            ),
            F.substring(
                "ids", (F.col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
            ).alias("ids"),
        )
    )


def assemble_sequences(packed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    return (
        packed.groupBy("sequence_id", *keep)
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            *keep,
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Existing columns with those two names are replaced, and all others are kept. Every row is assigned, including
    duplicates. Empty input returns an empty DataFrame. Raises ``ValueError`` if a length is null, below one or above
    the capacity.
    """
    staged = _stage_pieces(pieces, F.lit(0))
    added_cols = ["sequence_id", "offset"]
    passthrough_cols = [
        F.col("piece")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in added_cols
    ]
    return staged.join(_assign_sequences(staged, capacity), "id").select(
        *passthrough_cols, *added_cols
    )


def _stage_pieces(pieces: DataFrame, bucket: Column) -> DataFrame:
    """Write each ``piece`` to Parquet with an ``id``, ``size`` and ``stretch``, so the generated ids stay stable."""
    staged_dir = new_run_dir(pieces.sparkSession, "pieces")
    pieces.select(
        F.monotonically_increasing_id().alias("id"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("size"),
        bucket.alias("stretch"),
        F.struct("*").alias("piece"),
    ).write.option("parquet.block.size", 2**25).parquet(
        staged_dir, compression="zstd"
    )
    return pieces.sparkSession.read.parquet(staged_dir)


def _assign_sequences(staged: DataFrame, capacity: int) -> DataFrame:
    """Run the packing rounds and return each piece's ``id``, ``sequence_id`` and ``offset``."""
    parallelism = staged.sparkSession.sparkContext.defaultParallelism
    is_piece = F.col("is_piece")
    is_matched = F.col("sequence_id").isNotNull()
    size = F.col("size")
    for (length,) in staged.filter(~size.between(1, capacity)).select("size").take(1):
        raise ValueError(
            f"A piece of length {length} cannot go into sequences of {capacity} tokens."
        )

    @F.arrow_udf("long")
    def count_new_sequences(histograms: pa.Array) -> pa.Array:
        def count_for_bucket(histogram: pa.ListScalar) -> int:
            counts, (kinds, sizes, frequencies) = (
                np.zeros((2, capacity + 1), np.int64),
                histogram.values.flatten(),
            )
            counts[kinds.to_numpy(), sizes.to_numpy()] = frequencies.to_numpy()
            return min_additional_sequences(*counts)

        return pa.array(map(count_for_bucket, histograms), pa.int64())

    pending = staged.select("stretch", "id", "size", F.lit(True).alias("is_piece"))
    gaps, next_id = pending.limit(0), 0
    placements = [gaps.withColumn("sequence_id", F.col("id"))]
    while True:
        # Histogram of gap and piece sizes, with at most 2 * capacity rows per bucket.
        histogram = (
            pending.unionByName(gaps).groupBy("stretch", "is_piece", "size").count()
        )
        bucket_stats = (
            histogram.groupBy("stretch")
            .agg(
                F.min(F.when(is_piece, size)).alias("shortest"),
                F.max(F.when(is_piece, size)).alias("longest"),
                F.sum("count").alias("rows"),
                (F.max("count") / F.count("*")).alias("crowding"),
                F.collect_list(F.struct(is_piece.cast("int"), "size", "count")).alias(
                    "census"
                ),
            )
            .filter(F.col("longest").isNotNull())
            .coalesce(parallelism)
            .withColumn("new", count_new_sequences("census"))
            .withColumn(
                "crowding", F.greatest("crowding", F.col("new") / F.size("census"))
            )
            .withColumn("part", F.spark_partition_id())
            .drop("census")
            .checkpoint()
        )
        totals = (
            bucket_stats.groupBy("part")
            .agg(F.count("*"), F.sum("rows"), F.sum("new"), F.max("crowding"))
            .collect()
        )
        if not totals:
            break
        partition_stats = np.zeros((parallelism, 4))
        for partition_id, *values in totals:
            partition_stats[partition_id] = values
        (n_buckets, n_rows, n_new_sequences), skew = (
            map(int, partition_stats[:, :3].sum(axis=0)),
            partition_stats[:, 3].max(),
        )
        n_tasks = max(
            parallelism, math.ceil((n_rows + n_new_sequences) / ROWS_PER_TASK)
        )

        # Assign new sequence ids partition by partition. A bucket that needs many is split across several tasks.
        first_id = F.col("first_id")
        last_id = F.col("last_id")
        id_offset = F.lit(
            [next_id + int(count) for count in np.cumsum([0, *partition_stats[:-1, 2]])]
        )[F.col("part")]
        running_total = F.sum("new").over(Window.partitionBy("part").orderBy("stretch"))
        id_ranges = bucket_stats.filter(F.col("new") > 0).withColumn(
            "last_id", id_offset + running_total - 1
        )
        first_ids = F.sequence(
            last_id - F.col("new") + 1, last_id, F.lit(ROWS_PER_TASK)
        )
        id_ranges = id_ranges.withColumn("first_id", F.explode(first_ids))
        if n_new_sequences > ROWS_PER_TASK:
            id_ranges = id_ranges.repartition(n_tasks, "first_id")
        new_ids = F.explode(
            F.sequence(first_id, F.least(first_id + ROWS_PER_TASK - 1, last_id))
        )
        new_gaps = id_ranges.select(
            "stretch", "longest", new_ids.alias("id"), F.lit(capacity).alias("size")
        )
        next_id += n_new_sequences

        # Split gaps that could fit several of the longest pieces; otherwise short texts would take
        # hundreds of rounds. The first part gets the remainder.
        longest = F.col("longest")
        n_extra_parts = F.greatest(F.floor(size / longest) - 1, F.lit(0)).cast("int")
        part_sizes = F.concat(
            F.array(size - n_extra_parts * longest),
            F.array_repeat(longest, n_extra_parts),
        )
        bucket_stats = (
            F.broadcast(bucket_stats)
            if n_buckets <= MAX_BROADCAST_BUCKETS
            else bucket_stats
        )
        usable_gaps = (
            gaps.join(bucket_stats, "stretch")
            .filter(size >= F.col("shortest"))
            .select(new_gaps.columns)
        )
        candidate_gaps = usable_gaps.unionByName(new_gaps).select(
            "stretch",
            "id",
            F.explode(part_sizes).alias("size"),
            F.lit(False).alias("is_piece"),
        )

        # Salting each size into sqrt(skew) ranges balances the largest range against the number of ranges.
        matched = match_pieces_to_gaps(
            pending.unionByName(candidate_gaps), math.ceil(math.sqrt(skew)), n_tasks
        ).checkpoint()
        placements.append(matched.filter(is_piece & is_matched))
        pending = matched.filter(is_piece & ~is_matched).drop("sequence_id")
        gaps = (
            matched.filter(is_matched)
            .groupBy("stretch", F.col("sequence_id").alias("id"))
            .agg(F.sum(F.when(is_piece, -size).otherwise(size)).alias("size"))
            .filter(size > 0)
            .withColumn("is_piece", F.lit(False))
            .coalesce(n_tasks)
        )

    longest_first = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    offset = F.sum("size").over(longest_first) - size
    return reduce(DataFrame.unionByName, placements).select(
        "id", "sequence_id", offset.alias("offset")
    )


def match_pieces_to_gaps(df: DataFrame, n_salts: int, n_tasks: int) -> DataFrame:
    """Add ``sequence_id``: for a gap, its own id; for a piece, the id of the smallest free gap that fits it.

    Pieces are matched only to gaps in the same ``stretch``.

    A sequential scan in descending size order would push each gap onto a stack and pop one for each piece. The stack
    height is a running sum, which can be computed in parallel across ranges. A piece pops the gap most recently pushed
    at the current height. Each size crosses a given height at most twice, so the per-height groups are small.
    """
    is_piece = F.col("is_piece")
    salt = F.pmod(F.xxhash64("id"), F.lit(n_salts))
    with_range = df.withColumn(
        "range", (is_piece.cast("long") - 2 * F.col("size")) * n_salts + salt
    )
    delta = {"height": F.when(is_piece, -1).otherwise(1)}
    with_height = with_running_aggregates(
        with_range, delta, F.sum, keys=["stretch"], order=["id"], block=F.col("range")
    )
    height_window = Window.partitionBy(
        "stretch", F.col("height") + is_piece.cast("long")
    ).orderBy("range")
    sequence_id = F.when(is_piece, F.lag("id").over(height_window)).otherwise(
        F.col("id")
    )
    # The session's shuffle partition count is tuned for full texts. These rows are small and need far fewer tasks.
    return (
        with_height.coalesce(n_tasks)
        .select(*df.columns, sequence_id.alias("sequence_id"))
        .coalesce(n_tasks)
    )


def min_additional_sequences(gap_counts: np.ndarray, piece_counts: np.ndarray) -> int:
    """Return a lower bound on the additional sequences needed, given the gap and pending piece counts by size.

    Pieces of at least a given size can only use gaps of at least that size, and must fit in them both by total
    volume and by count.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(capacity + 1)
    excess_volume = np.cumsum(((piece_counts - gap_counts) * sizes)[::-1])
    piece_suffix_sums = np.cumsum(piece_counts[::-1])[::-1]
    gap_suffix_sums = np.cumsum(gap_counts[::-1])[::-1]
    count_bounds = [
        (piece_suffix_sums[size] - gap_suffix_sums[size::size].sum())
        / (capacity // size)
        for size in np.flatnonzero(piece_counts)
    ]
    return math.ceil(max(0, excess_volume.max() / capacity, *count_bounds))
