"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and set relations to prune work.

Shingles are globally ordered from rare to frequent. Two sets that meet the threshold must share a shingle in their
prefixes, so only prefixes need an inverted index. Posting lists with the same minimum set id are joined together as one
cell. A large cell is split into groups of bounded size, and each pair of groups forms a tile. Each tile applies two
optimizations (Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join", VLDB 2017):

- Index-level skipping: each posting list is split into blocks by set size and sorted by shingle position. Once a
  position is too late to reach the required overlap, the rest of the block is skipped.
- Answer-level skipping: a set's overlaps are computed incrementally from those of the most similar processed set, by
  looking up only the shingles in their symmetric difference.

Matching pairs (links) are never shuffled. A tile emits one row per linked set, with its link count and the minimum set
id in its local component. Shingles are compared by 56-bit hashes, so the probability of any collision within a pair of
book-length texts is below one in a million.

A cluster of n near-duplicates has about n^2 links, and counting them requires every tile. Finding the cluster does not:
comparing each cell's groups in a ring connects most of it, and only the remaining sets need comparing with all others.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import (
    split_batches_by_size,
    checkpoint_and_free_shuffles,
    concat_ranges,
    hash_words,
    flag_run_starts,
    reduce_sliding_windows,
)
from millrace.sources.tables import new_run_dir

COUNTERS = 2**20
COUNTER_BLOCKS = 64
TASKS_PER_BRANCH = 1024
SHINGLES_PER_GROUP = 2**18
# Each prefix is extended by one extra shingle per this many prefix shingles; see `assign_cells`.
PREFIX_SHINGLES_PER_EXTRA = 4
# In the ring pass, each group in a cell is compared with itself and its two neighbours.
RING_STEPS = (-1, 0, 1)

LINKED_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS gram
    FROM numbered
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(gram) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b ON a.gram = b.gram AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 85 * (a.size + b.size - common)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
NEAR_DUPLICATES_SQL = (
    f"SELECT doc_id, n_shingles, component_id FROM ({LINKED_DOCUMENTS_SQL})"
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity of at least 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    clustered_docs = jaccard_join(
        docs, shingle_words=4, threshold=0.85, count_links=False
    )
    return clustered_docs.select("doc_id", "n_shingles", "component_id")


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_sets: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle_words`` words produces
    one shingle. A text that is null or has no words produces none and is never linked.

    Returns one row per input row: ``doc_id``, ``text_hash`` (distinguishes rows that share an id), ``n_shingles``,
    ``n_links`` (number of other matching rows), ``component_id`` (minimum id in the row's connected component) and
    ``kept`` (whether the row is that minimum-id document). Null ids sort last, and duplicate rows are linked to each
    other. Other columns are ignored, and empty input produces empty output.

    Args:
        group_sets: Target number of sets in each of a tile's two groups. Groups of large sets hold fewer.
        count_links: If false, omit ``n_links`` and skip comparisons between sets already known to be connected. The
            other columns are unaffected.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    spark = docs.sparkSession
    sets_dir = new_run_dir(spark, "shingle-sets")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        F.struct(
            F.isnull("doc_id").alias("no_id"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
        ).alias("row_key"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    freq_levels_bc = spark.sparkContext.broadcast(
        estimate_frequency_levels(texts, shingle_words)
    )

    def compute_set_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            sets = build_ordered_shingle_sets(
                batch["text"].to_pylist(), shingle_words, freq_levels_bc.value
            )
            digests = [
                hashlib.sha256(shingles).digest() if len(shingles) else None
                for shingles in sets
            ]
            sizes = np.array([len(shingles) for shingles in sets])
            lengths = (
                _prefix_length(sizes, min_jaccard)
                * (PREFIX_SHINGLES_PER_EXTRA + 1)
                // PREFIX_SHINGLES_PER_EXTRA
            )
            prefixes = [
                shingles[:length].view(np.int64)
                for shingles, length in zip(sets, lengths)
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "set_digest": pa.array(digests, pa.binary()),
                    "size": sizes,
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    key_type = texts.schema["row_key"].dataType.simpleString()
    set_schema = f"row_key {key_type}, set_digest binary, size long, prefix array<long>"
    texts.mapInArrow(compute_set_signatures, set_schema).write.parquet(sets_dir)
    signatures = spark.read.parquet(sets_dir)

    # Deduplicate identical shingle sets so that each is joined only once.
    distinct_sets = checkpoint_and_free_shuffles(
        signatures.filter(F.col("size") > 0)
        .groupBy("set_digest", "size")
        .agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
            F.first("prefix").alias("prefix"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )

    def join_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {**row, "shingles": shingles}
            for batch in split_batches_by_size(batches)
            for row, shingles in zip(
                batch.drop_columns("text").to_pylist(),
                build_ordered_shingle_sets(
                    batch["text"].to_pylist(), shingle_words, freq_levels_bc.value
                ),
            )
        )
        buffer = []
        column_names = ["set_id", "root", "n_links"]
        for _, tile_rows in groupby(rows, lambda row: row["tile"]):
            buffer += join_tile(list(tile_rows), min_jaccard)
            if len(buffer) >= 10_000:
                yield pa.record_batch(list(zip(*buffer)), column_names)
                buffer = []
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), column_names)

    def find_links(group_assignments: DataFrame) -> DataFrame:
        tile_key = F.array(
            "cell", F.least("group", "other_group"), F.greatest("group", "other_group")
        )
        return checkpoint_and_free_shuffles(
            group_assignments.withColumn("other_group", F.explode("other_groups"))
            .select(
                tile_key.alias("tile"),
                "group",
                "other_group",
                "set_id",
                "copies",
                "positions",
                "text",
            )
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(join_tiles, "set_id long, root long, n_links long")
        )

    # Shuffle the text and recompute its shingles in each tile, since the text is smaller than its shingle hashes.
    candidate_sets = checkpoint_and_free_shuffles(
        assign_cells(distinct_sets, min_jaccard, group_sets)
        .join(distinct_sets.select("set_id", "row_key", "copies", "size"), "set_id")
        .join(texts, "row_key")
        .dropDuplicates(["row_key"])
    )
    memberships = candidate_sets.select(
        "set_id", "copies", "size", "text", F.inline("cells")
    )
    group = F.pmod(F.xxhash64("set_id"), F.col("groups"))
    all_groups = F.sequence(F.lit(0), F.col("groups") - 1)
    ring = F.array_distinct(
        F.array(*[F.pmod(group + step, F.col("groups")) for step in RING_STEPS])
    )
    links = find_links(
        memberships.withColumns(
            {"group": group, "other_groups": all_groups if count_links else ring}
        )
    )
    edge_cols = [F.col("set_id").alias("node"), F.col("root").alias("parent")]
    roots = connected_components(links.select(edge_cols))

    large_cells = memberships.filter(F.col("groups") > len(RING_STEPS)).select(
        "cell", "set_id", "size", "positions"
    )
    if not count_links and not large_cells.isEmpty():
        payloads = candidate_sets.filter(
            F.array_max("cells.groups") > len(RING_STEPS)
        ).select("set_id", "copies", "text")
        regrouped = regroup_around_largest_components(
            large_cells, roots, group_sets
        ).join(payloads, "set_id")
        extra_links = find_links(
            regrouped.select("set_id", "copies", "text", F.inline("cells"))
        )
        links = links.unionByName(extra_links)
        roots = connected_components(roots.unionByName(extra_links.select(edge_cols)))

    linked_sets = (
        distinct_sets.select("set_id", "set_digest", "row_key", "copies")
        .join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(
            "set_digest",
            "row_key",
            F.coalesce("parent", "set_id").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
        .checkpoint()
    )
    # Both sides of the next two joins are materialized, so AQE can split partitions skewed by a very large component.
    canonical_keys = (
        linked_sets.groupBy("root").agg(F.min("row_key").alias("first")).checkpoint()
    )
    set_results = (
        linked_sets.join(canonical_keys, "root")
        .select("set_digest", "first", "n_links")
        .checkpoint()
    )
    canonical_key = F.coalesce("first", "row_key")
    clustered_docs = signatures.join(set_results, "set_digest", "left").select(
        "row_key.doc_id",
        "row_key.text_hash",
        F.col("size").alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("row_key")).alias("kept"),
    )
    return clustered_docs if count_links else clustered_docs.drop("n_links")


def estimate_frequency_levels(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Count words and shingles in two fixed-size arrays of hashed counters; return a uint8 frequency level per counter.

    The levels are only used to order shingles. Any order gives the same links; a good one keeps posting lists short.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, COUNTERS), np.uint32)
        for batch in split_batches_by_size(batches):
            word_hashes, shingle_hashes, valid_idx, _ = _hash_shingles(
                batch["text"].to_pylist(), shingle_words
            )
            np.add.at(counts[0], _counter_index(word_hashes), np.uint32(1))
            np.add.at(
                counts[1], _counter_index(shingle_hashes[valid_idx]), np.uint32(1)
            )
        if counts.any():
            blocks = [
                block.tobytes()
                for block in counts.astype(np.float32).reshape(COUNTER_BLOCKS, -1)
            ]
            yield pa.record_batch(
                {"block": np.arange(COUNTER_BLOCKS), "counts": blocks}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * COUNTERS // COUNTER_BLOCKS)
        for batch in batches:
            for block_counts in batch["counts"]:
                total += np.frombuffer(block_counts.as_buffer(), np.float32)
        yield pa.record_batch(
            {
                "block": batch["block"][:1],
                "counts": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "block long, counts binary"
    # Every input task emits all of its counters, so merge them with a two-level tree aggregation.
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    partial_counts = partial_counts.withColumn(
        "branch", F.floor(F.spark_partition_id() / TASKS_PER_BRANCH)
    )
    branch_counts = partial_counts.groupBy("block", "branch").applyInArrow(
        merge_counts, schema
    )
    total_counts = branch_counts.groupBy("block").applyInArrow(merge_counts, schema)
    counts = np.zeros((COUNTER_BLOCKS, 2 * COUNTERS // COUNTER_BLOCKS), np.float32)
    for row in total_counts.collect():
        counts[row["block"]] = np.frombuffer(row["counts"], np.float32)
    word_counts, shingle_counts = counts.reshape(2, -1)

    # Shingle counters mostly hold collision noise from rare shingles. Only outliers indicate a frequent shingle.
    median, median_plus_sigma = np.percentile(shingle_counts, [50, 84])
    is_frequent = shingle_counts > median + 4 * max(median_plus_sigma - median, 1)
    shingle_levels = np.log2(np.where(is_frequent, shingle_counts - median, 1))
    word_levels = np.log2(1 + word_counts / max(np.median(word_counts), 1))
    return np.stack([word_levels, shingle_levels]).astype(np.uint8)


def build_ordered_shingle_sets(
    texts: Sequence[bytes], shingle_words: int, freq_levels: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted integers, with rare-word shingles first and boilerplate last."""
    word_hashes, shingle_hashes, valid_idx, counts = _hash_shingles(
        texts, shingle_words
    )
    word_level_cumsum = np.concatenate(
        [[0], np.cumsum(freq_levels[0][_counter_index(word_hashes)], dtype=np.int64)]
    )
    word_level_sums = np.minimum(
        word_level_cumsum[shingle_words:] - word_level_cumsum[:-shingle_words], 127
    )
    levels = freq_levels[1][_counter_index(shingle_hashes)]
    keys = (
        np.where(levels > 0, 128 + levels, word_level_sums).astype(np.uint64) << 56
        | shingle_hashes >> 8
    )[valid_idx]

    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        keys[start:end].sort()
    is_run_start = flag_run_starts(keys, np.repeat(np.arange(len(texts)), counts))
    return np.split(
        keys[is_run_start], np.searchsorted(np.flatnonzero(is_run_start), ends[:-1])
    )


def _hash_shingles(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, sliding-window hashes, indices of the windows that are shingles, and counts per text."""
    # Pad short texts to one full shingle. The uppercase padding token cannot occur in lowercased text.
    word_hashes, offsets = hash_words(
        [text.lower() + b" END" * (shingle_words - 1) for text in texts]
    )
    word_counts = np.diff(offsets) - (shingle_words - 1)
    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return (
        word_hashes,
        reduce_sliding_windows(word_hashes, shingle_words),
        concat_ranges(offsets[:-1], counts),
        counts,
    )


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (COUNTERS - 1)


def _prefix_length(size: int | np.ndarray, min_jaccard: Fraction) -> int | np.ndarray:
    """Return the prefix length: one more than the maximum number of a set's shingles that a matching set can lack."""
    return (
        size
        * (min_jaccard.denominator - min_jaccard.numerator)
        // min_jaccard.denominator
        + 1
    )


def assign_cells(
    distinct_sets: DataFrame, min_jaccard: Fraction, group_sets: int
) -> DataFrame:
    """Return the ``cells`` of each set that passes the prefix filter.

    A shingle's cell is the minimum set id in its posting list. Each entry holds the ``cell``, the ``positions`` of the
    cell's shingles in this set, and the number of ``groups`` that the cell is split into.

    Each extra shingle added to both prefixes raises the prefix overlap required of a matching pair by one. This filters
    out the many documents that share only a passage before any text is shuffled.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()

    def prefix_length(size: Column) -> Column:
        return F.floor(size * (denominator - numerator) / denominator) + 1

    min_match_size = F.ceil(F.col("size") * numerator / denominator)
    postings = distinct_sets.select(
        "set_id", "size", F.posexplode("prefix").alias("position", "shingle")
    )
    shared_shingles = checkpoint_and_free_shuffles(
        postings.groupBy("shingle")
        .agg(F.min("set_id").alias("cell"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
        .drop("holders")
    )
    memberships = checkpoint_and_free_shuffles(
        postings.join(shared_shingles, "shingle")
        .repartition("set_id")
        .groupBy("cell", "set_id", "size")
        .agg(F.collect_list("position").alias("positions"))
        .withColumn(
            "shared", F.sum(F.size("positions")).over(Window.partitionBy("set_id"))
        )
        .filter(
            F.col("shared")
            > F.floor(prefix_length(min_match_size) / PREFIX_SHINGLES_PER_EXTRA)
        )
        .filter(F.array_min("positions") < prefix_length(F.col("size")))
    )
    cells = memberships.groupBy("cell").agg(
        _required_group_count(group_sets).alias("groups"), F.count("*").alias("sets")
    )
    return (
        memberships.join(cells.filter(F.col("sets") > 1).checkpoint(), "cell")
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("cell", "positions", "groups")).alias("cells"))
    )


def regroup_around_largest_components(
    memberships: DataFrame, roots: DataFrame, group_sets: int
) -> DataFrame:
    """Regroup each cell so that every pair of sets shares a tile unless both are in the cell's largest component.

    Returns the ``cells`` of each set: the ``cell``, its ``positions``, the set's ``group`` and the ``other_groups`` to
    compare it with. Sets outside the largest component get the lowest group ids and are compared with all groups; sets
    inside it are compared only with those outside groups. Cells with a single component are complete and are omitted.
    """
    labelled = (
        memberships.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(*memberships.columns, F.coalesce("parent", "set_id").alias("root"))
        .checkpoint()
    )
    # Both sides of each join on cell are checkpointed, so AQE can split partitions skewed by a large cell.
    largest = (
        labelled.groupBy("cell", "root")
        .agg(F.count("*").alias("sets"))
        .groupBy("cell")
        .agg(F.max_by("root", F.struct("sets", "root")).alias("largest_root"))
        .checkpoint()
    )
    flagged = (
        labelled.join(largest, "cell")
        .withColumn("is_outside", F.col("root") != F.col("largest_root"))
        .checkpoint()
    )
    is_outside = F.col("is_outside")
    n_groups = F.col("groups")
    n_outer_groups = F.col("outer_groups")
    unresolved_cells = (
        flagged.groupBy("cell", "is_outside")
        .agg(_required_group_count(group_sets).alias("groups"))
        .groupBy("cell")
        .agg(
            F.sum(n_groups).alias("groups"),
            F.sum(F.when(is_outside, n_groups)).alias("outer_groups"),
        )
        .filter(n_outer_groups > 0)
        .checkpoint()
    )
    set_id_hash = F.xxhash64("set_id")
    assignment = F.struct(
        "cell",
        "positions",
        F.when(is_outside, F.pmod(set_id_hash, n_outer_groups))
        .otherwise(n_outer_groups + F.pmod(set_id_hash, n_groups - n_outer_groups))
        .alias("group"),
        F.sequence(
            F.lit(0), F.when(is_outside, n_groups).otherwise(n_outer_groups) - 1
        ).alias("other_groups"),
    )
    return (
        flagged.join(unresolved_cells, "cell")
        .groupBy("set_id")
        .agg(F.collect_list(assignment).alias("cells"))
    )


def _required_group_count(group_sets: int) -> Column:
    """Return an aggregate expression for the number of groups needed to bound both sets and shingles per group."""
    return F.ceil(
        F.greatest(
            F.count("*") / group_sets,
            F.least(F.sum("size") / SHINGLES_PER_GROUP, F.count("*")),
        )
    )


def join_tile(
    rows: Sequence[dict], min_jaccard: Fraction
) -> list[tuple[int, int, int]]:
    """Join the sets of one tile. Return each linked set's id, its local component's minimum id and its link count.

    A pair is counted only in the cell of its first common shingle, and within that cell only in the tile of its two
    groups, so link counts can be summed across tiles without double counting.
    """
    rows = sorted(rows, key=lambda row: len(row["shingles"]))
    set_ids, copies, groups = (
        np.array([row[name] for row in rows]) for name in ("set_id", "copies", "group")
    )
    index = TileIndex([row["shingles"] for row in rows], min_jaccard)
    link_counts = np.zeros(len(rows), np.int64)
    labels = np.arange(len(rows))
    for probe, row in enumerate(rows[1:], 1):
        candidates = index.candidates(probe, np.array(row["positions"]))
        candidates = candidates[groups[candidates] == row["other_group"]]
        if len(candidates) == 0:
            continue
        min_overlaps = index.overlap_needed(index.sizes[probe], index.sizes[candidates])
        matches = candidates[index.overlaps(probe)[candidates] >= min_overlaps]
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        labels[np.isin(labels, labels[matches])] = probe

    roots = set_ids.copy()
    np.minimum.at(roots, labels, set_ids)
    return [
        row
        for row in zip(set_ids.tolist(), roots[labels].tolist(), link_counts.tolist())
        if row[2]
    ]


class TileIndex:
    """Inverted index over a tile's sets, which must be in ascending size order and are identified by position."""

    def __init__(self, sets: Sequence[np.ndarray], min_jaccard: Fraction):
        self.ratio = min_jaccard
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.scale = self.sizes[-1] + 1
        set_idx = np.repeat(np.arange(len(sets)), self.sizes)
        positions = concat_ranges(np.zeros_like(self.sizes), self.sizes)

        # Full posting lists, for counting overlaps. From here on, shingles are encoded as posting list indices.
        hashes = np.concatenate(sets)
        order = np.argsort(hashes)
        is_list_start = flag_run_starts(hashes[order])
        shingle_ids = np.empty(len(hashes), np.int64)
        shingle_ids[order] = np.cumsum(is_list_start) - 1
        self.sets = np.split(shingle_ids, np.cumsum(self.sizes)[:-1])
        self.holders = set_idx[order]
        self.list_starts = np.flatnonzero(np.append(is_list_start, True))

        # Prefix posting lists, for candidate generation: split into blocks by set size, each sorted by position.
        entries = np.flatnonzero(
            positions < _prefix_length(self.sizes, min_jaccard)[set_idx]
        )
        block_keys = shingle_ids[entries] * self.scale + self.sizes[set_idx[entries]]
        order = np.lexsort((positions[entries], block_keys))
        entries = entries[order]
        is_block_start = flag_run_starts(block_keys[order])
        self.block_keys = block_keys[order][is_block_start]
        self.block_starts = np.flatnonzero(is_block_start)
        self.entry_keys = (np.cumsum(is_block_start) - 1) * self.scale + positions[
            entries
        ]
        self.entry_owners = set_idx[entries]

        # Track each set's nearest processed set by symmetric difference, starting with the empty set at index -1.
        self.sets.append(shingle_ids[:0])
        self.answers = {-1: np.zeros(len(sets), np.int64)}
        self.nearest, self.differences = np.full(len(sets), -1), self.sizes.copy()

    def overlap_needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap at which sets of these sizes meet the threshold."""
        return -(
            -self.ratio.numerator
            * (size + other_sizes)
            // (self.ratio.numerator + self.ratio.denominator)
        )

    def candidates(self, probe: int, positions: np.ndarray) -> np.ndarray:
        """Return earlier sets that pass the length and positional filters and first overlap at one of ``positions``."""
        size, (numerator, denominator) = (
            self.sizes[probe],
            self.ratio.as_integer_ratio(),
        )
        probe_positions = np.arange(positions.max() + 1)
        list_keys = self.sets[probe][probe_positions] * self.scale
        # Length filter: a later probe position leaves less possible overlap, which lowers the maximum candidate size.
        min_size = -(-size * numerator // denominator)
        max_sizes = np.minimum(
            (size - probe_positions) * (numerator + denominator) // numerator - size,
            size,
        )
        first_blocks = np.searchsorted(self.block_keys, list_keys + min_size)
        block_counts = np.maximum(
            np.searchsorted(self.block_keys, list_keys + max_sizes, "right")
            - first_blocks,
            0,
        )
        blocks = concat_ranges(first_blocks, block_counts)

        # Positional filter: scan each block only up to the last position that can still reach the required overlap.
        other_sizes = self.block_keys[blocks] % self.scale
        last_keys = (
            blocks * self.scale + other_sizes - self.overlap_needed(size, other_sizes)
        )
        entry_counts = (
            np.searchsorted(self.entry_keys, last_keys, "right")
            - self.block_starts[blocks]
        )
        hits = self.entry_owners[concat_ranges(self.block_starts[blocks], entry_counts)]

        first_hit_positions = np.full(len(self.sizes), len(probe_positions))
        np.minimum.at(
            first_hit_positions,
            hits,
            np.repeat(np.repeat(probe_positions, block_counts), entry_counts),
        )
        position_mask = np.bincount(positions, minlength=len(probe_positions) + 1) > 0
        return np.flatnonzero(position_mask[first_hit_positions[:probe]])

    def overlaps(self, probe: int) -> np.ndarray:
        """Compute the probe's overlap with every set incrementally, from the overlaps of its nearest processed set."""
        base = self.nearest[probe]
        added = np.setdiff1d(self.sets[probe], self.sets[base], assume_unique=True)
        removed = np.setdiff1d(self.sets[base], self.sets[probe], assume_unique=True)
        overlaps = self.answers[probe] = (
            self.answers[base]
            + self._count_holders(added)
            - self._count_holders(removed)
        )

        differences = self.sizes + self.sizes[probe] - 2 * overlaps
        self.nearest[differences < self.differences] = probe
        self.differences = np.minimum(differences, self.differences)
        return overlaps

    def _count_holders(self, shingle_ids: np.ndarray) -> np.ndarray:
        starts = self.list_starts[shingle_ids]
        postings = self.holders[
            concat_ranges(starts, self.list_starts[shingle_ids + 1] - starts)
        ]
        return np.bincount(postings, minlength=len(self.sizes))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a ``node`` to a smaller ``parent``.

    Each iteration points a node at its minimum parent's parent (pointer jumping) and rewires its other edges to connect
    the parents of their endpoints. The minimum node of a component has no output row.
    """
    edges = edges.filter(F.col("node") != F.col("parent")).distinct().checkpoint()
    while True:
        min_parents = (
            edges.groupBy("node").agg(F.min("parent").alias("least")).checkpoint()
        )
        paths = (
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "grandparent"), "parent", "left")
            .withColumn("grandparent", F.coalesce("grandparent", "parent"))
            .checkpoint()
        )
        is_min_parent = F.col("parent") == F.col("least")
        if (
            paths.filter(
                ~is_min_parent | (F.col("parent") != F.col("grandparent"))
            ).count()
            == 0
        ):
            return edges
        endpoint = F.when(is_min_parent, F.col("node")).otherwise(F.col("least"))
        edges = (
            paths.select(
                F.greatest(endpoint, "grandparent").alias("node"),
                F.least(endpoint, "grandparent").alias("parent"),
            )
            .filter(F.col("node") != F.col("parent"))
            .distinct()
            .checkpoint()
        )
