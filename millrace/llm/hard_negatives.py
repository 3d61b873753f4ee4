"""Exact hard negative mining for contrastive training, using a geometric near-neighbour access tree (GNAT).

Each node has several split points, and each vector is assigned to the subtree of the nearest one. Every split point
stores the range of its distances to each sibling's subtree. A window of inner products maps to an annulus of distances
around the anchor, so a subtree is pruned if any range does not intersect that annulus. Leaves are scored exactly.

The index is sharded by the root's subtrees, and an anchor is routed only to those that the root cannot prune.
Vectors are quantized to integers so that scores and ties do not depend on summation order.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import as_matrix, update_top_k, search_in_tiles
from millrace.sources.tables import ensure_checkpoint_dir

DEGREE = 12
LEAF_VECTORS = 256
# The root's range table is broadcast, and takes 16 MB at this many split points.
MAX_ROOT_DEGREE = 1024
TILE_WINDOWS = 4096
# Below this squared norm, every sum of products is an integer that is exactly representable as a double.
MAX_SQUARED_LENGTH = 2**51
# Relative tolerance, well above the rounding error in a sum of square roots, so rounding never prunes a subtree.
TOLERANCE = 1e-9

TRIPLETS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

HARD_NEGATIVES_SQL = """
WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS same_label,
           list_inner_product(a.vector, c.vector)::BIGINT AS score
    FROM usable a JOIN usable c ON a.vec_id <> c.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scored WHERE same_label QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n ON p.anchor_id = n.anchor_id
WHERE NOT n.same_label AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""


class Node(NamedTuple):
    """A node's split points, with distance and norm bounds for their subtrees."""

    points: np.ndarray  # shape (split point, component)
    ranges: (
        np.ndarray
    )  # shape (subtree, min/max, split point): distances from the split point to the subtree
    lengths: (
        np.ndarray
    )  # shape (subtree, min/max): squared norms of the subtree's vectors


class Index(NamedTuple):
    """The broadcast root node, the number of shards per subtree, and one row per shard holding its local tree."""

    root: Broadcast
    shard_counts: list[int]
    shards: DataFrame


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ten hard negatives for each of five positives of every embedding whose id is divisible by 100."""
    return mine_hard_negatives(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    scale: float = 256,
    shard_vectors: int = 2**13,
    pairs_scored: Accumulator | None = None,
) -> DataFrame:
    """Find each anchor's top positives (same ``label``), and the top negatives (other labels) scoring below each one.

    A row's score is the inner product of its ``embedding`` and the anchor's, after each component is multiplied by
    ``scale`` and rounded down. Rows are ranked by descending score, then ascending ``vec_id``. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``, with fewer rows if too few
    candidates qualify.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the greatest by label and vector. Shorter vectors are zero-padded. Other columns are ignored, and empty
    input returns an empty result. A norm too large for exact scoring raises an error; lower ``scale`` to avoid it.

    Args:
        is_anchor: Predicate that selects the anchor rows of ``embeddings``.
        window_percent: Inclusive bounds on a negative's score, as percentages of the positive's score.
        pairs_scored: Accumulates the number of scores computed in the leaves, to measure how well the tree prunes.
    """
    if num_positives < 1 or num_negatives < 1:
        raise ValueError("At least one positive and one negative must be asked for.")
    vectors, count = quantize_embeddings(embeddings, is_anchor, scale)
    if count == 0:
        return embeddings.sparkSession.createDataFrame([], TRIPLETS)
    index = build_index(vectors, count, shard_vectors)
    anchors = vectors.filter(F.col("is_anchor")).select(
        F.col("vec_id").alias("query_id"), "label", "vector"
    )

    unbounded = {
        "window_id": F.col("query_id"),
        "low": F.lit(-math.inf),
        "high": F.lit(math.inf),
    }
    pairs = search_windows(
        index, anchors.withColumns(unbounded), num_positives, True, pairs_scored
    ).select(
        "query_id",
        F.col("vec_id").alias("window_id"),
        F.col("score").alias("positive_score"),
    )
    pairs = pairs.checkpoint()

    score = F.col("positive_score").cast("decimal(20)")
    low = F.ceil(score * window_percent[0] / 100)
    high = F.floor(score * window_percent[1] / 100)
    windows = pairs.withColumns(
        {"low": low.cast("double"), "high": high.cast("double")}
    ).drop("positive_score")
    windows = windows.filter(F.col("low") <= F.col("high")).join(anchors, "query_id")
    return (
        search_windows(index, windows, num_negatives, False, pairs_scored)
        .join(pairs, ["query_id", "window_id"])
        .select(
            F.col("query_id").alias("anchor_id"),
            F.col("window_id").alias("positive_id"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )


def quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> tuple[DataFrame, int]:
    """Return the valid rows (``vec_id``, ``label``, ``is_anchor`` and an integer ``vector``) and their count."""
    ensure_checkpoint_dir(embeddings.sparkSession)
    vector = F.col("vector")
    max_norm = math.sqrt(MAX_SQUARED_LENGTH)
    error = F.raise_error("A vector is too long for exact scores at this scale.")
    quantized = F.transform(
        vector,
        lambda x: F.when(F.abs(x * scale) < max_norm, F.floor(x * scale)).otherwise(
            error
        ),
    )
    valid = (
        embeddings.select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("long"),
            F.col("embedding").cast("array<double>").alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        .dropna(subset=["vec_id", "label"])
        .filter(F.forall(vector, lambda x: F.abs(x) < math.inf))
        .groupBy("vec_id")
        .agg(
            F.max(
                F.struct(
                    "label", quantized.cast("array<int>").alias("vector"), "is_anchor"
                )
            ).alias("row")
        )
        .select("vec_id", "row.*")
        .checkpoint()
    )
    count, dimension = valid.agg(
        F.count("*"), F.greatest(F.max(F.size(vector)), F.lit(1))
    ).first()
    return (
        valid.withColumn(
            "vector",
            F.concat(vector, F.array_repeat(F.lit(0), dimension - F.size(vector))),
        ),
        count,
    )


def build_index(vectors: DataFrame, count: int, shard_vectors: int) -> Index:
    """Build a sharded index over all rows. Only the root's split points use a sample, of three rows per point."""
    sc = vectors.sparkSession.sparkContext
    degree = min(math.ceil(4 * count / shard_vectors), MAX_ROOT_DEGREE)
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(3 * degree)
        .select("vector")
        .toArrow()
    )
    points = sc.broadcast(
        select_farthest_points(as_matrix(sample["vector"]).astype(float), degree)
    )

    @F.arrow_udf("long")
    def assign_subtree(batch: pa.Array) -> pa.Array:
        return pa.array(
            compute_pairwise_distances(
                as_matrix(batch).astype(float), points.value
            ).argmin(axis=1)
        )

    assigned = vectors.select(
        "vec_id", "label", "vector", assign_subtree("vector").alias("subtree")
    ).checkpoint()
    sizes = dict(assigned.groupBy("subtree").count().collect())
    # Split a subtree across several shards if it is too large for one task, e.g. many duplicates of one vector.
    shard_counts = [
        math.ceil(sizes[subtree] / shard_vectors)
        for subtree in range(len(points.value))
    ]

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        matrix = as_matrix(rows["vector"]).astype(float)
        sq_norms = compute_squared_norms(matrix)
        root_distances = compute_pairwise_distances(matrix, points.value)
        if sq_norms.max() >= MAX_SQUARED_LENGTH:
            raise ValueError("A vector is too long for exact scores at this scale.")
        order, nodes = build_tree(matrix)
        rows = rows.take(order)
        return pa.table(
            {
                **{name: rows[name][:1] for name in ("subtree", "shard")},
                "least": [np.append(root_distances.min(axis=0), sq_norms.min())],
                "greatest": [np.append(root_distances.max(axis=0), sq_norms.max())],
                **{name: [rows[name].to_numpy()] for name in ("vec_id", "label")},
                "components": [as_matrix(rows["vector"]).ravel()],
                "nodes": pa.array([nodes], pa.list_(pa.list_(pa.float64()))),
            }
        )

    schema = """
        subtree long, shard long, least array<double>, greatest array<double>,
        vec_id array<long>, label array<long>, components array<int>, nodes array<array<double>>
    """
    shard = F.pmod(
        F.xxhash64("vec_id"), F.lit(shard_counts)[F.col("subtree").cast("int")]
    )
    shards = (
        assigned.withColumn("shard", shard)
        .groupBy("subtree", "shard")
        .applyInArrow(build_shard, schema)
    )
    shards = shards.checkpoint()

    bounds = (
        shards.select("subtree", F.posexplode(F.arrays_zip("least", "greatest")))
        .groupBy("subtree", "pos")
        .agg(F.min("col.least").alias("least"), F.max("col.greatest").alias("greatest"))
        .toArrow()
        .sort_by([("subtree", "ascending"), ("pos", "ascending")])
    )
    table = np.stack(
        [
            bounds[side].to_numpy().reshape(len(shard_counts), -1)
            for side in ("least", "greatest")
        ],
        axis=1,
    )
    root = sc.broadcast(Node(points.value, table[:, :, :-1], table[:, :, -1]))
    return Index(root, shard_counts, shards.drop("least", "greatest"))


def build_tree(matrix: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a tree, returning a vector order in which each subtree is contiguous, and the packed internal nodes.

    A packed node holds its degree, its subtree offsets, and then the flattened arrays of its `Node`.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(matrix))
    nodes = []
    stack = [(0, len(matrix))]
    while stack:
        low, high = stack.pop()
        vectors = matrix[order[low:high]]
        if len(vectors) <= LEAF_VECTORS:
            continue
        points = select_farthest_points(
            vectors[rng.choice(len(vectors), 3 * DEGREE)], DEGREE
        )
        if len(points) == 1:
            continue
        distances = compute_pairwise_distances(vectors, points)
        subtree_order = np.argsort(distances.argmin(axis=1), kind="stable")
        distances, sq_norms = (
            distances[subtree_order],
            compute_squared_norms(vectors)[subtree_order],
        )
        offsets = np.searchsorted(distances.argmin(axis=1), np.arange(len(points) + 1))
        ranges, norm_ranges = (
            np.stack(
                [
                    ufunc.reduceat(values, offsets[:-1])
                    for ufunc in (np.minimum, np.maximum)
                ],
                axis=1,
            )
            for values in (distances, sq_norms)
        )
        order[low:high] = order[low:high][subtree_order]
        nodes.append(
            np.concatenate(
                [
                    [len(points)],
                    low + offsets,
                    points.ravel(),
                    ranges.ravel(),
                    norm_ranges.ravel(),
                ]
            )
        )
        stack += zip(low + offsets[:-1], low + offsets[1:])
    return order, nodes


def unpack_nodes(
    packed: Iterable[np.ndarray], dim: int
) -> dict[tuple[int, int], tuple[list[int], Node]]:
    """Unpack a tree's internal nodes into a mapping from vector range to (subtree offsets, node)."""
    nodes = {}
    for values in packed:
        degree = int(values[0])
        offsets, points, ranges, sq_norms = np.split(
            values[1:], np.cumsum([degree + 1, degree * dim, 2 * degree**2])
        )
        offsets = offsets.astype(int).tolist()
        node = Node(
            points.reshape(degree, -1),
            ranges.reshape(degree, 2, degree),
            sq_norms.reshape(degree, 2),
        )
        nodes[offsets[0], offsets[-1]] = offsets, node
    return nodes


def select_farthest_points(candidates: np.ndarray, degree: int) -> np.ndarray:
    """Select up to ``degree`` distinct candidates by greedy farthest-point sampling."""
    selected = [0]
    min_dists = compute_pairwise_distances(candidates, candidates[:1])[:, 0]
    while len(selected) < degree and min_dists.max() > 0:
        selected.append(min_dists.argmax())
        min_dists = np.minimum(
            min_dists,
            compute_pairwise_distances(candidates, candidates[selected[-1:]])[:, 0],
        )
    return candidates[selected]


def compute_squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def compute_pairwise_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each row to each point."""
    return np.sqrt(
        np.maximum(
            compute_squared_norms(rows)[:, None]
            + compute_squared_norms(points)
            - 2 * rows @ points.T,
            0,
        )
    )


def may_contain_score_range(
    node: Node,
    subtree: int,
    distances: np.ndarray,
    sq_norms: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return a mask of the anchors for which a subtree may contain a score between ``low`` and ``high``.

    ``distances`` holds each anchor's distances to the split points. Since ``|a - b|^2 = |a|^2 + |b|^2 - 2 * score``,
    the score window is an annulus around the anchor. By the triangle inequality, each split point bounds the subtree
    to a range of distances, and all of these ranges must intersect the annulus.
    """
    (min_dists, max_dists), (min_sq_norm, max_sq_norm) = (
        node.ranges[subtree],
        node.lengths[subtree],
    )
    inner_radius = np.sqrt(np.maximum(sq_norms + min_sq_norm - 2 * high, 0))
    outer_sq = sq_norms + max_sq_norm - 2 * low
    lower = np.maximum(min_dists - distances, distances - max_dists).max(axis=1)
    upper = (distances + max_dists).min(axis=1)
    epsilon = TOLERANCE * (distances.max(axis=1) + max_dists.max())
    return (
        (outer_sq >= 0)
        & (lower - epsilon <= np.sqrt(np.maximum(outer_sq, 0)))
        & (upper + epsilon >= inner_radius)
    )


def search_windows(
    index: Index,
    windows: DataFrame,
    k: int,
    same_label: bool,
    pairs_scored: Accumulator | None = None,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` rows in each score window, excluding its anchor.

    A window has the ``query_id``, ``label`` and ``vector`` of its anchor, a ``window_id``, and ``low`` and ``high``.
    One shard of the nearest subtree is searched first, and its k-th score raises the lower bound for all other shards.
    """
    root = index.root
    shard_counts = index.shard_counts
    key = ["query_id", "window_id"]

    @F.arrow_udf("long")
    def assign_subtree(vectors: pa.Array) -> pa.Array:
        return pa.array(
            compute_pairwise_distances(
                as_matrix(vectors).astype(float), root.value.points
            ).argmin(axis=1)
        )

    @F.arrow_udf("array<long>")
    def find_candidate_subtrees(
        vectors: pa.Array, low: pa.Array, high: pa.Array
    ) -> pa.Array:
        anchors = as_matrix(vectors).astype(float)
        window = (
            compute_pairwise_distances(anchors, root.value.points),
            compute_squared_norms(anchors),
            low.to_numpy(),
            high.to_numpy(),
        )
        mask = np.column_stack(
            [
                may_contain_score_range(root.value, subtree, *window)
                for subtree in range(len(shard_counts))
            ]
        )
        return pa.array(map(np.flatnonzero, mask), pa.list_(pa.int64()))

    def search_tile(tile: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(shard, tile, k, same_label, pairs_scored)

    def run_queries(queries: DataFrame) -> DataFrame:
        schema = "query_id long, window_id long, vec_id long, score long"
        return search_in_tiles(
            queries,
            index.shards,
            ["subtree", "shard"],
            search_tile,
            schema,
            TILE_WINDOWS,
        )

    num_shards = F.lit(shard_counts)[F.col("subtree").cast("int")].cast("long")
    initial_queries = windows.withColumn("subtree", assign_subtree("vector"))
    initial_queries = initial_queries.withColumn(
        "shard", F.pmod(F.xxhash64("query_id"), num_shards)
    ).checkpoint()
    initial_matches = run_queries(initial_queries).checkpoint()

    kth_scores = initial_matches.groupBy(key).agg(
        F.when(F.count("*") == k, F.min("score")).alias("kth")
    )
    narrowed = (
        initial_queries.join(kth_scores, key, "left")
        .withColumns(
            {"low": F.greatest("low", "kth"), "home": F.struct("subtree", "shard")}
        )
        .withColumn("subtrees", find_candidate_subtrees("vector", "low", "high"))
        .checkpoint()
    )
    fanout_queries = (
        narrowed.withColumn("subtree", F.explode("subtrees"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .filter(F.struct("subtree", "shard") != F.col("home"))
        .select(initial_queries.columns)
    )
    rank_window = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    ranked = initial_matches.unionByName(run_queries(fanout_queries)).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k)


def search_shard(
    shard: pa.Table,
    tile: pa.Table,
    k: int,
    same_label: bool,
    pairs_scored: Accumulator | None = None,
) -> pa.Table:
    """Search one shard's tree for a batch of windows, raising each lower bound to the k-th best score so far."""
    ids, labels, components = (
        shard[name][0].values.to_numpy() for name in ("vec_id", "label", "components")
    )
    matrix = components.reshape(len(ids), -1).astype(float)
    anchors = as_matrix(tile["vector"]).astype(float)
    nodes = unpack_nodes(
        (node.values.to_numpy() for node in shard["nodes"][0]), matrix.shape[1]
    )
    anchor_ids, anchor_labels, low, high = (
        tile[name].to_numpy() for name in ("query_id", "label", "low", "high")
    )
    sq_norms = compute_squared_norms(anchors)
    best_scores = np.full((len(anchors), k), -np.inf)
    best_ids = np.zeros((len(anchors), k), np.int64)

    def get_min_scores(active: np.ndarray) -> np.ndarray:
        return np.maximum(low[active], best_scores[active, -1])

    def scan_leaf(start: int, stop: int, active: np.ndarray) -> None:
        scores = anchors[active] @ matrix[start:stop].T
        if pairs_scored is not None:
            pairs_scored.add(scores.size)
        rows, cols = np.nonzero(
            (scores >= get_min_scores(active)[:, None]) & (scores <= high[active, None])
        )
        scores = scores[rows, cols]
        rows = active[rows]
        cols = cols + start
        mask = ((labels[cols] == anchor_labels[rows]) == same_label) & (
            ids[cols] != anchor_ids[rows]
        )
        mask &= (scores > best_scores[rows, -1]) | (ids[cols] < best_ids[rows, -1])
        update_top_k(best_scores, best_ids, rows[mask], scores[mask], ids[cols[mask]])

    def iter_subtrees(
        offsets: Sequence[int], node: Node, active: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        distances = compute_pairwise_distances(anchors[active], node.points)
        for subtree in np.argsort(distances.min(axis=0)):
            mask = may_contain_score_range(
                node,
                subtree,
                distances,
                sq_norms[active],
                get_min_scores(active),
                high[active],
            )
            if mask.any():
                yield offsets[subtree], offsets[subtree + 1], active[mask]

    stack = [iter([(0, len(ids), np.arange(len(anchors)))])]
    while stack:
        start, stop, active = next(stack[-1], (0, 0, None))
        if active is None:
            stack.pop()
        elif (start, stop) in nodes:
            stack.append(iter_subtrees(*nodes[start, stop], active))
        else:
            # Scan in batches: duplicate vectors cannot be split, so a leaf can be arbitrarily large.
            for batch_start in range(start, stop, LEAF_VECTORS):
                scan_leaf(batch_start, min(batch_start + LEAF_VECTORS, stop), active)

    rows, ranks = np.nonzero(best_scores > -np.inf)
    matches = {
        "vec_id": best_ids[rows, ranks],
        "score": best_scores[rows, ranks].astype(np.int64),
    }
    return pa.table(
        {
            "query_id": anchor_ids[rows],
            "window_id": tile["window_id"].take(rows),
            **matches,
        }
    )
