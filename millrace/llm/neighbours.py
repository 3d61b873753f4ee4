"""Maximum inner product search (MIPS) with one vantage-point tree per shard.

The inner product is not a metric, so each shard's vectors are scaled into the unit ball and augmented with one extra
dimension to lie on the unit sphere. In that space, a query's nearest neighbour has the largest inner product, and the
triangle inequality holds.

Vectors are sharded by direction and norm, so each shard has a narrow bounding cone. A query first searches the shard
with the highest estimated score, then only the shards whose upper bound reaches its k-th best score from that shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import as_matrix, update_top_k, search_in_tiles
from millrace.sources.tables import ensure_checkpoint_dir

LEAF_VECTORS = 128
# The centroid directions used for sharding are fitted on SAMPLE_PER_DIRECTION sampled vectors each, then broadcast.
MAX_DIRECTIONS = 1024
SAMPLE_PER_DIRECTION = 16
SHARD = ["dimension", "direction", "band", "part"]
CONES_PER_PAGE = 2**10
# Recall stays above 0.99 at this factor, even for low-dimensional vectors and widely varying norms.
RELAXATION = 1.2
# Floating-point error in distances and matrix products is far below these tolerances, so it never drops a neighbour.
DISTANCE_TOLERANCE = 1e-6
PRODUCT_TOLERANCE = 1e-11

EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding self-matches."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return search_trees(build_trees(embeddings), queries, k=20, relaxation=RELAXATION)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` (cast to doubles) and ``dimension`` for the rows that are valid for search.

    Drops rows with a null id or an ``embedding`` that is null, all zeros, or has a null or non-finite component. Valid
    rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vector = F.col("vector")
    return (
        embeddings.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(F.col("vec_id").isNotNull())
        .filter(
            F.forall(vector, lambda value: F.abs(value) < math.inf)
            & F.exists(vector, lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.max(vector).alias("vector"))
        .withColumn("dimension", F.size(vector))
    )


def build_trees(embeddings: DataFrame, shard_vectors: int = 2**12) -> DataFrame:
    """Index all valid vectors. The result is a regular table that can be saved and searched repeatedly.

    Shards are keyed by the `SHARD` columns: the dimension, the nearest centroid direction, a norm band spanning a
    factor of four, and a hash-based part that splits groups too large for one task. Rows are numbered by ``place`` so
    that each tree node is a contiguous range, with the half nearer its vantage point first. The first row of the far
    half stores the node's ``vantage`` position and median ``radius``. The shard's first row stores its ``cone``.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vectors = filter_valid_vectors(embeddings).checkpoint()
    n_centroids = min(math.ceil(4 * vectors.count() / shard_vectors), MAX_DIRECTIONS)
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(SAMPLE_PER_DIRECTION * n_centroids)
        .toArrow()
    )
    centroids = {
        dim: fit_spherical_kmeans(unit_vecs)
        for dim, _, unit_vecs, _ in _group_by_dimension(sample["vector"])
    }
    centroids_bc = embeddings.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("direction long, band long")
    def assign_cell(batch: pa.Array) -> pa.Array:
        cells = np.zeros((2, len(batch)), np.int64)
        for dim, row_idx, unit_vecs, norms in _group_by_dimension(batch):
            cells[1, row_idx] = np.round(np.log2(norms) / 2)
            if dim in centroids_bc.value:
                cells[0, row_idx] = (unit_vecs @ centroids_bc.value[dim].T).argmax(
                    axis=1
                )
        return pa.StructArray.from_arrays(list(cells), ["direction", "band"])

    cells = (
        vectors.withColumn("cell", assign_cell("vector"))
        .select(*vectors.columns, "cell.*")
        .checkpoint()
    )
    parts = cells.groupBy(SHARD[:-1]).agg(
        F.ceil(F.count("*") / shard_vectors).alias("parts")
    )
    sharded = (
        cells.join(parts, SHARD[:-1])
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        .drop("parts")
    )
    schema = f"{sharded.schema.toDDL()}, place long, vantage long, radius double, cone array<double>"
    return (
        sharded.groupBy(SHARD)
        .applyInArrow(build_tree, schema.replace(" NOT NULL", ""))
        .checkpoint()
    )


def fit_spherical_kmeans(unit_vecs: np.ndarray) -> np.ndarray:
    """Fit spherical k-means on unit vectors with farthest-point initialization and return the centroids."""
    seed_idx = [0]
    max_similarity = unit_vecs @ unit_vecs[0]
    while len(seed_idx) < len(unit_vecs) / SAMPLE_PER_DIRECTION:
        seed_idx.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, unit_vecs @ unit_vecs[seed_idx[-1]])
    centroids = unit_vecs[seed_idx]
    for _ in range(5):
        labels = np.concatenate(
            [
                (chunk @ centroids.T).argmax(axis=1)
                for chunk in np.array_split(unit_vecs, 16)
            ]
        )
        np.add.at(centroids, labels, unit_vecs)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def build_tree(shard: pa.Table) -> pa.Table:
    """Sort a shard's rows into vantage-point tree order and add ``place``, ``vantage``, ``radius`` and ``cone``."""
    shard = shard.sort_by("vec_id")
    vectors = as_matrix(shard["vector"])
    points = _augment_to_unit_sphere(vectors)
    order = np.arange(len(points))
    vantage_idx = np.zeros(len(points), int)
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low <= LEAF_VECTORS:
            continue
        # Pick the point farthest from the parent's vantage point: it lies on the boundary, where distances vary most.
        members = order[low:high]
        middle = (low + high) // 2
        distances = _unit_vector_distances(points[members], points[members[-1]])
        distance_order = np.argsort(distances, kind="stable")
        vantage_idx[middle], radii[middle] = (
            members[-1],
            distances[distance_order[middle - low]],
        )
        order[low:high] = members[distance_order]
        stack += [(low, middle), (middle, high)]
    tree_cols = {
        "place": np.arange(len(points)),
        "vantage": np.argsort(order)[vantage_idx],
        "radius": radii,
    }
    tree_cols["cone"] = pa.array(
        [compute_bounding_cone(vectors), *[None] * (len(points) - 1)],
        pa.list_(pa.float64()),
    )
    return pa.table(
        {**dict(zip(shard.column_names, shard.take(order).columns)), **tree_cols}
    )


def compute_bounding_cone(vectors: np.ndarray) -> np.ndarray:
    """Return the cone's axis, followed by the vectors' maximum angle from it, minimum norm and maximum norm."""
    norms = np.linalg.norm(vectors, axis=1)
    unit_vecs = vectors / norms[:, None]
    total = unit_vecs.sum(axis=0)
    axis = total / np.linalg.norm(total) if total.any() else unit_vecs[0]
    return np.append(
        axis,
        [np.arccos(np.clip((unit_vecs @ axis).min(), -1, 1)), norms.min(), norms.max()],
    )


def compute_score_upper_bounds(
    queries: np.ndarray, cones: np.ndarray, shrink_factor: float
) -> np.ndarray:
    """Return each query's score upper bound in each cone, after dividing the cone angles by ``shrink_factor``."""
    norms, (angles, min_norms, max_norms) = (
        np.linalg.norm(queries, axis=1, keepdims=True),
        cones[:, -3:].T,
    )
    angles_to_axes = np.arccos(np.clip(queries / norms @ cones[:, :-3].T, -1, 1))
    cosines = (
        np.cos(np.maximum(angles_to_axes - angles / shrink_factor, 0))
        + DISTANCE_TOLERANCE
    )
    return norms * cosines * np.where(cosines > 0, max_norms, min_norms)


def search_trees(
    trees: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_queries: int = 2**12,
    pairs_scored: Accumulator | None = None,
) -> DataFrame:
    """Return each query's ``k`` largest inner products: ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Queries have the same schema as the indexed embeddings and are validated by `filter_valid_vectors`. A query's
    candidates are the vectors with the same dimension and a different id; if there are fewer than ``k``, all are
    returned. Ties are broken by ascending id. Other columns are ignored. The result is empty if either input is empty.

    Args:
        relaxation: Approximation factor. A branch is pruned unless it could hold a point this many times closer than
            the current k-th best. For distances above the node's radius, only the radius portion is scaled down.
            Shard cone angles are also divided by this factor. At 1 the search is exact; above 1 it may miss neighbours.
        pairs_scored: Accumulator for the number of pairs scored in leaf scans, which measures pruning effectiveness.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("Both k and the relaxation must be at least one.")
    ensure_checkpoint_dir(trees.sparkSession)
    queries = (
        filter_valid_vectors(queries)
        .withColumnRenamed("vec_id", "query_id")
        .withColumn("floor", F.lit(-math.inf))
    )
    queries = queries.checkpoint()
    # There is one cone per shard. Compare queries with one page at a time, so the cones need not all fit in memory.
    cones = trees.filter(F.col("place") == 0).select(*SHARD, "cone").checkpoint()
    n_pages = max(1, math.ceil(cones.count() / CONES_PER_PAGE))
    cones = cones.withColumn("page", F.pmod(F.xxhash64(*SHARD), F.lit(n_pages)))

    def route(query_df: DataFrame, best_only: bool) -> DataFrame:
        def select_shards(block: pa.Table, page: pa.Table) -> pa.Table:
            shrink_factor = math.inf if best_only else relaxation
            bounds = compute_score_upper_bounds(
                as_matrix(block["vector"]), as_matrix(page["cone"]), shrink_factor
            )
            thresholds = bounds.max(axis=1) if best_only else block["floor"].to_numpy()
            rows, cols = np.nonzero(bounds >= thresholds[:, None])
            shard_keys = {name: page[name].take(cols) for name in SHARD}
            return pa.table(
                {
                    "query_id": block["query_id"].take(rows),
                    **shard_keys,
                    "bound": bounds[rows, cols],
                }
            )

        paged_queries = query_df.withColumn(
            "page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1).cast("long")))
        )
        schema = "query_id long, dimension int, direction long, band long, part long, bound double"
        return search_in_tiles(
            paged_queries,
            cones,
            ["dimension", "page"],
            select_shards,
            schema,
            block_queries,
        )

    def search_block(block: pa.Table, tree: pa.Table) -> pa.Table:
        return search_tree(tree.sort_by("place"), block, k, relaxation, pairs_scored)

    def search_shards(routes: DataFrame, query_df: DataFrame) -> DataFrame:
        routed_queries = (
            routes.select("query_id", *SHARD)
            .checkpoint()
            .join(query_df.drop("dimension"), "query_id")
        )
        schema = "query_id long, vec_id long, score double"
        return search_in_tiles(
            routed_queries,
            trees.drop("cone"),
            SHARD,
            search_block,
            schema,
            block_queries,
        )

    best_shard = F.max(F.struct("bound", *SHARD)).alias("shard")
    best_routes = (
        route(queries, True)
        .groupBy("query_id")
        .agg(best_shard)
        .select("query_id", "shard.*")
        .checkpoint()
    )
    initial_hits = search_shards(best_routes, queries).checkpoint()
    kth_scores = initial_hits.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("kth")
    )
    queries = (
        queries.join(kth_scores, "query_id", "left")
        .withColumn("floor", F.greatest("floor", "kth"))
        .checkpoint()
    )
    remaining_hits = search_shards(
        route(queries, False).join(best_routes, ["query_id", *SHARD], "left_anti"),
        queries,
    )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        initial_hits.unionByName(remaining_hits)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def search_tree(
    tree: pa.Table,
    block: pa.Table,
    k: int,
    relaxation: float,
    pairs_scored: Accumulator | None = None,
) -> pa.Table:
    """Search one tree for the top ``k`` neighbours of a block of queries at once, pruning branches per query."""
    ids = tree["vec_id"].to_numpy()
    vectors = as_matrix(tree["vector"])
    query_ids = block["query_id"].to_numpy()
    queries = as_matrix(block["vector"])
    min_scores = block["floor"].to_numpy()
    vantage_idx = tree["vantage"].to_numpy()
    radii = tree["radius"].to_numpy()
    points = _augment_to_unit_sphere(vectors)
    query_norms = np.linalg.norm(queries, axis=1)
    query_points = np.pad(queries / query_norms[:, None], ((0, 0), (0, 1)))
    max_scores = query_norms * np.linalg.norm(vectors, axis=1).max()
    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)

    def get_score_thresholds(active: np.ndarray) -> np.ndarray:
        return np.maximum(best_scores[active, -1], min_scores[active])

    def iter_leaves(
        low: int, high: int, active: np.ndarray, factor: float
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        if high - low <= LEAF_VECTORS:
            yield low, high, active
            return
        middle = (low + high) // 2
        signed_distance = (
            _unit_vector_distances(query_points[active], points[vantage_idx[middle]])
            - radii[middle]
        )
        for child_low, child_high, min_distance in (
            (low, middle, signed_distance),
            (middle, high, -signed_distance),
        ):
            kth_distance = np.sqrt(
                np.maximum(2 - 2 * get_score_thresholds(active) / max_scores[active], 0)
            )
            # Tightly clustered points are nearly equidistant from a query, e.g. when one high-norm vector sets the
            # shard's scale. Relax only the part of the distance that can distinguish them: at most the node's radius.
            slack = np.minimum(kth_distance, radii[middle]) * (1 - 1 / factor)
            search_radius = 0 if factor == math.inf else kth_distance - slack
            child_active = active[min_distance <= search_radius + DISTANCE_TOLERANCE]
            if len(child_active):
                yield from iter_leaves(child_low, child_high, child_active, factor)

    def scan_leaf(low: int, high: int, active: np.ndarray) -> None:
        thresholds = (
            get_score_thresholds(active) - PRODUCT_TOLERANCE * max_scores[active]
        )
        is_candidate = queries[active] @ vectors[low:high].T >= thresholds[:, None]
        if pairs_scored is not None:
            pairs_scored.add(is_candidate.size)
        query_idx, vector_idx = np.nonzero(
            is_candidate & (query_ids[active, None] != ids[low:high])
        )
        query_idx, vector_idx = active[query_idx], vector_idx + low
        # Sum in a fixed order so identical vectors get identical scores, which a matrix product does not guarantee.
        scores = sum(
            queries[query_idx, axis] * vectors[vector_idx, axis]
            for axis in range(queries.shape[1])
        )
        update_top_k(best_scores, best_ids, query_idx, scores, ids[vector_idx])

    # Scan the leaf containing each query first, so the full traversal starts with a tight bound.
    all_query_idx = np.arange(len(queries))
    scanned_by_leaf = {}
    for low, high, active in iter_leaves(0, len(ids), all_query_idx, math.inf):
        scan_leaf(low, high, active)
        scanned_by_leaf[low] = active
    for low, high, active in iter_leaves(0, len(ids), all_query_idx, relaxation):
        scan_leaf(
            low,
            high,
            np.setdiff1d(active, scanned_by_leaf.get(low, []), assume_unique=True),
        )

    rows, ranks = np.nonzero(best_scores > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": best_ids[rows, ranks],
            "score": best_scores[rows, ranks],
        }
    )


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each distinct dimension with its row indices, unit vectors and norms."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims).tolist():
        row_idx = np.flatnonzero(dims == dim)
        matrix = as_matrix(vectors.take(row_idx))
        norms = np.linalg.norm(matrix, axis=1)
        yield dim, row_idx, matrix / norms[:, None], norms


def _augment_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return np.column_stack(
        [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
    )


def _unit_vector_distances(
    unit_points: np.ndarray, unit_point: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_points @ unit_point), 0))
