"""Product features and their text embedding: TF-IDF vectors reduced by a truncated SVD.

Feature hashing maps every word to one of a fixed number of ids, which bounds the model size without dropping words.
As the vocabulary approaches that number, hash collisions make some words share a weight and loadings. The model is a
table with the ``idf`` and the ten ``loadings`` of each id.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.user_features import (
    CSV_FORMAT,
    EXACT_COLUMN_NAMES,
    fit_bounds,
    fit_categories,
    min_max_scale,
)
from millrace.sources.schemas import DOCUMENTS, SHOP_PRODUCTS
from millrace.sources.tables import new_run_dir, clone_session

COFFEE_IDS = [189, 190, 191, 192, 193, 194]

TEXT_COMPONENTS = 10
WORD_IDS = 2**17

# SVD settings: the block size per pass over the corpus, and the number of leading vectors retained at each restart.
# Iteration stops when none of the leading squared singular values increases by more than the relative tolerance.
DIRECTIONS_PER_PASS = 24
DIRECTIONS_KEPT = 48
TOLERANCE = 0.002

# Each task splits its partial sums into this many chunks, which are reduced in parallel and collected only once.
SUM_PIECES = 1024
# Partial sums take up to 25 MB per task regardless of input size, so each task reads this many word counts (~1.5 GB).
COUNTS_PER_TASK = 2**27


def product_features_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product feature table: a text embedding, one-hot category, coffee flag and scaled price."""
    output_dir = output_dir or new_run_dir(spark, "product-features")
    spark = clone_session(spark, EXACT_COLUMN_NAMES)
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )
    texts = products.select(
        "product_id",
        "category",
        "price",
        F.concat_ws(" ", "name", "description").alias("text"),
    )
    words = count_words(texts)
    fit_text_model(words).write.parquet(f"{output_dir}/text_model", mode="overwrite")

    categories = fit_categories(products, "category")
    price_bounds = fit_bounds(products, ["price"])
    category_flags = F.transform(
        F.lit(categories).cast("array<string>"), F.col("category").eqNullSafe
    )
    features = embed(words, f"{output_dir}/text_model").select(
        "product_id",
        "txt",
        category_flags.cast("array<int>").alias("category_flags"),
        F.col("product_id").isin(COFFEE_IDS).cast("int").alias("is_coffee"),
        min_max_scale("price", price_bounds.first().price).alias("price"),
    )

    flat_features = features.select(
        "product_id",
        *[
            F.col("txt")[index].alias(f"txt_{index}")
            for index in range(TEXT_COMPONENTS)
        ],
        *[
            F.col("category_flags")[index].alias(f"cat_{value}")
            for index, value in enumerate(categories)
        ],
        "is_coffee",
        "price",
    )
    flat_features.write.options(**CSV_FORMAT).csv(
        f"{output_dir}/product_features", mode="overwrite"
    )

    transform_params = price_bounds.withColumns(
        {
            "category": F.lit(categories).cast("array<string>"),
            "columns": F.lit(flat_features.columns),
        }
    )
    transform_params.write.parquet(f"{output_dir}/product_transforms", mode="overwrite")
    return features


def text_embedding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the text embedding on a large corpus, save the model for reuse, and embed every document."""
    output_dir = output_dir or new_run_dir(spark, "text-embedding")
    documents = spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() < parallelism:
        # Tokenisation is the expensive step, and an input with few files would leave most cores idle.
        documents = documents.repartition(parallelism)

    # Materialise the word counts because fitting scans them several times.
    words = count_words(documents)
    words.write.parquet(f"{output_dir}/word_counts", mode="overwrite")
    words = spark.read.schema(words.schema).parquet(f"{output_dir}/word_counts")
    fit_text_model(words).write.parquet(f"{output_dir}/text_model", mode="overwrite")
    return embed(words, f"{output_dir}/text_model")


def count_words(texts: DataFrame) -> DataFrame:
    """Tokenise ``text`` case-insensitively and replace it with hashed ``word_ids`` and their ``counts``."""
    # Uppercasing normalises spellings with several lowercase forms, such as the German sharp s and ss.
    upper_text = F.upper(F.coalesce("text", F.lit("")))
    words = texts.withColumn(
        "words", F.regexp_extract_all(upper_text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    hashed = HashingTF(
        numFeatures=WORD_IDS, inputCol="words", outputCol="vector"
    ).transform(words)
    return hashed.withColumn("vector", F.unwrap_udt("vector")).select(
        *texts.drop("text").columns,
        F.col("vector.indices").alias("word_ids"),
        F.col("vector.values").alias("counts"),
    )


def fit_text_model(words: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Fit the IDF weights and the leading singular vectors on the output of `count_words`.

    Uses block Krylov iteration (Musco and Musco, 2015) with thick restarts. Each pass multiplies a block of vectors by
    X^T X on the executors, where X is the L2-normalised TF-IDF matrix. The driver holds only the basis and its product
    with X^T X (at most 150 MB regardless of corpus size) and computes the leading vectors within that subspace. The
    estimates improve monotonically, so no iteration cap is needed.
    """
    frequencies = (
        words.select(F.explode("word_ids").alias("word_id"))
        .groupBy("word_id")
        .count()
        .toArrow()
    )
    doc_freq = np.bincount(
        frequencies["word_id"].to_numpy(), frequencies["count"].to_numpy(), WORD_IDS
    )
    idf = np.log((1 + words.count()) / (1 + doc_freq)) + 1
    used_ids = np.flatnonzero(doc_freq)
    parallelism = words.sparkSession.sparkContext.defaultParallelism
    words = words.coalesce(
        max(parallelism, math.ceil(doc_freq.sum() / COUNTS_PER_TASK))
    )

    basis = gram_basis = np.empty((len(used_ids), 0))
    block = _orthonormalize_block(
        np.random.default_rng(0).standard_normal((len(used_ids), DIRECTIONS_PER_PASS)),
        basis,
    )
    prev_eigvals = np.zeros(TEXT_COMPONENTS)
    loadings = np.zeros((WORD_IDS, TEXT_COMPONENTS))
    while block.size > 0:
        gram_block = _multiply_by_gram(words, used_ids, idf, block)
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, gram_block])

        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram_basis)
        leading = [
            index
            for index in np.argsort(-eigvals)[:TEXT_COMPONENTS]
            if eigvals[index] > 1e-10 * eigvals[-1]
        ]
        loadings[used_ids, : len(leading)] = basis @ eigvecs[:, leading]
        if np.all(eigvals[leading] <= prev_eigvals[: len(leading)] * (1 + tolerance)):
            break
        prev_eigvals[: len(leading)] = eigvals[leading]
        block = _orthonormalize_block(gram_block, basis)
        if len(eigvals) > DIRECTIONS_KEPT:
            basis = basis @ eigvecs[:, -DIRECTIONS_KEPT:]
            gram_basis = gram_basis @ eigvecs[:, -DIRECTIONS_KEPT:]

    # Singular vector signs are arbitrary. Make them deterministic so a refit on the same corpus cannot flip features.
    loadings *= np.where((loadings**3).sum(axis=0) < 0, -1, 1)
    loadings_array = pa.ListArray.from_arrays(
        np.arange(WORD_IDS + 1, dtype=np.int32) * TEXT_COMPONENTS, loadings.ravel()
    )
    model = {
        "word_id": np.arange(WORD_IDS, dtype=np.int32),
        "idf": idf,
        "loadings": loadings_array,
    }
    return words.sparkSession.createDataFrame(pa.table(model))


def embed(words: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to the output of `count_words`, replacing the word counts with the ``txt`` embedding."""
    spark = words.sparkSession
    model = spark.read.schema(
        "word_id int, idf double, loadings array<double>"
    ).parquet(model_path)
    model = model.toArrow().sort_by("word_id")
    loadings = (
        model["loadings"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, TEXT_COMPONENTS)
    )
    broadcast_model = spark.sparkContext.broadcast(
        (model["idf"].to_numpy(), loadings.T.copy())
    )

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, components = broadcast_model.value
        for batch in batches:
            rows, columns, values = _compute_normalized_tfidf(batch, idf)
            embeddings = np.column_stack(
                [
                    np.bincount(rows, values * component[columns], batch.num_rows)
                    for component in components
                ]
            )
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * TEXT_COMPONENTS
            embeddings_array = pa.ListArray.from_arrays(
                offsets, embeddings.astype(float).ravel()
            )
            yield batch.drop_columns(["word_ids", "counts"]).append_column(
                "txt", embeddings_array
            )

    output_template = words.drop("word_ids", "counts").withColumn(
        "txt", F.lit(None).cast("array<double>")
    )
    return words.mapInArrow(embed_partition, output_template.schema)


def _compute_normalized_tfidf(
    batch: pa.RecordBatch, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a batch's L2-normalised TF-IDF vectors in sparse COO format: row indices, word ids and values."""
    rows = np.repeat(
        np.arange(batch.num_rows), batch["word_ids"].value_lengths().to_numpy()
    )
    word_ids = batch["word_ids"].flatten().to_numpy().astype(np.intp)
    values = batch["counts"].flatten().to_numpy() * idf[word_ids]
    return (
        rows,
        word_ids,
        values / np.sqrt(np.bincount(rows, values**2, batch.num_rows))[rows],
    )


def _orthonormalize_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal columns spanning the component of ``block`` that is orthogonal to ``basis``."""
    # Reorthogonalise to remove the rounding error left by the first pass.
    for _ in range(2):
        squared_norm = np.sum(block**2)
        block = block - basis @ (basis.T @ block)
        eigvals, eigvecs = np.linalg.eigh(block.T @ block)
        is_independent = eigvals > 1e-14 * squared_norm
        block = block @ (eigvecs[:, is_independent] / np.sqrt(eigvals[is_independent]))
    return block


def _multiply_by_gram(
    words: DataFrame, used_ids: np.ndarray, idf: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix X^T X by ``block``, which has one row per used id, in one pass over the corpus."""
    id_to_index = np.zeros(WORD_IDS, np.intp)
    id_to_index[used_ids] = np.arange(len(used_ids))
    broadcast_inputs = words.sparkSession.sparkContext.broadcast(
        (id_to_index, idf, block.T.copy())
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        id_to_index, idf, vectors = broadcast_inputs.value
        sums = np.zeros_like(vectors)
        for batch in batches:
            rows, word_ids, values = _compute_normalized_tfidf(batch, idf)
            columns = id_to_index[word_ids]
            for total, vector in zip(sums, vectors):
                projections = np.bincount(
                    rows, values * vector[columns], batch.num_rows
                )
                total += np.bincount(columns, values * projections[rows], len(total))
        chunks = np.array_split(sums.ravel(), SUM_PIECES)
        yield pa.record_batch(
            {"piece": range(SUM_PIECES), "sums": [chunk.tobytes() for chunk in chunks]}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for chunk_id, sums in zip(
                batch["piece"].to_pylist(), batch["sums"].to_pylist()
            ):
                totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(sums)
        if totals:
            yield pa.record_batch(
                {
                    "piece": list(totals),
                    "sums": [total.tobytes() for total in totals.values()],
                }
            )

    schema = "piece bigint, sums binary"
    partial_sums = words.select("word_ids", "counts").mapInArrow(
        compute_partial_sums, schema
    )
    totals = (
        partial_sums.repartition("piece")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("piece")
    )
    broadcast_inputs.unpersist()
    return (
        np.frombuffer(b"".join(totals["sums"].to_pylist())).reshape(-1, len(used_ids)).T
    )
