"""LinUCB (Li, Chu, Langford and Schapire, 2010): per-product ridge regression with upper confidence bound scoring.

For context vectors x, each product has A = I + sum(x x^T) and b = sum(reward * x). Its score for a visit is the
expected reward x^T A^-1 b plus the exploration bonus alpha * sqrt(x^T A^-1 x), which shrinks as events accumulate.
A product without events has A = I and b = 0. The streaming trainer is in `millrace.streaming.recommender`.

Sums are computed as one row per product and feature i, holding row i of sum(x x^T) and entry i of b. This layout
allows partial aggregation before every shuffle, so popular products do not cause data skew.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.ranking import MAX_BROADCAST_ARMS, Arrays, select_top_k_arms
from millrace.plans.user_features import with_context
from millrace.sources.schemas import (
    FEEDBACK_EVENTS,
    SHOP_PRODUCTS,
    SHOP_USERS,
    SHOP_VISITS,
    TRAINING_LOG,
)
from millrace.sources.tables import (
    ensure_checkpoint_dir,
    new_run_dir,
    read_if_exists,
    upsert,
)

# Context vector length, exploration bonus weight, and number of recommendations per visit.
FEATURES = 15
ALPHA = 1.0
TOP_K = 5

# Cold-start model for products without events, with the matrix flattened.
COLD_A_INV = np.eye(FEATURES).ravel()
COLD_B = np.zeros(FEATURES)

DECIMAL_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# The model store is a key-value table of JSON strings, hash-partitioned by key.
MODEL_KEY_PREFIX = "linucb:"
MODEL_STORE = "model_key string, model string, events bigint"
MODEL_JSON = "productId string, A_inv array<array<double>>, b array<double>"
MODEL_BUCKETS = 8


def parse_history(lines: DataFrame) -> DataFrame:
    """Parse CSV lines (event id, features, product id, reward) into feedback events, ignoring any extra fields.

    Headers and lines with missing fields or invalid numbers are skipped.
    """
    line_pattern = rf"\A(?!event_id,)[^,]*+(?:,{DECIMAL_NUMBER}){{{FEATURES}}},[^,]*+,[+-]?\d++(?:,|\z)"
    fields = F.col("fields")
    event = F.struct(
        fields[0].alias("event_id"),
        fields[FEATURES + 1].alias("product_id"),
        fields[FEATURES + 2].try_cast("int").alias("reward"),
        F.slice(fields, 2, FEATURES).cast("array<double>").alias("context_vector"),
        F.lit(0).cast("bigint").alias("timestamp_ms"),
    )
    # The inline generator blocks pushdown of the final filters, which would otherwise re-evaluate the casts.
    events = (
        lines.filter(F.col("line").rlike(line_pattern))
        .select("line_no", F.split("line", ",", FEATURES + 4).alias("fields"))
        .select("line_no", F.inline(F.array(event)))
    )
    return filter_valid_events(events.filter(F.col("reward").isNotNull()))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events whose context vector has the expected length and only finite values.

    Spark orders NaN above infinity, so the upper bound check also rejects NaN.
    """
    x = F.col("context_vector")
    # With no match, array_contains returns null if the array contains a null. Unlike higher-order functions, these
    # functions support code generation.
    has_no_null = F.array_contains(x, math.inf).isNotNull()
    is_finite = (F.array_min(x) > -math.inf) & (F.array_max(x) < math.inf)
    return events.filter((F.size(x) == FEATURES) & has_no_null & is_finite)


def aggregate_event_sums(events: DataFrame) -> DataFrame:
    """Aggregate the ``events`` count, the ``xx`` row of sum(x x^T) and the ``b`` entry per product and ``feature``."""
    x, value = F.col("context_vector"), F.col("value")
    return (
        events.select(
            "product_id", "reward", x, F.posexplode(x).alias("feature", "value")
        )
        .groupBy("product_id", "feature")
        .agg(
            F.count("*").alias("events"),
            F.array(
                *[F.sum(value * F.get(x, index)) for index in range(FEATURES)]
            ).alias("xx"),
            F.sum(value * F.col("reward")).alias("b"),
        )
    )


def build_product_statistics(sums: DataFrame) -> DataFrame:
    """Combine the per-feature rows of `aggregate_event_sums` into ``events``, ``a`` and ``b`` for each product."""
    rows = F.col("rows")

    def matrix_entry(i: Column, j: Column) -> Column:
        # Mirror the upper triangle to keep A symmetric, since summation order can change the last bit.
        return rows[F.least(i, j)]["xx"][F.greatest(i, j)] + (i == j).cast("double")

    sorted_rows = F.sort_array(F.collect_list(F.struct("feature", "xx", "b")))
    a = F.transform(
        rows["feature"],
        lambda i: F.transform(rows["feature"], lambda j: matrix_entry(i, j)),
    )
    return (
        sums.groupBy("product_id")
        .agg(F.max("events").alias("events"), sorted_rows.alias("rows"))
        .select("product_id", "events", a.alias("a"), rows["b"].alias("b"))
    )


def update_statistics(statistics: DataFrame, events: DataFrame) -> DataFrame:
    """Merge new events into the output of `build_product_statistics`. Equivalent to retraining on all events."""
    old = statistics.select("product_id", F.struct("events", "a", "b").alias("old"))
    new = build_product_statistics(aggregate_event_sums(events)).select(
        "product_id", F.struct("events", "a", "b").alias("new")
    )

    def merge_matrix_row(row: Column, i: Column) -> Column:
        # Both matrices include the identity, so subtract it once to avoid double counting.
        return F.transform(
            row,
            lambda value, j: value + (F.col("new.a")[i][j] - (i == j).cast("double")),
        )

    merged = F.struct(
        (F.col("old.events") + F.col("new.events")).alias("events"),
        F.transform("old.a", merge_matrix_row).alias("a"),
        F.zip_with("old.b", "new.b", lambda left, right: left + right).alias("b"),
    )
    total = (
        F.when(F.col("old").isNull(), F.col("new"))
        .when(F.col("new").isNull(), F.col("old"))
        .otherwise(merged)
    )
    return (
        old.join(new, "product_id", "full")
        .withColumn("total", total)
        .select("product_id", "total.*")
    )


def solve_models(statistics: DataFrame) -> DataFrame:
    """Build models from the output of `build_product_statistics` by replacing ``a`` with its inverse ``a_inv``."""

    def invert_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = (
                batch["a"]
                .flatten()
                .flatten()
                .to_numpy()
                .reshape(-1, FEATURES, FEATURES)
            )
            # Very large contexts round away the identity and make A singular. That product gets NaN and ranks last.
            is_invertible = np.isfinite(np.linalg.slogdet(matrices).logabsdet)
            inverses = np.full_like(matrices, np.nan)
            inverses[is_invertible] = np.linalg.inv(matrices[is_invertible])
            rows = pa.FixedSizeListArray.from_arrays(inverses.ravel(), FEATURES)
            nested = pa.FixedSizeListArray.from_arrays(rows, FEATURES).cast(
                pa.list_(pa.list_(pa.float64()))
            )
            yield batch.drop_columns("a").append_column("a_inv", nested)

    return statistics.mapInArrow(
        invert_matrices,
        f"{statistics.drop('a').schema.toDDL()}, a_inv array<array<double>>",
    )


def with_scores(
    candidates: DataFrame,
    models: DataFrame,
    alpha: float = ALPHA,
    max_broadcast_models: int = MAX_BROADCAST_ARMS,
) -> DataFrame:
    """Add ``expected``, ``bonus`` and ``score`` to rows with a ``visit_id``, ``product_id`` and ``context_vector``.

    Models are sent once per task rather than once per row. They are broadcast if there are at most
    ``max_broadcast_models``. Otherwise the candidates are hashed into blocks, each cogrouped with the models it needs.
    """

    def score_batches(
        batches: Iterable[pa.RecordBatch], model_table: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        # Append the cold-start model so that index -1 selects it for unknown products.
        a_inv, b = (
            np.append(model_table[name].combine_chunks().flatten(), default).reshape(
                model_table.num_rows + 1, FEATURES, -1
            )
            for name, default in (("a_inv", COLD_A_INV), ("b", COLD_B))
        )
        index_by_id = {
            model_id: index
            for index, model_id in enumerate(model_table["model_id"].to_pylist())
        }
        for batch in batches:
            products, product_idx = np.unique(
                batch["product_id"].to_numpy(), return_inverse=True
            )
            model_idx = np.array(
                [index_by_id.get(str(product), -1) for product in products], np.intp
            )[product_idx]
            x = batch["context_vector"].flatten().to_numpy().reshape(-1, 1, FEATURES)
            x_a_inv = x @ a_inv[model_idx]
            scored = batch.select(columns).append_column(
                "expected", pa.array((x_a_inv @ b[model_idx]).ravel())
            )
            yield scored.append_column(
                "bonus", pa.array(np.sqrt(x_a_inv @ x.mT).ravel())
            )

    columns = candidates.columns
    schema = f"{candidates.schema.toDDL()}, expected double, bonus double"
    models = models.select(
        F.col("product_id").alias("model_id"), F.flatten("a_inv").alias("a_inv"), "b"
    )
    collected_models = models.limit(max_broadcast_models + 1).toArrow()
    if collected_models.num_rows <= max_broadcast_models:
        broadcast_models = candidates.sparkSession.sparkContext.broadcast(
            collected_models
        )
        scored = candidates.mapInArrow(
            lambda batches: score_batches(batches, broadcast_models.value), schema
        )
    else:
        block = F.pmod(
            F.hash("visit_id"), candidates.count() // max_broadcast_models + 1
        )
        required_ids = candidates.select(
            block.alias("needed_in"),
            F.col("product_id").cast("string").alias("model_id"),
        )
        scored = (
            candidates.withColumn("block", block)
            .groupBy("block")
            .cogroup(
                required_ids.distinct().join(models, "model_id").groupBy("needed_in")
            )
            .applyInArrow(
                lambda rows, model_table: pa.Table.from_batches(
                    score_batches(rows.to_batches(), model_table)
                ),
                schema,
            )
        )
    return scored.withColumn("score", F.col("expected") + alpha * F.col("bonus"))


def compute_expected_rewards(visits: Arrays, arms: Arrays) -> np.ndarray:
    """Return the expected rewards x^T A^-1 b as a matrix of shape (visits, arms)."""
    theta = np.einsum(
        "aij,aj->ai", arms["a_inv"].reshape(-1, FEATURES, FEATURES), arms["b"]
    )
    return visits["context_vector"] @ theta.T


def compute_confidence_widths(visits: Arrays, arms: Arrays) -> np.ndarray:
    """Return the confidence widths sqrt(x^T A^-1 x) as a matrix of shape (visits, arms)."""
    x = visits["context_vector"]
    outer_products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    return np.sqrt(np.maximum(outer_products @ arms["a_inv"].T, 0))


def upper_bounds(visits: Arrays, arms: Arrays, alpha: float = ALPHA) -> Arrays:
    """Compute LinUCB scores for `select_top_k_arms`.

    The ranking priority is rounded to nine decimal places so that floating-point error does not break ties.
    """
    score = compute_expected_rewards(visits, arms) + alpha * compute_confidence_widths(
        visits, arms
    )
    return {"priority": score.round(9), "score": score}


def publish_models(models: DataFrame, store_dir: str) -> None:
    """Upsert models as JSON by model key. The last write wins, and other products' models are unchanged."""
    model_key = F.concat(F.lit(MODEL_KEY_PREFIX), "product_id")
    entries = models.select(
        model_key.alias("model_key"),
        F.to_json(
            F.struct("product_id", "a_inv", "b").cast(f"struct<{MODEL_JSON}>")
        ).alias("model"),
        "events",
        F.pmod(F.xxhash64(model_key), MODEL_BUCKETS).alias("bucket"),
    )
    upsert(entries, store_dir, ["model_key"], "bucket")


def read_models(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read and deserialize the stored models. Return an empty DataFrame if none have been published."""
    entries = read_if_exists(spark, store_dir, MODEL_STORE).withColumn(
        "model", F.from_json("model", MODEL_JSON)
    )
    return entries.select(
        F.col("model.productId").alias("product_id"),
        "model_key",
        "events",
        F.col("model.A_inv").alias("a_inv"),
        "model.b",
    )


def recommend(
    visits: DataFrame, products: DataFrame, models: DataFrame, k: int, alpha: float
) -> DataFrame:
    """Return the top ``k`` products for each visit with a context. Missing models default to the cold-start model."""
    arms = products.join(
        models, products.product_id.cast("string") == models.product_id, "left"
    ).select(
        products.product_id,
        F.coalesce(F.flatten("a_inv"), F.lit(COLD_A_INV)).alias("a_inv"),
        F.coalesce("b", F.lit(COLD_B)).alias("b"),
    )
    contexts = visits.select("visit_id", "context_vector")
    return select_top_k_arms(
        contexts, arms, partial(upper_bounds, alpha=alpha), ["score"], k
    )


def training_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw click history into feedback events, skipping headers and malformed lines."""
    lines = spark.read.schema(TRAINING_LOG).parquet(f"{data_dir}/training_log.parquet")
    return parse_history(lines)


def linucb_pretrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-product statistics from the full click history and save them for incremental updates."""
    output_dir = output_dir or new_run_dir(spark, "linucb")
    statistics = build_product_statistics(
        aggregate_event_sums(training_log_scan(spark, data_dir))
    )
    statistics.write.parquet(f"{output_dir}/statistics", mode="overwrite")
    return spark.read.schema(statistics.schema).parquet(f"{output_dir}/statistics")


def linucb_update_models(
    spark: SparkSession,
    data_dir: str,
    statistics_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge feedback into the stored statistics and solve for the weights ``theta`` of every catalogue product.

    The result is written under ``output_dir`` and the input statistics are not modified, so reruns are idempotent.
    If ``statistics_dir`` is not given, pretrain on the click history first.
    """
    output_dir = output_dir or new_run_dir(spark, "linucb")
    updated_dir = f"{output_dir.rstrip('/')}/updated_statistics"
    if statistics_dir and statistics_dir.rstrip("/") == updated_dir:
        raise ValueError(
            "An update cannot overwrite the statistics that it starts from; choose another output_dir."
        )
    base_stats = (
        spark.read.parquet(statistics_dir)
        if statistics_dir
        else linucb_pretrain(spark, data_dir, output_dir)
    )
    feedback = spark.read.schema(FEEDBACK_EVENTS).parquet(
        f"{data_dir}/feedback_events.parquet"
    )
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )

    update_statistics(base_stats, filter_valid_events(feedback)).write.parquet(
        updated_dir, mode="overwrite"
    )
    models = solve_models(spark.read.schema(base_stats.schema).parquet(updated_dir))

    def dot_with_b(row: Column) -> Column:
        return F.aggregate(
            F.zip_with(row, "b", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
        )

    return (
        products.select(F.col("product_id").cast("string"))
        .join(models, "product_id", "left")
        .join(
            base_stats.select("product_id", F.col("events").alias("history_events")),
            "product_id",
            "left",
        )
        .fillna(0, ["events", "history_events"])
        .select(
            F.col("product_id").cast("bigint"),
            "history_events",
            (F.col("events") - F.col("history_events")).alias("feedback_count"),
            (F.col("events") == 0).alias("cold_start"),
            F.coalesce("b", F.lit(COLD_B)).alias("b"),
            F.coalesce(F.transform("a_inv", dot_with_b), F.lit(COLD_B)).alias("theta"),
        )
    )


def linucb_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-train models on the click history and all valid feedback, matching the streaming trainer's result."""
    feedback = spark.read.schema(FEEDBACK_EVENTS).parquet(
        f"{data_dir}/feedback_events.parquet"
    )
    events = (
        training_log_scan(spark, data_dir)
        .drop("line_no")
        .unionByName(filter_valid_events(feedback))
    )
    return solve_models(build_product_statistics(aggregate_event_sums(events))).select(
        "product_id", "events", "a_inv", "b"
    )


def linucb_score_shown(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Score every product impression, reporting the expected reward and exploration bonus separately."""
    visits = spark.read.schema(SHOP_VISITS).parquet(f"{data_dir}/shop_visits.parquet")
    users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")
    impressions = (
        with_context(visits, users)
        .select(
            "visit_id",
            "context_vector",
            F.posexplode("shown.product_id").alias("index", "product_id"),
        )
        .filter(F.col("product_id").isNotNull())
    )
    return with_scores(impressions, linucb_models(spark, data_dir), alpha).select(
        "visit_id",
        (F.col("index") + 1).alias("position"),
        "product_id",
        "expected",
        "bonus",
        "score",
    )


def recommend_top_five(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    k: int = TOP_K,
    alpha: float = ALPHA,
) -> DataFrame:
    """Rank the whole catalogue for every visit with the stored models, and write the top ``k`` (five by default).

    If ``store_dir`` is not given, train and publish the models first.
    """
    output_dir = output_dir or new_run_dir(spark, "recommendations")
    if store_dir is None:
        store_dir = f"{output_dir}/models"
        publish_models(linucb_models(spark, data_dir), store_dir)
    visits = spark.read.schema(SHOP_VISITS).parquet(f"{data_dir}/shop_visits.parquet")
    users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )

    recommendations = recommend(
        with_context(visits, users), products, read_models(spark, store_dir), k, alpha
    )
    recommendations.write.parquet(f"{output_dir}/recommendations", mode="overwrite")
    return spark.read.schema(recommendations.schema).parquet(
        f"{output_dir}/recommendations"
    )


def linucb_daily_loop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay visits by day, selecting each visit's top-scoring impression and training on rewards after each day."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_dir(spark, "linucb-loop")
    visits = spark.read.schema(SHOP_VISITS).parquet(f"{data_dir}/shop_visits.parquet")
    users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")

    # Partition the visits by day so that each iteration reads one partition instead of doing a full scan.
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("visit_time") / 86_400).cast("int")
    )
    visits = with_context(visits, users).select(
        "visit_id", "context_vector", "shown", utc_day.alias("day")
    )
    writer = (
        visits.hint("rebalance", "day")
        .write.partitionBy("day")
        .option("partitionOverwriteMode", "static")
    )
    writer.parquet(f"{output_dir}/visits", mode="overwrite")
    visits = spark.read.schema(visits.schema).parquet(f"{output_dir}/visits")
    days = sorted(row.day for row in visits.select("day").distinct().collect())

    picks_schema = "visit_id bigint, product_id bigint, score double, reward int, context_vector array<double>"
    rank_window = Window.partitionBy("visit_id").orderBy(
        F.isnan("score"), F.round("score", 9).desc(), "position"
    )
    statistics = linucb_pretrain(spark, data_dir, output_dir)
    for day in days:
        candidates = (
            visits.filter(F.col("day") == day)
            .select(
                "visit_id",
                "context_vector",
                F.posexplode("shown").alias("position", "entry"),
            )
            .select(
                "visit_id",
                "context_vector",
                "position",
                "entry.product_id",
                "entry.clicked",
            )
            .filter(F.col("product_id").isNotNull())
        )
        picks = (
            with_scores(candidates, solve_models(statistics))
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") == 1)
            .withColumn("reward", F.col("clicked").eqNullSafe(True).cast("int"))
            .select("visit_id", "product_id", "score", "reward", "context_vector")
        )
        picks.write.parquet(f"{output_dir}/picks/day={day}", mode="overwrite")

        feedback = spark.read.schema(picks_schema).parquet(
            f"{output_dir}/picks/day={day}"
        )
        feedback = feedback.withColumn("product_id", F.col("product_id").cast("string"))
        statistics = update_statistics(statistics, feedback).checkpoint()

    picks = read_if_exists(
        spark, f"{output_dir}/picks", f"{picks_schema}, day date", "day", days
    )
    return picks.select("visit_id", "day", "product_id", "score", "reward")
