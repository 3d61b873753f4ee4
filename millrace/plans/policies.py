"""Offline evaluation of recommendation policies on the click history.

Each policy is fitted on the first 80% of the history, then frozen and used to recommend five products per test row.
The logged products were shown uniformly at random, so the rows whose logged product is in the top five are an unbiased
sample of the feedback the policy would have received. This is the replay method (Li, Chu, Langford and Wang, 2011).

Random draws are hashes of the seed, line number and arm, so they are deterministic across retries and partitionings.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ranking import (
    CELLS_PER_MATRIX,
    MAX_BROADCAST_ARMS,
    Arrays,
    as_arrays,
    select_top_k_arms,
)
from millrace.operators.running import with_running_aggregates
from millrace.plans.linucb import (
    ALPHA,
    DECIMAL_NUMBER,
    TOP_K,
    aggregate_event_sums,
    compute_expected_rewards,
    parse_history,
    build_product_statistics,
    solve_models,
    compute_confidence_widths,
    upper_bounds,
)
from millrace.sources.schemas import TRAINING_LOG
from millrace.sources.tables import ensure_checkpoint_dir, new_run_dir

# Default seed, epsilon-greedy exploration rate, number of context clusters, and the sentinel value for ids that
# cannot be parsed.
SEED = 1237
EPSILON = 0.1
CLUSTERS = 10
UNREADABLE_ID = -1

# k-means converges once no centre moves more than this. Each iteration lowers the cost, so no iteration cap is needed.
CLUSTER_TOLERANCE = 1e-4

POLICIES = ["Random", "Popularity", "LinGreedy", "LinUCB", "LinTS", "ClustersTS"]


def normalize_history(lines: DataFrame) -> DataFrame:
    """Parse the history into events with integer ids. Decimals are truncated; invalid ids become `UNREADABLE_ID`."""

    def parse_id(raw_id: Column) -> Column:
        is_fixed_point = raw_id.rlike(r"\A[+-]?\d+(\.\d*)?\z")
        is_numeric = raw_id.rlike(rf"\A{DECIMAL_NUMBER}\z")
        integer_part = F.substring_index(raw_id, ".", 1).try_cast("bigint")
        truncated = raw_id.try_cast("decimal(38,19)").try_cast("bigint")
        return F.coalesce(
            F.when(is_fixed_point, integer_part).when(is_numeric, truncated),
            F.lit(UNREADABLE_ID),
        )

    return parse_history(lines).select(
        "line_no",
        parse_id(F.col("event_id")).alias("event_id"),
        parse_id(F.col("product_id")).alias("product_id"),
        "reward",
        "context_vector",
    )


def split_in_file_order(history: DataFrame) -> DataFrame:
    """Add ``is_test``, which is true for the last 20% of the rows by ``line_no``, rounded up.

    To avoid a global sort, the split point is found by counting rows in about 4,096 line number buckets and repeatedly
    narrowing to the bucket that contains it. The rows are written to Parquet first, so these counts scan one column.
    """
    spark = history.sparkSession
    path = new_run_dir(spark, "click-history")
    history.write.parquet(path)
    history = spark.read.schema(history.schema).parquet(path)

    line_no = F.col("line_no")
    row_count, low, high = history.agg(
        F.count("*"), F.min(line_no), F.max(line_no)
    ).first()
    rows_to_skip = row_count - math.ceil(row_count / 5)
    while row_count > 0 and low < high:
        buckets = (
            history.filter(line_no.between(low, high))
            .groupBy(F.shiftright(line_no, max((high - low).bit_length() - 12, 0)))
            .agg(F.min(line_no), F.max(line_no), F.count("*"))
        )
        for _, low, high, bucket_size in sorted(buckets.collect()):
            if bucket_size > rows_to_skip:
                break
            rows_to_skip -= bucket_size
    return history.withColumn("is_test", line_no >= F.lit(low))


def training_log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the click history's ids, and split it in file order into 80% training and 20% test rows."""
    lines = spark.read.schema(TRAINING_LOG).parquet(f"{data_dir}/training_log.parquet")
    return split_in_file_order(normalize_history(lines).drop("context_vector")).select(
        "line_no",
        F.col("event_id").cast("string"),
        F.col("product_id").cast("string"),
        F.col("reward").alias("response"),
        "is_test",
    )


def product_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logged click rate per product and overall, as a baseline for the policies."""
    ensure_checkpoint_dir(spark)
    lines = spark.read.schema(TRAINING_LOG).parquet(f"{data_dir}/training_log.parquet")
    product_counts = (
        normalize_history(lines)
        .groupBy("product_id")
        .agg(F.count("*").alias("shown"), F.sum("reward").alias("clicks"))
        .checkpoint()
    )
    return product_counts.select(
        F.col("product_id").cast("string"),
        "shown",
        "clicks",
        (F.col("clicks") / F.col("shown")).alias("click_rate"),
        product_counts.agg(F.sum("clicks") / F.sum("shown"))
        .scalar()
        .alias("overall_rate"),
    )


def split_train_test(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the history into training events and test visits, renaming the visits' product id to ``logged_id``."""
    history = split_in_file_order(normalize_history(lines).drop("event_id"))
    visits = history.filter(F.col("is_test")).withColumnRenamed(
        "product_id", "logged_id"
    )
    return history.filter(~F.col("is_test")).drop("is_test"), visits.drop("is_test")


def fit_linear_arms(train: DataFrame) -> DataFrame:
    """Fit a ridge regression per arm and return its parameters, with ``a_inv`` flattened."""
    models = solve_models(
        build_product_statistics(
            aggregate_event_sums(train.filter(F.col("product_id") != UNREADABLE_ID))
        )
    )
    return models.select("product_id", F.flatten("a_inv").alias("a_inv"), "b")


def compute_click_rates(train: DataFrame) -> DataFrame:
    """Compute the mean reward per arm as ``rate``."""
    return (
        train.filter(F.col("product_id") != UNREADABLE_ID)
        .groupBy("product_id")
        .agg(F.avg("reward").alias("rate"))
    )


def should_explore(seed: int, epsilon: float) -> Column:
    """Return a boolean column that flags a visit for exploration with probability ``epsilon``."""
    return F.xxhash64(F.lit(seed), "line_no") / 2.0**64 + 0.5 < epsilon


def random_scores(visits: Arrays, arms: Arrays, seed: int) -> Arrays:
    """Score arms uniformly at random, so every ranking is equally likely."""
    samples = _sample_uniform(
        _init_rng_states(seed, visits["line_no"], arms["product_id"]), 0
    )
    return {"priority": samples, "score": samples}


def popularity_scores(visits: Arrays, arms: Arrays, seed: int) -> Arrays:
    """Rank arms by log rate plus Gumbel noise, which samples in proportion to the rates from `compute_click_rates`."""
    noise = -np.log(
        -np.log(
            _sample_uniform(
                _init_rng_states(seed, visits["line_no"], arms["product_id"]), 0
            )
        )
    )
    # Zero rates are clamped to the smallest normal float. Noise cannot close that gap, so unclicked arms rank last.
    priority = np.log(np.maximum(arms["rate"], np.finfo(float).tiny)) + noise
    return {"priority": priority, "score": np.broadcast_to(arms["rate"], noise.shape)}


def score_epsilon_greedy(
    visits: Arrays, arms: Arrays, seed: int, expected: np.ndarray
) -> Arrays:
    """Rank arms by expected reward, or at random for visits flagged as ``explored``."""
    priority = expected.round(9)
    explore_mask = visits["explored"]
    priority[explore_mask] = _sample_uniform(
        _init_rng_states(seed, visits["line_no"][explore_mask], arms["product_id"]), 0
    )
    return {"priority": priority, "score": expected}


def score_linear_thompson(
    visits: Arrays, arms: Arrays, seed: int, expected: np.ndarray, spread: np.ndarray
) -> Arrays:
    """Sample rewards from a normal distribution with mean ``expected`` and standard deviation ``spread``."""
    samples = expected + spread * _sample_normal(
        _init_rng_states(seed, visits["line_no"], arms["product_id"]), 0
    )
    return {
        "priority": samples,
        "expected": expected,
        "spread": spread,
        "score": samples,
    }


def cluster_thompson_scores(visits: Arrays, arms: Arrays, seed: int) -> Arrays:
    """Sample click rates from each arm's beta posterior in the visit's cluster, using the output of `fit_clusters`."""
    impressions = arms["shown"].T[visits["cluster"]]
    clicks = arms["clicks"].T[visits["cluster"]]
    states = _init_rng_states(seed, visits["line_no"], arms["product_id"])
    # For independent X ~ Gamma(a) and Y ~ Gamma(b), X / (X + Y) ~ Beta(a, b).
    gamma_a = _sample_gamma(states, 1 + clicks)
    gamma_b = _sample_gamma(~states, 1 + impressions - clicks)
    samples = gamma_a / (gamma_a + gamma_b)
    return {
        "priority": samples,
        "shown": impressions,
        "clicks": clicks,
        "score": samples,
    }


def fit_clusters(
    train: DataFrame, visits: DataFrame, seed: int, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Fit and save a k-means model of the contexts. Return per-cluster arm counts and visits labelled by cluster."""
    spark = train.sparkSession
    train, visits = (
        df.withColumn("features", array_to_vector("context_vector"))
        for df in (train, visits)
    )
    if train.isEmpty():
        train, visits = (df.withColumn("cluster", F.lit(0)) for df in (train, visits))
    else:
        k_means = KMeans(
            k=CLUSTERS,
            maxIter=2**31 - 1,
            tol=CLUSTER_TOLERANCE,
            seed=seed,
            predictionCol="cluster",
        )
        model = k_means.fit(train)
        centres = F.array(*[F.lit(centre) for centre in model.clusterCenters()])
        centres = spark.range(1, numPartitions=1).select(
            F.posexplode(centres).alias("cluster", "centre")
        )
        centres.write.parquet(f"{output_dir}/cluster_centres", mode="overwrite")
        train, visits = model.transform(train), model.transform(visits)

    counts = (
        train.filter(F.col("product_id") != UNREADABLE_ID)
        .groupBy("cluster", "product_id")
        .agg(
            F.count("*").alias("shown"),
            F.count_if(F.col("reward") == 1).alias("clicks"),
        )
    )
    counts.write.parquet(f"{output_dir}/cluster_counts", mode="overwrite")
    cluster_aggs = [
        F.array(
            *[
                F.sum(F.when(F.col("cluster") == n, F.col(name)).otherwise(0))
                for n in range(CLUSTERS)
            ]
        ).alias(name)
        for name in ("shown", "clicks")
    ]
    counts = spark.read.schema(counts.schema).parquet(f"{output_dir}/cluster_counts")
    return counts.groupBy("product_id").agg(*cluster_aggs), visits.drop("features")


def policy_random(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Recommend five random products per test visit, as the baseline policy."""
    lines = spark.read.schema(TRAINING_LOG).parquet(f"{data_dir}/training_log.parquet")
    train, visits = split_train_test(lines)
    top_arms = select_top_k_arms(
        visits.select("line_no"),
        compute_click_rates(train),
        partial(random_scores, seed=seed),
        ["score"],
        TOP_K,
    )
    return top_arms.select(
        "line_no", "rnk", F.col("product_id").cast("string"), "score"
    )


def policy_popularity(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Recommend five products per test visit, sampled in proportion to their click rates and ignoring the context."""
    lines = spark.read.schema(TRAINING_LOG).parquet(f"{data_dir}/training_log.parquet")
    train, visits = split_train_test(lines)
    score_fn = partial(popularity_scores, seed=seed)
    top_arms = select_top_k_arms(
        visits.select("line_no"), compute_click_rates(train), score_fn, ["score"], TOP_K
    )
    return top_arms.select(
        "line_no", "rnk", F.col("product_id").cast("string"), "score"
    )


def policy_lin_greedy(
    spark: SparkSession, data_dir: str, seed: int = SEED, epsilon: float = EPSILON
) -> DataFrame:
    """Recommend the top five products per test visit by linear prediction, exploring with probability ``epsilon``."""
    lines = spark.read.schema(TRAINING_LOG).parquet(f"{data_dir}/training_log.parquet")
    train, visits = split_train_test(lines)

    def score_chunk(chunk: Arrays, arms: Arrays) -> Arrays:
        return score_epsilon_greedy(
            chunk, arms, seed, compute_expected_rewards(chunk, arms)
        )

    visits = visits.withColumn("explored", should_explore(seed, epsilon))
    top_arms = select_top_k_arms(
        visits, fit_linear_arms(train), score_chunk, ["score"], TOP_K
    )
    return top_arms.select(
        "line_no", "rnk", F.col("product_id").cast("string"), "score", "explored"
    )


def policy_lin_ts(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Recommend five products per test visit by linear Thompson sampling."""
    lines = spark.read.schema(TRAINING_LOG).parquet(f"{data_dir}/training_log.parquet")
    train, visits = split_train_test(lines)

    def score_chunk(chunk: Arrays, arms: Arrays) -> Arrays:
        return score_linear_thompson(
            chunk,
            arms,
            seed,
            compute_expected_rewards(chunk, arms),
            compute_confidence_widths(chunk, arms),
        )

    top_arms = select_top_k_arms(
        visits,
        fit_linear_arms(train),
        score_chunk,
        ["expected", "spread", "score"],
        TOP_K,
    )
    return top_arms.select(
        "line_no",
        "rnk",
        F.col("product_id").cast("string"),
        "expected",
        "spread",
        "score",
    )


def policy_clusters_ts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Cluster the contexts, and recommend five products per test visit by Thompson sampling within its cluster."""
    output_dir = output_dir or new_run_dir(spark, "cluster-policy")
    lines = spark.read.schema(TRAINING_LOG).parquet(f"{data_dir}/training_log.parquet")
    train, visits = split_train_test(lines)
    arms, visits = fit_clusters(train, visits, seed, output_dir)
    score_fn = partial(cluster_thompson_scores, seed=seed)
    top_arms = select_top_k_arms(
        visits.select("line_no", "cluster"),
        arms,
        score_fn,
        ["shown", "clicks", "score"],
        TOP_K,
    )
    return top_arms.select(
        "line_no",
        "rnk",
        "cluster",
        F.col("product_id").cast("string"),
        F.col("shown").cast("bigint"),
        F.col("clicks").cast("bigint"),
        "score",
    )


def find_replay_hits(
    visits: DataFrame,
    arms: DataFrame,
    score: Callable[[Arrays, Arrays], Sequence[Arrays]],
    policy_names: Sequence[str],
) -> DataFrame:
    """Return ``policy``, ``score`` and ``reward`` for each visit whose logged product is in a policy's top five.

    The ``score`` callback scores all policies at once, so the visits are scanned once and only hits are emitted.
    If there are too many arms to broadcast, each policy is ranked separately instead, with the same result.
    """
    arms_table = (
        arms.limit(MAX_BROADCAST_ARMS + 1)
        .toArrow()
        .sort_by("product_id")
        .combine_chunks()
    )
    if arms_table.num_rows > MAX_BROADCAST_ARMS:
        arms = arms.checkpoint()

        def find_policy_hits(index: int) -> DataFrame:
            top_arms = select_top_k_arms(
                visits,
                arms,
                lambda chunk, shard: score(chunk, shard)[index],
                ["score"],
                TOP_K,
            )
            is_logged = F.col("product_id") == F.col("logged_id")
            return top_arms.filter(is_logged).select(
                F.lit(policy_names[index]).alias("policy"), "score", "reward"
            )

        return reduce(
            DataFrame.unionByName, map(find_policy_hits, range(len(policy_names)))
        )

    broadcast_arms = visits.sparkSession.sparkContext.broadcast(arms_table)

    def find_partition_hits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if broadcast_arms.value.num_rows == 0:
            return
        arm_params = as_arrays(broadcast_arms.value.to_batches()[0])
        arm_ids = arm_params["product_id"]
        chunk_size = math.ceil(CELLS_PER_MATRIX / broadcast_arms.value.num_rows)
        for batch in batches:
            batch = batch.filter(np.isin(batch["logged_id"], arm_ids))
            for start in range(0, batch.num_rows, chunk_size):
                chunk = as_arrays(batch.slice(start, chunk_size))
                is_logged = arm_ids == chunk["logged_id"][:, None]
                wins_ties = arm_ids < chunk["logged_id"][:, None]
                for name, scores in zip(
                    policy_names, score(chunk, arm_params), strict=True
                ):
                    priority = np.fmax(scores["priority"], np.finfo(float).min)
                    logged_priority = priority[is_logged][:, None]
                    is_hit = (
                        (priority > logged_priority)
                        | ((priority == logged_priority) & wins_ties)
                    ).sum(axis=1) < TOP_K
                    logged_scores = {
                        "policy": [name] * len(logged_priority),
                        "score": scores["score"][is_logged],
                    }
                    yield pa.record_batch(
                        {**logged_scores, "reward": chunk["reward"]}
                    ).filter(is_hit)

    return visits.mapInArrow(
        find_partition_hits, "policy string, score double, reward int"
    )


def compute_replay_metrics(
    hits: DataFrame, visits: DataFrame, policy_names: Sequence[str]
) -> DataFrame:
    """Compute each policy's metrics on the test visits from the output of `find_replay_hits`.

    AUC is the fraction of (clicked, unclicked) visit pairs in which the clicked visit scored higher, with ties counting
    as half. It uses a running count of unclicked visits over the distinct scores to avoid materialising the pairs.
    """
    spark = visits.sparkSession
    ensure_checkpoint_dir(spark)
    is_click = F.col("reward") == 1
    test_count, click_count = visits.agg(F.count("*"), F.count_if(is_click)).first()

    score_counts = (
        hits.groupBy("policy", F.round("score", 9).alias("score"))
        .agg(
            F.count_if(is_click).alias("clicked"),
            F.count_if(~is_click).alias("unclicked"),
        )
        .checkpoint()
    )
    # Scores are rounded to nine decimals, so a block of width 0.001 holds at most a million distinct values.
    running_counts = with_running_aggregates(
        score_counts,
        {"unclicked_so_far": F.col("unclicked")},
        F.sum,
        keys=["policy"],
        order=["score"],
        block=F.floor(F.col("score") * 1000),
    )
    totals = running_counts.groupBy("policy").agg(
        F.sum("clicked").alias("clicked"),
        F.sum("unclicked").alias("unclicked"),
        F.sum(
            F.col("clicked") * (F.col("unclicked_so_far") - F.col("unclicked") / 2)
        ).alias("pairs_won"),
    )

    support = F.col("clicked") + F.col("unclicked")
    ctr = F.try_divide("clicked", support)
    recall = F.try_divide("clicked", F.lit(click_count))
    policies = spark.range(1).select(
        F.explode(F.lit(list(policy_names))).alias("policy")
    )
    return (
        policies.join(totals, "policy", "left")
        .fillna(0)
        .select(
            "policy",
            F.lit(test_count).cast("bigint").alias("test_rows"),
            F.lit(click_count).cast("bigint").alias("clicked_rows"),
            support.alias("support"),
            ctr.alias("ctr"),
            F.sqrt(F.try_divide(ctr * (1 - ctr), support)).alias("std_error"),
            F.try_divide(
                "pairs_won", F.col("clicked").cast("double") * F.col("unclicked")
            ).alias("auc"),
            (recall / TOP_K).alias("precision_at_5"),
            recall.alias("recall_at_5"),
        )
    )


def linucb_replay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a frozen LinUCB policy by replay: CTR with its support and standard error, AUC, precision and recall."""
    lines = spark.read.schema(TRAINING_LOG).parquet(f"{data_dir}/training_log.parquet")
    train, visits = split_train_test(lines)
    hits = find_replay_hits(
        visits,
        fit_linear_arms(train),
        lambda chunk, arms: [upper_bounds(chunk, arms)],
        ["LinUCB"],
    )
    return compute_replay_metrics(hits, visits, ["LinUCB"]).drop("policy")


def policy_benchmark(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Compare the six policies by replay on the same train/test split."""
    ensure_checkpoint_dir(spark)
    lines = spark.read.schema(TRAINING_LOG).parquet(f"{data_dir}/training_log.parquet")
    train, visits = split_train_test(lines)
    cluster_counts, visits = fit_clusters(
        train, visits, seed, new_run_dir(spark, "cluster-policy")
    )
    all_arms = (
        fit_linear_arms(train)
        .join(compute_click_rates(train), "product_id")
        .join(cluster_counts, "product_id")
    )

    def score_all_policies(chunk: Arrays, arms: Arrays) -> list[Arrays]:
        expected = compute_expected_rewards(chunk, arms)
        spread = compute_confidence_widths(chunk, arms)
        upper_bound = expected + ALPHA * spread
        return [
            random_scores(chunk, arms, seed),
            popularity_scores(chunk, arms, seed),
            score_epsilon_greedy(chunk, arms, seed, expected),
            {"priority": upper_bound.round(9), "score": upper_bound},
            score_linear_thompson(chunk, arms, seed, expected, spread),
            cluster_thompson_scores(chunk, arms, seed),
        ]

    hits = find_replay_hits(
        visits.withColumn("explored", should_explore(seed, EPSILON)),
        all_arms,
        score_all_policies,
        POLICIES,
    )
    metrics = compute_replay_metrics(hits, visits, POLICIES)
    return metrics.select(
        "policy",
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        *metrics.columns[1:],
    )


def _splitmix64(states: np.ndarray, step: int = 0) -> np.ndarray:
    """Return the SplitMix64 output (Steele, Lea and Flood, 2014) for each state after skipping ``step`` outputs."""
    states = states + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    states = (states ^ (states >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    states = (states ^ (states >> 27)) * np.uint64(0x94D049BB133111EB)
    return states ^ (states >> 31)


def _init_rng_states(
    seed: int, line_numbers: np.ndarray, product_ids: np.ndarray
) -> np.ndarray:
    """Derive an RNG state for each (line, arm) pair."""
    line_hashes = _splitmix64(_splitmix64(line_numbers.view(np.uint64)), seed)
    return line_hashes[:, None] ^ _splitmix64(product_ids.view(np.uint64))


def _sample_uniform(states: np.ndarray, step: int) -> np.ndarray:
    """Sample uniformly from the open interval (0, 1)."""
    return ((_splitmix64(states, step) >> 12) + 0.5) / 2**52


def _sample_normal(states: np.ndarray, step: int) -> np.ndarray:
    """Sample standard normal values using the Box-Muller transform. Consumes two RNG steps."""
    return np.sqrt(-2 * np.log(_sample_uniform(states, step))) * np.cos(
        2 * np.pi * _sample_uniform(states, step + 1)
    )


def _sample_gamma(states: np.ndarray, shapes: np.ndarray, step: int = 0) -> np.ndarray:
    """Sample gamma values for shapes >= 1 (Marsaglia and Tsang, 2000), resampling the few rejected entries."""
    d = shapes - 1 / 3
    z = _sample_normal(states, step)
    root = np.maximum(1 + z / np.sqrt(9 * d), 1e-100)
    samples = d * root * root * root
    rejected = np.log(
        _sample_uniform(states, step + 2)
    ) >= z * z / 2 + d - samples + 3 * d * np.log(root)
    if rejected.any():
        samples[rejected] = _sample_gamma(states[rejected], shapes[rejected], step + 3)
    return samples
