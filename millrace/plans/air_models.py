"""PM2.5 models: leakage-free training sets, training, feature sweeps, forecasts and backtests.

A single gradient-boosted tree model serves all stations. Model directory layout:

    training_sets/RUN_ID  immutable snapshot of a run's training set
    models/VERSION        fitted models, named v1, v2, ... in order of registration
    registry              versions, aliases and metrics, by revision; the latest revision of each alias is served
"""

import logging
import math
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise, starmap

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from millrace.plans.air_features import (
    DAILY_AIR_QUALITY,
    DAILY_WEATHER,
    LEADS,
    WEATHER_FEATURES,
    air_daily_weather,
    daily_features,
    daily_labels,
    build_issued_weather_features,
    last_delivery_days,
    load_deliveries,
    utc_day,
)
from millrace.plans.air_reports import (
    REGISTRY,
    list_served_models,
    compute_prediction_errors,
    regression_metric_aggregates,
    served_models,
)
from millrace.sources.schemas import AIR_PREDICTIONS, WEATHER_FORECASTS
from millrace.sources.tables import ensure_checkpoint_dir, new_run_dir, read_if_exists

logger = logging.getLogger(__name__)

FEATURE_SETS = {"v1": WEATHER_FEATURES, "v2": [*WEATHER_FEATURES, "is_weekend"]}

# Nested feature sets for the sweep, and the minimum error reduction (in percent) required to select a larger set.
SWEEP_CANDIDATES = {
    "weather": WEATHER_FEATURES,
    "weather+weekend": [*WEATHER_FEATURES, "is_weekend"],
    "weather+weekend+lag1": [*WEATHER_FEATURES, "is_weekend", "lag1"],
    "weather+weekend+lag1-2": [*WEATHER_FEATURES, "is_weekend", "lag1", "lag2"],
    "weather+weekend+lag1-3": [*WEATHER_FEATURES, "is_weekend", "lag1", "lag2", "lag3"],
}
MIN_GAIN_PERCENT = 5

# Default hyperparameters. The number of trees and the maximum depth match MLlib's defaults.
TREES = 20
DEPTH = 5
SEED = 42

BACKTEST_DAYS = 60
PROMOTION_REPORT = """
    stage string, alias string, lead_days int, model_version string, days bigint, mae double, lower_error string
"""


def _compute_input_fingerprint(spark: SparkSession, data_dir: str) -> Row:
    """Fingerprint the air quality and weather files to detect additions, deletions or rewrites. Reads metadata only."""
    table_glob = "{air_observations.parquet,weather_forecasts.parquet,daily_air_quality,daily_weather}"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{data_dir}/{table_glob}")
    )
    return files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()


@contextmanager
def _require_unchanged_inputs(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Raise ``RuntimeError`` if the input files change while the block runs, e.g. due to a concurrent load."""
    fingerprint = _compute_input_fingerprint(spark, data_dir)
    yield
    if _compute_input_fingerprint(spark, data_dir) != fingerprint:
        raise RuntimeError(
            "The inputs changed while the training set was read; run it again."
        )


def copy_daily_tables(spark: SparkSession, data_dir: str) -> str:
    """Snapshot the daily label and weather tables, and return a directory that can be used as ``data_dir``.

    This lets a job that trains and then forecasts aggregate the hourly rows once and use the same data in every step.
    """
    snapshot_dir = new_run_dir(spark, "air-daily")

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{snapshot_dir}/{name}")

    tables = {
        "daily_air_quality": daily_labels(spark, data_dir),
        "daily_weather": daily_features(spark, data_dir),
    }
    with _require_unchanged_inputs(spark, data_dir), ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write_table), *table)
            for table in tables.items()
        ]:
            future.result()
    return snapshot_dir


def split_chronologically(df: DataFrame) -> DataFrame:
    """Add an ``is_test`` column that flags the last 20% of distinct days, rounded up."""
    days = sorted(row.day for row in df.select("day").distinct().collect())
    test_start = days[-math.ceil(len(days) / 5)] if days else None
    return df.withColumn("is_test", F.col("day") >= F.lit(test_start))


def air_training_set(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Join daily labels to one-day-ahead weather forecasts, split chronologically, and save the training set.

    The snapshot is written once per run ID, so later loads cannot modify it. The job fails if its inputs change
    while they are being read.
    """
    ensure_checkpoint_dir(spark)
    model_dir = model_dir or new_run_dir(spark, "air-models")
    feature_cols = [F.col(name).cast("double") for name in FEATURE_SETS["v2"]]
    with _require_unchanged_inputs(spark, data_dir):
        dataset = (
            daily_labels(spark, data_dir)
            .join(
                daily_features(spark, data_dir).filter(F.col("lead_days") == 1),
                ["location_id", "day"],
            )
            .select("location_id", "day", "pm2_5", "pm2_5_lag1", *feature_cols)
            .checkpoint()
        )

    dataset = split_chronologically(dataset)
    path = f"{model_dir}/training_sets/{run_id or uuid.uuid4().hex}"
    dataset.write.parquet(path, mode="errorifexists")
    return spark.read.schema(dataset.schema).parquet(path)


def air_train_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    feature_sets: Sequence[str] = ("v1", "v2"),
    trees: int = TREES,
    depth: int = DEPTH,
) -> DataFrame:
    """Train and register one model per feature set, and return test metrics for each model and a naive lag-1 baseline.

    The first version becomes the champion, as does a new version that uses the champion's feature set. Any other
    version becomes the challenger.
    """
    model_dir = model_dir or new_run_dir(spark, "air-models")
    run_id = uuid.uuid4().hex
    dataset = air_training_set(spark, data_dir, model_dir, run_id)
    train_count = dataset.filter(~F.col("is_test")).count()
    if train_count == 0:
        logger.warning(
            "Run %s has no training rows, so no model was registered.", run_id
        )
        return spark.createDataFrame([], REGISTRY).drop("revision", "version", "run_id")

    feature_sets = list(dict.fromkeys(feature_sets))
    served = served_models(spark, model_dir)
    champion_feature_set = served["champion"].feature_set if served else feature_sets[0]
    latest_revision = max((entry.revision for entry in served.values()), default=0)
    latest_version = max(
        (int(entry.version.removeprefix("v")) for entry in served.values()), default=0
    )

    def train_model(version_offset: int, feature_set: str) -> DataFrame:
        version = f"v{latest_version + version_offset}"
        assembled = VectorAssembler(
            inputCols=FEATURE_SETS[feature_set], outputCol="features"
        ).transform(dataset)
        regressor = GBTRegressor(
            labelCol="pm2_5", maxIter=trees, maxDepth=depth, seed=SEED
        )
        model = regressor.fit(assembled.filter(~F.col("is_test")))
        model.write().overwrite().save(f"{model_dir}/models/{version}")

        importances = model.featureImportances.toArray().tolist()
        if not any(importances):
            # Importances are all zero when no tree has a split, so fall back to uniform values.
            importances = [1 / len(importances)] * len(importances)
        return model.transform(assembled.filter(F.col("is_test"))).agg(
            F.lit(version).alias("version"),
            F.lit(run_id).alias("run_id"),
            F.lit(feature_set).alias("feature_set"),
            F.lit(
                "champion" if feature_set == champion_feature_set else "challenger"
            ).alias("alias"),
            F.lit(train_count).cast("bigint").alias("train_rows"),
            F.count("*").alias("test_rows"),
            F.min("day").alias("test_start"),
            *regression_metric_aggregates("prediction", "pm2_5"),
            *regression_metric_aggregates("pm2_5_lag1", "pm2_5", prefix="baseline_"),
            F.lit(importances).alias("importances"),
        )

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(train_model), *job)
            for job in enumerate(feature_sets, 1)
        ]
    new_entries = reduce(DataFrame.unionByName, [future.result() for future in futures])
    new_entries.write.parquet(
        f"{model_dir}/registry/revision={latest_revision + 1}", mode="overwrite"
    )

    registry = spark.read.schema(REGISTRY).parquet(f"{model_dir}/registry")
    return registry.filter(F.col("run_id") == run_id).drop(
        "revision", "version", "run_id"
    )


def promote_challenger(spark: SparkSession, model_dir: str) -> DataFrame:
    """Swap the champion and the challenger, and return their new registry entries."""
    served = served_models(spark, model_dir)
    if "challenger" not in served:
        raise ValueError("There is no challenger to promote.")
    revision = max(entry.revision for entry in served.values()) + 1
    swapped = (
        spark.createDataFrame(list(served.values()), REGISTRY)
        .withColumn(
            "alias",
            F.when(F.col("alias") == "champion", "challenger").otherwise("champion"),
        )
        .withColumn("revision", F.lit(revision))
    )
    # Write a single file so that both aliases are updated atomically.
    swapped.drop("revision").repartition(1).write.parquet(
        f"{model_dir}/registry/revision={revision}", mode="overwrite"
    )
    return swapped


def load_served_models(
    spark: SparkSession, model_dir: str
) -> list[tuple[Row, GBTRegressionModel]]:
    """Return the registry entry and loaded model for each served version."""
    entries = list(served_models(spark, model_dir).values())
    if not entries:
        raise RuntimeError(f"No model is served from {model_dir}; train one first.")
    paths = [f"{model_dir}/models/{entry.version}" for entry in entries]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(GBTRegressionModel.load), path)
            for path in paths
        ]
    return [(entry, future.result()) for entry, future in zip(entries, futures)]


def forecast(
    weather: DataFrame,
    model_dir: str,
    output_dir: str,
    as_of: date | None,
    days: int = 1,
    models: Sequence[tuple[Row, GBTRegressionModel]] = (),
) -> DataFrame:
    """Generate seven-day forecasts with every served model, for ``days`` run dates ending on ``as_of``.

    ``as_of`` defaults to the latest weather issue date. The prediction partitions for these dates are overwritten,
    then read back and returned. A station whose weather forecast is incomplete on a date is skipped for that date and
    recorded under ``incomplete``. For repeated calls, pass the result of `load_served_models` as ``models`` to avoid
    reloading them.
    """
    spark = weather.sparkSession
    ensure_checkpoint_dir(spark)
    models = models or load_served_models(spark, model_dir)
    as_of = as_of or weather.agg(F.max("issued_on")).first()[0]
    run_dates = [as_of - timedelta(days=offset) for offset in range(days)]

    features = build_issued_weather_features(weather, run_dates).checkpoint()
    incomplete = (
        features.filter(F.col("wet_hours").isNull())
        .groupBy("location_id", "as_of")
        .agg(F.sort_array(F.collect_list("lead_days")).alias("missing_leads"))
    )
    incomplete.write.parquet(
        f"{output_dir}/incomplete/run={run_dates[-1]}_{as_of}", mode="overwrite"
    )

    def predict(entry: Row, model: GBTRegressionModel) -> DataFrame:
        assembler = VectorAssembler(
            inputCols=FEATURE_SETS[entry.feature_set], outputCol="features"
        )
        return model.transform(
            assembler.transform(features.filter(F.col("is_complete")))
        ).select(
            "location_id",
            "as_of",
            "day",
            "lead_days",
            F.round("prediction", 2).alias("pm2_5"),
            F.lit(entry.version).alias("model_version"),
        )

    predictions = reduce(DataFrame.unionByName, starmap(predict, models))
    path = f"{output_dir}/air_predictions.parquet"
    # Dynamic partition overwrite only replaces partitions that receive rows, so clear stale partitions explicitly.
    existing_dates = (
        read_if_exists(spark, path, AIR_PREDICTIONS, "as_of", run_dates)
        .select("as_of")
        .distinct()
    )
    forecast_dates = features.filter(F.col("is_complete")).select("as_of").distinct()
    for (stale_date,) in existing_dates.subtract(forecast_dates).collect():
        predictions.limit(0).drop("as_of").write.parquet(
            f"{path}/as_of={stale_date}", mode="overwrite"
        )
    writer = predictions.hint("rebalance", "as_of").write.partitionBy("as_of")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    return read_if_exists(spark, path, AIR_PREDICTIONS, "as_of", run_dates)


def air_batch_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Forecast the seven days after ``as_of`` for every station. Train both models first if ``model_dir`` is None."""
    output_dir = output_dir or new_run_dir(spark, "air-forecast")
    if model_dir is None:
        data_dir = copy_daily_tables(spark, data_dir)
        model_dir = new_run_dir(spark, "air-models")
        air_train_models(spark, data_dir, model_dir)
    predictions = forecast(
        daily_features(spark, data_dir), model_dir, output_dir, as_of
    )
    return predictions.select(
        "location_id", "model_version", "lead_days", "as_of", "day", "pm2_5"
    )


def air_backtest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    as_of: date | None = None,
    days: int = BACKTEST_DAYS,
) -> DataFrame:
    """Rerun forecasts for past dates using point-in-time weather features, and compare them with measured values."""
    output_dir = output_dir or new_run_dir(spark, "air-backtest")
    if model_dir is None:
        data_dir = copy_daily_tables(spark, data_dir)
        model_dir = new_run_dir(spark, "air-models")
        air_train_models(spark, data_dir, model_dir)
    predictions = forecast(
        daily_features(spark, data_dir), model_dir, output_dir, as_of, days
    )

    actuals = daily_labels(spark, data_dir).select(
        "location_id", "day", F.col("pm2_5").alias("measured")
    )
    return (
        predictions.join(actuals, ["location_id", "day"], "left")
        .select(
            "location_id",
            "as_of",
            "model_version",
            "lead_days",
            "day",
            "pm2_5",
            "measured",
        )
        .withColumn("abs_error", F.round(F.abs(F.col("pm2_5") - F.col("measured")), 2))
    )


def air_model_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_days: int = 30,
) -> DataFrame:
    """Simulate a promotion: train and backtest both models, and report their recent MAE before and after the swap.

    Returns one row per stage, alias and lead time, with the version served at that stage. The result is empty if
    there are no training rows.
    """
    output_dir = output_dir or new_run_dir(spark, "air-promotion")
    data_dir = copy_daily_tables(spark, data_dir)
    if air_train_models(spark, data_dir, output_dir).isEmpty():
        return spark.createDataFrame([], PROMOTION_REPORT)
    predictions = forecast(
        daily_features(spark, data_dir),
        output_dir,
        output_dir,
        as_of=None,
        days=BACKTEST_DAYS,
    )
    metrics = (
        compute_prediction_errors(predictions, daily_labels(spark, data_dir), last_days)
        .groupBy("model_version", "lead_days")
        .agg(
            F.count("*").alias("days"),
            F.round(F.avg("abs_error"), 2).cast("double").alias("mae"),
        )
    )

    before = list_served_models(spark, output_dir).withColumn("stage", F.lit("before"))
    promote_challenger(spark, output_dir)
    after = list_served_models(spark, output_dir).withColumn("stage", F.lit("after"))

    stage_lead_window = Window.partitionBy("stage", "lead_days")
    is_tie = F.min("mae").over(stage_lead_window) == F.max("mae").over(
        stage_lead_window
    )
    lower_error = F.when(is_tie, "equal").otherwise(
        F.min_by("alias", "mae").over(stage_lead_window)
    )
    return (
        before.unionByName(after)
        .select(
            "stage",
            "alias",
            F.col("version").alias("model_version"),
            F.explode(F.lit(LEADS)).alias("lead_days"),
        )
        .join(metrics, ["model_version", "lead_days"], "left")
        .fillna(0, ["days"])
        .select(
            "stage",
            "alias",
            "lead_days",
            "model_version",
            "days",
            "mae",
            lower_error.alias("lower_error"),
        )
    )


def air_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
    trees: int = TREES,
    depth: int = DEPTH,
) -> DataFrame:
    """Run the daily pipeline: load a day's deliveries, then forecast from the weather issued the previous day.

    If ``day`` is None, backfill and train on all data before the last three delivery days, then run each of those
    days. Stages communicate only through storage. Returns all stored predictions joined to the measured values.

    Rerunning a past day is point-in-time correct: the forecast uses only the data delivered by that day.
    """
    output_dir = output_dir or new_run_dir(spark, "air-cycle")
    days = [day] if day else last_delivery_days(spark, data_dir, 3)
    if not days:
        raise ValueError("Nothing has been delivered yet.")

    if day is None:
        load_deliveries(
            spark, data_dir, output_dir, days[0] - timedelta(days=1), catch_up=True
        )
        air_train_models(
            spark, output_dir, model_dir=output_dir, trees=trees, depth=depth
        )
    models = ()
    for delivery_day in days:
        load_deliveries(spark, data_dir, output_dir, delivery_day)
        as_of = delivery_day - timedelta(days=1)
        # The feature store keeps only the latest delivery per hour, so overwritten values must come from the source.
        issued = read_if_exists(
            spark,
            f"{output_dir}/weather_forecasts",
            WEATHER_FORECASTS,
            "issued_on",
            [as_of],
        )
        if issued.filter(utc_day("loaded_at") > delivery_day).isEmpty():
            weather = spark.read.schema(DAILY_WEATHER).parquet(
                f"{output_dir}/daily_weather"
            )
        else:
            weather = air_daily_weather(spark, data_dir, known_on=delivery_day)
        models = models or load_served_models(spark, output_dir)
        forecast(
            weather,
            model_dir=output_dir,
            output_dir=output_dir,
            as_of=as_of,
            models=models,
        )

    predictions = spark.read.schema(AIR_PREDICTIONS).parquet(
        f"{output_dir}/air_predictions.parquet"
    )
    air_quality = spark.read.schema(DAILY_AIR_QUALITY).parquet(
        f"{output_dir}/daily_air_quality"
    )
    actuals = air_quality.select("location_id", "day", F.col("pm2_5").alias("measured"))
    return predictions.join(actuals, ["location_id", "day"], "left").select(
        "location_id", "as_of", "model_version", "lead_days", "day", "pm2_5", "measured"
    )


def compute_holdout_errors(
    trials: Sequence[tuple[DataFrame, Sequence[str]]], trees: int, depth: int
) -> list[float]:
    """Fit a model for each (split dataset, feature columns) pair and return its test MAE, rounded to two decimals.

    Each fit is a sequence of short Spark jobs, so the fits run concurrently to keep the cluster busy.
    """

    def fit_and_score(dataset: DataFrame, feature_cols: Sequence[str]) -> float:
        assembled = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(dataset)
        regressor = GBTRegressor(
            labelCol="pm2_5", maxIter=trees, maxDepth=depth, seed=SEED
        )
        model = regressor.fit(assembled.filter(~F.col("is_test")))
        predictions = model.transform(assembled.filter(F.col("is_test")))
        return predictions.agg(
            F.round(F.avg(F.abs(F.col("prediction") - F.col("pm2_5"))), 2)
        ).first()[0]

    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(dataset.sparkSession)(fit_and_score),
                dataset,
                feature_cols,
            )
            for dataset, feature_cols in trials
        ]
    return [future.result() for future in futures]


def choose_candidate(errors: Sequence[float]) -> int:
    """Return the index of the first candidate whose successor reduces the error by less than ``MIN_GAIN_PERCENT``.

    Falls back to the last candidate if every step meets the threshold.
    """
    for index, (error, next_error) in enumerate(
        pairwise(round(error * 100) for error in errors)
    ):
        if (error - next_error) * 100 < error * MIN_GAIN_PERCENT:
            return index
    return len(errors) - 1


def air_feature_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: int = DEPTH,
) -> DataFrame:
    """Evaluate five nested feature sets on the same dataset, and select one using the minimum gain threshold."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_dir(spark, "air-sweeps")
    station_window = Window.partitionBy("location_id").orderBy(F.unix_date("day"))
    lags = {
        f"lag{days}": F.first("pm2_5").over(station_window.rangeBetween(-days, -days))
        for days in (1, 2, 3)
    }
    labels = daily_labels(spark, data_dir).withColumns(lags).dropna()
    weather = daily_features(spark, data_dir).filter(F.col("lead_days") == 1)
    dataset = split_chronologically(
        labels.join(weather, ["location_id", "day"]).checkpoint()
    )

    scores = []
    train_count, test_count = dataset.agg(
        F.count_if(~F.col("is_test")), F.count_if("is_test")
    ).first()
    if train_count > 0:
        errors = compute_holdout_errors(
            [(dataset, features) for features in SWEEP_CANDIDATES.values()],
            trees,
            depth,
        )
        selected_index = choose_candidate(errors)
        for index, candidate in enumerate(SWEEP_CANDIDATES):
            scores.append(
                (
                    index + 1,
                    candidate,
                    train_count,
                    test_count,
                    errors[index],
                    index == selected_index,
                )
            )

    schema = "position int, candidate string, train_rows bigint, test_rows bigint, mae double, chosen boolean"
    spark.createDataFrame(scores, schema).repartition(1).write.parquet(
        f"{output_dir}/feature_sweep", mode="overwrite"
    )
    return spark.read.schema(schema).parquet(f"{output_dir}/feature_sweep")


def air_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: int = DEPTH,
) -> DataFrame:
    """Compare test MAE per lead time with and without a lag feature: the latest reading available at forecast time."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_dir(spark, "air-sweeps")
    station_window = Window.partitionBy("location_id").orderBy(F.unix_date("day"))
    lags = F.array(
        *[
            F.first("pm2_5").over(station_window.rangeBetween(-lead, -lead))
            for lead in LEADS
        ]
    )
    dataset = (
        daily_labels(spark, data_dir)
        .withColumn("lags", lags)
        .join(daily_features(spark, data_dir), ["location_id", "day"])
        .withColumn("lag", F.element_at("lags", F.col("lead_days")))
        .filter(F.col("lag").isNotNull())
        .select("lead_days", "day", "pm2_5", "lag", *FEATURE_SETS["v2"])
        .checkpoint()
    )

    # Compute a separate train/test split for each lead time. Each window partition has only one row per day.
    lead_window = Window.partitionBy("lead_days")
    is_test = F.row_number().over(lead_window.orderBy(F.desc("day"))) <= F.ceil(
        F.count("*").over(lead_window) / 5
    )
    splits = (
        dataset.groupBy("lead_days", "day")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.abs(F.col("lag") - F.col("pm2_5"))).alias("lag_error"),
        )
        .withColumns({"is_test": is_test, "all_rows": F.sum("rows").over(lead_window)})
        .filter(F.col("is_test"))
        .groupBy("lead_days")
        .agg(
            F.min("day").alias("test_start"),
            (F.max("all_rows") - F.sum("rows")).alias("train_rows"),
            F.sum("rows").alias("test_rows"),
            (F.sum("lag_error") / F.sum("rows")).alias("baseline_mae"),
        )
        .filter(F.col("train_rows") > 0)
        .collect()
    )

    trials = []
    for split in splits:
        lead_dataset = dataset.filter(F.col("lead_days") == split.lead_days)
        lead_dataset = lead_dataset.withColumn(
            "is_test", F.col("day") >= split.test_start
        )
        trials += [
            (lead_dataset, FEATURE_SETS["v2"]),
            (lead_dataset, [*FEATURE_SETS["v2"], "lag"]),
        ]
    errors = compute_holdout_errors(trials, trees, depth)
    scores = [
        (
            split.lead_days,
            split.train_rows,
            split.test_rows,
            mae_without_lag,
            mae_with_lag,
            split.baseline_mae,
        )
        for split, mae_without_lag, mae_with_lag in zip(
            splits, errors[::2], errors[1::2]
        )
    ]

    schema = """
        lead_days int, train_rows bigint, test_rows bigint,
        mae_without_lag double, mae_with_lag double, baseline_mae double
    """
    spark.createDataFrame(scores, schema).repartition(1).write.parquet(
        f"{output_dir}/horizon_sweep", mode="overwrite"
    )
    return spark.read.schema(schema).parquet(f"{output_dir}/horizon_sweep")
