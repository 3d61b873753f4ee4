"""Reports on measured PM2.5, and accuracy monitoring for stored predictions.

``data_dir`` contains the predictions and either the hourly deliveries or a feature store. The predictions table does
not exist until the first forecast has run; the reports treat a missing table as empty.

Champion and challenger versions are resolved from the model registry in ``model_dir``, which defaults to ``data_dir``.
Explicitly passed versions take precedence.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from millrace.plans.air_features import (
    EXACT,
    WEATHER_FEATURES,
    daily_features,
    daily_labels,
)
from millrace.sources.schemas import AIR_PREDICTIONS
from millrace.sources.tables import ensure_checkpoint_dir, read_if_exists

REGISTRY = """
    version string, run_id string, feature_set string, alias string,
    train_rows bigint, test_rows bigint, test_start date, mae double, rmse double, r2 double,
    baseline_mae double, baseline_rmse double, baseline_r2 double, importances array<double>, revision int
"""

# Fallback alias-to-version mapping for predictions stored without a registry.
UNREGISTERED_VERSIONS = {"champion": "2", "challenger": "3"}
UNREGISTERED_HISTORY = {"1", *UNREGISTERED_VERSIONS.values()}
MAX_VERSIONS = 1000

# No forecast runs on Christmas Eve or Christmas Day, so the latest available forecast is most stale on this date.
LAST_HOLIDAY = date(2025, 12, 25)


def served_models(spark: SparkSession, model_dir: str) -> dict[str, Row]:
    """Return the latest registry entries for the champion and the challenger, if present, keyed by alias."""
    registry = read_if_exists(spark, f"{model_dir}/registry", REGISTRY)
    latest = registry.groupBy("alias").agg(
        F.max_by(F.struct("*"), "revision").alias("entry")
    )
    return {row.alias: row.entry for row in latest.collect()}


def list_served_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """List the served models with their alias, version and feature set, the champion first."""
    served = served_models(spark, model_dir)
    entries = [served[alias] for alias in ("champion", "challenger") if alias in served]
    return spark.createDataFrame(entries, REGISTRY).select(
        "alias", "version", "feature_set"
    )


def _model_version_alias(
    spark: SparkSession, model_dir: str, champion: str | None, challenger: str | None
) -> Column:
    """Build an ``alias`` column that maps ``model_version`` to its serving alias, or an empty string if it has none."""
    served = {
        alias: entry.version for alias, entry in served_models(spark, model_dir).items()
    } or UNREGISTERED_VERSIONS
    version = F.col("model_version")
    return (
        F.when(version == (champion or served.get("champion")), "champion")
        .when(version == (challenger or served.get("challenger")), "challenger")
        .otherwise("")
        .alias("alias")
    )


def air_weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's mean daily PM2.5 on weekends and on weekdays."""
    mean = F.round(F.avg(F.col("pm2_5").cast(EXACT)), 1).cast("double")
    air_quality = daily_labels(spark, data_dir)
    return air_quality.groupBy("location_id", "is_weekend").agg(
        F.count("*").alias("days"), mean.alias("pm2_5")
    )


def air_table_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, station count and date range of each daily table."""
    air_quality = daily_labels(spark, data_dir).withColumn(
        "table_name", F.lit("daily_air_quality")
    )
    weather = daily_features(spark, data_dir).withColumn(
        "table_name", F.lit("daily_weather")
    )
    return (
        air_quality.unionByName(weather, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("location_id").alias("stations"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def air_observed_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the measured daily PM2.5 for an inclusive date range. The bounds may be given in either order.

    By default, the range covers seven days and ends on the latest measurement date.
    """
    ensure_checkpoint_dir(spark)
    air_quality = daily_labels(spark, data_dir).select("location_id", "day", "pm2_5")
    if end is None:
        air_quality = air_quality.checkpoint()
        end = air_quality.agg(F.max("day")).first()[0]
    bounds = [F.lit(end), F.lit(start) if start else F.date_sub(F.lit(end), 6)]
    return air_quality.filter(
        F.col("day").between(F.least(*bounds), F.greatest(*bounds))
    )


def air_observed_summary(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return each station's max, min and mean PM2.5 over a date range, with the earliest date of each extreme."""
    return (
        air_observed_range(spark, data_dir, start, end)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("days"),
            F.max("pm2_5").alias("highest"),
            F.min_by("day", F.struct(-F.col("pm2_5"), "day")).alias("highest_day"),
            F.min("pm2_5").alias("lowest"),
            F.min_by("day", F.struct("pm2_5", "day")).alias("lowest_day"),
            F.round(F.avg(F.col("pm2_5").cast(EXACT)), 2)
            .cast("double")
            .alias("mean_pm2_5"),
        )
    )


def air_issued_weather(
    spark: SparkSession, data_dir: str, issued_on: date | None = None
) -> DataFrame:
    """Return the daily weather forecast for an issue date, which defaults to the latest."""
    weather = daily_features(spark, data_dir)
    issued_on = issued_on or weather.agg(F.max("issued_on")).first()[0]
    return weather.filter(F.col("issued_on") == issued_on)


def air_latest_training_rows(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Return each station's latest labels joined to the one-day-ahead weather forecast."""
    weather = daily_features(spark, data_dir).filter(F.col("lead_days") == 1)
    return (
        daily_labels(spark, data_dir)
        .join(weather, ["location_id", "day"])
        .withColumn(
            "rnk",
            F.row_number().over(
                Window.partitionBy("location_id").orderBy(F.desc("day"))
            ),
        )
        .filter(F.col("rnk") <= days)
        .select("location_id", "day", "rnk", "pm2_5", *WEATHER_FEATURES)
    )


def air_latest_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    alias: str | None = None,
    day: date | None = None,
    champion: str | None = None,
    challenger: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the latest forecast run on or before ``as_of``, or the latest overall if ``as_of`` is None.

    Stations or versions missing from that run do not fall back to older runs. ``alias`` and ``day`` filter the result.
    """
    predictions = read_if_exists(
        spark, f"{data_dir}/air_predictions.parquet", AIR_PREDICTIONS
    )
    available = (
        predictions if as_of is None else predictions.filter(F.col("as_of") <= as_of)
    )
    latest_run_date = available.agg(F.max("as_of")).first()[0]

    alias_col = _model_version_alias(spark, model_dir or data_dir, champion, challenger)
    forecast = predictions.filter(F.col("as_of") == latest_run_date).select(
        "location_id", "model_version", "day", "as_of", "lead_days", "pm2_5", alias_col
    )
    if alias is not None:
        forecast = forecast.filter(F.col("alias") == alias)
    if day is not None:
        forecast = forecast.filter(F.col("day") == day)
    return forecast


def air_holiday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast available at the end of the most recent holiday break."""
    return air_latest_forecast(spark, data_dir, as_of=LAST_HOLIDAY)


def air_compare_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    second_day: date | None = None,
) -> DataFrame:
    """Compare the latest run's predictions for two days per station and model; defaults to one and three days ahead."""
    predictions = read_if_exists(
        spark, f"{data_dir}/air_predictions.parquet", AIR_PREDICTIONS
    )
    latest_run_date = predictions.agg(F.max("as_of")).first()[0]
    pairs = (
        predictions.filter(F.col("as_of") == latest_run_date)
        .withColumn(
            "first_day", F.lit(first_day) if first_day else F.date_add("as_of", 1)
        )
        .withColumn(
            "second_day", F.lit(second_day) if second_day else F.date_add("as_of", 3)
        )
        .groupBy("location_id", "model_version", "first_day", "second_day")
        .agg(
            F.max(F.when(F.col("day") == F.col("first_day"), F.col("pm2_5"))).alias(
                "first_pm2_5"
            ),
            F.max(F.when(F.col("day") == F.col("second_day"), F.col("pm2_5"))).alias(
                "second_pm2_5"
            ),
        )
    )
    first = F.col("first_pm2_5")
    second = F.col("second_pm2_5")
    return pairs.select(
        "*",
        F.when(first > second, F.col("first_day"))
        .when(second > first, F.col("second_day"))
        .alias("higher_day"),
        F.round(F.abs(first.try_cast(EXACT) - second.try_cast(EXACT)), 2)
        .cast("double")
        .alias("difference"),
    )


def compute_prediction_errors(
    predictions: DataFrame, actuals: DataFrame, last_days: int | None = None
) -> DataFrame:
    """Join predictions to actuals, returning ``predicted``, ``measured`` and an exact decimal ``abs_error``.

    ``last_days`` limits the result to that many calendar days, ending on the latest measurement date across stations.
    """
    if last_days is not None:
        ensure_checkpoint_dir(actuals.sparkSession)
        actuals = actuals.checkpoint()
        last_day = F.lit(actuals.agg(F.max("day")).first()[0])
        predictions = predictions.filter(F.col("day") > F.date_sub(last_day, last_days))
    return (
        predictions.withColumnRenamed("pm2_5", "predicted")
        .join(actuals.withColumnRenamed("pm2_5", "measured"), ["location_id", "day"])
        .withColumn(
            "abs_error",
            F.abs(F.col("predicted").try_cast(EXACT) - F.col("measured").cast(EXACT)),
        )
    )


def air_last_day_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all predictions for the latest measurement date, joined to the measured values."""
    predictions = read_if_exists(
        spark, f"{data_dir}/air_predictions.parquet", AIR_PREDICTIONS
    )
    errors = compute_prediction_errors(
        predictions, daily_labels(spark, data_dir), last_days=1
    )
    return errors.select(
        "location_id",
        "model_version",
        "as_of",
        "day",
        "lead_days",
        "predicted",
        "measured",
    )


def air_prediction_history(
    spark: SparkSession, data_dir: str, last_days: int = 60
) -> DataFrame:
    """Return recent one-day-ahead predictions with their measured values and absolute errors."""
    predictions = read_if_exists(
        spark, f"{data_dir}/air_predictions.parquet", AIR_PREDICTIONS
    )
    next_day_predictions = predictions.filter(F.col("lead_days") == 1)
    errors = compute_prediction_errors(
        next_day_predictions, daily_labels(spark, data_dir), last_days
    )
    return errors.select(
        "location_id",
        "model_version",
        "as_of",
        "day",
        "predicted",
        "measured",
        F.col("abs_error").cast("double"),
    )


def air_hindcast(
    spark: SparkSession,
    data_dir: str,
    last_days: int | None = None,
    champion: str | None = None,
    challenger: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the mean absolute error (MAE) of the stored predictions per model version and lead time."""
    predictions = read_if_exists(
        spark, f"{data_dir}/air_predictions.parquet", AIR_PREDICTIONS
    )
    errors = compute_prediction_errors(
        predictions, daily_labels(spark, data_dir), last_days
    )
    return errors.groupBy("model_version", "lead_days").agg(
        _model_version_alias(spark, model_dir or data_dir, champion, challenger),
        F.round(F.avg("abs_error"), 2).cast("double").alias("mae"),
        F.count("*").alias("days"),
    )


def air_error_pivot(
    spark: SparkSession,
    data_dir: str,
    last_days: int = 30,
    versions: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot recent MAE into one row per lead time and one column per model version.

    ``versions`` defaults to the versions in the stored predictions, oldest first. Predictions stored without a
    registry always get a column for each of the three unregistered versions.
    """
    if versions is None:
        predictions = read_if_exists(
            spark, f"{data_dir}/air_predictions.parquet", AIR_PREDICTIONS
        )
        stored = {
            row[0]
            for row in predictions.select("model_version")
            .dropna()
            .distinct()
            .take(MAX_VERSIONS + 1)
        }
        if len(stored) > MAX_VERSIONS:
            raise ValueError(
                f"There are more than {MAX_VERSIONS} model versions; name those to show."
            )
        stored = UNREGISTERED_HISTORY if stored <= UNREGISTERED_HISTORY else stored
        versions = sorted(stored, key=lambda version: (len(version), version))
    scores = air_hindcast(spark, data_dir, last_days)
    pivot = (
        scores.groupBy("lead_days").pivot("model_version", list(versions)).max("mae")
    )
    # Prefix numeric versions with "v" to match registered versions, unless that would cause a column name collision.
    return pivot.withColumnsRenamed(
        {
            v: f"v{v}"
            for v in versions
            if not v.startswith("v") and f"v{v}" not in versions
        }
    )


def air_champion_challenger(
    spark: SparkSession,
    data_dir: str,
    last_days: int = 30,
    champion: str | None = None,
    challenger: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Report whether the champion or the challenger has the lower recent MAE at each lead time, after rounding."""
    mae_by_lead = (
        air_hindcast(spark, data_dir, last_days, champion, challenger, model_dir)
        .filter(F.col("alias") != "")
        .groupBy("lead_days")
        .agg(
            F.max(F.when(F.col("alias") == "champion", F.col("mae"))).alias(
                "champion_mae"
            ),
            F.max(F.when(F.col("alias") == "challenger", F.col("mae"))).alias(
                "challenger_mae"
            ),
        )
    )
    champion_mae = F.col("champion_mae")
    challenger_mae = F.col("challenger_mae")
    lower_error = (
        F.when(challenger_mae.isNull() | (champion_mae < challenger_mae), "champion")
        .when(champion_mae == challenger_mae, "equal")
        .otherwise("challenger")
    )
    # An unpartitioned window is safe here because there is only one row per lead time.
    global_window = Window.partitionBy()
    return mae_by_lead.withColumn("lower_error", lower_error).withColumn(
        "same_at_every_lead",
        F.min("lower_error").over(global_window)
        == F.max("lower_error").over(global_window),
    )


def regression_metric_aggregates(
    prediction_col: str, label_col: str, prefix: str = ""
) -> list[Column]:
    """Build aggregate expressions for MAE, RMSE and R-squared. R-squared is null when all labels are equal."""
    error = F.col(prediction_col) - F.col(label_col)
    r2 = F.when(
        F.min(label_col) < F.max(label_col),
        1 - F.avg(error * error) / F.var_pop(label_col),
    )
    return [
        F.avg(F.abs(error)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(error * error)).alias(f"{prefix}rmse"),
        r2.alias(f"{prefix}r2"),
    ]


def air_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per station and model for one-day-ahead predictions and a naive lag-1 baseline."""
    predictions = read_if_exists(
        spark, f"{data_dir}/air_predictions.parquet", AIR_PREDICTIONS
    )
    errors = compute_prediction_errors(
        predictions.filter(F.col("lead_days") == 1), daily_labels(spark, data_dir)
    )
    return errors.groupBy("location_id", "model_version").agg(
        F.count("*").alias("days"),
        *regression_metric_aggregates("predicted", "measured"),
        *regression_metric_aggregates("pm2_5_lag1", "measured", prefix="baseline_"),
    )
