"""Features for PM2.5 forecasting: validation of the hourly deliveries, daily rollups, and point-in-time lookups.

Deliveries contain duplicates and revisions of earlier days. Invalid rows are rejected first; valid rows are then
deduplicated by key, keeping the latest delivery. All dates are in UTC.

The feature store is four Parquet tables in one directory:

    observations       hourly readings, partitioned by day
    weather_forecasts  hourly forecasts, partitioned by issue date
    daily_air_quality  the labels, partitioned by month
    daily_weather      the features, partitioned by issue month

Jobs that need only daily rows accept either raw deliveries or a feature store as ``data_dir``. Given a feature store,
they skip the rollup.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from itertools import pairwise

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.sources.schemas import AIR_OBSERVATIONS, WEATHER_FORECASTS
from millrace.sources.tables import new_run_dir, read_if_exists, upsert

LEADS = [1, 2, 3, 4, 5, 6, 7]
READING_KEY = ["location_id", "measured_at"]
FORECAST_KEY = ["location_id", "forecast_for", "lead_days"]

# Inclusive valid range of each field. Wind direction must be strictly less than 360.
READING_BOUNDS = {"pm2_5": (0, 500)}
FORECAST_BOUNDS = {
    "lead_days": (1, 7),
    "temperature_2m": (-60, 60),
    "precipitation": (0, 500),
    "wind_speed_10m": (0, 400),
    "wind_direction_10m": (0, math.nextafter(360, 0)),
}

WEATHER_FEATURES = ["temperature_2m", "wind_speed_10m", "wet_hours"]

# The TTL is inclusive, so 24 hours could match a request at midnight to the previous day's weather.
FEATURE_LIFETIME = timedelta(hours=12)

# Average as decimals so that the rounded means do not depend on row order.
EXACT = "decimal(37,18)"

DAILY_AIR_QUALITY = (
    "location_id string, day date, pm2_5 double, is_weekend boolean, pm2_5_lag1 double"
)
DAILY_WEATHER = """
    location_id string, day date, lead_days int, issued_on date,
    temperature_2m double, wind_speed_10m double, wet_hours int
"""


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp. Unlike ``to_date``, this ignores the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )


def split_by_bounds(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the invalid rows with a ``failed_fields`` column. Null and NaN are invalid."""
    checks = {
        field: F.col(field).between(low, high) for field, (low, high) in bounds.items()
    }
    is_valid = reduce(operator.and_, checks.values())
    failed_fields = F.array_compact(
        F.array(
            *[F.when(check, None).otherwise(field) for field, check in checks.items()]
        )
    )
    return df.filter(is_valid), df.filter(~is_valid.eqNullSafe(True)).withColumn(
        "failed_fields", failed_fields
    )


def aggregate_daily_readings(hourly: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated readings into daily labels. Days with no previous-day mean are dropped."""
    # Each window partition has one row per day. A range frame keeps the lag from skipping over missing dates.
    previous_day_window = (
        Window.partitionBy("location_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-1, -1)
    )
    return (
        hourly.groupBy("location_id", utc_day("measured_at").alias("day"))
        .agg(
            F.round(F.avg(F.col("pm2_5").cast(EXACT)), 2).cast("double").alias("pm2_5")
        )
        .withColumns(
            {
                "is_weekend": F.weekday("day") >= 5,
                "pm2_5_lag1": F.first("pm2_5").over(previous_day_window),
            }
        )
        .filter(F.col("pm2_5_lag1").isNotNull())
    )


def roll_up_forecasts(hourly: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated forecasts into daily features per station and lead time."""
    return (
        hourly.groupBy("location_id", utc_day("forecast_for").alias("day"), "lead_days")
        .agg(
            F.round(F.avg(F.col("temperature_2m").cast(EXACT)), 2)
            .cast("double")
            .alias("temperature_2m"),
            F.round(F.avg(F.col("wind_speed_10m").cast(EXACT)), 2)
            .cast("double")
            .alias("wind_speed_10m"),
            F.count_if(F.col("precipitation") > 0).cast("int").alias("wet_hours"),
        )
        .select(
            "location_id",
            "day",
            "lead_days",
            F.date_sub("day", "lead_days").alias("issued_on"),
            *WEATHER_FEATURES,
        )
    )


def air_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll hourly PM2.5 readings up to daily labels with a weekend flag and the previous day's mean."""
    readings = spark.read.schema(AIR_OBSERVATIONS).parquet(
        f"{data_dir}/air_observations.parquet"
    )
    valid, _ = split_by_bounds(readings, READING_BOUNDS)
    latest = valid.groupBy(READING_KEY).agg(
        F.max_by("pm2_5", "loaded_at").alias("pm2_5")
    )
    return aggregate_daily_readings(latest)


def air_daily_weather(
    spark: SparkSession, data_dir: str, known_on: date | None = None
) -> DataFrame:
    """Roll hourly weather forecasts up to daily features per station and lead time.

    If ``known_on`` is set, rows delivered after that date are excluded.
    """
    forecasts = spark.read.schema(WEATHER_FORECASTS).parquet(
        f"{data_dir}/weather_forecasts.parquet"
    )
    if known_on:
        forecasts = forecasts.filter(
            F.col("loaded_at")
            < datetime.combine(known_on + timedelta(days=1), time(), UTC)
        )
    valid, _ = split_by_bounds(forecasts, FORECAST_BOUNDS)
    latest = valid.groupBy(FORECAST_KEY).agg(
        *[
            F.max_by(name, "loaded_at").alias(name)
            for name in ("temperature_2m", "wind_speed_10m", "precipitation")
        ]
    )
    return roll_up_forecasts(latest)


def daily_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PM2.5 from raw deliveries, or read the stored table if ``data_dir`` is a feature store."""
    try:
        return air_daily_quality(spark, data_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return (
            spark.read.schema(DAILY_AIR_QUALITY)
            .parquet(f"{data_dir}/daily_air_quality")
            .drop("month")
        )


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily weather from raw deliveries, or read the stored table if ``data_dir`` is a feature store."""
    try:
        return air_daily_weather(spark, data_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return (
            spark.read.schema(DAILY_WEATHER)
            .parquet(f"{data_dir}/daily_weather")
            .drop("month")
        )


def air_validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count null and out-of-range values per station and field, and quarantine invalid rows under ``rejected``.

    With ``strict``, any invalid row fails the job after it has been quarantined.
    """
    output_dir = output_dir or new_run_dir(spark, "air-validation")
    reports = []
    for table, schema, bounds in [
        ("air_observations", AIR_OBSERVATIONS, READING_BOUNDS),
        ("weather_forecasts", WEATHER_FORECASTS, FORECAST_BOUNDS),
    ]:
        df = spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
        _, rejected = split_by_bounds(df, bounds)
        rejected.write.parquet(f"{output_dir}/rejected/{table}", mode="overwrite")
        if strict and not rejected.isEmpty():
            raise ValueError(
                f"{table} has invalid rows; they are in {output_dir}/rejected/{table}."
            )

        field_stats = [
            F.struct(
                F.lit(field).alias("field"),
                F.count("*").alias("checked_rows"),
                F.count_if(F.col(field).isNull()).alias("null_rows"),
                F.count_if(~F.col(field).between(low, high)).alias("out_of_range_rows"),
            )
            for field, (low, high) in bounds.items()
        ]
        station_stats = df.groupBy("location_id").agg(
            F.array(*field_stats).alias("fields")
        )
        reports.append(
            station_stats.select(
                F.lit(table).alias("table_name"), "location_id", F.inline("fields")
            )
        )
    return reduce(DataFrame.unionByName, reports)


def air_observations_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert the readings into a stored table in incremental loads, each covering an equal ``loaded_at`` interval."""
    output_dir = output_dir or new_run_dir(spark, "air-observations")
    readings = spark.read.schema(AIR_OBSERVATIONS).parquet(
        f"{data_dir}/air_observations.parquet"
    )
    valid, rejected = split_by_bounds(readings, READING_BOUNDS)
    rejected.write.parquet(
        f"{output_dir}/rejected/observations/load=all", mode="overwrite"
    )

    loaded_at_us = F.unix_micros("loaded_at")
    min_us, max_us = (
        valid.agg(F.min(loaded_at_us).alias("first"), F.max(loaded_at_us).alias("last"))
        .fillna(0)
        .first()
    )
    boundaries = [
        F.timestamp_micros(F.lit(min_us + (max_us + 1 - min_us) * i // loads))
        for i in range(loads + 1)
    ]
    for start, end in pairwise(boundaries):
        batch = valid.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        batch = batch.withColumn("day", utc_day("measured_at"))
        days = [row.day for row in batch.select("day").distinct().collect()]
        upsert(
            batch,
            f"{output_dir}/observations",
            READING_KEY,
            "day",
            prefer=[F.desc("loaded_at")],
            touched=days,
        )
    return (
        spark.read.schema(AIR_OBSERVATIONS)
        .parquet(f"{output_dir}/observations")
        .drop("day")
    )


def load_features(
    readings: DataFrame,
    forecasts: DataFrame,
    store_dir: str,
    load: str,
    strict: bool = False,
    reset: bool = False,
) -> None:
    """Upsert delivered rows into the hourly tables, then recompute and upsert the affected daily rows.

    Every step is idempotent, so a partially completed load can safely be rerun.

    Args:
        load: The load identifier, used as the partition value for quarantined rows.
        strict: Fail before writing anything if there is an invalid row.
        reset: Rebuild all four tables from scratch.
    """
    spark = readings.sparkSession
    readings, rejected_readings = split_by_bounds(readings, READING_BOUNDS)
    forecasts, rejected_forecasts = split_by_bounds(forecasts, FORECAST_BOUNDS)
    if strict and (
        invalid_row := rejected_readings.first() or rejected_forecasts.first()
    ):
        raise ValueError(f"Load {load} has invalid rows, such as {invalid_row}.")
    latest_first = [F.desc("loaded_at")]

    def load_readings() -> None:
        rejected_readings.write.parquet(
            f"{store_dir}/rejected/observations/load={load}", mode="overwrite"
        )
        hourly = readings.withColumn("day", utc_day("measured_at"))
        days = [row.day for row in hourly.select("day").distinct().collect()]
        path = f"{store_dir}/observations"
        upsert(
            hourly,
            path,
            READING_KEY,
            "day",
            prefer=latest_first,
            touched=days,
            reset=reset,
        )

        # Each day's mean is also the next day's lag feature, so recompute both days.
        affected_days = {
            day + timedelta(days=offset) for day in days for offset in (0, 1)
        }
        input_days = {
            day - timedelta(days=offset) for day in affected_days for offset in (0, 1)
        }
        daily = (
            aggregate_daily_readings(
                read_if_exists(spark, path, hourly.schema, "day", input_days)
            )
            .filter(F.col("day").isin(affected_days))
            .withColumn("month", F.trunc("day", "month"))
        )
        months = {day.replace(day=1) for day in affected_days}
        upsert(
            daily,
            f"{store_dir}/daily_air_quality",
            ["location_id", "day"],
            "month",
            touched=months,
            reset=reset,
        )

    def load_forecasts() -> None:
        rejected_forecasts.write.parquet(
            f"{store_dir}/rejected/weather_forecasts/load={load}", mode="overwrite"
        )
        hourly = forecasts.withColumn(
            "issued_on", F.date_sub(utc_day("forecast_for"), "lead_days")
        )
        days = [
            row.issued_on for row in hourly.select("issued_on").distinct().collect()
        ]
        path = f"{store_dir}/weather_forecasts"
        upsert(
            hourly,
            path,
            FORECAST_KEY,
            "issued_on",
            prefer=latest_first,
            touched=days,
            reset=reset,
        )

        daily = roll_up_forecasts(
            read_if_exists(spark, path, hourly.schema, "issued_on", days)
        )
        daily = daily.withColumn("month", F.trunc("issued_on", "month"))
        months = {day.replace(day=1) for day in days}
        keys = ["location_id", "day", "lead_days"]
        upsert(
            daily,
            f"{store_dir}/daily_weather",
            keys,
            "month",
            touched=months,
            reset=reset,
        )

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(loader))
            for loader in (load_readings, load_forecasts)
        ]
    for future in futures:
        future.result()


def air_feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: date | None = None,
    days: int | None = None,
    reset: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Backfill the four feature tables from the hourly deliveries, and summarise the stored tables per station.

    Args:
        last_day: Load only rows measured or issued on or before this day.
        days: Load only this many days, ending on ``last_day`` or, by default, on the last day with a reading.
    """
    output_dir = output_dir or new_run_dir(spark, "air-features")
    readings = spark.read.schema(AIR_OBSERVATIONS).parquet(
        f"{data_dir}/air_observations.parquet"
    )
    forecasts = spark.read.schema(WEATHER_FORECASTS).parquet(
        f"{data_dir}/weather_forecasts.parquet"
    )
    if days and not last_day:
        last_day = readings.agg(F.max(utc_day("measured_at"))).first()[0]
    # The forecast_for predicates are implied by those on issued_on, but only they can be pushed down to skip files.
    issued_on = F.date_sub(utc_day("forecast_for"), "lead_days")
    if last_day:
        end = datetime.combine(last_day + timedelta(days=1), time(), UTC)
        readings = readings.filter(F.col("measured_at") < end)
        forecasts = forecasts.filter(
            (issued_on <= last_day)
            & (F.col("forecast_for") < end + timedelta(max(LEADS)))
        )
    if last_day and days:
        start = end - timedelta(days=days)
        readings = readings.filter(F.col("measured_at") >= start)
        forecasts = forecasts.filter(
            (issued_on >= start.date()) & (F.col("forecast_for") >= start)
        )
    load_features(readings, forecasts, output_dir, "backfill", strict, reset)

    stored_tables = []
    for table, schema, day_expr, value_col in [
        ("observations", AIR_OBSERVATIONS, utc_day("measured_at"), "pm2_5"),
        (
            "weather_forecasts",
            WEATHER_FORECASTS,
            utc_day("forecast_for"),
            "wind_speed_10m",
        ),
        ("daily_air_quality", DAILY_AIR_QUALITY, F.col("day"), "pm2_5"),
        ("daily_weather", DAILY_WEATHER, F.col("day"), "wind_speed_10m"),
    ]:
        stored = spark.read.schema(schema).parquet(f"{output_dir}/{table}")
        stored = stored.select(
            "location_id", day_expr.alias("day"), F.col(value_col).alias("value")
        )
        stored_tables.append(stored.withColumn("table_name", F.lit(table)))
    return (
        reduce(DataFrame.unionByName, stored_tables)
        .groupBy("table_name", "location_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("value").alias("value_sum"),
        )
    )


def last_delivery_days(spark: SparkSession, data_dir: str, count: int) -> list[date]:
    """Return the last ``count`` days on which readings or forecasts were delivered, oldest first."""
    readings = spark.read.schema(AIR_OBSERVATIONS).parquet(
        f"{data_dir}/air_observations.parquet"
    )
    forecasts = spark.read.schema(WEATHER_FORECASTS).parquet(
        f"{data_dir}/weather_forecasts.parquet"
    )
    deliveries = readings.select("loaded_at").unionByName(forecasts.select("loaded_at"))
    days = (
        deliveries.select(utc_day("loaded_at").alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .take(count)
    )
    return sorted(row.day for row in days)


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    day: date,
    catch_up: bool = False,
) -> None:
    """Load rows delivered on ``day`` into the feature tables. With ``catch_up``, also load all earlier deliveries."""
    start = datetime.combine(day, time(), UTC)
    load_filter = F.col("loaded_at") < start + timedelta(days=1)
    if not catch_up:
        load_filter &= F.col("loaded_at") >= start
    readings = spark.read.schema(AIR_OBSERVATIONS).parquet(
        f"{data_dir}/air_observations.parquet"
    )
    forecasts = spark.read.schema(WEATHER_FORECASTS).parquet(
        f"{data_dir}/weather_forecasts.parquet"
    )
    load_features(
        readings.filter(load_filter),
        forecasts.filter(load_filter),
        store_dir,
        "backfill" if catch_up else str(day),
    )


def air_feature_daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Upsert a day's deliveries into the feature store, and return the union of both daily tables.

    If ``day`` is omitted, backfill everything before the last three delivery days, then load those days in order.
    """
    output_dir = output_dir or new_run_dir(spark, "air-features")
    days = [day] if day else last_delivery_days(spark, data_dir, 3)
    if days and not day:
        load_deliveries(
            spark, data_dir, output_dir, days[0] - timedelta(days=1), catch_up=True
        )
    for delivery_day in days:
        load_deliveries(spark, data_dir, output_dir, delivery_day)

    air_quality = read_if_exists(
        spark, f"{output_dir}/daily_air_quality", DAILY_AIR_QUALITY
    )
    weather = read_if_exists(spark, f"{output_dir}/daily_weather", DAILY_WEATHER)
    return (
        air_quality.withColumns(
            {"table_name": F.lit("daily_air_quality"), "lead_days": F.lit(0)}
        )
        .unionByName(
            weather.withColumn("table_name", F.lit("daily_weather")),
            allowMissingColumns=True,
        )
        .select(
            "table_name",
            "location_id",
            "day",
            "lead_days",
            "pm2_5",
            "pm2_5_lag1",
            *WEATHER_FEATURES,
        )
    )


def air_point_in_time_join(
    spark: SparkSession,
    data_dir: str,
    lead_days: int = 1,
    lifetime: timedelta = FEATURE_LIFETIME,
) -> DataFrame:
    """Join each hourly reading to the latest daily weather as of its timestamp, with ``lifetime`` as the TTL."""
    readings = spark.read.schema(AIR_OBSERVATIONS).parquet(
        f"{data_dir}/air_observations.parquet"
    )
    requests = (
        readings.select("location_id", "measured_at")
        .distinct()
        .withColumn("lead_days", F.lit(lead_days))
    )
    features = (
        air_daily_weather(spark, data_dir)
        .filter(F.col("lead_days") == lead_days)
        .withColumn(
            "midnight", F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86_400)
        )
    )
    joined = point_in_time_join(
        requests,
        features,
        ["location_id", "lead_days"],
        "measured_at",
        "midnight",
        lifetime,
    )
    return joined.select(
        "location_id",
        "measured_at",
        F.col("day").alias("feature_day"),
        *WEATHER_FEATURES,
    )


def point_in_time_join(
    requests: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    request_time: str,
    feature_time: str,
    lifetime: timedelta,
) -> DataFrame:
    """Join each request to its entity's latest feature row in ``[request_time - lifetime, request_time]``.

    All feature columns come from that one row, and are null if there is no match. The two sides are unioned and sorted
    by time instead of being joined pairwise. Time is split into blocks of length ``lifetime`` and each feature row is
    replicated into the next block, so a window partition holds only one block of an entity.
    """
    block_us = max(lifetime // timedelta(microseconds=1), 1)
    block = F.floor(F.unix_micros("_time") / block_us)
    request_rows = requests.withColumns(
        {"_time": F.col(request_time), "_is_request": F.lit(True)}
    ).withColumn("_block", block)
    feature_rows = (
        features.dropna(subset=[*keys, feature_time])
        .select(
            *keys,
            F.col(feature_time).alias("_time"),
            F.struct(*features.drop(*keys).columns).alias("_features"),
        )
        .withColumn("_is_request", F.lit(False))
        .withColumn("_block", F.explode(F.array(block, block + 1)))
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy("_time", "_is_request")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    age_us = F.unix_micros("_time") - F.unix_micros(F.col("_features")[feature_time])
    return (
        request_rows.unionByName(feature_rows, allowMissingColumns=True)
        .withColumn(
            "_features", F.last("_features", ignorenulls=True).over(running_window)
        )
        .filter(F.col("_is_request"))
        .withColumn(
            "_features",
            F.when(age_us <= lifetime // timedelta(microseconds=1), F.col("_features")),
        )
        .select(*requests.columns, "_features.*")
    )


def air_inference_features(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each station's seven days of features issued on ``as_of`` (default: latest), with a completeness flag."""
    # Keep the rollup lazy so it is computed for one date only; finding the stations and latest date needs just a scan.
    weather = daily_features(spark, data_dir)
    return build_issued_weather_features(
        weather, [as_of or weather.agg(F.max("issued_on")).first()[0]]
    )


def build_issued_weather_features(
    weather: DataFrame, issue_dates: Sequence[date]
) -> DataFrame:
    """Return one row per station, ``as_of`` date and lead time, with the weather issued on that date, or nulls."""
    requests = (
        weather.select("location_id")
        .distinct()
        .withColumn("as_of", F.explode(F.lit(list(issue_dates)).cast("array<date>")))
        .withColumn("lead_days", F.explode(F.lit(LEADS)))
        .withColumn("day", F.date_add("as_of", "lead_days"))
    )
    issued_weather = weather.filter(F.col("issued_on").isin(list(issue_dates)))
    matched_lead_count = F.count("issued_on").over(
        Window.partitionBy("location_id", "as_of")
    )
    return requests.join(
        issued_weather, ["location_id", "day", "lead_days"], "left"
    ).select(
        "location_id",
        "lead_days",
        "as_of",
        "day",
        (F.weekday("day") >= 5).cast("int").alias("is_weekend"),
        *WEATHER_FEATURES,
        (matched_lead_count == len(LEADS)).alias("is_complete"),
    )


def air_calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add daily PM2.5 lagged by exactly one, two and three calendar days. Days missing any lag are dropped."""
    air_quality = daily_labels(spark, data_dir)
    day_window = Window.partitionBy("location_id").orderBy(F.unix_date("day"))
    lags = [
        F.first("pm2_5").over(day_window.rangeBetween(-days, -days)).alias(f"lag{days}")
        for days in (1, 2, 3)
    ]
    return air_quality.select("location_id", "day", "pm2_5", *lags).dropna()
