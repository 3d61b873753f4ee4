"""User features, visit context vectors and feedback events for the recommender."""

import math
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_instant
from millrace.sources.schemas import SHOP_USERS, SHOP_VISITS
from millrace.sources.tables import new_run_dir, clone_session

USER_NUMBERS = ["age", "latitude", "longitude"]
USER_FLAGS = {"gender": "gender_flags", "traffic_source": "source_flags"}

# Categories that are one-hot encoded in the models' context vector, in vector order.
CONTEXT_CATEGORIES = {
    "gender": ["F", "M"],
    "traffic_source": ["Display", "Email", "Facebook", "Organic", "Search"],
}

# Start hours of the six-hour morning, afternoon and evening buckets. Night has no indicator.
DAY_PARTS = [6, 12, 18]

# The transforms used in serving were fitted on users who signed up before this cutoff.
SERVED_TRANSFORMS_FITTED_AT = datetime(2025, 12, 1, tzinfo=UTC)

# Each category adds an indicator to every row and a column to the CSV. Higher cardinality suggests IDs or free text.
MAX_CATEGORIES = 100_000

# Categories are case-sensitive, so gender_F and gender_f are separate columns, which Spark rejects by default.
EXACT_COLUMN_NAMES = {"spark.sql.caseSensitive": True}

# RFC 4180 quoting with whitespace preserved. By default, Spark escapes with a backslash and trims whitespace.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def users_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the users to CSV files with a header and read them back losslessly."""
    output_dir = output_dir or new_run_dir(spark, "users-csv")
    users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")
    # Multiline CSV files are not splittable, so limit each file to a size that one task can handle.
    users.write.options(**CSV_FORMAT, maxRecordsPerFile=1_000_000).csv(
        f"{output_dir}/users", mode="overwrite"
    )

    # Null is written as an empty field and the empty string as "". The reader distinguishes them only if nullValue is
    # a sentinel that never occurs in the data.
    reader = spark.read.schema(SHOP_USERS).options(**CSV_FORMAT)
    return reader.csv(
        f"{output_dir}/users",
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )


def postal_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postal area's share of its city's users. Cities are keyed by country and name."""
    users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")
    area_keys = ["country", "city", "postal_code"]
    areas = (
        users.dropna(subset=area_keys)
        .groupBy(area_keys)
        .agg(F.count("*").alias("users"))
    )
    # The rebalance hint lets adaptive query execution split a skewed join when a city has many postal areas.
    cities = (
        areas.groupBy("country", "city")
        .agg(F.sum("users").alias("city_users"))
        .hint("rebalance")
    )
    return areas.join(cities, ["country", "city"]).withColumn(
        "share", F.col("users") / F.col("city_users")
    )


def fit_bounds(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Return one row with each column's finite minimum (``least``) and maximum (``greatest``)."""
    bounds = []
    for name in numeric_columns:
        value = F.col(name).cast("double")
        finite = F.when(F.abs(value) < math.inf, value)
        bounds.append(
            F.struct(
                F.min(finite).alias("least"), F.max(finite).alias("greatest")
            ).alias(name)
        )
    return df.agg(*bounds)


def fit_categories(
    df: DataFrame, column: str, max_categories: int = MAX_CATEGORIES
) -> list[str]:
    """Return a column's distinct non-null values in code point order, which is also their one-hot encoding order.

    The list is never truncated: exceeding ``max_categories`` raises ``ValueError`` to protect driver memory.
    """
    values = (
        df.select(column).dropna().distinct().orderBy(column).take(max_categories + 1)
    )
    if len(values) > max_categories:
        raise ValueError(
            f"{column} has more than {max_categories} values, too many to give each a flag."
        )
    return [value for (value,) in values]


def min_max_scale(column: str, bounds: Row) -> Column:
    """Scale a column using fitted bounds, without clipping. Equal bounds yield 0 and non-finite values yield null."""
    value = F.col(column).cast("double")
    value = F.when(F.abs(value) < math.inf, value)
    if bounds.least is None:
        return F.lit(None).cast("double")
    if bounds.least == bounds.greatest:
        return F.when(value.isNotNull(), 0.0)
    return (value - bounds.least) / (bounds.greatest - bounds.least)


def fit_user_transforms(users: DataFrame) -> DataFrame:
    """Return one row with the fitted scaling bounds, categories and feature column order."""
    categories = {column: fit_categories(users, column) for column in USER_FLAGS}
    names = [
        *USER_NUMBERS,
        *[f"{column}_{value}" for column in categories for value in categories[column]],
    ]
    arrays = {
        name: F.lit(values).cast("array<string>")
        for name, values in {**categories, "columns": names}.items()
    }
    return fit_bounds(users, USER_NUMBERS).withColumns(arrays)


def encode_users(users: DataFrame, fitted: Row) -> DataFrame:
    """Encode users with the output of `fit_user_transforms`. Unseen or null categories encode as all zeros."""
    features = [
        min_max_scale(column, fitted[column]).alias(column) for column in USER_NUMBERS
    ]
    for column, name in USER_FLAGS.items():
        categories = F.lit(fitted[column]).cast("array<string>")
        features.append(
            F.transform(categories, F.col(column).eqNullSafe)
            .cast("array<int>")
            .alias(name)
        )
    return users.select("user_id", *features)


def user_features_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the table of scaled and one-hot encoded user features, and save the fitted transforms."""
    output_dir = output_dir or new_run_dir(spark, "user-features")
    spark = clone_session(spark, EXACT_COLUMN_NAMES)
    users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")
    fit_user_transforms(users).write.parquet(
        f"{output_dir}/user_transforms", mode="overwrite"
    )
    fitted = spark.read.parquet(f"{output_dir}/user_transforms").first()
    features = encode_users(users, fitted)

    indicators = [
        F.col(name)[index]
        for column, name in USER_FLAGS.items()
        for index in range(len(fitted[column]))
    ]
    flattened = features.select("user_id", *USER_NUMBERS, *indicators).toDF(
        "user_id", *fitted["columns"]
    )
    flattened.write.options(**CSV_FORMAT).csv(
        f"{output_dir}/user_features", mode="overwrite"
    )
    return features


def new_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fitted_before: datetime = SERVED_TRANSFORMS_FITTED_AT,
) -> DataFrame:
    """Encode new users with transforms fitted on earlier signups to avoid training-serving skew."""
    output_dir = output_dir or new_run_dir(spark, "new-user-features")
    users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")
    is_training = F.coalesce(
        parse_instant(F.col("created_at")) < fitted_before, F.lit(False)
    )
    fit_user_transforms(users.filter(is_training)).write.parquet(
        f"{output_dir}/user_transforms", mode="overwrite"
    )
    return encode_users(
        users.filter(~is_training),
        spark.read.parquet(f"{output_dir}/user_transforms").first(),
    )


def with_context(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate visits and add ``context_vector``: ten user features followed by five UTC time features.

    Missing values are filled with 0. The vector has no intercept term.
    """
    bounds = fit_bounds(users, USER_NUMBERS).first()
    scaled_features = [min_max_scale(column, bounds[column]) for column in USER_NUMBERS]
    indicators = [
        F.col(column) == value
        for column, values in CONTEXT_CATEGORIES.items()
        for value in values
    ]

    epoch_hour = F.floor(F.unix_seconds("visit_time") / 3600)
    day_parts = [
        F.pmod(epoch_hour, 24).between(start_hour, start_hour + 5)
        for start_hour in DAY_PARTS
    ]
    is_weekend = (
        F.weekday(F.date_from_unix_date(F.floor(epoch_hour / 24).cast("int"))) >= 5
    )

    features = [*scaled_features, *indicators, *day_parts, is_weekend, ~is_weekend]
    context = F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    )
    return (
        visits.dropDuplicates(["visit_id"])
        .join(users, "user_id", "left")
        .select(*visits.columns, context.alias("context_vector"))
    )


def visit_context_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each visit's 15-dimensional context vector from user and time features, in the models' column order."""
    visits = spark.read.schema(SHOP_VISITS).parquet(f"{data_dir}/shop_visits.parquet")
    users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")
    return with_context(visits, users).select("visit_id", "context_vector")


def extract_visit_feedback(visits: DataFrame) -> DataFrame:
    """Return one feedback event per visit that showed a product. Visits must have a ``context_vector``.

    The event uses the first clicked product with reward 1, falling back to the first shown product with reward 0.
    """
    impressions = F.filter("shown", lambda entry: entry.product_id.isNotNull())
    choice = F.coalesce(
        F.get(F.filter(impressions, lambda entry: entry.clicked), 0),
        F.get(impressions, 0),
    )
    return (
        visits.filter(F.size(impressions) > 0)
        .withColumn("choice", choice)
        .select(
            "visit_id",
            F.concat(F.lit("visit_"), "visit_id").alias("event_id"),
            F.col("choice.product_id").cast("string").alias("product_id"),
            F.col("choice.clicked").eqNullSafe(True).cast("int").alias("reward"),
            "context_vector",
            F.unix_millis("visit_time").alias("timestamp_ms"),
        )
    )


def visit_feedback_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 3,
) -> DataFrame:
    """Publish visit feedback for the trainer to a table that is keyed and partitioned by product, like a topic."""
    output_dir = output_dir or new_run_dir(spark, "visit-feedback")
    visits = spark.read.schema(SHOP_VISITS).parquet(f"{data_dir}/shop_visits.parquet")
    users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")
    events = extract_visit_feedback(with_context(visits, users))

    keyed_events = events.withColumns(
        {
            "record_key": F.col("product_id"),
            "target_partition": F.pmod(F.hash("product_id"), partitions),
        }
    )
    writer = keyed_events.write.partitionBy("target_partition").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(f"{output_dir}/feedback_events.parquet", mode="overwrite")
    published = spark.read.schema(events.schema).parquet(
        f"{output_dir}/feedback_events.parquet"
    )
    return published.select(
        "visit_id", "product_id", "reward", "context_vector", "timestamp_ms"
    )
