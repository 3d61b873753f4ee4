"""Supplier orders from a JSON topic: decoding, three late-data policies, and batch reports.

Orders are assigned to five-second tumbling windows by bid time. Lateness is measured against an order's ``clock``: the
maximum event time at earlier offsets in its partition. The streaming jobs that apply these policies are in
`millrace.streaming.orders`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parsing import with_json_object
from millrace.operators.running import OFFSETS_PER_BLOCK, with_running_aggregates
from millrace.sources.schemas import ORDER_TOPICS
from millrace.sources.tables import ensure_checkpoint_dir

JSON_TOPIC = "orders-json"
ORDER_FIELDS = {
    "order_id": "string",
    "bid_time": "string",
    "price": "double",
    "item": "string",
    "supplier": "string",
}

# Window duration, watermark delay, allowed lateness, and the idle timeout after which a partition is excluded from
# the watermark calculation.
WINDOW = timedelta(seconds=5)
WATERMARK_DELAY = timedelta(seconds=5)
LATENESS = timedelta(seconds=5)
IDLE_AFTER = timedelta(seconds=10)

# Watermarks are inclusive (no more events are expected at or before them), so they lag by one extra millisecond.
WATERMARK_MARGIN = timedelta(milliseconds=1)

# Default values for a null supplier or price when computing totals.
STAND_INS = {"supplier": "UNKNOWN", "price": 0.0}

# Prices are summed as decimals so that totals do not depend on row order. Magnitudes of HUGE_PRICE or more risk decimal
# overflow and are summed separately as doubles, which already lack cent precision at that size.
MONEY = "decimal(38,18)"
HUGE_PRICE = 1e15


def decode_json_orders(records: DataFrame) -> DataFrame:
    """Add a ``status`` and the order's fields to raw records. The fields are null unless the status is ``ok``.

    A null value is a ``tombstone``. A value is ``malformed`` unless it is one UTF-8 JSON object in which each field
    is absent, null or of its declared type.
    """
    text = F.try_validate_utf8(F.col("record_value").cast("string"))
    # Parse fields as variants to preserve their JSON types; a string column would also accept numbers and objects.
    parsed = with_json_object(
        records, "order", text, ", ".join(f"{name} variant" for name in ORDER_FIELDS)
    )

    is_valid = F.col("order").isNotNull()
    for name, data_type in ORDER_FIELDS.items():
        actual_type = F.substring_index(
            F.schema_of_variant(F.col("order")[name]), "(", 1
        )
        allowed_types = (
            ["VOID", "STRING"]
            if data_type == "string"
            else ["VOID", "BIGINT", "DECIMAL", "DOUBLE"]
        )
        is_valid &= F.coalesce(actual_type.isin(allowed_types), F.lit(True))
    status = (
        F.when(F.col("record_value").isNull(), "tombstone")
        .when(is_valid, "ok")
        .otherwise("malformed")
    )

    fields = [
        F.when(F.col("status") == "ok", F.col("order")[name].try_cast(data_type)).alias(
            name
        )
        for name, data_type in ORDER_FIELDS.items()
    ]
    return parsed.withColumn("status", F.explode(F.array(status))).select(
        *records.columns, "status", *fields
    )


def parse_timestamped_orders(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return valid orders with ``bid_ts`` (null if unparseable) and ``order_ts`` (falls back to the arrival time)."""
    bid_time = F.col("bid_time")
    bid_ts = F.when(
        bid_time.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        F.concat(bid_time, F.lit(f" {time_zone}")).try_cast("timestamp"),
    )
    return (
        decode_json_orders(records)
        .filter(F.col("status") == "ok")
        .select(
            "partition_id",
            "record_offset",
            "record_ts",
            *ORDER_FIELDS,
            bid_ts.alias("bid_ts"),
        )
        .withColumn("order_ts", F.coalesce("bid_ts", "record_ts"))
    )


def window_end(event_ts: Column) -> Column:
    """Return the end of the epoch-aligned window containing ``event_ts``. Unlike ``F.window``, this keeps nulls."""
    return F.timestamp_seconds(
        (F.floor(F.unix_seconds(event_ts) / WINDOW.seconds) + 1) * WINDOW.seconds
    )


def grace_status(
    event_ts: Column, clock: Column, grace: timedelta = LATENESS
) -> Column:
    """Mark an order ``late`` if ``clock`` is past its window's grace period, or ``skipped`` if it has no timestamp."""
    return (
        F.when(event_ts.isNull(), "skipped")
        .when(clock > window_end(event_ts) + grace, "late")
        .otherwise("counted")
    )


def lateness_status(
    event_ts: Column, clock: Column, lateness: timedelta = LATENESS
) -> Column:
    """Mark an order ``late`` once the watermark reaches its window end plus the allowed lateness."""
    return F.when(
        clock >= window_end(event_ts) + (WATERMARK_DELAY + lateness), "late"
    ).otherwise("counted")


def final_status(
    event_ts: Column, clock: Column, lateness: timedelta = LATENESS
) -> Column:
    """Mark an order ``late`` if it lags the watermark by over ``lateness``, else ``dropped`` if its window closed."""
    return (
        F.when(
            event_ts < clock - (WATERMARK_DELAY + WATERMARK_MARGIN + lateness), "late"
        )
        .when(clock >= window_end(event_ts) + WATERMARK_DELAY, "dropped")
        .otherwise("counted")
    )


def price_sum_aggregates() -> list[Column]:
    """Return aggregates for the exact ``total`` of prices with magnitude below `HUGE_PRICE` and the ``huge_total``."""
    is_huge = F.abs("price") >= HUGE_PRICE
    decimal_price = F.when(~is_huge, F.col("price")).cast(MONEY)
    huge_price = F.when(is_huge, F.col("price"))
    return [F.sum(decimal_price).alias("total"), F.sum(huge_price).alias("huge_total")]


def total_price() -> Column:
    """Combine the sums from `price_sum_aggregates` to two decimal places. The result is null if there are no prices."""
    rounded = F.round("total", 2).cast("double")
    return F.coalesce(rounded + F.col("huge_total"), rounded, "huge_total").alias(
        "total_price"
    )


def to_tick_index(timestamp: Column) -> Column:
    """Return the index of the first five-second tick at or after ``timestamp``."""
    return F.ceil(F.unix_micros(timestamp) / (WINDOW // timedelta(microseconds=1)))


def compute_active_partition_clocks(
    arrivals: DataFrame, idle_after: timedelta
) -> DataFrame:
    """Count ``active_partitions`` and find their ``slowest`` and ``fastest`` clocks at each tick with arrivals.

    ``arrivals`` has one row per partition and ``tick``, with the maximum event time as ``clock`` and the latest arrival
    time as ``last_arrival``. A partition is active until it has received no orders for ``idle_after``.
    """
    tick_window = Window.partitionBy("partition_id").orderBy("tick")
    first_idle_tick = to_tick_index(F.col("last_arrival") + idle_after)
    last_tick = F.greatest(
        "tick", F.least(first_idle_tick, F.lead("tick").over(tick_window)) - 1
    )
    return (
        arrivals.select(
            "tick",
            F.max("clock").over(tick_window).alias("clock"),
            last_tick.alias("last_tick"),
        )
        .select(
            "clock",
            F.posexplode(F.sequence("tick", "last_tick")).alias("silent_ticks", "tick"),
        )
        .groupBy("tick")
        .agg(
            F.count("*").alias("active_partitions"),
            F.min("clock").alias("slowest"),
            F.max("clock").alias("fastest"),
            F.min("silent_ticks").alias("silent_ticks"),
        )
        .filter(F.col("silent_ticks") == 0)
    )


def order_lateness_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every order with its lateness status in each of the three streaming supplier aggregations."""
    ensure_checkpoint_dir(spark)
    records = spark.read.schema(ORDER_TOPICS).parquet(
        f"{data_dir}/order_topics.parquet"
    )
    orders = parse_timestamped_orders(records.filter(F.col("topic") == JSON_TOPIC))
    orders_with_clocks = with_running_aggregates(
        orders.select(
            "partition_id", "record_offset", "bid_ts", "order_ts"
        ).checkpoint(),
        {"bid_clock": F.col("bid_ts"), "clock": F.col("order_ts")},
        F.max,
        keys=["partition_id"],
        order=["record_offset"],
        block=F.floor(F.col("record_offset") / OFFSETS_PER_BLOCK),
        exclusive=True,
    )
    return orders_with_clocks.select(
        "partition_id",
        "record_offset",
        "bid_ts",
        grace_status(F.coalesce("bid_ts", "bid_clock"), F.col("bid_clock")).alias(
            "grace_status"
        ),
        lateness_status(F.col("order_ts"), F.col("clock")).alias("lateness_status"),
        final_status(F.col("order_ts"), F.col("clock")).alias("final_status"),
    )


def supplier_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all orders, including late ones, by supplier and window, and count those the stream excluded."""
    ensure_checkpoint_dir(spark)
    records = spark.read.schema(ORDER_TOPICS).parquet(
        f"{data_dir}/order_topics.parquet"
    )
    orders = parse_timestamped_orders(
        records.filter(F.col("topic") == JSON_TOPIC)
    ).fillna(STAND_INS)
    orders_with_clocks = with_running_aggregates(
        orders.select(
            "partition_id", "record_offset", "order_ts", "supplier", "price"
        ).checkpoint(),
        {"clock": F.col("order_ts")},
        F.max,
        keys=["partition_id"],
        order=["record_offset"],
        block=F.floor(F.col("record_offset") / OFFSETS_PER_BLOCK),
        exclusive=True,
    )
    end = window_end(F.col("order_ts"))
    missed_count = F.count_if(
        lateness_status(F.col("order_ts"), F.col("clock")) == "late"
    )
    return (
        orders_with_clocks.groupBy(
            (end - WINDOW).alias("window_start"), end.alias("window_end"), "supplier"
        )
        .agg(
            *price_sum_aggregates(),
            F.count("*").alias("count"),
            missed_count.alias("missed_count"),
        )
        .select(
            "window_start",
            "window_end",
            "supplier",
            total_price(),
            "count",
            "missed_count",
        )
    )


def order_watermark_progress(
    spark: SparkSession, data_dir: str, idle_after: timedelta = IDLE_AFTER
) -> DataFrame:
    """Compute the topic's watermark at every five-second arrival-time tick with at least one order.

    The watermark follows the slowest active partition and never decreases.
    """
    ensure_checkpoint_dir(spark)
    records = spark.read.schema(ORDER_TOPICS).parquet(
        f"{data_dir}/order_topics.parquet"
    )
    orders = parse_timestamped_orders(records.filter(F.col("topic") == JSON_TOPIC))

    # Pre-aggregate to one row per partition and tick so that later steps do not scale with order volume.
    arrivals = orders.groupBy(
        "partition_id", to_tick_index(F.col("record_ts")).alias("tick")
    ).agg(F.max("order_ts").alias("clock"), F.max("record_ts").alias("last_arrival"))
    ticks = compute_active_partition_clocks(arrivals, idle_after).checkpoint()
    progress = with_running_aggregates(
        ticks,
        {"reached": F.col("slowest")},
        F.max,
        keys=[],
        order=["tick"],
        block=F.floor(F.col("tick") / 2**16),
    )
    return progress.select(
        F.timestamp_seconds(F.col("tick") * WINDOW.seconds).alias("tick_at"),
        "active_partitions",
        F.floor((F.unix_micros("fastest") - F.unix_micros("slowest")) / 1000).alias(
            "skew_ms"
        ),
        (F.col("reached") - (WATERMARK_DELAY + WATERMARK_MARGIN)).alias("watermark"),
    )
