"""Streaming jobs for the order topics: typed ingestion, republishing, and supplier totals with late-data handling."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.avro import decode_frames, encode_frame
from millrace.operators.running import advance_clocks, with_running_aggregates
from millrace.plans.orders import (
    IDLE_AFTER,
    JSON_TOPIC,
    LATENESS,
    MONEY,
    ORDER_FIELDS,
    STAND_INS,
    WATERMARK_DELAY,
    WINDOW,
    compute_active_partition_clocks,
    decode_json_orders,
    final_status,
    grace_status,
    lateness_status,
    price_sum_aggregates,
    to_tick_index,
    parse_timestamped_orders,
    total_price,
    window_end,
)
from millrace.sources.schemas import ORDER_TOPICS
from millrace.sources.tables import (
    merge_increments,
    new_run_dir,
    read_if_exists,
    materialize,
)
from millrace.streaming import BATCH_BYTES, BATCH_RECORDS
from millrace.streaming.logs import LogSource, consume_log

logger = logging.getLogger(__name__)

AVRO_TOPIC = "orders-avro"
# Default number of partitions in a published topic.
TOPIC_PARTITIONS = 3

# Default values for null or missing order fields.
ORDER_DEFAULTS = {
    "order_id": "",
    "bid_time": "",
    "price": 0.0,
    "item": "",
    "supplier": "",
}

# Avro order schema versions, keyed by schema id.
_REQUIRED_FIELDS = [{"name": name, "type": kind} for name, kind in ORDER_FIELDS.items()]
_NOTE_FIELD = {"name": "note", "type": ["null", "string"], "default": None}
AVRO_SCHEMAS = {
    1: json.dumps({"type": "record", "name": "Order", "fields": _REQUIRED_FIELDS}),
    2: json.dumps(
        {"type": "record", "name": "Order", "fields": [*_REQUIRED_FIELDS, _NOTE_FIELD]}
    ),
}

PROGRESS = "counted bigint, late bigint, dropped bigint, watermark timestamp"
WINDOW_KEY = ["window_end", "supplier"]
WINDOW_SUMS = f"window_end timestamp, supplier string, total {MONEY}, huge_total double, count bigint"
EMISSIONS = f"{WINDOW_SUMS}, late_updates bigint, revision bigint, release_tick bigint"
MEASURES = ["total", "huge_total", "count", "late_updates"]


def stream_orders_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Consume the JSON order topic into a typed table.

    The table is partitioned by status: ``ok`` holds valid orders, and the other partitions hold rejected records with
    their raw value.
    """
    output_dir = output_dir or new_run_dir(spark, "orders-json")
    reader = spark.readStream.schema(ORDER_TOPICS).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    records = reader.parquet(
        f"{data_dir}/order_topics.parquet", recursiveFileLookup=True
    )
    is_ok = F.col("status") == "ok"
    orders = decode_json_orders(records.filter(F.col("topic") == JSON_TOPIC)).select(
        "partition_id",
        "record_offset",
        "status",
        *[
            F.coalesce(name, F.when(is_ok, default)).alias(name)
            for name, default in ORDER_DEFAULTS.items()
        ],
        F.when(~is_ok, F.col("record_value")).alias("rejected_value"),
    )

    writer = orders.writeStream.format("parquet").partitionBy("status")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.start(
        f"{output_dir}/orders", checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()
    stored = spark.read.schema(orders.schema).parquet(f"{output_dir}/orders")
    return stored.select(orders.columns).drop("rejected_value")


def stream_orders_avro(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    schemas: Mapping[int, str] = AVRO_SCHEMAS,
) -> DataFrame:
    """Consume the Avro order topic into a typed table with the fields of all schema versions.

    As in `stream_orders_json`, undecodable records are written to separate status partitions.
    """
    output_dir = output_dir or new_run_dir(spark, "orders-avro")
    reader = spark.readStream.schema(ORDER_TOPICS).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    records = reader.parquet(
        f"{data_dir}/order_topics.parquet", recursiveFileLookup=True
    )
    records = records.filter(F.col("topic") == AVRO_TOPIC).select(
        "partition_id", "record_offset", "record_value"
    )
    orders = (
        decode_frames(records, schemas)
        .withColumn(
            "rejected_value", F.when(F.col("status") != "ok", F.col("record_value"))
        )
        .drop("record_value")
    )

    writer = orders.writeStream.format("parquet").partitionBy("status")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.start(
        f"{output_dir}/orders", checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()
    stored = spark.read.schema(orders.schema).parquet(f"{output_dir}/orders")
    return stored.select(orders.columns).drop("rejected_value")


def orders_publish_avro(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish valid JSON orders as framed Avro records, keyed by order id, to a table that models a topic."""
    output_dir = output_dir or new_run_dir(spark, "publish-avro")
    reader = spark.readStream.schema(ORDER_TOPICS).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    records = reader.parquet(
        f"{data_dir}/order_topics.parquet", recursiveFileLookup=True
    )
    orders = decode_json_orders(records.filter(F.col("topic") == JSON_TOPIC)).filter(
        F.col("status") == "ok"
    )
    messages = orders.fillna(ORDER_DEFAULTS).select(
        "partition_id",
        "record_offset",
        F.col("order_id").alias("record_key"),
        encode_frame(1, AVRO_SCHEMAS[1]).alias("record_value"),
        F.pmod(F.hash("order_id"), partitions).alias("target_partition"),
    )

    writer = messages.writeStream.format("parquet").partitionBy("target_partition")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.start(
        f"{output_dir}/topic", checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(messages.schema).parquet(f"{output_dir}/topic")


def orders_publish_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish valid JSON orders as normalized JSON with all five fields, keyed by order id."""
    output_dir = output_dir or new_run_dir(spark, "publish-json")
    reader = spark.readStream.schema(ORDER_TOPICS).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    records = reader.parquet(
        f"{data_dir}/order_topics.parquet", recursiveFileLookup=True
    )
    orders = decode_json_orders(records.filter(F.col("topic") == JSON_TOPIC)).filter(
        F.col("status") == "ok"
    )
    messages = orders.fillna(ORDER_DEFAULTS).select(
        "partition_id",
        "record_offset",
        F.col("order_id").alias("record_key"),
        F.to_json(F.struct(*ORDER_FIELDS)).cast("binary").alias("record_value"),
        F.pmod(F.hash("order_id"), partitions).alias("target_partition"),
    )

    writer = messages.writeStream.format("parquet").partitionBy("target_partition")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.start(
        f"{output_dir}/topic", checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(messages.schema).parquet(f"{output_dir}/topic")


def stream_late_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Route orders that missed their window's grace period to ``late_orders``, and the rest to ``on_time_orders``."""
    output_dir = output_dir or new_run_dir(spark, "late-orders")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        orders, _ = _decode_orders_with_clocks(batch, batch_id, "bid_ts", output_dir)
        classified = orders.withColumn(
            "status", grace_status(F.col("bid_ts"), F.col("clock"))
        )
        on_time = classified.filter(F.col("status") != "late").select(
            "partition_id", "record_offset", *ORDER_FIELDS
        )
        on_time.write.parquet(
            f"{output_dir}/on_time_orders/batch_id={batch_id}", mode="overwrite"
        )
        _build_late_records(classified).write.parquet(
            f"{output_dir}/late_orders/batch_id={batch_id}", mode="overwrite"
        )

    _consume_orders(spark, data_dir, output_dir, process_batch, interval, batch_records)
    return spark.read.parquet(f"{output_dir}/late_orders").select(
        "partition_id",
        "record_offset",
        *ORDER_FIELDS,
        F.col("record_value").alias("late_json"),
    )


def stream_supplier_stats_grace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    grace: timedelta = LATENESS,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Incrementally update supplier totals per window, routing orders past the grace period to ``late_orders``.

    An order with an unparseable bid time uses its partition's clock as its event time.
    """
    if grace < timedelta(0):
        raise ValueError("The grace period must not be negative.")
    output_dir = output_dir or new_run_dir(spark, "supplier-stats-grace")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        orders, _ = _decode_orders_with_clocks(batch, batch_id, "bid_ts", output_dir)
        event_time = F.coalesce("bid_ts", "clock")
        classified = orders.withColumn(
            "status", grace_status(event_time, F.col("clock"), grace)
        )
        _build_late_records(classified).write.parquet(
            f"{output_dir}/late_orders/batch_id={batch_id}", mode="overwrite"
        )

        sums = (
            classified.filter(F.col("status") == "counted")
            .fillna(STAND_INS)
            .groupBy(window_end(event_time).alias("window_end"), "supplier")
            .agg(F.sum("price").alias("total_price"), F.count("*").alias("count"))
            .withColumn("epoch_hour", F.floor(F.unix_seconds("window_end") / 3600))
        )
        merge_increments(
            sums,
            f"{output_dir}/totals",
            ["window_end", "supplier"],
            "epoch_hour",
            batch_id,
        )

    _consume_orders(spark, data_dir, output_dir, process_batch, interval, batch_records)

    schema = "window_end timestamp, supplier string, total_price double, count bigint"
    bounds = {
        "window_start": F.col("window_end") - WINDOW,
        "window_end": F.col("window_end"),
    }
    iso_bounds = [
        F.regexp_replace(_format_utc_timestamp(bound), " (.*)", "T$1Z").alias(name)
        for name, bound in bounds.items()
    ]
    totals = spark.read.schema(schema).parquet(f"{output_dir}/totals")
    return totals.select(*iso_bounds, "supplier", "total_price", "count")


def stream_supplier_stats_lateness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    lateness: timedelta = LATENESS,
    idle_after: timedelta = IDLE_AFTER,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Emit supplier totals when the watermark passes their window, and update them within the allowed lateness.

    Runs the same stream as `stream_supplier_emissions`, but returns only the latest revision per window and supplier.
    """
    emissions = _run_supplier_totals_stream(
        spark, data_dir, output_dir, interval, lateness, idle_after, batch_records
    )
    totals = emissions.groupBy(WINDOW_KEY).agg(
        *[F.max_by(name, "revision").alias(name) for name in MEASURES]
    )
    return totals.select(
        _format_utc_timestamp(F.col("window_end") - WINDOW).alias("window_start"),
        _format_utc_timestamp(F.col("window_end")).alias("window_end"),
        "supplier",
        total_price(),
        "count",
        "late_updates",
    )


def stream_supplier_emissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    lateness: timedelta = LATENESS,
    idle_after: timedelta = IDLE_AFTER,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Append supplier totals to ``emissions`` as the watermark passes their window, plus a revision per late update.

    Every five seconds of arrival time, the watermark is updated from the slowest partition that has not been idle for
    ``idle_after``. Partitions may start, go idle and resume at any time. An order's lateness depends only on its own
    partition's clock; orders beyond the allowed lateness go to ``late_orders``.

    At the end of the input, pending totals are written to ``at_end_of_input``. They also remain in the state, so a run
    with more input overwrites that table and resumes as if uninterrupted.
    """
    return _run_supplier_totals_stream(
        spark, data_dir, output_dir, interval, lateness, idle_after, batch_records
    ).select(
        (F.col("window_end") - WINDOW).alias("window_start"),
        "window_end",
        "supplier",
        F.col("revision").cast("int"),
        F.timestamp_seconds(F.col("release_tick") * WINDOW.seconds).alias("emitted_at"),
        total_price(),
        "count",
    )


def _run_supplier_totals_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    interval: str | None,
    lateness: timedelta,
    idle_after: timedelta,
    batch_records: int,
) -> DataFrame:
    """Run the stream described in `stream_supplier_emissions` and return all revisions in the ``EMISSIONS`` schema."""
    if lateness < timedelta(0) or idle_after < timedelta(0):
        raise ValueError("The allowed lateness and the idle time must not be negative.")
    output_dir = output_dir or new_run_dir(spark, "supplier-emissions")
    emissions_dir = f"{output_dir}/emissions"
    tick = F.col("tick")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_state_dir, state_dir = (
            f"{output_dir}/state/slot={version % 2}"
            for version in (batch_id - 1, batch_id)
        )
        orders, _ = _decode_orders_with_clocks(batch, batch_id, "order_ts", output_dir)
        classified = orders.withColumn(
            "status", lateness_status(F.col("order_ts"), F.col("clock"), lateness)
        )
        _build_late_records(classified).write.parquet(
            f"{output_dir}/late_orders/batch_id={batch_id}", mode="overwrite"
        )

        # A batch can end mid-tick, so the latest tick stays open. An order whose tick has already closed, because its
        # file arrived out of order, is assigned to the open tick.
        open_tick = (
            spark.read.parquet(f"{prev_state_dir}/ticks").agg(F.max(tick)).first()[0]
            if batch_id > 0
            else None
        )
        classified = classified.withColumn(
            "tick", F.greatest(to_tick_index(F.col("record_ts")), F.lit(open_tick))
        )
        arrivals = classified.select(
            "partition_id",
            "tick",
            F.col("order_ts").alias("clock"),
            F.col("record_ts").alias("last_arrival"),
        )
        max_timestamps = [F.max(name).alias(name) for name in ("clock", "last_arrival")]
        order_window_end = window_end(F.col("order_ts"))
        late_update_count = F.count_if(
            F.col("clock") >= order_window_end + WATERMARK_DELAY
        )
        sums = (
            classified.filter(F.col("status") == "counted")
            .fillna(STAND_INS)
            .groupBy(order_window_end.alias("window_end"), "supplier", "tick")
            .agg(
                *price_sum_aggregates(),
                F.count("*").alias("count"),
                late_update_count.alias("late_updates"),
            )
        )
        if open_tick is not None:
            by_partition = spark.read.parquet(f"{prev_state_dir}/arrivals").groupBy(
                "partition_id"
            )
            arrivals = arrivals.unionByName(
                by_partition.agg(F.max(tick).alias("tick"), *max_timestamps)
            )
            pending = spark.read.parquet(f"{prev_state_dir}/sums").filter(
                F.col("is_held")
            )
            sums = sums.unionByName(pending.select(sums.columns))
        arrivals.groupBy("partition_id", "tick").agg(*max_timestamps).write.parquet(
            f"{state_dir}/arrivals", mode="overwrite"
        )

        ticks = compute_active_partition_clocks(
            spark.read.parquet(f"{state_dir}/arrivals"), idle_after
        ).select("tick", "slowest")
        if open_tick is not None:
            closed_ticks = spark.read.parquet(f"{prev_state_dir}/ticks").filter(
                tick < open_tick
            )
            prev_progress = closed_ticks.agg(
                F.max(tick).alias("tick"), F.max("slowest").alias("slowest")
            ).dropna()
            ticks = ticks.filter(tick >= open_tick).unionByName(prev_progress)
        ticks.write.parquet(f"{state_dir}/ticks", mode="overwrite")
        ticks = spark.read.parquet(f"{state_dir}/ticks")

        is_pending = F.coalesce(
            F.col("release_tick") >= ticks.agg(F.max(tick)).scalar(), F.lit(True)
        )
        scheduled = _with_release_ticks(sums, ticks).withColumns(
            {"is_held": is_pending, "batch_id": F.lit(batch_id)}
        )
        scheduled.write.parquet(f"{state_dir}/sums", mode="overwrite")

        ready_sums = spark.read.parquet(f"{state_dir}/sums").filter(~F.col("is_held"))
        writer = _build_revisions(
            ready_sums, emissions_dir, batch_id
        ).write.partitionBy("epoch_hour", "batch_id")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            emissions_dir, mode="overwrite"
        )

    _consume_orders(spark, data_dir, output_dir, process_batch, interval, batch_records)

    sums = read_if_exists(
        spark,
        f"{output_dir}/state/*/sums",
        f"{EMISSIONS}, is_held boolean, batch_id int",
    )
    last_batch_id = sums.agg(F.max("batch_id")).first()[0] or 0
    pending = sums.filter(F.col("is_held") & (F.col("batch_id") == last_batch_id))
    _build_revisions(pending, emissions_dir, last_batch_id + 1).write.parquet(
        f"{output_dir}/at_end_of_input", mode="overwrite"
    )
    emitted = read_if_exists(spark, emissions_dir, EMISSIONS).drop(
        "epoch_hour", "batch_id"
    )
    return emitted.unionByName(
        spark.read.schema(EMISSIONS).parquet(f"{output_dir}/at_end_of_input")
    )


def _with_release_ticks(sums: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``release_tick``: the later of the arrival tick and the window's firing tick, or null until it fires."""
    passed_windows = ticks.select(
        (window_end(F.col("slowest") - WATERMARK_DELAY) - WINDOW).alias("window_end"),
        "tick",
    )
    timeline = (
        passed_windows.unionByName(sums.select("window_end"), allowMissingColumns=True)
        .groupBy("window_end")
        .agg(F.min("tick").alias("tick"))
        .withColumn("age", -F.unix_seconds("window_end"))
    )
    # A window fires at the first tick whose watermark passes it or any later window.
    firing_ticks = with_running_aggregates(
        timeline,
        {"fired": F.col("tick")},
        F.min,
        keys=[],
        order=["age"],
        block=F.shiftright("age", 20),
    )
    release_tick = F.when(F.col("fired").isNotNull(), F.greatest("fired", "tick"))
    joined = sums.join(firing_ticks.select("window_end", "fired"), "window_end")
    return joined.select(*sums.columns, release_tick.alias("release_tick"))


def _build_revisions(
    ready_sums: DataFrame, emissions_dir: str, batch_id: int
) -> DataFrame:
    """Build one cumulative revision per window, supplier and release tick, continuing from earlier batches' totals."""
    epoch_hour = F.floor(F.unix_seconds("window_end") / 3600)
    hours = [row[0] for row in ready_sums.select(epoch_hour).distinct().collect()]
    cumulative_cols = [*MEASURES, "revision"]
    emitted = (
        read_if_exists(
            ready_sums.sparkSession,
            emissions_dir,
            f"{EMISSIONS}, batch_id bigint",
            "epoch_hour",
            hours,
        )
        .filter(F.col("batch_id") < batch_id)
        .groupBy(WINDOW_KEY)
        .agg(
            *[F.max_by(name, "revision").alias(name) for name in cumulative_cols],
            F.lit(False).alias("is_new"),
        )
    )
    increments = ready_sums.groupBy(*WINDOW_KEY, "release_tick").agg(
        *[F.sum(name).alias(name) for name in MEASURES],
        F.lit(1).alias("revision"),
        F.lit(True).alias("is_new"),
    )
    running_window = Window.partitionBy(WINDOW_KEY).orderBy(
        "is_new", F.asc_nulls_last("release_tick")
    )
    return (
        increments.unionByName(emitted, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in cumulative_cols}
        )
        .filter(F.col("is_new"))
        .select(*WINDOW_KEY, *cumulative_cols, "release_tick")
        .withColumns({"epoch_hour": epoch_hour, "batch_id": F.lit(batch_id)})
    )


def stream_supplier_stats_final(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    lateness: timedelta = LATENESS,
    partitions: int | None = None,
    keep_open: bool = False,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Append one total per supplier and window when the watermark passes the window, and never revise it.

    Orders far behind the watermark go to ``late_orders``. Other orders for a closed window are dropped and counted per
    batch in the ``progress`` table.

    Args:
        partitions: Number of topic partitions. There is no watermark until each has delivered an order, and the stream
            fails rather than lose an order from an unexpected partition. Required with ``interval`` or ``keep_open``;
            otherwise inferred from the input if omitted.
        keep_open: Leave windows open for a later run. Otherwise all windows close permanently at the end of the input.
    """
    if lateness < timedelta(0):
        raise ValueError("The allowed lateness must not be negative.")
    if partitions is None and (interval or keep_open):
        raise ValueError(
            "A total is final only when all partitions have passed it, so say how many there are."
        )
    output_dir = output_dir or new_run_dir(spark, "supplier-stats-final")
    if partitions is None:
        # A backlog may span several batches, and the first may not contain records from every partition.
        records = spark.read.schema(ORDER_TOPICS).parquet(
            f"{data_dir}/order_topics.parquet", recursiveFileLookup=True
        )
        records = records.filter(F.col("topic") == JSON_TOPIC)
        if records.count() > batch_records:
            partitions = records.select("partition_id").distinct().count()
    final_flush_dir = f"{output_dir}/totals/batch_id=-1"
    is_finalized = not read_if_exists(spark, final_flush_dir, WINDOW_SUMS).isEmpty()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_finalized:
            raise RuntimeError(
                "All windows were closed at the end of the input; use keep_open to allow for more."
            )
        orders, clocks = _decode_orders_with_clocks(
            batch, batch_id, "order_ts", output_dir
        )
        orders = orders.withColumn("window_end", window_end(F.col("order_ts")))
        prev_watermark, watermark = _compute_topic_watermarks(
            clocks, partitions or 1, f"{output_dir}/progress", batch_id
        )
        status = final_status(F.col("order_ts"), F.col("clock"), lateness)
        is_emitted = F.coalesce(F.col("window_end") <= prev_watermark, F.lit(False))
        partition_error = F.raise_error(
            f"The topic has more than {partitions} partitions: a closed window got an order."
        )
        status = F.when((status == "counted") & is_emitted, partition_error).otherwise(
            status
        )
        classified = orders.withColumn("status", status)
        _build_late_records(classified).write.parquet(
            f"{output_dir}/late_orders/batch_id={batch_id}", mode="overwrite"
        )
        _summarize_batch_progress(classified, watermark).write.parquet(
            f"{output_dir}/progress/batch_id={batch_id}", mode="overwrite"
        )

        windows = (
            classified.filter(F.col("status") == "counted")
            .groupBy(WINDOW_KEY)
            .agg(*price_sum_aggregates(), F.count("order_id").alias("count"))
        )
        if batch_id > 0:
            window_state = spark.read.schema(WINDOW_SUMS).parquet(
                f"{output_dir}/windows/slot={(batch_id - 1) % 2}"
            )
            sums = [
                F.sum(name).alias(name) for name in ("total", "huge_total", "count")
            ]
            windows = (
                windows.unionByName(window_state.filter(~is_emitted))
                .groupBy(WINDOW_KEY)
                .agg(*sums)
            )
        windows.write.parquet(
            f"{output_dir}/windows/slot={batch_id % 2}", mode="overwrite"
        )

        windows = spark.read.schema(WINDOW_SUMS).parquet(
            f"{output_dir}/windows/slot={batch_id % 2}"
        )
        closed_windows = windows.filter(F.col("window_end") <= watermark)
        closed_windows.write.parquet(
            f"{output_dir}/totals/batch_id={batch_id}", mode="overwrite"
        )

    _consume_orders(spark, data_dir, output_dir, process_batch, interval, batch_records)

    progress = spark.read.schema(PROGRESS).parquet(f"{output_dir}/progress")
    last_batch_id, dropped_count = progress.agg(
        F.max("batch_id"), F.sum("dropped")
    ).first()
    logger.info(
        "%d orders were dropped because their window had closed.", dropped_count
    )
    if not keep_open and not is_finalized:
        window_state = spark.read.schema(WINDOW_SUMS).parquet(
            f"{output_dir}/windows/slot={last_batch_id % 2}"
        )
        is_open = F.coalesce(
            F.col("window_end") > progress.agg(F.max("watermark")).scalar(), F.lit(True)
        )
        window_state.filter(is_open).write.parquet(final_flush_dir, mode="overwrite")

    totals = spark.read.schema(WINDOW_SUMS).parquet(f"{output_dir}/totals")
    window_start = (F.col("window_end") - WINDOW).alias("window_start")
    return totals.select(window_start, "window_end", "supplier", total_price(), "count")


def _consume_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    process: Callable,
    interval: str | None,
    batch_records: int,
) -> None:
    """Call ``process`` on each batch of the JSON order topic, in order, until the input ends or the job is stopped."""
    source = LogSource(
        f"{data_dir}/order_topics.parquet", ORDER_TOPICS, F.col("topic") == JSON_TOPIC
    )
    consume_log(
        spark, source, f"{output_dir}/checkpoint", process, interval, batch_records
    ).awaitTermination()


def _decode_orders_with_clocks(
    records: DataFrame, batch_id: int, time_col: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Decode a batch and return its orders with a ``clock`` column, plus each partition's clock after the batch.

    Both steps are expensive and their results are reused. They are staged as tables rather than cached, because a
    cached shuffle keeps all its partitions and a small batch would then write one file per partition.
    """
    orders = materialize(
        parse_timestamped_orders(records), f"{output_dir}/staging/decoded"
    )
    orders_with_clocks, clocks = advance_clocks(
        orders, {"clock": time_col}, f"{output_dir}/clocks", batch_id
    )
    return materialize(orders_with_clocks, f"{output_dir}/staging/stamped"), clocks


def _build_late_records(classified: DataFrame) -> DataFrame:
    """Serialize late orders for reprocessing: keyed by order id, with every field and ``"late":true``."""
    payload = F.to_json(
        F.struct(*ORDER_FIELDS, F.lit(True).alias("late")),
        {"ignoreNullFields": "false"},
    )
    return classified.filter(F.col("status") == "late").select(
        "partition_id",
        "record_offset",
        *ORDER_FIELDS,
        F.col("order_id").alias("record_key"),
        payload.alias("record_value"),
    )


def _compute_topic_watermarks(
    clocks: DataFrame, partitions: int, progress_dir: str, batch_id: int
) -> tuple[Column, Column]:
    """Return the topic's watermark before and after a batch as literals, null if there is no watermark yet.

    The watermark follows the slowest partition, so a window never closes while any partition could still add to it.
    """
    prev_watermark = None
    if batch_id > 0:
        progress = clocks.sparkSession.read.schema(PROGRESS).parquet(
            f"{progress_dir}/batch_id={batch_id - 1}"
        )
        prev_watermark = progress.select(F.unix_micros("watermark")).first()[0]
    started_partitions, candidate_micros = clocks.agg(
        F.count("clock"), F.unix_micros(F.min("clock") - WATERMARK_DELAY)
    ).first()
    prev_watermark = F.timestamp_micros(F.lit(prev_watermark).cast("bigint"))
    if started_partitions < partitions:
        return prev_watermark, prev_watermark
    return prev_watermark, F.greatest(
        prev_watermark, F.timestamp_micros(F.lit(candidate_micros))
    )


def _summarize_batch_progress(classified: DataFrame, watermark: Column) -> DataFrame:
    """Return one row with the batch's order count per status and the watermark after the batch."""
    counts = [
        F.count_if(F.col("status") == status).alias(status)
        for status in ("counted", "late", "dropped")
    ]
    return classified.agg(*counts, watermark.alias("watermark"))


def _format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC; ``date_format`` would use the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
