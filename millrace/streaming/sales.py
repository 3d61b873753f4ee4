"""Incrementally maintain the sales dashboard's cards and charts for every refresh from a stream of order items.

Items are counted however late they arrive, so no watermark can close a window. Instead, each stored refresh keeps exact
sums alongside its rounded values. Each batch computes increments for the refreshes it affects and merges them into the
matching hourly partitions. Earlier items are never reprocessed.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.plans.sales import CHARTS, LOOKBACK_TICKS, REFRESH, covered_items
from millrace.sources.schemas import SHOP_ORDER_ITEMS, SHOP_PRODUCTS, SHOP_USERS
from millrace.sources.tables import (
    MAX_FILES_PER_TASK,
    merge_increments,
    new_run_dir,
    read_if_exists,
    materialize,
)
from millrace.streaming import BATCH_BYTES

TICKS_PER_HOUR = timedelta(hours=1) // REFRESH
BLOCKS_PER_HOUR = TICKS_PER_HOUR // LOOKBACK_TICKS

CARDS = """
    refresh_at timestamp, num_orders bigint, num_order_items bigint, total_sales bigint,
    delta_orders bigint, delta_order_items bigint, delta_sales bigint
"""
BARS = "refresh_at timestamp, chart string, rnk int, label string, revenue bigint"
COUNTED_ORDERS = (
    "order_id string, block bigint, ticks bigint, batch_id bigint, epoch_hour bigint"
)


def stream_dashboard_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the order, item and sales metrics for every refresh, with their deltas from the previous refresh.

    Distinct order counts are not additive, so ticks are grouped into lookback-sized blocks and ``counted_orders``
    stores a bitmask of the ticks already counted per order and block. A batch counts an order only at ticks whose bit
    is not yet set.
    """
    output_dir = output_dir or new_run_dir(spark, "dashboard-metrics")
    orders_dir = f"{output_dir}/counted_orders"
    block = F.col("block")
    tick_mask = F.col("ticks")

    def merge_items(items: DataFrame, batch_id: int) -> None:
        first_block, last_block = (
            F.floor(F.col(name) / LOOKBACK_TICKS)
            for name in ("first_tick", "last_tick")
        )
        block_sums = (
            items.withColumn("block", F.explode(F.sequence(first_block, last_block)))
            .withColumn(
                "ticks",
                _tick_mask_before(F.col("last_tick") + 1)
                - _tick_mask_before(F.col("first_tick")),
            )
            .groupBy("order_id", block, tick_mask)
            .agg(F.count("*").alias("items"), F.sum("sales").alias("sales"))
        )
        block_sums = materialize(block_sums, f"{output_dir}/staging")
        block_ids = [
            row.block for row in block_sums.select("block").distinct().collect()
        ]
        hours = {block_id // BLOCKS_PER_HOUR for block_id in block_ids}

        orders = block_sums.dropna(subset="order_id").select(
            "order_id", block, tick_mask
        )
        orders = orders.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # Rows appended by a failed attempt have the current batch id and are filtered out, so retries are safe.
        is_prior_batch = F.col("batch_id") < batch_id
        prior_orders = (
            read_if_exists(spark, orders_dir, COUNTED_ORDERS, "epoch_hour", hours)
            .filter(
                is_prior_batch
                & block.between(min(block_ids, default=0), max(block_ids, default=0))
            )
            .join(orders, ["order_id", "block"], "left_semi")
            .select(orders.columns)
        )
        counted_mask = F.bit_or(F.when(is_prior_batch, tick_mask).otherwise(0))
        order_increments = (
            orders.unionByName(prior_orders)
            .groupBy("order_id", block)
            .agg(
                (F.bit_or(tick_mask) - counted_mask).alias("ticks"),
                F.lit(1).alias("orders"),
            )
        )
        increments = _compute_card_deltas(
            order_increments.unionByName(block_sums, allowMissingColumns=True)
        )
        # The next block's first refresh is also affected, since its deltas depend on this block's last refresh.
        affected_hours = hours | {
            (block_id + 1) // BLOCKS_PER_HOUR for block_id in block_ids
        }
        merge_increments(
            increments,
            f"{output_dir}/refreshes",
            ["tick"],
            "epoch_hour",
            batch_id,
            affected_hours,
            _with_card_metrics,
        )

        orders = orders.withColumn("epoch_hour", F.floor(block / BLOCKS_PER_HOUR))
        if len(hours) > MAX_FILES_PER_TASK:
            orders = orders.hint("rebalance", "epoch_hour")
        orders.write.partitionBy("epoch_hour").parquet(orders_dir, mode="append")

    _consume_items(spark, data_dir, output_dir, merge_items, interval)
    return read_if_exists(spark, f"{output_dir}/refreshes", CARDS).drop("epoch_hour")


def _tick_mask_before(tick: Column) -> Column:
    """Return a bitmask of the ticks in the row's ``block`` that precede ``tick``."""
    num_bits = F.least(
        F.greatest(tick - F.col("block") * LOOKBACK_TICKS, F.lit(0)),
        F.lit(LOOKBACK_TICKS),
    )
    return (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), num_bits.cast("int")) - 1
    )


def _compute_card_deltas(block_sums: DataFrame) -> DataFrame:
    """Expand ``ticks`` bitmasks into increments for each refresh's metrics and the next one's ``*_before`` columns."""
    metrics = ["orders", "items", "sales"]
    is_current_tick = F.col("ticks_later") == 0

    def sum_if(metric: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(metric))), F.lit(0))

    return (
        block_sums.groupBy("block", "ticks")
        .agg(*[F.sum(metric).alias(metric) for metric in metrics])
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_TICKS - 1))))
        .filter(F.getbit("ticks", "bit") == 1)
        .withColumn("ticks_later", F.explode(F.lit([0, 1])))
        .groupBy(
            (
                F.col("block") * LOOKBACK_TICKS + F.col("bit") + F.col("ticks_later")
            ).alias("tick")
        )
        .agg(
            *[sum_if(metric, is_current_tick).alias(metric) for metric in metrics],
            *[
                sum_if(metric, ~is_current_tick).alias(f"{metric}_before")
                for metric in metrics
            ],
        )
        .withColumn("epoch_hour", F.floor(F.col("tick") / TICKS_PER_HOUR))
    )


def _with_card_metrics(sums: DataFrame) -> DataFrame:
    sales, sales_before = (
        F.round(name).cast("bigint") for name in ("sales", "sales_before")
    )
    return sums.withColumns(
        {
            "refresh_at": F.timestamp_seconds(F.col("tick") * REFRESH.seconds),
            "num_orders": F.col("orders"),
            "num_order_items": F.col("items"),
            "total_sales": sales,
            "delta_orders": F.col("orders") - F.col("orders_before"),
            "delta_order_items": F.col("items") - F.col("items_before"),
            "delta_sales": sales - sales_before,
        }
    )


def stream_dashboard_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the revenue charts by country and by traffic source for every refresh."""
    output_dir = output_dir or new_run_dir(spark, "dashboard-revenue")
    tick_bounds = ["first_tick", "last_tick"]
    merge_keys = ["tick", "chart", "label"]

    def merge_items(items: DataFrame, batch_id: int) -> None:
        sums = items.unpivot([*tick_bounds, "sales"], CHARTS, "chart", "label").groupBy(
            *tick_bounds, "chart", "label"
        )
        sums = materialize(
            sums.agg(F.sum("sales").alias("sales")), f"{output_dir}/staging"
        )
        hours = sums.select(
            F.explode(
                F.array(
                    *[F.floor(F.col(name) / TICKS_PER_HOUR) for name in tick_bounds]
                )
            )
        ).distinct()
        increments = sums.select(
            F.explode(F.sequence(*tick_bounds)).alias("tick"), "chart", "label", "sales"
        )
        increments = increments.withColumn(
            "epoch_hour", F.floor(F.col("tick") / TICKS_PER_HOUR)
        )
        affected_hours = [hour for (hour,) in hours.collect()]
        merge_increments(
            increments,
            f"{output_dir}/refreshes",
            merge_keys,
            "epoch_hour",
            batch_id,
            affected_hours,
            _with_ranked_revenue,
        )

    _consume_items(spark, data_dir, output_dir, merge_items, interval)
    return read_if_exists(spark, f"{output_dir}/refreshes", BARS).drop("epoch_hour")


def _with_ranked_revenue(sums: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("tick", "chart").orderBy(
        F.desc("sales"), F.asc_nulls_last("label")
    )
    return sums.withColumns(
        {
            "refresh_at": F.timestamp_seconds(F.col("tick") * REFRESH.seconds),
            "rnk": F.row_number().over(rank_window),
            "revenue": F.round("sales").cast("bigint"),
        }
    )


def _consume_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    add: Callable[[DataFrame, int], None],
    interval: str | None,
) -> None:
    """Call ``add`` on the `covered_items` of each batch until the input ends or the job is stopped."""
    reader = spark.readStream.schema(SHOP_ORDER_ITEMS).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    items = reader.parquet(
        f"{data_dir}/shop_order_items.parquet", recursiveFileLookup=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Reload the dimension tables for every batch to pick up newly registered users.
        users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")
        products = spark.read.schema(SHOP_PRODUCTS).parquet(
            f"{data_dir}/shop_products.parquet"
        )
        add(covered_items(batch, users, products), batch_id)

    writer = items.drop("id", "status").writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{output_dir}/checkpoint").awaitTermination()
