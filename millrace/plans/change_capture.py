"""Change data capture (CDC) batch jobs for a clothing shop: change log, table merges and data quality audits.

Each record on topic ``shop.cdc.TABLE`` contains an envelope with the operation (``r`` snapshot read, ``c``, ``u`` or
``d``), the full ``after`` image and the log sequence number (``lsn``). Records can be redelivered or arrive out of
order, so a row's history is always ordered by ``lsn``. The streaming jobs are in `millrace.streaming.change_capture`.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.parsing import parse_instant, with_json_object
from millrace.operators.running import with_running_aggregates
from millrace.sources.schemas import SHOP_CHANGES
from millrace.sources.tables import (
    RunTable,
    ensure_checkpoint_dir,
    new_run_dir,
    read_if_exists,
)

TOPIC_PREFIX = "shop.cdc."

# DDL schemas of the captured tables. Timestamps are ISO 8601 strings.
ORDER_TIMES = [
    "created_at",
    "updated_at",
    "shipped_at",
    "delivered_at",
    "cancelled_at",
    "returned_at",
]
TABLE_FIELDS = {
    "dist_centers": "id bigint, name string, latitude double, longitude double",
    "products": """
        id bigint, name string, brand string, category string, department string, retail_price double, cost double,
        sku string, distribution_center_id bigint
    """,
    "users": """
        id string, first_name string, last_name string, email string, age bigint, gender string,
        street_address string, postal_code string, city string, state string, country string, latitude double,
        longitude double, traffic_source string, created_at string, updated_at string
    """,
    "orders": """
        id string, user_id string, status string, num_of_items bigint, created_at string, updated_at string,
        shipped_at string, delivered_at string, cancelled_at string, returned_at string
    """,
    "order_items": """
        id string, order_id string, product_id bigint, status string, quantity bigint, sale_price double,
        created_at string, updated_at string, shipped_at string, delivered_at string, cancelled_at string,
        returned_at string
    """,
    "events": """
        id string, user_id string, session_id string, sequence_number bigint, event_type string, uri string,
        city string, state string, postal_code string, browser string, traffic_source string, ip_address string,
        created_at string
    """,
}
TOPICS = {table: TOPIC_PREFIX + table for table in TABLE_FIELDS}

# Order lifecycle: valid statuses (initial status first) and allowed transitions.
ORDER_STATUSES = ["Processing", "Shipped", "Delivered", "Cancelled", "Returned"]
ORDER_STEPS = [
    ("Processing", "Shipped"),
    ("Processing", "Cancelled"),
    ("Shipped", "Delivered"),
    ("Delivered", "Returned"),
]

# Row history is scanned in blocks of one 16 MB log segment, which bounds the rows per task even for a hot key.
LSN_BLOCK = 2**24


def parse_envelopes(records: DataFrame, fields: str | None = None) -> DataFrame:
    """Parse each record's CDC envelope into columns and flag valid change events with ``is_change``.

    ``after`` is a struct with schema ``fields`` (DDL), or a JSON string if ``fields`` is omitted.
    """
    after_type = f"struct<{fields}>" if fields else "string"
    envelope_schema = f"op string, ts_ms bigint, source struct<lsn: bigint, ts_ms: bigint>, after {after_type}"
    parsed = with_json_object(records, "key", F.col("record_key"), "id string")
    parsed = with_json_object(
        parsed, "envelope", F.col("record_value"), envelope_schema
    )
    is_change = (
        F.col("id").isNotNull()
        & F.col("lsn").isNotNull()
        & F.col("op").isin("r", "c", "u", "d")
    )
    return parsed.select(
        *records.columns,
        F.substr("topic", F.lit(len(TOPIC_PREFIX) + 1)).alias("table_name"),
        "key.id",
        "envelope.source.lsn",
        "envelope.op",
        F.col("envelope.source.ts_ms").alias("changed_ms"),
        F.col("envelope.ts_ms").alias("captured_ms"),
        "envelope.after",
    ).withColumn("is_change", F.coalesce(is_change, F.lit(False)))


def deduplicate_changes(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid change events, keeping the first delivery of each.

    Spark applies the ``row_number`` filter within each task before the shuffle, so duplicates are pruned map-side.
    """
    dedup_window = Window.partitionBy("table_name", "id", "lsn").orderBy(
        "partition_id", "record_offset"
    )
    return (
        parsed.filter(F.col("is_change"))
        .withColumn("delivery", F.row_number().over(dedup_window))
        .filter(F.col("delivery") == 1)
        .select("table_name", "id", "lsn", "op", "changed_ms", "captured_ms", "after")
    )


def current_rows(parsed: DataFrame) -> DataFrame:
    """Return the latest change for each row, excluding deleted rows."""
    latest_window = Window.partitionBy("table_name", "id").orderBy(
        F.desc("lsn"), "partition_id", "record_offset"
    )
    return (
        parsed.filter(F.col("is_change"))
        .withColumn("recency", F.row_number().over(latest_window))
        .filter((F.col("recency") == 1) & (F.col("op") != "d"))
        .select("table_name", "id", "lsn", "after")
    )


def table_of_changes(
    spark: SparkSession, path: str, schema: StructType | str
) -> RunTable:
    """Return a table that keeps the row with the highest ``lsn`` per ``row_id``, regardless of arrival order.

    Deletes are retained as soft deletes (``op`` is ``d``), so a redelivered older change cannot restore the row.
    """
    return RunTable(
        spark,
        path,
        schema,
        ["row_id"],
        [F.desc("lsn"), F.asc("partition_id"), F.asc("record_offset")],
    )


def cdc_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the envelopes of all six tables into one deduplicated change log.

    The stored log also has each row image as a typed struct, in a column named after its table. Records that are
    neither changes nor tombstones are quarantined in ``unreadable``.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_dir(spark, "change-log")
    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    is_malformed = ~F.col("is_change") & F.col("record_value").isNotNull()
    parsed = (
        parse_envelopes(records.filter(F.col("topic").isin(*TOPICS.values())))
        .withColumn("record_value", F.when(is_malformed, F.col("record_value")))
        .checkpoint()
    )
    parsed.filter(is_malformed).select(records.columns).write.parquet(
        f"{output_dir}/unreadable", mode="overwrite"
    )

    # Including lsn makes the join key unique on both sides, so a long row history cannot skew the join.
    latest_changes = (
        parsed.filter(F.col("is_change"))
        .groupBy("table_name", "id")
        .agg(F.max("lsn").alias("lsn"), F.lit(True).alias("is_last"))
    )
    change_log = (
        deduplicate_changes(parsed)
        .join(latest_changes, ["table_name", "id", "lsn"], "left")
        .select(
            "table_name",
            "id",
            "lsn",
            "op",
            F.timestamp_micros(F.try_multiply("changed_ms", F.lit(1000))).alias(
                "changed_at"
            ),
            F.timestamp_micros(F.try_multiply("captured_ms", F.lit(1000))).alias(
                "captured_at"
            ),
            (F.col("is_last").isNotNull() & (F.col("op") != "d")).alias("is_current"),
            F.col("after").alias("after_json"),
        )
    )
    image_cols = {
        table: F.when(F.col("table_name") == table, F.from_json("after_json", fields))
        for table, fields in TABLE_FIELDS.items()
    }
    change_log.withColumns(image_cols).write.parquet(
        f"{output_dir}/change_log", mode="overwrite"
    )
    return spark.read.schema(change_log.schema).parquet(f"{output_dir}/change_log")


def cdc_orders_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge order changes into a typed table of current orders, in batches covering equal arrival-time intervals."""
    output_dir = output_dir or new_run_dir(spark, "orders-merge")
    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    records = records.filter(F.col("topic") == TOPICS["orders"])
    changes = (
        parse_envelopes(records, TABLE_FIELDS["orders"])
        .filter(F.col("is_change"))
        .select(
            F.col("id").alias("row_id"),
            "lsn",
            "op",
            "partition_id",
            "record_offset",
            "record_ts",
            "after.user_id",
            "after.status",
            "after.num_of_items",
            *[parse_instant(F.col("after")[name]).alias(name) for name in ORDER_TIMES],
        )
    )

    arrival_us = F.unix_micros("record_ts")
    min_us, max_us = (
        records.agg(F.min(arrival_us).alias("first"), F.max(arrival_us).alias("last"))
        .fillna(0)
        .first()
    )
    batch_bounds = [
        F.timestamp_micros(F.lit(min_us + (max_us + 1 - min_us) * i // loads))
        for i in range(loads + 1)
    ]
    target_table = table_of_changes(spark, f"{output_dir}/orders", changes.schema)
    for start, end in pairwise(batch_bounds):
        target_table.merge(
            changes.filter((F.col("record_ts") >= start) & (F.col("record_ts") < end))
        )

    current = target_table.read().filter(F.col("op") != "d")
    return current.select(
        F.col("row_id").alias("id"),
        "lsn",
        "user_id",
        "status",
        "num_of_items",
        *ORDER_TIMES,
    )


def cdc_users_insert_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Load users idempotently, inserting only keys that are not already in the table.

    Every non-delete change is an insert candidate. Batches cover equal LSN ranges, oldest first.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_dir(spark, "users-insert")
    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    parsed = parse_envelopes(
        records.filter(F.col("topic") == TOPICS["users"]), TABLE_FIELDS["users"]
    )
    candidates = (
        deduplicate_changes(parsed)
        .filter(F.col("op") != "d")
        .withColumn("after", F.col("after").dropFields("id"))
        .select("id", "lsn", "after.*")
        .checkpoint()
    )

    min_lsn, max_lsn = (
        candidates.agg(F.min("lsn").alias("first"), F.max("lsn").alias("last"))
        .fillna(0)
        .first()
    )
    for start, end in pairwise(
        min_lsn + (max_lsn + 1 - min_lsn) * i // loads for i in range(loads + 1)
    ):
        existing_users = read_if_exists(spark, f"{output_dir}/users", candidates.schema)
        new_users = (
            candidates.filter(F.col("lsn").between(start, end - 1))
            .withColumn(
                "attempt", F.row_number().over(Window.partitionBy("id").orderBy("lsn"))
            )
            .filter(F.col("attempt") == 1)
            .join(existing_users, "id", "left_anti")
            .select(candidates.columns)
        )
        # Write each batch to its own partition directory. Appending would also commit files left by a crashed batch.
        new_users.write.parquet(f"{output_dir}/users/load={uuid.uuid4()}")

    users = spark.read.schema(candidates.schema).parquet(f"{output_dir}/users")
    return users.select("id", "lsn", "email", "street_address", "city", "updated_at")


def publish_snapshot_diff(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], output_dir: str
) -> None:
    """Diff two snapshots of a table that has no change log and write the result to ``change_events``.

    Emits a snapshot read for each old row and an insert, update or delete for each difference, so replaying the
    events in ``lsn`` order yields the new snapshot. Events use the envelope format read by `parse_envelopes`.
    """
    row_struct = F.struct(*new_df.columns)
    snapshot_reads = old_df.select(
        *keys, F.lit("r").alias("op"), row_struct.alias("after"), F.lit(0).alias("lsn")
    )
    op = (
        F.when(F.col("old_row").isNull(), "c")
        .when(F.col("after").isNull(), "d")
        .otherwise("u")
    )
    changes = (
        old_df.select(*keys, row_struct.alias("old_row"))
        .join(new_df.select(*keys, row_struct.alias("after")), list(keys), "full")
        .filter(~F.col("old_row").eqNullSafe(F.col("after")))
        .select(*keys, op.alias("op"), "after", F.lit(1).alias("lsn"))
    )
    before = F.when(F.col("op") == "d", F.struct(*keys))
    envelope = F.struct(
        before.alias("before"), "after", F.struct("lsn").alias("source"), "op"
    )
    events = snapshot_reads.unionByName(changes).select(
        F.to_json(F.struct(*keys)).alias("record_key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("record_value"),
    )
    events.write.parquet(f"{output_dir}/change_events", mode="overwrite")


def cdc_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between a database change and its first capture, per table and operation."""
    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    changes = deduplicate_changes(
        parse_envelopes(
            records.filter(F.col("topic").isin(*TOPICS.values())), "id string"
        )
    )
    lag_ms = F.try_subtract("captured_ms", "changed_ms")
    lag_stats = changes.groupBy("table_name", "op").agg(
        F.count("*").alias("changes"),
        F.avg(lag_ms).alias("mean_lag_ms"),
        F.max(lag_ms).alias("max_lag_ms"),
    )
    # The unpartitioned window is safe: there are at most 24 rows (6 tables x 4 operations).
    share = F.col("changes") / F.sum("changes").over(Window.partitionBy())
    return lag_stats.select(
        "table_name", "op", "changes", share.alias("share"), "mean_lag_ms", "max_lag_ms"
    )


def cdc_row_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each captured row image against its table's rules and quarantine invalid changes in ``rejected``."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_dir(spark, "row-validation")
    coordinate_rules = {
        "latitude": F.col("image.latitude").between(-90, 90),
        "longitude": F.col("image.longitude").between(-180, 180),
    }
    status_rule = {"status": F.col("image.status").isin(ORDER_STATUSES)}
    rules = {
        "dist_centers": coordinate_rules,
        "products": {
            "department": F.col("image.department").isin("Men", "Women"),
            "retail_price": F.col("image.retail_price") > 0,
            "cost": F.col("image.cost") > 0,
        },
        "users": {
            "age": F.col("image.age").between(12, 70),
            "gender": F.col("image.gender").isin("M", "F"),
            "email": F.schema_of_variant("image.email") == "STRING",
            **coordinate_rules,
        },
        "orders": {
            "num_of_items": F.col("image.num_of_items").between(1, 4),
            **status_rule,
        },
        "order_items": {
            "quantity": F.col("image.quantity").between(1, 3),
            "sale_price": F.col("image.sale_price") > 0,
            **status_rule,
        },
        "events": {"sequence_number": F.col("image.sequence_number") >= 1},
    }
    validation_schema = """
        latitude double, longitude double, department string, retail_price double, cost double, age bigint,
        gender string, email variant, num_of_items bigint, status string, quantity bigint, sale_price double,
        sequence_number bigint
    """

    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    parsed = parse_envelopes(
        records.filter(F.col("topic").isin(*TOPICS.values())), validation_schema
    )
    failure_exprs = [
        F.when(F.col("table_name") == table, F.when(is_valid, None).otherwise(field))
        for table in rules
        for field, is_valid in rules[table].items()
    ]
    # Validate before deduplicating, so only the payloads of invalid records are shuffled.
    failure_details = F.when(
        F.size("failed_fields") > 0, F.struct("failed_fields", "record_value")
    )
    flagged = (
        parsed.withColumnRenamed("after", "image")
        .withColumn("failed_fields", F.array_compact(F.array(*failure_exprs)))
        .withColumn("after", failure_details)
    )
    results = (
        deduplicate_changes(flagged)
        .filter(F.col("op") != "d")
        .select("table_name", "id", "lsn", "after.*")
    )
    results = results.checkpoint()
    results.filter(F.col("failed_fields").isNotNull()).write.parquet(
        f"{output_dir}/rejected", mode="overwrite"
    )

    rule_stats = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field).alias("field"),
            F.count_if(F.col("table_name") == table).alias("checked_rows"),
            F.count_if(
                (F.col("table_name") == table)
                & F.array_contains("failed_fields", field)
            ).alias("failed_rows"),
        )
        for table in rules
        for field in rules[table]
    ]
    return results.agg(F.array(*rule_stats).alias("report")).select(F.inline("report"))


def order_status_counts(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    recent: timedelta = timedelta(minutes=3),
) -> DataFrame:
    """Count total and recent orders by current status. ``now`` defaults to the latest order's ``created_at``."""
    ensure_checkpoint_dir(spark)
    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    parsed = parse_envelopes(
        records.filter(F.col("topic") == TOPICS["orders"]),
        "status string, created_at string",
    )
    orders = current_rows(parsed).select(
        "after.status", parse_instant(F.col("after.created_at")).alias("created_at")
    )
    if now is None:
        orders = orders.checkpoint()
        now = orders.agg(F.max("created_at")).scalar()
    return (
        orders.withColumn("is_recent", F.col("created_at") > now - recent)
        .groupBy("status")
        .agg(
            F.count("*").alias("orders"), F.count_if("is_recent").alias("recent_orders")
        )
    )


def order_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with an initial status other than Processing or an invalid status transition."""
    ensure_checkpoint_dir(spark)
    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    parsed = parse_envelopes(
        records.filter(F.col("topic") == TOPICS["orders"]), "status string"
    )
    history = (
        deduplicate_changes(parsed)
        .filter(F.col("op") != "d")
        .select("id", "lsn", "op", "after.status")
        .checkpoint()
    )
    transitions = with_running_aggregates(
        history,
        {"previous": F.struct("lsn", "status")},
        F.max,
        keys=["id"],
        order=["lsn"],
        block=F.floor(F.col("lsn") / LSN_BLOCK),
        exclusive=True,
    )

    # Snapshot reads are exempt because they can capture an order at any stage of its lifecycle.
    is_valid_start = (F.col("op") == "r") | F.col("status").eqNullSafe(
        ORDER_STATUSES[0]
    )
    is_allowed = F.array("previous.status", "status").isin(
        *[F.lit(list(transition)) for transition in ORDER_STEPS]
    )
    rule = F.when(
        F.col("previous").isNull(), F.when(~is_valid_start, "bad_start")
    ).when(~is_allowed, "bad_step")
    return transitions.select(
        F.col("id").alias("order_id"),
        "lsn",
        rule.alias("rule"),
        F.col("previous.status").alias("from_status"),
        F.col("status").alias("to_status"),
    ).filter(F.col("rule").isNotNull())


def order_item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile current orders, items and products: foreign keys, statuses, catalogue prices and item counts."""
    ensure_checkpoint_dir(spark)
    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    records = records.filter(
        F.col("topic").isin(TOPICS["orders"], TOPICS["order_items"], TOPICS["products"])
    )
    fields = """
        order_id string, product_id string, status string, sale_price double, retail_price double, num_of_items bigint
    """
    rows = (
        current_rows(parse_envelopes(records, fields))
        .select("table_name", "id", "after.*")
        .checkpoint()
    )

    table = F.col("table_name")
    items = rows.filter(table == "order_items").select(
        "id", "order_id", "product_id", "status", "sale_price"
    )
    orders = rows.filter(table == "orders").select(
        F.col("id").alias("order_id"), F.struct("status", "num_of_items").alias("order")
    )
    products = rows.filter(table == "products").select(
        F.col("id").alias("product_id"), F.struct("retail_price").alias("product")
    )

    # Both joins read directly from shuffles, so AQE can split partitions skewed by a popular product or large order.
    status_matches = F.col("status").eqNullSafe(F.col("order.status"))
    price_matches = F.col("sale_price").eqNullSafe(F.col("product.retail_price"))
    item_rules = F.array(
        F.when(F.col("order").isNull(), "no_order").when(
            ~status_matches, "status_differs"
        ),
        F.when(F.col("product").isNull(), "no_product").when(
            ~price_matches, "price_differs"
        ),
    )
    item_violations = (
        items.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .select(
            F.lit("order_items").alias("table_name"),
            "id",
            F.explode(item_rules).alias("rule"),
        )
        .filter(F.col("rule").isNotNull())
    )
    order_violations = (
        orders.join(items.groupBy("order_id").count(), "order_id", "left")
        .filter(~F.col("order.num_of_items").eqNullSafe(F.coalesce("count", F.lit(0))))
        .select(F.lit("orders").alias("table_name"), F.col("order_id").alias("id"))
        .withColumn("rule", F.lit("count_differs"))
    )
    return item_violations.unionByName(order_violations)


def user_move_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each later version of a user is an address change.

    Compared with the first version, it should have the same identity fields, a new street and a later ``updated_at``.
    """
    ensure_checkpoint_dir(spark)
    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    parsed = parse_envelopes(
        records.filter(F.col("topic") == TOPICS["users"]), TABLE_FIELDS["users"]
    )
    identity_fields = [
        "first_name",
        "last_name",
        "email",
        "age",
        "gender",
        "created_at",
    ]
    history = (
        deduplicate_changes(parsed)
        .filter(F.col("op") != "d")
        .select(
            F.col("id").alias("user_id"),
            "lsn",
            F.struct(
                *[F.col("after")[name].alias(name) for name in identity_fields]
            ).alias("person"),
            "after.street_address",
            parse_instant(F.col("after.updated_at")).alias("updated_at"),
        )
        .checkpoint()
    )
    with_first_version = with_running_aggregates(
        history,
        {"first": F.struct("lsn", "person", "street_address", "updated_at")},
        F.min,
        keys=["user_id"],
        order=["lsn"],
        block=F.floor(F.col("lsn") / LSN_BLOCK),
        exclusive=True,
    )
    return with_first_version.filter(F.col("first").isNotNull()).select(
        "user_id",
        "lsn",
        F.col("person").eqNullSafe(F.col("first.person")).alias("same_person"),
        (~F.col("street_address").eqNullSafe(F.col("first.street_address"))).alias(
            "new_street"
        ),
        F.coalesce(F.col("updated_at") > F.col("first.updated_at"), F.lit(False)).alias(
            "later_update"
        ),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each browsing session as registered, anonymous or signed up, and validate its page view sequence.

    Uses only aggregates and a top-2 window, so a very long session (e.g. a crawler's) is never collected in one task.
    """
    ensure_checkpoint_dir(spark)
    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    records = records.filter(F.col("topic").isin(TOPICS["events"], TOPICS["users"]))
    fields = "user_id string, session_id string, sequence_number bigint, event_type string, uri string"
    rows = (
        current_rows(parse_envelopes(records, fields))
        .select(
            "table_name",
            "id",
            "after.*",
            F.col("after.uri").eqNullSafe("/home").alias("is_home"),
        )
        .drop("uri")
        .checkpoint()
    )
    page_views = rows.filter(
        (F.col("table_name") == "events") & F.col("session_id").isNotNull()
    )
    users = rows.filter(F.col("table_name") == "users").select(
        F.col("id").alias("known_user")
    )

    seq_num = F.col("sequence_number")
    sort_key = F.struct(seq_num.isNull(), seq_num, "id")
    page_count = F.count("*")
    is_gap_free = (
        (F.min(seq_num) == 1)
        & (F.max(seq_num) == page_count)
        & (F.count_distinct(seq_num) == page_count)
    )
    sessions = page_views.groupBy("session_id").agg(
        page_count.alias("pages"),
        F.coalesce(is_gap_free, F.lit(False)).alias("gap_free"),
        F.min_by(F.struct("user_id", "is_home"), sort_key).alias("first_page"),
    )
    session_outcomes = (
        page_views.withColumn(
            "from_end",
            F.row_number().over(
                Window.partitionBy("session_id").orderBy(sort_key.desc())
            ),
        )
        .filter(F.col("from_end") <= 2)
        .groupBy("session_id")
        .agg(
            F.min_by("user_id", "from_end").alias("last_user"),
            F.bool_or(
                (F.col("from_end") == 1) & F.col("event_type").eqNullSafe("purchase")
            ).alias("purchased"),
            F.bool_or(
                (F.col("from_end") == 2) & F.col("event_type").eqNullSafe("cart")
            ).alias("cart_before_last"),
        )
    )

    session_type = (
        F.when(F.col("first_page.user_id").isNotNull(), "registered")
        .when(F.col("last_user").isNotNull(), "signed up")
        .otherwise("anonymous")
    )
    return (
        sessions.join(session_outcomes, "session_id")
        .join(users, F.col("last_user") == F.col("known_user"), "left")
        .select(
            "session_id",
            session_type.alias("kind"),
            "pages",
            F.col("first_page.is_home").alias("starts_at_home"),
            "gap_free",
            "purchased",
            F.when(F.col("purchased"), F.col("cart_before_last")).alias(
                "cart_before_purchase"
            ),
            F.when(F.col("purchased"), F.col("known_user").isNotNull()).alias(
                "buyer_known"
            ),
        )
    )


def session_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user's address as of the start of each registered session and compare it with the event's address.

    The as-of join is a union of session starts and user versions ordered by LSN. This avoids a many-to-many join, so
    the cost stays linear for a user with many of both.
    """
    ensure_checkpoint_dir(spark)
    records = spark.read.schema(SHOP_CHANGES).parquet(
        f"{data_dir}/shop_changes.parquet"
    )
    fields = "user_id string, sequence_number bigint, city string, state string, postal_code string"
    address = F.struct("after.city", "after.state", "after.postal_code")
    session_starts = (
        current_rows(
            parse_envelopes(records.filter(F.col("topic") == TOPICS["events"]), fields)
        )
        .filter(
            (F.col("after.sequence_number") == 1) & F.col("after.user_id").isNotNull()
        )
        .select(
            F.col("id").alias("event_id"),
            "after.user_id",
            "lsn",
            address.alias("page_address"),
        )
        .checkpoint()
    )
    versions = (
        deduplicate_changes(
            parse_envelopes(records.filter(F.col("topic") == TOPICS["users"]), fields)
        )
        .select(
            F.col("id").alias("user_id"),
            "lsn",
            F.struct("lsn", "op", address.alias("address")).alias("version"),
        )
        .checkpoint()
    )

    lookup_keys = session_starts.select("user_id", "lsn").distinct()
    timeline = with_running_aggregates(
        versions.unionByName(lookup_keys, allowMissingColumns=True).withColumn(
            "is_lookup", F.col("version").isNull()
        ),
        {"version": F.col("version")},
        F.max,
        keys=["user_id"],
        order=["lsn", "is_lookup"],
        block=F.floor(F.col("lsn") / LSN_BLOCK),
    )
    matched_versions = timeline.filter(
        F.col("is_lookup") & (F.col("version.op") != "d")
    )
    return session_starts.join(matched_versions, ["user_id", "lsn"], "left").select(
        "event_id",
        "user_id",
        F.col("version.lsn").alias("user_lsn"),
        "version.address.*",
        F.col("page_address")
        .eqNullSafe(F.col("version.address"))
        .alias("same_address"),
    )
