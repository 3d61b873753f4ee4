"""Streaming change data capture (CDC) jobs for the shop: archiving, table replication and order rates."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parsing import is_json
from millrace.plans.change_capture import (
    TABLE_FIELDS,
    TOPICS,
    deduplicate_changes,
    parse_envelopes,
    table_of_changes,
)
from millrace.sources.schemas import SHOP_CHANGES
from millrace.sources.tables import new_run_dir, read_if_exists, upsert
from millrace.streaming import BATCH_BYTES, BATCH_RECORDS
from millrace.streaming.keyed import BatchFileQueue, start_keyed_job
from millrace.streaming.logs import LogSource, consume_log

ARCHIVE = """
    key struct<id: string>, value struct<op: string>, offset bigint, timestamp timestamp,
    topic string, partition_id bigint, start_offset bigint
"""
ARCHIVE_FILE = ["topic", "partition_id", "start_offset"]
ARCHIVE_LINES = "topic string, partition_id bigint, start_offset bigint, record_offset bigint, line string"
ARCHIVE_INDEX = """
    topic string, partition_id bigint, start_offset bigint, end_offset bigint, block bigint, batch_id bigint
"""
ORDER_CHANGES = "id string, lsn bigint, op string, changed_ms bigint, status string"
ORDER_RATES = (
    "minute_start timestamp, new_orders bigint, shipped bigint, cancelled bigint"
)
# CDC metadata for a row's latest change, stored before the data columns in each replica table.
DECIDING_CHANGE = (
    "row_id string, lsn bigint, op string, partition_id bigint, record_offset bigint"
)


def stream_cdc_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    topic_pattern: str = r"\Ashop\.cdc\.",
    records_per_file: int = 50_000,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Archive every topic matching ``topic_pattern`` as JSON Lines, then read back and return the archive.

    Each file holds an offset range of one partition, sorted by offset, under ``topic=/partition_id=/start_offset=``.

    Every record is archived exactly once. Each file stays within one block of ``records_per_file`` offsets, so do not
    change that value between restarts. ``index`` stores each file's offset range by block. A record within an indexed
    range is looked up in that file only, which is rewritten if the record is missing. Other records go to new files.
    """
    output_dir = output_dir or new_run_dir(spark, "cdc-archive")
    archive_dir = f"{output_dir}/archive"
    index_dir = f"{output_dir}/index"
    # Spark deletes a file before moving its replacement into place, so stage the repaired contents first.
    repairs = BatchFileQueue(spark, f"{output_dir}/repairs", ARCHIVE_LINES)
    partition_keys = ["topic", "partition_id"]
    offset = F.col("record_offset")

    def to_json_value(text: Column) -> Column:
        # Embed valid JSON as is, on a single line. Encode other text as a JSON string and preserve nulls.
        quoted = F.regexp_replace(F.to_json(F.array(text)), r"\A\[|\]\z", "")
        return F.when(is_json(text), F.regexp_replace(text, r"[\r\n]", " ")).otherwise(
            quoted
        )

    metadata = F.to_json(
        F.struct(
            F.col("record_offset").alias("offset"),
            F.col("record_ts").alias("timestamp"),
        ),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    # Prepend the key and value fields to the metadata object by replacing its opening brace.
    key = to_json_value(F.col("record_key"))
    value = to_json_value(F.col("record_value"))
    line = F.concat(
        F.lit('{"key":'),
        key,
        F.lit(',"value":'),
        value,
        F.lit(","),
        F.substr(metadata, F.lit(2)),
    )

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumns(
            {"block": F.floor(offset / records_per_file), "gap": F.lit(0)}
        )
        if batch_id > 0:
            blocks = [row.block for row in batch.select("block").distinct().collect()]
            indexed_files = (
                read_if_exists(spark, index_dir, ARCHIVE_INDEX, "block", blocks)
                .filter(F.col("batch_id") < batch_id)
                .groupBy(*partition_keys, "block")
                .agg(
                    F.collect_list(F.struct("start_offset", "end_offset")).alias(
                        "files"
                    )
                )
            )
            candidates = F.filter(
                F.coalesce("files", F.array()),
                lambda file: file["start_offset"] <= offset,
            )
            match = F.get(
                F.filter(candidates, lambda file: file["end_offset"] >= offset), 0
            )
            batch = batch.join(indexed_files, [*partition_keys, "block"], "left")
            batch = batch.withColumns(
                {"gap": F.size(candidates), "start_offset": match["start_offset"]}
            ).drop("files")
            in_range_lines = batch.dropna(subset="start_offset").select(
                *ARCHIVE_FILE, offset, line.alias("line")
            )
            _repair_files(in_range_lines, archive_dir, repairs, batch_id)
            batch = batch.filter(F.col("start_offset").isNull())

        # New records in the gap between two existing files form one file, so offset ranges never overlap.
        file_keys = [*partition_keys, "block", "gap"]
        lines = batch.distinct().withColumn(
            "start_offset", F.min(offset).over(Window.partitionBy(file_keys))
        )
        _write_files(lines.withColumn("line", line), archive_dir)
        ranges = batch.groupBy(file_keys).agg(
            F.min(offset).alias("start_offset"), F.max(offset).alias("end_offset")
        )
        writer = (
            ranges.drop("gap")
            .withColumn("batch_id", F.lit(batch_id))
            .write.partitionBy("block", "batch_id")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            index_dir, mode="overwrite"
        )

    source = LogSource(
        f"{data_dir}/shop_changes.parquet",
        SHOP_CHANGES,
        F.col("topic").rlike(topic_pattern),
    )
    consume_log(
        spark,
        source,
        f"{output_dir}/checkpoint",
        archive_batch,
        interval,
        batch_records,
    ).awaitTermination()

    archive = spark.read.schema(ARCHIVE).json(archive_dir)
    return archive.select(
        *partition_keys,
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        "key.id",
        "value.op",
        "start_offset",
    )


def _write_files(lines: DataFrame, archive_dir: str) -> None:
    """Write or overwrite archive files. All lines for a file must be in the same Spark partition."""
    sorted_lines = lines.sortWithinPartitions(*ARCHIVE_FILE, "record_offset").select(
        *ARCHIVE_FILE, "line"
    )
    writer = sorted_lines.write.partitionBy(ARCHIVE_FILE).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").text(archive_dir, compression="none")


def _repair_files(
    lines: DataFrame, archive_dir: str, repairs: BatchFileQueue, batch_id: int
) -> None:
    """Backfill missing lines into existing archive files, reading only the files that ``lines`` references."""
    if repairs.last_load < batch_id and (
        files := lines.select(ARCHIVE_FILE).distinct().collect()
    ):
        # Spark escapes topic names in partition paths, so match the topic with a filter instead.
        paths = {
            f"{archive_dir}/topic=*/partition_id={partition}/start_offset={start}"
            for _, partition, start in files
        }
        reader = lines.sparkSession.read.schema(
            "line string, topic string, partition_id bigint, start_offset bigint"
        )
        offset = F.regexp_extract(
            "line", r'"offset":(-?\d+)(,"timestamp":"[^"]*")?\}\z', 1
        ).cast("bigint")
        stored = (
            reader.option("basePath", archive_dir)
            .text(sorted(paths))
            .withColumn("record_offset", offset)
        )
        stored = stored.filter(F.col("topic").isin(*{file.topic for file in files}))
        missing = lines.distinct().join(
            stored, [*ARCHIVE_FILE, "record_offset"], "left_anti"
        )
        repairs.put(
            stored.join(
                missing.select(ARCHIVE_FILE), ARCHIVE_FILE, "left_semi"
            ).unionByName(missing),
            batch_id,
        )
    if repairs.last_load == batch_id:
        _write_files(repairs.latest().repartition(*ARCHIVE_FILE), archive_dir)


def stream_cdc_replica(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a typed, up-to-date replica of each of the six CDC tables, and return their rows as JSON.

    The change with the highest ``lsn`` is kept for each row, so replays and duplicate deliveries are harmless. Records
    that are neither change events nor tombstones are quarantined in ``unreadable``.
    """
    output_dir = output_dir or new_run_dir(spark, "cdc-replica")
    reader = spark.readStream.schema(SHOP_CHANGES).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    records = reader.parquet(
        f"{data_dir}/shop_changes.parquet", recursiveFileLookup=True
    )
    is_malformed = ~F.col("is_change") & F.col("record_value").isNotNull()

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_envelopes(batch).withColumn(
            "record_value", F.when(is_malformed, F.col("record_value"))
        )
        writer = parsed.write.partitionBy("table_name").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(f"{output_dir}/staging", mode="overwrite")
        parsed = spark.read.schema(parsed.schema).parquet(f"{output_dir}/staging")
        malformed = parsed.filter(is_malformed).select(batch.columns)
        malformed.write.parquet(
            f"{output_dir}/unreadable/batch_id={batch_id}", mode="overwrite"
        )

        def merge_table(table: str) -> None:
            changes = (
                parsed.filter(F.col("is_change") & (F.col("table_name") == table))
                .withColumns(
                    {
                        "row_id": F.col("id"),
                        "after": F.from_json("after", TABLE_FIELDS[table]),
                    }
                )
                .select(
                    "row_id", "lsn", "op", "partition_id", "record_offset", "after.*"
                )
            )
            table_of_changes(spark, f"{output_dir}/{table}", changes.schema).merge(
                changes
            )

        # The tables are independent, so merge them concurrently. Small merges use capacity that large ones leave idle.
        changed_tables = [
            row.table_name for row in parsed.select("table_name").distinct().collect()
        ]
        with ThreadPoolExecutor(len(TABLE_FIELDS)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(merge_table), table)
                for table in changed_tables
            ]
        for future in futures:
            future.result()

    writer = records.filter(
        F.col("topic").isin(*TOPICS.values())
    ).writeStream.foreachBatch(apply_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{output_dir}/checkpoint").awaitTermination()

    snapshots = []
    for table in TABLE_FIELDS:
        replica = read_replica(spark, output_dir, table)
        fields = replica.drop("row_id", "lsn", "op").columns
        snapshots.append(
            replica.select(
                F.lit(table).alias("table_name"),
                F.col("row_id").alias("id"),
                "lsn",
                "op",
                (
                    F.col("updated_at")
                    if "updated_at" in fields
                    else F.lit(None).cast("string")
                ).alias("updated_at"),
                F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias(
                    "row_json"
                ),
            )
        )
    return reduce(DataFrame.unionByName, snapshots)


def read_replica(spark: SparkSession, replica_dir: str, table: str) -> DataFrame:
    """Return a replica table's current rows, keyed by ``row_id``, with the ``lsn`` and ``op`` of their latest change.

    The read requires no shuffle. The result remains readable until two more batches have modified the table.
    """
    replica = table_of_changes(
        spark, f"{replica_dir}/{table}", f"{DECIDING_CHANGE}, {TABLE_FIELDS[table]}"
    )
    return (
        replica.read().filter(F.col("op") != "d").drop("partition_id", "record_offset")
    )


def stream_order_status_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Count new, shipped and cancelled orders in one-minute event-time windows.

    Late changes are always counted and duplicates never are. This requires keeping every change's key in the state
    store, with no watermark. Each batch looks up only its own keys.
    """
    output_dir = output_dir or new_run_dir(spark, "order-status-rates")

    def parse_and_deduplicate(batch: DataFrame, batch_id: int) -> DataFrame:
        changes = deduplicate_changes(parse_envelopes(batch, "status string"))
        return changes.select("id", "lsn", "op", "changed_ms", "after.status")

    def count_per_minute(changes: DataFrame) -> DataFrame:
        is_update = F.col("op") == "u"
        return (
            changes.dropDuplicates(["id", "lsn"])
            .withColumn(
                "changed_at",
                F.timestamp_micros(F.try_multiply("changed_ms", F.lit(1000))),
            )
            .filter(F.col("op").isin("c", "u") & F.col("changed_at").isNotNull())
            .groupBy(F.window("changed_at", "1 minute").start.alias("minute_start"))
            .agg(
                F.count_if(F.col("op") == "c").alias("new_orders"),
                F.count_if(is_update & (F.col("status") == "Shipped")).alias("shipped"),
                F.count_if(is_update & (F.col("status") == "Cancelled")).alias(
                    "cancelled"
                ),
            )
        )

    def upsert_counts(counts: DataFrame, batch_id: int) -> None:
        counts = counts.withColumn(
            "epoch_day", F.floor(F.unix_seconds("minute_start") / 86_400)
        )
        upsert(counts, f"{output_dir}/minutes", ["minute_start"], "epoch_day")

    source = LogSource(
        f"{data_dir}/shop_changes.parquet",
        SHOP_CHANGES,
        F.col("topic") == TOPICS["orders"],
    )
    job_args = parse_and_deduplicate, ORDER_CHANGES, count_per_minute, upsert_counts
    start_keyed_job(
        spark,
        source,
        f"{output_dir}/checkpoint",
        *job_args,
        interval,
        batch_records,
        "update",
    ).wait()
    return read_if_exists(spark, f"{output_dir}/minutes", ORDER_RATES).drop("epoch_day")
