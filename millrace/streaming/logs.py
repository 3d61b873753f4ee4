"""Consume a file-backed keyed log in offset order, splitting backlogs into bounded batches.

Spark's file source can limit a batch only by whole files, ordered by modification time rather than offset, so it is
used here only to discover new files. A large backlog is split into one offset range per partition and batch. Batches
follow arrival order, and each reads only the files that overlap its ranges.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.running import OFFSETS_PER_BLOCK, with_running_aggregates
from millrace.sources.tables import AtomicTable
from millrace.streaming import BATCH_RECORDS

PROGRESS_SCHEMA = "delivery_id bigint, batch_records bigint, first_batch bigint, batches bigint, done bigint"


class LogSource(NamedTuple):
    """A table of log records with an optional filter predicate, ``wanted``."""

    path: str
    schema: str
    wanted: Column | None = None

    def read(self, spark: SparkSession, file_urls: Iterable[str]) -> DataFrame:
        """Read the log files at the given URLs and apply the filter, if any."""
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(url)) for url in sorted(file_urls)
        ]
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        records = spark.read.schema(self.schema).parquet(*paths)
        return records if self.wanted is None else records.filter(self.wanted)


def consume_log(
    spark: SparkSession,
    log: LogSource,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    batch_records: int = BATCH_RECORDS,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(records, batch_id)`` for each log batch, with ids starting at zero.

    Each batch is limited to roughly ``batch_records`` and resumes from every partition's previous offset. After a
    failure, only the in-flight batch is replayed, with the same id and records even if the batch size has changed.
    """
    if batch_records < 1:
        raise ValueError("A batch must have room for a record.")
    records = spark.readStream.schema(log.schema).parquet(
        log.path, recursiveFileLookup=True
    )
    records = records if log.wanted is None else records.filter(log.wanted)
    partition_columns = [
        name for name in ("topic", "partition_id") if name in records.columns
    ]
    progress = AtomicTable(
        spark, f"{checkpoint_dir}/admission/progress", PROGRESS_SCHEMA
    )

    def process_source_batch(positions: DataFrame, source_batch_id: int) -> None:
        state = next(
            iter(progress.read()), {"delivery_id": -1, "first_batch": 0, "batches": 0}
        )
        is_new = state["delivery_id"] != source_batch_id
        batch_size = batch_records if is_new else state["batch_records"]
        counts_by_file = dict(positions.groupBy("file").count().collect())
        if sum(counts_by_file.values()) <= batch_size:
            readers = [lambda: log.read(spark, counts_by_file)]
        else:
            readers = _plan_backlog_batches(
                spark,
                log,
                positions,
                partition_columns,
                batch_size,
                f"{checkpoint_dir}/admission",
            )
        if is_new:
            first_batch_id = state["first_batch"] + state["batches"]
            state = {
                "delivery_id": source_batch_id,
                "batch_records": batch_size,
                "first_batch": first_batch_id,
            }
            state |= {"batches": len(readers), "done": 0}
        for batch_index in range(state["done"], len(readers)):
            progress.replace([state | {"done": batch_index}])
            process_batch(readers[batch_index](), state["first_batch"] + batch_index)

    positions = records.select(
        F.col("_metadata.file_path").alias("file"),
        *partition_columns,
        "record_offset",
        "record_ts",
    )
    writer = positions.writeStream.foreachBatch(process_source_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def _plan_backlog_batches(
    spark: SparkSession,
    log: LogSource,
    positions: DataFrame,
    partition_columns: Sequence[str],
    batch_size: int,
    plan_dir: str,
) -> list[Callable[[], DataFrame]]:
    """Split a backlog into batches deterministically and return a reader function for each.

    A record's arrival time is the running maximum of ``record_ts`` in offset order, so it can enter a new second only
    at that second's first offset. Those offsets are enough to choose batch boundaries without shuffling the records.
    """
    offset = F.col("record_offset")
    seconds = F.coalesce(F.unix_micros("record_ts") / 10**6, F.lit(0))
    block = F.floor(offset / min(max(batch_size // 8, 1), OFFSETS_PER_BLOCK))
    # Exact seconds get their own bucket, so the bucketing holds whether a job rounds up or down.
    time_bucket = F.floor(seconds) + F.ceil(seconds)
    bucket_stats = positions.groupBy(
        "file", *partition_columns, block.alias("block"), time_bucket.alias("moment")
    ).agg(
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        F.count("*").alias("records"),
    )
    bucket_stats.write.parquet(f"{plan_dir}/cells", mode="overwrite")
    bucket_stats = spark.read.schema(bucket_stats.schema).parquet(f"{plan_dir}/cells")

    partition_window = {
        "keys": partition_columns,
        "order": ["first", "moment", "file"],
        "block": F.shiftright("block", 8),
    }
    bucket_arrivals = with_running_aggregates(
        bucket_stats, {"arrival": F.col("moment")}, F.max, **partition_window
    )
    global_window = {
        "keys": [],
        "order": ["arrival", *partition_columns, "first", "file"],
        "block": F.shiftright("arrival", 12),
    }
    next_start_offset = F.lead("first").over(
        Window.partitionBy(*partition_columns).orderBy("step")
    )
    (
        with_running_aggregates(
            bucket_arrivals, {"so_far": F.col("records")}, F.sum, **global_window
        )
        .groupBy(
            *partition_columns,
            F.floor((F.col("so_far") - F.col("records")) / batch_size).alias("step"),
        )
        .agg(F.min("first").alias("first"))
        .select(
            *partition_columns,
            "step",
            F.col("first").alias("since"),
            next_start_offset.alias("until"),
        )
        .write.parquet(f"{plan_dir}/ranges", mode="overwrite")
    )
    file_ranges = bucket_stats.groupBy("file", *partition_columns).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    file_ranges.write.parquet(f"{plan_dir}/extents", mode="overwrite")
    offset_ranges, file_ranges = spark.read.parquet(
        f"{plan_dir}/ranges"
    ), spark.read.parquet(f"{plan_dir}/extents")

    def overlaps(first_offset: Column, last_offset: Column) -> Column:
        return (last_offset >= F.col("since")) & F.coalesce(
            first_offset < F.col("until"), F.lit(True)
        )

    def read_batch(batch_index: int) -> DataFrame:
        # Broadcast one row per log partition: a shuffle join would send each partition's records to a single task.
        batch_ranges = F.broadcast(
            offset_ranges.filter(F.col("step") == batch_index).drop("step")
        )
        matching_files = file_ranges.join(batch_ranges, list(partition_columns)).filter(
            overlaps(F.col("first"), F.col("last"))
        )
        bounds = F.min(F.greatest("first", "since")), F.max(
            F.least("last", F.col("until") - 1)
        )
        file_urls, min_offset, max_offset = matching_files.agg(
            F.collect_set("file"), *bounds
        ).first()
        # Filter on the overall offset bounds so predicate pushdown can skip row groups.
        records = log.read(spark, file_urls).filter(
            offset.between(min_offset, max_offset)
        )
        return (
            records.join(batch_ranges, list(partition_columns))
            .filter(overlaps(offset, offset))
            .select(records.columns)
        )

    batch_indices = sorted(
        row.step for row in offset_ranges.select("step").distinct().collect()
    )
    return [
        lambda batch_index=batch_index: read_batch(batch_index)
        for batch_index in batch_indices
    ]
