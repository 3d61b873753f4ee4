"""Tests for consuming a log in bounded micro-batches and queuing batches for stateful processing."""

import os
import random
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.sources.schemas import SHOP_CHANGES
from millrace.streaming.keyed import BatchFileQueue
from millrace.streaming.logs import LogSource, consume_log
from tests.comparing import to_sorted_tuples
from tests.inputs import InputTables, timestamp_at, remove_last_checkpoint_commit


def make_log_records(count=900, first=0):
    """Generate records in arrival order for two consumed topics and one that is filtered out.

    One partition holds about half the records, and some arrival timestamps are out of order.
    """
    rng = random.Random(first)
    offsets = defaultdict(lambda: first)
    rows = []
    for index in range(first, first + count):
        topic, partition = rng.choice(
            [("a", 0), ("a", 0), ("a", 0), ("a", 1), ("b", 0), ("other", 0)]
        )
        offsets[topic, partition] += rng.choice([1, 1, 1, 4])
        arrival = timestamp_at(index // 3 - rng.choices([0, 0.5, 40], [80, 15, 5])[0])
        rows.append(
            (topic, partition, offsets[topic, partition], arrival, str(index), None)
        )
    return rows


def collect_batches(spark, inputs, output_dir, batch_records, fail_at=None):
    batches = {}

    def process_batch(batch_df, batch_id):
        batches[batch_id] = to_sorted_tuples(batch_df), batch_df.inputFiles()
        if batch_id == fail_at:
            raise OSError("lost")

    source = LogSource(
        f"{inputs.dir}/shop_changes.parquet", SHOP_CHANGES, F.col("topic") != "other"
    )
    query = consume_log(
        spark, source, output_dir, process_batch, batch_records=batch_records
    )
    if fail_at is None:
        query.awaitTermination()
    else:
        with pytest.raises(StreamingQueryException, match="lost"):
            query.awaitTermination()
    return batches


def test_backlog_is_read_in_bounded_ordered_batches_regardless_of_file_names(
    spark, tmp_path, output_dir
):
    inputs = InputTables(tmp_path / "in put")
    rows = make_log_records()
    inputs.add_backlog("shop_changes", rows, files=9)
    table_dir = Path(inputs.dir) / "shop_changes.parquet"
    os.rename(table_dir / "part-3.parquet", table_dir / "part [3] {é} 100%.parquet")
    batches = collect_batches(spark, inputs, output_dir, batch_records=200)

    assert list(batches) == [0, 1, 2, 3] and all(
        len(batch) <= 230 for batch, _ in batches.values()
    )
    batch_id_by_row = {
        row: batch_id for batch_id, (batch, _) in batches.items() for row in batch
    }
    expected = sorted(row for row in rows if row[0] != "other")
    assert sorted(row for batch, _ in batches.values() for row in batch) == expected

    arrivals_by_batch = defaultdict(list)
    for topic_partition in {row[:2] for row in expected}:
        partition_rows = [row for row in expected if row[:2] == topic_partition]
        assert all(
            batch_id_by_row[earlier] <= batch_id_by_row[later]
            for earlier, later in pairwise(partition_rows)
        )
        for row, arrival in zip(
            partition_rows, accumulate((row[3] for row in partition_rows), max)
        ):
            arrivals_by_batch[batch_id_by_row[row]].append(arrival)
    assert all(
        max(arrivals_by_batch[batch_id]) <= min(arrivals_by_batch[batch_id + 1])
        for batch_id in range(3)
    )
    assert all(
        sum("shop_changes" in file for file in files) <= 4
        for _, files in batches.values()
    )


def test_failed_batch_replays_same_records_after_batch_size_change(
    spark, inputs, output_dir
):
    inputs.add_backlog("shop_changes", make_log_records(), files=3)
    failed_run = collect_batches(
        spark, inputs, output_dir, batch_records=200, fail_at=2
    )
    inputs.add("shop_changes", make_log_records(30, first=5000))
    resumed_run = collect_batches(spark, inputs, output_dir, batch_records=10_000)
    assert (list(failed_run), list(resumed_run)) == (
        [0, 1, 2],
        [2, 3, 4],
    ) and failed_run[2][0] == resumed_run[2][0]

    remove_last_checkpoint_commit(output_dir)
    inputs.add("shop_changes", [("other", 0, 9999, timestamp_at(0), None, None)])
    final_run = collect_batches(spark, inputs, output_dir, batch_records=5)
    assert {batch_id: batch for batch_id, (batch, _) in final_run.items()} == {
        4: resumed_run[4][0],
        5: [],
    }


def test_batch_file_queue_is_idempotent_and_retains_two_loads(spark, output_dir):
    def enqueue(load_id, num_rows):
        BatchFileQueue(spark, output_dir, "id bigint").put(
            spark.range(load_id, load_id + num_rows), load_id
        )

    for load_id, num_rows in [
        (10, 2),
        (10, 5),
        (20, 0),
        (30, 1),
        (40, 0),
        (50, 1),
        (30, 9),
    ]:
        enqueue(load_id, num_rows)
    assert to_sorted_tuples(spark.read.parquet(output_dir), "load", "id") == [
        (30, 30),
        (50, 50),
    ]
    assert to_sorted_tuples(
        BatchFileQueue(spark, output_dir, "id bigint").latest()
    ) == [(50,)]
