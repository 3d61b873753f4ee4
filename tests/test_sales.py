import math
import random
from datetime import timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_instant
from millrace.plans import sales_sql
from millrace.streaming import final_results_sql
from millrace.streaming import sales as streams
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.inputs import timestamp_at, split_into_reversed_thirds

STREAM_JOBS = {
    streams.stream_dashboard_metrics: sales_sql.CARDS_PER_REFRESH,
    streams.stream_dashboard_revenue: final_results_sql.REVENUE_PER_REFRESH,
}


@pytest.fixture
def shop(inputs):
    """Return input tables seeded with users and products, but no order items."""
    users = [
        ("France", "Search", None),
        ("Brasil", "Email", timestamp_at(3500).isoformat()),
        (None, "", "unknown"),
    ]
    columns = ["country", "traffic_source", "created_at"]
    inputs.add(
        "shop_users",
        [{"user_id": n, **dict(zip(columns, user))} for n, user in enumerate(users, 1)],
    )
    inputs.add("shop_products", [{"product_id": 1, "price": 0.1}, {"product_id": 2}])
    return inputs


def make_edge_case_items(count=600):
    """Generate items in arrival order across an hour boundary, with a long gap, late events, a hot order and nulls."""
    rng = random.Random(3)
    rows = []
    for index in range(count):
        seconds = (
            3000
            + index * 2.5
            + 700 * (index > 450)
            - rng.choices([0, 0.000001, 305, 900], [90, 6, 3, 1])[0]
        )
        created_at = (
            timestamp_at(seconds)
            .astimezone(timezone(timedelta(hours=rng.choice([0, 0, -3.5]))))
            .isoformat()
        )
        rows.append(
            (
                f"item-{index}",
                rng.choices(
                    [None, "giant", f"order-{index // 3}", f"slow-{index % 40}"],
                    [1, 2, 2, 1],
                )[0],
                rng.choice([1, 1, 1, 1, 2, 3, 9, None]),
                rng.choice([1, 1, 1, 2, 2, 9, None]),
                rng.choice(["Shipped"] * 8 + ["Cancelled", None]),
                rng.choice([0.1, 0.2, 0.7, 2.5, -4.5, 10.04, None, math.nan, math.inf]),
                rng.choice([created_at] * 20 + [None, "pending", created_at[:19]]),
            )
        )
    return rows


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_late_items_correct_stored_refreshes_across_restarts(
    spark, shop, output_dir, job
):
    late_batch = [
        ("straggler", "giant", 2, 1, None, 500.0, timestamp_at(3595).isoformat())
    ]
    invalid_timestamp_batch = [("unreadable", "giant", 2, 1, None, 500.0, "")]
    batches = [
        *split_into_reversed_thirds(make_edge_case_items()),
        late_batch,
        invalid_timestamp_batch,
    ]
    result = shop.feed(
        "shop_order_items",
        batches,
        lambda: job(spark, shop.dir, output_dir),
        output_dir,
    )
    assert_same_rows(result, run_sql(STREAM_JOBS[job], shop.dir))


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_late_item_reads_and_rewrites_only_affected_hour_partition(
    spark, shop, output_dir, job
):
    items = [
        (f"i{n}", f"o{n // 4}", 1, 1, None, 2.5, timestamp_at(30 * n).isoformat())
        for n in range(350)
    ]
    rows_before = set(
        to_sorted_tuples(job(spark, shop.add("shop_order_items", items), output_dir))
    )
    partition_dirs = set(Path(output_dir).glob("*/epoch_hour=*"))
    files = set(Path(output_dir).glob("*/epoch_hour=*/part-*"))
    affected_partition = f"epoch_hour={int(timestamp_at(3600).timestamp()) // 3600}"
    # Deliberately corrupt the files in the other hour partitions so that any attempt to read them fails.
    original_contents = {
        file: file.read_bytes()
        for file in files
        if file.parent.name != affected_partition
    }
    for file, content in original_contents.items():
        file.write_bytes(content[::-1])
    shop.add(
        "shop_order_items",
        [("late", "o40", 2, 1, None, 9.0, timestamp_at(5001).isoformat())],
    )
    result = job(spark, shop.dir, output_dir)
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert_same_rows(result, run_sql(STREAM_JOBS[job], shop.dir))
    changed_refresh_times = {
        row[0] for row in rows_before ^ set(to_sorted_tuples(result))
    }
    assert timestamp_at(5005) == min(changed_refresh_times) and max(
        changed_refresh_times
    ) <= timestamp_at(5305)
    assert set(Path(output_dir).glob("*/epoch_hour=*")) == partition_dirs and not list(
        Path(output_dir).glob("*/epoch*/*/")
    )


def test_parse_instant_accepts_only_iso_timestamps_with_timezone(spark):
    valid = [
        "2025-06-02T12:00Z",
        "2025-06-02T12:00:00,0Z",
        "2025-06-02T14:00:00+02",
        "2025-06-02T08:30:00-0330",
    ]
    invalid = [
        "2025-06-02",
        "2025-06-02T12:00:00",
        "2025-06-02 12:00:00Z",
        "2025-02-30T12:00:00Z",
        "now",
        "",
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "text string"
    )
    parsed = dict(
        to_sorted_tuples(input_df.withColumn("instant", parse_instant(F.col("text"))))
    )
    assert parsed == dict.fromkeys(valid, timestamp_at(0)) | dict.fromkeys(invalid)
