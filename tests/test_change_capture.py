import json
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from millrace.plans import change_capture, change_capture_sql
from millrace.streaming import change_capture as streams
from millrace.streaming import final_results_sql
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.inputs import (
    timestamp_at,
    count_batches,
    remove_last_checkpoint_commit,
    split_into_reversed_thirds,
    undo_job_commits,
)

BATCH_JOBS = {
    change_capture.cdc_change_log: change_capture_sql.CHANGE_LOG,
    change_capture.cdc_orders_merge: change_capture_sql.CURRENT_ORDERS,
    change_capture.cdc_users_insert_if_absent: change_capture_sql.FIRST_USER_IMAGES,
    change_capture.cdc_capture_lag: change_capture_sql.CAPTURE_LAG,
    change_capture.cdc_row_validation: change_capture_sql.ROW_RULE_FAILURES,
    change_capture.order_status_counts: change_capture_sql.ORDERS_PER_STATUS,
    change_capture.order_transition_audit: change_capture_sql.FORBIDDEN_TRANSITIONS,
    change_capture.order_item_audit: change_capture_sql.ORDER_ITEM_FINDINGS,
    change_capture.user_move_audit: change_capture_sql.USER_MOVES,
    change_capture.session_summary: change_capture_sql.SESSIONS,
    change_capture.session_address_as_of: change_capture_sql.VISIT_ADDRESSES,
}
STREAM_JOBS = {
    streams.stream_cdc_replica: final_results_sql.REPLICA_ROWS,
    streams.stream_order_status_rates: final_results_sql.ORDER_RATES,
}
ALL_JOBS = {
    **BATCH_JOBS,
    **STREAM_JOBS,
    streams.stream_cdc_archive: final_results_sql.ARCHIVED_LINES,
}


def make_cdc_record(
    offset,
    table,
    row_id,
    lsn,
    op,
    after=None,
    partition=0,
    arrival_seconds=0,
    source_ts_ms=0,
):
    envelope = {
        "before": None,
        "after": after,
        "source": {"lsn": lsn, "ts_ms": source_ts_ms},
        "op": op,
        "ts_ms": offset,
    }
    return (
        f"shop.cdc.{table}",
        partition,
        offset,
        timestamp_at(arrival_seconds),
        json.dumps({"id": row_id}),
        json.dumps(envelope),
    )


def make_edge_case_changes(count=1200):
    """Generate several hours of CDC records in arrival order, with hot keys, deletes, redeliveries, duplicates and malformed JSON."""
    rng = random.Random(5)
    fields = {
        table: StructType.fromDDL(ddl).names
        for table, ddl in change_capture.TABLE_FIELDS.items()
    }
    timestamps = [
        None,
        "soon",
        "2025-06-02",
        "2025-06-02T12:00:00Z",
        "2025-06-02T14:03:00+02:00",
        "2025-06-02T12:01:00.5Z",
    ]
    values_by_field = {
        **dict.fromkeys(change_capture.ORDER_TIMES, timestamps),
        **dict.fromkeys(["latitude", "longitude"], [None, -90.0, 90.5, 180.0, -180.5]),
        **dict.fromkeys(["retail_price", "cost", "sale_price"], [None, 0.0, 9.99]),
        **dict.fromkeys(
            ["num_of_items", "quantity", "sequence_number"], [None, 0, 1, 1, 2, 2, 3, 5]
        ),
        **dict.fromkeys(
            ["user_id", "order_id"],
            [None, "0", "0", "0", "1", "2", "3", "4", "unknown"],
        ),
        **dict.fromkeys(["street_address", "city", "email"], [None, "a", "a", "A "]),
        "status": [None, "shipped", *change_capture.ORDER_STATUSES],
        "age": [11, 12, 12, 12, 70],
        "gender": ["F", "F", "F", "m"],
        "department": ["Men", "Kids"],
        "product_id": [None, 0, 0, 1, 2, 999],
        "session_id": [None, *["crawler"] * 30, *map(str, range(70))],
        "event_type": [None, "cart", "purchase"],
        "uri": [None, "/home", "/cart"],
    }
    rows = []
    for offset in range(count):
        table = rng.choice([*fields, "events", "orders"])
        numeric_id = (
            0 if rng.random() < 0.3 else rng.randrange(500 if table == "events" else 25)
        )
        row_id = (
            numeric_id if table in ("products", "dist_centers") else str(numeric_id)
        )
        op = rng.choices("rcud", [1, 3, 5, 1])[0]
        after = {
            name: rng.choice(values_by_field.get(name, [None]))
            for name in fields[table]
        } | {"id": row_id}
        lsn = (
            rng.choice([offset, offset, offset, rng.randrange(offset + 1)])
            // 4
            * 5_000_000
        )
        source_ts_ms = rng.choice([None, *[lsn // 2000] * 9])
        row = make_cdc_record(
            offset,
            table,
            row_id,
            lsn,
            op,
            None if op == "d" else after,
            numeric_id % 3,
            offset * 10,
            source_ts_ms,
        )
        fault_index = rng.randrange(60)
        if fault_index < 5:
            row = (
                *row[:5],
                [
                    None,
                    row[5][:-1],
                    row[5] + "x",
                    '{"op":"t","source":{"lsn":1}}',
                    '{"op":"c"}',
                ][fault_index],
            )
        elif fault_index < 8:
            row = (*row[:4], [None, '{"id":null}', "id"][fault_index - 5], row[5])
        elif fault_index < 10:
            row = (["shop-cdc-orders", "shop.cdc.re:views"][fault_index - 8], *row[1:])
        rows += [row, *rng.sample(rows, k=1 if fault_index > 55 and rows else 0)]
    return rows


@pytest.mark.parametrize("job", ALL_JOBS)
def test_sample_matches_sql(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(ALL_JOBS[job], sample_dir))


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_edge_case_changes_match_sql(spark, inputs, job):
    inputs.add("shop_changes", make_edge_case_changes())
    assert_same_rows(job(spark, inputs.dir), run_sql(BATCH_JOBS[job], inputs.dir))


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streams_match_sql_after_restarts_and_replays(spark, inputs, output_dir, job):
    result_df = inputs.feed(
        "shop_changes",
        split_into_reversed_thirds(make_edge_case_changes()),
        lambda: job(spark, inputs.dir, output_dir),
        output_dir,
    )
    assert_same_rows(result_df, run_sql(STREAM_JOBS[job], inputs.dir))


@pytest.mark.parametrize(
    "job", [change_capture.cdc_orders_merge, change_capture.cdc_users_insert_if_absent]
)
def test_reload_with_different_batch_boundaries_is_idempotent(
    spark, inputs, output_dir, job
):
    inputs.add("shop_changes", make_edge_case_changes())
    job(spark, inputs.dir, output_dir, loads=1)
    assert_same_rows(
        job(spark, inputs.dir, output_dir, loads=2),
        run_sql(BATCH_JOBS[job], inputs.dir),
    )


def test_ignores_uncommitted_files_from_failed_load(spark, inputs, output_dir):
    inputs.add("shop_changes", [make_cdc_record(0, "users", "a", 1, "c", {})])
    change_capture.cdc_users_insert_if_absent(spark, inputs.dir, output_dir, loads=1)
    undo_job_commits(output_dir)
    assert to_sorted_tuples(
        change_capture.cdc_users_insert_if_absent(
            spark, inputs.dir, output_dir, loads=1
        ),
        "id",
    ) == [("a",)]


def test_archive_writes_each_record_once_to_sorted_non_overlapping_files(
    spark, inputs, output_dir
):
    def run_archive():
        return streams.stream_cdc_archive(
            spark, inputs.dir, output_dir, records_per_file=70
        )

    archive_df = inputs.feed(
        "shop_changes",
        split_into_reversed_thirds(make_edge_case_changes(300)),
        run_archive,
        output_dir,
    )
    expected = run_sql(final_results_sql.ARCHIVED_LINES, inputs.dir)
    assert_same_rows(
        archive_df.drop("start_offset"), expected.drop_columns("start_offset")
    )

    for partition_dir in Path(output_dir).glob("archive/topic=*/partition_id=*"):
        offset_ranges = []
        for file in partition_dir.glob("start_offset=*/part-*"):
            records = [json.loads(line) for line in file.read_text().splitlines()]
            assert all(
                list(record) == ["key", "value", "offset", "timestamp"]
                for record in records
            )
            offsets = [record["offset"] for record in records]
            assert (
                offsets == sorted(offsets)
                and file.parent.name == f"start_offset={offsets[0]}"
            )
            offset_ranges.append((offsets[0], offsets[-1]))
        assert all(
            prev_range[1] < next_range[0]
            for prev_range, next_range in pairwise(sorted(offset_ranges))
        )


@pytest.mark.parametrize(
    "job", [streams.stream_cdc_archive, streams.stream_order_status_rates]
)
def test_backlog_split_into_micro_batches_matches_sql(spark, inputs, output_dir, job):
    batch_size = 400 if job is streams.stream_cdc_archive else 120
    result_df = job(
        spark,
        inputs.add_backlog("shop_changes", make_edge_case_changes(), files=7),
        output_dir,
        batch_records=batch_size,
    )
    expected = run_sql(ALL_JOBS[job], inputs.dir)
    columns = [name for name in result_df.columns if name != "start_offset"]
    assert_same_rows(result_df.select(columns), expected.select(columns))
    assert count_batches(output_dir) >= 3


def test_order_rates_ignore_redeliveries_and_deduplicate_before_state_lookup(
    spark, inputs, output_dir, monkeypatch
):
    jobs, original_start = [], streams.start_keyed_job
    monkeypatch.setattr(
        streams,
        "start_keyed_job",
        lambda *args: jobs.append(original_start(*args)) or jobs[-1],
    )
    history = [make_cdc_record(n, "orders", str(n), n, "c", {}) for n in range(2000)]
    redeliveries = [
        make_cdc_record(2000 + n, "orders", "7", 7, "c", {}) for n in range(50)
    ]
    for batch in history, [
        *redeliveries,
        make_cdc_record(3000, "orders", "7", 3000, "u", {"status": "Shipped"}),
    ]:
        rates_df = streams.stream_order_status_rates(
            spark, inputs.add("shop_changes", batch), output_dir
        )
    assert to_sorted_tuples(rates_df, "new_orders", "shipped", "cancelled") == [
        (2000, 1, 0)
    ]
    progress = jobs[-1].keyed_query.recentProgress
    state_lookups = sum(
        operator.customMetrics["rocksdbGetCount"]
        for batch in progress
        for operator in batch.stateOperators
    )
    assert sum(batch.numInputRows for batch in progress) == 2 and state_lookups <= 5


def test_archive_backfills_late_offsets_and_recovers_from_interrupted_rewrite(
    spark, inputs, output_dir
):
    def archive_offsets(*offsets):
        inputs.add(
            "shop_changes",
            [
                make_cdc_record(offset, "re:views", "a", offset, "c")
                for offset in offsets
            ],
        )
        return streams.stream_cdc_archive(spark, inputs.dir, output_dir)

    archive_offsets(5, 6, 8)
    expected = [(1, 1), (2, 1), (5, 5), (6, 5), (7, 5), (8, 5), (9, 9)]
    assert (
        to_sorted_tuples(
            archive_offsets(1, 2, 6, 7, 7, 9), "record_offset", "start_offset"
        )
        == expected
    )

    # Simulate a crash after the old file is deleted but before its replacement is in place.
    (file,) = Path(output_dir).glob("archive/*/*/start_offset=5/part-*")
    expected_content = file.read_text()
    file.unlink()
    remove_last_checkpoint_commit(output_dir)
    replayed_df = streams.stream_cdc_archive(spark, inputs.dir, output_dir)
    assert to_sorted_tuples(replayed_df, "record_offset", "start_offset") == expected
    (file,) = Path(output_dir).glob("archive/*/*/start_offset=5/part-*")
    assert file.read_text() == expected_content and [
        json.loads(line)["offset"] for line in file.open()
    ] == [5, 6, 7, 8]


def test_duplicate_record_reads_one_archive_file_and_rewrites_none(
    spark, inputs, output_dir
):
    rows = [
        make_cdc_record(n, table, "a", n, "c")
        for n in range(50)
        for table in ("orders", "users")
    ]
    streams.stream_cdc_archive(
        spark, inputs.add("shop_changes", rows), output_dir, records_per_file=10
    )
    files = set(Path(output_dir).glob("archive/*/*/*/part-*"))
    (target_file,) = Path(output_dir).glob("archive/*orders/*/start_offset=20/part-*")
    # Deliberately corrupt the unrelated files so that reading any of them fails with a checksum error.
    for file in [
        *files - {target_file},
        *Path(output_dir).glob("index/block=[!2]/*/part-*"),
    ]:
        file.write_bytes(file.read_bytes()[::-1])
    streams.stream_cdc_archive(
        spark, inputs.add("shop_changes", [rows[46]]), output_dir, records_per_file=10
    )
    assert (
        len(files) == 10 and set(Path(output_dir).glob("archive/*/*/*/part-*")) == files
    )


def test_replica_update_preserves_snapshot_files_and_reads_without_shuffle(
    spark, inputs, output_dir, capsys
):
    inputs.add(
        "shop_changes",
        [
            make_cdc_record(n, "users", str(n), 1, "r", {"city": "Ash"})
            for n in range(500)
        ],
    )
    streams.stream_cdc_replica(spark, inputs.dir, output_dir)
    snapshot_files = set(Path(output_dir).glob("users/runs/*/part-*"))

    inputs.add(
        "shop_changes", [make_cdc_record(500, "users", "7", 2, "u", {"city": "Elm"})]
    )
    streams.stream_cdc_replica(spark, inputs.dir, output_dir)
    files = set(Path(output_dir).glob("users/runs/*/part-*"))
    assert (
        snapshot_files < files
        and spark.read.parquet(*map(str, files - snapshot_files)).count() == 1
    )
    users_df = streams.read_replica(spark, output_dir, "users")
    assert Counter(row.city for row in users_df.collect()) == {"Ash": 499, "Elm": 1}
    users_df.explain()
    assert (
        "Exchange" not in capsys.readouterr().out and spark.catalog.listTables() == []
    )


def test_archive_embeds_json_and_quotes_other_text(spark, inputs, output_dir):
    payloads = [
        None,
        '{"op":\n"c", "n": 1.10}',
        '{"op":"c"} and more',
        "",
        "[1]",
        'line\nbreak "é"',
    ]
    inputs.add(
        "shop_changes",
        [
            ("shop.cdc.x", 0, n, timestamp_at(0.000001), payload, payload)
            for n, payload in enumerate(payloads)
        ],
    )
    archive_df = streams.stream_cdc_archive(spark, inputs.dir, output_dir)
    assert [row[1] for row in to_sorted_tuples(archive_df, "record_offset", "op")] == [
        None,
        "c",
        None,
        None,
        None,
        None,
    ]
    assert set(to_sorted_tuples(archive_df, "record_ts")) == {(timestamp_at(0.000001),)}

    (file,) = Path(output_dir).glob("archive/*/*/*/part-*")
    values = [json.loads(line)["value"] for line in file.read_text().splitlines()]
    assert values == [None, {"op": "c", "n": 1.1}, payloads[2], "", [1], payloads[5]]


def test_quarantines_malformed_records_but_not_tombstones(spark, inputs, output_dir):
    valid_row = make_cdc_record(0, "orders", "a", 1, "c", {"num_of_items": 2})
    rows = [
        valid_row,
        make_cdc_record(1, "orders", "a", "2", "u"),
        (*valid_row[:2], 2, *valid_row[3:5], None),
        (*valid_row[:2], 3, *valid_row[3:5], "{"),
    ]
    change_capture.cdc_change_log(spark, inputs.add("shop_changes", rows), output_dir)
    quarantined_df = spark.read.parquet(f"{output_dir}/unreadable")
    assert to_sorted_tuples(quarantined_df, "record_offset", "record_value") == [
        (1, rows[1][5]),
        (3, "{"),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/change_log"), "orders.num_of_items"
    ) == [(2,)]


@pytest.mark.parametrize("wrong", ["two", 2.5, [2], {"n": 2}, True, 2**70])
def test_type_mismatch_nulls_only_the_affected_field(spark, inputs, wrong):
    inputs.add(
        "shop_changes",
        [
            make_cdc_record(
                0, "orders", "a", 7, "c", {"num_of_items": wrong, "status": "Shipped"}
            )
        ],
    )
    parsed_df = change_capture.parse_envelopes(
        spark.read.parquet(f"{inputs.dir}/shop_changes.parquet"),
        change_capture.TABLE_FIELDS["orders"],
    )
    assert to_sorted_tuples(
        parsed_df, "is_change", "lsn", "after.num_of_items", "after.status"
    ) == [(True, 7, None, "Shipped")]


def test_replaying_snapshot_diff_reproduces_new_snapshot(spark, output_dir):
    old_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "c"), (4, None)], "id int, city string"
    )
    new_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, None), (5, "e")], "id int, city string"
    )
    change_capture.publish_snapshot_diff(old_df, new_df, ["id"], output_dir)

    records = to_sorted_tuples(spark.read.parquet(f"{output_dir}/change_events"))
    events = [(json.loads(key)["id"], json.loads(value)) for key, value in records]
    assert [(key, event["op"]) for key, event in events if event["op"] != "r"] == [
        (3, "u"),
        (4, "d"),
        (5, "c"),
    ]
    table = {}
    for key, event in sorted(events, key=lambda pair: pair[1]["source"]["lsn"]):
        assert event["before"] == ({"id": key} if event["op"] == "d" else None)
        table[key] = event["after"]
    assert [tuple(row.values()) for row in table.values() if row] == to_sorted_tuples(
        new_df
    )
