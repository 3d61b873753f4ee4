import json
import math
import random
import struct
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.avro import decode_frames, encode_frame
from millrace.plans import orders, orders_sql
from millrace.streaming import final_results_sql
from millrace.streaming import orders as streams
from tests.comparing import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.inputs import timestamp_at, count_batches, split_into_reversed_thirds

BATCH_JOBS = {
    orders.order_lateness_tags: orders_sql.LATENESS_TAGS,
    orders.supplier_window_backfill: orders_sql.BACKFILLED_TOTALS,
    orders.order_watermark_progress: orders_sql.WATERMARK_PROGRESS,
}
RESUMING_JOBS = {
    streams.stream_orders_json: final_results_sql.JSON_ORDERS,
    streams.stream_late_orders: final_results_sql.LATE_ORDERS,
    streams.stream_supplier_stats_grace: final_results_sql.TOTALS_WITHIN_GRACE,
    streams.stream_supplier_stats_lateness: final_results_sql.TOTALS_WITHIN_LATENESS,
    streams.stream_supplier_emissions: final_results_sql.SUPPLIER_EMISSIONS,
}
ALL_JOBS = {
    **BATCH_JOBS,
    **RESUMING_JOBS,
    streams.stream_supplier_stats_final: final_results_sql.FINAL_WINDOW_TOTALS,
}


def make_log_record(offset, value, partition=0, arrival=0, topic="orders-json"):
    return topic, partition, offset, timestamp_at(arrival), None, value


def make_order_payload(seconds, **fields):
    bid_time = f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S}"
    order = {
        "order_id": "o",
        "bid_time": bid_time,
        "price": 1.0,
        "item": "i",
        "supplier": "s",
    }
    return json.dumps(order | fields).encode()


def make_edge_case_records(count=900):
    """Generate records in arrival order across an hour boundary, with late events, nulls and a lagging partition."""
    rng = random.Random(11)
    # The malformed payloads are synthetic test data.
    malformed = [
        None,
        b"",
        b"[]",
        b'{"price":"free"}',
        b'{"item":3}',
        b'{"order_id":"cut',
        b"\xff{}",
    ]
    overrides = [{}] * 12 + [
        {"supplier": None},
        {"price": None},
        {"order_id": None},
        {"bid_time": "soon"},
    ]
    rows = []
    for offset in range(count):
        arrival = 3540 + offset / 8
        partition = rng.randrange(3)
        if partition == 1 and 350 < offset < 520:
            continue
        delay = rng.choices([0, 4, 6, 9, 11, 16, 70, -3], [60, 8, 8, 6, 6, 5, 5, 2])[
            0
        ] + 30 * (partition == 2)
        fields = {
            "supplier": rng.choice(["a", "a", "A", "b "]),
            "price": rng.randrange(-500, 9000) / 1000,
        }
        value = (
            rng.choice(malformed)
            if rng.random() < 0.04
            else make_order_payload(arrival - delay, **fields | rng.choice(overrides))
        )
        rows.append(make_log_record(offset * 211, value, partition, arrival))
    return rows


def encode_avro_long(value):
    zigzag = (value << 1) ^ (value >> 63)
    encoded = b""
    while zigzag > 127:
        encoded = encoded + bytes([zigzag & 127 | 128])
        zigzag = zigzag >> 7
    return encoded + bytes([zigzag])


def encode_avro_frame(schema_id, *values):
    """Encode an Avro frame one value at a time, as a pure-Python reference implementation."""
    frame = b"\0" + struct.pack(">i", schema_id)
    for value in values:
        if isinstance(value, str):
            frame += encode_avro_long(len(value.encode())) + value.encode()
        else:
            frame += (
                struct.pack("<d", value)
                if isinstance(value, float)
                else encode_avro_long(value)
            )
    return frame


@pytest.mark.parametrize("job", ALL_JOBS)
def test_sample_matches_sql(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(ALL_JOBS[job], sample_dir))


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_edge_case_records_match_sql(spark, inputs, job):
    inputs.add("order_topics", make_edge_case_records())
    assert_same_rows(job(spark, inputs.dir), run_sql(BATCH_JOBS[job], inputs.dir))


@pytest.mark.parametrize("job", RESUMING_JOBS)
def test_streams_survive_restarts_and_replays(spark, inputs, output_dir, job):
    result = inputs.feed(
        "order_topics",
        split_into_reversed_thirds(make_edge_case_records()),
        lambda: job(spark, inputs.dir, output_dir),
        output_dir,
    )
    assert_same_rows(result, run_sql(RESUMING_JOBS[job], inputs.dir))


@pytest.mark.parametrize(
    "job, sql",
    [
        (streams.stream_late_orders, final_results_sql.LATE_ORDERS),
        (streams.stream_supplier_stats_grace, final_results_sql.TOTALS_WITHIN_GRACE),
        (
            streams.stream_supplier_stats_lateness,
            final_results_sql.TOTALS_WITHIN_LATENESS,
        ),
        (streams.stream_supplier_emissions, final_results_sql.SUPPLIER_EMISSIONS),
        (streams.stream_supplier_stats_final, final_results_sql.FINAL_WINDOW_TOTALS),
    ],
    ids=["late", "grace", "lateness", "emissions", "final"],
)
def test_backlog_processed_in_multiple_batches_matches_sql(
    spark, inputs, output_dir, job, sql
):
    rows = make_edge_case_records()
    batch_size = sum(row[0] == orders.JSON_TOPIC for row in rows) // 3 + 5
    result = job(
        spark,
        inputs.add_backlog("order_topics", rows, files=7),
        output_dir,
        batch_records=batch_size,
    )
    assert_same_rows(result, run_sql(sql, inputs.dir))
    assert count_batches(output_dir) == 3


def test_final_totals_are_appended_once_and_flushed_at_end_of_input(
    spark, inputs, output_dir
):
    def run(keep_open=True):
        return streams.stream_supplier_stats_final(
            spark, inputs.dir, output_dir, partitions=3, keep_open=keep_open
        )

    appended_rows = to_sorted_tuples(
        inputs.feed(
            "order_topics",
            split_into_reversed_thirds(make_edge_case_records()),
            run,
            output_dir,
        )
    )
    final_df = run(keep_open=False)
    assert_same_rows(
        final_df, run_sql(final_results_sql.FINAL_WINDOW_TOTALS, inputs.dir)
    )
    assert set() < set(appended_rows) < set(to_sorted_tuples(final_df))

    statuses = run_sql(orders_sql.LATENESS_TAGS, inputs.dir)["final_status"].to_pylist()
    progress_df = spark.read.parquet(f"{output_dir}/progress")
    assert to_sorted_tuples(progress_df.groupBy().sum("dropped")) == [
        (statuses.count("dropped"),)
    ]
    assert spark.read.parquet(f"{output_dir}/late_orders").count() == statuses.count(
        "late"
    )

    inputs.add("order_topics", [make_log_record(10**6, make_order_payload(4000))])
    with pytest.raises(StreamingQueryException, match="keep_open"):
        run()


def make_batches_with_late_partition(num_partitions):
    """Return two batches. The last partition starts in the second with an old bid, while the others are idle."""
    first_batch = [
        make_log_record(n, make_order_payload(time), p, time)
        for p in range(max(num_partitions - 1, 1))
        for n, time in enumerate([0, 100])
    ]
    return first_batch, [
        make_log_record(
            2 + n, make_order_payload(time), num_partitions - 1, 100 + 20 * n
        )
        for n, time in enumerate([1, 120, 140])
    ]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_supplier_totals_are_independent_of_batching_and_partition_count(
    spark, inputs, output_dir, partitions
):
    for batch_index, batch in enumerate(make_batches_with_late_partition(partitions)):
        inputs.add("order_topics", batch)
        corrected_df = streams.stream_supplier_stats_lateness(
            spark, inputs.dir, f"{output_dir}/lateness"
        )
        options = {"partitions": partitions, "keep_open": batch_index == 0}
        final_df = streams.stream_supplier_stats_final(
            spark, inputs.dir, f"{output_dir}/final", **options
        )
    assert_same_rows(
        corrected_df, run_sql(final_results_sql.TOTALS_WITHIN_LATENESS, inputs.dir)
    )
    assert_same_rows(
        final_df, run_sql(final_results_sql.FINAL_WINDOW_TOTALS, inputs.dir)
    )
    # The idle partitions' event time is stuck at 100 seconds, but this window is still emitted before the input ends.
    assert (timestamp_at(105),) in to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/lateness/emissions"), "window_end"
    )


def test_final_totals_require_partition_count_and_reject_extra_partitions(
    spark, inputs, output_dir
):
    first_batch, second_batch = make_batches_with_late_partition(4)
    inputs.add("order_topics", first_batch)
    with pytest.raises(ValueError, match="how many"):
        streams.stream_supplier_stats_final(
            spark, inputs.dir, output_dir, keep_open=True
        )
    streams.stream_supplier_stats_final(
        spark, inputs.dir, output_dir, partitions=3, keep_open=True
    )
    with pytest.raises(StreamingQueryException, match="more than 3 partitions"):
        streams.stream_supplier_stats_final(
            spark, inputs.add("order_topics", second_batch), output_dir, partitions=3
        )


def test_very_large_prices_are_included_in_totals(spark, inputs):
    inputs.add(
        "order_topics",
        [
            make_log_record(n, make_order_payload(0, price=price))
            for n, price in enumerate([1e20, 9e19, 2.0])
        ],
    )
    assert to_sorted_tuples(
        orders.supplier_window_backfill(spark, inputs.dir), "total_price", "count"
    ) == [(1.9e20, 3)]


@pytest.mark.parametrize(
    "job", [streams.stream_supplier_stats_lateness, streams.stream_supplier_stats_final]
)
def test_negative_lateness_is_rejected(spark, sample_dir, job):
    with pytest.raises(ValueError, match="negative"):
        job(spark, sample_dir, lateness=timedelta(seconds=-1))


def test_lateness_policies_at_boundary_values(spark, inputs):
    # Each partition has one order that advances event time, followed by one in the window from 0 to 5 seconds.
    cases = {
        (9, 2): ("counted", "counted", "counted"),
        (10, 2): ("counted", "counted", "dropped"),
        (12, 2): ("late", "counted", "dropped"),
        (13, 2): ("late", "counted", "late"),
        (14, 4): ("late", "counted", "dropped"),
        (15, 4): ("late", "late", "late"),
    }
    rows = [
        make_log_record(offset, make_order_payload(time), n)
        for n, times in enumerate(cases)
        for offset, time in enumerate(times)
    ]
    tags_df = orders.order_lateness_tags(spark, inputs.add("order_topics", rows))
    assert [row[3:] for row in to_sorted_tuples(tags_df) if row[1] == 1] == list(
        cases.values()
    )


def test_json_payloads_are_strictly_validated(spark, inputs):
    # All payloads are synthetic test data; the malformed ones are intentionally invalid.
    valid = [
        b"{}",
        b' {\n"price" : 1e2, "Price":"x", "extra":{"item":1}} ',
        b'{"price":null,"item":null}',
        b'{"price":7}',
    ]
    malformed = [
        *[b"", b"null", b"7", b'"text"', b"[{}]", b"{} x", b"{}{}", b"{},{}", b"{}]"],
        *[b"{'item':'a'}", b'{"item":"\xff"}'],
        *[
            b'{"price":"7"}',
            b'{"price":NaN}',
            b'{"price":true}',
            b'{"item":1}',
            b'{"item":{}}',
            b'{"item":"a",}',
        ],
    ]
    inputs.add(
        "order_topics",
        [
            make_log_record(n, value)
            for n, value in enumerate([None, *valid, *malformed])
        ],
    )
    rows = to_sorted_tuples(
        streams.stream_orders_json(spark, inputs.dir),
        "record_offset",
        "status",
        "price",
        "item",
    )
    assert [row[1] for row in rows] == ["tombstone"] + ["ok"] * len(valid) + [
        "malformed"
    ] * len(malformed)
    assert [row[2:] for row in rows[:6]] == [
        (None, None),
        (0, ""),
        (100, ""),
        (0, ""),
        (7, ""),
        (None, None),
    ]


def test_sample_avro_orders_round_trip(spark, sample_dir):
    raw_records = to_records(
        run_sql("FROM order_topics WHERE topic = 'orders-avro'", sample_dir)
    )
    payloads = {
        (row["partition_id"], row["record_offset"]): row["record_value"]
        for row in raw_records
    }
    decoded = to_sorted_tuples(streams.stream_orders_avro(spark, sample_dir))
    assert [row[:2] for row in decoded] == sorted(payloads)
    assert sum(row[2] == "ok" for row in decoded) > 0.9 * len(decoded)
    for partition, offset, status, schema_id, *order, note in decoded:
        if status == "ok":
            note_union = [] if schema_id == 1 else [0] if note is None else [1, note]
            assert payloads[partition, offset].startswith(
                encode_avro_frame(schema_id, *order, *note_union)
            )


def test_avro_records_get_first_matching_status(spark, inputs):
    order = ["id", "time", -2.5, "é" * 9000, ""]
    valid_frame = encode_avro_frame(2, "id", "time", 1.0, "x" * 70, "s", 1, "note")
    # The malformed frames are synthetic test data.
    cases = [
        (None, "tombstone", None),
        (b"\0\0\0\0", "bad_frame", None),
        (b"\1" + valid_frame[1:], "bad_frame", None),
        (encode_avro_frame(-7, *order), "unknown_schema", -7),
        (encode_avro_frame(1, *order) + b"rest", "ok", 1),
        (encode_avro_frame(2, *order, 0), "ok", 2),
        (encode_avro_frame(2, *order, 1, "note"), "ok", 2),
        (encode_avro_frame(2, *order, 2), "bad_body", 2),
        (encode_avro_frame(1, -1, *order), "bad_body", 1),
        (encode_avro_frame(1, 2**62, *order), "bad_body", 1),
        (encode_avro_frame(1) + b"\xff" * 40, "bad_body", 1),
        *[
            (valid_frame[:length], "bad_body", 2)
            for length in range(5, len(valid_frame))
        ],
    ]
    inputs.add(
        "order_topics",
        [
            make_log_record(n, case[0], topic="orders-avro")
            for n, case in enumerate(cases)
        ],
    )
    rows = to_sorted_tuples(streams.stream_orders_avro(spark, inputs.dir))
    assert [row[2:4] for row in rows] == [case[1:] for case in cases]
    assert [row[4:] for row in rows if row[2] == "ok"] == [
        (*order, None),
        (*order, None),
        (*order, "note"),
    ]
    assert {row[4:] for row in rows if row[2] != "ok"} == {(None,) * 6}


def test_avro_round_trip_of_extreme_values(spark):
    fields = {"text": "string", "real": "double", "small": "int", "large": "long"}
    schema = json.dumps(
        {
            "type": "record",
            "name": "R",
            "fields": [{"name": n, "type": t} for n, t in fields.items()],
        }
    )
    rows = [
        ("", 0.0, 0, 0),
        ("x" * 63, -0.0, 63, -(2**63)),
        ("x" * 64, 5e-324, -64, 2**63 - 1),
        ("😀" * 3000, -math.inf, -(2**31), 64),
        ("\0", 1.7976931348623157e308, 2**31 - 1, -8193),
        ("a", math.nextafter(8, 0), 1, 2**35),
        ("b", 2.2250738585072014e-308, -1, -1),
    ]
    input_df = spark.createDataFrame(
        rows, "text string, real double, small int, large bigint"
    )
    encoded_df = input_df.select(encode_frame(9, schema).alias("record_value"))
    assert to_sorted_tuples(encoded_df) == sorted(
        (encode_avro_frame(9, *row),) for row in rows
    )
    assert to_sorted_tuples(decode_frames(encoded_df, {9: schema}), *fields) == sorted(
        rows
    )


def test_avro_arrays_support_multiple_and_size_prefixed_blocks(spark):
    fields = [
        {"name": "items", "type": {"type": "array", "items": "double"}},
        {"name": "last", "type": "long"},
    ]
    schema = json.dumps({"type": "record", "name": "R", "fields": fields})
    # The malformed frames are synthetic test data.
    cases = [
        (encode_avro_frame(1, 0, 7), []),
        (encode_avro_frame(1, 1, 0.5, 1, 1.5, 2, 2.5, 3.5, 0, 7), [0.5, 1.5, 2.5, 3.5]),
        (encode_avro_frame(1, -9, 72, *[0.25] * 9, 1, -4.0, 0, 7), [0.25] * 9 + [-4.0]),
        *[
            (encode_avro_frame(1, *body), None)
            for body in [(2, 0.5, 0, 7), (1, 0.5), (-(2**63), 0, 7), (2**40, 0, 7), ()]
        ],
    ]
    frames_df = spark.createDataFrame(
        [(n, case[0]) for n, case in enumerate(cases)], "n int, record_value binary"
    )
    rows = to_sorted_tuples(
        decode_frames(frames_df, {1: schema}), "n", "status", "items", "last"
    )
    assert [row[1:] for row in rows] == [
        ("bad_body", None, None) if x is None else ("ok", x, 7) for _, x in cases
    ]

    rng = random.Random(0)
    doubles = [
        x for x in struct.unpack("<2000d", rng.randbytes(16_000)) if not math.isnan(x)
    ]
    doubles += [
        math.nextafter(2.0**n, toward)
        for n in range(-1074, 1024, 3)
        for toward in (0, 2.0**n, math.inf)
    ] + [math.nan]
    input_df = spark.createDataFrame([(doubles, 7)], "items array<double>, last long")
    encoded_df = input_df.select(encode_frame(1, schema).alias("record_value"))
    assert to_sorted_tuples(encoded_df) == [
        (encode_avro_frame(1, len(doubles), *doubles, 0, 7),)
    ]
    assert repr(
        to_sorted_tuples(decode_frames(encoded_df, {1: schema}), "items")
    ) == repr([(doubles,)])


@pytest.mark.parametrize(
    "job", [streams.orders_publish_avro, streams.orders_publish_json]
)
def test_orders_are_published_exactly_once_keyed_by_order_id(
    spark, inputs, output_dir, job
):
    result = inputs.feed(
        "order_topics",
        split_into_reversed_thirds(make_edge_case_records()),
        lambda: job(spark, inputs.dir, output_dir),
        output_dir,
    )
    expected = to_records(
        run_sql(
            f"FROM ({final_results_sql.JSON_ORDERS}) WHERE status = 'ok' ORDER BY 1, 2",
            inputs.dir,
        )
    )
    partition_by_key = {}
    for (partition, offset, key, value, target_partition), row in zip(
        to_sorted_tuples(result), expected, strict=True
    ):
        order = {name: row[name] for name in orders.ORDER_FIELDS}
        assert (partition, offset, key) == (
            row["partition_id"],
            row["record_offset"],
            row["order_id"],
        )
        assert (
            partition_by_key.setdefault(key, target_partition)
            == target_partition
            in (0, 1, 2)
        )
        if job is streams.orders_publish_avro:
            assert value == encode_avro_frame(1, *order.values())
        else:
            assert json.loads(value) == order
