import base64
import gzip
import hashlib
import re
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from millrace.llm import common, warc
from tests.comparing import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.llm.corpora import sort_rows, with_clashing_columns

# Synthetic pages, including one whose body mimics a WARC record and whose URL attempts header injection.
PAGES = [
    *[(n, f"https://example.com/{n}", "<p>común</p>") for n in range(30, 10, -1)],
    (1, None, None),
    (2, "", ""),
    (
        3,
        "https://example.com/é x\r\nWARC-Type: metadata",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0",
    ),
    (4, "https://example.com/long", "".join(f"<li>{n}</li>" for n in range(400_000))),
    (5, "https://example.com/twice", "<p>twice</p>"),
    (5, "https://example.com/twice", "<p>twice</p>"),
    (None, "https://example.com/no-id", "<p>común</p>"),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_sample_and_edge_case_pages_match_sql(spark, sample_dir, tmp_path):
    make_pages_df(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        actual_df = warc.archived_pages(spark, data_dir)
        assert_same_rows(
            actual_df.drop("payload_digest"), run_sql(warc.ARCHIVED_PAGES_SQL, data_dir)
        )
        expected = [
            (row["page_id"], digest(row["html"]))
            for row in to_records(run_sql("FROM pages", data_dir))
        ]
        assert to_sorted_tuples(actual_df, "page_id", "payload_digest") == sort_rows(
            expected
        )


def test_pages_round_trip_and_index_points_to_valid_warc_records(spark, output_dir):
    warc.write_archives(make_pages_df(spark, PAGES), output_dir, min_revisit_bytes=1)
    records_by_id = {
        row["record_id"]: row
        for row in to_records(warc.read_archives(spark, output_dir, max_read=500))
    }
    restored = [
        (
            row["page_id"],
            row["url"],
            records_by_id[row["refers_to_record"] or record_id]["payload"].decode(),
        )
        for record_id, row in records_by_id.items()
    ]
    assert sort_rows(restored) == sort_rows(
        [(page_id, url, html or "") for page_id, url, html in PAGES]
    )
    assert sorted(
        row["page_id"]
        for row in records_by_id.values()
        if row["record_type"] == "response"
    ) == [1, 2, 3, 4, 5, 11]

    for entry in to_records(spark.read.parquet(f"{output_dir}/index")):
        archive = Path(output_dir, entry["file"]).read_bytes()
        assert gzip.decompress(archive).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record = gzip.decompress(
            archive[entry["offset"] : entry["offset"] + entry["length"]]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        assert re.findall(rb"\nWARC-Type: (\w+)", header) == [
            entry["record_type"].encode()
        ]
        assert (
            block[int(re.search(rb"\nContent-Length: (\d+)", header)[1]) :]
            == b"\r\n\r\n"
        )


def test_filtered_read_skips_other_records_and_full_read_detects_corruption(
    spark, output_dir
):
    warc.write_archives(make_pages_df(spark, PAGES), output_dir)
    (entry,) = to_records(
        spark.read.parquet(f"{output_dir}/index").filter(F.col("page_id") == 4)
    )
    # Simulate corruption by overwriting the record's gzip CRC.
    with Path(output_dir, entry["file"]).open("r+b") as file:
        file.seek(entry["offset"] + entry["length"] - 8)
        file.write(b"oops")
    filtered_df = warc.read_archives(spark, output_dir, F.col("url").endswith("twice"))
    assert to_sorted_tuples(filtered_df, "record_type", "refers_to") == [
        ("response", None),
        ("revisit", 5),
    ]
    with pytest.raises(PythonException, match="CRC"):
        warc.read_archives(spark, output_dir).collect()


def test_coalesces_ranges_across_small_gaps_up_to_max_read_size():
    ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 37), (77, 100)]
    entries = [{"offset": offset, "length": length} for offset, length in ranges]
    reads = [
        (start, end, len(range_entries))
        for start, end, range_entries in warc.coalesce_ranges(entries, 5, 40)
    ]
    assert reads == [(0, 30, 3), (36, 40, 1), (40, 77, 1), (77, 177, 1)]


def test_failed_write_does_not_publish_partial_file_or_overwrite_existing_file(
    tmp_path,
):
    def attempt_write(content, should_fail):
        with suppress(ConnectionError), common.published_file(
            f"file:{tmp_path}/pages.warc.gz"
        ) as file:
            file.write(content)
            if should_fail:
                raise ConnectionError
        return [path.read_bytes() for path in tmp_path.glob("*.warc.gz")]

    assert [
        attempt_write(b"half", True),
        attempt_write(b"whole", False),
        attempt_write(b"half", True),
    ] == [[], [b"whole"], [b"whole"]]


def test_empty_input_writes_no_archives(spark, output_dir):
    warc.write_archives(make_pages_df(spark, []), output_dir)
    assert (
        to_sorted_tuples(warc.read_archives(spark, output_dir))
        == []
        == list(Path(output_dir).glob("*.warc.gz"))
    )


def test_rejects_executor_local_path_on_cluster():
    cluster_session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
    common.validate_shared_path(cluster_session, "hdfs:///archives")
    with pytest.raises(ValueError, match="full URI"):
        warc.write_archives(SimpleNamespace(sparkSession=cluster_session), "/archives")
