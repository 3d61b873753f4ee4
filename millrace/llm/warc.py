"""Write and read indexed web archives (WARC 1.1).

Each record is a separate gzip member, so its byte range can be read independently. The index stores each record's file,
offset, length, URL and payload digest. Readers filter the index like any other table; the matching ranges are sorted,
and nearby ranges are coalesced into a single read.

    OUTPUT/pages-NNNNNN.warc.gz   the archives
    OUTPUT/index                  Parquet. Committed last, and lists every record that belongs to the output.
"""

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.common import published_file, validate_shared_path, resolve_filesystem
from millrace.sources.tables import new_run_dir

INDEX_SCHEMA = "file string, offset long, length long, url string, payload_digest string, page_id long, record_type string"
RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, refers_to_record string, "
    "payload_digest string, payload_bytes long, payload binary"
)
# The WARC standard's profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES_PER_TASK = 2**26
BATCH_BYTES = 2**22

# DuckDB has no base32 function, so this query omits the digest.
ARCHIVED_PAGES_SQL = """
WITH ranked AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           row_number() OVER equal = 1 AS is_first, first_value(page_id) OVER equal AS first_id
    FROM pages
    WINDOW equal AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, CASE WHEN is_first THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN NOT is_first THEN first_id END AS refers_to
FROM ranked
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the archives back, and return each record's type, size and digest."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    output_dir = output_dir or new_run_dir(spark, "archives")
    write_archives(pages, output_dir)
    records = read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, plus an index of the records.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record, and the others become revisit records that refer to it and have no payload.

    Null HTML is treated as empty, and null ids sort last. Duplicate rows are deduplicated the same way. In record
    headers, characters that are invalid in a URI are percent-encoded and a missing URL becomes ``about:blank``; the
    index keeps the original URL. Other columns are ignored, and empty input produces an empty index and no archives.

    Args:
        output_dir: A new directory shared by all executors. On a cluster, it must be a URI.
        captured_at: The capture timestamp for all records. Defaults to the current time.
    """
    validate_shared_path(pages.sparkSession, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    num_salts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(
        F.isnull("page_id").alias("no_id"),
        F.col("page_id").cast("long").alias("page_id"),
        "url",
    )
    captures = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, because the format's SHA-1 digest is vulnerable to collision attacks.
        F.sha2(payload, 256).alias("content"),
        F.pmod(F.xxhash64(page), F.lit(num_salts)).alias("salt"),
    )
    # Salting spreads a heavily duplicated page across all tasks. Only one candidate per salt reaches the window.
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content", "salt")
        .agg(F.min("page").alias("original"))
        .withColumn("original", F.min("original").over(Window.partitionBy("content")))
    )
    index_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first_row = next(rows, None)
        if first_row is not None:
            filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with published_file(f"{output_dir}/{filename}") as file:
                for entries in batched(
                    _write_records(chain([first_row], rows), file, filename, warc_date),
                    4096,
                ):
                    yield pa.RecordBatch.from_pylist(list(entries), index_schema)

    # Sort so that a retried task writes the same file and duplicate rows are adjacent.
    (
        captures.join(originals, ["content", "salt"], "left")
        .sortWithinPartitions("content", "salt", "page")
        .mapInArrow(write_archive, INDEX_SCHEMA)
        .write.parquet(f"{output_dir}/index")
    )


def _write_records(
    rows: Iterable[dict], file: pa.NativeFile, filename: str, warc_date: str
) -> Iterator[dict]:
    """Write an archive's records, and yield an index entry for each page."""

    def make_record_id(*key_parts: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((warc_date, *key_parts))).urn}>"

    def encode_target_uri(page: dict) -> str:
        return quote(page["url"] or "about:blank", safe=punctuation)

    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": make_record_id(filename),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    offset = file.write(
        _encode_record(
            warcinfo_headers, b"software: millrace\r\nformat: WARC File Format 1.1\r\n"
        )
    )
    for (content_hash, page), page_rows in groupby(
        rows, lambda row: (row["content"], row["page"])
    ):
        for occurrence, row in enumerate(page_rows):
            payload = row["payload"]
            original = row["original"]
            is_revisit = original is not None and (original != page or occurrence > 0)
            digest = _payload_digest(payload)
            headers = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": make_record_id(content_hash, page, occurrence),
                "WARC-Date": warc_date,
                "WARC-Target-URI": encode_target_uri(page),
                "WARC-Payload-Digest": f"sha1:{digest}",
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page["page_id"],
            }
            if is_revisit:
                headers["WARC-Profile"] = REVISIT_PROFILE
                headers["WARC-Refers-To"] = make_record_id(content_hash, original, 0)
                headers["WARC-Refers-To-Target-URI"] = encode_target_uri(original)
                headers["WARC-Refers-To-Date"] = warc_date
                headers["Refers-To-Page-ID"] = original["page_id"]
            http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
            length = file.write(
                _encode_record(
                    headers,
                    http_template % (len(payload), b"" if is_revisit else payload),
                )
            )
            yield {
                "file": filename,
                "offset": offset,
                "length": length,
                "url": page["url"],
                "payload_digest": digest,
                "page_id": page["page_id"],
                "record_type": headers["WARC-Type"],
            }
            offset += length


def _encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(
        b"%b\r\n\r\n%b\r\n\r\n" % (header_text.encode(), block),
        compresslevel=3,
        mtime=0,
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_archives(
    spark: SparkSession,
    archive_dir: str,
    selection: Column | None = None,
    max_gap: int = 2**16,
    max_read: int = 2**23,
) -> DataFrame:
    """Read the records whose index entries match ``selection`` (all by default). The output follows ``RECORD_SCHEMA``.

    Response payloads are validated against their digests, and a corrupt record fails the read. A revisit has no payload
    but reports the original payload's size and digest; ``refers_to_record`` is the original response's ``record_id``.

    Args:
        max_gap: Maximum gap in bytes between two records that are coalesced into one read request.
        max_read: Maximum bytes per read request, unless a single record is larger.
    """
    index_df = spark.read.parquet(f"{archive_dir}/index")
    if selection is not None:
        index_df = index_df.where(selection)
    record_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records, buffered_bytes = [], 0
        for filename, file_entries in groupby(entries, lambda entry: entry["file"]):
            filesystem, path = resolve_filesystem(f"{archive_dir}/{filename}")
            with filesystem.open_input_file(path) as file:
                for start, end, range_entries in coalesce_ranges(
                    file_entries, max_gap, max_read
                ):
                    data = file.read_at(end - start, start)
                    for entry in range_entries:
                        relative_offset = entry["offset"] - start
                        raw_record = gzip.decompress(
                            data[relative_offset : relative_offset + entry["length"]]
                        )
                        records.append(_decode_record(raw_record, entry))
                        buffered_bytes += len(raw_record)
                        if buffered_bytes >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(records, record_schema)
                            records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, record_schema)

    # The index is tiny compared with the data it points to, so Spark's default partitioning would use a single task.
    total_bytes = index_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / ARCHIVE_BYTES_PER_TASK),
    )
    sorted_df = index_df.repartitionByRange(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return sorted_df.mapInArrow(read_ranges, RECORD_SCHEMA)


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[tuple[int, int, list[dict]]]:
    """Merge one file's index entries, sorted by offset, into byte ranges. Yield ``(start, end, entries)`` for each."""
    start, end, range_entries = 0, 0, []
    for entry in entries:
        entry_end = entry["offset"] + entry["length"]
        if range_entries and (
            entry["offset"] - end > max_gap or entry_end - start > max_read
        ):
            yield start, end, range_entries
            range_entries = []
        if not range_entries:
            start = entry["offset"]
        end = entry_end
        range_entries.append(entry)
    if range_entries:
        yield start, end, range_entries


def _decode_record(raw_record: bytes, entry: dict) -> dict:
    headers, body = _split_header(raw_record)
    http_headers, payload = _split_header(body[: int(headers["Content-Length"])])
    is_response = headers["WARC-Type"] == "response"
    digest = (
        _payload_digest(payload)
        if is_response
        else headers["WARC-Payload-Digest"].removeprefix("sha1:")
    )
    if digest != entry["payload_digest"]:
        raise ValueError(
            f"The record at byte {entry['offset']} of {entry['file']} does not match its index entry."
        )
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": entry["url"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": (
            int(headers["Refers-To-Page-ID"])
            if "Refers-To-Page-ID" in headers
            else None
        ),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its parsed header fields and its body."""
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
