"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries, and each distinct chunk gets an identifier that is verified against
its bytes. Two texts are equal when their recipes (ordered lists of chunk identifiers) match. Text is shuffled only
once, as the distinct chunks of each task. Later stages shuffle only the recipes, which are about 2% of its size.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.sources.tables import ensure_checkpoint_dir

# A segment ends at a full stop or newline, or after 512 characters without either.
SEGMENT = r"(?s)[^.\n]{0,511}+.?"
SEGMENTS_PER_CHUNK = 16
MAX_SEGMENTS_PER_CHUNK = 1024
MAX_BROADCAST_BYTES = 2**24

EXACT_DUPLICATES_SQL = f"""
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the retained id, size and text digest of its exact-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_equal_texts(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def group_equal_texts(
    docs: DataFrame, hash_fn: Callable[[str], Column] = F.xxhash64
) -> DataFrame:
    """Group documents whose ``text`` is identical after ASCII lower-casing, keeping the largest ``doc_id``.

    Returns one row per input row: ``doc_id``, ``text_hash`` (of the original text, to distinguish rows that share an
    id), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).

    Null text is treated as empty, and a null id sorts lowest. Exactly one row per group is kept, even if that row is
    duplicated. Other columns are ignored, and empty input returns an empty result.

    Args:
        hash_fn: Hashes a chunk to a long. Collisions affect performance, but never the result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    chunks = split_into_chunks(docs).withColumn("fingerprint", hash_fn("chunk"))

    # Detect hash collisions by comparing the bytes of chunks that share a fingerprint. Colliding chunks are numbered,
    # so (fingerprint, variant) uniquely identifies a chunk. This table holds only collisions and is usually empty.
    collisions = (
        chunks.groupBy("fingerprint")
        .agg(F.collect_set("chunk").alias("variants"))
        .filter(F.size("variants") > 1)
        .select(
            "fingerprint",
            F.posexplode(F.sort_array("variants")).alias("variant", "chunk"),
        )
        .checkpoint()
    )
    if (
        collisions.agg(F.sum(F.octet_length("chunk") + 32)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        collisions = F.broadcast(collisions)

    ordered = F.sort_array(F.collect_set(F.struct("position", "identifier")))
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    recipes = (
        chunks.join(collisions, ["fingerprint", "chunk"], "left")
        .withColumn(
            "identifier", F.array("fingerprint", F.coalesce("variant", F.lit(0)))
        )
        .groupBy("doc_id", "text_hash", "text_sha256")
        .agg(
            F.flatten(ordered["identifier"]).alias("recipe"),
            F.count_if(F.col("position") == 0).alias("repeats"),
        )
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(num_salts)))
        .checkpoint()
    )

    # Salt the key to avoid skew: a large group is spread over all tasks, and only its partial aggregates go to one.
    row_key = F.struct("doc_id", "text_hash")
    by_recipe = Window.partitionBy("recipe")
    groups = (
        recipes.groupBy("recipe", "salt")
        .agg(F.max(row_key).alias("winner"), F.sum("repeats").alias("group_size"))
        .withColumns(
            {
                "winner": F.max("winner").over(by_recipe),
                "group_size": F.sum("group_size").over(by_recipe),
            }
        )
    )
    return (
        recipes.join(groups, ["recipe", "salt"])
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            "doc_id",
            "text_hash",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            ((row_key == F.col("winner")) & (F.col("repeat") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def split_into_chunks(docs: DataFrame) -> DataFrame:
    """Split each lower-cased text into one row per ``chunk``, with its ``position``. Empty text gives one empty chunk.

    A chunk ends after a segment whose checksum is divisible by ``SEGMENTS_PER_CHUNK``. An edit therefore changes only
    the chunk containing it, and a shared passage gets the same boundaries in every text.
    """
    text = F.coalesce("text", F.lit(""))
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )

    def is_chunk_boundary(segment_number: Column) -> Column:
        is_content_boundary = (
            F.crc32(F.element_at("segments", segment_number).cast("binary"))
            % SEGMENTS_PER_CHUNK
            == 0
        )
        return (
            is_content_boundary
            | (segment_number % MAX_SEGMENTS_PER_CHUNK == 0)
            | (segment_number == F.size("segments"))
        )

    def concat_segments(end: Column, position: Column) -> Column:
        previous_end = F.coalesce(F.get("ends", position - 1), F.lit(0))
        return F.concat_ws(
            "", F.slice("segments", previous_end + 1, end - previous_end)
        )

    return (
        docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("text_hash"),
            lowered.alias("text"),
        )
        .withColumns(
            {
                "text_sha256": F.sha2("text", 256),
                "segments": F.regexp_extract_all("text", F.lit(SEGMENT), 0),
            }
        )
        .withColumn(
            "ends",
            F.filter(F.sequence(F.lit(1), F.size("segments")), is_chunk_boundary),
        )
        .select(
            "doc_id",
            "text_hash",
            "text_sha256",
            F.posexplode_outer(F.transform("ends", concat_segments)).alias(
                "position", "chunk"
            ),
        )
    )
