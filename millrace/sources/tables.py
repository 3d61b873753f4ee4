"""Keyed tables on plain Parquet, plus helpers for shared storage and isolated Spark sessions.

When updates are confined to a few days or hours, `upsert` and `merge_increments` rewrite only those partitions. When
they can affect any key, `RunTable` appends them without a full rewrite. `AtomicTable` replaces a small table
atomically. In every case, new rows are fully written before they replace existing ones, so a crash causes no data loss.
Each table must have a single writer.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task writes one file per output partition it has rows for. Above this threshold, rebalancing is worth the shuffle.
MAX_FILES_PER_TASK = 8


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors share. Only a local session may leave ``spark.checkpoint.dir`` unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="millrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    # A path without a scheme uses the cluster's default file system. Only the SparkContext has its qualified URI.
    return shared_dir.rstrip("/") if ":/" in shared_dir else sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Return a unique path under the checkpoint directory for a job run with no explicit output directory."""
    return f"{ensure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> SparkSession:
    """Clone a session with config overrides, so that a job never modifies a shared session."""
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    session = spark.newSession()
    for key, value in {**inherited, **settings}.items():
        session.conf.set(key, value)
    return session


def read_if_exists(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition: str | None = None,
    values: Collection = (),
) -> DataFrame:
    """Read a Parquet table, returning an empty DataFrame if the path does not exist.

    With ``partition``, only the directories for ``values`` (dates or integers) are listed, whereas a filter would
    still list every partition. Spark logs a harmless metadata warning for the glob pattern.
    """
    reader = spark.read.schema(schema)
    if partition is not None:
        reader = reader.option("basePath", path)
        path = f"{path}/{partition}={{{','.join(map(str, values))}}}"
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins and unions with it.
        return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Overwrite ``path`` with the rows and read them back to avoid recomputation."""
    rows.write.partitionBy(*partitions).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame without a Python worker. Missing fields are null and extra fields are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


class AtomicTable:
    """A small table whose readers always see a consistent snapshot, even during a write or after a failed one.

    Each version is a single file that overwrites the oldest of three slot directories. Readers use the highest
    available version, and a write never modifies the two latest versions.
    """

    SLOTS = 3
    READ_ATTEMPTS = 5

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.stored_schema = f"{schema}, version bigint, place int"
        self.version: int | None = None
        self.written: list[dict] | None = None

    def read(self) -> list[dict]:
        """Return the rows in insertion order, or an empty list if the table has never been written."""
        if self.written is not None:
            return self.written
        for attempts_left in reversed(range(self.READ_ATTEMPTS)):
            try:
                rows = read_if_exists(
                    self.spark, self.path, self.stored_schema
                ).collect()
                break
            except (Py4JJavaError, PySparkException):
                # The oldest slot may have been overwritten between listing and reading its files.
                if not attempts_left:
                    raise
        self.version = max((row.version for row in rows), default=-1)
        latest_rows = sorted(
            (row.place, row)
            for row in rows
            if row.version == self.version and row.place is not None
        )
        columns = StructType.fromDDL(self.schema).names
        return [dict(zip(columns, row)) for _, row in latest_rows]

    def replace(self, rows: Sequence[Mapping]) -> None:
        """Atomically replace the table's contents with ``rows``."""
        if self.version is None:
            self.read()
        version = self.version + 1
        columns = StructType.fromDDL(self.schema).names
        rows = [{column: row.get(column) for column in columns} for row in rows]
        # An empty table is stored as a sentinel row with a null row index (``place``).
        versioned_rows = [
            row | {"version": version, "place": index} for index, row in enumerate(rows)
        ]
        df = create_local_dataframe(
            self.spark, versioned_rows or [{"version": version}], self.stored_schema
        )
        df.coalesce(1).write.parquet(
            f"{self.path}/slot={version % self.SLOTS}", mode="overwrite"
        )
        self.version, self.written = version, rows


def upsert(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition: str,
    prefer: Sequence[Column] = (),
    touched: Collection | None = None,
    reset: bool = False,
) -> None:
    """Upsert rows into a table with one row per key. A key's ``partition`` value must never change.

    Args:
        prefer: Sort order for deduplicating existing and new rows. The first row per key is kept; new rows win ties.
        touched: Partition values the updates may affect. If omitted, the updates are staged to determine them.
        reset: Overwrite the entire table with the updates. Requires ``touched``.
    """
    spark = updates.sparkSession
    _finish_replacement(spark, path, partition)
    if touched is None:
        if reset:
            raise ValueError(
                "A reset would overwrite the staged updates, so it needs the touched partitions."
            )
        # Table readers skip directories that start with an underscore.
        updates.write.parquet(f"{path}/_staging/rows", mode="overwrite")
        updates = spark.read.schema(updates.schema).parquet(f"{path}/_staging/rows")
        touched = [row[0] for row in updates.select(partition).distinct().collect()]

    existing = (
        updates.limit(0)
        if reset
        else read_if_exists(spark, path, updates.schema, partition, touched)
    )
    # An update outside the touched partitions would overwrite its partition's existing rows.
    partition_error = F.raise_error("An update lies outside the touched partitions.")
    dedup_window = Window.partitionBy(*keys).orderBy(*prefer, "is_stored")
    merged = (
        updates.withColumn(
            "is_stored",
            F.when(F.col(partition).isin(*touched), False).otherwise(partition_error),
        )
        .unionByName(existing.withColumn("is_stored", F.lit(True)))
        .withColumn("preference", F.row_number().over(dedup_window))
        .where(F.col("preference") == 1)
        .select(updates.columns)
    )
    if len(touched) > MAX_FILES_PER_TASK:
        merged = merged.hint("rebalance", partition)
    if reset:
        merged.write.partitionBy(partition).option(
            "partitionOverwriteMode", "static"
        ).parquet(path, mode="overwrite")
    else:
        _replace_partitions(merged, existing, path, partition)


def merge_increments(
    increments: DataFrame,
    path: str,
    keys: Sequence[str],
    partition: str,
    batch_id: int,
    touched: Collection | None = None,
    finalize: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> None:
    """Add a micro-batch's counts and sums to the stored totals, exactly once.

    Each rewritten partition is tagged with the batch ID, so a replay skips increments that were already applied.

    Args:
        touched: Partition values the increments may affect. If omitted, the increments are staged to determine them.
        finalize: Adds non-additive columns, such as ranks, derived from a partition's totals.
    """
    spark = increments.sparkSession
    _finish_replacement(spark, path, partition)
    batch_tag = F.lit(batch_id).cast("bigint")
    measures = [
        field for field in increments.schema if field.name not in (*keys, partition)
    ]
    if touched is None:
        increments = materialize(increments, f"{path}/_staging/rows")
        touched = [row[0] for row in increments.select(partition).distinct().collect()]
    increments = increments.withColumn("batch_id", batch_tag)

    existing = read_if_exists(spark, path, increments.schema, partition, touched)
    applied = [
        row[0]
        for row in existing.where(F.col("batch_id") == batch_tag)
        .select(partition)
        .distinct()
        .collect()
    ]
    totals = (
        increments.where(~F.col(partition).isin(applied))
        .unionByName(existing)
        .groupBy(partition, *keys)
        .agg(
            *[
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in measures
            ]
        )
        .withColumn("batch_id", batch_tag)
        .transform(finalize)
    )
    if len(touched) > MAX_FILES_PER_TASK:
        totals = totals.hint("rebalance", partition)
    _replace_partitions(totals, existing, path, partition)


def _replace_partitions(
    rows: DataFrame, existing: DataFrame, path: str, partition: str
) -> None:
    """Overwrite the ``existing`` partitions with ``rows``.

    Spark deletes an old partition before moving the new one into place. If existing rows could be lost, the new rows
    are staged first, so that the next merge can recover from an interrupted overwrite.
    """
    if not existing.inputFiles():
        rows.write.partitionBy(partition).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(path, mode="overwrite")
        return
    spark = rows.sparkSession
    rows.write.parquet(f"{path}/_replacement/rows", mode="overwrite")
    status = spark.range(1, numPartitions=1).select(F.lit(True).alias("is_pending"))
    status.write.parquet(f"{path}/_replacement/status", mode="overwrite")
    _finish_replacement(spark, path, partition)


def _finish_replacement(spark: SparkSession, path: str, partition: str) -> None:
    """Commit the rows staged by `_replace_partitions` if a replacement is pending."""
    if (
        read_if_exists(spark, f"{path}/_replacement/status", "is_pending boolean")
        .where(F.col("is_pending"))
        .isEmpty()
    ):
        return
    rows = spark.read.parquet(f"{path}/_replacement/rows")
    rows.write.partitionBy(partition).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")
    status = spark.range(1, numPartitions=1).select(F.lit(False).alias("is_pending"))
    status.write.parquet(f"{path}/_replacement/status", mode="overwrite")


class RunTable:
    """A merge-on-read table with one row per key, where write cost depends on load size, not key distribution.

    Each load is written to its own directory, called a run. Reads deduplicate by key, keeping the first row in
    ``prefer`` order. All runs use the same bucketing, so this needs no shuffle. To limit the number of runs, a load
    also compacts any run that is no larger than all later runs combined, along with those later runs. Each row is
    therefore rewritten only a logarithmic number of times.

    A load is committed once it appears in the ``current`` manifest. Superseded run directories are retained for one
    more load to protect active readers, then reused by later loads.
    """

    LIST = """
        load bigint, buckets int, runs array<int>, sizes array<bigint>, superseded array<int>, spare array<int>
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        prefer: Sequence[Column],
    ):
        if not re.match(r"/|\w+:", path):
            raise ValueError(
                "The catalog would look for a relative path in its warehouse, so give an absolute one."
            )
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.best_first = Window.partitionBy(*keys).orderBy(*prefer)
        self.list = AtomicTable(spark, f"{path}/current", self.LIST)
        empty = {
            "load": -1,
            "buckets": int(spark.conf.get("spark.sql.shuffle.partitions")),
        }
        self.current = next(
            iter(self.list.read()),
            empty | dict.fromkeys(["runs", "sizes", "superseded", "spare"], []),
        )

    def read(self) -> DataFrame:
        """Return the highest-priority row for each key."""
        rows = self._scan(self.current["runs"])
        return self._preferred(rows) if len(self.current["runs"]) > 1 else rows

    def merge(self, rows: DataFrame, load: int | None = None) -> None:
        """Merge rows as a new run. Pass an increasing ``load`` number, such as a batch ID, for idempotent retries."""
        last_load, buckets, runs, sizes, superseded, spare = self.current.values()
        load = last_load + 1 if load is None else load
        if load <= last_load:
            return
        compactable = [
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        ]
        compact_from = min(compactable, default=len(runs))
        run_id = spare[0] if spare else len(runs) + len(superseded)

        merged = self._preferred(self._scan(runs[compact_from:]).unionByName(rows))
        if buckets != int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            merged = merged.repartition(buckets, *self.keys)
        writer = merged.write.bucketBy(buckets, *self.keys).option(
            "path", f"{self.path}/runs/{run_id}"
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", mode="overwrite")
            size = self.spark.table(name).count()

        manifest = {
            "load": load,
            "runs": [*runs[:compact_from], run_id],
            "sizes": [*sizes[:compact_from], size],
        }
        manifest = (
            self.current
            | manifest
            | {"superseded": runs[compact_from:], "spare": [*spare[1:], *superseded]}
        )
        self.list.replace([manifest])
        self.current = manifest

    def _scan(self, runs: Sequence[int]) -> DataFrame:
        """Read the given runs as a single bucketed table.

        This avoids a union of bucketed scans, which Spark 4.1 treats as co-partitioned without aligning the buckets.
        """
        if not runs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        with self._table_name() as name:
            self.spark.sql(
                f"""
                CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet
                CLUSTERED BY ({", ".join(self.keys)}) INTO {self.current["buckets"]} BUCKETS LOCATION :folder
                """,
                {"folder": f"{self.path}/runs/{{{','.join(map(str, runs))}}}"},
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its data files in place.

        Spark keeps bucketing metadata only in the catalog, so runs must be registered there briefly.
        """
        name = f"millrace_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _preferred(self, rows: DataFrame) -> DataFrame:
        ranked = rows.withColumn("preference", F.row_number().over(self.best_first))
        return ranked.where(F.col("preference") == 1).drop("preference")
