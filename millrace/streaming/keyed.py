"""Stateful streaming jobs that preprocess each whole micro-batch before updating Spark's state store.

Streaming queries restrict ranking, row numbering and joins before a stateful operator. ``foreachBatch`` allows them but
is stateless, so each job runs two concurrent queries. The first pre-aggregates each log batch, which also mitigates
hot-key skew, and writes the result to a file queue (the inbox). The second streams that queue through the state store,
where each batch accesses only its own keys.
"""

from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.sources.tables import is_local, read_if_exists, clone_session
from millrace.streaming.logs import LogSource, consume_log

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}
# How often an idle query polls the queue for new files.
POLLING_DELAY_CONF = {"spark.sql.streaming.pollingDelay": "50ms"}
# Spark rejects chained stateful operators because the second could drop late rows. Without a watermark it drops none.
CHAINED_STATEFUL_OPS_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": False
}


class BatchFileQueue:
    """File-backed queue that publishes each batch atomically and exactly once. Only the last two are retained.

    A batch is staged and then moved into the older of two slots, so a consumer only ever lists two directories.
    The consumer must process a batch before its slot is overwritten two batches later.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.last_load, self.slot = max((self._load_in(slot), slot) for slot in (0, 1))

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Enqueue a batch unless it or a later one was already enqueued. Empty batches are not recorded."""
        if batch_id <= self.last_load:
            return
        slot = 1 - self.slot
        df = df.withColumns(
            {"load": F.lit(batch_id).cast("bigint"), "slot": F.lit(slot)}
        )
        df.write.partitionBy("slot").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path, mode="overwrite")
        if self._load_in(slot) == batch_id:
            self.last_load, self.slot = batch_id, slot

    def latest(self) -> DataFrame:
        """Read the most recent batch."""
        return read_if_exists(self.spark, f"{self.path}/slot={self.slot}", self.schema)

    def stream(self, session: SparkSession) -> DataFrame:
        """Read the queue as a streaming DataFrame."""
        return session.readStream.schema(self.schema).parquet(f"{self.path}/slot=*")

    def _load_in(self, slot: int) -> int:
        rows = read_if_exists(
            self.spark, f"{self.path}/slot={slot}", "load bigint"
        ).take(1)
        return rows[0].load if rows else -1


def process_available_input(query: StreamingQuery) -> None:
    """Block until the query has processed all available input. Raise if it has failed or was stopped."""
    query.processAllAvailable()
    if not query.isActive:
        raise RuntimeError("The query that reads the inbox was stopped.")


class KeyedJob(NamedTuple):
    """Handle to a job's two running streaming queries."""

    log_query: StreamingQuery
    keyed_query: StreamingQuery
    inbox: BatchFileQueue

    def wait(self) -> None:
        """Block until the input is exhausted, or the job is stopped or fails."""
        try:
            self.log_query.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop both queries. They resume from their checkpoints on restart."""
        self.log_query.stop()
        self.keyed_query.stop()


def start_keyed_job(
    spark: SparkSession,
    log: LogSource,
    job_dir: str,
    reduce: Callable[[DataFrame, int], DataFrame],
    schema: str,
    apply_state: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame, int], None],
    interval: str | None,
    batch_records: int,
    output_mode: str = "append",
) -> KeyedJob:
    """Start the log query and the stateful query, storing their checkpoints and queue in ``job_dir``.

    Args:
        reduce: Takes a log batch and its id, and returns rows matching ``schema``.
        apply_state: Applies the stateful operators to the stream of those rows.
        publish: Receives each output batch and the stateful query's batch id, and must consume every row.
            The log query blocks until it returns.
    """
    inbox = BatchFileQueue(spark, f"{job_dir}/inbox", schema)
    session = clone_session(
        spark, ROCKSDB_STATE_STORE_CONF | POLLING_DELAY_CONF | CHAINED_STATEFUL_OPS_CONF
    )
    if is_local(spark):
        # Every batch commits every state partition, and local mode gains nothing from more partitions than cores.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        session.conf.set(
            "spark.sql.shuffle.partitions",
            min(num_partitions, spark.sparkContext.defaultParallelism),
        )
    writer = (
        apply_state(inbox.stream(session))
        .writeStream.outputMode(output_mode)
        .foreachBatch(publish)
    )
    keyed_query = writer.start(checkpointLocation=f"{job_dir}/keyed")

    def enqueue_and_wait(batch: DataFrame, batch_id: int) -> None:
        if batch_id > inbox.last_load:
            inbox.put(reduce(batch, batch_id), batch_id)
        process_available_input(keyed_query)

    with ExitStack() as on_failure:
        on_failure.callback(keyed_query.stop)
        # Drain batches left by a previous run before their slots are reused.
        process_available_input(keyed_query)
        log_query = consume_log(
            spark, log, f"{job_dir}/log", enqueue_and_wait, interval, batch_records
        )
        on_failure.pop_all()
    return KeyedJob(log_query, keyed_query, inbox)


def read_state(
    spark: SparkSession, job_dir: str, variable: str, batch_id: int | None = None
) -> DataFrame:
    """Read a state variable's keys and values from the last stateful operator, as of ``batch_id`` (default: latest)."""
    reader = spark.read.format("statestore").option("stateVarName", variable)
    reader = reader if batch_id is None else reader.option("batchId", batch_id)
    state = reader.load(f"{job_dir}/keyed")
    # For map state, return the map keys rather than the grouping key.
    prefix = "user_map_" if "user_map_key" in state.columns else ""
    return state.select(f"{prefix}key.*", f"{prefix}value.*")
