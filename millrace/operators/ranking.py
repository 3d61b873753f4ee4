"""Top-k bandit arm selection per request, without a cross join of requests and arms.

Each task scores a batch of requests against the arms as one matrix and emits only the top k arms per request.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

# At about 2 KB per LinUCB model, this limits the broadcast to about 20 MB.
MAX_BROADCAST_ARMS = 10_000
REQUESTS_PER_BLOCK = 100_000
CELLS_PER_MATRIX = 2**16

Arrays = dict[str, np.ndarray]


def select_top_k_arms(
    requests: DataFrame,
    arms: DataFrame,
    score: Callable[[Arrays, Arrays], Arrays],
    outputs: Sequence[str],
    k: int,
    max_broadcast_arms: int = MAX_BROADCAST_ARMS,
) -> DataFrame:
    """Return each request's non-array columns with the ``rnk``, ``product_id`` and ``outputs`` of its top ``k`` arms.

    Arms are broadcast if there are at most ``max_broadcast_arms``. Otherwise requests are hashed into blocks and arms
    into shards, every block is scored against every shard, and the per-shard top-k results are merged. Both strategies
    return the same result.

    Args:
        requests: One row per request, identified by its first column.
        arms: One row per integer ``product_id``, with the arm's parameters.
        score: Takes the columns of a request batch and an arm shard, with array columns as matrices. Returns matrices
            of shape (requests, arms): one per output, plus the ``priority`` to rank by. Ties go to the lower id.
    """
    passthrough_fields = [
        field for field in requests.schema if not isinstance(field.dataType, ArrayType)
    ]
    schema = (
        StructType(passthrough_fields[:])
        .add("rnk", "integer")
        .add("product_id", "long")
    )
    for name in ["priority", *outputs]:
        schema.add(name, "double")
    arrow_schema = to_arrow_schema(schema)

    def rank_arms(
        batches: Iterable[pa.RecordBatch], shard: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        if shard.num_rows == 0:
            return
        arm_params = as_arrays(
            shard.sort_by("product_id").combine_chunks().to_batches()[0]
        )
        shard_k = min(k, shard.num_rows)
        chunk_size = math.ceil(CELLS_PER_MATRIX / shard.num_rows)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                scores = score(as_arrays(chunk), arm_params)
                row_indices = np.repeat(np.arange(chunk.num_rows), shard_k)
                arm_indices = _top_k_indices(scores["priority"], shard_k).ravel()
                columns = [
                    chunk[field.name].take(row_indices) for field in passthrough_fields
                ]
                columns += [
                    np.tile(np.arange(1, shard_k + 1), chunk.num_rows),
                    arm_params["product_id"][arm_indices],
                ]
                columns += [
                    scores[name][row_indices, arm_indices]
                    for name in ["priority", *outputs]
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    collected_arms = arms.limit(max_broadcast_arms + 1).toArrow()
    if collected_arms.num_rows <= max_broadcast_arms:
        broadcast_arms = requests.sparkSession.sparkContext.broadcast(collected_arms)
        return requests.mapInArrow(
            lambda batches: rank_arms(batches, broadcast_arms.value), schema
        ).drop("priority")

    request_id_col = requests.columns[0]
    num_shards = math.ceil(arms.count() / max_broadcast_arms)
    num_blocks = requests.count() // REQUESTS_PER_BLOCK + 1
    request_blocks = requests.select(
        "*",
        F.pmod(F.hash(request_id_col), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias("shard"),
    )
    arm_shards = arms.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block"),
        F.pmod(F.hash("product_id"), num_shards).alias("shard"),
    )
    rank_window = Window.partitionBy(request_id_col).orderBy(
        F.isnan("priority"), F.desc("priority"), "product_id"
    )
    return (
        request_blocks.groupBy("block", "shard")
        .cogroup(arm_shards.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: pa.Table.from_batches(
                rank_arms(block.to_batches(), shard), arrow_schema
            ),
            schema,
        )
        .withColumn("rnk", F.row_number().over(rank_window))
        .where(F.col("rnk") <= k)
        .drop("priority")
    )


def as_arrays(batch: pa.RecordBatch) -> Arrays:
    """Convert a batch to NumPy arrays keyed by column name. Array columns become matrices."""
    arrays = {}
    for name, column in zip(batch.schema.names, batch.columns):
        if pa.types.is_list(column.type):
            arrays[name] = column.flatten().to_numpy().reshape(len(column), -1)
        else:
            arrays[name] = column.to_numpy(zero_copy_only=False)
    return arrays


def _top_k_indices(priority: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` values, highest first. Ties go to the lower index; NaN sorts last."""
    remaining = np.fmax(priority, np.finfo(float).min)
    top_indices = np.empty((len(priority), k), dtype=np.intp)
    for rank in range(k):
        top_indices[:, rank] = remaining.argmax(axis=1)
        remaining[np.arange(len(priority)), top_indices[:, rank]] = -np.inf
    return top_indices
