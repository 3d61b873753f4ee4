"""Running aggregates over large or skewed groups.

A plain window sends a whole group to one task, and a log partition or a hot key can be a third of a table. Instead,
each group is split into consecutive blocks. A window over the per-block totals computes each block's initial value,
which is added to the block as a seed row, and then all blocks are scanned in parallel.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sources.tables import materialize

OFFSETS_PER_BLOCK = 2**14
# Bin size and broadcast threshold for the as-of range join.
POSITIONS_PER_CELL = 2**10
MAX_BROADCAST_STEPS = 500_000


def with_running_aggregates(
    df: DataFrame,
    values: Mapping[str, Column],
    agg_func: Callable[[str], Column],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    exclusive: bool = False,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each entry in ``values`` with the running aggregate of that expression within its group.

    ``df`` is read twice, so checkpoint or materialize it if it is expensive to compute.

    Args:
        agg_func: ``F.sum``, ``F.max`` or ``F.min``.
        block: A non-null block id, non-decreasing in ``order``. Rows in the same group and block go to the same task.
        exclusive: Exclude the current row, so a group's first row gets null unless ``start`` supplies a value.
        start: Initial values from earlier data: ``keys`` and one column per name in ``values``.
    """
    df = df.withColumns({**values, "_block": block, "_is_row": F.lit(True)})
    block_totals = df.groupBy(*keys, "_block").agg(
        *[agg_func(name).alias(name) for name in values]
    )
    if start is not None:
        block_totals = block_totals.unionByName(start, allowMissingColumns=True)

    group_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_block"))
    preceding_blocks_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        block_totals.withColumns(
            {name: agg_func(name).over(preceding_blocks_window) for name in values}
        )
        .dropna(how="all", subset=list(values))
        .withColumn("_is_row", F.lit(False))
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy("_is_row", *order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow
    )
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter(F.col("_is_row"))
        .drop("_block", "_is_row")
    )


def with_as_of_aggregate(
    df: DataFrame,
    steps: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    *,
    keys: Sequence[str],
    position: str,
    staging_dir: str,
) -> DataFrame:
    """Add the aggregate of the column ``name`` over the group's ``steps`` at or before each row's integer ``position``.

    When a running value changes at few positions, only those change points need sorting. ``df`` gets the value through
    a binned range join, and is not shuffled unless there are too many steps to broadcast. Keys and positions must not
    be null.
    """
    bin_start = F.col(position) - F.pmod(position, F.lit(POSITIONS_PER_CELL))
    points = steps.unionByName(
        df.select(*keys, bin_start.alias(position)), allowMissingColumns=True
    )
    points = materialize(
        points.groupBy(*keys, position).agg(agg_func(name).alias(name)), staging_dir
    )
    block = F.floor(bin_start / (POSITIONS_PER_CELL * 2**10))
    next_position = F.lead(position).over(
        Window.partitionBy(*keys, bin_start).orderBy(position)
    )
    ranges = with_running_aggregates(
        points, {name: F.col(name)}, agg_func, keys=keys, order=[position], block=block
    ).select(
        *keys,
        name,
        bin_start.alias("_cell"),
        F.col(position).alias("_since"),
        F.coalesce(next_position, bin_start + POSITIONS_PER_CELL).alias("_until"),
    )
    return (
        df.withColumn("_cell", bin_start)
        .join(
            ranges.hint(
                "broadcast" if points.count() <= MAX_BROADCAST_STEPS else "merge"
            ),
            [*keys, "_cell"],
        )
        .filter(
            (F.col(position) >= F.col("_since")) & (F.col(position) < F.col("_until"))
        )
        .select(*df.columns, name)
    )


def advance_clocks(
    records: DataFrame, time_cols: Mapping[str, str], state_dir: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Add event-time clocks to each record of a micro-batch: the maximum times at lower offsets of its partition.

    ``time_cols`` maps each clock name to the time column it tracks.

    These clocks make late-record detection independent of batch boundaries. Spark's built-in watermark cannot do
    that: it is global, advances once per batch and drops rows silently. Keyed state could, but would process a
    partition's whole batch in one task.

    Returns the records with their clocks, and each partition's end-of-batch clocks as saved for the next batch.
    """
    spark = records.sparkSession
    clocks = {name: F.col(time_col) for name, time_col in time_cols.items()}
    event_times = records.withColumns(clocks).select("partition_id", *clocks)
    previous = read_saved_clocks(spark, event_times.schema, state_dir, batch_id - 1)
    latest = (
        event_times.unionByName(previous)
        .groupBy("partition_id")
        .agg(*[F.max(name).alias(name) for name in clocks])
    )
    latest.write.parquet(f"{state_dir}/slot={batch_id % 2}", mode="overwrite")

    records_with_clocks = with_running_aggregates(
        records,
        clocks,
        F.max,
        keys=["partition_id"],
        order=["record_offset"],
        block=F.floor(F.col("record_offset") / OFFSETS_PER_BLOCK),
        exclusive=True,
        start=previous,
    )
    return records_with_clocks, read_saved_clocks(
        spark, event_times.schema, state_dir, batch_id
    )


def read_saved_clocks(
    spark: SparkSession, schema: StructType | str, state_dir: str, batch_id: int
) -> DataFrame:
    """Read the partition clocks that `advance_clocks` saved for one of its last two batches. Empty for batch -1."""
    if batch_id < 0:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(f"{state_dir}/slot={batch_id % 2}")
