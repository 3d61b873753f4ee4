"""Weighted source mixing with proportionate-fair (Pfair) scheduling, using only built-in Spark functions.

Each source is shuffled and split into equal-sized blocks. The mixture is a sequence of slots holding one block each.
Block ``i`` of a source with weight ``w`` is released at slot ``floor(i / w)`` and is due before ``ceil((i + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. This keeps every source less than one block
from its target share after any number of slots.

Weights are not rounded, so the schedule may not be periodic. The full schedule is computed in parallel on one narrow
row per block. Documents are then split at block boundaries, and each piece is joined to its slot.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.running import with_running_aggregates
from millrace.sources.tables import ensure_checkpoint_dir

MAX_BROADCAST_ROWS = 100_000
BLOCKS_PER_PAGE = 64
# A group of 2 ** TASK_BITS blocks is scheduled within one task.
TASK_BITS = 12


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position and selection flag in a mixture that downweights large sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(
        docs.select("doc_id", "source", F.length("text").alias("n_chars")),
        size=F.col("n_chars"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size: Column | None = None,
    block_size: int = 2**14,
    max_epochs: int = 1,
    seed: int = 0,
    cut_documents: bool = True,
) -> DataFrame:
    """Interleave documents by ``source``. The mixture is the ``selected`` rows ordered by ``slot`` and ``start``.

    Documents are split at block boundaries into one row per piece, so each source stays less than one block from its
    target share after any number of slots. The mixture ends when the first source is exhausted, since the weights
    cannot be met beyond that point. A source whose share up to then covers all of its data is selected in full, even
    if its final partial block has a later slot.

    These columns are added or replaced: ``weight`` (source weight), ``epoch``, ``start`` (offset within the source),
    ``piece_start`` (offset within the document), ``piece_size``, ``block``, ``release``, ``deadline``, ``slot`` and
    ``selected``. An unscheduled document is returned as a single piece with a null slot.

    A null source is treated as its own source. Null or empty texts have size one, and long texts can span many blocks.
    Duplicate rows get distinct positions, and empty input returns no rows. Documents are ordered by a hash of their id
    and size, with ties broken by a hash of all columns.

    Args:
        weights: Relative source weights. Sources without a positive weight are not scheduled. Defaults to each source's
            size, capped at the geometric mean of that size and the mean source size, so sources at or below the mean
            are not downsampled.
        size: Document size that the weights apply to, such as a token count or ``lit(1)``. Defaults to ``text`` length.
        max_epochs: Maximum number of passes over a source. Selected repeats are returned as additional rows.
        cut_documents: If false, each document is assigned unsplit to the block it starts in. Its source can then exceed
            its share by up to that document's size on top of the usual bound.
    """
    if block_size < 1 or max_epochs < 1:
        raise ValueError("The block size and the number of epochs must be positive.")
    ensure_checkpoint_dir(docs.sparkSession)
    sized_docs = docs.select(
        F.struct("*").alias("document"),
        # Wrap the source in a struct to make it a null-safe join key.
        F.struct("source").alias("origin"),
        F.col("doc_id"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("tie_break"),
        F.greatest(F.length("text") if size is None else size, F.lit(1))
        .cast("long")
        .alias("size"),
    )

    source_totals = (
        sized_docs.groupBy("origin").agg(F.sum("size").alias("total")).checkpoint()
    )
    if weights is None:
        mean_total = source_totals.agg(F.avg("total")).first()[0] or 0.0
        target_weight = F.least("total", F.sqrt(F.col("total") * mean_total))
    else:
        cases = [
            F.when(F.col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        target_weight = F.coalesce(*cases, F.lit(0.0))
    source_key = F.xxhash64("origin")
    sources = (
        source_totals.select(
            source_key.alias("lane"), target_weight.alias("target"), "total"
        )
        .filter(F.col("target") > 0)
        .withColumn("blocks", F.ceil(F.col("total") * max_epochs / block_size))
        .checkpoint()
    )
    source_stats = sources.agg(F.count("*"), F.sum("blocks"), F.sum("target")).fillna(0)
    source_count, block_count, total_weight = source_stats.first()

    def blocks_to_slots(blocks: Column) -> Column:
        # Round so that floating-point error cannot cause an off-by-one in a later floor or ceil.
        return F.round(blocks * total_weight / F.col("target"), 6)

    block, page = F.col("block"), F.col("page")
    slot_bounds = {
        "release": F.floor(blocks_to_slots(block)),
        "deadline": F.ceil(blocks_to_slots(block + 1)),
    }
    # Append a sentinel block to each source. The mixture ends at the first slot assigned to a sentinel, or earlier if
    # a source with a partial final block lags its share by a full block.
    last_on_page = F.least((page + 1) * BLOCKS_PER_PAGE - 1, "blocks")
    schedule = schedule_blocks(
        sources.withColumn(
            "page",
            F.explode(F.sequence(F.lit(0), F.floor(F.col("blocks") / BLOCKS_PER_PAGE))),
        )
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "lane", "page")
        .withColumn(
            "block", F.explode(F.sequence(page * BLOCKS_PER_PAGE, last_on_page))
        )
        .withColumns(slot_bounds)
    )
    lag_cutoff = (
        F.ceil(blocks_to_slots(F.col("total") * max_epochs / block_size + 1)) - 1
    )
    mixture_end = (
        schedule.filter(block == F.col("blocks"))
        .agg(F.min(F.least("slot", lag_cutoff)))
        .first()[0]
        or 0
    )
    # A source's slots increase with block index. Packed into arrays, they can be broadcast even for a large corpus.
    pages = schedule.groupBy("lane", "page").agg(
        F.sort_array(F.collect_list("slot")).alias("slots")
    )

    if source_count <= MAX_BROADCAST_ROWS:
        sources = F.broadcast(sources)
    if source_count + block_count // BLOCKS_PER_PAGE <= MAX_BROADCAST_ROWS:
        pages = F.broadcast(pages)
    hashed_docs = sized_docs.withColumns(
        {"lane": source_key, "draw": F.xxhash64(F.lit(seed), "doc_id", "size")}
    )
    # Split each source into 4,096 buckets by the leading hash bits to compute the running sum in parallel.
    source_window = {
        "keys": ["lane"],
        "order": ["draw", "doc_id", "tie_break"],
        "block": F.shiftright("draw", 52),
    }
    docs_with_offsets = with_running_aggregates(
        hashed_docs, {"end": F.col("size")}, F.sum, **source_window
    )

    doc_start = F.col("opening")
    doc_end = F.col("opening") + F.col("size")
    last_block = F.floor((doc_end - 1 if cut_documents else doc_start) / block_size)
    piece_end = F.least(doc_end, (block + 1) * block_size) if cut_documents else doc_end
    epoch_within_quota = (
        F.floor(blocks_to_slots((F.col("epoch") + 1) * F.col("total") / block_size))
        <= mixture_end
    )
    scheduled = (
        docs_with_offsets.join(sources, "lane", "left")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "opening", F.col("epoch") * F.col("total") + F.col("end") - F.col("size")
        )
        .withColumn(
            "block",
            F.explode_outer(F.sequence(F.floor(doc_start / block_size), last_block)),
        )
        .withColumn("start", F.greatest(doc_start, block * block_size))
        .withColumn("piece_start", F.coalesce(F.col("start") - doc_start, F.lit(0)))
        .withColumn("piece_size", F.coalesce(piece_end - F.col("start"), "size"))
        .withColumn("page", F.floor(block / BLOCKS_PER_PAGE))
        .join(pages, ["lane", "page"], "left")
        .withColumns({"weight": F.col("target") / total_weight, **slot_bounds})
        .withColumn("slot", F.get("slots", (block % BLOCKS_PER_PAGE).cast("int")))
        .withColumn(
            "selected",
            F.col("slot").isNotNull()
            & ((F.col("slot") < mixture_end) | epoch_within_quota),
        )
        .filter((F.col("epoch") == 0) | F.col("selected"))
    )
    added_cols = [
        "weight",
        "epoch",
        "start",
        "piece_start",
        "piece_size",
        "block",
        *slot_bounds,
        "slot",
        "selected",
    ]
    passthrough_cols = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return scheduled.select(*passthrough_cols, *added_cols)


def schedule_blocks(blocks: DataFrame) -> DataFrame:
    """Assign each block a ``slot`` using earliest-deadline-first (EDF) scheduling.

    Expects ``lane`` (source key), ``target`` (source weight), ``release`` and ``deadline`` columns. Ties are broken by
    descending weight.

    Rather than assigning slots sequentially, this ranks the blocks by priority and repeatedly bisects them. A group's
    high-priority half takes each of the group's slots at which it has a pending block, and the low-priority half gets
    the rest. Each bisection therefore determines one bit of the rank assigned to a slot.
    """
    priority_order = ["deadline", "heaviest_first", "lane"]
    ranked = with_running_aggregates(
        blocks.withColumn("heaviest_first", -F.col("target")),
        {"rank": F.lit(1)},
        F.sum,
        keys=[],
        order=priority_order,
        block=F.shiftright("deadline", TASK_BITS),
    )
    ranked = ranked.withColumn("rank", F.col("rank") - 1).checkpoint()

    # The set of occupied slots is independent of priority, so find it by scheduling the blocks in release order.
    releases = ranked.select(
        F.col("release").alias("time"), "rank", F.lit(False).alias("is_slot")
    )
    time = F.col("time")
    rank = F.col("rank")
    is_slot = F.col("is_slot")
    position = F.col("place")
    bucket = F.shiftright(time, TASK_BITS)
    queue = with_running_aggregates(
        releases,
        {"place": F.lit(1)},
        F.sum,
        keys=[],
        order=["time", "rank"],
        block=bucket,
    )
    queue = with_running_aggregates(
        queue, {"shift": time - position}, F.max, keys=[], order=["place"], block=bucket
    )
    slots = queue.select(
        (position + F.col("shift")).alias("time"),
        F.lit(0).alias("rank"),
        F.lit(True).alias("is_slot"),
    )

    events = releases.unionByName(slots)
    event_order = ["time", "is_slot"]
    for bit in reversed(range(max(ranked.count() - 1, 0).bit_length())):
        # The balance is the running count of high-priority releases minus the running count of slots.
        delta = F.when(is_slot, -1).otherwise(1 - F.getbit(rank, F.lit(bit)))
        events = events.withColumn("group", F.shiftright(rank, bit + 1))
        if bit >= TASK_BITS:
            group_window = {"keys": ["group"], "order": event_order, "block": bucket}
            events = with_running_aggregates(
                events.checkpoint(), {"balance": delta}, F.sum, **group_window
            )
            events = with_running_aggregates(
                events,
                {"lowest": F.col("balance")},
                F.min,
                exclusive=True,
                **group_window,
            )
        else:
            if "task" not in events.columns:
                # Each group now fits in a single task, so the remaining bisections share one shuffle.
                events = (
                    events.withColumn("task", F.col("group"))
                    .checkpoint()
                    .repartition("task")
                )
            window = Window.partitionBy("task", "group").orderBy(*event_order)
            running_window, preceding_window = (
                window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
            )
            events = events.withColumn("balance", F.sum(delta).over(running_window))
            events = events.withColumn(
                "lowest", F.min("balance").over(preceding_window)
            )
        # A slot has no pending high-priority block if and only if it takes the balance to a new minimum.
        is_surplus = is_slot & (F.col("balance") < F.least("lowest", F.lit(0)))
        events = events.withColumn(
            "rank", rank + F.when(is_surplus, 1 << bit).otherwise(0)
        ).drop("balance", "lowest")

    slots_by_rank = events.filter(is_slot).select("rank", time.alias("slot"))
    return (
        ranked.join(slots_by_rank, "rank").select(*blocks.columns, "slot").checkpoint()
    )
