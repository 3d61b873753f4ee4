"""Incrementally maintain a top-N leaderboard over many keys whose values can both increase and decrease.

Each leaderboard is backed by a larger buffer of top entries (the reserve) and a threshold that no key outside the
reserve outranks. Each batch merges only its changed keys into the reserve. A full state scan is needed only when so
many entries drop below the threshold that the leaderboard cannot be filled.
"""

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.plans.leaderboards import BOARD_SIZE, DASHBOARD_COLUMNS, board_table
from millrace.sources.tables import (
    AtomicTable,
    ensure_checkpoint_dir,
    create_local_dataframe,
)

logger = logging.getLogger(__name__)

RESERVE_SIZE = 200


class RankingSpec(NamedTuple):
    """Ranking rules for a leaderboard. Entries are identified by ``key`` and ranked by ``merit``, excluding nulls."""

    board: str
    key: str
    ties: Sequence[str]
    with_merit: Callable[[DataFrame], DataFrame]

    def order(self) -> list[Column]:
        """Return the Spark sort expressions, best entry first."""
        return [F.desc("merit"), *map(F.asc, self.ties)]

    def position(self, entry: dict) -> tuple:
        """Return the Python sort key equivalent to `order`. Both compare strings by code point."""
        if entry["merit"] is None:
            return (math.inf,)
        return -entry["merit"], *[
            (entry[name] is not None, entry[name]) for name in self.ties
        ]


class LeaderboardStore:
    """A persisted leaderboard and its reserve.

    Args:
        stored: Returns every key's entry as of the end of a given batch. Called only when the reserve is exhausted.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranking: RankingSpec,
        output_dir: str,
        stored: Callable[[int], DataFrame],
    ):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.ranking = ranking
        self.output_dir = output_dir
        self.stored = stored
        self.board = board_table(spark, output_dir, ranking.board)
        self.reserve: AtomicTable | None = None

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's updated entries into the leaderboard."""
        updates_df = self.ranking.with_merit(updates_df)
        reserve, threshold = self._load(updates_df)
        if threshold["batch_id"] == batch_id:
            # The state store commits a replayed batch only if its output is consumed.
            updates_df.write.format("noop").mode("overwrite").save()
        else:
            self._advance(
                updates_df,
                reserve | self._best_changes(updates_df, reserve),
                threshold,
                batch_id,
            )

    def update_with_history(
        self,
        updates_df: DataFrame,
        build_timeline: Callable[[], tuple[DataFrame, DataFrame]],
        batch_id: int,
    ) -> None:
        """Like `update`, but also append a leaderboard snapshot for each ``tick`` of the batch to ``refreshes``.

        ``updates_df`` must be materialized. ``build_timeline`` returns two materialized DataFrames for
        `rank_entries_per_tick`: the changed keys' candidate entries from the start of the batch onward, and the ticks
        that need a snapshot.
        """
        updates_df = self.ranking.with_merit(updates_df.dropna(subset=self.ranking.key))
        reserve, threshold = self._load(updates_df)
        if threshold["batch_id"] == batch_id:
            return
        top_updates = self._best_changes(updates_df, reserve)
        timeline_df, ticks_df = build_timeline()
        timeline_df = self.ranking.with_merit(timeline_df)
        snapshot_dir = f"{self.output_dir}/refreshes/board={self.ranking.board}/batch_id={batch_id}"
        label_col, value_col = DASHBOARD_COLUMNS[self.ranking.board]

        def write_snapshots(unchanged_df: DataFrame) -> None:
            ranked_df = rank_entries_per_tick(
                timeline_df.unionByName(unchanged_df, allowMissingColumns=True),
                ticks_df,
                self.ranking.order(),
            )
            display_cols = F.col(label_col).alias("label"), F.col(value_col).cast(
                "double"
            ).alias("value")
            ranked_df.select(
                "tick", "rnk", *display_cols, "is_threshold"
            ).write.parquet(snapshot_dir, mode="overwrite")

        # Rank the threshold as a sentinel. Wherever it reaches the top N, a key outside the reserve may belong there.
        unchanged = [
            entry | {"is_threshold": False}
            for key, entry in reserve.items()
            if key not in top_updates
        ]
        write_snapshots(
            create_local_dataframe(
                self.spark, [*unchanged, threshold], self.reserve.schema
            )
        )
        if (
            threshold["merit"] is not None
            and not self.spark.read.parquet(snapshot_dir)
            .filter("is_threshold")
            .isEmpty()
        ):
            top_unchanged_df = (
                self._unchanged(updates_df, batch_id)
                .orderBy(*self.ranking.order())
                .limit(BOARD_SIZE)
            )
            write_snapshots(top_unchanged_df.withColumn("is_threshold", F.lit(False)))
        self._advance(updates_df, reserve | top_updates, threshold, batch_id)

    def _load(self, updates_df: DataFrame) -> tuple[dict, dict]:
        """Load the reserve entries by key and the threshold, whose merit is null while the reserve holds every key."""
        if self.reserve is None:
            schema = f"{updates_df.schema.toNullable().toDDL()}, is_threshold boolean, batch_id bigint"
            self.reserve = AtomicTable(
                self.spark, f"{self.output_dir}/reserves/{self.ranking.board}", schema
            )
        *entries, threshold = self.reserve.read() or [
            {"merit": None, "is_threshold": True, "batch_id": -1}
        ]
        return {entry[self.ranking.key]: entry for entry in entries}, threshold

    def _best_changes(self, updates_df: DataFrame, reserve: dict) -> dict:
        """Collect the updates for keys in the reserve, plus enough of the top remaining updates to fill it."""
        in_reserve = F.col(self.ranking.key).isin(list(reserve))
        top_rows = updates_df.orderBy(in_reserve.desc(), *self.ranking.order()).take(
            len(reserve) + RESERVE_SIZE + 1
        )
        return {row[self.ranking.key]: row.asDict() for row in top_rows}

    def _unchanged(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        logger.info(
            "The reserve of %s ran out in batch %d, so all keys are read.",
            self.ranking.board,
            batch_id,
        )
        previous_df = self.ranking.with_merit(self.stored(batch_id - 1)).select(
            updates_df.columns
        )
        return previous_df.join(updates_df, self.ranking.key, "left_anti")

    def _advance(
        self, updates_df: DataFrame, entries: dict, threshold: dict, batch_id: int
    ) -> None:
        top_entries, threshold = self._cut(entries.values(), threshold)
        if len(top_entries) < BOARD_SIZE and threshold["merit"] is not None:
            updates_df = updates_df.checkpoint()
            all_entries_df = self._unchanged(updates_df, batch_id).unionByName(
                updates_df
            )
            top_rows = all_entries_df.orderBy(*self.ranking.order()).take(
                RESERVE_SIZE + 1
            )
            top_entries, threshold = self._cut(
                [row.asDict() for row in top_rows], {"merit": None}
            )
        self.board.replace(
            [
                entry | {"rnk": rank}
                for rank, entry in enumerate(top_entries[:BOARD_SIZE], 1)
            ]
        )
        # Write the reserve last, because it marks the batch as committed.
        self.reserve.replace(
            [*top_entries, threshold | {"is_threshold": True, "batch_id": batch_id}]
        )

    def _cut(self, entries: Iterable[dict], threshold: dict) -> tuple[list[dict], dict]:
        """Return the entries above the threshold, best first, and the threshold, raised if the reserve overflows."""
        sort_key = self.ranking.position
        ranked = sorted(
            (entry for entry in entries if sort_key(entry) < sort_key(threshold)),
            key=sort_key,
        )
        return ranked[:RESERVE_SIZE], (
            ranked[RESERVE_SIZE] if len(ranked) > RESERVE_SIZE else threshold
        )


def rank_entries_per_tick(
    timeline_df: DataFrame, ticks_df: DataFrame, order: Sequence[Column]
) -> DataFrame:
    """Return the ranked top entries for each ``tick``, or one row with a null rank for a tick without entries.

    An entry is valid over ``[tick, until)``, where a null bound is unbounded. A range join of entries to ticks would
    multiply the row count. Instead, as in a segment tree, each range is split into a few aligned segments (``run``) of
    1, 2, 4, ... ticks. Each segment keeps only its top N, and each tick is ranked from the segments that contain it.
    """
    min_tick, max_tick = (
        ticks_df.agg(F.min("tick").alias("first"), F.max("tick").alias("last"))
        .fillna(0)
        .first()
    )
    widths = [2**level for level in range((max_tick - min_tick).bit_length() + 1)]
    start = F.coalesce(F.col("tick") - min_tick, F.lit(0))
    end = F.coalesce(F.col("until") - min_tick, F.lit(widths[-1]))
    # At each width, segments [low, high) lie in the range. Wider segments cover all but an unpaired one at either end.
    low = F.ceil(start / F.col("width"))
    high = F.floor(end / F.col("width"))
    top_per_segment_df = (
        timeline_df.filter(F.col("merit").isNotNull())
        .withColumn("width", F.explode(F.lit(widths)))
        .filter(low < high)
        .withColumn(
            "run",
            F.explode(
                F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
            ),
        )
        .filter(F.col("run").isNotNull())
        .withColumn(
            "rnk",
            F.row_number().over(Window.partitionBy("width", "run").orderBy(*order)),
        )
        .filter(F.col("rnk") <= BOARD_SIZE)
        .drop("tick", "until")
    )
    top_per_tick_df = (
        ticks_df.withColumn("width", F.explode(F.lit(widths)))
        .withColumn("run", F.floor((F.col("tick") - min_tick) / F.col("width")))
        .join(top_per_segment_df, ["width", "run"])
        .withColumn(
            "rnk", F.row_number().over(Window.partitionBy("tick").orderBy(*order))
        )
        .filter(F.col("rnk") <= BOARD_SIZE)
    )
    return ticks_df.join(top_per_tick_df, "tick", "left")
