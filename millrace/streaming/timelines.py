"""Reconstruct per-tick player and team values within a batch, keeping only leaderboard candidates.

Almost every score changes an entry, but very few entries reach a leaderboard. Scores are therefore shuffled by key
together with each key's opening rows from the state store, which have no ``tick``. Each task computes entries for many
keys at once and prunes those outranked by a full top N for their entire validity interval. An entry is valid over
``[tick, until)``. A ``span`` holds the first and last tick of the batch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.leaderboards import BOARD_SIZE, LONG_TERM_MS, SHORT_TERM_MS

# Keys with more scores than this in a batch are pre-aggregated to limit skew. The number of hot keys is capped, but
# any key beyond the cap accounts for at most 1/10,000 of the batch.
HOT_KEY_THRESHOLD = 20_000
MAX_HOT_KEYS = 10_000
# Number of buckets that a hot team's players are hashed into.
NUM_TEAM_BUCKETS = 64
ROWS_PER_CHUNK = 2**18

# The pruning threshold is tracked for at most this many periods per span, using the maxima of this many buckets.
MAX_PERIODS = 2**14
NUM_THRESHOLD_BUCKETS = 2 * BOARD_SIZE
# A leaderboard may round its merit values, so a value this close to the threshold can still tie with it.
ROUNDING_TOLERANCE = 1e-8

TickRange = tuple[int, int]
# Takes a table of complete groups sorted by group and tick, and each row's group id.
ChunkTransform = Callable[[pa.Table, np.ndarray], pa.Table]


def total_timeline(
    scores: DataFrame, openings: DataFrame, span: TickRange, key: str
) -> DataFrame:
    """Compute each key's running ``total_score``, and its running maximum ``team_name`` if that column is present."""
    name_cols = [name for name in scores.columns if name == "team_name"]

    def compute_totals(chunk: pa.Table, group_ids: np.ndarray) -> pa.Table:
        total = _running_sum(chunk["score"].to_numpy(), group_ids)
        columns = {key: chunk[key], "total_score": total, "merit": total}
        for name in name_cols:
            ranks, uniques = _dense_rank_strings(chunk[name])
            columns[name] = uniques.take(
                np.maximum.accumulate(group_ids * len(uniques) + ranks) % len(uniques)
            )
        return _build_timeline_entries(columns, chunk, group_ids, span)

    regular_df, hot_df = _split_hot_keys(scores, key, [*name_cols, "tick"])
    openings = openings.select(
        key,
        *name_cols,
        F.lit(span[0]).alias("tick"),
        F.col("total_score").alias("score"),
    )
    schema = ", ".join(
        [*(f"{name} string" for name in (key, *name_cols)), "total_score bigint"]
    )
    return _compute_candidates(
        regular_df.unionByName(hot_df).unionByName(openings),
        key,
        compute_totals,
        schema,
        span,
    )


def streak_timeline(
    scores: DataFrame, openings: DataFrame, span: TickRange
) -> DataFrame:
    """Compute each player's short-term and long-term rolling averages.

    Each input row aggregates ``plays`` scores with the same event time, which take effect from the row's tick.
    """

    def compute_averages(chunk: pa.Table, group_ids: np.ndarray) -> pa.Table:
        times, time_idx = np.unique(
            chunk["event_time_millis"].to_numpy(), return_inverse=True
        )
        group_offsets = group_ids * len(times)
        latest = np.maximum.accumulate(group_offsets + time_idx)

        def rolling_mean(window_ms: int) -> np.ndarray:
            # A score expires at the player's first row whose latest event time is more than `window_ms` after it.
            expiry_time_idx = np.searchsorted(times, times + window_ms, "right")[
                time_idx
            ]
            expiry_idx = np.maximum(
                np.searchsorted(latest, group_offsets + expiry_time_idx),
                np.arange(len(group_ids)),
            )
            sums = []
            for values in chunk["score"].to_numpy(), chunk["plays"].to_numpy():
                deltas = np.append(values, 0)
                np.subtract.at(deltas, expiry_idx, values)
                sums.append(deltas.cumsum()[:-1])
            return sums[0] / sums[1]

        short_avg = rolling_mean(SHORT_TERM_MS)
        long_avg = rolling_mean(LONG_TERM_MS)
        columns = {
            "user_id": chunk["user_id"],
            "short_term_avg": short_avg,
            "long_term_avg": long_avg,
        }
        return _build_timeline_entries(
            columns | {"merit": _safe_divide(short_avg, long_avg)},
            chunk,
            group_ids,
            span,
        )

    regular_df, hot_df = _split_hot_keys(
        scores, "user_id", ["event_time_millis", "tick"]
    )
    openings = openings.select(scores.columns).withColumn(
        "tick", F.coalesce("tick", F.lit(span[0]))
    )
    schema = "user_id string, short_term_avg double, long_term_avg double"
    return _compute_candidates(
        regular_df.unionByName(hot_df).unionByName(openings),
        "user_id",
        compute_averages,
        schema,
        span,
    )


def top_scorer_timeline(
    scores: DataFrame, openings: DataFrame, span: TickRange
) -> DataFrame:
    """Compute each team's top scorer and running total over time.

    Each opening row holds a partial ``team_total`` and that part's top-scorer candidates (``rivals``) with their
    totals. Hot teams are aggregated in two stages: first per bucket, then per team with each bucket acting as a player.
    """

    def compute_top_scorers(
        chunk: pa.Table, group_ids: np.ndarray, member_col: str
    ) -> dict:
        """Return the top scorer and totals after each row, adding ``gain`` to its member and ``score`` to its group."""
        member_ids = _split_groups(chunk, [member_col], group_ids)
        order = np.argsort(member_ids, kind="stable")
        member_ids = member_ids[order]
        totals, total_ranks = np.unique(
            _running_sum(chunk["gain"].to_numpy()[order], member_ids),
            return_inverse=True,
        )
        user_ranks, users = _dense_rank_strings(chunk["user_id"], "descending")
        group_end = np.searchsorted(group_ids, group_ids, "right")
        valid_until = np.where(
            _is_last_in_group(member_ids), group_end, np.roll(order, -1)
        )
        top_codes = _max_over_covering_ranges(
            order,
            valid_until,
            total_ranks * len(users) + user_ranks[order],
            len(order),
            -1,
        )
        return {
            "team_id": chunk["team_id"],
            "user_id": users.take(top_codes % len(users)),
            "player_total": totals[top_codes // len(users)],
            "team_total": _running_sum(chunk["score"].to_numpy(), group_ids),
        }

    def compute_team_entries(
        chunk: pa.Table, group_ids: np.ndarray, member: str
    ) -> pa.Table:
        columns = compute_top_scorers(chunk, group_ids, member)
        return _build_timeline_entries(
            columns
            | {"merit": _safe_divide(columns["player_total"], columns["team_total"])},
            chunk,
            group_ids,
            span,
        )

    def compute_bucket_deltas(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, group_ids in _iter_group_chunks(batches, ["team_id", "part"]):
            entries = _build_timeline_entries(
                compute_top_scorers(chunk, group_ids, "user_id")
                | {"part": chunk["part"], "id": group_ids},
                chunk,
                group_ids,
                span,
            )
            is_first = np.roll(_is_last_in_group(entries["id"].to_numpy()), 1)
            for delta_col, total_col in ("gain", "player_total"), (
                "score",
                "team_total",
            ):
                total = entries[total_col].to_numpy()
                entries = entries.append_column(
                    delta_col,
                    pa.array(total - np.where(is_first, 0, np.roll(total, 1))),
                )
            yield from entries.select(
                ["team_id", "part", "tick", "user_id", "gain", "score"]
            ).to_batches()

    rivals_df = openings.select(
        "*", F.posexplode("rivals").alias("place", "rival")
    ).select(
        "team_id",
        F.col("rival").alias("user_id"),
        F.lit(span[0]).alias("tick"),
        F.get("rival_totals", "place").alias("gain"),
        F.when(F.col("place") == 0, F.col("team_total")).otherwise(0).alias("score"),
    )
    schema = "team_id string, user_id string, player_total bigint, team_total bigint"
    hot_teams = _find_hot_keys(scores, "team_id")
    is_hot = F.col("team_id").isin(hot_teams)
    regular_df = (
        scores.withColumn("gain", F.col("score")).unionByName(rivals_df).filter(~is_hot)
    )
    timeline_df = _compute_candidates(
        regular_df,
        "team_id",
        partial(compute_team_entries, member="user_id"),
        schema,
        span,
    )
    if not hot_teams:
        return timeline_df
    hot_df = (
        scores.filter(is_hot)
        .groupBy("team_id", "user_id", "tick")
        .agg(F.sum("score").alias("gain"), F.sum("score").alias("score"))
        .unionByName(rivals_df.filter(is_hot))
        .withColumn("part", F.pmod(F.hash("user_id"), F.lit(NUM_TEAM_BUCKETS)))
    )
    deltas_schema = "team_id string, part int, tick bigint, user_id string, gain bigint, score bigint"
    deltas_df = _cluster_by_keys(hot_df, ["team_id", "part"]).mapInArrow(
        compute_bucket_deltas, deltas_schema
    )
    return timeline_df.unionByName(
        _compute_candidates(
            deltas_df,
            "team_id",
            partial(compute_team_entries, member="part"),
            schema,
            span,
        )
    )


def _find_hot_keys(scores: DataFrame, key: str) -> list[str]:
    counts_df = scores.groupBy(key).count().filter(F.col("count") > HOT_KEY_THRESHOLD)
    return [
        row[key] for row in counts_df.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS)
    ]


def _split_hot_keys(
    scores: DataFrame, key: str, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of regular keys unchanged, and the rows of hot keys summed by ``key`` and ``group_cols``."""
    is_hot = F.col(key).isin(_find_hot_keys(scores, key))
    sum_exprs = [
        F.sum(name).alias(name)
        for name in scores.columns
        if name not in (key, *group_cols)
    ]
    return scores.filter(~is_hot), scores.filter(is_hot).groupBy(key, *group_cols).agg(
        *sum_exprs
    )


def _cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort by key hash. Spark sorts a single number much faster than strings with a common prefix."""
    return (
        df.withColumn("bucket", F.xxhash64(*keys))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def _iter_group_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Split the output of `_cluster_by_keys` into chunks of complete groups for a `ChunkTransform`."""

    def sort_by_group_and_tick(chunk: pa.Table) -> tuple[pa.Table, np.ndarray]:
        group_ids = _split_groups(chunk, keys, np.zeros(chunk.num_rows, np.int64))
        tick_offsets = chunk["tick"].to_numpy() - pc.min(chunk["tick"]).as_py()
        order = np.argsort(group_ids * (tick_offsets.max() + 1) + tick_offsets)
        return chunk.drop_columns("bucket").take(order), group_ids[order]

    pending, num_rows = [], 0
    for batch in batches:
        key_hashes = batch["bucket"].to_numpy()
        num_rows += len(key_hashes)
        if num_rows >= ROWS_PER_CHUNK and (
            split_idx := int(np.searchsorted(key_hashes, key_hashes[-1]))
        ):
            yield sort_by_group_and_tick(
                pa.Table.from_batches([*pending, batch[:split_idx]])
            )
            pending = []
            batch = batch[split_idx:]
            num_rows = len(key_hashes) - split_idx
        pending.append(batch)
    if num_rows:
        yield sort_by_group_and_tick(pa.Table.from_batches(pending))


def _compute_candidates(
    df: DataFrame, key: str, transform: ChunkTransform, schema: str, span: TickRange
) -> DataFrame:
    """Apply ``transform`` to each key's rows and prune entries whose ``merit`` cannot reach the leaderboard."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        threshold, candidates = PruningThreshold(span), []
        for chunk in _iter_group_chunks(batches, [key]):
            entries = threshold.passing(transform(*chunk))
            threshold.lift(entries)
            # Buffer earlier candidates while there are few: the threshold only rises, so it may prune them later.
            candidates = [threshold.passing(pa.concat_tables([*candidates, entries]))]
            if candidates[0].num_rows > ROWS_PER_CHUNK:
                yield from candidates.pop().select(output_cols).to_batches()
        for entries in candidates:
            yield from entries.select(output_cols).to_batches()

    schema = f"{schema}, tick bigint, until bigint"
    output_cols = [field.split()[0] for field in schema.split(",")]
    return _cluster_by_keys(df, [key]).mapInArrow(process_partition, schema)


class PruningThreshold:
    """A lower bound on the merit needed to reach the leaderboard, valid throughout each period of a span.

    Entries are randomly assigned to buckets, and each bucket tracks the maximum merit that fully covers each period. A
    key has only one entry at a time, so the bucket maxima belong to distinct keys, and the tenth highest cannot exceed
    the leaderboard's last entry.
    """

    def __init__(self, span: TickRange):
        self.first, self.end = span[0], span[1] + 1
        self.width = (span[1] - span[0]) // MAX_PERIODS + 1
        self.periods = (span[1] - span[0]) // self.width + 1
        self.leaders = np.full(NUM_THRESHOLD_BUCKETS * self.periods, -np.inf)
        # Sparse table for range minimum queries: [n, i] is the lowest threshold in the 2**n periods starting at i.
        self.lowest = np.full((self.periods.bit_length(), self.periods), -np.inf)

    def lift(self, entries: pa.Table) -> None:
        """Raise the threshold using new entries. No entry may be passed more than once."""
        start = entries["tick"].to_numpy()
        end = entries["until"].to_numpy()
        low = -((self.first - start) // self.width)
        high = np.where(end == self.end, self.periods, (end - self.first) // self.width)
        bucket_offsets = (
            np.random.default_rng(0).integers(NUM_THRESHOLD_BUCKETS, size=len(low))
            * self.periods
        )
        maxima = _max_over_covering_ranges(
            bucket_offsets + low,
            bucket_offsets + high,
            entries["merit"].to_numpy(),
            len(self.leaders),
            -np.inf,
        )
        self.leaders = np.maximum(self.leaders, maxima)
        self.lowest[0] = np.sort(
            self.leaders.reshape(NUM_THRESHOLD_BUCKETS, -1), axis=0
        )[-BOARD_SIZE]
        for level in range(1, len(self.lowest)):
            prev_level = self.lowest[level - 1]
            half_width = 2 ** (level - 1)
            self.lowest[level, :-half_width] = np.minimum(
                prev_level[:-half_width], prev_level[half_width:]
            )

    def passing(self, entries: pa.Table) -> pa.Table:
        """Return the entries that meet the threshold at any point while valid. Ties pass; a NaN merit does not."""
        low = (entries["tick"].to_numpy() - self.first) // self.width
        high = -((self.first - entries["until"].to_numpy()) // self.width)
        level = _floor_log2(high - low)
        threshold = np.minimum(
            self.lowest[level, low], self.lowest[level, high - (1 << level)]
        )
        return entries.filter(
            entries["merit"].to_numpy() >= threshold - ROUNDING_TOLERANCE
        )


def _max_over_covering_ranges(
    low: np.ndarray, high: np.ndarray, values: np.ndarray, size: int, fill_value: float
) -> np.ndarray:
    """Return, for each index, the maximum value among the ``[low, high)`` ranges that contain it.

    Each range is covered by two blocks of power-of-two length, and each block propagates its value to its two halves.
    """
    levels = _floor_log2(np.maximum(high - low, 0))
    maxima = np.full(size, fill_value)
    values = values.astype(maxima.dtype)
    for level in range(levels.max(initial=-1), -1, -1):
        range_idx = np.flatnonzero(levels == level)
        length = 1 << level
        maxima[length:] = np.maximum(maxima[length:], maxima[:-length])
        np.maximum.at(maxima, low[range_idx], values[range_idx])
        np.maximum.at(maxima, high[range_idx] - length, values[range_idx])
    return maxima


def _floor_log2(lengths: np.ndarray) -> np.ndarray:
    """Return ``floor(log2(length))`` for each length, or -1 for zero."""
    return np.frexp(lengths)[1].astype(np.int64) - 1


def _build_timeline_entries(
    columns: dict, chunk: pa.Table, group_ids: np.ndarray, span: TickRange
) -> pa.Table:
    """Keep the last row of running values for each group and tick, and add its validity interval."""
    tick = chunk["tick"].to_numpy()
    until = np.where(_is_last_in_group(group_ids), span[1] + 1, np.roll(tick, -1))
    return pa.table(columns | {"tick": tick, "until": until}).filter(tick < until)


def _split_groups(
    chunk: pa.Table, keys: Sequence[str], group_ids: np.ndarray
) -> np.ndarray:
    """Subdivide existing groups by the ``keys`` columns and return the new group ids."""
    for key in keys:
        encoded = chunk[key].combine_chunks().dictionary_encode(null_encoding="encode")
        group_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    return group_ids


def _dense_rank_strings(
    strings: pa.ChunkedArray, direction: str = "ascending"
) -> tuple[np.ndarray, pa.Array]:
    """Return each string's zero-based dense rank by code point, and the sorted distinct strings."""
    encoded = strings.combine_chunks().dictionary_encode(null_encoding="encode")
    order = pc.array_sort_indices(encoded.dictionary, order=direction)
    return np.argsort(order.to_numpy())[
        encoded.indices.to_numpy()
    ], encoded.dictionary.take(order)


def _is_last_in_group(group_ids: np.ndarray) -> np.ndarray:
    return np.append(group_ids[1:] != group_ids[:-1], True)


def _running_sum(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    sums = values.cumsum()
    group_ends = np.flatnonzero(_is_last_in_group(group_ids))
    return sums - np.repeat(
        np.append(0, sums[group_ends[:-1]]), np.diff(group_ends, prepend=-1)
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(len(numerator), np.nan),
        where=denominator > 0,
    )
