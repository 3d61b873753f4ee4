"""Live leaderboards and player totals over a stream of game scores.

Each leaderboard is a ten-row table updated atomically, so `millrace.plans.leaderboards.read_board` never sees a partial
write. Its state grows with the number of players and is kept in Spark's state store, where a batch reads and writes
only the players and teams that scored. `LeaderboardStore` ranks just those against a buffer of top candidates.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.running import (
    OFFSETS_PER_BLOCK,
    advance_clocks,
    read_saved_clocks,
    with_running_aggregates,
    with_as_of_aggregate,
)
from millrace.plans.leaderboards import filter_to_long_term_window, read_board
from millrace.sources.schemas import GAME_SCORES
from millrace.sources.tables import (
    AtomicTable,
    new_run_dir,
    read_if_exists,
    clone_session,
    materialize,
)
from millrace.streaming import BATCH_BYTES, BATCH_RECORDS
from millrace.streaming.keyed import (
    ROCKSDB_STATE_STORE_CONF,
    KeyedJob,
    read_state,
    start_keyed_job,
)
from millrace.streaming.logs import LogSource
from millrace.streaming.score_state import (
    ENTRY,
    SessionTotalProcessor,
    RecentScoresProcessor,
    TeamBucketProcessor,
    StreakEvent,
    TopScorerProcessor,
    TotalScoreProcessor,
)
from millrace.streaming.standings import RankingSpec, LeaderboardStore
from millrace.streaming.timelines import (
    streak_timeline,
    top_scorer_timeline,
    total_timeline,
)

logger = logging.getLogger(__name__)

WATERMARK_DELAY_MS = 5_000
# Dashboard refresh interval. A tick is the index of a refresh, counted from the epoch.
REFRESH_SECONDS = 2
# Number of hash buckets that each team's players are distributed across.
SQUADS = 1024

SCORE_SUMS = "team_id string, user_id string, team_name string, score bigint"
STREAK_EVENTS = "user_id string, events string"
PLAYER_TOTALS = "user_id string, started_at timestamp, last_at timestamp, scores bigint, total_score bigint"
REFRESHES = (
    "tick bigint, rnk int, label string, value double, board string, batch_id bigint"
)


def _with_total_metric(totals: DataFrame) -> DataFrame:
    return totals.withColumn("merit", F.col("total_score"))


def _with_hotness_metric(averages: DataFrame) -> DataFrame:
    hotness = F.when(
        F.col("long_term_avg") > 0, F.col("short_term_avg") / F.col("long_term_avg")
    )
    # Round so that floating-point error does not break ties between equal ratios.
    return averages.withColumns({"hotness": hotness, "merit": F.round(hotness, 9)})


def _with_contribution_metric(teams: DataFrame) -> DataFrame:
    share = F.when(F.col("team_total") > 0, F.col("player_total") / F.col("team_total"))
    return teams.withColumns({"contrib_ratio": share, "merit": share})


RANKINGS = {
    "top_teams": RankingSpec(
        "top_teams", "team_id", ["team_name", "team_id"], _with_total_metric
    ),
    "top_players": RankingSpec(
        "top_players", "user_id", ["user_id"], _with_total_metric
    ),
    "hot_streaks": RankingSpec(
        "hot_streaks", "user_id", ["user_id"], _with_hotness_metric
    ),
    "team_mvps": RankingSpec(
        "team_mvps", "team_id", ["user_id", "team_id"], _with_contribution_metric
    ),
}
# Per leaderboard: an entry's non-key columns, and the function that builds the entry timeline within a batch.
ENTRIES = {
    "top_teams": (["team_name", "total_score"], partial(total_timeline, key="team_id")),
    "top_players": (
        ["team_name", "total_score"],
        partial(total_timeline, key="user_id"),
    ),
    "hot_streaks": (["short_term_avg", "long_term_avg"], streak_timeline),
    "team_mvps": (
        ["team_name", "user_id", "player_total", "team_total"],
        top_scorer_timeline,
    ),
}


def stream_top_teams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the top ten teams by total score. Late scores are always included."""
    return _rank_totals(
        spark,
        data_dir,
        output_dir or new_run_dir(spark, "top-teams"),
        interval,
        "top_teams",
    )


def stream_top_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the top ten players by total score. Late scores are always included."""
    return _rank_totals(
        spark,
        data_dir,
        output_dir or new_run_dir(spark, "top-players"),
        interval,
        "top_players",
    )


def _rank_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    interval: str | None,
    board: str,
) -> DataFrame:
    """Rank total scores with a built-in streaming aggregation, since sums need neither log order nor Python code."""
    ranking = RANKINGS[board]
    checkpoint_dir = f"{output_dir}/checkpoints/{board}"
    reader = clone_session(spark, ROCKSDB_STATE_STORE_CONF).readStream.schema(
        GAME_SCORES
    )
    reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    scores = reader.parquet(f"{data_dir}/game_scores.parquet", recursiveFileLookup=True)
    totals = scores.groupBy(ranking.key).agg(
        F.max("team_name").alias("team_name"), F.sum("score").alias("total_score")
    )

    def read_totals_state(batch_id: int) -> DataFrame:
        state = (
            spark.read.format("statestore")
            .option("batchId", batch_id)
            .load(checkpoint_dir)
        )
        return state.select("key.*", "value.*").toDF(*totals.columns)

    writer = totals.writeStream.outputMode("update").foreachBatch(
        LeaderboardStore(spark, ranking, output_dir, read_totals_state).update
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.start(checkpointLocation=checkpoint_dir).awaitTermination()
    return read_board(spark, output_dir, board)


def stream_team_mvps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Maintain the top ten team MVPs (each team's top scorer), ranked by their share of the team total.

    Each batch updates its players' totals, then their teams' top scorers. Player and team totals come from the same
    state, so each share is computed from a consistent snapshot.
    """
    output_dir = output_dir or new_run_dir(spark, "team-mvps")
    start_board(
        spark, data_dir, output_dir, "team_mvps", interval, batch_records
    ).wait()
    return read_board(spark, output_dir, "team_mvps")


def stream_hot_streaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Maintain the top ten players by ratio of short-term to long-term average score.

    A player's averages advance when the partition's watermark passes one of their scores. Any subsequent score with the
    same or an earlier event time is dropped as late. Dropped scores are written to ``dropped_scores`` and their count
    is logged.
    """
    output_dir = output_dir or new_run_dir(spark, "hot-streaks")
    start_board(
        spark, data_dir, output_dir, "hot_streaks", interval, batch_records
    ).wait()
    return read_board(spark, output_dir, "hot_streaks")


def stream_leaderboard_refreshes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    batch_records: int = BATCH_RECORDS,
    boards: Sequence[str] = tuple(RANKINGS),
) -> DataFrame:
    """Run all four leaderboards concurrently and record a snapshot at every two-second dashboard refresh.

    A score's arrival time is the running maximum of ``record_ts`` in its partition, in offset order. A refresh includes
    all scores that have arrived by then, and emits rows only if at least one is new. The hot-streaks leaderboard counts
    a score only once the watermark has passed it. Scores whose file lands after later refreshes have been published
    are assigned to the most recent of those refreshes.

    Use ``boards`` to select which leaderboards to run. To stop one while the others keep running, use `live_boards`.
    """
    output_dir = output_dir or new_run_dir(spark, "leaderboard-refreshes")
    with live_boards(
        spark, data_dir, output_dir, interval, batch_records, boards
    ) as jobs_by_board:
        jobs = list(jobs_by_board.values())
        while jobs:
            jobs = [job for job in jobs if not job.log_query.awaitTermination(0.1)]

    # If a batch ends mid-tick, the next batch rewrites that refresh, so keep only the latest write.
    latest_batch_id = F.max("batch_id").over(Window.partitionBy("board", "tick"))
    return (
        read_if_exists(spark, f"{output_dir}/refreshes", REFRESHES)
        .withColumn("last_write", latest_batch_id)
        .filter((F.col("batch_id") == F.col("last_write")) & F.col("rnk").isNotNull())
        .select(
            F.timestamp_seconds(F.col("tick") * REFRESH_SECONDS).alias("refresh_at"),
            "board",
            F.col("rnk").cast("bigint"),
            "label",
            "value",
        )
    )


@contextmanager
def live_boards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
    batch_records: int = BATCH_RECORDS,
    boards: Sequence[str] = tuple(RANKINGS),
) -> Iterator[dict[str, KeyedJob]]:
    """Run leaderboards concurrently with refresh history. Yield the jobs by name, and stop them all on exit."""
    if unknown := sorted(set(boards) - set(RANKINGS)):
        raise ValueError(
            f"There is no board {unknown[0]}; choose from {', '.join(RANKINGS)}."
        )
    with ExitStack() as cleanup:
        jobs = {}
        for board in dict.fromkeys(boards):
            jobs[board] = start_board(
                spark,
                data_dir,
                output_dir,
                board,
                interval,
                batch_records,
                history=True,
            )
            cleanup.callback(jobs[board].stop)
        yield jobs


def start_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    board: str,
    interval: str | None = None,
    batch_records: int = BATCH_RECORDS,
    history: bool = False,
) -> KeyedJob:
    """Start a leaderboard in the background. ``history`` records its refreshes and must not change across restarts."""
    job_dir = f"{output_dir}/checkpoints/{board}"
    key = RANKINGS[board].key
    store = LeaderboardStore(
        spark, RANKINGS[board], output_dir, partial(read_state, spark, job_dir, ENTRY)
    )
    value_columns, timeline_fn = ENTRIES[board]

    def build_timeline(initial_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        # The log query staged these tables and does not overwrite them until their batch has been ranked.
        session = initial_entries.sparkSession
        scores, ticks = (
            session.read.parquet(f"{job_dir}/staging/{name}")
            for name in ("timed", "ticks")
        )
        tick_range = tuple(ticks.agg(F.min("tick"), F.max("tick")).first())
        timeline = timeline_fn(
            scores.dropna(subset=key), initial_entries.dropna(subset=key), tick_range
        )
        return materialize(timeline, f"{job_dir}/staging/timeline"), ticks

    def update_leaderboard(changes: DataFrame, batch_id: int) -> None:
        kind = F.col("kind")
        changes_dir = f"{job_dir}/staging/changes"
        if history or board == "hot_streaks":
            # Re-read in the main session: the streaming session is fixed to the state partition count and has no AQE.
            changes.write.parquet(changes_dir, mode="overwrite")
            changes = spark.read.schema(changes.schema).parquet(changes_dir)
        if board == "hot_streaks":
            _write_late_scores(
                changes.filter(kind == "dropped"),
                f"{output_dir}/dropped_scores/judged_by=state",
                batch_id,
            )
        entries = changes.filter(kind == "entry").select(key, *value_columns)
        if history:
            store.update_with_history(
                entries,
                partial(build_timeline, changes.filter(kind == "opening")),
                batch_id,
            )
        else:
            store.update(entries, batch_id)

    def sum_scores(batch: DataFrame, batch_id: int) -> DataFrame:
        keys = ["team_id", "user_id"] if board == "team_mvps" else [key]
        if history:
            label_columns = ["team_name"] if board == "top_teams" else []
            tick_scores = _with_ticks(batch, batch_id, job_dir).select(
                *keys, *label_columns, "tick", F.col("score").cast("bigint")
            )
            _write_ticks(materialize(tick_scores, f"{job_dir}/staging/timed"), job_dir)
        return batch.groupBy(*keys, "team_name").agg(F.sum("score").alias("score"))

    def track_top_scorers(score_sums: DataFrame) -> DataFrame:
        bucketed = score_sums.withColumn(
            "squad", F.pmod(F.hash("user_id"), F.lit(SQUADS))
        )
        return TopScorerProcessor(history).apply(
            TeamBucketProcessor(history).apply(bucketed)
        )

    if board == "hot_streaks":
        build_events = partial(
            _build_streak_events,
            job_dir=job_dir,
            output_dir=output_dir,
            history=history,
        )
        job_args = build_events, STREAK_EVENTS, RecentScoresProcessor(history).apply
    elif board == "team_mvps":
        job_args = sum_scores, SCORE_SUMS, track_top_scorers
    else:
        job_args = sum_scores, SCORE_SUMS, TotalScoreProcessor(key, history).apply
    log = LogSource(f"{data_dir}/game_scores.parquet", GAME_SCORES)
    return start_keyed_job(
        spark, log, job_dir, *job_args, update_leaderboard, interval, batch_records
    )


def _arrival_tick(arrival: Column, previous_clocks: DataFrame) -> Column:
    """Convert an arrival time to a tick, clamped to be no earlier than the latest arrival in previous batches."""
    max_arrival_us = previous_clocks.agg(F.max(F.unix_micros("arrival"))).first()[0]
    return F.ceil(
        F.greatest(F.unix_micros(arrival), F.lit(max_arrival_us).cast("bigint"))
        / (REFRESH_SECONDS * 10**6)
    )


def _with_ticks(batch: DataFrame, batch_id: int, job_dir: str) -> DataFrame:
    """Add each score's ``tick``, which can advance only at the first offset whose timestamp falls in the new tick."""
    clocks_dir = f"{job_dir}/clocks"
    schema = "partition_id bigint, arrival timestamp"
    previous_clocks = read_saved_clocks(
        batch.sparkSession, schema, clocks_dir, batch_id - 1
    )
    tick_starts = batch.groupBy(
        "partition_id", _arrival_tick(F.col("record_ts"), previous_clocks).alias("tick")
    ).agg(
        F.min("record_offset").alias("record_offset"),
        F.max("record_ts").alias("arrival"),
    )
    tick_starts = materialize(tick_starts, f"{job_dir}/staging/firsts")
    clocks = (
        tick_starts.select(previous_clocks.columns)
        .union(previous_clocks)
        .groupBy("partition_id")
        .agg(F.max("arrival").alias("arrival"))
    )
    clocks.write.parquet(f"{clocks_dir}/slot={batch_id % 2}", mode="overwrite")
    as_of_kwargs = {
        "keys": ["partition_id"],
        "position": "record_offset",
        "staging_dir": f"{job_dir}/staging/steps",
    }
    return with_as_of_aggregate(batch, tick_starts, "tick", F.max, **as_of_kwargs)


def _write_ticks(scores: DataFrame, job_dir: str) -> None:
    scores.select("tick").distinct().write.parquet(
        f"{job_dir}/staging/ticks", mode="overwrite"
    )


def _with_clocks_and_ticks(
    batch: DataFrame, batch_id: int, job_dir: str, history: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the scores with ``clock`` and ``tick`` added, and the updated clocks. Without history, ``tick`` is 0."""
    clock_columns = {"clock": "event_time_millis"} | (
        {"arrival": "record_ts"} if history else {}
    )
    scores, clocks = advance_clocks(batch, clock_columns, f"{job_dir}/clocks", batch_id)
    if not history:
        return scores.withColumn("tick", F.lit(0).cast("bigint")), clocks
    previous_clocks = read_saved_clocks(
        batch.sparkSession, clocks.schema, f"{job_dir}/clocks", batch_id - 1
    )
    return (
        scores.withColumn(
            "tick", _arrival_tick(F.greatest("arrival", "record_ts"), previous_clocks)
        ),
        clocks,
    )


def _build_streak_events(
    batch: DataFrame, batch_id: int, job_dir: str, output_dir: str, history: bool
) -> DataFrame:
    """Drop scores known to be too late from this batch alone, and aggregate the rest for `RecentScoresProcessor`."""
    event_time = F.col("event_time_millis")
    watermark = F.col("watermark")
    is_straggler = F.col("is_straggler")
    keys = ["partition_id", "user_id"]
    order = ["takes_effect", "is_straggler", "record_offset"]
    scores, clocks = _with_clocks_and_ticks(batch, batch_id, job_dir, history)

    # A score takes effect when the watermark reaches it, or on arrival if it is a straggler (at or behind the
    # watermark). In that order, a straggler is dropped exactly when a preceding score has an equal or later event time.
    scores = (
        scores.select(
            *keys,
            "record_offset",
            event_time,
            "tick",
            F.col("score").cast("bigint"),
            "clock",
        )
        .withColumn("watermark", F.col("clock") - WATERMARK_DELAY_MS)
        .withColumn("takes_effect", F.greatest(event_time, watermark))
        .withColumn("is_straggler", F.coalesce(event_time <= watermark, F.lit(False)))
        .drop("clock")
        .repartitionByRange(*keys, *order)
        .withColumn("slice", F.spark_partition_id())
    )
    # Range partitions stay balanced under key skew. Their boundaries are sampled, so materialize to keep them stable.
    scores = materialize(scores, f"{job_dir}/staging/scores").withColumn(
        "plays", F.lit(1).cast("bigint")
    )
    with_prior_max = with_running_aggregates(
        scores,
        {"newest": event_time},
        F.max,
        keys=keys,
        order=order,
        block=F.col("slice"),
        exclusive=True,
    )
    stragglers = materialize(
        with_prior_max.filter(is_straggler), f"{job_dir}/staging/stragglers"
    )
    is_dropped = F.coalesce(F.col("newest") >= event_time, F.lit(False))
    _write_late_scores(
        stragglers.filter(is_dropped),
        f"{output_dir}/dropped_scores/judged_by=batch",
        batch_id,
    )

    # Only stragglers at or before the previous batch's clock can still be too late; the stateful processor checks them.
    # Broadcast the clocks (one row per log partition): a shuffle join would send each partition's scores to one task.
    previous_clocks = read_saved_clocks(
        batch.sparkSession, clocks.schema, f"{job_dir}/clocks", batch_id - 1
    )
    stragglers = stragglers.filter(~is_dropped).join(
        F.broadcast(previous_clocks), "partition_id", "left"
    )
    needs_state_check = F.coalesce(event_time <= F.col("clock"), F.lit(False))
    late_candidates = stragglers.filter(needs_state_check).select(
        *keys, "record_offset", event_time, "tick", watermark, "score", "plays"
    )

    columns = ["user_id", "event_time_millis", "tick", "score", "plays"]
    on_time_scores = (
        _release_on_time_scores(scores, batch_id, job_dir)
        if history
        else scores.filter(~is_straggler)
    )
    accepted_scores = on_time_scores.select(columns).unionByName(
        stragglers.filter(~needs_state_check).select(columns)
    )
    if history:
        accepted_scores = materialize(accepted_scores, f"{job_dir}/staging/timed")
    score_sums = (
        filter_to_long_term_window(accepted_scores)
        .groupBy("user_id", event_time)
        .agg(F.sum("score").alias("score"), F.sum("plays").alias("plays"))
    )
    # Keep every event time still ahead of the watermark, plus the latest one it has passed.
    time_markers = (
        scores.select(*keys, event_time)
        .join(F.broadcast(clocks), "partition_id")
        .withColumn("watermark", F.col("clock") - WATERMARK_DELAY_MS)
        .groupBy(
            *keys,
            watermark,
            F.when(event_time > watermark, event_time).alias("pending"),
        )
        .agg(F.max(event_time).alias("event_time_millis"))
        .drop("pending")
    )
    events = score_sums.withColumn("kind", F.lit("sum"))
    for kind, df in {"mark": time_markers, "straggler": late_candidates}.items():
        events = events.unionByName(
            df.withColumn("kind", F.lit(kind)), allowMissingColumns=True
        )
    # A player's sums and markers have no offset and are bounded by time. Stragglers can be numerous, so group them by
    # offset block.
    offset = F.col("record_offset")
    block = F.when(
        offset.isNotNull(),
        F.struct("partition_id", F.floor(offset / OFFSETS_PER_BLOCK)),
    )
    events_json = F.to_json(F.collect_list(F.struct(*StreakEvent._fields))).alias(
        "events"
    )
    return (
        events.groupBy("user_id", block.alias("block")).agg(events_json).drop("block")
    )


def _release_on_time_scores(
    scores: DataFrame, batch_id: int, job_dir: str
) -> DataFrame:
    """Return on-time scores with the ``tick`` at which the watermark passes them. Buffer the rest for a later batch."""
    spark = scores.sparkSession
    event_time = F.col("event_time_millis")
    pending = scores.filter(~F.col("is_straggler")).select(
        "partition_id", "user_id", event_time, "score", "plays"
    )
    if batch_id > 0:
        buffer_dir = f"{job_dir}/released/slot={(batch_id - 1) % 2}/is_held=true"
        pending = pending.unionByName(read_if_exists(spark, buffer_dir, pending.schema))
    tick_watermarks = scores.groupBy("partition_id", "tick").agg(
        (-F.max(F.greatest("watermark", event_time - WATERMARK_DELAY_MS))).alias("age")
    )
    tick_watermarks = materialize(tick_watermarks, f"{job_dir}/staging/passed")
    _write_ticks(tick_watermarks, job_dir)

    watermarks = F.broadcast(
        tick_watermarks.groupBy("partition_id").agg((-F.min("age")).alias("watermark"))
    )
    is_ready = F.coalesce(event_time <= F.col("watermark"), F.lit(False))
    buffered = (
        pending.join(watermarks, "partition_id", "left")
        .filter(~is_ready)
        .select(pending.columns)
    )
    buffered.write.parquet(
        f"{job_dir}/released/slot={batch_id % 2}/is_held=true", mode="overwrite"
    )

    # As-of lookup in reverse time order: each score gets the earliest tick whose watermark has reached its event time.
    as_of_kwargs = {
        "keys": ["partition_id"],
        "position": "age",
        "staging_dir": f"{job_dir}/staging/steps",
    }
    return with_as_of_aggregate(
        pending.withColumn("age", -event_time),
        tick_watermarks,
        "tick",
        F.min,
        **as_of_kwargs,
    ).dropna(subset="tick")


def _write_late_scores(scores: DataFrame, folder: str, batch_id: int) -> None:
    columns = ["partition_id", "record_offset", "user_id", "event_time_millis", "score"]
    dropped = materialize(scores.select(columns), f"{folder}/batch_id={batch_id}")
    if logger.isEnabledFor(logging.INFO):
        logger.info("%d scores were dropped as late.", dropped.count())


def stream_player_totals_ttl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    idle_minutes: int = 60,
    batch_records: int = BATCH_RECORDS,
) -> DataFrame:
    """Maintain running player totals that expire and restart from zero after ``idle_minutes`` of inactivity.

    Expiry uses arrival time instead of wall-clock time, so replays give the same totals at any speed. A timer evicts a
    total from state to the ``ended_totals`` table once the latest arrival is an idle timeout past its last score. A
    lagging partition can still deliver earlier scores, which Spark's session windows would discard. Here they are
    stored as a separate total and merged with adjacent sessions on read.
    """
    if idle_minutes < 1:
        raise ValueError("The idle time must be at least a minute.")
    output_dir = output_dir or new_run_dir(spark, "player-totals")
    job_dir = f"{output_dir}/checkpoints/player_totals"
    ended_dir = f"{output_dir}/ended_totals"
    idle_timeout = timedelta(minutes=idle_minutes)
    processor = SessionTotalProcessor(idle_timeout // timedelta(microseconds=1))
    clock_table = AtomicTable(spark, f"{job_dir}/clock", "now bigint")
    arrival = F.unix_micros("record_ts")

    def build_partial_sessions(batch: DataFrame, batch_id: int) -> DataFrame:
        # A watermark cannot start before the epoch.
        previous_clock = max((row["now"] for row in clock_table.read()), default=10**6)
        now = batch.agg(F.greatest(F.max(arrival), F.lit(previous_clock))).first()[0]
        clock_table.replace([{"now": now}])
        # Gaps within one period are shorter than the idle timeout, so its scores can be aggregated before the shuffle.
        return (
            batch.groupBy("user_id", F.floor(arrival / processor.idle).alias("period"))
            .agg(
                F.min(arrival).alias("started_at"),
                F.max(arrival).alias("last_at"),
                F.count("*").alias("scores"),
                F.sum("score").alias("total_score"),
            )
            .withColumn("now", F.lit(now).cast("bigint"))
            .drop("period")
        )

    def apply_session_state(df: DataFrame) -> DataFrame:
        watermarked = df.withColumn("time", F.timestamp_micros("now")).withWatermark(
            "time", "1 millisecond"
        )
        return watermarked.groupBy("user_id").transformWithState(
            processor, processor.output, "append", "EventTime"
        )

    def with_timestamps(totals: DataFrame) -> DataFrame:
        return totals.withColumns(
            {name: F.timestamp_micros(name) for name in ("started_at", "last_at")}
        )

    def write_ended_totals(ended_totals: DataFrame, batch_id: int) -> None:
        with_timestamps(ended_totals).write.parquet(
            f"{ended_dir}/batch_id={batch_id}", mode="overwrite"
        )

    log = LogSource(f"{data_dir}/game_scores.parquet", GAME_SCORES)
    schema = f"{processor.output}, now bigint"
    job = start_keyed_job(
        spark,
        log,
        job_dir,
        build_partial_sessions,
        schema,
        apply_session_state,
        write_ended_totals,
        interval,
        batch_records,
    )
    job.wait()

    totals = read_if_exists(spark, ended_dir, PLAYER_TOTALS).drop("batch_id")
    if job.inbox.last_load >= 0:
        totals = totals.unionByName(with_timestamps(read_state(spark, job_dir, ENTRY)))
    now = F.timestamp_micros(
        F.lit(max((row["now"] for row in clock_table.read()), default=0))
    )
    return _merge_sessions(totals, idle_timeout).withColumn(
        "expired", F.col("last_at") + idle_timeout <= now
    )


def _merge_sessions(sessions: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Merge each player's partial sessions that are less than ``idle_timeout`` apart, summing their totals."""
    player_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("last_at").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", F.col("started_at") >= previous_end + idle_timeout
        )
        .withColumn("pauses", F.count_if("after_pause").over(player_window))
        .groupBy("user_id", "pauses")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.sum("scores").alias("scores"),
            F.sum("total_score").alias("total_score"),
        )
        .drop("pauses")
    )
