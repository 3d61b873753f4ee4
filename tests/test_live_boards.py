"""Live leaderboard guarantees beyond final results: bounded per-batch work, reserve handling and consistent reads."""

import logging
import threading
from pathlib import Path

import pytest

from millrace.plans import leaderboards, leaderboards_sql
from millrace.streaming import final_results_sql, score_state, standings
from millrace.streaming import leaderboards as streams
from millrace.streaming.keyed import read_state
from millrace.streaming.score_state import ENTRY
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.inputs import (
    InputTables,
    remove_last_checkpoint_commit,
    split_into_reversed_thirds,
)
from tests.test_leaderboards import make_edge_case_scores, score

BOARDS = {
    streams.stream_top_players: leaderboards_sql.TOP_PLAYERS,
    streams.stream_team_mvps: leaderboards_sql.TEAM_MVPS,
    streams.stream_hot_streaks: final_results_sql.HOT_STREAKS_WITHOUT_LATE_SCORES,
}


def get_state_metrics(job):
    """Return the input rows, RocksDB gets, RocksDB puts and bytes scanned for a finished job's stateful query."""
    progress = job.keyed_query.recentProgress
    operators = [operator for batch in progress for operator in batch.stateOperators]
    metric_names = [
        "rocksdbGetCount",
        "rocksdbPutCount",
        "rocksdbTotalBytesReadThroughIterator",
    ]
    counts = [
        sum(operator.customMetrics[name] for operator in operators)
        for name in metric_names
    ]
    return sum(batch.numInputRows for batch in progress), *counts


@pytest.mark.parametrize("board", ["hot_streaks", "team_mvps"])
def test_state_io_per_score_is_independent_of_history_size(
    spark, tmp_path, caplog, board
):
    caplog.set_level(logging.INFO, standings.__name__)
    metrics = []
    for num_players in (90, 3000):
        inputs = InputTables(tmp_path / f"in-{num_players}")
        output_dir = str(tmp_path / f"out-{num_players}")
        history = [
            score(n, f"player-{n}", team=str(n // 3)) for n in range(num_players)
        ]
        for batch in history, [
            score(num_players, "player-80", 9, millis=30_000, team="26")
        ]:
            job = streams.start_board(
                spark, inputs.add("game_scores", batch), output_dir, board
            )
            job.wait()
        metrics.append(get_state_metrics(job))
        assert to_sorted_tuples(
            leaderboards.read_board(spark, output_dir, board), "rnk", "user_id"
        )[0] == (1, "player-80")
    assert metrics[0] == metrics[1] and metrics[0][0] <= 2 and metrics[0][-1] == 0
    assert "ran out" not in caplog.text


@pytest.mark.parametrize("board", ["hot_streaks", "team_mvps"])
def test_hot_key_is_preaggregated_before_stateful_processing(
    spark, inputs, output_dir, board
):
    inputs.add(
        "game_scores",
        [score(n, points=n % 7, millis=n // 100 * 1000) for n in range(30_000)],
    )
    job = streams.start_board(spark, inputs.dir, output_dir, board)
    job.wait()
    assert get_state_metrics(job)[0] < 70


@pytest.mark.parametrize("board", ["hot_streaks", "team_mvps"])
def test_stateful_processor_receives_one_row_per_player_grouped_by_shard(
    spark, inputs, output_dir, monkeypatch, board
):
    monkeypatch.setattr(score_state, "SHARDS", 3)
    rows = [
        score(n, f"player-{n % 60}", n % 17, millis=n * 100, team=str(n % 20))
        for n in range(600)
    ]
    for batch in rows[:300], rows[300:]:
        job = streams.start_board(
            spark, inputs.add("game_scores", batch), output_dir, board
        )
        job.wait()
        assert get_state_metrics(job)[0] == 60
    state_df = (
        spark.read.format("statestore")
        .option("stateVarName", ENTRY)
        .load(f"{output_dir}/checkpoints/{board}/keyed")
    )
    assert state_df.select("key").distinct().count() == 3
    expected = run_sql(BOARDS[getattr(streams, f"stream_{board}")], inputs.dir)
    assert_same_rows(leaderboards.read_board(spark, output_dir, board), expected)


@pytest.mark.parametrize("job", BOARDS)
def test_full_state_scan_runs_only_when_reserve_is_exhausted(
    spark, inputs, output_dir, monkeypatch, caplog, job
):
    monkeypatch.setattr(standings, "RESERVE_SIZE", 13)
    caplog.set_level(logging.INFO, standings.__name__)
    # Higher-numbered players rank higher on every leaderboard. Each has a teammate with a much lower score.
    rows = [score(n, f"mate-{n}", 1, millis=1, team=str(n)) for n in range(30)]
    rows += [score(30 + n, f"player-{n}", 50, millis=1, team=str(n)) for n in range(30)]
    rows += [
        score(60 + n, f"player-{n}", 100 + n, millis=20_000, team=str(n))
        for n in range(30)
    ]
    reserve_exhausted = []
    for demoted_players in [], [29, 28, 27], [26, 25]:
        rows += [
            score(200 - n, f"player-{n}", -149 - n, millis=40_000, team=str(n))
            for n in demoted_players
        ]
        board_df = job(spark, inputs.add("game_scores", rows), output_dir)
        assert_same_rows(board_df, run_sql(BOARDS[job], inputs.dir))
        rows = []
        reserve_exhausted.append("ran out" in caplog.text)
    assert reserve_exhausted == [False, False, True]


def test_reads_are_consistent_during_refreshes_and_after_failed_refresh(
    spark, output_dir
):
    def refresh(version):
        rows = [
            {"rnk": rank, "user_id": "a", "total_score": version}
            for rank in range(1, 11)
        ]
        leaderboards.board_table(spark, output_dir, "top_players").replace(rows)

    def read_snapshot():
        return to_sorted_tuples(
            leaderboards.read_board(spark, output_dir, "top_players"),
            "rnk",
            "total_score",
        )

    assert read_snapshot() == []
    refresh(0)
    writer = threading.Thread(
        target=lambda: [refresh(version) for version in range(1, 24)]
    )
    snapshots = []
    writer.start()
    while writer.is_alive():
        snapshots.append(read_snapshot())
    assert len({snapshot[0][1] for snapshot in snapshots}) > 3
    assert all(
        snapshot == [(rank, snapshot[0][1]) for rank in range(1, 11)]
        for snapshot in snapshots
    )

    # Simulate the next refresh crashing after it clears its target directory.
    for file in Path(output_dir).glob("top_players/slot=0/part-*"):
        file.unlink()
    assert read_snapshot() == [(rank, 23) for rank in range(1, 11)]
    leaderboards.board_table(spark, output_dir, "top_players").replace([])
    assert read_snapshot() == []


def test_sample_refreshes_match_sql(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    refreshes_df = streams.stream_leaderboard_refreshes(spark, data_dir)
    assert_same_rows(
        refreshes_df, run_sql(final_results_sql.BOARDS_PER_REFRESH, data_dir)
    )


def test_refreshes_are_independent_of_batching_restarts_and_reserve_size(
    spark, inputs, output_dir, monkeypatch
):
    monkeypatch.setattr(standings, "RESERVE_SIZE", 10)
    first_batch, second_batch, third_batch = split_into_reversed_thirds(
        make_edge_case_scores()
    )
    inputs.add_backlog("game_scores", (first_batch + second_batch)[::-1], files=4)
    streams.stream_leaderboard_refreshes(
        spark, inputs.dir, output_dir, batch_records=600
    )
    remove_last_checkpoint_commit(output_dir)
    refreshes_df = streams.stream_leaderboard_refreshes(
        spark, inputs.add("game_scores", third_batch), output_dir
    )
    assert_same_rows(
        refreshes_df, run_sql(final_results_sql.BOARDS_PER_REFRESH, inputs.dir)
    )
    mvps_df = leaderboards.read_board(spark, output_dir, "team_mvps")
    assert_same_rows(mvps_df, run_sql(leaderboards_sql.TEAM_MVPS, inputs.dir))


def test_stopping_one_board_leaves_another_running(spark, inputs, output_dir):
    inputs.add("game_scores", [score(0, points=3)])
    jobs = {
        board: streams.start_board(
            spark, inputs.dir, output_dir, board, interval="100 milliseconds"
        )
        for board in ("top_teams", "top_players")
    }
    try:
        for job in jobs.values():
            job.log_query.processAllAvailable()
        jobs["top_teams"].stop()
        inputs.add("game_scores", [score(1, points=4)])
        jobs["top_players"].log_query.processAllAvailable()
    finally:
        for job in jobs.values():
            job.stop()
    totals = [
        to_sorted_tuples(
            leaderboards.read_board(spark, output_dir, board), "total_score"
        )
        for board in jobs
    ]
    assert totals == [[(3,)], [(7,)]]


def test_live_boards_stop_individually_and_on_context_exit(spark, inputs, output_dir):
    inputs.add("game_scores", [score(0, points=3)])
    boards = ["top_teams", "top_players"]
    with streams.live_boards(
        spark, inputs.dir, output_dir, "100 milliseconds", boards=boards
    ) as jobs:
        jobs["top_teams"].log_query.processAllAvailable()
        jobs["top_teams"].stop()
        inputs.add("game_scores", [score(1, points=4, arrival=10)])
        jobs["top_players"].log_query.processAllAvailable()
    assert not any(
        job.log_query.isActive or job.keyed_query.isActive for job in jobs.values()
    )
    totals = [
        to_sorted_tuples(
            leaderboards.read_board(spark, output_dir, board), "total_score"
        )
        for board in boards
    ]
    assert totals == [[(3,)], [(7,)]]
    with pytest.raises(ValueError, match="no board top_team;"):
        streams.stream_leaderboard_refreshes(
            spark, inputs.dir, output_dir, boards=["top_team"]
        )


def test_timers_expire_idle_totals_and_only_expired_totals_are_written(
    spark, inputs, output_dir
):
    def run_batch(*arrivals):
        inputs.add(
            "game_scores",
            [
                score(int(seconds * 1000), user, arrival=seconds)
                for user, seconds in arrivals
            ],
        )
        streams.stream_player_totals_ttl(spark, inputs.dir, output_dir)
        state_df = read_state(spark, f"{output_dir}/checkpoints/player_totals", ENTRY)
        return to_sorted_tuples(state_df, "user_id", "scores"), to_sorted_tuples(
            spark.read.parquet(f"{output_dir}/ended_totals"), "user_id"
        )

    assert run_batch(("a", 0), ("b", 1), ("c", 1.001)) == (
        [("a", 1), ("b", 1), ("c", 1)],
        [],
    )
    assert run_batch(("a", 3000), ("d", 3601)) == (
        [("a", 2), ("c", 1), ("d", 1)],
        [("b",)],
    )
    assert run_batch(("d", 6600)) == ([("d", 2)], [("a",), ("b",), ("c",)])


@pytest.mark.parametrize("job", [*BOARDS, streams.stream_player_totals_ttl])
def test_empty_input_returns_no_rows(spark, inputs, job):
    assert to_sorted_tuples(job(spark, inputs.add("game_scores", []))) == []
