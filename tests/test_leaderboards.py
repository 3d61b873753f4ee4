import random
from bisect import bisect_left, bisect_right

import pytest

from millrace.plans import leaderboards, leaderboards_sql
from millrace.streaming import final_results_sql
from millrace.streaming import leaderboards as streams
from tests.comparing import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.inputs import timestamp_at, count_batches, split_into_reversed_thirds

BATCH_JOBS = {
    leaderboards.top_teams: leaderboards_sql.TOP_TEAMS,
    leaderboards.top_players: leaderboards_sql.TOP_PLAYERS,
    leaderboards.hot_streaks: leaderboards_sql.HOT_STREAKS,
    leaderboards.team_mvps: leaderboards_sql.TEAM_MVPS,
    leaderboards.leaderboards_rebuild: leaderboards_sql.DASHBOARD_BOARDS,
    leaderboards.robots_per_board: leaderboards_sql.ROBOTS_PER_BOARD,
    leaderboards.team_contributions: leaderboards_sql.TEAM_CONTRIBUTIONS,
    leaderboards.player_trailing_averages: leaderboards_sql.TRAILING_AVERAGES,
    leaderboards.leaderboard_changelog: leaderboards_sql.TOP_PLAYERS_CHANGELOG,
    leaderboards.score_validation: leaderboards_sql.SCORE_RULE_FAILURES,
    leaderboards.score_dependency_audit: leaderboards_sql.IDENTITY_VIOLATIONS,
    leaderboards.score_gap_stats: leaderboards_sql.PLAYING_PACE,
    leaderboards.score_arrival_lag: leaderboards_sql.ARRIVAL_LAG,
    leaderboards.team_peak_concurrency: leaderboards_sql.TEAM_PEAKS,
}
STREAM_JOBS = {
    streams.stream_top_teams: leaderboards_sql.TOP_TEAMS,
    streams.stream_top_players: leaderboards_sql.TOP_PLAYERS,
    streams.stream_team_mvps: leaderboards_sql.TEAM_MVPS,
    streams.stream_player_totals_ttl: final_results_sql.EXPIRING_PLAYER_TOTALS,
}


def score(
    offset,
    user="USR-000001",
    points=1,
    millis=1,
    team="0000000001",
    team_name="Red-Fox",
    arrival=0,
    event_type="normal",
):
    return (
        user,
        team,
        team_name,
        points,
        millis,
        event_type,
        0,
        offset,
        timestamp_at(arrival),
    )


def make_edge_case_scores(count=1500):
    """Generate scores in arrival order, skewed to one player and team, with ties, negative points, late events, clock skew and idle gaps."""
    rng = random.Random(7)
    users = [f"USR-{n:06}" for n in range(30)] + [
        "RBT-000031",
        "rbt-32",
        "",
        "ÜSR-33\n",
        "😀",
        "\uffee",
    ]
    rows, arrival_seconds = [], 0
    for offset in range(count):
        arrival_seconds += rng.choices([0, 0.5, 1, 2000], [300, 400, 300, 4])[0]
        user = users[0] if rng.random() < 0.33 else rng.choice(users)
        team = (
            0
            if rng.random() < 0.33
            else (users.index(user) + (rng.random() < 0.05)) % 14
        )
        delay = rng.choices([0, 2, 5, 7, 10, 60, 200, -8], [70, 5, 5, 5, 4, 3, 5, 3])[0]
        points = 0 if team == 13 else rng.randint(-15, 21)
        team_name = rng.choices(
            [f"Team-{'Abcde'[: 2 + team % 4]}", "renamed é"], [99, 1]
        )[0]
        event_type = rng.choices(["normal", "late", "LATE"], [90, 8, 2])[0]
        partition = (users.index(user) + (rng.random() < 0.1)) % 3
        event_time_ms = int((arrival_seconds - delay) * 1000)
        rows.append(
            (
                user,
                f"{team:010}",
                team_name,
                points,
                event_time_ms,
                event_type,
                partition,
                offset * 97,
                timestamp_at(arrival_seconds),
            )
        )
    return rows


@pytest.mark.parametrize("job", [*BATCH_JOBS, *STREAM_JOBS])
def test_sample_matches_sql(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir), run_sql({**BATCH_JOBS, **STREAM_JOBS}[job], sample_dir)
    )


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_edge_case_scores_match_sql(spark, inputs, job):
    inputs.add("game_scores", make_edge_case_scores())
    assert_same_rows(job(spark, inputs.dir), run_sql(BATCH_JOBS[job], inputs.dir))


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streams_match_sql_after_restarts_and_replays(spark, inputs, output_dir, job):
    result_df = inputs.feed(
        "game_scores",
        split_into_reversed_thirds(make_edge_case_scores()),
        lambda: job(spark, inputs.dir, output_dir),
        output_dir,
    )
    assert_same_rows(result_df, run_sql(STREAM_JOBS[job], inputs.dir))


def test_idle_player_reenters_leaderboard_when_leader_total_drops(
    spark, inputs, output_dir
):
    initial_batch = [score(n, f"player-{n}", points=n) for n in range(1, 14)]
    batches = [
        initial_batch,
        [score(14, "player-1", points=50)],
        [score(15, "player-13", points=-13)],
    ]
    rankings = []
    for batch in batches:
        leaderboard_df = streams.stream_top_players(
            spark, inputs.add("game_scores", batch), output_dir
        )
        rankings.append(
            [
                int(user.removeprefix("player-"))
                for _, user in to_sorted_tuples(leaderboard_df, "rnk", "user_id")
            ]
        )
    assert rankings == [
        [*range(13, 3, -1)],
        [1, *range(13, 4, -1)],
        [1, *range(12, 3, -1)],
    ]


def test_hot_streak_stream_drops_late_scores_consistently_across_restarts(
    spark, inputs, output_dir
):
    scores = make_edge_case_scores()
    leaderboard_df = inputs.feed(
        "game_scores",
        split_into_reversed_thirds(scores),
        lambda: streams.stream_hot_streaks(spark, inputs.dir, output_dir),
        output_dir,
    )
    assert_same_rows(
        leaderboard_df,
        run_sql(final_results_sql.HOT_STREAKS_WITHOUT_LATE_SCORES, inputs.dir),
    )

    late_offsets = []
    for index, (user, _, _, _, event_time_ms, _, partition, offset, _) in enumerate(
        scores
    ):
        preceding_rows = [row for row in scores[:index] if row[6] == partition]
        watermark = max((row[4] for row in preceding_rows), default=0) - 5000
        if any(
            row[0] == user and event_time_ms <= row[4] <= watermark
            for row in preceding_rows
        ):
            late_offsets.append((offset,))
    assert late_offsets
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{output_dir}/dropped_scores"), "record_offset"
        )
        == late_offsets
    )


def test_trailing_averages_match_sql_for_hot_keys(spark, inputs, monkeypatch):
    monkeypatch.setattr(leaderboards, "BUSY_PLAYER_SCORES", 20)
    monkeypatch.setattr(leaderboards, "MAX_BUSY_PLAYERS", 12)
    averages_df = leaderboards.player_trailing_averages(
        spark, inputs.add("game_scores", make_edge_case_scores())
    )
    assert_same_rows(
        averages_df, run_sql(leaderboards_sql.TRAILING_AVERAGES, inputs.dir)
    )


def test_hot_streak_window_bounds_are_inclusive(spark, inputs):
    history = [(100, 39_999), (1, 40_000), (1, 89_999), (4, 90_000), (6, 100_000)]
    inputs.add(
        "game_scores",
        [
            score(n, points=points, millis=event_time_ms)
            for n, (points, event_time_ms) in enumerate(history)
        ],
    )
    assert to_sorted_tuples(leaderboards.hot_streaks(spark, inputs.dir)) == [
        (1, "USR-000001", 5.0, 3.0, 5 / 3)
    ]


def test_rebuild_removes_stale_ranks(spark, sample_dir, inputs, output_dir):
    leaderboards.leaderboards_rebuild(spark, sample_dir, output_dir)
    leaderboards_df = leaderboards.leaderboards_rebuild(
        spark, inputs.add("game_scores", [score(0)]), output_dir
    )
    assert to_sorted_tuples(leaderboards_df, "rnk") == [(1,)] * 4


def test_changelog_retracts_updated_and_deleted_ranks(spark):
    old_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c")], "rnk int, user_id string"
    )
    new_df = spark.createDataFrame(
        [(1, "a"), (2, None), (4, "d")], "rnk int, user_id string"
    )
    expected = [(2, "+U", None), (2, "-U", "b"), (3, "-D", "c"), (4, "+I", "d")]
    assert (
        to_sorted_tuples(leaderboards.build_retract_changelog(old_df, new_df))
        == expected
    )


def test_quarantines_invalid_scores_with_failed_rules(spark, inputs, output_dir):
    inputs.add("game_scores", [score(0), score(1, user="USR-000001\n", points=21)])
    leaderboards.score_validation(spark, inputs.dir, output_dir)
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_scores")
    assert to_sorted_tuples(rejected_df, "record_offset", "failed_rules") == [
        (1, ["user_id", "score"])
    ]


def test_lag_quantiles_are_within_rank_error_bound(spark, sample_dir):
    exact_lags = run_sql(
        """
        SELECT date_trunc('hour', record_ts) AS hour, event_type,
               list_sort(list(epoch_ms(record_ts) - event_time_millis)) AS lags
        FROM game_scores GROUP BY ALL
        """,
        sample_dir,
    )
    lags_by_group = {
        (row["hour"], row["event_type"]): row["lags"] for row in to_records(exact_lags)
    }
    estimates = to_records(leaderboards.score_lag_quantiles(spark, sample_dir))
    assert len(estimates) == len(lags_by_group)
    for row in estimates:
        lags = lags_by_group[row["hour_start"], row["event_type"]]
        assert row["records"] == len(lags)
        for column, quantile in [("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)]:
            ranks = range(
                bisect_left(lags, row[column]) + 1, bisect_right(lags, row[column]) + 1
            )
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= 0.001 * len(lags) + 1
            )


def test_player_total_is_evicted_from_state_after_exactly_one_idle_hour(
    spark, inputs, output_dir
):
    arrivals = [
        ("a", 0),
        ("a", 3599.999999),
        ("a", 7199.999999),
        ("b", 7200),
        ("c", 10799.999999),
    ]
    inputs.add(
        "game_scores",
        [score(n, user, arrival=seconds) for n, (user, seconds) in enumerate(arrivals)],
    )
    totals_df = streams.stream_player_totals_ttl(spark, inputs.dir, output_dir)
    expected = [("a", 1, True), ("a", 2, True), ("b", 1, False), ("c", 1, False)]
    assert to_sorted_tuples(totals_df, "user_id", "scores", "expired") == expected
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/ended_totals"), "user_id", "scores"
    ) == [("a", 1), ("a", 2)]


def test_player_totals_include_scores_from_lagging_partition(spark, inputs, output_dir):
    batches = [
        [("a", 0), ("a", 5000), ("b", 20_000)],
        [("lagging", 100), ("a", 2500), ("b", 17_000)],
    ]
    for batch in batches:
        inputs.add(
            "game_scores",
            [score(seconds, user, arrival=seconds) for user, seconds in batch],
        )
        totals_df = streams.stream_player_totals_ttl(spark, inputs.dir, output_dir)
    assert to_sorted_tuples(totals_df, "user_id", "scores", "expired") == [
        ("a", 3, True),
        ("b", 2, False),
        ("lagging", 1, True),
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (streams.stream_hot_streaks, final_results_sql.HOT_STREAKS_WITHOUT_LATE_SCORES),
        (streams.stream_player_totals_ttl, final_results_sql.EXPIRING_PLAYER_TOTALS),
    ],
    ids=["hot_streaks", "totals"],
)
def test_backlog_split_into_micro_batches_matches_sql(
    spark, inputs, output_dir, job, sql
):
    result_df = job(
        spark,
        inputs.add_backlog("game_scores", make_edge_case_scores(), files=7),
        output_dir,
        batch_records=510,
    )
    assert_same_rows(result_df, run_sql(sql, inputs.dir))
    assert count_batches(output_dir) == 3
