"""Batch leaderboards and data quality audits for mobile game scores.

Late and duplicate records are included. The streaming leaderboards are in `millrace.streaming.leaderboards`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.running import with_running_aggregates
from millrace.sources.schemas import GAME_SCORES
from millrace.sources.tables import (
    AtomicTable,
    ensure_checkpoint_dir,
    create_local_dataframe,
    new_run_dir,
)

BOARD_SIZE = 10

# Trailing window durations. A player is on a hot streak when their short-term average exceeds their long-term average.
SHORT_TERM_MS = 10_000
LONG_TERM_MS = 60_000

# User ID prefixes for robot and human players, and the maximum number of concurrent players per team.
ROBOT_PREFIX = "RBT"
PERSON_PREFIX = "USR"
TEAM_LIMIT = 15

# Players with more score records than this threshold are treated as skewed keys. Capping their number bounds the
# broadcast size, and any player beyond the cap accounts for at most 1/10,000 of the records.
BUSY_PLAYER_SCORES = 20_000
MAX_BUSY_PLAYERS = 10_000

# DDL schema of each leaderboard table.
BOARD_COLUMNS = {
    "top_teams": "rnk bigint, team_id string, team_name string, total_score bigint",
    "top_players": "rnk bigint, user_id string, team_name string, total_score bigint",
    "hot_streaks": "rnk bigint, user_id string, short_term_avg double, long_term_avg double, hotness double",
    "team_mvps": """
        rnk bigint, user_id string, team_name string, player_total bigint, team_total bigint, contrib_ratio double
    """,
}

# The (label, value) columns that the dashboard displays for each leaderboard.
DASHBOARD_COLUMNS = {
    "top_teams": ("team_name", "total_score"),
    "top_players": ("user_id", "total_score"),
    "hot_streaks": ("user_id", "hotness"),
    "team_mvps": ("user_id", "contrib_ratio"),
}


def board_table(spark: SparkSession, boards_dir: str, board: str) -> AtomicTable:
    """Return the table that stores a leaderboard, with one row per rank."""
    return AtomicTable(spark, f"{boards_dir}/{board}", BOARD_COLUMNS[board])


def read_board(spark: SparkSession, boards_dir: str, board: str) -> DataFrame:
    """Read a leaderboard's current snapshot, which is consistent even during a refresh or after a failed one."""
    return create_local_dataframe(
        spark, board_table(spark, boards_dir, board).read(), BOARD_COLUMNS[board]
    )


def top_teams(spark: SparkSession, data_dir: str, size: int = BOARD_SIZE) -> DataFrame:
    """Rank the teams with the highest total score."""
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    # Grouping by team_name lets the large first stage use a hash aggregate; max() on a string needs a sort aggregate.
    return rank_teams(
        scores.groupBy("team_id", "team_name").agg(F.sum("score").alias("score")), size
    )


def rank_teams(scores: DataFrame, size: int) -> DataFrame:
    """Build the top-teams leaderboard from raw or pre-aggregated scores."""
    totals = scores.groupBy("team_id").agg(
        F.max("team_name").alias("team_name"), F.sum("score").alias("total_score")
    )
    sort_cols = [F.desc("total_score"), "team_name", "team_id"]
    # Apply the limit first so that each task keeps only its top N rows and the window ranks only the final N.
    rank = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return totals.orderBy(*sort_cols).limit(size).select(rank.alias("rnk"), "*")


def top_players(
    spark: SparkSession, data_dir: str, size: int = BOARD_SIZE
) -> DataFrame:
    """Rank the players with the highest total score across all teams they played for."""
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    return rank_players(
        scores.groupBy("user_id", "team_name").agg(F.sum("score").alias("score")), size
    )


def rank_players(scores: DataFrame, size: int) -> DataFrame:
    """Build the top-players leaderboard from raw or pre-aggregated scores."""
    totals = scores.groupBy("user_id").agg(
        F.max("team_name").alias("team_name"), F.sum("score").alias("total_score")
    )
    sort_cols = [F.desc("total_score"), "user_id"]
    rank = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return totals.orderBy(*sort_cols).limit(size).select(rank.alias("rnk"), "*")


def hot_streaks(
    spark: SparkSession, data_dir: str, size: int = BOARD_SIZE
) -> DataFrame:
    """Rank players by the ratio of their latest 10-second average score to their latest 60-second average."""
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    recent_scores = filter_to_long_term_window(scores.withColumn("plays", F.lit(1)))
    return rank_hot_streaks(
        recent_scores.groupBy("user_id").agg(*window_average_aggregates()), size
    )


def filter_to_long_term_window(scores: DataFrame) -> DataFrame:
    """Keep scores within `LONG_TERM_MS` of each player's latest event, adding the time difference as ``age_ms``."""
    event_time = F.col("event_time_millis")
    latest_times = scores.groupBy("user_id").agg(F.max(event_time).alias("latest"))
    # Including the time bucket in the join key spreads a skewed player's rows across many tasks.
    latest_bucket = F.floor(F.col("latest") / LONG_TERM_MS)
    recent_buckets = latest_times.withColumn(
        "term", F.explode(F.array(latest_bucket - 1, latest_bucket))
    )
    return (
        scores.withColumn("term", F.floor(event_time / LONG_TERM_MS))
        .join(recent_buckets, ["user_id", "term"])
        .select(*scores.columns, (F.col("latest") - event_time).alias("age_ms"))
        .filter(F.col("age_ms") <= LONG_TERM_MS)
    )


def window_average_aggregates() -> list[Column]:
    """Return aggregate expressions for a player's short-term and long-term average scores.

    They apply to the output of `filter_to_long_term_window`, where each row holds the sum of ``plays`` scores.
    """
    is_short_term = F.col("age_ms") <= SHORT_TERM_MS
    short_term_avg = F.sum(F.when(is_short_term, F.col("score"))) / F.sum(
        F.when(is_short_term, F.col("plays"))
    )
    return [
        short_term_avg.alias("short_term_avg"),
        (F.sum("score") / F.sum("plays")).alias("long_term_avg"),
    ]


def rank_hot_streaks(averages: DataFrame, size: int) -> DataFrame:
    """Build the hot-streaks leaderboard from the per-player results of `window_average_aggregates`."""
    players = (
        averages.select("user_id", "short_term_avg", "long_term_avg")
        .filter(F.col("long_term_avg") > 0)
        .withColumn("hotness", F.col("short_term_avg") / F.col("long_term_avg"))
    )
    # Round so that floating-point error does not break ties between equal ratios.
    sort_cols = [F.round("hotness", 9).desc(), "user_id"]
    rank = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return players.orderBy(*sort_cols).limit(size).select(rank.alias("rnk"), "*")


def team_mvps(spark: SparkSession, data_dir: str, size: int = BOARD_SIZE) -> DataFrame:
    """Rank the teams' top scorers by their share of the team's total."""
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    player_totals = (
        scores.groupBy("team_id", "user_id", "team_name")
        .agg(F.sum("score").alias("score"))
        .groupBy("team_id", "user_id")
        .agg(
            F.max("team_name").alias("team_name"), F.sum("score").alias("player_total")
        )
    )
    return rank_team_mvps(get_top_scorers(player_totals), size)


def get_top_scorers(player_totals: DataFrame) -> DataFrame:
    """Return each team's top scorer and total score, given one ``player_total`` per team and player."""
    return player_totals.groupBy("team_id").agg(
        F.min_by("user_id", F.struct(-F.col("player_total"), "user_id")).alias(
            "user_id"
        ),
        F.max("team_name").alias("team_name"),
        F.max("player_total").alias("player_total"),
        F.sum("player_total").alias("team_total"),
    )


def rank_team_mvps(teams: DataFrame, size: int) -> DataFrame:
    """Build the MVP leaderboard from the output of `get_top_scorers`, keeping only teams with a positive total."""
    mvps = teams.filter(F.col("team_total") > 0).withColumn(
        "contrib_ratio", F.col("player_total") / F.col("team_total")
    )
    sort_cols = [F.desc("contrib_ratio"), "user_id", "team_id"]
    rank = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return (
        mvps.orderBy(*sort_cols)
        .limit(size)
        .select(rank.alias("rnk"), "*")
        .drop("team_id")
    )


def leaderboards_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and overwrite all four leaderboard tables, then read them back in the dashboard format."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_dir(spark, "leaderboards")
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    totals = (
        scores.groupBy("team_id", "user_id", "team_name")
        .agg(F.sum("score").alias("score"))
        .groupBy("team_id", "user_id")
        .agg(F.max("team_name").alias("team_name"), F.sum("score").alias("score"))
        .checkpoint()
    )
    boards = {
        "top_teams": rank_teams(totals, BOARD_SIZE),
        "top_players": rank_players(totals, BOARD_SIZE),
        "hot_streaks": hot_streaks(spark, data_dir),
        "team_mvps": rank_team_mvps(
            get_top_scorers(totals.withColumnRenamed("score", "player_total")),
            BOARD_SIZE,
        ),
    }
    dashboard_dfs = []
    for name, board in boards.items():
        board_table(spark, output_dir, name).replace(
            [row.asDict() for row in board.collect()]
        )
        label_col, value_col = DASHBOARD_COLUMNS[name]
        dashboard_dfs.append(
            read_board(spark, output_dir, name).select(
                F.lit(name).alias("board"),
                "rnk",
                F.col(label_col).alias("label"),
                F.col(value_col).cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, dashboard_dfs)


def robots_per_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the robots on the top-players and hot-streaks leaderboards."""
    counts = [
        F.count("*").alias("players"),
        F.count_if(F.col("user_id").startswith(ROBOT_PREFIX)).alias("robots"),
    ]
    top_player_counts = top_players(spark, data_dir).agg(
        F.lit("top_players").alias("board"), *counts
    )
    hot_streak_counts = hot_streaks(spark, data_dir).agg(
        F.lit("hot_streaks").alias("board"), *counts
    )
    return top_player_counts.unionByName(hot_streak_counts)


def team_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's total score per team, share of the team total and rank within the team."""
    ensure_checkpoint_dir(spark)
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    totals = (
        scores.groupBy("team_id", "user_id", "team_name")
        .agg(F.sum("score").alias("score"))
        .groupBy("team_id", "user_id")
        .agg(
            F.max("team_name").alias("team_name"), F.sum("score").alias("player_total")
        )
    )

    # Rank large teams in evenly sized range partitions to avoid skew. Checkpoint to pin the sampled range boundaries.
    sort_cols = [F.desc("player_total"), "user_id"]
    sliced = (
        totals.repartitionByRange("team_id", *sort_cols)
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    team_window = Window.partitionBy("team_id")
    slice_stats = (
        sliced.groupBy("team_id", "slice")
        .agg(
            F.count("*").alias("players"),
            F.sum("player_total").alias("total"),
            F.max("team_name").alias("name"),
        )
        .select(
            "team_id",
            "slice",
            F.max("name").over(team_window).alias("team_name"),
            F.sum("total").over(team_window).alias("team_total"),
            (
                F.sum("players").over(team_window.orderBy("slice")) - F.col("players")
            ).alias("players_ahead"),
        )
        .filter(F.col("team_total") > 0)
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("team_id", "slice").orderBy(*sort_cols)
    )
    return (
        sliced.drop("team_name")
        .join(slice_stats, ["team_id", "slice"])
        .select(
            "team_id",
            "user_id",
            "team_name",
            "player_total",
            "team_total",
            (F.col("player_total") / F.col("team_total")).alias("contrib_ratio"),
            (F.col("players_ahead") + rank_in_slice).alias("team_rnk"),
        )
    )


def player_trailing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's trailing 10- and 60-second event-time averages for each score, with inclusive bounds.

    Most scores need a single shuffle, partitioned by player and ten-minute bucket. For skewed players a bucket could
    still overload a task, so their scores are pre-aggregated per millisecond and the averages are joined back.
    """
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    time_ms = F.col("event_time_millis")
    bucket_ms = 10 * LONG_TERM_MS
    event_bucket = F.floor(time_ms / bucket_ms)
    bucket_window = Window.partitionBy("user_id", "block").orderBy(time_ms)

    def trailing_average(duration_ms: int) -> Column:
        # Spark updates an expanding frame incrementally but recomputes a sliding one, so subtract two cumulative sums.
        expired_window = bucket_window.rangeBetween(
            Window.unboundedPreceding, -duration_ms - 1
        )
        score_sum = F.sum("score").over(bucket_window) - F.coalesce(
            F.sum("score").over(expired_window), F.lit(0)
        )
        play_count = F.sum("plays").over(bucket_window) - F.coalesce(
            F.sum("plays").over(expired_window), F.lit(0)
        )
        return score_sum / play_count

    def with_trailing_averages(df: DataFrame) -> DataFrame:
        # Replicate each bucket's last minute into the next bucket so its first rows have a full lookback window.
        return (
            df.withColumn(
                "block",
                F.explode(
                    F.sequence(
                        event_bucket, F.floor((time_ms + LONG_TERM_MS) / bucket_ms)
                    )
                ),
            )
            .withColumns(
                {
                    "short_term_avg": trailing_average(SHORT_TERM_MS),
                    "long_term_avg": trailing_average(LONG_TERM_MS),
                }
            )
            .filter(F.col("block") == event_bucket)
        )

    counts = (
        scores.groupBy("user_id").count().filter(F.col("count") > BUSY_PLAYER_SCORES)
    )
    skewed_keys = F.broadcast(
        counts.orderBy(F.desc("count"), "user_id").limit(MAX_BUSY_PLAYERS)
    )
    unskewed_df = with_trailing_averages(
        scores.join(skewed_keys, "user_id", "left_anti").withColumn("plays", F.lit(1))
    )

    skewed_df = scores.join(skewed_keys, "user_id", "left_semi")
    totals_per_ms = skewed_df.groupBy("user_id", time_ms).agg(
        F.sum("score").alias("score"), F.count("*").alias("plays")
    )
    skewed_df = skewed_df.join(
        with_trailing_averages(totals_per_ms), ["user_id", "event_time_millis"]
    )

    columns = [
        "partition_id",
        "record_offset",
        "user_id",
        "event_time_millis",
        "short_term_avg",
        "long_term_avg",
    ]
    return unskewed_df.select(columns).unionByName(skewed_df.select(columns))


def leaderboard_changelog(
    spark: SparkSession, data_dir: str, size: int = BOARD_SIZE
) -> DataFrame:
    """Return a retract changelog of the top-players leaderboard for each minute of arrival time.

    To avoid a cross join of players and minutes, minutes are grouped into aligned dyadic intervals (``run``) of
    1, 2, 4, ... minutes. Each running total is valid for a range of minutes and is assigned to the few intervals
    that exactly cover that range. Each interval keeps only its top N players. A minute belongs to one interval of
    each width, so its leaderboard is the top N across those intervals. The result is exact even when totals decrease.
    """
    ensure_checkpoint_dir(spark)
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    epoch_minute = F.floor(F.unix_seconds("record_ts") / 60)
    first, last = (
        scores.agg(
            F.min(epoch_minute).alias("first"), F.max(epoch_minute).alias("last")
        )
        .fillna(0)
        .first()
    )
    scores = scores.withColumn("minute", epoch_minute - first)
    widths = [2**level for level in range((last - first).bit_length() + 1)]

    player_window = Window.partitionBy("user_id").orderBy("minute")
    running_totals = (
        scores.groupBy("user_id", "minute", "team_name")
        .agg(F.sum("score").alias("score"))
        .select(
            "user_id",
            F.max("team_name").over(player_window).alias("team_name"),
            F.sum("score").over(player_window).alias("total_score"),
            F.col("minute").alias("since"),
            F.lead("minute", default=widths[-1]).over(player_window).alias("until"),
        )
    )

    # At each width, intervals `low` to `high - 1` lie inside the validity range. Wider intervals cover all of them
    # except at most one unpaired interval at each end.
    low = F.ceil(F.col("since") / F.col("width"))
    high = F.floor(F.col("until") / F.col("width"))
    sort_cols = [F.desc("total_score"), "user_id"]
    interval_leaders = (
        running_totals.withColumn("width", F.explode(F.lit(widths)))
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
            F.row_number().over(Window.partitionBy("width", "run").orderBy(*sort_cols)),
        )
        .filter(F.col("rnk") <= size)
    )
    boards = (
        scores.select("minute")
        .distinct()
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("run", F.floor(F.col("minute") / F.col("width")))
        .join(interval_leaders, ["width", "run"])
        .withColumn(
            "rnk", F.row_number().over(Window.partitionBy("minute").orderBy(*sort_cols))
        )
        .filter(F.col("rnk") <= size)
        .select(
            F.timestamp_seconds((F.col("minute") + first) * 60).alias("minute_start"),
            F.col("rnk").cast("bigint"),
            "user_id",
            "team_name",
            "total_score",
        )
        .checkpoint()
    )

    next_minute = F.lead("minute_start").over(
        Window.partitionBy("rnk").orderBy("minute_start")
    )
    previous_boards = boards.withColumn("minute_start", next_minute).filter(
        F.col("minute_start").isNotNull()
    )
    return build_retract_changelog(previous_boards, boards, ["minute_start", "rnk"])


def build_retract_changelog(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = ("rnk",)
) -> DataFrame:
    """Diff two leaderboard snapshots into rows of ``kind`` ``+I`` (insert), ``-U``/``+U`` (update) or ``-D`` (delete).

    A consumer that upserts on the keys can skip the ``-U`` rows.
    """
    entry = F.struct(*[name for name in new_df.columns if name not in keys])
    before, after = F.col("before"), F.col("after")
    retraction = F.struct(
        F.when(after.isNull(), "-D").otherwise("-U").alias("kind"),
        before.alias("entry"),
    )
    addition = F.struct(
        F.when(before.isNull(), "+I").otherwise("+U").alias("kind"),
        after.alias("entry"),
    )
    return (
        old_df.select(*keys, entry.alias("before"))
        .join(new_df.select(*keys, entry.alias("after")), list(keys), "full")
        .filter(~before.eqNullSafe(after))
        .select(*keys, F.inline(F.array(retraction, addition)))
        .filter(F.col("entry").isNotNull())
        .select(*keys, "kind", "entry.*")
    )


def score_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count failures per validation rule and quarantine the invalid records in ``rejected_scores``."""
    output_dir = output_dir or new_run_dir(spark, "score-validation")
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    # Format and range constraints that the leaderboards rely on.
    rules = {
        "user_id": F.col("user_id").rlike(r"\A(USR|RBT)-[0-9]{6,}\z"),
        "team_id": F.col("team_id").rlike(r"\A[0-9]{10}\z"),
        "team_name": F.col("team_name").rlike(r"\A[A-Z][a-z]+-[A-Z][a-z]+\z"),
        "event_type": F.col("event_type").isin("normal", "late"),
        "score": F.col("score").between(0, 20),
        "event_time_millis": F.col("event_time_millis") > 0,
    }
    failures = [
        F.when(is_valid, None).otherwise(name) for name, is_valid in rules.items()
    ]
    rejected = scores.filter(F.coalesce(*failures).isNotNull())
    rejected = rejected.withColumn("failed_rules", F.array_compact(F.array(*failures)))
    rejected.write.parquet(f"{output_dir}/rejected_scores", mode="overwrite")

    return (
        spark.read.schema(rejected.schema)
        .parquet(f"{output_dir}/rejected_scores")
        .agg(
            *[
                F.count_if(F.array_contains("failed_rules", name)).alias(name)
                for name in rules
            ]
        )
        .unpivot([], list(rules), "rule", "failed_rows")
        .select(
            "rule",
            F.lit(scores.count()).cast("bigint").alias("checked_rows"),
            "failed_rows",
        )
    )


def score_dependency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependency violations: players with multiple teams and team IDs with multiple names."""
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    rules = {
        "one_team_per_player": ("user_id", "team_id"),
        "one_name_per_team": ("team_id", "team_name"),
    }
    dependency_structs = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(key_col).alias("id"),
            F.col(dependent_col).alias("value"),
        )
        for rule, (key_col, dependent_col) in rules.items()
    ]
    return (
        scores.groupBy("user_id", "team_id", "team_name")
        .count()
        .select(F.inline(F.array(*dependency_structs)), "count")
        .groupBy("rule", "id")
        .agg(
            F.sum("count").alias("records"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def score_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare robots and humans by the mean time between a player's consecutive ``normal`` events."""
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    # A player's gaps sum to their maximum event time minus their minimum, so no sort is needed.
    elapsed_seconds = (F.max("event_time_millis") - F.min("event_time_millis")) / 1000
    player_gaps = (
        scores.filter(F.col("event_type") == "normal")
        .groupBy("user_id")
        .agg((F.count("*") - 1).alias("gaps"), elapsed_seconds.alias("elapsed_seconds"))
    )
    player_class = (
        F.when(F.col("user_id").startswith(ROBOT_PREFIX), "robot")
        .when(F.col("user_id").startswith(PERSON_PREFIX), "person")
        .otherwise("other")
    )
    return player_gaps.groupBy(player_class.alias("player_class")).agg(
        F.count("*").alias("players"),
        F.sum("gaps").alias("gaps"),
        F.try_divide(F.sum("elapsed_seconds"), F.sum("gaps")).alias("mean_gap_seconds"),
    )


def score_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag statistics per event type. Lag can be negative if a device clock runs ahead."""
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    lag_ms = F.unix_millis("record_ts") - F.col("event_time_millis")
    return scores.groupBy("event_type").agg(
        F.count("*").alias("records"),
        (F.count("*") / scores.count()).alias("share"),
        F.avg(lag_ms).alias("mean_lag_ms"),
        F.min(lag_ms).alias("min_lag_ms"),
        F.max(lag_ms).alias("max_lag_ms"),
    )


def score_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival lag percentiles, for tuning watermark delays and state TTLs.

    Each percentile is an observed lag value, with a rank error of at most 0.05%.
    """
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    lag_ms = F.unix_millis("record_ts") - F.col("event_time_millis")
    percentiles = F.percentile_approx(lag_ms, [0.5, 0.95, 0.99], accuracy=2_000)
    return scores.groupBy(
        F.window("record_ts", "1 hour").start.alias("hour_start"), "event_type"
    ).agg(
        F.count("*").alias("records"),
        percentiles[0].alias("p50_ms"),
        percentiles[1].alias("p95_ms"),
        percentiles[2].alias("p99_ms"),
    )


def team_peak_concurrency(
    spark: SparkSession, data_dir: str, limit: int = TEAM_LIMIT
) -> DataFrame:
    """Compute each team's peak number of concurrent players and flag teams that exceed the limit.

    A player is active from their first to their last score, inclusive, ignoring ``late`` events (buffered offline).
    """
    ensure_checkpoint_dir(spark)
    scores = spark.read.schema(GAME_SCORES).parquet(f"{data_dir}/game_scores.parquet")
    active_intervals = (
        scores.filter(F.col("event_type") != "late")
        .groupBy("team_id", "user_id")
        .agg(
            F.min("event_time_millis").alias("first"),
            F.max("event_time_millis").alias("last"),
        )
    )
    start_event = F.struct(F.col("first").alias("moment"), F.lit(1).alias("step"))
    end_event = F.struct((F.col("last") + 1).alias("moment"), F.lit(-1).alias("step"))
    concurrency_deltas = (
        active_intervals.select("team_id", F.inline(F.array(start_event, end_event)))
        .groupBy("team_id", "moment")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("joiners")
        )
        .checkpoint()
    )
    active_counts = with_running_aggregates(
        concurrency_deltas,
        {"active": F.col("step")},
        F.sum,
        keys=["team_id"],
        order=["moment"],
        block=F.floor(F.col("moment") / 600_000),
    )
    return active_counts.groupBy("team_id").agg(
        F.sum("joiners").alias("players"),
        F.max("active").alias("peak_players"),
        F.min_by("moment", F.struct(-F.col("active"), "moment")).alias(
            "first_peak_millis"
        ),
        (F.max("active") > limit).alias("over_limit"),
    )
