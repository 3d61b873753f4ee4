"""The results of the leaderboard jobs in plain DuckDB SQL, written for clarity. The tests compare the two."""

TOP_TEAMS = """
SELECT row_number() OVER (ORDER BY total_score DESC, team_name, team_id) AS rnk, *
FROM (SELECT team_id, max(team_name) AS team_name, sum(score)::BIGINT AS total_score FROM game_scores GROUP BY 1)
QUALIFY rnk <= 10
"""

TOP_PLAYERS = """
SELECT row_number() OVER (ORDER BY total_score DESC, user_id) AS rnk, *
FROM (SELECT user_id, max(team_name) AS team_name, sum(score)::BIGINT AS total_score FROM game_scores GROUP BY 1)
QUALIFY rnk <= 10
"""

HOT_STREAK_RANKING = """
SELECT row_number() OVER (ORDER BY round(short_term_avg / long_term_avg, 9) DESC, user_id) AS rnk,
       *, short_term_avg / long_term_avg AS hotness
FROM (
    SELECT user_id, avg(score) FILTER (age <= 10000) AS short_term_avg, avg(score) AS long_term_avg
    FROM (SELECT *, max(event_time_millis) OVER (PARTITION BY user_id) - event_time_millis AS age FROM counted)
    WHERE age <= 60000 GROUP BY 1
)
WHERE long_term_avg > 0 QUALIFY rnk <= 10
"""

HOT_STREAKS = f"WITH counted AS (FROM game_scores) {HOT_STREAK_RANKING}"

TEAM_CONTRIBUTIONS = """
SELECT team_id, user_id, team_name, player_total, team_total, player_total / team_total AS contrib_ratio,
       row_number() OVER (PARTITION BY team_id ORDER BY player_total DESC, user_id) AS team_rnk
FROM (SELECT team_id, user_id, sum(score)::BIGINT AS player_total FROM game_scores GROUP BY ALL)
JOIN (SELECT team_id, max(team_name) AS team_name, sum(score)::BIGINT AS team_total FROM game_scores GROUP BY 1)
USING (team_id)
WHERE team_total > 0
"""

TEAM_MVPS = f"""
SELECT row_number() OVER (ORDER BY contrib_ratio DESC, user_id, team_id) AS rnk, * EXCLUDE (team_id, team_rnk)
FROM ({TEAM_CONTRIBUTIONS}) WHERE team_rnk = 1 QUALIFY rnk <= 10
"""

DASHBOARD_BOARDS = f"""
SELECT 'top_teams' AS board, rnk, team_name AS label, total_score::DOUBLE AS value FROM ({TOP_TEAMS})
UNION ALL SELECT 'top_players', rnk, user_id, total_score FROM ({TOP_PLAYERS})
UNION ALL SELECT 'hot_streaks', rnk, user_id, hotness FROM ({HOT_STREAKS})
UNION ALL SELECT 'team_mvps', rnk, user_id, contrib_ratio FROM ({TEAM_MVPS})
"""

ROBOTS_PER_BOARD = f"""
SELECT 'top_players' AS board, count(*) AS players, count(*) FILTER (user_id LIKE 'RBT%') AS robots
FROM ({TOP_PLAYERS})
UNION ALL SELECT 'hot_streaks', count(*), count(*) FILTER (user_id LIKE 'RBT%') FROM ({HOT_STREAKS})
"""

TRAILING_AVERAGES = """
SELECT partition_id, record_offset, user_id, event_time_millis,
       avg(score) OVER (player RANGE 10000 PRECEDING) AS short_term_avg,
       avg(score) OVER (player RANGE 60000 PRECEDING) AS long_term_avg
FROM game_scores WINDOW player AS (PARTITION BY user_id ORDER BY event_time_millis)
"""

TOP_PLAYERS_CHANGELOG = """
WITH gains AS (
    SELECT date_trunc('minute', record_ts) AS gained_in, user_id, max(team_name) AS name, sum(score) AS gain
    FROM game_scores GROUP BY ALL
), boards AS (
    SELECT minute_start, {'user_id': user_id, 'team_name': max(name), 'total_score': sum(gain)::BIGINT} AS entry,
           row_number() OVER (PARTITION BY minute_start ORDER BY sum(gain) DESC, user_id) AS rnk
    FROM (SELECT DISTINCT gained_in AS minute_start FROM gains) JOIN gains ON gained_in <= minute_start
    GROUP BY minute_start, user_id QUALIFY rnk <= 10
), changed AS (
    SELECT *, lag(entry) OVER (PARTITION BY rnk ORDER BY minute_start) AS earlier
    FROM boards QUALIFY earlier IS DISTINCT FROM entry
)
SELECT minute_start, rnk, if(earlier IS NULL, '+I', '+U') AS kind, unnest(entry) FROM changed
UNION ALL SELECT minute_start, rnk, '-U', unnest(earlier) FROM changed WHERE earlier IS NOT NULL
"""

SCORE_RULE_FAILURES = """
SELECT unnest(['user_id', 'team_id', 'team_name', 'event_type', 'score', 'event_time_millis']) AS rule,
       count(*) AS checked_rows,
       unnest([
           count(*) FILTER (NOT regexp_full_match(user_id, '(USR|RBT)-[0-9]{6,}')),
           count(*) FILTER (NOT regexp_full_match(team_id, '[0-9]{10}')),
           count(*) FILTER (NOT regexp_full_match(team_name, '[A-Z][a-z]+-[A-Z][a-z]+')),
           count(*) FILTER (event_type NOT IN ('normal', 'late')),
           count(*) FILTER (score NOT BETWEEN 0 AND 20),
           count(*) FILTER (event_time_millis <= 0)
       ]) AS failed_rows
FROM game_scores
"""

IDENTITY_VIOLATIONS = """
SELECT rule, id, count(*) AS records, count(DISTINCT dependent) AS distinct_values,
       min(dependent) AS least_value, max(dependent) AS greatest_value
FROM (
    SELECT 'one_team_per_player' AS rule, user_id AS id, team_id AS dependent FROM game_scores
    UNION ALL SELECT 'one_name_per_team', team_id, team_name FROM game_scores
)
GROUP BY ALL HAVING distinct_values > 1
"""

PLAYING_PACE = """
SELECT CASE WHEN user_id LIKE 'RBT%' THEN 'robot' WHEN user_id LIKE 'USR%' THEN 'person' ELSE 'other' END
           AS player_class,
       count(DISTINCT user_id) AS players, count(gap) AS gaps, avg(gap) / 1000 AS mean_gap_seconds
FROM (
    SELECT user_id,
           event_time_millis - lag(event_time_millis) OVER (PARTITION BY user_id ORDER BY event_time_millis) AS gap
    FROM game_scores WHERE event_type = 'normal'
)
GROUP BY 1
"""

ARRIVAL_LAG = """
SELECT event_type, count(*) AS records, count(*) / sum(count(*)) OVER () AS share,
       avg(lag) AS mean_lag_ms, min(lag) AS min_lag_ms, max(lag) AS max_lag_ms
FROM (SELECT event_type, epoch_ms(record_ts) - event_time_millis AS lag FROM game_scores)
GROUP BY 1
"""

TEAM_PEAKS = """
WITH spans AS (
    SELECT team_id, user_id, min(event_time_millis) AS first_at, max(event_time_millis) AS last_at
    FROM game_scores WHERE event_type <> 'late' GROUP BY ALL
), levels AS (
    SELECT s.team_id, s.user_id, s.first_at, count(*) AS active
    FROM spans s JOIN spans o ON o.team_id = s.team_id AND s.first_at BETWEEN o.first_at AND o.last_at
    GROUP BY ALL
)
SELECT team_id, count(*) AS players, max(active) AS peak_players,
       first(first_at ORDER BY active DESC, first_at) AS first_peak_millis, max(active) > 15 AS over_limit
FROM levels GROUP BY 1
"""
