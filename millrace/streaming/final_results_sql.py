"""DuckDB reference queries for each stream's expected output after all input is processed. Used by the tests.

Streams that must match a batch job are compared against that job's SQL instead.
"""

from millrace.plans.change_capture_sql import CHANGES
from millrace.plans.leaderboards_sql import HOT_STREAK_RANKING
from millrace.plans.orders_sql import (
    DECODED_RECORDS,
    CLASSIFIED_ORDERS,
    WATERMARK_PROGRESS,
)
from millrace.plans.sales_sql import WINDOWED_ITEMS

ON_TIME_SCORES = """
marked AS (
    SELECT *, max(event_time_millis) OVER (
        PARTITION BY partition_id ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 5000 AS watermark,
    ceil(epoch_us(max(record_ts) OVER (PARTITION BY partition_id ORDER BY record_offset)) / 2e6)::BIGINT AS tick
    FROM game_scores
), counted AS (
    FROM marked s WHERE NOT EXISTS (
        FROM game_scores e
        WHERE e.partition_id = s.partition_id AND e.user_id = s.user_id AND e.record_offset < s.record_offset
          AND e.event_time_millis BETWEEN s.event_time_millis AND s.watermark
    )
)
"""

HOT_STREAKS_WITHOUT_LATE_SCORES = f"WITH {ON_TIME_SCORES} {HOT_STREAK_RANKING}"

# Every leaderboard at every refresh. An entry is computed at each tick that changes it, then forward-filled.
BOARDS_PER_REFRESH = f"""
WITH {ON_TIME_SCORES}, ticks AS (
    SELECT DISTINCT tick FROM marked
), teams AS (
    SELECT DISTINCT team_id, tick, max(team_name) OVER team AS team_name, sum(score) OVER team AS total
    FROM marked WINDOW team AS (PARTITION BY team_id ORDER BY tick)
), players AS (
    SELECT DISTINCT user_id, tick, sum(score) OVER (PARTITION BY user_id ORDER BY tick) AS total FROM marked
), members AS (
    SELECT *, lead(tick) OVER (PARTITION BY team_id, user_id ORDER BY tick) AS until
    FROM (
        SELECT DISTINCT team_id, user_id, tick, sum(score) OVER (PARTITION BY team_id, user_id ORDER BY tick) AS total
        FROM marked
    )
), mvps AS (
    SELECT t.team_id, t.tick, m.user_id, if(t.total > 0, m.total / t.total, NULL) AS share
    FROM teams t JOIN members m ON t.team_id = m.team_id AND t.tick >= m.tick AND t.tick < coalesce(m.until, t.tick + 1)
    QUALIFY row_number() OVER (PARTITION BY t.team_id, t.tick ORDER BY m.total DESC, m.user_id) = 1
), watermarks AS (
    SELECT partition_id, passed, min(tick) AS tick
    FROM (
        SELECT *, max(event_time_millis) OVER (PARTITION BY partition_id ORDER BY tick) - 5000 AS passed FROM marked
    )
    GROUP BY ALL
), released AS (
    SELECT user_id, score, event_time_millis AS time, greatest(c.tick, w.tick) AS tick
    FROM counted c ASOF JOIN watermarks w ON c.partition_id = w.partition_id AND c.event_time_millis <= w.passed
), streaks AS (
    SELECT l.user_id, l.tick, avg(score) FILTER (time >= latest - 10000) / nullif(greatest(avg(score), 0), 0) AS hotness
    FROM (SELECT DISTINCT user_id, tick, max(time) OVER (PARTITION BY user_id ORDER BY tick) AS latest FROM released) l
    JOIN released r ON l.user_id = r.user_id AND r.tick <= l.tick AND time >= latest - 60000
    GROUP BY ALL
), entries AS (
    SELECT *, lead(since) OVER (PARTITION BY board, id ORDER BY since) AS until
    FROM (
        SELECT 'top_teams', team_id, tick, team_name, total::DOUBLE FROM teams
        UNION ALL SELECT 'top_players', user_id, tick, user_id, total FROM players
        UNION ALL SELECT 'hot_streaks', user_id, tick, user_id, hotness FROM streaks
        UNION ALL SELECT 'team_mvps', team_id, tick, user_id, share FROM mvps
    ) changes(board, id, since, label, value)
)
SELECT to_timestamp(2 * tick) AS refresh_at, board,
       row_number() OVER (
           PARTITION BY tick, board ORDER BY if(board = 'hot_streaks', round(value, 9), value) DESC, label, id
       ) AS rnk,
       label, value
FROM ticks JOIN entries ON tick >= since AND tick < coalesce(until, 2 ** 62)::BIGINT
WHERE value IS NOT NULL QUALIFY rnk <= 10
"""

EXPIRING_PLAYER_TOTALS = """
WITH marked AS (
    SELECT *, record_ts - lag(record_ts) OVER player >= INTERVAL 60 MINUTE AS after_pause
    FROM game_scores WINDOW player AS (PARTITION BY user_id ORDER BY record_ts)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY record_ts) AS pauses FROM marked
)
SELECT user_id, min(record_ts) AS started_at, max(record_ts) AS last_at, count(*) AS scores,
       sum(score)::BIGINT AS total_score,
       (SELECT max(record_ts) FROM game_scores) - max(record_ts) >= INTERVAL 60 MINUTE AS expired
FROM numbered GROUP BY user_id, pauses
"""

JSON_ORDERS = f"""
WITH {DECODED_RECORDS}
SELECT partition_id, record_offset, status,
       if(status = 'ok', coalesce(order_id, ''), NULL) AS order_id,
       if(status = 'ok', coalesce(bid_time, ''), NULL) AS bid_time,
       if(status = 'ok', coalesce(price, 0), NULL) AS price,
       if(status = 'ok', coalesce(item, ''), NULL) AS item,
       if(status = 'ok', coalesce(supplier, ''), NULL) AS supplier
FROM decoded
"""

LATE_ORDERS = f"""
WITH {CLASSIFIED_ORDERS}
SELECT partition_id, record_offset, order_id, bid_time, price, item, supplier,
       json_object('order_id', order_id, 'bid_time', bid_time, 'price', price, 'item', item,
                   'supplier', supplier, 'late', true)::VARCHAR AS late_json
FROM judged WHERE grace_status = 'late'
"""

TOTALS_WITHIN_GRACE = f"""
WITH {CLASSIFIED_ORDERS}
SELECT strftime(grace_start, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(grace_start + INTERVAL 5 SECOND, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       coalesce(supplier, 'UNKNOWN') AS supplier, sum(coalesce(price, 0)) AS total_price, count(*) AS count
FROM judged WHERE grace_status = 'counted' GROUP BY 1, 2, 3
"""

TOTALS_WITHIN_LATENESS = f"""
WITH {CLASSIFIED_ORDERS}
SELECT start::VARCHAR AS window_start, (start + INTERVAL 5 SECOND)::VARCHAR AS window_end,
       coalesce(supplier, 'UNKNOWN') AS supplier, round(sum(coalesce(amount, 0)), 2)::DOUBLE AS total_price,
       count(*) AS count, count(*) FILTER (clock >= start + INTERVAL 10 SECOND) AS late_updates
FROM judged WHERE lateness_status = 'counted' GROUP BY 1, 2, 3
"""

SUPPLIER_EMISSIONS = f"""
WITH {CLASSIFIED_ORDERS}, ticks AS MATERIALIZED ({WATERMARK_PROGRESS}), released AS (
    SELECT start, coalesce(supplier, 'UNKNOWN') AS supplier, coalesce(amount, 0) AS amount,
           make_timestamp((epoch_us(record_ts) + 4999999) // 5000000 * 5000000) AS arrived_at,
           (SELECT min(tick_at) FROM ticks WHERE watermark >= start + INTERVAL 4999 MILLISECOND) AS fired_at
    FROM judged WHERE lateness_status = 'counted'
), steps AS (
    SELECT start, supplier, if(fired_at IS NULL, NULL, greatest(fired_at, arrived_at)) AS emitted_at,
           sum(amount) AS amount, count(*) AS orders
    FROM released GROUP BY 1, 2, 3
)
SELECT start AS window_start, start + INTERVAL 5 SECOND AS window_end, supplier,
       (row_number() OVER so_far)::INT AS revision, emitted_at,
       round(sum(amount) OVER so_far, 2)::DOUBLE AS total_price, (sum(orders) OVER so_far)::BIGINT AS count
FROM steps WINDOW so_far AS (PARTITION BY start, supplier ORDER BY emitted_at NULLS LAST)
"""

FINAL_WINDOW_TOTALS = f"""
WITH {CLASSIFIED_ORDERS}
SELECT start AS window_start, start + INTERVAL 5 SECOND AS window_end, supplier,
       round(sum(amount), 2)::DOUBLE AS total_price, count(order_id) AS count
FROM judged WHERE final_status = 'counted' GROUP BY 1, 2, 3
"""

REPLICA_ROWS = f"""
WITH {CHANGES}
SELECT table_name, id, lsn, op, image ->> 'updated_at' AS updated_at, image AS row_json FROM current_rows
"""

ORDER_RATES = f"""
WITH {CHANGES}
SELECT date_trunc('minute', epoch_ms(changed_ms)) AS minute_start, count(*) FILTER (op = 'c') AS new_orders,
       count(*) FILTER (op = 'u' AND (image ->> 'status') = 'Shipped') AS shipped,
       count(*) FILTER (op = 'u' AND (image ->> 'status') = 'Cancelled') AS cancelled
FROM changes WHERE table_name = 'orders' AND op IN ('c', 'u') AND changed_ms IS NOT NULL GROUP BY 1
"""

# File boundaries match those produced when the whole input is processed as one batch.
ARCHIVED_LINES = """
SELECT topic, partition_id, record_offset, record_ts, if(json_valid(record_key), record_key, NULL) ->> '$.id' AS id,
       if(json_valid(record_value), record_value, NULL) ->> '$.op' AS op,
       min(record_offset) OVER (PARTITION BY topic, partition_id, floor(record_offset / 50000)) AS start_offset
FROM (SELECT DISTINCT * FROM shop_changes WHERE starts_with(topic, 'shop.cdc.'))
"""

REVENUE_PER_REFRESH = f"""
WITH {WINDOWED_ITEMS}, bars AS (
    SELECT refresh_at, 'country' AS chart, country AS label, sum(sales) AS sales FROM covered GROUP BY ALL
    UNION ALL SELECT refresh_at, 'traffic_source', traffic_source, sum(sales) FROM covered GROUP BY ALL
)
SELECT refresh_at, chart,
       row_number() OVER (PARTITION BY refresh_at, chart ORDER BY sales DESC, label NULLS LAST)::INT AS rnk,
       label, round(sales)::BIGINT AS revenue
FROM bars
"""

PUBLISHED_FEEDBACK = """
SELECT product_id AS record_key, * FROM feedback_events WHERE list_count(context_vector) = len(context_vector)
"""
