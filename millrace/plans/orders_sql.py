"""The results of the order jobs in plain DuckDB SQL, written for clarity. The tests compare the two."""

DECODED_RECORDS = r"""
texts AS (
    SELECT *, if(json_valid(try(decode(record_value))), try(decode(record_value)), NULL) AS body
    FROM order_topics WHERE topic = 'orders-json'
), decoded AS (
    SELECT partition_id, record_offset, record_ts,
           CASE WHEN record_value IS NULL THEN 'tombstone'
                WHEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.order_id'), 'NULL') IN ('VARCHAR', 'NULL')
                 AND coalesce(json_type(body, '$.bid_time'), 'NULL') IN ('VARCHAR', 'NULL')
                 AND coalesce(json_type(body, '$.item'), 'NULL') IN ('VARCHAR', 'NULL')
                 AND coalesce(json_type(body, '$.supplier'), 'NULL') IN ('VARCHAR', 'NULL')
                 AND coalesce(json_type(body, '$.price'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                THEN 'ok' ELSE 'malformed' END AS status,
           body ->> 'order_id' AS order_id, body ->> 'bid_time' AS bid_time,
           try_cast(body ->> 'price' AS DOUBLE) AS price, body ->> 'item' AS item, body ->> 'supplier' AS supplier
    FROM texts
)
"""

CLASSIFIED_ORDERS = rf"""
{DECODED_RECORDS}, timed AS (
    SELECT * EXCLUDE (status),
           if(regexp_full_match(bid_time, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d'),
              try_strptime(bid_time, '%Y-%m-%d %H:%M:%S'), NULL) AS bid_ts,
           coalesce(bid_ts, make_timestamp(epoch_us(record_ts))) AS order_ts
    FROM decoded WHERE status = 'ok'
), clocked AS (
    SELECT *, max(bid_ts) OVER earlier AS bid_clock, max(order_ts) OVER earlier AS clock
    FROM timed WINDOW earlier AS (
        PARTITION BY partition_id ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), judged AS (
    SELECT *,
           time_bucket(INTERVAL 5 SECOND, coalesce(bid_ts, bid_clock)) AS grace_start,
           time_bucket(INTERVAL 5 SECOND, order_ts) AS start,
           CASE WHEN grace_start IS NULL THEN 'skipped'
                WHEN bid_clock > grace_start + INTERVAL 10 SECOND THEN 'late' ELSE 'counted' END AS grace_status,
           if(clock >= start + INTERVAL 15 SECOND, 'late', 'counted') AS lateness_status,
           CASE WHEN order_ts < clock - INTERVAL 10001 MILLISECOND THEN 'late'
                WHEN clock >= start + INTERVAL 10 SECOND THEN 'dropped' ELSE 'counted' END AS final_status,
           price::VARCHAR::DECIMAL(38, 12) AS amount
    FROM clocked
)
"""

LATENESS_TAGS = f"""
WITH {CLASSIFIED_ORDERS}
SELECT partition_id, record_offset, bid_ts, grace_status, lateness_status, final_status FROM judged
"""

BACKFILLED_TOTALS = f"""
WITH {CLASSIFIED_ORDERS}
SELECT start AS window_start, start + INTERVAL 5 SECOND AS window_end, coalesce(supplier, 'UNKNOWN') AS supplier,
       round(sum(coalesce(amount, 0)), 2)::DOUBLE AS total_price, count(*) AS count,
       count(*) FILTER (lateness_status = 'late') AS missed_count
FROM judged GROUP BY 1, 2, 3
"""

WATERMARK_PROGRESS = f"""
WITH {CLASSIFIED_ORDERS}, partitions AS (
    SELECT tick, partition_id, max(epoch_ms(order_ts)) AS clock_ms
    FROM (SELECT DISTINCT (epoch_us(record_ts) + 4999999) // 5000000 * 5000000 AS tick FROM timed)
    JOIN timed ON epoch_us(record_ts) <= tick
    GROUP BY ALL HAVING tick - max(epoch_us(record_ts)) < 10000000
)
SELECT make_timestamp(tick) AS tick_at, count(*) AS active_partitions, max(clock_ms) - min(clock_ms) AS skew_ms,
       epoch_ms(max(min(clock_ms)) OVER (ORDER BY tick) - 5001) AS watermark
FROM partitions GROUP BY tick
"""
