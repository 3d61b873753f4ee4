"""The results of the change-capture jobs in plain DuckDB SQL, written for clarity. The tests compare the two."""

from millrace.plans.sales_sql import ISO_INSTANT

CHANGES = """
envelopes AS (
    SELECT substr(topic, 10) AS table_name, partition_id, record_offset,
           if(json_valid(record_key), record_key, NULL) ->> '$.id' AS id,
           if(json_valid(record_value), record_value, NULL) AS body
    FROM shop_changes
    WHERE regexp_full_match(topic, 'shop[.]cdc[.](users|products|dist_centers|orders|order_items|events)')
), changes AS MATERIALIZED (
    SELECT table_name, id, try_cast(body ->> '$.source.lsn' AS BIGINT) AS lsn, body ->> '$.op' AS op,
           try_cast(body ->> '$.source.ts_ms' AS BIGINT) AS changed_ms,
           try_cast(body ->> '$.ts_ms' AS BIGINT) AS captured_ms, body ->> '$.after' AS image
    FROM envelopes
    WHERE id IS NOT NULL AND op IN ('r', 'c', 'u', 'd') AND json_type(body, '$.source.lsn') IN ('BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY table_name, id, lsn ORDER BY partition_id, record_offset) = 1
), current_rows AS (
    FROM changes QUALIFY lsn = max(lsn) OVER (PARTITION BY table_name, id) AND op <> 'd'
)
"""

# Templates that read one field of `image`, giving null for a value of another type.
_INTEGER = "if(json_type(image, '$.{0}') IN ('BIGINT', 'UBIGINT'), try_cast(image ->> '$.{0}' AS BIGINT), NULL)"
_NUMBER = "if(json_type(image, '$.{0}') <> 'VARCHAR', try_cast(image ->> '$.{0}' AS DOUBLE), NULL)"
_INSTANT = ISO_INSTANT.format("(image ->> '$.{0}')")

CHANGE_LOG = f"""
WITH {CHANGES}
SELECT table_name, id, lsn, op, epoch_ms(changed_ms) AS changed_at, epoch_ms(captured_ms) AS captured_at,
       lsn = max(lsn) OVER (PARTITION BY table_name, id) AND op <> 'd' AS is_current, image AS after_json
FROM changes
"""

CURRENT_ORDERS = f"""
WITH {CHANGES}
SELECT id, lsn, image ->> 'user_id' AS user_id, image ->> 'status' AS status,
       {_INTEGER.format("num_of_items")} AS num_of_items,
       {_INSTANT.format("created_at")} AS created_at, {_INSTANT.format("updated_at")} AS updated_at,
       {_INSTANT.format("shipped_at")} AS shipped_at, {_INSTANT.format("delivered_at")} AS delivered_at,
       {_INSTANT.format("cancelled_at")} AS cancelled_at, {_INSTANT.format("returned_at")} AS returned_at
FROM current_rows WHERE table_name = 'orders'
"""

FIRST_USER_IMAGES = f"""
WITH {CHANGES}
SELECT id, lsn, image ->> 'email' AS email, image ->> 'street_address' AS street_address, image ->> 'city' AS city,
       image ->> 'updated_at' AS updated_at
FROM changes WHERE table_name = 'users' AND op <> 'd' QUALIFY lsn = min(lsn) OVER (PARTITION BY id)
"""

CAPTURE_LAG = f"""
WITH {CHANGES}
SELECT table_name, op, count(*) AS changes, count(*) / sum(count(*)) OVER () AS share,
       avg(captured_ms - changed_ms) AS mean_lag_ms, max(captured_ms - changed_ms) AS max_lag_ms
FROM changes GROUP BY table_name, op
"""

ROW_RULE_FAILURES = f"""
WITH {CHANGES}, rules AS (
    SELECT table_name, unnest(fields) AS field FROM (VALUES
        ('users', ['age', 'gender', 'email', 'latitude', 'longitude']), ('dist_centers', ['latitude', 'longitude']),
        ('products', ['department', 'retail_price', 'cost']), ('orders', ['num_of_items', 'status']),
        ('order_items', ['quantity', 'sale_price', 'status']), ('events', ['sequence_number'])
    ) AS listed(table_name, fields)
), checks AS (
    SELECT table_name, field, lsn, CASE field
        WHEN 'age' THEN {_INTEGER.format("age")} BETWEEN 12 AND 70
        WHEN 'gender' THEN (image ->> 'gender') IN ('M', 'F')
        WHEN 'email' THEN json_type(image, '$.email') = 'VARCHAR'
        WHEN 'latitude' THEN abs({_NUMBER.format("latitude")}) <= 90
        WHEN 'longitude' THEN abs({_NUMBER.format("longitude")}) <= 180
        WHEN 'department' THEN (image ->> 'department') IN ('Men', 'Women')
        WHEN 'retail_price' THEN {_NUMBER.format("retail_price")} > 0
        WHEN 'cost' THEN {_NUMBER.format("cost")} > 0
        WHEN 'num_of_items' THEN {_INTEGER.format("num_of_items")} BETWEEN 1 AND 4
        WHEN 'quantity' THEN {_INTEGER.format("quantity")} BETWEEN 1 AND 3
        WHEN 'sale_price' THEN {_NUMBER.format("sale_price")} > 0
        WHEN 'status' THEN (image ->> 'status') IN ('Processing', 'Shipped', 'Delivered', 'Cancelled', 'Returned')
        WHEN 'sequence_number' THEN {_INTEGER.format("sequence_number")} >= 1
    END AS holds
    FROM rules LEFT JOIN (FROM changes WHERE op <> 'd') USING (table_name)
)
SELECT table_name, field, count(lsn) AS checked_rows, count(lsn) FILTER (holds IS NOT TRUE) AS failed_rows
FROM checks GROUP BY ALL
"""

ORDERS_PER_STATUS = f"""
SELECT status, count(*) AS orders, count(*) FILTER (created_at > newest - INTERVAL 3 MINUTE) AS recent_orders
FROM (SELECT *, max(created_at) OVER () AS newest FROM ({CURRENT_ORDERS})) GROUP BY status
"""

FORBIDDEN_TRANSITIONS = f"""
WITH {CHANGES}, steps AS (
    SELECT id AS order_id, lsn, op, row_number() OVER history AS step,
           lag(image ->> 'status') OVER history AS from_status, image ->> 'status' AS to_status
    FROM changes WHERE table_name = 'orders' AND op <> 'd' WINDOW history AS (PARTITION BY id ORDER BY lsn)
)
SELECT order_id, lsn, if(step = 1, 'bad_start', 'bad_step') AS rule, from_status, to_status
FROM steps
WHERE if(step = 1, op = 'r' OR to_status = 'Processing', from_status || ' to ' || to_status IN (
    'Processing to Shipped', 'Processing to Cancelled', 'Shipped to Delivered', 'Delivered to Returned'
)) IS NOT TRUE
"""

ORDER_ITEM_FINDINGS = f"""
WITH {CHANGES}, items AS (
    SELECT id, image ->> 'order_id' AS order_id, image ->> 'product_id' AS product_id, image ->> 'status' AS status,
           {_NUMBER.format("sale_price")} AS price
    FROM current_rows WHERE table_name = 'order_items'
), parents AS (
    SELECT id, image ->> 'status' AS status, {_INTEGER.format("num_of_items")} AS num_of_items
    FROM current_rows WHERE table_name = 'orders'
), products AS (
    SELECT id, {_NUMBER.format("retail_price")} AS price FROM current_rows WHERE table_name = 'products'
)
SELECT 'order_items' AS table_name, id, 'no_order' AS rule FROM items i ANTI JOIN parents o ON o.id = i.order_id
UNION ALL SELECT 'order_items', id, 'no_product' FROM items i ANTI JOIN products p ON p.id = i.product_id
UNION ALL SELECT 'order_items', i.id, 'status_differs'
FROM items i JOIN parents o ON o.id = i.order_id WHERE i.status IS DISTINCT FROM o.status
UNION ALL SELECT 'order_items', i.id, 'price_differs'
FROM items i JOIN products p ON p.id = i.product_id WHERE i.price IS DISTINCT FROM p.price
UNION ALL SELECT 'orders', id, 'count_differs'
FROM parents o WHERE num_of_items IS DISTINCT FROM (SELECT count(*) FROM items i WHERE i.order_id = o.id)
"""

USER_MOVES = f"""
WITH {CHANGES}, images AS (
    SELECT id AS user_id, lsn, image ->> 'street_address' AS street, {_INSTANT.format("updated_at")} AS updated_at,
           (image ->> ['first_name', 'last_name', 'email', 'gender', 'created_at'], {_INTEGER.format("age")}) AS person
    FROM changes WHERE table_name = 'users' AND op <> 'd'
)
SELECT user_id, lsn, person IS NOT DISTINCT FROM first(person) OVER history AS same_person,
       street IS DISTINCT FROM first(street) OVER history AS new_street,
       coalesce(updated_at > first(updated_at) OVER history, false) AS later_update
FROM images WINDOW history AS (PARTITION BY user_id ORDER BY lsn) QUALIFY row_number() OVER history > 1
"""

SESSIONS = f"""
WITH {CHANGES}, sessions AS (
    SELECT image ->> 'session_id' AS session_id, count(*) AS pages,
           list(number ORDER BY number NULLS LAST, id) AS numbers, list(image ORDER BY number NULLS LAST, id) AS visited
    FROM (SELECT *, {_INTEGER.format("sequence_number")} AS number FROM current_rows WHERE table_name = 'events')
    WHERE session_id IS NOT NULL GROUP BY 1
)
SELECT session_id,
       CASE WHEN (visited[1] ->> 'user_id') IS NOT NULL THEN 'registered'
            WHEN (visited[-1] ->> 'user_id') IS NOT NULL THEN 'signed up' ELSE 'anonymous' END AS kind,
       pages, (visited[1] ->> 'uri') IS NOT DISTINCT FROM '/home' AS starts_at_home,
       numbers IS NOT DISTINCT FROM range(1, pages + 1) AS gap_free,
       (visited[-1] ->> 'event_type') IS NOT DISTINCT FROM 'purchase' AS purchased,
       if(purchased, (visited[-2] ->> 'event_type') IS NOT DISTINCT FROM 'cart', NULL) AS cart_before_purchase,
       if(purchased, buyer.id IS NOT NULL, NULL) AS buyer_known
FROM sessions
LEFT JOIN (FROM current_rows WHERE table_name = 'users') buyer ON buyer.id = (visited[-1] ->> 'user_id')
"""

VISIT_ADDRESSES = f"""
WITH {CHANGES}, visits AS (
    SELECT id AS event_id, image ->> 'user_id' AS user_id, lsn, image ->> ['city', 'state', 'postal_code'] AS address
    FROM current_rows WHERE table_name = 'events' AND {_INTEGER.format("sequence_number")} = 1 AND user_id IS NOT NULL
), versions AS (
    SELECT id, lsn, if(op <> 'd', lsn, NULL) AS user_lsn,
           if(op <> 'd', [image ->> 'city', image ->> 'state', image ->> 'postal_code'], NULL) AS address
    FROM changes WHERE table_name = 'users'
)
SELECT event_id, user_id, user_lsn, u.address[1] AS city, u.address[2] AS state, u.address[3] AS postal_code,
       v.address IS NOT DISTINCT FROM u.address AS same_address
FROM visits v ASOF LEFT JOIN versions u ON v.user_id = u.id AND v.lsn >= u.lsn
"""
