"""DuckDB reference queries, written for clarity, that the tests compare with the output of the dashboard jobs."""

# Template that parses an ISO 8601 timestamp with a time zone offset and returns null for any other input.
ISO_INSTANT = r"""
if(regexp_full_match({0}, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'),
   try_cast({0} AS TIMESTAMPTZ), NULL)
"""

_TIMESTAMPED_ITEMS = f"""
timed AS (SELECT *, {ISO_INSTANT.format("created_at")} AS created FROM shop_order_items)
"""

_SALES = "if(isfinite(sale_price), sale_price, 0)::VARCHAR::DECIMAL(38, 18)"

# One row per dashboard refresh and order item in its five-minute sliding window.
WINDOWED_ITEMS = f"""
{_TIMESTAMPED_ITEMS}, covered AS (
    FROM (
        SELECT time_bucket(INTERVAL 5 SECOND, created) + to_seconds(5 * unnest(range(61))) AS refresh_at,
               created, order_id, user_id, country, traffic_source, {_SALES} AS sales
        FROM timed JOIN shop_users USING (user_id) JOIN shop_products USING (product_id)
    )
    WHERE created BETWEEN refresh_at - INTERVAL 5 MINUTE AND refresh_at
)
"""

RECENT_ITEMS = f"""
WITH {_TIMESTAMPED_ITEMS}
SELECT id AS item_id, user_id, age, gender, country, traffic_source, order_id, category, cost,
       status AS item_status, sale_price, timed.created_at
FROM timed JOIN shop_users USING (user_id) JOIN shop_products USING (product_id)
WHERE created >= (SELECT max(created) FROM timed) - INTERVAL 5 MINUTE
"""

LATEST_REFRESH = f"""
WITH sections AS (
    SELECT CASE WHEN grouping(country) = 0 THEN 'country' WHEN grouping(traffic_source) = 0 THEN 'traffic_source'
                ELSE 'total' END AS section,
           coalesce(country, traffic_source) AS label, count(DISTINCT order_id) AS num_orders,
           count(*) AS num_order_items, coalesce(sum({_SALES}), 0) AS sales
    FROM ({RECENT_ITEMS}) GROUP BY GROUPING SETS ((), (country), (traffic_source))
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY sales DESC, label NULLS LAST)::INT AS rnk,
       label, num_orders, num_order_items, round(sales)::BIGINT AS total_sales
FROM sections
"""

CARDS_PER_REFRESH = f"""
WITH {WINDOWED_ITEMS}, cards AS (
    SELECT refresh_at, count(DISTINCT order_id) AS orders, count(*) AS items, round(sum(sales))::BIGINT AS sales
    FROM covered GROUP BY refresh_at
)
SELECT refresh_at, coalesce(this.orders, 0) AS num_orders, coalesce(this.items, 0) AS num_order_items,
       coalesce(this.sales, 0) AS total_sales, num_orders - coalesce(earlier.orders, 0) AS delta_orders,
       num_order_items - coalesce(earlier.items, 0) AS delta_order_items,
       total_sales - coalesce(earlier.sales, 0) AS delta_sales
FROM cards this
FULL JOIN (SELECT * REPLACE (refresh_at + INTERVAL 5 SECOND AS refresh_at) FROM cards) earlier USING (refresh_at)
"""

EXACT_DISTINCT_COUNTS = f"""
WITH {WINDOWED_ITEMS}
SELECT refresh_at, count(*) AS num_order_items, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM covered GROUP BY refresh_at
"""

ITEM_FINDINGS = f"""
WITH {_TIMESTAMPED_ITEMS}
SELECT id AS item_id, 'unknown_user' AS rule FROM timed ANTI JOIN shop_users USING (user_id)
UNION ALL SELECT id, 'unknown_product' FROM timed ANTI JOIN shop_products USING (product_id)
UNION ALL SELECT id, 'price_differs'
FROM timed JOIN shop_products USING (product_id) WHERE sale_price IS DISTINCT FROM price
UNION ALL SELECT id, 'before_signup'
FROM timed JOIN shop_users u USING (user_id) WHERE created < {ISO_INSTANT.format("u.created_at")}
UNION ALL SELECT id, 'mixed_order'
FROM timed WHERE order_id IS NOT NULL QUALIFY count(DISTINCT (user_id, status)) OVER (PARTITION BY order_id) > 1
UNION ALL SELECT id, 'repeated_product'
FROM timed WHERE order_id IS NOT NULL QUALIFY count(product_id) OVER (PARTITION BY order_id, product_id) > 1
"""
