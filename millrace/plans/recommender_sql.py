"""DuckDB reference queries that the tests compare with the output of the recommender jobs.

Jobs that use matrix inversion or random sampling are tested against NumPy instead.
"""

from millrace.plans.sales_sql import ISO_INSTANT

ALL_USERS = "FROM shop_users"

POSTAL_AREA_SHARES = """
SELECT country, city, postal_code, count(*) AS users,
       (sum(count(*)) OVER (PARTITION BY country, city))::BIGINT AS city_users, users / city_users AS share
FROM shop_users WHERE country || city || postal_code IS NOT NULL GROUP BY country, city, postal_code
"""

_FINITE_USERS = """
users AS (
    SELECT * REPLACE (age::DOUBLE AS age, if(isfinite(latitude), latitude, NULL) AS latitude,
                      if(isfinite(longitude), longitude, NULL) AS longitude)
    FROM shop_users
)
"""

# Templates for encoding a column of `users` with the min-max bounds or categories computed from `fitted`.
_SCALED = """
({0} - (SELECT min({0}) FROM fitted)) / (SELECT if(min({0}) = max({0}), 'inf'::DOUBLE, max({0}) - min({0})) FROM fitted)
"""
_CATEGORIES = "coalesce(list(DISTINCT {0} ORDER BY {0}) FILTER ({0} IS NOT NULL), [])"

_ENCODED_USERS = f"""
SELECT user_id, {_SCALED.format("age")} AS age, {_SCALED.format("latitude")} AS latitude,
       {_SCALED.format("longitude")} AS longitude,
       [(value IS NOT DISTINCT FROM gender)::INT FOR value IN genders] AS gender_flags,
       [(value IS NOT DISTINCT FROM traffic_source)::INT FOR value IN sources] AS source_flags
FROM (
    SELECT *, (SELECT {_CATEGORIES.format("gender")} FROM fitted) AS genders,
           (SELECT {_CATEGORIES.format("traffic_source")} FROM fitted) AS sources
    FROM users
)
"""

USER_FEATURES = f"WITH {_FINITE_USERS}, fitted AS (FROM users) {_ENCODED_USERS}"

NEW_USER_FEATURES = f"""
WITH {_FINITE_USERS}, fitted AS (FROM users WHERE {ISO_INSTANT.format("created_at")} < '2025-12-01 00:00:00+00')
{_ENCODED_USERS} WHERE user_id NOT IN (SELECT user_id FROM fitted)
"""

VISIT_CONTEXTS = f"""
SELECT visit_id, [coalesce(entry, 0) FOR entry IN [
    scaled.age, scaled.latitude, scaled.longitude, (gender = 'F')::INT, (gender = 'M')::INT,
    (traffic_source = 'Display')::INT, (traffic_source = 'Email')::INT, (traffic_source = 'Facebook')::INT,
    (traffic_source = 'Organic')::INT, (traffic_source = 'Search')::INT,
    (hour(visit_time) BETWEEN 6 AND 11)::INT, (hour(visit_time) BETWEEN 12 AND 17)::INT, (hour(visit_time) >= 18)::INT,
    (isodow(visit_time) >= 6)::INT, (isodow(visit_time) < 6)::INT
]] AS context_vector
FROM (SELECT DISTINCT visit_id, user_id, visit_time FROM shop_visits)
LEFT JOIN shop_users USING (user_id) LEFT JOIN ({USER_FEATURES}) scaled USING (user_id)
"""

VISIT_FEEDBACK = f"""
SELECT DISTINCT ON (visit_id) visit_id, entry.product_id::VARCHAR AS product_id, (entry.clicked IS TRUE)::INT AS reward,
       context_vector, epoch_ms(visit_time) AS timestamp_ms
FROM (SELECT visit_id, visit_time, unnest(shown) AS entry, generate_subscripts(shown, 1) AS place FROM shop_visits)
JOIN ({VISIT_CONTEXTS}) USING (visit_id)
WHERE entry.product_id IS NOT NULL ORDER BY reward DESC, place
"""

_DECIMAL_NUMBER = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

HISTORY_EVENTS = f"""
SELECT line_no, fields[1] AS event_id, fields[17] AS product_id, try_cast(fields[18] AS INT) AS reward,
       try_cast(fields[2:16] AS DOUBLE[]) AS context_vector, 0::BIGINT AS timestamp_ms
FROM (SELECT line_no, string_split(line, ',') AS fields FROM training_log)
WHERE len(fields) >= 18 AND event_id <> 'event_id' AND regexp_full_match(fields[18], '[+-]?[0-9]+')
  AND reward IS NOT NULL
  AND len([f FOR f IN fields[2:16] IF regexp_full_match(f, {_DECIMAL_NUMBER}) AND isfinite(try_cast(f AS DOUBLE))]) = 15
"""

PRODUCT_STATISTICS = f"""
WITH cells AS (
    SELECT product_id, i, j, count(*) AS events, (i = j)::INT + sum(context_vector[i] * context_vector[j]) AS a,
           sum(reward * context_vector[i]) AS b
    FROM (SELECT *, unnest(range(1, 16)) AS j FROM (SELECT *, unnest(range(1, 16)) AS i FROM ({HISTORY_EVENTS})))
    GROUP BY product_id, i, j
)
SELECT product_id, max(events) AS events, list(a ORDER BY i) AS a, list(b ORDER BY i) AS b
FROM (SELECT product_id, i, max(events) AS events, list(a ORDER BY j) AS a, max(b) AS b FROM cells GROUP BY 1, 2)
GROUP BY product_id
"""

_NORMALIZED_ID = f"""
coalesce(if(regexp_full_match({{0}}, {_DECIMAL_NUMBER}),
            try_cast(trunc(try_cast({{0}} AS DECIMAL(38, 19))) AS BIGINT), NULL), -1)::VARCHAR
"""

SPLIT_HISTORY = f"""
SELECT line_no, {_NORMALIZED_ID.format("event_id")} AS event_id, {_NORMALIZED_ID.format("product_id")} AS product_id,
       reward AS response, row_number() OVER (ORDER BY line_no DESC) <= ceil(count(*) OVER () / 5) AS is_test
FROM ({HISTORY_EVENTS})
"""

CLICK_RATES = f"""
SELECT product_id, count(*) AS shown, sum(response)::BIGINT AS clicks, avg(response) AS click_rate,
       sum(sum(response)) OVER () / sum(count(*)) OVER () AS overall_rate
FROM ({SPLIT_HISTORY}) GROUP BY product_id
"""
