"""Input table schemas. Table NAME is stored as the Parquet file or directory ``NAME.parquet``."""

# These three tables are keyed logs. Offsets order records within a partition, and record_ts is the ingestion time.

GAME_SCORES = """
    user_id string, team_id string, team_name string, score int, event_time_millis bigint, event_type string,
    partition_id bigint, record_offset bigint, record_ts timestamp
"""

ORDER_TOPICS = """
    topic string, partition_id bigint, record_offset bigint, record_ts timestamp,
    record_key string, record_value binary
"""

SHOP_CHANGES = """
    topic string, partition_id bigint, record_offset bigint, record_ts timestamp,
    record_key string, record_value string
"""

# Food shop tables, shared by the sales dashboard and the recommender.

SHOP_USERS = """
    user_id bigint, first_name string, last_name string, email string, age int, gender string,
    street_address string, postal_code string, city string, state string, country string,
    latitude double, longitude double, traffic_source string, created_at string
"""

SHOP_PRODUCTS = "product_id bigint, name string, description string, category string, price double, cost double"

SHOP_ORDER_ITEMS = """
    id string, order_id string, user_id bigint, product_id bigint, status string, sale_price double,
    created_at string
"""

SHOP_VISITS = """
    visit_id bigint, user_id bigint, visit_time timestamp, shown array<struct<product_id: bigint, clicked: boolean>>
"""

# Ground truth, where available: the products a visitor would click if they were shown.
VISIT_REACTIONS = "visit_id bigint, would_click array<bigint>"

TRAINING_LOG = "line_no bigint, line string"

FEEDBACK_EVENTS = "event_id string, product_id string, reward int, context_vector array<double>, timestamp_ms bigint"

DOCUMENTS = "doc_id bigint, text string"

# Air quality tables. loaded_at identifies a row's ingestion batch.

AIR_OBSERVATIONS = (
    "location_id string, measured_at timestamp, pm2_5 double, loaded_at timestamp"
)

WEATHER_FORECASTS = """
    location_id string, forecast_for timestamp, issued_at timestamp, lead_days int, temperature_2m double,
    precipitation double, wind_speed_10m double, wind_direction_10m double, loaded_at timestamp
"""

AIR_PREDICTIONS = "location_id string, as_of date, day date, lead_days int, pm2_5 double, model_version string"
