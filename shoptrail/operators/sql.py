"""DuckDB SQL for the core tables, plus the common table expressions (CTEs) shared with other packages."""

from shoptrail import schemas
from shoptrail.functions.sql import (
    IS_KNOWN_TYPE,
    round_to_cents,
    count_events,
    parse_timestamp,
    rounded_ratio,
    to_utc,
    seconds_between,
)

MESSAGE_COLUMNS = ", ".join(schemas.MESSAGE)
SILVER_COLUMNS = ", ".join(schemas.SILVER)
ARRIVAL_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in ("ingest_time", "delivery_id", *schemas.MESSAGE)
)
FIRST_DELIVERY = (
    f"row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) = 1"
)


def _message_field_sql(name: str, sql_type: str) -> str:
    text = f"json_extract_string(object, '$.{name}')"
    if sql_type == "string":
        return f"{text} AS {name}"
    number = f"TRY_CAST({text} AS DOUBLE)"
    is_valid = (
        f"{number} = floor({number})" if sql_type == "int" else f"isfinite({number})"
    )
    is_number = f"json_type(object, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} AND {is_valid} THEN TRY_CAST({number} AS {sql_type}) END AS {name}"


# Explicitly reject trailing commas, NaN and Infinity, which DuckDB accepts but are not valid JSON.
JSON_OBJECTS_CTE = rf"""objects AS (
    SELECT delivery_id, {to_utc("delivered_at")} AS delivered_at, body,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{')
                 AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}}]|NaN|Inf')
                THEN body END AS object
    FROM queue_messages)"""

BRONZE_FROM_QUEUE_CTE = f"""{JSON_OBJECTS_CTE},
bronze AS (
    SELECT delivery_id, {", ".join(_message_field_sql(*field) for field in schemas.MESSAGE.items())},
           delivered_at AS ingest_time, delivered_at::DATE AS ingest_date, hour(delivered_at)::INT AS ingest_hour,
           object IS NULL AS malformed, body
    FROM objects)"""

BRONZE_CTE = f"""bronze AS (
    SELECT *, ingest_time::DATE AS ingest_date, hour(ingest_time)::INT AS ingest_hour, NULL::BIGINT AS delivery_id
    FROM (SELECT * REPLACE ({to_utc("ingest_time")} AS ingest_time) FROM bronze_events))"""

VALID_CTE = f"""checked AS (
    SELECT *, {parse_timestamp("event_time")} AS event_time_ts,
           CASE WHEN event_id IS NULL THEN 'missing_id'
                WHEN NOT {IS_KNOWN_TYPE} THEN 'unknown_type'
                WHEN event_time_ts IS NULL THEN 'bad_time' END AS reason
    FROM bronze),
valid AS (
    SELECT *, ingest_time AS ingest_time_ts, event_time_ts::DATE AS event_date, hour(event_time_ts)::INT AS event_hour
    FROM checked WHERE reason IS NULL)"""

SILVER_CTE = f"""silver AS (
    SELECT * REPLACE ({to_utc("event_time_ts")} AS event_time_ts, {to_utc("ingest_time_ts")} AS ingest_time_ts),
           {to_utc("event_time_ts")}::DATE AS event_date, hour({to_utc("event_time_ts")})::INT AS event_hour
    FROM silver_events)"""


def build_events_cte(source: str, key: str = "event_id") -> str:
    """Build the ``events`` CTE: the earliest ingested row per key in ``source``, with amounts rounded to cents."""
    return f"""events AS (
    SELECT * REPLACE ({round_to_cents("amount")} AS amount, {round_to_cents("cart_value", 10)} AS cart_value)
    FROM {source}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ingest_time_ts) = 1)"""


EVENTS_CTE = f"{SILVER_CTE},\n{build_events_cte('silver')}"

FACTS_CTE = f"""facts AS (
    SELECT e.event_id, e.event_type, e.event_time_ts AS event_timestamp, e.ingest_time_ts AS ingest_timestamp,
           e.event_date, e.event_hour, e.user_id, u.country AS user_country, u.city AS user_city,
           u.signup_channel AS user_signup_channel, u.device_preference AS user_device_preference,
           {to_utc("u.created_at")} AS user_created_at, u.is_active AS user_is_active,
           e.product_id, p.category AS product_category, p.brand AS product_brand, p.price AS product_price,
           p.currency AS product_currency, p.inventory_status AS product_inventory_status,
           e.session_id, e.device_type, e.ip, e.country, e.city, e.quantity, e.cart_value, e.cart_item_count,
           e.order_id, e.amount, e.currency, e.payment_method, e.search_term, e.results_count,
           {seconds_between("e.event_time_ts", "e.ingest_time_ts")} AS processing_latency_seconds
    FROM events e
    LEFT JOIN app_users u ON u.user_id = e.user_id
    LEFT JOIN app_products p ON p.product_id = e.product_id)"""

PURCHASES_CTE = """purchases AS (
    SELECT event_id AS purchase_event_id, event_date, event_hour, event_timestamp AS purchase_timestamp, order_id,
           user_id, user_signup_channel, user_country, product_id, product_category, product_brand,
           amount AS purchase_amount, currency, payment_method, session_id, device_type, user_device_preference,
           event_date AS purchase_date, event_hour AS purchase_hour
    FROM facts WHERE event_type = 'purchase')"""

_SESSION_MEASURES = f"""count(*) AS event_count, count(DISTINCT product_id) AS unique_products_viewed,
           {count_events("product_view")} AS product_views, {count_events("add_to_cart")} AS add_to_cart_count,
           {count_events("purchase")} AS purchase_count, max(amount) AS max_purchase_amount,
           sum(amount)::DECIMAL(22,2) AS total_purchase_amount,
           min(event_timestamp) AS session_start_time, max(event_timestamp) AS session_end_time"""

_SESSION_DURATION_MINUTES = rounded_ratio(
    "epoch_us(session_end_time) - epoch_us(session_start_time)", "60000000"
)

SESSIONS_CTE = f"""sessions AS (
    SELECT *, {_SESSION_DURATION_MINUTES}::DECIMAL(10,2) AS session_duration_minutes,
           {rounded_ratio("purchase_count", "product_views", 4)}::DECIMAL(14,4) AS conversion_rate
    FROM (
        SELECT session_id, user_id, event_date, min(event_hour) AS event_hour, user_signup_channel, user_country,
               first(device_type ORDER BY event_timestamp, event_id) AS device_type, {_SESSION_MEASURES}
        FROM facts GROUP BY session_id, user_id, event_date, user_signup_channel, user_country))"""

GOLD_CTE = f"{FACTS_CTE},\n{PURCHASES_CTE},\n{SESSIONS_CTE}"

DECODED_EVENTS = f"WITH {BRONZE_FROM_QUEUE_CTE} SELECT delivery_id, {MESSAGE_COLUMNS}, malformed FROM bronze"

CLEAN_EVENTS = f"WITH {BRONZE_CTE}, {VALID_CTE} SELECT {SILVER_COLUMNS} FROM valid QUALIFY {FIRST_DELIVERY}"

DEDUPLICATED_EVENTS = f"""
WITH {BRONZE_CTE}
SELECT {MESSAGE_COLUMNS}, ingest_time, count(*) OVER copies AS deliveries,
       max(ingest_time) OVER copies AS last_ingest_time
FROM bronze WHERE event_id IS NOT NULL
WINDOW copies AS (PARTITION BY event_id)
QUALIFY {FIRST_DELIVERY}"""

USER_DIMENSION = f"""
SELECT user_id, country AS user_country, city AS user_city, signup_channel AS user_signup_channel,
       device_preference AS user_device_preference, {to_utc("created_at")} AS user_created_at, is_active AS user_is_active
FROM app_users"""

PRODUCT_DIMENSION = """
SELECT product_id, category AS product_category, brand AS product_brand, price AS product_price,
       currency AS product_currency, inventory_status AS product_inventory_status, is_active AS product_is_active
FROM app_products"""

ACTIVE_KEYS = """
(SELECT 'user' AS dimension, user_id AS active_key FROM app_users WHERE is_active ORDER BY 2 LIMIT 500)
UNION ALL
(SELECT 'product', product_id FROM app_products WHERE is_active ORDER BY 2 LIMIT 500)"""

EVENT_FACTS = f"WITH {EVENTS_CTE}, {FACTS_CTE} SELECT * FROM facts"

PURCHASE_FACTS = f"WITH {EVENTS_CTE}, {GOLD_CTE} SELECT * FROM purchases"

PURCHASE_LINE_FACTS = rf"""
WITH {EVENTS_CTE},
listed AS (
    SELECT *, CASE WHEN json_valid(items) AND regexp_matches(items, '^\s*\[')
                    AND NOT regexp_matches(regexp_replace(items, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}}]|NaN|Inf')
                   THEN items END AS list,
           coalesce(json_array_length(list), 0)::INT AS elements
    FROM events WHERE event_type = 'purchase'),
unpacked AS (
    SELECT *, json_extract(list, '$[' || place || ']') AS item
    FROM (SELECT *, unnest(range(greatest(elements, 1))) AS place FROM listed)),
lines AS (
    SELECT event_id AS purchase_event_id, place::INT + 1 AS line_number, event_date, order_id, user_id,
           elements > 0 AS from_items,
           CASE WHEN elements = 0 THEN product_id
                WHEN json_type(item, '$.product_id') = 'VARCHAR' THEN item ->> '$.product_id' END AS product_id,
           CASE WHEN elements = 0 THEN quantity
                WHEN json_type(item, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(item ->> '$.quantity' AS INT) END AS quantity
    FROM unpacked)
SELECT lines.*, category AS product_category, brand AS product_brand, price AS product_price,
       (quantity::DECIMAL(19,0) * price)::DECIMAL(21,2) AS list_value
FROM lines LEFT JOIN app_products USING (product_id)"""

SESSION_FACTS = f"WITH {EVENTS_CTE}, {GOLD_CTE} SELECT * FROM sessions"

SESSION_SLICES_FROM_FACTS = f"""
SELECT event_date, event_hour, session_id, user_id, user_signup_channel, user_country, device_type,
       {_SESSION_MEASURES}
FROM facts GROUP BY ALL"""

SESSION_SLICES = f"WITH {EVENTS_CTE}, {FACTS_CTE} {SESSION_SLICES_FROM_FACTS}"
