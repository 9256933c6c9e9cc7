"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from shoptrail.functions.sql import REVENUE, round_to_cents, count_events
from shoptrail.operators.sql import (
    BRONZE_CTE,
    BRONZE_FROM_QUEUE_CTE,
    FIRST_DELIVERY,
    GOLD_CTE,
    MESSAGE_COLUMNS,
    SILVER_CTE,
    VALID_CTE,
    build_events_cte,
)
from shoptrail.reports.sql import CATEGORY_BRAND_COLUMNS

# Excludes the ingestion time columns, which depend on when the replay runs.
REPLAYED_MESSAGES = f"""
SELECT * REPLACE (if(isfinite(cart_value), cart_value, NULL) AS cart_value,
                  if(isfinite(amount), amount, NULL) AS amount), false AS malformed
FROM (SELECT {MESSAGE_COLUMNS} FROM bronze_events)"""

_ON_TIME_EVENTS_CTE = f"""{SILVER_CTE},
events AS (
    SELECT * REPLACE ({round_to_cents("amount")} AS amount)
    FROM (SELECT DISTINCT * EXCLUDE (ingest_time, ingest_time_ts) FROM silver
          WHERE ingest_time_ts BETWEEN event_time_ts - INTERVAL 3 HOUR AND event_time_ts + INTERVAL 3 HOUR))"""

INGESTED_BRONZE = f"WITH {BRONZE_FROM_QUEUE_CTE} SELECT * FROM bronze"

QUEUE_REVENUE = f"""
WITH {BRONZE_FROM_QUEUE_CTE}, {VALID_CTE}, cleaned AS (FROM valid QUALIFY {FIRST_DELIVERY}), {build_events_cte("cleaned")}, {GOLD_CTE}
SELECT {CATEGORY_BRAND_COLUMNS} FROM purchases GROUP BY ALL"""

QUEUE_PURCHASE_FACTS = f"""
WITH {BRONZE_FROM_QUEUE_CTE}, {VALID_CTE},
cleaned AS (FROM valid WHERE event_type = 'purchase' QUALIFY {FIRST_DELIVERY}), {build_events_cte("cleaned")}, {GOLD_CTE}
SELECT * FROM purchases"""

# Assumes no duplicate arrives after its event ID has been evicted from the deduplication state.
FIRST_DELIVERIES = f"""
WITH {BRONZE_CTE} SELECT {MESSAGE_COLUMNS}, ingest_time FROM bronze WHERE event_id IS NOT NULL QUALIFY {FIRST_DELIVERY}"""

HOURLY_ACTIVITY = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT date_trunc('hour', event_time_ts) AS window_start, device_type, {count_events("product_view")} AS product_views,
       {count_events("add_to_cart")} AS add_to_cart_count, {count_events("search")} AS search_count,
       {count_events("purchase")} AS purchase_count, {REVENUE} AS revenue
FROM events GROUP BY ALL"""

LIVE_SESSIONS = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT event_date, session_id, user_id, count(*) AS event_count, count(DISTINCT product_id) AS unique_products_viewed,
       {count_events("product_view")} AS product_views, {count_events("add_to_cart")} AS add_to_cart_count,
       {count_events("purchase")} AS purchase_count, sum(amount)::DECIMAL(22,2) AS total_purchase_amount,
       min(event_time_ts) AS session_start_time, max(event_time_ts) AS session_end_time
FROM events GROUP BY ALL"""

TRENDING_PRODUCTS = f"""
WITH {_ON_TIME_EVENTS_CTE},
counted AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time_ts) - to_hours(back) AS window_start, product_id,
           count(*) AS view_count
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM events)
    WHERE event_type = 'product_view' AND product_id IS NOT NULL GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, product_id))::INT AS list_rank,
       product_id, category AS product_category, view_count
FROM counted LEFT JOIN app_products USING (product_id) QUALIFY list_rank <= 10"""

ABANDONED_CARTS = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT event_id, session_id, user_id, product_id, event_time_ts AS added_at,
       event_time_ts + INTERVAL 30 MINUTE AS due_at
FROM events a
WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND NOT EXISTS (
    FROM events p
    WHERE p.event_type = 'purchase' AND p.session_id = a.session_id
      AND p.event_time_ts BETWEEN a.event_time_ts AND a.event_time_ts + INTERVAL 30 MINUTE)"""
