"""DuckDB reference queries for the expected output of the batch jobs with their default arguments."""

from shoptrail import schemas
from shoptrail.functions.sql import REVENUE, count_events, to_utc
from shoptrail.operators.sql import (
    BRONZE_CTE,
    BRONZE_FROM_QUEUE_CTE,
    EVENTS_CTE,
    FACTS_CTE,
    FIRST_DELIVERY,
    GOLD_CTE,
    SILVER_CTE,
    SILVER_COLUMNS,
    VALID_CTE,
    build_events_cte,
)


def gold_totals_sql(group_columns: str) -> str:
    """Build SQL for the control totals of ``facts`` and ``sessions``, grouped by the given columns."""
    return f"""
SELECT * REPLACE (coalesce(session_rows, 0) AS session_rows, coalesce(session_events, 0)::BIGINT AS session_events)
FROM (SELECT {group_columns}, count(*) AS event_rows, count(user_is_active) AS known_users,
             count(product_price) AS known_products, {count_events("purchase")} AS purchase_rows, {REVENUE} AS revenue
      FROM facts GROUP BY ALL)
LEFT JOIN (SELECT {group_columns}, count(*) AS session_rows, sum(event_count) AS session_events FROM sessions GROUP BY ALL)
USING ({group_columns})"""


def _loaded_dimension_sql(name: str, schema: schemas.Schema) -> str:
    columns = ", ".join(
        f"{to_utc(c)} AS {c}" if dtype == "timestamp" else c
        for c, dtype in schema.items()
    )
    return f"""
SELECT {columns}, false AS added FROM app_{name}s
UNION ALL
(SELECT {columns}, true FROM incoming_{name}s
 WHERE {" AND ".join(f"{c} IS NOT NULL" for c in schema)} AND {name}_id NOT IN (SELECT {name}_id FROM app_{name}s)
 QUALIFY row_number() OVER (PARTITION BY {name}_id ORDER BY load_seq) = 1)"""


def _dimension_versions_sql(name: str, schema: schemas.Schema) -> str:
    columns = ", ".join(schema)
    return f"""
SELECT *, (row_number() OVER by_time)::INT AS version, {to_utc("updated_at")} AS valid_from,
       lead({to_utc("updated_at")}) OVER by_time AS valid_to
FROM (FROM (SELECT NULL AS load_seq, {columns} FROM app_{name}s
            UNION ALL
            SELECT load_seq, {columns} FROM incoming_{name}s WHERE COLUMNS(*) IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY {name}_id, updated_at ORDER BY load_seq NULLS FIRST) = 1)
WINDOW by_time AS (PARTITION BY {name}_id ORDER BY updated_at)"""


def _valid_at_event_time_sql(table_alias: str) -> str:
    start_condition = (
        f"{table_alias}.version = 1 OR {table_alias}.valid_from <= event_time_ts"
    )
    return f"({start_condition}) AND coalesce(event_time_ts < {table_alias}.valid_to, true)"


SILVER_HOUR = f"""
WITH {BRONZE_CTE}, {VALID_CTE}
SELECT {SILVER_COLUMNS} FROM valid
WHERE event_date = '2025-04-12' AND event_hour = 9
  AND ingest_time >= '2025-04-12 06:00:00' AND ingest_time < '2025-04-12 13:00:00'
QUALIFY {FIRST_DELIVERY}"""

REJECTED_EVENTS = f"""
WITH {BRONZE_FROM_QUEUE_CTE}, {VALID_CTE}
SELECT delivery_id, ingest_time AS delivered_at, if(malformed, 'malformed', reason) AS reason, event_id, body
FROM checked WHERE reason IS NOT NULL"""

REPAIRED_SILVER_HOURS = f"""
WITH {BRONZE_CTE}, {VALID_CTE}
SELECT event_date, event_hour, count(*) FILTER (ingest_time < '2025-04-13 12:00:00') AS rows_before,
       count(*) FILTER (ingest_time >= '2025-04-13 12:00:00') AS rows_added, count(*) AS rows_after
FROM (FROM valid QUALIFY {FIRST_DELIVERY}) GROUP BY ALL"""

REPAIRED_GOLD_TOTALS = f"""
WITH {BRONZE_CTE}, {VALID_CTE}, cleaned AS (FROM valid QUALIFY {FIRST_DELIVERY}), {build_events_cte("cleaned")}, {GOLD_CTE}
{gold_totals_sql("event_date")}"""

SINGLE_DAY_EVENTS_CTE = f"""{SILVER_CTE},
one_day AS (FROM silver WHERE event_date = '2025-03-28'),
{build_events_cte("one_day")}"""

GOLD_DAY = f"WITH {SINGLE_DAY_EVENTS_CTE}, {FACTS_CTE} SELECT * FROM facts"

BACKFILL_TOTALS = f"""
WITH {BRONZE_CTE}, {VALID_CTE},
cleaned AS (
    FROM valid
    WHERE event_date BETWEEN '2025-04-11' AND '2025-04-13'
      AND ingest_time >= '2025-04-10 21:00:00' AND ingest_time < '2025-04-14 03:00:00'
    QUALIFY {FIRST_DELIVERY}),
{build_events_cte("cleaned")}, {GOLD_CTE}
SELECT event_date, event_hour, event_rows AS silver_rows, * EXCLUDE (event_date, event_hour, session_events)
FROM ({gold_totals_sql("event_date, event_hour")})"""

CATALOG_TOTALS = f"""
WITH {EVENTS_CTE}, {GOLD_CTE}
SELECT table_name, event_date, count(*) AS row_count, sum(amount)::DECIMAL(22,2) AS total_amount
FROM (SELECT 'facts_events' AS table_name, event_date, amount FROM facts
      UNION ALL SELECT 'facts_purchases', event_date, purchase_amount FROM purchases
      UNION ALL SELECT 'facts_user_sessions', event_date, total_purchase_amount FROM sessions)
GROUP BY ALL"""

LOADED_USERS = (
    f"SELECT * EXCLUDE (added) FROM ({_loaded_dimension_sql('user', schemas.USERS)})"
)

LOADED_PRODUCTS = f"SELECT * EXCLUDE (added) FROM ({_loaded_dimension_sql('product', schemas.PRODUCTS)})"

FILLED_FACTS = f"""
WITH {EVENTS_CTE}
SELECT event_id, event_date, e.user_id, u.country AS user_country, u.signup_channel AS user_signup_channel,
       e.product_id, p.category AS product_category, p.brand AS product_brand, p.price AS product_price,
       coalesce(u.added, false) AS user_filled, coalesce(p.added, false) AS product_filled
FROM events e
LEFT JOIN ({_loaded_dimension_sql("user", schemas.USERS)}) u ON u.user_id = e.user_id
LEFT JOIN ({_loaded_dimension_sql("product", schemas.PRODUCTS)}) p ON p.product_id = e.product_id
WHERE u.added OR p.added"""

MERGED_PURCHASE_HISTORY = f"""
WITH {EVENTS_CTE}, {FACTS_CTE}
SELECT user_id, count(*) AS total_purchases, sum(amount)::DECIMAL(22,2) AS total_spent,
       max(event_date) AS last_purchase_date, count(DISTINCT product_category) AS categories_purchased,
       least(greatest(max(ingest_timestamp)::DATE - DATE '2025-04-07', 0), 3)::INT AS last_batch
FROM facts WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id"""

NEW_KEY_TOTALS = f"""
WITH {SINGLE_DAY_EVENTS_CTE}
SELECT table_name, u.signup_channel AS user_signup_channel, p.category AS product_category, count(*) AS row_count,
       count(*) FILTER (u.added) AS new_user_rows, count(*) FILTER (p.added) AS new_product_rows
FROM (SELECT 'facts_events' AS table_name, user_id, product_id FROM events
      UNION ALL SELECT 'facts_purchases', user_id, product_id FROM events WHERE event_type = 'purchase'
      UNION ALL SELECT 'facts_user_sessions', user_id, NULL FROM events GROUP BY session_id, user_id) f
LEFT JOIN ({_loaded_dimension_sql("user", schemas.USERS)}) u ON u.user_id = f.user_id
LEFT JOIN ({_loaded_dimension_sql("product", schemas.PRODUCTS)}) p ON p.product_id = f.product_id
GROUP BY ALL"""

EVENTS_WITH_VERSIONS = f"""
WITH {EVENTS_CTE}
SELECT event_id, event_time_ts AS event_timestamp, e.user_id, u.version AS user_version, u.country AS user_country,
       u.city AS user_city, u.signup_channel AS user_signup_channel, u.device_preference AS user_device_preference,
       u.is_active AS user_is_active, e.product_id, p.version AS product_version, p.category AS product_category,
       p.brand AS product_brand, p.price AS product_price, p.inventory_status AS product_inventory_status
FROM events e
LEFT JOIN ({_dimension_versions_sql("user", schemas.USERS)}) u ON u.user_id = e.user_id AND {_valid_at_event_time_sql("u")}
LEFT JOIN ({_dimension_versions_sql("product", schemas.PRODUCTS)}) p ON p.product_id = e.product_id AND {_valid_at_event_time_sql("p")}"""

ERASURE_TOTALS = f"""
WITH {BRONZE_CTE}, {EVENTS_CTE}
SELECT table_name, partition_date, count(*) AS rows_before, count(*) FILTER (is_active IS NOT false) AS rows_after,
       count(DISTINCT user_id) FILTER (NOT is_active) AS users_erased
FROM (SELECT 'bronze_events' AS table_name, ingest_date AS partition_date, user_id FROM bronze
      UNION ALL SELECT 'silver_events', event_date, user_id FROM silver
      UNION ALL SELECT 'facts_events', event_date, user_id FROM events
      UNION ALL SELECT 'facts_purchases', event_date, user_id FROM events WHERE event_type = 'purchase'
      UNION ALL SELECT 'facts_user_sessions', event_date, user_id FROM events GROUP BY event_date, session_id, user_id)
LEFT JOIN app_users USING (user_id)
GROUP BY ALL"""
