"""DuckDB SQL implementations of the data quality checks."""

from shoptrail import schemas
from shoptrail.functions.sql import (
    IS_KNOWN_TYPE,
    REVENUE,
    round_to_cents,
    percentage,
    to_utc,
    seconds_between,
)
from shoptrail.operators.sql import (
    BRONZE_CTE,
    EVENTS_CTE,
    FIRST_DELIVERY,
    JSON_OBJECTS_CTE,
    SILVER_CTE,
    VALID_CTE,
)

_UNION = "\nUNION ALL\n"
_HOURS_LATE = "date_diff('hour', date_trunc('hour', event_time_ts), date_trunc('hour', ingest_time))"


def _rule_check_sql(table: str, rule: str, column: str, violations_expr: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,
       {violations_expr} AS violations, count(*) AS rows_checked FROM {table}"""


def _unique_check_sql(table: str, column: str) -> str:
    return _rule_check_sql(
        table, "unique", column, f"count({column}) - count(DISTINCT {column})"
    )


def _not_null_check_sql(table: str, *columns: str) -> str:
    return _UNION.join(
        _rule_check_sql(table, "not_null", column, f"count(*) - count({column})")
        for column in columns
    )


def _batch_checks_sql(dimension: str, schema: schemas.Schema) -> str:
    table = f"incoming_{dimension}s"
    key = f"{dimension}_id"
    new_key_check = _rule_check_sql(
        table,
        "new_key",
        key,
        f"count(CASE WHEN {key} IN (SELECT {key} FROM app_{dimension}s) THEN 1 END)",
    )
    return _UNION.join(
        [
            _not_null_check_sql(table, *schema),
            _unique_check_sql(table, key),
            new_key_check,
        ]
    )


def _ignored_changes_sql(dimension: str, schema: schemas.Schema) -> str:
    all_not_null = " AND ".join(f"offered.{column} IS NOT NULL" for column in schema)
    return _UNION.join(
        f"""SELECT '{dimension}' AS dimension, {dimension}_id AS existing_key, load_seq, '{column}' AS column_name,
       {_cast_to_varchar(f"kept.{column}", dtype)} AS stored_value, {_cast_to_varchar(f"offered.{column}", dtype)} AS offered_value
FROM incoming_{dimension}s offered JOIN app_{dimension}s kept USING ({dimension}_id)
WHERE {all_not_null} AND offered.{column} <> kept.{column}"""
        for column, dtype in schema.items()
    )


def _cast_to_varchar(expr: str, dtype: str) -> str:
    return f"({to_utc(expr) if dtype == 'timestamp' else expr})::VARCHAR"


def _orphan_keys_sql(dimension: str) -> str:
    return f"""SELECT '{dimension}' AS dimension, {dimension}_id AS missing_key, count(*) AS event_count, {REVENUE} AS revenue,
       min(event_time_ts) AS first_seen, max(event_time_ts) AS last_seen
FROM events ANTI JOIN app_{dimension}s USING ({dimension}_id) WHERE {dimension}_id IS NOT NULL GROUP BY {dimension}_id"""


def _field_profile_sql(field: str, dtype: str) -> str:
    length_expr = f"length({field})" if dtype == "string" else "NULL::INT"
    return f"""SELECT type_group, '{field}' AS field_name, count(*) AS row_count,
       count(*) - count({field}) AS null_count, count(*) FILTER ({length_expr} = 0) AS empty_count,
       count(DISTINCT {field}) AS distinct_count, max({length_expr})::INT AS max_length
FROM grouped GROUP BY type_group"""


GOLD_CONSTRAINT_VIOLATIONS = f"""
WITH {SILVER_CTE},
facts_events AS (FROM silver),
facts_purchases AS (
    SELECT *, event_id AS purchase_event_id, {round_to_cents("amount")} AS purchase_amount
    FROM silver WHERE event_type = 'purchase'),
facts_user_sessions AS (SELECT DISTINCT event_date, session_id, user_id FROM silver)
{_unique_check_sql("facts_events", "event_id")}
UNION ALL {_unique_check_sql("facts_purchases", "purchase_event_id")}
UNION ALL {_not_null_check_sql("facts_purchases", "order_id", "user_id", "purchase_amount", "currency")}
UNION ALL {_not_null_check_sql("facts_user_sessions", "session_id", "user_id")}"""

DIMENSION_CONSTRAINT_VIOLATIONS = _UNION.join(
    [
        _batch_checks_sql("user", schemas.USERS),
        _batch_checks_sql("product", schemas.PRODUCTS),
    ]
)

IGNORED_DIMENSION_CHANGES = _UNION.join(
    [
        _ignored_changes_sql("user", schemas.USERS),
        _ignored_changes_sql("product", schemas.PRODUCTS),
    ]
)

ORPHAN_KEYS = f"WITH {EVENTS_CTE} {_orphan_keys_sql('user')} UNION ALL {_orphan_keys_sql('product')}"

LATE_EVENTS = f"""
WITH {BRONZE_CTE}, {VALID_CTE}
SELECT event_id, event_type, ingest_source, event_time_ts, ingest_time, {_HOURS_LATE} AS hours_late,
       {seconds_between("event_time_ts", "ingest_time")} AS latency_seconds
FROM (FROM valid QUALIFY {FIRST_DELIVERY}) WHERE hours_late <> 0"""

LAYER_RECONCILIATION = f"""
WITH {BRONZE_CTE}, {VALID_CTE},
losses AS (SELECT *, coalesce(reason, CASE WHEN abs({_HOURS_LATE}) > 3 THEN 'out_of_window' END) AS loss FROM checked),
outcomes AS (
    SELECT *, coalesce(loss, if(row_number() OVER (PARTITION BY event_id, loss ORDER BY ingest_time) = 1,
                                'kept', 'duplicate')) AS outcome
    FROM losses)
SELECT ingest_date, ingest_hour, count(*) AS bronze_rows,
       count(*) FILTER (outcome = 'missing_id') AS missing_id,
       count(*) FILTER (outcome = 'unknown_type') AS unknown_type,
       count(*) FILTER (outcome = 'bad_time') AS bad_time,
       count(*) FILTER (outcome = 'out_of_window') AS out_of_window,
       count(*) FILTER (outcome = 'duplicate') AS duplicates,
       count(*) FILTER (outcome = 'kept') AS kept
FROM outcomes GROUP BY ALL"""

REVENUE_DOUBLE_COUNTING = f"""
WITH {SILVER_CTE},
delivered AS (
    SELECT *, {round_to_cents("amount")} AS money,
           row_number() OVER (PARTITION BY event_id ORDER BY ingest_time_ts) = 1 AS is_event
    FROM silver WHERE event_type = 'purchase'),
flagged AS (
    SELECT *, is_event AND (order_id IS NULL OR
              row_number() OVER (PARTITION BY order_id, is_event ORDER BY event_time_ts, event_id) = 1) AS is_order
    FROM delivered)
SELECT event_date, count(*) AS deliveries, coalesce(sum(money), 0)::DECIMAL(22,2) AS delivered_revenue,
       count(*) FILTER (is_event) AS purchase_events,
       coalesce(sum(money) FILTER (is_event), 0)::DECIMAL(22,2) AS event_revenue,
       count(*) FILTER (is_order) AS order_count,
       coalesce(sum(money) FILTER (is_order), 0)::DECIMAL(22,2) AS order_revenue
FROM flagged GROUP BY ALL"""

MESSAGE_FIELD_DRIFT = f"""
WITH {JSON_OBJECTS_CTE},
members AS (
    SELECT delivered_at, member.key AS field_name, member.type AS kind
    FROM objects, json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY delivery_id, member.key ORDER BY member.id DESC) = 1)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind) ELSE 'number' END AS json_type,
       field_name IN {tuple(schemas.MESSAGE)} AS in_schema,
       count(*) AS deliveries, min(delivered_at) AS first_seen, max(delivered_at) AS last_seen
FROM members GROUP BY ALL"""

FIELD_COMPLETENESS = f"""
WITH grouped AS (SELECT *, if({IS_KNOWN_TYPE}, event_type, 'other') AS type_group FROM bronze_events)
{_UNION.join(_field_profile_sql(*field) for field in schemas.MESSAGE.items())}"""

LATENESS_COVERAGE = f"""
WITH {EVENTS_CTE},
checked AS (
    SELECT *, abs(date_diff('hour', date_trunc('hour', event_time_ts), date_trunc('hour', ingest_time_ts)))
              > lateness_hours AS missed
    FROM (SELECT *, unnest(range(49))::INT AS lateness_hours FROM events))
SELECT lateness_hours, count(*) AS event_count, count(*) FILTER (missed) AS missed_events,
       {percentage("count(*) FILTER (missed)", "count(*)")} AS missed_rate,
       coalesce(sum(amount) FILTER (missed AND event_type = 'purchase'), 0)::DECIMAL(22,2) AS missed_revenue
FROM checked GROUP BY ALL"""

INGEST_GAPS = f"""
WITH {BRONZE_CTE},
pauses AS (
    SELECT ingest_source, ingest_time AS silent_since,
           lead(ingest_time) OVER (PARTITION BY ingest_source ORDER BY ingest_time) AS resumed_at,
           coalesce(resumed_at, max(ingest_time) OVER ()) AS ended_at
    FROM bronze)
SELECT ingest_source, silent_since, resumed_at, {seconds_between("silent_since", "ended_at")} AS gap_seconds
FROM pauses WHERE ended_at > silent_since + INTERVAL 30 MINUTE"""
