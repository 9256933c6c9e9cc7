"""DuckDB SQL reference implementations of the behavior queries, using plain per-key windows and range joins."""

from shoptrail.functions.sql import REVENUE, SEARCH_TERM, to_utc
from shoptrail.operators.sql import EVENTS_CTE, SILVER_CTE
from shoptrail.reports.queries import AS_OF

ORDERED_SESSION_FUNNEL = f"""
WITH {EVENTS_CTE},
entered AS (
    SELECT session_id, min(event_time_ts) AS viewed_at
    FROM events WHERE event_type = 'product_view' AND session_id IS NOT NULL GROUP BY ALL),
carts AS (
    SELECT session_id, min(event_time_ts) AS carted_at
    FROM events JOIN entered USING (session_id)
    WHERE event_type = 'add_to_cart' AND event_time_ts >= viewed_at GROUP BY ALL),
orders AS (
    SELECT session_id, min(event_time_ts) AS purchased_at
    FROM events JOIN carts USING (session_id)
    WHERE event_type = 'purchase' AND event_time_ts >= carted_at GROUP BY ALL)
SELECT viewed_at::DATE AS entry_date, count(*) AS viewed, count(carted_at) AS carted, count(purchased_at) AS purchased,
       avg(epoch(carted_at - viewed_at)) AS avg_seconds_to_cart,
       avg(epoch(purchased_at - viewed_at)) AS avg_seconds_to_purchase
FROM entered LEFT JOIN carts USING (session_id) LEFT JOIN orders USING (session_id) GROUP BY ALL"""

PURCHASE_PRODUCT_ATTRIBUTION = f"""
WITH {EVENTS_CTE},
adds AS (FROM events WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL),
attributed AS (
    SELECT e.event_id AS purchase_event_id, coalesce(e.product_id, a.product_id) AS attributed_product_id,
           CASE WHEN e.product_id IS NOT NULL THEN 'own' WHEN a.product_id IS NOT NULL THEN 'cart' ELSE 'none' END
               AS basis,
           e.amount AS purchase_amount
    FROM events e LEFT JOIN adds a ON a.session_id = e.session_id AND a.event_time_ts <= e.event_time_ts
    WHERE e.event_type = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY a.event_time_ts DESC, a.event_id DESC) = 1)
SELECT purchase_event_id, attributed_product_id, basis, category AS product_category, purchase_amount
FROM attributed LEFT JOIN app_products ON product_id = attributed_product_id"""

ABANDONED_CART_PRODUCTS = f"""
WITH {EVENTS_CTE},
adds AS (
    SELECT *, NOT EXISTS (
        FROM events p
        WHERE p.event_type = 'purchase' AND p.user_id = a.user_id
          AND p.event_time_ts BETWEEN a.event_time_ts AND a.event_time_ts + INTERVAL 24 HOUR) AS abandoned
    FROM events a WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL),
totals AS (
    SELECT product_id, count(*) AS cart_adds, count(*) FILTER (abandoned) AS abandoned_adds,
           count(DISTINCT user_id) FILTER (abandoned) AS abandoning_users,
           coalesce(sum(quantity) FILTER (abandoned AND quantity > 0), 0)::BIGINT AS abandoned_units
    FROM adds GROUP BY ALL)
SELECT totals.*, (abandoned_units::DECIMAL(20,0) * price)::DECIMAL(31,2) AS abandoned_value
FROM totals LEFT JOIN app_products USING (product_id)"""

INACTIVITY_SESSIONS = f"""
WITH {EVENTS_CTE},
paused AS (
    SELECT *, coalesce(event_time_ts > lag(event_time_ts) OVER timeline + INTERVAL 30 MINUTE, true) AS opens
    FROM events WHERE user_id IS NOT NULL WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time_ts)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time_ts) AS visit_number FROM paused)
SELECT user_id, visit_number, min(event_time_ts) AS visit_start, max(event_time_ts) AS visit_end,
       count(*) AS event_count, count(DISTINCT session_id) AS client_sessions, {REVENUE} AS revenue
FROM numbered GROUP BY ALL"""

SIGNUP_COHORT_RETENTION = f"""
WITH {EVENTS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, signup_channel) AS cohort_users
    FROM (SELECT user_id, signup_channel, date_trunc('week', {to_utc("created_at")})::DATE AS cohort_week FROM app_users))
SELECT cohort_week, signup_channel, ((event_date - cohort_week) // 7)::INT AS week_number, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention,
       {REVENUE} AS revenue
FROM events JOIN members USING (user_id) WHERE event_date >= cohort_week GROUP BY 1, 2, 3, 4"""

ROLLING_ACTIVE_USERS = f"""
WITH {SILVER_CTE},
activity AS (SELECT DISTINCT event_date AS active_on, user_id, event_type = 'purchase' AS bought FROM silver),
counted AS (
    SELECT event_date, count(DISTINCT user_id) FILTER (active_on = event_date) AS daily_users,
           count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS users_7d,
           count(DISTINCT user_id) AS users_30d, count(DISTINCT user_id) FILTER (bought) AS buyers_30d
    FROM (SELECT DISTINCT event_date FROM silver) JOIN activity ON active_on BETWEEN event_date - 29 AND event_date
    GROUP BY event_date)
SELECT *, daily_users / nullif(users_30d, 0) AS stickiness FROM counted"""

SEARCH_TERM_PERFORMANCE = f"""
WITH {EVENTS_CTE},
steps AS (
    SELECT *, {SEARCH_TERM} AS term,
           lead(event_type) OVER (PARTITION BY session_id ORDER BY event_time_ts, event_id) AS next_type
    FROM events)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS searchers,
       count(*) FILTER (results_count = 0) AS zero_result_searches, avg(results_count) AS avg_results,
       count(*) FILTER (session_id IS NOT NULL AND next_type = 'product_view') AS followed_by_view
FROM steps WHERE event_type = 'search' AND term IS NOT NULL GROUP BY term"""

PRODUCTS_VIEWED_TOGETHER = """
WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS reach
    FROM (SELECT DISTINCT session_id, product_id FROM silver_events
          WHERE event_type = 'product_view' AND session_id IS NOT NULL AND product_id IS NOT NULL)),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, a.reach, b.reach AS other_reach, count(*) AS shared_sessions
    FROM viewed a JOIN viewed b ON a.session_id = b.session_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2)
SELECT product_id, other_product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY shared_sessions DESC, other_product_id))::INT AS list_rank,
       shared_sessions, shared_sessions / reach AS confidence,
       shared_sessions / reach / (other_reach / (SELECT count(DISTINCT session_id) FROM viewed)) AS lift
FROM pairs QUALIFY list_rank <= 5"""

BUYER_PROFILES = f"""
WITH {EVENTS_CTE}
SELECT user_id, (DATE '{AS_OF}' - max(event_date))::INT AS recency_days, count(*) AS total_purchases,
       {REVENUE} AS total_spent
FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id"""

CUSTOMER_RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS monetary_score
FROM ({BUYER_PROFILES})"""
