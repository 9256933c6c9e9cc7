"""DuckDB SQL equivalents of the views and reports, as of the default reporting date."""

from shoptrail.functions.sql import (
    REVENUE,
    count_events,
    money_per,
    percentage,
    rounded_ratio,
)
from shoptrail.operators.sql import EVENTS_CTE, GOLD_CTE
from shoptrail.reports.queries import AS_OF

_LAST_30_DAYS = f"event_date >= DATE '{AS_OF}' - 30"
_USERS = "count(DISTINCT user_id)"
_BUYERS = "count(DISTINCT user_id) FILTER (event_type = 'purchase')"
_BUYING_SESSIONS = "count(*) FILTER (purchase_count > 0)"
_SALES = """count(*) AS purchase_count, sum(purchase_amount)::DECIMAL(22,2) AS total_revenue,
       avg(purchase_amount)::DOUBLE AS avg_order_value"""
_MEAN_SPEND = money_per("sum(total_spent)", "count(total_spent)")
_MEAN_ORDER_VALUE = "round(avg(avg_order_value)::DECIMAL(30,7), 2)::DECIMAL(22,2)"

_WITH_VIEWS = f"""WITH {EVENTS_CTE}, {GOLD_CTE},
buyers AS (
    SELECT user_id, user_country, user_signup_channel, count(*) AS total_purchases,
           count(purchase_amount) AS priced_purchases, sum(purchase_amount)::DECIMAL(22,2) AS total_spent,
           avg(purchase_amount)::DOUBLE AS avg_order_value, max(event_date) AS last_purchase_date,
           count(DISTINCT product_category) AS categories_purchased
    FROM purchases WHERE user_id IS NOT NULL GROUP BY ALL),
products AS (
    SELECT product_id, product_category, product_brand,
           {_USERS} FILTER (event_type = 'product_view') AS unique_viewers,
           {count_events("product_view")} AS total_views, {count_events("add_to_cart")} AS total_add_to_cart,
           {count_events("purchase")} AS total_purchases, {REVENUE} AS total_revenue
    FROM facts WHERE product_id IS NOT NULL GROUP BY ALL),
channels AS (
    SELECT event_date, user_signup_channel, count(DISTINCT session_id) AS total_sessions, {_USERS} AS unique_users,
           count(*) AS total_events, {count_events("purchase")} AS purchase_count, {REVENUE} AS total_revenue
    FROM facts GROUP BY ALL)"""

USER_PURCHASE_HISTORY = f"{_WITH_VIEWS} SELECT * EXCLUDE (priced_purchases) FROM buyers"

PRODUCT_PERFORMANCE = f"{_WITH_VIEWS} SELECT * FROM products"

CHANNEL_PERFORMANCE = f"{_WITH_VIEWS} SELECT * FROM channels"

CATEGORY_BRAND_COLUMNS = (
    f"product_category, product_brand, {_SALES}, {_USERS} AS unique_customers"
)

REVENUE_BY_CATEGORY_BRAND = f"""{_WITH_VIEWS}
SELECT {CATEGORY_BRAND_COLUMNS} FROM purchases WHERE {_LAST_30_DAYS} GROUP BY ALL"""

DAILY_REVENUE = f"""{_WITH_VIEWS}
SELECT event_date, sum(purchase_amount)::DECIMAL(22,2) AS daily_revenue, count(*) AS purchase_count,
       {_USERS} AS unique_purchasers, sum(purchase_amount)::DOUBLE / count(*) AS avg_order_value
FROM purchases WHERE event_date >= DATE '{AS_OF}' - 90 GROUP BY ALL"""

TOP_PRODUCTS = f"""{_WITH_VIEWS}
SELECT product_id, product_category, product_brand, {_SALES}
FROM purchases WHERE {_LAST_30_DAYS} GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, product_id NULLS LAST LIMIT 10"""

REVENUE_ROLLUP = f"""{_WITH_VIEWS}
SELECT grouping(purchase_month, user_signup_channel, product_category, payment_method)::INT AS rolled_up,
       purchase_month, user_signup_channel, product_category, payment_method, count(*) AS purchase_count,
       {_USERS} AS unique_customers, coalesce(sum(purchase_amount), 0)::DECIMAL(22,2) AS total_revenue
FROM (SELECT *, date_trunc('month', event_date)::DATE AS purchase_month FROM purchases)
GROUP BY CUBE (purchase_month, user_signup_channel, product_category, payment_method) HAVING count(*) > 0"""

CUSTOMER_SEGMENTS = f"""{_WITH_VIEWS},
segments(fewest, customer_segment) AS (
    VALUES (10, 'High Value (10+)'), (5, 'Medium Value (5-9)'), (2, 'Low Value (2-4)'), (1, 'One-Time Buyer'))
SELECT customer_segment, count(*) AS customer_count, {_MEAN_SPEND} AS avg_customer_spend,
       min(total_spent) AS min_spend, max(total_spent) AS max_spend, {_MEAN_ORDER_VALUE} AS avg_order_value
FROM buyers ASOF JOIN segments ON total_purchases >= fewest GROUP BY customer_segment"""

CHANNEL_LIFETIME_VALUE = f"""{_WITH_VIEWS}
SELECT user_signup_channel, count(*) AS customer_count, sum(total_spent)::DECIMAL(22,2) AS total_channel_revenue,
       {_MEAN_SPEND} AS avg_customer_clv,
       {rounded_ratio("sum(total_purchases)", "count(*)")}::DOUBLE AS avg_purchases_per_customer,
       {_MEAN_ORDER_VALUE} AS avg_order_value
FROM buyers GROUP BY user_signup_channel"""

TOP_CUSTOMERS = f"""{_WITH_VIEWS}
SELECT * EXCLUDE (priced_purchases) REPLACE ({money_per("total_spent", "priced_purchases")} AS avg_order_value)
FROM buyers ORDER BY total_spent DESC NULLS LAST, user_id LIMIT 20"""

PRODUCT_DASHBOARD = f"""{_WITH_VIEWS}
SELECT product_category, product_brand, * EXCLUDE (product_category, product_brand, total_revenue),
       {percentage("total_purchases", "total_views")} AS view_to_purchase_rate,
       {percentage("total_add_to_cart", "total_views")} AS view_to_cart_rate, total_revenue
FROM products WHERE total_views > 10 ORDER BY total_revenue DESC, product_id LIMIT 20"""

CATEGORY_PERFORMANCE = f"""{_WITH_VIEWS}
SELECT product_category, count(DISTINCT product_id) AS product_count,
       count(DISTINCT (product_id, user_id)) FILTER (event_type = 'product_view' AND user_id IS NOT NULL)
           AS total_viewers,
       {count_events("product_view")} AS total_views, {count_events("purchase")} AS total_purchases,
       {REVENUE} AS total_revenue, {percentage(count_events("purchase"), count_events("product_view"))} AS purchase_rate
FROM facts WHERE product_id IS NOT NULL GROUP BY ALL"""

CHANNEL_FUNNEL = f"""{_WITH_VIEWS}
SELECT *, {percentage("added_to_cart", "viewed_products")} AS view_to_cart_rate,
       {percentage("made_purchase", "added_to_cart")} AS cart_to_purchase_rate
FROM (
    SELECT user_signup_channel, {_USERS} AS unique_users,
           {_USERS} FILTER (event_type = 'product_view') AS viewed_products,
           {_USERS} FILTER (event_type = 'add_to_cart') AS added_to_cart, {_BUYERS} AS made_purchase
    FROM facts WHERE {_LAST_30_DAYS} GROUP BY ALL)"""

CHANNEL_EFFICIENCY = f"""{_WITH_VIEWS}
SELECT user_signup_channel, count(*) AS total_events, {_USERS} AS unique_users, {_BUYERS} AS purchasers,
       {percentage(_BUYERS, _USERS)} AS user_conversion_rate, {REVENUE} AS total_revenue,
       {money_per(REVENUE, _BUYERS)} AS revenue_per_buyer
FROM facts WHERE {_LAST_30_DAYS} GROUP BY ALL"""

CHANNEL_DAILY = f"""{_WITH_VIEWS}
SELECT * EXCLUDE (purchase_count, total_revenue), total_revenue AS revenue, purchase_count,
       {money_per("total_revenue", "purchase_count")} AS avg_order_value,
       {percentage("purchase_count", "total_sessions")} AS session_conversion_rate
FROM channels WHERE {_LAST_30_DAYS}"""

DEVICE_PERFORMANCE = f"""WITH {EVENTS_CTE}
SELECT device_type, count(*) AS event_count, {_USERS} AS unique_users, count(DISTINCT session_id) AS session_count,
       {_BUYERS} AS purchasers, {percentage(_BUYERS, _USERS)} AS user_conversion_rate, {REVENUE} AS total_revenue
FROM events GROUP BY ALL"""

GEOGRAPHIC_PERFORMANCE = f"""WITH {EVENTS_CTE}
SELECT country, count(*) AS total_events, {_USERS} AS unique_users, count(DISTINCT session_id) AS session_count,
       {REVENUE} AS total_revenue, count(DISTINCT order_id) FILTER (event_type = 'purchase') AS purchase_count,
       {money_per(REVENUE, _BUYERS)} AS revenue_per_customer
FROM events WHERE country IS NOT NULL GROUP BY ALL"""

SESSION_CONVERSION = f"""{_WITH_VIEWS}
SELECT event_date, count(*) AS total_sessions, {_BUYING_SESSIONS} AS sessions_with_purchase,
       {percentage(_BUYING_SESSIONS, "count(*)")} AS session_conversion_rate,
       avg(conversion_rate)::DOUBLE AS avg_session_conversion_rate,
       avg(session_duration_minutes)::DOUBLE AS avg_session_duration_min, avg(event_count) AS avg_events_per_session
FROM sessions WHERE {_LAST_30_DAYS} GROUP BY ALL"""

SESSION_QUALITY = f"""{_WITH_VIEWS}
SELECT event_date, count(*) AS session_count, avg(event_count) AS avg_events_per_session,
       avg(minutes) AS avg_session_duration_min, median(minutes) AS median_duration_min,
       avg(minutes) FILTER (purchase_count > 0) AS avg_duration_purchase_sessions,
       {_BUYING_SESSIONS} AS purchase_sessions, {percentage(_BUYING_SESSIONS, "count(*)")} AS session_conversion_rate
FROM (SELECT *, session_duration_minutes::DOUBLE AS minutes FROM sessions) WHERE {_LAST_30_DAYS} GROUP BY ALL"""

CART_ABANDONMENT = f"""{_WITH_VIEWS}
SELECT *, {percentage("abandoned_carts", "abandoned_carts + completed_purchases")} AS cart_abandonment_rate
FROM (
    SELECT event_date, count(*) FILTER (add_to_cart_count > 0 AND purchase_count = 0) AS abandoned_carts,
           {_BUYING_SESSIONS} AS completed_purchases
    FROM sessions WHERE {_LAST_30_DAYS} GROUP BY ALL)"""
