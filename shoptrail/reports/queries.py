"""Views and reports computed from an extract. Every function takes a Spark session and the extract directory.

Each derives only the facts it needs from silver and joins only the dimensions used in its output. To report on a
stored gold layer instead, see `shoptrail.plans.dashboards`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.dimensions import (
    enrich_with_dimensions,
    enrich_with_products,
    enrich_with_users,
)
from shoptrail.operators.facts import (
    get_distinct_events,
    get_distinct_purchases,
    occurred_since,
)
from shoptrail.operators.sessions import build_session_facts
from shoptrail.reports import (
    channels,
    customers,
    products,
    revenue,
    sessions,
    traffic,
    views,
)
from shoptrail.reports.windows import window_start
from shoptrail.sources.extract import Extract

# Default reporting date.
AS_OF = date(2025, 4, 10)


def user_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each buyer's lifetime purchases."""
    return _build_purchase_history(Extract(spark, data_dir)).drop("priced_purchases")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, cart adds, purchases and revenue per product."""
    extract = Extract(spark, data_dir)
    metrics = views.product_performance(get_distinct_events(extract.silver()))
    enriched = enrich_with_products(metrics, extract.products())
    return enriched.select(
        "product_id", "product_category", "product_brand", *metrics.columns[1:]
    )


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic and revenue per signup channel over the full history."""
    extract = Extract(spark, data_dir)
    return views.channel_performance(
        enrich_with_users(get_distinct_events(extract.silver()), extract.users())
    )


def revenue_by_category_brand(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compute revenue by product category and brand over the trailing ``days``."""
    purchases = _read_purchases_with_products(
        Extract(spark, data_dir), window_start(days, as_of)
    )
    return revenue.revenue_by_category_brand(purchases, as_of, days)


def daily_revenue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 90
) -> DataFrame:
    """Compute daily revenue over the trailing ``days``."""
    purchases = get_distinct_purchases(
        Extract(spark, data_dir).silver(), window_start(days, as_of)
    )
    return revenue.daily_revenue(purchases, as_of, days)


def top_products(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return the top 10 products by revenue over the trailing ``days``."""
    purchases = _read_purchases_with_products(
        Extract(spark, data_dir), window_start(days, as_of)
    )
    return revenue.top_products(purchases, as_of, days)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and buyer counts for every combination of month, channel, category and payment method."""
    extract = Extract(spark, data_dir)
    return revenue.revenue_rollup(
        enrich_with_dimensions(
            get_distinct_purchases(extract.silver()), extract.dimensions()
        )
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers by purchase count."""
    purchases = get_distinct_purchases(Extract(spark, data_dir).silver())
    return customers.customer_segments(views.user_purchase_history(purchases))


def channel_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer lifetime value by signup channel."""
    extract = Extract(spark, data_dir)
    history = views.user_purchase_history(get_distinct_purchases(extract.silver()))
    return customers.channel_lifetime_value(enrich_with_users(history, extract.users()))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by lifetime spend."""
    return customers.top_customers(_build_purchase_history(Extract(spark, data_dir)))


def product_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue among those with more than 10 views, with their conversion rates."""
    return products.product_dashboard(product_performance(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewers, views, purchases and revenue per product category."""
    return products.category_performance(product_performance(spark, data_dir))


def channel_funnel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compute the view, cart and purchase funnel by signup channel over the trailing ``days``."""
    extract = Extract(spark, data_dir)
    return channels.channel_funnel(
        _read_recent_events(extract, as_of, days), as_of, days, extract.users()
    )


def channel_efficiency(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compute user conversion and revenue per buyer by signup channel over the trailing ``days``."""
    extract = Extract(spark, data_dir)
    return channels.channel_efficiency(
        _read_recent_events(extract, as_of, days), as_of, days, extract.users()
    )


def channel_daily(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compute daily traffic, order value and conversion by signup channel over the trailing ``days``."""
    extract = Extract(spark, data_dir)
    recent_events = enrich_with_users(
        _read_recent_events(extract, as_of, days), extract.users()
    )
    return channels.channel_daily(views.channel_performance(recent_events), as_of, days)


def device_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time traffic, conversion and revenue by device."""
    return traffic.device_performance(
        get_distinct_events(Extract(spark, data_dir).silver())
    )


def geographic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time traffic, orders and revenue by event country."""
    return traffic.geographic_performance(
        get_distinct_events(Extract(spark, data_dir).silver())
    )


def session_conversion(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compute daily session conversion over the trailing ``days``."""
    recent_sessions = build_session_facts(
        _read_recent_events(Extract(spark, data_dir), as_of, days)
    )
    return sessions.session_conversion(recent_sessions, as_of, days)


def session_quality(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compute daily session depth and duration over the trailing ``days``."""
    recent_sessions = build_session_facts(
        _read_recent_events(Extract(spark, data_dir), as_of, days)
    )
    return sessions.session_quality(recent_sessions, as_of, days)


def cart_abandonment(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compute daily cart abandonment over the trailing ``days``."""
    recent_sessions = build_session_facts(
        _read_recent_events(Extract(spark, data_dir), as_of, days)
    )
    return sessions.cart_abandonment(recent_sessions, as_of, days)


def _read_purchases_with_products(
    extract: Extract, since: date | None = None
) -> DataFrame:
    return enrich_with_products(
        get_distinct_purchases(extract.silver(), since), extract.products()
    )


def _read_recent_events(extract: Extract, as_of: date, days: int) -> DataFrame:
    return get_distinct_events(
        extract.silver(), occurred_since(window_start(days, as_of))
    )


def _build_purchase_history(extract: Extract) -> DataFrame:
    history = views.user_purchase_history(_read_purchases_with_products(extract))
    enriched = enrich_with_users(history, extract.users())
    return enriched.select(
        "user_id", "user_country", "user_signup_channel", *history.columns[1:]
    )
