"""Entry points for the graph analyses and models. Each function takes a SparkSession and an extract directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.behavior.buyers import build_buyer_profiles
from shoptrail.models import (
    accounts,
    automation,
    clusters,
    forecast,
    navigation,
    propensity,
    recommendations,
)
from shoptrail.operators.dimensions import enrich_with_products
from shoptrail.operators.facts import get_distinct_events, get_distinct_purchases
from shoptrail.periods import Period, start_of_day
from shoptrail.reports.queries import AS_OF
from shoptrail.sources.extract import Extract


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by shared sessions or addresses."""
    return accounts.linked_accounts(Extract(spark, data_dir).silver())


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of consecutive product views."""
    return navigation.product_navigation_rank(
        get_distinct_events(Extract(spark, data_dir).silver())
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 11)
) -> DataFrame:
    """Predict the purchase probability of each session starting on or after ``cutoff``, training on earlier events."""
    extract = Extract(spark, data_dir)
    return propensity.purchase_propensity(
        get_distinct_events(extract.silver()), extract.dimensions(), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 28)
) -> DataFrame:
    """Recommend up to ten unseen, active products per user, based on events before ``cutoff``."""
    extract = Extract(spark, data_dir)
    past_events = get_distinct_events(extract.silver()).filter(
        Period.before(start_of_day(cutoff)).contains("event_timestamp")
    )
    return recommendations.recommend_products(past_events, extract.products())


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster buyers into four segments by recency, frequency and spend."""
    return clusters.cluster_customers(
        build_buyer_profiles(
            get_distinct_purchases(Extract(spark, data_dir).silver()), as_of
        )
    )


def forecast_category_revenue(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2025, 1, 1),
    train_end: date = date(2025, 4, 3),
) -> DataFrame:
    """Return forecast and actual revenue per category for the week after the training period."""
    extract = Extract(spark, data_dir)
    purchases = enrich_with_products(
        get_distinct_purchases(extract.silver()), extract.products()
    )
    return forecast.category_revenue_forecast(purchases, train_start, train_end)


def detect_automated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session as crawler, shared kiosk or shopper, and include the supporting metrics."""
    extract = Extract(spark, data_dir)
    return automation.classify_sessions(
        get_distinct_events(extract.silver()), extract.users()
    )
