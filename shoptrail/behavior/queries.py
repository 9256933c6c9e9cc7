"""Behavior analytics queries over an extract. Each function takes a Spark session and the extract directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.behavior import affinity, audience, buyers, funnels, searches, visits
from shoptrail.functions.events import is_type
from shoptrail.operators.dimensions import enrich_with_users
from shoptrail.operators.facts import (
    to_gold_events,
    get_distinct_events,
    get_distinct_purchases,
)
from shoptrail.reports.queries import AS_OF
from shoptrail.schemas import CART_ADD, PURCHASE
from shoptrail.sources.extract import Extract
from shoptrail.sources.storage import new_scratch_path


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel of sessions with a view, cart add and purchase, in that order."""
    return funnels.ordered_session_funnel(
        get_distinct_events(Extract(spark, data_dir).silver())
    )


def purchase_product_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to products, using the session's latest cart add when the product id is null."""
    extract = Extract(spark, data_dir)
    events = get_distinct_events(extract.silver(), is_type(CART_ADD, PURCHASE))
    return funnels.purchase_product_attribution(events, extract.products())


def abandoned_cart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart abandonment per product, counting cart adds with no purchase by the user within 24 hours."""
    extract = Extract(spark, data_dir)
    events = get_distinct_events(extract.silver(), is_type(CART_ADD, PURCHASE))
    return funnels.abandoned_cart_products(events, extract.products())


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new visit after more than 30 minutes of inactivity."""
    return visits.inactivity_sessions(
        get_distinct_events(Extract(spark, data_dir).silver())
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and revenue of signup cohorts by channel."""
    extract = Extract(spark, data_dir)
    return audience.signup_cohort_retention(
        get_distinct_events(extract.silver()), extract.users()
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily, 7-day and 30-day active users and 30-day buyers. Duplicate events do not affect the counts."""
    return audience.rolling_active_users(
        to_gold_events(Extract(spark, data_dir).silver())
    )


def approx_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per day and channel, then estimate daily, weekly and monthly audiences from them."""
    extract = Extract(spark, data_dir)
    path = new_scratch_path(spark, "audience")
    audience.build_audience_sketches(
        enrich_with_users(to_gold_events(extract.silver()), extract.users())
    ).write.parquet(path)
    return audience.roll_up_audience(spark.read.parquet(path))


def search_term_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, zero-result searches and searches followed by a product view for each term."""
    return searches.search_term_performance(
        get_distinct_events(Extract(spark, data_dir).silver())
    )


def approx_frequent_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for terms that appear in at least 0.2% of search events, including duplicate deliveries."""
    return searches.frequent_search_terms(Extract(spark, data_dir).silver())


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-viewed products by shared sessions."""
    return affinity.products_viewed_together(Extract(spark, data_dir).silver())


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return buyers.compute_rfm_scores(
        buyers.build_buyer_profiles(
            get_distinct_purchases(Extract(spark, data_dir).silver()), as_of
        )
    )
