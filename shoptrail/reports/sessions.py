"""Daily reports built on the session fact table, sorted by date descending."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, median, when

from shoptrail.functions.numbers import mean, percentage
from shoptrail.reports.windows import filter_trailing_days


def session_conversion(
    sessions: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Compute the share of sessions with a purchase, and the average conversion rate, duration and event count."""
    return _aggregate_by_day(
        filter_trailing_days(sessions, days, as_of),
        count("*").alias("total_sessions"),
        count_if(_has_purchase()).alias("sessions_with_purchase"),
        percentage(count_if(_has_purchase()), count("*")).alias(
            "session_conversion_rate"
        ),
        mean("conversion_rate").alias("avg_session_conversion_rate"),
        mean("session_duration_minutes").alias("avg_session_duration_min"),
        mean("event_count").alias("avg_events_per_session"),
    )


def session_quality(
    sessions: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Compute event count and duration metrics, including the average duration of sessions with a purchase.

    The exact median has bounded memory use: Spark keeps a count per distinct duration, and a day has only
    144,000 hundredths of a minute.
    """
    duration = col("session_duration_minutes")
    return _aggregate_by_day(
        filter_trailing_days(sessions, days, as_of),
        count("*").alias("session_count"),
        mean("event_count").alias("avg_events_per_session"),
        mean(duration).alias("avg_session_duration_min"),
        (median((duration * 100).cast("int")) / 100).alias("median_duration_min"),
        mean(when(_has_purchase(), duration)).alias("avg_duration_purchase_sessions"),
        count_if(_has_purchase()).alias("purchase_sessions"),
        percentage(count_if(_has_purchase()), count("*")).alias(
            "session_conversion_rate"
        ),
    )


def cart_abandonment(
    sessions: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Compute the cart abandonment rate, comparing add-to-cart sessions with no purchase to purchasing sessions."""
    abandoned_count = count_if((col("add_to_cart_count") > 0) & ~_has_purchase())
    completed_count = count_if(_has_purchase())
    return _aggregate_by_day(
        filter_trailing_days(sessions, days, as_of),
        abandoned_count.alias("abandoned_carts"),
        completed_count.alias("completed_purchases"),
        percentage(abandoned_count, abandoned_count + completed_count).alias(
            "cart_abandonment_rate"
        ),
    )


def _has_purchase() -> Column:
    return col("purchase_count") > 0


def _aggregate_by_day(sessions: DataFrame, *measures: Column) -> DataFrame:
    return sessions.groupBy("event_date").agg(*measures).orderBy(desc("event_date"))
