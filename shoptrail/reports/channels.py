"""Marketing reports by user signup channel.

The user-level reports also accept unenriched events together with the ``users`` dimension. The join then
runs after aggregation, on one row per user instead of one per event.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from shoptrail.functions.events import count_events, revenue
from shoptrail.functions.numbers import money_per, percentage, sum_money_or_zero
from shoptrail.operators.dimensions import enrich_with_users
from shoptrail.reports.windows import filter_trailing_days
from shoptrail.schemas import CART_ADD, PURCHASE, VIEW


def channel_funnel(
    facts: DataFrame,
    as_of: date | None = None,
    days: int = 30,
    users: DataFrame | None = None,
) -> DataFrame:
    """Count users who viewed, added to cart and purchased. Steps are unordered, so a rate can exceed 100%."""
    return (
        _aggregate_by_user(filter_trailing_days(facts, days, as_of), users)
        .groupBy("user_signup_channel")
        .agg(
            count("user_id").alias("unique_users"),
            _count_users_with("views").alias("viewed_products"),
            _count_users_with("cart_adds").alias("added_to_cart"),
            _count_users_with("purchases").alias("made_purchase"),
            percentage(
                _count_users_with("cart_adds"), _count_users_with("views")
            ).alias("view_to_cart_rate"),
            percentage(
                _count_users_with("purchases"), _count_users_with("cart_adds")
            ).alias("cart_to_purchase_rate"),
        )
        .orderBy(desc("unique_users"), "user_signup_channel")
    )


def channel_efficiency(
    facts: DataFrame,
    as_of: date | None = None,
    days: int = 30,
    users: DataFrame | None = None,
) -> DataFrame:
    """Compute the user conversion rate and revenue per buyer for each channel."""
    user_count = count("user_id")
    buyer_count = _count_users_with("purchases")
    total_spent = sum_money_or_zero("spent")
    return (
        _aggregate_by_user(filter_trailing_days(facts, days, as_of), users)
        .groupBy("user_signup_channel")
        .agg(
            F.sum("events").alias("total_events"),
            user_count.alias("unique_users"),
            buyer_count.alias("purchasers"),
            percentage(buyer_count, user_count).alias("user_conversion_rate"),
            total_spent.alias("total_revenue"),
            money_per(total_spent, buyer_count).alias("revenue_per_buyer"),
        )
        .orderBy(desc("total_revenue"), "user_signup_channel")
    )


def channel_daily(
    performance: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Return channel performance for the trailing ``days``, with average order value and purchases per 100 sessions."""
    return (
        filter_trailing_days(performance, days, as_of)
        .select(
            "event_date",
            "user_signup_channel",
            "total_sessions",
            "unique_users",
            "total_events",
            col("total_revenue").alias("revenue"),
            "purchase_count",
            money_per(col("total_revenue"), col("purchase_count")).alias(
                "avg_order_value"
            ),
            percentage(col("purchase_count"), col("total_sessions")).alias(
                "session_conversion_rate"
            ),
        )
        .orderBy(desc("event_date"), desc("revenue"), "user_signup_channel")
    )


def _aggregate_by_user(facts: DataFrame, users: DataFrame | None) -> DataFrame:
    """Pre-aggregate to one row per user to avoid expanding the events once per distinct count."""
    group_keys = ["user_id", "user_signup_channel"] if users is None else ["user_id"]
    activity = facts.groupBy(*group_keys).agg(
        count("*").alias("events"),
        count_events(VIEW).alias("views"),
        count_events(CART_ADD).alias("cart_adds"),
        count_events(PURCHASE).alias("purchases"),
        revenue().alias("spent"),
    )
    return activity if users is None else enrich_with_users(activity, users)


def _count_users_with(count_column: str) -> Column:
    return count(when(col(count_column) > 0, col("user_id")))
