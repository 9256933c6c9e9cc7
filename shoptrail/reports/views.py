"""Summary views: one row per buyer, per product, and per day and signup channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shoptrail.functions.events import count_events, count_distinct_for_type, revenue
from shoptrail.functions.numbers import mean, sum_money
from shoptrail.schemas import CART_ADD, PURCHASE, VIEW


def user_purchase_history(purchases: DataFrame) -> DataFrame:
    """Aggregate lifetime purchase metrics per buyer.

    ``priced_purchases`` counts purchases with a non-null amount, so reports can compute exact average order values.
    User attributes and ``categories_purchased`` are included only if the input has the corresponding columns.
    """
    measures = [
        count("*").alias("total_purchases"),
        count("purchase_amount").alias("priced_purchases"),
        sum_money("purchase_amount").alias("total_spent"),
        mean("purchase_amount").alias("avg_order_value"),
        F.max("event_date").alias("last_purchase_date"),
    ]
    if "product_category" in purchases.columns:
        measures.append(
            count_distinct("product_category").alias("categories_purchased")
        )
    group_cols = _get_existing_columns(
        purchases, "user_id", "user_country", "user_signup_channel"
    )
    return (
        purchases.filter(col("user_id").isNotNull()).groupBy(*group_cols).agg(*measures)
    )


def product_performance(facts: DataFrame) -> DataFrame:
    """Aggregate unique viewers, funnel counts and revenue for each product referenced by an event."""
    return (
        facts.filter(col("product_id").isNotNull())
        .groupBy(
            *_get_existing_columns(
                facts, "product_id", "product_category", "product_brand"
            )
        )
        .agg(
            count_distinct_for_type(VIEW, "user_id").alias("unique_viewers"),
            count_events(VIEW).alias("total_views"),
            count_events(CART_ADD).alias("total_add_to_cart"),
            count_events(PURCHASE).alias("total_purchases"),
            revenue().alias("total_revenue"),
        )
    )


def channel_performance(facts: DataFrame) -> DataFrame:
    """Aggregate daily traffic and revenue by signup channel. Anonymous and unknown users are grouped under null."""
    return facts.groupBy("event_date", "user_signup_channel").agg(
        count_distinct("session_id").alias("total_sessions"),
        count_distinct("user_id").alias("unique_users"),
        count("*").alias("total_events"),
        count_events(PURCHASE).alias("purchase_count"),
        revenue().alias("total_revenue"),
    )


def _get_existing_columns(df: DataFrame, *columns: str) -> list[str]:
    return [name for name in columns if name in df.columns]
