"""Customer reports built on the purchase history view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, desc, lit, when

from shoptrail.functions.numbers import (
    mean_of_ratios,
    money_per,
    rounded_ratio,
    sum_money,
)

# Segment labels keyed by minimum purchase count.
SEGMENTS = {
    10: "High Value (10+)",
    5: "Medium Value (5-9)",
    2: "Low Value (2-4)",
    1: "One-Time Buyer",
}


def customer_segments(history: DataFrame) -> DataFrame:
    """Segment buyers by purchase frequency, highest first, and summarize each segment's spend."""
    segment = coalesce(
        *(
            when(col("total_purchases") >= minimum, label)
            for minimum, label in SEGMENTS.items()
        )
    )
    return (
        history.groupBy(segment.alias("customer_segment"))
        .agg(
            count("*").alias("customer_count"),
            _mean_spend().alias("avg_customer_spend"),
            F.min("total_spent").alias("min_spend"),
            F.max("total_spent").alias("max_spend"),
            _mean_order_value().alias("avg_order_value"),
        )
        .orderBy(array_position(lit(list(SEGMENTS.values())), col("customer_segment")))
    )


def channel_lifetime_value(history: DataFrame) -> DataFrame:
    """Compute customer lifetime value to date by signup channel."""
    return (
        history.groupBy("user_signup_channel")
        .agg(
            count("*").alias("customer_count"),
            sum_money("total_spent").alias("total_channel_revenue"),
            _mean_spend().alias("avg_customer_clv"),
            rounded_ratio(F.sum("total_purchases"), count("*"))
            .cast("double")
            .alias("avg_purchases_per_customer"),
            _mean_order_value().alias("avg_order_value"),
        )
        .orderBy(desc("total_channel_revenue"), "user_signup_channel")
    )


def top_customers(history: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` buyers by lifetime spend."""
    return (
        history.withColumn(
            "avg_order_value", money_per(col("total_spent"), col("priced_purchases"))
        )
        .drop("priced_purchases")
        .orderBy(desc("total_spent"), "user_id")
        .limit(n)
    )


def _mean_spend() -> Column:
    return money_per(F.sum("total_spent"), count("total_spent"))


def _mean_order_value() -> Column:
    return mean_of_ratios(col("total_spent"), col("priced_purchases"))
