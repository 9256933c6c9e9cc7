"""All-time traffic reports by device and by country, built on the event fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc

from shoptrail.functions.events import count_distinct_for_type, revenue
from shoptrail.functions.numbers import money_per, percentage
from shoptrail.schemas import PURCHASE


def device_performance(facts: DataFrame) -> DataFrame:
    """Aggregate traffic, conversion and revenue by device type. Users are counted under each type they use."""
    user_count = count_distinct("user_id")
    buyer_count = count_distinct_for_type(PURCHASE, "user_id")
    return (
        facts.groupBy("device_type")
        .agg(
            count("*").alias("event_count"),
            user_count.alias("unique_users"),
            count_distinct("session_id").alias("session_count"),
            buyer_count.alias("purchasers"),
            percentage(buyer_count, user_count).alias("user_conversion_rate"),
            revenue().alias("total_revenue"),
        )
        .orderBy(desc("total_revenue"), "device_type")
    )


def geographic_performance(facts: DataFrame) -> DataFrame:
    """Aggregate traffic and revenue by event country. ``purchase_count`` counts distinct orders."""
    return (
        facts.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(
            count("*").alias("total_events"),
            count_distinct("user_id").alias("unique_users"),
            count_distinct("session_id").alias("session_count"),
            revenue().alias("total_revenue"),
            count_distinct_for_type(PURCHASE, "order_id").alias("purchase_count"),
            money_per(revenue(), count_distinct_for_type(PURCHASE, "user_id")).alias(
                "revenue_per_customer"
            ),
        )
        .orderBy(desc("total_revenue"), "country")
    )
