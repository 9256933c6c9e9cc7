"""Revenue reports built on the purchase fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    trunc,
)

from shoptrail.functions.numbers import mean, sum_money, sum_money_or_zero
from shoptrail.reports.windows import filter_trailing_days


def category_brand_revenue(purchases: DataFrame) -> DataFrame:
    """Aggregate revenue by product category and brand. Purchases without a known product are grouped under null."""
    return (
        purchases.groupBy("product_category", "product_brand")
        .agg(*_sales_measures(), count_distinct("user_id").alias("unique_customers"))
        .orderBy(desc("total_revenue"), "product_category", "product_brand")
    )


def revenue_by_category_brand(
    purchases: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Aggregate revenue by product category and brand over the trailing window."""
    return category_brand_revenue(filter_trailing_days(purchases, days, as_of))


def daily_revenue(
    purchases: DataFrame, as_of: date | None = None, days: int = 90
) -> DataFrame:
    """Aggregate revenue by day, latest first. Purchases with a null amount lower the average order value."""
    return (
        filter_trailing_days(purchases, days, as_of)
        .groupBy("event_date")
        .agg(
            sum_money("purchase_amount").alias("daily_revenue"),
            count("*").alias("purchase_count"),
            count_distinct("user_id").alias("unique_purchasers"),
        )
        .withColumn(
            "avg_order_value",
            col("daily_revenue").cast("double") / col("purchase_count"),
        )
        .orderBy(desc("event_date"))
    )


def top_products(
    purchases: DataFrame, as_of: date | None = None, days: int = 30, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by trailing revenue. Purchases without a product are ranked as one group."""
    return (
        filter_trailing_days(purchases, days, as_of)
        .groupBy("product_id", "product_category", "product_brand")
        .agg(*_sales_measures())
        .orderBy(desc("total_revenue"), asc_nulls_last("product_id"))
        .limit(n)
    )


def revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Compute totals for every combination of month, signup channel, category and payment method.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null values: bits 8, 4, 2 and 1 are set
    when the respective column is rolled up. Purchases are pre-aggregated per buyer before the cube expands
    them into 16 grouping sets.
    """
    cube_cols = (
        "purchase_month",
        "user_signup_channel",
        "product_category",
        "payment_method",
    )
    per_buyer_df = (
        purchases.withColumn("purchase_month", trunc("event_date", "month"))
        .groupBy(*cube_cols, "user_id")
        .agg(count("*").alias("purchases"), sum_money("purchase_amount").alias("spent"))
    )
    totals_df = per_buyer_df.cube(*cube_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("purchases").alias("purchase_count"),
        count_distinct("user_id").alias("unique_customers"),
        sum_money_or_zero("spent").alias("total_revenue"),
    )
    return totals_df.select(
        "rolled_up", *cube_cols, "purchase_count", "unique_customers", "total_revenue"
    )


def _sales_measures() -> list[Column]:
    return [
        count("*").alias("purchase_count"),
        sum_money("purchase_amount").alias("total_revenue"),
        mean("purchase_amount").alias("avg_order_value"),
    ]
