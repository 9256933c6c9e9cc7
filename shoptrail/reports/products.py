"""Product reports built on the product performance view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from shoptrail.functions.numbers import percentage, sum_money_or_zero


def product_dashboard(
    performance: DataFrame, n: int = 20, view_threshold: int = 10
) -> DataFrame:
    """Return the top ``n`` products by revenue among those with enough views for meaningful conversion rates."""
    views = col("total_views")
    return (
        performance.filter(views > view_threshold)
        .select(
            "product_category",
            "product_brand",
            "product_id",
            "unique_viewers",
            "total_views",
            "total_add_to_cart",
            "total_purchases",
            percentage(col("total_purchases"), views).alias("view_to_purchase_rate"),
            percentage(col("total_add_to_cart"), views).alias("view_to_cart_rate"),
            "total_revenue",
        )
        .orderBy(desc("total_revenue"), "product_id")
        .limit(n)
    )


def category_performance(performance: DataFrame) -> DataFrame:
    """Aggregate product performance by category. ``total_viewers`` counts a user once for each product viewed."""
    return (
        performance.groupBy("product_category")
        .agg(
            count_distinct("product_id").alias("product_count"),
            F.sum("unique_viewers").alias("total_viewers"),
            F.sum("total_views").alias("total_views"),
            F.sum("total_purchases").alias("total_purchases"),
            sum_money_or_zero("total_revenue").alias("total_revenue"),
        )
        .withColumn(
            "purchase_rate", percentage(col("total_purchases"), col("total_views"))
        )
        .orderBy(desc("total_revenue"), "product_category")
    )
