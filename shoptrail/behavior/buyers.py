"""Recency, frequency and monetary (RFM) analysis of buyers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    datediff,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from shoptrail.functions.numbers import MONEY_TOTAL_TYPE, sum_money_or_zero
from shoptrail.operators.sequences import running_sum
from shoptrail.sources.storage import materialize

# Values are ranked in buckets on a natural log scale; each bucket spans about 0.4%.
_BUCKETS_PER_LOG_UNIT = 256


def build_buyer_profiles(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute days since last purchase, purchase count and total spend for each buyer."""
    return (
        purchases.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), F.max("event_date")).alias("recency_days"),
            count("*").alias("total_purchases"),
            sum_money_or_zero("purchase_amount").alias("total_spent"),
        )
    )


def compute_rfm_scores(profiles: DataFrame, levels: int = 5) -> DataFrame:
    """Score each RFM metric from 1 to ``levels`` by the exact fraction of buyers who rank strictly lower.

    Ties get the same score. To avoid a global sort of buyers, quantile thresholds are derived from a
    running sum over each metric's histogram, and each buyer is compared against those thresholds.
    """
    profiles = materialize(profiles)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_purchases"),
        "monetary_score": col("total_spent"),
    }
    metric_value = col("merit")
    histogram = (
        profiles.select(
            *(
                value.cast(MONEY_TOTAL_TYPE).alias(name)
                for name, value in metrics.items()
            )
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    bucket = floor(
        signum(metric_value) * log1p(F.abs(metric_value)) * _BUCKETS_PER_LOG_UNIT
    )
    cumulative_counts = running_sum(
        histogram, ["score"], bucket, ["merit"], {"at_most": col("count")}
    )
    num_lower = col("at_most") - col("count")
    num_buyers = profiles.count()
    threshold_exprs = (
        F.min(when(num_lower * levels >= i * num_buyers, metric_value))
        for i in range(1, levels)
    )
    thresholds = dict(
        cumulative_counts.groupBy("score")
        .agg(array_compact(array(*threshold_exprs)))
        .collect()
    )
    return profiles.withColumns(
        {
            name: sum(
                (
                    (value >= threshold).cast("int")
                    for threshold in thresholds.get(name, ())
                ),
                lit(1),
            )
            for name, value in metrics.items()
        }
    )
