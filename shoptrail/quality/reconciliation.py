"""Reconciliation of rejected, late, duplicate and retained rows between layers."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shoptrail.functions.events import is_type
from shoptrail.functions.numbers import sum_money_or_zero
from shoptrail.functions.times import HOUR, clock_hours_between, seconds_between
from shoptrail.operators.cleaning import (
    parse_times,
    rejection_reason,
    filter_valid_events,
)
from shoptrail.operators.deduplication import deduplicate_bronze
from shoptrail.operators.facts import to_gold_events
from shoptrail.operators.messages import add_ingest_time
from shoptrail.operators.ranking import first_per_key
from shoptrail.periods import DEFAULT_LATENESS
from shoptrail.schemas import MESSAGE, PURCHASE
from shoptrail.sources.storage import materialize

_DROP_REASONS = ("missing_id", "unknown_type", "bad_time", "out_of_window")


def find_late_events(bronze: DataFrame) -> DataFrame:
    """Find valid events first ingested in a different clock hour from their event time.

    These are exactly the events that a cleaning run with zero allowed lateness would drop.
    """
    # Prune the fields after the last selected one: they only break ties between rows with identical output.
    fields = list(MESSAGE)
    pruned = bronze.drop(*fields[fields.index("ingest_source") + 1 :])
    return (
        deduplicate_bronze(filter_valid_events(pruned))
        .select(
            "event_id",
            "event_type",
            "ingest_source",
            "event_time_ts",
            "ingest_time",
            clock_hours_between("event_time_ts", "ingest_time").alias("hours_late"),
            seconds_between("event_time_ts", "ingest_time").alias("latency_seconds"),
        )
        .filter(col("hours_late") != 0)
    )


def reconcile_layers(
    bronze: DataFrame, allowed_lateness: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Count the bronze rows of each ingest hour by cleaning outcome. The six counts sum to ``bronze_rows``."""
    is_out_of_window = (
        F.abs(clock_hours_between("event_time_ts", "ingest_time"))
        > allowed_lateness / HOUR
    )
    classified = parse_times(bronze).select(
        "event_id",
        "ingest_time",
        coalesce(
            rejection_reason(), when(is_out_of_window, "out_of_window"), lit("accepted")
        ).alias("outcome"),
    )
    outcome = col("outcome")
    deduped = (
        classified.filter(outcome == "accepted")
        .groupBy("event_id")
        .agg(F.min("ingest_time").alias("ingest_time"))
    )
    unioned = classified.unionByName(deduped.withColumn("outcome", lit("kept")))
    retained_count = count_if(outcome == "kept")
    return (
        add_ingest_time(unioned, col("ingest_time"))
        .groupBy("ingest_date", "ingest_hour")
        .agg(
            (count("*") - retained_count).alias("bronze_rows"),
            *(count_if(outcome == reason).alias(reason) for reason in _DROP_REASONS),
            (count_if(outcome == "accepted") - retained_count).alias("duplicates"),
            retained_count.alias("kept"),
        )
    )


def audit_revenue_double_counting(silver: DataFrame) -> DataFrame:
    """Compute daily purchase counts and revenue at three grains: delivery, event and order."""
    columns = (
        "event_id",
        "order_id",
        "event_timestamp",
        "ingest_timestamp",
        "event_date",
        "amount",
    )
    deliveries = materialize(
        to_gold_events(silver.filter(is_type(PURCHASE))).select(*columns)
    )
    events = first_per_key(deliveries, ["event_id"], ["ingest_timestamp"])
    fallback_key = when(col("order_id").isNull(), col("event_id"))
    orders = first_per_key(
        events, ["order_id", fallback_key], ["event_timestamp", "event_id"]
    )
    levels = [
        (deliveries, "deliveries", "delivered_revenue"),
        (events, "purchase_events", "event_revenue"),
        (orders, "order_count", "order_revenue"),
    ]
    level_dfs, metrics = [], []
    for level, (df, count_alias, revenue_alias) in enumerate(levels):
        level_dfs.append(df.select("event_date", "amount", lit(level).alias("level")))
        is_level = col("level") == level
        metrics.append(count_if(is_level).alias(count_alias))
        metrics.append(
            sum_money_or_zero(when(is_level, col("amount"))).alias(revenue_alias)
        )
    return reduce(DataFrame.unionByName, level_dfs).groupBy("event_date").agg(*metrics)
