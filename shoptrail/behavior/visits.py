"""Inactivity-based sessionization, used to cross-check client-supplied session ids."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when

from shoptrail.functions.events import revenue
from shoptrail.functions.numbers import sum_money_or_zero
from shoptrail.functions.times import to_micros, micros_between, time_bucket
from shoptrail.sources.storage import materialize


def inactivity_sessions(
    events: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's events into one row per visit, splitting on inactivity longer than ``gap``.

    Events are pre-aggregated into time buckets of length ``gap``. A longer gap cannot occur within a bucket,
    so each visit consists of whole buckets. The window functions therefore run over a user's active buckets
    instead of raw events, and even the busiest account has only a few dozen buckets per day.
    """
    partial_aggs = materialize(
        events.filter(col("user_id").isNotNull())
        .groupBy(
            "user_id",
            time_bucket("event_timestamp", gap).alias("interval"),
            "session_id",
        )
        .agg(
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
            count("*").alias("events"),
            revenue().alias("spent"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("interval")
    idle_micros = micros_between(lag("last").over(user_window), "first")
    visit_numbers = (
        partial_aggs.groupBy("user_id", "interval")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens_visit", when(idle_micros <= to_micros(gap), 0).otherwise(1))
        .select(
            "user_id",
            "interval",
            F.sum("opens_visit").over(user_window).alias("visit_number"),
        )
    )
    return (
        partial_aggs.join(visit_numbers, ["user_id", "interval"])
        .groupBy("user_id", "visit_number")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("events").alias("event_count"),
            count_distinct("session_id").alias("client_sessions"),
            sum_money_or_zero("spent").alias("revenue"),
        )
    )
