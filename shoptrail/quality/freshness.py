"""Data freshness metrics for monitoring ingestion and tuning the allowed lateness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    percentile_approx,
    when,
)

from shoptrail.functions.events import revenue
from shoptrail.functions.numbers import percentage, sum_money_or_zero
from shoptrail.functions.times import (
    clock_hours_between,
    to_micros,
    micros_between,
    seconds_between,
    time_bucket,
    utc_date,
)

_PERCENTILES = (50, 95, 99)


def latency_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily ingest latency percentiles per tracker, with a relative rank error of at most ``1 / accuracy``."""
    latency = col("processing_latency_seconds")
    estimates = percentile_approx(
        latency, [percentile / 100 for percentile in _PERCENTILES], accuracy
    )
    return events.groupBy(
        utc_date("ingest_timestamp").alias("ingest_date"), "ingest_source"
    ).agg(
        count("*").alias("event_count"),
        F.min(latency).alias("min_seconds"),
        *(
            estimates[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(_PERCENTILES)
        ),
        F.max(latency).alias("max_seconds"),
    )


def lateness_coverage(
    events: DataFrame, lateness_hours: Sequence[int] = range(49)
) -> DataFrame:
    """Compute the first deliveries and revenue that hourly cleaning would miss at each allowed lateness in hours."""
    hour_offset = F.abs(clock_hours_between("event_timestamp", "ingest_timestamp"))
    histogram = events.groupBy(hour_offset.alias("hours_off")).agg(
        count("*").alias("events"), revenue().alias("revenue")
    )
    is_missed = col("hours_off") > col("lateness_hours")
    missed_count = F.sum(when(is_missed, col("events")).otherwise(0))
    return (
        histogram.withColumn("lateness_hours", explode(lit(list(lateness_hours))))
        .groupBy("lateness_hours")
        .agg(
            F.sum("events").alias("event_count"),
            missed_count.alias("missed_events"),
            percentage(missed_count, F.sum("events")).alias("missed_rate"),
            sum_money_or_zero(when(is_missed, col("revenue"))).alias("missed_revenue"),
        )
        .orderBy("lateness_hours")
    )


def find_ingest_gaps(
    bronze: DataFrame, gap_threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find each tracker's ingest gaps longer than ``gap_threshold``, with the ingest times that bound them.

    An ongoing gap has a null ``resumed_at`` and is measured up to the latest ingest time across all trackers.
    A gap over the threshold cannot fit inside a time bucket of that size, so the window only sorts each bucket's
    first and last ingest time: a few dozen rows per tracker and day, regardless of event volume.
    """
    buckets = bronze.groupBy(
        "ingest_source", time_bucket("ingest_time", gap_threshold).alias("interval")
    ).agg(
        F.min("ingest_time").alias("first"), F.max("ingest_time").alias("silent_since")
    )
    next_ingest_time = lead("first").over(
        Window.partitionBy("ingest_source").orderBy("interval")
    )
    gap_seconds = seconds_between("silent_since", "end").alias("gap_seconds")
    return (
        buckets.withColumn("resumed_at", next_ingest_time)
        .withColumn(
            "end", coalesce("resumed_at", bronze.select(F.max("ingest_time")).scalar())
        )
        .filter(micros_between("silent_since", "end") > to_micros(gap_threshold))
        .select("ingest_source", "silent_since", "resumed_at", gap_seconds)
    )
