"""Classify sessions as crawlers, shared kiosks or individual shoppers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, try_divide, when

from shoptrail.functions.events import count_events
from shoptrail.functions.times import seconds_between
from shoptrail.operators.dimensions import enrich_with_users
from shoptrail.operators.joins import lookup
from shoptrail.operators.sequences import time_block
from shoptrail.schemas import VIEW
from shoptrail.sources.storage import materialize


@dataclass(frozen=True)
class Thresholds:
    """Session classification thresholds. A crawler or a kiosk must meet all three of its conditions."""

    crawler_views: int = 15
    crawler_view_share: float = 0.9
    crawler_seconds_per_event: float = 4.0
    kiosk_addresses: int = 10
    kiosk_cities: int = 5
    kiosk_away_share: float = 0.25


DEFAULT_THRESHOLDS = Thresholds()


def classify_sessions(
    events: DataFrame, users: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per session ID with a ``session_kind`` of ``crawler``, ``shared_kiosk`` or ``shopper``.

    A crawler session has many product views, few other events and a high event rate. The rate is measured within
    short time blocks so that idle time between bursts does not dilute it. A kiosk session is any session that
    includes a shared account. The remaining columns hold the supporting metrics.
    """
    activity = materialize(
        events.groupBy(
            "session_id", time_block().alias("block"), "user_id", "ip", "city"
        ).agg(
            count("*").alias("events"),
            count_events(VIEW).alias("views"),
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
        )
    )
    block_stats = (
        lookup(
            activity.filter(col("session_id").isNotNull()),
            _find_shared_accounts(activity, users, thresholds),
            "user_id",
        )
        .groupBy("session_id", "block")
        .agg(
            F.sum("events").alias("events"),
            F.sum("views").alias("views"),
            F.min("first").alias("first"),
            seconds_between(F.min("first"), F.max("last")).alias("seconds"),
            bool_or("is_shared").alias("is_shared"),
        )
    )
    sessions = block_stats.groupBy("session_id").agg(
        F.min("first").alias("start_time"),
        F.sum("events").alias("event_count"),
        F.sum("views").alias("product_views"),
        try_divide(F.sum("seconds"), F.sum(col("events") - 1)).alias(
            "seconds_per_event"
        ),
        bool_or("is_shared").isNotNull().alias("on_shared_account"),
    )
    is_crawler = (
        (col("product_views") >= thresholds.crawler_views)
        & (col("product_views") >= thresholds.crawler_view_share * col("event_count"))
        & (col("seconds_per_event") <= thresholds.crawler_seconds_per_event)
    )
    session_kind = when(is_crawler, "crawler").when(
        col("on_shared_account"), "shared_kiosk"
    )
    return sessions.withColumns(
        {
            "session_kind": session_kind.otherwise("shopper"),
            "flagged": session_kind.isNotNull(),
        }
    )


def _find_shared_accounts(
    activity: DataFrame, users: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return accounts used from many IP addresses and cities, with a high share of events outside the home city."""
    location_counts = activity.groupBy("user_id", "ip", "city").agg(
        F.sum("events").alias("events")
    )
    is_outside_home_city = col("city").isNotNull() & ~col("city").eqNullSafe(
        col("user_city")
    )
    is_shared = (
        (count_distinct("ip") >= thresholds.kiosk_addresses)
        & (count_distinct("city") >= thresholds.kiosk_cities)
        & (
            F.sum(when(is_outside_home_city, col("events")))
            >= thresholds.kiosk_away_share * F.sum("events")
        )
    )
    return (
        enrich_with_users(location_counts, users)
        .groupBy("user_id")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
