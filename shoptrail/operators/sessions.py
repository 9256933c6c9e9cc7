"""Aggregate session measures by client-supplied session ID.

Every measure supports partial aggregation, and distinct products are partitioned by product before
counting, so no single task holds all the events of a long session.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    lit,
    struct,
)

from shoptrail.functions.events import count_events
from shoptrail.functions.numbers import rounded_ratio, sum_money
from shoptrail.functions.times import micros_between, utc_hour
from shoptrail.operators.dimensions import enrich_with_users
from shoptrail.schemas import CART_ADD, PURCHASE, SESSION_FACTS, VIEW

SESSION_KEY = ("event_date", "session_id", "user_id")
SLICE_KEY = ("event_date", "event_hour", "session_id", "user_id", "device_type")
SESSION_GRAINS = {"day": SESSION_KEY, "hour": SLICE_KEY}

_USER_ATTRIBUTES = ("user_signup_channel", "user_country")
_MICROS_PER_MINUTE = 60_000_000


def build_session_facts(events: DataFrame, rescan: bool = False) -> DataFrame:
    """Build the session fact table with one row per date, session and user. Null keys are grouped like any other value.

    A change of hour or device does not split a session. Both are taken from its first event, as are
    the user attributes if present.

    With ``rescan``, distinct products are counted in a separate scan, which suits materialized input. The other
    measures are then shuffled per session rather than per session and product.
    """
    # Selecting the first event forces a sort, which is fastest with the highest-cardinality column first.
    keys = ["session_id", "user_id", "event_date"]
    first_event_cols = [
        "device_type",
        *(name for name in _USER_ATTRIBUTES if name in events.columns),
    ]
    first_event = F.min(struct("event_timestamp", "event_id", *first_event_cols))
    aggregated_df = events.groupBy(*keys).agg(
        *_session_measures(),
        *(first_event[name].alias(name) for name in first_event_cols),
    )
    if rescan:
        product_counts = events.groupBy(
            *(col(name).alias(f"_{name}") for name in keys)
        ).agg(_count_unique_products())
        join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in keys]
        aggregated_df = aggregated_df.drop("unique_products_viewed").join(
            product_counts, join_condition
        )
    sessions = (
        aggregated_df.withColumn("event_hour", utc_hour("session_start_time"))
        .transform(session_duration)
        .transform(session_conversion_ratio)
    )
    available_cols = set(sessions.columns)
    return sessions.select(*(name for name in SESSION_FACTS if name in available_cols))


def session_duration(sessions: DataFrame) -> DataFrame:
    """Add ``session_duration_minutes``, the time between the first and last events."""
    minutes = rounded_ratio(
        micros_between("session_start_time", "session_end_time"),
        lit(_MICROS_PER_MINUTE),
    )
    return sessions.withColumn(
        "session_duration_minutes",
        minutes.cast(SESSION_FACTS["session_duration_minutes"]),
    )


def session_conversion_ratio(sessions: DataFrame) -> DataFrame:
    """Add ``conversion_rate``: purchases per product view, or null if there are no views. It can exceed 1."""
    ratio = rounded_ratio(col("purchase_count"), col("product_views"), places=4)
    return sessions.withColumn(
        "conversion_rate", ratio.cast(SESSION_FACTS["conversion_rate"])
    )


def session_slices(events: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Aggregate session measures at a finer grain, also grouping by hour and device.

    User attributes come from ``users`` if provided, and otherwise from ``events``.
    """
    keys = [*SLICE_KEY, *(_USER_ATTRIBUTES if users is None else ())]
    slices = events.groupBy(*keys).agg(*_session_measures())
    measure_cols = slices.columns[len(keys) :]
    enriched_df = slices if users is None else enrich_with_users(slices, users)
    return enriched_df.select(
        "event_date",
        "event_hour",
        "session_id",
        "user_id",
        *_USER_ATTRIBUTES,
        "device_type",
        *measure_cols,
    )


def approx_unique_products(
    events: DataFrame, relative_error: float = 0.05
) -> DataFrame:
    """Count events and estimate distinct products per session slice, using one fewer shuffle than the exact count."""
    return events.groupBy(*SLICE_KEY).agg(
        count("*").alias("event_count"),
        approx_count_distinct("product_id", relative_error).alias(
            "unique_products_viewed"
        ),
    )


def _count_unique_products() -> Column:
    return count_distinct("product_id").alias("unique_products_viewed")


def _session_measures() -> list[Column]:
    """Return the session aggregates. Product and amount measures cover all event types, as the published tables require."""
    return [
        count("*").alias("event_count"),
        _count_unique_products(),
        count_events(VIEW).alias("product_views"),
        count_events(CART_ADD).alias("add_to_cart_count"),
        count_events(PURCHASE).alias("purchase_count"),
        F.max("amount").alias("max_purchase_amount"),
        sum_money("amount").alias("total_purchase_amount"),
        F.min("event_timestamp").alias("session_start_time"),
        F.max("event_timestamp").alias("session_end_time"),
    ]
