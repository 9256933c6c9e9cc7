"""Event and purchase fact tables for the gold layer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shoptrail import schemas
from shoptrail.functions.events import is_type
from shoptrail.functions.times import seconds_between
from shoptrail.operators.cleaning import add_event_time_partitions
from shoptrail.operators.deduplication import deduplicate_silver
from shoptrail.operators.dimensions import Dimensions, enrich_with_dimensions
from shoptrail.periods import start_of_day


def processing_latency(events: DataFrame) -> DataFrame:
    """Add the latency in seconds from event time to ingest time. Client clock skew can make it negative."""
    return events.withColumn(
        "processing_latency_seconds",
        seconds_between("event_timestamp", "ingest_timestamp"),
    )


def to_gold_events(silver: DataFrame) -> DataFrame:
    """Convert silver rows to gold column names and types. Monetary values are rounded to cents, or null on overflow."""
    money_cols = {
        name: col(name).try_cast(schemas.EVENT_FACTS[name])
        for name in ("cart_value", "amount")
    }
    return (
        add_event_time_partitions(silver)
        .withColumns(money_cols)
        .withColumnsRenamed(
            {"event_time_ts": "event_timestamp", "ingest_time_ts": "ingest_timestamp"}
        )
        .transform(processing_latency)
    )


def get_distinct_events(
    silver: DataFrame, where: Column | None = None, prescan: bool = False
) -> DataFrame:
    """Return deduplicated gold events without dimension attributes, optionally filtered. See `deduplicate_silver`."""
    return to_gold_events(deduplicate_silver(silver, where, prescan))


def build_event_facts(events: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build event facts by enriching events with the current user and product attributes."""
    return enrich_with_dimensions(events, dimensions).select(*schemas.EVENT_FACTS)


def build_purchase_facts(event_facts: DataFrame) -> DataFrame:
    """Build purchase facts from event facts, including whichever dimension attributes are available."""
    purchases = event_facts.filter(is_type(schemas.PURCHASE)).selectExpr(
        "*",
        "event_id AS purchase_event_id",
        "event_timestamp AS purchase_timestamp",
        "amount AS purchase_amount",
        "event_date AS purchase_date",
        "event_hour AS purchase_hour",
    )
    available_cols = set(purchases.columns)
    return purchases.select(
        *(name for name in schemas.PURCHASE_FACTS if name in available_cols)
    )


def get_distinct_purchases(silver: DataFrame, since: date | None = None) -> DataFrame:
    """Return deduplicated purchase facts without dimension attributes, optionally only those on or after ``since``."""
    is_purchase = is_type(schemas.PURCHASE)
    return build_purchase_facts(
        get_distinct_events(
            silver,
            is_purchase if since is None else is_purchase & occurred_since(since),
        )
    )


def occurred_since(start_date: date) -> Column:
    """Return a filter for silver events on or after ``start_date`` (UTC) that supports predicate pushdown."""
    return col("event_time_ts") >= lit(start_of_day(start_date))
