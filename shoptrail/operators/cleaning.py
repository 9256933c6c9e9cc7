"""Validate bronze rows for the silver layer and report rejection reasons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from shoptrail import schemas
from shoptrail.functions.events import is_type
from shoptrail.functions.times import parse_timestamp, utc_date, utc_hour
from shoptrail.operators.deduplication import deduplicate_bronze
from shoptrail.periods import Period


def parse_times(events: DataFrame) -> DataFrame:
    """Populate ``event_time_ts`` and ``ingest_time_ts`` where missing. Unparseable timestamps remain null."""
    parsed = {
        "event_time_ts": parse_timestamp(col("event_time")),
        "ingest_time_ts": col("ingest_time"),
    }
    return events.withColumns(
        {
            name: coalesce(name, value) if name in events.columns else value
            for name, value in parsed.items()
        }
    )


def require_event_id(events: DataFrame) -> DataFrame:
    """Drop events with a null ``event_id``. An empty string is a valid ID."""
    return events.filter(col("event_id").isNotNull())


def allow_event_types(
    events: DataFrame, event_types: Sequence[str] = schemas.EVENT_TYPES
) -> DataFrame:
    """Keep events whose type exactly matches one of ``event_types``."""
    return events.filter(is_type(*event_types))


def filter_by_period(events: DataFrame, period: Period) -> DataFrame:
    """Keep events whose event time falls within ``period``."""
    return events.filter(period.contains("event_time_ts"))


def add_event_time_partitions(events: DataFrame) -> DataFrame:
    """Add the ``event_date`` and ``event_hour`` partition columns, derived from the event time in UTC."""
    return events.withColumns(
        {
            "event_date": utc_date("event_time_ts"),
            "event_hour": utc_hour("event_time_ts"),
        }
    )


def filter_valid_events(bronze: DataFrame) -> DataFrame:
    """Parse timestamps and keep rows with an ID, a known type and a valid event time. Supports streaming DataFrames."""
    parsed = (
        bronze.transform(require_event_id)
        .transform(allow_event_types)
        .transform(parse_times)
    )
    return add_event_time_partitions(parsed.filter(col("event_time_ts").isNotNull()))


def clean_events(bronze: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the first valid delivery of each event as a silver row, optionally filtering to ``period`` first."""
    valid_events = filter_valid_events(bronze)
    if period is not None:
        valid_events = filter_by_period(valid_events, period)
    return deduplicate_bronze(valid_events).select(*schemas.SILVER)


def rejection_reason() -> Column:
    """Return the first `filter_valid_events` rule a row fails, or null if it is valid. Requires parsed timestamps."""
    return (
        when(col("event_id").isNull(), "missing_id")
        .when(~is_type(*schemas.EVENT_TYPES).eqNullSafe(True), "unknown_type")
        .when(col("event_time_ts").isNull(), "bad_time")
    )


def get_rejected_events(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that `filter_valid_events` drops, each with a rejection ``reason``."""
    reason = when(col("malformed"), "malformed").otherwise(rejection_reason())
    return (
        parse_times(bronze)
        .select(*bronze.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
