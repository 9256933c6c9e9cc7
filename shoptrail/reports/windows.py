"""Trailing date window helpers for reports."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def window_start(days: int, as_of: date | None = None) -> date:
    """Return the start date of a trailing window of ``days`` days. ``as_of`` defaults to today in UTC."""
    return (as_of or datetime.now(UTC).date()) - timedelta(days=days)


def filter_trailing_days(
    df: DataFrame, days: int, as_of: date | None = None, column: str = "event_date"
) -> DataFrame:
    """Filter to rows dated on or after ``as_of`` minus ``days``. Enables partition pruning on stored fact tables."""
    return df.filter(col(column) >= lit(window_start(days, as_of)))
