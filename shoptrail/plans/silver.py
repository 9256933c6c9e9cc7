"""Build the silver layer from bronze."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from shoptrail.operators.cleaning import (
    clean_events,
    get_rejected_events,
    filter_valid_events,
)
from shoptrail.periods import DEFAULT_LATENESS, Period, PeriodReader
from shoptrail.sources.table import Table


def build_silver(
    read_bronze: PeriodReader,
    silver: Table,
    period: Period,
    lateness: timedelta = DEFAULT_LATENESS,
) -> None:
    """Overwrite the period's silver partitions with validated, deduplicated events.

    Only events ingested within ``lateness`` of the period are read; the margin before the period allows for
    client clock skew. Events that arrive after this window are handled by `repair_silver`.
    """
    silver.replace(
        clean_events(read_arrivals(read_bronze, period.widened(lateness)), period),
        period,
    )


def repair_silver(
    read_bronze: PeriodReader, silver: Table, since: datetime, times_agree: bool = False
) -> None:
    """Merge all events ingested at or after ``since`` into silver, regardless of lateness."""
    merge_into_silver(
        read_arrivals(read_bronze, Period.since(since)), silver, times_agree
    )


def merge_into_silver(
    bronze_df: DataFrame, silver: Table, times_agree: bool = False
) -> None:
    """Append events missing from silver to their partitions as new files, leaving existing files unchanged.

    Duplicates may have different event times, so the ID column of the whole silver table is scanned. If they always
    share an event time, set ``times_agree`` to read only the batch's partitions, regardless of table size.
    """
    existing_df = (
        silver.read_partitions(silver.partitions_of(filter_valid_events(bronze_df)))
        if times_agree
        else silver.read()
    )
    existing_ids_df = existing_df.select("event_id").join(
        bronze_df.select("event_id").distinct(), "event_id", "left_semi"
    )
    silver.append(
        clean_events(bronze_df).join(existing_ids_df, "event_id", "left_anti")
    )


def quarantine_rejects(
    read_bronze: PeriodReader, quarantine: Table, period: Period | None = None
) -> None:
    """Overwrite the period's ingest-hour quarantine partitions with the bronze rows that fail validation."""
    quarantine.replace(get_rejected_events(read_bronze(period)), period)


def read_arrivals(read_bronze: PeriodReader, period: Period) -> DataFrame:
    """Read only the bronze rows ingested within the period, which need not align to hour boundaries."""
    return read_bronze(period).filter(period.contains("ingest_time"))
