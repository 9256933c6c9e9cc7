"""Backfill jobs that rebuild multiple layers or dates in one run."""

import logging
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import batched, chain, groupby

from pyspark.sql.functions import col

from shoptrail.operators.cleaning import filter_valid_events
from shoptrail.operators.dimensions import Dimensions
from shoptrail.operators.facts import to_gold_events
from shoptrail.periods import (
    DEFAULT_LATENESS,
    PartitionDates,
    Period,
    PeriodReader,
    parse_date,
)
from shoptrail.plans.gold import build_gold, build_gold_dates, publish_gold
from shoptrail.plans.silver import (
    read_arrivals,
    build_silver,
    merge_into_silver,
    quarantine_rejects,
    repair_silver,
)
from shoptrail.session import run_together
from shoptrail.sources import storage
from shoptrail.sources.lake import Gold, Lake

_log = logging.getLogger(__name__)


def backfill(
    read_bronze: PeriodReader,
    lake: Lake,
    dimensions: Dimensions,
    start_date: date | str,
    end_date: date | str,
    lateness: timedelta = DEFAULT_LATENESS,
) -> None:
    """Rebuild silver and then gold for an inclusive date range.

    All hours are cleaned in one write, so a failure in any hour aborts the run before gold is modified.
    That write also removes duplicates, so gold can skip the deduplication shuffle.
    """
    period = Period.days(start_date, end_date)
    build_silver(read_bronze, lake.silver, period, lateness)
    publish_gold(
        to_gold_events(lake.silver.read(period)), lake.gold, dimensions, period
    )


def merge_late_arrivals(
    read_bronze: PeriodReader,
    lake: Lake,
    dimensions: Dimensions,
    since: datetime,
    consistent_event_times: bool = False,
) -> None:
    """Merge events ingested at or after ``since`` into silver, and rebuild gold for the affected event dates.

    The dates come from all valid arrivals, including those already merged, so a rerun also completes a failed rebuild.
    """
    repair_silver(read_bronze, lake.silver, since, consistent_event_times)
    recent_events = filter_valid_events(read_arrivals(read_bronze, Period.since(since)))
    event_dates = (
        recent_events.select("event_date")
        .distinct()
        .select(col("event_date").cast("string"))
    )
    affected_dates = PartitionDates(frozenset(day for (day,) in event_dates.collect()))
    if affected_dates.names:
        build_gold_dates(lake.silver, lake.gold, dimensions, affected_dates)
        _log.info("rebuilt %d dates of gold", len(affected_dates.names))


def process_all_bronze(lake: Lake, dimensions: Dimensions) -> None:
    """Process all bronze data into silver and gold, regardless of date, and quarantine rejected rows."""
    run_together(
        lake.spark,
        lambda: merge_into_silver(lake.bronze.read(), lake.silver),
        lambda: quarantine_rejects(lake.bronze.read, lake.quarantine),
    )
    build_gold(lake.silver.read, lake.gold, dimensions)


def backfill_gold(
    read_silver: PeriodReader,
    gold: Gold,
    dimensions: Dimensions,
    dates: Iterable[date | str],
    checkpoint_dir: str,
    days_per_batch: int = 60,
) -> list[date]:
    """Backfill gold for ``dates`` in batches, oldest first, and return the dates built by this run.

    ``dates`` must include every silver date in the range being backfilled. A batch is recorded in
    ``checkpoint_dir`` once all three tables are written. A rerun with the same directory skips
    completed dates and overwrites any partial output from a failed batch.
    """
    spark = gold.facts_events.spark
    completed_ranges = [
        tuple(map(parse_date, name.split("_")))
        for name in storage.list_names(spark, checkpoint_dir)
    ]

    def is_completed(day: date) -> bool:
        return any(
            start_date <= day <= end_date for start_date, end_date in completed_ranges
        )

    date_groups = groupby(sorted(set(map(parse_date, dates))), is_completed)
    pending_groups = [list(group) for completed, group in date_groups if not completed]
    for group in pending_groups:
        for batch in batched(group, days_per_batch):
            build_gold(read_silver, gold, dimensions, Period.days(batch[0], batch[-1]))
            storage.touch(spark, f"{checkpoint_dir}/{batch[0]}_{batch[-1]}")
            _log.info("gold is finished from %s through %s", batch[0], batch[-1])
    return list(chain.from_iterable(pending_groups))
