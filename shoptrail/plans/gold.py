"""Build the gold fact tables from silver."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.functions.times import utc_date
from shoptrail.operators.cleaning import parse_times, filter_by_period
from shoptrail.operators.dimensions import (
    DIMENSION_SPECS,
    Dimensions,
    fill_missing_attributes,
    build_missing_attributes_filter,
)
from shoptrail.operators.facts import (
    to_gold_events,
    build_event_facts,
    build_purchase_facts,
)
from shoptrail.operators.ranking import first_per_key
from shoptrail.operators.sessions import (
    SLICE_KEY,
    session_conversion_ratio,
    session_duration,
    build_session_facts,
    session_slices,
)
from shoptrail.periods import PartitionDates, Period, PeriodReader, Scope
from shoptrail.plans.dimensions import load_dimensions, read_dimensions
from shoptrail.session import run_together
from shoptrail.sources.lake import Gold, Lake
from shoptrail.sources.storage import materialize
from shoptrail.sources.table import Table


def build_gold(
    read_silver: PeriodReader,
    gold: Gold,
    dimensions: Dimensions,
    period: Period | None = None,
) -> None:
    """Rebuild the three fact tables for an hour, a date range or, if no period is given, all of silver.

    Events are deduplicated within each date, so a date's output does not depend on the requested period.
    """
    days = period.whole_days() if period else None
    silver_df = parse_times(read_silver(days))
    events_df = (
        filter_by_period(silver_df, days)
        if days
        else silver_df.dropna(subset=["event_time_ts"])
    )
    publish_gold(
        _deduplicate_per_day(events_df),
        gold,
        dimensions,
        period if gold.facts_events.hour_column else days,
    )


def load_and_build_gold(
    read_silver: PeriodReader,
    lake: Lake,
    users: DataFrame,
    products: DataFrame,
    period: Period,
) -> None:
    """Load user and product batches and, only if the load succeeds, build gold using the stored dimensions."""
    load_dimensions(lake.dimensions, users, products)
    build_gold(read_silver, lake.gold, read_dimensions(lake.dimensions), period)


def build_gold_dates(
    silver: Table, gold: Gold, dimensions: Dimensions, dates: PartitionDates
) -> None:
    """Rebuild gold like `build_gold`, for an arbitrary set of silver date partitions in a single run."""
    events_df = parse_times(silver.read(dates)).dropna(subset=["event_time_ts"])
    publish_gold(_deduplicate_per_day(events_df), gold, dimensions, dates)


def publish_gold(
    events_df: DataFrame, gold: Gold, dimensions: Dimensions, period: Scope = None
) -> None:
    """Overwrite the period in all three fact tables.

    Purchases and sessions are derived from the stored event facts, so the joins run once and all three tables
    reflect the same dimension snapshot. Sessions span hours, so they are rebuilt for whole days unless the lake
    splits them by hour and device.
    """
    events_table = gold.facts_events
    events_table.replace(build_event_facts(events_df, dimensions), period)
    run_together(
        events_table.spark,
        lambda: gold.facts_purchases.replace(
            build_purchase_facts(events_table.read(period)), period
        ),
        lambda: _publish_sessions(events_table, gold.facts_user_sessions, period),
    )


def publish_session_slices(
    gold: Gold, slices: Table, period: Period | None = None
) -> None:
    """Overwrite the period's session slices (sessions by hour and device) using the stored event facts."""
    scope = period if period is None or slices.hour_column else period.whole_days()
    slices.replace(session_slices(gold.facts_events.read(scope)), scope)


def fill_missing_gold_attributes(gold: Iterable[Table], dimensions: Dimensions) -> None:
    """Backfill missing attributes in the stored facts from late-arriving user and product dimension rows.

    Only affected partitions are rewritten, and all other facts keep their values. If the lake stores unresolved
    facts separately, the files of resolved facts are neither read nor written.
    """
    for table in gold:
        table.recover()
        if table.dates():
            _fill_table_attributes(table, dimensions)


def _deduplicate_per_day(silver_df: DataFrame) -> DataFrame:
    return to_gold_events(
        first_per_key(
            silver_df, ["event_id", utc_date("event_time_ts")], ["ingest_time_ts"]
        )
    )


def _publish_sessions(events: Table, sessions: Table, period: Scope) -> None:
    if sessions.grain == SLICE_KEY:
        sessions.replace(
            session_conversion_ratio(
                session_duration(session_slices(events.read(period)))
            ),
            period,
        )
    else:
        days = period.whole_days() if period else None
        sessions.replace(build_session_facts(events.read(days), rescan=True), days)


def _fill_table_attributes(table: Table, dimensions: Dimensions) -> None:
    referenced_dimensions = [
        (spec, df)
        for spec, df in zip(DIMENSION_SPECS, dimensions, strict=True)
        if spec.key in table.schema
    ]
    stored_df = table.read_apart()
    resolvable_key_dfs = (
        stored_df.filter(build_missing_attributes_filter(spec))
        .select(*table.partition_columns, spec.key)
        .distinct()
        .join(dimension_df, spec.key, "left_semi")
        .select(*table.partition_columns, col(spec.key).alias("key"))
        for spec, dimension_df in referenced_dimensions
    )
    resolvable_df = materialize(reduce(DataFrame.unionByName, resolvable_key_dfs))
    partitions = table.partitions_of(resolvable_df)
    if not partitions:
        return
    facts_df = stored_df.filter(table.partition_name.isin(sorted(partitions)))
    for spec, dimension_df in referenced_dimensions:
        matched_df = dimension_df.join(
            resolvable_df.select(col("key").alias(spec.key)).distinct(),
            spec.key,
            "left_semi",
        )
        facts_df = fill_missing_attributes(facts_df, matched_df, spec)
    # The rows retain their on-disk grouping, so no shuffle is needed before writing.
    table.rewrite(facts_df, arrange=lambda df: df)
