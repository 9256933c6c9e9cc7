"""Run the batch jobs against an extract. Each function takes a Spark session and the extract directory.

Each job writes to a new scratch lake in the cluster's shared directory, then reads back and returns the result.
"""

from datetime import UTC, date, datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shoptrail.operators import cleaning
from shoptrail.operators.dimensions import DIMENSION_SPECS
from shoptrail.operators.facts import get_distinct_events, build_event_facts
from shoptrail.operators.joins import lookup
from shoptrail.operators.messages import deliveries_to_bronze, events_to_bronze
from shoptrail.operators.versioning import enrich_as_of
from shoptrail.periods import DEFAULT_LATENESS, Period, start_of_day
from shoptrail.plans import dashboards, history
from shoptrail.plans.backfill import backfill, merge_late_arrivals
from shoptrail.plans.catalog import register_gold
from shoptrail.plans.dimensions import (
    create_dimensions,
    read_last_inserted,
    load_dimensions,
    read_dimensions,
)
from shoptrail.plans.erasure import erase_users
from shoptrail.plans.gold import (
    build_gold,
    load_and_build_gold,
    publish_gold,
    fill_missing_gold_attributes,
)
from shoptrail.plans.silver import build_silver, merge_into_silver, repair_silver
from shoptrail.plans.versioning import (
    merge_into_histories,
    read_histories,
    initialize_histories,
)
from shoptrail.quality import audits
from shoptrail.reports.queries import AS_OF
from shoptrail.session import run_together
from shoptrail.sources.extract import Extract
from shoptrail.sources.lake import Lake
from shoptrail.sources.message_files import export_messages, read_messages
from shoptrail.sources.storage import materialize, new_scratch_path

# Default ingest time from which the repair jobs merge late-arriving events.
REPAIR_CUTOFF = datetime(2025, 4, 13, 12, tzinfo=UTC)


def clean_hour_to_silver(
    spark: SparkSession,
    data_dir: str,
    day: date | str = "2025-04-12",
    hour: int | str = 9,
    lateness: timedelta = DEFAULT_LATENESS,
) -> DataFrame:
    """Run the hourly cleaning job, and return the silver rows for that hour."""
    period = Period.hour(day, hour)
    lake = Lake.scratch(spark)
    build_silver(Extract(spark, data_dir).bronze, lake.silver, period, lateness)
    return lake.silver.read(period)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the queued messages that fail validation, and return them with their rejection reasons."""
    quarantine = Lake.scratch(spark).quarantine
    quarantine.replace(
        cleaning.get_rejected_events(
            deliveries_to_bronze(Extract(spark, data_dir).deliveries())
        )
    )
    return quarantine.read().selectExpr(
        "delivery_id", "ingest_time AS delivered_at", "reason", "event_id", "body"
    )


def repair_silver_late_arrivals(
    spark: SparkSession, data_dir: str, cutoff: datetime = REPAIR_CUTOFF
) -> DataFrame:
    """Build silver as of ``cutoff``, merge late-arriving events, and return hourly row counts before and after."""
    extract = Extract(spark, data_dir)
    silver = Lake.scratch(spark).silver
    merge_into_silver(extract.bronze(Period.before(cutoff)), silver)
    partition_columns = silver.partition_columns
    before_df = materialize(
        silver.read().groupBy(*partition_columns).agg(count("*").alias("rows_before"))
    )
    repair_silver(extract.bronze, silver, cutoff)
    after_df = (
        silver.read().groupBy(*partition_columns).agg(count("*").alias("rows_after"))
    )
    counts_df = after_df.join(before_df, partition_columns, "left").fillna(
        0, ["rows_before"]
    )
    return counts_df.selectExpr(
        *partition_columns,
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )


def rebuild_gold_after_repair(
    spark: SparkSession, data_dir: str, cutoff: datetime = REPAIR_CUTOFF
) -> DataFrame:
    """Build silver and gold as of ``cutoff``, merge late-arriving events into both, and return daily totals."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark, gold_by_hour=False)
    merge_into_silver(extract.bronze(Period.before(cutoff)), lake.silver)
    build_gold(lake.silver.read, lake.gold, extract.dimensions())
    merge_late_arrivals(extract.bronze, lake, extract.dimensions(), cutoff)
    return audits.compute_gold_totals(lake.gold, audits.BY_DATE)


def build_gold_day(
    spark: SparkSession, data_dir: str, day: date | str = "2025-03-28"
) -> DataFrame:
    """Run the daily gold job, and return that day's event facts."""
    period = Period.days(day)
    extract = Extract(spark, data_dir)
    gold = Lake.scratch(spark).gold
    build_gold(extract.silver, gold, extract.dimensions(), period)
    return gold.facts_events.read(period)


def backfill_silver_and_gold(
    spark: SparkSession,
    data_dir: str,
    first: date | str = "2025-04-11",
    last: date | str = "2025-04-13",
    lateness: timedelta = DEFAULT_LATENESS,
) -> DataFrame:
    """Rebuild silver and gold for a date range, and return hourly control totals."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    backfill(extract.bronze, lake, extract.dimensions(), first, last, lateness)
    return audits.compute_gold_totals(lake.gold, silver=lake.silver).drop(
        "session_events"
    )


def register_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, register it twice to simulate successive nightly runs, and return totals for the catalog tables."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark, gold_by_hour=False)
    publish_gold(get_distinct_events(extract.silver()), lake.gold, extract.dimensions())
    register_gold(lake)
    register_gold(lake)
    return audits.compute_catalog_totals(spark)


def publish_dashboards(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build gold, publish its three views and sixteen reports, and return the size of each."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark, gold_by_hour=False)
    publish_gold(get_distinct_events(extract.silver()), lake.gold, extract.dimensions())
    return audits.get_table_sizes(
        dashboards.publish_dashboards(lake.gold, lake.dashboards, as_of)
    )


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming users into a copy of the user dimension, and return the result."""
    extract = Extract(spark, data_dir)
    store = Lake.scratch(spark).dimensions
    create_dimensions(store, extract.dimensions())
    load_dimensions(store, users=extract.incoming_users())
    return read_dimensions(store).users


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming products into a copy of the product dimension, and return the result."""
    extract = Extract(spark, data_dir)
    store = Lake.scratch(spark).dimensions
    create_dimensions(store, extract.dimensions())
    load_dimensions(store, products=extract.incoming_products())
    return read_dimensions(store).products


def load_dimensions_and_build_gold(
    spark: SparkSession, data_dir: str, day: date | str = "2025-03-28"
) -> DataFrame:
    """Load both dimensions, build gold for one day, and count the facts that reference newly inserted keys."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    create_dimensions(lake.dimensions, extract.dimensions())
    load_and_build_gold(
        extract.silver,
        lake,
        extract.incoming_users(),
        extract.incoming_products(),
        Period.days(day),
    )
    return audits.compute_new_key_totals(lake.gold, read_last_inserted(lake.dimensions))


def point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming batches into both dimension histories, and join events to the versions valid at event time."""
    extract = Extract(spark, data_dir)
    store = Lake.scratch(spark).dimension_history
    initialize_histories(store, extract.dimensions())
    merge_into_histories(store, extract.incoming_users(), extract.incoming_products())
    events_df = get_distinct_events(extract.silver()).select(
        "event_id", "event_timestamp", "user_id", "product_id"
    )
    return enrich_as_of(materialize(events_df), read_histories(store)).select(
        "event_id",
        "event_timestamp",
        "user_id",
        "user_version",
        "user_country",
        "user_city",
        "user_signup_channel",
        "user_device_preference",
        "user_is_active",
        "product_id",
        "product_version",
        "product_category",
        "product_brand",
        "product_price",
        "product_inventory_status",
    )


def erase_users_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, silver and gold, erase inactive users, and return erasure totals by table and date."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark, gold_by_hour=False, silver_by_hour=False)
    run_together(
        spark,
        lambda: lake.bronze.append_scanned(events_to_bronze(extract.bronze())),
        lambda: lake.silver.append_scanned(
            cleaning.add_event_time_partitions(extract.silver())
        ),
        lambda: publish_gold(
            get_distinct_events(extract.silver(), prescan=True),
            lake.gold,
            extract.dimensions(),
        ),
    )
    tables = {
        "bronze_events": lake.bronze,
        "silver_events": lake.silver,
        **lake.gold._asdict(),
    }
    before_df = materialize(audits.count_rows_by_user(tables))
    erase_users(lake, extract.users().filter("NOT is_active"))
    return audits.compute_erasure_totals(before_df, audits.count_rows_by_user(tables))


def refresh_gold_after_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event facts, load both dimensions, backfill missing attributes, and return the updated facts."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark, gold_by_hour=False, unresolved_apart=True)
    create_dimensions(lake.dimensions, extract.dimensions())
    events_df = get_distinct_events(extract.silver(), prescan=True)
    lake.gold.facts_events.replace(
        build_event_facts(events_df, read_dimensions(lake.dimensions))
    )
    load_dimensions(
        lake.dimensions, extract.incoming_users(), extract.incoming_products()
    )
    fill_missing_gold_attributes(lake.gold, read_dimensions(lake.dimensions))

    facts_df = lake.gold.facts_events.read_apart()
    for spec, inserted_df in zip(
        DIMENSION_SPECS, read_last_inserted(lake.dimensions), strict=True
    ):
        facts_df = lookup(
            facts_df,
            inserted_df.select(spec.key, lit(True).alias(f"{spec.name}_filled")),
            spec.key,
        )
    filled_df = facts_df.fillna(False, ["user_filled", "product_filled"]).filter(
        "user_filled OR product_filled"
    )
    return filled_df.select(
        "event_id",
        "event_date",
        "user_id",
        "user_country",
        "user_signup_channel",
        "product_id",
        "product_category",
        "product_brand",
        "product_price",
        "user_filled",
        "product_filled",
    )


def merge_purchase_history(
    spark: SparkSession,
    data_dir: str,
    batch_starts: tuple[str, ...] = ("2025-04-08", "2025-04-09", "2025-04-10"),
) -> DataFrame:
    """Build the purchase history from events ingested before the first date, then merge one batch per date."""
    extract = Extract(spark, data_dir)
    store = Lake.scratch(spark).purchase_history
    cutoffs = [start_of_day(day) for day in batch_starts]
    periods = [
        Period.before(cutoffs[0]),
        *(Period(*bounds) for bounds in pairwise(cutoffs)),
        Period.since(cutoffs[-1]),
    ]
    for batch_id, period in enumerate(periods):
        silver_df = extract.silver().filter(period.contains("ingest_time_ts"))
        history.merge_purchase_history(store, batch_id, silver_df, extract.products())
    return history.read_purchase_history(store)


def export_events_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze as JSON lines, and return the lines with their decoded fields."""
    path = new_scratch_path(spark, "messages")
    export_messages(Extract(spark, data_dir).bronze(), path)
    return read_messages(spark, path)
