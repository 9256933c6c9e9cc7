"""Run the streaming jobs against an extract. Every function takes a Spark session and the extract directory.

Each replays a table as a stream into a new lake in the cluster's shared directory and returns the job's output
once all input is processed. For large histories, `replay_history` increases ``batch_rows`` up to a limit.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.operators.messages import events_to_bronze
from shoptrail.plans.backfill import process_all_bronze
from shoptrail.reports.revenue import category_brand_revenue
from shoptrail.sources.extract import Extract
from shoptrail.sources.lake import Lake
from shoptrail.sources.message_files import export_messages
from shoptrail.sources.queue import DEFAULT_BATCH_SIZE
from shoptrail.sources.storage import new_scratch_path
from shoptrail.streaming import aggregates, carts, deduplication, ingest, layers
from shoptrail.streaming.replay import (
    DEFAULT_REPLAY_ROWS,
    create_backlog_streams,
    replay_history,
)

# Aggregations retain only a few columns, so they can handle larger micro-batches.
AGGREGATE_BATCH_ROWS = 50_000


def ingest_queue_to_bronze(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Run streaming ingestion until the queue is drained and return the bronze table."""
    lake = Lake.scratch(spark)
    deliveries = create_backlog_streams(
        Extract(spark, data_dir).deliveries(), batch_size
    )
    with ingest.consumers(deliveries, lake, interval=timedelta(0)) as queries:
        for query in queries:
            query.processAllAvailable()
    return lake.bronze.read()


def replay_json_lines_to_bronze(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Export bronze as JSON Lines, ingest it into a new lake, and return the copy with new ingestion timestamps."""
    export_dir = new_scratch_path(spark, "messages")
    lake = Lake.scratch(spark)
    export_messages(Extract(spark, data_dir).bronze(), export_dir)
    ingest.ingest_lines(export_dir, lake, batch_size=batch_size)
    return lake.bronze.read().drop("delivery_id", "body")


def queue_to_revenue_report(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Process raw messages through bronze, silver and gold, and return revenue by category and brand."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.drain_backlog(create_backlog_streams(extract.deliveries(), batch_size), lake)
    process_all_bronze(lake, extract.dimensions())
    return category_brand_revenue(lake.gold.facts_purchases.read())


def stream_deduplicate(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_REPLAY_ROWS
) -> DataFrame:
    """Return bronze events, dropping duplicates redelivered within 24 hours."""
    bronze = Extract(spark, data_dir).bronze()
    lake = Lake.scratch(spark)
    replay_history(
        bronze,
        "ingest_time",
        partial(deduplication.stream_deduplicate, lake=lake),
        batch_rows,
    )
    return deduplication.deduplicated_table(lake).read().select(*schemas.INGESTED_EVENT)


def stream_clean_to_silver(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_REPLAY_ROWS
) -> DataFrame:
    """Return the silver table produced by the streaming cleaning job."""
    bronze = events_to_bronze(Extract(spark, data_dir).bronze())
    lake = Lake.scratch(spark)
    replay_history(
        bronze, "ingest_time", partial(layers.stream_to_silver, lake=lake), batch_rows
    )
    return lake.silver.read()


def stream_purchase_facts(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_REPLAY_ROWS
) -> DataFrame:
    """Return purchase facts streamed directly from the queue."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    start_query = partial(
        layers.stream_purchase_facts, lake=lake, read_dimensions=extract.dimensions
    )
    replay_history(extract.deliveries(), "delivered_at", start_query, batch_rows)
    return layers.purchases_table(lake).read()


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, batch_rows: int = AGGREGATE_BATCH_ROWS
) -> DataFrame:
    """Return streaming event counts and revenue by hour and device."""
    silver = Extract(spark, data_dir).silver()
    lake = Lake.scratch(spark)
    replay_history(
        silver,
        "ingest_time_ts",
        partial(aggregates.stream_hourly_activity, lake=lake),
        batch_rows,
    )
    return (
        aggregates.activity_table(lake)
        .read()
        .select(*aggregates.HOURLY_ACTIVITY_SCHEMA)
    )


def stream_session_facts(
    spark: SparkSession, data_dir: str, batch_rows: int = AGGREGATE_BATCH_ROWS
) -> DataFrame:
    """Return session metrics updated incrementally from out-of-order events."""
    silver = Extract(spark, data_dir).silver()
    lake = Lake.scratch(spark)
    replay_history(
        silver,
        "ingest_time_ts",
        partial(aggregates.stream_session_facts, lake=lake),
        batch_rows,
    )
    return aggregates.sessions_table(lake).read()


def stream_trending_products(
    spark: SparkSession, data_dir: str, batch_rows: int = AGGREGATE_BATCH_ROWS
) -> DataFrame:
    """Return the ten most viewed products per one-day window, sliding every six hours."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    start_query = partial(
        aggregates.stream_trending_products, lake=lake, products=extract.products()
    )
    replay_history(extract.silver(), "ingest_time_ts", start_query, batch_rows)
    return (
        aggregates.trending_table(lake)
        .read()
        .select(*aggregates.TRENDING_PRODUCTS_SCHEMA)
    )


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, batch_rows: int = AGGREGATE_BATCH_ROWS
) -> DataFrame:
    """Return alerts for add-to-cart events not followed by a purchase within 30 minutes."""
    detector = carts.AbandonedCartDetector(Lake.scratch(spark))
    replay_history(
        Extract(spark, data_dir).silver(), "ingest_time_ts", detector.start, batch_rows
    )
    detector.close()
    return detector.alerts.read().select(*carts.ALERTS_SCHEMA)
