"""Streaming aggregations over silver rows in ingestion order.

Rows whose ingest time and event time differ by more than ``lateness`` are left to the batch jobs. Running
aggregates stay in the state store until the watermark finalizes them, and each micro-batch upserts the
aggregates that it changed into a table.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import count_events, is_type, revenue
from shoptrail.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from shoptrail.functions.times import DAY, HOUR, utc_date
from shoptrail.operators.dimensions import enrich_with_products
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.operators.sessions import SESSION_KEY
from shoptrail.periods import DEFAULT_LATENESS
from shoptrail.schemas import CART_ADD, PURCHASE, SEARCH, SESSION_FACTS, VIEW, Schema
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.sources.lake import Lake
from shoptrail.sources.storage import cached
from shoptrail.streaming.deduplication import watermark_events, drop_redeliveries
from shoptrail.streaming.runner import format_interval, start_stream

HOURLY_ACTIVITY_SCHEMA: Schema = {
    "window_start": "timestamp",
    "device_type": "string",
    "product_views": "bigint",
    "add_to_cart_count": "bigint",
    "search_count": "bigint",
    "purchase_count": "bigint",
    "revenue": MONEY_TOTAL_TYPE,
}
_SESSION_MEASURES = (
    "event_count",
    "unique_products_viewed",
    "product_views",
    "add_to_cart_count",
    "purchase_count",
    "total_purchase_amount",
    "session_start_time",
    "session_end_time",
)
LIVE_SESSIONS_SCHEMA: Schema = {
    name: SESSION_FACTS[name] for name in (*SESSION_KEY, *_SESSION_MEASURES)
}
TRENDING_PRODUCTS_SCHEMA: Schema = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "list_rank": "int",
    "product_id": "string",
    "product_category": "string",
    "view_count": "bigint",
}


def activity_table(lake: Lake) -> KeyedTable:
    """Return the output table of `stream_hourly_activity`."""
    return _keyed_table(
        lake, "hourly_activity", HOURLY_ACTIVITY_SCHEMA, ("window_start", "device_type")
    )


def sessions_table(lake: Lake) -> KeyedTable:
    """Return the output table of `stream_session_facts`."""
    return _keyed_table(lake, "sessions", LIVE_SESSIONS_SCHEMA, SESSION_KEY)


def trending_table(lake: Lake) -> KeyedTable:
    """Return the output table of `stream_trending_products`."""
    return _keyed_table(
        lake,
        "trending_products",
        TRENDING_PRODUCTS_SCHEMA,
        ("window_start", "list_rank"),
    )


def stream_hourly_activity(
    silver: DataFrame,
    lake: Lake,
    interval: timedelta | None = None,
    lateness: timedelta = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Start a query that maintains event counts and revenue per hourly window and device type."""
    totals = (
        drop_redeliveries(
            watermark_events(silver, lateness, "device_type", "event_type", "amount")
        )
        .groupBy(window("event_timestamp", format_interval(HOUR)), "device_type")
        .agg(
            count_events(VIEW).alias("product_views"),
            count_events(CART_ADD).alias("add_to_cart_count"),
            count_events(SEARCH).alias("search_count"),
            count_events(PURCHASE).alias("purchase_count"),
            revenue().alias("revenue"),
        )
    )
    write_batch = activity_table(lake).upsert
    return start_stream(
        _flatten_window(totals),
        write_batch,
        lake.progress("hourly_activity"),
        interval,
        "update",
    )


def stream_session_facts(
    silver: DataFrame,
    lake: Lake,
    interval: timedelta | None = None,
    lateness: timedelta = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Start a query that maintains session measures per date, session and user.

    The distinct product count is exact without keeping a growing set in each session's state: a second branch
    of the stream deduplicates products per session, and the aggregation counts those rows.
    """
    on_time_events = watermark_events(
        silver, lateness, "session_id", "user_id", "product_id", "event_type", "amount"
    )
    session_columns = (
        window("event_timestamp", format_interval(DAY)),
        "session_id",
        "user_id",
    )
    event_micros = unix_micros("event_timestamp").alias("micros")
    events = drop_redeliveries(on_time_events).select(
        *session_columns, "event_type", "amount", event_micros
    )
    distinct_products = (
        on_time_events.filter(col("product_id").isNotNull())
        .select(*session_columns, "product_id")
        .dropDuplicates()
    )
    measures = (
        events.unionByName(distinct_products, allowMissingColumns=True)
        .groupBy("window", "session_id", "user_id")
        .agg(
            count("event_type").alias("event_count"),
            count("product_id").alias("unique_products_viewed"),
            count_events(VIEW).alias("product_views"),
            count_events(CART_ADD).alias("add_to_cart_count"),
            count_events(PURCHASE).alias("purchase_count"),
            sum_money("amount").alias("total_purchase_amount"),
            timestamp_micros(F.min("micros")).alias("session_start_time"),
            timestamp_micros(F.max("micros")).alias("session_end_time"),
        )
    )
    write_batch = sessions_table(lake).upsert
    return start_stream(
        _flatten_window(measures),
        write_batch,
        lake.progress("sessions"),
        interval,
        "update",
    )


def stream_trending_products(
    silver: DataFrame,
    lake: Lake,
    products: DataFrame,
    interval: timedelta | None = None,
    lateness: timedelta = DEFAULT_LATENESS,
    length: timedelta = DAY,
    slide: timedelta = 6 * HOUR,
    n: int = 10,
) -> StreamingQuery:
    """Start a query that maintains the ``n`` most viewed products per sliding window.

    Counts only increase, so a window's new top N can be derived from its previous top N and the counts that the
    micro-batch updated. Only the top N rows need to be stored and re-ranked.
    """
    table = trending_table(lake)
    views = silver.filter(is_type(VIEW) & col("product_id").isNotNull())
    counts = (
        drop_redeliveries(watermark_events(views, lateness, "product_id"))
        .groupBy(
            window("event_timestamp", format_interval(length), format_interval(slide)),
            "product_id",
        )
        .agg(count("*").alias("view_count"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_by = [desc("view_count"), "product_id"]
        with cached(
            top_n_per_key(batch_df, ["window_start"], order_by, n).drop("list_rank")
        ) as batch_top_n:
            stored_top_n = table.history.read_partitions(
                table.history.partitions_of(batch_top_n)
            )
            latest_counts = (
                batch_top_n.unionByName(stored_top_n.select(*batch_top_n.columns))
                .groupBy("event_date", "window_start", "window_end", "product_id")
                .agg(F.max("view_count").alias("view_count"))
            )
            table.upsert(
                enrich_with_products(
                    top_n_per_key(latest_counts, ["window_start"], order_by, n),
                    products,
                ),
                batch_id,
            )

    return start_stream(
        _flatten_window(counts),
        write_batch,
        lake.progress("trending_products"),
        interval,
        "update",
    )


def _flatten_window(df: DataFrame) -> DataFrame:
    start = col("window.start")
    end = col("window.end")
    return df.withColumns(
        {"window_start": start, "window_end": end, "event_date": utc_date(start)}
    ).drop("window")


def _keyed_table(
    lake: Lake, name: str, schema: Schema, key_columns: Sequence[str]
) -> KeyedTable:
    return KeyedTable(lake.live(name, {**schema, "batch_id": "bigint"}), key_columns)
