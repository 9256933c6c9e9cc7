"""Streaming alternatives to the hourly and daily batch loads of silver and the purchase fact table.

Both jobs guarantee one row per event, no matter how late a duplicate arrives. Event IDs are tracked in the state
store, so each micro-batch needs one lookup per ID instead of a full table scan.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.cleaning import (
    allow_event_types,
    get_rejected_events,
    filter_valid_events,
)
from shoptrail.operators.dimensions import Dimensions
from shoptrail.operators.facts import (
    to_gold_events,
    build_event_facts,
    build_purchase_facts,
)
from shoptrail.operators.messages import deliveries_to_bronze
from shoptrail.schemas import PURCHASE, PURCHASE_FACTS
from shoptrail.session import run_together
from shoptrail.sources.lake import Lake
from shoptrail.sources.storage import cached
from shoptrail.sources.table import Table
from shoptrail.streaming.deduplication import (
    DeduplicatingSink,
    split_first_seen_markers,
    add_first_seen_markers,
)
from shoptrail.streaming.runner import start_stream


def stream_to_silver(
    bronze: DataFrame, lake: Lake, interval: timedelta | None = None
) -> StreamingQuery:
    """Merge each micro-batch's new, valid events into the hourly silver partitions and quarantine invalid rows."""
    # A previous attempt or a batch job may already have written some of the new IDs to their hourly partitions.
    sink = _create_insert_if_absent_sink(
        lake.silver, "event_id", lambda events: events, lake.progress("silver")
    )
    quarantine = replace(
        lake.quarantine, schema={**lake.quarantine.schema, "batch_id": "bigint"}
    )

    def quarantine_invalid_rows(df: DataFrame, batch_id: int) -> None:
        # Without a delivery ID, only the batch ID distinguishes a row from an identical earlier one.
        fallback_batch_id = when(col("delivery_id").isNull(), batch_id)
        with cached(
            get_rejected_events(df).withColumn("batch_id", fallback_batch_id)
        ) as rejected_df:
            quarantine.append_absent(rejected_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            events, new_ids = split_first_seen_markers(batch_df)
            merge_valid_events = partial(
                sink.write, filter_valid_events(events).drop("body"), new_ids, batch_id
            )
            run_together(
                batch_df.sparkSession,
                merge_valid_events,
                partial(quarantine_invalid_rows, events, batch_id),
            )

    return start_stream(
        add_first_seen_markers(bronze, filter_valid_events(bronze)),
        write_batch,
        sink.checkpoint,
        interval,
    )


def purchases_table(lake: Lake) -> Table:
    """Return the output table of `stream_purchase_facts`."""
    return lake.live("facts_purchases", PURCHASE_FACTS)


def stream_purchase_facts(
    deliveries: DataFrame,
    lake: Lake,
    read_dimensions: Callable[[], Dimensions],
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Write purchase facts directly from the queue. ``read_dimensions`` is called for every micro-batch."""
    body = col("body")
    # Prefilter before parsing: a purchase body must contain either the literal event type or a Unicode escape.
    candidates = deliveries.filter(body.contains(PURCHASE) | body.contains("\\u"))
    purchases = filter_valid_events(
        allow_event_types(deliveries_to_bronze(candidates), [PURCHASE])
    ).drop("body")

    def build_facts(events: DataFrame) -> DataFrame:
        return build_purchase_facts(
            build_event_facts(to_gold_events(events), read_dimensions())
        )

    sink = _create_insert_if_absent_sink(
        purchases_table(lake),
        "purchase_event_id",
        build_facts,
        lake.progress("purchases"),
    )
    return sink.start(purchases, interval)


def _create_insert_if_absent_sink(
    table: Table,
    key_column: str,
    transform: Callable[[DataFrame], DataFrame],
    checkpoint: str,
) -> DeduplicatingSink:
    """Create a sink that deduplicates every micro-batch against its target partitions."""

    def insert_if_absent(df: DataFrame) -> None:
        with cached(df.select(*table.schema)) as output_df:
            table.append_absent(output_df, [key_column])

    return DeduplicatingSink(
        table, [key_column], transform, insert_if_absent, checkpoint
    )
