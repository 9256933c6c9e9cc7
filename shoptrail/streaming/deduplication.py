"""Deduplication of redelivered events in streams ordered by ingest time."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import to_micros, micros_between, utc_date
from shoptrail.operators.cleaning import require_event_id
from shoptrail.operators.deduplication import deduplicate_bronze
from shoptrail.operators.facts import to_gold_events
from shoptrail.schemas import INGESTED_EVENT, MESSAGE
from shoptrail.sources.lake import Lake
from shoptrail.sources.storage import cached
from shoptrail.sources.table import Table
from shoptrail.streaming.runner import (
    IdempotentAppendSink,
    BatchStateStore,
    format_interval,
    start_stream,
)

_DEDUP_KEY = ["event_timestamp", "content", "event_id"]


@dataclass(frozen=True)
class DeduplicatingSink:
    """Writes the first delivery of each ``event_id`` to ``table``, whose rows are uniquely identified by ``key``.

    ``to_stored`` converts events to table rows, and ``append`` appends those rows idempotently. Rows from one poll
    share an ingest time, and a poll may span micro-batches. The rows retained from the latest poll are therefore
    kept as state. In the rare case that a duplicate from that poll arrives later and sorts first in the tie-break,
    it replaces the stored row.
    """

    table: Table
    key: Sequence[str]
    to_stored: Callable[[DataFrame], DataFrame]
    append: Callable[[DataFrame], None]
    checkpoint: str

    def start(
        self,
        events: DataFrame,
        interval: timedelta | None,
        horizon: timedelta | None = None,
    ) -> StreamingQuery:
        """Start the deduplication query, keeping IDs in state for ``horizon``, or indefinitely if it is None."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self.write(*split_first_seen_markers(batch_df), batch_id)

        return start_stream(
            add_first_seen_markers(events, events, horizon),
            write_batch,
            self.checkpoint,
            interval,
        )

    def write(self, events: DataFrame, new_ids: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, where ``new_ids`` holds the IDs not seen in earlier batches."""
        latest_poll_state = BatchStateStore(
            self.table.spark, f"{self.checkpoint}/newest_poll", dict(events.dtypes)
        )
        resolved_events = self._settle_ties(
            latest_poll_state.left_by(batch_id - 1), events
        )
        with cached(
            deduplicate_bronze(events).join(new_ids, "event_id", "left_semi")
        ) as new_events:
            self.append(self.to_stored(new_events))
            retained_events = resolved_events.unionByName(new_events)
            max_ingest_time = retained_events.select(F.max("ingest_time")).scalar()
            latest_poll_state.leave(
                retained_events.filter(col("ingest_time") == max_ingest_time).hint(
                    "rebalance"
                ),
                batch_id,
            )

    def _settle_ties(self, retained_events: DataFrame, events: DataFrame) -> DataFrame:
        tied_events = events.join(
            retained_events, ["event_id", "ingest_time"], "left_semi"
        )
        if tied_events.isEmpty():
            return retained_events
        resolved_events = deduplicate_bronze(retained_events.unionByName(tied_events))
        self.table.remove(
            self.to_stored(retained_events.exceptAll(resolved_events)), self.key
        )
        self.table.append_absent(
            self.to_stored(resolved_events.exceptAll(retained_events)), self.key
        )
        return resolved_events


def add_first_seen_markers(
    df: DataFrame, events: DataFrame, horizon: timedelta | None = None
) -> DataFrame:
    """Union ``df`` with one ``is_sighting`` marker row for each ID seen in ``events`` for the first time.

    Spark's streaming deduplication keeps an arbitrary duplicate within a micro-batch, so it is only used to detect
    new IDs, and the sink selects their earliest rows. IDs stay in state for at least ``horizon``, or indefinitely
    if it is None. The watermark uses ingest time, because an event-time watermark would drop late events.
    """
    ids = deduplicate_locally(events.select("event_id", "ingest_time"), ["event_id"])
    if horizon is None:
        new_ids = ids.dropDuplicates(["event_id"])
    else:
        new_ids = ids.withWatermark(
            "ingest_time", format_interval(horizon)
        ).dropDuplicatesWithinWatermark(["event_id"])
    markers = new_ids.select("event_id", lit(True).alias("is_sighting"))
    return df.withColumn("is_sighting", lit(False)).unionByName(
        markers, allowMissingColumns=True
    )


def split_first_seen_markers(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from `add_first_seen_markers` into the original rows and the new IDs."""
    is_marker = col("is_sighting")
    return batch_df.filter(~is_marker).drop("is_sighting"), batch_df.filter(
        is_marker
    ).select("event_id")


def deduplicated_table(lake: Lake) -> Table:
    """Return the output table of `stream_deduplicate`."""
    return lake.live("deduplicated_events", INGESTED_EVENT, "ingest_date")


def stream_deduplicate(
    bronze: DataFrame,
    lake: Lake,
    interval: timedelta | None = None,
    horizon: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Start a query that writes deduplicated bronze events, keeping each ID in state for only about ``horizon``."""
    table = deduplicated_table(lake)
    key_columns = ["event_id", "ingest_time"]
    checkpoint = lake.progress("deduplicate")

    def add_ingest_date(events: DataFrame) -> DataFrame:
        return events.withColumn("ingest_date", utc_date("ingest_time"))

    sink = DeduplicatingSink(
        table,
        key_columns,
        add_ingest_date,
        IdempotentAppendSink(table, key_columns, checkpoint),
        checkpoint,
    )
    return sink.start(require_event_id(bronze), interval, horizon)


def filter_on_time_events(silver: DataFrame, lateness: timedelta) -> DataFrame:
    """Return the rows ingested within ``lateness`` of their event time, with a ``content`` hash for deduplication."""
    delay = F.abs(micros_between("event_time_ts", "ingest_time_ts"))
    on_time_events = silver.filter(delay <= to_micros(lateness))
    return to_gold_events(on_time_events.withColumn("content", _content_hash()))


def watermark_events(
    silver: DataFrame, lateness: timedelta, *columns: str
) -> DataFrame:
    """Select the deduplication key and ``columns`` from `filter_on_time_events`, with a watermark that drops no rows.

    One event can be ``lateness`` ahead of ingest time and the next as far behind it, so the delay is twice that.
    """
    events = deduplicate_locally(
        filter_on_time_events(silver, lateness).select(*_DEDUP_KEY, *columns),
        _DEDUP_KEY,
    )
    return events.withWatermark(
        "event_timestamp", format_interval(2 * lateness + timedelta(seconds=1))
    )


def drop_redeliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events that differ only in ingestion metadata. With a watermark, old events are evicted from state."""
    return events.dropDuplicates(_DEDUP_KEY)


def deduplicate_locally(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep one row per key within each Arrow record batch, without state or a shuffle.

    Streaming deduplication has no map-side step, so a burst of duplicates would all be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "index", pa.array(np.arange(batch.num_rows))
            )
            last_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("index", "max")])
            yield batch.take(last_indices["index_max"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def _content_hash() -> Column:
    """Hash the message columns along with their null indicators, since ``xxhash64`` skips nulls."""
    return xxhash64(*MESSAGE, *(isnull(name) for name in MESSAGE))
