"""Streaming alerts for abandoned carts."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import is_type
from shoptrail.functions.times import to_micros, utc_date
from shoptrail.operators.sequences import flag_followed_within
from shoptrail.periods import DEFAULT_LATENESS
from shoptrail.schemas import CART_ADD, PURCHASE, Schema
from shoptrail.sources.lake import Lake
from shoptrail.sources.storage import cached
from shoptrail.sources.table import Table
from shoptrail.streaming.deduplication import filter_on_time_events
from shoptrail.streaming.runner import BatchStateStore, start_stream

ALERTS_SCHEMA: Schema = {
    "event_id": "string",
    "session_id": "string",
    "user_id": "string",
    "product_id": "string",
    "added_at": "timestamp",
    "due_at": "timestamp",
}

_CART_EVENT_SCHEMA: Schema = {
    "event_id": "string",
    "content": "bigint",
    "event_type": "string",
    "event_timestamp": "timestamp",
    "session_id": "string",
    "user_id": "string",
    "product_id": "string",
}
_PENDING_SCHEMA: Schema = {
    **_CART_EVENT_SCHEMA,
    "ingest_timestamp": "timestamp",
    "batch_id": "bigint",
}


@dataclass(frozen=True)
class AbandonedCartDetector:
    """Emits an alert for each cart add that is not followed by a purchase in the same session within ``wait``.

    A cart add is finalized once the latest ingest time is more than ``lateness`` past its due time, when no
    on-time purchase can still match it. A stream-stream join would compare every cart add in a session with
    every purchase, and could not finalize the last cart adds when the input ends. Pending cart adds and recent
    purchases are therefore carried between micro-batches in a state table.
    """

    lake: Lake
    wait: timedelta = timedelta(minutes=30)
    lateness: timedelta = DEFAULT_LATENESS

    @property
    def alerts(self) -> Table:
        """The output table for alerts."""
        return self.lake.live("abandoned_carts", ALERTS_SCHEMA)

    def start(
        self, silver: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the detection query on a stream of silver rows in ingestion order."""
        cart_events = silver.filter(
            is_type(CART_ADD, PURCHASE) & col("session_id").isNotNull()
        )
        on_time_events = filter_on_time_events(cart_events, self.lateness).select(
            *_CART_EVENT_SCHEMA, "ingest_timestamp"
        )
        return start_stream(
            on_time_events,
            self._write_batch,
            self.lake.progress("abandoned_carts/stream"),
            interval,
        )

    def close(self) -> None:
        """Finalize the pending cart adds. Call only once the stream has stopped and no more input will arrive."""
        all_state = self._pending.left_by(0).unionByName(self._pending.left_by(1))
        last_batch_id = all_state.agg(F.max("batch_id")).first()[0]
        if last_batch_id is not None:
            pending_events = self._pending.left_by(last_batch_id)
            self._decide(pending_events, pending_events)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_state = self._pending.left_by(batch_id - 1).drop("batch_id")
        # An event older than the previous finalization cutoff can only be a replayed row, as happens after compaction.
        combined_df = batch_df.filter(~self._settled_by(previous_state)).unionByName(
            previous_state
        )
        with cached(
            combined_df.groupBy(*_CART_EVENT_SCHEMA).agg(
                F.max("ingest_timestamp").alias("ingest_timestamp")
            )
        ) as events:
            is_finalized = self._settled_by(events)
            self._decide(events.filter(is_finalized), events)
            pending_events = events.filter(~is_finalized).withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
            self._pending.leave(pending_events, batch_id)

    def _settled_by(self, events: DataFrame) -> Column:
        """Return a predicate for rows finalized as of the latest ingest time in ``events``. The last arrival never matches."""
        (max_ingest_micros,) = events.agg(
            unix_micros(F.max("ingest_timestamp"))
        ).first()
        if max_ingest_micros is None:
            return lit(False)
        return unix_micros("event_timestamp") < max_ingest_micros - to_micros(
            self.wait + self.lateness
        )

    def _decide(self, finalized_events: DataFrame, events: DataFrame) -> None:
        cart_adds = finalized_events.filter(is_type(CART_ADD))
        purchases = events.filter(is_type(PURCHASE))
        added_at = col("event_timestamp")
        due_at = timestamp_micros(unix_micros(added_at) + to_micros(self.wait))
        abandoned = (
            flag_followed_within(
                cart_adds, purchases, "session_id", self.wait, "converted"
            )
            .filter(~col("converted"))
            .withColumns(
                {
                    "added_at": added_at,
                    "due_at": due_at,
                    "event_date": utc_date(added_at),
                }
            )
        )
        with cached(abandoned.select(*self.alerts.schema)) as alerts:
            self.alerts.append_absent(alerts)

    @property
    def _pending(self) -> BatchStateStore:
        return BatchStateStore(
            self.lake.spark,
            self.lake.progress("abandoned_carts/pending"),
            _PENDING_SCHEMA,
        )
