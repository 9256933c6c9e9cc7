"""Streaming ingestion from the queue into the bronze layer."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import batch_timestamp
from shoptrail.operators.messages import deliveries_to_bronze
from shoptrail.session import run_together, session_defaults
from shoptrail.sources.lake import Lake
from shoptrail.sources.line_spool import LineSpool
from shoptrail.sources.queue import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_SEGMENT_ROWS,
    NO_DICTIONARY_ENCODING,
    FileQueue,
)
from shoptrail.streaming.runner import (
    IdempotentAppendSink,
    start_stream,
    get_stream_defaults,
    trigger,
)

# Each task writes to only a few hourly partitions. Concurrent writers avoid a sort and zeroing its large buffer.
_WRITE_DEFAULTS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16"
} | NO_DICTIONARY_ENCODING

# Each task allocates a new buffer for a reader batch of message bodies, which takes megabytes at the default 4,096 rows.
_SHORT_READS = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


def stream_to_bronze(
    deliveries: DataFrame,
    lake: Lake,
    interval: timedelta | None = timedelta(seconds=1),
    partition: str | None = None,
) -> StreamingQuery:
    """Start a query that decodes and timestamps each delivery and writes it to bronze exactly once.

    ``deliveries`` must have a unique ``delivery_id`` and a ``body``. If ``delivered_at`` is missing, it defaults
    to the micro-batch timestamp, which is stable across retries. The source limits the batch size;
    see `FileQueue.stream`. Restarting on the same lake resumes from the checkpoint.

    Adjacent messages have similar arrival times, so each task writes its decoded rows without a shuffle.
    Passing a queue ``partition`` gives the query its own checkpoint, so partitions can be consumed concurrently.
    """
    if "delivered_at" not in deliveries.columns:
        deliveries = deliveries.withColumn("delivered_at", batch_timestamp())
    checkpoint = lake.progress(
        "ingest" if partition is None else f"ingest-partitions/{partition}"
    )
    sink = IdempotentAppendSink(
        replace(lake.bronze, regroup=False, shared=partition is not None),
        ["delivery_id"],
        checkpoint,
    )
    with session_defaults(lake.spark, _WRITE_DEFAULTS):
        return start_stream(
            deliveries_to_bronze(deliveries),
            lambda batch_df, _: sink(batch_df),
            checkpoint,
            interval,
        )


@contextmanager
def consumers(
    deliveries: DataFrame | Mapping[str, DataFrame],
    lake: Lake,
    interval: timedelta | None = timedelta(seconds=1),
) -> Iterator[list[StreamingQuery]]:
    """Run `stream_to_bronze` on one stream or on each of `PartitionedQueue.streams`, stopping the queries on exit."""
    streams = deliveries if isinstance(deliveries, Mapping) else {None: deliveries}
    stack = ExitStack()

    def start_query(partition: str | None) -> StreamingQuery:
        query = stream_to_bronze(streams[partition], lake, interval, partition)
        stack.callback(query.stop)
        return query

    start_fns = [partial(start_query, partition) for partition in streams]
    with session_defaults(lake.spark, _SHORT_READS), stack:
        # Hold these settings until all queries have started, or one would reset them while others are still starting.
        with session_defaults(
            lake.spark, _WRITE_DEFAULTS | get_stream_defaults(lake.spark, lake.root)
        ):
            # Start the first query on its own, as it may need to initialize the Py4J callback server for foreachBatch.
            queries = [start_fn() for start_fn in start_fns[:1]] + run_together(
                lake.spark, *start_fns[1:]
            )
        yield queries


def drain_backlog(deliveries: DataFrame | Mapping[str, DataFrame], lake: Lake) -> None:
    """Ingest all available deliveries in as many micro-batches as needed, then return. The queue may be empty.

    Queue partitions are drained concurrently. If a query fails, its exception is raised after the others terminate.
    """
    with consumers(deliveries, lake, interval=None) as queries:
        for query in queries:
            with suppress(StreamingQueryException):
                query.awaitTermination()
        for query in queries:
            if error := query.exception():
                raise error


def ingest_lines(
    input_dir: str,
    lake: Lake,
    interval: timedelta | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    segment_rows: int = DEFAULT_SEGMENT_ROWS,
) -> None:
    """Ingest JSON Lines files of any size or age into bronze, one message per line. See `stream_spool_lines`."""
    spool = LineSpool(
        input_dir,
        FileQueue(
            lake.spark, lake.progress("ingest-lines"), min(segment_rows, batch_size)
        ),
    )
    stream_spool_lines(
        spool,
        lambda deliveries: stream_to_bronze(deliveries, lake, interval),
        interval,
        batch_size,
    )


def stream_spool_lines(
    spool: LineSpool,
    start: Callable[[DataFrame], StreamingQuery],
    interval: timedelta | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Stream a spool's lines into the query created by ``start`` until it terminates or either query fails.

    If ``interval`` is None, all pending files are split into segments first, so the query sees every line.
    """
    with ExitStack() as stack:
        split_query = spool.cutter().trigger(**trigger(interval)).start()
        stack.callback(split_query.stop)
        if interval is None:
            split_query.awaitTermination()
        consumer_query = start(spool.stream(batch_size))
        stack.callback(consumer_query.stop)
        while not consumer_query.awaitTermination(1):
            if error := split_query.exception():
                raise error
