"""Replay a stored table through a streaming job to rebuild its output from historical data."""

import math
from collections.abc import Callable
from datetime import timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import HOUR, time_bucket
from shoptrail.session import session_defaults
from shoptrail.sources import storage
from shoptrail.sources.queue import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_SEGMENT_ROWS,
    FileQueue,
    PartitionedQueue,
)

DEFAULT_REPLAY_ROWS = 10_000

# Maximum rows per core when scaling up micro-batches, regardless of history size.
MAX_CORE_ROWS = 125_000

# Minimum batch count when scaling up the batch size, so results are still emitted and state evicted during the replay.
_FEWEST_WIDE_BATCHES = 6

# Range boundaries are sampled. Leaving headroom keeps most partitions from overflowing into a second, tiny segment.
_PLANNED_FILL = 0.9

_SEGMENT_COLUMN = "replay_segment"

# `monotonically_increasing_id` starts each partition's IDs at a multiple of this value.
_PARTITION_IDS = 1 << 33


def replay_history(
    rows: DataFrame,
    arrival: str,
    start: Callable[..., StreamingQuery],
    batch_rows: int = DEFAULT_REPLAY_ROWS,
    core_rows: int = MAX_CORE_ROWS,
) -> None:
    """Run `replay_in_order`, scaling up the batch size for large histories to at most ``core_rows`` rows per core.

    Each micro-batch has seconds of fixed overhead (planning, commits, small jobs), regardless of batch or cluster size.
    """
    max_batch_rows = core_rows * rows.sparkSession.sparkContext.defaultParallelism
    replay_in_order(
        rows,
        arrival,
        start,
        max(batch_rows, min(max_batch_rows, rows.count() // _FEWEST_WIDE_BATCHES)),
    )


def replay_in_order(
    rows: DataFrame,
    arrival: str,
    start: Callable[..., StreamingQuery],
    batch_rows: int = DEFAULT_REPLAY_ROWS,
) -> None:
    """Run a streaming job over ``rows`` ordered by the ``arrival`` column, in micro-batches of at most ``batch_rows``.

    ``start`` is called once with a stream and an ``interval``. Rows are sorted once and written as segments that spread
    each batch across all cores. Spark reads files by modification time, which does not reflect the sort order, so
    each batch directory is moved into the queue only after the previous batch completes. The move is a single rename,
    which must be atomic on the shared file system for the job to see the whole batch at once.
    """
    spark = rows.sparkSession
    with storage.staging_folder(spark, storage.get_shared_folder(spark)) as staging_dir:
        queue = FileQueue(
            spark,
            f"{staging_dir}/out",
            _rows_per_segment(spark, batch_rows),
            dict(rows.dtypes),
        )
        stream = queue.stream(batch_rows, nested=True)
        segment_paths = _write_sorted_segments(
            rows, arrival, f"{staging_dir}/in", queue.segment_rows
        )
        batches = list(batched(segment_paths, batch_rows // queue.segment_rows))
        # Every state store partition is loaded and committed in every micro-batch, so use just one per core.
        with session_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        ):
            query = start(stream, interval=timedelta(0))
        try:
            for batch_index, batch in enumerate(batches):
                storage.make_folder(spark, f"{staging_dir}/next")
                for segment_index, segment_path in enumerate(batch):
                    storage.move(
                        spark, segment_path, f"{staging_dir}/next/{segment_index}"
                    )
                # Nest one directory per digit, since Spark launches a job to list a directory with many subdirectories.
                target_path = "/".join(
                    [queue.path, *str(batch_index).zfill(len(str(len(batches))))]
                )
                storage.make_folder(spark, target_path.rpartition("/")[0])
                storage.move(spark, f"{staging_dir}/next", target_path)
                # Wait twice: a poll that started before the move can unblock the first call, but not the second.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()


def create_backlog_stream(
    deliveries: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Publish stored deliveries to a scratch queue and stream them in micro-batches of at most ``batch_size``."""
    queue = create_scratch_queue(deliveries, batch_size)
    queue.publish(cluster_by_arrival_hour(deliveries))
    return queue.stream(batch_size)


def create_backlog_streams(
    deliveries: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> dict[str, DataFrame]:
    """Like `create_backlog_stream`, but return one stream per partition. See `create_partitioned_scratch_queue`."""
    queue = create_partitioned_scratch_queue(deliveries.sparkSession, batch_size)
    queue.publish(cluster_by_arrival_hour(deliveries))
    return queue.streams(batch_size)


def cluster_by_arrival_hour(deliveries: DataFrame) -> DataFrame:
    """Sort each partition by arrival hour to mimic a live queue, so a segment spans few hourly bronze partitions."""
    return deliveries.sortWithinPartitions(time_bucket("delivered_at", HOUR))


def create_scratch_queue(
    deliveries: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> FileQueue:
    """Create an empty queue with segments sized to spread a batch across cores while avoiding tiny tasks and files."""
    spark = deliveries.sparkSession
    segments_per_batch = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(batch_size / DEFAULT_SEGMENT_ROWS),
    )
    return FileQueue(
        spark,
        storage.new_scratch_path(spark, "queue"),
        batch_size // max(1, segments_per_batch),
    )


def create_partitioned_scratch_queue(
    spark: SparkSession, batch_size: int = DEFAULT_BATCH_SIZE
) -> PartitionedQueue:
    """Create an empty queue with one partition per core. Each batch is a single segment and runs as a single task."""
    num_cores = spark.sparkContext.defaultParallelism
    return PartitionedQueue(
        spark, storage.new_scratch_path(spark, "queue"), num_cores, batch_size
    )


def _rows_per_segment(spark: SparkSession, batch_rows: int) -> int:
    return max(1, batch_rows // spark.sparkContext.defaultParallelism)


def _write_sorted_segments(
    rows: DataFrame, arrival: str, output_dir: str, segment_rows: int
) -> list[str]:
    """Range-partition rows by arrival time, write one directory per segment, and return the paths in order."""
    num_partitions = max(1, math.ceil(rows.count() / (_PLANNED_FILL * segment_rows)))
    sorted_df = rows.repartitionByRange(num_partitions, arrival).sortWithinPartitions(
        arrival
    )
    indexed_df = sorted_df.withColumn(_SEGMENT_COLUMN, monotonically_increasing_id())
    row_id = col(_SEGMENT_COLUMN)
    segmented_df = indexed_df.withColumn(
        _SEGMENT_COLUMN, row_id - row_id % _PARTITION_IDS % segment_rows
    )
    segmented_df.write.option("maxRecordsPerFile", segment_rows).partitionBy(
        _SEGMENT_COLUMN
    ).parquet(output_dir)
    dir_names = storage.list_names(rows.sparkSession, output_dir)
    return [
        f"{output_dir}/{name}"
        for name in sorted(dir_names, key=lambda name: int(name.partition("=")[2]))
    ]
