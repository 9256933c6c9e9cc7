"""Helpers for starting streaming queries and writing their micro-batches exactly once."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.schemas import Schema, to_ddl
from shoptrail.session import is_local, session_defaults, session_setting
from shoptrail.sources.storage import cached, exists, list_names
from shoptrail.sources.table import Table, create_empty_df

_AQE_SETTING = "spark.sql.adaptive.enabled"

_STREAM_DEFAULTS = {
    # Keep state off-heap in RocksDB and checkpoint only each micro-batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job here relies on the watermark to emit output, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Compaction rewrites the full list of processed files, so run it less often than the default of every 10 batches.
    "spark.sql.streaming.fileSource.log.compactInterval": "100",
    # Delete expired source log entries immediately: every batch lists the log, and nothing else reads them.
    "spark.sql.streaming.fileSource.log.cleanupDelay": "0s",
}

# The default manager spawns several processes per file committed to a mounted disk, where renames are already atomic.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for triggers, watermarks and windows."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def trigger(interval: timedelta | None) -> dict[str, bool | str]:
    """Return options for a processing-time trigger, or for an available-now trigger if ``interval`` is None."""
    return (
        {"availableNow": True}
        if interval is None
        else {"processingTime": format_interval(interval)}
    )


def get_stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return the default Spark settings that `start_stream` applies to queries checkpointed at or under ``checkpoint``."""
    defaults = dict(_STREAM_DEFAULTS)
    if is_local(spark):
        # State store partitions are never coalesced, and Spark's default of 200 is too many for a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if checkpoint.startswith("file:"):
        defaults |= _MOUNTED_DISK_DEFAULTS
    return defaults


def start_stream(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if it is None, processes all available input and stops.

    Spark commits a micro-batch only after ``write_batch`` returns. On restart, an uncommitted
    batch is replayed with the same rows, so ``write_batch`` must be idempotent.

    Spark disables adaptive query execution (AQE) for stateful queries, whose partitioning must not change. It is already
    fixed when ``write_batch`` runs, so the caller's AQE setting is restored for that call: joins need it to
    handle skewed keys, and writes need it to avoid small files.
    """
    spark = rows.sparkSession
    aqe_enabled = spark.conf.get(_AQE_SETTING)

    def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with session_setting(batch_df.sparkSession, _AQE_SETTING, aqe_enabled):
            write_batch(batch_df, batch_id)

    writer = (
        rows.writeStream.foreachBatch(write_batch_with_aqe)
        .outputMode(output_mode)
        .trigger(**trigger(interval))
    )
    with session_defaults(spark, get_stream_defaults(spark, checkpoint)):
        query = writer.option("checkpointLocation", checkpoint).start()
        # Sources read their settings from the caller's session after `start` returns, so wait for them to initialize.
        while query.isActive and query.status["message"] == "Initializing sources":
            time.sleep(0.01)
    return query


class IdempotentAppendSink:
    """Idempotently append micro-batches to a table that has no other writer.

    Only a batch with offsets but no commit in the ``checkpoint`` can already have been written, so only
    that batch is deduplicated against the table.
    """

    def __init__(self, table: Table, key: Sequence[str], checkpoint: str) -> None:
        self._table = table
        self._key = key
        started, committed = (
            set(list_names(table.spark, f"{checkpoint}/{log}"))
            for log in ("offsets", "commits")
        )
        self._may_repeat = bool(started - committed)

    def __call__(self, rows: DataFrame) -> None:
        if self._may_repeat:
            with cached(rows):
                self._table.append_absent(rows, self._key)
        else:
            self._table.append(rows)
        self._may_repeat = False


@dataclass(frozen=True)
class BatchStateStore:
    """Persist state between micro-batches, alternating between two directories so a retry can still read its input."""

    spark: SparkSession
    path: str
    schema: Schema

    def left_by(self, batch_id: int) -> DataFrame:
        """Read the state saved by ``batch_id``, which must be one of the last two batches."""
        if not exists(self.spark, self._folder(batch_id)):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            self._folder(batch_id)
        )

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        """Save ``rows`` as the state for the batch after ``batch_id``."""
        rows.select(*self.schema).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}-{batch_id % 2}"
