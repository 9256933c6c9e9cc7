"""Streaming source that reads newline-delimited message files as deliveries.

Spark can only limit micro-batch size by whole files, and producer files can be arbitrarily large. An upstream query
therefore splits new files into segments, in parallel and exactly once, and downstream jobs consume the segments.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rtrim, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.times import batch_timestamp
from shoptrail.sources import storage
from shoptrail.sources.queue import DEFAULT_BATCH_SIZE, FileQueue


@dataclass(frozen=True)
class LineSpool:
    """Splits text files arriving in the ``source`` folder into the ``segments`` queue."""

    source: str
    segments: FileQueue

    def cutter(self) -> DataStreamWriter:
        """Build the stream writer that splits files into segments, skipping empty lines. Callers set the trigger."""
        text_df = storage.create_file_stream_reader(
            self.segments.spark, self.source
        ).text(self.source, lineSep="\n")
        lines_df = text_df.select(rtrim("value", lit("\r")).alias("body")).filter(
            col("body") != ""
        )
        return lines_df.writeStream.format("parquet").options(
            path=self.segments.path,
            checkpointLocation=f"{self.segments.path}-progress",
            maxRecordsPerFile=self.segments.segment_rows,
        )

    def stream(self, batch_size: int | None = DEFAULT_BATCH_SIZE) -> DataFrame:
        """Stream the lines in micro-batches of at most ``batch_size`` rows. Start the `cutter` query first.

        ``delivery_id`` is a hash of the segment file name and row index, so identical lines are separate deliveries
        and IDs are stable across retries. ``delivered_at`` is the batch timestamp.
        """
        delivery_id = xxhash64("_metadata.file_name", "_metadata.row_index")
        lines_df = self.segments.stream(batch_size)
        return lines_df.select(
            delivery_id.alias("delivery_id"),
            batch_timestamp().alias("delivered_at"),
            "body",
        )
