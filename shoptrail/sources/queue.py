"""A durable file-backed queue.

The streaming jobs accept any streaming DataFrame with the expected schema, such as one from a message broker
connector. This source needs no connector: a producer or a broker's file sink writes Parquet segments to a
folder, and executors read them in parallel.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit
from pyspark.sql.streaming import DataStreamReader

from shoptrail import schemas
from shoptrail.sources import storage

DEFAULT_BATCH_SIZE = 5_000
DEFAULT_SEGMENT_ROWS = 1_000

# High-cardinality columns: Parquet would hash most values in each small file before falling back to plain encoding.
NO_DICTIONARY_ENCODING = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("delivery_id", "event_id", "body")
}


@dataclass(frozen=True)
class FileQueue:
    """A queue stored as a folder of segment files, each with at most ``segment_rows`` rows.

    An oversized segment would violate the batch size limit, so it fails the query before any of its batch is written.
    No data is lost: after a restart with a higher ``segment_rows``, the query retries that batch first.
    """

    spark: SparkSession
    path: str
    segment_rows: int = DEFAULT_SEGMENT_ROWS
    schema: schemas.Schema = field(default_factory=lambda: schemas.DELIVERY)

    def __post_init__(self) -> None:
        if self.segment_rows < 1:
            raise ValueError("a segment must hold at least one row")

    def publish(self, df: DataFrame) -> None:
        """Append rows to the queue as Parquet segments."""
        writer = schemas.conform_to_schema(df, self.schema).write.option(
            "maxRecordsPerFile", self.segment_rows
        )
        writer.options(**NO_DICTIONARY_ENCODING).mode("append").parquet(self.path)

    def stream(
        self, batch_size: int | None = DEFAULT_BATCH_SIZE, nested: bool = False
    ) -> DataFrame:
        """Stream Parquet segments, oldest first, in micro-batches of at most ``batch_size`` rows (unlimited if None).

        If ``nested`` is true, subfolders are searched recursively for segments.
        """
        reader = self._reader(batch_size).option("recursiveFileLookup", nested)
        df = reader.schema(schemas.to_ddl(self.schema)).parquet(self.path)
        return df.filter(
            self._fits(col("_metadata.file_path"), col("_metadata.row_index"))
        )

    def _reader(self, batch_size: int | None) -> DataStreamReader:
        reader = storage.create_file_stream_reader(self.spark, self.path)
        if batch_size is None:
            return reader
        if batch_size < self.segment_rows:
            raise ValueError(
                f"a batch of {batch_size} rows cannot hold a segment of {self.segment_rows}"
            )
        return reader.option("maxFilesPerTrigger", batch_size // self.segment_rows)

    def _fits(self, file_path: Column, row_index: Column) -> Column:
        error_message = concat(
            file_path,
            lit(f" has more than the {self.segment_rows} rows allowed in a segment"),
        )
        return assert_true(row_index < self.segment_rows, error_message).isNull()


@dataclass(frozen=True)
class PartitionedQueue:
    """Up to ``partitions`` queues in numbered subfolders, one per consumer, like a broker's topic partitions.

    Small batches are dominated by sequential planning and commit overhead, so adding cores does not speed up
    a single consumer. There is no ordering guarantee across partitions.
    """

    spark: SparkSession
    path: str
    partitions: int
    segment_rows: int = DEFAULT_BATCH_SIZE

    def __post_init__(self) -> None:
        if self.partitions < 1:
            raise ValueError("a queue must have at least one partition")

    def publish(self, df: DataFrame) -> None:
        """Append rows to the queue, distributing whole segments round-robin across partitions."""
        with storage.staging_folder(
            self.spark, f"{self.path}/_incoming"
        ) as staging_path:
            FileQueue(self.spark, staging_path, self.segment_rows).publish(df)
            segments = storage.list_names(self.spark, staging_path)
            for partition_id in range(min(self.partitions, len(segments))):
                storage.make_folder(self.spark, f"{self.path}/{partition_id}")
                for name in segments[partition_id :: self.partitions]:
                    storage.move(
                        self.spark,
                        f"{staging_path}/{name}",
                        f"{self.path}/{partition_id}/{name}",
                    )

    def streams(
        self, batch_size: int | None = DEFAULT_BATCH_SIZE
    ) -> dict[str, DataFrame]:
        """Return a `FileQueue.stream` for each partition that has received a segment, keyed by partition name."""
        partition_names = storage.list_names(self.spark, self.path)
        queues = {
            name: FileQueue(self.spark, f"{self.path}/{name}", self.segment_rows)
            for name in partition_names
        }
        return {name: queue.stream(batch_size) for name, queue in queues.items()}
