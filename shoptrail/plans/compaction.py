"""Compact the small files created by frequent appends."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from shoptrail.periods import Period
from shoptrail.sources.table import Table, create_empty_df

DEFAULT_FILE_BYTES = 128 * 2**20


def get_partition_file_stats(table: Table, period: Period | None = None) -> DataFrame:
    """Return the number of non-empty ``files`` and their total size in ``bytes`` for each partition."""
    if not table.dates(period):
        partition_schema = {
            name: table.schema[name] for name in table.partition_columns
        }
        return create_empty_df(
            table.spark, {**partition_schema, "files": "bigint", "bytes": "bigint"}
        )
    files_df = (
        table.read(period)
        .select(*table.partition_columns, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files_df.groupBy(*table.partition_columns).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(
    table: Table, period: Period | None = None, target_bytes: int = DEFAULT_FILE_BYTES
) -> list[str]:
    """Rewrite partitions that have too many files for their size, and return the partition names.

    Run this only on hours that no longer receive writes. Staged row counts are validated against the live
    table before anything is replaced. An interrupted replacement is completed by the next run.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    table.recover()
    target_file_count = greatest(floor(col("bytes") / target_bytes), lit(1))
    fragmented_df = get_partition_file_stats(table, period).filter(
        col("files") > target_file_count
    )
    file_counts = dict(
        fragmented_df.select(table.partition_name, target_file_count).collect()
    )
    if not file_counts:
        return []

    def validate_row_counts(staged_df: DataFrame) -> None:
        if _count_rows_by_partition(table, staged_df) != _count_rows_by_partition(
            table, table.read_partitions(file_counts)
        ):
            raise RuntimeError(
                f"{table.path} changed while it was being compacted; nothing was replaced"
            )

    def repartition_by_file(df: DataFrame) -> DataFrame:
        return df.repartitionById(sum(file_counts.values()), "_file")

    assigned_df = table.read_partitions(file_counts).withColumn(
        "_file", _assign_file_number(table, file_counts)
    )
    table.rewrite(assigned_df, validate_row_counts, repartition_by_file)
    return sorted(file_counts)


def _assign_file_number(table: Table, file_counts: dict[str, int]) -> Column:
    """Assign each row a file number in its partition's range, hashing row position so duplicates spread evenly."""
    names = lit(list(file_counts))
    counts = list(file_counts.values())
    count, end = (
        map_from_arrays(names, lit(n))[table.partition_name]
        for n in (counts, list(accumulate(counts)))
    )
    return (
        end - 1 - pmod(xxhash64("_metadata.file_path", "_metadata.row_index"), count)
    ).cast("int")


def _count_rows_by_partition(table: Table, df: DataFrame) -> dict[str, int]:
    return dict(
        df.groupBy(*table.partition_columns)
        .count()
        .select(table.partition_name, "count")
        .collect()
    )
