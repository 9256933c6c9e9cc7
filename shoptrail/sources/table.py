"""A Parquet table partitioned by date, and usually by hour."""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
)

from shoptrail.functions.times import DAY, HOUR
from shoptrail.operators.joins import lookup
from shoptrail.periods import PartitionDates, Period, Scope, start_of_day
from shoptrail.schemas import Schema, conform_to_schema, to_ddl
from shoptrail.sources import storage

_ISOLATED = "set_apart"
_APPENDS_FOLDER = "_appends"
_REWRITES_FOLDER = "_rewrites"
_STARTED_MARKER = "_STARTED"
_RECOVERED_MARKER = "_RECOVERED"
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Rows consist largely of hexadecimal IDs, which Spark's default codec cannot compress.
_CODEC = "zstd"

# Rebalancing is not worthwhile with at most this many files per partition, or at least this many rows per file on average.
_FEW_FILES, _LONG_FILE_ROWS = 16, 10_000

# Recovering the same rewrite twice would overwrite rows that another thread appended in between.
_RECOVERY_LOCK = Lock()


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table with a fixed schema.

    A partition is identified by its relative path, such as ``event_date=2025-04-12/event_hour=9``. Partition
    lists grow with the date range, not with the row count. Each partition supports one writer at a time,
    and each table one appending job.

    Rows matching the SQL predicate ``apart`` at write time are isolated in a subpartition, so that they can be
    rewritten later without touching the others. If a job can populate the table at several grains, ``grain`` lists
    the columns that identify a row. Disable ``regroup`` to skip the pre-write shuffle when each task holds rows for
    only a few partitions. Threads within one job may append concurrently if they all enable ``shared``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    date_column: str
    hour_column: str | None = None
    apart: str | None = None
    grain: tuple[str, ...] = ()
    regroup: bool = True
    shared: bool = False

    @property
    def partition_columns(self) -> list[str]:
        """The date column, and the hour column if there is one."""
        return (
            [self.date_column, self.hour_column]
            if self.hour_column
            else [self.date_column]
        )

    @property
    def folder_columns(self) -> list[str]:
        """The partition columns, plus the isolation flag if ``apart`` is set."""
        return (
            [*self.partition_columns, _ISOLATED]
            if self.apart
            else self.partition_columns
        )

    @property
    def stored_schema(self) -> Schema:
        """The storage schema, including all `folder_columns`."""
        return {**self.schema, _ISOLATED: "int"} if self.apart else self.schema

    @property
    def partition_name(self) -> Column:
        """A column expression for each row's relative partition path."""
        return _partition_path(self.partition_columns)

    def dates(self, period: Scope = None) -> list[str]:
        """Return the partition dates in ascending order, optionally only those that overlap ``period``."""
        stored_dates = self._values_in(self.path, self.date_column)
        return (
            stored_dates
            if period is None
            else list(filter(period.touches, stored_dates))
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that ``rows`` belong to."""
        partitions_df = (
            rows.select(self.partition_columns).distinct().select(self.partition_name)
        )
        return {name for (name,) in partitions_df.collect()}

    def read(self, period: Scope = None) -> DataFrame:
        """Read the table, or only the partitions that overlap ``period``. Other dates are pruned before file listing."""
        df = self._read_dates(self.dates(period)).select(*self.schema)
        return df if period is None else df.filter(self._overlaps(period))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions."""
        date_folders = {name.split("/")[0] for name in partitions}
        dates = [
            day for day in self.dates() if f"{self.date_column}={day}" in date_folders
        ]
        return (
            self._read_dates(dates)
            .filter(self.partition_name.isin(sorted(partitions)))
            .select(*self.schema)
        )

    def read_apart(self) -> DataFrame:
        """Read the isolated rows (all rows if ``apart`` is unset) with the storage schema, for an in-place `rewrite`."""
        df = self._read_dates(self.dates())
        return df.filter(col(_ISOLATED) == 1) if self.apart else df

    def stream(self) -> DataFrame:
        """Read the table as a stream, picking up files as they are added."""
        # Spark puts partition columns last, but cannot discover them while the table is empty.
        read_schema = dict(
            sorted(
                self.schema.items(),
                key=lambda column: column[0] in self.partition_columns,
            )
        )
        return (
            storage.create_file_stream_reader(self.spark, self.path)
            .schema(to_ddl(read_schema))
            .parquet(self.path)
            .select(*self.schema)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        if self._interrupted_rewrites():
            self.recover(self.partitions_of(rows))
        if self.shared:
            # Stage each append: concurrent writes to one path share a temporary folder, which the first to commit deletes.
            with storage.staging_folder(
                self.spark, f"{self.path}/{_APPENDS_FOLDER}"
            ) as folder:
                replace(self, path=folder)._write(
                    self._balanced(rows), "append", **_NO_SUCCESS_FILE
                )
                storage.move_files(
                    self.spark, folder, self.path, len(self.folder_columns)
                )
        else:
            self._write(self._balanced(rows), "append")

    def append_scanned(self, rows: DataFrame) -> None:
        """Append rows, shuffling only if needed to avoid many small files. ``rows`` should be cheap to scan twice."""
        rows_per_file = rows.groupBy(
            spark_partition_id(), *self.partition_columns
        ).count()
        has_few_files = count("*") <= _FEW_FILES * count_distinct(
            *self.partition_columns
        )
        (skip_rebalance,) = rows_per_file.agg(
            has_few_files | (avg("count") >= _LONG_FILE_ROWS)
        ).first()
        replace(self, regroup=not skip_rebalance).append(rows)

    def append_absent(
        self, rows: DataFrame, key_columns: Sequence[str] | None = None
    ) -> None:
        """Append idempotently, skipping rows that already exist in their partitions.

        Rows are matched on the non-null ``key_columns``, or on all columns by default. Existing keys are first
        semi-joined with the incoming keys, which lets Spark scan them without a shuffle for a small batch.
        """
        partitions = self.partitions_of(rows)
        if not partitions:
            return
        existing_df = self.read_partitions(partitions)
        if key_columns is None:
            self.append(conform_to_schema(rows, self.schema).exceptAll(existing_df))
        else:
            existing_keys = existing_df.select(*key_columns).join(
                rows.select(*key_columns), list(key_columns), "left_semi"
            )
            self.append(rows.join(existing_keys, list(key_columns), "left_anti"))

    def remove(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Delete the stored rows matching ``rows`` on ``key_columns`` by rewriting the partitions ``rows`` belong to."""
        partitions = self.partitions_of(rows)
        if not partitions:
            return
        self.recover(partitions)
        remaining_df = self.read_partitions(partitions).join(
            rows.select(*key_columns), list(key_columns), "left_anti"
        )
        empty_partitions = partitions - self.partitions_of(remaining_df)
        self.rewrite(remaining_df)
        for folder in (
            leaf
            for name in empty_partitions
            for leaf in self._leaves(f"{self.path}/{name}")
        ):
            self._clear(folder)

    def erase(self, keys: DataFrame, key_column: str) -> None:
        """Delete the rows whose ``key_column`` is in ``keys``, rewriting only the affected folders.

        ``keys`` must be distinct. Only the key column is scanned to find those folders. The remaining rows are
        written back without a shuffle.
        """
        self.recover()
        existing_df = self._read_dates(self.dates())
        folder_col = _partition_path(self.folder_columns)
        flagged_df = lookup(
            existing_df, keys.select(key_column, lit(True).alias("_listed")), key_column
        )
        counts = flagged_df.groupBy(self.folder_columns).agg(
            count("_listed").alias("listed"), count("*").alias("held")
        )
        has_remaining_rows = dict(
            counts.filter("listed > 0")
            .select(folder_col, col("listed") < col("held"))
            .collect()
        )
        if folders_to_rewrite := sorted(
            filter(has_remaining_rows.get, has_remaining_rows)
        ):
            self.rewrite(
                lookup(
                    existing_df.filter(folder_col.isin(folders_to_rewrite)),
                    keys,
                    key_column,
                    "left_anti",
                ),
                arrange=lambda df: df,
            )
        if folders_to_clear := {
            f"{self.path}/{name}"
            for name in has_remaining_rows.keys() - folders_to_rewrite
        }:
            for leaf in folders_to_clear.intersection(self._folders(None)):
                self._clear(leaf)

    def replace(self, rows: DataFrame, period: Scope = None) -> None:
        """Overwrite the partitions in ``period`` (all by default) with the matching subset of ``rows``.

        Spark's dynamic partition overwrite skips partitions that receive no rows, so these are then
        overwritten with an empty file. ``rows`` must not be read from this table; use `rewrite` for that.
        """
        if isinstance(period, Period) and not period.is_whole(
            HOUR if self.hour_column else DAY
        ):
            raise ValueError(f"{period} covers only part of a partition of {self.path}")
        if period is not None:
            rows = rows.filter(self._overlaps(period))
        self.recover()
        previous_files = {
            folder: storage.list_names(self.spark, folder)
            for folder in self._folders(period)
        }
        self._write(self._balanced(rows), "overwrite")
        for folder, files in previous_files.items():
            if files and storage.exists(self.spark, f"{folder}/{files[0]}"):
                self._clear(folder)

    def rewrite(
        self,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite partitions in place with ``rows`` derived from those same partitions.

        An overwrite that fails partway would destroy its own input, so the rows are staged first and
        `recover` can finish from the staged copy. ``validate`` receives that copy and may raise to abort
        the rewrite. ``arrange`` controls how rows are distributed across output files.
        """
        rows = self._flagged(rows)
        with storage.staging_folder(
            self.spark, f"{self.path}/{_REWRITES_FOLDER}"
        ) as folder:
            rows.write.mode("append").parquet(folder, compression=_CODEC)
            staged_df = self.spark.read.schema(rows.schema).parquet(folder)
            if validate:
                validate(staged_df)
            with storage.marker(self.spark, f"{folder}/{_STARTED_MARKER}"):
                self._write((arrange or self._balanced)(staged_df), "overwrite")

    def recover(self, partitions: set[str] | None = None) -> None:
        """Complete interrupted rewrites, optionally only those that affect ``partitions``."""
        with _RECOVERY_LOCK:
            for folder in self._interrupted_rewrites():
                staged_df = self.spark.read.schema(to_ddl(self.stored_schema)).parquet(
                    folder
                )
                if partitions is None or partitions & self.partitions_of(staged_df):
                    self._write(self._balanced(staged_df), "overwrite")
                    storage.touch(self.spark, f"{folder}/{_RECOVERED_MARKER}")

    def leftover_copies(self) -> dict[str, DataFrame]:
        """Return the data staged by failed rewrites and concurrent appends, by folder. It is obsolete after `recover`."""
        roots = (f"{self.path}/{name}" for name in (_REWRITES_FOLDER, _APPENDS_FOLDER))
        folders = (
            f"{root}/{name}"
            for root in roots
            for name in storage.list_names(self.spark, root)
        )
        return {
            folder: self.spark.read.schema(to_ddl(self.stored_schema)).parquet(folder)
            for folder in folders
        }

    def _interrupted_rewrites(self) -> list[str]:
        root = f"{self.path}/{_REWRITES_FOLDER}"
        return [
            f"{root}/{name}"
            for name in storage.list_names(self.spark, root)
            if storage.exists(self.spark, f"{root}/{name}/{_STARTED_MARKER}")
            and not storage.exists(self.spark, f"{root}/{name}/{_RECOVERED_MARKER}")
        ]

    def _read_dates(self, dates: Sequence[str]) -> DataFrame:
        if not dates:
            return create_empty_df(self.spark, self.stored_schema)
        folders = [f"{self.path}/{self.date_column}={day}" for day in dates]
        reader = self.spark.read.schema(to_ddl(self.stored_schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(*self.stored_schema)

    def _overlaps(self, period: Period | PartitionDates) -> Column:
        if isinstance(period, PartitionDates):
            return col(self.date_column).cast("string").isin(sorted(period.names))
        day = col(self.date_column)
        first = period.first
        last = period.last
        first_day, last_day = (
            lit(str(timestamp.date())).cast("date") for timestamp in (first, last)
        )
        overlaps = day.between(first_day, last_day)
        if self.hour_column:
            hour = col(self.hour_column)
            overlaps &= ((day > first_day) | (hour >= first.hour)) & (
                (day < last_day) | (hour <= last.hour)
            )
        return overlaps

    def _folders(self, period: Scope) -> Iterator[str]:
        for day in self.dates(period):
            folder = f"{self.path}/{self.date_column}={day}"
            if not self.hour_column:
                yield from self._leaves(folder)
                continue
            for hour in self._values_in(folder, self.hour_column):
                if (
                    not isinstance(period, Period)
                    or period.start <= start_of_day(day) + HOUR * int(hour) < period.end
                ):
                    yield from self._leaves(f"{folder}/{self.hour_column}={hour}")

    def _leaves(self, partition: str) -> list[str]:
        if not self.apart:
            return [partition]
        return [
            f"{partition}/{_ISOLATED}={flag}"
            for flag in self._values_in(partition, _ISOLATED)
        ]

    def _clear(self, folder: str) -> None:
        create_empty_df(self.spark, self.schema).drop(
            *self.partition_columns
        ).write.mode("overwrite").parquet(folder)

    def _values_in(self, folder: str, column: str) -> list[str]:
        """List the partition values of ``column`` in ``folder``. Other entries are ignored, so are never overwritten."""
        name_parts = (
            name.partition("=") for name in storage.list_names(self.spark, folder)
        )
        return [value for prefix, _, value in name_parts if prefix == column and value]

    def _flagged(self, rows: DataFrame) -> DataFrame:
        if not self.apart or _ISOLATED in rows.columns:
            return rows
        return rows.withColumn(_ISOLATED, expr(self.apart).eqNullSafe(True).cast("int"))

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition if ``regroup`` is set, to avoid small files. Spark splits skewed partitions across tasks."""
        conformed_df = conform_to_schema(self._flagged(rows), self.stored_schema)
        return (
            conformed_df.hint("rebalance", *self.partition_columns)
            if self.regroup
            else conformed_df
        )

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        output_df = (
            rows
            if rows.columns == list(self.stored_schema)
            else rows.select(*self.stored_schema)
        )
        writer = output_df.write.mode(mode).options(
            partitionOverwriteMode="dynamic", **options
        )
        writer.partitionBy(*self.folder_columns).parquet(self.path, compression=_CODEC)


def _partition_path(columns: Sequence[str]) -> Column:
    return concat_ws(
        "/", *(concat(lit(f"{name}="), col(name).cast("string")) for name in columns)
    )
