"""Versioned output with atomic commits across multiple tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import Schema, to_ddl
from shoptrail.sources import storage
from shoptrail.sources.table import create_empty_df

_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionedStore:
    """A store of numbered version folders, each written by one run and then committed with a marker file.

    Readers only see committed versions, so a failed run has no visible effect. Only one writer at a time
    is supported.
    """

    spark: SparkSession
    path: str

    def complete(self) -> dict[int, str]:
        """Return the committed folders keyed by version number, in ascending order."""
        folders = (
            (int(name.partition("-")[0]), f"{self.path}/{name}")
            for name in storage.list_names(self.spark, self.path)
        )
        return {
            version: path
            for version, path in sorted(folders)
            if storage.exists(self.spark, f"{path}/{_COMPLETE_MARKER}")
        }

    def latest(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        return next(reversed(self.complete().values()), None)

    @contextmanager
    def create(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder for ``version`` (the next one by default) and commit it if the block succeeds."""
        if version is None:
            version = max(self.complete(), default=-1) + 1
        folder = f"{self.path}/{version:06d}-{uuid.uuid4().hex[:8]}"
        yield folder
        storage.touch(self.spark, f"{folder}/{_COMPLETE_MARKER}")

    def read_all(self, table_name: str, schema: Schema) -> DataFrame:
        """Read an append-only table across all committed versions."""
        return self._read(list(self.complete().values()), table_name, schema)

    def read_latest(self, table_name: str, schema: Schema) -> DataFrame:
        """Read a table from the latest committed version."""
        return self._read(list(self.complete().values())[-1:], table_name, schema)

    def _read(self, folders: list[str], table_name: str, schema: Schema) -> DataFrame:
        paths = [
            f"{folder}/{table_name}"
            for folder in folders
            if storage.exists(self.spark, f"{folder}/{table_name}")
        ]
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )
