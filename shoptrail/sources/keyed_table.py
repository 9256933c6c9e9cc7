"""Streaming upserts into Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from shoptrail.operators.ranking import first_per_key
from shoptrail.periods import Period
from shoptrail.sources.storage import cached
from shoptrail.sources.table import Table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Upsert cost scales with the number of changed rows.

    To avoid rewriting a whole date partition per batch, changes are appended to ``history`` with their
    ``batch_id``, and reads select the latest row per key. Every ``fold_every`` batches, the partitions touched
    by that batch are compacted to remove superseded rows. A key must not move between partitions.
    """

    history: Table
    key: Sequence[str]
    fold_every: int = 50

    def read(self, period: Period | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to ``period``."""
        return self._latest(self.history.read(period)).drop("batch_id")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. Replaying a batch does not change what `read` returns."""
        changes_df = df.withColumn("batch_id", lit(batch_id))
        if (batch_id + 1) % self.fold_every:
            self.history.append(changes_df)
            return
        with cached(changes_df):
            self.history.append(changes_df)
            affected_partitions = self.history.partitions_of(changes_df)
        self.history.rewrite(
            self._latest(self.history.read_partitions(affected_partitions))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, [desc("batch_id")])
