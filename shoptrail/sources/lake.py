"""Data lake layout: table paths and partitioning."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from shoptrail import schemas
from shoptrail.operators.dimensions import (
    DIMENSION_SPECS,
    build_missing_attributes_filter,
)
from shoptrail.operators.sessions import SESSION_GRAINS
from shoptrail.sources import storage
from shoptrail.sources.table import Table
from shoptrail.sources.versions import VersionedStore


class Gold(NamedTuple):
    """The three gold fact tables. Field names match the table names that analysts query."""

    facts_events: Table
    facts_purchases: Table
    facts_user_sessions: Table


class Lake:
    """The data lake tables under one root, which may be any Hadoop path.

    Bronze and quarantine are partitioned by ingestion hour, silver and gold by event hour.
    A lake must always be opened with the same layout options:

    - ``gold_by_hour=False`` and ``silver_by_hour=False`` partition by date only, which suits layers built in
      multi-day batches.
    - ``unresolved_apart`` writes facts that reference an unknown user or product to separate files, so a refresh
      rewrites only those files.
    - ``session_grain="hour"`` splits session facts by hour and device, so each hour can be rebuilt independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gold_by_hour: bool = True,
        unresolved_apart: bool = False,
        session_grain: str = "day",
        silver_by_hour: bool = True,
    ) -> None:
        self.spark = spark
        self.root = root = storage.qualify_path(spark, root)
        self.bronze = Table(
            spark, f"{root}/bronze", schemas.BRONZE, "ingest_date", "ingest_hour"
        )
        self.quarantine = Table(
            spark,
            f"{root}/quarantine",
            schemas.QUARANTINE,
            "ingest_date",
            "ingest_hour",
        )
        silver_hour_col = "event_hour" if silver_by_hour else None
        self.silver = Table(
            spark, f"{root}/silver", schemas.SILVER, "event_date", silver_hour_col
        )

        def build_fact_table(
            name: str, schema: schemas.Schema, grain: tuple[str, ...] = ()
        ) -> Table:
            unresolved_filter = (
                build_missing_attributes_filter(
                    *(spec for spec in DIMENSION_SPECS if spec.key in schema)
                )
                if unresolved_apart
                else None
            )
            hour_col = "event_hour" if gold_by_hour else None
            return Table(
                spark,
                f"{root}/gold/{name}",
                schema,
                "event_date",
                hour_col,
                unresolved_filter,
                grain,
            )

        self.gold = Gold(
            build_fact_table("facts_events", schemas.EVENT_FACTS),
            build_fact_table("facts_purchases", schemas.PURCHASE_FACTS),
            build_fact_table(
                "facts_user_sessions",
                schemas.SESSION_FACTS,
                SESSION_GRAINS[session_grain],
            ),
        )
        self.session_slices = build_fact_table(
            "facts_session_slices", schemas.SESSION_SLICES
        )
        self.dimensions = VersionedStore(spark, f"{root}/dimensions")
        self.dimension_history = VersionedStore(spark, f"{root}/dimension_history")
        self.purchase_history = VersionedStore(spark, f"{root}/purchase_history")
        self.dashboards = VersionedStore(spark, f"{root}/dashboards")

    @classmethod
    def scratch(cls, spark: SparkSession, **layout: bool | str) -> Lake:
        """Create an empty lake in the cluster's shared scratch folder."""
        return cls(spark, storage.new_scratch_path(spark, "lake"), **layout)

    def progress(self, job: str) -> str:
        """Return the checkpoint location for a streaming query or resumable job."""
        return f"{self.root}/progress/{job}"

    def live(
        self, name: str, schema: schemas.Schema, date_column: str = "event_date"
    ) -> Table:
        """Return a table maintained by a streaming query."""
        return Table(
            self.spark,
            f"{self.root}/live/{name}",
            {**schema, date_column: "date"},
            date_column,
        )
