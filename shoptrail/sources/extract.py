"""Reader for extracts: folders with one ``<table>.parquet`` file or subfolder per source table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from shoptrail import schemas
from shoptrail.operators.dimensions import Dimensions
from shoptrail.periods import Period


@dataclass(frozen=True)
class Extract:
    """Reads extract tables with explicit schemas to avoid a schema inference job per table."""

    spark: SparkSession
    folder: str

    def deliveries(self) -> DataFrame:
        """Read raw queue messages, one row per delivery."""
        return self._read("queue_messages", schemas.DELIVERY)

    def bronze(self, period: Period | None = None) -> DataFrame:
        """Read decoded, unvalidated events, one row per delivery. ``period`` filters on ingestion time."""
        df = self._read("bronze_events", schemas.INGESTED_EVENT)
        return df if period is None else df.filter(period.contains("ingest_time"))

    def silver(self, period: Period | None = None) -> DataFrame:
        """Read validated events, including redeliveries. ``period`` filters on event time but keeps unparsed rows."""
        df = self._read("silver_events", schemas.TIMESTAMPED_EVENT)
        return (
            df
            if period is None
            else df.filter(period.contains("event_time_ts") | isnull("event_time_ts"))
        )

    def users(self) -> DataFrame:
        """Read the current user snapshot."""
        return self._read("app_users", schemas.USERS)

    def products(self) -> DataFrame:
        """Read the current product snapshot."""
        return self._read("app_products", schemas.PRODUCTS)

    def dimensions(self) -> Dimensions:
        """Read the user and product dimensions."""
        return Dimensions(self.users(), self.products())

    def incoming_users(self) -> DataFrame:
        """Read the next batch of unvalidated users, sequenced by ``load_seq``."""
        return self._read("incoming_users", {"load_seq": "bigint", **schemas.USERS})

    def incoming_products(self) -> DataFrame:
        """Read the next batch of unvalidated products, sequenced by ``load_seq``."""
        return self._read(
            "incoming_products", {"load_seq": "bigint", **schemas.PRODUCTS}
        )

    def _read(self, table: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            f"{self.folder}/{table}.parquet"
        )
