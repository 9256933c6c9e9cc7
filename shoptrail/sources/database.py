"""JDBC reader for the user and product dimensions in the shop's database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from shoptrail.operators.dimensions import DIMENSION_SPECS, Dimensions, DimensionSpec
from shoptrail.schemas import conform_to_schema


def read_database_dimensions(
    spark: SparkSession,
    url: str,
    options: Mapping[str, str] | None = None,
    connections: int = 1,
) -> Dimensions:
    """Read ``app_users`` and ``app_products``.

    ``options``, including credentials, are passed to Spark's JDBC reader. With multiple ``connections``, the read
    is range-partitioned on ``created_at``. That column is immutable, so no row is missed or read twice.
    """
    jdbc_opts = {
        "url": url,
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
        **(options or {}),
    }
    return Dimensions._make(
        _read_table(spark, jdbc_opts, spec, connections) for spec in DIMENSION_SPECS
    )


def _read_table(
    spark: SparkSession,
    jdbc_opts: Mapping[str, str],
    spec: DimensionSpec,
    connections: int,
) -> DataFrame:
    table = f"app_{spec.name}s"
    partition_opts = {}
    if connections > 1:
        bounds_query = (
            f"SELECT min(created_at) AS oldest, max(created_at) AS newest FROM {table}"
        )
        lower_bound, upper_bound = spark.read.load(
            format="jdbc", query=bounds_query, **jdbc_opts
        ).first()
        if lower_bound != upper_bound:
            partition_opts = {
                "partitionColumn": "created_at",
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": connections,
            }
    df = spark.read.load(format="jdbc", dbtable=table, **jdbc_opts, **partition_opts)
    # The database stores UTC in timezone-naive columns; a plain cast would apply the session time zone.
    ntz_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    utc_exprs = {name: concat(col(name).cast("string"), lit("Z")) for name in ntz_cols}
    return conform_to_schema(df.withColumns(utc_exprs), spec.schema)
