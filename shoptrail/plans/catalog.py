"""Register the gold tables and summary views in the Spark catalog so they can be queried by name.

Registration only changes the session's catalog. Tables registered at another location are repointed to this
lake; no data is moved or deleted.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from shoptrail.plans.dashboards import VIEWS
from shoptrail.schemas import Schema, to_ddl
from shoptrail.sources import storage
from shoptrail.sources.lake import Lake

DEFAULT_SCHEMA = "analytics"


def register_gold(lake: Lake, schema: str = DEFAULT_SCHEMA) -> list[str]:
    """Register the three fact tables and return their qualified names. Rerun to discover new partitions."""
    _create_schema(lake, schema)
    tables = {f"{schema}.{name}": table for name, table in lake.gold._asdict().items()}
    for name, table in tables.items():
        storage.make_folder(lake.spark, table.path)
        _register_table(
            lake.spark, name, table.path, table.stored_schema, table.folder_columns
        )
    return list(tables)


def register_views(lake: Lake, schema: str = DEFAULT_SCHEMA) -> list[str]:
    """Register each view in the latest dashboard snapshot, if one exists, as ``v_<name>``."""
    _create_schema(lake, schema)
    snapshot_path = lake.dashboards.latest()
    paths = (
        {f"{schema}.v_{view}": f"{snapshot_path}/{view}" for view in VIEWS}
        if snapshot_path
        else {}
    )
    for name, path in paths.items():
        _register_table(
            lake.spark, name, path, dict(lake.spark.read.parquet(path).dtypes)
        )
    return list(paths)


def _create_schema(lake: Lake, schema: str) -> None:
    if not re.fullmatch(r"[A-Za-z_]\w*", schema, re.ASCII):
        raise ValueError(f"{schema!r} is not a valid schema name")
    lake.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(f'{lake.root}/{schema}.db')}"
    )


def _register_table(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Schema,
    partition_cols: Sequence[str] = (),
) -> None:
    if spark.catalog.tableExists(name):
        metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        }
        if metadata["Type"] != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table, so it is not safe to replace"
            )
        if unquote(metadata["Location"]) != path:
            spark.sql(f"DROP TABLE {name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    location_clause = f"LOCATION {_quote_sql_string(path)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(columns)}) USING parquet {partition_clause} {location_clause}"
    )
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
