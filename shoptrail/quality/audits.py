"""Control totals of the stored tables, used to verify job output."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
)

from shoptrail.functions.numbers import sum_money
from shoptrail.operators.dimensions import DIMENSION_SPECS, Dimensions
from shoptrail.operators.joins import lookup
from shoptrail.sources.lake import Gold
from shoptrail.sources.table import Table

BY_DATE = ("event_date",)
BY_HOUR = ("event_date", "event_hour")

_AMOUNT_COLUMNS = {
    "facts_events": "amount",
    "facts_purchases": "purchase_amount",
    "facts_user_sessions": "total_purchase_amount",
}


def compute_bronze_totals(bronze: DataFrame) -> DataFrame:
    """Compute counts and min/max values per ingest hour. Spark prunes any aggregates the caller does not select."""
    return bronze.groupBy("ingest_date", "ingest_hour").agg(
        count("*").alias("deliveries"),
        count_distinct("delivery_id").alias("distinct_deliveries"),
        F.min("delivery_id").alias("min_delivery_id"),
        F.max("delivery_id").alias("max_delivery_id"),
        F.sum(octet_length("body")).alias("body_bytes"),
        count_if("malformed").alias("malformed"),
        count_distinct("event_id").alias("distinct_event_ids"),
        F.min("ingest_time").alias("first_ingest_time"),
        F.max("ingest_time").alias("last_ingest_time"),
    )


def compute_gold_totals(
    gold: Gold, group_by: Sequence[str] = BY_HOUR, silver: Table | None = None
) -> DataFrame:
    """Compute totals per group for the three fact tables and optionally silver, with 0 where a table has no rows."""
    table_totals = [
        gold.facts_events.read()
        .groupBy(*group_by)
        .agg(
            count("*").alias("event_rows"),
            count("user_country").alias("known_users"),
            count("product_category").alias("known_products"),
        ),
        gold.facts_purchases.read()
        .groupBy(*group_by)
        .agg(
            count("*").alias("purchase_rows"),
            sum_money("purchase_amount").alias("revenue"),
        ),
        gold.facts_user_sessions.read()
        .groupBy(*group_by)
        .agg(
            count("*").alias("session_rows"),
            F.sum("event_count").alias("session_events"),
        ),
    ]
    if silver:
        table_totals.insert(
            0, silver.read().groupBy(*group_by).agg(count("*").alias("silver_rows"))
        )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_totals
    )
    metrics = unioned.dtypes[len(group_by) :]
    return unioned.groupBy(*group_by).agg(
        *(coalesce(F.sum(c), lit(0)).cast(dtype).alias(c) for c, dtype in metrics)
    )


def compute_new_key_totals(gold: Gold, inserted: Dimensions) -> DataFrame:
    """Count all rows, and those referencing ``inserted`` keys, per fact table, signup channel and category."""
    fact_dfs = (
        table.read().withColumn("table_name", lit(name))
        for name, table in gold._asdict().items()
    )
    facts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs)
    for spec, dimension in zip(DIMENSION_SPECS, inserted, strict=True):
        facts = lookup(
            facts,
            dimension.select(spec.key, lit(True).alias(f"new_{spec.name}")),
            spec.key,
        )
    return facts.groupBy("table_name", "user_signup_channel", "product_category").agg(
        count("*").alias("row_count"),
        count("new_user").alias("new_user_rows"),
        count("new_product").alias("new_product_rows"),
    )


def count_rows_by_user(tables: Mapping[str, Table]) -> DataFrame:
    """Return the row ``count`` per table, partition date and user."""
    table_dfs = (
        table.read()
        .select(lit(name), table.date_column, "user_id")
        .toDF("table_name", "partition_date", "user_id")
        for name, table in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", "partition_date", "user_id")
        .count()
    )


def compute_erasure_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `count_rows_by_user` results, returning both row counts and the users erased per table and date."""
    snapshots = before.withColumnRenamed("count", "before"), after.withColumnRenamed(
        "count", "after"
    )
    return (
        DataFrame.unionByName(*snapshots, allowMissingColumns=True)
        .groupBy("table_name", "partition_date", "user_id")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .fillna(0, ["before", "after"])
        .groupBy("table_name", "partition_date")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            count_if(col("after") == 0).alias("users_erased"),
        )
    )


def compute_catalog_totals(spark: SparkSession, schema: str = "analytics") -> DataFrame:
    """Compute daily row counts and total amounts for the three fact tables, read by name from the catalog."""
    table_totals = (
        spark.table(f"{schema}.{name}")
        .groupBy(lit(name).alias("table_name"), "event_date")
        .agg(
            count("*").alias("row_count"),
            sum_money(amount_column).alias("total_amount"),
        )
        for name, amount_column in _AMOUNT_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, table_totals)


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the column and row counts of each table."""
    table_sizes = (
        df.select(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, table_sizes)
