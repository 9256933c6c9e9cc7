"""Maintain a per-buyer purchase history by incrementally merging each ingested batch."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shoptrail.functions.events import is_type
from shoptrail.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from shoptrail.operators.dimensions import enrich_with_products
from shoptrail.operators.facts import get_distinct_purchases
from shoptrail.operators.joins import lookup
from shoptrail.periods import Period
from shoptrail.schemas import PURCHASE, Schema, conform_to_schema, to_ddl
from shoptrail.session import run_together
from shoptrail.sources.storage import materialize
from shoptrail.sources.versions import VersionedStore

HISTORY_SCHEMA: Schema = {
    "user_id": "string",
    "total_purchases": "bigint",
    "total_spent": MONEY_TOTAL_TYPE,
    "last_purchase_date": "date",
    "categories_purchased": "bigint",
    "last_batch": "int",
}

# Distinct counts are not additive, so the state kept between batches is stored per category.
_CATEGORY_HISTORY_SCHEMA: Schema = {
    "product_category": "string",
    **{
        name: dtype
        for name, dtype in HISTORY_SCHEMA.items()
        if name != "categories_purchased"
    },
}
_MERGED_IDS_SCHEMA: Schema = {"event_id": "string"}


def read_purchase_history(store: VersionedStore) -> DataFrame:
    """Read the purchase history as of the latest merged batch."""
    return store.read_latest("buyers", HISTORY_SCHEMA)


def merge_purchase_history(
    store: VersionedStore, batch_id: int, silver_df: DataFrame, products: DataFrame
) -> None:
    """Upsert a numbered batch of silver rows into the per-buyer purchase history.

    Batches must be merged in arrival order, and already merged batches are skipped. All event IDs are
    stored to deduplicate redeliveries in later batches. Earlier purchases are not reread, and a failed
    merge leaves the history unchanged.
    """
    merged_batch_ids = store.complete()
    if batch_id in merged_batch_ids:
        return
    if batch_id < max(merged_batch_ids, default=0):
        raise ValueError(
            f"batch {batch_id} cannot be merged: the history has reached batch {max(merged_batch_ids, default=0)}"
        )

    # Materializing gives Spark the batch's actual size, so it can join to the stored IDs without shuffling them.
    purchases_df = materialize(
        get_distinct_purchases(silver_df).filter(col("user_id").isNotNull())
    )
    seen_ids_df = store.read_all("seen", _MERGED_IDS_SCHEMA).toDF("purchase_event_id")
    duplicates_df = seen_ids_df.join(purchases_df, "purchase_event_id", "left_semi")
    updates_df = enrich_with_products(
        purchases_df.join(duplicates_df, "purchase_event_id", "left_anti"), products
    ).withColumns(
        {
            "total_purchases": lit(1),
            "total_spent": col("purchase_amount"),
            "last_purchase_date": col("event_date"),
            "last_batch": lit(batch_id),
        }
    )
    by_category_df = (
        store.read_latest("by_category", _CATEGORY_HISTORY_SCHEMA)
        .unionByName(conform_to_schema(updates_df, _CATEGORY_HISTORY_SCHEMA))
        .groupBy("user_id", "product_category")
        .agg(*_merged_measures())
    )

    with store.create(batch_id) as version_dir:
        run_together(
            store.spark,
            lambda: silver_df.select(*_MERGED_IDS_SCHEMA).write.parquet(
                f"{version_dir}/seen"
            ),
            lambda: by_category_df.write.parquet(f"{version_dir}/by_category"),
        )
        stored_df = store.spark.read.schema(to_ddl(_CATEGORY_HISTORY_SCHEMA)).parquet(
            f"{version_dir}/by_category"
        )
        category_count = count("product_category").alias("categories_purchased")
        buyers_df = stored_df.groupBy("user_id").agg(
            *_merged_measures(), category_count
        )
        buyers_df.select(*HISTORY_SCHEMA).write.parquet(f"{version_dir}/buyers")


def merge_arrivals_through(
    store: VersionedStore, day: date, silver_df: DataFrame, products: DataFrame
) -> None:
    """Merge all unmerged purchases ingested on or before ``day`` as a single batch with ID YYYYMMDD.

    New purchases are detected by event ID, not ingest time, because a repair can add rows to silver much later.
    """
    ingested_df = silver_df.filter(col("ingest_time_ts") < lit(Period.days(day).end))
    purchase_ids_df = (
        ingested_df.filter(is_type(PURCHASE)).select("event_id").distinct()
    )
    new_ids_df = purchase_ids_df.join(
        store.read_all("seen", _MERGED_IDS_SCHEMA), "event_id", "left_anti"
    )
    batch_df = materialize(
        lookup(ingested_df, materialize(new_ids_df), "event_id", "left_semi")
    )
    merge_purchase_history(store, int(f"{day:%Y%m%d}"), batch_df, products)


def _merged_measures() -> list[Column]:
    return [
        F.sum("total_purchases").alias("total_purchases"),
        sum_money("total_spent").alias("total_spent"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.max("last_batch").alias("last_batch"),
    ]
