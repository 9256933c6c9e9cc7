"""Slowly changing dimension (SCD Type 2) history for users and products, with point-in-time joins.

A *history* table has the dimension's columns and one row per key and ``updated_at``, with ``version`` starting at 1.
Each version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). The first version has a null
``valid_from`` and the last a null ``valid_to``, so exactly one version is valid at any time.

Versions are numbered and looked up in time blocks, so a key can have any number of versions and events without
concentrating them in one task. An event is never joined to more than one version.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit, struct, when

from shoptrail.operators.dimensions import DIMENSION_SPECS, Dimensions, DimensionSpec
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import first_per_key
from shoptrail.operators.sequences import (
    running_max,
    running_sum,
    time_block,
    with_next_value,
)
from shoptrail.schemas import Schema, conform_to_schema


def history_schema(spec: DimensionSpec) -> Schema:
    """Return the schema of a dimension's history table."""
    return {
        **spec.schema,
        "version": "int",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    }


def first_versions(table: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Initialize a history table from a dimension snapshot, with each row as an open-ended version 1."""
    version_columns = {
        "version": lit(1),
        "valid_from": lit(None),
        "valid_to": lit(None),
    }
    return conform_to_schema(table.withColumns(version_columns), history_schema(spec))


def merge_versions(
    history: DataFrame, updates: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Merge a batch of possibly out-of-order updates into the history, dropping updates that contain nulls.

    Rows are deduplicated by key and ``updated_at``, preferring the existing row and then the lowest ``load_seq``, so
    the merge is idempotent. Only keys present in the batch are renumbered.
    """
    valid_updates = conform_to_schema(
        updates, {"load_seq": "bigint", **spec.schema}
    ).dropna()
    updated_keys = valid_updates.select(spec.key).distinct()
    existing_df = lookup(history, updated_keys, spec.key, "left_semi").select(
        *spec.schema
    )
    combined_df = existing_df.unionByName(valid_updates, allowMissingColumns=True)
    versions = first_per_key(
        combined_df, [spec.key, "updated_at"], [asc_nulls_first("load_seq")]
    )
    return lookup(history, updated_keys, spec.key, "left_anti").unionByName(
        _assign_version_numbers(versions, spec)
    )


def enrich_as_of(events: DataFrame, histories: Dimensions) -> DataFrame:
    """Add ``user_version``, ``product_version`` and the dimension attributes as of each ``event_timestamp``.

    The added columns are null if the ID is null or has no history. No rows are dropped or duplicated. The keys and
    timestamps of ``events`` are rescanned for each dimension, so pass a materialized table.
    """
    enriched_df = events
    for spec, history in zip(DIMENSION_SPECS, histories, strict=True):
        as_of_key = struct(spec.key, "event_timestamp").alias("_moment")
        later_versions = _lookup_later_versions(events, history, spec.key).select(
            as_of_key, "_held"
        )
        version_key = struct(spec.key, coalesce("_held", lit(1)).alias("version"))
        versioned_df = (
            lookup(enriched_df.select("*", as_of_key), later_versions, "_moment")
            .withColumn("_held", version_key)
            .drop("_moment")
        )
        attributes = (
            col(name).alias(f"{spec.name}_{name}")
            for name in ("version", *spec.inherited)
        )
        versions = history.select(
            struct(spec.key, "version").alias("_held"), *attributes
        )
        enriched_df = lookup(versioned_df, versions, "_held").drop("_held")
    return enriched_df


def _assign_version_numbers(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    block = time_block("updated_at")
    order_by = ["updated_at"]
    numbered_df = running_sum(
        versions, [spec.key], block, order_by, {"version": lit(1)}
    )
    with_valid_to_df = with_next_value(
        numbered_df, spec.key, block, order_by, "updated_at", "valid_to"
    )
    history = with_valid_to_df.withColumn(
        "valid_from", when(col("version") > 1, col("updated_at"))
    )
    return conform_to_schema(history, history_schema(spec))


def _lookup_later_versions(
    events: DataFrame, history: DataFrame, key: str
) -> DataFrame:
    """Return the effective version (``_held``) for each key and timestamp in ``events``, omitting those at version 1."""
    changes = history.filter("version > 1").select(
        key, col("valid_from").alias("event_timestamp"), "version"
    )
    changed_keys = changes.filter("version = 2").select(key)
    event_times = lookup(
        events.select(key, "event_timestamp"), changed_keys, key, "left_semi"
    ).distinct()
    timeline = event_times.unionByName(changes, allowMissingColumns=True)
    effective_versions = running_max(
        timeline, [key], time_block(), ["event_timestamp"], {"_held": col("version")}
    )
    return effective_versions.filter("version IS NULL AND _held IS NOT NULL")
