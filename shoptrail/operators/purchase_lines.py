"""Explode purchases into line items so that units can be reported by product."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from shoptrail import schemas
from shoptrail.functions.events import is_type
from shoptrail.operators.dimensions import enrich_with_products

# Randomly generated per process so it cannot collide with item list content.
_SENTINEL = uuid.uuid4().hex


def build_purchase_line_facts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per element of each purchase's ``items``, with product attributes and value at list price.

    ``product_id`` is null unless it is a JSON string, and ``quantity`` is null unless it is an in-range integer
    literal. If ``items`` is empty or is not a valid JSON array, the purchase falls back to a single line with the
    event's own product and quantity. Duplicate keys in an object invalidate the whole array unless the session sets
    ``spark.sql.variant.allowDuplicateKeys``.
    """
    purchases = events.filter(is_type(schemas.PURCHASE))
    exploded_df = purchases.select(
        "*",
        posexplode_outer(_parse_json_array(col("items"))).alias("_position", "_item"),
    )
    from_items = col("_position").isNotNull()

    def extract_field(name: str, json_type: str) -> Column:
        value = try_variant_get("_item", f"$.{name}", "variant")
        typed_value = when(
            schema_of_variant(value) == json_type, value.try_cast(schemas.MESSAGE[name])
        )
        return when(from_items, typed_value).otherwise(col(name)).alias(name)

    lines = exploded_df.select(
        col("event_id").alias("purchase_event_id"),
        coalesce(col("_position") + 1, lit(1)).alias("line_number"),
        "event_date",
        "order_id",
        "user_id",
        from_items.alias("from_items"),
        extract_field("product_id", "STRING"),
        extract_field("quantity", "BIGINT"),
    )
    enriched_df = enrich_with_products(lines, products).withColumn(
        "list_value", col("quantity") * col("product_price")
    )
    return schemas.conform_to_schema(enriched_df, schemas.PURCHASE_LINE_FACTS)


def _parse_json_array(text: Column) -> Column:
    """Parse a JSON array, returning null if invalid. A sentinel detects trailing content, which Spark would ignore."""
    wrapped_json = try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]')))
    is_single_value = try_variant_get(wrapped_json, "$[1]", "string") == _SENTINEL
    return when(
        is_single_value, try_variant_get(wrapped_json, "$[0]", "array<variant>")
    )
