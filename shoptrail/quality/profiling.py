"""Schema drift and field completeness profiling for tracker messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    length,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    size,
    substr,
    when,
)

from shoptrail.functions.events import is_type
from shoptrail.operators.messages import parse_json_object
from shoptrail.schemas import EVENT_TYPES, MESSAGE

# The closing quote is optional so that a truncated string is not rescanned from every quote it contains.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
# JSON types keyed by a value's first character, after strings are prefixed with "s". Anything else is a number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def profile_schema_drift(deliveries: DataFrame) -> DataFrame:
    """Profile every top-level key and JSON type seen in the queue, including those that decoding ignores.

    ``"12"`` and ``12`` are identical when parsed as strings, so every string in the body is prefixed before parsing.
    A duplicate key within an object is counted once, using its last value.
    """
    prefixed_body = regexp_replace("body", _JSON_STRING, '"s$1')
    keys = map_keys("object")
    entries = (
        parse_json_object(deliveries, prefixed_body, "map<string,string>", "object")
        .withColumn(
            "repeating_keys", when(size(array_distinct(keys)) < size(keys), keys)
        )
        .select(
            "delivered_at",
            "repeating_keys",
            posexplode("object").alias("index", "key", "value"),
        )
    )
    subsequent_keys = F.slice(
        "repeating_keys", col("index") + 2, size("repeating_keys")
    )
    field_name = substr("key", lit(2))
    return (
        entries.filter(~array_contains(subsequent_keys, col("key")).eqNullSafe(True))
        .groupBy(
            field_name.alias("field_name"),
            _infer_json_type(col("value")).alias("json_type"),
            field_name.isin(*MESSAGE).alias("in_schema"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.min("delivered_at").alias("first_seen"),
            F.max("delivered_at").alias("last_seen"),
        )
    )


def profile_field_completeness(bronze: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum string length per event type and message field."""
    # Adding zero normalizes -0.0 to 0.0.
    string_columns = (
        (col(name) if dtype == "string" else (col(name) + 0).cast("string")).alias(name)
        for name, dtype in MESSAGE.items()
    )
    type_group = when(is_type(*EVENT_TYPES), col("event_type")).otherwise("other")
    frequencies = (
        bronze.select(type_group.alias("type_group"), *string_columns)
        .unpivot("type_group", list(MESSAGE), "field_name", "value")
        .groupBy("type_group", "field_name", "value")
        .count()
    )
    value, count = col("value"), col("count")
    is_string = col("field_name").isin(
        [name for name, dtype in MESSAGE.items() if dtype == "string"]
    )
    return frequencies.groupBy("type_group", "field_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(when(is_string, length(value))).alias("max_length"),
    )


def _infer_json_type(value: Column) -> Column:
    type_cases = (
        when(value.startswith(prefix), json_type)
        for prefix, json_type in _JSON_TYPES.items()
    )
    return coalesce(when(value.isNull(), "null"), *type_cases, lit("number"))
