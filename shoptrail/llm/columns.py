"""Column expressions and naming helpers shared by the corpus operators."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MANTISSA_BITS = 52


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a uniform number strictly between 0 and 1, so results are reproducible across retries."""
    return (
        shiftrightunsigned(xxhash64(*values), 64 - _MANTISSA_BITS) + 0.5
    ) / 2.0**_MANTISSA_BITS


def nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding the per-element JVM calls that `lit` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def unused_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column in ``df``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
