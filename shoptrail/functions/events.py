"""Predicates and aggregate expressions for events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

from shoptrail.functions.numbers import sum_money_or_zero
from shoptrail.schemas import PURCHASE


def is_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given types."""
    return col("event_type").isin(*event_types)


def count_events(event_type: str) -> Column:
    """Count events of the given type."""
    return count_if(is_type(event_type))


def count_distinct_for_type(event_type: str, column: str) -> Column:
    """Count distinct non-null values of a column across events of the given type."""
    return count_distinct(when(is_type(event_type), col(column)))


def revenue() -> Column:
    """Sum purchase amounts, returning 0 if there are none."""
    return sum_money_or_zero(when(is_type(PURCHASE), col("amount")))


def normalize_search_term(text: Column | str) -> Column:
    """Lowercase a search term and collapse and trim its whitespace, returning null if the result is empty."""
    return nullif(trim(regexp_replace(lower(text), r"[ \t\n\r]+", " ")), lit(""))
