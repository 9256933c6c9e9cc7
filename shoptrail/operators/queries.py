"""Queries that build the core tables from an extract. Each takes a SparkSession and the extract directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.functions.events import is_type
from shoptrail.operators import (
    cleaning,
    deduplication,
    dimensions,
    facts,
    messages,
    purchase_lines,
    sessions,
)
from shoptrail.operators.dimensions import PRODUCT_SPEC, USER_SPEC
from shoptrail.sources.extract import Extract


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every queued message into typed fields."""
    decoded_df = messages.decode_events(Extract(spark, data_dir).deliveries())
    return decoded_df.select("delivery_id", *schemas.MESSAGE, "malformed")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate all bronze events in one batch, with no lateness cutoff."""
    return cleaning.clean_events(Extract(spark, data_dir).bronze())


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest delivery of each bronze event, with its delivery count."""
    return deduplication.deduplicate_events(Extract(spark, data_dir).bronze())


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user attributes used to enrich the fact tables."""
    return USER_SPEC.attributes(Extract(spark, data_dir).users())


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product attributes used to enrich the fact tables."""
    return PRODUCT_SPEC.attributes(Extract(spark, data_dir).products())


def active_keys(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """Return up to ``n`` active user keys and up to ``n`` active product keys."""
    users, products = Extract(spark, data_dir).dimensions()
    return dimensions.get_active_keys(users, USER_SPEC, n).unionByName(
        dimensions.get_active_keys(products, PRODUCT_SPEC, n)
    )


def event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table over the full history."""
    reader = Extract(spark, data_dir)
    return facts.build_event_facts(
        facts.get_distinct_events(reader.silver()), reader.dimensions()
    )


def purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase fact table over the full history."""
    reader = Extract(spark, data_dir)
    purchases = facts.get_distinct_purchases(reader.silver())
    return dimensions.enrich_with_dimensions(purchases, reader.dimensions()).select(
        *schemas.PURCHASE_FACTS
    )


def purchase_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of every purchase, with product attributes and value at list price."""
    reader = Extract(spark, data_dir)
    purchases = facts.get_distinct_events(reader.silver(), is_type(schemas.PURCHASE))
    return purchase_lines.build_purchase_line_facts(purchases, reader.products())


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session fact table over the full history. Users are joined after aggregation rather than per event."""
    reader = Extract(spark, data_dir)
    aggregated_df = sessions.build_session_facts(
        facts.get_distinct_events(reader.silver())
    )
    return dimensions.enrich_with_users(aggregated_df, reader.users()).select(
        *schemas.SESSION_FACTS
    )


def session_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session measures by hour and device."""
    reader = Extract(spark, data_dir)
    return sessions.session_slices(
        facts.get_distinct_events(reader.silver()), reader.users()
    )


def approx_unique_products(
    spark: SparkSession, data_dir: str, relative_error: float = 0.05
) -> DataFrame:
    """Return the approximate distinct product count for each session slice."""
    return sessions.approx_unique_products(
        facts.get_distinct_events(Extract(spark, data_dir).silver()), relative_error
    )
