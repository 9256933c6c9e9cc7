"""Data quality checks run on an extract. Every function takes a Spark session and the extract directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.dimensions import PRODUCT_SPEC, USER_SPEC
from shoptrail.operators.facts import to_gold_events, get_distinct_events
from shoptrail.quality import constraints, freshness, profiling, reconciliation
from shoptrail.sources.extract import Extract


def gold_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the key and not-null violations that publishing silver as is would cause in the gold tables."""
    return constraints.check_gold_constraints(
        to_gold_events(Extract(spark, data_dir).silver())
    )


def dimension_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incoming user and product batches against their dimensions' constraints."""
    extract = Extract(spark, data_dir)
    users = constraints.check_batch_constraints(
        extract.incoming_users(), extract.users(), USER_SPEC
    )
    products = constraints.check_batch_constraints(
        extract.incoming_products(), extract.products(), PRODUCT_SPEC
    )
    return users.unionByName(products)


def ignored_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to existing users and products that loading the incoming batches would discard."""
    extract = Extract(spark, data_dir)
    users = constraints.find_ignored_changes(
        extract.incoming_users(), extract.users(), USER_SPEC
    )
    return users.unionByName(
        constraints.find_ignored_changes(
            extract.incoming_products(), extract.products(), PRODUCT_SPEC
        )
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and product ids in events that are missing from the dimensions."""
    extract = Extract(spark, data_dir)
    return constraints.find_orphan_keys(
        get_distinct_events(extract.silver()), extract.dimensions()
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid events whose ingest hour differs from their event hour."""
    return reconciliation.find_late_events(Extract(spark, data_dir).bronze())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows of each ingest hour by cleaning outcome."""
    return reconciliation.reconcile_layers(Extract(spark, data_dir).bronze())


def revenue_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redeliveries and duplicate orders inflate daily revenue."""
    return reconciliation.audit_revenue_double_counting(
        Extract(spark, data_dir).silver()
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types that producers send, to detect schema drift."""
    return profiling.profile_schema_drift(Extract(spark, data_dir).deliveries())


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each message field by event type."""
    return profiling.profile_field_completeness(Extract(spark, data_dir).bronze())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingest latency percentiles per tracker."""
    return freshness.latency_percentiles(
        get_distinct_events(Extract(spark, data_dir).silver())
    )


def lateness_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the events and revenue that hourly cleaning would miss at each allowed lateness from 0 to 48 hours."""
    return freshness.lateness_coverage(
        get_distinct_events(Extract(spark, data_dir).silver())
    )


def ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tracker's ingest gaps longer than 30 minutes."""
    return freshness.find_ingest_gaps(Extract(spark, data_dir).bronze())
