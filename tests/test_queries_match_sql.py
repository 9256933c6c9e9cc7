"""Compare every query that can be expressed in SQL with its reference SQL, on three extracts."""

import pytest

from shoptrail.behavior import queries as behavior
from shoptrail.behavior import sql as behavior_sql
from shoptrail.operators import queries as operators
from shoptrail.operators import sql as operators_sql
from shoptrail.plans import queries as plans
from shoptrail.plans import sql as plans_sql
from shoptrail.quality import queries as quality
from shoptrail.quality import sql as quality_sql
from shoptrail.reports import queries as reports
from shoptrail.reports import sql as reports_sql
from shoptrail.streaming import queries as streaming
from shoptrail.streaming import sql as streaming_sql
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    operators.decode_events: operators_sql.DECODED_EVENTS,
    operators.clean_events: operators_sql.CLEAN_EVENTS,
    operators.deduplicate_events: operators_sql.DEDUPLICATED_EVENTS,
    operators.user_dimension: operators_sql.USER_DIMENSION,
    operators.product_dimension: operators_sql.PRODUCT_DIMENSION,
    operators.active_keys: operators_sql.ACTIVE_KEYS,
    operators.event_facts: operators_sql.EVENT_FACTS,
    operators.purchase_facts: operators_sql.PURCHASE_FACTS,
    operators.purchase_line_facts: operators_sql.PURCHASE_LINE_FACTS,
    operators.session_facts: operators_sql.SESSION_FACTS,
    operators.session_slices: operators_sql.SESSION_SLICES,
    reports.user_purchase_history: reports_sql.USER_PURCHASE_HISTORY,
    reports.product_performance: reports_sql.PRODUCT_PERFORMANCE,
    reports.channel_performance: reports_sql.CHANNEL_PERFORMANCE,
    reports.revenue_by_category_brand: reports_sql.REVENUE_BY_CATEGORY_BRAND,
    reports.daily_revenue: reports_sql.DAILY_REVENUE,
    reports.top_products: reports_sql.TOP_PRODUCTS,
    reports.revenue_rollup: reports_sql.REVENUE_ROLLUP,
    reports.customer_segments: reports_sql.CUSTOMER_SEGMENTS,
    reports.channel_lifetime_value: reports_sql.CHANNEL_LIFETIME_VALUE,
    reports.top_customers: reports_sql.TOP_CUSTOMERS,
    reports.product_dashboard: reports_sql.PRODUCT_DASHBOARD,
    reports.category_performance: reports_sql.CATEGORY_PERFORMANCE,
    reports.channel_funnel: reports_sql.CHANNEL_FUNNEL,
    reports.channel_efficiency: reports_sql.CHANNEL_EFFICIENCY,
    reports.channel_daily: reports_sql.CHANNEL_DAILY,
    reports.device_performance: reports_sql.DEVICE_PERFORMANCE,
    reports.geographic_performance: reports_sql.GEOGRAPHIC_PERFORMANCE,
    reports.session_conversion: reports_sql.SESSION_CONVERSION,
    reports.session_quality: reports_sql.SESSION_QUALITY,
    reports.cart_abandonment: reports_sql.CART_ABANDONMENT,
    quality.gold_constraint_violations: quality_sql.GOLD_CONSTRAINT_VIOLATIONS,
    quality.dimension_constraint_violations: quality_sql.DIMENSION_CONSTRAINT_VIOLATIONS,
    quality.orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.late_events: quality_sql.LATE_EVENTS,
    quality.layer_reconciliation: quality_sql.LAYER_RECONCILIATION,
    quality.revenue_double_counting: quality_sql.REVENUE_DOUBLE_COUNTING,
    quality.message_field_drift: quality_sql.MESSAGE_FIELD_DRIFT,
    quality.field_completeness: quality_sql.FIELD_COMPLETENESS,
    quality.ignored_dimension_changes: quality_sql.IGNORED_DIMENSION_CHANGES,
    quality.lateness_coverage: quality_sql.LATENESS_COVERAGE,
    quality.ingest_gaps: quality_sql.INGEST_GAPS,
    behavior.ordered_session_funnel: behavior_sql.ORDERED_SESSION_FUNNEL,
    behavior.purchase_product_attribution: behavior_sql.PURCHASE_PRODUCT_ATTRIBUTION,
    behavior.abandoned_cart_products: behavior_sql.ABANDONED_CART_PRODUCTS,
    behavior.inactivity_sessions: behavior_sql.INACTIVITY_SESSIONS,
    behavior.signup_cohort_retention: behavior_sql.SIGNUP_COHORT_RETENTION,
    behavior.rolling_active_users: behavior_sql.ROLLING_ACTIVE_USERS,
    behavior.search_term_performance: behavior_sql.SEARCH_TERM_PERFORMANCE,
    behavior.products_viewed_together: behavior_sql.PRODUCTS_VIEWED_TOGETHER,
    behavior.customer_rfm_scores: behavior_sql.CUSTOMER_RFM_SCORES,
    plans.clean_hour_to_silver: plans_sql.SILVER_HOUR,
    plans.rejected_events: plans_sql.REJECTED_EVENTS,
    plans.repair_silver_late_arrivals: plans_sql.REPAIRED_SILVER_HOURS,
    plans.rebuild_gold_after_repair: plans_sql.REPAIRED_GOLD_TOTALS,
    plans.build_gold_day: plans_sql.GOLD_DAY,
    plans.backfill_silver_and_gold: plans_sql.BACKFILL_TOTALS,
    plans.register_gold_tables: plans_sql.CATALOG_TOTALS,
    plans.load_users: plans_sql.LOADED_USERS,
    plans.load_products: plans_sql.LOADED_PRODUCTS,
    plans.load_dimensions_and_build_gold: plans_sql.NEW_KEY_TOTALS,
    plans.point_in_time_enrichment: plans_sql.EVENTS_WITH_VERSIONS,
    plans.erase_users_from_lake: plans_sql.ERASURE_TOTALS,
    plans.refresh_gold_after_dimension_load: plans_sql.FILLED_FACTS,
    plans.merge_purchase_history: plans_sql.MERGED_PURCHASE_HISTORY,
    streaming.ingest_queue_to_bronze: streaming_sql.INGESTED_BRONZE,
    streaming.queue_to_revenue_report: streaming_sql.QUEUE_REVENUE,
    streaming.stream_deduplicate: streaming_sql.FIRST_DELIVERIES,
    streaming.stream_clean_to_silver: operators_sql.CLEAN_EVENTS,
    streaming.stream_purchase_facts: streaming_sql.QUEUE_PURCHASE_FACTS,
    streaming.stream_hourly_activity: streaming_sql.HOURLY_ACTIVITY,
    streaming.stream_session_facts: streaming_sql.LIVE_SESSIONS,
    streaming.stream_trending_products: streaming_sql.TRENDING_PRODUCTS,
    streaming.stream_abandoned_carts: streaming_sql.ABANDONED_CARTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
