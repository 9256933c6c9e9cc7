"""Tests for the sort order of reports."""

import pytest

from shoptrail.reports import queries
from shoptrail.reports.customers import SEGMENTS

DESCENDING_SORT_COLUMNS = {
    queries.revenue_by_category_brand: ["total_revenue"],
    queries.daily_revenue: ["event_date"],
    queries.top_products: ["total_revenue"],
    queries.channel_funnel: ["unique_users"],
    queries.session_conversion: ["event_date"],
    queries.channel_lifetime_value: ["total_channel_revenue"],
    queries.top_customers: ["total_spent"],
    queries.product_dashboard: ["total_revenue"],
    queries.category_performance: ["total_revenue"],
    queries.channel_daily: ["event_date", "revenue"],
    queries.channel_efficiency: ["total_revenue"],
    queries.device_performance: ["total_revenue"],
    queries.geographic_performance: ["total_revenue"],
    queries.session_quality: ["event_date"],
    queries.cart_abandonment: ["event_date"],
}


@pytest.mark.parametrize(
    "query", DESCENDING_SORT_COLUMNS, ids=lambda query: query.__name__
)
def test_report_is_sorted_descending_with_nulls_last(spark, awkward_dir, query):
    report = query(spark, awkward_dir).collect()
    sort_keys = [
        [(row[name] is not None, row[name]) for name in DESCENDING_SORT_COLUMNS[query]]
        for row in report
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=True)


def test_segments_are_sorted_by_purchase_frequency_descending(spark, large_dir):
    report = queries.customer_segments(spark, large_dir).collect()
    assert [row.customer_segment for row in report] == list(SEGMENTS.values())
