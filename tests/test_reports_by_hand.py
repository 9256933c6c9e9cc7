"""Test all sixteen reports and the freshness checks on synthetic data against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from shoptrail import schemas
from shoptrail.operators.dimensions import PRODUCT_SPEC, Dimensions
from shoptrail.plans.dashboards import REPORTS, run_report
from shoptrail.plans.gold import publish_gold
from shoptrail.quality.constraints import find_ignored_changes
from shoptrail.quality.freshness import find_ingest_gaps, lateness_coverage
from shoptrail.sources.lake import Gold, Lake
from tests.helpers import (
    utc_timestamp,
    make_bronze_df,
    make_event,
    make_events_df,
    make_df,
    rows,
)

DAY = date(2025, 3, 28)
LONG_AGO = date(2025, 1, 15)

# Maps (user, session, device, country) to a list of (time, event type, product, amount).
SESSION_EVENTS = {
    ("U1", "S1", "web", "PK"): [
        *((f"09:{minute:02}", "product_view", "P1", None) for minute in range(10)),
        ("09:10", "add_to_cart", "P1", None),
        ("09:11", "purchase", "P1", 30.0),
        ("09:12", "purchase", "P2", 10.0),
    ],
    ("U2", "S2", "ios", "PK"): [
        ("10:00", "product_view", "P1", None),
        ("10:03", "add_to_cart", "P1", None),
    ],
    ("U3", "S3", "ios", "AE"): [("11:00", "product_view", "P1", None)],
    ("U3", "S4", "ios", "AE"): [(f"{LONG_AGO} 12:00", "purchase", "P2", 100.0)],
}

EXPECTED_REPORTS = {
    "revenue_by_category_brand": [
        ("toys", "acme", 1, 30, 30, 1),
        ("tools", "bolt", 1, 10, 10, 1),
    ],
    "daily_revenue": [(DAY, 40, 2, 1, 20), (LONG_AGO, 100, 1, 1, 100)],
    "top_products": [
        ("P1", "toys", "acme", 1, 30, 30),
        ("P2", "tools", "bolt", 1, 10, 10),
    ],
    "customer_segments": [
        ("Low Value (2-4)", 1, 40, 40, 40, 20),
        ("One-Time Buyer", 1, 100, 100, 100, 100),
    ],
    "channel_lifetime_value": [
        ("ads", 1, 100, 100, 1, 100),
        ("organic", 1, 40, 40, 2, 20),
    ],
    "top_customers": [
        ("U3", "AE", "ads", 1, 100, 100, LONG_AGO, 1),
        ("U1", "PK", "organic", 2, 40, 20, DAY, 2),
    ],
    "product_dashboard": [("toys", "acme", "P1", 3, 12, 2, 1, 8.33, 16.67, 30)],
    "category_performance": [
        ("tools", 1, 0, 0, 2, 110, None),
        ("toys", 1, 3, 12, 1, 30, 8.33),
    ],
    "channel_daily": [
        (DAY, "organic", 2, 2, 15, 40, 2, 20, 100),
        (DAY, "ads", 1, 1, 1, 0, 0, None, 0),
    ],
    "channel_funnel": [("organic", 2, 2, 2, 1, 100, 50), ("ads", 1, 1, 0, 0, 0, None)],
    "channel_efficiency": [
        ("organic", 15, 2, 1, 50, 40, 40),
        ("ads", 1, 1, 0, 0, 0, None),
    ],
    "device_performance": [("ios", 4, 2, 3, 1, 50, 100), ("web", 13, 1, 1, 1, 100, 40)],
    "geographic_performance": [
        ("AE", 2, 1, 2, 100, 1, 100),
        ("PK", 15, 2, 2, 40, 2, 40),
    ],
    "session_conversion": [(DAY, 3, 1, 33.33, 0.2 / 3, 5, 16 / 3)],
    "session_quality": [(DAY, 3, 16 / 3, 5, 3, 12, 1, 33.33)],
    "cart_abandonment": [(DAY, 1, 1, 50)],
}


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory) -> Gold:
    users = [("U1", "PK", "organic"), ("U2", "PK", "organic"), ("U3", "AE", "ads")]
    products = [("P1", "toys", "acme"), ("P2", "tools", "bolt")]
    dimensions = Dimensions(
        make_df(
            spark,
            (
                dict(zip(("user_id", "country", "signup_channel"), user))
                for user in users
            ),
            schemas.USERS,
        ),
        make_df(
            spark,
            (dict(zip(("product_id", "category", "brand"), item)) for item in products),
            schemas.PRODUCTS,
        ),
    )
    events = [
        make_event(
            time,
            event_type,
            time,
            product_id=product_id,
            amount=amount,
            order_id=amount and time,
        )
        | dict(zip(("user_id", "session_id", "device_type", "country"), session_attrs))
        for session_attrs, session_events in SESSION_EVENTS.items()
        for time, event_type, product_id, amount in session_events
    ]
    lake = Lake(spark, str(tmp_path_factory.mktemp("shop")))
    publish_gold(make_events_df(spark, *events), lake.gold, dimensions)
    return lake.gold


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_expected_rows_in_order(gold, name):
    report = run_report(gold, name, DAY).collect()
    actual = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in report
    ]
    assert actual == [pytest.approx(row) for row in EXPECTED_REPORTS[name]]


def test_ignored_changes_include_stored_and_incoming_values(spark):
    values = [
        "P1",
        utc_timestamp("09:00"),
        utc_timestamp("09:00"),
        "toys",
        "acme",
        Decimal("5.00"),
        True,
        "PKR",
        "in_stock",
    ]
    stored = dict(zip(schemas.PRODUCTS, values))
    updated = stored | {
        "load_seq": 7,
        "price": Decimal("6.50"),
        "updated_at": utc_timestamp("10:00:00.25"),
    }
    incoming_df = make_df(
        spark,
        [updated, updated | {"product_id": "P2"}],
        {"load_seq": "bigint", **schemas.PRODUCTS},
    )
    assert rows(
        find_ignored_changes(
            incoming_df, make_df(spark, [stored], schemas.PRODUCTS), PRODUCT_SPEC
        )
    ) == [
        ("product", "P1", 7, "price", "5.00", "6.50"),
        (
            "product",
            "P1",
            7,
            "updated_at",
            "2025-03-28 09:00:00",
            "2025-03-28 10:00:00.25",
        ),
    ]


def test_source_that_never_resumes_has_open_ingest_gap(spark):
    arrivals = {
        "dead": ["09:00"],
        "paused": ["09:00", "09:30", "10:01", "10:20"],
        "recent": ["09:50"],
    }
    events = (
        make_event("e", "search", time, ingest_source=name)
        for name, times in arrivals.items()
        for time in times
    )
    gaps_df = find_ingest_gaps(make_bronze_df(spark, *events))
    assert rows(
        gaps_df.selectExpr("ingest_source", "isnull(resumed_at)", "gap_seconds")
    ) == [
        ("dead", True, 80 * 60),
        ("paused", False, 31 * 60),
    ]


def test_lateness_coverage_reports_missed_events_per_threshold(spark):
    events_df = make_events_df(
        spark,
        make_event("a", "search", "09:00"),
        make_event("b", "purchase", "09:59", "14:00", amount=7.0),
    )
    coverage = rows(
        lateness_coverage(events_df),
        "lateness_hours",
        "missed_events",
        "missed_revenue",
    )
    assert coverage == [
        (hours, 1, 7) if hours < 5 else (hours, 0, 0) for hours in range(49)
    ]
