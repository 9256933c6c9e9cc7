"""End-to-end tests from ingestion to reports, using twelve synthetic messages and hand-computed results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from shoptrail import schemas
from shoptrail.operators.dimensions import Dimensions
from shoptrail.operators.facts import to_gold_events
from shoptrail.operators.sessions import session_slices
from shoptrail.periods import Period
from shoptrail.plans.backfill import process_all_bronze
from shoptrail.plans.dashboards import run_report
from shoptrail.plans.silver import build_silver
from shoptrail.quality.constraints import check_constraints
from shoptrail.quality.reconciliation import find_late_events
from shoptrail.reports.sessions import cart_abandonment
from shoptrail.sources.lake import Lake
from shoptrail.streaming.ingest import drain_backlog
from shoptrail.streaming.replay import create_backlog_stream
from tests.helpers import utc_timestamp, column, make_df, rows

DAY = date(2025, 3, 28)
EVENT_FIELDS = (
    "event_id",
    "event_type",
    "user_id",
    "session_id",
    "device_type",
    "product_id",
    "amount",
)
MESSAGES = [
    ("09:58:00", "09:58:05", "e1", "product_view", "U1", "S1", "web", "P1", None),
    ("09:59:00", "09:59:05", "e2", "add_to_cart", "U1", "S1", "web", "P1", None),
    ("09:59:00", "09:59:40", "e2", "add_to_cart", "U1", "S1", "web", "P1", None),
    ("10:01:00", "10:01:05", "e3", "purchase", "U1", "S1", "web", None, 100.0),
    ("10:10:00", "10:10:05", "e4", "product_view", "U2", "S2", "ios", "P2", None),
    ("10:12:00", "10:12:05", "e5", "add_to_cart", "U2", "S2", "android", "P2", None),
    ("10:59:58", "11:00:03", "e6", "purchase", "U9", "S3", "web", "P9", 50.5),
    ("10:30:00", "10:30:05", "e7", "search", None, "S4", "web", None, None),
    ("10:31:00", "10:31:05", None, "product_view", "U1", "S5", "web", "P1", None),
    ("10:32:00", "10:32:05", "e8", "Purchase", "U1", "S5", "web", "P1", 9.99),
    ("junk", "10:33:05", "e9", "product_view", "U1", "S5", "web", "P1", None),
]


@pytest.fixture(scope="module")
def dimensions(spark) -> Dimensions:
    users = [
        {"user_id": "U1", "signup_channel": "organic", "is_active": True},
        {"user_id": "U2", "signup_channel": "ads", "is_active": False},
    ]
    products = [
        {"product_id": "P1", "category": "toys"},
        {"product_id": "P2", "category": "tools"},
    ]
    return Dimensions(
        make_df(spark, users, schemas.USERS), make_df(spark, products, schemas.PRODUCTS)
    )


@pytest.fixture(scope="module")
def built(spark, dimensions, tmp_path_factory) -> Lake:
    payloads = [
        (
            arrival_time,
            json.dumps(
                {
                    "event_time": f"{DAY}T{event_time}Z",
                    **dict(zip(EVENT_FIELDS, values)),
                }
            ),
        )
        for event_time, arrival_time, *values in MESSAGES
    ]
    deliveries = [
        {
            "delivery_id": delivery_id,
            "delivered_at": utc_timestamp(arrival_time),
            "body": body,
        }
        for delivery_id, (arrival_time, body) in enumerate(
            [*payloads, ("10:34:05", "{oops")]
        )
    ]
    lake = Lake(spark, str(tmp_path_factory.mktemp("example")))
    drain_backlog(
        create_backlog_stream(make_df(spark, deliveries, schemas.DELIVERY)), lake
    )
    process_all_bronze(lake, dimensions)
    return lake


def test_every_message_is_loaded_quarantined_or_deduplicated(built):
    assert built.bronze.read().count() == 12
    assert column(built.silver.read(), "event_id") == [
        f"e{number}" for number in range(1, 8)
    ]
    expected_quarantine = [
        (8, "missing_id"),
        (9, "unknown_type"),
        (10, "bad_time"),
        (11, "malformed"),
    ]
    assert rows(built.quarantine.read(), "delivery_id", "reason") == expected_quarantine


def test_hourly_runs_with_zero_allowed_lateness_drop_only_the_late_event(built, lake):
    for hour in (9, 10, 11):
        build_silver(
            built.bronze.read,
            lake.silver,
            Period.hour(DAY, hour),
            lateness=timedelta(0),
        )
    assert column(lake.silver.read(), "event_id") == [
        "e1",
        "e2",
        "e3",
        "e4",
        "e5",
        "e7",
    ]
    assert rows(
        find_late_events(built.bronze.read()),
        "event_id",
        "hours_late",
        "latency_seconds",
    ) == [("e6", 1, 5)]


def test_user_join_matches_inactive_users_and_preserves_unmatched_events(built):
    channels = set(
        rows(built.gold.facts_events.read(), "user_id", "user_signup_channel")
    )
    assert channels == {("U1", "organic"), ("U2", "ads"), ("U9", None), (None, None)}


def test_purchases_with_unmatched_product_are_grouped_under_null_category(built):
    report = run_report(built.gold, "revenue_by_category_brand", DAY)
    assert rows(report) == [(None, None, 2, Decimal("150.50"), 75.25, 2)]


def test_sessions_are_not_split_by_hour_or_device(built):
    sessions = built.gold.facts_user_sessions.read()
    assert rows(
        sessions,
        "session_id",
        "event_hour",
        "device_type",
        "session_duration_minutes",
        "conversion_rate",
    ) == [
        ("S1", 9, "web", 3, 1),
        ("S2", 10, "ios", 2, 0),
        ("S3", 10, "web", 0, None),
        ("S4", 10, "web", 0, None),
    ]
    quality_report = run_report(built.gold, "session_quality", DAY)
    assert rows(quality_report, "avg_session_duration_min", "median_duration_min") == [
        (1.25, 1.0)
    ]
    assert rows(
        check_constraints(sessions, "sessions", required=["user_id"]), "violations"
    ) == [(1,)]


def test_session_slices_overstate_cart_abandonment_rate(built, dimensions):
    slices = session_slices(to_gold_events(built.silver.read()), dimensions.users)
    assert slices.count() == 6
    assert column(cart_abandonment(slices, DAY), "cart_abandonment_rate") == [50.0]
    assert column(
        run_report(built.gold, "cart_abandonment", DAY), "cart_abandonment_rate"
    ) == [33.33]
