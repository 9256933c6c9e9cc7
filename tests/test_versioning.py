"""Tests for user and product version histories and point-in-time enrichment of events."""

from datetime import timedelta

import pytest

from shoptrail import schemas
from shoptrail.operators.dimensions import Dimensions
from shoptrail.operators.versioning import enrich_as_of
from shoptrail.plans import versioning
from shoptrail.plans.versioning import (
    merge_into_histories,
    read_histories,
    initialize_histories,
)
from tests.helpers import utc_timestamp, column, crash_after, make_df, rows

EVENT_SCHEMA = {
    "number": "int",
    "user_id": "string",
    "product_id": "string",
    "event_timestamp": "timestamp",
}


def make_user(user_id, updated_at, city):
    defaults = {
        "country": "c",
        "signup_channel": "ads",
        "device_preference": "web",
        "is_active": True,
    }
    return {
        "user_id": user_id,
        "created_at": utc_timestamp("00:00"),
        "updated_at": updated_at,
        "city": city,
        **defaults,
    }


def make_user_batch(spark, *users):
    records = ({"load_seq": load_seq, **row} for load_seq, row in enumerate(users))
    return make_df(spark, records, {"load_seq": "bigint", **schemas.USERS})


def enrich_events_at(spark, store, user_timestamps):
    events = (
        {"number": n, "user_id": user_id, "event_timestamp": ts}
        for n, (user_id, ts) in enumerate(user_timestamps)
    )
    return enrich_as_of(make_df(spark, events, EVENT_SCHEMA), read_histories(store))


@pytest.fixture
def store(spark, lake):
    users = make_df(
        spark, [make_user("a", utc_timestamp("10:00"), "stored")], schemas.USERS
    )
    initialize_histories(
        lake.dimension_history, Dimensions(users, make_df(spark, [], schemas.PRODUCTS))
    )
    return lake.dimension_history


def test_as_of_join_matches_correct_versions_after_repeated_merge(spark, store):
    updates = [
        ("10:00", "ignored"),
        ("12:00", "newer"),
        ("12:00", "ignored"),
        ("08:00", "older"),
        ("11:00", None),
    ]
    incoming = make_user_batch(
        spark,
        *(make_user("a", utc_timestamp(time), city) for time, city in updates),
        make_user("b", utc_timestamp("12:00"), "only")
    )
    for _ in range(2):
        merge_into_histories(store, users=incoming)
    times = ("07:00", "09:59:59.999999", "10:00", "11:30", "12:00", "23:00")
    user_timestamps = [
        *(("a", utc_timestamp(time)) for time in times),
        *((user_id, utc_timestamp("10:00")) for user_id in ("b", "unknown", None)),
    ]
    assert rows(
        enrich_events_at(spark, store, user_timestamps),
        "number",
        "user_version",
        "user_city",
    ) == [
        (0, 1, "older"),
        (1, 1, "older"),
        (2, 2, "stored"),
        (3, 2, "stored"),
        (4, 3, "newer"),
        (5, 3, "newer"),
        (6, 1, "only"),
        (7, None, None),
        (8, None, None),
    ]


def test_many_versions_of_one_key_have_contiguous_validity_intervals(spark, store):
    timestamps = [
        utc_timestamp("10:00") + timedelta(minutes=4 * step) for step in range(500)
    ]
    merge_into_histories(
        store,
        users=make_user_batch(
            spark, *(make_user("a", ts, "city") for ts in reversed(timestamps))
        ),
    )
    bounds = [None, *(ts.replace(tzinfo=None) for ts in timestamps[1:]), None]
    intervals = rows(read_histories(store).users, "version", "valid_from", "valid_to")
    assert intervals == list(zip(range(1, 501), bounds, bounds[1:]))
    events = enrich_events_at(
        spark, store, [("a", ts + timedelta(minutes=3)) for ts in timestamps]
    )
    assert rows(events, "number", "user_version") == [
        (number, number + 1) for number in range(500)
    ]


def test_failed_merge_leaves_history_unchanged(spark, store):
    with crash_after(versioning, "run_together"):
        merge_into_histories(
            store,
            users=make_user_batch(
                spark, make_user("a", utc_timestamp("11:00"), "lost")
            ),
        )
    assert column(read_histories(store).users, "city") == ["stored"]
