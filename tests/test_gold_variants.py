"""Tests for gold job variants: sessions split by hour and device, and a build chained after a dimension load."""

from shoptrail.periods import Period
from shoptrail.plans import dimensions
from shoptrail.plans.gold import load_and_build_gold, publish_gold
from shoptrail.sources.lake import Lake
from tests.helpers import crash_after, list_data_files, make_event, make_events_df, rows

DAY = Period.days("2025-03-28")


def test_hourly_session_partition_is_overwritten_independently(
    spark, tmp_path, awkward
):
    gold = Lake(spark, str(tmp_path), session_grain="hour").gold
    sessions = gold.facts_user_sessions
    device_by_time = {"08:58": "web", "08:59": "web", "09:00": "web", "09:01": "ios"}
    events = (
        make_event(time, "purchase", time, session_id="s", device_type=device)
        for time, device in device_by_time.items()
    )
    publish_gold(make_events_df(spark, *events), gold, awkward.dimensions(), DAY)
    slices = rows(sessions.read(), "event_hour", "device_type", "event_count")
    assert slices == [(8, "web", 2), (9, "ios", 1), (9, "web", 1)]

    previous_hour_files = list_data_files(
        sessions, "event_date=2025-03-28/event_hour=8"
    )
    publish_gold(
        make_events_df(spark), gold, awkward.dimensions(), Period.hour("2025-03-28", 9)
    )
    assert [set(rows(table.read(), "event_hour")) for table in gold] == [{(8,)}] * 3
    assert previous_hour_files <= list_data_files(sessions)


def test_gold_build_waits_for_dimension_load_and_both_are_idempotent(lake, awkward):
    def run_pipeline() -> list[list[tuple]]:
        load_and_build_gold(
            awkward.silver,
            lake,
            awkward.incoming_users(),
            awkward.incoming_products(),
            DAY,
        )
        return [rows(table.read()) for table in lake.gold]

    dimensions.create_dimensions(lake.dimensions, awkward.dimensions())
    with crash_after(dimensions, "run_together"):
        run_pipeline()
    assert not lake.gold.facts_events.dates()
    gold_rows = run_pipeline()
    assert all(gold_rows) and run_pipeline() == gold_rows
