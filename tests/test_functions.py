"""Tests for timestamp, money and period helpers."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from shoptrail.functions.numbers import mean_of_ratios, money_per, percentage
from shoptrail.functions.times import (
    clock_hours_between,
    parse_timestamp,
    seconds_between,
    utc_date,
    utc_hour,
)
from shoptrail.periods import Period, parse_date, parse_hour
from shoptrail.reports.windows import filter_trailing_days
from tests.helpers import utc_timestamp, column, make_df, rows


def test_iso_timestamps_are_parsed_as_utc(spark):
    expected = {
        "2025-04-12T09:58:00Z": datetime(2025, 4, 12, 9, 58),
        "2025-04-12T09:58:00": datetime(2025, 4, 12, 9, 58),
        " 2025-04-12 09:58:00\n": datetime(2025, 4, 12, 9, 58),
        "2025-04-12T09:58+05:00": datetime(2025, 4, 12, 4, 58),
        "2025-04-12T23:58:00-0330": datetime(2025, 4, 13, 3, 28),
        "2025-04-12T09:58:00,25Z": datetime(2025, 4, 12, 9, 58, 0, 250_000),
        "2025-04-12T09:58:00.123456789Z": datetime(2025, 4, 12, 9, 58, 0, 123_456),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        "",
        "now",
        "2025",
        "10:00:00",
        "2025-4-1",
        "2025-02-29",
        "2025-04-12T24:00:00Z",
        "1744451880000",
    ]
    invalid_inputs += ["2025-04-12T09:58:00 Europe/Paris", "2025-04-12T", None]
    expected |= dict.fromkeys(invalid_inputs)
    df = make_df(spark, ({"text": text} for text in expected), {"text": "string"})
    assert dict(df.select("text", parse_timestamp(col("text"))).collect()) == expected


def test_date_and_hour_use_utc_before_and_after_epoch(spark):
    df = make_df(
        spark,
        [
            {"t": utc_timestamp("1969-12-31 23:59:59.5")},
            {"t": utc_timestamp("2025-03-28 23:30")},
        ],
        {"t": "timestamp"},
    )
    assert rows(df.select(utc_date("t"), utc_hour("t"))) == [
        (date(1969, 12, 31), 23),
        (date(2025, 3, 28), 23),
    ]


def test_time_differences_count_boundaries_crossed_not_elapsed_time(spark):
    df = make_df(
        spark,
        [{"a": utc_timestamp("10:59:58.9"), "b": utc_timestamp("11:00:03.1")}],
        {"a": "timestamp", "b": "timestamp"},
    )
    result_df = df.select(
        seconds_between("a", "b"),
        clock_hours_between("a", "b"),
        clock_hours_between("b", "a"),
    )
    assert rows(result_df) == [(5, 1, -1)]


def test_rounds_half_away_from_zero_and_returns_null_on_division_by_zero(spark):
    result_df = spark.range(1).select(
        percentage(lit(201), lit(20_000)),
        percentage(lit(1), lit(0)),
        money_per(lit(Decimal("2.01")), lit(2)),
        money_per(lit(Decimal("-2.01")), lit(2)),
    )
    assert rows(result_df) == [(1.01, None, Decimal("1.01"), Decimal("-1.01"))]


def test_mean_of_ratios_rounds_half_cent_up_despite_repeating_decimals(spark):
    buyers = [{"spent": Decimal("0.01"), "orders": orders} for orders in (3, 3, 3, 1)]
    history = make_df(spark, buyers, {"spent": "decimal(10,2)", "orders": "bigint"})
    assert rows(history.agg(mean_of_ratios(col("spent"), col("orders")))) == [
        (Decimal("0.01"),)
    ]


def test_trailing_days_includes_start_date_and_has_no_upper_bound(spark):
    days = [date(2025, 3, 10), date(2025, 3, 11), date(2030, 1, 1)]
    facts = make_df(
        spark, ({"event_date": day} for day in days), {"event_date": "date"}
    )
    assert (
        column(filter_trailing_days(facts, 30, date(2025, 4, 10)), "event_date")
        == days[1:]
    )


def test_padded_and_unpadded_hours_are_equivalent():
    assert (
        Period.hour("2025-04-12", "09")
        == Period.hour("2025-04-12", "9")
        == Period.hour(date(2025, 4, 12), 9)
    )


@pytest.mark.parametrize("hour", [24, -1, "9.0", "009", "", True, None])
def test_invalid_hours_are_rejected(hour):
    with pytest.raises(ValueError):
        parse_hour(hour)


@pytest.mark.parametrize(
    "day", ["2025-02-30", "20250412", "2025-4-1", "", datetime(2025, 4, 12), None]
)
def test_invalid_dates_are_rejected(day):
    with pytest.raises(ValueError):
        parse_date(day)


def test_reversed_periods_negative_margins_and_naive_datetimes_are_rejected():
    with pytest.raises(ValueError):
        Period.days("2025-04-12", "2025-04-11")
    with pytest.raises(ValueError):
        Period.days("2025-04-12").widened(timedelta(hours=-1))
    with pytest.raises(ValueError):
        Period.since(datetime(2025, 4, 12))
