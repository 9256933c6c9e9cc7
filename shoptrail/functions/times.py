"""Date and time expressions. All use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    pmod,
    regexp_extract,
    regexp_replace,
    transform,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO-8601 extended format. Capture groups: date, hours and minutes, seconds, time zone.
_ISO_8601_PATTERN = r"^\s*(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*\z"
_PLAIN_UTC_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_TIMESTAMP_PART_DEFAULTS = ("", "00:00", ":00", "Z")


def parse_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp, returning null for other formats and invalid dates or times.

    The zone defaults to UTC and the time to midnight. Surrounding whitespace and a space instead of ``T`` are accepted.
    A plain cast is too lenient: it parses ``10:00`` as a time on the current date and ``2025`` as January 1.
    """
    date, hour_minute, seconds, zone = (
        regexp_replace(regexp_extract(text, _ISO_8601_PATTERN, group), "^$", default)
        for group, default in enumerate(_TIMESTAMP_PART_DEFAULTS, start=1)
    )
    with_defaults = concat(
        date, lit("T"), hour_minute, translate(seconds, ",", "."), zone
    )
    normalized = when(text.rlike(_PLAIN_UTC_PATTERN), text).when(
        text.rlike(_ISO_8601_PATTERN), with_defaults
    )
    return normalized.try_cast("timestamp")


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    seconds, remainder = divmod(width, timedelta(seconds=1))
    if seconds < 1 or remainder:
        raise ValueError(
            f"an interval must be a positive number of whole seconds, not {width}"
        )
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")


def utc_text(timestamp: Column | str) -> Column:
    """An instant as ``2025-04-12 09:58:00`` in UTC, followed by its fraction of a second if it has one."""
    since_epoch = make_dt_interval(secs=lit(0.000001)) * unix_micros(timestamp)
    return (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, flooring both to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def clock_hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed from ``start`` to ``end``, e.g. 1 from 10:59:58 to 11:00:03."""
    return time_bucket(end, HOUR) - time_bucket(start, HOUR)


def batch_timestamp() -> Column:
    """Return the timestamp of the current micro-batch.

    A plain ``current_timestamp`` is inlined into generated code, forcing recompilation and JIT warm-up for every
    micro-batch. Wrapping it in a higher-order function prevents the inlining.
    """
    return transform(array(current_timestamp()), lambda timestamp: timestamp)[0]
