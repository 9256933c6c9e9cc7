"""DuckDB SQL equivalents of the shared column expressions.

Each package has a ``sql`` module with reference implementations in plain DuckDB SQL over the tables
of an extract. These queries are not run by jobs; tests use them to verify the Spark results.
"""

from shoptrail.schemas import EVENT_TYPES

IS_KNOWN_TYPE = f"coalesce(event_type IN {EVENT_TYPES}, false)"
REVENUE = "coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(22,2)"
SEARCH_TERM = (
    r"nullif(trim(regexp_replace(lower(search_term), '[ \t\n\r]+', ' ', 'g'), ' '), '')"
)


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_timestamp(text: str) -> str:
    """Build SQL that parses ISO-8601 text to a timezone-naive UTC timestamp, or null if invalid."""
    trimmed = rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"
    normalized = f"replace({trimmed}, ',', '.')"
    with_seconds = rf"regexp_replace({normalized}, '^(.{{16}})([Z+-])', '\1:00\2')"
    date_re = r"\d{4}-\d\d-\d\d"
    time_re = r"[T ]([01]\d|2[0-3]):\d\d(:[0-5]\d([.,]\d+)?)?"
    zone_re = r"(Z|[+-]\d\d(:?\d\d)?)"
    return f"""CASE
        WHEN regexp_full_match({trimmed}, '{date_re}({time_re})?') THEN TRY_CAST({normalized} AS TIMESTAMP)
        WHEN regexp_full_match({trimmed}, '{date_re}{time_re}{zone_re}') THEN {to_utc(f"TRY_CAST({with_seconds} AS TIMESTAMPTZ)")}
    END"""


def seconds_between(start: str, end: str) -> str:
    """Build SQL for ``end`` minus ``start`` in seconds, flooring both to whole seconds first."""
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def round_to_cents(value: str, precision: int = 12) -> str:
    """Build SQL that rounds a double half up to cents, returning null on overflow."""
    return f"TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL({precision},2))"


def count_events(event_type: str) -> str:
    """Build SQL that counts events of the given type."""
    return f"count(*) FILTER (event_type = '{event_type}')"


def rounded_ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Build SQL that divides a count or amount by a count, rounding half up with integer arithmetic."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"(nullif({denominator}, 0)::HUGEINT * 100)"
    scaled_ratio = f"sign({dividend}) * ((2 * abs({dividend}) * {10**places} + {divisor}) // (2 * {divisor}))"
    return f"(({scaled_ratio})::DECIMAL(30,0) * {10**-places:.{places}f})"


def money_per(amount: str, count: str) -> str:
    """Build SQL that divides an amount by a count, rounding to cents."""
    return f"{rounded_ratio(amount, count)}::DECIMAL(22,2)"


def percentage(part: str, total: str) -> str:
    """Build SQL for ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return f"{rounded_ratio(f'100 * ({part})', total)}::DOUBLE"
