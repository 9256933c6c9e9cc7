"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from shoptrail.behavior import queries as behavior
from shoptrail.behavior.searches import frequent_search_terms
from shoptrail.functions.sql import SEARCH_TERM, seconds_between
from shoptrail.operators import queries as operators
from shoptrail.operators.sql import EVENTS_CTE, SILVER_CTE
from shoptrail.quality import queries as quality
from tests.helpers import connect_duckdb, rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pair_estimates_with_exact(
    estimates_df, sql: str, data_dir: str, key_length: int
) -> list[tuple[tuple, tuple]]:
    """Return the (estimated, exact) values for each key, asserting that both results have the same keys."""
    connection = connect_duckdb(data_dir)
    exact_by_key = {
        row[:key_length]: row[key_length:] for row in connection.sql(sql).fetchall()
    }
    estimated_rows = rows(estimates_df)
    assert len(estimated_rows) == len(exact_by_key) and {
        row[:key_length] for row in estimated_rows
    } == set(exact_by_key)
    return [
        (row[key_length:], exact_by_key[row[:key_length]]) for row in estimated_rows
    ]


def assert_mostly_close(
    pairs: list[tuple[int, int]], rel_tol: float, abs_tol: int
) -> None:
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)
    assert (
        sum(
            abs(estimate - exact) > max(rel_tol * exact, abs_tol)
            for estimate, exact in pairs
        )
        <= len(pairs) / 100
    )


def test_distinct_products_per_slice(spark, data_dir):
    sql = f"""WITH {EVENTS_CTE}
        SELECT event_date, event_hour, session_id, user_id, device_type, count(*), count(DISTINCT product_id)
        FROM events GROUP BY ALL"""
    slices = pair_estimates_with_exact(
        operators.approx_unique_products(spark, data_dir), sql, data_dir, 5
    )
    assert all(estimated[0] == exact[0] for estimated, exact in slices)
    assert_mostly_close(
        [(estimated[1], exact[1]) for estimated, exact in slices], 0.15, 1
    )


def test_audience_rollup_from_daily_sketches(spark, data_dir):
    sql = f"""WITH {SILVER_CTE}
        SELECT grain, date_trunc(grain, event_date)::DATE, signup_channel,
               count(DISTINCT user_id), count(DISTINCT session_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM silver) LEFT JOIN app_users USING (user_id)
        GROUP BY ALL"""
    periods = pair_estimates_with_exact(
        behavior.approx_audience_rollup(spark, data_dir), sql, data_dir, 3
    )
    assert_mostly_close(
        [pair for estimated, exact in periods for pair in zip(estimated, exact)],
        0.06,
        2,
    )


def test_latency_percentiles(spark, data_dir):
    sql = f"""WITH {EVENTS_CTE}
        SELECT ingest_time_ts::DATE, ingest_source, list_sort(list({seconds_between("event_time_ts", "ingest_time_ts")}))
        FROM events GROUP BY ALL"""
    for estimated, (latencies,) in pair_estimates_with_exact(
        quality.approx_latency_percentiles(spark, data_dir), sql, data_dir, 2
    ):
        count, min_latency, *percentiles, max_latency = estimated
        assert (count, min_latency, max_latency) == (
            len(latencies),
            latencies[0],
            latencies[-1],
        )
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            ranks = range(
                bisect_left(latencies, value) + 1, bisect_right(latencies, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= count / 1000 + 1 for rank in ranks
            )


def assert_frequent_terms(estimates: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {term for term, count in exact_counts.items() if count >= total * 0.002} <= {
        term for term, _, _ in estimates
    }
    for term, estimate, reported_total in estimates:
        assert (
            reported_total == total
            and exact_counts[term] >= total / 1000
            and abs(estimate - exact_counts[term]) <= total / 1000
        )


def test_frequent_search_terms(spark, data_dir):
    sql = f"""SELECT {SEARCH_TERM} AS term, count(*) FROM silver_events
        WHERE event_type = 'search' AND term IS NOT NULL GROUP BY ALL"""
    connection = connect_duckdb(data_dir)
    exact_counts = dict(connection.sql(sql).fetchall())
    assert_frequent_terms(
        rows(behavior.approx_frequent_search_terms(spark, data_dir)), exact_counts
    )


def test_frequent_search_terms_when_long_tail_exceeds_sketch_capacity(spark):
    term = "CASE WHEN id % 500 = 0 THEN 'barely' WHEN id % 7 = 0 THEN 'often' ELSE string(id) END AS search_term"
    searches = spark.range(200_000).selectExpr("'search' AS event_type", term)
    estimates = rows(frequent_search_terms(searches))
    assert [term for term, _, _ in estimates] == ["barely", "often"]
    assert_frequent_terms(
        estimates, dict(searches.groupBy("search_term").count().collect())
    )
