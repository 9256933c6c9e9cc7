"""Check that jobs shuffle no more rows than necessary. All events are synthetic."""

from unittest.mock import patch

import pytest

from shoptrail.models import recommendations
from shoptrail.operators import deduplication
from shoptrail.operators.facts import get_distinct_events
from shoptrail.operators.sessions import build_session_facts
from shoptrail.sources.table import Table
from tests.helpers import column, list_data_files, rows, count_shuffled_rows


def test_append_scanned_shuffles_only_to_avoid_small_files(spark, tmp_path):
    def make_dated_df(day_expr: str):
        return spark.range(4000, numPartitions=20).selectExpr(
            "id", f"date_from_unix_date(int({day_expr})) AS day"
        )

    clustered, interleaved = (
        Table(spark, str(tmp_path / name), {"id": "bigint", "day": "date"}, "day")
        for name in "ab"
    )
    assert (
        count_shuffled_rows(
            spark, lambda: clustered.append_scanned(make_dated_df("id div 1000"))
        )
        < 100
    )
    interleaved.append_scanned(make_dated_df("id % 4"))
    assert len(list_data_files(interleaved)) == 4
    assert (
        column(clustered.read(), "id")
        == column(interleaved.read(), "id")
        == list(range(4000))
    )


def test_session_facts_match_with_and_without_rescan(awkward):
    events_df = get_distinct_events(awkward.silver())
    assert rows(build_session_facts(events_df, rescan=True)) == rows(
        build_session_facts(events_df)
    )


def test_recommendation_scores_are_shuffled_as_arrays_and_match_for_heavy_users(spark):
    """1,000 users who each interacted with about ten products generate roughly 500,000 score contributions."""
    product_expr = "string(pmod(xxhash64(id), 400)) AS product_id"
    events_df = spark.range(10_000).selectExpr(
        "string(id % 1000) AS user_id",
        "timestamp_seconds(id) AS event_timestamp",
        "string(id) AS event_id",
        product_expr,
    )
    products_df = spark.range(400).selectExpr(
        "string(id) AS product_id", "id % 20 > 0 AS is_active"
    )
    results = []

    def collect_recommendations():
        results.append(rows(recommendations.recommend_products(events_df, products_df)))

    assert count_shuffled_rows(spark, collect_recommendations) < 200_000
    with patch.object(recommendations, "_BUSY_USER_PRODUCTS", 9):
        collect_recommendations()
    assert len(results[0]) == 10_000 and results[0] == results[1]


@pytest.mark.parametrize(("filter_words", "most_shuffled"), [(1 << 18, 300), (1, 5000)])
def test_prescan_shuffles_only_candidate_duplicates(spark, filter_words, most_shuffled):
    silver_df = spark.range(5000).selectExpr(
        "nullif(string(id % 4900), '7') AS event_id", "-id AS ingest_time_ts"
    )
    with patch.object(deduplication, "_FILTER_WORDS", filter_words):
        deduplicated_df = deduplication.deduplicate_silver(silver_df, prescan=True)
    assert count_shuffled_rows(spark, deduplicated_df.collect) <= most_shuffled
    assert rows(deduplicated_df) == rows(deduplication.deduplicate_silver(silver_df))
