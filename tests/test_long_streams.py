"""Tests for micro-batch count and size when streaming large inputs."""

from unittest.mock import patch

import pytest

from shoptrail.operators import sql as operators_sql
from shoptrail.operators.deduplication import deduplicate_bronze
from shoptrail.sources.storage import new_scratch_path
from shoptrail.streaming import queries, replay, sql
from tests.helpers import assert_matches_sql


def test_batch_size_is_capped_by_per_core_row_limit(spark):
    num_cores = spark.sparkContext.defaultParallelism
    batch_sizes = []

    def start_query(stream_df, interval):
        writer = stream_df.writeStream.option(
            "checkpointLocation", new_scratch_path(spark, "replay")
        )
        return writer.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        ).start()

    replay.replay_history(
        spark.range(100 * num_cores),
        "id",
        start_query,
        batch_rows=num_cores,
        core_rows=10,
    )
    assert (
        sum(batch_sizes) == 100 * num_cores
        and num_cores < max(batch_sizes) <= 10 * num_cores
    )


REFERENCE_SQL = {
    "stream_abandoned_carts": sql.ABANDONED_CARTS,
    "stream_clean_to_silver": operators_sql.CLEAN_EVENTS,
    "stream_hourly_activity": sql.HOURLY_ACTIVITY,
    "stream_deduplicate": sql.FIRST_DELIVERIES,
    "stream_purchase_facts": sql.QUEUE_PURCHASE_FACTS,
    "stream_session_facts": sql.LIVE_SESSIONS,
    "stream_trending_products": sql.TRENDING_PRODUCTS,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_long_history_replays_in_few_micro_batches(spark, awkward_dir, name):
    original_replay = replay.replay_in_order

    def replay_with_batch_count_check(df, arrival, start_query, batch_rows):
        assert df.count() < 7 * batch_rows
        original_replay(df, arrival, start_query, batch_rows)

    with patch.object(
        replay, "replay_in_order", side_effect=replay_with_batch_count_check
    ) as mock_replay:
        result_df = getattr(queries, name)(spark, awkward_dir, batch_rows=1)
    mock_replay.assert_called_once()
    if name == "stream_deduplicate":
        # A duplicate can be emitted once the deduplication window has expired.
        result_df = deduplicate_bronze(result_df)
    assert_matches_sql(result_df, REFERENCE_SQL[name], awkward_dir)
