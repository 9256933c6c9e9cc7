"""Tests for the streaming jobs: batch size limits, restarts, output timing and state eviction."""

import json
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import schemas
from shoptrail.operators import sql as operators_sql
from shoptrail.operators.cleaning import add_event_time_partitions, get_rejected_events
from shoptrail.operators.deduplication import deduplicate_bronze
from shoptrail.operators.joins import lookup
from shoptrail.operators.messages import events_to_bronze
from shoptrail.sources.queue import FileQueue
from shoptrail.sources.storage import new_scratch_path
from shoptrail.sources.table import Table
from shoptrail.streaming import (
    aggregates,
    carts,
    deduplication,
    ingest,
    layers,
    queries,
    sql,
)
from shoptrail.streaming.replay import DEFAULT_REPLAY_ROWS, replay_in_order
from tests.helpers import (
    SHUFFLE_JOIN_CONF,
    assert_matches_sql,
    assert_same_rows,
    column,
    crash_after,
    list_data_files,
    make_deliveries_df,
    make_event,
    rows,
    settings,
    make_silver_df,
)


@pytest.fixture
def queue(spark, tmp_path) -> FileQueue:
    return FileQueue(spark, str(tmp_path / "queue"), segment_rows=2)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that runs a job on a new batch of silver records and returns each state store's row count."""
    source = FileQueue(
        spark, str(tmp_path / "silver"), schema=schemas.TIMESTAMPED_EVENT
    )

    def run_batch(start_query, *records) -> list[int]:
        source.publish(make_silver_df(spark, *records))
        query = start_query(source.stream(batch_size=None))
        query.awaitTermination()
        return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]

    return run_batch


def replay_with_crashes(df, arrival_col: str, start_query, write_method: str) -> None:
    """Replay a DataFrame in two batches, failing each once after its write but before its commit."""
    spark = df.sparkSession
    arrival_micros = unix_micros(arrival_col)
    source = FileQueue(
        spark, new_scratch_path(spark, "queue"), 100_000, dict(df.dtypes)
    )
    (midpoint,) = df.agg((F.min(arrival_micros) + F.max(arrival_micros)) / 2).first()
    for batch_filter in (arrival_micros <= midpoint, arrival_micros > midpoint):
        source.publish(df.filter(batch_filter))
        with crash_after(Table, write_method):
            start_query(source.stream(batch_size=None)).awaitTermination()
        start_query(source.stream(batch_size=None)).awaitTermination()


@contextmanager
def started_queries() -> Iterator[list]:
    """Capture the streaming queries started inside the context."""
    original_start = DataStreamWriter.start
    started = []

    def start_and_record(writer):
        started.append(original_start(writer))
        return started[-1]

    with patch.object(DataStreamWriter, "start", start_and_record):
        yield started


class TestIngest:
    def test_batches_respect_size_limit(self, spark, queue, lake):
        queue.publish(make_deliveries_df(spark, *["{}"] * 11).coalesce(1))
        query = ingest.stream_to_bronze(queue.stream(batch_size=5), lake, interval=None)
        query.awaitTermination()
        assert sorted(progress.numInputRows for progress in query.recentProgress) == [
            3,
            4,
            4,
        ]
        with pytest.raises(ValueError):
            queue.stream(batch_size=1)

    def test_large_backlog_respects_default_batch_size(self, spark, tmp_path):
        deliveries_df = make_deliveries_df(spark, "{}").withColumn(
            "delivery_id", expr("explode(sequence(1L, 26000L))")
        )
        deliveries_df.write.parquet(str(tmp_path / "queue_messages.parquet"))
        with started_queries() as started:
            assert (
                queries.ingest_queue_to_bronze(spark, str(tmp_path)).count() == 26_000
            )
        assert (
            max(progress.numInputRows for progress in started[0].recentProgress)
            <= 5_000
        )

    def test_segment_with_old_modification_time_is_ingested(self, spark, queue, lake):
        queue.publish(make_deliveries_df(spark, "{}"))
        ingest.drain_backlog(queue.stream(), lake)
        ingested_files = set(Path(queue.path).glob("*.parquet"))
        queue.publish(make_deliveries_df(spark, "{}", first_id=1))
        for new_file in set(Path(queue.path).glob("*.parquet")) - ingested_files:
            os.utime(
                new_file,
                (0, new_file.stat().st_mtime - timedelta(days=8).total_seconds()),
            )
        queue.publish(make_deliveries_df(spark, "{}", first_id=2))
        ingest.drain_backlog(queue.stream(), lake)
        assert column(lake.bronze.read(), "delivery_id") == [0, 1, 2]

    def test_oversized_segment_is_rejected_until_limit_is_raised(
        self, spark, queue, lake
    ):
        large_segment_queue = replace(queue, segment_rows=3)
        large_segment_queue.publish(
            make_deliveries_df(spark, "{}", "{}", "{}").coalesce(1)
        )
        with pytest.raises(Exception, match="more than the 2 rows"):
            ingest.drain_backlog(queue.stream(batch_size=2), lake)
        assert lake.bronze.read().isEmpty()
        ingest.drain_backlog(large_segment_queue.stream(batch_size=3), lake)
        assert column(lake.bronze.read(), "delivery_id") == [0, 1, 2]

    def test_json_lines_are_ingested_exactly_once_despite_crash(self, queue, lake):
        Path(queue.path).mkdir()
        Path(queue.path, "one.json").write_bytes(
            b'{"event_id":"a"}\r\n{"event_id":"a"}\n\n'
        )
        Path(queue.path, "two.json").write_bytes(b"made-up junk")
        with crash_after(Table, "append"):
            ingest.ingest_lines(queue.path, lake, batch_size=2)
        ingest.ingest_lines(queue.path, lake, batch_size=2)
        assert rows(lake.bronze.read(), "event_id", "malformed") == [
            (None, True),
            ("a", False),
            ("a", False),
        ]
        assert len(set(column(lake.bronze.read(), "delivery_id"))) == 3

    def test_written_but_uncommitted_batch_is_not_duplicated(self, spark, queue, lake):
        queue.publish(make_deliveries_df(spark, *["{}"] * 6).coalesce(1))
        with crash_after(Table, "append", lambda table, _: table.read().count() == 4):
            ingest.drain_backlog(queue.stream(batch_size=2), lake)
        for _ in range(2):
            ingest.drain_backlog(queue.stream(batch_size=2), lake)
            assert column(lake.bronze.read(), "delivery_id") == list(range(6))

    def test_retried_batch_keeps_ingest_time_when_source_has_no_timestamp(
        self, spark, queue, lake
    ):
        queue.publish(make_deliveries_df(spark, "{}", "{}"))
        stream_without_timestamp = queue.stream().drop("delivered_at")
        with crash_after(Table, "append"):
            ingest.drain_backlog(stream_without_timestamp, lake)
        rows_before_retry = rows(lake.bronze.read())
        ingest.drain_backlog(stream_without_timestamp, lake)
        assert rows(lake.bronze.read()) == rows_before_retry
        assert lake.bronze.read().select("ingest_time").dropna().distinct().count() == 1

    def test_succeeds_on_empty_queue(self, queue, lake):
        ingest.drain_backlog(queue.stream(), lake)
        assert lake.bronze.read().isEmpty()


class TestRestarts:
    def test_deduplication(self, lake, awkward, awkward_dir):
        start_query = partial(deduplication.stream_deduplicate, lake=lake)
        replay_with_crashes(awkward.bronze(), "ingest_time", start_query, "append")
        stored_df = deduplication.deduplicated_table(lake).read().drop("ingest_date")
        assert_matches_sql(stored_df, sql.FIRST_DELIVERIES, awkward_dir)

    def test_silver_and_quarantine(self, lake, awkward, awkward_dir):
        bronze_df = events_to_bronze(awkward.bronze())
        replay_with_crashes(
            bronze_df,
            "ingest_time",
            lambda s: layers.stream_to_silver(s, lake),
            "append",
        )
        assert_matches_sql(lake.silver.read(), operators_sql.CLEAN_EVENTS, awkward_dir)
        assert_same_rows(
            lake.quarantine.read().collect(), get_rejected_events(bronze_df).collect()
        )

    def test_purchase_facts(self, lake, awkward, awkward_dir):
        def start_query(stream):
            return layers.stream_purchase_facts(stream, lake, awkward.dimensions)

        replay_with_crashes(
            awkward.deliveries(), "delivered_at", start_query, "append_absent"
        )
        assert_matches_sql(
            layers.purchases_table(lake).read(), sql.QUEUE_PURCHASE_FACTS, awkward_dir
        )

    def test_sessions(self, lake, awkward, awkward_dir):
        start_query = partial(aggregates.stream_session_facts, lake=lake)
        replay_with_crashes(awkward.silver(), "ingest_time_ts", start_query, "append")
        assert_matches_sql(
            aggregates.sessions_table(lake).read(), sql.LIVE_SESSIONS, awkward_dir
        )

    def test_trending_products(self, lake, awkward, awkward_dir):
        start_query = partial(
            aggregates.stream_trending_products, lake=lake, products=awkward.products()
        )
        replay_with_crashes(awkward.silver(), "ingest_time_ts", start_query, "append")
        trending_df = aggregates.trending_table(lake).read().drop("event_date")
        assert_matches_sql(trending_df, sql.TRENDING_PRODUCTS, awkward_dir)

    def test_cart_alerts(self, lake, awkward, awkward_dir):
        detector = carts.AbandonedCartDetector(lake)
        replay_with_crashes(
            awkward.silver(), "ingest_time_ts", detector.start, "append_absent"
        )
        detector.close()
        detector.close()
        assert_matches_sql(
            detector.alerts.read().select(*carts.ALERTS_SCHEMA),
            sql.ABANDONED_CARTS,
            awkward_dir,
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.stream_clean_to_silver, operators_sql.CLEAN_EVENTS),
        (queries.stream_trending_products, sql.TRENDING_PRODUCTS),
    ],
    ids=["silver", "trending"],
)
def test_batch_is_recomputed_identically_after_cached_blocks_are_lost(
    spark, awkward_dir, query, statement
):
    """Losing an executor also loses its cached blocks, so Spark reruns the stateful operator."""
    dataframe_cls = type(spark.range(1))
    original_count = dataframe_cls.count
    evicted_rdd_ids = []

    def count_and_evict_blocks(df):
        result = original_count(df)
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark.sparkContext._jsc.sc().env().blockManager().removeRdd(rdd_id)
            evicted_rdd_ids.append(rdd_id)
        return result

    with patch.object(dataframe_cls, "count", count_and_evict_blocks):
        assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)
    assert evicted_rdd_ids


class TestAcrossBatches:
    def test_deduplication_state_is_retained_for_horizon_then_evicted(self, lake, feed):
        def start_query(stream):
            return deduplication.stream_deduplicate(
                stream, lake, horizon=timedelta(hours=1)
            )

        feed(start_query, make_event("a", "search", "09:00"))
        feed(
            start_query,
            make_event("a", "search", "09:00", "10:00"),
            make_event("ancient", "search", "2001-01-01 00:00", "10:00"),
        )
        feed(start_query, make_event("b", "search", "15:00"))
        assert feed(start_query, make_event("c", "search", "15:01")) == [2]
        assert column(deduplication.deduplicated_table(lake).read(), "event_id") == [
            "a",
            "ancient",
            "b",
            "c",
        ]

    def test_duplicates_reappear_only_after_horizon(self, lake, awkward, awkward_dir):
        bronze_df = awkward.bronze()
        start_query = partial(deduplication.stream_deduplicate, lake=lake)
        replay_in_order(
            bronze_df, "ingest_time", start_query, batch_rows=bronze_df.count() // 8
        )
        stored_df = deduplication.deduplicated_table(lake).read().drop("ingest_date")
        assert_matches_sql(
            deduplicate_bronze(stored_df), sql.FIRST_DELIVERIES, awkward_dir
        )
        gaps = [
            b[1] - a[1]
            for a, b in pairwise(rows(stored_df, "event_id", "ingest_time"))
            if a[0] == b[0]
        ]
        assert gaps and min(gaps) > timedelta(hours=24)

    def test_replay_starts_one_query_limits_batch_size_and_evicts_state(
        self, spark, large_dir
    ):
        with started_queries() as started:
            assert_matches_sql(
                queries.stream_deduplicate(spark, large_dir),
                sql.FIRST_DELIVERIES,
                large_dir,
            )
        (query,) = started
        # Each batch scans the source twice: once for the rows and once for their IDs.
        assert (
            max(progress.numInputRows for progress in query.recentProgress)
            <= 2 * DEFAULT_REPLAY_ROWS
        )
        assert (
            sum(
                state.numRowsRemoved
                for progress in query.recentProgress
                for state in progress.stateOperators
            )
            > 0
        )

    def test_replay_partitions_batches_across_cores_and_preserves_order(self, spark):
        cores = spark.sparkContext.defaultParallelism
        batches = []

        def start_query(stream, interval):
            writer = stream.withColumn("task", spark_partition_id()).writeStream
            writer = writer.option(
                "checkpointLocation", new_scratch_path(spark, "replay")
            )
            return writer.foreachBatch(
                lambda batch_df, _: batches.append(batch_df.collect())
            ).start()

        # The first arrival time has more rows than a batch can hold.
        events_df = spark.range(100 * cores).selectExpr(
            "id", f"greatest(id, {25 * cores}) AS arrival"
        )
        replay_in_order(events_df, "arrival", start_query, batch_rows=10 * cores)
        assert sorted(row.id for batch in batches for row in batch) == list(
            range(100 * cores)
        )
        assert max(map(len, batches)) == 10 * cores
        assert all(
            len({row.task for row in batch}) >= len(batch) // 10 for batch in batches
        )
        assert all(
            max(row.arrival for row in a) <= min(row.arrival for row in b)
            for a, b in pairwise(batches)
        )

    def test_tiebreak_keeps_lowest_row_when_poll_spans_batches(self, lake, feed):
        start_query = partial(deduplication.stream_deduplicate, lake=lake)
        feed(
            start_query,
            make_event("a", "search", "09:00", device_type="web"),
            make_event("b", "search", "09:00"),
        )
        for device in ("ios", "android", "web"):
            feed(start_query, make_event("a", "search", "09:00", device_type=device))
        feed(start_query, make_event("a", "search", "09:00", "09:01"))
        stored_df = deduplication.deduplicated_table(lake).read()
        assert rows(stored_df, "event_id", "device_type") == [
            ("a", "android"),
            ("b", None),
        ]

    def test_tiebreak_winner_moves_event_to_new_partition_despite_crash(
        self, lake, feed
    ):
        def start_query(stream):
            return layers.stream_to_silver(events_to_bronze(stream), lake)

        feed(start_query, make_event("a", "search", "08:00", "09:00"))
        with crash_after(Table, "remove"):
            feed(start_query, make_event("a", "search", "07:00", "09:00"))
        feed(start_query, make_event("b", "search", "10:00"))
        assert rows(lake.silver.read(), "event_id", "event_hour") == [
            ("a", 7),
            ("b", 10),
        ]

    def test_identical_invalid_rows_in_two_batches_are_both_quarantined(
        self, lake, feed
    ):
        for _ in range(2):
            feed(
                lambda stream: layers.stream_to_silver(events_to_bronze(stream), lake),
                make_event(None, "search", "09:00"),
            )
        assert column(lake.quarantine.read(), "reason") == ["missing_id"] * 2

    def test_small_hourly_partition_gets_one_file_per_batch(self, lake, feed):
        events = (
            make_event(str(i), "search", f"{i % 3:02}:00", "09:00") for i in range(90)
        )
        feed(
            lambda stream: layers.stream_to_silver(events_to_bronze(stream), lake),
            *events,
        )
        assert list(
            Counter(path.parent for path in list_data_files(lake.silver)).values()
        ) == [1, 1, 1]

    @pytest.mark.parametrize("key", ["user_id", "product_id"])
    def test_hot_and_null_join_keys_are_split_across_tasks_in_stateful_query(
        self, spark, lake, awkward, key
    ):
        fields = """'event_id', sha2(string(id), 256), 'event_type', 'purchase', 'event_time', '2025-03-28',
            'user_id', if(id % 2 = 0, 'U_hot', string(id)), 'product_id', if(id % 2 = 0, NULL, string(id))"""
        body_expr = f"to_json(named_struct({fields})) AS body"
        deliveries_df = spark.range(8000).selectExpr(
            "id AS delivery_id", "timestamp_seconds(0) AS delivered_at", body_expr
        )
        partition_ids = set()

        def lookup_spy(facts, table, on):
            joined_df = lookup(facts, table, on)
            if on == key:
                joined_rows = joined_df.withColumn(
                    "task", spark_partition_id()
                ).collect()
                partition_ids.update(
                    row.task for row in joined_rows if row.user_id == "U_hot"
                )
            return joined_df

        start_query = partial(
            layers.stream_purchase_facts, lake=lake, read_dimensions=awkward.dimensions
        )
        with settings(spark, SHUFFLE_JOIN_CONF), patch(
            "shoptrail.operators.dimensions.lookup", lookup_spy
        ):
            replay_in_order(deliveries_df, "delivered_at", start_query)
        assert (
            len(partition_ids) > 2
            and layers.purchases_table(lake).read().count() == 8000
        )

    def test_silver_rows_written_by_batch_job_are_not_duplicated(
        self, spark, lake, feed
    ):
        def start_query(stream):
            return layers.stream_to_silver(events_to_bronze(stream), lake)

        existing_event = make_event("stored", "search", "10:00")
        lake.silver.append(
            add_event_time_partitions(make_silver_df(spark, existing_event))
        )
        feed(start_query, make_event("a", "search", "09:00"))
        feed(
            start_query,
            existing_event,
            make_event("a", "search", "2025-01-01 09:00", "2026-01-01 09:00"),
        )
        assert rows(lake.silver.read(), "event_id", "event_hour") == [
            ("a", 9),
            ("stored", 10),
        ]

    def test_purchase_facts_reload_dimensions_for_each_batch(
        self, spark, queue, lake, awkward
    ):
        countries = iter(["first", "second"])

        def read_dimensions():
            return awkward.dimensions()._replace(
                users=awkward.users().withColumn("country", lit(next(countries)))
            )

        purchase = {
            "event_type": "purchase",
            "event_time": "2025-03-28",
            "user_id": "U_hot",
        }
        escaped_json = json.dumps({"event_id": "b", **purchase}).replace(
            "purchase", "\\u0070urchase"
        )
        queue.publish(
            make_deliveries_df(spark, json.dumps({"event_id": "a", **purchase}))
        )
        queue.publish(make_deliveries_df(spark, escaped_json, first_id=1))
        layers.stream_purchase_facts(
            queue.stream(batch_size=2), lake, read_dimensions
        ).awaitTermination()
        assert rows(
            layers.purchases_table(lake).read(), "purchase_event_id", "user_country"
        ) == [
            ("a", "first"),
            ("b", "second"),
        ]

    def test_event_at_max_lateness_is_counted_after_future_dated_event(
        self, lake, feed
    ):
        def start_query(stream):
            return aggregates.stream_hourly_activity(stream, lake)

        table = aggregates.activity_table(lake)
        feed(
            start_query,
            make_event("a", "search", "09:00"),
            make_event("fast clock", "search", "15:00", "12:00"),
        )
        assert column(table.read(), "search_count") == [1, 1]
        feed(
            start_query,
            make_event("a", "search", "09:00", "12:00"),
            make_event("slow", "search", "09:00", "12:00"),
        )
        assert [
            (start.hour, count)
            for start, count in rows(table.read(), "window_start", "search_count")
        ] == [
            (9, 2),
            (15, 1),
        ]
        feed(start_query, make_event("b", "search", "2025-03-30 09:00"))
        assert feed(start_query, make_event("b", "search", "2025-03-30 09:00")) == [
            1,
            1,
        ]

    def test_late_event_updates_session_start_and_closed_sessions_are_evicted(
        self, lake, feed
    ):
        def start_query(stream):
            return aggregates.stream_session_facts(stream, lake)

        def make_view(event_id, product_id, *times):
            return make_event(
                event_id, "product_view", *times, session_id="s", product_id=product_id
            )

        feed(start_query, make_view("a", "p", "10:00"))
        feed(
            start_query,
            make_view("b", "p", "09:00", "11:00"),
            make_view("c", "q", "11:00"),
            make_view("a", "p", "10:00", "11:00"),
        )
        (session,) = aggregates.sessions_table(lake).read().collect()
        assert (
            session.event_count,
            session.unique_products_viewed,
            session.session_start_time.hour,
        ) == (3, 2, 9)
        feed(start_query, make_view("d", "p", "2025-03-30 09:00"))
        assert feed(start_query, make_view("d", "p", "2025-03-30 09:00")) == [1, 1, 1]

    def test_product_can_enter_top_n_in_later_batch(self, lake, awkward, feed):
        def start_query(stream):
            return aggregates.stream_trending_products(
                stream, lake, awkward.products(), n=1
            )

        def make_views(time, *products):
            return [
                make_event(f"{time}{i}", "product_view", time, product_id=key)
                for i, key in enumerate(products)
            ]

        table = aggregates.trending_table(lake)
        feed(start_query, *make_views("09:00", "p", "p", "q"))
        assert rows(table.read(), "product_id", "view_count") == [("p", 2)] * 4
        feed(start_query, *make_views("09:01", "q", "q"))
        feed(start_query, *make_views("09:02", "r"))
        assert rows(table.read(), "product_id", "view_count") == [("q", 3)] * 4
        feed(start_query, *make_views("2025-04-05 09:00", "p"))
        assert feed(start_query, *make_views("2025-04-05 09:00", "p")) == [4, 1]

    def test_cart_alert_is_deferred_until_no_late_purchase_can_cancel_it(
        self, spark, lake, feed
    ):
        detector = carts.AbandonedCartDetector(lake)
        feed(
            detector.start,
            *(
                make_event(key, "add_to_cart", "09:00", session_id=key)
                for key in ("saved", "left")
            ),
        )
        feed(
            detector.start,
            make_event("waiting", "add_to_cart", "12:30", session_id="waiting"),
        )
        assert detector.alerts.read().isEmpty()
        feed(
            detector.start,
            make_event(
                "just in time", "purchase", "09:30", "12:30", session_id="saved"
            ),
        )
        feed(detector.start, make_event("irrelevant", "search", "12:30"))
        feed(
            detector.start,
            make_event("tick", "purchase", "12:30:01", session_id="other"),
        )
        assert column(detector.alerts.read(), "event_id") == ["left"]
        assert column(
            spark.read.parquet(lake.progress("abandoned_carts/pending-0")), "event_id"
        ) == [
            "just in time",
            "tick",
            "waiting",
        ]
        feed(
            detector.start,
            make_event("saved", "add_to_cart", "09:00", session_id="saved"),
        )
        detector.close()
        assert column(detector.alerts.read(), "event_id") == ["left", "waiting"]


def test_stream_can_read_from_initially_empty_table(spark, queue, lake):
    query = layers.stream_to_silver(lake.bronze.stream(), lake, interval=timedelta(0))
    try:
        query.processAllAvailable()
        queue.publish(
            make_deliveries_df(
                spark,
                '{"event_id":"a","event_type":"search","event_time":"2025-03-28"}',
                "{}",
            )
        )
        ingest.drain_backlog(queue.stream(), lake)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(lake.silver.read(), "event_id", "event_hour") == [("a", 0)]
    assert rows(lake.quarantine.read(), "reason", "ingest_hour", "body") == [
        ("missing_id", 10, "{}")
    ]
