"""Tests for per-batch ingestion cost. All messages are synthetic."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Barrier, Event
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from shoptrail.operators.messages import deliveries_to_bronze
from shoptrail.sources.queue import PartitionedQueue
from shoptrail.sources.table import Table
from shoptrail.streaming import ingest, queries, sql
from shoptrail.streaming.replay import create_backlog_stream
from tests.helpers import (
    assert_matches_sql,
    column,
    crash_after,
    list_data_files,
    count_shuffled_rows,
)


def make_unordered_deliveries(spark, count: int):
    """Return deliveries spread across ten hours, not sorted by delivery time."""
    delivered_at_expr = "timestamp_seconds(id % 10 * 3600) AS delivered_at"
    return spark.range(count, numPartitions=1).selectExpr(
        "id AS delivery_id", delivered_at_expr, "'{}' AS body"
    )


@contextmanager
def overlapping_batches() -> Iterator[list[int]]:
    """Record the size of each batch appended to bronze, blocking the first append until a second one starts."""
    original_append = Table.append
    batch_sizes = []
    second_batch_started = Event()

    def blocking_append(table, df):
        if type(table) is Table and table.path.endswith("/bronze"):
            batch_sizes.append(df.count())
            if len(batch_sizes) > 1:
                second_batch_started.set()
            assert second_batch_started.wait(
                90
            ), "batches are written one after another"
        original_append(table, df)

    with patch.object(Table, "append", blocking_append):
        yield batch_sizes


def test_partitions_resume_independently_after_one_fails(spark, lake, tmp_path):
    queue = PartitionedQueue(
        spark, str(tmp_path / "queue"), partitions=2, segment_rows=3
    )
    ingest.drain_backlog(queue.streams(3), lake)
    queue.publish(make_unordered_deliveries(spark, 12))
    with crash_after(Table, "append", lambda _, df: 0 in column(df, "delivery_id")):
        ingest.drain_backlog(queue.streams(3), lake)
    assert {0, 1, 2, 3, 4, 5, 9, 10, 11} <= set(
        column(lake.bronze.read(), "delivery_id")
    )
    ingest.drain_backlog(queue.streams(3), lake)
    assert column(lake.bronze.read(), "delivery_id") == list(range(12))
    assert not lake.bronze.leftover_copies()


def test_consumers_start_concurrently_and_all_stop_if_one_fails_to_start(
    spark, lake, tmp_path
):
    queue = PartitionedQueue(
        spark, str(tmp_path / "queue"), partitions=3, segment_rows=1
    )
    queue.publish(make_unordered_deliveries(spark, 3))
    original_start = ingest.stream_to_bronze
    barrier = Barrier(2, timeout=20)
    started_queries = []
    original_conf = spark.conf.getAll

    def start_with_barrier(stream, lake, interval, partition):
        if partition != "0":
            barrier.wait()
        if partition == "1":
            raise ValueError("cannot start")
        started_queries.append(original_start(stream, lake, interval, partition))
        return started_queries[-1]

    with patch.object(ingest, "stream_to_bronze", start_with_barrier), pytest.raises(
        ValueError, match="cannot start"
    ):
        with ingest.consumers(queue.streams(1), lake):
            pass
    assert [query.isActive for query in started_queries] == [
        False,
        False,
    ] and spark.conf.getAll == original_conf


def test_uncommitted_batch_is_replayed_and_staged_copy_is_reported(
    spark, lake, tmp_path
):
    queue = PartitionedQueue(spark, str(tmp_path / "queue"), partitions=1)
    queue.publish(make_unordered_deliveries(spark, 2))
    with crash_after(Table, "_write"):
        ingest.drain_backlog(queue.streams(), lake)
    assert lake.bronze.read().isEmpty()
    ingest.drain_backlog(queue.streams(), lake)
    (staged_df,) = lake.bronze.leftover_copies().values()
    assert (
        column(lake.bronze.read(), "delivery_id")
        == column(staged_df, "delivery_id")
        == [0, 1]
    )


def test_backlog_ingest_writes_one_file_per_partition_without_shuffle(spark, lake):
    stream = create_backlog_stream(make_unordered_deliveries(spark, 10_000))
    assert count_shuffled_rows(spark, lambda: ingest.drain_backlog(stream, lake)) == 0
    assert column(lake.bronze.read(), "delivery_id") == list(range(10_000))
    assert len(list_data_files(lake.bronze)) == 10


def test_decoder_codegen_stays_within_jit_method_size_limit(spark, tmp_path, capsys):
    make_unordered_deliveries(spark, 2).write.parquet(str(tmp_path / "queue"))
    deliveries_to_bronze(spark.read.parquet(str(tmp_path / "queue"))).explain("codegen")
    # The JVM does not JIT-compile methods with more than 8,000 bytes of bytecode.
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_body_column_is_not_dictionary_encoded_in_queue_or_bronze(
    spark, lake, tmp_path
):
    queue = PartitionedQueue(spark, str(tmp_path / "queue"), partitions=1)
    queue.publish(make_unordered_deliveries(spark, 100))
    ingest.drain_backlog(queue.streams(), lake)
    footers = [
        pq.read_metadata(path)
        for path in {
            *(tmp_path / "queue").rglob("*.parquet"),
            *list_data_files(lake.bronze),
        }
    ]
    body_chunks = [
        footer.row_group(0).column(footer.schema.names.index("body"))
        for footer in footers
    ]
    assert [chunk.has_dictionary_page for chunk in body_chunks] == [False] * 11
    assert column(lake.bronze.read(), "body") == ["{}"] * 100


def test_timestamping_json_lines_does_not_recompile_code_per_batch(
    spark, lake, tmp_path
):
    compilation_metric = (
        spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    )
    original_append = Table.append
    compilation_counts = []

    def counting_append(table, df):
        original_append(table, df)
        compilation_counts.append(compilation_metric.getCount())

    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "one.json").write_text("{}\n" * 8)
    with patch.object(Table, "append", counting_append):
        ingest.ingest_lines(str(tmp_path / "lines"), lake, batch_size=1)
    assert (
        len(compilation_counts) == 8 and compilation_counts[1] == compilation_counts[-1]
    )


def test_revenue_pipeline_ingests_to_bronze_without_shuffle(spark, awkward_dir):
    original_drain = ingest.drain_backlog
    shuffled_row_counts = []

    def counting_drain(deliveries, lake):
        shuffled_row_counts.append(
            count_shuffled_rows(spark, lambda: original_drain(deliveries, lake))
        )

    with patch.object(ingest, "drain_backlog", counting_drain):
        assert_matches_sql(
            queries.queue_to_revenue_report(spark, awkward_dir),
            sql.QUEUE_REVENUE,
            awkward_dir,
        )
    assert shuffled_row_counts == [0]


def test_revenue_pipeline_writes_bounded_batches_concurrently(
    spark, awkward, awkward_dir
):
    delivery_count = awkward.deliveries().count()
    with overlapping_batches() as batch_sizes:
        report = queries.queue_to_revenue_report(
            spark, awkward_dir, batch_size=delivery_count // 2
        )
    assert_matches_sql(report, sql.QUEUE_REVENUE, awkward_dir)
    assert (
        sum(batch_sizes) == delivery_count and max(batch_sizes) <= delivery_count // 2
    )
