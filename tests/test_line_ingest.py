"""Tests for ingesting newline-delimited message files."""

import os
from datetime import timedelta

from shoptrail.sources.line_spool import LineSpool
from shoptrail.sources.queue import FileQueue
from shoptrail.sources.table import Table
from shoptrail.streaming import ingest, queries
from shoptrail.streaming.sql import REPLAYED_MESSAGES
from tests.helpers import assert_matches_sql, column, crash_after


def test_replay_preserves_all_messages(spark, data_dir):
    bronze_df = queries.replay_json_lines_to_bronze(spark, data_dir)
    assert_matches_sql(
        bronze_df.drop("ingest_time", "ingest_date", "ingest_hour"),
        REPLAYED_MESSAGES,
        data_dir,
    )
    assert None not in column(bronze_df, "ingest_time")


def test_limits_batch_size_and_ingests_new_file_with_older_mtime(lake, tmp_path):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    (input_dir / "long.json").write_text('{"event_id":"a"}\n' * 7)
    ingest.ingest_lines(str(input_dir), lake, batch_size=3)
    assert column(lake.bronze.read().groupBy("ingest_time").count(), "count") == [
        1,
        3,
        3,
    ]

    (input_dir / "old.json").write_text('{"event_id":"b"}')
    os.utime(input_dir / "old.json", (1e9, 1e9))
    ingest.ingest_lines(str(input_dir), lake, batch_size=3)
    assert column(lake.bronze.read(), "event_id") == ["a"] * 7 + ["b"]
    assert len(set(column(lake.bronze.read(), "delivery_id"))) == 8


def test_failed_continuous_job_stops_spooling_and_can_resume(spark, lake, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "one.json").write_text('{"event_id":"a"}\n' * 3)
    spool = LineSpool(
        str(tmp_path / "lines"), FileQueue(spark, str(tmp_path / "segments"), 2)
    )
    with crash_after(Table, "append"):
        ingest.stream_spool_lines(
            spool, lambda lines: ingest.stream_to_bronze(lines, lake), timedelta(0), 2
        )
    assert not spark.streams.active
    ingest.stream_spool_lines(
        spool, lambda lines: ingest.stream_to_bronze(lines, lake, None), None, 2
    )
    assert column(lake.bronze.read(), "event_id") == ["a"] * 3
