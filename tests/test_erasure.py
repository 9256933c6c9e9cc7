"""Tests for user erasure: deleted rows, retained rows and crash recovery."""

import pyarrow.parquet as pq
import pytest

from shoptrail.cli import main
from shoptrail.operators.dimensions import Dimensions
from shoptrail.plans.compaction import compact
from shoptrail.plans.erasure import erase_users
from shoptrail.plans.gold import publish_gold
from shoptrail.schemas import PRODUCTS, USERS
from shoptrail.sources.lake import Lake
from shoptrail.sources.table import Table
from tests.helpers import (
    make_bronze_df,
    column,
    crash_after,
    list_data_files,
    make_event,
    make_events_df,
    make_df,
)

EVENTS = [
    make_event("beside others", "purchase", "09:00", user_id="gone", session_id="s"),
    make_event("signed out", "purchase", "09:00", session_id="s"),
    *[make_event("repeated", "purchase", "09:00", user_id="Gone")] * 2,
    make_event("alone", "purchase", "10:00", user_id="gone"),
    make_event("untouched", "purchase", "11:00", user_id="Gone"),
]
RETAINED_EVENT_IDS = ["repeated", "repeated", "signed out", "untouched"]


def read_user_ids_from_files(table):
    return {
        user_id
        for path in list_data_files(table)
        for user_id in pq.ParquetFile(path).read(["user_id"])[0].to_pylist()
    }


@pytest.fixture
def closed(spark):
    return make_df(
        spark,
        [{"user_id": user_id} for user_id in ("gone", "gone", "never seen", None)],
        {"user_id": "string"},
    )


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(
    spark, lake, closed, tmp_path
):
    lake.bronze.append(make_bronze_df(spark, *EVENTS))
    unaffected_files = list_data_files(
        lake.bronze, "ingest_date=2025-03-28/ingest_hour=11"
    )
    closed.write.parquet(str(tmp_path / "ids"))
    main(["--lake", lake.root, "erase-users", str(tmp_path / "ids")])
    files_after_erasure = list_data_files(lake.bronze)
    assert column(lake.bronze.read(), "event_id") == RETAINED_EVENT_IDS
    assert (
        read_user_ids_from_files(lake.bronze) == {None, "Gone"}
        and set() < unaffected_files < files_after_erasure
    )
    erase_users(lake, closed)
    assert list_data_files(lake.bronze) == files_after_erasure


def test_erasure_deletes_separately_stored_unresolved_facts(spark, closed, tmp_path):
    lake = Lake(spark, str(tmp_path), unresolved_apart=True)
    dimensions = Dimensions(
        make_df(spark, [{"user_id": "Gone", "country": "c"}], USERS),
        make_df(spark, [], PRODUCTS),
    )
    publish_gold(make_events_df(spark, *EVENTS), lake.gold, dimensions)
    erase_users(lake, closed)
    assert [read_user_ids_from_files(table) for table in lake.gold] == [
        {None, "Gone"}
    ] * 3


@pytest.mark.parametrize("step", ["_write", "rewrite", "_clear"])
def test_interrupted_erasure_recovers_without_data_loss_or_duplicates(
    spark, lake, closed, step
):
    lake.bronze.append(make_bronze_df(spark, *EVENTS))
    with crash_after(Table, step):
        erase_users(lake, closed)
    erase_users(lake, closed)
    assert column(lake.bronze.read(), "event_id") == RETAINED_EVENT_IDS


def test_leftover_copy_from_another_job_is_logged_and_not_restored(
    spark, lake, closed, caplog
):
    for batch in (EVENTS[:2], EVENTS[2:]):
        lake.bronze.append(make_bronze_df(spark, *batch))
    with crash_after(Table, "_write"):
        compact(lake.bronze)
    erase_users(lake, closed)
    lake.bronze.recover()
    (leftover_path,) = lake.bronze.leftover_copies()
    assert (
        leftover_path in caplog.text
        and column(lake.bronze.read(), "event_id") == RETAINED_EVENT_IDS
    )
