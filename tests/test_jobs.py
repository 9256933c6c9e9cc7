"""Tests for batch jobs: overwrite scope, idempotency and failure recovery."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, when

from shoptrail import schemas
from shoptrail.operators import sql as operators_sql
from shoptrail.operators.cleaning import clean_events, add_event_time_partitions
from shoptrail.operators.dimensions import USER_SPEC, insert_if_absent
from shoptrail.operators.facts import get_distinct_events
from shoptrail.operators.messages import events_to_bronze
from shoptrail.periods import Period
from shoptrail.plans import compaction, dashboards, history
from shoptrail.plans.backfill import (
    backfill,
    backfill_gold,
    process_all_bronze,
    merge_late_arrivals,
)
from shoptrail.plans.catalog import register_gold
from shoptrail.plans.dimensions import (
    create_dimensions,
    read_last_inserted,
    read_last_rejected,
    load_dimensions,
    read_dimensions,
)
from shoptrail.plans.gold import (
    build_gold,
    publish_gold,
    publish_session_slices,
    fill_missing_gold_attributes,
)
from shoptrail.plans.silver import build_silver, merge_into_silver, repair_silver
from shoptrail.reports import sql as reports_sql
from shoptrail.reports.queries import AS_OF
from shoptrail.sources.lake import Gold, Lake
from shoptrail.sources.table import Table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    utc_timestamp,
    make_bronze_df,
    column,
    crash_after,
    list_data_files,
    make_event,
    get_executed_plan,
    rows,
    make_silver_df,
)

DAY = Period.days("2025-03-28")


def read_gold_tables(gold: Gold) -> list[list[tuple]]:
    return [rows(table.read()) for table in gold]


@pytest.fixture
def other_lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "other lake's"), gold_by_hour=False)


class TestSilver:
    def test_hourly_build_applies_lateness_window_to_early_and_late_arrivals(
        self, spark, lake
    ):
        arrivals = {
            "too early": "05:59:59",
            "early": "06:00",
            "late": "12:59:59",
            "too late": "13:00",
        }
        searches = (
            make_event(event_id, "search", "09:30", time)
            for event_id, time in arrivals.items()
        )
        lake.bronze.append(make_bronze_df(spark, *searches))
        for _ in range(2):
            build_silver(lake.bronze.read, lake.silver, Period.hour("2025-03-28", "09"))
            assert column(lake.silver.read(), "event_id") == ["early", "late"]

    def test_empty_rebuild_clears_hour_partition(self, spark, lake):
        stale_df = make_bronze_df(
            spark,
            make_event("a", "search", "09:30"),
            make_event("b", "search", "10:30"),
        )
        lake.silver.append(clean_events(stale_df))
        build_silver(lake.bronze.read, lake.silver, Period.hour("2025-03-28", 9))
        assert column(lake.silver.read(), "event_id") == ["b"]

    def test_supports_legacy_partition_columns_and_zero_padded_hours(
        self, spark, lake, tmp_path
    ):
        partition_cols = {"event_date": lit("2025-03-28"), "event_hour": lit("09")}
        legacy_df = make_silver_df(
            spark, make_event("a", "search", "09:30")
        ).withColumns(partition_cols)
        bronze = Table(spark, str(tmp_path / "raw"), schemas.SILVER, *partition_cols)
        for path in (bronze.path, lake.silver.path):
            legacy_df.drop("event_time_ts", "ingest_time_ts").write.partitionBy(
                *partition_cols
            ).parquet(path)
        build_silver(bronze.read, lake.silver, Period.hour("2025-03-28", 9))
        (row,) = lake.silver.read().collect()
        assert (row.event_id, row.event_hour, row.event_time_ts.minute) == ("a", 9, 30)

    def test_repair_is_append_only_and_matches_full_build(
        self, lake, awkward, awkward_dir
    ):
        cutoff = utc_timestamp("2025-04-13 12:00")
        merge_into_silver(awkward.bronze(Period.before(cutoff)), lake.silver)
        files_before = list_data_files(lake.silver)
        repair_silver(awkward.bronze, lake.silver, cutoff)
        files_after = list_data_files(lake.silver)
        repair_silver(awkward.bronze, lake.silver, cutoff)
        assert files_before < files_after == list_data_files(lake.silver)
        assert_matches_sql(lake.silver.read(), operators_sql.CLEAN_EVENTS, awkward_dir)

    def test_merge_prunes_other_hour_partitions_when_times_agree(self, spark, lake):
        existing = [
            make_event("a", "search", "08:30"),
            make_event("b", "search", "09:30"),
        ]
        merge_into_silver(make_bronze_df(spark, *existing), lake.silver)
        (other_hour_file,) = list_data_files(
            lake.silver, "event_date=2025-03-28/event_hour=8"
        )
        other_hour_file.write_text(
            "deliberately not Parquet, so that reading it would fail"
        )
        merge_into_silver(
            make_bronze_df(spark, existing[1], make_event("c", "search", "09:31")),
            lake.silver,
            times_agree=True,
        )
        assert column(lake.silver.read(Period.hour("2025-03-28", 9)), "event_id") == [
            "b",
            "c",
        ]


class TestGold:
    def test_all_fact_tables_match_reference_sql(self, lake, awkward, awkward_dir):
        publish_gold(
            get_distinct_events(awkward.silver()), lake.gold, awkward.dimensions()
        )
        reference_queries = (
            operators_sql.EVENT_FACTS,
            operators_sql.PURCHASE_FACTS,
            operators_sql.SESSION_FACTS,
        )
        for table, sql in zip(lake.gold, reference_queries):
            assert_matches_sql(table.read(), sql, awkward_dir)

    def test_backfilled_hour_moves_session_to_earlier_partition_without_stale_row(
        self, spark, lake, awkward
    ):
        view = make_event("v", "product_view", "09:59")
        purchase = make_event("p", "purchase", "10:01")
        build_gold(
            lambda _: make_silver_df(spark, purchase),
            lake.gold,
            awkward.dimensions(),
            DAY,
        )
        later_hour_files = list_data_files(lake.gold.facts_events)
        silver_df = make_silver_df(spark, view, purchase)
        build_gold(
            lambda _: silver_df,
            lake.gold,
            awkward.dimensions(),
            Period.hour("2025-03-28", 9),
        )
        assert rows(
            lake.gold.facts_user_sessions.read(), "event_hour", "event_count"
        ) == [(9, 2)]
        assert later_hour_files < list_data_files(lake.gold.facts_events)

    def test_hourly_build_keeps_full_day_in_date_partitioned_lake(
        self, lake, other_lake, awkward
    ):
        build_gold(awkward.silver, lake.gold, awkward.dimensions(), DAY)
        build_gold(
            awkward.silver,
            other_lake.gold,
            awkward.dimensions(),
            Period.hour("2025-03-28", 9),
        )
        assert read_gold_tables(other_lake.gold) == read_gold_tables(lake.gold)

    def test_empty_rebuild_clears_only_target_date(self, spark, lake, awkward):
        silver_df = make_silver_df(
            spark,
            make_event("a", "purchase", "2025-03-27 23:59:59"),
            make_event("b", "purchase", "00:00"),
        )
        build_gold(lambda _: silver_df, lake.gold, awkward.dimensions())
        build_gold(
            lambda _: make_silver_df(spark), lake.gold, awkward.dimensions(), DAY
        )
        assert [column(table.read(), "event_date") for table in lake.gold] == [
            [date(2025, 3, 27)]
        ] * 3

    def test_accepts_silver_files_without_parsed_timestamps(
        self, lake, other_lake, awkward
    ):
        unparsed_df = add_event_time_partitions(awkward.silver(DAY)).drop(
            "event_time_ts", "ingest_time_ts"
        )
        unparsed_df.write.partitionBy("event_date", "event_hour").parquet(
            lake.silver.path
        )
        build_gold(lake.silver.read, lake.gold, awkward.dimensions(), DAY)
        build_gold(awkward.silver, other_lake.gold, awkward.dimensions(), DAY)
        assert (
            read_gold_tables(lake.gold)
            == read_gold_tables(other_lake.gold)
            != [[], [], []]
        )

    def test_refresh_fills_only_missing_attributes_in_all_tables(
        self, lake, other_lake, awkward
    ):
        users_df, products_df = full_dims = awkward.dimensions()
        partial_dims = full_dims._replace(
            users=users_df.filter("user_id != 'U_hot'"),
            products=products_df.filter("product_id != ''"),
        )
        build_gold(awkward.silver, lake.gold, partial_dims, DAY)
        updated_country = when(col("user_id") == "U_hot", col("country")).otherwise(
            "moved since"
        )
        current_dims = full_dims._replace(
            users=users_df.withColumn("country", updated_country)
        )
        fill_missing_gold_attributes(lake.gold, current_dims)
        files = [list_data_files(table) for table in lake.gold]
        fill_missing_gold_attributes(lake.gold, current_dims)

        build_gold(awkward.silver, other_lake.gold, full_dims, DAY)
        assert read_gold_tables(lake.gold) == read_gold_tables(other_lake.gold)
        assert [list_data_files(table) for table in lake.gold] == files

    def test_refresh_preserves_resolved_fact_files_and_recovers_from_crash(
        self, spark, lake, other_lake, awkward
    ):
        lake, full_dims = (
            Lake(spark, lake.root, unresolved_apart=True),
            awkward.dimensions(),
        )
        build_gold(
            awkward.silver,
            lake.gold,
            full_dims._replace(users=full_dims.users.filter("user_id != 'U_hot'")),
            DAY,
        )

        def list_partition_files(flag: int) -> set:
            return {
                path
                for table in lake.gold
                for path in list_data_files(table)
                if f"set_apart={flag}" in path.parts
            }

        resolved_files = list_partition_files(0)
        unresolved_files = list_partition_files(1)
        with crash_after(Table, "_write"):
            fill_missing_gold_attributes(lake.gold, full_dims)
        min(list_partition_files(1) - unresolved_files).unlink()
        fill_missing_gold_attributes(lake.gold, full_dims)
        build_gold(awkward.silver, other_lake.gold, full_dims, DAY)
        assert (
            read_gold_tables(lake.gold) == read_gold_tables(other_lake.gold)
            and list_partition_files(0) == resolved_files != set()
        )

        build_gold(awkward.silver, lake.gold, full_dims, DAY)
        registered_tables = zip(register_gold(lake, "apart"), lake.gold)
        assert [
            rows(spark.table(name), *table.schema) for name, table in registered_tables
        ] == read_gold_tables(other_lake.gold)

    def test_publishes_session_slices_by_hour_and_device(
        self, other_lake, awkward, awkward_dir
    ):
        publish_gold(
            get_distinct_events(awkward.silver()), other_lake.gold, awkward.dimensions()
        )
        for period in (None, Period.hour("2025-03-28", 9)):
            publish_session_slices(other_lake.gold, other_lake.session_slices, period)
        reference_sql = f"SELECT {', '.join(schemas.SESSION_SLICES)} FROM ({operators_sql.SESSION_SLICES})"
        assert_matches_sql(other_lake.session_slices.read(), reference_sql, awkward_dir)


class TestBackfill:
    def test_is_idempotent_and_preserves_other_dates(self, lake, awkward):
        backfill(awkward.bronze, lake, awkward.dimensions(), "2025-04-11", "2025-04-11")
        files_before = list_data_files(lake.gold.facts_events)
        backfill(awkward.bronze, lake, awkward.dimensions(), "2025-04-12", "2025-04-13")
        first_run = read_gold_tables(lake.gold)
        backfill(awkward.bronze, lake, awkward.dimensions(), "2025-04-12", "2025-04-13")
        assert read_gold_tables(lake.gold) == first_run
        assert set() < files_before < list_data_files(lake.gold.facts_events)

    def test_gold_is_not_started_when_silver_fails(self, lake, awkward):
        with crash_after(Table, "replace"):
            backfill(
                awkward.bronze, lake, awkward.dimensions(), "2025-04-12", "2025-04-12"
            )
        assert lake.gold.facts_events.dates() == []

    def test_late_arrival_merge_rebuilds_only_affected_dates(
        self, spark, lake, awkward
    ):
        on_time_events = [
            make_event(f"e{day}", "purchase", f"2025-03-{day} 09:00")
            for day in (20, 21, 22)
        ]
        late_events = [
            make_event(f"late{day}", "purchase", f"2025-03-{day} 08:00", "12:00")
            for day in (20, 22)
        ]
        lake.bronze.append(make_bronze_df(spark, *on_time_events, *late_events))
        backfill(
            lake.bronze.read, lake, awkward.dimensions(), "2025-03-20", "2025-03-22"
        )
        files_before = list_data_files(lake.gold.facts_events)
        merge_late_arrivals(
            lake.bronze.read, lake, awkward.dimensions(), utc_timestamp("00:00")
        )
        assert column(lake.gold.facts_user_sessions.read(), "event_count") == [1, 2, 2]
        (unchanged_file,) = files_before & list_data_files(lake.gold.facts_events)
        assert "event_date=2025-03-21" in unchanged_file.parts

    @pytest.mark.parametrize("caught_up", [False, True])
    def test_boundary_timestamps_propagate_to_gold(
        self, spark, lake, awkward, caught_up
    ):
        times = [
            "0000-01-01",
            "0001-01-01T00:00:00Z",
            "1582-10-10",
            "9999-12-31",
            "9999-12-31T23:59:59-03:00",
        ]
        records = (
            {**make_event(time, "purchase", "09:00"), "event_time": time}
            for time in times
        )
        lake.bronze.append(make_bronze_df(spark, *records))
        if caught_up:
            process_all_bronze(lake, awkward.dimensions())
        merge_late_arrivals(
            lake.bronze.read, lake, awkward.dimensions(), utc_timestamp("00:00")
        )
        assert [table.read().count() for table in (lake.silver, *lake.gold)] == [
            len(times)
        ] * 4

    def test_resume_skips_completed_dates_and_overwrites_partial_date(
        self, lake, other_lake, awkward
    ):
        dates = [
            date(2025, 3, 10),
            date(2025, 3, 11),
            date(2025, 3, 27),
            date(2025, 3, 28),
        ]
        gold = other_lake.gold

        def run_backfill() -> list[date]:
            return backfill_gold(
                awkward.silver,
                gold,
                awkward.dimensions(),
                dates,
                lake.progress("test"),
                1,
            )

        with crash_after(
            Table, "replace", lambda table, _, period: period.first.date() == dates[2]
        ):
            run_backfill()
        assert (
            len(gold.facts_events.dates()),
            len(gold.facts_user_sessions.dates()),
        ) == (3, 2)
        assert run_backfill() == dates[2:]
        assert run_backfill() == []
        build_gold(
            awkward.silver,
            lake.gold,
            awkward.dimensions(),
            Period.days(dates[0], dates[-1]),
        )
        assert read_gold_tables(gold) == read_gold_tables(lake.gold)


class TestDimensions:
    def test_load_is_idempotent_and_reports_rejected_rows(self, lake, awkward, caplog):
        create_dimensions(lake.dimensions, awkward.dimensions())
        for _ in range(2):
            load_dimensions(lake.dimensions, users=awkward.incoming_users())
            expected_df = insert_if_absent(
                awkward.users(), awkward.incoming_users(), USER_SPEC
            )
            assert rows(read_dimensions(lake.dimensions).users) == rows(expected_df)
        assert read_last_inserted(lake.dimensions).users.isEmpty()

        incomplete_rows = [
            row for row in awkward.incoming_users().collect() if None in tuple(row)
        ]
        missing_cols = {
            row.load_seq: [name for name in schemas.USERS if row[name] is None]
            for row in incomplete_rows
        }
        assert (
            dict(
                rows(
                    read_last_rejected(lake.dimensions, USER_SPEC),
                    "load_seq",
                    "missing_columns",
                )
            )
            == missing_cols
        )
        assert f"refused {len(missing_cols)} user rows" in caplog.text

    def test_load_inserts_no_users_when_products_fail(self, lake, awkward):
        create_dimensions(lake.dimensions, awkward.dimensions())
        invalid_products_df = awkward.incoming_products().withColumn(
            "price", col("brand")
        )
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            load_dimensions(
                lake.dimensions, awkward.incoming_users(), invalid_products_df
            )
        assert list(map(rows, read_dimensions(lake.dimensions))) == list(
            map(rows, awkward.dimensions())
        )

    def test_create_raises_if_dimensions_exist(self, lake, awkward):
        create_dimensions(lake.dimensions, awkward.dimensions())
        with pytest.raises(ValueError, match="already"):
            create_dimensions(lake.dimensions, awkward.dimensions())


class TestCatalog:
    def test_reregistering_discovers_new_partitions_and_can_switch_lakes(
        self, spark, lake, other_lake, awkward
    ):
        table_names = register_gold(lake, "shop")
        assert [spark.table(name).count() for name in table_names] == [0, 0, 0]
        build_gold(awkward.silver, lake.gold, awkward.dimensions(), DAY)
        build_gold(awkward.silver, other_lake.gold, awkward.dimensions())
        for current_lake in (lake, lake, other_lake, other_lake, lake):
            register_gold(current_lake, "shop")
            catalog_rows = [
                rows(spark.table(name), *table.schema)
                for name, table in zip(table_names, current_lake.gold)
            ]
            assert catalog_rows == read_gold_tables(current_lake.gold) and all(
                catalog_rows
            )

    def test_does_not_drop_managed_table_with_same_name(self, spark, lake):
        spark.sql(f"CREATE SCHEMA occupied LOCATION '{lake.root}/occupied'")
        spark.range(3).write.saveAsTable("occupied.facts_events")
        with pytest.raises(ValueError, match="not an external table"):
            register_gold(lake, "occupied")
        assert spark.table("occupied.facts_events").count() == 3

    def test_rejects_invalid_schema_identifier(self, lake):
        with pytest.raises(ValueError):
            register_gold(lake, "two words")


class TestCompaction:
    @pytest.fixture
    def original(self, lake, awkward) -> list[tuple]:
        events_df = events_to_bronze(awkward.bronze(Period.days("2025-04-12")))
        for _ in range(4):
            lake.bronze.append(events_df)
        return rows(lake.bronze.read())

    def test_writes_one_file_per_partition_and_is_idempotent(self, lake, original):
        compacted = compaction.compact(lake.bronze)
        files = list_data_files(lake.bronze)
        assert len(files) == len(compacted) == len({path.parent for path in files})
        assert (
            compaction.compact(lake.bronze) == []
            and list_data_files(lake.bronze) == files
        )
        assert_same_rows(lake.bronze.read().collect(), original)

    def test_splits_large_partition_into_multiple_files(self, spark, lake):
        duplicates_df = make_bronze_df(
            spark, *[make_event("same", "search", "09:30")] * 200
        )
        for _ in range(12):
            lake.bronze.append(duplicates_df)
        total_bytes = sum(path.stat().st_size for path in list_data_files(lake.bronze))
        compaction.compact(lake.bronze, target_bytes=total_bytes // 4)
        assert len(list_data_files(lake.bronze)) == 4
        assert lake.bronze.read().count() == 2400

    def test_rerun_recovers_interrupted_compaction(self, lake, original):
        with crash_after(Table, "_write"):
            compaction.compact(lake.bronze)
        min(list_data_files(lake.bronze)).unlink()
        compaction.compact(lake.bronze)
        assert_same_rows(lake.bronze.read().collect(), original)

    def test_concurrent_append_aborts_rewrite(self, spark, lake, original):
        original_rewrite = Table.rewrite

        def append_then_rewrite(table, *args):
            table.append(
                make_bronze_df(
                    spark, make_event("straggler", "search", "2025-04-12 09:30")
                )
            )
            original_rewrite(table, *args)

        with patch.object(Table, "rewrite", append_then_rewrite), pytest.raises(
            RuntimeError, match="changed"
        ):
            compaction.compact(lake.bronze)
        compaction.compact(lake.bronze)
        assert lake.bronze.read().count() == len(original) + 1


class TestPurchaseHistory:
    def test_ignores_replayed_batches_and_duplicate_events(self, spark, lake, awkward):
        first = make_event("a", "purchase", "09:00", user_id="u", amount=1.0)
        second = make_event(
            "b", "purchase", "2025-03-29 09:00", user_id="u", amount=2.0
        )
        for batch_id, records in [
            (1, [first]),
            (1, [first]),
            (3, [first, second]),
            (1, [first]),
            (4, [second]),
        ]:
            history.merge_purchase_history(
                lake.purchase_history,
                batch_id,
                make_silver_df(spark, *records),
                awkward.products(),
            )
        assert rows(history.read_purchase_history(lake.purchase_history)) == [
            ("u", 2, Decimal("3.00"), date(2025, 3, 29), 0, 3)
        ]
        with pytest.raises(ValueError, match="reached batch 4"):
            history.merge_purchase_history(
                lake.purchase_history, 2, make_silver_df(spark), awkward.products()
            )

    def test_next_merge_includes_skipped_days(self, spark, lake, awkward):
        purchases = (
            make_event(f"e{day}", "purchase", f"2025-03-{day} 09:00", user_id="u")
            for day in range(20, 26)
        )
        silver_df = make_silver_df(spark, *purchases)
        for day in (21, 24):
            history.merge_arrivals_through(
                lake.purchase_history, date(2025, 3, day), silver_df, awkward.products()
            )
        history_df = history.read_purchase_history(lake.purchase_history)
        assert rows(history_df, "total_purchases", "last_batch") == [(5, 20250324)]

    def test_includes_row_added_by_repair_after_its_ingest_date_was_merged(
        self, spark, lake, awkward
    ):
        on_time_event = make_event(
            "punctual", "purchase", "09:00", user_id="u", amount=1.0
        )
        late_event = make_event(
            "late", "purchase", "2025-03-27 09:00", "12:00", user_id="u", amount=2.0
        )
        lake.bronze.append(make_bronze_df(spark, on_time_event, late_event))
        build_silver(lake.bronze.read, lake.silver, DAY)
        history.merge_arrivals_through(
            lake.purchase_history,
            date(2025, 3, 28),
            lake.silver.read(),
            awkward.products(),
        )
        repair_silver(lake.bronze.read, lake.silver, utc_timestamp("00:00"))
        history.merge_arrivals_through(
            lake.purchase_history,
            date(2025, 3, 29),
            lake.silver.read(),
            awkward.products(),
        )
        history_df = history.read_purchase_history(lake.purchase_history)
        assert rows(history_df, "total_purchases", "total_spent") == [
            (2, Decimal("3.00"))
        ]


class TestDashboards:
    def test_published_outputs_match_reference_sql(
        self, other_lake, awkward, awkward_dir
    ):
        publish_gold(
            get_distinct_events(awkward.silver()), other_lake.gold, awkward.dimensions()
        )
        dashboards.publish_dashboards(other_lake.gold, other_lake.dashboards, AS_OF)
        assert (len(dashboards.VIEWS), len(dashboards.REPORTS)) == (3, 16)
        for name in dashboards.OUTPUTS:
            published_df = dashboards.read_dashboard(other_lake.dashboards, name).drop(
                "priced_purchases"
            )
            assert_matches_sql(
                published_df, getattr(reports_sql, name.upper()), awkward_dir
            )

    def test_snapshot_is_not_published_when_a_report_fails(self, lake):
        with crash_after(
            dashboards.OutputSpec,
            "compute",
            lambda spec, *_: spec.source == "product_performance",
        ):
            dashboards.publish_dashboards(lake.gold, lake.dashboards, AS_OF)
        with pytest.raises(FileNotFoundError):
            dashboards.read_dashboard(lake.dashboards, "daily_revenue")

    def test_report_prunes_gold_partitions_and_columns(self, other_lake, awkward):
        build_gold(awkward.silver, other_lake.gold, awkward.dimensions(), DAY)
        plan = get_executed_plan(
            dashboards.run_report(other_lake.gold, "daily_revenue", AS_OF)
        )
        assert ">= 2025-01-10)]" in plan.partition("PartitionFilters")[2]
        assert (
            "ReadSchema: struct<user_id:string,purchase_amount:decimal(12,2)>" in plan
        )
