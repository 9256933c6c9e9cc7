"""End-to-end tests for the command-line interface."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import explode, lit

from shoptrail import schemas
from shoptrail.cli import main
from shoptrail.plans.dashboards import read_dashboard
from shoptrail.plans.history import read_purchase_history
from shoptrail.sources.lake import Lake
from shoptrail.sources.message_files import read_messages
from shoptrail.sources.queue import FileQueue
from shoptrail.streaming import aggregates, carts, deduplication, layers
from tests.helpers import make_bronze_df, column, make_event, rows


@pytest.fixture
def queue(spark, tmp_path, awkward) -> str:
    queue = FileQueue(spark, str(tmp_path / "queue"), segment_rows=200)
    queue.publish(awkward.deliveries())
    return queue.path


@pytest.fixture
def run(lake, queue, awkward_dir):
    """Return a function that runs CLI commands against a lake with bronze and dimensions loaded."""

    def run_command(*arguments: str) -> None:
        main(["--lake", lake.root, *arguments])

    run_command("ingest", queue, "--batch-size", "400", "--segment-rows", "200")
    run_command(
        "create-dimensions",
        f"{awkward_dir}/app_users.parquet",
        f"{awkward_dir}/app_products.parquet",
    )
    batch_options = (
        f"--{name}={awkward_dir}/incoming_{name}.parquet"
        for name in ("users", "products")
    )
    run_command("load-dimensions", *batch_options)
    return run_command


@pytest.mark.parametrize(
    "arguments",
    [
        "clean",
        "clean 2025-04-31 9",
        "clean 2025-04-12 24",
        "clean 2025-04-12 9 --lateness -1",
        "gold yesterday",
        "backfill 2025-04-13 2025-04-11",
        "ingest queue --batch-size 0",
        "load-dimensions",
        "report no_such_report",
    ],
)
def test_invalid_arguments_are_rejected_before_any_write(tmp_path, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["--lake", str(tmp_path), *arguments.split()])
    assert exc_info.value.code == 2 and not any(tmp_path.iterdir())


def test_gold_is_not_built_without_dimensions(lake):
    with pytest.raises(SystemExit, match="create-dimensions"):
        main(["--lake", lake.root, "gold", "2025-04-15"])


def test_daily_batch_jobs_run_end_to_end(spark, lake, run, awkward, tmp_path, capsys):
    run("clean", "2025-04-15", "07")
    run("gold", "2025-04-15", "7", "--slices")
    assert (
        sum(column(lake.session_slices.read(), "event_count"))
        == lake.silver.read().count()
    )
    assert lake.gold.facts_events.read().count() == lake.silver.read().count() > 0
    assert set(rows(lake.quarantine.read(), "ingest_hour")) == {(7,)}

    run("compact", "2025-04-15")
    run("backfill", "2025-04-14", "2025-04-15")
    run("repair", "2025-04-15T12:00")
    run("backfill-gold", "2025-04-14", "2025-04-15", "--name", "after-repair")
    run("refresh-gold")
    run("merge-history", "2025-04-15")
    run("register", "--schema", "from_cli")
    run("dashboards", "--as-of", "2025-04-16")
    run("report", "daily_revenue", "--as-of", "2025-04-16")
    run(
        "sql",
        "SELECT sum(total_events) AS events_in_view FROM from_cli.v_channel_performance",
        "--schema",
        "from_cli",
    )
    run("export", "2025-04-01", "2025-04-30", str(tmp_path / "lines"))

    stdout = capsys.readouterr().out
    daily_revenue_df = read_dashboard(lake.dashboards, "daily_revenue")
    assert (
        sum(column(daily_revenue_df, "purchase_count"))
        == spark.table("from_cli.facts_purchases").count()
        > 0
    )
    assert (
        "|2025-04-15|" in stdout
        and f"|{lake.gold.facts_events.read().count():>14}|" in stdout
    )
    assert not read_purchase_history(lake.purchase_history).isEmpty()
    assert (
        read_messages(spark, str(tmp_path / "lines")).count()
        == awkward.deliveries().count()
    )


def test_export_can_be_ingested_into_another_lake(spark, lake, run, tmp_path):
    export_path = str(tmp_path / "lines")
    target_lake = Lake(spark, str(tmp_path / "copy"))
    run("export", "2025-04-01", "2025-04-30", export_path)
    main(["--lake", target_lake.root, "ingest", export_path, "--json-lines"])
    assert (
        rows(target_lake.bronze.read(), *schemas.MESSAGE)
        == rows(lake.bronze.read(), *schemas.MESSAGE)
        != []
    )


def test_gold_combines_loaded_users_with_database_users(spark, lake, awkward, tmp_path):
    """No database is needed: the reader is mocked to return the extract's tables, and the JDBC URL is a placeholder."""
    existing_user_df = awkward.users().filter("user_id = 'U_hot'")
    incoming_user_df = existing_user_df.withColumns(
        {"country": lit("offered"), "load_seq": lit(1)}
    )
    incoming_user_df.withColumn(
        "user_id", explode(lit(["U_hot", "U_new"]))
    ).write.parquet(str(tmp_path / "batch"))
    lake.bronze.append(
        make_bronze_df(
            spark,
            *(
                make_event(user_id, "search", "09:00", user_id=user_id)
                for user_id in ("U_hot", "U_new")
            ),
        )
    )
    with patch(
        "shoptrail.cli.read_database_dimensions", return_value=awkward.dimensions()
    ):
        for command in (
            f"load-dimensions --users {tmp_path / 'batch'}",
            "clean 2025-03-28",
            "gold 2025-03-28",
        ):
            main(
                [
                    "--lake",
                    lake.root,
                    "--jdbc-url",
                    "jdbc:postgresql://db.invalid/shop",
                    *command.split(),
                ]
            )
    countries = rows(lake.gold.facts_events.read(), "user_id", "user_country")
    assert countries == [
        ("U_hot", existing_user_df.first().country),
        ("U_new", "offered"),
    ]


def test_stream_commands_write_output_and_add_no_duplicates_after_compaction(
    lake, run, queue
):
    sinks_by_command = {
        ("stream-silver",): lake.silver,
        ("stream-deduplicate",): deduplication.deduplicated_table(lake),
        ("stream-purchases", queue): layers.purchases_table(lake),
        ("stream-activity",): aggregates.activity_table(lake),
        ("stream-sessions",): aggregates.sessions_table(lake),
        ("stream-trending",): aggregates.trending_table(lake),
        ("stream-carts",): carts.AbandonedCartDetector(lake).alerts,
    }
    for arguments in sinks_by_command:
        run(*arguments)
    row_counts = [table.read().count() for table in sinks_by_command.values()]
    assert all(row_counts)

    # Compaction rewrites already processed rows into new files; the streams must not count them again.
    run("compact", "2025-04-15")
    for arguments in sinks_by_command:
        run(*arguments)
    assert [table.read().count() for table in sinks_by_command.values()] == row_counts
