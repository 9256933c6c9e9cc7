"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.cleaning import filter_valid_events
from shoptrail.operators.dimensions import Dimensions, merge_dimensions
from shoptrail.operators.sessions import SESSION_GRAINS
from shoptrail.periods import DEFAULT_LATENESS, Period, parse_date, parse_hour
from shoptrail.plans import (
    backfill,
    catalog,
    compaction,
    dashboards,
    dimensions,
    gold,
    history,
    silver,
    versioning,
)
from shoptrail.plans.erasure import erase_users
from shoptrail.session import build_session
from shoptrail.sources.database import read_database_dimensions
from shoptrail.sources.lake import Lake
from shoptrail.sources.line_spool import LineSpool
from shoptrail.sources.message_files import export_messages
from shoptrail.sources.queue import DEFAULT_BATCH_SIZE, DEFAULT_SEGMENT_ROWS, FileQueue
from shoptrail.streaming import aggregates, carts, deduplication, ingest, layers

_logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the selected job."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "last" in args and args.last < args.first:
        parser.error("the last date lies before the first")
    if args.command in ("load-dimensions", "merge-versions") and not (
        args.users or args.products
    ):
        parser.error("give --users, --products or both")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = build_session(f"shoptrail {args.command}")
    args.run(
        Lake(
            spark,
            args.lake,
            not args.gold_by_date,
            args.unresolved_apart,
            args.session_grain,
        ),
        args,
    )
    _logger.info("%s finished", args.command)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="shoptrail",
        fromfile_prefix_chars="@",
        epilog="@FILE reads more arguments, one per line, from a file.",
    )
    parser.add_argument(
        "--lake", required=True, help="root of the lake; any Hadoop path"
    )
    parser.add_argument(
        "--gold-by-date", action="store_true", help="gold is partitioned by date only"
    )
    parser.add_argument(
        "--unresolved-apart",
        action="store_true",
        help="facts with unknown keys have their own files",
    )
    parser.add_argument(
        "--session-grain",
        choices=SESSION_GRAINS,
        default="day",
        help="hour also splits by device",
    )
    parser.add_argument(
        "--jdbc-url",
        help="take users and products from this database, before those in the lake",
    )
    parser.add_argument(
        "--jdbc-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    parser.add_argument(
        "--jdbc-connections",
        type=_parse_positive_int,
        default=1,
        help="parallel reads per table",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Lake, Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    queue_args = ("queue", "--json-lines", "--batch-size", "--segment-rows", "--every")
    add_command("ingest", _ingest, *queue_args)
    add_command("clean", _clean, "date", "hour", "--lateness")
    add_command("repair", _repair, "since", "--times-agree")
    add_command("gold", _rebuild_gold, "date", "hour", "--slices")
    add_command("backfill", _backfill, "first", "last", "--lateness")
    add_command("backfill-gold", _backfill_gold, "first", "last", "--name")
    add_command("create-dimensions", _create_dimensions, "users", "products")
    add_command("load-dimensions", _load_dimensions, "--users", "--products")
    add_command("merge-versions", _merge_versions, "--users", "--products")
    add_command("refresh-gold", _refresh_gold)
    add_command("erase-users", _erase_users, "ids")
    add_command("merge-history", _merge_history, "date")
    add_command("register", _register, "--schema")
    add_command("dashboards", _publish_dashboards, "--as-of")
    add_command("report", _print_report, "report", "--as-of", "--rows")
    add_command("sql", _run_sql, "statement", "--schema", "--rows")
    add_command("compact", _compact, "date", "hour", "--target-mb")
    add_command("export", _export, "first", "last", "output", "--segment-rows")
    add_command("stream-silver", _stream_silver, "--every")
    add_command("stream-deduplicate", _stream_deduplicate, "--every")
    add_command("stream-purchases", _stream_purchases, *queue_args)
    add_command("stream-activity", _stream_activity, "--every", "--lateness")
    add_command("stream-sessions", _stream_sessions, "--every", "--lateness")
    add_command("stream-trending", _stream_trending, "--every", "--lateness")
    add_command("stream-carts", _stream_carts, "--every", "--lateness")
    return parser


def _argparse_type[T](parse: Callable[[str], T]) -> Callable[[str], T]:
    """Wrap a parser so that argparse reports its ``ValueError`` message."""

    def convert(text: str) -> T:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return convert


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=_parse_positive_int(text))


def _parse_hours(text: str) -> timedelta:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number of hours")
    return timedelta(hours=int(text))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("an option must be written KEY=VALUE")
    return key, value


_ARGUMENTS = {
    "queue": {"help": "folder of queued segments"},
    "date": {"type": _argparse_type(parse_date), "help": "UTC date, YYYY-MM-DD"},
    "hour": {
        "type": _argparse_type(parse_hour),
        "nargs": "?",
        "help": "hour from 0 to 23; without it, the whole date",
    },
    "first": {"type": _argparse_type(parse_date), "help": "first UTC date"},
    "last": {"type": _argparse_type(parse_date), "help": "last UTC date, included"},
    "since": {
        "type": _argparse_type(_parse_timestamp),
        "help": "ISO-8601 arrival time; UTC unless it has a zone",
    },
    "report": {
        "choices": list(dashboards.OUTPUTS),
        "metavar": "REPORT",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "for example: SELECT count(*) FROM analytics.facts_events"},
    "users": {"help": "Parquet export of the users table"},
    "products": {"help": "Parquet export of the products table"},
    "ids": {"help": "Parquet table with a user_id column"},
    "output": {"help": "folder to create"},
    "--every": {
        "type": _parse_seconds,
        "metavar": "SECONDS",
        "help": "keep polling; without it, exit when no input waits",
    },
    "--json-lines": {
        "action": "store_true",
        "help": "files are text of any length with a message per line",
    },
    "--slices": {
        "action": "store_true",
        "help": "also store sessions split by hour and device",
    },
    "--batch-size": {
        "type": _parse_positive_int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "most messages in a batch",
    },
    "--segment-rows": {
        "type": _parse_positive_int,
        "default": DEFAULT_SEGMENT_ROWS,
        "help": "most messages in a queue file",
    },
    "--lateness": {
        "type": _parse_hours,
        "default": DEFAULT_LATENESS,
        "metavar": "HOURS",
        "help": "default: 3",
    },
    "--times-agree": {
        "action": "store_true",
        "help": "copies keep their event's time, so read only those hours",
    },
    "--name": {"required": True, "help": "names the backfill; give it again to resume"},
    "--users": {"help": "Parquet batch of users, with a load_seq column"},
    "--products": {"help": "Parquet batch of products, with a load_seq column"},
    "--schema": {"default": catalog.DEFAULT_SCHEMA, "help": "default: %(default)s"},
    "--as-of": {
        "type": _argparse_type(parse_date),
        "help": "reporting date; default: today",
    },
    "--rows": {
        "type": _parse_positive_int,
        "default": 100,
        "help": "rows to print; default: %(default)s",
    },
    "--target-mb": {
        "type": _parse_positive_int,
        "default": compaction.DEFAULT_FILE_BYTES >> 20,
        "help": "default: %(default)s",
    },
}


def _period_from_args(args: Namespace) -> Period:
    return (
        Period.days(args.date)
        if args.hour is None
        else Period.hour(args.date, args.hour)
    )


def _read_queue_stream(lake: Lake, args: Namespace) -> DataFrame:
    return FileQueue(lake.spark, args.queue, args.segment_rows).stream(args.batch_size)


def _read_dimension_batches(lake: Lake, args: Namespace) -> list[DataFrame | None]:
    return [
        lake.spark.read.parquet(path) if path else None
        for path in (args.users, args.products)
    ]


def _read_dimensions(lake: Lake, args: Namespace) -> Dimensions:
    lake_dims = (
        dimensions.read_dimensions(lake.dimensions)
        if lake.dimensions.complete()
        else None
    )
    if args.jdbc_url:
        jdbc_dims = read_database_dimensions(
            lake.spark, args.jdbc_url, dict(args.jdbc_option), args.jdbc_connections
        )
        return merge_dimensions(jdbc_dims, lake_dims) if lake_dims else jdbc_dims
    if not lake_dims:
        raise SystemExit(
            "the lake has no users and products: run create-dimensions first, or give --jdbc-url"
        )
    return lake_dims


def _ingest(lake: Lake, args: Namespace) -> None:
    """Land queued messages in bronze."""
    if args.json_lines:
        ingest.ingest_lines(
            args.queue, lake, args.every, args.batch_size, args.segment_rows
        )
    else:
        ingest.stream_to_bronze(
            _read_queue_stream(lake, args), lake, args.every
        ).awaitTermination()


def _clean(lake: Lake, args: Namespace) -> None:
    """Rebuild an hour or a date of silver, and quarantine the rejects that arrived in it."""
    silver.build_silver(
        lake.bronze.read, lake.silver, _period_from_args(args), args.lateness
    )
    silver.quarantine_rejects(
        lake.bronze.read, lake.quarantine, _period_from_args(args)
    )


def _repair(lake: Lake, args: Namespace) -> None:
    """Merge recent arrivals into silver, however late they are, and rebuild their dates of gold."""
    backfill.merge_late_arrivals(
        lake.bronze.read,
        lake,
        _read_dimensions(lake, args),
        args.since,
        args.times_agree,
    )


def _rebuild_gold(lake: Lake, args: Namespace) -> None:
    """Rebuild an hour or a date of the three facts."""
    gold.build_gold(
        lake.silver.read,
        lake.gold,
        _read_dimensions(lake, args),
        _period_from_args(args),
    )
    if args.slices:
        gold.publish_session_slices(
            lake.gold, lake.session_slices, _period_from_args(args)
        )


def _backfill(lake: Lake, args: Namespace) -> None:
    """Rebuild silver, gold and the quarantine for a range of dates."""
    backfill.backfill(
        lake.bronze.read,
        lake,
        _read_dimensions(lake, args),
        args.first,
        args.last,
        args.lateness,
    )
    silver.quarantine_rejects(
        lake.bronze.read, lake.quarantine, Period.days(args.first, args.last)
    )


def _backfill_gold(lake: Lake, args: Namespace) -> None:
    """Rebuild gold for a long range of dates, in steps that a later run can resume from."""
    dates = lake.silver.dates(Period.days(args.first, args.last))
    progress = lake.progress(f"backfill-{args.name}")
    backfill.backfill_gold(
        lake.silver.read, lake.gold, _read_dimensions(lake, args), dates, progress
    )


def _create_dimensions(lake: Lake, args: Namespace) -> None:
    """Start the lake's dimensions from an export of the shop's database."""
    exported_dims = Dimensions(
        lake.spark.read.parquet(args.users), lake.spark.read.parquet(args.products)
    )
    dimensions.create_dimensions(lake.dimensions, exported_dims)


def _load_dimensions(lake: Lake, args: Namespace) -> None:
    """Add new users and products to the lake's dimensions. Jobs that read a database see them too."""
    dimensions.load_dimensions(lake.dimensions, *_read_dimension_batches(lake, args))


def _merge_versions(lake: Lake, args: Namespace) -> None:
    """Add versions of users and products to their history, which starts from the current dimensions."""
    if not lake.dimension_history.complete():
        versioning.initialize_histories(
            lake.dimension_history, _read_dimensions(lake, args)
        )
    versioning.merge_into_histories(
        lake.dimension_history, *_read_dimension_batches(lake, args)
    )


def _erase_users(lake: Lake, args: Namespace) -> None:
    """Delete the rows of the listed users from bronze, the quarantine, silver and gold."""
    erase_users(lake, lake.spark.read.parquet(args.ids))


def _refresh_gold(lake: Lake, args: Namespace) -> None:
    """Fill in stored facts whose user or product has become known."""
    gold.fill_missing_gold_attributes(
        [*lake.gold, lake.session_slices], _read_dimensions(lake, args)
    )


def _merge_history(lake: Lake, args: Namespace) -> None:
    """Merge the silver rows that arrived up to the end of a date into the purchase history."""
    products = _read_dimensions(lake, args).products
    history.merge_arrivals_through(
        lake.purchase_history, args.date, lake.silver.read(), products
    )


def _register(lake: Lake, args: Namespace) -> None:
    """Make the facts and the published views queryable by name in the session's catalog."""
    names = catalog.register_gold(lake, args.schema) + catalog.register_views(
        lake, args.schema
    )
    _logger.info("registered %s", ", ".join(names))


def _run_sql(lake: Lake, args: Namespace) -> None:
    """Register the facts and views, and print the result of a Spark SQL statement."""
    _register(lake, args)
    lake.spark.sql(args.statement).show(args.rows, truncate=40)


def _publish_dashboards(lake: Lake, args: Namespace) -> None:
    """Store a new edition of all views and reports."""
    dashboards.publish_dashboards(lake.gold, lake.dashboards, args.as_of)


def _print_report(lake: Lake, args: Namespace) -> None:
    """Print one view or report from the stored facts."""
    dashboards.run_report(lake.gold, args.report, args.as_of).show(
        args.rows, truncate=40
    )


def _compact(lake: Lake, args: Namespace) -> None:
    """Merge the small files of a closed arrival hour or date of bronze."""
    compacted = compaction.compact(
        lake.bronze, _period_from_args(args), args.target_mb << 20
    )
    _logger.info("compacted %d hours", len(compacted))


def _export(lake: Lake, args: Namespace) -> None:
    """Write the bronze events that arrived on a range of dates as JSON lines."""
    export_messages(
        lake.bronze.read(Period.days(args.first, args.last)),
        args.output,
        args.segment_rows,
    )


def _stream_silver(lake: Lake, args: Namespace) -> None:
    """Follow bronze, and keep silver and the quarantine current."""
    layers.stream_to_silver(lake.bronze.stream(), lake, args.every).awaitTermination()


def _stream_deduplicate(lake: Lake, args: Namespace) -> None:
    """Follow bronze, and store it without redeliveries."""
    deduplication.stream_deduplicate(
        lake.bronze.stream(), lake, args.every
    ).awaitTermination()


def _stream_purchases(lake: Lake, args: Namespace) -> None:
    """Follow the queue, and store enriched purchases."""

    def start_query(messages: DataFrame) -> StreamingQuery:
        return layers.stream_purchase_facts(
            messages, lake, lambda: _read_dimensions(lake, args), args.every
        )

    if args.json_lines:
        queue = FileQueue(
            lake.spark,
            lake.progress("purchase-lines"),
            min(args.segment_rows, args.batch_size),
        )
        ingest.stream_spool_lines(
            LineSpool(args.queue, queue), start_query, args.every, args.batch_size
        )
    else:
        start_query(_read_queue_stream(lake, args)).awaitTermination()


def _stream_activity(lake: Lake, args: Namespace) -> None:
    """Follow bronze, and keep hourly activity by device current."""
    aggregates.stream_hourly_activity(
        _read_valid_stream(lake), lake, args.every, args.lateness
    ).awaitTermination()


def _stream_sessions(lake: Lake, args: Namespace) -> None:
    """Follow bronze, and keep the session measures current."""
    aggregates.stream_session_facts(
        _read_valid_stream(lake), lake, args.every, args.lateness
    ).awaitTermination()


def _stream_trending(lake: Lake, args: Namespace) -> None:
    """Follow bronze, and keep the lists of most viewed products current."""
    products = _read_dimensions(lake, args).products
    query = aggregates.stream_trending_products(
        _read_valid_stream(lake), lake, products, args.every, args.lateness
    )
    query.awaitTermination()


def _stream_carts(lake: Lake, args: Namespace) -> None:
    """Follow bronze, and store an alert for each abandoned cart."""
    carts.AbandonedCartDetector(lake, lateness=args.lateness).start(
        _read_valid_stream(lake), args.every
    ).awaitTermination()


def _read_valid_stream(lake: Lake) -> DataFrame:
    """Stream valid events from bronze. Silver is not a safe source because the hourly job overwrites its files."""
    return filter_valid_events(lake.bronze.stream())
