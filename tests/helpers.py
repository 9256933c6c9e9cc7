"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.operators.facts import get_distinct_events
from shoptrail.operators.messages import events_to_bronze
from shoptrail.sources.table import Table

# Make small tables behave like large ones: disable broadcast joins and lower the skew threshold to a few kilobytes.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    "spark.sql.shuffle.partitions": "32",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def utc_timestamp(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2025-03-28 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-03-28 {text}"
    ).replace(tzinfo=UTC)


def make_arrow_table(records: Iterable[Mapping], schema: schemas.Schema) -> pa.Table:
    """Build an Arrow table from records, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(records),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, records: Iterable[Mapping], schema: schemas.Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema))


def make_event(
    event_id: str | None,
    event_type: str | None,
    time: str,
    arrival: str | None = None,
    **fields,
) -> dict:
    """Build a bronze or silver event record. The ingest time defaults to the event time."""
    event_time = utc_timestamp(time)
    ingest_time = utc_timestamp(arrival or time)
    return {
        "event_id": event_id,
        "event_type": event_type,
        "event_time": event_time.isoformat(),
        "event_time_ts": event_time,
        "ingest_time": ingest_time,
        "ingest_time_ts": ingest_time,
        **fields,
    }


def make_bronze_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    return events_to_bronze(make_df(spark, records, schemas.INGESTED_EVENT))


def make_silver_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    return make_df(spark, records, schemas.TIMESTAMPED_EVENT)


def make_events_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    return get_distinct_events(make_silver_df(spark, *records))


def make_deliveries_df(
    spark: SparkSession, *bodies: str, arrival: str = "10:00", first_id: int = 0
) -> DataFrame:
    numbered_bodies = enumerate(bodies, start=first_id)
    records = (
        {
            "delivery_id": delivery_id,
            "delivered_at": utc_timestamp(arrival),
            "body": body,
        }
        for delivery_id, body in numbered_bodies
    )
    return make_df(spark, records, schemas.DELIVERY)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows((result.select(*columns) if columns else result).collect())


def column(result: DataFrame, name: str) -> list:
    return [value for (value,) in rows(result, name)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    dtypes = [str(dtype).lower() for dtype in expected.types]
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(result: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written by its jobs."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_data_files(table: Table, partition: str = "") -> set[Path]:
    """Return the Parquet files of a table or one of its partitions, excluding staging files."""
    directory = Path(table.path.removeprefix("file:"), partition)
    parquet_files = directory.rglob("*.parquet")
    return {
        path
        for path in parquet_files
        if not any(part.startswith("_") for part in path.relative_to(directory).parts)
    }


@contextmanager
def crash_after(
    target_class: type, method_name: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Patch a method to raise right after it completes, and assert that the block fails with that error."""
    original = getattr(target_class, method_name)

    def call_then_raise(*args, **kwargs):
        result = original(*args, **kwargs)
        if when(*args):
            raise RuntimeError("staged crash")
        return result

    with patch.object(target_class, method_name, call_then_raise), pytest.raises(
        Exception, match="staged crash"
    ):
        yield


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> list[tuple]:
        return [
            (
                value is not None,
                f"{value + 0:.6e}" if isinstance(value, float) else value,
            )
            for value in record
        ]

    return sorted(map(tuple, records), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
