"""Convert between JSON messages and typed event rows."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    explode,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from shoptrail import schemas
from shoptrail.functions.numbers import finite_or_null
from shoptrail.functions.times import utc_date, utc_hour

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process so it cannot collide with message content.
_SENTINEL = uuid.uuid4().hex

# Matches a JSON number whose digits or exponent may exceed the precision or range of a double.
_HIGH_PRECISION_PATTERN = r"-?(?:[\d.]{17}|[\d.]++[eE][+-]?\d{3})"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_LONG_NUMBER_PATTERN = rf"(?={_HIGH_PRECISION_PATTERN}){_NUMBER_PATTERN}(?=\s*+[,\]}}])"
_NUMERIC_KEYS = "|".join(
    name for name, sql_type in schemas.MESSAGE.items() if sql_type != "string"
)
_OTHER_TOKEN_PATTERN = rf'"(?:{_NUMERIC_KEYS})"\s*+:\s*+{_NUMBER_PATTERN}|"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LONG_NUMBER_PATTERN}){_NUMBER_PATTERN}'


def parse_json_object(
    messages: DataFrame, body: Column, sql_type: str, output_col: str
) -> DataFrame:
    """Parse ``body`` into ``output_col`` as ``sql_type`` (a map or message struct).

    The result is null unless ``body`` is exactly one JSON object. Spark's parser ignores trailing content and
    reports type mismatches the same way as malformed JSON. Parsing ``[<body>,<sentinel>]`` distinguishes
    these cases, because the parser only reaches the sentinel if the body is well-formed.
    The result passes through ``explode`` so that downstream filters do not trigger repeated parsing.
    """
    wrapped_json = concat(lit("["), body, lit(f',{{"event_id":"{_SENTINEL}"}}]'))
    values = col("_values")
    is_single_object = (size(values) == 2) & (get(values, 1)["event_id"] == _SENTINEL)
    parsed = explode(array(from_json(wrapped_json, f"array<{sql_type}>", _STRICT_JSON)))
    return (
        messages.withColumn("_values", parsed)
        .withColumn(output_col, when(is_single_object, get(values, 0)))
        .drop("_values")
    )


def decode_events(messages: DataFrame, body: str = "body") -> DataFrame:
    """Parse the JSON in ``body``, adding the typed message fields and a ``malformed`` flag.

    Unknown keys are ignored. An invalid value in a numeric field becomes null without affecting other fields.
    Non-string values in a string field are kept as compact JSON, with high-precision numbers preserved verbatim.
    A body that is not a JSON object yields null for every field; invalid input never fails the job.
    """
    wire_types = {
        name: "string" if sql_type == "string" else "double"
        for name, sql_type in schemas.MESSAGE.items()
    }
    parsed_df = parse_json_object(
        messages,
        _quote_long_numbers(col(body)),
        f"struct<{schemas.to_ddl(wire_types)}>",
        "_message",
    )
    fields = (
        _cast_field(f"_message.{name}", sql_type, name)
        for name, sql_type in schemas.MESSAGE.items()
    )
    return parsed_df.select(
        *messages.columns, *fields, col("_message").isNull().alias("malformed")
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event as a single-line JSON ``message``, including null fields. NaN and infinity become null."""
    fields = (
        finite_or_null(col(name)).alias(name) if sql_type == "double" else col(name)
        for name, sql_type in schemas.MESSAGE.items()
    )
    return events.select(
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("message")
    )


def add_ingest_time(events: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    """Add ``ingest_time``, which defaults to the batch timestamp, along with its UTC date and hour."""
    timestamped_df = events.withColumn(
        "ingest_time", current_timestamp() if ingest_time is None else ingest_time
    )
    return timestamped_df.withColumns(
        {"ingest_date": utc_date("ingest_time"), "ingest_hour": utc_hour("ingest_time")}
    )


def deliveries_to_bronze(deliveries: DataFrame) -> DataFrame:
    """Convert each queue delivery to a bronze row, keeping the raw body. Supports streaming DataFrames."""
    return add_ingest_time(decode_events(deliveries), col("delivered_at")).select(
        *schemas.BRONZE
    )


def events_to_bronze(events: DataFrame) -> DataFrame:
    """Convert already decoded events to bronze rows, with nulls for the unavailable delivery metadata and raw body."""
    null_columns = {name: lit(None) for name in ("delivery_id", "malformed", "body")}
    return schemas.conform_to_schema(
        add_ingest_time(events, col("ingest_time")).withColumns(null_columns),
        schemas.BRONZE,
    )


def _quote_long_numbers(body: Column) -> Column:
    """Quote long numbers as sentinel-delimited strings, since Spark would lose digits converting them via a double."""
    quoted = regexp_replace(
        body,
        rf"\G((?:{_OTHER_TOKEN_PATTERN})*+)({_LONG_NUMBER_PATTERN})",
        f'$1"{_SENTINEL}$2{_SENTINEL}"',
    )
    return when(body.rlike(rf"[:,\[]\s*+{_HIGH_PRECISION_PATTERN}"), quoted).otherwise(
        body
    )


def _cast_field(value: str, sql_type: str, name: str) -> Column:
    """Cast a field in a single SQL expression to minimize JVM round trips, since every consumer rebuilds the decoder."""
    if sql_type == "int":
        return expr(
            f"if({value} = rint({value}), try_cast({value} AS int), NULL) AS {name}"
        )
    if sql_type == "double":
        return expr(f"if(abs({value}) < double('inf'), {value}, NULL) AS {name}")
    # Use replace() because a regex per field would make the generated method too large for the JVM to compile.
    return expr(
        f"""replace(replace(replace({value}, '"{_SENTINEL}'), '{_SENTINEL}"'), '{_SENTINEL}') AS {name}"""
    )
