"""Tests for message decoding and encoding. The malformed payloads are synthetic test data."""

import json
import math

from pyspark.sql.functions import col, expr

from shoptrail import schemas
from shoptrail.operators.cleaning import get_rejected_events
from shoptrail.operators.messages import decode_events, deliveries_to_bronze
from shoptrail.plans.queries import export_events_as_messages
from shoptrail.quality.profiling import profile_schema_drift
from shoptrail.sources.extract import Extract
from tests.helpers import assert_same_rows, make_deliveries_df, get_executed_plan, rows


def test_body_other_than_single_json_object_is_malformed_with_null_fields(spark):
    bodies = [
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        '[{"event_id":"a"}]',
        "{'event_id':'a'}",
        '{"event_id":"a",}',
    ]
    bodies += [
        '{"event_id":"a"',
        '{"quantity":"two","event_id":"a',
        '{"event_id":"a","items":[1',
    ]
    bodies += [
        '{"event_id":"a"} x',
        '{"event_id":"a"}]',
        '{"event_id":"a"},{}',
        '{"event_id":"a","amount":NaN}',
    ]
    bodies += [
        '{"event_id":"a"},null] junk',
        '{"event_id":"a"},{"event_id":"b"}] junk',
        '{"ip":01.00000000000000001}',
    ]
    assert profile_schema_drift(make_deliveries_df(spark, *bodies)).isEmpty()
    decoded_df = decode_events(make_deliveries_df(spark, *bodies))
    assert rows(decoded_df, "malformed", *schemas.MESSAGE) == [
        (True, *[None] * len(schemas.MESSAGE))
    ] * len(bodies)


def test_invalid_numeric_value_becomes_null_without_affecting_other_fields(spark):
    values = ['"3"', "true", "[3]", '{"amount":3}', '"NaN"', "1e999", "null"]
    bodies = [
        f'{{"event_id":"a","quantity":{value},"amount":{value},"city":"z"}}'
        for value in values
    ]
    decoded_df = decode_events(make_deliveries_df(spark, *bodies))
    assert set(
        rows(decoded_df, "malformed", "event_id", "quantity", "amount", "city")
    ) == {(False, "a", None, None, "z")}


def test_integer_field_accepts_only_whole_numbers_in_range(spark):
    bodies = [
        f'{{"quantity":{value}}}'
        for value in ("-2147483648", "2147483648", "1.5", "2.0")
    ]
    decoded_df = decode_events(make_deliveries_df(spark, *bodies))
    assert rows(decoded_df, "delivery_id", "quantity") == [
        (0, -(2**31)),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_string_fields_preserve_strings_and_serialize_other_values_as_compact_json(
    spark,
):
    body = '{"City": "no", "city": " \\u00c9 ", "items": [1, {"b" : true}], "ip": 404, "extra": {"user_id": "no"}}'
    decoded_df = decode_events(make_deliveries_df(spark, body))
    assert rows(decoded_df, "city", "items", "ip", "user_id") == [
        (" É ", '[1,{"b":true}]', "404", None)
    ]


def test_string_fields_preserve_numbers_beyond_double_range_or_precision(spark):
    long_decimal = "0.12345678901234567890123"
    body = f'{{"ip": 1e999, "amount": {long_decimal}, "items": [-{long_decimal}, {{"k": {long_decimal}}}, 2.5], "city": "\\": {long_decimal},"}}'
    assert rows(
        decode_events(make_deliveries_df(spark, body)), "ip", "amount", "items", "city"
    ) == [
        (
            "1e999",
            float(long_decimal),
            f'[-{long_decimal},{{"k":{long_decimal}}},2.5]',
            f'": {long_decimal},',
        )
    ]


def test_duplicate_key_uses_last_value_and_is_counted_once(spark):
    deliveries_df = make_deliveries_df(
        spark, '{"city": 1, "x": {"nested": 1, "nested": "\\":"}, "city": "last"}'
    )
    assert rows(decode_events(deliveries_df), "city") == [("last",)]
    drift = rows(
        profile_schema_drift(deliveries_df),
        "field_name",
        "json_type",
        "in_schema",
        "deliveries",
    )
    assert drift == [("city", "string", True, 1), ("x", "object", False, 1)]


def test_long_value_is_not_truncated(spark):
    text = 'a "quoted" word\n' * 100_000
    deliveries_df = make_deliveries_df(
        spark, json.dumps({"items": text, "amount": 0.1 + 0.2})
    )
    assert rows(decode_events(deliveries_df), "items", "amount") == [(text, 0.1 + 0.2)]
    assert rows(profile_schema_drift(deliveries_df), "json_type") == [
        ("number",),
        ("string",),
    ]
    truncated_df = deliveries_df.withColumn(
        "body", expr("left(body, length(body) - 100)")
    )
    assert profile_schema_drift(truncated_df).isEmpty()


def test_filters_on_decoded_fields_do_not_reparse_body(spark, sample_dir):
    rejected_df = get_rejected_events(
        deliveries_to_bronze(Extract(spark, sample_dir).deliveries())
    )
    assert (
        get_executed_plan(rejected_df.filter(col("city") != "")).count("from_json") == 1
    )


def test_exported_messages_round_trip(spark, data_dir):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    expected = [
        tuple(map(nullify_non_finite, row))
        for row in Extract(spark, data_dir).bronze().select(*schemas.MESSAGE).collect()
    ]
    exported = export_events_as_messages(spark, data_dir).collect()
    assert_same_rows((row[:-1] for row in exported), expected)
    for row in exported:
        assert "\n" not in row.message and "\r" not in row.message
        assert list(json.loads(row.message).items()) == list(
            zip(schemas.MESSAGE, row[:-1])
        )
