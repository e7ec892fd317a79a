"""Tests for payload decoding. Malformed payloads are synthetic test data."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from ratehouse.analytics.payloads import profile_payload_fields
from ratehouse.functions.times import (
    offset_minutes,
    parse_timestamp,
    parse_iso_local_time,
)
from ratehouse.operators.records import decode, json_records
from tests.helpers import assert_rows, get_final_plan, create_df, responses

INVALID_JSON_PAYLOADS = [
    *(
        None,
        "",
        "  ",
        "oops",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{}],[{}",
        "1,2",
    ),
    *(
        '{"a": NaN}',
        '{"a": Infinity}',
        '{"a": 1,}',
        "[{},]",
        "{a: 1}",
        "{'a': 1}",
        '{"a": +1}',
    ),
    *(
        '{"a": 01}',
        '{"a": 1.}',
        "{} // note",
        '{"a": "\t"}',
        '{"a": "\\x"}',
        "\N{BOM}{}",
        '"open',
    ),
]
BAD_SHAPE_PAYLOADS = [
    "null",
    "7",
    '"{}"',
    "true",
    "[1]",
    "[null]",
    "[{}, []]",
    "[[{}]]",
    '[{}, "{}"]',
]
VALID_PAYLOADS = [
    "{}",
    "[]",
    " [ {} , {} ]\r\n",
    '{"a": 1, "a": 2}',
    '{"a": 1e999}',
    '{"": [null]}',
]


def test_decode_accepts_only_single_object_or_array_of_objects(spark):
    reasons = {
        "not_json": INVALID_JSON_PAYLOADS,
        "bad_shape": BAD_SHAPE_PAYLOADS,
        None: VALID_PAYLOADS,
    }
    decoded_df = decode(
        responses(spark, *INVALID_JSON_PAYLOADS, *BAD_SHAPE_PAYLOADS, *VALID_PAYLOADS)
    )
    expected = [
        (payload, reason)
        for reason, payloads in reasons.items()
        for payload in payloads
    ]
    assert_rows(decoded_df.select("payload", "reason"), expected)


def test_decode_reports_first_matching_rejection_reason(spark):
    cases = [
        (500, "reset", "x", "connection"),
        (200, "", "{}", "connection"),
        (None, None, "{}", "connection"),
        (400, None, "x", "http_status"),
        (399, None, "{}", None),
    ]
    responses_df = create_df(
        spark,
        [case[:3] for case in cases],
        "http_status int, error_text string, payload string",
    )
    assert_rows(decode(responses_df).drop("records"), cases)


def test_filter_does_not_reparse_payload(spark):
    rejected_df = decode(responses(spark, "{}")).where("reason IS NOT NULL")
    assert get_final_plan(rejected_df).count("parseJson") == 1


def test_field_profiling_traverses_nested_objects_but_not_arrays(spark):
    nested = {"end": [{"hidden": 1}]}
    for _ in range(40):
        nested = {"n": nested}
    profile_df = profile_payload_fields(responses(spark, [nested, nested, {"N": None}]))
    expected = [(".".join("n" * depth), "object", 2) for depth in range(1, 41)]
    expected += [("n." * 40 + "end", "array", 2), ("N", "null", 1)]
    assert_rows(profile_df.select("field_path", "json_type", "occurrences"), expected)


def test_iso_parsing_preserves_local_time_and_extracts_utc_offset(spark):
    cases = [
        ("2024-03-10T02:30:00.000Z", datetime(2024, 3, 10, 2, 30), 0),
        ("2024-01-01T22:30:00-03:00", datetime(2024, 1, 1, 22, 30), -180),
        ("2024-01-01T22:30:00.5-00:30", datetime(2024, 1, 1, 22, 30, 0, 500000), -30),
        ("2024-01-01T22:30:00", datetime(2024, 1, 1, 22, 30), None),
        ("2024-02-30T00:00:00", None, None),
        ("0000-01-01T00:00:00", None, None),
        (" 2024-01-01T22:30:00", None, None),
        ("2024-01-01", None, None),
    ]
    text_df = create_df(spark, [case[:1] for case in cases], "text string")
    assert_rows(
        text_df.select("text", parse_iso_local_time("text"), offset_minutes("text")),
        cases,
    )


def test_parse_timestamp_preserves_null_and_raises_on_invalid_input(spark):
    null_string = lit(None).cast("string")
    assert spark.range(1).select(parse_timestamp(null_string)).first()[0] is None
    with pytest.raises(PySparkException, match="not a timestamp: x"):
        spark.range(1).select(parse_timestamp(lit("x"))).collect()
