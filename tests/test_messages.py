"""Test payload serialization and parsing against Python's JSON parser."""

import json
import math

import pytest
from pyspark.sql.functions import array_size

from tablecontext.functions import payloads
from tablecontext.operators.checks import check_ranges, conform_to_signature
from tablecontext.plans import callers, messages
from tablecontext.plans.housing import SIGNATURE
from tablecontext.signature import Signature
from tablecontext.sources.local import create_local_df
from tests.support import read_arrow_table, to_tuples

# Synthetic request that the test below corrupts at every character position.
REQUEST_BODY = (
    '{"dataframe_records":[{"MedInc":1.5,"HouseAge":"4","AveRooms":[1,{"a":2}],"AveOccup":-2e3},null,'
    '{"x":"y\\"z","MedInc":true,"houseage":3}],"params":{}}'
)
NOISE_CHARS = '{}[],:"\\ x0.\n\x01'
JSON_SUFFIXES = (
    ',"x":1',
    '},{"y":2',
    "}]]]} junk",
    ",{}",
    "] junk",
    "],[1",
    ',{"_seal":0}]',
    "\x00",
    " \n",
)


def generate_corrupted_variants(text: str) -> set[str]:
    variants = {text + suffix for suffix in JSON_SUFFIXES}
    for pos in range(len(text) + 1):
        variants |= {text[:pos], text[:pos] + text[pos + 1 :], text + text[pos:]}
        variants |= {
            text[:pos] + noise + text[pos + skip :]
            for noise in NOISE_CHARS
            for skip in (0, 1)
        }
    return variants


def parse_json_field(text: str, field: str) -> object:
    try:
        return json.loads(text)[field]
    except (ValueError, KeyError, TypeError):
        return None


def parse_request_records(body: str) -> list[list] | None:
    records = parse_json_field(body, "dataframe_records")
    if not isinstance(records, list):
        return None
    objects = [record if isinstance(record, dict) else {} for record in records]
    return [
        [
            obj[key] if type(obj.get(key)) in (int, float) else None
            for key in SIGNATURE.keys
        ]
        for obj in objects
    ]


def test_corrupted_request_parsing_matches_python_json(spark):
    df = create_local_df(
        spark,
        [(body,) for body in generate_corrupted_variants(REQUEST_BODY)],
        "body string",
    )
    parsed_cols = payloads.parse_request("body", SIGNATURE), payloads.array_length(
        "body", payloads.RECORDS
    )
    for body, records, length in df.select("body", *parsed_cols).collect():
        expected = parse_request_records(body)
        assert (
            records and [list(record or [None] * 4) for record in records]
        ) == expected, body
        assert length == (None if expected is None else len(expected)), body


def test_corrupted_response_and_tool_argument_parsing_matches_python_json(spark):
    texts = generate_corrupted_variants(
        '{"predictions":[1.5,{"forecast":2},"x"]}'
    ) | generate_corrupted_variants('{"HouseAge":"4","MedInc":1.5}')
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    parsed_cols = (
        array_size(payloads.parse_response("text")),
        payloads.parse_record("text", SIGNATURE)["medinc"],
    )
    for text, n_items, income in df.select("text", *parsed_cols).collect():
        items = parse_json_field(text, "predictions")
        assert (n_items, income) == (
            items and len(items),
            parse_json_field(text, "MedInc"),
        ), text


def test_forecasts_round_trip_exactly(spark):
    finite = [0.1 + 0.2, 0.0, -1.5, 5e-324, 1e-5, 2e23, 1.7976931348623157e308]
    df = create_local_df(
        spark,
        [(value,) for value in [*finite, None, math.nan, -math.inf]],
        "prediction double",
    )
    encoded = df.select(payloads.encode_forecast("prediction").alias("text"))
    texts, decoded = zip(
        *to_tuples(encoded.select("text", payloads.decode_forecast("text")))
    )
    assert [text and json.loads(text) for text in texts] == [
        {"forecast": value} for value in finite
    ] + [None] * 3
    assert list(decoded) == finite + [None] * 3


@pytest.mark.parametrize(
    "job", [messages.encode_forecast, callers.publish_forecast_function]
)
def test_forecast_json_contains_only_forecast_field(spark, awkward, job):
    for text, forecast in to_tuples(
        job(spark, awkward).select("forecast_json", "forecast")
    ):
        assert (text and json.loads(text)) == (
            None if forecast is None else {"forecast": forecast}
        )


def test_request_bodies_contain_cases_in_id_order(spark, awkward):
    cases = read_arrow_table(awkward, "check_cases").sort_by("case_id").to_pylist()
    for batch in messages.batch_rows_into_requests(spark, awkward).collect():
        records = [
            {
                field.key: (
                    case[field.column]
                    if math.isfinite(case[field.column] or 0)
                    else None
                )
                for field in SIGNATURE
            }
            for case in cases
            if case["model_name"] == batch.model_name
            and batch.first_case_id <= case["case_id"] <= batch.last_case_id
        ]
        assert json.loads(batch.request_body) == {"dataframe_records": records}


def test_conform_to_signature_casts_values_or_reports_rejection_reason(spark):
    expected = {
        " +1.5e1 ": (15, None),
        "5.": (5, None),
        "-.5": (-0.5, None),
        "1e-999": (0, None),
    }
    expected |= dict.fromkeys([None, "", "  "], (None, "null:x"))
    expected |= dict.fromkeys(
        ["NaN", "-inf", "+Infinity", "1e999"], (None, "not_finite:x")
    )
    non_numeric = ["1,5", "１", "1d", "1\t", "1\n", "e5", ".", "9" * 50_000 + "x"]
    expected |= dict.fromkeys(non_numeric, (None, "not_numeric:x"))
    df = create_local_df(
        spark, [(raw, raw) for raw in expected], "typed string, x string"
    )
    assert {
        raw: (x, reason)
        for raw, x, reason in to_tuples(conform_to_signature(df, Signature.of("x")))
    } == expected


def test_range_check_has_inclusive_bounds_and_reports_three_decimals(spark):
    rows = [
        (n, value, 1.0, 2.0)
        for n, value in enumerate([1.0, 2.0, 2.00149, None, math.nan])
    ]
    checked = check_ranges(
        create_local_df(
            spark, rows, "id long, prediction double, lo double, hi double"
        ),
        "id",
    ).collect()
    assert [row.status for row in checked] == ["OK", "OK", "WARN", "WARN", "WARN"]
    assert (
        checked[2].report == "WARN: case 2 predicted 2.001, plausible from 1.0 to 2.0"
    )
    assert checked[3].report == "WARN: case 3 predicted null, plausible from 1.0 to 2.0"
