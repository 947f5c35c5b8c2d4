"""Tests for event validation and the upload endpoints. All IDs, tokens and malformed bodies are synthetic."""

import json

import pytest

from tests.rough_data import FIRST_DAY, to_arrow_table, make_event, to_micros, written
from tracelake.operators.validation import validate_events
from tracelake.sources.http_bodies import BULK_ENDPOINT, UNARY_ENDPOINT, parse_bodies

ID = "0a1b2c3d-0000-4000-8000-00000000ABCD"
NOW = to_micros(FIRST_DAY)

VALIDATION_CASES = {
    "none": ({}, None),
    "blank parent": ({"parent_span_id": " \t"}, None),
    "five minutes ahead": ({"timestamp_us": NOW + 300_000_999}, None),
    "five minutes behind": ({"timestamp_us": NOW - 300_000_000}, None),
    "end without service": ({"event_kind": "END", "service_name": None}, None),
    "blank span": ({"span_id": " ", "trace_id": "x"}, "invalid span_id"),
    "numeric span": ({"span_id": "4711", "trace_id": "x"}, "span_id format is invalid"),
    "span with a line break": ({"span_id": ID + "\n"}, "span_id format is invalid"),
    "empty trace": ({"trace_id": "", "parent_span_id": "x"}, "trace_id is not valid"),
    "padded parent": (
        {"parent_span_id": f" {ID}", "timestamp_us": 0},
        "parent span id format is invalid",
    ),
    "a millisecond too far ahead": (
        {"timestamp_us": NOW + 300_001_000},
        "please verify system time",
    ),
    "a microsecond too far behind": (
        {"timestamp_us": NOW - 300_000_001},
        "please verify system time",
    ),
    "unset clock": (
        {"timestamp_us": 0, "service_name": ""},
        "please verify system time",
    ),
    "start without service": ({"service_name": ""}, "service name is invalid"),
}


@pytest.fixture(scope="module")
def errors(spark):
    valid_event = make_event(
        ID, "START", trace_id=ID, timestamp_us=NOW, service_name="web"
    )
    events_df = spark.createDataFrame(
        to_arrow_table(
            "span_events",
            written(
                *(valid_event | overrides for overrides, _ in VALIDATION_CASES.values())
            ),
        )
    )
    return {
        list(VALIDATION_CASES)[row.record_id]: row.error_message
        for row in validate_events(events_df).collect()
    }


@pytest.mark.parametrize("fault", VALIDATION_CASES)
def test_validation_reports_first_failing_check(fault, errors):
    assert errors[fault] == VALIDATION_CASES[fault][1]


BOTH = {UNARY_ENDPOINT, BULK_ENDPOINT}
BULK_ONLY = {BULK_ENDPOINT}
NEITHER = set()
MESSAGES = {
    "empty": ({}, BOTH),
    "camel case": ({"spanId": "a", "logEvent": {"eventId": "7", "level": 4}}, BOTH),
    "nulls": (
        {"span_id": None, "start_event": None, "end_event": {"event_id": None}},
        BOTH,
    ),
    "largest number": (
        {"timestamp": 2**63 - 1, "internalSpanRefNumber": str(2**63 - 1)},
        BOTH,
    ),
    "unknown name": ({"thread": None}, BULK_ONLY),
    "unknown name deep down": ({"start_event": {"json_string": "{}"}}, BULK_ONLY),
    "number too large": ({"timestamp": 2**63}, NEITHER),
    "negative number": ({"timestamp": -1}, NEITHER),
    "fraction": ({"timestamp": 1.5}, NEITHER),
    "number for text": ({"trace_context": {"trace_id": 1}}, NEITHER),
    "text for a message": ({"start_event": "{}"}, NEITHER),
    "array for a message": ({"trace_context": []}, NEITHER),
    "lower-case level": ({"log_event": {"level": "warn"}}, NEITHER),
    "level out of range": ({"log_event": {"level": 5}}, NEITHER),
    "two events": ({"start_event": {}, "endEvent": {}}, NEITHER),
}


@pytest.fixture(scope="module")
def accepted(spark):
    requests = [
        (
            case,
            endpoint,
            json.dumps(
                {"span_data": [message] if endpoint == BULK_ENDPOINT else message}
            ),
        )
        for case, (message, _) in MESSAGES.items()
        for endpoint in BOTH
    ]
    return (
        parse_bodies(
            spark.createDataFrame(requests, ["label", "endpoint", "body_text"])
        )
        .filter("accepted")
        .collect()
    )


@pytest.mark.parametrize("case", MESSAGES)
def test_message_is_accepted_by_expected_endpoints(case, accepted):
    assert {row.endpoint for row in accepted if row.label == case} == MESSAGES[case][1]


def test_json_numbers_are_parsed_by_value_regardless_of_notation(spark):
    expected = {"1e3": 1000, "1000.0": 1000, "1.5E1": 15, "-0": 0} | dict.fromkeys(
        ["1e-30", "1e19", '"1e3"', "true"]
    )
    requests = [
        (text, UNARY_ENDPOINT, f'{{"span_data":{{"timestamp":{text}}}}}')
        for text in expected
    ]
    parsed_df = parse_bodies(
        spark.createDataFrame(requests, ["text", "endpoint", "body_text"])
    )
    assert (
        dict(parsed_df.selectExpr("text", "span_data[0].timestamp_us").collect())
        == expected
    )
