"""Tests that input exceeding parser or numeric limits is either parsed or rejected with a specific reason.
All test data is synthetic.
"""

import json

import pytest
from pyspark.errors import PySparkException

from tests.rough_data import (
    FIRST_DAY,
    write_table_file,
    to_arrow_table,
    make_event,
    written,
)
from tests.scenarios import make_event_row
from tracelake.operators import call_trees, metadata, uploads
from tracelake.plans import services, streams
from tracelake.sources.http_bodies import BULK_ENDPOINT
from tracelake.sources.json_values import MAX_DEPTH, load
from tracelake.sources.store import Outputs


def make_nested_json(depth):
    return "[" * depth + "]" * depth


WELL_FORMED = {
    "deep": make_nested_json(1_100),
    "deeper": make_nested_json(30_000),
    "long text": json.dumps("x" * 21_000_000),
    "long number": "9" * 5_000,
}
EXTRAS = WELL_FORMED | {
    "too deep": make_nested_json(2 * MAX_DEPTH),
    "cut": make_nested_json(1_100)[:-1],
}
# Syntax errors to nest deeper than the VARIANT depth limit.
MALFORMED_FRAGMENTS = ["{'a':1}", "1,", "NaN", '"\\x"', "}{", '"\n"']


def with_extra_field(fields, extra_json):
    return f'{json.dumps(fields)[:-1]},"extra":{extra_json}}}'


def test_bulk_upload_accepts_large_unknown_fields(spark):
    bodies = (
        with_extra_field(
            {"span_data": [{"span_id": case, "start_event": {}}]}, EXTRAS[case]
        )
        for case in EXTRAS
    )
    defaults = {"received_at": FIRST_DAY, "endpoint": BULK_ENDPOINT}
    posts = to_arrow_table(
        "http_uploads",
        [
            defaults | {"request_id": i, "body_text": body}
            for i, body in enumerate(bodies)
        ],
    )
    result = uploads.ingest_http_posts(spark.createDataFrame(posts))
    assert {row.span_id for row in result.events.collect()} == set(WELL_FORMED)
    reasons = [row.reason for row in result.quarantine.orderBy("request_id").collect()]
    assert reasons == ["Too large to read", "Invalid request"]


def test_metadata_validation_flags_deep_syntax_errors_and_oversized_keys(events):
    json_strings = [
        f'{{"a":{"[" * 1_100}{fragment}{"]" * 1_100}}}'
        for fragment in MALFORMED_FRAGMENTS
    ]
    json_strings.append(json.dumps({"n" * 60_000: 1}))
    violations_df = metadata.find_rule_violations(
        events(*(make_event("a", "START", metadata_json=text) for text in json_strings))
    ).orderBy("record_id")
    assert [row.problem for row in violations_df.collect()] == ["not_json"] * len(
        MALFORMED_FRAGMENTS
    ) + ["too_large"]


def test_key_profile_reports_excessive_nesting_as_too_deep(events):
    profile_df = metadata.profile_keys(
        events(
            make_event(
                "a",
                "START",
                metadata_json=with_extra_field({"a": 1}, EXTRAS["too deep"]),
            )
        )
    )
    assert profile_df.select("key_path", "value_type", "n_records").collect() == [
        ("", "too_deep", 1)
    ]


def test_uploaded_number_in_scientific_notation_keeps_full_precision(spark):
    fields_by_case = {
        "exact": '"timestamp":9007199254740993e0',
        "fraction": '"timestamp":9007199254740993e-1',
        "text": '"service_name":1234567890123456e0',
    }
    body_template = (
        '{{"span_data":[{{"span_id":"{}","start_event":{{"event_id":1e3}},{}}}]}}'
    )
    bodies = (body_template.format(*case) for case in fields_by_case.items())
    defaults = {"received_at": FIRST_DAY, "endpoint": BULK_ENDPOINT}
    posts = to_arrow_table(
        "http_uploads",
        [
            defaults | {"request_id": i, "body_text": body}
            for i, body in enumerate(bodies)
        ],
    )
    accepted_df = uploads.ingest_http_posts(spark.createDataFrame(posts)).events.select(
        "span_id", "event_id", "timestamp_us"
    )
    assert accepted_df.collect() == [("exact", 1000, 2**53 + 1)]


def test_sum_overflowing_bigint_stays_exact_until_final_step_raises(
    spark, events, tmp_path
):
    timestamps = {"START": 1, "END": 2**62 + 1}
    rows = [
        make_event(span, kind, ts, timestamp_us=ts, service_name="web")
        for span in "abc"
        for kind, ts in timestamps.items()
    ]
    assert call_trees.aggregate_call_paths(events(*rows)).first().total_us == 3 * 2**62

    write_table_file(tmp_path, "span_events", written(*rows))
    outputs = Outputs(spark, str(tmp_path / "out"))
    with pytest.raises(PySparkException, match="exceeds a bigint"):
        services.service_health_rollup(spark, str(tmp_path), outputs.path).collect()
    assert {
        row.total_us for row in outputs.table("service_health").read().collect()
    } == {3 * 2**62}
