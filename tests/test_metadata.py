"""Tests for extracting keys from event metadata. All JSON strings, including the malformed ones, are synthetic."""

import json

import pytest

from tests.rough_data import make_event
from tracelake.functions.metadata import (
    SIGNAL_KEY_SETTING,
    with_metadata_keys,
    with_signal,
)
from tracelake.functions.sql import literal
from tracelake.operators import metadata
from tracelake.session import apply_default_settings

LONG_TEXT = "x" * 200_000

APP_VERSIONS = {
    "nested": ('{"app":{"version":"2.1"}}', "2.1"),
    "flat": ('{"app.version":"2.1"}', "2.1"),
    "nested wins": ('{"app.version":"flat","app":{"version":"nested"}}', "nested"),
    "any member hides the flat key": ('{"app":null,"app.version":"flat"}', None),
    "names are case-sensitive": ('{"App":{"version":"2"}}', None),
    "escaped name": ('{"app":{"\\u0076ersion":"2"}}', "2"),
    "outer white space": (' \n{"app.version":"2"}\t', "2"),
    "repeated other name": ('{"a":1,"a":2,"app.version":"2"}', "2"),
    "whole number": ('{"app.version":7}', "7"),
    "fraction as written": ('{"note":"a: 1.50, b","app.version": 1.10 }', "1.10"),
    "exponent as written": ('{"app.version":1E3}', "1E3"),
    "negative zero as written": ('{"app.version":-0}', "-0"),
    "many digits as written": ('{"app.version":' + "9" * 50 + "}", "9" * 50),
    "digits inside text stay": (
        '{"n":1.50,"app.version":"\\" 1.50, 2]"}',
        '" 1.50, 2]',
    ),
    "boolean": ('{"app.version":true}', "true"),
    "text that looks like an object": ('{"app.version":"{}"}', "{}"),
    "long text stays whole": ('{"app.version":"' + LONG_TEXT + '","n":1.0}', LONG_TEXT),
    "null": ('{"app.version":null}', None),
    "array": ('{"app.version":["2"]}', None),
    "object": ('{"app.version":{"major":2}}', None),
    "trailing text": ('{"app.version":"2"} x', None),
    "second value": ('{"app.version":"2"},1', None),
    "stray bracket": ('{"app.version":"2"}]', None),
    "trailing comma": ('{"app.version":"2",}', None),
    "single quotes": ("{'app.version':'2'}", None),
    "not a number": ('{"n":NaN,"app.version":"2"}', None),
    "leading zero": ('{"n":01.5,"app.version":"2"}', None),
    "number as a name": ('{"n":1.5,2:3,"app.version":"2"}', None),
    "cut": ('{"app.version":"2"', None),
    "inside an array": ('[{"app.version":"2"}]', None),
}


@pytest.fixture(scope="module")
def versions(spark):
    metadata_df = spark.createDataFrame(
        [(case, text) for case, (text, _) in APP_VERSIONS.items()],
        ["case", "metadata_json"],
    )
    return dict(
        with_metadata_keys(metadata_df, version="app.version")
        .select("case", "version")
        .collect()
    )


@pytest.mark.parametrize("case", APP_VERSIONS)
def test_extracts_metadata_value(case, versions):
    assert versions[case] == APP_VERSIONS[case][1]


def test_signal_key_is_configurable_per_session(spark):
    session = apply_default_settings(spark.newSession())
    session.conf.set(SIGNAL_KEY_SETTING, "shop.mark")
    metadata_df = session.createDataFrame(
        [('{"shop":{"mark":"END_TRACE"},"trace.signal":"x"}',)], ["metadata_json"]
    )
    assert with_signal(metadata_df).first().signal == "END_TRACE"


@pytest.mark.parametrize(
    ("key", "name"),
    [
        ("app.minOSVersion", "app_min_os_version"),
        ("app.buildNo", "app_build_no"),
        ("http.content_type", "http_content_type"),
    ],
)
def test_converts_key_to_snake_case_column_name(key, name):
    assert metadata.to_column_name(key) == name


def test_literal_round_trips_through_sql_parser(spark):
    text = "it's \\' ${spark.app.name} -- \n\"%_ 😀"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
