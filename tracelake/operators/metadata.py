"""Event metadata: typed column extraction, validation against the documented rules, and key profiling."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tracelake.functions.events import IS_END, IS_START
from tracelake.functions.metadata import (
    extract_object_json,
    extract_keys,
    get_signal_key,
    with_metadata,
)
from tracelake.functions.sql import columns, literals, alias_exprs, when
from tracelake.functions.text import is_blank, parse_unsigned_int
from tracelake.functions.times import RECEIVED_US
from tracelake.functions.variants import is_object, with_variant
from tracelake.sources.json_values import RawFloat, as_text, parse_object

# The documented metadata keys, excluding the trace signal.
DOCUMENTED_KEYS = """
    service.os service.version service.platform
    user.id user.email
    http.method http.content_type http.status_code http.url http.request.body http.response.body
    http.request.ip http.request.country http.request.headers http.response.content_length http.response.headers
    app.identifier app.buildNo app.version app.minOSVersion app.targetOSVersion
    device.os device.osVersion device.model device.manufacturer device.id
    android.activity android.fragment android.service
""".split()
NUMBER_KEYS = ("http.status_code", "http.response.content_length", "app.buildNo")
OBJECT_KEYS = ("http.request.headers", "http.response.headers")

HTTP_METHODS = ("GET", "POST", "PUT", "HEAD", "HEADER", "OPTIONS", "DELETE", "PATCH")
MAX_BODY_BYTES = 65_536


def to_column_name(key: str) -> str:
    """A key with dots and camelCase as underscores: `app.minOSVersion` gives `app_min_os_version`."""
    return re.sub(r"\.|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", key).lower()


def _get_records_with_metadata(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated records with non-blank metadata."""
    return (
        events.where(f"NOT {is_blank('metadata_json')}")
        .select("record_id", "metadata_json", *extra_columns)
        .distinct()
    )


def extract_typed_columns(events: DataFrame) -> DataFrame:
    """Return one row per record whose metadata is a JSON object, with one column per documented key."""
    keys_by_column = {"trace_signal": get_signal_key(events)} | {
        to_column_name(key): key for key in DOCUMENTED_KEYS
    }

    def build_typed_expr(name: str) -> str:
        if keys_by_column[name] in OBJECT_KEYS:
            return extract_object_json(keys_by_column[name])
        return (
            parse_unsigned_int(name, 18)
            if keys_by_column[name] in NUMBER_KEYS
            else name
        )

    parsed = with_metadata(
        _get_records_with_metadata(events, "trace_id", "span_id")
    ).where("metadata IS NOT NULL")
    extracted = extract_keys(
        parsed,
        **{name: key for name, key in keys_by_column.items() if key not in OBJECT_KEYS},
    )
    return extracted.selectExpr(
        "record_id",
        "trace_id",
        "span_id",
        *alias_exprs(**{name: build_typed_expr(name) for name in keys_by_column}),
    )


def find_rule_violations(events: DataFrame) -> DataFrame:
    """Validate metadata against the documented rules, returning one row per record and violated rule."""
    records = _get_records_with_metadata(events, "trace_id", "span_id", "event_kind")
    parsed = with_variant(
        records,
        "metadata",
        "metadata_json",
        numbers_as_written=True,
        too_large="too_large",
    )
    body_keys = {"request": "http.request.body", "response": "http.response.body"}
    extracted = extract_keys(
        parsed, signal=get_signal_key(events), method="http.method", **body_keys
    )
    for body in body_keys:
        extracted = with_variant(
            extracted, f"{body}_value", body, too_large=f"{body}_too_large"
        )
    violation_conditions = {
        "not_json": "metadata IS NULL AND NOT too_large",
        "too_large": " OR ".join(
            ["too_large", *(f"{body}_too_large" for body in body_keys)]
        ),
        "not_object": f"metadata IS NOT NULL AND NOT {is_object('metadata')}",
        "unknown_signal": "signal NOT IN ('START_TRACE', 'END_TRACE')",
        "misplaced_signal": f"(signal = 'START_TRACE' AND NOT {IS_START}) OR (signal = 'END_TRACE' AND NOT {IS_END})",
        "unknown_method": f"method NOT IN ({literals(HTTP_METHODS)})",
        "body_too_large": " OR ".join(
            f"octet_length({body}) > {MAX_BODY_BYTES}" for body in body_keys
        ),
        "body_not_json": " OR ".join(
            f"({body} IS NOT NULL AND {body}_value IS NULL AND NOT {body}_too_large)"
            for body in body_keys
        ),
    }
    violations_sql = ", ".join(
        when(condition, f"'{violation}'")
        for violation, condition in violation_conditions.items()
    )
    flagged = extracted.selectExpr(
        "record_id",
        f"explode(array({violations_sql})) AS problem",
        "trace_id",
        "span_id",
    )
    return flagged.where("problem IS NOT NULL")


_LEAF_LIST_TYPE = pa.list_(
    pa.struct(
        {"key_path": pa.string(), "value_type": pa.string(), "nested": pa.bool_()}
    )
)
_VALUE_TYPES = {
    str: "string",
    int: "number",
    RawFloat: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def _leaves(text: str) -> list[tuple[str, str, bool]]:
    """Return the distinct (path, type) leaves of a JSON object, and whether each occurs below the top level."""
    document, reason = parse_object(text)
    nested_by_leaf = {("", reason): False} if reason == "too_deep" else {}
    stack = [("", document or {})]
    while stack:
        prefix, members = stack.pop()
        for name, value in members.items():
            if isinstance(value, dict) and value:
                stack.append((f"{prefix}{name}.", value))
            else:
                # The top level is visited first, so a nested leaf with the same path and type overwrites its flag.
                nested_by_leaf[prefix + name, _VALUE_TYPES.get(type(value), "null")] = (
                    bool(prefix)
                )
    return [
        (as_text(path), value_type, is_nested)
        for (path, value_type), is_nested in nested_by_leaf.items()
    ]


def _list_leaves(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    return pa.array(
        [_leaves(text) for text in encoded.dictionary.to_pylist()], _LEAF_LIST_TYPE
    ).take(encoded.indices)


def profile_keys(events: DataFrame) -> DataFrame:
    """Count records, nested occurrences and traces per key path and JSON type, with the first-seen time.

    Covers keys at any depth. Metadata nested too deeply to parse is counted under the empty path, with type `too_deep`.
    """
    list_leaves_udf = F.arrow_udf(_list_leaves, from_arrow_type(_LEAF_LIST_TYPE))
    records = _get_records_with_metadata(events, "trace_id", "received_at")
    leaves = records.select(
        "trace_id", "received_at", F.inline(list_leaves_udf("metadata_json"))
    )
    return leaves.groupBy("key_path", "value_type").agg(
        *columns(
            n_records="count(*)",
            n_nested="count_if(nested)",
            n_traces="count(DISTINCT trace_id)",
            first_seen_us=f"min({RECEIVED_US})",
        )
    )
