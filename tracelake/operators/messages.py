"""Flatten nested span messages into event rows, and serialize events back to the JSON wire format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracelake.functions.events import (
    IS_END,
    IS_LOG,
    IS_START,
    RECORD_KEY,
    route_for_key,
)
from tracelake.functions.sql import alias_exprs, named_struct, when
from tracelake.functions.text import null_if_blank, empty_if_null
from tracelake.functions.times import RECEIVED_US
from tracelake.sources.message import EVENT_KINDS


def _first_event_expr(template: str) -> str:
    """Build a SQL expression that applies `template` to the first event set in `span_data`; null if none is set."""
    cases = (
        f"WHEN span_data.{field} IS NOT NULL THEN {template.format(event=f'span_data.{field}', kind=kind)}"
        for field, kind in EVENT_KINDS.items()
    )
    return f"CASE {' '.join(cases)} END"


_EVENT_KIND = _first_event_expr("'{kind}'")
_FLAT_FIELDS = {
    "trace_id": empty_if_null("span_data.trace_context.trace_id"),
    "trace_name": empty_if_null("span_data.trace_context.trace_name"),
    "span_id": empty_if_null("span_data.span_id"),
    "parent_span_id": empty_if_null("span_data.parent_span_id"),
    "event_kind": _EVENT_KIND,
    "event_id": _first_event_expr("coalesce({event}.event_id, 0)"),
    "timestamp_us": "coalesce(span_data.timestamp_us, 0)",
    "service_name": empty_if_null("span_data.service_name"),
    "event_location": empty_if_null("span_data.event_location"),
    "log_level": when(
        f"{_EVENT_KIND} = 'LOG'", "coalesce(span_data.log_event.log_level, 'DEBUG')"
    ),
    "message": when(
        f"{_EVENT_KIND} = 'LOG'", empty_if_null("span_data.log_event.message")
    ),
    "metadata_json": _first_event_expr("{event}.json_string"),
}
# Converts an array-typed `span_data` column to an array of flat message structs.
FLAT_MESSAGES = f"transform(span_data, span_data -> {named_struct(**_FLAT_FIELDS)})"
ID_COLUMNS = ("trace_id", "span_id", "parent_span_id")


def flatten(rows: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Flatten `span_data` into event columns, with values as sent. Missing strings default to '' and numbers to 0."""
    return rows.selectExpr(
        *passthrough_columns, "received_at", *alias_exprs(**_FLAT_FIELDS)
    )


def flatten_lists(
    requests: DataFrame, passthrough_columns: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Explode and flatten each request's `span_data` array into one row per message, with its index in `pos`."""
    exploded = requests.selectExpr(
        *passthrough_columns, "received_at", "posexplode(span_data) AS (pos, span_data)"
    )
    return flatten(exploded, [*passthrough_columns, "CAST(pos AS bigint) AS pos"])


def prepare_for_publishing(messages: DataFrame) -> DataFrame:
    """Drop flat messages without an event, lowercase the ids, and add `ref_number`, `record_key` and `route`.

    `ref_number` is set on start events only. It uses the arrival time, not the wall clock, so reruns are deterministic.
    """
    normalised_columns = [
        f"lower({name}) AS {name}" if name in ID_COLUMNS else name
        for name in messages.columns
    ]
    events = messages.filter("event_kind IS NOT NULL").selectExpr(*normalised_columns)
    derived_columns = alias_exprs(
        ref_number=when(IS_START, RECEIVED_US),
        record_key=RECORD_KEY,
        route=route_for_key(RECORD_KEY),
    )
    return events.selectExpr("*", *derived_columns)


def normalise(requests: DataFrame) -> DataFrame:
    """Return one keyed, unvalidated row per uploaded event, with blank strings and unset timestamps as null."""
    return prepare_for_publishing(flatten_lists(requests)).selectExpr(
        "request_id",
        "pos",
        "trace_id",
        "span_id",
        *alias_exprs(parent_span_id=null_if_blank("parent_span_id")),
        "event_kind",
        "event_id",
        "record_key",
        *alias_exprs(
            timestamp_us="nullif(timestamp_us, 0)",
            service_name=null_if_blank("service_name"),
            metadata_json=null_if_blank("metadata_json"),
        ),
        "log_level",
        "ref_number",
    )


def to_debug_json(events: DataFrame) -> DataFrame:
    """Serialize each event as a JSON message. As in protobuf JSON, numbers are strings and defaults are omitted."""

    def string_field(column: str) -> str:
        return f"nullif({column}, '')"

    def number_field(column: str) -> str:
        return f"CAST(nullif({column}, 0) AS string)"

    event_fields = {"event_id": number_field("event_id"), "jsonString": "metadata_json"}
    log_fields = {
        "level": f"nullif({string_field('log_level')}, 'DEBUG')",
        "message": string_field("message"),
    }
    message = named_struct(
        trace_context=named_struct(
            trace_id=string_field("trace_id"), trace_name=string_field("trace_name")
        ),
        span_id=string_field("span_id"),
        start_event=when(IS_START, named_struct(**event_fields)),
        end_event=when(IS_END, named_struct(**event_fields)),
        log_event=when(IS_LOG, named_struct(**event_fields, **log_fields)),
        timestamp=number_field("timestamp_us"),
        service_name=string_field("service_name"),
        event_location=string_field("event_location"),
        parent_span_id=string_field("parent_span_id"),
        internal_span_ref_number=number_field("ref_number"),
    )
    json_text = f"to_json({message}, map('ignoreNullFields', 'true'))"
    return events.selectExpr(
        "record_id", *alias_exprs(record_key=RECORD_KEY, json_text=json_text)
    )
