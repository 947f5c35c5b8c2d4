"""Ingestion for the collector's endpoints: validate uploads, build replies and prepare events for publishing."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.events import (
    IS_TRACE_END,
    IS_FAILURE,
    IS_TRACE_START,
    RECORD_KEY,
    route_for_key,
)
from tracelake.functions.facts import any_row
from tracelake.functions.metadata import with_signal
from tracelake.functions.sql import (
    columns,
    with_column_evaluated_once,
    literal,
    alias_exprs,
    when,
)
from tracelake.functions.text import is_blank
from tracelake.functions.variants import get_field, string_value, with_variant
from tracelake.operators.events import latest
from tracelake.operators.messages import (
    FLAT_MESSAGES,
    ID_COLUMNS,
    flatten,
    flatten_lists,
    prepare_for_publishing,
)
from tracelake.operators.validation import (
    INVALID_REQUEST_ERROR,
    BULK_ERROR_TEMPLATE,
    NULL_SPAN_ERROR,
    first_error_expr,
)
from tracelake.session import checkpoint
from tracelake.skew import skew_safe_join
from tracelake.sources.http_bodies import parse_bodies

UNARY_RPC = "UploadSpan"
BULK_RPC = "UploadSpanBulk"

_SUCCESS = "(reply = '')"
_REPLY_COLUMNS = ("event_kind", "event_id", "timestamp_us", "service_name", "log_level")
_PUBLISHED_KEY = f"lower({RECORD_KEY})"


class IngestResult(NamedTuple):
    """The replies, accepted events and quarantined uploads of one endpoint."""

    replies: DataFrame
    events: DataFrame
    quarantine: DataFrame


def ingest_unary_calls(calls: DataFrame) -> IngestResult:
    """Ingest single-message calls: validate each message, build its reply and accept its event, if any."""
    first_messages = calls.selectExpr(
        "request_id",
        "received_at",
        "span_data AS sent",
        "get(span_data, 0) AS span_data",
    )
    messages = flatten(first_messages, ["request_id", "sent"])
    reply = f"IF(get(sent, 0) IS NULL, {literal(NULL_SPAN_ERROR)}, coalesce({first_error_expr()}, ''))"
    validated = messages.selectExpr("*", *alias_exprs(reply=reply))
    record_key = when(f"{_SUCCESS} AND event_kind IS NOT NULL", _PUBLISHED_KEY)
    return IngestResult(
        replies=validated.selectExpr(
            "request_id",
            f"{_SUCCESS} AS success",
            "reply",
            *alias_exprs(record_key=record_key, route=route_for_key(record_key)),
        ),
        events=prepare_for_publishing(validated.filter(_SUCCESS).drop("sent", "reply")),
        quarantine=validated.filter(f"NOT {_SUCCESS}").selectExpr(
            "request_id", "received_at", "sent AS span_data", "reply"
        ),
    )


def ingest_bulk_calls(calls: DataFrame) -> IngestResult:
    """Ingest bulk calls. Any invalid message fails the whole call, and the reply reports the first one."""
    error = first_error_expr("m.")
    error_message = when(
        f"{error} IS NOT NULL",
        f"format_string({literal(BULK_ERROR_TEMPLATE)}, m.span_id, {error})",
    )
    reply = f"coalesce(get(array_compact(transform({FLAT_MESSAGES}, m -> {error_message})), 0), '')"
    validated = with_column_evaluated_once(calls, "reply", reply)
    n_events = f"array_size(filter({FLAT_MESSAGES}, m -> m.event_kind IS NOT NULL))"
    counts = alias_exprs(
        n_messages="coalesce(array_size(span_data), 0L)",
        n_published=f"coalesce({when(_SUCCESS, n_events)}, 0L)",
    )
    return IngestResult(
        replies=validated.selectExpr(
            "request_id", f"{_SUCCESS} AS success", "reply", *counts
        ),
        events=prepare_for_publishing(flatten_lists(validated.filter(_SUCCESS))),
        quarantine=validated.filter(f"NOT {_SUCCESS}").select(
            "request_id", "received_at", "span_data", "reply"
        ),
    )


def ingest_http_posts(posts: DataFrame) -> IngestResult:
    """Ingest JSON posts, accepting bodies that match the message schema. Ids and timestamps are not validated here.

    Each reply also includes the event from the post's first message, if it has one.
    """
    # Checkpoint so that the expensive parsing runs once; only rejected posts still need their raw body.
    parsed = checkpoint(
        parse_bodies(posts).withColumn(
            "body_text", F.expr(when("NOT accepted", "body_text"))
        )
    )
    error_message = literal(INVALID_REQUEST_ERROR)
    reason = f"IF(too_large, 'Too large to read', {error_message})"
    first_messages = flatten(
        parsed.withColumn("span_data", F.expr("get(span_data, 0)")),
        ["request_id", "accepted"],
    )
    event_fields = {name: f"lower({name})" for name in ID_COLUMNS} | {
        name: name for name in _REPLY_COLUMNS
    }
    reply_exprs = alias_exprs(
        status="IF(accepted, 200, 400)",
        reply=f"IF(accepted, '', {error_message})",
        **{
            name: when("event_kind IS NOT NULL", expr)
            for name, expr in event_fields.items()
        },
    )
    return IngestResult(
        replies=first_messages.selectExpr("request_id", *reply_exprs),
        events=prepare_for_publishing(flatten_lists(parsed)),
        quarantine=parsed.filter("NOT accepted").selectExpr(
            *posts.columns, *alias_exprs(reason=reason)
        ),
    )


def ingest_streamed_frames(frames: DataFrame) -> IngestResult:
    """Ingest streamed uploads, accepting events between a connection's first valid AUTH and its first END_STREAM."""
    control_requests = with_variant(
        frames.filter("control_request IS NOT NULL"),
        "parameters",
        "control_request.json_string",
    )
    request_type = "coalesce(control_request.request_type, 'AUTH')"
    has_token = f"NOT {is_blank(string_value(get_field('parameters', 'auth_token')))}"
    connections = control_requests.groupBy("connection_id").agg(
        *columns(
            opened_at=f"min(frame_id) FILTER (WHERE {request_type} = 'AUTH' AND {has_token})",
            closed_at=f"min(frame_id) FILTER (WHERE {request_type} = 'END_STREAM')",
        )
    )
    messages = flatten(
        frames.filter("span_data IS NOT NULL"),
        ["frame_id", "connection_id", "span_data"],
    )
    verdict = """CASE
        WHEN closed_at < frame_id THEN 'closed'
        WHEN NOT coalesce(opened_at < frame_id, false) THEN 'unauthenticated'
        WHEN event_kind IS NULL THEN 'no_event'
        ELSE 'published' END"""
    validated = skew_safe_join(
        messages, checkpoint(connections), ["connection_id"]
    ).selectExpr(*messages.columns, *alias_exprs(verdict=verdict))
    record_key = when("verdict = 'published'", _PUBLISHED_KEY)
    return IngestResult(
        replies=validated.selectExpr(
            "frame_id", "connection_id", "verdict", *alias_exprs(record_key=record_key)
        ),
        events=prepare_for_publishing(
            validated.filter("verdict = 'published'").drop("span_data", "verdict")
        ),
        quarantine=validated.filter("verdict <> 'published'").select(
            "frame_id", "connection_id", "received_at", "span_data", "verdict"
        ),
    )


def merge_ingest_results(
    rpc: IngestResult, http: IngestResult
) -> tuple[DataFrame, DataFrame]:
    """Return the latest version of each event accepted over RPC or HTTP, and the rejected requests from both."""
    events = rpc.events.selectExpr("'rpc' AS source", "*").unionByName(
        http.events.selectExpr("'http' AS source", "*")
    )
    latest_events = latest(
        events, order="struct(received_at, source = 'http', request_id, pos)"
    )
    rejected = rpc.quarantine.selectExpr(
        "'rpc' AS source",
        "request_id",
        "received_at",
        "reply AS reason",
        "to_json(span_data) AS body_text",
    ).union(
        http.quarantine.selectExpr(
            "'http' AS source", "request_id", "received_at", "reason", "body_text"
        )
    )
    return latest_events, rejected


def compute_trace_totals(events: DataFrame) -> DataFrame:
    """Compute per-trace span, event, error log and HTTP event counts and signal flags from `merge_ingest_results`."""
    totals = columns(
        n_spans="count(DISTINCT span_id)",
        n_events="count(*)",
        n_error_logs=f"count_if({IS_FAILURE})",
        n_http_events="count_if(source = 'http')",
        has_start=any_row(IS_TRACE_START).sql,
        has_end=any_row(IS_TRACE_END).sql,
    )
    return with_signal(events).groupBy("trace_id").agg(*totals)
