"""Tracing protocol constants and input table schemas."""

from __future__ import annotations

# Grouping keys. The span ID comes first because Spark sorts on a prefix of the first key, and all rows in a trace
# would tie on the trace ID.
TRACE_KEY = ("trace_id",)
SPAN_KEY = ("span_id", "trace_id")
PARENT_KEY = ("parent_span_id", "trace_id")
EVENT_KEY = (*SPAN_KEY, "event_id")

# Log levels in ascending order of severity. Each level's index is its numeric value in the wire format.
LOG_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR", "CRITICAL")

# Maps each trace counter's column name to its name in tree and summary documents.
TRACE_COUNTERS = {
    f"n_{name.lower()}": name for name in ("START", "STOP", *LOG_LEVELS, "ANOMALY")
}

# Sentinel parent ID for root spans.
ROOT = "ROOT"

SPAN_MESSAGE_SCHEMA = """struct<
    trace_context: struct<trace_id: string, trace_name: string>,
    span_id: string,
    start_event: struct<event_id: bigint, json_string: string>,
    end_event: struct<event_id: bigint, json_string: string>,
    log_event: struct<event_id: bigint, log_level: string, message: string, json_string: string>,
    timestamp_us: bigint,
    service_name: string,
    event_location: string,
    parent_span_id: string>"""

TABLE_SCHEMAS = {
    "span_events": """
        record_id bigint, received_at timestamp, trace_id string, trace_name string, span_id string,
        parent_span_id string, event_kind string, event_id bigint, timestamp_us bigint, service_name string,
        event_location string, log_level string, message string, metadata_json string, ref_number bigint""",
    "rpc_uploads": f"""
        request_id bigint, received_at timestamp, rpc_name string, auth_token string,
        span_data array<{SPAN_MESSAGE_SCHEMA}>""",
    "http_uploads": "request_id bigint, received_at timestamp, endpoint string, body_text string",
    "stream_frames": f"""
        frame_id bigint, connection_id bigint, received_at timestamp,
        control_request struct<request_type: string, json_string: string>, span_data {SPAN_MESSAGE_SCHEMA}""",
    "topic_records": "record_id bigint, received_at timestamp, partition_no int, record_key string, payload binary",
    "trace_snapshots": "snapshot_id bigint, received_at timestamp, trace_id string, tree_json string",
}
