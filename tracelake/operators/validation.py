"""The collector's validation rules for span messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.sql import literal
from tracelake.functions.text import is_blank, is_uuid

MAX_CLOCK_DIFFERENCE_MS = 300_000

# Clients depend on the exact text of these error messages and of those in `first_error_expr`.
NULL_SPAN_ERROR = "Span object is null"
BULK_ERROR_TEMPLATE = "span_id %s is not valid, message: %s"
INVALID_REQUEST_ERROR = "Invalid request"


def first_error_expr(prefix: str = "") -> str:
    """Build a SQL expression that returns a flattened message's first validation error, or null if it is valid.

    `prefix` qualifies the field names when the message is nested in a struct.
    """
    span_col, trace_col, parent_col = (
        prefix + name for name in ("span_id", "trace_id", "parent_span_id")
    )
    clock_difference_ms = (
        f"abs({prefix}timestamp_us div 1000 - unix_millis(received_at))"
    )
    checks = {
        "invalid span_id": is_blank(span_col),
        "span_id format is invalid": f"NOT {is_uuid(span_col)}",
        "trace_id is not valid": f"NOT {is_uuid(trace_col)}",
        "parent span id format is invalid": f"NOT {is_blank(parent_col)} AND NOT {is_uuid(parent_col)}",
        "please verify system time": f"{clock_difference_ms} > {MAX_CLOCK_DIFFERENCE_MS}",
        "service name is invalid": f"{prefix}event_kind = 'START' AND {is_blank(prefix + 'service_name')}",
    }
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(error)}' for error, condition in checks.items())} END"


def validate_events(events_df: DataFrame) -> DataFrame:
    """Add `error_message` (the first validation error, if any) and `is_valid` to each event."""
    validated_df = events_df.selectExpr("*", f"{first_error_expr()} AS error_message")
    return validated_df.selectExpr("*", "error_message IS NULL AS is_valid")
