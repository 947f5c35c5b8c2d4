"""Row-level SQL expressions over the columns of `span_events`."""

from __future__ import annotations

from tracelake.functions.sql import literals, when
from tracelake.schema import LOG_LEVELS

IS_START = "event_kind = 'START'"
IS_END = "event_kind = 'END'"
IS_LOG = "event_kind = 'LOG'"
IS_START_OR_END = "event_kind IN ('START', 'END')"
IS_FAILURE = f"({IS_LOG} AND log_level IN ('ERROR', 'CRITICAL'))"
IS_WARN_OR_ABOVE = "log_level IN ('WARN', 'ERROR', 'CRITICAL')"

# These two predicates require the `signal` column added by `functions.metadata.with_signal`.
IS_TRACE_START = f"({IS_START} AND signal = 'START_TRACE')"
IS_TRACE_END = f"({IS_END} AND signal = 'END_TRACE')"

LEVEL = "coalesce(log_level, 'DEBUG')"
SEVERITY = f"CAST(array_position(array({literals(LOG_LEVELS)}), {LEVEL}) - 1 AS int)"
RECORD_KEY = "concat_ws('_', trace_id, span_id, event_id)"

N_ROUTES = 4


def client_time(condition: str) -> str:
    """Return the client timestamp for rows matching `condition`. A value of 0 means unset and becomes null."""
    return when(f"{condition} AND timestamp_us <> 0", "timestamp_us")


def route_for_key(record_key: str, n_routes: int = N_ROUTES) -> str:
    """Return a record's route. Only the key's first character is used, so all records of a trace share a route."""
    return f"(ascii({record_key}) % {n_routes})"


def level_name(level_number: str) -> str:
    """Map a wire-format log level number to its name, or null if it is unknown."""
    return f"get(array({literals(LOG_LEVELS)}), try_cast({level_number} AS int))"
