"""Log event extraction and message pattern aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.events import IS_LOG, LEVEL
from tracelake.functions.sql import columns
from tracelake.functions.text import mask_message, empty_if_null
from tracelake.functions.times import RECEIVED_US
from tracelake.operators.events import latest
from tracelake.schema import EVENT_KEY


def get_current_logs(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return events whose latest version is a log, with their message and `extra_columns`."""
    return (
        latest(
            events.select(
                "record_id", *EVENT_KEY, "event_kind", "message", *extra_columns
            )
        )
        .filter(IS_LOG)
        .drop("event_kind")
    )


def aggregate_log_patterns(events: DataFrame) -> DataFrame:
    """Count events and traces per code location, level and masked message, with the first-seen time and an example."""
    pattern_keys = columns(
        event_location=empty_if_null("event_location"),
        log_level=LEVEL,
        log_pattern=mask_message("message"),
    )
    aggregates = columns(
        n_events="count(*)",
        n_traces="count(DISTINCT trace_id)",
        first_seen_us=f"min({RECEIVED_US})",
        example_record_id="min(record_id)",
    )
    return (
        get_current_logs(events, "received_at", "event_location", "log_level")
        .groupBy(*pattern_keys)
        .agg(*aggregates)
    )
