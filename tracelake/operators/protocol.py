"""Protocol checks: event ordering and timing violations, and client compliance per service."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.events import IS_END, IS_START
from tracelake.functions.facts import merge_and_finalize, pieces
from tracelake.functions.metadata import extract_request_headers, with_metadata
from tracelake.functions.sql import columns, alias_exprs, when
from tracelake.functions.text import is_blank, null_if_blank, empty_if_null
from tracelake.functions.times import MINUTE, RECEIVED_US
from tracelake.operators.events import latest
from tracelake.operators.ordered import over_preceding, running, running_in_slices
from tracelake.operators.spans import (
    TIME_COLUMNS,
    select_facts,
    aggregate_spans,
    with_parent,
)
from tracelake.operators.validation import MAX_CLOCK_DIFFERENCE_MS
from tracelake.schema import EVENT_KEY, SPAN_KEY
from tracelake.skew import skew_safe_join

_OWN_SERVICE = empty_if_null(null_if_blank("service_name"))


def mark_after_end(events: DataFrame) -> DataFrame:
    """Return each event's latest version with its span's `end_time`, flagging later timestamps as `after_end`."""
    joined = skew_safe_join(
        latest(events), aggregate_spans(events.filter(IS_END), "end_time"), SPAN_KEY
    )
    return joined.selectExpr(
        *events.columns,
        "end_time",
        "coalesce(timestamp_us > end_time, false) AS after_end",
    )


def find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Return events whose id is lower than that of the previous event in their span, ordered by timestamp."""
    timestamped_events = (
        latest(events.select("record_id", *EVENT_KEY, "timestamp_us"))
        .filter("timestamp_us <> 0")
        .drop("record_id")
    )
    previous_event = over_preceding("max", "struct(timestamp_us, event_id)")
    events_with_previous = running(
        timestamped_events,
        SPAN_KEY,
        ["timestamp_us", "event_id"],
        previous=previous_event,
    )
    return events_with_previous.filter("event_id < previous.event_id").selectExpr(
        "trace_id",
        "span_id",
        "event_id",
        "timestamp_us",
        *alias_exprs(
            previous_event_id="previous.event_id",
            previous_timestamp_us="previous.timestamp_us",
        ),
    )


def compute_lateness(events: DataFrame, retention_us: int = 10 * MINUTE) -> DataFrame:
    """Measure how far each service's records lag behind the maximum event time seen so far in the whole stream."""
    has_valid_timestamp = f"timestamp_us <> 0 AND timestamp_us <= {RECEIVED_US} + {MAX_CLOCK_DIFFERENCE_MS * 1000}"
    records = events.selectExpr(
        "record_id",
        *alias_exprs(
            service_name=_OWN_SERVICE, time=when(has_valid_timestamp, "timestamp_us")
        ),
    )
    records_with_max_time = running_in_slices(
        records.distinct(), [], ["record_id"], newest=over_preceding("max", "time")
    )
    lags = records_with_max_time.selectExpr(
        "service_name", "greatest(newest, time) - time AS lag"
    )
    return lags.groupBy("service_name").agg(
        *columns(
            n_records="count(*)",
            n_unusable="count_if(lag IS NULL)",
            n_out_of_order="count_if(lag > 0)",
            n_late=f"count_if(lag > {retention_us})",
            max_lag_us="max(lag)",
        )
    )


def check_header_propagation(events: DataFrame) -> DataFrame:
    """Check, per service, whether spans use the trace and parent ids propagated in their request headers."""
    start_events = with_metadata(events.filter(IS_START), ["http.request.headers"])
    events_with_headers = extract_request_headers(
        start_events, sent_trace="x-trace-id", sent_parent="x-parent-span-id"
    )
    check_exprs = alias_exprs(
        service_name=_OWN_SERVICE,
        other_trace="lower(sent_trace) <> lower(trace_id)",
        no_parent=is_blank("sent_parent"),
        other_parent=f"NOT {is_blank('sent_parent')} AND lower(sent_parent) <> lower({empty_if_null('parent_span_id')})",
    )
    check_results = (
        events_with_headers.filter("sent_trace IS NOT NULL")
        .selectExpr("record_id", *check_exprs)
        .distinct()
    )
    return check_results.groupBy("service_name").agg(
        *columns(
            n_checked="count(*)",
            n_trace_mismatch="count_if(other_trace)",
            n_parent_missing="count_if(no_parent)",
            n_parent_mismatch="count_if(other_parent)",
            n_clean="count_if(NOT (other_trace OR no_parent OR other_parent))",
        )
    )


def check_instrumentation_quality(events: DataFrame) -> DataFrame:
    """Count each service's spans with a missing start or end, inverted timestamps, an unknown parent or resent events."""
    span_aggregates = select_facts("service_name", "parent_span_id", *TIME_COLUMNS)
    per_event = events.groupBy(*EVENT_KEY).agg(
        *pieces(span_aggregates), *columns(resent="min(record_id) < max(record_id)")
    )
    per_span = per_event.groupBy(*SPAN_KEY).agg(
        *merge_and_finalize(span_aggregates), *columns(resent="max(resent)")
    )
    quality_metrics = columns(
        n_spans="count(*)",
        n_no_start="count_if(start_time IS NULL)",
        n_no_end="count_if(end_time IS NULL)",
        n_backwards="count_if(end_time < start_time)",
        n_orphans="count_if(parent_span_id IS NOT NULL AND parent IS NULL)",
        n_before_parent="count_if(start_time < parent.start_time)",
        n_resent="count_if(resent)",
    )
    return (
        with_parent(per_span, "start_time")
        .groupBy(*columns(service_name=empty_if_null("service_name")))
        .agg(*quality_metrics)
    )
