"""Aggregate events into one row per span.

All aggregations here support map-side partial aggregation, so a span with very many events uses no more memory than
any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracelake.functions.events import (
    IS_TRACE_END,
    IS_END,
    IS_FAILURE,
    IS_LOG,
    IS_START,
    IS_START_OR_END,
    LEVEL,
    IS_TRACE_START,
    client_time,
)
from tracelake.functions.facts import (
    AggregateSpec,
    AggregateSpecs,
    any_row,
    count,
    first,
    merge_and_finalize,
    pieces,
    values,
)
from tracelake.functions.metadata import with_signal
from tracelake.functions.sql import columns, alias_exprs, when
from tracelake.functions.text import null_if_blank
from tracelake.functions.times import RECEIVED_US
from tracelake.schema import EVENT_KEY, LOG_LEVELS, PARENT_KEY, SPAN_KEY
from tracelake.session import checkpoint
from tracelake.skew import skew_safe_join

FACTS = {
    "service_name": first(null_if_blank("service_name")),
    "parent_span_id": first(null_if_blank("parent_span_id")),
    "trace_name": first(null_if_blank("trace_name")),
    "start_time": first(client_time(IS_START)),
    "end_time": first(client_time(IS_END)),
    "start_id": first(when(f"{IS_START} AND ref_number <> 0", "ref_number")),
    "arrived_us": AggregateSpec("min", RECEIVED_US),
    "has_start": any_row(IS_START),
    "has_end": any_row(IS_END),
    "has_logs": any_row(IS_LOG),
    "failed": any_row(IS_FAILURE),
    # Only spans that report a start or an end are nodes of their trace's tree.
    "reports": any_row(IS_START_OR_END),
    # These two require the `signal` column.
    "opens_trace": any_row(IS_TRACE_START),
    "closes_trace": any_row(IS_TRACE_END),
    # Keep the arrival order with the name, so that a trace-level aggregation can still select the first one.
    "naming": first(null_if_blank("trace_name")).piece,
}
LIFECYCLE_COLUMNS = (
    "service_name",
    "parent_span_id",
    "trace_name",
    "start_time",
    "end_time",
    "start_id",
)
TIME_COLUMNS = ("start_time", "end_time")

DURATION = when("end_time >= start_time", "end_time - start_time")

LEVEL_COUNTS = {
    "n_start": count(IS_START),
    "n_stop": count(IS_END),
    **{
        f"n_{level.lower()}": count(f"{IS_LOG} AND {LEVEL} = '{level}'")
        for level in LOG_LEVELS
    },
}


def adjusted_error_count(
    n_error: str = "n_error", n_start: str = "n_start", n_stop: str = "n_stop"
) -> str:
    """Return SQL for a span's error count, plus one if it has no start or its start and end counts differ."""
    return f"{n_error} + IF({n_start} = 0 OR {n_start} <> {n_stop}, 1, 0)"


COUNTERS = {name: spec.sql for name, spec in LEVEL_COUNTS.items()}
COUNTERS["n_error"] = adjusted_error_count(
    COUNTERS["n_error"], COUNTERS["n_start"], COUNTERS["n_stop"]
)
# These two require the `signal` column.
SIGNAL_COUNTERS = {
    "n_start_trace": f"count_if({IS_TRACE_START})",
    "n_end_trace": f"count_if({IS_TRACE_END})",
}


def select_facts(*names: str) -> dict[str, AggregateSpec]:
    """Return the named aggregate specs from `FACTS`."""
    return {name: FACTS[name] for name in names}


def aggregate_spans(events: DataFrame, *names: str, **agg_exprs: str) -> DataFrame:
    """Return one row per span with the named `FACTS` aggregates and any additional `agg_exprs`."""
    return events.groupBy(*SPAN_KEY).agg(
        *values(select_facts(*names)), *columns(**agg_exprs)
    )


def aggregate_spans_with_current_events(
    events: DataFrame,
    span_specs: AggregateSpecs,
    current_columns: Sequence[str],
    **agg_exprs: str,
) -> DataFrame:
    """Aggregate each span: `span_specs` over all rows, and `agg_exprs` over each event's latest `current_columns`."""
    latest_values = columns(
        **{name: f"max_by({name}, record_id)" for name in current_columns}
    )
    per_event = events.groupBy(*EVENT_KEY).agg(*pieces(span_specs), *latest_values)
    return per_event.groupBy(*SPAN_KEY).agg(
        *merge_and_finalize(span_specs), *columns(**agg_exprs)
    )


def build_partial_span_counts(events: DataFrame, *names: str) -> DataFrame:
    """Build the named partial aggregates and a mergeable bitmap of event ids for each span.

    The bitmap has one row per 64-bit word, so a typical span is one row before the shuffle and a very large one many.
    """
    bitmap = columns(marks="bit_or(shiftleft(1L, CAST(event_id & 63 AS int)))")
    return events.groupBy(*SPAN_KEY, *columns(word="shiftright(event_id, 6)")).agg(
        *pieces(select_facts(*names)), *bitmap
    )


def merge_partial_span_counts(partials: DataFrame, *names: str) -> DataFrame:
    """Merge `build_partial_span_counts` rows into each span's named aggregates and distinct event count, `n_events`."""
    return partials.groupBy(*SPAN_KEY).agg(
        *merge_and_finalize(select_facts(*names)),
        *columns(n_events="sum(bit_count(marks))"),
    )


def aggregate_timed_spans(
    events: DataFrame, *names: str, **agg_exprs: str
) -> DataFrame:
    """Aggregate spans with their times and `duration_us`, which is null if a time is missing or end precedes start."""
    return aggregate_spans(events, *TIME_COLUMNS, *names, **agg_exprs).selectExpr(
        "*", *alias_exprs(duration_us=DURATION)
    )


def get_service_durations(
    events: DataFrame, *names: str, **agg_exprs: str
) -> DataFrame:
    """Return the `aggregate_timed_spans` rows that have both a service and a duration."""
    timed_spans = aggregate_timed_spans(events, "service_name", *names, **agg_exprs)
    return timed_spans.filter("service_name IS NOT NULL AND duration_us IS NOT NULL")


def with_parent(spans: DataFrame, *names: str) -> DataFrame:
    """Add a `parent` struct with the named columns of the parent span, or null if the parent is not in the trace."""
    spans = checkpoint(spans)
    parents = spans.selectExpr(
        "trace_id", "span_id AS parent_span_id", f"struct({', '.join(names)}) AS parent"
    )
    return skew_safe_join(spans, parents, PARENT_KEY)


def lifecycles(events: DataFrame) -> DataFrame:
    """Return one lifecycle record per span, including its service, parent, times and distinct event count."""
    records = merge_partial_span_counts(
        build_partial_span_counts(events, *LIFECYCLE_COLUMNS), *LIFECYCLE_COLUMNS
    )
    return records.selectExpr(
        "trace_id",
        "span_id",
        *LIFECYCLE_COLUMNS,
        "end_time - start_time AS duration_us",
        "n_events",
    )


def count_span_events(events: DataFrame) -> DataFrame:
    """Count events by level, and trace start and end signals, for each span that reported a start or an end."""
    agg_exprs = COUNTERS | SIGNAL_COUNTERS
    current_columns = ["event_kind", "log_level", "signal"]
    span_counts = aggregate_spans_with_current_events(
        with_signal(events), select_facts("reports"), current_columns, **agg_exprs
    )
    return span_counts.filter("reports").select("trace_id", "span_id", *agg_exprs)
