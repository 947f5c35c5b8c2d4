"""Aggregate spans into one row per trace: time bounds, counters, anomalies, completeness and the full summary."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from tracelake.functions.events import IS_LOG
from tracelake.functions.facts import (
    AggregateSpec,
    build_aggregate_sql,
    count,
    first,
    values,
)
from tracelake.functions.metadata import (
    extract_keys,
    get_signal_key,
    with_metadata,
    with_signal,
)
from tracelake.functions.sql import columns, literal, alias_exprs, when
from tracelake.functions.text import empty_if_null
from tracelake.functions.times import utc_day
from tracelake.operators import attributes
from tracelake.operators.attributes import ATTRIBUTES, last_in_span, last_in_trace
from tracelake.operators.spans import (
    COUNTERS,
    LEVEL_COUNTS,
    LIFECYCLE_COLUMNS,
    TIME_COLUMNS,
    adjusted_error_count,
    select_facts,
    aggregate_spans,
    aggregate_spans_with_current_events,
)
from tracelake.operators.trees import with_placeholders
from tracelake.schema import EVENT_KEY

TRACE_NAME = "min(naming).value"
# A trace lasts from the start of the span that signals its start to the end of the span that signals its end.
_BOUNDS = {
    "start_time": AggregateSpec("min", when("opens_trace", "start_time")),
    "end_time": AggregateSpec("max", when("closes_trace", "end_time")),
}
_BOUNDS_INPUT_COLUMNS = (*TIME_COLUMNS, "opens_trace", "closes_trace", "naming")
IS_COMPLETE = "(start_time IS NOT NULL AND end_time IS NOT NULL)"

# A valid span has both times, from exactly one start and one end event. Placeholders are always anomalous.
IS_ANOMALOUS = f"NOT ({IS_COMPLETE} AND n_start = 1 AND n_stop = 1)"
_TOTALS = {name: f"sum({name})" for name in COUNTERS} | {
    "n_anomaly": f"count_if({IS_ANOMALOUS})"
}

SIGNAL_FACTS = {
    "start_trace_count": count("signal = 'START_TRACE'"),
    "end_trace_count": count("signal = 'END_TRACE'"),
}
_SIGNAL_TOTALS = {name: f"sum({name})" for name in SIGNAL_FACTS}
_SIGNALS_UNPAIRED = "start_trace_count = 0 OR start_trace_count <> end_trace_count"

# A span profile combines aggregates over all rows with aggregates over CURRENT_COLUMNS of each event's latest version.
PROFILE_ROW_FACTS = select_facts("reports", *LIFECYCLE_COLUMNS, *_BOUNDS_INPUT_COLUMNS)
CURRENT_COLUMNS = ("event_kind", "log_level", "signal", *ATTRIBUTES)
PROFILE_EVENT_FACTS = {
    "n_events": AggregateSpec("sum", "1L"),
    **LEVEL_COUNTS,
    **SIGNAL_FACTS,
    **last_in_span(ATTRIBUTES),
}

# Trace summary aggregates, computed over the span profiles of the trace's nodes.
SUMMARY_FACTS = {
    "trace_name": first("naming.value", "naming.place"),
    **_BOUNDS,
    **{
        name: AggregateSpec(
            "sum", adjusted_error_count() if name == "n_error" else name
        )
        for name in LEVEL_COUNTS
    },
    "n_anomaly": count(IS_ANOMALOUS),
    "services": AggregateSpec("union", "array(service_name)"),
    **{name: AggregateSpec("sum", name) for name in SIGNAL_FACTS},
    **last_in_trace(ATTRIBUTES),
}
SUMMARY_COLUMNS = ("trace_id", *SUMMARY_FACTS, "service_names", "trace_incomplete")


def aggregate_signalled_spans(
    events: DataFrame, *names: str, **agg_exprs: str
) -> DataFrame:
    """Aggregate spans, including the columns that `aggregate_trace_bounds` requires."""
    return aggregate_spans(
        with_signal(events), *_BOUNDS_INPUT_COLUMNS, *names, **agg_exprs
    )


def aggregate_trace_bounds(spans: DataFrame, **agg_exprs: str) -> DataFrame:
    """Return each trace's name, signalled start and end times, and any additional aggregates over its spans."""
    return spans.groupBy("trace_id").agg(
        *columns(trace_name=TRACE_NAME, **build_aggregate_sql(_BOUNDS), **agg_exprs)
    )


def compute_trace_durations(events: DataFrame) -> DataFrame:
    """Return each trace's name, signalled start and end times, duration and completeness flag."""
    traces = aggregate_trace_bounds(
        aggregate_signalled_spans(events, "reports").filter("reports")
    )
    return traces.selectExpr(
        "*", *alias_exprs(duration_us="end_time - start_time", is_complete=IS_COMPLETE)
    )


def find_slowest_traces(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` slowest complete traces per trace name. Spark applies the group limit before the shuffle."""
    complete_traces = aggregate_trace_bounds(
        aggregate_signalled_spans(events), n_spans="count(*)"
    ).filter("end_time >= start_time")
    derived_exprs = alias_exprs(
        trace_name=empty_if_null("trace_name"), duration_us="end_time - start_time"
    )
    durations = complete_traces.selectExpr(
        "trace_id", "start_time", "n_spans", *derived_exprs
    )
    rank_expr = "row_number() OVER (PARTITION BY trace_name ORDER BY duration_us DESC, trace_id)"
    ranked = durations.selectExpr("*", *alias_exprs(place=rank_expr)).filter(
        f"place <= {top_n}"
    )
    return ranked.selectExpr(
        "trace_name",
        "CAST(place AS bigint)",
        "trace_id",
        "start_time",
        "duration_us",
        "n_spans",
    )


def build_nodes_with_counters(events: DataFrame) -> DataFrame:
    """Build the span tree nodes with their start and end times and event counters."""
    span_specs = select_facts("reports", "parent_span_id", *TIME_COLUMNS)
    return with_placeholders(
        aggregate_spans_with_current_events(
            events, span_specs, ["event_kind", "log_level"], **COUNTERS
        )
    )


def count_trace_events(events: DataFrame) -> DataFrame:
    """Count each trace's events by level and its anomalous spans."""
    return (
        build_nodes_with_counters(events).groupBy("trace_id").agg(*columns(**_TOTALS))
    )


def summarise_nodes(tree_nodes: DataFrame, **agg_exprs: str) -> DataFrame:
    """Aggregate nodes with counter and signal columns into each trace's name, bounds, totals and `agg_exprs`."""
    return aggregate_trace_bounds(tree_nodes, **_TOTALS, **agg_exprs)


def find_anomalous_nodes(events: DataFrame) -> DataFrame:
    """Find nodes that are placeholders, lack a start or end time, or have missing or duplicate start or end events."""
    diagnostic_exprs = alias_exprs(
        no_start_time="start_time IS NULL",
        no_end_time="end_time IS NULL",
        n_start="coalesce(n_start, 0)",
        n_stop="coalesce(n_stop, 0)",
    )
    return (
        build_nodes_with_counters(events)
        .filter(IS_ANOMALOUS)
        .selectExpr("trace_id", "span_id", "is_placeholder", *diagnostic_exprs)
    )


def check_completeness(events: DataFrame) -> DataFrame:
    """Count traces with missing or unbalanced start and end signals, per arrival day and trace name."""
    span_specs = select_facts("reports", "naming", "arrived_us")
    reporting_spans = aggregate_spans_with_current_events(
        with_signal(events), span_specs, ["signal"], **build_aggregate_sql(SIGNAL_FACTS)
    ).filter("reports")
    traces = reporting_spans.groupBy("trace_id").agg(
        *columns(
            arrived_us="min(arrived_us)",
            trace_name=empty_if_null(TRACE_NAME),
            **_SIGNAL_TOTALS,
        )
    )
    return traces.groupBy(
        *columns(arrival_day=utc_day("arrived_us")), "trace_name"
    ).agg(
        *columns(
            n_traces="count(*)",
            n_no_start="count_if(start_trace_count = 0)",
            n_no_end="count_if(end_trace_count = 0)",
            n_unbalanced=f"count_if(least(start_trace_count, end_trace_count) > 0 AND ({_SIGNALS_UNPAIRED}))",
            n_incomplete=f"count_if({_SIGNALS_UNPAIRED})",
        )
    )


def prepare_summary_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns that summaries need, parsing metadata once to extract `signal` and the attributes."""
    signal_key = get_signal_key(events)
    parsed = with_metadata(
        events, [signal_key, *attributes.CLIENT_KEYS.values(), *attributes.DESCRIPTIONS]
    )
    event_columns = [
        "trace_name",
        "parent_span_id",
        "event_kind",
        "timestamp_us",
        "service_name",
        "log_level",
        "ref_number",
    ]
    enriched = attributes.read_descriptions(
        attributes.read_client(extract_keys(parsed, signal=signal_key))
    )
    return enriched.selectExpr(
        "record_id",
        "received_at",
        *EVENT_KEY,
        *event_columns,
        "signal",
        *ATTRIBUTES,
        *extra_columns,
    )


def with_derived_summary_columns(summaries: DataFrame) -> DataFrame:
    """Add `service_names` and `trace_incomplete`, derived from the summary aggregates."""
    return summaries.selectExpr(
        "*",
        *alias_exprs(
            service_names="array_join(services, ',')",
            trace_incomplete=_SIGNALS_UNPAIRED,
        ),
    )


def summarise_traces(events: DataFrame) -> DataFrame:
    """Return one summary per trace: name, bounds, counters, services, signals, user, address, device and app."""
    profiles = aggregate_spans_with_current_events(
        prepare_summary_events(events),
        PROFILE_ROW_FACTS,
        CURRENT_COLUMNS,
        **build_aggregate_sql(PROFILE_EVENT_FACTS),
    )
    tree_nodes = with_placeholders(profiles.drop("trace_name", "n_events"))
    return with_derived_summary_columns(
        tree_nodes.groupBy("trace_id").agg(*values(SUMMARY_FACTS))
    )


def search(
    events: DataFrame, service: str, min_duration_us: int, term: str
) -> DataFrame:
    """Find traces with a `service` span of at least `min_duration_us` and a log containing `term` in any ASCII case."""

    def ascii_lower(expr: str) -> str:
        return (
            f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        )

    matching_logs = events.filter(
        f"{IS_LOG} AND contains({ascii_lower('message')}, {ascii_lower(literal(term))})"
    )
    log_stats = matching_logs.groupBy("trace_id").agg(
        *columns(
            n_matching_logs="count(DISTINCT span_id, event_id)",
            first_message="min_by(message, record_id)",
        )
    )
    slow_spans = aggregate_spans(events, "service_name", *TIME_COLUMNS).filter(
        f"service_name = {literal(service)} AND end_time - start_time >= {int(min_duration_us)}"
    )
    span_stats = slow_spans.groupBy("trace_id").agg(
        *columns(n_matching_spans="count(*)", slowest_us="max(end_time - start_time)")
    )
    return span_stats.join(log_stats, "trace_id")
