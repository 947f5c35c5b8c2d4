"""Event store retention: expiry and tail sampling, always applied to whole traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.sql import columns, alias_exprs
from tracelake.functions.times import HOUR, RECEIVED_US, SECOND, utc_day
from tracelake.operators.spans import TIME_COLUMNS, aggregate_spans
from tracelake.session import materialize
from tracelake.skew import skew_safe_join, get_max_group_rows

# Trace ids end in a hex digit, so matching one final digit samples 1 in 16 traces.
SAMPLED_ID_SUFFIX = "0"
SAMPLE_WEIGHT = 16


def compute_expiry_cutoff(events: DataFrame, retention_us: int = HOUR) -> int:
    """Return the expiry cutoff, measured back from the latest arrival time so that reruns are deterministic."""
    return (events.agg(F.max(F.expr(RECEIVED_US))).first()[0] or 0) - retention_us


def split_expired(
    events: DataFrame, expires_before_us: int
) -> tuple[DataFrame, DataFrame]:
    """Split events into those of live traces and those of expired traces, adding the trace's `last_day` to the latter.

    Nearly all traces are expired and fall within a single day, so only live or multi-day traces are joined back.
    """
    last_seen = f"max({RECEIVED_US})"
    traces = events.groupBy("trace_id").agg(
        *columns(
            is_live=f"{last_seen} >= {expires_before_us}",
            first_day=utc_day(f"min({RECEIVED_US})"),
            last_day=utc_day(last_seen),
        )
    )
    live_or_multiday_traces = materialize(
        traces.filter("is_live OR first_day < last_day")
    )
    live = skew_safe_join(
        events, live_or_multiday_traces.filter("is_live"), ["trace_id"], "left_semi"
    )
    archive = skew_safe_join(events, live_or_multiday_traces, ["trace_id"]).filter(
        "is_live IS NOT TRUE"
    )
    last_day = f"coalesce(last_day, {utc_day(RECEIVED_US)})"
    return live.selectExpr(*events.columns), archive.selectExpr(
        *events.columns, *alias_exprs(last_day=last_day)
    )


def build_storage_report(
    live: DataFrame, archive: DataFrame, expires_before_us: int
) -> DataFrame:
    """Report each trace's store, latest arrival time, row count and number of rows older than the cutoff."""
    stored_events = live.selectExpr(
        "trace_id", "received_at", "'live' AS store_name"
    ).union(archive.selectExpr("trace_id", "received_at", "'archive' AS store_name"))
    return stored_events.groupBy("trace_id", "store_name").agg(
        *columns(
            last_seen_us=f"max({RECEIVED_US})",
            n_rows="count(*)",
            n_old_rows=f"count_if({RECEIVED_US} < {expires_before_us})",
        )
    )


def tail_sample(events: DataFrame, slow_threshold_us: int = 2 * SECOND) -> DataFrame:
    """Return deduplicated records of all failed, slow or unfinished traces and 1 in 16 of the rest, with a `reason`."""
    reason = f"""CASE
        WHEN max(failed) THEN 'error'
        WHEN max(end_time - start_time) > {slow_threshold_us} THEN 'slow'
        WHEN max(has_start AND NOT has_end) THEN 'unfinished'
        WHEN endswith(trace_id, '{SAMPLED_ID_SUFFIX}') THEN 'sampled' END"""
    spans = aggregate_spans(
        events, *TIME_COLUMNS, "failed", "has_start", "has_end", n_rows="count(*)"
    )
    traces = spans.groupBy("trace_id").agg(
        *columns(reason=reason, large=f"sum(n_rows) > {get_max_group_rows(events)}")
    )
    traces = materialize(traces.filter("large OR reason IS NOT NULL"))
    # Use a broadcast join for the few traces too large for one task, to avoid shuffling their events by trace id.
    large_traces = F.broadcast(traces.filter("large"))
    small_trace_events = skew_safe_join(
        events.join(large_traces, "trace_id", "left_anti"),
        traces,
        ["trace_id"],
        "inner",
    )
    sampled_events = (
        small_trace_events.unionByName(events.join(large_traces, "trace_id"))
        .filter("reason IS NOT NULL")
        .drop("large")
        .distinct()
    )
    return sampled_events.selectExpr(
        *events.columns,
        "reason",
        *alias_exprs(weight=f"IF(reason = 'sampled', {SAMPLE_WEIGHT}, 1)"),
    )
