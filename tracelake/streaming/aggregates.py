"""Streaming aggregations with one small state row per key. Each trigger upserts the keys that it changed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.events import (
    IS_WARN_OR_ABOVE,
    IS_END,
    IS_LOG,
    IS_START,
    IS_START_OR_END,
    SEVERITY,
)
from tracelake.functions.facts import first
from tracelake.functions.periods import TimeRanges
from tracelake.functions.sql import columns, alias_exprs, union_by_name, when
from tracelake.functions.text import null_if_blank
from tracelake.functions.times import RECEIVED_US, interval
from tracelake.operators import sketches, snapshots
from tracelake.operators.events import current_entries, event_lists
from tracelake.operators.spans import aggregate_spans
from tracelake.operators.timelines import HOP, WINDOW, assign_hopping_windows
from tracelake.schema import EVENT_KEY, SPAN_KEY, TRACE_KEY
from tracelake.session import materialize
from tracelake.sources.store import Outputs, Scope
from tracelake.streaming.job import StreamJob, create_foreach_batch_job

# In a stream, current_timestamp() is the batch timestamp, which is stable on replay. It is only compared for equality.
_TRIGGER_TIME_EXPR = "current_timestamp() AS trigger"


def maintain_span_event_lists(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Upsert the current entry for each event. A span's event list appears in the result once the span has reported.

    List positions are assigned at read time: if they were stored, one late event would rewrite the rest of its list.
    """
    table = outputs.keyed("span_logs", EVENT_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.sortWithinPartitions(*EVENT_KEY), batch_id)

    return create_foreach_batch_job(
        current_entries(events),
        outputs,
        process_batch,
        lambda: event_lists(table.read(), table.read()),
    )


def maintain_alert_outbox(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Maintain an outbox with one alert per log event above INFO, taken from the event's first qualifying record."""
    alert_exprs = alias_exprs(severity=SEVERITY, raised_us=RECEIVED_US)
    alert_events = events.filter(f"{IS_LOG} AND {IS_WARN_OR_ABOVE}").selectExpr(
        "*", *alert_exprs
    )
    alert_struct = "struct(record_id, log_level, severity, service_name, event_location, message, raised_us)"
    agg_cols = columns(
        alert=f"min({alert_struct})", since="min(raised_us)", until="max(raised_us)"
    )
    alerts = alert_events.groupBy(*EVENT_KEY).agg(*agg_cols)
    outbox = outputs.keyed("outbox", EVENT_KEY, "raised_us")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A resend also updates the state, but its alert is already in the outbox and is not written again.
        batch_df = materialize(batch_df) if batch_id else batch_df
        scope = Scope(
            batch_df.select(*EVENT_KEY),
            TimeRanges.covering(batch_df, "since", "until") if batch_id else None,
        )
        outbox.replace(
            batch_df.select("trace_id", "span_id", "event_id", "alert.*"),
            scope,
            batch_id,
        )

    return create_foreach_batch_job(alerts, outputs, process_batch, outbox.read)


def detect_stuck_spans(
    events: DataFrame, outputs: Outputs, timeout_us: int = WINDOW
) -> StreamJob:
    """Flag started spans whose end event is missing or late. An end event within `timeout_us` clears the flag."""
    spans = aggregate_spans(
        events.filter(IS_START_OR_END).selectExpr("*", _TRIGGER_TIME_EXPR),
        seen_before="min(trigger) <> max(trigger)",
        service_name=first(when(IS_START, null_if_blank("service_name"))).sql,
        start_seen_us=f"min({when(IS_START, RECEIVED_US)})",
        end_seen_us=f"min({when(IS_END, RECEIVED_US)})",
    )
    outcome = f"""CASE WHEN end_seen_us IS NULL THEN 'never_ended'
        WHEN end_seen_us - start_seen_us > {timeout_us} THEN 'ended_late' END"""
    # Most spans start and end within one trigger. They were never flagged, so there is nothing to write for them.
    span_outcomes = spans.filter(f"seen_before OR {outcome} IS NOT NULL").selectExpr(
        "trace_id",
        "span_id",
        "service_name",
        "start_seen_us",
        "end_seen_us",
        *alias_exprs(outcome=outcome),
    )
    table = outputs.keyed("stuck_spans", SPAN_KEY)
    return create_foreach_batch_job(
        span_outcomes,
        outputs,
        partial(table.upsert, delete_if="outcome IS NULL"),
        table.read,
    )


def windowed_logs(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Maintain each span's logs per hopping window, one row per log in event order. The result summarizes each window.

    State holds one row per log and arrival minute; the hopping windows are then derived from those one-minute buckets.
    """
    latest_log_agg = columns(log="max(struct(record_id, log_level, message))")
    grouped_logs = events.filter(IS_LOG).groupBy(
        *EVENT_KEY, F.window("received_at", interval(HOP))
    )
    logs = grouped_logs.agg(*latest_log_agg).selectExpr(
        *EVENT_KEY, "unix_micros(window.start) AS minute_us", "log.*"
    )
    minute_table = outputs.keyed("logs", EVENT_KEY, "minute_us")
    window_table = outputs.keyed("windowed_logs", EVENT_KEY, "window_start_us")
    window_key = ["trace_id", "span_id", "window_start_us"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        minute_table.upsert(batch_df, batch_id)
        candidates = changes = minute_table.changes(batch_id)
        if batch_id:
            scope = Scope(
                changes.select(*EVENT_KEY),
                TimeRanges.covering(changes, "minute_us").widened(WINDOW),
            )
            candidates = union_by_name(
                changes, minute_table.read(scope, before=batch_id)
            )
        windowed = assign_hopping_windows(
            candidates.selectExpr("*", "timestamp_micros(minute_us) AS minute"),
            "minute",
        )
        window_groups = windowed.groupBy(
            *EVENT_KEY, *columns(window_start_us="unix_micros(window.start)")
        )
        updates = window_groups.agg(
            *latest_log_agg, F.max("sign").alias("sign")
        ).filter("sign > 0")
        # Range partitioning keeps a window's logs ordered across files at any volume. The table sorts within each file.
        window_table.upsert(
            updates.select(*EVENT_KEY, "window_start_us", "log.*").repartitionByRange(
                window_table.time, *EVENT_KEY
            ),
            batch_id,
        )

    def read_window_summaries() -> DataFrame:
        agg_cols = columns(
            n_logs="count(*)",
            n_alerts=f"count_if({IS_WARN_OR_ABOVE})",
            first_event_id="min(event_id)",
            last_event_id="max(event_id)",
            last_message="max_by(message, event_id)",
        )
        return window_table.read().groupBy(*window_key).agg(*agg_cols)

    return create_foreach_batch_job(logs, outputs, process_batch, read_window_summaries)


def maintain_unfinished_summaries(
    trace_snapshots: DataFrame, outputs: Outputs
) -> StreamJob:
    """Maintain one summary per trace, aggregated over all of its snapshots so far."""
    table = outputs.keyed("summaries", TRACE_KEY)
    return create_foreach_batch_job(
        snapshots.summaries(trace_snapshots), outputs, table.upsert, table.read
    )


def detect_heavy_traces(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Maintain a table of heavy-hitter traces. The only state is one fixed-size sketch."""
    table = outputs.table("heavy_traces")
    return create_foreach_batch_job(
        sketches.find_heavy_hitter_traces(events),
        outputs,
        lambda batch_df, _: table.write(batch_df),
        table.read,
    )
