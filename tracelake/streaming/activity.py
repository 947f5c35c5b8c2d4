"""Windowed activity per service, based on client event time.

A single client clock running a year ahead would advance the watermark past every valid row. Client timestamps are
therefore validated against the collector's first, and only valid ones drive the watermark. The remaining rows are
counted by arrival time in a separate query, because watermarks within one query hold each other back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.events import IS_END, IS_FAILURE, IS_START
from tracelake.functions.sql import columns, alias_exprs
from tracelake.functions.text import null_if_blank, empty_if_null
from tracelake.functions.times import MILLISECOND, RECEIVED_US, floor_to, interval
from tracelake.operators.timelines import HOP, assign_hopping_windows
from tracelake.operators.validation import MAX_CLOCK_DIFFERENCE_MS
from tracelake.sources.store import Outputs
from tracelake.streaming.job import StreamPipeline, StreamJob, create_foreach_batch_job
from tracelake.streaming.watermarked import LATENESS, TimesGate, accounted

_CLOCK_SKEW_MS = "(timestamp_us div 1000 - unix_millis(received_at))"
CLOCK_STATE = f"""CASE WHEN coalesce(timestamp_us, 0) = 0 THEN 'unset'
    WHEN {_CLOCK_SKEW_MS} > {MAX_CLOCK_DIFFERENCE_MS} THEN 'ahead'
    WHEN {_CLOCK_SKEW_MS} < -{MAX_CLOCK_DIFFERENCE_MS} THEN 'behind' ELSE 'good' END"""

_ACTIVITY_COLUMNS = (
    "record_id",
    "dated_at",
    "service_name",
    "clock_state",
    "event_kind",
    "log_level",
)
_WINDOW_KEY = ("service_name", "clock_state", "window_start_us")


def _aggregate_windows(records: DataFrame) -> DataFrame:
    count_conditions = {
        "n_records": "true",
        "n_starts": IS_START,
        "n_ends": IS_END,
        "n_error_logs": IS_FAILURE,
    }
    service_cols = columns(service_name=empty_if_null(null_if_blank("service_name")))
    windows = assign_hopping_windows(records, "dated_at").groupBy(
        *service_cols, "clock_state", "window"
    )
    totals = windows.agg(
        *columns(
            **{
                name: f"count_if({condition})"
                for name, condition in count_conditions.items()
            }
        )
    )
    return totals.selectExpr(
        *_WINDOW_KEY[:2],
        "unix_micros(window.start) AS window_start_us",
        *count_conditions,
    )


def _get_open_windows(admitted: DataFrame, closed: DataFrame) -> DataFrame:
    """Aggregate the open windows. Windows close in order, so these are the ones after the latest closed window."""
    last_closed_start_us = closed.selectExpr(
        f"coalesce(max(window_start_us), {-(2**62)})"
    ).first()[0]
    recent_records = admitted.filter(
        f"dated_at > timestamp_micros({last_closed_start_us})"
    ).distinct()
    return _aggregate_windows(recent_records).filter(
        f"window_start_us > {last_closed_start_us}"
    )


def _build_activity_job(
    events: DataFrame, event_time_us: str, outputs: Outputs, lateness: str
) -> StreamJob:
    """Build the windowed count job.

    Event times are moved to the end of their minute, so a record is late if and only if its first window has closed.
    """
    minute_end_offset_us = HOP - MILLISECOND
    timestamped = events.selectExpr(
        "*",
        *alias_exprs(
            dated_at=f"timestamp_micros({floor_to(event_time_us, HOP)} + {minute_end_offset_us})"
        ),
    )
    late_filter = TimesGate(
        timestamped, f"{lateness} {interval(minute_end_offset_us)}", "dated_at"
    )
    closed_windows = _aggregate_windows(late_filter.records(*_ACTIVITY_COLUMNS))
    return accounted(
        late_filter,
        outputs,
        "windows",
        _WINDOW_KEY,
        closed_windows,
        lambda df: df.select(*_ACTIVITY_COLUMNS),
        _get_open_windows,
    )


def track_client_activity(
    events: DataFrame, outputs: Outputs, lateness: str = LATENESS
) -> StreamPipeline:
    """Append each five-minute window (one-minute hop) once event time is `lateness` past the window's end.

    The `good_clocks` and `bad_clocks` directories each hold closed `windows` and `late` rows. Rows with an invalid
    client timestamp are also written to `quarantine`. The result includes windows that are still open.
    """
    classified = events.selectExpr("*", *alias_exprs(clock_state=CLOCK_STATE))
    quarantine = outputs.table("quarantine")
    valid_df = classified.filter("clock_state = 'good'")
    invalid_df = classified.filter("clock_state <> 'good'")
    activity_jobs = {
        name: _build_activity_job(
            df,
            event_time_us,
            Outputs(outputs.spark, f"{outputs.path}/{name}"),
            lateness,
        )
        for name, df, event_time_us in (
            ("good_clocks", valid_df, "timestamp_us"),
            ("bad_clocks", invalid_df, RECEIVED_US),
        )
    }
    quarantine_job = create_foreach_batch_job(
        invalid_df,
        outputs,
        lambda batch_df, batch_id: quarantine.write(batch_df.distinct(), batch_id),
        quarantine.read,
    )

    def read_result() -> DataFrame:
        return (
            activity_jobs["good_clocks"]
            .result()
            .union(activity_jobs["bad_clocks"].result())
            .drop("is_closed")
        )

    return StreamPipeline([activity_jobs | {"quarantine": quarantine_job}], read_result)
