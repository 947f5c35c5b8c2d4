"""Sessions, sliding windows and interval joins over spans and traces, based on collector receive time.

Each result is computed in stages. The first reduces events to partial results that can be produced per batch and
unioned; later stages need the partial results that are close in time. Streaming jobs persist the output of every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.events import IS_FAILURE, IS_LOG, IS_START_OR_END
from tracelake.functions.facts import merge_and_finalize, pieces
from tracelake.functions.sql import (
    columns,
    inline_structs,
    alias_exprs,
    named_struct,
    when,
)
from tracelake.functions.text import is_blank
from tracelake.functions.times import MINUTE, RECEIVED_US, SECOND, floor_to, interval
from tracelake.operators.ordered import over_preceding, running
from tracelake.operators.sessions import aggregate_slots
from tracelake.operators.spans import LIFECYCLE_COLUMNS, TIME_COLUMNS, select_facts
from tracelake.schema import EVENT_KEY, SPAN_KEY
from tracelake.skew import skew_safe_join

# Used as the session gap, the window length and the interval join tolerance.
WINDOW = 5 * MINUTE
HOP = MINUTE
COMMIT_INTERVAL = 10 * SECOND

# Start/end events and log events are sessionized separately.
SIDE_KEYS = (*SPAN_KEY, "is_log")

# A burst has at least BURST_MIN_ERRORS errors and over BURST_FACTOR times the mean of the prior BURST_LOOKBACK windows.
BURST_MIN_ERRORS = 3
BURST_FACTOR = 3
BURST_LOOKBACK = 12


def with_client_time(events: DataFrame) -> DataFrame:
    """Replace `received_at` with the client timestamp where set, so that sessions and windows use client time."""
    return events.withColumn(
        "received_at",
        F.expr("coalesce(timestamp_micros(nullif(timestamp_us, 0)), received_at)"),
    )


def assign_hopping_windows(df: DataFrame, time_column: str) -> DataFrame:
    """Emit each row once per five-minute `window` that contains its `time_column`, with a one-minute hop."""
    return df.select("*", F.window(time_column, interval(WINDOW), interval(HOP)))


def aggregate_lifecycle_slots(events: DataFrame) -> DataFrame:
    """Build partial lifecycle aggregates per span and time slot, for sessionization."""
    return aggregate_slots(
        events, SPAN_KEY, RECEIVED_US, WINDOW, select_facts(*LIFECYCLE_COLUMNS)
    )


def aggregate_event_slots(events: DataFrame) -> DataFrame:
    """Build partial aggregates per event and time slot, for sessionization by `SIDE_KEYS`."""
    tagged_events = events.filter(f"{IS_START_OR_END} OR {IS_LOG}").selectExpr(
        "*", *alias_exprs(is_log=IS_LOG)
    )
    return aggregate_slots(
        tagged_events,
        [*EVENT_KEY, "is_log"],
        RECEIVED_US,
        WINDOW,
        select_facts(*TIME_COLUMNS),
    )


def join_nearby_sessions(sessions: DataFrame) -> DataFrame:
    """Join each start/end session (`lifecycle`) to its span's log sessions (`logs`) ending within five minutes of it.

    Sessions on the same side of the join end over five minutes apart, so each has at most two matches.
    """
    session_struct = f"struct({', '.join(sessions.drop(*SPAN_KEY).columns)})"
    last_slot = floor_to("last_seen_us", WINDOW)
    nearby_slots = (
        f"explode(sequence({last_slot} - {WINDOW}, {last_slot} + {WINDOW}, {WINDOW}L))"
    )
    lifecycles = sessions.filter("NOT is_log").selectExpr(
        *SPAN_KEY,
        *alias_exprs(
            lifecycle=session_struct,
            lifecycle_seen_us="last_seen_us",
            near=nearby_slots,
        ),
    )
    logs = sessions.filter("is_log").selectExpr(
        *SPAN_KEY,
        *alias_exprs(logs=session_struct, logs_seen_us="last_seen_us", near=last_slot),
    )
    return lifecycles.join(logs, [*SPAN_KEY, "near"]).filter(
        f"abs(lifecycle_seen_us - logs_seen_us) <= {WINDOW}"
    )


_SESSION_PAIR_KEYS = (
    "trace_id",
    "span_id",
    "lifecycle_seen_us",
    "logs_seen_us",
    *TIME_COLUMNS,
)


def explode_paired_slots(sessions: DataFrame) -> DataFrame:
    """Explode each pair from `join_nearby_sessions` into one row per time slot of each session."""

    def session_slots_expr(session_column: str) -> str:
        first_slot, last_slot = (
            floor_to(f"{session_column}.{bound}_seen_us", WINDOW)
            for bound in ("first", "last")
        )
        slot_struct = named_struct(is_log=f"{session_column}.is_log", slot_us="slot")
        return f"transform(sequence({first_slot}, {last_slot}, {WINDOW}L), slot -> {slot_struct})"

    pairs = join_nearby_sessions(sessions).select(
        "*", *(f"lifecycle.{name}" for name in TIME_COLUMNS)
    )
    return pairs.selectExpr(
        *_SESSION_PAIR_KEYS,
        f"inline(concat({session_slots_expr('lifecycle')}, {session_slots_expr('logs')}))",
    )


def count_paired_events(paired_slots: DataFrame, event_slots: DataFrame) -> DataFrame:
    """Count distinct logs and events per session pair by joining `explode_paired_slots` to `aggregate_event_slots`."""
    matched_events = skew_safe_join(
        event_slots.select(*SIDE_KEYS, "slot_us", "event_id"),
        paired_slots,
        [*SIDE_KEYS, "slot_us"],
        "inner",
    )
    distinct_events = matched_events.groupBy(*_SESSION_PAIR_KEYS, "event_id").agg(
        *columns(is_log="max(is_log)")
    )
    return distinct_events.groupBy(*_SESSION_PAIR_KEYS).agg(
        *columns(n_logs="count_if(is_log)", n_events="count(*)")
    )


def arrivals(events: DataFrame) -> DataFrame:
    """Select the ids, event kind and receive time that `nearby_logs` takes as input."""
    return events.selectExpr(
        "record_id", *EVENT_KEY, "event_kind", *alias_exprs(received_us=RECEIVED_US)
    )


def nearby_logs(arrived: DataFrame) -> DataFrame:
    """For each start or end record, count the distinct log events of its span received within five minutes of it.

    Avoids a range join between records and logs. Time is split into blocks as long as a record's range, so each range
    covers the tail of one block and the head of the next. Logs are counted by a backward sweep over each tail and a
    forward sweep over each head. An event seen in both counts for the head only if the range misses it in the tail.
    """
    block_size_us = 2 * WINDOW + 1
    block = floor_to("received_us", block_size_us)
    offset = f"pmod(received_us, {block_size_us}L)"
    tail_struct = named_struct(block=block, until=offset, since="NULL")
    head_struct = named_struct(
        block=f"{block} - {block_size_us}", until="NULL", since=offset
    )
    log_offsets = arrived.filter(IS_LOG).selectExpr(
        *EVENT_KEY, inline_structs(tail_struct, head_struct)
    )
    logs = log_offsets.groupBy(*EVENT_KEY, "block").agg(
        *columns(until="max(until)", since="min(since)")
    )

    def sweep_points_expr(tail: str, head: str) -> str:
        return inline_structs(
            named_struct(is_head="false", at=tail),
            named_struct(is_head="true", at=head),
        )

    log_points = logs.selectExpr(
        *SPAN_KEY,
        "block",
        "event_id AS log_id",
        sweep_points_expr(
            "-until", when("since IS NOT NULL", "greatest(since, until) + 1")
        ),
    ).filter("at IS NOT NULL")
    record_columns = [
        "record_id",
        "trace_id",
        "span_id",
        "event_id",
        "event_kind",
        "received_us",
    ]
    range_start = f"(received_us - {WINDOW})"
    record_points = (
        arrived.filter(IS_START_OR_END)
        .distinct()
        .selectExpr(
            *record_columns,
            *alias_exprs(block=floor_to(range_start, block_size_us)),
            sweep_points_expr(
                f"-pmod({range_start}, {block_size_us}L)",
                f"pmod({range_start}, {block_size_us}L)",
            ),
        )
    )
    # Logs have a null record id, so they sort before records at the same position.
    running_totals = running(
        record_points.unionByName(log_points, allowMissingColumns=True),
        [*SPAN_KEY, "block", "is_head"],
        ["at", "record_id", "log_id"],
        n=over_preceding("sum", "IF(log_id IS NULL, 0L, 1L)"),
        lowest=over_preceding("min", "log_id"),
        highest=over_preceding("max", "log_id"),
    )
    totals = columns(
        n_logs="sum(n)", first_log_id="min(lowest)", last_log_id="max(highest)"
    )
    return (
        running_totals.filter("record_id IS NOT NULL")
        .groupBy(*record_columns)
        .agg(*totals)
    )


_FOOTPRINT_FACTS = select_facts("parent_span_id", "has_start", "has_end")


def span_minutes(events: DataFrame) -> DataFrame:
    """Build the partial aggregates per span and minute that `footprints` takes as input."""
    return events.groupBy(
        *SPAN_KEY, *columns(minute_us=floor_to(RECEIVED_US, HOP))
    ).agg(*pieces(_FOOTPRINT_FACTS))


def footprints(minutes: DataFrame) -> DataFrame:
    """Count spans, placeholders, top-level nodes and open spans per trace, independently for each hopping window."""
    windowed = assign_hopping_windows(
        minutes.selectExpr("*", "timestamp_micros(minute_us) AS minute"), "minute"
    )
    spans = windowed.groupBy(
        *SPAN_KEY, *columns(window_start_us="unix_micros(window.start)")
    ).agg(*merge_and_finalize(_FOOTPRINT_FACTS))
    self_ref = named_struct(
        id="span_id",
        seen="true",
        is_top="parent_span_id IS NULL",
        is_open="has_start AND NOT has_end",
    )
    parent_ref = named_struct(
        id="parent_span_id", seen="false", is_top="false", is_open="false"
    )
    references = spans.selectExpr(
        "trace_id", "window_start_us", inline_structs(self_ref, parent_ref)
    )
    flags = columns(seen="max(seen)", is_top="max(is_top)", is_open="max(is_open)")
    nodes = (
        references.filter("id IS NOT NULL")
        .groupBy("id", "trace_id", "window_start_us")
        .agg(*flags)
    )
    return nodes.groupBy("trace_id", "window_start_us").agg(
        *columns(
            n_spans="count_if(seen)",
            n_placeholders="count_if(NOT seen)",
            n_top="count_if(is_top OR NOT seen)",
            n_open="count_if(is_open)",
        )
    )


def error_events(events: DataFrame) -> DataFrame:
    """Select error events that have a service and assign their five-minute window, as input to `error_counts`."""
    errors = events.filter(f"{IS_FAILURE} AND NOT {is_blank('service_name')}")
    return errors.selectExpr(
        "service_name",
        *alias_exprs(window_start_us=floor_to(RECEIVED_US, WINDOW)),
        *EVENT_KEY,
    )


def error_counts(errors: DataFrame) -> DataFrame:
    """Count distinct error events and affected traces per service and five-minute window."""
    counts = columns(n_errors="count(*)", n_traces="count(DISTINCT trace_id)")
    return errors.distinct().groupBy("service_name", "window_start_us").agg(*counts)


def error_bursts(counts: DataFrame) -> DataFrame:
    """Return the windows in which a service's error count spiked relative to its mean over the preceding hour."""
    lookback_window = f"""OVER (PARTITION BY service_name ORDER BY window_start_us
        RANGE BETWEEN {BURST_LOOKBACK * WINDOW} PRECEDING AND 1 PRECEDING)"""
    with_baseline = counts.selectExpr(
        "*", f"coalesce(sum(n_errors) {lookback_window}, 0) AS n_previous"
    )
    exceeds_threshold = f"n_errors * {BURST_LOOKBACK} > n_previous * {BURST_FACTOR}"
    return with_baseline.filter(
        f"n_errors >= {BURST_MIN_ERRORS} AND {exceeds_threshold}"
    )
