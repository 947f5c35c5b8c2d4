"""Running totals per trace over time, such as the cumulative span count.

Each item is counted from the period of its first arrival. Blocks in Spark's state store track that time and emit a
change when an earlier row moves it. An aggregation sums these deltas by trace and period, and a stateful processor
keeps each trace's running totals. It recomputes only from the batch's earliest period onward, so the cost of a trigger
scales with its batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import zip_longest
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues

from tracelake.functions.events import IS_TRACE_END, IS_END, IS_START, IS_TRACE_START
from tracelake.functions.facts import AggregateSpec
from tracelake.functions.metadata import with_signal
from tracelake.functions.sql import (
    columns,
    inline_structs,
    alias_exprs,
    named_struct,
    union_by_name,
    when,
)
from tracelake.functions.times import RECEIVED_US, floor_to
from tracelake.operators.timelines import COMMIT_INTERVAL, WINDOW
from tracelake.sources.store import Outputs
from tracelake.streaming.blocks import Layout
from tracelake.streaming.job import StreamJob, create_foreach_batch_job

_PeriodTotals = Row(
    "trace_id", "period_us", "last_us", "next_us", "is_revised", "so_far"
)
_PERIOD_TOTALS_SCHEMA = "trace_id string, period_us bigint, last_us bigint, next_us bigint, is_revised boolean, so_far array<bigint>"


class _Period(NamedTuple):
    """The first and last arrival times and the per-counter deltas for one period of a trace."""

    first_us: int
    last_us: int
    steps: Sequence[int]


class _RunningTotalsProcessor(StatefulProcessor):
    """Stores a trace's periods as a linked list, each with a pointer to the previous period and the totals up to it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        period_schema = "previous_us bigint, earlier array<bigint>, first_us bigint, last_us bigint, steps array<bigint>"
        self._periods = handle.getMapState("periods", "period_us bigint", period_schema)
        self._newest = handle.getValueState("newest", "period_us bigint")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        affected_periods = {
            row.period_us: _Period(row.first_us, row.last_us, row.steps) for row in rows
        }
        min_period_us = min(affected_periods)
        (previous_us,), totals, found_predecessor = (
            self._newest.get() or (None,),
            [0] * len(affected_periods[min_period_us].steps),
            False,
        )
        # Also include the period before the earliest updated one, because its `next_us` may change.
        while previous_us is not None and not found_predecessor:
            period_us, (previous_us, totals, *stored_fields) = (
                previous_us,
                self._periods.getValue((previous_us,)),
            )
            affected_periods.setdefault(period_us, _Period(*stored_fields))
            found_predecessor = period_us < min_period_us
        sorted_periods = sorted(affected_periods.items())
        for (period_us, period), next_us in zip_longest(
            sorted_periods,
            (next_period.first_us for _, next_period in sorted_periods[1:]),
        ):
            self._periods.updateValue((period_us,), (previous_us, totals, *period))
            previous_us = period_us
            totals = list(map(add, totals, period.steps))
            yield _PeriodTotals(
                *key,
                period_us,
                period.last_us,
                next_us,
                period_us >= min_period_us,
                totals,
            )
        self._newest.update((previous_us,))


def _first_arrival(condition: str = "true") -> AggregateSpec:
    return AggregateSpec("min", when(condition, RECEIVED_US))


def _compute_running_totals(
    events: DataFrame,
    layout: Layout,
    period_length_us: int,
    counters: Mapping[str, str],
) -> DataFrame:
    """Return an update stream of running totals for each trace's non-empty periods of `period_length_us`.

    Each counter is a SQL expression over a block's `facts` and `events` that returns an array of timestamps, each
    counted from its period onward. An output row has the cumulative counters and `n_periods`, the period's `last_us`,
    the trace's next arrival `next_us`, and `is_revised`, which is false if only `next_us` may have changed.
    """
    signed_blocks_expr = inline_structs(
        named_struct(block="old", sign="-1L"), named_struct(block="new", sign="1L")
    )
    signed_blocks = (
        layout.track(events)
        .selectExpr("trace_id", signed_blocks_expr)
        .select("trace_id", "sign", "block.*")
    )
    counters_expr = inline_structs(
        *(
            named_struct(counter=f"'{name}'", times=times)
            for name, times in counters.items()
        )
    )
    deltas = signed_blocks.selectExpr("*", counters_expr).selectExpr(
        "*", "explode(times) AS at"
    )
    arrivals = events.selectExpr(
        "trace_id", *alias_exprs(at=RECEIVED_US, arrived_us=RECEIVED_US)
    )
    deltas_and_arrivals = union_by_name(
        deltas.filter("at IS NOT NULL").select("trace_id", "at", "counter", "sign"),
        arrivals,
    )
    delta_sums = ", ".join(f"sum(IF(counter = '{name}', sign, 0))" for name in counters)
    periods = deltas_and_arrivals.groupBy(
        "trace_id", *columns(period_us=floor_to("at", period_length_us))
    ).agg(
        *columns(
            first_us="min(arrived_us)",
            last_us="max(arrived_us)",
            steps=f"array(1L, {delta_sums})",
        )
    )
    totals = periods.groupBy("trace_id").transformWithState(
        _RunningTotalsProcessor(), _PERIOD_TOTALS_SCHEMA, "Update", "None"
    )
    return totals.selectExpr(
        "*",
        *(
            f"so_far[{index}] AS {name}"
            for index, name in enumerate(["n_periods", *counters])
        ),
    )


def maintain_trace_versions(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Maintain a change table with each trace's running totals at every commit in which it received events."""
    arrival_aggs = {
        "arrived": _first_arrival(),
        "started": _first_arrival(IS_START),
        "ended": _first_arrival(IS_END),
    }
    counters = {
        "n_spans": "array(facts.arrived)",
        "n_events": "events.piece",
        "n_opened": "array(facts.started)",
        # If a span's end event arrives before its start event, it counts as closed when the start arrives.
        "n_closed": f"array({when('facts.started + facts.ended IS NOT NULL', 'greatest(facts.started, facts.ended)')})",
    }
    commits = _compute_running_totals(
        events, Layout(arrival_aggs, _first_arrival()), COMMIT_INTERVAL, counters
    ).filter("is_revised")
    version_exprs = alias_exprs(
        commit_us=f"period_us + {COMMIT_INTERVAL}", version_no="n_periods"
    )
    versions = commits.selectExpr(
        "trace_id",
        *version_exprs,
        "n_spans",
        "n_events",
        "n_opened - n_closed AS n_open_spans",
    )
    table = outputs.keyed("versions", ["trace_id", "commit_us"])
    return create_foreach_batch_job(versions, outputs, table.upsert, table.read)


def detect_idle_traces(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Record a timeout whenever a trace is idle for five minutes without having signalled both start and end.

    A trace's latest row counts as a provisional timeout until another arrives. `quiet.unfinished_snapshots` waits for
    the timeout to elapse instead.
    """
    count_conditions = {
        "n_spans": "true",
        "n_starts": IS_TRACE_START,
        "n_ends": IS_TRACE_END,
    }
    arrival_aggs = {
        name: _first_arrival(condition) for name, condition in count_conditions.items()
    }
    # Individual events do not matter here, so use a constant event ID to get one block per span.
    events_with_signal = with_signal(events).withColumn("event_id", F.expr("0L"))
    period_totals = _compute_running_totals(
        events_with_signal,
        Layout(arrival_aggs),
        WINDOW,
        {name: f"array(facts.{name})" for name in arrival_aggs},
    )
    # The period length equals the idle timeout, so only a period's last row can be followed by a timeout.
    timed_out = f"(next_us IS NULL OR next_us - last_us > {WINDOW}) AND least(n_starts, n_ends) = 0"
    status_exprs = alias_exprs(
        last_seen_us=when(timed_out, "last_us"),
        has_start="n_starts > 0",
        has_end="n_ends > 0",
    )
    table = outputs.keyed("timeouts", ["trace_id", "period_us"])
    return create_foreach_batch_job(
        period_totals.selectExpr("trace_id", "period_us", *status_exprs, "n_spans"),
        outputs,
        lambda batch_df, batch_id: table.upsert(
            batch_df, batch_id, delete_if="last_seen_us IS NULL"
        ),
        lambda: table.read().drop("period_us"),
    )
