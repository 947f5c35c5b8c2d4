"""Incrementally maintained tables whose rows depend on a bounded time range: windows, interval joins and sessions.

All tables here are partitioned by day and sorted by time. Each trigger recomputes the time range around its
micro-batch, using the same distributed operator as a batch job, and writes only the rows that changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tracelake.functions.facts import AggregateSpecs
from tracelake.functions.periods import TimeRanges
from tracelake.functions.sql import alias_exprs, named_struct, union_by_name
from tracelake.operators import timelines
from tracelake.operators.sessions import merge_slots, build_partial_sessions
from tracelake.operators.spans import LIFECYCLE_COLUMNS, TIME_COLUMNS, select_facts
from tracelake.operators.timelines import BURST_LOOKBACK, SIDE_KEYS, WINDOW
from tracelake.schema import SPAN_KEY, TRACE_KEY
from tracelake.session import materialize
from tracelake.skew import Transform, repartition_if_small
from tracelake.sources.store import KeyedTable, Outputs, Scope, Table
from tracelake.streaming.job import StreamJob, create_foreach_batch_job


@dataclass(frozen=True)
class MaterializedView:
    """A table that stores the result of `derive(source)`.

    Each row depends only on source rows with the same `group` key and a timestamp within `reach` of its own.
    """

    table: KeyedTable
    group: Sequence[str]
    derive: Transform
    reach: int

    def refresh(self, source: Table, batch_id: int) -> None:
        """Refresh the view after a micro-batch has been written to `source`."""
        if batch_id == 0:
            source_df = (
                repartition_if_small(source.read(), SPAN_KEY)
                if self.group == SPAN_KEY
                else source.read()
            )
            self.table.upsert(self.derive(source_df), batch_id)
            return
        changed_df = source.changes(batch_id)
        changed_keys = changed_df.select(*self.group)
        affected_ranges = TimeRanges.covering(changed_df, source.time).widened(
            self.reach
        )
        recomputed_df = self.derive(
            source.read(Scope(changed_keys, affected_ranges.widened(self.reach)))
        )
        self.table.replace(
            recomputed_df.filter(affected_ranges.condition(self.table.time)),
            Scope(changed_keys, affected_ranges),
            batch_id,
        )


def maintain_views(
    events: DataFrame,
    outputs: Outputs,
    preprocess: Transform,
    time_col: str,
    *views: MaterializedView,
) -> StreamJob:
    """Create a job that appends each preprocessed micro-batch to a history table and refreshes `views` in order.

    The history table is sorted by `time_col`. The first view reads from it; each later view reads the previous one.
    """
    history = outputs.table("history", time=time_col)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        source = history.write(
            preprocess(repartition_if_small(batch_df, SPAN_KEY)), batch_id
        )
        for view in views:
            view.refresh(source, batch_id)
            source = view.table

    return create_foreach_batch_job(
        events, outputs, process_batch, views[-1].table.read
    )


class SessionTable:
    """Session windows with a five-minute gap and their aggregates, stored by last arrival time.

    Sessions are extended incrementally, without rereading their events.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        keys: Sequence[str],
        aggregate_specs: AggregateSpecs,
    ):
        self.table = outputs.keyed(name, keys, "last_seen_us")
        self._keys = keys
        self._facts = aggregate_specs

    def extend(self, slots_df: DataFrame, batch_id: int) -> TimeRanges | None:
        """Merge new time slots into the stored sessions. A late-arriving slot may merge two sessions.

        Return the time ranges in which sessions changed, or None if the whole table is affected.
        """
        key_and_bound_cols = [*self._keys, "first_seen_us", "last_seen_us"]
        scope = Scope(slots_df.select(*self._keys))
        if batch_id:
            slots_df = materialize(slots_df)
            affected_ranges = TimeRanges.since(
                slots_df.selectExpr(f"min(first_seen_us) - {WINDOW}").first()[0]
            )
            scope = Scope(slots_df.select(*self._keys), affected_ranges)
            slots_df = union_by_name(
                slots_df,
                self.table.read(scope, before=batch_id).select(
                    *key_and_bound_cols, "pieces.*"
                ),
            )
        result_exprs = {name: spec.read(name) for name, spec in self._facts.items()}
        output_exprs = alias_exprs(
            **result_exprs, pieces=named_struct(**{name: name for name in self._facts})
        )
        merged_sessions = build_partial_sessions(
            slots_df, self._keys, WINDOW, self._facts
        )
        self.table.replace(
            merged_sessions.selectExpr(*key_and_bound_cols, *output_exprs),
            scope,
            batch_id,
        )
        return scope.periods


def maintain_span_sessions(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Maintain one lifecycle record per span and session."""
    sessions = SessionTable(
        outputs, "lifecycles", SPAN_KEY, select_facts(*LIFECYCLE_COLUMNS)
    )
    return create_foreach_batch_job(
        events,
        outputs,
        lambda batch_df, batch_id: sessions.extend(
            timelines.aggregate_lifecycle_slots(
                repartition_if_small(batch_df, SPAN_KEY)
            ),
            batch_id,
        ),
        lambda: sessions.table.read().select(
            "trace_id", "span_id", "first_seen_us", "last_seen_us", *LIFECYCLE_COLUMNS
        ),
    )


def maintain_session_pairs(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Maintain an interval join of each span's start/end sessions and log sessions on their last update times.

    Events are reread for counting only while their session belongs to a pair.
    """
    history = outputs.table("history", time="slot_us")
    sessions = SessionTable(outputs, "sessions", SIDE_KEYS, select_facts(*TIME_COLUMNS))
    pairs_table = outputs.keyed(
        "session_pairs", [*SPAN_KEY, "logs_seen_us"], "lifecycle_seen_us"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots_df = history.write(
            timelines.aggregate_event_slots(repartition_if_small(batch_df, SPAN_KEY)),
            batch_id,
        ).changes(batch_id)
        changed_ranges = sessions.extend(
            merge_slots(slots_df, SIDE_KEYS, select_facts(*TIME_COLUMNS)), batch_id
        )
        if changed_ranges is None:
            pairs_table.upsert(
                timelines.count_paired_events(
                    timelines.explode_paired_slots(sessions.table.read()), slots_df
                ),
                batch_id,
            )
            return
        span_keys = slots_df.select(*SPAN_KEY)
        affected_ranges = changed_ranges.widened(WINDOW)
        paired_slots = timelines.explode_paired_slots(
            sessions.table.read(Scope(span_keys, affected_ranges.widened(WINDOW)))
        )
        paired_slots = materialize(
            paired_slots.filter(affected_ranges.condition("lifecycle_seen_us"))
        )
        history_slots = history.read(
            Scope(
                paired_slots.select(*SPAN_KEY),
                TimeRanges.covering(paired_slots, "slot_us"),
            )
        )
        pairs_table.replace(
            timelines.count_paired_events(paired_slots, history_slots),
            Scope(span_keys, affected_ranges),
            batch_id,
        )

    return create_foreach_batch_job(events, outputs, process_batch, pairs_table.read)


def maintain_trace_footprints(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Maintain each trace's footprint per hopping window."""
    view = MaterializedView(
        outputs.keyed("footprints", TRACE_KEY, "window_start_us"),
        TRACE_KEY,
        timelines.footprints,
        WINDOW,
    )
    return maintain_views(events, outputs, timelines.span_minutes, "minute_us", view)


def maintain_logs_near_bounds(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Maintain an interval join of each start or end record to its span's logs received within five minutes of it."""
    view = MaterializedView(
        outputs.keyed("matches", ["record_id", *SPAN_KEY], "received_us"),
        SPAN_KEY,
        timelines.nearby_logs,
        WINDOW,
    )
    return maintain_views(events, outputs, timelines.arrivals, "received_us", view)


def detect_error_bursts(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Maintain an alert for each window in which a service's error count far exceeds its previous-hour baseline."""
    service_key = ["service_name"]
    time_col = "window_start_us"
    counts_view = MaterializedView(
        outputs.keyed("error_counts", service_key, time_col),
        service_key,
        timelines.error_counts,
        0,
    )
    alerts_view = MaterializedView(
        outputs.keyed("alerts", service_key, time_col),
        service_key,
        timelines.error_bursts,
        BURST_LOOKBACK * WINDOW,
    )
    return maintain_views(
        events, outputs, timelines.error_events, time_col, counts_view, alerts_view
    )
