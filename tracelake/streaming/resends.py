"""Streaming deduplication of resent events within a five-minute window.

A redelivery is a duplicate of the same record, which `dropDuplicatesWithinWatermark` detects. A resend is a new record
with the same content as its event's previous record. A set of previously seen contents is not enough to detect resends,
because reverting to an earlier version counts as an amendment.

The state store therefore keeps each event's latest version, and emits it to the next batch containing that event, until
a timer evicts the event as idle. Within a batch, a running maximum finds each record's predecessor, which works for any
number of versions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from tracelake.functions.sql import columns, alias_exprs, union_by_name, when
from tracelake.functions.times import MILLISECOND, RECEIVED_US, SECOND, interval
from tracelake.operators.ordered import over_preceding, running, running_in_windows
from tracelake.operators.timelines import WINDOW
from tracelake.schema import EVENT_KEY, SPAN_KEY
from tracelake.session import materialize, materialize_compressed
from tracelake.skew import skew_safe_join, transform_with_single_shuffle
from tracelake.sources.store import Outputs, write_tables
from tracelake.streaming.blocks import SHARDS
from tracelake.streaming.job import (
    StreamJob,
    multiplex_streams,
    create_foreach_batch_job,
    demultiplex_batch,
)
from tracelake.streaming.state import as_json, pre_aggregated
from tracelake.streaming.watermarked import IN_ORDER, Gate

# Minimum interval between scans of a shard for expired events.
_EVICTION_INTERVAL_US = 30 * SECOND
# Columns that the collector sets on each delivery.
_DELIVERY_COLUMNS = ("record_id", "received_at", "ref_number")
_DIGEST_DIGITS = 64
_ID_COLUMNS = ("record_id", "trace_id", "span_id", "event_id")

_EVENT_KEY_SCHEMA = "span_id string, trace_id string, event_id bigint"
_EventState = Row(*EVENT_KEY, "held_us", "held_version", "watermark_us")


class _LatestVersionProcessor(StatefulProcessor):
    """Tracks the latest version of each recent event in a shard. Emits the events that have prior state or late rows."""

    def __init__(self, delay_us: int) -> None:
        self._delay_us = delay_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._last = handle.getMapState(
            "last_versions", _EVENT_KEY_SCHEMA, "received_us bigint, version string"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        arrivals_by_event = defaultdict(list)
        watermark_us = timerValues.getCurrentWatermarkInMs() * MILLISECOND
        for row in rows:
            arrivals_by_event[row.span_id, row.trace_id, row.event_id].append(
                (row.received_us, row.version, row.first_us)
            )
        # This batch advances the expiry cutoff at least this far. In a backlog, most events expire before being stored.
        expiry_cutoff_us = (
            max(max(arrivals)[0] for arrivals in arrivals_by_event.values())
            - self._delay_us
            - WINDOW
        )
        has_state = self._last.exists()
        eviction_times_ms = set()
        for event_key, arrivals in arrivals_by_event.items():
            stored_us, stored_version = (
                has_state and self._last.getValue(event_key)
            ) or (None, None)
            if stored_version or any(
                first_us <= watermark_us for *_, first_us in arrivals
            ):
                yield _EventState(*event_key, stored_us, stored_version, watermark_us)
            received_us, version, _ = max(arrivals)
            if received_us > watermark_us and (
                version > stored_version
                if stored_version
                else received_us > expiry_cutoff_us
            ):
                self._last.updateValue(event_key, (received_us, version))
                eviction_times_ms.add(
                    -(-(received_us + WINDOW) // _EVICTION_INTERVAL_US)
                    * _EVICTION_INTERVAL_US
                    // MILLISECOND
                )
        for expiry_ms in eviction_times_ms and eviction_times_ms.difference(
            self._handle.listTimers()
        ):
            self._handle.registerTimer(expiry_ms)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        expiry_cutoff_us = timerValues.getCurrentWatermarkInMs() * MILLISECOND - WINDOW
        for event_key in [
            event_key
            for event_key, (received_us, _) in self._last.iterator()
            if received_us <= expiry_cutoff_us
        ]:
            self._last.removeKey(event_key)
        return iter(())


def _add_version(rows: DataFrame, content: list[str]) -> DataFrame:
    """Add `received_us` and `version`, a string that sorts by arrival and ends with a hash of the `content` columns."""
    sort_keys = (
        f"lpad(hex({expr} ^ shiftleft(1L, 63)), 16, '0')"
        for expr in (RECEIVED_US, "record_id")
    )
    digest = f"sha2({as_json(f'struct({", ".join(content)})')}, {4 * _DIGEST_DIGITS})"
    return rows.selectExpr(
        "*",
        *alias_exprs(
            received_us=RECEIVED_US, version=f"concat({', '.join(sort_keys)}, {digest})"
        ),
    )


def _track_event_state(versions: DataFrame, delay_us: int) -> DataFrame:
    arrivals = versions.selectExpr("*", "received_us AS first_us")
    latest_versions = pre_aggregated(
        arrivals, EVENT_KEY, first_us="min", received_us="max", version="max"
    )
    shards = latest_versions.selectExpr(
        "*", f"pmod(xxhash64({', '.join(EVENT_KEY)}), {SHARDS}) AS shard"
    ).groupBy("shard")
    schema = (
        f"{_EVENT_KEY_SCHEMA}, held_us bigint, held_version string, watermark_us bigint"
    )
    return shards.transformWithState(
        _LatestVersionProcessor(delay_us), schema, "Update", "EventTime"
    )


def _transform_by_span(df: DataFrame, transform: Callable[..., DataFrame]) -> DataFrame:
    """Apply `transform` over each event's ordered records, choosing the running aggregate implementation by span size."""
    return transform_with_single_shuffle(
        df,
        SPAN_KEY,
        partial(transform, along=running_in_windows),
        partial(transform, along=running),
    )


def _classify_records(
    rows: DataFrame, content: list[str], along: Callable[..., DataFrame]
) -> DataFrame:
    """Deduplicate rows joined with their event's state, adding each record's `n_rows` and `verdict`.

    The verdict is null for a record that was already `seen`, unless it is behind the watermark.
    """
    records = _add_version(
        rows.groupBy(*rows.columns).agg(*columns(n_rows="count(*)")), content
    )
    is_late = "received_us <= watermark_us"
    on_time_version = when(f"({is_late}) IS NOT TRUE", "struct(received_us, version)")
    with_previous = along(
        records, EVENT_KEY, ["version"], previous=over_preceding("max", on_time_version)
    )
    gap_us = "received_us - greatest(previous.received_us, held_us)"
    previous_version = "greatest(previous.version, held_version)"
    verdict = f"""CASE WHEN {is_late} THEN 'late' WHEN seen THEN NULL WHEN version < held_version THEN 'late'
        WHEN ({gap_us} <= {WINDOW}) IS NOT TRUE THEN 'new'
        WHEN endswith(version, right({previous_version}, {_DIGEST_DIGITS})) THEN 'resend' ELSE 'amended' END"""
    return with_previous.selectExpr("*", *alias_exprs(verdict=verdict))


def _reconcile_deliveries(
    entries: DataFrame, along: Callable[..., DataFrame]
) -> DataFrame:
    """Return one row per record. `entries` has a row per delivery, plus a `verdict` row for each on-time record."""
    agg_cols = columns(
        received_at="max(received_at)",
        verdict="max(verdict)",
        n_deliveries="count_if(verdict IS NULL)",
    )
    records = entries.groupBy(*EVENT_KEY, "record_id").agg(*agg_cols)
    is_accepted = "verdict <> 'resend'"
    last_accepted = over_preceding(
        "max", when(is_accepted, "struct(received_at, record_id)")
    )
    accepted_id = f"CASE WHEN {is_accepted} THEN record_id WHEN verdict = 'resend' THEN passed.record_id END"
    output_exprs = alias_exprs(
        verdict="coalesce(verdict, 'late')", passed_record_id=accepted_id
    )
    return along(
        records, EVENT_KEY, ["received_at", "record_id"], passed=last_accepted
    ).selectExpr(*_ID_COLUMNS, *output_exprs, "n_deliveries")


def deduplicate_events(
    events: DataFrame, outputs: Outputs, lateness: str = IN_ORDER
) -> StreamJob:
    """Append new and amended records to `clean_events`, and resends and redeliveries to `dropped` with their `reason`.

    A record goes to `late` if it is behind the watermark, or if a newer record of its event was already processed.
    Every input row lands in exactly one of these three tables. The result has each record's verdict, the ID of the
    accepted record that represents it, and its delivery count.
    """
    late_filter = Gate(events, f"{lateness} {interval(MILLISECOND)}")
    content_cols = events.drop(*_DELIVERY_COLUMNS).columns
    tables = {
        name: outputs.table(name)
        for name in ("clean_events", "dropped", "late", "verdicts")
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_state, new_records, batch_events = demultiplex_batch(batch_df)
        # Seen IDs and prior state are usually tiny. Materializing exposes their size, so the joins avoid shuffling the batch.
        seen_ids = materialize(
            batch_events.select("record_id")
            .subtract(new_records.select("record_id"))
            .selectExpr("*", "true AS seen")
        )
        with_state = skew_safe_join(
            batch_events.join(seen_ids, "record_id", "left"),
            materialize(prior_state),
            EVENT_KEY,
        )
        classified = _transform_by_span(
            with_state, partial(_classify_records, content=content_cols)
        )
        classified = materialize_compressed(
            classified.select(*events.columns, "n_rows", "verdict")
        )
        redeliveries_expr = "explode(array_repeat('redelivery', CAST(n_rows AS int) - CAST(verdict IS NOT NULL AS int))) AS reason"
        resends = classified.filter("verdict = 'resend'").selectExpr(
            *events.columns, "verdict AS reason"
        )
        output_dfs = {
            "clean_events": classified.filter("verdict IN ('new', 'amended')").select(
                *events.columns
            ),
            "dropped": resends.union(
                classified.selectExpr(*events.columns, redeliveries_expr)
            ),
            "late": classified.filter("verdict = 'late'").select(*events.columns),
            "verdicts": classified.filter("verdict <> 'late'").select(
                "record_id", "received_at", *EVENT_KEY, "verdict"
            ),
        }
        write_tables(tables, output_dfs, batch_id)

    def read_result() -> DataFrame:
        deliveries = (
            tables[name].read().select(*_ID_COLUMNS)
            for name in ("clean_events", "dropped", "late")
        )
        return _transform_by_span(
            union_by_name(tables["verdicts"].read(), *deliveries), _reconcile_deliveries
        )

    event_state = _track_event_state(
        _add_version(
            events.withWatermark(late_filter.time, late_filter.delay), content_cols
        ),
        late_filter.delay_us,
    )
    return create_foreach_batch_job(
        multiplex_streams(
            event_state, late_filter.records("record_id", late_filter.time), events
        ),
        outputs,
        process_batch,
        read_result,
    )
