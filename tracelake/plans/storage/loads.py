"""Incremental table loads. Merges are order-independent and loads are idempotent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.facts import (
    AggregateSpec,
    merge_partials,
    pieces,
    finalize_partials,
)
from tracelake.functions.sql import columns, alias_exprs
from tracelake.functions.times import DAY, RECEIVED_US
from tracelake.operators import snapshots, traces
from tracelake.operators.routing import with_arrival_day
from tracelake.operators.spans import TIME_COLUMNS, select_facts
from tracelake.schema import SPAN_KEY
from tracelake.sources.store import KeyedTable

_EPOCH = date(1970, 1, 1)
_SPAN_FACTS = select_facts("service_name", "parent_span_id", *TIME_COLUMNS)


def load_changed_days(
    events_df: DataFrame, span_table: KeyedTable, control_table: KeyedTable
) -> None:
    """Load each day that is missing from `control_table` or whose row count or checksum has changed.

    Days are loaded oldest first, with no lookback limit. A day is recorded only after its merge, so an interruption
    between the two steps causes a reload, which is safe because the merge is idempotent.
    """
    fingerprint_aggs = columns(
        n_rows="count(*)", checksum="sum(CAST(xxhash64(record_id) AS decimal(28, 0)))"
    )
    pending_df = (
        with_arrival_day(events_df).groupBy("arrival_day").agg(*fingerprint_aggs)
    )
    if control_table.parts() and span_table.parts():
        pending_df = pending_df.subtract(control_table.read())
    for row in sorted(pending_df.collect()):
        load_day(events_df, row.arrival_day, span_table)
        entry = [
            F.lit(row[field.name]).cast(field.dataType).alias(field.name)
            for field in pending_df.schema
        ]
        control_table.upsert(
            events_df.sparkSession.range(1, numPartitions=1).select(*entry),
            control_table.next_batch(),
        )
    if not span_table.parts():
        # Run one load even when the input is empty, so that the table is created.
        load_day(events_df, _EPOCH, span_table)


def load_day(events_df: DataFrame, day: date, span_table: KeyedTable) -> None:
    """Merge one UTC day of events into the span table, rewriting only that day's spans."""
    start_us = (day - _EPOCH).days * DAY
    day_df = events_df.filter(
        f"received_at BETWEEN timestamp_micros({start_us}) AND timestamp_micros({start_us + DAY - 1})"
    )
    partials_df = (
        day_df.groupBy(*SPAN_KEY)
        .agg(*pieces(_SPAN_FACTS))
        .selectExpr("*", f"array(DATE '{day}') AS days")
    )
    span_table.merge(
        partials_df,
        merge_partials(_SPAN_FACTS | {"days": AggregateSpec("union", "days")}),
    )


def current_spans(span_table: KeyedTable) -> DataFrame:
    """Read the span table, finalizing its partial aggregates and adding load statistics."""
    load_stats = alias_exprs(
        first_day="array_min(days)",
        last_day="array_max(days)",
        n_loads="CAST(size(days) AS bigint)",
    )
    return span_table.read().selectExpr(
        "trace_id", "span_id", *finalize_partials(_SPAN_FACTS), *load_stats
    )


def build_complete_feed(events_df: DataFrame) -> DataFrame:
    """Build a candidate summary for each complete trace, versioned by its latest event arrival time."""
    last_updated_df = events_df.groupBy("trace_id").agg(
        *columns(updated_us=f"max({RECEIVED_US})")
    )
    return _to_summary_candidates(
        traces.summarise_traces(events_df)
        .filter(traces.IS_COMPLETE)
        .join(last_updated_df, "trace_id"),
        "complete",
    )


def build_unfinished_feed(snapshots_df: DataFrame) -> DataFrame:
    """Build a candidate summary from each trace's parseable snapshots, versioned by the latest snapshot time."""
    return _to_summary_candidates(snapshots.summaries(snapshots_df), "incomplete")


def _to_summary_candidates(summaries_df: DataFrame, origin: str) -> DataFrame:
    summary_expr = f"struct('{origin}' AS origin, updated_us, {', '.join(traces.SUMMARY_COLUMNS[1:])})"
    return summaries_df.selectExpr(
        "trace_id", *alias_exprs(summary=summary_expr, origins=f"array('{origin}')")
    )


def upsert_feed(feed_df: DataFrame, summary_table: KeyedTable) -> None:
    """Upsert candidate summaries, keeping the latest per trace. Ties prefer complete summaries, then incoming ones."""
    merge_aggs = columns(
        summary="max_by(summary, struct(summary.updated_us, summary.origin = 'complete', _is_new))",
        origins=AggregateSpec("union", "origins").sql,
    )
    summary_table.merge(feed_df, merge_aggs)


def read_current_summaries(summary_table: KeyedTable) -> DataFrame:
    """Return each trace's full summary, with `origin`, `updated_us` and the number of feeds containing the trace."""
    return summary_table.read().selectExpr(
        "trace_id", "summary.*", "CAST(size(origins) AS bigint) AS n_origins"
    )
