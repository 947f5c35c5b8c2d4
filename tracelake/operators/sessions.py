"""Sessionization: group each key's rows into sessions separated by an inactivity gap.

Rows in the same slot (a tumbling window as wide as the gap) always share a session. They are pre-aggregated, so a hot
key contributes one row per slot to the session window instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.facts import (
    AggregateSpecs,
    merge_partials,
    pieces,
    finalize_partials,
)
from tracelake.functions.sql import columns
from tracelake.functions.times import floor_to


def aggregate_slots(
    rows: DataFrame,
    keys: Sequence[str],
    time_expr: str,
    gap_us: int,
    aggregates: AggregateSpecs,
) -> DataFrame:
    """Compute `first_seen_us`, `last_seen_us` and partial aggregates per key and `slot_us`."""
    time_bounds = columns(
        first_seen_us=f"min({time_expr})", last_seen_us=f"max({time_expr})"
    )
    return rows.groupBy(*keys, *columns(slot_us=floor_to(time_expr, gap_us))).agg(
        *time_bounds, *pieces(aggregates)
    )


def merge_slots(
    slots: DataFrame, keys: Sequence[str], aggregates: AggregateSpecs
) -> DataFrame:
    """Roll up slots from a finer-grained key to `keys`."""
    return slots.groupBy(*keys, "slot_us").agg(
        *_time_bound_aggregates(), *merge_partials(aggregates)
    )


def build_partial_sessions(
    slots: DataFrame, keys: Sequence[str], gap_us: int, aggregates: AggregateSpecs
) -> DataFrame:
    """Compute `first_seen_us`, `last_seen_us` and partial aggregates per key and session.

    The results can be merged further, like slots. A gap of exactly `gap_us` does not start a new session.
    """
    window_seconds = (
        f"CAST(last_seen_us - first_seen_us + {gap_us} AS decimal(18, 0)) * 0.000001"
    )
    timestamped_slots = slots.selectExpr(
        "*", "timestamp_micros(first_seen_us) AS _opened"
    )
    session_window = F.session_window(
        "_opened", F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {window_seconds})")
    )
    return (
        timestamped_slots.groupBy(*keys, session_window)
        .agg(*_time_bound_aggregates(), *merge_partials(aggregates))
        .drop("session_window")
    )


def sessionize(
    slots: DataFrame, keys: Sequence[str], gap_us: int, aggregates: AggregateSpecs
) -> DataFrame:
    """Build sessions with `build_partial_sessions` and finalize their aggregates."""
    partial_sessions = build_partial_sessions(slots, keys, gap_us, aggregates)
    return partial_sessions.selectExpr(
        *keys, "first_seen_us", "last_seen_us", *finalize_partials(aggregates)
    )


def _time_bound_aggregates() -> list:
    return columns(first_seen_us="min(first_seen_us)", last_seen_us="max(last_seen_us)")
