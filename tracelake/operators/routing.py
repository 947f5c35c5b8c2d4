"""Event routing: fan-out to output branches and topic route assignment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tracelake.functions.events import (
    IS_LOG,
    IS_START_OR_END,
    LEVEL,
    RECORD_KEY,
    route_for_key,
)
from tracelake.functions.sql import columns, literal, alias_exprs
from tracelake.functions.text import is_blank
from tracelake.functions.times import RECEIVED_US, utc_day

# End events are labelled END in metadata rows, but STOP in a span's event list.
_ENTRY_COLUMNS = [
    "record_id",
    "trace_id",
    "span_id",
    "event_id",
    "timestamp_us",
    f"IF({IS_LOG}, {LEVEL}, event_kind) AS log_level",
    "metadata_json",
]
BRANCHES = ("start_stop", "log", "metadata")


def split_into_branches(events: DataFrame) -> dict[str, DataFrame]:
    """Fan out events into three branches: start/end events, logs, and events of either kind that have metadata."""
    metadata_events = events.filter(
        f"({IS_START_OR_END} OR {IS_LOG}) AND NOT {is_blank('metadata_json')}"
    )
    return dict(
        zip(
            BRANCHES,
            [
                events.filter(IS_START_OR_END),
                events.filter(IS_LOG),
                metadata_events.selectExpr(*_ENTRY_COLUMNS),
            ],
        )
    )


def union_branches(branches: dict[str, DataFrame]) -> DataFrame:
    """Union all branches under a common schema, with the branch name in `output_name`."""
    entries = {
        name: rows if name == "metadata" else rows.selectExpr(*_ENTRY_COLUMNS)
        for name, rows in branches.items()
    }
    labelled = (
        rows.selectExpr(f"{literal(name)} AS output_name", "*")
        for name, rows in entries.items()
    )
    return reduce(DataFrame.union, labelled)


def with_arrival_day(events: DataFrame) -> DataFrame:
    """Add `arrival_day`, the UTC date on which the collector received a row."""
    return events.selectExpr("*", *alias_exprs(arrival_day=utc_day(RECEIVED_US)))


def with_route(events: DataFrame) -> DataFrame:
    """Add `route`, which is the same for all events of a trace."""
    return events.selectExpr("*", *alias_exprs(route=route_for_key(RECORD_KEY)))


def compute_route_balance(routed_events: DataFrame) -> DataFrame:
    """Compute the row count, trace count, largest trace size and share of daily rows for each day and route."""
    trace_sizes = routed_events.groupBy("arrival_day", "route", "trace_id").count()
    route_stats = trace_sizes.groupBy("arrival_day", "route").agg(
        *columns(
            n_rows="sum(count)", n_traces="count(*)", largest_trace_rows="max(count)"
        )
    )
    return route_stats.selectExpr(
        "*", "n_rows / sum(n_rows) OVER (PARTITION BY arrival_day) AS day_share"
    )


def aggregate_raw_trace_sizes(records: DataFrame) -> DataFrame:
    """Compute the size of each trace on the raw topic from record keys and payload lengths, without decoding."""
    record_sizes = records.selectExpr(
        "record_id",
        "record_key",
        "partition_no",
        "coalesce(length(payload), 0) AS n_bytes",
    )
    key_stats = (
        record_sizes.distinct()
        .groupBy("record_key", "partition_no")
        .agg(*columns(n="count(*)", n_bytes="sum(n_bytes)"))
    )
    aggregates = columns(
        n_records="sum(n)",
        n_spans="count(DISTINCT coalesce(get(parts, 1), ''))",
        n_keys="count(DISTINCT record_key)",
        n_partitions="count(DISTINCT partition_no)",
        n_odd_keys="sum(IF(size(parts) = 3, 0, n))",
        payload_bytes="sum(n_bytes)",
    )
    return (
        key_stats.selectExpr("*", "split(record_key, '_') AS parts")
        .groupBy(*columns(trace_key="parts[0]"))
        .agg(*aggregates)
    )
