"""Retry detection: a parent span calls a service again shortly after a failed call to it."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tracelake.functions.sql import columns, when
from tracelake.functions.times import SECOND
from tracelake.operators.ordered import (
    over_preceding,
    running_in_slices,
    running_in_windows,
)
from tracelake.operators.spans import TIME_COLUMNS, aggregate_spans
from tracelake.schema import PARENT_KEY
from tracelake.skew import transform_by_group_size

# Maximum delay between a failed call and its retry.
MAX_PAUSE = SECOND

_CALLEE_KEYS = (*PARENT_KEY, "service_name")
_ORDER_COLUMNS = ("start_time", "span_id")


def _find_retries(
    running: Callable[..., DataFrame], max_pause_us: int, calls: DataFrame
) -> DataFrame:
    """Return calls that retry the previous call, with the initial attempt of their chain in `first`."""
    call_struct = f"struct({', '.join(_ORDER_COLUMNS)}, end_time, failed)"
    is_retry = f"(previous.failed AND try_subtract(start_time, previous.end_time) BETWEEN 0 AND {max_pause_us}) IS TRUE"
    calls_with_previous = running(
        calls, _CALLEE_KEYS, _ORDER_COLUMNS, previous=over_preceding("max", call_struct)
    )
    return running(
        calls_with_previous,
        _CALLEE_KEYS,
        _ORDER_COLUMNS,
        first=over_preceding("max", when(f"NOT ({is_retry})", call_struct)),
    ).filter(is_retry)


def find_retry_chains(events: DataFrame, max_pause_us: int = MAX_PAUSE) -> DataFrame:
    """Return one row per retry chain, with the attempt count, whether the last attempt succeeded, and the time lost.

    A chain is a failed call and its retries. A call is a span with a service, another span as its parent, and a
    non-negative duration. It failed if it logged an error. A daemon can make an unbounded number of calls to one
    service, so calls are compared using only running maxima.
    """
    spans = aggregate_spans(
        events, "service_name", "parent_span_id", *TIME_COLUMNS, "failed"
    )
    calls = spans.filter(
        "service_name IS NOT NULL AND parent_span_id <> span_id AND end_time >= start_time"
    )
    strategies = (
        partial(_find_retries, running, max_pause_us)
        for running in (running_in_windows, running_in_slices)
    )
    chains = transform_by_group_size(calls, _CALLEE_KEYS, *strategies).groupBy(
        *_CALLEE_KEYS, "first"
    )
    return chains.agg(
        *columns(
            last=f"max(struct({', '.join(_ORDER_COLUMNS)}, failed))",
            n_attempts="count(*) + 1",
        )
    ).selectExpr(
        "trace_id",
        "first.span_id AS first_span_id",
        "last.span_id AS last_span_id",
        "parent_span_id",
        "service_name",
        "n_attempts",
        "NOT last.failed AS recovered",
        "last.start_time - first.start_time AS lost_us",
    )
