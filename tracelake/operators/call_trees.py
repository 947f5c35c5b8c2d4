"""Call tree analyses. Log-only spans are included, and no placeholder is substituted for a missing parent.
Spans in a parent cycle and their descendants are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.sql import (
    columns,
    inline_structs,
    alias_exprs,
    named_struct,
    when,
)
from tracelake.functions.times import sum_durations
from tracelake.operators.forest import ForestBackend, apply_per_trace
from tracelake.operators.ordered import over_preceding, over_group, running
from tracelake.operators.spans import (
    TIME_COLUMNS,
    aggregate_spans,
    aggregate_timed_spans,
    with_parent,
)
from tracelake.schema import PARENT_KEY, SPAN_KEY


def compute_subtree_totals(events: DataFrame) -> DataFrame:
    """Return the span count, failure count, distinct service count and height of the subtree rooted at each span."""
    folds = {
        "n_failed": ("sum", "CAST(failed AS bigint)"),
        "n_services": ("distinct", "service_name"),
    }
    spans = aggregate_spans(events, "parent_span_id", "service_name", "failed")
    return apply_per_trace(
        spans, lambda backend, nodes: backend.fold_subtrees(nodes, **folds)
    ).selectExpr(
        "trace_id",
        "span_id",
        "subtree_size AS n_spans",
        "n_failed",
        "n_services",
        "height",
    )


def aggregate_call_paths(events: DataFrame) -> DataFrame:
    """Return the span count, trace count and total duration per service path from a root span, for flame graphs."""
    path_fold = ("concat", "concat(';', coalesce(service_name, '?'))")
    spans = aggregate_timed_spans(events, "parent_span_id", "service_name").drop(
        *TIME_COLUMNS
    )
    paths = apply_per_trace(
        spans, lambda backend, nodes: backend.fold_paths(nodes, steps=path_fold)
    )
    return paths.groupBy(*columns(call_path="substr(steps, 2)")).agg(
        *columns(
            n_spans="count(*)",
            n_traces="count(DISTINCT trace_id)",
            total_us=sum_durations("duration_us"),
        )
    )


def correct_clock_skew(events: DataFrame) -> DataFrame:
    """Shift each started span by the minimum offset needed so that it does not start before any of its ancestors."""
    spans = aggregate_spans(events, "parent_span_id", *TIME_COLUMNS)
    adjusted = apply_per_trace(
        spans,
        lambda backend, nodes: backend.fold_paths(
            nodes, adjusted_start=("max", "start_time")
        ),
    )
    shift_expr = "(adjusted_start - start_time)"
    return adjusted.filter("start_time IS NOT NULL").selectExpr(
        "trace_id",
        "span_id",
        "adjusted_start",
        *alias_exprs(adjusted_end=f"end_time + {shift_expr}", shift_us=shift_expr),
    )


def find_root_causes(events: DataFrame) -> DataFrame:
    """Return failed spans with no failed descendant, each with the highest span in its unbroken failure chain."""

    def compute(backend: ForestBackend, nodes: DataFrame) -> DataFrame:
        failures = backend.fold_subtrees(
            nodes, n_failed=("sum", "CAST(failed AS bigint)")
        ).filter("failed")
        # In the subgraph of failed spans, each failure chain ends at a root.
        chains = failures.selectExpr(
            *SPAN_KEY,
            "parent_span_id",
            "service_name",
            "n_failed",
            "depth = 1 AS is_top",
        )
        return backend.fold_paths(
            chains,
            surfaced_span_id=("top", "span_id"),
            surfaced_service=("top", "service_name"),
            reached_top=("top", "is_top"),
        )

    causes = apply_per_trace(
        aggregate_spans(events, "parent_span_id", "service_name", "failed"), compute
    ).filter("n_failed = 1")
    propagation_cols = ["surfaced_span_id", "surfaced_service", "reached_top"]
    return causes.selectExpr(
        "trace_id", "span_id", "service_name", "depth - 1 AS n_hops", *propagation_cols
    )


def compute_self_times(events: DataFrame) -> DataFrame:
    """Split each span's duration into self time and time covered by at least one child."""
    spans = with_parent(
        aggregate_timed_spans(events, "parent_span_id").filter(
            "duration_us IS NOT NULL"
        ),
        *TIME_COLUMNS,
    )
    children = spans.filter(
        "parent IS NOT NULL AND parent_span_id <> span_id"
    ).selectExpr(
        *PARENT_KEY,
        "span_id",
        *alias_exprs(
            since="greatest(start_time, parent.start_time)",
            until="least(end_time, parent.end_time)",
        ),
    )
    # Merge overlapping intervals: in start order, each child adds only the time after the latest preceding end.
    with_max_end = running(
        children,
        PARENT_KEY,
        ["since", "span_id"],
        reached=over_preceding("max", "until"),
    )
    coverage = with_max_end.groupBy(*columns(span_id="parent_span_id"), "trace_id").agg(
        *columns(
            n_children="count(*)",
            covered_us="sum(greatest(until - greatest(since, reached), 0))",
        )
    )
    with_coverage = (
        spans.select(*SPAN_KEY, "duration_us")
        .join(coverage, list(SPAN_KEY), "left")
        .fillna(0)
    )
    return with_coverage.selectExpr(
        "trace_id",
        "span_id",
        "duration_us",
        "n_children",
        "covered_us",
        "duration_us - covered_us AS self_us",
    )


def _find_critical_children(backend: ForestBackend, children: DataFrame) -> DataFrame:
    """Select each parent's last-ending child, then the last child to end before that one starts, and so on.

    One sweep over start and end times finds every child's predecessor. The predecessor links form a forest, and the
    critical children are the path from the last-ending child to its root in that forest.
    """
    ends = named_struct(time="end_time", is_start="false")
    starts = named_struct(time="start_time", is_start="true")
    boundaries = children.selectExpr("*", inline_structs(ends, starts))
    end_sort_key = when(
        "NOT is_start", named_struct(earliness="-end_time", span_id="span_id")
    )
    with_predecessors = backend.running(
        boundaries,
        PARENT_KEY,
        ["time", "is_start", "span_id"],
        prior=over_preceding("min", end_sort_key),
        last=over_group("min", end_sort_key),
    )
    predecessor_forest = with_predecessors.filter("is_start").selectExpr(
        *SPAN_KEY,
        "duration_us",
        *alias_exprs(
            caller_id="parent_span_id",
            parent_span_id="prior.span_id",
            ends_last="span_id = last.span_id",
        ),
    )
    critical_children = backend.fold_subtrees(
        predecessor_forest, on_path=("max", "CAST(ends_last AS bigint)")
    ).filter("on_path = 1")
    return critical_children.selectExpr(
        *SPAN_KEY, "caller_id AS parent_span_id", "duration_us"
    )


def find_critical_path(events: DataFrame) -> DataFrame:
    """Return the spans on each root span's critical path, with the time each contributes as `own_us`."""
    spans = with_parent(
        aggregate_timed_spans(events, "parent_span_id").filter("duration_us > 0"),
        *TIME_COLUMNS,
    )
    within_parent = "start_time >= parent.start_time AND end_time <= parent.end_time"
    eligible_spans = spans.filter(f"parent_span_id IS NULL OR ({within_parent})")

    def compute(backend: ForestBackend, nodes: DataFrame) -> DataFrame:
        children = _find_critical_children(
            backend, nodes.filter("parent_span_id IS NOT NULL")
        )
        candidates = children.unionByName(
            nodes.filter("parent_span_id IS NULL").select(*children.columns)
        )
        # Add each span's duration to its own total and subtract it from its parent's.
        self_delta = named_struct(
            id="span_id", parent="parent_span_id", time="duration_us", is_chosen="true"
        )
        parent_delta = named_struct(
            id="parent_span_id", parent="NULL", time="-duration_us", is_chosen="false"
        )
        deltas = candidates.selectExpr(
            "trace_id", inline_structs(self_delta, parent_delta)
        )
        contributions = deltas.groupBy(*columns(span_id="id"), "trace_id").agg(
            *columns(
                parent_span_id="max(parent)",
                own_us="sum(time)",
                is_chosen="max(is_chosen)",
            )
        )
        root_fold = ("top", when("parent_span_id IS NULL", "span_id"))
        return backend.fold_paths(
            contributions.filter("is_chosen AND span_id IS NOT NULL"),
            top_span_id=root_fold,
        )

    critical_spans = apply_per_trace(eligible_spans.drop("parent"), compute).filter(
        "top_span_id IS NOT NULL"
    )
    return critical_spans.select(
        "trace_id", "span_id", "top_span_id", "depth", "own_us"
    )
