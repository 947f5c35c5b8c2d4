"""Build the span tree of each trace, with one row per node.

The nodes are the spans that reported a start or an end, plus a placeholder for every other parent they reference.
Placeholders and spans without a parent are children of ROOT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.events import IS_LOG, IS_START_OR_END, LEVEL
from tracelake.functions.facts import first
from tracelake.functions.sql import (
    columns,
    inline_structs,
    literal,
    alias_exprs,
    named_struct,
    when,
)
from tracelake.functions.text import is_blank, concat_sorted_distinct
from tracelake.functions.times import RECEIVED_US
from tracelake.operators.forest import ForestBackend, apply_per_trace
from tracelake.operators.ordered import over_preceding, over_group
from tracelake.operators.spans import TIME_COLUMNS, aggregate_spans, with_parent
from tracelake.schema import ROOT, SPAN_KEY, TRACE_KEY
from tracelake.session import materialize
from tracelake.skew import skew_safe_join

PARENT_ID = f"coalesce(parent_span_id, '{ROOT}')"


def _explode_span_references(spans: DataFrame, names_parent: str = "true") -> DataFrame:
    """Emit each span keyed by its own id (`own`) and by its parent's id, with its other columns in a `span` struct."""
    value_columns = ", ".join(name for name in spans.columns if name not in SPAN_KEY)
    self_ref = named_struct(span_id="span_id", own="true")
    parent_ref = named_struct(span_id=when(names_parent, "parent_span_id"), own="false")
    references = spans.selectExpr(
        "trace_id",
        inline_structs(self_ref, parent_ref),
        f"struct({value_columns}) AS span",
    )
    return references.filter("span_id IS NOT NULL")


def with_placeholders(spans: DataFrame) -> DataFrame:
    """Build tree nodes from spans with `reports` and `parent_span_id` columns, adding `is_placeholder` and `n_children`.

    Placeholders are null in all other non-key columns. Uses one aggregation, so a parent may have any number of children.
    """
    references = _explode_span_references(spans.filter("reports").drop("reports"))
    tree_nodes = references.groupBy(*SPAN_KEY).agg(
        *columns(
            span=f"any_value({when('own', 'span')}, true)",
            n_children="count_if(NOT own)",
        )
    )
    return tree_nodes.selectExpr(
        "trace_id", "span_id", "span.*", "span IS NULL AS is_placeholder", "n_children"
    )


def nodes(events: DataFrame, *names: str) -> DataFrame:
    """Build the tree nodes with the named span aggregates."""
    return with_placeholders(
        aggregate_spans(events, "reports", "parent_span_id", *names)
    )


def resolve_hierarchy(events: DataFrame) -> DataFrame:
    """Return each node's parent, child count, depth and top-level ancestor; the last two are null in or below a cycle."""

    def compute(forest: ForestBackend, df: DataFrame) -> DataFrame:
        return forest.fold_paths(df, keep_loops=True, top_span_id=("top", "span_id"))

    return apply_per_trace(nodes(events), compute).selectExpr(
        "trace_id",
        "span_id",
        *alias_exprs(parent_id=PARENT_ID),
        "is_placeholder",
        "n_children",
        "depth",
        "top_span_id",
    )


def find_subtrees(tree_nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes of the subtrees rooted at each (trace_id, span_id) in `roots`, with their depth in the trace."""
    root_keys = materialize(roots.selectExpr(*SPAN_KEY, "true AS _wanted").distinct())
    candidate_nodes = skew_safe_join(
        tree_nodes, root_keys.select(*TRACE_KEY).distinct(), TRACE_KEY, "left_semi"
    )
    flagged_nodes = candidate_nodes.join(root_keys, list(SPAN_KEY), "left")
    propagated = apply_per_trace(
        flagged_nodes,
        lambda forest, df: forest.fold_paths(df, _below=("max", "IF(_wanted, 1L, 0L)")),
    )
    return propagated.filter("_below = 1").select(*tree_nodes.columns, "depth")


def find_subtrees_by_log_level(events: DataFrame, level: str) -> DataFrame:
    """Return the nodes that logged at `level` and their descendants, with parent, depth, service and times."""
    span_columns = ["service_name", *TIME_COLUMNS]
    subtrees = find_subtrees(
        nodes(events, *span_columns),
        events.filter(f"{IS_LOG} AND {LEVEL} = {literal(level)}"),
    )
    return subtrees.selectExpr(
        "trace_id",
        "span_id",
        *alias_exprs(parent_id=PARENT_ID),
        "depth",
        "is_placeholder",
        *span_columns,
    )


def find_placeholders(events: DataFrame) -> DataFrame:
    """Find referenced parents with no start or end event, with their child count, child services and `has_logs`."""
    references = _explode_span_references(
        aggregate_spans(
            events, "reports", "parent_span_id", "service_name", "has_logs"
        ),
        names_parent="reports",
    )
    span_stats = references.groupBy(*SPAN_KEY).agg(
        *columns(
            reports="max(own AND span.reports)",
            n_children="count_if(NOT own)",
            child_services=concat_sorted_distinct(when("NOT own", "span.service_name")),
            has_logs="max(own AND span.has_logs)",
        )
    )
    return span_stats.filter("NOT reports AND n_children > 0").select(
        "trace_id", "span_id", "n_children", "child_services", "has_logs"
    )


def find_reparented_spans(events: DataFrame) -> DataFrame:
    """Find spans initially attached to ROOT or a placeholder because their parent id or parent span arrived late."""
    arrivals = aggregate_spans(
        events,
        "parent_span_id",
        joined=first(when(IS_START_OR_END, RECEIVED_US)).piece.sql,
        named_parent=first(
            when(f"NOT {is_blank('parent_span_id')}", RECEIVED_US)
        ).piece.sql,
    )
    attached_at = "greatest(joined, named_parent)"
    is_parent_late = f"coalesce(parent.joined.place > {attached_at}.place, false)"
    children = with_parent(arrivals.filter("joined IS NOT NULL"), "joined").filter(
        "parent_span_id IS NOT NULL"
    )
    reparenting_exprs = alias_exprs(
        moved_from_root="named_parent.place > joined.place",
        waited_for_parent=is_parent_late,
        wait_us=when(is_parent_late, f"parent.joined.value - {attached_at}.value"),
    )
    return children.selectExpr(
        "trace_id", "span_id", "parent_span_id", *reparenting_exprs
    ).filter("moved_from_root OR waited_for_parent")


def rank_nodes(events: DataFrame) -> DataFrame:
    """Rank each node among its siblings by start time, and within its trace by `start_id`."""
    sort_keys = alias_exprs(
        started="coalesce(start_time, 0)", stamp="coalesce(start_id, 0)"
    )

    def compute(forest: ForestBackend, df: DataFrame) -> DataFrame:
        ranked = forest.preorder(df, ["started", "span_id"])
        return forest.running(
            ranked, TRACE_KEY, ["stamp", "span_id"], earlier=over_preceding("sum", "1L")
        )

    tree_nodes = nodes(events, "start_time", "start_id").selectExpr(
        *SPAN_KEY, "parent_span_id", *sort_keys
    )
    return apply_per_trace(tree_nodes, compute).selectExpr(
        "trace_id",
        "span_id",
        *alias_exprs(parent_id=PARENT_ID),
        "child_rank",
        "earlier + 1 AS list_pos",
    )


def build_waterfall(events: DataFrame) -> DataFrame:
    """Return each node's preorder line number, depth and start offset for a waterfall view."""

    def compute(forest: ForestBackend, df: DataFrame) -> DataFrame:
        ordered_nodes = forest.preorder(df, ["start_time", "span_id"])
        return forest.running(
            ordered_nodes, TRACE_KEY, ["line_no"], began=over_group("min", "start_time")
        )

    tree_nodes = nodes(events, "start_time").select(
        *SPAN_KEY, "parent_span_id", "start_time"
    )
    return apply_per_trace(tree_nodes, compute).selectExpr(
        "trace_id", "span_id", "line_no", "depth", "start_time - began AS offset_us"
    )


def find_cycles(events: DataFrame) -> DataFrame:
    """Find spans whose ancestor chain reaches a cycle, with the cycle's id and length and their distance to it."""

    def compute(forest: ForestBackend, df: DataFrame) -> DataFrame:
        # Removing the cycle's edges makes each span in the cycle the root of its own subtree.
        acyclic = forest.loops(df).selectExpr(
            *SPAN_KEY,
            "loop_id AS own_loop",
            *alias_exprs(parent_span_id=when("loop_id IS NULL", "parent_span_id")),
        )
        labelled_nodes = forest.fold_paths(acyclic, loop_id=("top", "own_loop"))
        cycle_length = over_group("sum", "IF(depth = 1, 1L, 0L)")
        return forest.running(
            labelled_nodes,
            ["loop_id", "trace_id"],
            ["span_id"],
            loop_length=cycle_length,
        )

    edges = (
        aggregate_spans(events, "reports", "parent_span_id")
        .filter("reports AND parent_span_id IS NOT NULL")
        .drop("reports")
    )
    return apply_per_trace(edges, compute).selectExpr(
        "trace_id", "span_id", "loop_id", "loop_length", "depth - 1 AS hops_to_loop"
    )
