"""Join-based forest backend for traces of any size.

Each node's `_jump` points to its ancestor 1, 2, 4, ... levels up, and each iteration joins it to that ancestor's row.
Many nodes may share an ancestor, so joins use `skew_safe_join` and upward values are aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.sql import columns, alias_exprs, when
from tracelake.operators import ordered
from tracelake.schema import PARENT_KEY, SPAN_KEY
from tracelake.session import materialize
from tracelake.skew import skew_safe_join

running = ordered.running_in_slices

_JUMP_KEYS = ("_jump", "trace_id")
_TOP_DOWN_COMBINERS = ordered.COMBINERS | {"concat": "concat({}, {})", "top": "{}"}


def _with_expressions(rows: DataFrame, **expressions: str) -> DataFrame:
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def _jump_pointers(
    rows: DataFrame, ancestors: DataFrame, fold_ops: dict[str, str]
) -> DataFrame:
    """Merge in the partial aggregates of each row's `_jump` ancestor, and advance `_jump` to that ancestor's."""
    ancestor_exprs = alias_exprs(**{f"_above_{name}": name for name in fold_ops})
    ancestor_lookup = ancestors.selectExpr(
        "trace_id",
        "span_id AS _jump",
        "_jump AS _next",
        "true AS _found",
        *ancestor_exprs,
    )
    merge_exprs = {
        name: f"IF(_found, {_TOP_DOWN_COMBINERS[op].format(f'_above_{name}', name)}, {name})"
        for name, op in fold_ops.items()
    }
    return _with_expressions(
        skew_safe_join(rows, ancestor_lookup, _JUMP_KEYS), _jump="_next", **merge_exprs
    ).select(*rows.columns)


def _jump_to_roots(
    nodes: DataFrame, fold_ops: dict[str, str]
) -> tuple[DataFrame, DataFrame, int]:
    """Run pointer doubling until no more nodes reach a root. Return (rooted nodes, unrooted nodes, unrooted count)."""
    pending = materialize(_with_expressions(nodes, _jump="parent_span_id"))
    rooted_dfs, prev_n_pending = [], None
    while True:
        rooted_dfs.append(pending.filter("_jump IS NULL"))
        pending = pending.filter("_jump IS NOT NULL")
        n_pending = pending.count()
        if n_pending in (0, prev_n_pending):
            return (
                reduce(DataFrame.union, rooted_dfs).drop("_jump"),
                pending.drop("_jump"),
                n_pending,
            )
        # Once few rows are pending, the semi-join avoids shuffling all the unreferenced nodes.
        ancestor_keys = pending.selectExpr("_jump AS span_id", "trace_id").distinct()
        ancestors = reduce(DataFrame.union, rooted_dfs, pending).join(
            ancestor_keys, list(SPAN_KEY), "left_semi"
        )
        pending = materialize(_jump_pointers(pending, ancestors, fold_ops))
        prev_n_pending = n_pending


def fold_paths(
    nodes: DataFrame, keep_loops: bool = False, **folds: tuple[str, str]
) -> DataFrame:
    """Add `depth` and each fold along the path from the root."""
    folds = folds | {"depth": ("sum", "1L")}
    with_values = _with_expressions(
        nodes, **{name: expr for name, (_, expr) in folds.items()}
    )
    rooted, unrooted, _ = _jump_to_roots(
        with_values, {name: op for name, (op, _) in folds.items()}
    )
    return (
        rooted.unionByName(unrooted.drop(*folds), allowMissingColumns=True)
        if keep_loops
        else rooted
    )


def _aggregate_by_node(rows: DataFrame, fold_ops: dict[str, str]) -> DataFrame:
    """Aggregate rows by node. Sets are exploded so that they are also partially aggregated before the shuffle."""
    set_cols = [name for name, op in fold_ops.items() if op == "distinct"]
    if set_cols:
        rows = rows.selectExpr(
            "*",
            f"posexplode_outer(arrays_zip({', '.join(set_cols)})) AS (_pos, _members)",
        )
    first_row_filter = " FILTER (WHERE coalesce(_pos, 0) = 0)" if set_cols else ""
    agg_exprs = {
        name: (
            f"collect_set(_members.{name})"
            if name in set_cols
            else f"{fold_ops[name]}({name}){first_row_filter}"
        )
        for name in fold_ops
    }
    return rows.groupBy(*SPAN_KEY).agg(*columns(_jump="max(_jump)", **agg_exprs))


def fold_subtrees(nodes: DataFrame, **folds: tuple[str, str]) -> DataFrame:
    """Add `depth`, `height`, `subtree_size` and each fold over the subtree.

    After k iterations a node has aggregated descendants less than 2^k levels down, and sends the result 2^k levels up.
    Nodes with no ancestor that far up only receive from then on; they stop iterating and are merged once at the end.
    """
    folds = folds | {"subtree_size": ("sum", "1L"), "height": ("max", "depth")}
    fold_ops = {name: op for name, (op, _) in folds.items()}
    set_cols = [name for name, op in fold_ops.items() if op == "distinct"]
    initial_exprs = {
        name: f"array_compact(array({expr}))" if name in set_cols else expr
        for name, (_, expr) in folds.items()
    }
    rooted = fold_paths(nodes)
    state = rooted.selectExpr(
        *SPAN_KEY,
        *alias_exprs(_jump=when("depth > 1", "parent_span_id"), **initial_exprs),
    )
    inactive_dfs = []

    max_depth = rooted.agg(F.max("depth")).first()[0] or 1
    for _ in range((max_depth - 1).bit_length()):
        inactive_dfs.append(state.filter("_jump IS NULL"))
        active = state.filter("_jump IS NOT NULL")
        messages = _with_expressions(
            active, span_id="_jump", _jump="CAST(NULL AS string)"
        )
        state = materialize(
            _aggregate_by_node(
                _jump_pointers(active, active, {}).union(messages), fold_ops
            )
        )

    aggregated = rooted.join(
        _aggregate_by_node(reduce(DataFrame.union, inactive_dfs, state), fold_ops).drop(
            "_jump"
        ),
        list(SPAN_KEY),
    )
    return _with_expressions(
        aggregated,
        height="height - depth",
        **{name: f"CAST(size({name}) AS bigint)" for name in set_cols},
    )


def preorder(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `depth`, `subtree_size`, `child_rank` and `line_no`.

    A node's `line_no` is its parent's, plus one, plus the subtree sizes of its preceding siblings.
    """
    with_sizes = fold_subtrees(nodes).drop("depth", "height")
    with_offsets = running(
        with_sizes,
        PARENT_KEY,
        order,
        child_rank=ordered.over_preceding("sum", "1L"),
        _passed=ordered.over_preceding("sum", "subtree_size"),
    )
    return fold_paths(
        _with_expressions(with_offsets, child_rank="child_rank + 1"),
        line_no=("sum", "_passed + 1"),
    ).drop("_passed")


def loops(nodes: DataFrame) -> DataFrame:
    """Return the nodes that never reach a root, with `loop_id` set for those in a cycle."""
    _, unrooted, n_unrooted = _jump_to_roots(nodes, {})
    state = _with_expressions(unrooted, _jump="parent_span_id", loop_id="span_id")
    # A jump of at least `n_unrooted` steps ends in the cycle, and covers the whole cycle if it starts there.
    for _ in range(max(n_unrooted - 1, 0).bit_length()):
        state = materialize(_jump_pointers(state, state, {"loop_id": "min"}))
    cycle_nodes = state.selectExpr(
        "trace_id", "_jump AS span_id", "true AS _on_loop"
    ).distinct()
    flagged = state.join(cycle_nodes, list(SPAN_KEY), "left")
    return flagged.selectExpr(
        *nodes.columns, *alias_exprs(loop_id=when("_on_loop", "loop_id"))
    )
