"""Tree operations over parent pointers, for trees of any size and depth.

Nodes are rows with a unique (`trace_id`, `span_id`) and a `parent_span_id`. A node whose parent is null or missing is
a root. Two backends implement the same interface with identical results, both using pointer doubling:

- `in_task` shuffles by trace once and works on arrays of many complete traces. It handles traces within the size limit.
- `by_joins` runs one self-join per doubling of the depth and never collects a trace in one task. It handles the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from tracelake.operators.forest import by_joins, in_task
from tracelake.operators.ordered import WindowAggregate
from tracelake.schema import TRACE_KEY
from tracelake.skew import transform_by_group_size


class ForestBackend(Protocol):
    """Interface shared by both backends. A fold is passed as `name=(op, expr)` and adds the column `name`."""

    def fold_paths(
        self, nodes: DataFrame, keep_loops: bool = False, **folds: tuple[str, str]
    ) -> DataFrame:
        """Add `depth` (1 at a root), and aggregate each expression along the path from the root to the node.

        `op` is `sum`, `min`, `max`, `concat`, or `top` for the root's value. With `keep_loops`, nodes that never
        reach a root are kept, with nulls in the added columns.
        """

    def fold_subtrees(self, nodes: DataFrame, **folds: tuple[str, str]) -> DataFrame:
        """Add `depth`, `height` and `subtree_size`, and aggregate each expression over the node and its descendants.

        `op` is `sum` or `max` of a non-null bigint, or `distinct` to count the distinct non-null values.
        """

    def preorder(self, nodes: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add `depth`, `subtree_size`, `child_rank` among siblings by `order`, and the preorder position `line_no`."""

    def loops(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that never reach a root, which the other tree operations exclude.

        Nodes in a cycle have its minimum span id as `loop_id`; their descendants outside the cycle have null.
        """

    def running(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        **aggregates: WindowAggregate,
    ) -> DataFrame:
        """Add window aggregates like `ordered.running`, for groups contained in a single trace."""


def apply_per_trace(
    nodes: DataFrame, compute: Callable[[ForestBackend, DataFrame], DataFrame]
) -> DataFrame:
    """Run `compute(backend, nodes)`, selecting the backend by each trace's size."""
    return transform_by_group_size(
        nodes,
        TRACE_KEY,
        small=lambda df: compute(in_task, df),
        large=lambda df: compute(by_joins, df),
    )
