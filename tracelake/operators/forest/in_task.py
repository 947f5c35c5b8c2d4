"""Forest backend for traces that fit in one task: one shuffle, then vectorized operations on batches of traces."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tracelake.functions.sql import alias_exprs
from tracelake.operators import ordered

running = ordered.running_in_windows

_TOP_DOWN_COMBINERS = {
    "sum": pc.add,
    "min": pc.min_element_wise,
    "max": pc.max_element_wise,
    "concat": lambda ancestor, current: pc.binary_join_element_wise(
        ancestor, current, pa.scalar("", current.type)
    ),
    "top": lambda ancestor, current: ancestor,
}
_BOTTOM_UP_COMBINERS = {"sum": np.add, "max": np.maximum}


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes, with -1 for null."""
    return values.dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)


class _AncestorIndex:
    """Parent pointers for a batch of complete traces, stored as row indices.

    `hops` lists, for distances 1, 2, 4, ..., the rows that have an ancestor at that distance, and those ancestors.
    """

    def __init__(self, nodes: pa.RecordBatch):
        n = nodes.num_rows
        self.trace = _factorize(nodes["trace_id"])
        ids = _factorize(pa.concat_arrays([nodes["span_id"], nodes["parent_span_id"]]))
        span_keys, parent_keys = (
            pa.array(codes * n + self.trace) for codes in (ids[:n], ids[n:])
        )
        self.parent = (
            pc.index_in(parent_keys, span_keys)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

        self.hops: list[tuple[np.ndarray, np.ndarray]] = []
        self.jump = self.parent.copy()
        rows = np.flatnonzero(self.jump >= 0)
        # No path to a root is longer than the row count, so rows still unresolved by then lead into a cycle.
        while rows.size and 2 ** len(self.hops) < n + 1:
            ancestors = self.jump[rows]
            self.hops.append((rows, ancestors))
            self.jump[rows] = self.jump[ancestors]
            rows = rows[self.jump[rows] >= 0]
        self.rooted = self.jump < 0

    def down(self, op: str, values: pa.Array, row_mask: np.ndarray) -> pa.Array:
        """Aggregate `values` top-down along the ancestor path of each row selected by `row_mask`."""
        for rows, ancestors in self.hops:
            rows, ancestors = rows[row_mask[rows]], ancestors[row_mask[rows]]
            if not rows.size:
                break
            update_mask = np.zeros(len(values), bool)
            update_mask[rows] = True
            values = pc.replace_with_mask(
                values,
                update_mask,
                _TOP_DOWN_COMBINERS[op](values.take(ancestors), values.take(rows)),
            )
        return values

    def path_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum integer `values` along the path from the root to each node."""
        return self.down("sum", pa.array(values), self.rooted).to_numpy()

    def up(self, op: str, values: np.ndarray) -> np.ndarray:
        """Aggregate `values` bottom-up over each subtree."""
        values = values.copy()
        for rows, ancestors in self.hops:
            _BOTTOM_UP_COMBINERS[op].at(values, ancestors, values[rows])
        return values

    def distinct_below(self, values: pa.Array) -> np.ndarray:
        """Count the distinct non-null `values` in each subtree."""
        n, codes = len(values), _factorize(values)
        value_row_keys = (codes * n + np.arange(n))[(codes >= 0) & self.rooted]
        for rows, ancestors in self.hops:
            ancestor_by_row = np.full(n, -1)
            ancestor_by_row[rows] = ancestors
            target_rows = ancestor_by_row[value_row_keys % n]
            if (target_rows >= 0).any():
                value_row_keys = np.union1d(
                    value_row_keys,
                    (value_row_keys // n * n + target_rows)[target_rows >= 0],
                )
        return np.bincount(value_row_keys % n, minlength=n)


def _rebatch_by_trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by trace so that no trace is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_trace_offset = pc.index(batch["trace_id"], batch["trace_id"][-1]).as_py()
        if last_trace_offset:
            yield pa.concat_batches([*buffer, batch.slice(0, last_trace_offset)])
            buffer = []
        buffer.append(batch.slice(last_trace_offset))
    if buffer:
        yield pa.concat_batches(buffer)


def _map_trace_batches(
    nodes: DataFrame,
    compute: Callable[[pa.RecordBatch, _AncestorIndex], dict],
    counts: Sequence[str],
    order: Sequence[str] = (),
    keep_rooted: bool = True,
    keep_loops: bool = False,
) -> DataFrame:
    """Run `compute` on traces sorted by `order` and set the columns it returns. Columns in `counts` are bigints."""
    input_fields = [field for field in nodes.schema if field.name not in counts]
    schema = StructType(
        [*input_fields, *(StructField(name, LongType()) for name in counts)]
    ).toNullable()
    output_cols = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_trace(batches):
            index = _AncestorIndex(batch)
            arrays = dict(zip(batch.schema.names, batch.columns)) | compute(
                batch, index
            )
            keep_mask = np.where(index.rooted, keep_rooted, keep_loops)
            yield pa.record_batch({name: arrays[name] for name in output_cols}).filter(
                keep_mask
            )

    return (
        nodes.repartition("trace_id")
        .sortWithinPartitions("trace_id", *order)
        .mapInArrow(process_partition, schema)
    )


def _with_fold_values(nodes: DataFrame, folds: dict[str, tuple[str, str]]) -> DataFrame:
    return nodes.selectExpr(
        "*", *alias_exprs(**{name: expr for name, (_, expr) in folds.items()})
    )


def fold_paths(
    nodes: DataFrame, keep_loops: bool = False, **folds: tuple[str, str]
) -> DataFrame:
    """Add `depth` and each fold along the path from the root."""

    def compute(batch: pa.RecordBatch, index: _AncestorIndex) -> dict:
        aggregates = {
            name: index.down(op, batch[name], index.rooted)
            for name, (op, _) in folds.items()
        }
        aggregates["depth"] = pa.array(index.path_sum(np.ones(len(batch), np.int64)))
        return {
            name: pc.if_else(index.rooted, values, None)
            for name, values in aggregates.items()
        }

    return _map_trace_batches(
        _with_fold_values(nodes, folds), compute, ["depth"], keep_loops=keep_loops
    )


def fold_subtrees(nodes: DataFrame, **folds: tuple[str, str]) -> DataFrame:
    """Add `depth`, `height`, `subtree_size` and each fold over the subtree."""

    def compute(batch: pa.RecordBatch, index: _AncestorIndex) -> dict:
        ones = np.ones(len(batch), np.int64)
        depth = index.path_sum(ones)
        aggregates = {
            name: (
                index.distinct_below(batch[name])
                if op == "distinct"
                else index.up(op, batch[name].to_numpy())
            )
            for name, (op, _) in folds.items()
        }
        return aggregates | {
            "depth": depth,
            "height": index.up("max", depth) - depth,
            "subtree_size": index.up("sum", ones),
        }

    return _map_trace_batches(
        _with_fold_values(nodes, folds),
        compute,
        ["depth", "height", "subtree_size", *folds],
    )


def preorder(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `depth`, `subtree_size`, `child_rank` and `line_no`."""

    def compute(batch: pa.RecordBatch, index: _AncestorIndex) -> dict:
        sibling_group = np.where(index.parent >= 0, index.parent, -1 - index.trace)
        sort_indices = np.argsort(sibling_group, kind="stable")
        group_starts = np.searchsorted(
            sibling_group[sort_indices], sibling_group[sort_indices]
        )

        def sum_preceding_siblings(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(values[sort_indices]) - values[sort_indices]
            sums = np.empty_like(values)
            sums[sort_indices] = prefix_sums - prefix_sums[group_starts]
            return sums

        ones = np.ones(len(batch), np.int64)
        subtree_size = index.up("sum", ones)
        return {
            "depth": index.path_sum(ones),
            "subtree_size": subtree_size,
            "child_rank": sum_preceding_siblings(ones) + 1,
            "line_no": index.path_sum(sum_preceding_siblings(subtree_size) + 1),
        }

    return _map_trace_batches(
        nodes, compute, ["depth", "subtree_size", "child_rank", "line_no"], order
    )


def loops(nodes: DataFrame) -> DataFrame:
    """Return the nodes that never reach a root, with `loop_id` set for those in a cycle."""

    def compute(batch: pa.RecordBatch, index: _AncestorIndex) -> dict:
        in_cycle = np.zeros(len(batch), bool)
        in_cycle[index.jump[~index.rooted]] = True
        return {
            "loop_id": pc.if_else(
                in_cycle, index.down("min", batch["span_id"], in_cycle), None
            )
        }

    return _map_trace_batches(
        nodes.selectExpr("*", "span_id AS loop_id"),
        compute,
        [],
        keep_rooted=False,
        keep_loops=True,
    )
