"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step is a `min` aggregation and a join, so a high-degree node's edges are never collected in one task, and the
number of steps is logarithmic in the component size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tracelake.functions.sql import columns
from tracelake.session import checkpoint, materialize
from tracelake.skew import skew_safe_join, get_max_group_rows


def collapse_links(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce a batch of edges to one per node, pointing to the minimum node of its component within the batch."""
    endpoints = pa.concat_arrays([edges["node"], edges["label"]])
    node_ids = pc.unique(endpoints).sort()
    left, right = np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2)
    label = np.arange(len(node_ids))
    while (label[left] != label[right]).any():
        np.minimum.at(
            label,
            np.maximum(label[left], label[right]),
            np.minimum(label[left], label[right]),
        )
        while (label[label] != label).any():
            label = label[label]
    return pa.record_batch({"node": node_ids, "label": node_ids.take(label)})


def _collapse_within_partitions(edges: DataFrame) -> DataFrame:
    """Collapse the edges within each partition, in chunks of bounded size."""
    max_rows = get_max_group_rows(edges)

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_rows:
                yield collapse_links(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield collapse_links(pa.concat_batches(buffer))

    node_type = edges.schema["node"].dataType.simpleString()
    # The output depends on which edges share a chunk, so sort to keep task retries deterministic.
    return edges.sortWithinPartitions("node", "label").mapInArrow(
        collapse_partition, f"node {node_type}, label {node_type}"
    )


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return labels.groupBy("node").agg(*columns(least="min(label)"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in two-column `edges` with its component's minimum node as `label`. Allows self-loops."""
    collapsed = materialize(_collapse_within_partitions(edges.toDF("node", "label")))
    if collapsed.count() <= get_max_group_rows(edges):
        # The count confirms that the remaining edges fit in one chunk of a single task.
        return materialize(_collapse_within_partitions(collapsed.coalesce(1)))
    # Rebalancing co-locates each node's labels for a second pass, while splitting skewed partitions.
    labels = checkpoint(
        _collapse_within_partitions(collapsed.hint("rebalance", "node")).distinct()
    )
    # Every label also labels itself, so the algorithm has converged once no node has two labels.
    while not labels.groupBy("node").count().filter("count > 1").isEmpty():
        propagated = skew_safe_join(
            labels, _min_label_per_node(labels).toDF("label", "least"), ["label"]
        )
        propagated = materialize(
            propagated.selectExpr("node", "least AS label").distinct()
        )
        joined = skew_safe_join(propagated, _min_label_per_node(propagated), ["node"])
        labels = materialize(
            joined.selectExpr(
                "explode(array(node, label)) AS node", "least AS label"
            ).distinct()
        )
    return labels
