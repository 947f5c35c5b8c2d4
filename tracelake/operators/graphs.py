"""Shortest-path distances and PageRank on a graph of (`source`, `target`, `weight`) edges, such as the service map.

A service map stays small regardless of how many spans it aggregates. If the edge count fits in one task, the graph is
processed in memory, which avoids a Spark job per iteration. Otherwise, iterative joins compute the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.sql import columns, inline_structs, named_struct
from tracelake.session import checkpoint, materialize
from tracelake.skew import skew_safe_join, get_max_group_rows

DAMPING = 0.85
TOLERANCE = 1e-12


def _fits_one_task(edges: DataFrame) -> bool:
    return edges.count() <= get_max_group_rows(edges)


def compute_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest-path length, `hops`, from each `source` to every other reachable node, `target`."""
    edges = checkpoint(edges.where("source <> target").select("source", "target"))
    return (
        _distances_by_search(edges)
        if _fits_one_task(edges)
        else _distances_by_joins(edges)
    )


def _distances_by_search(edges: DataFrame) -> DataFrame:
    """Broadcast the adjacency list and run a breadth-first search from each source, distributed across tasks."""
    adjacency = defaultdict(list)
    for source, target in edges.collect():
        adjacency[source].append(target)
    sc = edges.sparkSession.sparkContext
    broadcast_adjacency = sc.broadcast(dict(adjacency))

    def run_bfs(source: str) -> Iterator[tuple[str, str, int]]:
        visited, frontier, hops = {source}, {source}, 0
        while frontier:
            frontier = {
                target
                for node in frontier
                for target in broadcast_adjacency.value.get(node, ())
            } - visited
            visited, hops = visited | frontier, hops + 1
            yield from ((source, target, hops) for target in frontier)

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["source"]:
                yield pd.DataFrame(
                    run_bfs(source), columns=["source", "target", "hops"]
                )

    sources = (
        edges.select("source").repartition(sc.defaultParallelism, "source").distinct()
    )
    return sources.mapInPandas(
        search_partition, "source string, target string, hops bigint"
    )


def _distances_by_joins(edges: DataFrame) -> DataFrame:
    next_hops = edges.toDF("via", "target")
    distances = frontier = edges.selectExpr("source", "target", "1L AS hops")
    while not frontier.isEmpty():
        expanded = skew_safe_join(
            frontier.withColumnRenamed("target", "via"), next_hops, ["via"], "inner"
        )
        candidates = (
            expanded.where("source <> target")
            .selectExpr("source", "target", "hops + 1 AS hops")
            .distinct()
        )
        frontier = materialize(
            candidates.join(distances, ["source", "target"], "left_anti")
        )
        distances = distances.unionByName(frontier)
    return distances


def page_rank(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each `node` with `weight_in`, `weight_out` and its converged PageRank `score`.

    A random walk starts at every node and stops where PageRank would teleport. Since teleportation is uniform, scores
    are the normalized expected visit counts. Iteration stops once the residual mass per node is at most `tolerance`.
    """
    edges = checkpoint(edges)
    endpoints_expr = inline_structs(
        named_struct(node="target", w_in="weight", w_out="0L"),
        named_struct(node="source", w_in="0L", w_out="weight"),
    )
    nodes = (
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(*columns(weight_in="sum(w_in)", weight_out="sum(w_out)"))
    )
    if _fits_one_task(edges):
        compute_scores = partial(_page_rank_in_task, tolerance=tolerance)
        return nodes.join(
            edges.coalesce(1).mapInPandas(compute_scores, "node string, score double"),
            "node",
        )
    return nodes.join(_page_rank_by_joins(edges, nodes, tolerance), "node")


def _page_rank_in_task(
    batches: Iterator[pd.DataFrame], tolerance: float
) -> Iterator[pd.DataFrame]:
    if not (edge_batches := list(batches)):
        return
    edges = pd.concat(edge_batches)
    codes, node_ids = pd.factorize(pd.concat([edges["source"], edges["target"]]))
    source, target = np.split(codes, 2)
    weight = edges["weight"].to_numpy(float)
    transition_prob = DAMPING * weight / np.bincount(source, weight)[source]
    visits = residual = np.ones(len(node_ids))
    while residual.sum() > tolerance * len(node_ids):
        residual = np.bincount(
            target, residual[source] * transition_prob, len(node_ids)
        )
        visits = visits + residual
    yield pd.DataFrame({"node": node_ids, "score": visits / visits.sum()})


def _page_rank_by_joins(
    edges: DataFrame, nodes: DataFrame, tolerance: float
) -> DataFrame:
    weighted_edges = skew_safe_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    )
    transitions = materialize(
        weighted_edges.selectExpr(
            "node", "target", f"{DAMPING}D * weight / weight_out AS chance"
        )
    )
    state = materialize(nodes.selectExpr("node", "1D AS walking", "1D AS visits"))
    while True:
        total_residual, total_visits, n_nodes = state.agg(
            F.sum("walking"), F.sum("visits"), F.count("*")
        ).first()
        if total_residual <= tolerance * n_nodes:
            return state.select("node", (F.col("visits") / total_visits).alias("score"))
        outgoing = skew_safe_join(transitions, state, ["node"])
        contributions = outgoing.selectExpr(
            "target AS node", "walking * chance AS walking", "0D AS visits"
        )
        by_node = contributions.union(
            state.selectExpr("node", "0D AS walking", "visits")
        ).groupBy("node")
        state = materialize(
            by_node.agg(
                *columns(walking="sum(walking)", visits="sum(visits + walking)")
            )
        )
