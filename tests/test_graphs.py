"""Edge-case tests for tree and graph operators."""

import random

import pytest

from tests.rough_data import make_event
from tracelake.operators import graphs, trees
from tracelake.operators.components import connected_components
from tracelake.operators.forest import in_task


def test_preorder_handles_chain_longer_than_arrow_batch(spark):
    length = 25_000
    chain_df = spark.range(length).selectExpr(
        "'t' AS trace_id", "string(id) AS span_id", "string(id - 1) AS parent_span_id"
    )
    preorder_df = in_task.preorder(chain_df, ["span_id"])
    is_correct = f"depth = int(span_id) + 1 AND line_no = depth AND child_rank = 1 AND subtree_size = {length + 1} - depth"
    assert preorder_df.filter(is_correct).count() == length


def test_find_subtrees_is_scoped_to_trace(spark, events):
    parents = {"top": None, "a": "top", "b": "a", "c": "b", "other": "top"}
    rows = [
        make_event(span, "START", trace_id=trace, parent_span_id=parent)
        for trace in "tu"
        for span, parent in parents.items()
    ]
    subtree_df = trees.find_subtrees(
        trees.nodes(events(*rows)), spark.sql("SELECT 't' AS trace_id, 'a' AS span_id")
    )
    depths = subtree_df.select("trace_id", "span_id", "depth").collect()
    assert sorted(depths) == [("t", "a", 2), ("t", "b", 3), ("t", "c", 4)]


def test_connected_components_of_long_shuffled_chains(splitting):
    rng = random.Random(1)
    edges = [("alone", "alone")]
    expected = {"alone": "alone"}
    for prefix in "ab":
        chain = [f"{prefix}{i:03}" for i in rng.sample(range(60), 60)]
        edges += zip(chain, chain[1:])
        expected |= dict.fromkeys(chain, min(chain))
    rng.shuffle(edges)
    labels_df = connected_components(splitting.createDataFrame(edges, ["a", "b"]))
    assert sorted(labels_df.collect()) == sorted(expected.items())


def test_join_based_page_rank_matches_single_task_result(spark, splitting):
    edges_sql = """SELECT * FROM VALUES ('a', 'b', 5L), ('a', 'c', 1L), ('b', 'c', 2L), ('b', 'd', 2000L), ('c', 'a', 1L),
        ('c', 'e', 500L) AS edges(source, target, weight)"""
    join_scores, single_task_scores = (
        dict(
            graphs.page_rank(session.sql(edges_sql), 1e-6)
            .select("node", "score")
            .collect()
        )
        for session in (splitting, spark)
    )
    assert join_scores == pytest.approx(single_task_scores) and sum(
        join_scores.values()
    ) == pytest.approx(1)
