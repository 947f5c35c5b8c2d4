"""Jobs that analyse each trace's span tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.functions.times import cast_total_to_bigint
from tracelake.operators import call_trees, trees
from tracelake.plans import job
from tracelake.session import checkpoint
from tracelake.sources.store import Outputs
from tracelake.sources.tables import read_events, read_raw_table


@job
def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each span's parent, depth and root ancestor, in traces of any depth."""
    return trees.resolve_hierarchy(read_events(spark, data_dir))


@job
def placeholder_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans that are referenced as parents but have neither a start nor an end event."""
    return trees.find_placeholders(read_events(spark, data_dir))


@job
def reparented_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans that were reparented or attached to a placeholder because their parent information arrived late."""
    return trees.find_reparented_spans(read_events(spark, data_dir))


@job
def span_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank spans by list order within each trace, and by start time among siblings."""
    return trees.rank_nodes(read_events(spark, data_dir))


@job
def span_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spans that are unreachable from the root because parent links form a cycle."""
    return trees.find_cycles(read_events(spark, data_dir))


@job
def trace_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trace's waterfall view: parents before their children, with indentation and time offsets."""
    return trees.build_waterfall(read_events(spark, data_dir))


@job
def alerting_subtrees(
    spark: SparkSession, data_dir: str, level: str = "CRITICAL"
) -> DataFrame:
    """Find the subtrees that alerts link to: spans that logged at `level`, plus all their descendants."""
    return trees.find_subtrees_by_log_level(read_events(spark, data_dir), level)


@job
def subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spans, failures and services in each span's subtree."""
    return call_trees.compute_subtree_totals(read_events(spark, data_dir))


@job
def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans on each request's critical path and the time each contributes."""
    return call_trees.find_critical_path(read_events(spark, data_dir))


@job
def error_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans where failures originated, and how far each failure propagated up the tree."""
    return call_trees.find_root_causes(read_events(spark, data_dir))


@job
def call_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all traces by service call path, as input for a flame graph."""
    return cast_total_to_bigint(
        call_trees.aggregate_call_paths(read_events(spark, data_dir))
    )


@job
def clock_skew_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct span timestamps for clock skew so that no span starts before any of its ancestors."""
    return call_trees.correct_clock_skew(read_events(spark, data_dir))
