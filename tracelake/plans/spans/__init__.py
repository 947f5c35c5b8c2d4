"""Jobs that analyse individual spans and their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import call_trees, logs, protocol, retries, spans, traces
from tracelake.plans import job
from tracelake.sources.tables import read_events


@job
def span_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored events into one lifecycle record per span."""
    return spans.lifecycles(read_events(spark, data_dir))


@job
def span_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each span's events by level and its trace signals. An unmatched start or end counts as an error."""
    return spans.count_span_events(read_events(spark, data_dir))


@job
def anomalous_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spans that lack a timestamp, have a missing or duplicate start or end, or appear only as a parent."""
    return traces.find_anomalous_nodes(read_events(spark, data_dir))


@job
def nonmonotonic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order events, where the event ID decreases as the timestamp increases within a span."""
    return protocol.find_out_of_order_events(read_events(spark, data_dir))


@job
def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each span's duration into self time and time covered by child spans."""
    return call_trees.compute_self_times(read_events(spark, data_dir))


@job
def log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group log messages by pattern and code location to identify frequent and new patterns."""
    return logs.aggregate_log_patterns(read_events(spark, data_dir))


@job
def call_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls retried after a failure, with the outcome and time cost of the retries."""
    return retries.find_retry_chains(read_events(spark, data_dir))
