"""Trace-level analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import services, traces, users
from tracelake.plans import job
from tracelake.sources.store import Outputs
from tracelake.sources.tables import read_events


@job
def trace_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trace's events by level and its anomalous spans."""
    return traces.count_trace_events(read_events(spark, data_dir))


@job
def trace_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's name, start and end signal times, and duration."""
    return traces.compute_trace_durations(read_events(spark, data_dir))


@job
def trace_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traces with missing or unbalanced start and end signals, per day and action."""
    return traces.check_completeness(read_events(spark, data_dir))


@job
def slowest_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten slowest complete traces per action."""
    return traces.find_slowest_traces(read_events(spark, data_dir))


@job
def trace_search(
    spark: SparkSession,
    data_dir: str,
    service: str = "catalog-api",
    min_duration_us: int = 20_000,
    word: str = "timeout",
) -> DataFrame:
    """Find traces that have a slow span in `service` and contain `word` in any log message."""
    return traces.search(read_events(spark, data_dir), service, min_duration_us, word)


@job
def trace_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each action's traces by their set of service calls to identify common and rare call patterns."""
    return services.aggregate_trace_shapes(read_events(spark, data_dir))


@job
def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's traces, reporting the first action, last action and failures per session."""
    return users.sessionize_user_traces(read_events(spark, data_dir))


@job
def client_failure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of failed traces and affected users by app version, device OS and country."""
    return users.build_failure_cube(read_events(spark, data_dir))
