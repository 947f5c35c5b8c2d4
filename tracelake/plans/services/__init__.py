"""Service-level jobs covering dependencies, health, latency and instrumentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.functions.times import cast_total_to_bigint
from tracelake.operators import latency, protocol, services, sketches
from tracelake.plans import job
from tracelake.sources.store import Outputs
from tracelake.sources.tables import read_events


@job
def service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service map, with call count, latency and failure count per caller-callee pair."""
    return services.build_service_map(read_events(spark, data_dir))


@job
def service_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's direct and transitive dependents."""
    return services.compute_blast_radius(read_events(spark, data_dir))


@job
def service_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by their traffic-weighted centrality in the call graph."""
    return services.rank_services(read_events(spark, data_dir))


@job
def service_cofailures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of services that fail in the same traces more often than expected by chance."""
    return services.find_cofailures(read_events(spark, data_dir))


@job
def service_health_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write minute, hour and day rollups of each service's traffic, failures and durations for dashboards."""
    table = (
        Outputs(spark, out_dir)
        .table("service_health")
        .write(services.compute_health_metrics(read_events(spark, data_dir)))
    )
    return cast_total_to_bigint(table.read())


@job
def service_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute span concurrency per service for capacity planning."""
    return services.compute_concurrency(read_events(spark, data_dir))


@job
def http_endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, error statuses and response volume per HTTP endpoint."""
    return services.compute_endpoint_metrics(read_events(spark, data_dir))


@job
def service_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per service."""
    return latency.compute_service_percentiles(read_events(spark, data_dir))


@job
def latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans that are high-latency outliers for their service."""
    return latency.find_outliers(read_events(spark, data_dir))


@job
def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service version's latency and failure rate with the previous version."""
    return latency.compare_releases(read_events(spark, data_dir))


@job
def instrumentation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each service's instrumentation on missing starts and ends, unknown parents, clock errors and duplicates."""
    return protocol.check_instrumentation_quality(read_events(spark, data_dir))


@job
def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per service that would be late under a ten-minute retention based on client event time."""
    return protocol.compute_lateness(read_events(spark, data_dir))


@job
def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall latency percentiles per service, within a small rank error."""
    return sketches.estimate_latency_quantiles(read_events(spark, data_dir))


@job
def approx_distinct_traces(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compact sketch per service and day, and estimate distinct traces and users from the stored sketches."""
    table = Outputs(spark, out_dir).daily("sketches", ["day"])
    return sketches.estimate_distinct_counts(
        table.write_days(
            sketches.build_daily_sketches(read_events(spark, data_dir))
        ).read()
    )
