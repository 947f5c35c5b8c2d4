"""Span latency per service: exact percentiles, outlier detection and release comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.facts import first
from tracelake.functions.metadata import with_metadata_keys
from tracelake.functions.sql import columns, alias_exprs
from tracelake.functions.text import null_if_blank
from tracelake.operators.ordered import histogram, percentiles
from tracelake.operators.spans import get_service_durations
from tracelake.session import checkpoint
from tracelake.skew import skew_safe_join

SERVICE_KEYS = ("service_name",)

# Aggregate expression for a span's service version. Requires the column added by `with_version`.
VERSION = first(null_if_blank("service_version")).sql


def with_version(events: DataFrame) -> DataFrame:
    """Add `service_version` from the events' metadata."""
    return with_metadata_keys(events, service_version="service.version")


def compute_service_percentiles(events: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum span duration for each service."""
    counts = histogram(get_service_durations(events), SERVICE_KEYS, "duration_us")
    return percentiles(
        counts, SERVICE_KEYS, p50_us=50, p90_us=90, p99_us=99, max_us=100
    ).withColumnRenamed("n", "n_spans")


def find_outliers(
    events: DataFrame, min_spans: int = 20, min_score: int = 10
) -> DataFrame:
    """Return spans more than `min_score` median absolute deviations (MAD) slower than their service's median."""
    durations = checkpoint(
        get_service_durations(events).select(
            "trace_id", "span_id", "service_name", "duration_us"
        )
    )
    counts = histogram(durations, SERVICE_KEYS, "duration_us")
    medians = (
        percentiles(counts, SERVICE_KEYS, median_us=50)
        .filter(f"n >= {min_spans}")
        .drop("n")
    )
    group_keys = [*SERVICE_KEYS, "median_us"]
    deviations = histogram(
        skew_safe_join(counts, medians, SERVICE_KEYS, "inner"),
        group_keys,
        "abs(value - median_us)",
        weight="n",
    )
    baselines = percentiles(deviations, group_keys, mad_us=50).filter("mad_us > 0")
    scored = skew_safe_join(durations, baselines, SERVICE_KEYS, "inner").selectExpr(
        *durations.columns,
        "median_us",
        "mad_us",
        "try_divide(duration_us - median_us, mad_us) AS score",
    )
    return scored.filter(f"score > {min_score}")


def compare_releases(events: DataFrame) -> DataFrame:
    """Compare each service version's failure rate and median duration with the previous version, by first arrival."""
    release_keys = [*SERVICE_KEYS, "service_version"]
    versioned_spans = get_service_durations(
        with_version(events), "failed", "arrived_us", service_version=VERSION
    )
    counts = checkpoint(
        versioned_spans.filter("service_version IS NOT NULL")
        .groupBy(*release_keys, *columns(value="duration_us"))
        .agg(
            *columns(
                n="count(*)", n_failed="count_if(failed)", arrived_us="min(arrived_us)"
            )
        )
    )
    failure_rates = counts.groupBy(*release_keys).agg(
        *columns(failure_rate="sum(n_failed) / sum(n)", arrived_us="min(arrived_us)")
    )
    release_window = (
        "OVER (PARTITION BY service_name ORDER BY arrived_us, service_version)"
    )
    comparison_exprs = alias_exprs(
        previous_version=f"lag(service_version) {release_window}",
        previous_failure_rate=f"lag(failure_rate) {release_window}",
        median_ratio=f"try_divide(median_us, lag(median_us) {release_window})",
    )
    medians = percentiles(counts, release_keys, median_us=50)
    return medians.join(failure_rates, release_keys).selectExpr(
        *release_keys, "n AS n_spans", "failure_rate", "median_us", *comparison_exprs
    )
