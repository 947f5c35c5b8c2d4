"""Predict span durations from a table of hierarchical medians.

Median log durations are computed globally, per service, per service and fan-out, and per service, fan-out and version.
A prediction starts at the service median and moves towards each finer-grained median, weighted by its sample size.
Unseen feature values fall back to the coarser estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.sql import columns, alias_exprs
from tracelake.operators.latency import VERSION, with_version
from tracelake.operators.spans import TIME_COLUMNS, aggregate_timed_spans
from tracelake.operators.trees import with_placeholders
from tracelake.skew import skew_safe_join

FEATURES = ("service_name", "fan_out", "service_version")

# Prior strength: a median over this many spans has the same weight as the coarser estimate.
PRIOR_SPANS = 10
# Rounding limits log durations to a few thousand distinct values, which bounds the memory needed for an exact median.
LOG_DURATION = "round(ln(1 + duration_us), 2)"


def build_examples(events: DataFrame) -> DataFrame:
    """Build feature rows for spans with a service and a duration; `fan_out` is the log-scaled child count."""
    span_rows = aggregate_timed_spans(
        with_version(events),
        "parent_span_id",
        "service_name",
        "arrived_us",
        service_version=VERSION,
        reports="true",
    )
    valid_spans = with_placeholders(span_rows.drop(*TIME_COLUMNS)).filter(
        "service_name IS NOT NULL AND duration_us IS NOT NULL"
    )
    features = alias_exprs(
        fan_out="ceil(log2(1 + n_children))",
        service_version="coalesce(service_version, '')",
    )
    return valid_spans.selectExpr(
        "trace_id", "span_id", "arrived_us", "duration_us", "service_name", *features
    )


def train(spans: DataFrame) -> DataFrame:
    """Compute the span count and median log duration for each feature prefix; `level` is the prefix length."""
    counts = spans.groupBy(*FEATURES, *columns(value=LOG_DURATION)).count()
    level = f"{len(FEATURES)} - bit_count(grouping_id())"
    return counts.rollup(*FEATURES).agg(
        *columns(
            level=level, n_spans="sum(count)", median="percentile(value, 0.5, count)"
        )
    )


def score(model: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the predicted duration `expected_us`, at least one microsecond, to the output of `build_examples`."""
    # Durations are heavy-tailed, so also clip the adjustment to stop a few hung spans from skewing an estimate.
    max_adjustment = f"ln(1 + n_spans / {PRIOR_SPANS})"
    adjustment = f"n_spans / (n_spans + {PRIOR_SPANS}) * greatest(least(median - estimate, {max_adjustment}), -{max_adjustment})"
    global_stats = model.filter("level = 0").first()
    scored = spans.selectExpr(
        "*", f"{global_stats.median if global_stats else 0}D AS estimate"
    )
    for level in range(1, len(FEATURES) + 1):
        join_keys = FEATURES[:level]
        estimate_expr = "median" if level == 1 else f"estimate + {adjustment}"
        level_stats = model.filter(f"level = {level}").select(
            *join_keys, "n_spans", "median"
        )
        scored = skew_safe_join(scored, level_stats, join_keys).selectExpr(
            *spans.columns, f"coalesce({estimate_expr}, estimate) AS estimate"
        )
    return scored.selectExpr(
        *spans.columns, "greatest(expm1(estimate), 1D) AS expected_us"
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return one row with the span count and the mean absolute and mean signed error of predicted log durations."""
    log_error = "(ln(1 + expected_us) - ln(1 + duration_us))"
    return scored.agg(
        *columns(
            n_spans="count(*)",
            mean_absolute_log_error=f"avg(abs({log_error}))",
            log_bias=f"avg({log_error})",
        )
    )
