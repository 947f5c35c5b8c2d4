"""Score how anomalous each trace is for its action, by call structure, call volume and latency.

For each action and call, the baseline stores the fraction of traces that make the call and the median and spread of its
count and duration. All three scores are in standard deviations, so they are comparable across actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.sql import columns, alias_exprs
from tracelake.functions.text import empty_if_null
from tracelake.operators.spans import TIME_COLUMNS, aggregate_timed_spans, with_parent
from tracelake.operators.traces import TRACE_NAME
from tracelake.session import checkpoint
from tracelake.skew import skew_safe_join

_CALL_KEYS = ("trace_name", "call")
# Both are logarithms rounded to two decimals, which bounds the memory needed for exact quartiles.
_MEASURES = {
    "volume": "round(ln(count(*)), 2)",
    "timing": "round(ln(1 + max(duration_us)), 2)",
}

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
# Floor on the spread, so that a call with zero variance does not turn every small change into an outlier.
MIN_SPREAD = 0.5

_RARITY = "ln((1 - share) / share)"


def _smoothed_share(count_expr: str) -> str:
    """Return SQL for the fraction of an action's traces that make a call, smoothed to be nonzero for unseen calls."""
    return f"({count_expr} + 0.5D) / (n_traces + 1)"


def aggregate_trace_calls(events: DataFrame) -> DataFrame:
    """Return the action and measures for each trace and `call` (caller>callee, with an empty caller for root spans)."""
    spans = with_parent(
        aggregate_timed_spans(events, "parent_span_id", "service_name", "naming").drop(
            *TIME_COLUMNS
        ),
        "service_name",
    )
    caller_expr = "IF(parent_span_id IS NULL, '', coalesce(parent.service_name, '?'))"
    call_expr = f"concat({caller_expr}, '>', coalesce(service_name, '?'))"
    calls = checkpoint(
        spans.groupBy("trace_id", *columns(call=call_expr)).agg(
            *columns(naming="min(naming)", **_MEASURES)
        )
    )
    trace_names = calls.groupBy("trace_id").agg(
        *columns(trace_name=empty_if_null(TRACE_NAME), first_call="min(call)")
    )
    named_calls = skew_safe_join(calls, trace_names, ["trace_id"])
    return named_calls.selectExpr(
        "trace_id", *_CALL_KEYS, *_MEASURES, "call = first_call AS is_first"
    )


def fit_baseline(calls: DataFrame) -> DataFrame:
    """Compute baseline statistics for each action and call.

    `rarity` is the log odds against a trace making the call. If calls were independent, a trace's sum of rarities would
    be its negative log-likelihood up to a constant, with mean `usual_rarity` and standard deviation `rarity_spread`.
    A missing common call therefore raises the score without needing a row for that trace.
    """
    quartiles = {
        name: f"percentile({name}, array(0.25, 0.5, 0.75))" for name in _MEASURES
    }
    call_stats = checkpoint(
        calls.groupBy(*_CALL_KEYS).agg(
            *columns(n="count(*)", n_first="count_if(is_first)", **quartiles)
        )
    )
    # Window partitions are bounded: an action has at most one row per pair of services.
    action_window = "OVER (PARTITION BY trace_name)"
    with_totals = call_stats.selectExpr(
        "*", f"sum(n_first) {action_window} AS n_traces"
    )
    with_shares = with_totals.selectExpr("*", *alias_exprs(share=_smoothed_share("n")))
    medians = {f"usual_{name}": f"{name}[1]" for name in _MEASURES}
    spreads = {
        f"{name}_spread": f"greatest(({name}[2] - {name}[0]) / {_NORMAL_IQR}, {MIN_SPREAD})"
        for name in _MEASURES
    }
    return with_shares.selectExpr("*", *alias_exprs(rarity=_RARITY)).selectExpr(
        *_CALL_KEYS,
        "n_traces",
        "share",
        "rarity",
        *alias_exprs(
            usual_rarity=f"sum(share * rarity) {action_window}",
            rarity_spread=f"greatest(sqrt(sum(share * (1 - share) * rarity * rarity) {action_window}), 1)",
            **medians,
            **spreads,
        ),
    )


def score(baseline: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each trace's three scores, their L2 norm as `anomaly_score`, and its rarest and slowest calls.

    A call missing from the baseline is treated as having a count of zero for its action. An unknown action scores 0.
    """
    action_cols = ["n_traces", "usual_rarity", "rarity_spread"]
    action_stats = baseline.groupBy("trace_name").agg(
        *columns(**{name: f"max({name})" for name in action_cols})
    )
    with_baseline = skew_safe_join(
        skew_safe_join(calls, baseline.drop(*action_cols), _CALL_KEYS),
        action_stats,
        ["trace_name"],
    )
    with_rarity = with_baseline.withColumn(
        "share", F.expr(f"coalesce(share, {_smoothed_share('0')})")
    ).withColumn("rarity", F.expr(_RARITY))
    z_scores = {name: f"({name} - usual_{name}) / {name}_spread" for name in _MEASURES}
    scores = {
        "structure_score": "greatest((sum(rarity) - max(usual_rarity)) / max(rarity_spread), 0)",
        **{
            f"{name}_score": f"greatest(max({z_score}), 0)"
            for name, z_score in z_scores.items()
        },
    }
    diagnostics = {
        "rarest_call": "min(struct(share, call)).call",
        "slowest_call": f"max(IF(timing IS NULL, NULL, struct({z_scores['timing']}, call))).call",
    }
    traces = with_rarity.groupBy("trace_id", "trace_name").agg(
        *columns(**scores, **diagnostics)
    )
    l2_norm = "sqrt(" + " + ".join(f"{name} * {name}" for name in scores) + ")"
    rounded_scores = alias_exprs(
        anomaly_score=f"round({l2_norm}, 6)",
        **{name: f"round({name}, 6)" for name in scores},
    )
    return traces.selectExpr("trace_id", "trace_name", *rounded_scores, *diagnostics)
