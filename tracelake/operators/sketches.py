"""Approximate aggregations backed by sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.metadata import with_metadata_keys
from tracelake.functions.sql import columns, alias_exprs
from tracelake.functions.text import is_blank, null_if_blank
from tracelake.functions.times import RECEIVED_US, utc_day
from tracelake.operators.spans import get_service_durations

ALL_DAYS = "all"

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# At this capacity, the count error of the frequent-items sketch is below 0.025% of the total row count.
TRACKED_TRACES = 10_000
HEAVY_HITTER_SHARE = 0.0015


def estimate_latency_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 span durations of each service, per day and across all days."""
    day_labels = (
        f"explode(array(CAST({utc_day('arrived_us')} AS string), '{ALL_DAYS}'))"
    )
    durations = get_service_durations(events, "arrived_us").selectExpr(
        "service_name", "duration_us", *alias_exprs(day_label=day_labels)
    )
    quantiles = durations.groupBy("service_name", "day_label").agg(
        *columns(
            n_spans="count(*)",
            at=f"percentile_approx(duration_us, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})",
        )
    )
    return quantiles.selectExpr(
        "service_name",
        "day_label",
        "n_spans",
        *alias_exprs(p50_us="at[0]", p95_us="at[1]", p99_us="at[2]"),
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Return the row count and mergeable HyperLogLog sketches of traces and users per service and day."""
    service_events = with_metadata_keys(
        events.filter(f"NOT {is_blank('service_name')}"), user_id="user.id"
    )
    return service_events.groupBy(
        "service_name", *columns(day=utc_day(RECEIVED_US))
    ).agg(
        *columns(
            n_rows="count(*)",
            # Hash the id first: sketches ignore empty strings, but an empty trace id must still be counted.
            traces=f"hll_sketch_agg(xxhash64(trace_id), {HLL_PRECISION})",
            users=f"hll_sketch_agg({null_if_blank('user_id')}, {HLL_PRECISION})",
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct traces and users of each service, per day and across all days in `sketches`."""
    labelled_sketches = sketches.selectExpr(
        "*", f"explode(array(CAST(day AS string), '{ALL_DAYS}')) AS day_label"
    )
    return labelled_sketches.groupBy("service_name", "day_label").agg(
        *columns(
            n_rows="sum(n_rows)",
            approx_traces="hll_sketch_estimate(hll_union_agg(traces))",
            approx_users="hll_sketch_estimate(hll_union_agg(users))",
        )
    )


def find_heavy_hitter_traces(events: DataFrame) -> DataFrame:
    """Find traces with roughly `HEAVY_HITTER_SHARE` or more of all rows, using a single frequent-items sketch."""
    # Well above the number of traces that can reach that share.
    top_k = round(2 / HEAVY_HITTER_SHARE)
    top_traces = events.agg(
        *columns(
            top=f"approx_top_k(trace_id, {top_k}, {TRACKED_TRACES})",
            total_rows="count(*)",
        )
    )
    heavy_hitters = top_traces.selectExpr("inline(top)", "total_rows").filter(
        f"count >= {HEAVY_HITTER_SHARE} * total_rows"
    )
    return heavy_hitters.selectExpr(
        "item AS trace_id", "count AS approx_rows", "total_rows"
    )
