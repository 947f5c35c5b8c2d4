"""Service analytics: call graphs, health metrics and correlated failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.facts import first
from tracelake.functions.metadata import with_metadata_keys
from tracelake.functions.sql import columns, inline_structs, named_struct, when
from tracelake.functions.text import (
    null_if_blank,
    empty_if_null,
    concat_sorted_distinct,
    url_route,
    parse_unsigned_int,
)
from tracelake.functions.times import DAY, HOUR, MINUTE, floor_to, sum_durations
from tracelake.operators import graphs
from tracelake.operators.ordered import over_preceding, running
from tracelake.operators.spans import (
    TIME_COLUMNS,
    get_service_durations,
    aggregate_spans,
    aggregate_timed_spans,
    with_parent,
)
from tracelake.operators.traces import TRACE_NAME
from tracelake.schema import PARENT_KEY
from tracelake.session import checkpoint
from tracelake.skew import skew_safe_join

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def _aggregate_calls(spans: DataFrame, **measures: str) -> DataFrame:
    """Aggregate `measures` per parent span and called service (`callee`), adding the parent's service as `caller`.

    Calls are aggregated before the join, so a parent with many children does not become a hot key.
    """
    service_spans = checkpoint(spans.filter("service_name IS NOT NULL"))
    grouped_calls = service_spans.filter("parent_span_id <> span_id").groupBy(
        *PARENT_KEY, *columns(callee="service_name")
    )
    callers = service_spans.selectExpr(
        "trace_id", "span_id AS parent_span_id", "service_name AS caller"
    )
    return grouped_calls.agg(*columns(**measures)).join(callers, list(PARENT_KEY))


def build_service_map(events: DataFrame) -> DataFrame:
    """Aggregate call, failure and trace counts and duration statistics per caller and callee."""
    calls = _aggregate_calls(
        aggregate_timed_spans(events, "parent_span_id", "service_name", "failed").drop(
            *TIME_COLUMNS
        ),
        n_calls="count(*)",
        n_failed="count_if(failed)",
        n_timed="count(duration_us)",
        total_us="sum(CAST(duration_us AS double))",
        max_us="max(duration_us)",
    )
    return calls.groupBy("caller", "callee").agg(
        *columns(
            n_calls="sum(n_calls)",
            n_failed="sum(n_failed)",
            n_traces="count(DISTINCT trace_id)",
            mean_us="try_divide(sum(total_us), sum(n_timed))",
            max_us="max(max_us)",
        )
    )


def build_call_graph(events: DataFrame) -> DataFrame:
    """Return cross-service calls as edges from `source` to `target`, with the call count as `weight`."""
    calls = _aggregate_calls(
        aggregate_spans(events, "parent_span_id", "service_name"), n_calls="count(*)"
    ).filter("caller <> callee")
    return calls.groupBy(*columns(source="caller", target="callee")).agg(
        *columns(weight="sum(n_calls)")
    )


def compute_blast_radius(events: DataFrame) -> DataFrame:
    """Return each service's direct and transitive dependents, with the shortest path length in `hops`."""
    return graphs.compute_distances(build_call_graph(events)).selectExpr(
        "target AS service_name", "source AS dependent", "hops"
    )


def rank_services(events: DataFrame) -> DataFrame:
    """Compute each service's inbound and outbound call counts and its weighted PageRank in the call graph."""
    ranked = graphs.page_rank(build_call_graph(events))
    return ranked.selectExpr(
        "node AS service_name",
        "weight_in AS calls_in",
        "weight_out AS calls_out",
        "score",
    )


def aggregate_trace_shapes(events: DataFrame) -> DataFrame:
    """Count traces and failures per trace name and shape (set of service calls), with its share of the name's traces."""
    spans_with_parent = with_parent(
        aggregate_spans(events, "parent_span_id", "service_name", "failed", "naming"),
        "service_name",
    )
    call_edge = when(
        "parent_span_id <> span_id", "concat(parent.service_name, '>', service_name)"
    )
    traces = spans_with_parent.groupBy("trace_id").agg(
        *columns(
            trace_name=empty_if_null(TRACE_NAME),
            shape=concat_sorted_distinct(call_edge),
            failed="max(failed)",
        )
    )
    aggregates = columns(
        n_traces="count(*)",
        n_failed="count_if(failed)",
        example_trace_id="min(trace_id)",
    )
    shapes = checkpoint(traces.groupBy("trace_name", "shape").agg(*aggregates))
    totals_by_name = shapes.groupBy("trace_name").agg(*columns(n_named="sum(n_traces)"))
    return skew_safe_join(shapes, totals_by_name, ["trace_name"]).selectExpr(
        "trace_name",
        "shape",
        "n_traces",
        "n_failed",
        "n_traces / n_named AS name_share",
        "example_trace_id",
    )


def find_cofailures(events: DataFrame) -> DataFrame:
    """Find pairs of services that fail in the same traces, with the lift relative to independent failures.

    Traces are first counted by their set of failed services, so pairs are generated once per distinct set. Set size
    is bounded by the number of services.
    """
    failed_services = f"sort_array(collect_set({when('failed', 'service_name')}))"
    traces = (
        aggregate_spans(events, "service_name", "failed")
        .groupBy("trace_id")
        .agg(*columns(failing=failed_services))
    )
    failure_sets = checkpoint(traces.groupBy("failing").agg(*columns(n="count(*)")))
    exploded = failure_sets.selectExpr(
        "failing", "n", "posexplode(failing) AS (pos, service_a)"
    )
    service_counts = exploded.groupBy("service_a").agg(*columns(n_a="sum(n)"))
    pairs = exploded.selectExpr(
        "service_a", "explode(slice(failing, pos + 2, size(failing))) AS service_b", "n"
    )
    pair_counts = pairs.groupBy("service_a", "service_b").agg(*columns(n_both="sum(n)"))
    pair_stats = pair_counts.join(service_counts, "service_a").join(
        service_counts.toDF("service_b", "n_b"), "service_b"
    )
    lift = F.expr("n_both / n_a / n_b") * failure_sets.agg(F.sum("n")).scalar()
    return pair_stats.select(
        "service_a", "service_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def compute_health_metrics(events: DataFrame) -> DataFrame:
    """Aggregate traffic, failures and durations per service by minute, with hourly and daily rollups."""
    service_spans = aggregate_timed_spans(
        events, "service_name", "failed", "arrived_us"
    ).filter("service_name IS NOT NULL")
    count_exprs = {
        "n_spans": "count(*)",
        "n_failed": "count_if(failed)",
        "n_timed": "count(duration_us)",
    }
    minute_metrics = service_spans.groupBy(
        "service_name", *columns(minute_us=floor_to("arrived_us", MINUTE))
    ).agg(
        *columns(
            **count_exprs,
            total_us=sum_durations("duration_us"),
            max_us="max(duration_us)",
        )
    )
    periods = [
        named_struct(grain=f"'{name}'", period_start_us=floor_to("minute_us", grain_us))
        for name, grain_us in GRAINS.items()
    ]
    aggregates = columns(
        **{name: f"sum({name})" for name in (*count_exprs, "total_us")},
        max_us="max(max_us)",
    )
    exploded = minute_metrics.selectExpr("*", inline_structs(*periods))
    return exploded.groupBy("service_name", "grain", "period_start_us").agg(*aggregates)


def compute_concurrency(events: DataFrame) -> DataFrame:
    """Compute each service's peak span concurrency, when it was first reached, and the total busy time."""
    spans = get_service_durations(events).filter("duration_us > 0")
    boundaries_expr = inline_structs(
        named_struct(time="start_time", change="1L"),
        named_struct(time="end_time", change="-1L"),
    )
    grouped_boundaries = spans.selectExpr("service_name", boundaries_expr).groupBy(
        "service_name", "time"
    )
    deltas = grouped_boundaries.agg(
        *columns(change="sum(change)", n_started="count_if(change > 0)")
    )
    running_counts = running(
        deltas,
        ["service_name"],
        ["time"],
        were_running=over_preceding("sum", "change"),
        since=over_preceding("max", "time"),
    )
    return running_counts.groupBy("service_name").agg(
        *columns(
            n_spans="sum(n_started)",
            peak_spans="max(were_running + change)",
            peak_at_us="max_by(time, struct(were_running + change, ~time))",
            busy_us="sum(IF(were_running > 0, time - since, 0))",
        )
    )


def compute_endpoint_metrics(events: DataFrame) -> DataFrame:
    """Aggregate request counts, HTTP error counts and response bytes per service, method and URL route."""
    enriched_events = with_metadata_keys(
        events,
        url="http.url",
        method="http.method",
        status="http.status_code",
        size="http.response.content_length",
    )
    requests = aggregate_spans(
        enriched_events,
        "service_name",
        **{name: first(null_if_blank(name)).sql for name in ("url", "method")},
        **{name: first(parse_unsigned_int(name, 9)).sql for name in ("status", "size")},
    ).filter("url IS NOT NULL")
    endpoint_keys = columns(
        service_name=empty_if_null("service_name"),
        http_method=empty_if_null("upper(method)"),
        url_path=url_route("url"),
    )
    return requests.groupBy(*endpoint_keys).agg(
        *columns(
            n_requests="count(*)",
            n_client_errors="count_if(status BETWEEN 400 AND 499)",
            n_server_errors="count_if(status BETWEEN 500 AND 599)",
            n_no_status="count_if(status IS NULL)",
            response_bytes="coalesce(sum(size), 0)",
        )
    )
