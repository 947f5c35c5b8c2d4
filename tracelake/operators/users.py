"""User and client analytics: sessionization, failures by client and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.facts import AggregateSpec, first, values
from tracelake.functions.metadata import with_metadata_keys
from tracelake.functions.sql import columns, alias_exprs, named_struct
from tracelake.functions.text import null_if_blank, empty_if_null
from tracelake.functions.times import MINUTE
from tracelake.operators.components import connected_components
from tracelake.operators.sessions import sessionize, aggregate_slots
from tracelake.operators.spans import select_facts
from tracelake.skew import skew_safe_join

_CLIENT_DIMENSIONS = {
    "app_version": "app.version",
    "device_os": "device.os",
    "country": "http.request.country",
}


def _aggregate_traces(events: DataFrame, *names: str, **keys: str) -> DataFrame:
    """Return one row per trace with the named aggregates and the first non-blank value of each metadata key."""
    trace_specs = select_facts(*names) | {
        name: first(null_if_blank(name)) for name in keys
    }
    return (
        with_metadata_keys(events, **keys).groupBy("trace_id").agg(*values(trace_specs))
    )


def sessionize_user_traces(events: DataFrame, gap_us: int = 30 * MINUTE) -> DataFrame:
    """Group each user's traces into numbered sessions, with the first and last action and the failed trace count."""
    traces = _aggregate_traces(
        events, "trace_name", "arrived_us", "failed", user_id="user.id"
    ).filter("user_id IS NOT NULL")
    action = named_struct(time="arrived_us", trace_id="trace_id", name="trace_name")
    session_specs = {
        "opening": AggregateSpec("min", action),
        "closing": AggregateSpec("max", action),
        "n_traces": AggregateSpec("sum", "1L"),
        "n_failed": AggregateSpec("sum", "CAST(failed AS bigint)"),
    }
    sessions = sessionize(
        aggregate_slots(traces, ["user_id"], "arrived_us", gap_us, session_specs),
        ["user_id"],
        gap_us,
        session_specs,
    )
    # Window partitions stay small even for very active users, who have at most one session per gap interval.
    session_no = "CAST(row_number() OVER (PARTITION BY user_id ORDER BY first_seen_us) AS bigint)"
    boundary_exprs = alias_exprs(
        first_us="first_seen_us",
        last_us="last_seen_us",
        first_action="opening.name",
        last_action="closing.name",
    )
    return sessions.selectExpr(
        "user_id",
        *alias_exprs(session_no=session_no),
        *boundary_exprs,
        "n_traces",
        "n_failed",
    )


def build_failure_cube(events: DataFrame) -> DataFrame:
    """Count traces, failures and affected users by app version, device OS and country, labelling subtotals '*'."""
    traces = _aggregate_traces(
        events, "failed", user_id="user.id", **_CLIENT_DIMENSIONS
    ).selectExpr(
        "failed",
        *alias_exprs(
            user_hit="IF(failed, user_id, NULL)",
            **{name: empty_if_null(name) for name in _CLIENT_DIMENSIONS},
        ),
    )
    # Pre-aggregate, because the cube copies each input row into eight grouping sets.
    partial_counts = traces.groupBy(*_CLIENT_DIMENSIONS, "user_hit").agg(
        *columns(n="count(*)", n_failed="count_if(failed)")
    )
    totals = {
        "n_traces": "sum(n)",
        "n_failed": "sum(n_failed)",
        "n_users_hit": "count(DISTINCT user_hit)",
    }
    cube = partial_counts.cube(*_CLIENT_DIMENSIONS).agg(
        *columns(rolled_up="CAST(grouping_id() AS int)", **totals)
    )
    dimension_exprs = alias_exprs(
        **{name: f"coalesce({name}, '*')" for name in _CLIENT_DIMENSIONS}
    )
    return cube.selectExpr("rolled_up", *dimension_exprs, *totals)


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group user ids, email addresses and device ids into connected components, linking those on the same event."""
    enriched = with_metadata_keys(
        events, user_id="user.id", email="user.email", device_id="device.id"
    )
    exprs_by_kind = {"user": "user_id", "email": "lower(email)", "device": "device_id"}
    identifiers = ", ".join(
        f"concat('{kind}:', {null_if_blank(expr)})"
        for kind, expr in exprs_by_kind.items()
    )
    edges = enriched.selectExpr(
        f"explode(array({identifiers})) AS identifier",
        f"least({identifiers}) AS companion",
    )
    components = connected_components(edges.filter("identifier IS NOT NULL"))
    component_sizes = components.groupBy("label").agg(*columns(group_size="count(*)"))
    return skew_safe_join(components, component_sizes, ["label"]).selectExpr(
        "node AS identifier", "label AS group_id", "group_size"
    )
