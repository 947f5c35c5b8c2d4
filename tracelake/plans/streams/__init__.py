"""Streaming jobs that incrementally update their output tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from tracelake.plans import job
from tracelake.schema import TRACE_COUNTERS
from tracelake.sources.store import Outputs
from tracelake.sources.tables import (
    stream_events,
    stream_events_for_parsing,
    stream_table,
)
from tracelake.streaming import (
    activity,
    aggregates,
    relays,
    resends,
    tallies,
    views,
)
from tracelake.streaming.job import Live
from tracelake.streaming.topology import Topology

_SIGNAL_COLUMNS = ("start_trace_count", "end_trace_count", "trace_incomplete")


@job
def topology_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
    state_dir: str | None = None,
    keep_documents: bool = False,
    stages: str = "",
) -> DataFrame:
    """Run the pipeline from the binary topic to all derived tables, or only the given stages. Return table sizes."""
    records_df = stream_table(spark, data_dir, "topic_records")
    pipeline = Topology(Outputs(spark, out_dir)).stages(
        records_df, state_dir=state_dir, keep_documents=keep_documents
    )
    return pipeline.run(live, stages.replace(",", " ").split())


@job
def topology_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
    state_dir: str | None = None,
    stages: str = "",
) -> DataFrame:
    """Run the pipeline with snapshots and documents, or only the given stages. Return the feeds' latest messages."""
    topology = Topology(Outputs(spark, out_dir))
    input_streams = (
        stream_table(spark, data_dir, name)
        for name in ("topic_records", "trace_snapshots")
    )
    pipeline = replace(
        topology.stages(*input_streams, state_dir=state_dir),
        read=topology.last_messages,
    )
    return pipeline.run(live, stages.replace(",", " ").split())


@job
def debug_json_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Mirror the event stream as human-readable JSON messages in the wire schema."""
    return relays.mirror_as_json(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def event_segregation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Fan out the event stream to start/stop, log and metadata tables. Return the rows of all three."""
    return relays.route_events(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def span_lifecycle_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Build a lifecycle record per span and five-minute session window."""
    return views.maintain_span_sessions(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def span_log_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Maintain each span's ordered list of start, log and end events. A resent event overwrites the stored one."""
    return aggregates.maintain_span_event_lists(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def incomplete_summary_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Merge successive tree snapshots of unfinished traces into one summary per trace. Return the main columns."""
    snapshots_df = stream_table(spark, data_dir, "trace_snapshots")
    summaries_df = aggregates.maintain_unfinished_summaries(
        snapshots_df, Outputs(spark, out_dir)
    ).run(live)
    summary_columns = [
        "n_snapshots",
        "start_time",
        "end_time",
        "trace_name",
        "service_names",
    ]
    return summaries_df.select("trace_id", *summary_columns, *TRACE_COUNTERS)


@job
def trace_footprint_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Summarise each trace's tree structure over five-minute windows that slide every minute."""
    return views.maintain_trace_footprints(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def log_hopping_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Maintain each span's logs in five-minute windows that slide every minute. Return per-window totals."""
    return aggregates.windowed_logs(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def start_stop_log_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Join each start or end event to logs from the same span that arrived within five minutes of it."""
    joined_df = views.maintain_logs_near_bounds(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)
    return joined_df.drop("received_us")


@job
def lifecycle_log_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Build lifecycle and log sessions per span, then join those last updated within five minutes of each other."""
    return views.maintain_session_pairs(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def trace_update_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Emit each trace's running totals for every ten-second commit interval in which it received events."""
    return tallies.maintain_trace_versions(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def alert_notifications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Emit exactly one notification for every log event above INFO."""
    return aggregates.maintain_alert_outbox(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def stuck_spans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Flag spans whose end event has not arrived within five minutes of their start."""
    return aggregates.detect_stuck_spans(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def idle_trace_timeout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Report traces that are idle for five minutes while still missing a start or end signal."""
    return tallies.detect_idle_traces(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def error_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Alert when a service's five-minute error count spikes relative to the preceding hour."""
    return views.detect_error_bursts(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)


@job
def approx_heavy_traces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Detect heavy-hitter traces in the stream without maintaining a counter for every trace."""
    return aggregates.detect_heavy_traces(
        stream_events(spark, data_dir), Outputs(spark, out_dir)
    ).run(live)
