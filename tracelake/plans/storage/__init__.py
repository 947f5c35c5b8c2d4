"""Jobs for table partitioning, loading, compaction, retention and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.functions.sql import columns
from tracelake.operators import protocol, retention, routing
from tracelake.plans import job
from tracelake.plans.storage import loads
from tracelake.schema import SPAN_KEY, TRACE_KEY
from tracelake.session import checkpoint
from tracelake.sources.store import Outputs
from tracelake.sources.tables import (
    read_events,
    read_table,
    read_raw_table,
    stream_events,
)
from tracelake.streaming import relays


@job
def routed_event_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write events partitioned by day and route, overwriting only the input's days. Return route balance metrics."""
    routed_df = routing.with_route(
        routing.with_arrival_day(read_table(spark, data_dir, "span_events"))
    )
    table = Outputs(spark, out_dir).daily("events", ["arrival_day", "route"])
    return routing.compute_route_balance(table.write_days(routed_df).read())


@job
def archive_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive new events as JSON Lines, replay the archive into an event table, and return that table."""
    outputs = Outputs(spark, out_dir)
    relays.archive_events(stream_events(spark, data_dir), outputs).run()
    return relays.replay_archive(
        f"{outputs.path}/{relays.ARCHIVE_FOLDER}", outputs
    ).run()


@job
def span_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each new or changed day of events into the span table, and return the table."""
    outputs = Outputs(spark, out_dir)
    table = outputs.keyed("spans", SPAN_KEY)
    loads.load_changed_days(
        read_events(spark, data_dir),
        table,
        outputs.keyed("loaded_days", ["arrival_day"]),
    )
    return loads.current_spans(table)


@job
def summary_feed_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert complete-trace and snapshot summaries into one table, keeping the latest summary per trace."""
    table = Outputs(spark, out_dir).keyed("summaries", TRACE_KEY)
    loads.upsert_feed(loads.build_complete_feed(read_events(spark, data_dir)), table)
    loads.upsert_feed(
        loads.build_unfinished_feed(read_raw_table(spark, data_dir, "trace_snapshots")),
        table,
    )
    summaries_df = loads.read_current_summaries(table)
    return summaries_df.select(
        "trace_id", "origin", "start_time", "end_time", "updated_us", "n_origins"
    )


@job
def events_after_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write events timestamped after their span's end to `discarded` and the rest to `cleaned`. Return `discarded`."""
    flagged_df = checkpoint(protocol.mark_after_end(read_events(spark, data_dir)))
    tables = Outputs(spark, out_dir).write(
        discarded=flagged_df.filter("after_end").drop("after_end"),
        cleaned=flagged_df.filter("NOT after_end").drop("after_end", "end_time"),
    )
    event_columns = ["trace_id", "span_id", "event_id", "event_kind", "timestamp_us"]
    return (
        tables["discarded"]
        .read()
        .selectExpr(*event_columns, "end_time", "timestamp_us - end_time AS overrun_us")
    )


@job
def trace_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive traces idle for over an hour and keep the rest in the live table. Return each trace's storage tier."""
    events_df = read_table(spark, data_dir, "span_events")
    outputs = Outputs(spark, out_dir)
    expiry_cutoff_us = retention.compute_expiry_cutoff(events_df)
    live_df, archive_df = retention.split_expired(events_df, expiry_cutoff_us)
    tables = outputs.table("live").write(live_df), outputs.table(
        "archive", ["last_day"]
    ).write(archive_df)
    return retention.build_storage_report(
        *(table.read() for table in tables), expiry_cutoff_us
    )


@job
def tail_sampling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sample whole traces: all failed, slow or unfinished ones, and 1/16 of the rest. Return the sampled traces."""
    sample_table = (
        Outputs(spark, out_dir)
        .table("sample")
        .write(retention.tail_sample(read_events(spark, data_dir)))
    )
    return (
        sample_table.read()
        .groupBy("trace_id", "reason", "weight")
        .agg(*columns(n_records="count(*)"))
    )
