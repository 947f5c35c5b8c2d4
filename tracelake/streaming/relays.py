"""Stateless streaming jobs: JSON mirroring, event routing, archiving and archive replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.sql import with_column_evaluated_once, literal
from tracelake.functions.times import RECEIVED_US
from tracelake.operators import messages, routing
from tracelake.schema import TABLE_SCHEMAS
from tracelake.sources.store import Outputs, write_tables
from tracelake.sources.tables import create_stream_reader
from tracelake.streaming.job import (
    StreamJob,
    create_file_sink_job,
    create_foreach_batch_job,
)

ARCHIVE_FOLDER = "archive"
# Spark's JSON writer truncates timestamps to milliseconds, so the archive stores arrival time as epoch microseconds.
_ARCHIVED_EVENT_SCHEMA = TABLE_SCHEMAS["span_events"].replace(
    "received_at timestamp", "received_us bigint"
)
_REQUIRED_COLUMNS = (
    "record_id",
    "received_us",
    "trace_id",
    "span_id",
    "event_kind",
    "event_id",
    "timestamp_us",
)


def mirror_as_json(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Write each event as its debug JSON message."""
    return create_file_sink_job(
        messages.to_debug_json(events), outputs, "debug_json", "json"
    )


def route_events(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Append events to the start/stop, log and metadata tables."""
    tables = {name: outputs.table(name) for name in routing.BRANCHES}
    return create_foreach_batch_job(
        events,
        outputs,
        lambda batch_df, batch_id: write_tables(
            tables, routing.split_into_branches(batch_df), batch_id
        ),
        lambda: routing.union_branches(
            {name: table.read() for name, table in tables.items()}
        ),
    )


def archive_events(events: DataFrame, outputs: Outputs) -> StreamJob:
    """Append events as JSON lines to `ARCHIVE_FOLDER`, partitioned by arrival day."""
    archive_df = routing.with_arrival_day(events).withColumn(
        "received_at", F.expr(RECEIVED_US)
    )
    return create_file_sink_job(
        archive_df.withColumnRenamed("received_at", "received_us"),
        outputs,
        ARCHIVE_FOLDER,
        "json",
        ["arrival_day"],
    )


def replay_archive(archive_dir: str, outputs: Outputs) -> StreamJob:
    """Incrementally load archive files into the events table, quarantining lines that are not valid events."""
    lines = create_stream_reader(outputs.spark).text(archive_dir).select("value")
    schema = literal(f"{_ARCHIVED_EVENT_SCHEMA}, unparsed string")
    parsed = with_column_evaluated_once(
        lines,
        "event",
        f"from_json(value, {schema}, map('columnNameOfCorruptRecord', 'unparsed'))",
    )
    is_valid = " AND ".join(
        [
            "event.unparsed IS NULL",
            *(f"event.{name} IS NOT NULL" for name in _REQUIRED_COLUMNS),
        ]
    )
    validated = parsed.selectExpr(
        "event.*", f"IF({is_valid}, NULL, value) AS line"
    ).drop("unparsed")
    tables = {name: outputs.table(name) for name in ("events", "quarantine")}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache the parsed batch because both tables are written from it.
        batch_df.persist()
        try:
            valid_df = batch_df.filter("line IS NULL").drop("line")
            invalid_df = batch_df.select("line").dropna()
            write_tables(
                tables, {"events": valid_df, "quarantine": invalid_df}, batch_id
            )
        finally:
            batch_df.unpersist()

    return create_foreach_batch_job(
        validated, outputs, process_batch, tables["events"].read
    )
