"""Ingestion jobs for client uploads and raw topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.functions.sql import alias_exprs, when
from tracelake.functions.text import empty_if_null
from tracelake.operators import messages, routing, uploads, validation
from tracelake.plans import job
from tracelake.schema import TRACE_KEY
from tracelake.session import checkpoint
from tracelake.skew import transform_with_single_shuffle
from tracelake.sources.binary import DECODED_COLUMNS, decode_records, encode_events
from tracelake.sources.http_bodies import BULK_ENDPOINT, UNARY_ENDPOINT
from tracelake.sources.store import Outputs
from tracelake.sources.tables import read_events, read_table, read_raw_table


def _write_intake(
    ingest_result: uploads.IngestResult, outputs: Outputs
) -> uploads.IngestResult:
    outputs.write(events=ingest_result.events, quarantine=ingest_result.quarantine)
    return ingest_result


@job
def rpc_unary_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate unary RPCs, publish valid events and quarantine the rest. Return the response to each call."""
    requests_df = read_table(spark, data_dir, "rpc_uploads").filter(
        f"rpc_name = '{uploads.UNARY_RPC}'"
    )
    return _write_intake(
        uploads.ingest_unary_calls(requests_df), Outputs(spark, out_dir)
    ).replies


@job
def rpc_bulk_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate bulk RPCs, publishing or quarantining each call as a whole. Return the response to each call."""
    requests_df = read_table(spark, data_dir, "rpc_uploads").filter(
        f"rpc_name = '{uploads.BULK_RPC}'"
    )
    return _write_intake(
        uploads.ingest_bulk_calls(requests_df), Outputs(spark, out_dir)
    ).replies


@job
def http_unary_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Strictly parse single-event HTTP requests and publish their events. Return each request's status and event."""
    requests_df = read_raw_table(spark, data_dir, "http_uploads").filter(
        f"endpoint = '{UNARY_ENDPOINT}'"
    )
    return _write_intake(
        uploads.ingest_http_posts(requests_df), Outputs(spark, out_dir)
    ).replies


@job
def http_bulk_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse bulk HTTP requests, ignoring unknown names, and publish their events. Return one row per event."""
    requests_df = read_raw_table(spark, data_dir, "http_uploads").filter(
        f"endpoint = '{BULK_ENDPOINT}'"
    )
    return _write_intake(
        uploads.ingest_http_posts(requests_df), Outputs(spark, out_dir)
    ).events.selectExpr(
        "request_id",
        "pos",
        "trace_id",
        "span_id",
        "parent_span_id",
        "trace_name",
        "event_kind",
        "event_id",
        "timestamp_us",
        "service_name",
        *alias_exprs(metadata_json=empty_if_null("metadata_json")),
        "log_level",
        "message",
    )


@job
def stream_upload_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish messages streamed between a connection's AUTH and END_STREAM frames. Return each message's status."""
    frames_df = read_table(spark, data_dir, "stream_frames")
    return _write_intake(
        uploads.ingest_streamed_frames(frames_df), Outputs(spark, out_dir)
    ).replies


@job
def uploads_to_trace_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest RPC and HTTP uploads into a single deduplicated event table. Return per-trace totals."""
    outputs = Outputs(spark, out_dir)
    events_df, quarantine_df = uploads.merge_ingest_results(
        uploads.ingest_bulk_calls(read_table(spark, data_dir, "rpc_uploads")),
        uploads.ingest_http_posts(read_raw_table(spark, data_dir, "http_uploads")),
    )
    tables = outputs.write(events=events_df, quarantine=quarantine_df)
    return (
        outputs.table("totals")
        .write(uploads.compute_trace_totals(tables["events"].read()))
        .read()
    )


@job
def upload_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all RPC messages into keyed event rows with lowercase IDs, without validating them."""
    return messages.normalise(read_table(spark, data_dir, "rpc_uploads"))


@job
def span_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split stored events into valid and rejected tables using the upload validation rules.

    This is needed because HTTP uploads are not validated on ingestion.
    """
    validated_df = validation.validate_events(read_events(spark, data_dir))
    tables = Outputs(spark, out_dir).write(
        valid=validated_df.filter("is_valid").distinct(),
        rejected=validated_df.filter("NOT is_valid").distinct(),
    )
    return (
        tables["valid"]
        .read()
        .union(tables["rejected"].read())
        .select("record_id", "is_valid", "error_message")
    )


@job
def topic_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the binary topic into an event table and quarantine undecodable records. Return all distinct records."""
    records_df = read_raw_table(spark, data_dir, "topic_records")
    decoded_df = checkpoint(decode_records(records_df.distinct()))
    Outputs(spark, out_dir).write(
        events=decoded_df.filter("decoded").drop("payload", "decoded"),
        quarantine=decoded_df.filter("NOT decoded").select(*records_df.columns),
    )
    column_exprs = {name: name for name in DECODED_COLUMNS}
    column_exprs["metadata_json"] = when(
        "event_kind IS NOT NULL", empty_if_null("metadata_json")
    )
    return decoded_df.selectExpr("record_id", "decoded", *alias_exprs(**column_exprs))


@job
def topic_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write stored events as partitioned binary topic records to backfill consumers. Return them with hex payloads."""
    # Co-locating a trace's rows greatly improves compression of both shuffle data and output files.
    records_df = encode_events(
        transform_with_single_shuffle(
            read_events(spark, data_dir), TRACE_KEY, lambda df: df.distinct()
        )
    )
    stored_df = (
        Outputs(spark, out_dir)
        .table("topic_records", ["partition_no"])
        .write(records_df)
        .read()
    )
    return stored_df.selectExpr(
        "record_id", "record_key", "partition_no", "lower(hex(payload)) AS payload_hex"
    )


@job
def record_key_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trace's size on the raw topic from record keys, without decoding payloads."""
    return routing.aggregate_raw_trace_sizes(
        read_table(spark, data_dir, "topic_records")
    )
