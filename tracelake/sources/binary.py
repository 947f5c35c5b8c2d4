"""Decode and encode the event topic's protobuf payloads in Arrow batches, using the protobuf runtime."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tracelake.functions.events import (
    IS_LOG,
    RECORD_KEY,
    SEVERITY,
    level_name,
    route_for_key,
)
from tracelake.functions.sql import literals, alias_exprs, when
from tracelake.schema import LOG_LEVELS, TABLE_SCHEMAS
from tracelake.sources.message import (
    BYTES,
    EVENT_KINDS,
    LEVEL,
    MESSAGE,
    NUMBER,
    SPAN_FIELDS,
    TEXT,
    Field,
)

try:
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    from google.protobuf.message import DecodeError
except ImportError:
    descriptor_pb2 = None

_WIRE_TYPES = {
    TEXT: "TYPE_STRING",
    NUMBER: "TYPE_INT64",
    LEVEL: "TYPE_INT32",
    BYTES: "TYPE_BYTES",
    MESSAGE: "TYPE_MESSAGE",
}

_DECODED_SCHEMA = pa.schema(
    {
        "trace_id": pa.string(),
        "trace_name": pa.string(),
        "span_id": pa.string(),
        "parent_span_id": pa.string(),
        "service_name": pa.string(),
        "event_location": pa.string(),
        "timestamp_us": pa.int64(),
        "ref_number": pa.int64(),
        "event_kind": pa.string(),
        "event_id": pa.int64(),
        "metadata_json": pa.string(),
        "log_level": pa.int32(),
        "message": pa.string(),
    }
)
DECODED_COLUMNS = tuple(_DECODED_SCHEMA.names)
_PLAIN_FIELDS = tuple(
    field.name for field in SPAN_FIELDS if field.name in DECODED_COLUMNS
)
_EVENT_FIELD_BY_KIND = {kind: field for field, kind in EVENT_KINDS.items()}


def _require_protobuf() -> None:
    if descriptor_pb2 is None:
        raise ImportError(
            "the binary topic needs the `protobuf` package on all machines"
        )


def _build_descriptor(
    name: str, fields: Sequence[Field]
) -> descriptor_pb2.DescriptorProto:
    oneofs = sorted({field.choice for field in fields if field.choice})
    descriptor = descriptor_pb2.DescriptorProto(
        name=name, oneof_decl=[{"name": oneof} for oneof in oneofs]
    )
    for field in fields:
        field_proto = descriptor.field.add(
            name=field.name, number=field.number, type=_WIRE_TYPES[field.kind]
        )
        if field.choice:
            field_proto.oneof_index = oneofs.index(field.choice)
        if field.kind == MESSAGE:
            field_proto.type_name = field.name.title()
            descriptor.nested_type.append(
                _build_descriptor(field_proto.type_name, field.fields)
            )
    return descriptor


def _get_message_class() -> type:
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="span",
        syntax="proto3",
        message_type=[_build_descriptor("Span", SPAN_FIELDS)],
    )
    file_descriptor = descriptor_pool.DescriptorPool().AddSerializedFile(
        file_proto.SerializeToString()
    )
    return message_factory.GetMessageClass(
        file_descriptor.message_types_by_name["Span"]
    )


def _decode(message_class: type, payload: bytes | None) -> tuple | None:
    """Decode a payload into a tuple matching `_DECODED_SCHEMA`, or return None if it is not a span message."""
    if payload is None:
        return None
    try:
        span = message_class.FromString(payload)
    except DecodeError:
        return None
    kind = event_id = metadata = level = log_message = None
    if event_field := span.WhichOneof("event"):
        event = getattr(span, event_field)
        kind = EVENT_KINDS[event_field]
        event_id = event.event_id
        metadata = event.json_string if event.HasField("json_string") else None
        if kind == "LOG":
            level = event.log_level
            log_message = event.message
    trace = span.trace_context
    ids = (trace.trace_id, trace.trace_name, span.span_id, span.parent_span_id)
    origin = (
        span.service_name,
        span.event_location,
        span.timestamp_us,
        span.ref_number,
    )
    return (*ids, *origin, kind, event_id, metadata, level, log_message)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    message_class = _get_message_class()
    for batch in batches:
        payloads = batch["payload"]
        spans = pa.array(
            [_decode(message_class, payload) for payload in payloads.to_pylist()],
            pa.struct(_DECODED_SCHEMA),
        )
        span_columns = dict(zip(DECODED_COLUMNS, spans.flatten()))
        invalid_payloads = pc.if_else(
            span_columns["event_kind"].is_null(), payloads, None
        )
        input_columns = dict(
            zip(batch.schema.names, batch.columns), payload=invalid_payloads
        )
        yield pa.record_batch(
            {**input_columns, "decoded": spans.is_valid(), **span_columns}
        )


def decode_records(records_df: DataFrame) -> DataFrame:
    """Add a `decoded` flag and the message fields to topic records. Only records without an event keep their `payload`.

    Missing strings default to '' and missing numbers to 0, as in protobuf; missing metadata is null.
    """
    _require_protobuf()
    schema = StructType([*records_df.schema]).add("decoded", "boolean")
    decoded_df = records_df.mapInArrow(
        _decode_batches,
        StructType([*schema, *from_arrow_schema(_DECODED_SCHEMA)]).toNullable(),
    )
    level_expr = when(IS_LOG, f"coalesce({level_name('log_level')}, 'UNRECOGNIZED')")
    return decoded_df.withColumn("log_level", F.expr(level_expr))


def _encode(message_class: type, row: dict) -> bytes:
    """Serialize a `_DECODED_SCHEMA` row. The protobuf runtime omits nulls and defaults, but keeps empty metadata."""
    event = {"event_id": row["event_id"], "json_string": row["metadata_json"]}
    if row["event_kind"] == "LOG":
        event |= {"log_level": row["log_level"], "message": row["message"]}
    trace = {"trace_id": row["trace_id"], "trace_name": row["trace_name"]}
    fields = {name: row[name] for name in _PLAIN_FIELDS} | {
        _EVENT_FIELD_BY_KIND[row["event_kind"]]: event
    }
    return message_class(trace_context=trace, **fields).SerializeToString(
        deterministic=True
    )


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    message_class = _get_message_class()
    for batch in batches:
        payloads = [
            _encode(message_class, row)
            for row in batch.select(DECODED_COLUMNS).to_pylist()
        ]
        yield batch.drop_columns(DECODED_COLUMNS).append_column(
            "payload", pa.array(payloads, pa.binary())
        )


def encode_events(events_df: DataFrame) -> DataFrame:
    """Encode each START, END and LOG event as a topic record with a key, a partition number and a protobuf payload."""
    _require_protobuf()
    supported_df = events_df.where(f"event_kind IN ({literals(_EVENT_FIELD_BY_KIND)})")
    # Map all unknown log levels to the first unused enum value.
    numeric_level_df = supported_df.withColumn(
        "log_level", F.expr(f"IF({SEVERITY} < 0, {len(LOG_LEVELS)}, {SEVERITY})")
    )
    routing_exprs = alias_exprs(
        partition_no=route_for_key(RECORD_KEY), record_key=RECORD_KEY
    )
    records_df = numeric_level_df.selectExpr(
        "record_id", "received_at", *routing_exprs, *DECODED_COLUMNS
    )
    return records_df.mapInArrow(_encode_batches, TABLE_SCHEMAS["topic_records"])
