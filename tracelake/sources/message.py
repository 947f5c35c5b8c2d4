"""Span message schema, shared by the protobuf and JSON readers."""

from __future__ import annotations

from dataclasses import dataclass

TEXT = "text"
NUMBER = "number"
LEVEL = "level"
BYTES = "bytes"
MESSAGE = "message"


@dataclass(frozen=True)
class Field:
    """A protobuf field with its number and wire name. Fields that share a `choice` form a oneof: at most one is set."""

    number: int
    wire_name: str
    kind: str
    fields: tuple[Field, ...] = ()
    choice: str | None = None
    renamed: str | None = None

    @property
    def name(self) -> str:
        """The field's name in DataFrames."""
        return self.renamed or self.wire_name

    @property
    def spellings(self) -> tuple[str, ...]:
        """The accepted JSON keys: the wire name and its lowerCamelCase form."""
        head, *rest = self.wire_name.split("_")
        return (
            (self.wire_name, head + "".join(word.capitalize() for word in rest))
            if rest
            else (head,)
        )


# Field numbers and names of the tracing protocol.
_TRACE_CONTEXT_FIELDS = (Field(1, "trace_id", TEXT), Field(2, "trace_name", TEXT))
_START_OR_END_FIELDS = (
    Field(1, "event_id", NUMBER),
    Field(3, "jsonString", TEXT, choice="metadata", renamed="json_string"),
)
_LOG_FIELDS = (
    Field(1, "event_id", NUMBER),
    Field(2, "level", LEVEL, renamed="log_level"),
    Field(3, "message", TEXT),
    Field(5, "jsonString", TEXT, choice="metadata", renamed="json_string"),
)
SPAN_FIELDS = (
    Field(1, "trace_context", MESSAGE, _TRACE_CONTEXT_FIELDS),
    Field(2, "span_id", TEXT),
    Field(3, "start_event", MESSAGE, _START_OR_END_FIELDS, choice="event"),
    Field(4, "end_event", MESSAGE, _START_OR_END_FIELDS, choice="event"),
    Field(5, "log_event", MESSAGE, _LOG_FIELDS, choice="event"),
    Field(6, "timestamp", NUMBER, renamed="timestamp_us"),
    Field(7, "service_name", TEXT),
    Field(8, "event_location", TEXT),
    Field(9, "parent_span_id", TEXT),
    Field(10000, "internal_span_ref_number", NUMBER, renamed="ref_number"),
    Field(100001, "internal_meta", BYTES),
)
AUTH_TOKEN = Field(1, "auth_token", TEXT)
SPAN_DATA = Field(2, "span_data", MESSAGE, SPAN_FIELDS)

EVENT_KINDS = {"start_event": "START", "end_event": "END", "log_event": "LOG"}
