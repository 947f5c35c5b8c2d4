"""Small, seeded test tables made up mostly of edge cases. All values are synthetic, including the tokens, the e-mail
addresses and the deliberately corrupted JSON and payloads.

The data is skewed: one trace holds a third of the rows and one of its spans has many children and events. IDs,
timestamps and event IDs come from small pools, so ties, duplicates, cycles and gaps of exactly five minutes are common.
"""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracelake.schema import LOG_LEVELS, TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FIRST_DAY = datetime(2025, 3, 10, 23, 30, tzinfo=UTC)

SERVICES = [
    "catalog-api",
    "catalog-api",
    "catalog-api",
    "web",
    "store",
    "Store",
    " web ",
    "größe",
    "",
    " ",
    None,
]
LEVELS = [*LOG_LEVELS, "ERROR", "UNRECOGNIZED", None]
MESSAGES = [
    "Timeout after 12 ms",
    "  spaced \t out\r\n",
    'quote " and \\ slash',
    "ticket 0A1B2C3D-0000-4000-8000-00000000abcd of ٣ and 3",
    "深い 😀",
    "",
    None,
]
METADATA = [
    '{"trace.signal":"START_TRACE"}',
    '{"trace":{"signal":"END_TRACE"}}',
    '{"trace":null,"trace.signal":"START_TRACE"}',
    '{"trace.signal":"start_trace"}',
    '{"trace":{"sig\\u006eal":"END_TRACE"}}',
    '{"trace.signal":"START_TRACE"} and more',
    '{"user":{"id":7,"email":"A@Example.test"},"device":{"id":"d1","os":"iOS","model":["x"]}}',
    '{"user.id":"7","device.id":"d2","device.os":"Android"}',
    '{"user.id":"8","user.email":"a@example.test","app":{"version":"2.0","buildNo":"17"}}',
    '{"user":"guest","user.id":"9","app":{},"device":"tablet"}',
    '{"user":{"id":" ","email":{"a":1}},"app":{"version":true,"buildNo":-1,"identifier":"{shop}"}}',
    '{"user":{"id":"10"},"device":{"id":"d3","model":"m3","osVersion":17}}',
    '{"http":{"request":{"ip":"192.0.2.1","country":"DE","headers":{"x-Forwarded-For":" 10.0.0.1 ,10.0.0.2"}}}}',
    '{"http":{"request":{"ip":"192.0.2.2","headers":{"x-forwarded-for":" ,a","X-FORWARDED-FOR":"b"}}}}',
    '{"http":{"request":{"ip":"192.0.2.3","headers":{"x-forwarded-for":5,"X-Trace-Id":"","x-parent-span-id":" "}}}}',
    '{"http.request.ip":"192.0.2.4","http.request.headers":{"x-forwarded-for":"c","x-trace-id":"ÄB"}}',
    '{"http.request.headers":{"x-trace-id":"t","X-Parent-Span-Id":"LOST"},"http.response.headers":"none"}',
    '{"http.url":"https://shop.test/a/12/b3/?q=1/2","http.method":"get","http.status_code":"n/a"}',
    '{"http":{"url":"http://shop.test#x","method":"POST","status_code":503,"response":{"content_length":"12"}}}',
    '{"http.url":"7/8","http.status_code":"404","http.response.content_length":1234567890}',
    '{"http.request.body":"{\\"a\\":1} x","http.response.body":12}',
    '{"service.version":"1"}',
    '{"service":{"version":"2"},"service.version":"3"}',
    ' { "naïve" : {"深さ": {"n": 3, "e": {}}}, "naïve.深さ": {"n": 4}, "tags": [{"a": 1}], "": null } ',
    *["{}", "[1]", "null", "17", '"text"', "{broken", "{'a':1}", "", " \t", None],
]


def to_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def _random_uuid(rng: random.Random) -> str:
    return str(uuid.UUID(int=rng.getrandbits(128)))


def _generate_parent_ids(
    rng: random.Random, span_ids: list[str], is_chain: bool
) -> Iterator[str | None]:
    for i in range(len(span_ids)):
        if is_chain or i == 0:
            yield span_ids[i - 1] if i else None
        else:
            earlier_id = rng.choice(span_ids[:i])
            yield rng.choices(
                [span_ids[0], earlier_id, rng.choice(span_ids), "lost", None],
                [5, 5, 2, 1, 1],
            )[0]


def _generate_span_rows(
    rng: random.Random,
    ids: dict,
    parent_id: str | None,
    trace_start: datetime,
    depth: int,
    n_extra: int,
) -> Iterator[dict]:
    kinds = [kind for kind in ("START", "END") if rng.random() < 0.93]
    kinds += rng.choices(["LOG", "START", "END"], [8, 1, 1], k=n_extra)
    service = rng.choice(SERVICES)
    start_us = to_micros(trace_start) + 5_000 * (depth if depth else rng.randrange(12))
    duration_us = rng.choice([0, -5_000, 3_000_000, *range(5_000, 30_000, 5_000)])
    end_us = start_us + (
        10_000 * (60 - depth) if depth or parent_id is None else duration_us
    )
    for i, kind in enumerate(kinds):
        has_signal = parent_id is None and kind != "LOG" and rng.random() < 0.8
        timestamp_us = {"START": start_us, "END": end_us}.get(
            kind, start_us + 5_000 * rng.randrange(8)
        )
        delay = timedelta(
            seconds=rng.choice([0, 0, 100, 300, 300, 600, 900, 2_400, 90_000]),
            milliseconds=rng.choice([0, 0, 1]),
        )
        yield ids | {
            "received_at": trace_start + delay,
            "trace_name": rng.choice(
                ["search", "search", "クーポン", "", " ", None, None, None]
            ),
            "parent_span_id": rng.choices(
                [parent_id, "", None], [12 if depth else 6, 1, 1]
            )[0],
            "event_kind": kind,
            "event_id": rng.choices(
                [i + 1, rng.randrange(6), rng.choice([-1, 63, 2**62])], [10, 2, 1]
            )[0],
            "timestamp_us": rng.choices(
                [timestamp_us, 0, timestamp_us // 1000], [40, 1, 1]
            )[0],
            "service_name": rng.choice(
                [service, service, service, rng.choice(SERVICES)]
            ),
            "event_location": rng.choice(["a.src::1", "b.src::2", "", None]),
            "log_level": rng.choice(LEVELS) if kind == "LOG" else None,
            "message": rng.choice(MESSAGES) if kind == "LOG" else None,
            "metadata_json": (
                json.dumps({"trace.signal": f"{kind}_TRACE"})
                if has_signal
                else rng.choice(METADATA)
            ),
            "ref_number": (
                rng.choice([None, 0, 1, 2, 3, 4]) if kind == "START" else None
            ),
        }


def span_events(seed: int) -> list[dict]:
    rng = random.Random(seed)
    span_id_pool = [
        "",
        " ",
        'q"\\\n',
        "é😀",
        "￮",
        *(_random_uuid(rng) for _ in range(90)),
    ]
    spans_per_trace = {
        _random_uuid(rng): 90,
        _random_uuid(rng): 40,
        "": 6,
        "äb": 6,
        "a_b0": 1,
        **{_random_uuid(rng): rng.randint(1, 12) for _ in range(40)},
    }
    rows = []
    for trace_idx, (trace_id, n_spans) in enumerate(spans_per_trace.items()):
        span_ids = rng.sample(span_id_pool, n_spans)
        is_chain = trace_idx == 1
        trace_start = FIRST_DAY + timedelta(minutes=rng.choice([0, 5, 30, 60, 1_500]))
        for i, (span_id, parent_id) in enumerate(
            zip(span_ids, _generate_parent_ids(rng, span_ids, is_chain))
        ):
            n_extra = 200 if trace_idx == i == 0 else rng.randrange(4)
            rows += _generate_span_rows(
                rng,
                {"trace_id": trace_id, "span_id": span_id},
                parent_id,
                trace_start,
                i * is_chain,
                n_extra,
            )
    for span_id, parent_id in zip("abcdef", "bcaadf"):
        ids = {"trace_id": "loops", "span_id": span_id, "parent_span_id": parent_id}
        rows.append(
            rows[0] | ids | {"event_kind": "START", "log_level": None, "message": None}
        )
    rng.shuffle(rows)
    rows.sort(key=lambda row: row["received_at"])
    records = [{"record_id": 3 * i + 1} | row for i, row in enumerate(rows)]
    return records + rng.choices(records, k=60)


def _build_message(rng: random.Random, row: dict) -> dict:
    event = {
        "event_id": rng.choice([row["event_id"], row["event_id"], None]),
        "json_string": row["metadata_json"],
    }
    events = {
        "start_event": event,
        "end_event": event,
        "log_event": event | {k: row[k] for k in ("log_level", "message")},
    }
    event_fields = rng.choices(
        [[f"{row['event_kind'].lower()}_event"], [], ["end_event", "log_event"]],
        [20, 1, 1],
    )[0]
    context = {
        "trace_id": rng.choice([row["trace_id"], row["trace_id"].upper()]),
        "trace_name": row["trace_name"],
    }
    clock_skew_us = rng.choices(
        [0, 300_000_999, 300_001_000, -300_000_000, -300_000_001], [20, 1, 1, 1, 1]
    )[0]
    return {
        name: row[name]
        for name in ("span_id", "parent_span_id", "service_name", "event_location")
    } | {
        "trace_context": rng.choices([context, None], [30, 1])[0],
        "timestamp_us": rng.choices(
            [to_micros(FIRST_DAY) + clock_skew_us, None], [30, 1]
        )[0],
        **{name: events[name] for name in event_fields},
    }


def _as_json_form(rng: random.Random, value: object) -> object:
    if isinstance(value, list):
        return [_as_json_form(rng, item) for item in value]
    if rng.random() < 0.01:
        return rng.choice([-5, 2**63, True, "12x", [], {"extra": 1}, None])
    if isinstance(value, dict):
        aliases = {
            "timestamp_us": "timestamp",
            "log_level": "level",
            "json_string": "jsonString",
        }
        convert_case = rng.choice(
            [str, lambda name: name[0] + name.title().replace("_", "")[1:]]
        )
        unknown_fields = {"thread": [1]} if rng.random() < 0.03 else {}
        return {
            aliases.get(name) or convert_case(name): _as_json_form(rng, item)
            for name, item in value.items()
        } | unknown_fields
    if value in LOG_LEVELS:
        return rng.choice([value, LOG_LEVELS.index(value)])
    return rng.choice([value, str(value)]) if isinstance(value, int) else value


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + _encode_varint(number // 128)
    )


def encode(fields: dict) -> bytes:
    """Encode values keyed by field number in Protobuf wire format, skipping None values."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts.append(
                _encode_varint(field_number * 8) + _encode_varint(value % 2**64)
            )
        elif value is not None:
            data = (
                encode(value)
                if isinstance(value, dict)
                else value.encode() if isinstance(value, str) else value
            )
            parts.append(
                _encode_varint(field_number * 8 + 2) + _encode_varint(len(data)) + data
            )
    return b"".join(parts)


def encode_payload(row: dict) -> bytes:
    """Serialize an event as a Protobuf span message, including one field that is not in the schema."""
    level = (
        LOG_LEVELS.index(row["log_level"])
        if row["log_level"] in LOG_LEVELS
        else row["log_level"] and 9
    )
    event_fields = {
        "START": {3: {1: row["event_id"], 3: row["metadata_json"]}},
        "END": {4: {1: row["event_id"], 3: row["metadata_json"]}},
        "LOG": {
            5: {
                1: row["event_id"],
                2: level,
                3: row["message"],
                5: row["metadata_json"],
            }
        },
    }[row["event_kind"]]
    common_fields = {
        6: row["timestamp_us"],
        7: row["service_name"],
        8: row["event_location"],
        9: row["parent_span_id"],
    }
    id_fields = {1: {1: row["trace_id"], 2: row["trace_name"]}, 2: row["span_id"]}
    return encode(
        id_fields
        | event_fields
        | common_fields
        | {77: "unknown", 10000: row["ref_number"]}
    )


UNDECODABLE_PAYLOADS = [
    None,
    b"\x12\x05ab",
    b"\x00\x01",
    b"\x0f",
    encode({2: b"\xff\xfe"}),
    encode({5: {3: b"\xc3"}}),
    b"{}",
]
PAYLOADS_WITHOUT_EVENT = [b"", encode({2: "span", 100001: b"\xff"})]


def _generate_tree_node(
    rng: random.Random, span_id: str, span_ids: list[str], depth: int
) -> dict:
    def generate_event() -> dict:
        return {
            "eventId": rng.randrange(5),
            "metadata": rng.choice([None, 3, *map(json.loads, METADATA[6:14])]),
        }

    node = {
        "serviceName": rng.choice(SERVICES),
        "parentId": rng.choice(["ROOT", "", None, *span_ids[:2]]),
        "startTime": rng.choice([0, 5, 6]),
        "endTime": rng.choice([0, 7, 8]),
        "start_id": rng.randrange(3),
        "events": [generate_event() for _ in range(rng.randrange(3))],
        "children": [
            _generate_tree_node(rng, rng.choice(span_ids), span_ids, depth - 1)
            for _ in range(depth and rng.randrange(4))
        ],
    }
    return {"spanId": span_id} | {
        name: value for name, value in node.items() if rng.random() < 0.9
    }


def _generate_tree_json(rng: random.Random, span_ids: list[str]) -> str | None:
    text = json.dumps(
        {
            "traceName": rng.choice(["search", "écrire", " ", None]),
            "startTime": rng.choice([0, 1, 2]),
            "endTime": rng.choice([0, 8, 9]),
            "traceEventSummary": {
                name: rng.randrange(9)
                for name in rng.sample(["START", "STOP", "ANOMALY", *LOG_LEVELS], 5)
            },
            "rootNode": _generate_tree_node(rng, "ROOT", span_ids, 3),
        }
    )
    return rng.choices([text, text[:-9], "null", "[]", "", None], [20, 1, 1, 1, 1, 1])[
        0
    ]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    events = span_events(seed)

    def generate_messages(max_count: int) -> list[dict | None]:
        return [
            rng.choices([_build_message(rng, row), None], [40, 1])[0]
            for row in rng.choices(events[:300], k=rng.randint(1, max_count))
        ]

    def generate_http_upload(endpoint: str) -> dict:
        span_data = (
            generate_messages(3)
            if endpoint == "/bulkUpload"
            else generate_messages(1)[0]
        )
        body = _as_json_form(
            rng,
            {
                "auth_token": "made-up",
                "span_data": rng.choices([span_data, None, [], {}], [20, 1, 1, 1])[0],
            },
        )
        text = json.dumps(body, indent=rng.choice([None, 1]))
        return {
            "endpoint": endpoint,
            "body_text": rng.choices(
                [text, text[:-1], text + "}", "", None], [30, 1, 1, 1, 1]
            )[0],
        }

    def generate_stream_frame() -> dict:
        parameters = rng.choice(
            [
                '{"auth_token":"made-up"}',
                '{"auth_token":" "}',
                '{"auth_token":5}',
                "{",
                None,
            ]
        )
        request = {
            "request_type": rng.choices(["AUTH", None, "END_STREAM"], [4, 2, 1])[0],
            "json_string": parameters,
        }
        return {"connection_id": rng.randrange(12)} | rng.choice(
            [{"control_request": request}, {"span_data": generate_messages(1)[0]}]
        )

    def assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
        return [
            {id_column: 2 * i, "received_at": FIRST_DAY} | row
            for i, row in enumerate(rows)
        ]

    rpc_calls = [
        {
            "rpc_name": name,
            "span_data": rng.choices(
                [generate_messages(max_count), [], None], [20, 1, 1]
            )[0],
        }
        for name, max_count in rng.choices(
            [("UploadSpan", 2), ("UploadSpanBulk", 4)], k=300
        )
    ]
    records = [
        {name: row[name] for name in ("record_id", "received_at")}
        | {"partition_no": row["record_id"] % 4, "payload": encode_payload(row)}
        | {"record_key": f"{row['trace_id']}_{row['span_id']}_{row['event_id']}"}
        for row in events
    ]
    invalid_records = [
        records[0] | {"record_id": 3 * i, "record_key": "no key", "payload": payload}
        for i, payload in enumerate(UNDECODABLE_PAYLOADS + PAYLOADS_WITHOUT_EVENT)
    ]
    snapshots = assign_ids(
        "snapshot_id",
        [
            {name: row[name] for name in ("trace_id", "received_at")}
            | {"tree_json": _generate_tree_json(rng, [row["span_id"], "x", "y", "z"])}
            for row in rng.choices(events, k=80)
        ],
    )
    return {
        "span_events": events,
        "rpc_uploads": assign_ids("request_id", rpc_calls),
        "http_uploads": assign_ids(
            "request_id",
            [
                generate_http_upload(rng.choice(["/uploadSpan", "/bulkUpload"]))
                for _ in range(400)
            ],
        ),
        "stream_frames": assign_ids(
            "frame_id", [generate_stream_frame() for _ in range(200)]
        ),
        "topic_records": records + invalid_records + invalid_records[:2],
        "trace_snapshots": snapshots + snapshots[:5],
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def write_table_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append the rows to a table as one new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, since a running stream may list the directory at any time.
    temp_file = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(to_arrow_table(table_name, rows), temp_file)
    temp_file.rename(table_dir / temp_file.name[1:])


def cut(rows: list[dict], n_batches: int, seed: int = 1) -> list[list[dict]]:
    """Shuffle the rows and split them round-robin into batches."""
    shuffled = random.Random(seed).sample(rows, len(rows))
    return [shuffled[i::n_batches] for i in range(n_batches)]


def split_by_arrival(events: list[dict], n_batches: int) -> list[list[dict]]:
    """Split events into batches in arrival order, with each boundary between a record and its redelivery."""
    ordered = sorted(events, key=lambda row: (row["received_at"], row["record_id"]))
    duplicate_indices = [
        i for i in range(1, len(ordered)) if ordered[i] == ordered[i - 1]
    ]
    boundaries = [
        0,
        *(
            duplicate_indices[len(duplicate_indices) * i // n_batches]
            for i in range(1, n_batches)
        ),
        len(ordered),
    ]
    return [ordered[start:end] for start, end in pairwise(boundaries)]


def make_event(
    span_id: str,
    kind: str,
    event_id: int = 1,
    *,
    after_us: int = 0,
    **overrides: object,
) -> dict:
    """Build an event, by default in trace "t", received `after_us` microseconds after `FIRST_DAY`."""
    defaults = {
        "trace_id": "t",
        "timestamp_us": 1,
        "received_at": FIRST_DAY + timedelta(microseconds=after_us),
    }
    return (
        defaults
        | {"span_id": span_id, "event_kind": kind, "event_id": event_id}
        | overrides
    )


def written(*rows: dict) -> list[dict]:
    """Assign each event its position as the record ID, unless it already has one."""
    return [{"record_id": i} | row for i, row in enumerate(rows)]
