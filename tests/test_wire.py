"""Tests for binary and JSON round trips of span messages, and for Kafka record conversion."""

import json
from collections import Counter
from pathlib import Path

from tests.rough_data import (
    FIRST_DAY,
    UNDECODABLE_PAYLOADS,
    PAYLOADS_WITHOUT_EVENT,
    encode,
)
from tracelake.plans import ingest, streams
from tracelake.schema import LOG_LEVELS, TABLE_SCHEMAS
from tracelake.sources import kafka
from tracelake.sources.store import Outputs

TEXT_FIELDS = (
    "trace_id",
    "trace_name",
    "span_id",
    "parent_span_id",
    "service_name",
    "event_location",
    "metadata_json",
)


def to_decoded_row(row):
    is_log = row["event_kind"] == "LOG"
    return {
        **{
            name: row[name]
            for name in ("record_id", "event_kind", "event_id", "timestamp_us")
        },
        **{name: row[name] or "" for name in TEXT_FIELDS},
        "decoded": True,
        "ref_number": row["ref_number"] or 0,
        "log_level": (row["log_level"] or "DEBUG") if is_log else None,
        "message": (row["message"] or "") if is_log else None,
    }


def test_decode_restores_events_and_quarantines_undecodable_payloads(
    spark, rough_dir, rough_tables, tmp_path
):
    rows = ingest.topic_decode(spark, rough_dir, str(tmp_path)).toArrow().to_pylist()
    expected = {
        row["record_id"]: to_decoded_row(row) for row in rough_tables["span_events"]
    }
    assert len(rows) == len(expected) + len(UNDECODABLE_PAYLOADS) + len(
        PAYLOADS_WITHOUT_EVENT
    )
    assert {row["record_id"]: row for row in rows if row["event_kind"]} == expected

    rows_without_event = [
        row for row in rows if row["decoded"] and not row["event_kind"]
    ]
    assert sorted(row["span_id"] for row in rows_without_event) == ["", "span"]
    assert all(
        row["event_id"] is None and row["metadata_json"] is None
        for row in rows_without_event
    )
    assert all(
        set(list(row.values())[2:]) == {None} for row in rows if not row["decoded"]
    )
    quarantine = Outputs(spark, str(tmp_path)).table("quarantine").read().toArrow()
    assert Counter(quarantine["payload"].to_pylist()) == Counter(UNDECODABLE_PAYLOADS)


def to_canonical_payload(row):
    """Encode a row canonically: ascending field numbers, defaults omitted and empty metadata preserved."""
    fields = {name: row[name] or None for name in row} | {
        "metadata_json": row["metadata_json"]
    }
    level = (
        LOG_LEVELS.index(row["log_level"])
        if row["log_level"] in LOG_LEVELS
        else row["log_level"] and 5
    )
    event = {
        "START": {3: {1: fields["event_id"], 3: fields["metadata_json"]}},
        "END": {4: {1: fields["event_id"], 3: fields["metadata_json"]}},
        "LOG": {
            5: {
                1: fields["event_id"],
                2: level or None,
                3: fields["message"],
                5: fields["metadata_json"],
            }
        },
    }[row["event_kind"]]
    origin = {
        6: fields["timestamp_us"],
        7: fields["service_name"],
        8: fields["event_location"],
        9: fields["parent_span_id"],
    }
    ids = {1: {1: fields["trace_id"], 2: fields["trace_name"]}, 2: fields["span_id"]}
    return encode(ids | event | origin | {10000: fields["ref_number"]})


def test_encoded_records_are_canonical_and_round_trip(
    spark, rough_dir, rough_tables, tmp_path
):
    for _ in range(2):
        rows = ingest.topic_encode(spark, rough_dir, str(tmp_path)).collect()
    key_template = "{trace_id}_{span_id}_{event_id}"
    records_by_id = {
        row["record_id"]: (key_template.format(**row), row)
        for row in rough_tables["span_events"]
    }
    assert sorted(rows) == sorted(
        (record_id, key, ord(key[0]) % 4, to_canonical_payload(row).hex())
        for record_id, (key, row) in records_by_id.items()
    )

    (part,) = Outputs(spark, str(tmp_path)).table("topic_records").parts()
    assert len(list(Path(part.path).glob("partition_no=*"))) == 4
    (tmp_path / "topic_records.parquet").symlink_to(part.path)
    decoded = ingest.topic_decode(spark, str(tmp_path)).toArrow().to_pylist()
    assert {row["record_id"]: row for row in decoded} == {
        record_id: to_decoded_row(row) for record_id, (_, row) in records_by_id.items()
    }


def to_message(row):
    def omit_defaults(**fields):
        return {name: str(value) for name, value in fields.items() if value}

    body = omit_defaults(
        event_id=row["event_id"],
        message=row["message"],
        level=row["log_level"] != "DEBUG" and row["log_level"],
    )
    if row["metadata_json"] is not None:
        body["jsonString"] = row["metadata_json"]
    top_level_fields = {
        name: row[name]
        for name in ("span_id", "service_name", "event_location", "parent_span_id")
    }
    return {
        "trace_context": omit_defaults(
            trace_id=row["trace_id"], trace_name=row["trace_name"]
        ),
        f"{row['event_kind'].lower()}_event": body,
        **omit_defaults(
            **top_level_fields,
            timestamp=row["timestamp_us"],
            internal_span_ref_number=row["ref_number"],
        ),
    }


def test_json_export_writes_each_record_exactly_once_across_restart(
    spark, rough_dir, rough_tables, tmp_path
):
    streams.debug_json_export(spark, rough_dir, str(tmp_path))
    exported_rows = sorted(
        streams.debug_json_export(spark, rough_dir, str(tmp_path)).collect()
    )
    input_rows = sorted(rough_tables["span_events"], key=lambda row: row["record_id"])
    assert [
        (row.record_id, row.record_key, json.loads(row.json_text))
        for row in exported_rows
    ] == [
        (
            row["record_id"],
            "{trace_id}_{span_id}_{event_id}".format(**row),
            to_message(row),
        )
        for row in input_rows
    ]


def test_converts_kafka_messages_to_topic_records(spark):
    messages_df = spark.createDataFrame(
        [
            (b"t_s_1", b"a", 3, 10, FIRST_DAY),
            (None, None, 3, 11, FIRST_DAY),
            (b"u_s_1", b"c", 0, 10, FIRST_DAY),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    records_df = kafka.to_topic_records(messages_df)
    assert (
        records_df.dtypes
        == spark.createDataFrame([], TABLE_SCHEMAS["topic_records"]).dtypes
    )
    first, second, other = records_df.collect()
    assert (first.record_key, second.record_key) == ("t_s_1", "")
    assert first.record_id < second.record_id and other.record_id not in (
        first.record_id,
        second.record_id,
    )


def test_converts_rows_to_keyed_json_messages(spark):
    key, value = kafka.to_kafka_messages(
        spark.range(7, 8).selectExpr("id", "'x' AS name"), key="id"
    ).first()
    assert (key, json.loads(value)) == ("7", {"id": 7, "name": "x"})
