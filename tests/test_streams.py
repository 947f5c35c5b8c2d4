"""Tests for streaming behavior across micro-batches: shutdown, alert deduplication and session closing."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import rough_data
from tests.rough_data import write_table_file, make_event
from tracelake.functions.times import MINUTE
from tracelake.operators.timelines import with_client_time
from tracelake.plans import storage, streams
from tracelake.schema import EVENT_KEY
from tracelake.sources.store import Outputs
from tracelake.sources.tables import stream_events
from tracelake.streaming import relays, views
from tracelake.streaming.job import Live

START = rough_data.to_micros(rough_data.FIRST_DAY)


@pytest.fixture
def folders(spark, tmp_path):
    return str(tmp_path / "in"), str(tmp_path / "out")


def test_live_stream_ingests_new_files_and_stops_on_request(spark, folders):
    live_config = Live("100 milliseconds", threading.Event())
    outbox = Outputs(spark, folders[1]).keyed("outbox", EVENT_KEY)

    def write_and_await_batch(batch_id, *rows):
        write_table_file(folders[0], "span_events", list(rows))
        deadline = time.monotonic() + 120
        while outbox.next_batch() <= batch_id and time.monotonic() < deadline:
            time.sleep(0.2)

    warning = make_event("a", "LOG", record_id=1, log_level="WARN")
    write_table_file(folders[0], "span_events", [warning])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(streams.alert_notifications, spark, *folders, live_config)
        try:
            while not outbox.parts() and not future.done():
                time.sleep(0.2)
            write_and_await_batch(
                1,
                warning,
                warning | {"record_id": 2, "log_level": "ERROR"},
                warning | {"record_id": 3, "event_id": 2},
            )
        finally:
            live_config.stop.set()
    assert sorted(
        (row.record_id, row.log_level) for row in future.result().collect()
    ) == [(1, "WARN"), (3, "WARN")]
    # Neither the duplicate delivery nor the updated event produced another outbox row.
    assert [row.record_id for row in outbox.changes(1).collect()] == [3]
    assert not spark.streams.active


def test_windowed_logs_are_written_sorted_with_sparse_event_ids(splitting, folders):
    event_ids = [100_000 * i for i in (7, 2, 12, 4, 11, 1, 3, 5, 6, 10, 8, 9)]
    write_table_file(
        folders[0],
        "span_events",
        rough_data.written(
            *(make_event("a", "LOG", event_id) for event_id in event_ids)
        ),
    )
    streams.log_hopping_windows(splitting, *folders)
    files = sorted(Path(folders[1], "windowed_logs").rglob("*.parquet"))
    sort_keys = [
        (row["window_start_us"], row["event_id"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert (
        len(files) > 1
        and len(sort_keys) == 5 * len(event_ids)
        and sort_keys == sorted(sort_keys)
    )


def test_sessionization_supports_client_time(spark, folders):
    late_end = make_event("a", "END", 2, after_us=60 * MINUTE, timestamp_us=9)
    write_table_file(
        folders[0],
        "span_events",
        rough_data.written(make_event("a", "START", timestamp_us=7), late_end),
    )
    job = views.maintain_span_sessions(
        with_client_time(stream_events(spark, folders[0])), Outputs(spark, folders[1])
    )
    assert job.run().select("first_seen_us", "last_seen_us").collect() == [(7, 9)]


def test_stream_with_empty_input_returns_no_rows_and_resumes(spark, folders):
    for rows in ([], rough_data.written(make_event("a", "START"))):
        write_table_file(folders[0], "span_events", rows)
        assert storage.archive_replay(spark, *folders).count() == len(rows)


def test_replay_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    malformed_lines = ['{"record_id":', "{}", "[1]", '{"record_id":"one"}']
    ids = {"record_id": 1, "trace_id": "", "span_id": "", "event_id": 0}
    valid_line = json.dumps(
        ids | {"received_us": 2, "event_kind": "LOG", "timestamp_us": 0}
    )
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "lines.json").write_text(
        "\n".join([*malformed_lines, valid_line])
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    assert [
        row.record_id
        for row in relays.replay_archive(str(tmp_path / "archive"), outputs)
        .run()
        .collect()
    ] == [1]
    assert sorted(
        row.line for row in outputs.table("quarantine").read().collect()
    ) == sorted(malformed_lines)
