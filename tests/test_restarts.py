"""Streaming results are unaffected by out-of-order input, micro-batch boundaries, restarts and failures."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import rough_data
from tests.compare import assert_same_rows, run_sql
from tests.scenarios import make_event_row
from tracelake.plans import streams
from tracelake.plans.definitions import get_reference_sql
from tracelake.sources import store
from tracelake.sources.tables import MAX_BATCH_BYTES_SETTING, stream_events
from tracelake.streaming.job import create_foreach_batch_job


def test_rate_limited_backlog_is_correct_after_compaction(
    spark, rough_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MERGE_EVERY", 2)
    session = spark.newSession()
    job = streams.span_lifecycle_stream
    session.conf.set(MAX_BATCH_BYTES_SETTING, "1")
    for chunk in rough_data.cut(rough_tables["span_events"], 6):
        rough_data.write_table_file(tmp_path, "span_events", chunk)
    outputs = store.Outputs(session, str(tmp_path / "out"))
    assert_same_rows(
        job(session, str(tmp_path), outputs.path).toArrow(),
        run_sql(str(tmp_path), get_reference_sql(job)),
    )
    batch_ranges = [
        (part.first_batch, part.last_batch)
        for part in outputs.table("lifecycles").parts()
    ]
    assert batch_ranges == [(5, 5), (4, 4), (0, 3)]


def test_retries_only_python_worker_startup_failures(spark, tmp_path):
    # Both failures are simulated; the second matches Spark's own error message.
    failures = ["The disk is full.", "Python worker failed to connect back."]
    outputs = store.Outputs(spark, str(tmp_path / "out"))
    table = outputs.table("copies")

    def write_batch(batch_df, batch_id):
        table.write(batch_df, batch_id)
        if failures:
            raise OSError(failures.pop(0))

    rough_data.write_table_file(
        tmp_path, "span_events", [make_event_row(0, "a", "START")]
    )
    job = create_foreach_batch_job(
        stream_events(spark, str(tmp_path)), outputs, write_batch, table.read
    )
    with pytest.raises(StreamingQueryException, match="disk is full"):
        job.run()
    assert job.run().count() == 1 and not failures
