"""Output tables stay consistent across reruns, batch replays and failures."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows, run_sql
from tests.rough_data import write_table_file
from tracelake.functions.periods import MAX_RANGES, TimeRanges
from tracelake.functions.times import DAY
from tracelake.plans import storage
from tracelake.plans.definitions import get_reference_sql
from tracelake.plans.storage import loads
from tracelake.schema import SPAN_KEY, TRACE_KEY
from tracelake.sources import store
from tracelake.sources.store import Outputs, Scope
from tracelake.sources.tables import read_events, read_table


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "with space-and-dash"))


@pytest.fixture
def rows(spark):
    def make_df(**values):
        values_sql = ", ".join(f"('{key}', {value})" for key, value in values.items())
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS given(key, value)"
        ).coalesce(1)

    return make_df


def read_sorted_rows(table, **options):
    return sorted(map(tuple, table.read(**options).select("key", "value").collect()))


def test_rewriting_batch_supersedes_same_and_later_batches(outputs, rows):
    table = outputs.table("t")
    for batch_id, batch_df in [(0, rows(a=1)), (1, rows(b=1)), (1, rows(b=2))]:
        table.write(batch_df, batch_id)
    assert read_sorted_rows(outputs.table("t")) == [("a", 1), ("b", 2)]
    assert read_sorted_rows(table.write(rows(c=3))) == [("c", 3)]
    assert len(table.superseded()) == 3


def test_failed_write_preserves_existing_data(spark, outputs, rows):
    table = outputs.table("t").write(rows(a=1))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'b' AS key", "IF(id = 3, int(raise_error('stopped')), 1) AS value"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df)
    assert read_sorted_rows(outputs.table("t")) == [("a", 1)]


def test_reading_missing_table_raises(outputs):
    with pytest.raises(FileNotFoundError):
        outputs.table("t").read()


def test_overwriting_day_partition_preserves_other_partitions(outputs, rows):
    def with_day(df):
        return df.selectExpr("*", "date_add(DATE '2025-03-10', value) AS day")

    outputs.daily("t", ["day", "key"]).write_days(
        with_day(rows(a=0, b=1, c=1))
    ).write_days(with_day(rows(d=1)))
    assert read_sorted_rows(outputs.daily("t", ["day", "key"])) == [("a", 0), ("d", 1)]


def test_scoped_replace_writes_only_changed_rows(outputs, rows):
    table = outputs.keyed("t", ["key"])
    table.upsert(rows(same=1, changed=1, gone=1, outside=1), 0)
    table.replace(
        rows(same=1, changed=2, new=1),
        Scope(rows(same=0, changed=0, gone=0, new=0).select("key")),
        1,
    )
    assert read_sorted_rows(table) == [
        ("changed", 2),
        ("new", 1),
        ("outside", 1),
        ("same", 1),
    ]
    assert sorted(table.changes(1).collect()) == [
        ("changed", 1, -1),
        ("changed", 2, 1),
        ("gone", 1, -1),
        ("new", 1, 1),
    ]


def test_compaction_is_explicit_and_safe_to_replay(outputs, rows, monkeypatch):
    monkeypatch.setattr(store, "MERGE_EVERY", 2)
    table = outputs.keyed("t", ["key"])
    for batch_id in (0, 1, 2, 3, 4, 4):
        table.upsert(
            rows(latest=batch_id, **{f"k{batch_id % 3}": batch_id}),
            batch_id,
            delete_if="key = 'k0' AND value = 3",
        )
        assert len(table.parts()) > batch_id or table.superseded()
        if batch_id == 4:
            table.compact()
    assert [(part.first_batch, part.last_batch) for part in table.parts()] == [
        (4, 4),
        (0, 3),
    ]
    assert read_sorted_rows(table) == [("k1", 4), ("k2", 2), ("latest", 4)]
    assert read_sorted_rows(table, before=4) == [("k1", 1), ("k2", 2), ("latest", 3)]


def test_scoped_read_prunes_day_partitions(outputs, rows):
    outputs.table("t", time="value").write(rows(a=-1, b=DAY)).write(
        rows(a=DAY + 1, b=DAY + 1, c=DAY + 9, d=5 * DAY), 1
    )
    table = outputs.table("t", time="value")
    scoped_df = table.read(
        Scope(rows(a=0, c=0).select("key"), TimeRanges([(DAY, DAY + 5)]))
    )
    assert scoped_df.collect() == [("a", DAY + 1)] and {
        path.split("/")[-2] for path in scoped_df.inputFiles()
    } == {"day_no=1"}
    assert (
        read_sorted_rows(table, scope=Scope(rows(a=0).select("key"), TimeRanges()))
        == []
        and len(read_sorted_rows(table)) == 6
    )


def test_empty_time_partitioned_table_is_readable(outputs, rows):
    outputs.keyed("t", ["key"], "value").upsert(rows(a=1).filter("false"), 0)
    assert read_sorted_rows(outputs.keyed("t", ["key"], "value")) == []


def test_time_ranges_are_merged_and_capped_without_losing_coverage():
    assert TimeRanges([(5, 9), (0, 20), (21, 22), (30, 31)]).ranges == [
        (0, 22),
        (30, 31),
    ]
    capped_ranges = TimeRanges((i * i * 10, i * i * 10) for i in range(100)).ranges
    assert len(capped_ranges) == MAX_RANGES and all(
        any(start <= i * i * 10 <= end for start, end in capped_ranges)
        for i in range(100)
    )


def test_grouped_write_replaces_all_rows_of_affected_groups(outputs, rows):
    table = (
        outputs.grouped("t", ["value"]).write(rows(a=1, b=1, c=2)).write(rows(d=1), 1)
    )
    assert read_sorted_rows(table) == [("c", 2), ("d", 1)]


def test_upsert_merges_late_rows_and_is_idempotent(
    spark, outputs, rough_tables, tmp_path
):
    first_day_rows = [
        row for row in rough_tables["span_events"] if row["received_at"].day == 10
    ]
    other_rows = [
        row for row in rough_tables["span_events"] if row not in first_day_rows
    ]
    table = outputs.keyed("spans", SPAN_KEY)
    write_table_file(tmp_path, "span_events", other_rows + first_day_rows[::2])
    # Simulate an out-of-order load that stopped after merging a day but before recording it as loaded.
    loads.load_day(read_events(spark, str(tmp_path)), date(2025, 3, 12), table)
    storage.span_table_upsert(spark, str(tmp_path), outputs.path)
    n_loads = table.next_batch()

    write_table_file(tmp_path, "span_events", first_day_rows[1::2])
    for _ in range(2):
        result_df = storage.span_table_upsert(spark, str(tmp_path), outputs.path)
        assert table.next_batch() == n_loads + 1
    assert_same_rows(
        result_df.toArrow(),
        run_sql(str(tmp_path), get_reference_sql(storage.span_table_upsert)),
    )


def test_feed_upserts_are_order_independent_and_idempotent(spark, outputs, rough_dir):
    feed_df = loads.build_unfinished_feed(
        read_table(spark, rough_dir, "trace_snapshots")
    )
    loads.upsert_feed(feed_df, outputs.keyed("summaries", TRACE_KEY))
    expected = run_sql(rough_dir, get_reference_sql(storage.summary_feed_merge))
    assert_same_rows(
        storage.summary_feed_merge(spark, rough_dir, outputs.path).toArrow(), expected
    )
