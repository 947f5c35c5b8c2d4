"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from tests import rough_data
from tests.compare import ask
from tracelake.plans import services, streams


def index_by_service_and_day(rows):
    return {(row["service_name"], row["day_label"]): row for row in rows}


def test_quantile_rank_error_is_within_one_percent(spark, sample_dir):
    exact = index_by_service_and_day(
        ask(
            sample_dir,
            """SELECT service_name, day_label, list_sort(list(duration_us)) AS durations
            FROM timed, unnest([strftime(make_timestamp(arrived_us), '%Y-%m-%d'), 'all']) AS days(day_label)
            GROUP BY ALL""",
        )
    )
    estimated = index_by_service_and_day(
        services.approx_latency_quantiles(spark, sample_dir).collect()
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        durations = exact[key]["durations"]
        assert row.n_spans == len(durations)
        for quantile, value in {
            0.5: row.p50_us,
            0.95: row.p95_us,
            0.99: row.p99_us,
        }.items():
            assert bisect_right(durations, value) / len(durations) >= quantile - 0.01
            assert bisect_left(durations, value) / len(durations) <= quantile + 0.01


def test_distinct_counts_are_within_five_percent(spark, sample_dir):
    exact = index_by_service_and_day(
        ask(
            sample_dir,
            """SELECT own_service AS service_name, day_label, count(*) AS n_rows,
                count(DISTINCT described.trace_id) AS approx_traces, count(DISTINCT said['user.id']) AS approx_users
            FROM described JOIN span_events USING (record_id), unnest([arrival_day::varchar, 'all']) AS days(day_label)
            WHERE own_service IS NOT NULL GROUP BY 1, 2""",
        )
    )
    estimated = index_by_service_and_day(
        services.approx_distinct_traces(spark, sample_dir).collect()
    )
    assert estimated.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimated[key].n_rows == expected["n_rows"]
        for name in ("approx_traces", "approx_users"):
            assert abs(estimated[key][name] - expected[name]) <= (
                max(2, 0.05 * expected[name]) if expected[name] else 0
            )


def test_finds_heavy_hitters_when_trace_count_exceeds_sketch_capacity(spark, tmp_path):
    row_counts = Counter(
        {
            "daemon": 30_000,
            "just heavy": 200,
            "light": 85,
            **{str(i): 1 for i in range(60_000)},
        }
    )
    total = row_counts.total()
    rows = rough_data.written(
        *(
            rough_data.make_event("a", "LOG", trace_id=trace_id)
            for trace_id in row_counts.elements()
        )
    )
    for batch in rough_data.cut(rows, 2):
        rough_data.write_table_file(tmp_path, "span_events", batch)
        heavy_hitters = streams.approx_heavy_traces(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
    assert sorted(row.trace_id for row in heavy_hitters) == ["daemon", "just heavy"]
    assert all(
        row.total_rows == total
        and abs(row.approx_rows - row_counts[row.trace_id]) <= total / 1000
        for row in heavy_hitters
    )
