"""Python worker memory stays bounded regardless of a task's input size."""

import gc
import json
import tracemalloc

import pyarrow as pa

from tracelake.functions.facts import first
from tracelake.session import apply_default_settings


def make_snapshot_json(n_bytes):
    return json.dumps(
        {
            "rootNode": {
                "children": [
                    {"spanId": "a", "events": [{"metadata": {"x": "y" * n_bytes}}]}
                ]
            }
        }
    )


def measure_batch_sizes(spark, n_rows, value_expr):
    """Return the row counts and byte sizes of the Arrow batches one task sends to Python for `n_rows` copies of a value."""
    df = (
        apply_default_settings(spark.newSession())
        .range(n_rows, numPartitions=1)
        .selectExpr(f"{value_expr} AS value")
    )

    def measure(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    return zip(*df.mapInArrow(measure, "n_rows bigint, n_bytes bigint").collect())


def test_arrow_batch_size_is_bounded_for_many_snapshots(spark):
    row_counts, byte_sizes = measure_batch_sizes(
        spark, 8000, f"'{make_snapshot_json(3000)}'"
    )
    assert sum(row_counts) == 8000 and max(byte_sizes) < 5 * 2**20


def test_arrow_batch_size_is_bounded_for_large_payloads(spark):
    row_counts, byte_sizes = measure_batch_sizes(
        spark, 500, "binary(repeat('x', 70000))"
    )
    assert sum(row_counts) == 500 and max(byte_sizes) < 5 * 2**20
