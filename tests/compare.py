"""Helpers for comparing a job's output with its reference SQL."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tracelake.plans.definitions import with_common_ctes


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def ask(data_dir: str, query: str) -> list[dict]:
    """Run a query that may reference the job definitions' common CTEs and return its rows as dicts."""
    return run_sql(data_dir, with_common_ctes(query)).to_pylist()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats are matched approximately, keyed by other columns."""
    assert _get_column_types(actual) == _get_column_types(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]

    def to_rows(table: pa.Table) -> list[tuple]:
        return list(zip(*(column.to_pylist() for column in table.columns)))

    actual_keys = to_rows(actual.drop_columns(float_cols))
    expected_keys = to_rows(expected.drop_columns(float_cols))
    extra = Counter(actual_keys) - Counter(expected_keys)
    missing = Counter(expected_keys) - Counter(actual_keys)
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows like {sorted(extra, key=repr)[:2]}, "
        f"{missing.total()} missing rows like {sorted(missing, key=repr)[:2]}"
    )
    for name in float_cols:
        values = dict(zip(actual_keys, actual[name].to_numpy()))
        assert values == pytest.approx(
            dict(zip(expected_keys, expected[name].to_numpy())), rel=1e-9, nan_ok=True
        )
