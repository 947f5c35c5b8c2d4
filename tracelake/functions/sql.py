"""Helpers for building, aliasing and quoting Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_exprs(**expressions: str) -> list[str]:
    """Convert `alias=expression` keyword arguments to SQL strings for `selectExpr`."""
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def columns(**expressions: str) -> list[Column]:
    """Convert `alias=expression` keyword arguments to columns for `agg` and `groupBy`."""
    return [F.expr(sql) for sql in alias_exprs(**expressions)]


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literals(texts: Iterable[str]) -> str:
    """Return comma-separated string literals for `IN (...)` and `array(...)`."""
    return ", ".join(literal(text) for text in texts)


def when(condition: str, value: str) -> str:
    """Build an expression that returns `value` if `condition` is true, otherwise null."""
    return f"IF({condition}, {value}, NULL)"


def named_struct(**fields: str) -> str:
    """Build a struct expression with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def let(body: str, /, **bindings: str) -> str:
    """Bind variables in the SQL `body`, evaluating each once. A binding may reference earlier ones.

    Otherwise Catalyst inlines a column's expression into the lambdas that use it and re-evaluates it per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def inline_structs(*structs: str) -> str:
    """Build a generator expression that emits one row per struct, with the struct fields as columns."""
    return f"inline(array({', '.join(structs)}))"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via a generator so that Catalyst cannot inline it into every downstream filter."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
