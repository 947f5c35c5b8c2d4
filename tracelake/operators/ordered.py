"""Skew-safe running sums, minima and maxima over ordered groups.

These are the building blocks for ranks, lags, percentiles and interval sweeps. A plain window function processes each
group in a single task, so large groups are range-partitioned into slices that exchange only their partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tracelake.functions.sql import columns, alias_exprs, when
from tracelake.session import checkpoint
from tracelake.skew import transform_by_group_size

COMBINERS = {"sum": "{} + {}", "min": "least({}, {})", "max": "greatest({}, {})"}


class WindowAggregate(NamedTuple):
    """The `sum`, `min` or `max` of `value` over the preceding rows or the whole group."""

    how: str
    value: str
    whole_group: bool


def over_preceding(agg_func: str, value: str) -> WindowAggregate:
    """Define an aggregate over the group's strictly preceding rows. An empty frame gives 0 for `sum`, else null."""
    return WindowAggregate(agg_func, value, whole_group=False)


def over_group(agg_func: str, value: str) -> WindowAggregate:
    """Define an aggregate over all rows of the group."""
    return WindowAggregate(agg_func, value, whole_group=True)


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **totals: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate in `totals`. `keys` must be non-null and `order` must be unique within a group."""
    return transform_by_group_size(
        rows,
        keys,
        small=lambda df: running_in_windows(df, keys, order, **totals),
        large=lambda df: running_in_slices(df, keys, order, **totals),
    )


def running_in_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **totals: WindowAggregate,
) -> DataFrame:
    """Compute `running` with plain window functions, for groups known to fit in one task."""
    group_window = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_window = f"{group_window} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def build_window_expr(spec: WindowAggregate) -> str:
        sql = f"{spec.how}({spec.value}) OVER ({group_window if spec.whole_group else preceding_window})"
        return f"coalesce({sql}, 0)" if spec.how == "sum" else sql

    return rows.selectExpr(
        "*",
        *alias_exprs(
            **{name: build_window_expr(spec) for name, spec in totals.items()}
        ),
    )


def running_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **totals: WindowAggregate,
) -> DataFrame:
    """Compute `running` over range partitions, for groups of any size. Without `keys`, the whole table is one group."""
    # Range boundaries are sampled, so checkpoint to keep the slices consistent across both reads.
    partitioned = rows.repartitionByRange(*keys, *order)
    sliced = checkpoint(
        partitioned.selectExpr(
            "*", f"struct({', '.join(['spark_partition_id() AS no', *keys])}) AS _slice"
        )
    )

    slice_totals = sliced.groupBy("_slice").agg(
        *columns(**{name: f"{spec.how}({spec.value})" for name, spec in totals.items()})
    )
    cross_slice_totals = running_in_windows(
        slice_totals,
        [f"_slice.{key}" for key in keys],
        ["_slice.no"],
        **{
            f"_carried_{name}": spec._replace(value=name)
            for name, spec in totals.items()
        },
    ).drop(*totals)

    combined_exprs = {
        name: (
            f"_carried_{name}"
            if spec.whole_group
            else COMBINERS[spec.how].format(f"_carried_{name}", name)
        )
        for name, spec in totals.items()
    }
    local_totals = running_in_windows(sliced, ["_slice"], order, **totals)
    return local_totals.join(cross_slice_totals, "_slice").selectExpr(
        *rows.columns, *alias_exprs(**combined_exprs)
    )


def histogram(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str = "1L"
) -> DataFrame:
    """Return the row count `n`, weighted by `weight`, for each group and distinct `value`."""
    return rows.groupBy(*keys, *columns(value=value)).agg(*columns(n=f"sum({weight})"))


def percentiles(counts: DataFrame, keys: Sequence[str], **percents: int) -> DataFrame:
    """Compute the total count `n` and exact nearest-rank percentiles for each group of a `histogram`."""
    cumulative_counts = running(
        counts,
        keys,
        ["value"],
        below=over_preceding("sum", "n"),
        size=over_group("sum", "n"),
    )
    percentile_exprs = {
        name: f"min({when(f'(below + n) * 100 >= size * {p}', 'value')})"
        for name, p in percents.items()
    }
    return cumulative_counts.groupBy(*keys).agg(
        *columns(n="sum(n)", **percentile_exprs)
    )
