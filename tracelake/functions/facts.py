"""Aggregates that support partial aggregation.

For example, the first service name by arrival order is stored as the minimum (record ID, name) pair. Such partial
aggregates ("pieces" in this API) can be merged in any order and any number of times, so batch jobs, daily loads and
streams can share one definition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column

from tracelake.functions.sql import columns, alias_exprs, named_struct, when


@dataclass(frozen=True)
class AggregateSpec:
    """A `min`, `max` or `sum` of `value`. If `by` is set, selects the non-null `value` with the min or max `by`.

    `union` returns the sorted distinct elements of an array `value`. Use it for low-cardinality data like service names.
    """

    how: str
    value: str
    by: str | None = None

    @property
    def sql(self) -> str:
        """The SQL expression that aggregates all rows of a group in one pass."""
        if self.by is None:
            return self.merged(self.value)
        return (
            f"{self.how}_by({self.value}, {when(f'{self.value} IS NOT NULL', self.by)})"
        )

    @property
    def piece(self) -> AggregateSpec:
        """The spec of the mergeable partial aggregate. If `by` is set, it aggregates a struct of `by` and `value`."""
        if self.by is None:
            return self
        return AggregateSpec(
            self.how,
            when(
                f"{self.value} IS NOT NULL",
                named_struct(place=self.by, value=self.value),
            ),
        )

    def merged(self, piece: str) -> str:
        """Return SQL that merges partial aggregates across rows."""
        if self.how == "union":
            return f"sort_array(array_compact(array_distinct(flatten(collect_set({piece})))))"
        return f"{self.how}({piece})"

    def read(self, piece: str) -> str:
        """Return SQL that extracts the final value from a partial aggregate."""
        return piece if self.by is None else f"{piece}.value"

    def of_array(self, partials: str) -> str:
        """Return SQL that merges an array of partial aggregates within one row."""
        if self.how == "sum":
            return f"aggregate({partials}, 0L, (so_far, piece) -> so_far + coalesce(piece, 0))"
        if self.how == "union":
            return f"sort_array(array_distinct(flatten(array_compact({partials}))))"
        return f"array_{self.how}({partials})"

    def combined(self, left: Any, right: Any) -> Any:
        """Merge two partial aggregates that a processor holds as JSON values. Ties resolve to `left`."""
        if left is None or right is None:
            return right if left is None else left
        if self.how == "sum":
            return left + right
        if self.how == "union":
            return sorted({*left, *right})
        return (min if self.how == "min" else max)(left, right, key=_get_sort_key)


def _get_sort_key(piece: Any) -> Any:
    sort_key = piece["place"] if isinstance(piece, dict) else piece
    return tuple(sort_key.values()) if isinstance(sort_key, dict) else sort_key


AggregateSpecs = Mapping[str, AggregateSpec]


def first(value: str, by: str = "record_id") -> AggregateSpec:
    """Return a spec for the first non-null value ordered by `by`, which defaults to arrival order."""
    return AggregateSpec("min", value, by)


def last_non_null(value: str, by: str) -> AggregateSpec:
    """Return a spec for the last non-null value ordered by `by`."""
    return AggregateSpec("max", value, by)


def any_row(condition: str) -> AggregateSpec:
    """Return a spec for whether any row matches `condition`. A null condition counts as false."""
    return AggregateSpec("max", f"coalesce({condition}, false)")


def count(condition: str) -> AggregateSpec:
    """Return a spec that counts the rows matching `condition`."""
    return AggregateSpec("sum", f"IF({condition}, 1L, 0L)")


def build_aggregate_sql(specs: AggregateSpecs) -> dict[str, str]:
    """Return the SQL expression of each aggregate, keyed by name."""
    return {name: spec.sql for name, spec in specs.items()}


def values(specs: AggregateSpecs) -> list[Column]:
    """Return columns that aggregate input rows directly into final values."""
    return columns(**build_aggregate_sql(specs))


def pieces(specs: AggregateSpecs) -> list[Column]:
    """Return columns that compute partial aggregates from input rows."""
    return columns(**{name: spec.piece.sql for name, spec in specs.items()})


def to_partials(specs: AggregateSpecs, condition: str = "true") -> list[str]:
    """Return projections that convert a single row into partial aggregates."""
    return alias_exprs(
        **{name: when(condition, spec.piece.value) for name, spec in specs.items()}
    )


def merge_partials(specs: AggregateSpecs) -> list[Column]:
    """Return columns that merge partial aggregates without finalizing them."""
    return columns(**{name: spec.merged(name) for name, spec in specs.items()})


def merge_and_finalize(specs: AggregateSpecs) -> list[Column]:
    """Return columns that merge partial aggregates into final values."""
    return columns(
        **{name: spec.read(spec.merged(name)) for name, spec in specs.items()}
    )


def finalize_partials(specs: AggregateSpecs) -> list[str]:
    """Return projections that extract the final value from each partial aggregate."""
    return alias_exprs(**{name: spec.read(name) for name, spec in specs.items()})


def total(
    specs: AggregateSpecs, members: Iterable[Mapping[str, Any]]
) -> dict[str, Any]:
    """Merge the partial aggregates of all group members, sorted by name. Aggregates with only nulls are omitted."""
    totals = {}
    for member in members:
        for name, partial in member.items():
            if partial is not None:
                totals[name] = specs[name].combined(totals.get(name), partial)
    return dict(sorted(totals.items()))


def update_totals(
    specs: AggregateSpecs,
    totals: Mapping[str, Any],
    old: Mapping[str, Any],
    new: Mapping[str, Any],
) -> dict | None:
    """Incrementally update `totals` after one member changes. Return None if a retraction requires a full recompute."""
    remaining_totals = dict(totals)
    for name, old_partial in old.items():
        spec, new_partial = specs[name], new.get(name)
        if old_partial is None:
            continue
        if spec.how == "sum":
            remaining_totals[name] -= old_partial
        elif spec.how == "union" or old_partial == totals[name]:
            if spec.combined(new_partial, old_partial) != new_partial:
                return None
    return total(specs, [new, remaining_totals])
