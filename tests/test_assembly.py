"""Tests for the incremental assembly of trees, summaries and documents in the state store."""

import json

from hypothesis import given
from hypothesis import strategies as st

from tests import rough_data
from tests.scenarios import make_event_row
from tracelake.functions.facts import AggregateSpec, update_totals, total
from tracelake.plans import streams, trees

OPENING, CLOSING = (
    json.dumps({"trace.signal": signal}) for signal in ("START_TRACE", "END_TRACE")
)


def make_long_running_trace():
    logs = [
        make_event_row(0, "top", "LOG", event_id) for event_id in range(0, 20_000, 50)
    ]
    return [
        make_event_row(0, "top", "START"),
        *logs,
        *(
            make_event_row(0, f"job {i}", "START", parent_span_id="top")
            for i in range(400)
        ),
    ]


def run_shuffled_with_crash(scenario, job):
    first_batch, *remaining_batches = rough_data.cut(rough_data.span_events(seed=2), 3)
    scenario.run(job, first_batch)
    scenario.crash()
    scenario.run(job, *remaining_batches)


AGGREGATES = {
    "n": AggregateSpec("sum", "n"),
    "low": AggregateSpec("min", "n"),
    "names": AggregateSpec("union", "n"),
    "last": AggregateSpec("max", "n", "at"),
}


def members(no):
    numbers = st.integers(0, 3)
    names = st.lists(st.sampled_from("abc"), min_size=1, unique=True).map(sorted)
    # The "place" sort key is a struct, so its field order is fixed.
    last = st.builds(
        lambda at, value: {"place": {"at": at, "no": no}, "value": value},
        numbers,
        numbers,
    )
    field_strategies = {
        "n": numbers,
        "low": st.none() | numbers,
        "names": st.none() | names,
        "last": st.none() | last,
    }
    return st.tuples(st.just(no), st.fixed_dictionaries(field_strategies))


@given(st.lists(st.integers(0, 3).flatmap(members)))
def test_incremental_totals_match_full_aggregation_or_request_recompute(changes):
    members_by_id, totals = {}, {}
    for member_id, member in changes:
        updated_totals = update_totals(
            AGGREGATES, totals, members_by_id.get(member_id, {}), member
        )
        members_by_id[member_id] = member
        totals = total(AGGREGATES, members_by_id.values())
        assert (
            updated_totals in (None, totals)
            and update_totals(AGGREGATES, totals, member, member) == totals
        )
