"""Helpers for batch-by-batch streaming tests. Scenarios mostly wait on small Spark jobs, so those in the same file
run concurrently.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests import rough_data
from tracelake.functions.times import MINUTE
from tracelake.sources.store import Outputs
from tracelake.sources.tables import MAX_BATCH_BYTES_SETTING

_record_ids = count(1)


def at(minute: float) -> int:
    """Return the timestamp `minute` minutes after `FIRST_DAY`, in epoch microseconds."""
    return rough_data.to_micros(rough_data.FIRST_DAY) + round(minute * MINUTE)


def make_event_row(
    minute: float, span_id: str, kind: str, event_id: int = 1, **overrides: object
) -> dict:
    """Build an event received at the given minute, with an auto-incremented record ID unless one is provided."""
    overrides = {"record_id": next(_record_ids)} | overrides
    return rough_data.make_event(
        span_id, kind, event_id, after_us=round(minute * MINUTE), **overrides
    )


def simulate_crash_before_commit(out_dir: Path) -> None:
    """Delete each checkpoint's latest commit, as if the process crashed right after writing the last batch's output."""
    for commits_dir in out_dir.rglob("commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for file in (latest_commit, commits_dir / f".{latest_commit.name}.crc"):
            file.unlink(missing_ok=True)


@dataclass(frozen=True)
class Scenario:
    """A Spark session that reads one input file per micro-batch, with its input and output directories."""

    spark: SparkSession
    data_dir: str
    out_dir: str

    @classmethod
    def within(cls, base_dir: Path, spark: SparkSession) -> Scenario:
        session = spark.newSession()
        session.conf.set(MAX_BATCH_BYTES_SETTING, "1")
        session.conf.set("spark.sql.shuffle.partitions", "1")
        return cls(session, str(base_dir / "in"), str(base_dir / "out"))

    @property
    def outputs(self) -> Outputs:
        return Outputs(self.spark, self.out_dir)

    def feed(self, *batches: list[dict], table: str = "span_events") -> None:
        for rows in batches:
            rough_data.write_table_file(self.data_dir, table, rows)
            # The streaming file source orders files by modification time.
            time.sleep(0.02)

    def run(
        self, job: Callable[..., DataFrame], *batches: list[dict], **options: object
    ) -> DataFrame:
        """Write the event batches, then start or resume the job."""
        self.feed(*batches)
        return job(self.spark, self.data_dir, self.out_dir, **options)

    def crash(self) -> None:
        simulate_crash_before_commit(Path(self.out_dir))

    def stored(self, table: str, *columns: str) -> list:
        """Collect columns of a plain output table as sorted tuples, or as sorted scalars for a single column."""
        rows = self.outputs.table(table).read().selectExpr(*columns).collect()
        return sorted(tuple(row) if len(columns) > 1 else row[0] for row in rows)

    def state_rows(self, state_dir: str = "state", **options: object) -> int:
        """Count the state store rows across all of the stream's stateful operators, including timers."""
        checkpoint_dir, state_dfs = f"{self.out_dir}/{state_dir}", []
        operators_df = self.spark.read.format("state-metadata").load(checkpoint_dir)
        for operator_id, name, properties in set(
            operators_df.select(
                "operatorId", "operatorName", "operatorProperties"
            ).collect()
        ):
            read_options = (
                [{"joinSide": side} for side in ("left", "right")]
                if "Join" in name
                else [{}]
            )
            if properties:
                variables = json.loads(properties)["stateVariables"]
                state_types = {
                    variable["stateName"]: variable["stateVariableType"]
                    for variable in variables
                }
                read_options = [
                    {"stateVarName": var_name}
                    for var_name, var_type in state_types.items()
                    if var_type != "TimerState"
                ]
                read_options += [{"readRegisteredTimers": True}] * (
                    "TimerState" in state_types.values()
                )
            state_dfs += [
                self.spark.read.load(
                    checkpoint_dir,
                    "statestore",
                    operatorId=operator_id,
                    **opts,
                    **options,
                )
                for opts in read_options
            ]
        return sum(df.count() for df in state_dfs)


def scenario_test(scenario_fn: Callable[[Scenario], None]) -> Callable:
    """Wrap a function that takes a `Scenario` as a pytest test."""

    def test(request, play_scenarios) -> None:
        play_scenarios(request)

    test.story = scenario_fn
    return test
