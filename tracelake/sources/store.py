"""File-based output tables.

A table is a directory of parts. Each write creates a new part, which is committed once Spark writes its `_SUCCESS`
marker, so readers never see a partial write and nothing is ever overwritten or deleted. A part holds one numbered
batch, and writing batch N supersedes all earlier writes of batches N and above. This gives exactly-once output across
a rerun (batch 0 again), a micro-batch replayed after a crash, and a stream restarted from scratch.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.functions.periods import TimeRanges
from tracelake.functions.sql import (
    columns,
    inline_structs,
    literals,
    alias_exprs,
    named_struct,
)
from tracelake.functions.times import DAY, floor_to
from tracelake.session import (
    get_file_system,
    get_java_class,
    new_temp_path,
    materialize,
    get_event_codec,
    run_concurrently,
)
from tracelake.skew import skew_safe_join

# Fan-in for tiered compaction: this many parts of one tier are merged into one part of the next.
MERGE_EVERY = 16

_DAY_PARTITION_COLUMN = "day_no"
# Parquet skips data by row group and by page, so small pages make it cheap to read a one-minute range.
_ROWS_PER_PAGE = 512


class TableNotWrittenError(FileNotFoundError):
    """Raised when a table is read before its first write."""


class Part(NamedTuple):
    """Metadata for one write: its sequence number, batch range and directory."""

    serial: int
    first_batch: int
    last_batch: int
    path: str


class Scope(NamedTuple):
    """The subset of a table that a batch can affect: the rows matching `groups`, within the time ranges in `periods`."""

    groups: DataFrame
    periods: TimeRanges | None = None


class Table:
    """A table containing the rows of all its batches. Batch jobs write batch 0, which replaces the contents.

    If `time` names a column in microseconds, parts are partitioned by day and sorted by that column.
    """

    keys: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        time: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = (_DAY_PARTITION_COLUMN,) if time else tuple(partition_by)
        self.file_format = file_format
        self.time = time
        self._schema: StructType | None = None

    def write(self, rows: DataFrame, batch_id: int = 0) -> Table:
        """Write `rows` as the given batch."""
        self._schema = rows.schema
        self._add_part(
            rows,
            max((part.serial for part in self._attempts()), default=0) + 1,
            batch_id,
            batch_id,
        )
        return self

    def read(self, scope: Scope | None = None, before: int | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to `scope` or to the snapshot preceding batch `before`.

        If the table has keys, the scope may only use key columns.
        """
        parts = self.parts(before)
        df = self._load(parts, scope and scope.periods)
        if scope is not None:
            df = skew_safe_join(
                df, scope.groups.distinct(), scope.groups.columns, "left_semi"
            ).select(*df.columns)
        return self._present(self._condense(df) if len(parts) > 1 else df)

    def during(self, time_ranges: TimeRanges) -> DataFrame:
        """Read the current rows whose time column falls within `time_ranges`."""
        return self._present(self._condense(self._load(self.parts(), time_ranges)))

    def changes(self, batch_id: int) -> DataFrame:
        """Read the rows written by `batch_id`, which must be the latest batch."""
        return self._load(
            [part for part in self.parts() if part.first_batch == batch_id]
        )

    def parts(self, before: int | None = None) -> list[Part]:
        """List the committed parts that have not been superseded, newest first."""
        active: list[Part] = []
        for part in self._attempts():
            if (not active or part.last_batch < active[-1].first_batch) and self._names(
                part.path, "_SUCCESS"
            ):
                active.append(part)
        return [part for part in active if before is None or part.last_batch < before]

    def superseded(self) -> list[str]:
        """List the directories that no new reader will open. Operators may delete them while no compaction is running."""
        active = self.parts()
        return [
            part.path
            for part in self._attempts()
            if active and part.serial < active[0].serial and part not in active
        ]

    def next_batch(self) -> int:
        """Return the batch ID for the next incremental load."""
        parts = self.parts()
        return parts[0].last_batch + 1 if parts else 0

    def compact(self) -> None:
        """Merge parts so that their count is logarithmic in the number of batches. Safe to run alongside the writer.

        A compacted part takes the sequence number of its newest input. The latest batch is skipped, as it may be
        replayed after a crash.
        """
        parts = [] if self.partition_by and not self.time else self.parts()

        def get_compaction_group(part: Part) -> tuple[int, int]:
            tier_size = 1
            while part.first_batch // (tier_size * MERGE_EVERY) < parts[
                0
            ].first_batch // (tier_size * MERGE_EVERY):
                tier_size *= MERGE_EVERY
            return tier_size, part.first_batch // tier_size

        for _, (newest_part, *older_parts) in groupby(parts[1:], get_compaction_group):
            if older_parts:
                merged_df = self._condense(self._load([newest_part, *older_parts]))
                self._add_part(
                    merged_df,
                    newest_part.serial,
                    older_parts[-1].first_batch,
                    newest_part.last_batch,
                )

    def _add_part(
        self, rows: DataFrame, serial: int, first_batch: int, last_batch: int
    ) -> None:
        path = f"{self.path}/part-{serial:08d}-{first_batch}-{last_batch}-{uuid.uuid4().hex[:12]}"
        output_df = rows
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.file_format == "parquet":
            options["compression"] = get_event_codec(self.spark)
        if self.time:
            with_day_df = rows.selectExpr(
                "*", f"{floor_to(self.time, DAY)} div {DAY} AS {_DAY_PARTITION_COLUMN}"
            )
            output_df = with_day_df.sortWithinPartitions(
                _DAY_PARTITION_COLUMN, self.time, *self.keys
            )
            options["parquet.page.row.count.limit"] = _ROWS_PER_PAGE
        output_df.write.save(
            path, self.file_format, partitionBy=list(self.partition_by), **options
        )
        if self.time and not self._days(path):
            # An empty write creates no day partitions, but the part must still record its schema.
            self.spark.createDataFrame([], rows.schema).coalesce(1).write.save(
                path, self.file_format, "append"
            )

    def _condense(self, stored_df: DataFrame) -> DataFrame:
        """Merge rows from multiple parts. Subclasses override this to drop superseded rows or to aggregate."""
        return stored_df

    def _present(self, stored_df: DataFrame) -> DataFrame:
        """Convert stored rows to the form exposed to readers."""
        return stored_df

    def _load(
        self, parts: Sequence[Part], time_ranges: TimeRanges | None = None
    ) -> DataFrame:
        if not parts:
            if self._schema is None:
                raise TableNotWrittenError(f"nothing has been written to {self.path}")
            return self.spark.createDataFrame([], self._schema)
        paths = [part.path for part in parts]
        if self.time:
            if self._schema is None:
                self._schema = (
                    self.spark.read.load(paths[0], self.file_format)
                    .drop(_DAY_PARTITION_COLUMN)
                    .schema
                )
            days = ((path, day) for path in paths for day in self._days(path))
            paths = [
                f"{path}/{_DAY_PARTITION_COLUMN}={day}"
                for path, day in days
                if time_ranges is None or time_ranges.touch_day(day)
            ]
        df = self.spark.read.load(paths, self.file_format, self._schema)
        return (
            df if time_ranges is None else df.filter(time_ranges.condition(self.time))
        )

    def _days(self, part_path: str) -> list[int]:
        return [
            int(name.split("=")[1])
            for name in self._names(part_path, rf"{_DAY_PARTITION_COLUMN}=-?\d+")
        ]

    def _attempts(self) -> list[Part]:
        """List all parts, committed or not, newest first. A compacted part sorts before its inputs."""
        names = self._names(self.path, r"part-\d+-\d+-\d+-[0-9a-f]+")
        parts = (
            Part(*map(int, name.split("-")[1:4]), f"{self.path}/{name}")
            for name in names
        )
        return sorted(
            parts, key=lambda part: (-part.serial, part.first_batch, part.path)
        )

    def _names(self, directory: str, pattern: str) -> list[str]:
        """List the directory entries matching a regex. The whole listing is fetched from the JVM as a single string."""
        fs, path = get_file_system(self.spark, directory)
        if not fs.exists(path):
            return []
        paths = get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = get_java_class(
            self.spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return re.findall(rf"/({pattern})(?:,|}}$)", listing)


class DailyPartitionedTable(Table):
    """A table partitioned by day (the first `partition_by` column), with dynamic partition overwrite semantics."""

    def write_days(self, rows: DataFrame) -> DailyPartitionedTable:
        """Replace only the day partitions present in `rows`."""
        self.write(rows, self.next_batch())
        return self

    def _load(
        self, parts: Sequence[Part], time_ranges: TimeRanges | None = None
    ) -> DataFrame:
        day_column = self.partition_by[0]
        seen_days = set()
        latest_dfs = []
        for part in parts:
            days = {
                name.split("=")[1]
                for name in self._names(part.path, f"{day_column}=[0-9-]+")
            } - seen_days
            if days:
                latest_dfs.append(
                    super()
                    ._load([part])
                    .filter(
                        f"CAST({day_column} AS string) IN ({literals(sorted(days))})"
                    )
                )
                seen_days |= days
        return (
            reduce(DataFrame.unionByName, latest_dfs)
            if latest_dfs
            else super()._load([])
        )


class GroupedTable(Table):
    """A table with multiple rows per key, where a write replaces all rows for the keys it contains."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = tuple(keys)

    def write(self, rows: DataFrame, batch_id: int = 0) -> Table:
        """Write `rows`, replacing all existing rows with the same keys."""
        return super().write(rows.selectExpr("*", f"{batch_id}L AS _batch"), batch_id)

    def _present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.drop("_batch")

    def _condense(self, stored_df: DataFrame) -> DataFrame:
        latest_batch_df = stored_df.groupBy(*self.keys).agg(
            *columns(_batch="max(_batch)")
        )
        return skew_safe_join(
            stored_df, latest_batch_df, latest_batch_df.columns, "left_semi"
        ).select(*stored_df.columns)


class CounterTable(Table):
    """A table with one row of counters per key, incremented by each batch."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = tuple(keys)

    def _condense(self, stored_df: DataFrame) -> DataFrame:
        return sum_by_key(stored_df, self.keys)


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.drop(*keys).columns)
    )


class KeyedTable(Table):
    """A merge-on-read table with one current row per key. Batches store only changed rows; reads use the latest version.

    The `time` column is part of the key, so all versions of a row have the same timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time: str | None = None,
    ):
        super().__init__(spark, path, time=time)
        self.keys = tuple(dict.fromkeys([*keys, time] if time else keys))

    def upsert(self, rows: DataFrame, batch_id: int, delete_if: str = "false") -> None:
        """Upsert `rows` by key. Rows matching `delete_if` delete their key instead."""
        versions_df = rows.selectExpr("*", *alias_exprs(_deleted=delete_if))
        self._write_versions(
            versions_df if batch_id else versions_df.filter("NOT _deleted"), batch_id
        )

    def replace(self, rows: DataFrame, scope: Scope, batch_id: int) -> None:
        """Replace the contents of `scope` with `rows`, writing only the changes."""
        if batch_id == 0:
            self.upsert(rows, batch_id)
            return
        row_struct = F.struct(*rows.columns)
        existing_df = self.read(scope, before=batch_id).select(
            *self.keys, row_struct.alias("old")
        )
        joined_df = rows.select(*self.keys, row_struct.alias("new")).join(
            existing_df, list(self.keys), "full"
        )
        versions_expr = inline_structs(
            named_struct(content="old", _deleted="true"),
            named_struct(content="new", _deleted="false"),
        )
        changed_df = (
            joined_df.filter("NOT new <=> old")
            .selectExpr(versions_expr)
            .filter("content IS NOT NULL")
        )
        self._write_versions(changed_df.select("content.*", "_deleted"), batch_id)

    def merge(self, rows: DataFrame, aggregates: Sequence[Column]) -> None:
        """Insert new keys, and combine the stored and incoming rows of existing keys using `aggregates`.

        The aggregates can use `_is_new` to distinguish the two.
        """
        batch_id = self.next_batch()
        if batch_id:
            rows = materialize(rows)
            existing_df = self.read(Scope(rows.select(*self.keys))).selectExpr(
                "*", "false AS _is_new"
            )
            rows = (
                rows.selectExpr("*", "true AS _is_new")
                .unionByName(existing_df)
                .groupBy(*self.keys)
                .agg(*aggregates)
            )
        self.upsert(rows, batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Read the changelog of `batch_id`, which must be the latest batch. `sign` is 1 for upserts, -1 for retractions."""
        return (
            super()
            .changes(batch_id)
            .selectExpr("*", "IF(_deleted, -1L, 1L) AS sign")
            .drop("_deleted", "_batch")
        )

    def upserts(self, batch_id: int) -> DataFrame:
        """Read the rows inserted or updated by `batch_id`, which must be the latest batch."""
        return self.changes(batch_id).filter("sign > 0").drop("sign")

    def _present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("NOT _deleted").drop("_deleted", "_batch")

    def _write_versions(self, versions_df: DataFrame, batch_id: int) -> None:
        self.write(versions_df.selectExpr("*", f"{batch_id}L AS _batch"), batch_id)

    def _condense(self, stored_df: DataFrame) -> DataFrame:
        value_columns = ", ".join(
            name for name in stored_df.columns if name not in self.keys
        )
        latest_version = columns(
            newest=f"max_by(struct({value_columns}), 2 * _batch + IF(_deleted, 0, 1))"
        )
        return (
            stored_df.groupBy(*self.keys)
            .agg(*latest_version)
            .select(*self.keys, "newest.*")
            .select(*stored_df.columns)
        )


def write_tables(
    tables: Mapping[str, Table],
    dfs_by_table: Mapping[str, DataFrame],
    batch_id: int = 0,
) -> None:
    """Write one batch to multiple tables concurrently."""
    spark = next(iter(tables.values())).spark
    run_concurrently(
        spark,
        *(
            partial(tables[name].write, df, batch_id)
            for name, df in dfs_by_table.items()
        ),
    )


class Outputs:
    """A job's output tables, stored under `path` or, by default, a new path in the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_temp_path(spark, "output")).rstrip("/")
        self._opened: dict[str, Table] = {}

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        time: str | None = None,
    ) -> Table:
        """Open `name` as a plain table."""
        return self._open(Table, name, partition_by, file_format, time)

    def daily(self, name: str, partition_by: Sequence[str]) -> DailyPartitionedTable:
        """Open `name` as a table whose day partitions can be replaced individually."""
        return self._open(DailyPartitionedTable, name, partition_by)

    def grouped(self, name: str, keys: Sequence[str]) -> GroupedTable:
        """Open `name` as a table in which all rows for a key are replaced together."""
        return self._open(GroupedTable, name, keys)

    def summed(self, name: str, keys: Sequence[str]) -> CounterTable:
        """Open `name` as a table whose rows are summed by key."""
        return self._open(CounterTable, name, keys)

    def keyed(
        self, name: str, keys: Sequence[str], time: str | None = None
    ) -> KeyedTable:
        """Open `name` as a table that supports upserts by key."""
        return self._open(KeyedTable, name, keys, time)

    def write(self, **dfs_by_table: DataFrame) -> dict[str, Table]:
        """Replace the contents of multiple plain tables concurrently."""
        tables = {name: self.table(name) for name in dfs_by_table}
        write_tables(tables, dfs_by_table)
        return tables

    def compact(self) -> None:
        """Compact every table opened through this object, using the table type it was first opened with."""
        for table in list(self._opened.values()):
            table.compact()

    def _open[T: Table](self, kind: type[T], name: str, *table_args: object) -> T:
        table = kind(self.spark, f"{self.path}/{name}", *table_args)
        self._opened.setdefault(name, table)
        return table
