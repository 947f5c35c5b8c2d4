"""Lifecycle management for streaming queries: starting, draining and stopping."""

from __future__ import annotations

import threading
from collections import ChainMap
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tracelake.functions.sql import union_by_name
from tracelake.session import (
    get_file_system,
    is_local,
    scratch_space,
    settings,
    materialize_compressed,
    run_concurrently,
)
from tracelake.sources import store
from tracelake.sources.store import TableNotWrittenError, Outputs
from tracelake.sources.tables import create_stream_reader

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
# Spark rejects chained stateful operators in update mode, as a downstream one might count both a row and its update.
# The operators here are designed to handle updates.
_CHAINED_UPDATE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}
# On a local or mounted disk, Spark's default checkpoint file manager spawns a dozen shell commands per committed file.
# Renames are already atomic there, and Hadoop already keeps a checksum of each file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_POLL_SECONDS = 0.2
# The Python worker that initializes a stateful processor has a ten-second startup timeout, which a busy machine may exceed.
_SLOW_START, _MAX_STARTS = "connect back", 5

# A query copies the session config on startup, so only one query at a time may override it.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Live:
    """Configuration for a long-running query that triggers at the interval `every` until `stop` is set."""

    every: str = "10 seconds"
    stop: threading.Event = field(default_factory=threading.Event)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query with its sink, checkpoint and result reader. Rerunning it resumes from the checkpoint."""

    outputs: Outputs
    writer: DataStreamWriter
    state_dir: str
    result: Callable[[], DataFrame]
    own_settings: Mapping[str, object] = field(default_factory=dict)

    def run(self, live: Live | None = None) -> DataFrame:
        """Process all available input, or run until stopped if `live` is given, then return the stored result."""
        self.advance(live)
        return self.result()

    def advance(self, live: Live | None = None) -> None:
        """Run the query without reading its result, retrying if a Python worker times out on startup."""
        trigger = {"processingTime": live.every} if live else {"availableNow": True}
        for retries_left in reversed(range(_MAX_STARTS)):
            try:
                return self._attend(
                    self._start(**trigger), live.stop if live else threading.Event()
                )
            except StreamingQueryException as error:
                if not retries_left or _SLOW_START not in str(error):
                    raise

    def _start(self, **trigger: object) -> StreamingQuery:
        writer = self.writer.trigger(**trigger).option(
            "checkpointLocation", self.state_dir
        )
        spark = self.outputs.spark
        defaults = {}
        if is_local(spark):
            # A query opens one state store per shuffle partition, and Spark's default is far too many for one machine.
            defaults[_PARTITIONS_SETTING] = spark.sparkContext.defaultParallelism
        if get_file_system(spark, self.state_dir)[0].getUri().getScheme() == "file":
            defaults |= _LOCAL_CHECKPOINT_SETTINGS
        with _start_lock:
            missing_settings = {
                key: value
                for key, value in defaults.items()
                if spark.conf.get(key, None) is None
            }
            with settings(spark, {**missing_settings, **self.own_settings}):
                return writer.start()

    def _attend(self, query: StreamingQuery, stop_event: threading.Event) -> None:
        """Wait until the query terminates or a stop is requested, letting the in-flight batch finish.

        While waiting, this thread compacts the output tables concurrently so that compaction never blocks a trigger.
        """

        def get_last_batch_id() -> int:
            progress = query.lastProgress
            return progress.batchId if progress else -1

        try:
            terminated, last_compaction_cycle = False, 0
            while not terminated and not stop_event.is_set():
                terminated = query.awaitTermination(_POLL_SECONDS)
                if (
                    compaction_cycle := get_last_batch_id() // store.MERGE_EVERY
                ) > last_compaction_cycle:
                    self.outputs.compact()
                    last_compaction_cycle = compaction_cycle
            batch_id_at_stop = get_last_batch_id()
            while (
                not terminated
                and query.status["isTriggerActive"]
                and get_last_batch_id() == batch_id_at_stop
            ):
                terminated = query.awaitTermination(_POLL_SECONDS)
        finally:
            query.stop()


@dataclass(frozen=True)
class StreamPipeline:
    """Named streaming stages grouped into dependency levels (`waves`). A stage depends only on earlier levels."""

    waves: Sequence[Mapping[str, StreamJob]]
    read: Callable[[], DataFrame]

    def run(
        self, live: Live | None = None, stage_names: Collection[str] = ()
    ) -> DataFrame:
        """Run the stages with `advance` and return the stored result."""
        self.advance(live, stage_names)
        try:
            return self.read()
        except TableNotWrittenError:
            # A stage that has received no input creates its tables when its result is read.
            run_concurrently(
                self._spark,
                *(job.result for level in self.waves for job in level.values()),
            )
            return self.read()

    def advance(
        self, live: Live | None = None, stage_names: Collection[str] = ()
    ) -> None:
        """Run the named stages (default: all) in dependency order on the available input, or all concurrently if `live`.

        A failing stage does not stop the stages running concurrently with it.
        """
        jobs = ChainMap(*self.waves)
        if unknown_stages := set(stage_names) - set(jobs):
            raise ValueError(
                f"no such stage: {', '.join(sorted(unknown_stages))}; choose from {', '.join(sorted(jobs))}"
            )
        for level in [jobs] if live else self.waves:
            if tasks := [
                partial(job.advance, live)
                for name, job in level.items()
                if not stage_names or name in stage_names
            ]:
                run_concurrently(self._spark, *tasks)

    @property
    def _spark(self) -> SparkSession:
        return next(iter(self.waves[0].values())).outputs.spark


def multiplex_streams(*streams: DataFrame) -> DataFrame:
    """Union several streams, with one struct column each, so that they share micro-batches and a checkpoint."""
    return union_by_name(
        *(
            df.select(F.struct("*").alias(f"stream_{index}"))
            for index, df in enumerate(streams)
        )
    )


def demultiplex_batch(batch_df: DataFrame) -> list[DataFrame]:
    """Split a `multiplex_streams` batch into one DataFrame per stream, materializing it to avoid recomputation."""
    materialized = materialize_compressed(batch_df)
    return [
        materialized.filter(f"{name} IS NOT NULL").select(f"{name}.*")
        for name in materialized.columns
    ]


def default_checkpoint_dir(outputs: Outputs) -> str:
    """Return the checkpoint directory used when a job does not specify one."""
    return f"{outputs.path}/state"


def create_foreach_batch_job(
    stream_df: DataFrame,
    outputs: Outputs,
    process_batch: Callable[[DataFrame, int], object],
    read_result: Callable[[], DataFrame],
    checkpoint_dir: str | None = None,
    output_mode: str = "update",
) -> StreamJob:
    """Create a job that calls `process_batch` with each micro-batch of new or updated rows and its batch ID."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming disables adaptive query execution for its own plan, but the sink's joins need it to split skewed keys.
        aqe_settings = {_ADAPTIVE_SETTING: outputs.spark.conf.get(_ADAPTIVE_SETTING)}
        with settings(batch_df.sparkSession, aqe_settings), scratch_space():
            process_batch(batch_df, batch_id)

    def read_or_initialize_result() -> DataFrame:
        try:
            return read_result()
        except TableNotWrittenError:
            # No input has arrived yet. An empty batch creates the tables, and the first real batch supersedes it.
            run_batch(outputs.spark.createDataFrame([], stream_df.schema), 0)
            return read_result()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    job_settings = _CHAINED_UPDATE_SETTINGS if output_mode == "update" else {}
    return StreamJob(
        outputs,
        writer,
        checkpoint_dir or default_checkpoint_dir(outputs),
        read_or_initialize_result,
        job_settings,
    )


def create_file_sink_job(
    stream_df: DataFrame,
    outputs: Outputs,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Create a job that appends rows to the directory `name` using Spark's exactly-once file sink."""
    path = f"{outputs.path}/{name}"
    writer = (
        stream_df.writeStream.format(file_format)
        .partitionBy(list(partition_by))
        .option("path", path)
    )
    return StreamJob(
        outputs,
        writer,
        f"{path}_state",
        lambda: outputs.spark.read.load(path, file_format, stream_df.schema),
    )


def stage_stream(stream_df: DataFrame, staging_dir: str) -> tuple[StreamJob, DataFrame]:
    """Return a job that writes the stream to `staging_dir`, and a stream of the staged rows for downstream stages."""
    spark = stream_df.sparkSession
    fs, path = get_file_system(spark, f"{staging_dir}/changes")
    fs.mkdirs(path)
    staged_df = (
        create_stream_reader(spark)
        .schema(stream_df.schema)
        .parquet(f"{staging_dir}/changes")
    )
    return (
        create_file_sink_job(stream_df, Outputs(spark, staging_dir), "changes"),
        staged_df,
    )
