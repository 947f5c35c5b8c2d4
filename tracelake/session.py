"""Spark session configuration, the cluster's shared directory, and persistence of intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    # JSON with duplicate keys is still well-formed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge a hot span's session windows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Keep streaming state off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A Python worker uses several times its Arrow batch size in memory, and document or payload batches would reach 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# For sessions not shared with other workloads. IDs are lowercased on every row, and only the JVM's built-in case mapping
# has an ASCII fast path.
DEDICATED_SETTINGS = {"spark.sql.icu.caseMappings.enabled": "false"}

_cleanup_stack: ContextVar[ExitStack] = ContextVar("scratch")


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply any `DEFAULT_SETTINGS` that are not already set. Called by jobs, never by readers or operators."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, chosen: Mapping[str, object]) -> Iterator[None]:
    """Override the session config with `chosen`, restoring the previous values on exit."""
    with ExitStack() as restore_stack:
        for key, value in chosen.items():
            previous = spark.conf.get(key, None)
            restore_stack.callback(
                partial(spark.conf.unset, key)
                if previous is None
                else partial(spark.conf.set, key, previous)
            )
            spark.conf.set(key, value)
        yield


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp directory, deleted on exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tracelake-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tracelake-{purpose}-{uuid.uuid4().hex}"


def get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    """Look up a JVM class by fully qualified name. Chained attribute access would search the classpath per package."""
    return getattr(spark._jvm, class_name)


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def _use_cleanup_stack(releases: ExitStack) -> Iterator[None]:
    token = _cleanup_stack.set(releases)
    try:
        yield
    finally:
        _cleanup_stack.reset(token)


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, clean up only the data that `checkpoint`, `materialize` and `cache_scoped` created inside this block."""
    with ExitStack() as cleanup_stack, _use_cleanup_stack(cleanup_stack):
        yield


def _register_cleanup(callback: Callable[..., object], *args: object) -> None:
    _cleanup_stack.get(ExitStack()).callback(callback, *args)


def _register_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    fs, path = get_file_system(spark, temp_dir)
    _register_cleanup(fs.delete, path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute `df` once for reuse, as a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_temp_dir(
        df.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike `checkpoint`, this gives the optimizer accurate size statistics.

    Use this in loops: a checkpoint inherits its plan's size estimate, which is squared by every self-join.
    """
    path = new_temp_path(df.sparkSession, "stage")
    df.write.parquet(path, compression=compression)
    _register_temp_dir(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_event_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for events: the session's if set, otherwise zstd, as Snappy cannot compress hex IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize `df` with the event codec. Intended for DataFrames with roughly one row per event."""
    return materialize(df, get_event_codec(df.sparkSession))


def cache_scoped(df: DataFrame) -> DataFrame:
    """Cache `df` until the enclosing `scratch_space` exits. Suited to micro-batches; lost partitions are recomputed."""
    _register_cleanup(df.unpersist)
    return df.persist()


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` to `df` in order, materializing each result and deleting it once the next is written."""
    previous_cleanup = ExitStack()
    for step in steps:
        _register_cleanup((step_cleanup := ExitStack()).close)
        with previous_cleanup, scratch_space():
            result_df = step(df)
            with _use_cleanup_stack(step_cleanup):
                df = materialize(result_df)
        previous_cleanup = step_cleanup
    return df


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
