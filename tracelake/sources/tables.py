"""Input table readers. Each table is a Parquet file or directory named `<table>.parquet` inside a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tracelake.schema import SPAN_KEY, TABLE_SCHEMAS
from tracelake.skew import repartition_if_small, repartition_by_scan_size

MAX_BATCH_BYTES_SETTING = "spark.tracelake.maxBatchBytes"

# The snapshot source may be another job's output table, which has one subdirectory per batch.
_READ_OPTIONS = {"trace_snapshots": {"recursiveFileLookup": True}}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet", **_READ_OPTIONS.get(name, {})
    )


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader. A backlog is read as one batch, which is cheapest, unless the session caps batch size."""
    max_batch_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, None)
    reader = spark.readStream
    return (
        reader
        if max_batch_bytes is None
        else reader.option("maxBytesPerTrigger", max_batch_bytes)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # Using a glob lets the path match either a single file or a directory.
    return (
        create_stream_reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}", **_READ_OPTIONS.get(name, {}))
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded span events for parsing or grouping, repartitioning by span if the table is small."""
    return repartition_if_small(read_table(spark, data_dir, "span_events"), SPAN_KEY)


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw bodies, payloads or documents for parsing, repartitioning it if it is small."""
    raw_df = read_table(spark, data_dir, name)
    return repartition_if_small(raw_df, raw_df.columns[:1])


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded span events as a stream."""
    return stream_table(spark, data_dir, "span_events")


def stream_events_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream span events for parsing. If the table is currently small, repartition by buckets of consecutive record IDs."""
    record_bucket = F.shiftright("record_id", 11)
    return repartition_by_scan_size(
        read_table(spark, data_dir, "span_events"),
        stream_events(spark, data_dir),
        [record_bucket],
    )
