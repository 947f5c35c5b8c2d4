"""Kafka source and sink. Connecting to a broker requires the `spark-sql-kafka` package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.functions.sql import alias_exprs
from tracelake.session import apply_default_settings

MAX_PARTITIONS = 2**16


def to_topic_records(messages_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the `topic_records` schema.

    Record IDs are unique and increase within a partition. Jobs need no global order, as a trace stays on one partition.
    """
    return messages_df.selectExpr(
        *alias_exprs(
            record_id=f"`offset` * {MAX_PARTITIONS} + `partition`",
            received_at="`timestamp`",
            partition_no="`partition`",
            record_key="coalesce(CAST(key AS string), '')",
            payload="value",
        )
    )


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    *,
    streaming: bool = True,
    **options: str,
) -> DataFrame:
    """Read the binary event topic from the earliest offset as `topic_records`."""
    reader = (
        apply_default_settings(spark).readStream
        if streaming
        else apply_default_settings(spark).read
    )
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
    }
    return to_topic_records(reader.format("kafka").options(**kafka_options).load())


def to_kafka_messages(
    df: DataFrame, key: str, value: str = "to_json(struct(*))"
) -> DataFrame:
    """Convert rows to the schema of Spark's Kafka sink. The message value defaults to the whole row as JSON."""
    return df.selectExpr(*alias_exprs(key=f"CAST({key} AS string)", value=value))


def write_topic(
    messages_df: DataFrame, servers: str, topic: str, **options: str
) -> None:
    """Publish a batch of messages with at-least-once delivery."""
    messages_df.write.format("kafka").options(
        **{"kafka.bootstrap.servers": servers, "topic": topic, **options}
    ).save()
