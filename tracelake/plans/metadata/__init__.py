"""Jobs that process the free-form metadata clients attach to events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import metadata, protocol, users
from tracelake.plans import job
from tracelake.sources.store import Outputs
from tracelake.sources.tables import read_events, read_raw_table


@job
def metadata_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse event metadata into a typed table with one column per documented key."""
    return (
        Outputs(spark, out_dir)
        .table("metadata")
        .write(metadata.extract_typed_columns(read_events(spark, data_dir)))
        .read()
    )


@job
def metadata_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate event metadata against the documented rules for format, signals, methods and body size."""
    return metadata.find_rule_violations(read_events(spark, data_dir))


@job
def metadata_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the metadata keys that clients send, including their formats and value types."""
    return metadata.profile_keys(read_events(spark, data_dir))


@job
def header_propagation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per service that spans use the trace and parent IDs propagated in request headers."""
    return protocol.check_header_propagation(read_events(spark, data_dir))


@job
def user_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve co-occurring user IDs, emails and devices into identities, for trace lookup by any identifier."""
    return users.resolve_identities(read_events(spark, data_dir))
