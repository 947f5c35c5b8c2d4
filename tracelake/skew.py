"""Utilities for data skew caused by hot keys, such as a daemon that never rotates its trace ID."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from tracelake.session import checkpoint, materialize

# Maximum rows per group for a single task: roughly one shuffle partition.
MAX_GROUP_ROWS = 250_000
MAX_GROUP_ROWS_SETTING = "spark.tracelake.maxGroupRows"

# Inputs totaling at most one default split count as small and get partitions of roughly `REPARTITION_BYTES`.
SMALL_INPUT_BYTES = 128 * 2**20
REPARTITION_BYTES = 2**18

Transform = Callable[[DataFrame], DataFrame]


def get_max_group_rows(df: DataFrame) -> int:
    """Return the session's limit on rows per group in a single task."""
    return int(df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS)))


def get_scan_bytes(scan_df: DataFrame) -> int:
    """Return the total input file size of a single-table scan."""
    return int(
        scan_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )


def repartition_if_small(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a small scan across cores by `keys`; return a larger scan unchanged.

    A table with a single row group would otherwise be parsed and pre-aggregated on one core. Since the whole input fits
    in one task, skew is not a concern, and grouping by `keys` then needs no further shuffle.
    """
    return repartition_by_scan_size(scan_df, scan_df, keys)


def repartition_by_scan_size(
    scan_df: DataFrame, df: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Like `repartition_if_small`, but use the size of `scan_df` for a `df` without size statistics, such as a stream."""
    scan_bytes = get_scan_bytes(scan_df)
    if scan_bytes > SMALL_INPUT_BYTES:
        return df
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(parallelism, 2 + scan_bytes // REPARTITION_BYTES), *keys)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `lookup_df` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, and a side just
    grouped by the same keys does not. Adding the keys' hash as a join key forces a new shuffle on both sides.
    """
    hash_expr = f"xxhash64({', '.join(keys)}) AS _key_hash"
    joined_df = df.selectExpr("*", hash_expr).join(
        lookup_df.selectExpr("*", hash_expr), ["_key_hash", *keys], how
    )
    return joined_df.drop("_key_hash")


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], small: Transform, large: Transform
) -> DataFrame:
    """Count the rows per group, then apply `small` to groups that fit in one task and `large` to the rest.

    The two transforms must be equivalent: group size affects only the execution strategy, never the result.
    """
    df = checkpoint(df)
    hot_keys_df = (
        df.groupBy(*keys)
        .count()
        .filter(f"count > {get_max_group_rows(df)}")
        .drop("count")
    )
    if hot_keys_df.isEmpty():
        return small(df)
    hot_keys_df = materialize(hot_keys_df)
    small_df = skew_safe_join(df, hot_keys_df, keys, "left_anti")
    large_df = skew_safe_join(df, hot_keys_df, keys, "left_semi")
    return small(small_df).unionByName(large(large_df))


def transform_with_single_shuffle(
    df: DataFrame, keys: Sequence[str], small: Transform, large: Transform | None = None
) -> DataFrame:
    """Like `transform_by_group_size`, for input that is cheap to rescan and steps that all group by `keys` or a superset.

    Groups that fit in one task are repartitioned by `keys` up front, so `small` needs no further shuffle. The rest go to
    `large` (`small` by default), which does its own shuffles. Group sizes are counted by key hash only.
    """
    hashed_df = df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _group")
    hot_hashes_df = materialize(
        hashed_df.groupBy("_group")
        .count()
        .filter(f"count > {get_max_group_rows(df)}")
        .drop("count")
    )
    if hot_hashes_df.isEmpty():
        return small(df.repartition(*keys))
    small_df, large_df = (
        hashed_df.join(hot_hashes_df, "_group", how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return small(small_df.repartition(*keys)).unionByName((large or small)(large_df))
