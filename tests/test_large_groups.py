"""Tests for skew handling. Groups too large for one task use a separate code path, and results must not change when
the size limit is set very low.
"""

import pytest
from tracelake.plans import streams, trees
from tracelake.plans.definitions import get_reference_sql
from tracelake.session import apply_default_settings
from tracelake.skew import (
    MAX_GROUP_ROWS_SETTING,
    transform_by_group_size,
    skew_safe_join,
)


def test_only_groups_over_limit_use_large_group_path(splitting):
    limit = int(splitting.conf.get(MAX_GROUP_ROWS_SETTING))
    df = splitting.range(2 * limit + 1).selectExpr(
        f"IF(id < {limit}, 'at the limit', 'over it') AS key"
    )
    routed_df = transform_by_group_size(
        df,
        ["key"],
        lambda small_df: small_df.selectExpr("key", "'small' AS path"),
        lambda large_df: large_df.selectExpr("key", "'large' AS path"),
    )
    assert sorted(routed_df.collect()) == [("at the limit", "small")] * limit + [
        ("over it", "large")
    ] * (limit + 1)


def test_skew_safe_join_triggers_aqe_skew_join_against_aggregate(spark):
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 512) AS payload"
    )
    joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
