"""Wide rows are shuffled as little as possible, and a skewed trace is never sent to a single task."""

import re

from tests.compare import assert_same_rows, run_sql
from tests.rough_data import make_event
from tracelake.operators.retention import tail_sample
from tracelake.plans import ingest, storage
from tracelake.plans.definitions import get_reference_sql
from tracelake.session import settings
from tracelake.skew import transform_with_single_shuffle
from tracelake.sources.store import Outputs
from tracelake.sources.tables import read_events


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_chained_aggregations_share_one_shuffle_except_for_skewed_keys(
    spark, splitting
):
    def count_by_key(session):
        df = session.range(12).selectExpr(
            "CASE WHEN id < 8 THEN 'hot' WHEN id < 11 THEN 'cold' END AS key", "id"
        )
        return transform_with_single_shuffle(
            df, ["key"], lambda subset_df: subset_df.distinct().groupBy("key").count()
        )

    assert (
        count_shuffles(count_by_key(spark))
        == 1
        < count_shuffles(count_by_key(splitting))
    )
    assert (
        dict(count_by_key(spark).collect())
        == dict(count_by_key(splitting).collect())
        == {"hot": 8, "cold": 3, None: 1}
    )


def test_table_compresses_hex_ids_below_70_percent_of_raw_size(spark, tmp_path):
    Outputs(spark, str(tmp_path)).table("ids").write(
        spark.range(0, 5000, 1, 1).selectExpr("md5(string(id)) AS id")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 5000 * 32 * 0.7
    )


def test_tail_sampling_uses_broadcast_join_for_skewed_traces(splitting, rough_dir):
    with settings(splitting, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert re.search(
            "BroadcastHashJoin .* LeftAnti",
            get_physical_plan(tail_sample(read_events(splitting, rough_dir))),
        )
        sampled = storage.tail_sampling(splitting, rough_dir).toArrow()
    assert_same_rows(
        sampled, run_sql(rough_dir, get_reference_sql(storage.tail_sampling))
    )


def test_topic_encode_colocates_traces_and_returns_same_rows_with_skew_handling(
    spark, splitting, rough_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records_df = ingest.topic_encode(session, rough_dir)
    trace_by_record = dict(
        read_events(session, rough_dir).select("record_id", "trace_id").collect()
    )
    trace_files = {
        (trace_by_record[record_id], file)
        for record_id, file in records_df.selectExpr(
            "record_id", "input_file_name()"
        ).collect()
    }
    assert len(trace_files) == len(dict(trace_files))
    assert_same_rows(
        ingest.topic_encode(splitting, rough_dir).toArrow(), records_df.toArrow()
    )
