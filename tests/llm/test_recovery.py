"""Test that operators return the same rows when part of each shuffle's output is lost and recomputed."""

from functools import partial

import pytest

from tests.llm.corpus import to_multiset
from tracelake.llm import (
    alignment,
    collocations,
    jobs,
    lines,
    simhash,
    substrings,
    urls,
)


def judge_urls(pages):
    return urls.apply_url_rules(
        pages.drop("html"), urls.create_rule_table(pages.sparkSession, jobs.URL_RULES)
    )


def score_links(docs):
    tokenizer_pair = alignment.TokenizerPair(
        *map(jobs.tokenizer_file, (jobs.BYTE_LEVEL_FILE, jobs.PIECES_FILE))
    )
    scored_df = alignment.score_links(
        alignment.align_tokens(docs, tokenizer_pair),
        tokenizer_pair,
        max_shared_pairs=100,
    )
    return scored_df.select("doc_id", "n_best", "count_sum")


OPERATORS = {
    "alignment": ("documents", score_links),
    "collocations": ("documents", collocations.count_phrases),
    "lines": ("documents", lines.drop_recurring_lines),
    "simhash": ("documents", simhash.drop_near_duplicates),
    "substrings": ("documents", substrings.remove_repeated_passages),
    "substrings through relays": (
        "documents",
        partial(substrings.remove_repeated_passages, max_fan_out=4),
    ),
    "urls": ("pages", judge_urls),
}


def count_map_outputs(tracker):
    """Return the number of available map outputs for each shuffle ID."""
    shuffle_ids = map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
    return {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in shuffle_ids
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_recomputing_lost_shuffle_output_returns_same_rows(
    spark, sample_dir, tmp_path, name
):
    table, operator = OPERATORS[name]
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    jobs.read_table(spark, sample_dir, table).repartition(3).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    result_df = operator(jobs.read_table(spark, str(tmp_path), table)).drop("removed")
    existing_outputs = count_map_outputs(tracker)
    expected = to_multiset(result_df)
    complete_outputs = {
        shuffle_id: n
        for shuffle_id, n in count_map_outputs(tracker).items()
        if shuffle_id not in existing_outputs and n
    }
    for shuffle_id in complete_outputs:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    assert not complete_outputs.items() & count_map_outputs(tracker).items()
    assert to_multiset(result_df) == expected
    assert complete_outputs.items() & count_map_outputs(tracker).items()
