"""Test the corpus jobs against their reference SQL, and the pipeline end to end."""

from functools import partial

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, to_multiset, documents, generate_text
from tracelake.llm import bpe, decontamination, jobs, quality
from tracelake.session import materialize, materialize_steps

QUESTION = generate_text(77, 30)
FOOTER = "Thank you for reading issue {} of the gazette"
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(1, 8)]
DOCS = [
    *((doc_id, f"{text}\n{FOOTER.format(doc_id)}") for doc_id, text in CLEAN_DOCS),
    (0, CLEAN_DOCS[1][1].replace(" ", " ### ")),
    (20, CLEAN_DOCS[2][1].capitalize()),
    (21, f"{generate_text(21, 200)} {QUESTION} {generate_text(22, 200)}"),
    *((doc_id, CLEAN_DOCS[3][1]) for doc_id in range(30, 36)),
    *EDGE_CASE_DOCS,
]


def write_tables(spark, data_dir, docs, *conflicting_cols, item=QUESTION):
    docs_df = documents(spark, docs, *conflicting_cols).selectExpr(
        "*", "CAST(NULL AS string) AS lang", "-1L AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [jobs.substring_dedup, jobs.url_filter, jobs.phrase_collocations]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            job(spark, sample_dir).toArrow(),
            connection.sql(jobs.get_reference_sql(job)).to_arrow_table(),
        )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        DOCS,
        "kept",
        "n_dropped",
        "doc",
        "fingerprint",
        "matches",
        "token_ids",
    )
    docs_df, dropped_ids = jobs.read_table(spark, data_dir, "documents"), []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(run_stage(spark, docs_df, data_dir))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.filter("doc <> 'doc' OR n_dropped <> 'n_dropped'").isEmpty()
        )
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in to_multiset(docs_df.select("doc_id"))
                - to_multiset(filtered_df.select("doc_id"))
            }
        )
        docs_df = filtered_df
    low_quality_ids = {0, 9001, 9002, 9003, 9004, 9006, 9007, None, -(2**63)}
    assert dropped_ids == [low_quality_ids, set(range(30, 36)), {20, None, 9010}, {21}]
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    token_by_rank = {
        rank: token
        for token, rank in bpe.read_ranks(
            jobs.tokenizer_file(jobs.BPE_RANKS_FILE)
        ).items()
    }
    rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    decoded_texts = {
        row.doc_id: bpe.decode_ids(
            np.frombuffer(row.token_ids, "<u4"), token_by_rank
        ).decode()
        for row in rows
    }
    assert all(row.round_trip for row in rows) and decoded_texts.items() >= {
        DOCS[0],
        *CLEAN_DOCS[1:],
    }
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(rows)


@pytest.mark.parametrize(("no", "n_rows"), [(1, 16), (2, 10), (3, 16), (4, 16)])
def test_downstream_stage_handles_edge_cases_in_isolation(spark, tmp_path, no, n_rows):
    data_dir = write_tables(spark, tmp_path, EDGE_CASE_DOCS)
    docs_df = jobs.read_table(spark, data_dir, "documents")
    assert (
        len(corpus_pipeline.STAGES[no][1](spark, docs_df, data_dir).collect()) == n_rows
    )


def run_filter_stages(spark, data_dir):
    filters = [
        partial(run_stage, spark, sf_dir=data_dir)
        for _, run_stage in corpus_pipeline.STAGES[:-1]
    ]
    return materialize_steps(jobs.read_table(spark, data_dir, "documents"), filters)


def test_line_dedup_does_not_mask_contamination_or_leave_short_docs(spark, tmp_path):
    shared_line = "Which of the following is the best answer to the question above?"
    item = f"{generate_text(50, 12)}\n{shared_line}\n{generate_text(51, 12)}"
    earlier_docs = [
        (doc_id, f"{generate_text(doc_id, 80)}\n{shared_line}")
        for doc_id in range(1, 6)
    ]
    contaminated_doc = (6, f"{generate_text(6, 80)}\n{item}")
    same_id_doc = (6, generate_text(60, 80))
    short_doc = (7, f"{shared_line}\nof the rest")
    filtered_df = run_filter_stages(
        spark,
        write_tables(
            spark,
            tmp_path,
            [*earlier_docs, contaminated_doc, same_id_doc, short_doc],
            item=item,
        ),
    )
    deduped_docs = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(2, 6)]
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        [earlier_docs[0], *deduped_docs, same_id_doc]
    )


def test_filtered_sample_has_no_low_quality_or_contaminated_docs(spark, samples):
    data_dir = str(samples / "sf0.1")
    tables = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    filtered_df = run_filter_stages(spark, data_dir)
    assert filtered_df.count() == quality.drop_low_quality(filtered_df).count() > 7_000
    assert (
        decontamination.find_contamination(*tables)
        .filter("contaminated")
        .join(filtered_df, "doc_id")
        .isEmpty()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
