"""Corpus preprocessing pipeline: quality filtering, line dedup, near-duplicate removal, decontamination and BPE.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the input table directory. A stage consumes the
full output of the previous stage, and every stage except the last preserves the columns of `docs`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import bpe, decontamination, jobs, lines, quality, simhash
from tracelake.llm.rows import unused_column_name
from tracelake.session import materialize_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules. Null and empty texts are dropped.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and empty input yields
    empty output. Other columns pass through unchanged, regardless of name.
    """
    return quality.drop_low_quality(docs)


def strip_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines from each document and recompute `n_chars`.

    Modified documents must pass the quality rules again, which filters out stubs. Null and empty texts are kept as is.
    Long texts are not truncated, duplicate rows get the same result, and empty input yields empty output. Other columns
    pass through unchanged, regardless of name.
    """
    jobs.configure_session(spark)
    # Nest the input columns in a struct to avoid name collisions with the columns the operator adds.
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("doc")
    )
    doc = F.col("doc").withField("text", F.col("text"))
    modified_col = unused_column_name(docs)
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    stripped_df = lines.drop_recurring_lines(nested_df).select(
        F.inline(F.array(doc)), F.expr(f"n_dropped > 0 AS {modified_col}")
    )
    return quality.drop_low_quality(stripped_df, only_if=modified_col).drop(
        modified_col
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each near-duplicate cluster and one copy of duplicate rows.

    Null and empty texts form a single cluster. Long texts are not truncated, and empty input yields empty output. Other
    columns pass through unchanged, regardless of name.
    """
    jobs.configure_session(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose current text, or original text in the `documents` table, contains a `benchmark` item.

    Null and empty texts never match. Long texts are searched in full, duplicate rows get the same result, and empty
    input yields empty output. Other columns pass through unchanged, regardless of name.
    """
    source_df, benchmark_df = (
        jobs.read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    prefiltered_df = decontamination.drop_contaminated_at_source(
        docs, source_df, benchmark_df
    )
    return decontamination.drop_contaminated(prefiltered_df, benchmark_df)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed `token_ids`, token count and round-trip verification flag.

    Null and empty texts produce no tokens. Long texts are not truncated, duplicate rows are preserved, and empty input
    yields empty output. Input columns other than `doc_id` are dropped.
    """
    jobs.configure_session(spark)
    ranks = bpe.read_ranks(jobs.tokenizer_file(jobs.BPE_RANKS_FILE))
    return bpe.encode(docs.select("doc_id", "text"), ranks, verify=True).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_recurring_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each intermediate result is kept until the next is materialized."""
    *filters, final_stage = (
        partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in STAGES
    )
    return final_stage(
        materialize_steps(jobs.read_table(spark, sf_dir, "documents"), filters)
    )
