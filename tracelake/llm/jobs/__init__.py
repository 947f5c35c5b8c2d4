"""Corpus jobs. Each applies one operator with its production settings to a full table in a data directory.

The directory contains `documents.parquet` (doc_id, text), `pages.parquet` (page_id, url, html) and `benchmark.parquet`
(item_id, text). Jobs that can be expressed in SQL have a reference query in this package, named `<job>.sql`.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake import session
from tracelake.functions.sql import alias_exprs
from tracelake.llm import (
    alignment,
    bpe,
    collocations,
    decontamination,
    html,
    licenses,
    lines,
    quality,
    simhash,
    substrings,
    token_counts,
    urls,
)

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"

URL_RULES = (
    (urls.BLOCK, "net/"),
    (urls.ALLOW, "example.net/en/"),
    (urls.BLOCK, "example.com/de/"),
    (urls.ALLOW, "org/fr/"),
)

# Limit the Arrow batches of text sent to Python workers by byte size as well as row count.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply default settings for corpus jobs without overriding values already set on the session."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return session.apply_default_settings(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read a Parquet input table."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file, by default under TOKENIZER_DIR. Executors do not need access to it."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, as an argument or in TOKENIZER_DIR"
        )
    return Path(directory, name)


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the job's DuckDB reference query, or None if it has no SQL equivalent."""
    sql_file = resources.files(__name__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, pass/fail status and failed quality rules."""
    return quality.evaluate_quality(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *alias_exprs(failed_rules="array_join(failed_rules, ',')"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate connected component."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        *alias_exprs(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    vocabulary = token_counts.read_vocabulary(
        tokenizer_file(PIECES_FILE, tokenizer_dir)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "n_tokens")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents. Return total and removed word counts and the remaining text's hash."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", *alias_exprs(kept_sha256="sha2(text, 256)")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the notice count and highest containment score."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *alias_exprs(
            licenses="array_join(licenses, ',')",
            n_notices="CAST(size(notices) AS bigint)",
            containment="array_max(notices.containment)",
        ),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    extracted = html.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", *alias_exprs(n_chars="CAST(length(text) AS bigint)")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count, highest containment and matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        *alias_exprs(
            n_items="CAST(size(matches) AS bigint)",
            containment="coalesce(array_max(matches.containment), 0D)",
            items="concat_ws(',', CAST(matches.item_id AS array<string>))",
        ),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 hashes of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(tokenizer_file(BPE_RANKS_FILE, tokenizer_dir))
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks
    ).selectExpr(
        "doc_id",
        "n_tokens",
        *alias_exprs(
            ids_sha256="sha2(token_ids, 256)", decoded_sha256="sha2(decoded, 256)"
        ),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching URL rule and allow/block decision."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(pages, urls.create_rule_table(spark, URL_RULES)).drop(
        "url"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring lines removed, plus its total and removed line counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_recurring_lines(docs)


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers. Return counts, link frequencies and a hash of the groups."""
    pair = alignment.TokenizerPair(
        *(
            tokenizer_file(name, tokenizer_dir)
            for name in (BYTE_LEVEL_FILE, PIECES_FILE)
        )
    )
    aligned = alignment.align_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), pair
    )
    hashed = aligned.withColumn(
        "groups_sha256", F.expr("IF(n_groups = 0, '', sha2(groups, 256))")
    )
    scored = alignment.score_links(hashed.drop("text", "groups"), pair)
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked two- to four-word collocations per language, with the counts used to score them."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
