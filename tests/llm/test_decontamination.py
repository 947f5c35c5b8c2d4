"""Test benchmark decontamination against a brute-force comparison of every document with every benchmark item."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    replace_words,
    generate_text,
    word_ngrams,
)
from tracelake.llm import decontamination, jobs
from tracelake.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from tracelake.session import settings

ITEMS = [
    (size, generate_text(size, size))
    for size in (3, 5, 6, 9, 14, 19, 30, 36, 37, 64, 150, 400)
]
EDGE_CASE_ITEMS = [
    (1000, None),
    (1001, ""),
    (1002, "?!"),
    (None, ITEMS[5][1]),
    ITEMS[5],
    (19, generate_text(9010, 40)),
]


def generate_contaminated_docs():
    rng = random.Random(0)
    for i in range(240):
        size, text = ITEMS[i % len(ITEMS)]
        passage = replace_words(
            text, *rng.sample(range(size), rng.randrange(2 + size // 15))
        )
        yield i, f"{generate_text(500 + i, rng.choice([0, 9, 300, 4000]))} {passage}\n{generate_text(800 + i, rng.randrange(40))}"
    words = ITEMS[-2][1].split()
    yield 300, f"{' '.join(words[:75])} {generate_text(1, 3000)} {' '.join(words[75:])}"
    yield 301, "«" + ITEMS[6][1].upper().replace(" ", ",\n") + "»"


def reference_matches(docs, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").casefold())

    item_words = [(item_id, tokenize(text)) for item_id, text in set(items)]
    item_shingles = [
        (item_id, set(word_ngrams(words, min(5, len(words)))))
        for item_id, words in item_words
        if words
    ]
    sizes = {len(shingle) for _, shingles in item_shingles for shingle in shingles}
    for doc_id, text in docs:
        doc_shingles = {
            shingle for size in sizes for shingle in word_ngrams(tokenize(text), size)
        }
        containments = (
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
        )
        yield doc_id, frozenset(match for match in containments if match[1] >= 0.8)


def create_benchmark_df(spark, items):
    return (
        spark.createDataFrame(items, "item_id bigint, text string")
        .coalesce(2)
        .selectExpr("*", "'extra' AS weight")
    )


@pytest.mark.parametrize(
    "plan", [{}, {"max_index_bytes": 8_000}], ids=["one index", "blocks"]
)
def test_find_contamination_matches_reference(spark, plan):
    docs = [*generate_contaminated_docs(), *EDGE_CASE_DOCS]
    items = ITEMS + EDGE_CASE_ITEMS
    docs_df = documents(spark, docs, "matches", "doc", "digest")
    rows = find_contamination(
        docs_df, create_benchmark_df(spark, items), **plan
    ).collect()
    assert to_multiset(
        (row.doc_id, frozenset(map(tuple, row.matches))) for row in rows
    ) == to_multiset(reference_matches(docs, items))
    assert all(
        row.contaminated == bool(row.matches)
        and len(set(row.matches)) == len(row.matches)
        for row in rows
    )
    assert {300, 301, 9010} < {
        row.doc_id for row in rows if row.contaminated and row.digest == "digest"
    }


@pytest.mark.parametrize("n_own_words", [2, 6, 12, 40])
def test_search_matches_reference_when_items_share_prompt(n_own_words):
    rng = random.Random(n_own_words)
    items = [
        (item_id, f"{generate_text(7000, 24)} {generate_text(item_id, n_own_words)}")
        for item_id in range(200)
    ]
    passages = (
        replace_words(text, *rng.sample(range(24 + n_own_words), item_id % 4))
        for item_id, text in items[:80]
    )
    docs = [
        (i, f"{generate_text(500 + i, 60)} {passage} {generate_text(800 + i, 30)}")
        for i, passage in enumerate(passages)
    ]
    index = BenchmarkIndex(
        {text.encode(): [item_id] for item_id, text in items}, 5, 0.8
    )
    matches = index.search([text.encode() for _, text in docs])
    assert list(enumerate(map(frozenset, matches))) == list(
        reference_matches(docs, items)
    ) and any(matches)


def test_shared_prompt_alone_produces_no_candidates():
    prompt = generate_text(7000, 24)
    index = BenchmarkIndex(
        {f"{prompt} {generate_text(i, 14)}".encode(): [i] for i in range(1_000)}, 5, 0.8
    )
    texts = [
        f"{generate_text(8000, 90)} {prompt} {suffix}".encode()
        for suffix in ("and no question", generate_text(5, 14))
    ]
    candidates = index.candidates(texts)
    assert (
        list(candidates) == [(1, 5)]
        and 5 in candidates[1, 5]
        and len(candidates[1, 5]) < 10
    )


def test_clean_rows_stay_unchanged(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCS, (1, f"{generate_text(1, 50)} {ITEMS[6][1]}")],
        "contaminated",
    )
    assert to_multiset(
        drop_contaminated(docs_df, create_benchmark_df(spark, ITEMS))
    ) == to_multiset((*doc, "contaminated") for doc in EDGE_CASE_DOCS)


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        drop_contaminated(
            documents(spark, []), create_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_DOCS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_DOCS)


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    tables = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    docs, items = ([row[:2] for row in table.collect()] for table in tables)
    expected = [
        (doc_id, bool(matches), len(matches))
        for doc_id, matches in reference_matches(docs, items)
    ]
    assert to_multiset(
        jobs.benchmark_decontamination(spark, sample_dir).drop("containment", "items")
    ) == to_multiset(expected)
    assert any(contaminated for _, contaminated, _ in expected)


@pytest.mark.parametrize("n_bits", [1, 21])
def test_source_join_shuffles_only_candidate_rows(spark, monkeypatch, n_bits):
    monkeypatch.setattr(decontamination, "_ID_FILTER_BITS", n_bits)
    stripped_docs = [(doc_id, generate_text(9100 + doc_id, 20)) for doc_id in range(30)]
    source_df = documents(
        spark, [(0, f"{stripped_docs[0][1]}\n{ITEMS[6][1]}"), *stripped_docs[1:]]
    )
    benchmark_df = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    clean_docs = [
        *stripped_docs[1:],
        stripped_docs[1],
        (0, "another text of that id"),
        (None, None),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual_df = decontamination.drop_contaminated_at_source(
            documents(spark, [stripped_docs[0], *clean_docs]), source_df, benchmark_df
        )
        assert re.search(
            "BroadcastHashJoin .* LeftSemi",
            actual_df._jdf.queryExecution().executedPlan().toString(),
        )
        assert to_multiset(actual_df) == to_multiset(clean_docs)
