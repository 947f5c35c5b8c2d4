"""Test phrase counts and collocations against brute-force n-gram counting, including under heavy hash collisions."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    doc_sort_key,
    word_ngrams,
)
from tracelake.llm.collocations import (
    count_phrases,
    mine_collocations,
    rank_collocations,
)

_WORDS = [
    "New York",
    "new york times",
    "as well as",
    "É",
    "é",
    "la la la",
    "of",
    "the",
    "😀",
    "￿",
    "a b",
    "x",
]
_SEPARATORS = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]


def generate_phrase_text(seed):
    rng = random.Random(seed)
    return "".join(
        rng.choice(_WORDS) + rng.choice(_SEPARATORS) for _ in range(rng.randrange(80))
    )


DOCS = [
    *(
        (
            doc_id,
            generate_phrase_text(doc_id),
            ["en", "de", None, "und", ""][doc_id % 5],
        )
        for doc_id in range(100)
    ),
    *((doc_id, text, "xx") for doc_id, text in EDGE_CASE_DOCS),
    *[(7, "repeated row of the same id", "en")] * 40,
    (200, "...", "no words"),
]


def table(spark, docs):
    df = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    return df.selectExpr("*", "'x' AS weight", "'x' AS block", "'x' AS phrase")


def reference_counts(docs):
    counts, first_doc_ids = Counter(), {}
    for doc_id, text, lang in sorted(docs, key=lambda doc: doc_sort_key(doc[0])):
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for ngram in [()] * len(words) + [
                ngram for size in range(1, 5) for ngram in word_ngrams(words, size)
            ]:
                key = "und" if lang is None else lang, ngram
                counts[key] += 1
                first_doc_ids.setdefault(key, doc_id)
    return counts, first_doc_ids


def reference_collocations(docs, min_count, top):
    (counts, first_doc_ids), rows_by_lang = reference_counts(docs), {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, sub_ngram)
        for (lang, ngram), count in candidates.items()
        for size in range(2, len(ngram))
        for sub_ngram in word_ngrams(list(ngram), size)
        if 100 * count >= 80 * counts[lang, sub_ngram]
    }
    for lang, ngram in candidates.keys() - subsumed:
        count, split_counts = counts[lang, ngram], [
            (counts[lang, ngram[:k]], counts[lang, ngram[k:]])
            for k in range(1, len(ngram))
        ]
        n_left, n_right = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        row = (
            " ".join(ngram),
            count,
            n_left,
            n_right,
            counts[lang, ()],
            2_000_000 * count // (n_left + n_right),
            first_doc_ids[lang, ngram],
        )
        rows_by_lang.setdefault(lang, []).append(row)
    for lang, rows in rows_by_lang.items():
        rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:top], 1))


PLANS = {
    "as it is": {},
    "colliding": {"residue_bits": 2},
    "weighted and relayed": {"block_bytes": 3_000, "max_fan_out": 4},
}


@pytest.mark.parametrize("plan", PLANS)
def test_frequent_phrase_counts_are_exact(spark, plan):
    counts, first_doc_ids = reference_counts(DOCS)
    expected = [
        (lang, " ".join(ngram), len(ngram), n, first_doc_ids[lang, ngram])
        for (lang, ngram), n in counts.items()
        if n >= 5
    ]
    assert to_multiset(
        count_phrases(table(spark, DOCS), min_count=5, **PLANS[plan])
    ) == to_multiset(expected)


@pytest.mark.parametrize(("min_count", "top"), [(3, 40), (300, 2000)])
def test_collocations_match_reference(spark, min_count, top):
    expected = to_multiset(reference_collocations(DOCS, min_count, top))
    assert (
        expected
        and to_multiset(
            mine_collocations(table(spark, DOCS), min_count=min_count, top=top)
        )
        == expected
    )


def test_scores_are_exact_when_products_overflow_int64(spark):
    counts = {"": 2**63 - 1, "a": 2**62 + 3, "b": 2**62 + 1, "a b": 2**62 - 1}
    rows = [
        ("en", phrase, len(phrase.split()), count, 1)
        for phrase, count in counts.items()
    ]
    counts_df = spark.createDataFrame(
        rows,
        "lang string, phrase string, n_words int, count bigint, first_doc_id bigint",
    )
    assert rank_collocations(counts_df).select("phrase", "score").collect() == [
        ("a b", 999_999)
    ]


def test_handles_input_without_rows_words_or_lang_column(spark):
    assert mine_collocations(documents(spark, [])).collect() == []
    assert mine_collocations(documents(spark, [(1, None), (2, " . ")])).collect() == []
    actual_df = mine_collocations(documents(spark, [(1, "Ad hoc, " * 30)], "count"))
    assert actual_df.collect() == [("und", 1, "ad hoc", 30, 30, 30, 60, 1_000_000, 1)]
