"""Test line deduplication on injected boilerplate and against a pure-Python reference."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    generate_text,
    doc_sort_key,
    split_words,
)
from tracelake.llm import jobs
from tracelake.llm.lines import drop_recurring_lines


def reference_line_dedup(docs, min_documents=5):
    def mask_fields(tokens, is_field):
        masked = tuple(
            None if is_field(pos, token) else token for pos, token in enumerate(tokens)
        )
        return masked if 2 * masked.count(None) <= len(masked) else tuple(tokens)

    def infer_template(pattern):
        supports = [
            support[len(pattern), pattern[:2], pos, token]
            for pos, token in enumerate(pattern)
        ]
        sorted_supports = sorted(supports[2:], reverse=True) or [0]
        cutoff = sorted_supports[math.ceil(Fraction(3, 5) * len(sorted_supports)) - 1]
        return mask_fields(pattern, lambda pos, _: pos >= 2 and supports[pos] < cutoff)

    lines = [
        (doc_id, line)
        for doc_id, text in docs
        for line in (text or "").split("\n")
        if split_words(line)
    ]
    patterns = {
        line: mask_fields(split_words(line), lambda _, token: re.search("[0-9]", token))
        for _, line in lines
    }
    occurrences = (patterns[line] for _, line in lines)
    support = Counter(
        (len(pattern), pattern[:2], pos, token)
        for pattern in occurrences
        for pos, token in enumerate(pattern)
    )
    templates = {line: infer_template(pattern) for line, pattern in patterns.items()}
    doc_keys_by_template = defaultdict(set)
    for doc_id, line in lines:
        doc_keys_by_template[templates[line]].add(doc_sort_key(doc_id))
    for doc_id, text in docs:
        doc_lines = [
            (line, doc_keys_by_template[templates.get(line)])
            for line in (text or "").split("\n")
        ]
        retained_lines = [
            line
            for line, doc_keys in doc_lines
            if len(doc_keys) < min_documents or doc_sort_key(doc_id) == min(doc_keys)
        ]
        yield doc_id, text and "\n".join(retained_lines), sum(
            bool(doc_keys) for _, doc_keys in doc_lines
        ), len(doc_lines) - len(retained_lines)


def make_boilerplate_lines(doc_id):
    return [
        "Accept  all cookies " if doc_id % 2 else "Accept all\tcookies",
        f"{doc_id * 37} people viewed this page on 2024-0{doc_id}-11",
        f"This story was sent in by {generate_text(doc_id, 1)} and edited for length",
    ]


def make_content_lines(doc_id):
    below_threshold_lines = ["Shared by four"] * 2 if doc_id < 5 else []
    return [
        generate_text(doc_id, 30),
        "",
        f"The first {generate_text(20 + doc_id, 6)}",
        f"{doc_id} {doc_id + 1} kg",
        *below_threshold_lines,
    ]


DOCS = [
    (
        doc_id,
        "\n".join(
            [
                make_boilerplate_lines(doc_id)[0],
                *make_content_lines(doc_id),
                *make_boilerplate_lines(doc_id)[1:],
            ]
        ),
    )
    for doc_id in range(1, 8)
]


def test_removes_templated_boilerplate_and_preserves_content(spark):
    deduped_df = drop_recurring_lines(documents(spark, DOCS), keep_first=False)
    assert to_multiset(deduped_df.drop("n_lines")) == to_multiset(
        (doc_id, "\n".join(make_content_lines(doc_id)), 3) for doc_id, _ in DOCS
    )


@pytest.mark.parametrize("n_partitions", [1, 16], ids=["ordinary leaves", "hot leaves"])
def test_edge_case_rows_match_reference(spark, n_partitions):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
    docs = [
        *DOCS,
        *EDGE_CASE_DOCS,
        *[(None, DOCS[0][1]), (0, "Accept all cookies"), (8, "Accept all cookies")] * 2,
    ]
    conflicting_cols = ["doc", "dropped", "lines", "doc_rank"]
    deduped_rows = drop_recurring_lines(
        documents(spark, docs, "n_lines", *conflicting_cols)
    ).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in deduped_rows
    ) == to_multiset(reference_line_dedup(docs))
    assert all(row[name] == name for row in deduped_rows for name in conflicting_cols)
    assert {(row.doc_id, row.text) for row in deduped_rows} >= {
        (0, "Accept all cookies"),
        (8, ""),
        (9001, None),
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample(spark, sample_dir):
    docs = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(jobs.line_dedup(spark, sample_dir)) == to_multiset(
        reference_line_dedup(docs)
    )
