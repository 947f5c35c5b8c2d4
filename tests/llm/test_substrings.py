"""Test substring deduplication against a brute-force reference that groups every window."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    replace_words,
    generate_text,
    doc_sort_key,
    word_ngrams,
    split_words,
)
from tracelake.llm.sharding import MAX_FAN_OUT, shards_per_address
from tracelake.llm.substrings import (
    SHARD_BYTES,
    count_min_estimate,
    remove_repeated_passages,
)

PASSAGE = generate_text(0, 55)
DOCS = [
    *(
        (
            doc_id,
            f"{generate_text(doc_id, doc_id)}\n{PASSAGE}  {generate_text(-doc_id - 99, 20)}",
        )
        for doc_id in range(5, 40)
    ),
    (40, replace_words(PASSAGE, 13, 26)),
    (41, f"{generate_text(41, 13)} again {generate_text(41, 13)}"),
    (42, generate_text(41, 12)),
    (43, generate_text(41, 13)),
    (44, "la " * 14),
    *EDGE_CASE_DOCS,
]


def reference_substring_dedup(docs, window):
    first_doc_keys = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc_sort_key(doc[0])):
        for ngram in word_ngrams(split_words(text), window):
            first_doc_keys.setdefault(ngram, doc_sort_key(doc_id))
    for doc_id, text in docs:
        words = split_words(text)
        duplicate_starts = (
            start
            for start, ngram in enumerate(word_ngrams(words, window))
            if first_doc_keys[ngram] < doc_sort_key(doc_id)
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        ), len(words), len(removed_positions)


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (13, {}),
        (13, {"block_bytes": 2**14, "shard_bytes": 2**14, "sketch_width_bits": 4}),
        (
            13,
            {
                "block_bytes": 2**13,
                "shard_bytes": 2**14,
                "sketch_width_bits": 16,
                "max_fan_out": 4,
            },
        ),
        (2, {}),
    ],
    ids=["default", "saturated sketch", "relays", "short window"],
)
def test_dedup_matches_reference(spark, window, sizes):
    deduped_df = remove_repeated_passages(
        documents(spark, DOCS, "block", "n_words", "removed"), window, **sizes
    )
    assert to_multiset(deduped_df.drop("removed")) == to_multiset(
        reference_substring_dedup(DOCS, window)
    )


def test_duplicate_rows_exceeding_block_size_are_processed_once(spark, capsys):
    docs = [*DOCS, *[(None, DOCS[3][1]), (2, DOCS[9][1]), (3, None), (3, "")] * 300]
    deduped_df = remove_repeated_passages(documents(spark, docs), block_bytes=2**16)
    assert to_multiset(deduped_df.drop("removed")) == to_multiset(
        reference_substring_dedup(docs, 13)
    )
    deduped_df.explain()
    assert "partial_first(text" in capsys.readouterr().out


def test_fan_out_stays_bounded_as_shard_count_grows():
    for n_shards in (1, MAX_FAN_OUT, MAX_FAN_OUT + 1, 100 * 2**40 // SHARD_BYTES):
        span = shards_per_address(n_shards)
        assert span <= MAX_FAN_OUT and n_shards <= span * (
            MAX_FAN_OUT if span == 1 else span
        )


def test_removed_spans_report_word_offset_and_length(spark):
    docs_df = documents(
        spark, [(1, PASSAGE), (2, f"new words {replace_words(PASSAGE, 20)}")]
    )
    removed_spans = {
        row.doc_id: list(map(tuple, row.removed))
        for row in remove_repeated_passages(docs_df).collect()
    }
    assert removed_spans == {1: [], 2: [(2, 20), (23, 34)]}


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    keys = np.random.default_rng(0).integers(2**32, size=8_000, dtype=np.uint32)
    keys = np.concatenate([keys, keys[:500]])
    exact_counts = np.array(list(map(Counter(keys.tolist()).get, keys.tolist())))
    estimates = count_min_estimate(keys, np.ones(len(keys), np.uint8), width_bits=16)
    assert (estimates >= exact_counts).all() and (
        estimates[exact_counts == 1] > 1
    ).mean() < 0.01


@pytest.mark.parametrize("max_fan_out", [MAX_FAN_OUT, 4], ids=["direct", "relays"])
def test_texts_are_shuffled_once(spark, sample_dir, capsys, max_fan_out):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), max_fan_out=max_fan_out
    )
    deduped_df.collect()
    deduped_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
