"""Test SimHash grouping and BK-tree search against brute-force pairwise comparison."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    replace_words,
    generate_text,
    word_ngrams,
    split_words,
)
from tracelake.llm import bk_tree, jobs, simhash

NEAR_DUPLICATES = [
    (100 * seed + i, replace_words(generate_text(seed, 300), *range(i, 8 * i, 7)))
    for seed in range(4)
    for i in range(25)
]
DOCS = [
    *NEAR_DUPLICATES,
    (500, generate_text(0, 300).upper()),
    (501, "ONE\ttwo"),
    (502, "one"),
    *EDGE_CASE_DOCS,
]


def reference_fingerprint(text):
    words = [
        "".join(char.lower() if char.isascii() else char for char in word)
        for word in split_words(text)
    ]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in word_ngrams(words, 3) or [words]
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(docs, radius=3):
    """Return (doc ID, fingerprint, minimum doc ID in the group, group size) for each row."""
    fingerprints, groups = [reference_fingerprint(text) for _, text in docs], []
    for i, fingerprint in enumerate(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((fingerprint ^ fingerprints[j]).bit_count() <= radius for j in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {i}.union(*matching_groups)
        ]
    min_ids = [
        min((docs[i][0] for i in group if docs[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (docs[i][0], fingerprints[i], min_id, len(group))
        for group, min_id in zip(groups, min_ids)
        for i in group
    ]


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_finds_exactly_same_bucket_pairs_within_radius(radius):
    rng = np.random.default_rng(radius)
    flip_masks = np.bitwise_or.reduce(np.int64(1) << rng.integers(50, 64, (4, 900)))
    values = np.unique(rng.integers(-(2**63), 2**63, 3).repeat(300) ^ flip_masks)
    buckets = values >> 63
    batches = bk_tree.search(
        bk_tree.build_forest(buckets, values), buckets, values, radius
    )
    is_neighbor = (bk_tree.hamming_distance(values[:, None], values) <= radius) & (
        buckets[:, None] == buckets
    )
    assert to_multiset(
        pair for batch in batches for pair in zip(*batch)
    ) == to_multiset(values[np.argwhere(is_neighbor)])


@pytest.mark.parametrize(
    "plan",
    [{}, {"max_tree_size": 10, "max_broadcast_bytes": 0}],
    ids=["broadcast", "split"],
)
def test_groups_match_pairwise_reference(spark, splitting, plan):
    docs_df = documents(
        splitting if plan else spark, DOCS, "fingerprint", "label", "doc_rank"
    )
    actual = simhash.find_near_duplicate_groups(docs_df, **plan).collect()
    expected = reference_groups(DOCS)
    assert to_multiset(
        (row[0], row[1] % 2**64, *row[2:]) for row in actual
    ) == to_multiset(expected)
    assert (
        max(
            len(
                {
                    fingerprint
                    for _, fingerprint, min_id, _ in expected
                    if min_id == group_id
                }
            )
            for group_id in range(400)
        )
        > 3
    )


def test_splits_skewed_buckets_to_max_tree_size(spark):
    buckets_df, n_entries = simhash._assign_buckets(
        spark.range(1024).toDF("fingerprint"), radius=3, max_tree_size=100
    )
    bucket_members = [
        set(row[1])
        for row in buckets_df.groupBy("bucket")
        .agg({"fingerprint": "collect_list"})
        .collect()
    ]
    assert (
        max(map(len, bucket_members)) <= 100
        and sum(map(len, bucket_members)) == n_entries
    )
    candidates = set().union(
        *(bucket for bucket in bucket_members if 0b1011001110 in bucket)
    )
    assert candidates >= {
        fingerprint
        for fingerprint in range(1024)
        if (fingerprint ^ 0b1011001110).bit_count() <= 3
    }


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    deduped_rows = simhash.drop_near_duplicates(
        documents(spark, DOCS, "doc", "place", "text_hash")
    ).collect()
    groups = to_multiset(
        (min_id, size) for _, _, min_id, size in reference_groups(DOCS)
    )
    expected_ids = to_multiset(
        (min_id,)
        for (min_id, size), n_rows in groups.items()
        for _ in range(n_rows // size)
    )
    assert to_multiset(row[:1] for row in deduped_rows) == expected_ids
    assert all(
        row[:2] in DOCS and row[2:] == ("doc", "place", "text_hash")
        for row in deduped_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample(spark, sample_dir):
    docs = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = (
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id, _ in reference_groups(docs)
    )
    assert to_multiset(jobs.simhash_dedup(spark, sample_dir)) == to_multiset(expected)
