"""Test that digests and distances match a naive reference and distinguish edited texts from unrelated ones."""

from itertools import combinations, pairwise
from math import floor, log2

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    replace_words,
    generate_text,
)
from tracelake.llm.fingerprints import (
    MAX_DISTANCE,
    N_BUCKETS,
    difference,
    similarity,
    with_fingerprint,
)


def reference_digest(text):
    data = (text or "").encode()
    counts = [0] * N_BUCKETS
    padded = bytes(4) + data
    for start in range(len(data)):
        for offsets in combinations(range(4), 2):
            triplet = sum(
                padded[start + offset] << 8 * offset for offset in (*offsets, 4)
            )
            counts[triplet * 0xD6E8FEB86659FD93 % 2**64 >> 56] += 1
    q1, q2, q3 = sorted(counts)[63:192:64]
    codes = "".join(str((count > q1) + (count > q2) + (count > q3)) for count in counts)
    length_code = floor(4 * log2(len(data))) + 1 if data else 0
    return f"{length_code:02x}{15 * q1 // max(q3, 1):x}{15 * q2 // max(q3, 1):x}{int(codes, 4):0128x}"


def reference_distance(left, right):
    header_diffs = [
        abs(int(left[field], 16) - int(right[field], 16))
        for field in (slice(0, 2), 2, 3)
    ]
    codes = (
        [int(digest[4:], 16) >> 2 * bucket & 3 for bucket in range(N_BUCKETS)]
        for digest in (left, right)
    )
    body_distance = sum(
        (0, 1, 2, 6)[abs(left_code - right_code)]
        for left_code, right_code in zip(*codes)
    )
    return min(
        MAX_DISTANCE,
        body_distance
        + sum(diff if diff < 2 else 6 * diff - 5 for diff in header_diffs),
    )


def compare_digests(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "no int, x string, y string"
    )
    digests_df = with_fingerprint(with_fingerprint(pairs_df, "x", "x"), "y", "y")
    return (
        digests_df.select("x", "y", difference("x", "y"), similarity("x", "y"))
        .orderBy("no")
        .collect()
    )


def test_edge_case_digests_match_reference(spark):
    docs = [*EDGE_CASE_DOCS, *((size, "abcdefg"[:size]) for size in range(1, 8))]
    actual_df = with_fingerprint(documents(spark, docs, "fingerprint", "other"))
    assert actual_df.columns == ["doc_id", "text", "fingerprint", "other"]
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, text, reference_digest(text), "other") for doc_id, text in docs
    )
    assert "Exchange" not in actual_df._jdf.queryExecution().executedPlan().toString()
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_distances_are_symmetric_bounded_and_match_reference(spark):
    texts = [
        None,
        "",
        "a",
        "x" * 9_000,
        generate_text(1, 20),
        generate_text(1, 300),
        generate_text(2, 300),
        replace_words(generate_text(2, 300), 7),
    ]
    rows = compare_digests(
        spark, [(left_text, right_text) for left_text in texts for right_text in texts]
    )
    for left, right, distance, score in rows:
        assert (
            distance
            == reference_distance(left, right)
            == reference_distance(right, left)
        )
        assert score == 1 - distance / MAX_DISTANCE and (score == 1) == (left == right)
    assert {0, MAX_DISTANCE} < {row[2] for row in rows}
    assert (
        spark.range(1).select(similarity("string(NULL)", f"'{rows[0].x}'")).first()[0]
        is None
    )


def test_similarity_decreases_as_more_text_changes(spark):
    def make_variant_pairs(seed):
        original = generate_text(seed, 400)
        unrelated = generate_text(-seed - 1000, 400).upper()
        return [
            (original, variant)
            for variant in (
                original,
                replace_words(original, 399),
                original[:1200] + unrelated[1200:],
                unrelated,
            )
        ]

    scores = [
        row[3]
        for row in compare_digests(
            spark, [pair for seed in range(30) for pair in make_variant_pairs(seed)]
        )
    ]
    for start in range(0, len(scores), 4):
        self_score, *edited_scores = scores[start : start + 4]
        assert self_score >= edited_scores[0] > 0.9 and all(
            prev > curr for prev, curr in pairwise(edited_scores)
        )
