"""Test token alignment against a naive reference that encodes each full text with both tokenizer libraries."""

import json
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpus import EDGE_CASE_DOCS, to_multiset, documents, generate_text
from tracelake.llm import jobs
from tracelake.llm.alignment import (
    MAX_SHARED_PAIRS,
    align_tokens,
    count_links,
    score_links,
)
from tracelake.llm.alignment.groups import AlignmentGroups
from tracelake.llm.alignment.vocabularies import PairEncoder, TokenizerPair, Vocabulary

TEXTS = [
    "The tokenizers don't agree on 1234567, or on naïveté.",
    "  two  spaces \n\n and\ttabs ",
    " ",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "深い 😀😀 𝔘 \x00   x　y",
    "a ▁ marks a space",
    "=" * 700 + " " * 300 + "ab" * 900,
]
DOCS = [
    *enumerate(TEXTS),
    *((doc_id, generate_text(doc_id, 50)) for doc_id in range(100, 130)),
    *EDGE_CASE_DOCS,
]


@cache
def tokenizers():
    paths = [
        str(jobs.tokenizer_file(name))
        for name in (jobs.BYTE_LEVEL_FILE, jobs.PIECES_FILE)
    ]
    a_tokenizer = Tokenizer.from_file(paths[0])
    a_tokenizer.encode_special_tokens = True
    return (
        TokenizerPair(*paths),
        a_tokenizer,
        SentencePieceProcessor(model_file=paths[1]),
    )


def reference_groups(text):
    """Return a text's alignment groups as pairs of token id lists. Byte-level tokens have one character per byte."""
    _, a_tokenizer, b_tokenizer = tokenizers()
    if not text or "▁" in text:
        return []
    a_ids = a_tokenizer.encode(" " + text, add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_ends = list(accumulate(len(a_tokenizer.id_to_token(a_id)) for a_id in a_ids))
    b_ends = list(
        accumulate(
            (
                1
                if b_tokenizer.is_byte(b_id)
                else len(b_tokenizer.id_to_piece(b_id).replace("▁", " ").encode())
            )
            for b_id in b_ids
        )
    )
    boundaries = sorted(set(a_ends) & set(b_ends))
    groups = [([], []) for _ in boundaries]
    for side, (ids, ends) in enumerate([(a_ids, a_ends), (b_ids, b_ends)]):
        for token_id, group_index in zip(ids, np.searchsorted(boundaries, ends)):
            groups[group_index][side].append(token_id)
    return groups


def get_links(groups):
    links = Counter()
    for a_ids, b_ids in groups:
        links.update(
            {
                (a, b): m * n
                for a, m in Counter(a_ids).items()
                for b, n in Counter(b_ids).items()
            }
        )
    return links


@cache
def plain_results():
    alignments = [
        (doc_id, groups, get_links(groups))
        for doc_id, text in DOCS
        for groups in [reference_groups(text)]
    ]
    doc_counts = Counter(pair for _, _, links in alignments for pair in links)
    max_counts = Counter()
    for (a_id, _), n_docs in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], n_docs)
    rows = [
        (
            doc_id,
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(n * doc_counts[pair] for pair, n in links.items()),
        )
        for doc_id, groups, links in alignments
    ]
    return rows, [
        (*pair, n_docs, n_docs == max_counts[pair[0]])
        for pair, n_docs in doc_counts.items()
    ]


@pytest.mark.parametrize("max_shared_pairs", [MAX_SHARED_PAIRS, 50, 0])
def test_scored_alignments_match_reference(spark, max_shared_pairs):
    pair = tokenizers()[0]
    aligned_df = align_tokens(
        documents(spark, DOCS, "groups", "n_best", "pair", "weight"), pair
    )
    scored_df = score_links(aligned_df, pair, max_shared_pairs=max_shared_pairs).filter(
        "pair = 'pair' AND weight = 'weight'"
    )
    actual_df = scored_df.select(
        "doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    )
    assert to_multiset(actual_df) == to_multiset(plain_results()[0])


def test_count_links_returns_document_frequency_per_pair(spark):
    pair = tokenizers()[0]
    assert to_multiset(
        count_links(align_tokens(documents(spark, DOCS), pair), pair)
    ) == to_multiset(plain_results()[1])


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, docs):
    pair = tokenizers()[0]
    scored_df = score_links(align_tokens(documents(spark, docs), pair), pair)
    assert to_multiset(
        scored_df.select("doc_id", "groups", "n_links", "count_sum")
    ) == to_multiset((doc_id, "", 0, 0) for doc_id, _ in docs)


@cache
def encoder():
    return PairEncoder(tokenizers()[0])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("  \n\t\x1c\x85\xa0᠎　'sta1.é▁")
            | st.characters(codec="utf-8")
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    for text, packed in zip(
        texts, encoder().encode([text.encode() for text in texts]), strict=True
    ):
        expected = [
            [token_id for group in reference_groups(text) for token_id in group[side]]
            for side in (0, 1)
        ]
        assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == expected


def test_byte_level_libraries_split_common_characters_identically():
    texts = [
        f"a{char}1{char}.{char}'s{char}{char} {char}" for char in map(chr, range(0x500))
    ]
    actual = [
        np.frombuffer(a_ids, "<u2").tolist()
        for a_ids, _ in encoder().encode(list(map(str.encode, texts)))
    ]
    assert actual == [
        tokenizers()[1].encode(" " + text, add_special_tokens=False).ids
        for text in texts
    ]


def test_ranks_replace_merges_only_when_equivalent(tmp_path):
    alphabet = sorted(ByteLevel.alphabet())
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": False,
        "use_regex": True,
    }
    # In "abc", the first merge consumes the "b", so the last merge can never apply.
    vocabulary = {
        token: token_id for token_id, token in enumerate([*alphabet, "ab", "bc", "abc"])
    }
    model = {"type": "BPE", "vocab": vocabulary, "merges": ["a b", "b c", "a bc"]}
    (tmp_path / "a.json").write_text(
        json.dumps({"model": model, "pre_tokenizer": pre_tokenizer})
    )
    pair = TokenizerPair(tmp_path / "a.json", jobs.tokenizer_file(jobs.PIECES_FILE))
    ((a_ids, _),) = PairEncoder(pair).encode([b"abc"])
    assert np.frombuffer(a_ids, "<u2").tolist() == [
        vocabulary[token] for token in ("Ġ", "ab", "c")
    ]
    assert pair.a_ranks is None and len(tokenizers()[0].a_ranks) == 50_256


def test_encodes_full_text_when_tokens_span_word_boundaries(tmp_path):
    model = {"type": "BPE", "vocab": {"a": 0, "Ġ": 1, "aĠ": 2}, "merges": ["a Ġ"]}
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": False,
        "use_regex": False,
    }
    (tmp_path / "a.json").write_text(
        json.dumps({"model": model, "pre_tokenizer": pre_tokenizer})
    )
    pair = TokenizerPair(tmp_path / "a.json", jobs.tokenizer_file(jobs.PIECES_FILE))
    assert [
        list(a_ids) for a_ids, _ in PairEncoder(pair).encode([b"a a", b"b", b"\xff"])
    ] == [[1, 2, 0], [], []]


def test_counts_links_in_misaligned_group_without_materializing_them():
    vocabulary, n = Vocabulary([b"x", b"xx"]), 100_000
    groups = AlignmentGroups(
        [[bytes([0] + [1] * n)], [bytes([1] * n + [0])]],
        vocabulary,
        vocabulary,
        np.arange(2),
    )
    assert groups.n_links.tolist() == [
        (n + 1) ** 2
    ] and groups.irregular().weights.tolist() == [1, n, n, n * n]
