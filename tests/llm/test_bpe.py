"""Test byte-level BPE for tiktoken parity and round-trip correctness."""

import hashlib
import random
import sys
import unicodedata

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCS, to_multiset, documents, generate_text
from tracelake.llm import bpe, jobs


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(jobs.tokenizer_file(jobs.BPE_RANKS_FILE))


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def both(ranks):
    return bpe.Encoder(ranks).encode, make_tiktoken_encoder(ranks)


@settings(max_examples=300, deadline=None, database=None)
@given(
    text=st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n'stle"))
)
def test_encoding_matches_tiktoken(both, text):
    assert both[0](text) == both[1](text)


@settings(max_examples=300, deadline=None, database=None)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    text=st.text("ab", min_size=7),
)
def test_encoding_matches_tiktoken_for_any_merge_order(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*map(str.encode, tokens), *(bytes([b]) for b in range(256))]
        )
    }
    assert bpe.Encoder(ranks).encode(text) == make_tiktoken_encoder(ranks)(text)


def test_recent_unicode_letters_and_digits_match_tiktoken(both):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = (
        f"a{char}'s 1{char}'t"
        for char in alphanumerics
        if unicodedata.category(char) == "Cn"
    )
    assert [text for text in texts if both[0](text) != both[1](text)] == []


def test_very_long_pretokens_match_tiktoken(both):
    letters = "".join(random.Random(0).choices("etaoin", k=20_001))
    unspaced = generate_text(0, 3_000).replace(" ", "")
    for text in (
        " " + "a" * 20_001,
        "-" * 9_999,
        "abc" * 5_000,
        letters,
        unspaced,
        "語" * 3_000,
    ):
        assert both[0](text) == both[1](text)


def test_edge_case_rows_round_trip(spark, ranks, both):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_DOCS, "token_ids", "decoded"), ranks),
        ranks,
    )
    expected = ((doc_id, text, both[1](text)) for doc_id, text in EDGE_CASE_DOCS)
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text, ids, (text or "").encode(), len(ids) // 4)
        for doc_id, text, ids in expected
    )
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []


def test_invalid_token_ids_decode_to_null(spark, ranks):
    df = spark.createDataFrame(
        [(b"\xff\xff\xff\xff",), (b"\x01",), (None,), (bytes(4),)], "token_ids binary"
    )
    assert [row.decoded for row in bpe.decode(df.coalesce(1), ranks).collect()] == [
        None,
        None,
        b"",
        b"!",
    ]


def test_verification_detects_invalid_utf8(spark, ranks):
    docs_df = spark.sql(
        "SELECT explode(CAST(array(X'61FF', X'61', NULL) AS array<string>)) AS text"
    )
    assert bpe.encode(docs_df, ranks, verify=True).select("round_trip").collect() == [
        (False,),
        (True,),
        (True,),
    ]


def test_unpack_token_ids_returns_array(spark, ranks):
    assert bpe.encode(documents(spark, [(1, "Hello world")]), ranks).select(
        bpe.unpack_token_ids()
    ).first()[0] == [15496, 995]


def test_job_matches_tiktoken_on_sample_data(spark, sample_dir, both):
    expected = (
        (doc, both[1](doc.text))
        for doc in jobs.read_table(spark, sample_dir, "documents").collect()
    )
    assert to_multiset(jobs.bpe_round_trip(spark, sample_dir)) == to_multiset(
        (
            doc.doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
        for doc, ids in expected
    )
