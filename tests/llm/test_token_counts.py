"""Test unigram token counts against the `tokenizers` library and SentencePiece."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.corpus import EDGE_CASE_DOCS, to_multiset, documents, generate_text
from tracelake.llm import jobs
from tracelake.llm.token_counts import (
    TokenCounter,
    Vocabulary,
    count_tokens,
    read_vocabulary,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(jobs.tokenizer_file(jobs.PIECES_FILE))


def make_reference_counter(vocabulary):
    byte_pieces = [(f"<0x{code:02X}>", 0.0) for code in range(256)]
    tokenizer = Tokenizer(
        Unigram(
            [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()],
            0,
            vocabulary.byte_fallback,
        )
    )
    return lambda text: len(tokenizer.encode(vocabulary.normalise(text or "")).ids)


@settings(max_examples=300, deadline=None, database=None)
@given(
    scores=st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    text=st.text("ab▁é😀", max_size=14),
    byte_fallback=st.booleans(),
)
def test_tie_breaking_and_unknown_characters_match_reference(
    scores, text, byte_fallback
):
    vocabulary = Vocabulary(scores, byte_fallback=byte_fallback)
    assert TokenCounter(vocabulary).count(text) == make_reference_counter(vocabulary)(
        text
    )


def test_score_ties_prefer_longest_final_piece():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -2.0, "cd": -1.0}
    assert TokenCounter(Vocabulary(scores)).count("abcd") == 3


def test_counts_match_sentencepiece_for_unigram_model(tmp_path):
    # Build a synthetic unigram model. Its coarse scores tie often and sum exactly in SentencePiece's float32 arithmetic.
    model = sentencepiece_model_pb2.ModelProto.FromString(
        jobs.tokenizer_file(jobs.PIECES_FILE).read_bytes()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for i, piece in enumerate(model.pieces):
        piece.score = -1 - i % 4
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    texts = [generate_text(seed, 40) for seed in range(200)] + [
        text or "" for _, text in EDGE_CASE_DOCS
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert list(map(TokenCounter(read_vocabulary(path)).count, texts)) == list(
        map(len, expected)
    )


def test_edge_case_rows_match_reference(spark, vocabulary):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_DOCS, "n_tokens", "col"), vocabulary
    )
    reference_counter = make_reference_counter(vocabulary)
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, text, reference_counter(text), "col")
        for doc_id, text in EDGE_CASE_DOCS
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_job_matches_full_tokenization_on_sample(spark, sample_dir, vocabulary):
    reference_counter = make_reference_counter(vocabulary)
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    assert to_multiset(jobs.unigram_token_counts(spark, sample_dir)) == to_multiset(
        (doc.doc_id, reference_counter(doc.text)) for doc in docs
    )
