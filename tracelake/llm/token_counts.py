"""Count tokens under a unigram vocabulary (Kudo, 2018) without materializing them.

An Aho-Corasick automaton finds the pieces that end at each position. The Viterbi recurrence tracks only the best score
and its token count, so it needs no backpointers or lattice.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable, Mapping
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracelake.llm.memo import MemoCache
from tracelake.llm.rows import map_texts, with_struct_fields_once

# SentencePiece's whitespace marker, and its penalty for an unknown character relative to the lowest piece score.
WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(
    f"{WORD_BOUNDARY_MARKER}*[^{WORD_BOUNDARY_MARKER}]+|{WORD_BOUNDARY_MARKER}+"
)
_WORD_CACHE_SIZE = 2**19


class Vocabulary(NamedTuple):
    """Piece scores and the text normaliser applied before segmentation.

    With `byte_fallback`, an unknown character is one token per UTF-8 byte; otherwise consecutive unknowns are one token.
    """

    scores: Mapping[str, float]
    normalise: Callable[[str], str] = str
    byte_fallback: bool = False


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load the pieces, scores and normaliser from a SentencePiece model file.

    The vocabulary is treated as a unigram model regardless of how it was trained. For a BPE model, counts therefore
    reflect the best-scoring segmentation rather than the merge rules.
    """
    model = SentencePieceProcessor(model_file=str(path))
    ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    return Vocabulary(
        scores, lambda text: model.normalize(text), any(map(model.is_byte, ids))
    )


class TokenCounter:
    """Counts the tokens in a text's best-scoring segmentation. Scores are summed in double precision."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._normalise = vocabulary.normalise
        self._byte_fallback = vocabulary.byte_fallback
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._alphabet = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        # If no piece crosses a word boundary, every segmentation splits there and counts can be cached per word.
        self._words_stand_alone = WORD_BOUNDARY_MARKER in self._alphabet and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in vocabulary.scores
        )
        self._counted = MemoCache(self._viterbi, _WORD_CACHE_SIZE)

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        text = self._normalise(text)
        return sum(
            map(
                self._counted.__getitem__,
                _WORD_PATTERN.findall(text) if self._words_stand_alone else [text],
            )
        )

    def _viterbi(self, text: str) -> int:
        """Return the token count of the best-scoring segmentation.

        Matches are ordered by end position, longest first, and only a strictly higher score replaces the best. Ties
        therefore go to the path with the longest final piece, as in SentencePiece. Unknown characters are tried last.
        """
        matches = self._automaton.iter(text)
        unknown_score = self._unknown_score
        if not self._alphabet.issuperset(text):
            unknown_matches = (
                (end, (1, unknown_score))
                for end, char in enumerate(text)
                if char not in self._alphabet
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        # Both lists are indexed by the position of a prefix's last character, so the empty prefix is at -1.
        best_scores = [-math.inf] * len(text) + [0.0]
        token_counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score) in matches:
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                n_added = 1
                if score == unknown_score:
                    n_added = (
                        len(text[end].encode())
                        if self._byte_fallback
                        else int(last_unknown != end - 1)
                    )
                    last_unknown = end
                best_scores[end], token_counts[end] = (
                    path_score,
                    token_counts[end - length] + n_added,
                )
        return token_counts[len(text) - 1]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the token count of `text` excluding BOS and EOS tokens, or 0 for null or empty text.

    Rows are processed independently, so ids may be null or duplicated and no shuffle is needed.
    """
    counter = TokenCounter(vocabulary)

    def count_batch(texts: list[bytes]) -> list[int]:
        return [counter.count(text.decode(errors="replace")) for text in texts]

    return with_struct_fields_once(
        docs, F.struct(map_texts("text", count_batch, pa.int64()).alias("n_tokens"))
    )
