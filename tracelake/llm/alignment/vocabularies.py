"""Load the vocabularies of two tokenizers, match their shared tokens and encode texts with both."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import batched, chain, count, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracelake.llm.bpe import SPLIT_PATTERN
from tracelake.llm.memo import MAX_KEY_LENGTH
from tracelake.llm.rows import as_bytes

# A word boundary is a single space between two non-whitespace characters. Tokens rarely span one, and if none does,
# words can be encoded independently.
_CROSSES_WORD_BOUNDARY = re.compile(r"\S ")
# A short Latin, Greek or Cyrillic word. Above this range, what counts as a letter depends on a library's Unicode version.
_PLAIN_WORD = re.compile(rf"[\x00-\u04ff]{{,{MAX_KEY_LENGTH}}}")
_WORDS_PER_CALL = 64
_WORD_CACHE_SIZE = 2**19

# Maps each byte to the UTF-8 length of the whitespace character it can start, or 0 if there is none.
_SPACES = {
    chr(code).encode()[0]: len(chr(code).encode())
    for code in range(0x3001)
    if chr(code).isspace()
}
_SPACE_LENGTHS = np.array([_SPACES.get(code, 0) for code in range(256)], np.uint8)


class Vocabulary:
    """Maps token ids to bytes. A text's ids are packed into one binary value using the smallest dtype that fits."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        self.size = len(tokens)
        self.lengths = np.array(list(map(len, tokens)), np.int64)
        self.id_type = np.min_scalar_type(self.size).newbyteorder("<")

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        """Check whether `ids` decode to exactly `text`."""
        return (
            self.lengths[ids].sum() == len(text)
            and self.tokens.take(ids).buffers()[2][: len(text)] == text
        )


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Decode a byte-level vocabulary to raw bytes.

    Visible Latin-1 characters represent their own byte. All other bytes use code points starting at 256.
    """
    extra_code_points = count(256)
    char_to_byte = {
        chr(
            code if chr(code).isprintable() and code != 32 else next(extra_code_points)
        ): code
        for code in range(256)
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )
        for token in tokens
    ]


def _piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in pieces
    ]


def _to_tiktoken_ranks(
    tokenizer: Tokenizer, tokens: Sequence[bytes]
) -> dict[bytes, int] | None:
    """Build merge ranks for tiktoken, which is four times as fast. Return None unless identical ids are guaranteed.

    tiktoken merges any adjacent pair that forms a token, lowest id first. This matches the tokenizer's merge list if
    the merged ids are strictly increasing and each token encodes to itself.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_features = [
        config["normalizer"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
    ]
    unsupported_features += [
        not added_token["special"] for added_token in config["added_tokens"]
    ]
    if any(unsupported_features) or (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        return None
    merged_tokens = ["".join(parts) for parts in model["merges"]]
    merged_ids = list(map(model["vocab"].get, merged_tokens))
    byte_ids = [token_id for token_id, token in enumerate(tokens) if len(token) == 1]
    if len(byte_ids) != 256 or merged_ids != sorted(set(merged_ids)):
        return None
    all_encode_to_self = all(
        len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
    )
    return (
        {tokens[token_id]: token_id for token_id in byte_ids + merged_ids}
        if all_encode_to_self
        else None
    )


class TokenizerPair:
    """A byte-level tokenizer `a` and a SentencePiece model `b`, which prepends a space to each text.

    `same_bytes` maps each id in `a` to the id in `b` with identical bytes, or to -1 if there is none. If `b` has both a
    regular piece and a byte fallback token, the piece (the higher id) is used, since only the piece is ever emitted.
    """

    def __init__(
        self, byte_level_path: str | Path, sentencepiece_path: str | Path
    ) -> None:
        self.files = (
            Path(byte_level_path).read_text(encoding="utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )
        a_tokens = _byte_level_tokens(tokenizer := Tokenizer.from_str(self.files[0]))
        b_tokens = _piece_tokens(SentencePieceProcessor(model_proto=self.files[1]))
        self.a = Vocabulary(a_tokens)
        self.b = Vocabulary(b_tokens)
        b_token_to_id = dict(zip(b_tokens, count()))
        self.same_bytes = np.array([b_token_to_id.get(token, -1) for token in a_tokens])
        self.a_ranks = _to_tiktoken_ranks(tokenizer, a_tokens)
        self.splits_at_gaps = not any(
            _CROSSES_WORD_BOUNDARY.search(token.decode(errors="replace"))
            for token in a_tokens + b_tokens
        )


def _words(
    texts: Sequence[bytes], split_on_spaces: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into space-prefixed words. Return the dictionary-encoded words and each text's offset into them."""
    prefixed_texts = [text and b" " + text for text in texts]
    joined = b"".join([*prefixed_texts, b" "])
    text_starts = np.cumsum([0, *map(len, prefixed_texts)])
    byte_values = np.frombuffer(joined, np.uint8)
    is_start = np.zeros(len(joined), bool)
    if split_on_spaces:
        boundaries = np.flatnonzero(byte_values[3:-1] == ord(" ")) + 3
        for lookback in (1, 2, 3):
            boundaries = boundaries[
                _SPACE_LENGTHS[byte_values[boundaries - lookback]] != lookback
            ]
        is_start[boundaries[_SPACE_LENGTHS[byte_values[boundaries + 1]] == 0]] = True
    is_start[text_starts] = True
    word_starts = np.flatnonzero(is_start)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_starts) - 1,
        [None, *map(pa.py_buffer, (word_starts, joined))],
    )
    return words.dictionary_encode(), np.searchsorted(word_starts, text_starts)


class PairEncoder:
    """Encodes texts with both tokenizers, caching the ids of each distinct word. Tokenizers are loaded lazily."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._pair = pair
        self._known: dict[bytes, tuple[bytes | None, bytes | None]] = {}

    def encode(self, texts: Sequence[bytes]) -> list[tuple[bytes, bytes]]:
        """Return both tokenizers' packed ids for each space-prefixed text, or no ids unless both round-trip exactly."""
        words, offsets = _words(texts, self._pair.splits_at_gaps)
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = defaultdict(list)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        for word in filterfalse(self._known.__contains__, distinct_words):
            # Words with leading or trailing whitespace cannot be batched, as it would merge with a neighbour's.
            unprefixed = word[1:].decode("utf-8", "replace")
            cache_misses[
                unprefixed == unprefixed.strip(),
                _PLAIN_WORD.fullmatch(unprefixed) is not None,
            ].append(word)
        for (can_batch, is_plain), uncached_words in cache_misses.items():
            encode_a = (
                self._by_ranks if is_plain and self._pair.a_ranks else self._by_merges
            )
            self._learn(uncached_words, encode_a, _WORDS_PER_CALL if can_batch else 1)
        encodings = pa.array(
            list(map(self._known.get, distinct_words)),
            pa.struct(dict.fromkeys("ab", pa.binary())),
        )
        for word in chain.from_iterable(cache_misses.values()):
            if len(word) > MAX_KEY_LENGTH:
                del self._known[word]
        sides = (
            pa.ListArray.from_arrays(offsets, ids.take(words.indices))
            for ids in encodings.flatten()
        )
        return list(zip(*(as_bytes(pc.binary_join(ids, b"")) for ids in sides)))

    @cached_property
    def _by_ranks(self) -> Callable[[str], list[int]]:
        ranks = self._pair.a_ranks
        return tiktoken.Encoding(
            "a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    @cached_property
    def _by_merges(self) -> Callable[[str], list[int]]:
        tokenizer = Tokenizer.from_str(self._pair.files[0])
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _by_pieces(self) -> Callable[[str], list[int]]:
        model = SentencePieceProcessor(model_proto=self._pair.files[1])
        return lambda text: model.encode(text[1:])

    def _learn(
        self, words: list[bytes], encode_a: Callable[[str], list[int]], batch_size: int
    ) -> None:
        """Encode words in batches and cache the ids per word. Bisect to isolate words that do not round-trip."""
        batch_texts = [
            b"".join(batch).decode(errors="replace")
            for batch in batched(words, batch_size)
        ]
        sides = [
            (
                vocab,
                np.fromiter(
                    chain.from_iterable(map(encode, batch_texts)), vocab.id_type
                ),
            )
            for vocab, encode in (
                (self._pair.a, encode_a),
                (self._pair.b, self._by_pieces),
            )
        ]
        if all(vocab.spells(ids, b"".join(words)) for vocab, ids in sides):
            word_offsets = np.cumsum([0, *map(len, words)])
            self._known.update(
                zip(
                    words,
                    zip(
                        *(
                            _split_packed_ids(vocab, ids, word_offsets)
                            for vocab, ids in sides
                        )
                    ),
                )
            )
        elif len(words) == 1:
            self._known[words[0]] = None, None
        else:
            for half in (words[: len(words) // 2], words[len(words) // 2 :]):
                self._learn(half, encode_a, batch_size)


def _split_packed_ids(
    vocab: Vocabulary, ids: np.ndarray, byte_offsets: np.ndarray
) -> list[bytes]:
    split_points = (
        np.searchsorted(np.cumsum(vocab.lengths[ids]), byte_offsets, "right")
        * ids.itemsize
    )
    packed_ids = ids.tobytes()
    return [packed_ids[start:end] for start, end in pairwise(split_points.tolist())]
