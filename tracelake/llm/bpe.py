"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: combining two gives the encoding of their concatenated bytes. The input is recursively split
into short leaves, and adjacent results are combined by re-encoding a window of tokens around their boundary.

A window is sufficient because a token sequence is a valid BPE encoding if and only if every adjacent pair is one
(Berglund and van der Merwe, 2023): the first merge to cross a boundary would also occur in that pair in isolation.
After a window is re-encoded, only the two pairs spanning its edges are new. If re-encoding leaves both unchanged, no
token outside the window can change. Otherwise the window is expanded on the affected side.

Token ids are stored in the format training loaders read: little-endian uint32 values packed into one binary value.
"""

from __future__ import annotations

import base64
import heapq
import re
import struct
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.memo import MemoCache
from tracelake.llm.rows import map_texts, with_struct_fields_once

# GPT-2 style pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points assigned as letters or digits after Unicode 16.0, the version tiktoken uses for pre-tokenization.
_RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_RECENT_CLASS = re.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
)
# A single range check rejects most characters before the full character class is tested.
_RECENT = re.compile(f"[{_RECENT_CLASS[0]}-{_RECENT_CLASS[-1]}](?<=[{_RECENT_CLASS}])")

ID_TYPE = np.dtype("<u4")

_LEAF_BYTES = 6
_LEAF_TOKENS = 1024
_MATCH_CACHE_SIZE = 2**19
_SEGMENT_CACHE_SIZE = 2**18

Ranks = Mapping[bytes, int]
Tokens = tuple[int, ...]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file, where each line holds a Base64 token and its rank, which is also its id."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class Encoder:
    """Byte-level BPE encoder that encodes each match of the split pattern independently."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self.spelling = {rank: token for token, rank in self._ranks.items()}
        self._leaves = MemoCache(self._merge, _SEGMENT_CACHE_SIZE)
        self._reencoded = MemoCache(self._reencode, _SEGMENT_CACHE_SIZE)
        self._packed = MemoCache(self._encode_match, _MATCH_CACHE_SIZE)

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of `text`. Tokens never span matches, so the results are simply concatenated."""
        return b"".join(map(self._packed.__getitem__, self._matches(text)))

    def _matches(self, text: str) -> list[str]:
        """Pre-tokenize `text`, masking code points newer than Unicode 16.0 with a noncharacter while matching."""
        if text.isascii() or not _RECENT.search(text):
            return self._pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(_RECENT.sub("\uffff", text))
        ]

    def _encode_match(self, match: str) -> bytes:
        data = match.encode()
        tokens = (self._ranks[data],) if data in self._ranks else self._reduce(data)
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return self._leaves[data]
        # Split at the power of two nearest the midpoint, so both halves of a long single-character run stay aligned.
        mid = 1 << (len(data) // 3).bit_length()
        return self._join(self._reduce(data[:mid]), self._reduce(data[mid:]))

    def _join(self, left: Tokens, right: Tokens) -> Tokens:
        reencode_cache = self._reencoded
        n_left = 1
        n_right = 1
        while True:
            window = reencode_cache[left[-n_left:] + right[:n_right]]
            if (
                n_left < len(left)
                and reencode_cache[pair := (left[-n_left - 1], window[0])] != pair
            ):
                n_left *= 2
            elif (
                n_right < len(right)
                and reencode_cache[pair := (window[-1], right[n_right])] != pair
            ):
                n_right *= 2
            else:
                return left[:-n_left] + window + right[n_right:]

    def _reencode(self, window: Tokens) -> Tokens:
        return self._merge(b"".join(map(self.spelling.__getitem__, window)))

    def _merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
        get_rank, size = self._ranks.get, len(data)
        # Token boundaries form a doubly linked list. A removed boundary has no successor.
        succ = list(range(1, size + 2))
        pred = list(range(-1, size))
        merges = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(merges)
        while merges:
            _, start, boundary, end = heapq.heappop(merges)
            if succ[start] == boundary and succ[boundary] == end:
                succ[start], succ[boundary], pred[end] = end, None, start
                if (
                    start > 0
                    and (rank := get_rank(data[pred[start] : end])) is not None
                ):
                    heapq.heappush(merges, (rank, pred[start], start, end))
                if (
                    end < size
                    and (rank := get_rank(data[start : succ[end]])) is not None
                ):
                    heapq.heappush(merges, (rank, start, end, succ[end]))
        return tuple(
            [
                get_rank(data[start : succ[start]])
                for start in range(size)
                if succ[start]
            ]
        )


def decode_ids(ids: np.ndarray, id_to_token: Mapping[int, bytes]) -> bytes:
    """Decode token ids to bytes using a tree reduction."""
    if len(ids) <= _LEAF_TOKENS:
        return b"".join(map(id_to_token.__getitem__, ids.tolist()))
    return decode_ids(ids[: len(ids) // 2], id_to_token) + decode_ids(
        ids[len(ids) // 2 :], id_to_token
    )


def encode(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN, verify: bool = False
) -> DataFrame:
    """Tokenize `text`, adding the packed `token_ids` and their count `n_tokens`. Null or empty text yields no tokens.

    With `verify`, the ids are decoded in the same pass, and `round_trip` indicates whether they match the input bytes.

    Special tokens are encoded as ordinary text. `pattern` must not contain capturing groups. Rows are encoded
    independently without a shuffle, so document ids may be null or duplicated.
    """
    encoder = Encoder(ranks, pattern)

    def encode_row(text: bytes) -> dict:
        packed = encoder.encode(text.decode(errors="replace"))
        ids = np.frombuffer(packed, ID_TYPE)
        round_trip = verify and decode_ids(ids, encoder.spelling) == text
        return {"n_tokens": len(ids), "token_ids": packed, "round_trip": round_trip}

    fields = {"n_tokens": pa.int64(), "token_ids": pa.binary()} | (
        {"round_trip": pa.bool_()} if verify else {}
    )
    return with_struct_fields_once(
        docs,
        map_texts(
            "text", lambda texts: list(map(encode_row, texts)), pa.struct(fields)
        ),
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column: empty for null input, null for truncated or unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}

    def decode_row(packed: bytes) -> bytes | None:
        try:
            return decode_ids(np.frombuffer(packed, ID_TYPE), id_to_token)
        except (KeyError, ValueError):
            return None

    decoded_col = map_texts(
        "token_ids", lambda batch: list(map(decode_row, batch)), pa.binary()
    )
    return with_struct_fields_once(df, F.struct(decoded_col.alias("decoded")))


def unpack_token_ids(col_name: str = "token_ids") -> Column:
    """Convert a column of packed token ids to an integer array column."""
    return map_texts(
        col_name,
        lambda batch: [np.frombuffer(ids, ID_TYPE) for ids in batch],
        pa.list_(pa.int64()),
    )
