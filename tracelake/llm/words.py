"""Vectorized hashing of words and word n-grams within a task."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tracelake.llm.rows import slice_by_bytes

# The golden ratio as a 64-bit fraction: the usual odd multiplier for mixing hashes.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Bytes of text hashed per chunk, sized so that the working arrays stay in the CPU cache.
_MAX_CACHED_BYTES = 2**16

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_OTHER_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")


class Windows(NamedTuple):
    """The fixed-size word windows of a batch of texts, ordered by text and then by position."""

    hashes: np.ndarray
    per_text: np.ndarray
    words_per_text: np.ndarray


def folded(text: bytes) -> bytes:
    """Case-fold `text` and replace punctuation with spaces, so that quotations match regardless of formatting."""
    if not text.isascii():
        text = _OTHER_PUNCTUATION.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    return text.lower().translate(_ASCII_PUNCTUATION_TO_SPACE)


def shingles(words: Sequence[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """Return every n-gram of `size` words, in order."""
    return zip(*(words[offset:] for offset in range(size)))


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges given by `starts` and `counts` into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - start_offsets(counts))[range_ids],
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO_64
    return values ^ values >> 32


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    joined = b" ".join([b" " * 8, *texts, b" " * 8])
    codes = np.frombuffer(joined, np.uint8)
    # Byte values below tab wrap around in uint8, so one comparison checks both bounds.
    is_space = (codes == ord(" ")) | (codes - ord("\t") <= ord("\r") - ord("\t"))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    # The first and last eight bytes cover any word of up to 16 bytes; longer words are hashed separately.
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    lengths = (ends - starts).view(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = _mix_bits(
        _mix_bits(_mix_bits(uint64_view[ends - 8] >> excess_bits) + lengths)
        + (uint64_view[starts] << excess_bits)
    )
    long_words = np.flatnonzero(lengths > 16)
    spans = map(slice, starts[long_words].tolist(), ends[long_words].tolist())
    hashes[long_words] = np.fromiter(
        map(xxh3_64_intdigest, map(joined.__getitem__, spans)), np.uint64
    )
    text_ends = 8 + np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _compute_window_hashes(texts: Sequence[bytes], size: int) -> Windows:
    word_hashes, n_words = _hash_words(texts)
    hashes = word_hashes.copy()
    for offset in range(1, size):
        hashes *= _GOLDEN_RATIO_64
        hashes[:-offset] += word_hashes[offset:]
    n_windows = np.maximum(n_words - size + 1, 0)
    within_text = np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([n_windows, n_words - n_windows]).ravel(),
    )
    return Windows(hashes[within_text], n_windows, n_words)


def hash_windows(texts: Sequence[bytes], size: int) -> Windows:
    """Compute a 64-bit hash of every window of `size` words. Windows do not cross text boundaries."""
    chunk_windows = [
        _compute_window_hashes(chunk, size)
        for chunk in slice_by_bytes(texts, _MAX_CACHED_BYTES)
    ]
    return Windows(*map(np.concatenate, zip(*chunk_windows)))
