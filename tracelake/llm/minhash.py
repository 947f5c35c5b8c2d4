"""MinHash (Broder, 1997) with LSH banding, for finding short reference texts in windows of longer texts."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from tracelake.llm.words import shingles, expand_ranges, start_offsets

# Approximate number of hash values held in memory at once.
_TILE_SIZE = 2**18
_FILTER_BITS = 21


def min_bands_required(similarity: float, rows: int, miss_probability: float) -> int:
    """Return the fewest bands of `rows` rows that meet `miss_probability` at the given Jaccard similarity."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(miss_probability) / math.log1p(-(similarity**rows)))
    )


def min_shared_shingles(n_shingles: int, containment: float) -> int:
    """Return the shared shingles needed to reach `containment`. Rounding avoids float error: 0.8 of 15 stays 12."""
    return max(1, math.ceil(round(n_shingles * containment, 9)))


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `size` words."""
    return set(shingles(text.split(), size))


def partition_by_size(
    texts: Sequence[bytes], shingle_words: int
) -> Iterator[tuple[int, list[int]]]:
    """Group texts whose shingle counts differ by less than 2x, yielding (shingle size, text indices) per group.

    A text shorter than `shingle_words` is treated as a single shingle of its own length. Texts without words are skipped.
    """
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        if size := min(shingle_words, len(text.split())):
            groups[size, len(shingle_set(text, size)).bit_length()].append(i)
    return ((size, indices) for (size, _), indices in sorted(groups.items()))


class BandIndex:
    """An LSH index built from concatenated shingle `hashes` and per-text `counts`, and queried with ranges of hashes."""

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, n_bands: int, rows: int
    ) -> None:
        rng = np.random.default_rng(0)
        # Shingle hashes are already random, so multiplying by an odd number is a sufficient permutation.
        self._permutations = (
            rng.integers(2**32, size=n_bands * rows, dtype=np.uint32) | 1
        )
        self._mixers = rng.integers(2**64, size=(n_bands, rows, 1), dtype=np.uint64) | 1
        keys = np.hstack(
            [tile for _, tile in self._band_keys(hashes, start_offsets(counts), counts)]
        ).ravel()
        order = np.argsort(keys)
        self._n_texts = len(counts)
        self._keys = keys[order]
        self._owners = (order % len(counts)).astype(np.int32)
        # Nearly all lookups miss, and this prefilter rejects them without a binary search.
        self._present = np.zeros(2**_FILTER_BITS, bool)
        self._present[keys >> 64 - _FILTER_BITS] = True

    def _band_keys(
        self, hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each batch of ranges, yield the index of its first range and one key per (band, range)."""
        width = int(counts.max(initial=1))
        batch_size = max(1, _TILE_SIZE // max(width, len(self._permutations)))
        for offset in range(0, len(starts), batch_size):
            # Pad short ranges by repeating the last shingle, which does not affect the minimum.
            positions = np.minimum(
                np.arange(width)[:, None], counts[offset : offset + batch_size] - 1
            )
            values = (
                hashes[starts[offset : offset + batch_size] + positions] >> 32
            ).astype(np.uint32)
            chunk_size = max(1, _TILE_SIZE // values.size)
            chunks = (
                self._permutations[i : i + chunk_size]
                for i in range(0, len(self._permutations), chunk_size)
            )
            signatures = np.vstack(
                [(chunk[:, None, None] * values).min(axis=1) for chunk in chunks]
            )
            yield offset, (
                signatures.reshape(*self._mixers.shape[:2], -1) * self._mixers
            ).sum(axis=1)

    def collisions(
        self, hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield distinct (range, text) index pairs that share a band key. `starts` and `counts` slice `hashes`."""
        for offset, keys in self._band_keys(hashes, starts, counts):
            bands, ranges = np.nonzero(
                self._present[(keys >> 64 - _FILTER_BITS).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self._keys, keys[bands, ranges], side)
                for side in ("left", "right")
            )
            probe_idx, entry_idx = expand_ranges(low, high - low)
            for pair in np.unique(
                (offset + ranges[probe_idx]) * self._n_texts + self._owners[entry_idx]
            ).tolist():
                yield divmod(pair, self._n_texts)
