"""Executor-side logic for splitting two tokenizations of a batch of texts into groups at shared token boundaries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracelake.llm.alignment.vocabularies import Vocabulary
from tracelake.llm.words import expand_ranges, start_offsets

# Groups with more links than this (e.g. a long run of one character) have their ids deduplicated before linking.
_MAX_ENUMERATED_LINKS = 1024


class AlignmentSide(NamedTuple):
    """One tokenizer's concatenated `ids`, with token counts `per_text` and the `starts` and `sizes` of its groups."""

    ids: np.ndarray
    per_text: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def distinct(self, group_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ids in a group and their counts."""
        return np.unique(
            self.ids[self.starts[group_idx] :][: self.sizes[group_idx]],
            return_counts=True,
        )


class Links(NamedTuple):
    """Distinct links, sorted by (`pairs`, `texts`). `weights` counts the occurrences of each pair in its text."""

    pairs: np.ndarray
    texts: np.ndarray
    weights: np.ndarray


def sum_by_key(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` for each key in `range(size)` using exact integer arithmetic."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, keys, values.astype(np.int64, copy=False))
    return sums


def merged(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial (keys, counts) arrays into totals, sorted by key."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    return distinct_keys, sum_by_key(inverse, counts, len(distinct_keys))


class AlignmentGroups:
    """Alignment groups built from the packed ids of a batch of texts. Id pairs are encoded as `a_id * b.size + b_id`."""

    def __init__(
        self,
        packed_ids: Sequence[Sequence[bytes]],
        a: Vocabulary,
        b: Vocabulary,
        same_bytes: np.ndarray,
    ) -> None:
        ids = [
            np.frombuffer(b"".join(buffers), vocab.id_type).astype(np.int64)
            for vocab, buffers in zip((a, b), packed_ids)
        ]
        end_offsets = [
            np.cumsum(vocab.lengths[token_ids]) for vocab, token_ids in zip((a, b), ids)
        ]
        boundary_counts = np.zeros(end_offsets[0].max(initial=0) + 1, np.uint8)
        boundary_counts[end_offsets[0]] = 1
        boundary_counts[end_offsets[1]] += 1

        def build_side(side_idx: int, vocab: Vocabulary) -> AlignmentSide:
            sizes = np.diff(
                np.flatnonzero(boundary_counts[end_offsets[side_idx]] == 2), prepend=-1
            )
            tokens_per_text = (
                np.array(list(map(len, packed_ids[side_idx])), np.int64)
                // vocab.id_type.itemsize
            )
            return AlignmentSide(
                ids[side_idx], tokens_per_text, start_offsets(sizes), sizes
            )

        self.a = build_side(0, a)
        self.b = build_side(1, b)
        self.n_texts = len(packed_ids[0])
        self.per_text = np.diff(
            np.searchsorted(self.a.starts, np.cumsum(self.a.per_text)), prepend=0
        )
        self.text_of, self.n_links = (
            np.repeat(np.arange(self.n_texts), self.per_text),
            self.a.sizes * self.b.sizes,
        )
        self._regular = (self.n_links == 1) & (
            same_bytes[self.a.ids[self.a.starts]] == self.b.ids[self.b.starts]
        )
        self._sizes = a.size, b.size

    def regular(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the `a` id and text index of each regular group (a single token, identical on both sides)."""
        return self.a.ids[self.a.starts[self._regular]], self.text_of[self._regular]

    def irregular(self) -> Links:
        """Return the links of all irregular groups."""
        small_groups = np.flatnonzero(
            ~self._regular & (self.n_links <= _MAX_ENUMERATED_LINKS)
        )
        range_indices, a_positions = expand_ranges(
            self.a.starts[small_groups], self.a.sizes[small_groups]
        )
        group_indices = small_groups[range_indices]
        a_indices, b_positions = expand_ranges(
            self.b.starts[group_indices], self.b.sizes[group_indices]
        )
        a_keys = (
            self.a.ids[a_positions] * (self._sizes[1] * self.n_texts)
            + self.text_of[group_indices]
        )
        keys, weights = np.unique(
            a_keys[a_indices] + self.b.ids[b_positions] * self.n_texts,
            return_counts=True,
        )
        if large_group_counts := list(self._large_groups()):
            keys, weights = merged([(keys, weights), *large_group_counts])
        return Links(*np.divmod(keys, self.n_texts), weights)

    def _large_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for group_idx in np.flatnonzero(self.n_links > _MAX_ENUMERATED_LINKS):
            (a_ids, a_counts), (b_ids, b_counts) = self.a.distinct(
                group_idx
            ), self.b.distinct(group_idx)
            pairs = np.add.outer(a_ids * self._sizes[1], b_ids).ravel()
            yield pairs * self.n_texts + self.text_of[group_idx], np.outer(
                a_counts, b_counts
            ).ravel()

    def written(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups as `a1,a2|b1;a3|b2,b3`."""
        a_groups, b_groups = (
            np.repeat(np.arange(len(side.sizes)), side.sizes)
            for side in (self.a, self.b)
        )
        a_ends = self.a.starts + self.a.sizes
        b_ends = self.b.starts + self.b.sizes
        string_indices = np.empty(len(a_groups) + len(b_groups), np.int64)
        string_indices[np.arange(len(a_groups)) + self.b.starts[a_groups]] = (
            4 * self.a.ids
        )
        string_indices[np.arange(len(b_groups)) + a_ends[b_groups]] = 4 * self.b.ids
        n_tokens = self.a.per_text + self.b.per_text
        string_indices[a_ends + self.b.starts - 1] += 1
        string_indices[a_ends + b_ends - 1] += 2
        string_indices[np.cumsum(n_tokens)[n_tokens > 0] - 1] += 1
        _, offsets, data = id_strings.take(string_indices).buffers()
        text_offsets = np.frombuffer(offsets, np.int64)[
            np.cumulative_sum(n_tokens, include_initial=True)
        ]
        return pa.Array.from_buffers(
            pa.large_string(), self.n_texts, [None, pa.py_buffer(text_offsets), data]
        )


def build_id_strings(vocab_size: int) -> pa.Array:
    """Build four decimal strings per id, ending in `,` (next id), `|` (other side), `;` (next group) or nothing (last)."""
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(vocab_size)
            for separator in (",", "|", ";", "")
        ],
        pa.large_string(),
    )
