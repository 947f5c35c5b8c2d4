"""Substring deduplication: remove the words of every window that also occurs in an earlier document.

Most windows are unique, and a count-min sketch (Cormode and Muthukrishnan, 2005) rules them out at four bytes each. The
sketch must grow with the corpus, so it is sharded by window hash and never collected. Documents are partitioned once
into size-bounded blocks, and each block then runs two queries against the shards:

1. It sends its local sketch. Each shard merges the sketches and flags the windows it estimates to be repeated. The
   sketch never underestimates, so there are no false negatives.
2. It sends only those candidate windows, as 128-bit digests of their words, each with the earliest of its documents
   that contains it. Each shard groups by digest and flags the windows that occur in an earlier document.

Each block deduplicates its windows before sending them, so a very common passage does not create a hot key.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tracelake.functions.sql import columns
from tracelake.llm.rows import IDENTITY_COLUMNS, as_bytes, build_identity_columns
from tracelake.llm.sharding import (
    MAX_FAN_OUT,
    MergedEntries,
    ShardQuery,
    shards_per_address,
)
from tracelake.llm.words import hash_windows, expand_ranges, start_offsets
from tracelake.skew import skew_safe_join

WINDOW_WORDS = 13

# Target bytes of input text per document block and per window shard.
BLOCK_BYTES = 4 * 2**20
SHARD_BYTES = 8 * 2**20

# One odd multiplier per sketch row, and log2 of the row width in each shard.
_ROW_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
SKETCH_WIDTH_BITS = 23

# Include a fixed per-row overhead, since even an empty text takes up space in its block.
_ROW_BYTES = "coalesce(octet_length(text), 0) + 64L"

_KEY_COLUMNS = ["doc_id", *IDENTITY_COLUMNS]
_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_KEY_COLUMNS, pa.int64()),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(
            pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})
        ),
    }
)


def count_min_estimate(
    keys: np.ndarray, counts: np.ndarray, width_bits: int
) -> np.ndarray:
    """Merge sparse sketches into one count-min sketch and estimate each key's total count.

    Each key hashes to one counter per row. Only one row is held in memory at a time.
    """
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        indices = keys * multiplier >> 32 - width_bits
        counters = np.zeros(2**width_bits, np.uint32)
        np.add.at(counters, indices, counts.astype(np.uint32))
        np.minimum(estimates, counters[indices], out=estimates)
    return estimates


def _merge_counts(
    shards: np.ndarray, keys: np.ndarray, counts: np.ndarray | None = None
) -> MergedEntries:
    """Build a sparse sketch, since most counters are zero. Counts are capped at two, enough to detect a repeat."""
    packed_keys, inverse = np.unique(
        shards.astype(np.uint64) << 32 | keys, return_inverse=True
    )
    totals = np.minimum(np.bincount(inverse, counts), 2).astype(np.uint8)
    return MergedEntries(
        packed_keys >> 32,
        (packed_keys.astype(np.uint32), totals),
        inverse,
        totals[inverse] > 1,
    )


def _flag_repeated(width_bits: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return count_min_estimate(keys, counts, width_bits) > 1


def _group_by_keys(
    ranks: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and group entries by `keys`. Return the index of each group's minimum rank, and each entry's group id."""
    order = np.lexsort((ranks, *reversed(keys)))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], group_ids


def _merge_first_occurrences(
    shards: np.ndarray, high: np.ndarray, low: np.ndarray, ranks: np.ndarray
) -> MergedEntries:
    """Keep the earliest occurrence of each window, keyed by the high and low halves of its digest."""
    first_idx, group_ids = _group_by_keys(ranks, shards, high, low)
    return MergedEntries(
        shards[first_idx],
        (high[first_idx], low[first_idx], ranks[first_idx]),
        group_ids,
        ranks > ranks[first_idx][group_ids],
    )


def _flag_later_occurrences(
    high: np.ndarray, low: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    first_idx, group_ids = _group_by_keys(ranks, high, low)
    return ranks > ranks[first_idx][group_ids]


class _SearchConfig(NamedTuple):
    """Settings shared by all blocks: the window size, the shard count and the two shard queries."""

    window: int
    n_shards: int
    repeated: ShardQuery
    beaten: ShardQuery


class _Block:
    """The windows of one document block. Rebuilt on each pass; its messages are independent of document order."""

    def __init__(self, docs: pa.Table, config: _SearchConfig) -> None:
        self._no = docs["block"][0].as_py()
        self._keys = docs.select(_KEY_COLUMNS)
        self._texts = as_bytes(docs["text"])
        self._window, n_shards, self._repeated, self._beaten = config
        hashes, windows_per_text, self._n_words = hash_windows(
            self._texts, self._window
        )
        doc_indices, self._first_word = expand_ranges(
            start_offsets(self._n_words), windows_per_text
        )
        self._ranks = docs["doc_rank"].to_numpy()[doc_indices]
        # The high 32 bits of a hash select the shard; the low 32 bits are the window's key within it.
        self._sketch = _merge_counts(
            (hashes >> 32) % n_shards, hashes.astype(np.uint32)
        )

    def sketch(self) -> pa.Table:
        """Build the shard requests containing this block's sketch."""
        return self._repeated.send(self._no, self._sketch)

    def claim(self, responses: pa.Table) -> pa.Table:
        """Build the shard requests for candidate duplicates, attaching the candidate mask to be echoed back."""
        is_candidate = self._repeated.unpack(responses, "flags", self._sketch.shards)
        _, candidates = self._claims(is_candidate)
        return self._beaten.send(
            self._no, candidates, self._beaten.pack(is_candidate, self._sketch.shards)
        )

    def cut(self, responses: pa.Table) -> pa.Table:
        """Remove the windows that occur in an earlier document, whether in this block or another."""
        first_words, candidates = self._claims(
            self._beaten.unpack(responses, "note", self._sketch.shards)
        )
        keep_mask = np.ones(self._n_words.sum(), bool)
        duplicate_starts = first_words[self._beaten.outcome(responses, candidates)]
        for offset in range(self._window):
            keep_mask[duplicate_starts + offset] = False
        doc_masks = np.split(keep_mask, np.cumsum(self._n_words)[:-1])
        texts, n_removed, spans = map(
            list, zip(*map(_remove_words, self._texts, doc_masks))
        )
        return pa.table(
            [*self._keys.columns, texts, self._n_words, n_removed, spans],
            schema=_RESULT_SCHEMA,
        )

    def _claims(self, is_candidate: np.ndarray) -> tuple[np.ndarray, MergedEntries]:
        """Return each candidate window's first word index, and the earliest occurrence of each distinct candidate."""
        occurrences = np.flatnonzero(is_candidate[self._sketch.entry_of])
        normalised = b"".join(b" ".join([*text.split(), b""]) for text in self._texts)
        word_starts = np.append(
            0, np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord(" ")) + 1
        )
        first_words = self._first_word[occurrences]
        spans = map(
            slice,
            word_starts[first_words].tolist(),
            word_starts[first_words + self._window].tolist(),
        )
        digests = np.fromiter(
            map(xxh3_128_digest, map(normalised.__getitem__, spans)), "S16"
        )
        shards = self._sketch.shards[self._sketch.entry_of[occurrences]]
        ranks = self._ranks[occurrences]
        return first_words, _merge_first_occurrences(
            shards, *digests.view(np.uint64).reshape(-1, 2).T, ranks
        )


def _remove_words(
    text: bytes, kept: np.ndarray
) -> tuple[str, int, list[tuple[int, int]]]:
    """Filter words by the `kept` mask. Return the text, the removed word count and the removed (start, length) spans."""
    boundaries = (
        np.flatnonzero(np.diff(kept, prepend=True, append=True)).reshape(-1, 2).tolist()
    )
    spans = [(start, end - start) for start, end in boundaries]
    words = compress(text.split(), kept.tolist()) if spans else text.split()
    return (
        b" ".join(words).decode(errors="replace"),
        sum(length for _, length in spans),
        spans,
    )


def _deduplicate_in_blocks(
    docs: DataFrame, n_blocks: int, config: _SearchConfig
) -> DataFrame:
    """Run the sketch, candidate and removal passes. All three reuse the same shuffle of the texts."""
    blocks = docs.selectExpr(
        f"pmod(xxhash64({', '.join(IDENTITY_COLUMNS)}), {n_blocks}) AS block", "*"
    ).groupBy("block")
    sketches = blocks.applyInArrow(
        lambda rows: _Block(rows, config).sketch(),
        from_arrow_schema(config.repeated.schema),
    )
    candidates = blocks.cogroup(
        config.repeated.ask(sketches).groupBy("sender")
    ).applyInArrow(
        lambda rows, responses: _Block(rows, config).claim(responses),
        from_arrow_schema(config.beaten.schema),
    )
    return blocks.cogroup(config.beaten.ask(candidates).groupBy("sender")).applyInArrow(
        lambda rows, responses: _Block(rows, config).cut(responses),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    sketch_width_bits: int = SKETCH_WIDTH_BITS,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated single-spaced `text`, `n_words`, `n_removed` and `removed` spans.

    A word is removed if it is part of a sequence of `window` words that also occurs in a document with a smaller id.
    Matching uses the original input, and repeats within a document or between rows with the same id are ignored. Null
    ids sort last. A null text becomes an empty string. The keyword-only parameters affect performance, never the result.
    """
    docs = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    ).select("*", *build_identity_columns())
    size_stats = docs.groupBy(*IDENTITY_COLUMNS).agg(
        *columns(size=f"max({_ROW_BYTES})", n="count(*)")
    )
    total_bytes, max_duplicate_bytes = (
        value or 0
        for value in size_stats.selectExpr(
            "sum(size * n)", "max(size * (n - 1))"
        ).first()
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks, n_shards = (
        max(2 * parallelism, math.ceil(total_bytes / limit))
        for limit in (block_bytes, shard_bytes)
    )

    shard_span = shards_per_address(n_shards, max_fan_out)
    flag_repeated = partial(_flag_repeated, sketch_width_bits)
    count_query = ShardQuery(
        {"keys": np.uint32, "counts": np.uint8},
        _merge_counts,
        flag_repeated,
        shard_span,
    )
    duplicate_query = ShardQuery(
        {"high": np.uint64, "low": np.uint64, "ranks": np.int64},
        _merge_first_occurrences,
        _flag_later_occurrences,
        shard_span,
    )
    config = _SearchConfig(window, n_shards, count_query, duplicate_query)
    if max_duplicate_bytes <= block_bytes:
        return _deduplicate_in_blocks(docs, n_blocks, config).drop(*IDENTITY_COLUMNS)

    # Identical rows hash to the same block. If they would overflow it, process one copy and join its result back.
    deduplicated = _deduplicate_in_blocks(
        docs.dropDuplicates(IDENTITY_COLUMNS), n_blocks, config
    ).drop("doc_id")
    return skew_safe_join(
        docs.select(*_KEY_COLUMNS), deduplicated, IDENTITY_COLUMNS
    ).drop(*IDENTITY_COLUMNS)
