"""Collocation mining: find frequent word n-grams whose parts rarely occur separately.

Almost all n-grams in a corpus are rare, so they are never materialized as strings. Documents are hash-partitioned into
blocks and processed in three steps:

1. Each block computes a Rabin-Karp fingerprint for every n-gram, as the difference of two polynomial prefix hashes over
   its words.
2. Fingerprints are shuffled to shards with their counts and a pointer to their occurrences. The pointer is implicit
   (the sending block and the offset in its message), so it adds no bytes. Each shard sums the counts and responds with
   the pointers of the frequent fingerprints.
3. Each block resolves those pointers against its text, groups the occurrences by their actual words, and builds each
   phrase string once. The final counts are summed by phrase.

A hash collision can only overestimate a phrase's frequency, so there are no false negatives, and step 3 makes every
count exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tracelake.functions.sql import columns, inline_structs, alias_exprs, named_struct
from tracelake.llm.rows import NULL_ID_RANK, as_bytes
from tracelake.llm.sharding import (
    MAX_FAN_OUT,
    MergedEntries,
    ShardQuery,
    shards_per_address,
)
from tracelake.session import materialize
from tracelake.skew import skew_safe_join

MAX_WORDS = 4
MIN_COUNT = 30
TOP_PHRASES = 2000
# A phrase is subsumed if one longer phrase accounts for at least this percentage of its occurrences.
SUBSUMED_PERCENT = 80
# Scores are Dice coefficients in parts per million.
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"

# Phrases never span a break character.
BREAKS, SPACES = b".,;:!?\n\v\f\r", b" \t"

# Target text size per block. Shard and block counts are equal, so each shard receives about one block's fingerprints.
BLOCK_BYTES = 2**22
# Number of fingerprint bits retained in addition to those that select the shard; at most 24.
RESIDUE_BITS = 24

# The base must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_IS_BREAK, _IS_SPACE = (
    np.isin(np.arange(256), list(chars)) for chars in (BREAKS, SPACES)
)
_ROW_BYTES = "coalesce(octet_length(text), 0) + 64L"
_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "phrase": pa.binary(),
        "n_words": pa.int8(),
        "count": pa.int64(),
        "doc_rank": pa.int64(),
    }
)
_RANK_SALT_BUCKETS = 64


def _merge(
    enough: int,
    shards: np.ndarray,
    high: np.ndarray,
    low: np.ndarray,
    counts: np.ndarray,
) -> MergedEntries:
    """Sum counts by fingerprint, capped at `enough` because only reaching that threshold matters."""
    keys, key_indices = np.unique(
        (shards.astype(np.uint64) << 16 | high) << 8 | low, return_inverse=True
    )
    totals = np.minimum(np.bincount(key_indices, counts), enough).astype(
        np.min_scalar_type(enough)
    )
    fields = (keys >> 8).astype(np.uint16), keys.astype(np.uint8), totals
    return MergedEntries(
        keys >> 24, fields, key_indices, (totals >= enough)[key_indices]
    )


def _are_frequent(
    enough: int, high: np.ndarray, low: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    residues = high.astype(np.uint32) << 8 | low
    totals = np.zeros(2**24, np.min_scalar_type(int(counts.sum())))
    np.add.at(totals, residues, counts.astype(totals.dtype))
    return totals[residues] >= enough


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, as_bytes(values)), np.uint64, len(values))


class _SearchConfig(NamedTuple):
    """Search settings shared by all blocks."""

    max_words: int
    n_shards: int
    residue_bits: int
    frequent: ShardQuery


class _NgramBlock:
    """The n-grams of one block. Rebuilt in each of the two passes; results do not depend on document order."""

    def __init__(self, docs: pa.Table, config: _SearchConfig) -> None:
        self._no = docs["block"][0].as_py()
        self._search = config
        self._langs = docs["lang"].combine_chunks().dictionary_encode()
        self._ranks = docs["doc_rank"].to_numpy()
        self._weights = docs["weight"].to_numpy()
        self._words, self._doc_of, segment_ids = self._split(as_bytes(docs["text"]))
        self._lang_of = self._langs.indices.to_numpy()[self._doc_of]
        # For each n-gram length, a mask of the start positions where the n-gram stays within one segment.
        padded = np.append(segment_ids, np.full(config.max_words, -1))
        self._fits = [
            segment_ids == padded[offset : offset + len(segment_ids)]
            for offset in range(config.max_words)
        ]

    def fingerprints(self) -> pa.Table:
        """Build the fingerprint messages this block sends to the shards."""
        return self._search.frequent.send(self._no, self._entries())

    def phrases(self, responses: pa.Table) -> pa.Table:
        """Return exact counts for phrases with a frequent fingerprint. The empty phrase holds the total word count."""
        is_frequent = self._search.frequent.outcome(responses, self._entries())
        word_ids = self._words.indices.to_numpy()
        vocab = self._words.dictionary
        starts = np.arange(len(word_ids))
        phrase_ids = self._lang_of.astype(np.int64)
        count_tables = [self._counted(starts, phrase_ids, 0)]
        for n_words, (is_valid_start, flags) in enumerate(
            zip(self._fits, self._by_length(is_frequent)), 1
        ):
            is_candidate = np.zeros(len(word_ids), bool)
            is_candidate[is_valid_start] = flags
            # Key each phrase by its prefix and last word. A candidate with an infrequent prefix is a hash collision.
            starts, phrase_ids = (
                starts[is_candidate[starts]],
                phrase_ids[is_candidate[starts]],
            )
            _, phrase_ids = np.unique(
                phrase_ids * len(vocab) + word_ids[starts + n_words - 1],
                return_inverse=True,
            )
            count_tables.append(self._counted(starts, phrase_ids, n_words))
        return pa.concat_tables(count_tables)

    @staticmethod
    def _split(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return the dictionary-encoded words, with each word's document index and break-delimited segment id."""
        joined = b"\n".join([b"", *texts, b""]).lower()
        codes = np.frombuffer(joined, np.uint8)
        is_delimiter = (_IS_BREAK | _IS_SPACE)[codes]
        offsets = np.append(
            0, np.flatnonzero(is_delimiter[1:] != is_delimiter[:-1]) + 1
        )
        runs = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, joined))],
        )
        words = runs.take(np.arange(1, len(runs), 2)).dictionary_encode()
        starts = offsets[1::2]
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        breaks = np.flatnonzero(_IS_BREAK[codes])
        return (
            words,
            np.searchsorted(text_ends, starts),
            np.searchsorted(breaks, starts),
        )

    def _hashed(self) -> Iterator[np.ndarray]:
        """Yield the fingerprints of all n-grams of each length, salted by language."""
        hashes = _hash_values(self._words.dictionary)[self._words.indices.to_numpy()]
        powers, inverses = (
            np.cumprod(np.full(len(hashes), pow(_HASH_BASE, sign, 2**64), np.uint64))
            for sign in (1, -1)
        )
        prefixes = np.cumulative_sum(hashes * powers, include_initial=True)
        lang_salts = _hash_values(self._langs.dictionary)[self._lang_of]
        for n_words, is_valid_start in enumerate(self._fits, 1):
            starts = np.flatnonzero(is_valid_start)
            yield (
                (prefixes[starts + n_words] - prefixes[starts]) * inverses[starts]
                + lang_salts[starts]
            ) * _HASH_BASE

    def _entries(self) -> MergedEntries:
        _, n_shards, residue_bits, query = self._search
        hashes = np.concatenate(list(self._hashed()))
        weights = self._weights[self._doc_of]
        shards = (hashes >> 32).astype(np.uint32) % n_shards
        residues = hashes.astype(np.uint32) >> 32 - residue_bits
        counts = np.concatenate([weights[mask] for mask in self._fits])
        return query.merge(
            shards, (residues >> 8).astype(np.uint16), residues.astype(np.uint8), counts
        )

    def _by_length(self, flags: np.ndarray) -> list[np.ndarray]:
        return np.split(flags, np.cumsum([mask.sum() for mask in self._fits])[:-1])

    def _counted(
        self, starts: np.ndarray, phrase_ids: np.ndarray, n_words: int
    ) -> pa.Table:
        """Aggregate the given occurrences into one row per distinct phrase."""
        size = phrase_ids.max(initial=-1) + 1
        doc_indices = self._doc_of[starts]
        counts, ranks, examples = (
            np.zeros(size, np.int64),
            np.full(size, NULL_ID_RANK),
            np.zeros(size, np.int64),
        )
        np.add.at(counts, phrase_ids, self._weights[doc_indices])
        np.minimum.at(ranks, phrase_ids, self._ranks[doc_indices])
        examples[phrase_ids] = starts
        counts, ranks, examples = (
            values[counts > 0] for values in (counts, ranks, examples)
        )
        words = [
            self._words.take(examples + i).dictionary_decode().cast(pa.binary())
            for i in range(n_words)
        ]
        phrases = (
            pc.binary_join_element_wise(*words, b" ")
            if words
            else [b""] * len(examples)
        )
        langs = self._langs.dictionary.take(self._lang_of[examples])
        return pa.table(
            [langs, phrases, np.full(len(examples), n_words, np.int8), counts, ranks],
            schema=_COUNTS_SCHEMA,
        )


def count_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    *,
    block_bytes: int = BLOCK_BYTES,
    residue_bits: int = RESIDUE_BITS,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Count each `phrase` of 1 to `max_words` words that occurs at least `min_count` times within a `lang`.

    Each row has `n_words`, the exact `count` (including overlaps) and `first_doc_id`, the smallest id of a document
    containing the phrase. The empty phrase holds the language's total word count. ASCII letters are lowercased. A null
    or missing `lang` defaults to "und", null text has no words, and duplicate rows are each counted. The keyword-only
    parameters affect performance, never the result.
    """
    lang_expr = "CAST(lang AS string)" if "lang" in docs.columns else "NULL"
    rows = docs.selectExpr(
        *alias_exprs(
            doc_rank=f"coalesce(CAST(doc_id AS bigint), {NULL_ID_RANK})",
            lang=f"coalesce({lang_expr}, '{UNKNOWN_LANGUAGE}')",
            text="CAST(text AS string)",
            weight="1L",
        )
    )
    row_hash = "xxhash64(doc_rank, lang, text)"
    stats = rows.groupBy(*columns(row=row_hash)).agg(
        *columns(size=f"max({_ROW_BYTES})", n="count(*)")
    )
    n_bytes, max_dup_bytes = (
        value or 0
        for value in stats.selectExpr("sum(size * n)", "max(size * (n - 1))").first()
    )
    if max_dup_bytes > block_bytes:
        # Duplicate rows hash to the same block. Collapse them into one weighted row to avoid an oversized block.
        rows = rows.groupBy("doc_rank", "lang", "text").agg(*columns(weight="count(*)"))

    n_blocks = max(
        2 * docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / block_bytes),
    )
    fields = {
        "high": np.uint16,
        "low": np.uint8,
        "counts": np.min_scalar_type(min_count).type,
    }
    callbacks = partial(_merge, min_count), partial(_are_frequent, min_count)
    query = ShardQuery(fields, *callbacks, shards_per_address(n_blocks, max_fan_out))
    config = _SearchConfig(max_words, n_blocks, residue_bits, query)

    # Both passes reuse the same shuffle of the texts.
    blocks = rows.selectExpr(f"pmod({row_hash}, {n_blocks}) AS block", "*").groupBy(
        "block"
    )
    messages = blocks.applyInArrow(
        lambda block: _NgramBlock(block, config).fingerprints(),
        from_arrow_schema(query.schema),
    )
    block_counts = blocks.cogroup(query.ask(messages).groupBy("sender")).applyInArrow(
        lambda block, responses: _NgramBlock(block, config).phrases(responses),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    agg_exprs = columns(
        count="sum(count)", first_doc_id=f"nullif(min(doc_rank), {NULL_ID_RANK})"
    )
    phrases = block_counts.groupBy(
        "lang", *columns(phrase="CAST(phrase AS string)"), "n_words"
    ).agg(*agg_exprs)
    return phrases.where(f"count >= {min_count} OR n_words = 0")


def _slice_phrase(start: int, n_words: int | str) -> str:
    return f"array_join(slice(split(phrase, ' '), {start + 1}, {n_words}), ' ')"


def _find_min_dice_splits(counts: DataFrame, max_words: int) -> DataFrame:
    """Find the two-way split (`cut`) of each multi-word phrase with the lowest Dice score, taking the first on ties."""
    split_exprs = (
        named_struct(
            k=str(k), head=_slice_phrase(0, k), tail=_slice_phrase(k, max_words)
        )
        for k in range(1, max_words)
    )
    splits = counts.selectExpr("*", inline_structs(*split_exprs)).where("k < n_words")
    for part in ("head", "tail"):
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part}", f"count AS {part}_count"
        )
        splits = skew_safe_join(splits, part_counts, ["lang", part], "inner")
    to_decimal = "CAST({} AS decimal(28, 0))".format
    score = f"({2 * SCORE_SCALE} * {to_decimal('count')}) div ({to_decimal('head_count')} + tail_count)"
    scored_split = named_struct(
        score=score, k="k", head_count="head_count", tail_count="tail_count"
    )
    return splits.groupBy("lang", "phrase", "count", "first_doc_id").agg(
        *columns(cut=f"min({scored_split})")
    )


def _max_superphrase_counts(counts: DataFrame, max_words: int) -> DataFrame:
    """Return, for each subphrase, the count of the most frequent longer phrase that contains it."""
    spans = [
        (start, n_words)
        for n_words in range(1, max_words)
        for start in range(max_words - n_words + 1)
    ]
    span_exprs = (
        named_struct(
            inner_phrase=_slice_phrase(*span), size=str(span[1]), reach=str(sum(span))
        )
        for span in spans
    )
    subphrases = counts.selectExpr("*", inline_structs(*span_exprs)).where(
        "size > 1 AND size < n_words AND reach <= n_words"
    )
    return subphrases.groupBy("lang", *columns(phrase="inner_phrase")).agg(
        *columns(enclosing_count="max(count)")
    )


def rank_collocations(
    counts: DataFrame,
    max_words: int = MAX_WORDS,
    top: int = TOP_PHRASES,
    subsumed_percent: int = SUBSUMED_PERCENT,
) -> DataFrame:
    """Return the `top` collocations per language from a materialized `count_phrases` result.

    A phrase that occurs `a` times is split into two parts that occur `l` and `r` times. Its `score` is the minimum of
    2a / (l + r) over all splits, in integer parts per million; `n` is the language's total word count. Phrases that
    mostly occur within one longer frequent phrase are excluded. `rank` orders by descending score, then descending `a`,
    then the phrase's bytes.
    """
    scored = _find_min_dice_splits(counts, max_words).join(
        _max_superphrase_counts(counts, max_words), ["lang", "phrase"], "left"
    )
    candidates = scored.where(
        f"100BD * coalesce(enclosing_count, 0) < {subsumed_percent}BD * count"
    ).selectExpr(
        "lang",
        "phrase",
        *alias_exprs(
            a="count", l="cut.head_count", r="cut.tail_count", score="cut.score"
        ),
        "first_doc_id",
    )
    # Phrases may be skewed towards one language, so take the top phrases per salt bucket before the final ranking.
    for partition_keys in (
        f"lang, pmod(xxhash64(phrase), {_RANK_SALT_BUCKETS})",
        "lang",
    ):
        rank = f"CAST(row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, a DESC, phrase) AS bigint) AS rank"
        candidates = (
            candidates.drop("rank").selectExpr("*", rank).where(f"rank <= {top}")
        )
    totals = counts.where("n_words = 0").selectExpr("lang", "count AS n")
    return candidates.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "first_doc_id"
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP_PHRASES,
) -> DataFrame:
    """Run `count_phrases` and then `rank_collocations` on `docs`. The result is empty if no phrase is frequent."""
    return rank_collocations(
        materialize(count_phrases(docs, max_words, min_count)), max_words, top
    )
