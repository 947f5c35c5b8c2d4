"""Benchmark decontamination: find the documents that contain a test item.

A short item in a long document has very low Jaccard similarity, so standard MinHash misses it. As in LSH Ensemble (Zhu
et al., 2016), items are partitioned by size, and each partition derives its own similarity threshold and band count
from the containment threshold. For each partition, documents are split into chunks a few times the size of its items.

Each band is a single MinHash value. It collides if the item's minimum-hash shingle occurs in the document and is also
the minimum of whichever chunk contains it. The false negative rate is therefore bounded regardless of document length
or how the shared shingles are distributed. Candidates are then verified against the actual words.

Items often share a prompt, and a document quoting it would collide with all of them. Signatures therefore exclude
shingles common to many items, and use enough extra bands to preserve the same bound.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.sql import literal
from tracelake.llm.minhash import (
    BandIndex,
    min_bands_required,
    min_shared_shingles,
    shingle_set,
)
from tracelake.llm.rows import (
    WHITESPACE_CHARS,
    build_identity_columns,
    map_texts,
    unused_column_name,
    with_struct_fields,
)
from tracelake.llm.words import folded, hash_windows, expand_ranges, start_offsets
from tracelake.session import materialize
from tracelake.skew import skew_safe_join

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# False negative probability for a document-item pair exactly at the threshold. It drops quickly above the threshold.
MISS_PROBABILITY = 1e-6

# Maximum estimated size of one index. Each item counts as its text size plus an allowance for its band keys.
MAX_INDEX_BYTES = 64 * 2**20
_KEY_BYTES_PER_ITEM = 2560

# A shingle is considered common if it occurs in more than this many items.
MAX_ITEMS_PER_SHINGLE = 32

_CHUNK_FACTOR = 4
_ID_FILTER_BITS = 21
_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)


class _IndexPartition(NamedTuple):
    shingle_words: int
    chunk: int
    members: list[int]
    bands: BandIndex


def _select_signature_shingles(
    texts: Sequence[bytes], size: int, min_containment: float
) -> tuple[np.ndarray, ...]:
    """Return the shingle hashes for each text's signature, their count, and the minimum number a match must contain.

    The rarest shingles are selected first. Common ones are added only until a match must contain a third of the
    selection.
    """
    hashes, counts_per_text, _ = hash_windows(texts, size)
    unique_hashes = list(
        map(np.unique, np.split(hashes, np.cumsum(counts_per_text)[:-1]))
    )
    hashes = np.concatenate(unique_hashes)
    n_shingles = np.array(list(map(len, unique_hashes)))
    text_indices, positions = expand_ranges(np.zeros_like(n_shingles), n_shingles)
    _, shingle_ids, item_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    n_rare = np.bincount(
        text_indices[item_counts[shingle_ids] <= MAX_ITEMS_PER_SHINGLE],
        minlength=len(texts),
    )
    max_missing = n_shingles - [
        min_shared_shingles(n, min_containment) for n in n_shingles.tolist()
    ]
    n_selected = np.clip(n_rare, 3 * max_missing // 2 + 1, n_shingles)
    sorted_hashes = hashes[np.lexsort((item_counts[shingle_ids], text_indices))]
    return (
        sorted_hashes[positions < n_selected[text_indices]],
        n_selected,
        n_selected - max_missing,
    )


def _partitions(
    texts: Sequence[bytes], shingle_words: int, min_containment: float
) -> Iterator[_IndexPartition]:
    """Partition texts so that signature shingle counts differ by less than 2x. A short text is a single shingle."""
    sizes = np.array([min(shingle_words, len(text.split())) for text in texts])
    for size in np.unique(sizes[sizes > 0]).tolist():
        members = np.flatnonzero(sizes == size)
        hashes, n_selected, min_shared = _select_signature_shingles(
            [texts[i] for i in members], size, min_containment
        )
        _, exponents = np.frexp(n_selected)
        for exponent in np.unique(exponents):
            mask = exponents == exponent
            chunk_size = _CHUNK_FACTOR * int(n_selected[mask].min())
            n_bands = min_bands_required(
                (min_shared / (chunk_size + n_selected))[mask].min(),
                1,
                MISS_PROBABILITY,
            )
            bands = BandIndex(
                hashes[np.repeat(mask, n_selected)], n_selected[mask], n_bands, rows=1
            )
            yield _IndexPartition(size, chunk_size, members[mask].tolist(), bands)


class BenchmarkIndex:
    """LSH index of benchmark items, built from a mapping of normalized text to item ids."""

    def __init__(
        self,
        items: Mapping[bytes, Sequence[int | None]],
        shingle_words: int,
        min_containment: float,
    ) -> None:
        self._texts = list(items)
        self._ids = list(items.values())
        self._min_containment = min_containment
        self._partitions = list(
            _partitions(self._texts, shingle_words, min_containment)
        )

    def search(self, texts: list[bytes]) -> list[list[tuple[int | None, float]]]:
        """Return (item_id, containment) for every item contained in each text."""
        texts, matches = list(map(folded, texts)), [[] for _ in texts]
        for (doc_idx, size), item_indices in self.candidates(texts).items():
            doc_shingles = shingle_set(texts[doc_idx], size)
            for item_idx in item_indices:
                item_shingles = shingle_set(self._texts[item_idx], size)
                if (
                    n_shared := len(item_shingles & doc_shingles)
                ) >= min_shared_shingles(len(item_shingles), self._min_containment):
                    matches[doc_idx] += [
                        (item_id, n_shared / len(item_shingles))
                        for item_id in self._ids[item_idx]
                    ]
        return matches

    def candidates(self, texts: list[bytes]) -> dict[tuple[int, int], set[int]]:
        """Return the items that collide with any chunk of each normalized text, keyed by (text index, shingle size)."""
        candidates = defaultdict(set)
        shingles_by_size = {
            size: hash_windows(texts, size)
            for size in {p.shingle_words for p in self._partitions}
        }
        for size, chunk_size, members, bands in self._partitions:
            hashes, n_shingles, _ = shingles_by_size[size]
            doc_idx, chunk_idx = expand_ranges(
                np.zeros_like(n_shingles), -(-n_shingles // chunk_size)
            )
            starts = start_offsets(n_shingles)[doc_idx] + chunk_idx * chunk_size
            counts = np.minimum(
                chunk_size, n_shingles[doc_idx] - chunk_idx * chunk_size
            )
            for query_idx, member_idx in bands.collisions(hashes, starts, counts):
                candidates[doc_idx[query_idx], size].add(members[member_idx])
        return candidates


def _iter_item_blocks(
    items: DataFrame, n_parts: int, max_bytes: int
) -> Iterator[dict[bytes, list[int | None]]]:
    """Yield items in blocks with an estimated size of at most `max_bytes`, fetching one block at a time."""
    block, block_bytes = defaultdict(list), 0
    for item_id, text, item_bytes in items.repartition(n_parts).toLocalIterator():
        if block and block_bytes + item_bytes > max_bytes:
            yield block
            block, block_bytes = defaultdict(list), 0
        block[b" ".join(folded(bytes(text)).split())].append(item_id)
        block_bytes += item_bytes
    yield block


def _with_matches(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    shingle_words: int,
    min_containment: float,
    max_index_bytes: int,
) -> DataFrame:
    """Add the column `name`, an array of (item_id, containment) structs."""

    def build_matches_col(block: Mapping[bytes, Sequence[int | None]]) -> Column:
        return map_texts(
            "text",
            BenchmarkIndex(block, shingle_words, min_containment).search,
            _MATCHES_TYPE,
        )

    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "CAST(item_id AS bigint)",
        "CAST(text AS binary)",
        f"octet_length(text) + {_KEY_BYTES_PER_ITEM}L AS weight",
    )
    total_bytes = items.agg(F.sum("weight")).first()[0] or 1
    blocks = _iter_item_blocks(
        items, math.ceil(total_bytes / max_index_bytes), max_index_bytes
    )
    if total_bytes <= max_index_bytes:
        (block,) = blocks
        return docs.withColumn(name, F.explode(F.array(build_matches_col(block))))

    # The benchmark is too large for one index, so scan once per block and keep only the matches, keyed by text digest.
    digest = F.expr("sha2(coalesce(text, ''), 256)").alias("digest")
    matches = reduce(
        DataFrame.union,
        (
            materialize(docs.select(digest, F.explode(build_matches_col(block))))
            for block in blocks
        ),
    )
    matches_by_digest = matches.groupBy("digest").agg(
        F.collect_set("col").alias("matches")
    )
    joined = skew_safe_join(
        docs.select(F.struct("*").alias("doc"), digest), matches_by_digest, ["digest"]
    )
    return joined.select("doc.*", F.coalesce("matches", F.array()).alias(name))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    *,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array of (item_id, containment), sorted by item id.

    `benchmark` must have `item_id` and `text` columns. Containment is the fraction of an item's distinct shingles found
    in the document, ignoring case and punctuation. An item shorter than a shingle must occur in full. Null and empty
    texts never match on either side, and duplicate items count once. Rows are searched independently, so ids may be
    null or duplicated.
    """
    tmp_col = unused_column_name(docs)
    matched = _with_matches(
        docs, tmp_col, benchmark, shingle_words, min_containment, max_index_bytes
    )
    result = F.struct(
        (F.size(tmp_col) > 0).alias("contaminated"),
        F.sort_array(F.array_distinct(tmp_col)).alias("matches"),
    )
    return with_struct_fields(matched, result).drop(tmp_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop rows that contain a `benchmark` item, leaving the other rows unchanged."""
    tmp_col = unused_column_name(docs)
    matched = _with_matches(
        docs, tmp_col, benchmark, shingle_words, min_containment, MAX_INDEX_BYTES
    )
    return matched.filter(F.size(tmp_col) == 0).drop(tmp_col)


def drop_contaminated_at_source(
    docs: DataFrame, source_docs: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Drop rows derived from a contaminated document in `source_docs`, leaving the other rows unchanged.

    Removing a line from the middle of a quoted item prevents detection but leaves the rest of the item in the text. A
    row is derived from a source document if that document has the same id and contains the row's first non-blank line.
    Rows with no words or no source document are kept.
    """
    (doc_rank, _), line_pattern = build_identity_columns(), literal(
        rf"[^{WHITESPACE_CHARS}][^\n]*"
    )
    contaminated = find_contamination(
        source_docs.select("doc_id", "text"), benchmark
    ).filter("contaminated")
    lines = contaminated.select(
        doc_rank,
        F.expr(f"explode(regexp_extract_all(text, {line_pattern}, 0)) AS line"),
    )
    blocklist = materialize(lines.withColumn("line", F.xxhash64("line")).distinct())
    first_line_hash = F.expr(
        f"xxhash64(regexp_extract(text, {line_pattern}, 0)) AS line"
    )
    # Broadcast truncated hashes of the contaminated ids as a prefilter, so only candidate rows' texts are shuffled.
    id_hash_bits = F.expr(f"xxhash64(doc_rank) & {2**_ID_FILTER_BITS - 1} AS bits")
    rows = docs.select(F.struct("*").alias("doc"), doc_rank, first_line_hash).select(
        "*", id_hash_bits
    )
    id_filter = F.broadcast(blocklist.select(id_hash_bits).distinct())
    false_positives = skew_safe_join(
        rows.join(id_filter, "bits", "left_semi"),
        blocklist,
        blocklist.columns,
        "left_anti",
    )
    return (
        rows.join(id_filter, "bits", "left_anti")
        .select("doc.*")
        .union(false_positives.select("doc.*"))
    )
