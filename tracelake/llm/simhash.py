"""Near-duplicate detection with SimHash (Charikar, 2002): group texts by the Hamming distance of 64-bit fingerprints.

Only distinct fingerprints are searched, so exact duplicates count once. Fingerprints are assigned to size-bounded
buckets such that any two within the radius share a bucket. Each shard of buckets is indexed as one row of BK-trees and
joined to that shard's probe batches: by broadcast join if the computed index size allows, otherwise by shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tracelake.functions.sql import columns, let, alias_exprs
from tracelake.llm import bk_tree
from tracelake.llm.rows import IDENTITY_COLUMNS, build_identity_columns, map_texts
from tracelake.llm.words import shingles
from tracelake.operators.components import collapse_links, connected_components
from tracelake.session import materialize
from tracelake.skew import skew_safe_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Maximum fingerprints per tree, target fingerprints per shard, and maximum search tasks per shard.
MAX_TREE_SIZE = 4096
SHARD_SIZE = 2**15
PROBE_BATCHES = 4

# A tree stores two longs per fingerprint: the node, and its edge or bucket.
TREE_BYTES_PER_NODE = 16
MAX_BROADCAST_BYTES = 4 * 2**20

_VOTE_BATCH_SIZE = 2**15


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    ngrams = map(b" ".join, shingles(words, min(shingle_words, len(words))))
    hashes = np.fromiter(map(xxh64_intdigest, ngrams, repeat(SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def _split_bit_mask(mask: str, n_blocks: int) -> str:
    """Return SQL that distributes the set bits of `mask` round-robin across an array of `n_blocks` masks."""
    block_expr = f"aggregate(filter(bits, (bit, k) -> k % {n_blocks} = no), 0L, (block, bit) -> block | bit)"
    return let(
        f"transform(sequence(0, {n_blocks - 1}), no -> {block_expr})",
        bits=f"array_remove(transform(sequence(0, 63), place -> {mask} & shiftleft(1L, place)), 0L)",
    )


def _split(entries: DataFrame, blocks_expr: str) -> DataFrame:
    """Assign each entry to one sub-bucket per block mask, keyed by its fingerprint's bits under that mask."""
    exploded = entries.selectExpr("*", f"explode({blocks_expr}) AS block")
    return exploded.selectExpr(
        "xxhash64(bucket, block, fingerprint & block) AS bucket", "fingerprint"
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, max_tree_size: int
) -> tuple[DataFrame, int]:
    """Return (bucket, fingerprint) rows and their count, with each bucket small enough for one tree.

    A bucket's varying bits are divided into radius + 1 blocks. Two fingerprints within `radius` match on at least one
    block (Manku et al., 2007), so they share a bucket. Oversized buckets, whether from a large corpus or a dense cluster
    of near duplicates, are split repeatedly. Each split fixes a fraction of the varying bits, so few rounds are needed.
    """
    # A bucket larger than this has enough varying bits to give every block at least one.
    max_bucket_size = max(max_tree_size, 2**radius)
    agg_exprs = columns(
        n="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
    )
    block_exprs = alias_exprs(blocks=_split_bit_mask("varying", radius + 1))
    initial_masks = np.array(
        [sum(1 << bit for bit in range(i, 64, radius + 1)) for i in range(radius + 1)],
        np.uint64,
    )
    mask_literals = ", ".join(f"{mask}L" for mask in initial_masks.view(np.int64))
    finalized = []
    n_finalized = 0
    entries = _split(
        fingerprints.selectExpr("0L AS bucket", "fingerprint"),
        f"array({mask_literals})",
    )
    while True:
        bucket_stats = entries.groupBy("bucket").agg(*agg_exprs)
        n_within_limit, n_oversized = bucket_stats.selectExpr(
            f"sum(IF(n > {max_bucket_size}, 0, n))", f"count_if(n > {max_bucket_size})"
        ).first()
        n_finalized += n_within_limit or 0
        if not n_oversized:
            return reduce(DataFrame.unionByName, finalized, entries), n_finalized
        oversized = materialize(
            bucket_stats.filter(f"n > {max_bucket_size}").selectExpr(
                "bucket", *block_exprs
            )
        )
        finalized.append(skew_safe_join(entries, oversized, ["bucket"], "left_anti"))
        entries = materialize(
            _split(skew_safe_join(entries, oversized, ["bucket"], "inner"), "blocks")
        )


def _build_shard_index(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
    forest = bk_tree.build_forest(
        entries["bucket"].to_numpy(), entries["fingerprint"].to_numpy()
    )
    return pa.table(
        {
            "shard": [key[0].as_py()],
            **{name: [values] for name, values in forest._asdict().items()},
        }
    )


def _find_similarity_edges(
    fingerprints: DataFrame, radius: int, max_tree_size: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within `radius` bits."""

    def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                forest = bk_tree.BKForest(
                    *(
                        batch[name][row].values.to_numpy()
                        for name in bk_tree.BKForest._fields
                    )
                )
                buckets, probes = (
                    field.to_numpy() for field in batch["probes"][row].values.flatten()
                )
                edges = pa.record_batch({"node": probes[:0], "label": probes[:0]})
                for queries, matches in bk_tree.search(forest, buckets, probes, radius):
                    # Collapse matches incrementally, so a dense cluster costs one edge per member rather than per pair.
                    if (is_smaller := matches < queries).any():
                        new_edges = pa.record_batch(
                            {"node": queries[is_smaller], "label": matches[is_smaller]}
                        )
                        edges = collapse_links(pa.concat_batches([edges, new_edges]))
                yield edges

    entries, n_nodes = _assign_buckets(fingerprints, radius, max_tree_size)
    entries = entries.selectExpr(
        "*", f"pmod(bucket, {max(1, math.ceil(n_nodes / SHARD_SIZE))}) AS shard"
    )
    trees = entries.groupBy("shard").applyInArrow(
        _build_shard_index,
        "shard bigint, buckets array<bigint>, nodes array<bigint>, edges array<bigint>",
    )
    can_broadcast = n_nodes * TREE_BYTES_PER_NODE <= max_broadcast_bytes
    probes = entries.groupBy(
        "shard", F.expr(f"pmod(xxhash64(fingerprint), {PROBE_BATCHES})")
    ).agg(*columns(probes="collect_list(struct(bucket, fingerprint))"))
    joined = probes.join(trees.hint("broadcast" if can_broadcast else "merge"), "shard")
    return joined.select("probes", *bk_tree.BKForest._fields).mapInArrow(
        probe_index, "node bigint, label bigint"
    )


def _group_by_similarity(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    max_tree_size: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return each row's id, identity and fingerprint with its group's `component_id`, `group_size` and `head` identity."""
    fingerprint_col = map_texts(
        "text",
        lambda texts: [compute_fingerprint(text, shingle_words) for text in texts],
        pa.int64(),
    )
    fingerprinted = materialize(
        docs.select(
            "doc_id", *build_identity_columns(), fingerprint_col.alias("fingerprint")
        )
    )
    edges = _find_similarity_edges(
        fingerprinted.select("fingerprint").distinct(),
        radius,
        max_tree_size,
        max_broadcast_bytes,
    )
    with_components = skew_safe_join(
        fingerprinted,
        connected_components(edges).toDF("fingerprint", "label"),
        ["fingerprint"],
    )
    labelled = with_components.withColumn("label", F.coalesce("label", "fingerprint"))
    agg_exprs = columns(
        component_id="min(doc_id)",
        group_size="count(*)",
        head=f"min(struct({', '.join(IDENTITY_COLUMNS)}))",
    )
    return skew_safe_join(
        labelled, labelled.groupBy("label").agg(*agg_exprs), ["label"]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    max_tree_size: int = MAX_TREE_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id` (the smallest id in its group) and `group_size`.

    Text is ASCII-lowercased before shingling; a text shorter than `shingle_words` is a single shingle. A null text or
    one without words has fingerprint 0 and is matched like any other. A group is a connected component of fingerprints
    linked by a Hamming distance of at most `max_distance`. Rows with a null id are grouped too, and `component_id` is
    null only if every id in the group is. The last two parameters affect the query plan, never the result.
    """
    groups = _group_by_similarity(
        docs, shingle_words, max_distance, max_tree_size, max_broadcast_bytes
    )
    return groups.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per group: the one with the smallest id, with ties broken deterministically by content."""
    groups = _group_by_similarity(
        docs, shingle_words, max_distance, MAX_TREE_SIZE, MAX_BROADCAST_BYTES
    )
    is_head = " AND ".join(f"head.{name} = {name}" for name in IDENTITY_COLUMNS)
    members = (
        groups.filter("group_size > 1")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(*columns(n="count(*)", is_head=f"max({is_head})"))
    )
    duplicate_keys = materialize(members.filter("n > 1 OR NOT is_head"))
    keyed_docs = docs.select(F.struct("*").alias("doc"), *build_identity_columns())
    unique_docs = skew_safe_join(
        keyed_docs, duplicate_keys, IDENTITY_COLUMNS, "left_anti"
    ).select("doc.*")
    duplicate_heads = duplicate_keys.filter("is_head")
    if duplicate_heads.isEmpty():
        return unique_docs
    tied_docs = skew_safe_join(
        keyed_docs, duplicate_heads, IDENTITY_COLUMNS, "left_semi"
    )
    tied_docs = tied_docs.withColumn(
        "other_columns", F.col("doc").dropFields("text").cast("string")
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(IDENTITY_COLUMNS)} ORDER BY other_columns)"
    return unique_docs.union(
        tied_docs.withColumn("place", F.expr(row_number_expr))
        .filter("place = 1")
        .select("doc.*")
    )
