"""Cross-tokenizer alignment: map the tokens of one vocabulary to those of another for distillation.

Each text is encoded by both tokenizers and split into groups at the byte offsets where their token boundaries coincide.
Within a group, every token on one side is *linked* to every token on the other.

Many groups are *regular*: a single token with identical bytes on both sides. These are detected with a lookup array
that maps each id to its byte-identical counterpart, then counted and scored using vocabulary-sized vectors. Only the
irregular groups are expanded into id pairs and shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tracelake.functions.sql import columns, named_struct
from tracelake.llm.alignment.groups import (
    AlignmentGroups,
    merged,
    build_id_strings,
    sum_by_key,
)
from tracelake.llm.alignment.vocabularies import PairEncoder, TokenizerPair, Vocabulary
from tracelake.llm.rows import (
    SLICE_BYTES,
    as_bytes,
    map_texts,
    slice_by_bytes,
    unused_column_name,
    with_struct_fields_once,
    with_struct_fields,
)
from tracelake.session import materialize
from tracelake.skew import skew_safe_join

# Maximum number of irregular pairs whose counts are sent to every task (17 bytes each). Less frequent pairs are joined.
MAX_SHARED_PAIRS = 2**19
# Number of pair counts a task buffers before aggregating and emitting them.
_MAX_BUFFERED_PAIRS = 2**22

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNMENT_TYPE = pa.struct(
    {
        "a_ids": pa.binary(),
        "b_ids": pa.binary(),
        "groups": pa.string(),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
    }
)
_COUNTS_SCHEMA = pa.schema({"pair": pa.int64(), "n_docs": pa.int64()})
_UNSCORED_TYPE = pa.struct({"pair": pa.int64(), "weight": pa.int64()})
_SCORES_TYPE = pa.struct(
    {
        "n_best": pa.int64(),
        "count_sum": pa.int64(),
        "unscored": pa.list_(_UNSCORED_TYPE),
    }
)


class _TokenGrouper(NamedTuple):
    """Splits stored token ids into alignment groups. Holds the vocabularies so tasks do not need the tokenizers."""

    a: Vocabulary
    b: Vocabulary
    same_bytes: np.ndarray

    def groups(self, a_ids: pa.Array, b_ids: pa.Array) -> Iterator[AlignmentGroups]:
        """Yield the alignment groups for a batch, one chunk of texts at a time."""
        b_iter = iter(as_bytes(b_ids))
        for a_chunk in slice_by_bytes(as_bytes(a_ids), SLICE_BYTES // 2):
            yield AlignmentGroups((a_chunk, [next(b_iter) for _ in a_chunk]), *self)

    def are_same(self, pairs: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairs whose two tokens are byte-identical."""
        a_ids, b_ids = np.divmod(pairs, self.b.size)
        return self.same_bytes[a_ids] == b_ids


def _cutter(tokenizers: TokenizerPair) -> _TokenGrouper:
    return _TokenGrouper(tokenizers.a, tokenizers.b, tokenizers.same_bytes)


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Tokenize `text` with a leading space and add packed `a_ids` and `b_ids`, plus `groups` as `a1,a2|b1;a3|b2,b3`.

    Also adds the counts `n_a`, `n_b`, `n_groups` and `n_links`. Special token strings are treated as plain text. A text
    has no tokens if it is null, empty, or does not round-trip byte for byte through both tokenizers. Each text is
    encoded independently and in full, so duplicate rows are allowed, empty input gives empty output and no shuffle is
    needed. Existing columns with the same names are overwritten.
    """
    encoder = PairEncoder(tokenizers)
    grouper = _cutter(tokenizers)
    id_strings = build_id_strings(max(tokenizers.a.size, tokenizers.b.size))

    def align_batch(texts: list[bytes]) -> pa.Array:
        packed_ids = list(zip(*encoder.encode(texts)))
        groups = AlignmentGroups(packed_ids, *grouper)
        n_links = sum_by_key(groups.text_of, groups.n_links, len(texts))
        totals = groups.a.per_text, groups.b.per_text, groups.per_text, n_links
        return pa.record_batch(
            [*packed_ids, groups.written(id_strings), *totals],
            pa.schema(_ALIGNMENT_TYPE),
        ).to_struct_array()

    return with_struct_fields_once(
        docs, map_texts("text", align_batch, _ALIGNMENT_TYPE)
    )


def count_links(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each linked (`a_id`, `b_id`) pair with its document frequency `n_docs` and an `is_best` flag.

    `is_best` marks the pairs with the highest `n_docs` for their `a_id`, including ties. A pair is counted at most once
    per row, and duplicate rows are counted separately. The result size is bounded by the vocabulary sizes.
    """
    grouper = _cutter(tokenizers)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identical_counts, buffer = np.zeros(grouper.a.size, np.int64), []
        for batch in batches:
            for groups in grouper.groups(*batch.columns):
                (a_ids, text_indices), links = groups.regular(), groups.irregular()
                # Byte-identical tokens can also be linked in an irregular group; deduplicate so each text counts once.
                is_identical = grouper.are_same(links.pairs)
                a_ids = np.append(a_ids, links.pairs[is_identical] // grouper.b.size)
                text_indices = np.append(text_indices, links.texts[is_identical])
                unique_keys, _ = np.unique(
                    a_ids * groups.n_texts + text_indices, return_counts=True
                )
                identical_counts += np.bincount(
                    unique_keys // groups.n_texts, minlength=grouper.a.size
                )
                buffer.append(np.unique(links.pairs[~is_identical], return_counts=True))
                if sum(len(pairs) for pairs, _ in buffer) > _MAX_BUFFERED_PAIRS:
                    yield pa.record_batch(list(merged(buffer)), _COUNTS_SCHEMA)
                    buffer = []
        seen_ids = np.flatnonzero(identical_counts)
        yield pa.record_batch(
            [
                seen_ids * grouper.b.size + grouper.same_bytes[seen_ids],
                identical_counts[seen_ids],
            ],
            _COUNTS_SCHEMA,
        )
        if buffer:
            yield pa.record_batch(list(merged(buffer)), _COUNTS_SCHEMA)

    partial_counts = aligned.select("a_ids", "b_ids").mapInArrow(
        count_partition, from_arrow_schema(_COUNTS_SCHEMA)
    )
    totals = partial_counts.groupBy("pair").agg(*columns(n_docs="sum(n_docs)"))
    pairs = totals.select(
        *columns(a_id=f"pair div {grouper.b.size}", b_id=f"pair % {grouper.b.size}"),
        "n_docs",
    )
    return pairs.selectExpr(
        "*", "n_docs = max(n_docs) OVER (PARTITION BY a_id) AS is_best"
    )


class _LinkScorer:
    """Scores links with map-side lookups: vectors for regular groups and a table of the most frequent pairs."""

    def __init__(
        self, counts: DataFrame, grouper: _TokenGrouper, max_pairs: int
    ) -> None:
        histogram = (
            counts.groupBy(*columns(level="length(bin(n_docs))"))
            .count()
            .orderBy(F.desc("level"))
            .collect()
        )
        cutoff_index = np.searchsorted(
            np.cumsum([n_pairs for _, n_pairs in histogram]), max_pairs, "right"
        )
        min_docs = (
            2 ** histogram[cutoff_index].level if cutoff_index < len(histogram) else 0
        )
        a_ids = np.flatnonzero(grouper.same_bytes >= 0)
        identical_pairs = counts.sparkSession.createDataFrame(
            pa.table({"pair": a_ids * grouper.b.size + grouper.same_bytes[a_ids]})
        )
        rare_identical_counts = counts.where(f"n_docs < {min_docs}").join(
            F.broadcast(identical_pairs), "pair", "left_semi"
        )
        shared_counts = (
            counts.where(f"n_docs >= {min_docs}")
            .unionByName(rare_identical_counts)
            .toArrow()
            .sort_by("pair")
        )

        # Append a sentinel larger than any pair key to keep searchsorted indices in bounds.
        self._cutter = grouper
        self._pairs = np.append(
            shared_counts["pair"].to_numpy(), grouper.a.size * grouper.b.size
        )
        self._values = [
            np.append(shared_counts[name].to_numpy(), False)
            for name in ("is_best", "n_docs")
        ]
        indices = np.searchsorted(
            self._pairs, np.arange(grouper.a.size) * grouper.b.size + grouper.same_bytes
        )
        self._vectors = [values[indices] for values in self._values]

    def score(self, groups: AlignmentGroups) -> pa.Array:
        """Sum each text's scores over the links found in the local lookups, and return the rest as `unscored`."""
        (a_ids, text_indices), links = groups.regular(), groups.irregular()
        indices = np.searchsorted(self._pairs, links.pairs)
        is_matched = self._pairs[indices] == links.pairs
        sums = [
            sum_by_key(text_indices, vector[a_ids], groups.n_texts)
            + sum_by_key(
                links.texts,
                values[indices] * links.weights * is_matched,
                groups.n_texts,
            )
            for vector, values in zip(self._vectors, self._values)
        ]
        unmatched = np.flatnonzero(~is_matched)
        unmatched = unmatched[np.argsort(links.texts[unmatched], kind="stable")]
        entries = pa.StructArray.from_arrays(
            [links.pairs[unmatched], links.weights[unmatched]],
            fields=list(_UNSCORED_TYPE),
        )
        unscored = pa.ListArray.from_arrays(
            np.searchsorted(links.texts[unmatched], np.arange(groups.n_texts + 1)),
            entries,
        )
        return pa.StructArray.from_arrays([*sums, unscored], fields=list(_SCORES_TYPE))


def score_links(
    aligned: DataFrame,
    tokenizers: TokenizerPair,
    *,
    max_shared_pairs: int = MAX_SHARED_PAIRS,
) -> DataFrame:
    """Score each row from `align_tokens` by the frequency of its links across all rows, as computed by `count_links`.

    Adds `n_best`, the number of links whose pair has `is_best` set, and `count_sum`, the sum of `n_docs` over all the
    row's links. Both are 0 for rows without tokens. Rows are materialized, then shuffled with any columns used
    downstream, so drop large columns first. `max_shared_pairs` affects only the query plan, not the result.
    """
    row_id_col = unused_column_name(aligned)
    rows = materialize(aligned.withColumn(row_id_col, F.monotonically_increasing_id()))
    grouper = _cutter(tokenizers)
    pair_expr = f"a_id * {grouper.b.size} + b_id AS pair"
    counts = materialize(
        count_links(rows, tokenizers).selectExpr(pair_expr, "n_docs", "is_best")
    )
    scorer = _LinkScorer(counts, grouper, max_shared_pairs)

    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (
            scorer.score(groups)
            for a_ids, b_ids in batches
            for groups in grouper.groups(a_ids, b_ids)
        )

    scores = F.arrow_udf(score_batches, from_arrow_type(_SCORES_TYPE))("a_ids", "b_ids")
    scored = rows.select(row_id_col, F.inline(F.array(scores)))
    # Emit each row's partial sums as an extra link whose negative join key matches no pair, so one pass is enough.
    partial_sums = named_struct(
        pair=f"-1 - {row_id_col}", weight="0L", n_best="n_best", count_sum="count_sum"
    )
    unscored_link = named_struct(
        pair="link.pair", weight="link.weight", n_best="0L", count_sum="0L"
    )
    links = scored.selectExpr(
        row_id_col,
        f"inline(array_append(transform(unscored, link -> {unscored_link}), {partial_sums}))",
    )
    sums = named_struct(
        n_best="sum(IF(is_best, weight, n_best))",
        count_sum="sum(coalesce(weight * n_docs, count_sum))",
    )
    totals = (
        skew_safe_join(links, counts, ["pair"])
        .groupBy(row_id_col)
        .agg(F.expr(sums).alias(row_id_col + "_"))
    )
    return with_struct_fields(
        rows.join(totals, row_id_col), F.col(row_id_col + "_")
    ).drop(row_id_col, row_id_col + "_")
