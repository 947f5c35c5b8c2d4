"""Locality-sensitive document fingerprints: short digests that are similar for similar texts.

As in TLSH (Oliver et al., 2013), a five-byte window slides over the text, and each triplet that includes the window's
last byte is hashed into a bucket. The digest encodes the quartile of each bucket's count. An edit anywhere in the text
affects only a few counts, and therefore only a few quartile codes.

A digest is lowercase hex: two digits for the log-scaled text length, one each for the Q1/Q3 and Q2/Q3 quartile ratios,
and then two bits per bucket. Digests are compared in SQL, without reading the texts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.sql import let
from tracelake.llm.rows import map_texts, with_struct_fields_once

WINDOW_BYTES = 5
BUCKET_BITS = 8
N_BUCKETS = 2**BUCKET_BITS

# The distance between two random digests is about 1.6 per bucket, so distances above this cap are uninformative.
MAX_DISTANCE = 2 * N_BUCKETS

_LENGTH_STEPS_PER_DOUBLING = 4
_HEADER_DIGITS = 4
# Penalty per step of length or ratio difference, excluding the first step, which may be due to rounding alone.
_STEP_COST = 6

# Byte masks for each triplet in a little-endian window, and an odd multiplier for multiply-shift hashing.
_TRIPLETS = np.array(
    [
        [sum(0xFF << 8 * pos for pos in (*pair, WINDOW_BYTES - 1))]
        for pair in combinations(range(WINDOW_BYTES - 1), 2)
    ],
    np.uint64,
)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_WINDOWS_PER_BATCH = 2**12


def count_triplets(text: bytes) -> np.ndarray:
    """Count the triplets in each hash bucket. The text is left-padded with zeros so even a single byte is counted."""
    padded = bytes(WINDOW_BYTES - 1) + text + bytes(8)
    windows = np.ndarray(len(text), "<u8", padded, strides=1)
    counts = np.zeros(N_BUCKETS, np.int64)
    for start in range(0, len(text), _WINDOWS_PER_BATCH):
        hashes = windows[start : start + _WINDOWS_PER_BATCH].copy() & _TRIPLETS
        hashes *= _MULTIPLIER
        hashes >>= 64 - BUCKET_BITS
        counts += np.bincount(hashes.view(np.int64).ravel(), minlength=N_BUCKETS)
    return counts


def _compute_digests(texts: list[bytes]) -> list[str]:
    counts = np.array(list(map(count_triplets, texts)))
    quartiles = np.sort(counts)[:, [N_BUCKETS * q // 4 - 1 for q in (1, 2, 3)]]
    codes = sum((counts > quartiles[:, [i]]).astype(np.uint8) for i in range(3))
    body = sum(codes[:, i::4] << 6 - 2 * i for i in range(4))
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    log_lengths = [
        (len(text) ** _LENGTH_STEPS_PER_DOUBLING).bit_length() for text in texts
    ]
    return [
        row.tobytes().hex()
        for row in np.column_stack([log_lengths, ratios @ [16, 1], body]).astype(
            np.uint8
        )
    ]


def with_fingerprint(
    docs: DataFrame, text: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace `output_col` with the digest of all UTF-8 bytes in the column `text`.

    Identical texts have identical digests, and null and empty texts both get the all-zero digest. Memory use does not
    grow with text length. Rows are processed independently without a shuffle, so duplicates are allowed and empty input
    yields empty output.
    """
    return with_struct_fields_once(
        docs, F.struct(map_texts(text, _compute_digests, pa.string()).alias(output_col))
    )


def _parse_hex_digits(digest: str, start: str | int, n_digits: int) -> str:
    return f"CAST(conv(substr({digest}, {start}, {n_digits}), 16, 10) AS bigint)"


def _distance_sql(left: str, right: str) -> str:
    def header_distance(start: int, n_digits: int) -> str:
        steps = f"abs({_parse_hex_digits(left, start, n_digits)} - {_parse_hex_digits(right, start, n_digits)})"
        return let(
            f"least(steps, 1) + {_STEP_COST} * greatest(steps - 1, 0)", steps=steps
        )

    # Compare 16 buckets at a time. For each quartile, set a bit for every bucket whose codes fall on opposite sides.
    above_quartile = {
        "q1": "({0} | shiftright({0}, 1))",
        "q2": "shiftright({0}, 1)",
        "q3": "({0} & shiftright({0}, 1))",
    }
    diff_masks = {
        q: f"({expr.format('x')} ^ {expr.format('y')}) & {0x55555555}"
        for q, expr in above_quartile.items()
    }
    start = f"{_HEADER_DIGITS + 1} + 8 * word_no"
    word_distance = let(
        "bit_count(q1) + bit_count(q2) + bit_count(q3) + 3 * bit_count(q1 & q3)",
        x=_parse_hex_digits(left, start, 8),
        y=_parse_hex_digits(right, start, 8),
        **diff_masks,
    )
    body_distance = f"aggregate(sequence(0, {N_BUCKETS // 16 - 1}), 0, (so_far, word_no) -> so_far + {word_distance})"
    return f"{header_distance(1, 2)} + {header_distance(3, 1)} + {header_distance(4, 1)} + {body_distance}"


def difference(left: str, right: str) -> Column:
    """Return the distance between two digest columns, from 0 (identical) to `MAX_DISTANCE`, or null if either is null.

    Each bucket contributes the difference between its quartile codes, doubled if they are the lowest and the highest.
    """
    capped = f"IF(total > {MAX_DISTANCE}, {MAX_DISTANCE}, total)"
    return F.expr(
        let(
            capped,
            pair=f"array({left}, {right})",
            total=_distance_sql("pair[0]", "pair[1]"),
        )
    )


def similarity(left: str, right: str) -> Column:
    """Convert the `difference` of two digest columns to a similarity score from 0 (unrelated) to 1 (identical)."""
    return 1 - difference(left, right) / MAX_DISTANCE
