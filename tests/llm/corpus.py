"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

_SYLLABLES = "ba che di fo gu ha ki lo mé nu pa qua ri sto tu ve wi zü".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate one line of synthetic text in which every fourth word is a stop word."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if i % 4 == 3 else word
        for i, word in enumerate(words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return `text` with "x" appended to the words at the given positions."""
    return " ".join(
        word + "x" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def doc_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


# Null, empty and blank texts, unusual whitespace, very long texts and words, null ids, and duplicate ids and rows.
EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r\n"),
    (9004, "Ä\u00a0b\x1cc\u2028d\x85 É 😀\x00 <|endoftext|> it's ▁x"),
    (
        9005,
        "\n".join(
            generate_text(9005 + seed_offset, 100)
            for seed_offset in range(0, 600_000, 1000)
        ),
    ),
    (9006, "x" * 50_000),
    (9007, "la " * 5_000),
    (None, generate_text(9008, 60)),
    (None, generate_text(9008, 60)),
    (None, generate_text(9009, 60)),
    (None, None),
    (9009, generate_text(9009, 60)),
    (9010, generate_text(9010, 60)),
    (9010, generate_text(9010, 60)),
    (9010, generate_text(9011, 60)),
    (-(2**63), "one two"),
]


def documents(spark: SparkSession, docs: Iterable[Doc], *extra_cols: str) -> DataFrame:
    """Create a multi-partition documents DataFrame. Each extra column holds its own name, to test name collisions."""
    df = spark.createDataFrame(list(docs), "doc_id bigint, text string").coalesce(3)
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in extra_cols))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
