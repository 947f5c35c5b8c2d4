"""DataFrame helpers shared by the operators: row identity, struct expansion and per-text Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tracelake.functions.sql import columns

# Word delimiters, for use in a regex character class. These match the ones used by `bytes.split`.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

NULL_ID_RANK = 2**63 - 1

# A non-null composite key that differs between rows unless both id and text are equal.
IDENTITY_COLUMNS = ["doc_rank", "text_hash"]

# Approximate bytes of text passed to a Python kernel per call, which bounds its working memory.
SLICE_BYTES = 2**20

Kernel = Callable[[list[bytes]], Sequence]


def build_identity_columns() -> list[Column]:
    """Build the `IDENTITY_COLUMNS` of a document. `doc_rank` is its id, with nulls sorted last."""
    return columns(
        doc_rank=f"coalesce(CAST(doc_id AS bigint), {NULL_ID_RANK})",
        text_hash="xxhash64(coalesce(text, ''))",
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_struct_fields_once(df: DataFrame, struct_col: Column) -> DataFrame:
    """Apply `with_struct_fields` via a generator, so later filters and expressions do not re-evaluate `struct_col`."""
    return with_struct_fields(df, F.explode(F.array(struct_col)))


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def slice_by_bytes(
    texts: Sequence[bytes], target_bytes: int
) -> Iterator[Sequence[bytes]]:
    """Yield batches of whole texts, ending each batch as soon as it reaches `target_bytes`."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= target_bytes or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def map_texts(column: str, kernel: Kernel, return_type: pa.DataType) -> Column:
    """Apply `kernel` to a string or binary `column` as an Arrow UDF, producing one `return_type` value per row.

    `kernel` takes a list of values as bytes. Spark broadcasts it along with its closure, and each task reuses a single
    copy, so it may keep a cache.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_bytes(as_bytes(batch), SLICE_BYTES):
                yield pa.array(kernel(texts), return_type)

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(column)
