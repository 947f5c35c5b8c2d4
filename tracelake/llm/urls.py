"""URL filtering as a sort-merge range join, for rule lists too large to broadcast.

With its labels reversed, a host is prefixed by the key of each parent domain, so a rule's domain and all subdomains form
one key interval, and these intervals nest. Rules and URLs are range-partitioned on the same bounds and sorted together.
A single sweep then tracks the open intervals on a stack and checks each URL against only those rules.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.sql import columns, literal, alias_exprs
from tracelake.llm.rows import unused_column_name, with_struct_fields

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = literal("://([^/?#]*)([^?#]*)")
_HOST_STRIP_PATTERN = literal(r"(?s)\A.*@|\.?(?::[0-9]*+)?\z")
_SAMPLE_PER_RANGE = 20
_MAX_BOUND_LENGTH = 256


class _DomainRules(NamedTuple):
    """An open interval in the sweep: one host's (rule, verdict) pairs by path, and the lengths of those paths."""

    key: str
    rules: dict[str, tuple[str, str]]
    path_lengths: set[int]


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from pairs like ("block", "example.com/de/")."""
    rows = [
        (host, slash + path, verdict)
        for verdict, rule in rules
        for host, slash, path in [rule.partition("/")]
    ]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def _ascii_lower(host: str) -> str:
    return (
        f"translate({host}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _reversed_host_key(host: str) -> str:
    """Return SQL mapping `www.example.com` to `com.example.www.`.

    The trailing dot stops `com.example2.` from matching the prefix `com.example.`.
    """
    return f"concat(array_join(reverse(split({host}, {literal(r'\.')})), '.'), '.')"


def _range_bounds(entries: DataFrame, n_ranges: int) -> list[str]:
    """Sample keys to find balanced range partition bounds. A hot key spanning several ranges appears several times."""
    fraction = min(1.0, _SAMPLE_PER_RANGE * n_ranges / max(1, entries.count()))
    sample = (
        entries.select(F.left("key", F.lit(_MAX_BOUND_LENGTH)))
        .sample(fraction, seed=0)
        .collect()
    )
    keys = sorted(key for (key,) in sample)
    return [keys[len(keys) * i // n_ranges] for i in range(1, n_ranges if keys else 0)]


def _assign_ranges(bounds: Sequence[str]) -> Column:
    """Assign each rule to every range its interval overlaps, and each URL to one range for its key, chosen by salt."""

    def find_ranges(key: str, is_url: bool, salt: int) -> list[int]:
        range_ids = range(
            bisect_left(bounds, key),
            bisect_right(bounds, key if is_url else key + chr(sys.maxunicode)) + 1,
        )
        return [range_ids[salt % len(range_ids)]] if is_url else list(range_ids)

    def assign_batch(keys: pa.Array, url_flags: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                find_ranges, keys.to_pylist(), url_flags.to_pylist(), salts.to_pylist()
            ),
            pa.list_(pa.int32()),
        )

    return F.arrow_udf(assign_batch, "array<int>")("key", "is_url", "salt")


def _match_longest_rule(
    stack: list[_DomainRules], path: str
) -> tuple[str | None, str | None]:
    """Return the longest matching rule and its verdict, breaking ties by the most specific host."""
    matches = (
        domain.rules.get(path[:length])
        for domain in reversed(stack)
        for length in domain.path_lengths
    )
    return max(
        filter(None, matches), key=lambda match: len(match[0]), default=(None, None)
    )


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Populate `rule` and `verdict` for the URLs in sorted entries. Stack depth is bounded by a host's label count."""
    stack: list[_DomainRules] = []
    for batch in batches:
        matches = []
        entries = zip(
            *(
                batch[name].to_pylist()
                for name in ("key", "is_url", "path", "rule", "verdict")
            )
        )
        for key, is_url, path, rule, verdict in entries:
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if is_url:
                matches.append(_match_longest_rule(stack, path))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_DomainRules(key, {}, set()))
            if verdict == BLOCK or path not in stack[-1].rules:
                stack[-1].rules[path] = rule, verdict
                stack[-1].path_lengths.add(len(path))
        urls = batch.filter(batch["is_url"])
        for i, name in enumerate(("rule", "verdict")):
            values = pa.array([match[i] for match in matches], urls[name].type)
            urls = urls.set_column(urls.schema.get_field_index(name), name, values)
        yield urls


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and its `verdict` to rows with `page_id` and `url`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains when its path is a prefix of the
    URL's. The longest rule takes precedence, then the most specific host, then block. Unmatched URLs get `default`.

    The host follows the first `://` and is ASCII-lowercased. A null URL or one without `://` has an empty host and path.
    A rule's null path is treated as empty; a rule without a host, or with a verdict other than allow or block, is
    ignored. Each input row produces one output row, so ids may be null or duplicated.

    Hosts are otherwise compared as written. With `bare_hosts`, user info, port and trailing dot are stripped before
    matching, so that `user@example.net.:8080` cannot bypass a rule for `example.net`.
    """
    host, path = (
        f"regexp_extract(coalesce(url, ''), {_URL_PARTS_PATTERN}, {group})"
        for group in (1, 2)
    )
    url_cols = columns(
        host=_ascii_lower(host), path=path, salt="xxhash64(page_id, url)", is_url="true"
    )
    urls = pages.select(F.struct("*").alias("page"), *url_cols)
    valid_rules = (
        rules.filter(f"host <> '' AND verdict IN ('{ALLOW}', '{BLOCK}')")
        .selectExpr(
            *alias_exprs(
                host=_ascii_lower("host"), path="coalesce(path, '')", is_url="false"
            ),
            "verdict",
        )
        .withColumn("rule", F.concat("host", "path"))
    )
    key_expr = _reversed_host_key(
        f"regexp_replace(host, {_HOST_STRIP_PATTERN}, '')" if bare_hosts else "host"
    )
    entries = urls.unionByName(valid_rules, allowMissingColumns=True).withColumn(
        "key", F.expr(key_expr)
    )

    n_ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_ranges = entries.withColumn(
        "range", F.explode(_assign_ranges(_range_bounds(entries, n_ranges)))
    )
    sorted_entries = (
        with_ranges.repartitionById(n_ranges, "range")
        .drop("range", "salt")
        .sortWithinPartitions("key", "is_url")
    )
    matched = sorted_entries.mapInArrow(_match_sorted_urls, sorted_entries.schema)

    temp_col = unused_column_name(pages)
    result_struct = F.struct(
        "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
    return with_struct_fields(
        matched.select("page.*", result_struct.alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)
