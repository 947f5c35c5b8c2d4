"""Helpers for parsing the free-form JSON that clients attach to events in the `metadata_json` column.

A key like `user.id` can be nested (`{"user": {"id": ...}}`) or flat (`{"user.id": ...}`). The nested form takes
precedence whenever the object has a field matching the key's first segment.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tracelake.functions.sql import (
    with_column_evaluated_once,
    literal,
    alias_exprs,
    when,
)
from tracelake.functions.text import ltrim_whitespace
from tracelake.functions.variants import (
    is_object,
    json_text,
    get_field,
    extract_fields,
    scalar_text,
    string_value,
    with_variant,
)

SIGNAL_KEY = "trace.signal"
SIGNAL_KEY_SETTING = "spark.tracelake.signalKey"

# More keys in one projection would generate a method too long for the JVM to compile.
_KEYS_PER_STEP = 7


def with_metadata(rows: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Add a `metadata` column with the parsed object, or null if the input is not a valid JSON object.

    If `keys` is given, JSON that cannot contain any of them also yields null. This skips parsing for most rows.
    """
    should_parse = f"startswith({ltrim_whitespace('metadata_json')}, '{{')"
    search_terms = sorted({max(key.split("."), key=len) for key in keys})
    if search_terms:
        # Field names may also be written with Unicode escapes.
        prefilter = " OR ".join(
            f"contains(metadata_json, {literal(term)})"
            for term in [*search_terms, "\\u"]
        )
        should_parse = f"{should_parse} AND ({prefilter})"
    return with_variant(
        rows, "metadata", "metadata_json", only_if=should_parse, numbers_as_written=True
    )


def is_nested_key(key: str) -> str:
    """Return a predicate that checks whether `metadata` uses the nested form for `key`."""
    return f"({get_field('metadata', key.split('.')[0])} IS NOT NULL)"


def _key_variant(key: str) -> str:
    return f"IF({is_nested_key(key)}, {get_field('metadata', *key.split('.'))}, {get_field('metadata', key)})"


def extract_keys(parsed_df: DataFrame, **keys: str) -> DataFrame:
    """Add one string column per key to a DataFrame that already has a `metadata` column."""
    key_items = list(keys.items())
    for start in range(0, len(key_items), _KEYS_PER_STEP):
        parsed_df = _extract_key_batch(
            parsed_df, dict(key_items[start : start + _KEYS_PER_STEP])
        )
    return parsed_df


def _extract_key_batch(parsed_df: DataFrame, keys: dict[str, str]) -> DataFrame:
    def build_value_expr(key: str) -> str:
        flat_field = f"_texts.`{key}`"
        return f"coalesce(_texts.{key}, {when(f'{flat_field} IS NOT NULL AND NOT {is_nested_key(key)}', flat_field)})"

    paths = [path for key in keys.values() for path in (key.split("."), [key])]
    fields_df = with_column_evaluated_once(
        parsed_df, "_texts", extract_fields("metadata", paths, "string")
    )
    extracted_df = fields_df.selectExpr(
        "*", *alias_exprs(**{name: build_value_expr(key) for name, key in keys.items()})
    )
    scalar_exprs = {
        name: scalar_text(_key_variant(key), name) for name, key in keys.items()
    }
    return extracted_df.selectExpr(*parsed_df.columns, *alias_exprs(**scalar_exprs))


def with_metadata_keys(rows: DataFrame, **keys: str) -> DataFrame:
    """Add one string column per metadata key, e.g. `with_metadata_keys(events, user_id="user.id")`."""
    return extract_keys(with_metadata(rows, keys.values()), **keys).drop("metadata")


def get_signal_key(rows: DataFrame) -> str:
    """Return the metadata key that marks the start and end of a trace. The session config can override it."""
    return rows.sparkSession.conf.get(SIGNAL_KEY_SETTING, SIGNAL_KEY)


def with_signal(rows: DataFrame) -> DataFrame:
    """Add `signal`, which is START_TRACE or END_TRACE on the events that begin and end a trace."""
    return with_metadata_keys(rows, signal=get_signal_key(rows))


def extract_object_json(key: str, whole: bool = True) -> str:
    """Extract the object at `key` as a JSON string, preserving field order. Non-object values yield null.

    If `whole` is false, values nested too deeply for Spark's parser remain encoded as strings.
    """
    path = f"IF({is_nested_key(key)}, {literal('$.' + key)}, {literal(f'$[{key!r}]')})"
    # If the JSON exceeds Spark's parser limits, fall back to the parsed variant, whose fields are sorted.
    sorted_json = (
        json_text(_key_variant(key), "metadata_json")
        if whole
        else f"CAST({_key_variant(key)} AS string)"
    )
    return when(
        is_object(_key_variant(key)),
        f"coalesce(get_json_object(metadata_json, {path}), {sorted_json})",
    )


def extract_request_headers(parsed_df: DataFrame, **headers: str) -> DataFrame:
    """Add one column per lowercase header name from its first case-insensitive match. Non-string values yield null."""

    def build_header_expr(name: str) -> str:
        matched_name = f"get(filter(json_object_keys(_headers), sent -> lower(sent) = {literal(name)}), 0)"
        return f"""variant_get(try_parse_json(_headers), concat('$["', {matched_name}, '"]'))"""

    headers_df = with_column_evaluated_once(
        parsed_df, "_headers", extract_object_json("http.request.headers", whole=False)
    )
    extracted_df = headers_df.selectExpr(
        *parsed_df.columns,
        *alias_exprs(
            **{column: build_header_expr(name) for column, name in headers.items()}
        ),
    )
    return extracted_df.selectExpr(
        *parsed_df.columns,
        *alias_exprs(**{column: string_value(column) for column in headers}),
    )
