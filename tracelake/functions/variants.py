"""Strict JSON parsing into VARIANT columns, and typed access to the result. Everything runs in the JVM."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tracelake.functions.sql import (
    with_column_evaluated_once,
    let,
    literal,
    literals,
    named_struct,
    when,
)
from tracelake.functions.text import is_blank, apply_replacements
from tracelake.sources.json_values import MAX_DEPTH

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Numbers whose formatting may not survive parsing: negative zero, fractions, exponents and very long integers.
_NON_ROUND_TRIP_NUMBER = r"\s*(?:-0|-?[0-9]+[.eE]|-?[0-9]{19})"
# Unicode noncharacters, which are reserved for internal use by applications.
NUMBER_MARK, _FOLD_MARK = "﷐", "﷑"

# Spark's parser is limited to 1,000 digits, 1,000 nesting levels and 20 MB strings. Shorter input cannot hit any limit.
_MAX_SHORT_JSON_BYTES = 1000
_RELAXED_PARSER_OPTIONS = {
    "maxNestingDepth": MAX_DEPTH + 1,
    "maxNumLen": 2**31 - 1,
    "maxStringLen": 2**31 - 1,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# The parser's field name limit is not configurable. A VARIANT is capped at 128 MB, which input of this size may need.
_MAX_NAME_LENGTH = 50_000
_SURELY_FITTING_BYTES = 2**24
# VARIANTs are built recursively, so arrays and objects nested deeper than this are stored as strings.
_STRINGIFY_DEPTH = 200
_ESCAPE_CODES = {'"': "q", "\\": "b"}


def rewrite_json_numbers(text: str, replacement: str, only: str = _NUMBER) -> str:
    """Replace JSON numbers matching `only` (all by default) with `replacement`, where `$2` is the original number."""
    # Resume at the end of the previous match and skip whole strings, so digits inside strings are never modified.
    number_pattern = rf"(?={only})({_NUMBER})(?=\s*[,\]}}])"
    return apply_replacements(
        text,
        (
            rf'\G((?:{_STRING}|[^"0-9-]++|(?!{only}){_NUMBER})*+){number_pattern}',
            f"$1{replacement}",
        ),
    )


def _is_long(text: str) -> str:
    return f"octet_length({text}) > {_MAX_SHORT_JSON_BYTES}"


def _has_non_round_trip_number(text: str, after: str = ":") -> str:
    return f"{text} RLIKE {literal(after + _NON_ROUND_TRIP_NUMBER)}"


def _with_nesting(body: str, result_expr: str) -> str:
    """Tokenize the JSON in `body` and evaluate `result_expr` with `tokens` and `nesting` in scope.

    `nesting.deepest` is the maximum depth. `nesting.cuts` holds the token indices where the depth crosses
    `_STRINGIFY_DEPTH` in either direction.
    """

    def next_state(delta: int, split_depth: int | None = None) -> str:
        split_points = (
            f"IF(s.depth = {split_depth}, array_append(s.cuts, s.no + {int(delta < 0)}), s.cuts)"
            if delta
            else "s.cuts"
        )
        return named_struct(
            no="s.no + 1",
            depth=f"s.depth + {delta}",
            deepest="greatest(s.deepest, s.depth)",
            cuts=split_points,
        )

    merge_lambda = f"""(s, token) -> CASE WHEN token IN ('[', '{{') THEN {next_state(1, _STRINGIFY_DEPTH)}
        WHEN token IN (']', '}}') THEN {next_state(-1, _STRINGIFY_DEPTH + 1)} ELSE {next_state(0)} END"""
    token_pattern = rf'(?s){_STRING}(?:\s*+:)?|[^"\[\]{{}}]++|".*|.'
    return let(
        result_expr,
        tokens=f"regexp_extract_all({body}, {literal(token_pattern)}, 0)",
        nesting=f"aggregate(tokens, {named_struct(no='0', depth='0', deepest='0', cuts='array(0)')}, {merge_lambda})",
    )


def _make_sentinel(source: str, tag: str) -> str:
    """Build a sentinel from the hash of `source`, so that it does not occur in `source` itself."""
    return f"concat('{_FOLD_MARK}', xxhash64({source}), '{tag}')"


def _stringify_deep_values(body: str, source: str) -> str:
    """Encode arrays and objects deeper than `_STRINGIFY_DEPTH` as sentinel-delimited strings. Requires valid JSON."""
    escaped = f"translate(stretch, {literal('\t\r\n')}, '')"
    for char, tag in _ESCAPE_CODES.items():
        escaped = f"replace({escaped}, {literal(char)}, {_make_sentinel(source, tag)})"
    as_string = f"""concat('"', {_make_sentinel(source, '<')}, {escaped}, {_make_sentinel(source, '>')}, '"')"""
    segment = "array_join(slice(tokens, cut + 1, coalesce(get(nesting.cuts, k + 1), nesting.no) - cut), '')"
    segments = f"transform(nesting.cuts, (cut, k) -> {let(f'IF(k % 2 = 0, stretch, {as_string})', stretch=segment)})"
    return _with_nesting(body, f"array_join({segments}, '')")


def json_text(variant: str, source: str) -> str:
    """Serialize an array or object to JSON, restoring stringified deep values. `source` is the original JSON input."""
    serialized = restored = f"CAST({variant} AS string)"
    for delimiter in (
        f"""concat('"', {_make_sentinel(source, '<')})""",
        f"""concat({_make_sentinel(source, '>')}, '"')""",
    ):
        restored = f"replace({restored}, {delimiter})"
    for char, tag in _ESCAPE_CODES.items():
        restored = (
            f"replace({restored}, {_make_sentinel(source, tag)}, {literal(char)})"
        )
    return f"IF({_is_long(source)}, {restored}, {serialized})"


def _parse_json_strict(text: str, body: str) -> str:
    """Parse `body`, which is derived from `text`. Return null unless it is exactly one well-formed JSON value.

    Spark's parser ignores everything after the first value. To detect trailing content, the body is wrapped in an
    array with the hash of `text` as its second element. The hash ends up at that index only if nothing is left over.

    The parser also has size limits, so long input that fails to parse is retried with relaxed limits. On retry, deeply
    nested values are validated without being materialized and are stored as strings, which `json_text` restores.
    """
    checksum = f"xxhash64({text})"
    options = f"map({literals(str(part) for option in _RELAXED_PARSER_OPTIONS.items() for part in option)})"
    parsed_checksum = f"""from_json(concat('{{"value":', body, ',"seal":', {checksum}, '}}'), 'seal bigint', {options}).seal"""
    reparsed = f"from_json(concat('[', {_stringify_deep_values('body', text)}, ',', {checksum}, ']'), 'variant', {options})"
    fallback = when(f"{_is_long(text)} AND {parsed_checksum} = {checksum}", reparsed)
    return let(
        when(
            f"try_variant_get(sealed, '$[1]', 'bigint') = {checksum}",
            "variant_get(sealed, '$[0]')",
        ),
        body=body,
        sealed=f"coalesce(try_parse_json(concat('[', body, ',', {checksum}, ']')), {fallback})",
    )


def with_variant(
    df: DataFrame,
    name: str,
    text: str,
    *,
    only_if: str = "true",
    body: str | None = None,
    numbers_as_written: bool = False,
    too_large: str | None = None,
) -> DataFrame:
    """Parse `text` into the VARIANT column `name`, which is null unless `text` is exactly one well-formed JSON value.

    Input that exceeds the depth or size limits also yields null, and is flagged in the `too_large` column if given.

    `body` is an optional preprocessed version of `text` to parse instead. With `numbers_as_written`, numbers may be
    converted to strings to preserve their formatting, so that version `1.10` does not become `1.1`.
    """
    if numbers_as_written:
        body = f"IF({_has_non_round_trip_number(text)}, {rewrite_json_numbers(text, '"$2"')}, {text})"
    parsed_df = with_column_evaluated_once(
        df,
        name,
        when(
            f"{only_if} AND NOT {is_blank(text)}",
            _parse_json_strict(text, body or text),
        ),
    )
    if not too_large:
        return parsed_df
    has_long_name = f"exists(tokens, token -> endswith(token, ':') AND length(token) > {_MAX_NAME_LENGTH})"
    exceeds_limits = _with_nesting(
        text, f"nesting.deepest > {MAX_DEPTH} OR {has_long_name}"
    )
    is_oversized = f"{name} IS NULL AND {_is_long(text)} AND (octet_length({text}) > {_SURELY_FITTING_BYTES} OR {exceeds_limits})"
    return with_column_evaluated_once(
        parsed_df, too_large, f"coalesce({only_if} AND {is_oversized}, false)"
    )


def get_field(variant: str, *path: str) -> str:
    """Get the nested field at `path`. A missing field yields SQL null, while JSON null yields a VARIANT null.

    Equivalent to `variant_get`, but avoids the exception it throws and catches for every missing field.
    """
    return extract_fields(variant, [path], "variant") + "".join(
        f".`{name}`" for name in path
    )


def is_string(variant: str) -> str:
    """Check whether `variant` is a JSON string."""
    return f"(schema_of_variant({variant}) = 'STRING')"


def is_object(variant: str) -> str:
    """Check whether `variant` is a JSON object, including an empty one. The result is never null."""
    return f"(try_cast({variant} AS struct<>) IS NOT NULL)"


def string_value(variant: str) -> str:
    """Return the value of a JSON string, or null for any other type."""
    return when(is_string(variant), f"CAST({variant} AS string)")


def scalar_text(variant: str, text: str | None = None) -> str:
    """Cast a JSON string, number or boolean to a string. JSON null, arrays and objects yield null.

    If the already cast `text` is given, `variant` is evaluated only when `text` looks like an array or an object.
    """
    text = text or f"CAST({variant} AS string)"
    return (
        f"IF(left({text}, 1) IN ('{{', '['), {when(is_string(variant), text)}, {text})"
    )


def extract_fields(variant: str, paths: Iterable[Sequence[str]], leaf_type: str) -> str:
    """Extract the fields at `paths` into a nested struct in a single pass. Return null if `variant` is not an object."""

    def build_struct_type(field_paths: Iterable[Sequence[str]]) -> str:
        subpaths_by_field = defaultdict(list)
        for name, *subpath in field_paths:
            subpaths_by_field[name].append(subpath)
        fields = (
            f"`{name}`: {build_struct_type(subpaths) if subpaths[0] else leaf_type}"
            for name, subpaths in subpaths_by_field.items()
        )
        return f"struct<{', '.join(fields)}>"

    return f"try_cast({variant} AS {build_struct_type(paths)})"


def with_json_objects(
    df: DataFrame, variant: str, text: str, names: Sequence[str]
) -> DataFrame:
    """Add a column for each `variant` field in `names`, holding its full JSON if it is a non-empty object, else null.

    `variant` must be `text` parsed with `numbers_as_written`. Numbers that were converted to strings are restored.
    """

    def serialize_field(name: str) -> str:
        restored = apply_replacements(
            json_text(f"marked.{name}", text), (f'"{NUMBER_MARK}({_NUMBER})"', "$1")
        )
        return f"nullif({when(is_object(f'marked.{name}'), restored)}, '{{}}')"

    paths = [[name] for name in names]
    reparsed = _parse_json_strict(
        text, rewrite_json_numbers(text, f'"{NUMBER_MARK}$2"')
    )
    marked = f"IF({_has_non_round_trip_number(text, after=r'[:,\[]')}, {extract_fields(reparsed, paths, 'variant')}, found)"
    serialized_fields = let(
        named_struct(**{name: serialize_field(name) for name in names}), marked=marked
    )
    has_object = " OR ".join(is_object(f"found.{name}") for name in names)
    objects = let(
        when(has_object, serialized_fields),
        found=extract_fields(variant, paths, "variant"),
    )
    return df.selectExpr("*", f"inline(array({objects}))")
