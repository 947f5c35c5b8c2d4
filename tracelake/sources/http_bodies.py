"""Parse JSON upload bodies and validate them against the message schema in Spark SQL.

`from_json` would coerce numbers to strings and ignore unknown fields, so each body is parsed as a VARIANT and its
objects are validated field by field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracelake.functions.events import level_name
from tracelake.functions.sql import (
    with_column_evaluated_once,
    let,
    literal,
    literals,
    alias_exprs,
    named_struct,
    when,
)
from tracelake.functions.text import matches, apply_replacements
from tracelake.functions.variants import (
    NUMBER_MARK,
    is_string,
    extract_fields,
    string_value,
    rewrite_json_numbers,
    with_variant,
)
from tracelake.schema import LOG_LEVELS
from tracelake.sources.message import (
    AUTH_TOKEN,
    EVENT_KINDS,
    LEVEL,
    MESSAGE,
    NUMBER,
    SPAN_DATA,
    Field,
)

UNARY_ENDPOINT = "/uploadSpan"
BULK_ENDPOINT = "/bulkUpload"

_IS_BULK = f"endpoint = '{BULK_ENDPOINT}'"
# Spark parses numbers with an exponent as doubles, which lose precision at this many digits. Such a number is instead
# rewritten as a tagged array containing its original text, a value that no other field would accept.
_LONG_MANTISSA = "[0-9.]{16,}+[eE]"


def _is_absent(variant: str) -> str:
    return f"({variant} IS NULL OR is_variant_null({variant}))"


def _extract_known_fields(variant: str, fields: Sequence[Field]) -> str:
    """Build a struct with a VARIANT per accepted field name; null for non-objects or unknown fields in non-bulk requests."""
    names = [name for field in fields for name in field.spellings]
    all_known = f"forall(map_keys(try_cast({variant} AS map<string, variant>)), name -> name IN ({literals(names)}))"
    return when(
        f"{_IS_BULK} OR {all_known}",
        extract_fields(variant, ([name] for name in names), "variant"),
    )


def _parse_field(variant: str, field: Field) -> str:
    """Build SQL that parses a field to its column type; null if it is missing, of the wrong type or out of range."""
    if field.kind == MESSAGE:
        return when(f"{variant} IS NOT NULL", _parse_message(variant, field))
    if field.kind not in (NUMBER, LEVEL):
        return string_value(variant)
    # JSON numbers are validated by value, so 1e3 counts as an integer.
    decimal_expr = "try_cast(text AS decimal(38, 18))"
    is_integer = f"NOT {is_string(variant)} AND {decimal_expr} % 1 = 0 AND ({decimal_expr} > 0 OR try_cast(text AS double) = 0)"
    number_expr = when(
        f"{matches('text', '[0-9]+')} OR {is_integer}",
        f"try_cast({decimal_expr} AS bigint)",
    )
    level_expr = (
        f"IF(text IN ({literals(LOG_LEVELS)}), text, {level_name(number_expr)})"
    )
    text_expr = apply_replacements(
        f"CAST({variant} AS string)", (rf'\A\["{NUMBER_MARK}(.*)"]\z', "$1")
    )
    return let(number_expr if field.kind == NUMBER else level_expr, text=text_expr)


def _parse_message(variant: str, message: Field) -> str:
    """Build SQL that parses a message into a struct; null if any field that is present fails to parse."""
    raw = f"{message.name}_sent"
    parsed = f"{message.name}_read"
    fields_by_name = {
        name: field for field in message.fields for name in field.spellings
    }
    all_valid = " AND ".join(
        f"({parsed}.{name} IS NOT NULL OR {_is_absent(f'{raw}.{name}')})"
        for name in fields_by_name
    )
    field_exprs = {
        field.name: f"coalesce({', '.join(f'{parsed}.{name}' for name in field.spellings)})"
        for field in message.fields
    }
    parsed_struct = named_struct(
        **{
            name: _parse_field(f"{raw}.{name}", field)
            for name, field in fields_by_name.items()
        }
    )
    validated_struct = when(
        f"{raw} IS NOT NULL AND {all_valid}", named_struct(**field_exprs)
    )
    return let(
        validated_struct,
        **{raw: _extract_known_fields(variant, message.fields), parsed: parsed_struct},
    )


def parse_bodies(posts_df: DataFrame) -> DataFrame:
    """Add `accepted`, `too_large` and `span_data` (an array of span messages, null unless accepted) to POST requests."""
    tokens, payloads = (
        [f"_request.{name}" for name in field.spellings]
        for field in (AUTH_TOKEN, SPAN_DATA)
    )
    payload = f"coalesce({', '.join(when(f'NOT {_is_absent(value)}', value) for value in payloads)})"
    raw_messages = f"IF({_IS_BULK} AND {payload} IS NOT NULL, try_cast({payload} AS array<variant>), array({payload}))"
    n_events = " + ".join(
        f"CAST(read.{event} IS NOT NULL AS int)" for event in EVENT_KINDS
    )
    is_valid_message = (
        f"(sent, read) -> IF(read IS NULL, {_is_absent('sent')}, {n_events} <= 1)"
    )
    conditions = [
        f"endpoint IN ({literals([UNARY_ENDPOINT, BULK_ENDPOINT])})",
        "_request IS NOT NULL",
        *(f"({_is_absent(token)} OR {is_string(token)})" for token in tokens),
        f"_sent IS NOT NULL AND NOT array_contains(zip_with(_sent, _read, {is_valid_message}), false)",
    ]

    rewritten_body = rewrite_json_numbers(
        "body_text", f'["{NUMBER_MARK}$2"]', only=_LONG_MANTISSA
    )
    body = f"IF(body_text RLIKE {literal(rf':\s*+{_LONG_MANTISSA}')}, {rewritten_body}, body_text)"
    bodies_df = with_variant(
        posts_df, "_body", "body_text", body=body, too_large="too_large"
    )
    bodies_df = with_column_evaluated_once(
        bodies_df, "_request", _extract_known_fields("_body", [AUTH_TOKEN, SPAN_DATA])
    )
    bodies_df = with_column_evaluated_once(bodies_df, "_sent", raw_messages)
    bodies_df = with_column_evaluated_once(
        bodies_df,
        "_read",
        f"transform(_sent, sent -> {_parse_field('sent', SPAN_DATA)})",
    )
    bodies_df = with_column_evaluated_once(
        bodies_df, "accepted", " AND ".join(conditions)
    )
    return bodies_df.selectExpr(
        *posts_df.columns,
        "accepted",
        "too_large",
        *alias_exprs(span_data=when("accepted", "_read")),
    )
