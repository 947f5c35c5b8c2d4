"""Executor-side JSON helpers built on Python's standard parser, for readers that traverse deeply nested documents."""

from __future__ import annotations

import json
import json.scanner
import sys
from typing import NoReturn

# JSON nested deeper than this is rejected, because the parser uses memory for every level.
MAX_DEPTH = 100_000
_MAX_DIGITS = sys.int_info.default_max_str_digits


class TooDeepError(ValueError):
    """Raised when JSON nesting exceeds `MAX_DEPTH`. The input may still be well-formed."""


class RawFloat(str):
    """A JSON number with a fraction or an exponent, preserved as its original text."""


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def load(text: str) -> object:
    """Parse `text` as JSON, raising `ValueError` if it is invalid."""
    decoder = json.JSONDecoder(parse_float=RawFloat, parse_constant=_reject_constant)
    try:
        return decoder.decode(text)
    except json.JSONDecodeError:
        raise
    except (RecursionError, ValueError):
        # The C scanner is limited by the C stack, and `int` by digit count. Retry in pure Python without those limits.
        decoder.parse_int = lambda digits: (
            int(digits) if len(digits) < _MAX_DIGITS else RawFloat(f"{digits}e0")
        )
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * MAX_DEPTH)
    try:
        return decoder.decode(text)
    except RecursionError:
        raise TooDeepError from None
    finally:
        sys.setrecursionlimit(original_limit)


def parse_object(text: str | None) -> tuple[dict | None, str | None]:
    """Parse a JSON object and return `(object, error)`. The error is None, empty, not_json, not_object or too_deep."""
    try:
        value = load(text or "")
    except ValueError as error:
        return None, (
            "too_deep"
            if isinstance(error, TooDeepError)
            else "not_json" if text else "empty"
        )
    return (value, None) if isinstance(value, dict) else (None, "not_object")


def dump(value: object) -> str:
    """Serialize a parsed value of any depth to JSON. The stack holds pending values, and delimiters as bytes."""
    chunks, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, dict | list) and item:
            is_object = isinstance(item, dict)
            stack.append(b"}" if is_object else b"]")
            for index, member in reversed(list(enumerate(item))):
                stack += [item[member], b":", member] if is_object else [member]
                stack.append(b"," if index else b"{" if is_object else b"[")
        elif isinstance(item, bytes):
            chunks.append(item.decode())
        else:
            chunks.append(
                item
                if isinstance(item, RawFloat)
                else json.dumps(as_text(item) or item)
            )
    return "".join(chunks)


def as_object(value: object) -> dict:
    """Return `value` if it is a JSON object, otherwise an empty dict."""
    return value if isinstance(value, dict) else {}


def as_list(value: object) -> list:
    """Return `value` if it is a JSON array, otherwise an empty list."""
    return value if isinstance(value, list) else []


def as_integer(value: object) -> int | None:
    """Return `value` if it is an integer in the bigint range, otherwise None."""
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_text(value: object) -> str | None:
    """Return a Spark-compatible string, or None for a non-string. Unpaired surrogates become '?', as in Spark's parser."""
    if type(value) is not str:
        return None
    return value if value.isascii() else value.encode(errors="replace").decode()
