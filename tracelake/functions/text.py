"""SQL expression builders for whitespace handling, UUIDs, integers and URLs."""

from __future__ import annotations

from tracelake.functions.sql import literal, when

WHITESPACE = " \t\r\n"
UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def ltrim_whitespace(text: str) -> str:
    """Strip leading whitespace. Much cheaper than `trim_whitespace`, which indexes every character."""
    return f"trim(LEADING {literal(WHITESPACE)} FROM {text})"


def is_blank(text: str) -> str:
    """Check whether `text` is null, empty or whitespace-only."""
    return f"coalesce({ltrim_whitespace(text)} = '', true)"


def null_if_blank(text: str) -> str:
    """Replace a blank string with null, leaving other values unchanged."""
    return when(f"{ltrim_whitespace(text)} <> ''", text)


def empty_if_null(text: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({text}, '')"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches `pattern`. Unlike a `$` anchor, this rejects a trailing line break."""
    return f"({text} RLIKE " + literal(rf"\A(?:{pattern})\z") + ")"


def apply_replacements(text: str, *rules: tuple[str, str]) -> str:
    """Apply each (pattern, replacement) regex rule to `text` in order."""
    for pattern, replacement in rules:
        text = f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
    return text


def is_uuid(text: str) -> str:
    """Check whether `text` is a UUID: exactly 8-4-4-4-12 hex digits, case-insensitive."""
    return matches(text, UUID_PATTERN)


def parse_unsigned_int(text: str, max_digits: int) -> str:
    """Parse 1 to `max_digits` ASCII digits as a bigint. Any other input yields null."""
    return when(
        matches(text, f"[0-9]{{1,{max_digits}}}"), f"try_cast({text} AS bigint)"
    )


def concat_sorted_distinct(text: str) -> str:
    """Aggregate distinct values into a comma-separated string, sorted by code point.

    Intended for low-cardinality columns such as service names.
    """
    return f"array_join(sort_array(collect_set({text})), ',')"


def url_route(url: str) -> str:
    """Extract the URL path, replacing numeric and UUID segments with `{id}`."""
    path = apply_replacements(
        url,
        ("(?s)[?#].*", ""),
        ("^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", ""),
        (f"(?<![^/])(?:[0-9]+|{UUID_PATTERN})(?![^/])", "{id}"),
    )
    return f"coalesce(nullif({path}, ''), '/')"


def mask_message(message: str) -> str:
    """Mask UUIDs as `<id>` and numbers as `<n>` in a log message, and collapse whitespace."""
    return trim_whitespace(
        apply_replacements(
            empty_if_null(message),
            (UUID_PATTERN, "<id>"),
            ("[0-9]+", "<n>"),
            (f"[{WHITESPACE}]+", " "),
        )
    )
