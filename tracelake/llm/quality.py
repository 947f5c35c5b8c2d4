"""Text quality rules: a table of thresholds compiled into one projection of built-in functions, with no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.sql import let, literal, literals, named_struct, when
from tracelake.llm.rows import WHITESPACE_CHARS, with_struct_fields

# Thresholds for the base rule, which applies regardless of the configured rules.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# The most common function words in each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on or that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en la las lo los no para por que se su un una y",
}


class Rule(NamedTuple):
    """Requires `ratio` to be between `low` and `high`, inclusive. Skipped for texts under `min_words` words."""

    ratio: str
    low: float = 0.0
    high: float = 1.0
    min_words: int = 1


RULES = (
    Rule("mean_word_length", low=2.5, high=12.0),
    Rule("symbol_ratio", high=0.05),
    Rule("capital_ratio", high=0.5),
    Rule("letterless_word_ratio", high=0.3, min_words=50),
    Rule("stop_word_ratio", low=0.03, min_words=50),
    Rule("doubled_word_ratio", high=0.4),
    Rule("duplicate_line_ratio", high=0.5),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.5),
)


def _count_matches(pattern: str) -> str:
    return f"regexp_count(body, {literal(pattern)})"


def _count_matching_lines(pattern: str) -> str:
    return f"size(filter(lines, line -> line RLIKE {literal(pattern)}))"


def _count_repeated_words() -> str:
    """Build SQL that counts the `words` covered by a duplicate n-gram. Sorting makes duplicates adjacent."""
    ngram = f"concat_ws(' ', {', '.join(f'words[i + {offset}]' for offset in range(REPEAT_WINDOW))})"
    is_duplicate = "w.run = get(ranked, k - 1).run OR w.run = get(ranked, k + 1).run"
    # Count each n-gram's words only up to the next duplicate. The last has no successor, and `least` skips the null.
    newly_covered = (
        f"transform(starts, (s, k) -> least({REPEAT_WINDOW}, get(starts, k + 1) - s))"
    )
    n_covered = let(
        f"aggregate({newly_covered}, 0, (total, n) -> total + n)",
        ranked="sort_array(transform(runs, (run, i) -> named_struct('run', run, 'start', i)))",
        starts=f"sort_array(filter(ranked, (w, k) -> {is_duplicate}).start)",
    )
    count_expr = let(
        f"IF(size(array_distinct(runs)) = size(runs), 0, {n_covered})",
        runs=f"transform(sequence(0, size(words) - {REPEAT_WINDOW}), i -> {ngram})",
    )
    return f"IF(size(words) < {REPEAT_WINDOW}, 0, {count_expr})"


def _build_counts_expr(stop_words: Mapping[str, str]) -> str:
    """Build a SQL struct of the word, character and line counts for `text`."""
    stop_word_forms = {
        form
        for words in stop_words.values()
        for word in words.split()
        for form in (word, word.capitalize())
    }
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _count_matches("[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
        "n_lines": "size(lines)",
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_letterless": _count_matches(
            rf"(?<![^{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])"
        ),
        "n_stop_words": f"size(filter(words, word -> word IN ({literals(sorted(stop_word_forms) or [''])})))",
        "n_doubled": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_bullets": _count_matching_lines(
            rf"\A[{WHITESPACE_CHARS}]*+[-*•‣◦][{WHITESPACE_CHARS}]"
        ),
        "n_ellipses": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
    }
    return let(
        named_struct(
            **{name: f"CAST({sql} AS bigint)" for name, sql in counts.items()}
        ),
        body="coalesce(text, '')",
        words=f"regexp_extract_all(body, {literal(f'[^{WHITESPACE_CHARS}]+')}, 0)",
        lines=f"filter(split(body, {literal('\n')}), line -> line RLIKE {literal(f'[^{WHITESPACE_CHARS}]')})",
    )


def _build_quality_expr(
    docs: DataFrame, rules: Sequence[Rule], stop_words: Mapping[str, str]
) -> str:
    """Compile `rules` into one SQL expression: a struct of counts, rule results and ratios."""
    is_supported_lang = "true"
    if "lang" in docs.columns:
        is_supported_lang = (
            f"coalesce(CAST(lang AS string), '') IN ({literals(['', *stop_words])})"
        )
    ratios = {
        "mean_word_length": "try_divide(c.word_chars, c.n_words)",
        "symbol_ratio": "try_divide(c.n_symbols, c.word_chars)",
        "capital_ratio": "try_divide(c.n_capitals, c.word_chars)",
        "letterless_word_ratio": "try_divide(c.n_letterless, c.n_words)",
        "stop_word_ratio": when(
            is_supported_lang, "try_divide(c.n_stop_words, c.n_words)"
        ),
        "doubled_word_ratio": "try_divide(c.n_doubled, c.n_words)",
        "duplicate_line_ratio": "try_divide(c.n_dup_lines, c.n_lines)",
        "bullet_line_ratio": "try_divide(c.n_bullets, c.n_lines)",
        "ellipsis_line_ratio": "try_divide(c.n_ellipses, c.n_lines)",
    }
    if unknown := {rule.ratio for rule in rules} - set(ratios):
        raise ValueError(
            f"no such ratio: {', '.join(sorted(unknown))}; choose from {', '.join(ratios)}"
        )
    violations = [
        when(
            f"c.n_words >= {min_words} AND (r.{ratio} < double('{low}') OR r.{ratio} > double('{high}'))",
            f"'{ratio}'",
        )
        for ratio, low, high, min_words in rules
    ]
    result = named_struct(
        **{
            name: f"c.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        },
        base_failed="failed.base",
        kept="NOT failed.base AND size(failed.rules) = 0",
        failed_rules="failed.rules",
        **{name: f"r.{name}" for name in ratios},
    )
    failures = named_struct(
        base=f"c.n_words < {MIN_WORDS} OR 100 * c.n_repeat_words > {MAX_REPEAT_PERCENT} * c.n_words",
        rules=f"array_compact(CAST(array({', '.join(violations)}) AS array<string>))",
    )
    return let(
        result,
        c=_build_counts_expr(stop_words),
        r=named_struct(**ratios),
        failed=failures,
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add quality counts, ratios, `failed_rules` and a `kept` flag to each document.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line)
    and `n_repeat_words` (words covered by a duplicate 5-gram). `base_failed` flags texts that are too short or too
    repetitive, regardless of `rules`. This includes null and empty texts, which have counts of 0 and null ratios.

    A null ratio never fails a rule. The stop-word ratio is null when a `lang` column names a language with no stop-word
    list. Rows are evaluated independently, so ids may be null or duplicated.
    """
    return with_struct_fields(
        docs, F.expr(_build_quality_expr(docs, rules, stop_words))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
    only_if: str = "true",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged. Rows not matching `only_if` are kept without checks."""
    return docs.filter(
        f"IF({only_if}, {_build_quality_expr(docs, rules, stop_words)}.kept, true)"
    )
