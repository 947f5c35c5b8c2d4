"""Line deduplication by log template mining: drop lines whose template recurs across documents.

Lines are grouped by a fixed-depth parse tree, as in Drain (He et al., 2017): first by token count, then by each leading
token. Tokens containing a digit are masked as variable fields up front. Within a leaf, a line's template keeps the
tokens that most lines share at the same position and treats the rest as variable fields too.

Drain compares each line with the templates seen so far. Counting tokens by position generalizes in the same way, but
is an order-independent aggregation, so no leaf has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.sql import (
    columns,
    with_column_evaluated_once,
    let,
    literal,
    alias_exprs,
    named_struct,
)
from tracelake.functions.text import apply_replacements
from tracelake.llm.rows import (
    IDENTITY_COLUMNS,
    WHITESPACE_CHARS,
    build_identity_columns,
    unused_column_name,
    with_struct_fields,
)
from tracelake.session import materialize
from tracelake.skew import skew_safe_join

MIN_DOCUMENTS = 5
LEADING_TOKENS = 2
SIMILARITY_THRESHOLD = 0.6

# Marks a variable field. A tab cannot collide with a real token.
_FIELD_PLACEHOLDER = "\t"
_LEAF_FILTER_BITS = 21


def _split_lines(text: str) -> str:
    return f"split(coalesce({text}, ''), {literal('\n')})"


def _count_char(text: str, char: str) -> str:
    return (
        f"(octet_length({text}) - octet_length(replace({text}, {literal(char)}, '')))"
    )


def _token_prefix(n_tokens: int) -> str:
    return f"substring_index(spelling, ' ', {n_tokens})"


_N_TOKENS = f"({_count_char('spelling', ' ')} + 1)"


def _with_normalized_line(lines: DataFrame) -> DataFrame:
    """Add `spelling`: the `line` with whitespace collapsed and tokens containing a digit masked.

    If more than half of its tokens would be masked, the line is treated as data. It keeps its digits, so it only
    matches identical lines.
    """
    # Most lines need neither replacement, and checking costs a tenth as much as rewriting.
    is_plain = (
        f"NOT line RLIKE {literal(r'[0-9\x09-\x0D]')} AND NOT contains(line, '  ')"
    )
    collapsed = f"trim(IF(is_plain, line, {apply_replacements('line', (rf'[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]', ' '))}))"
    masked = f"IF(is_plain, spaced, {apply_replacements('spaced', ('(?<![^ ])[^ 0-9]*+[0-9][^ ]*+', _FIELD_PLACEHOLDER))})"
    normalized = f"IF(is_plain OR 2 * {_count_char('masked', _FIELD_PLACEHOLDER)} <= {_count_char('masked', ' ')} + 1, masked, spaced)"
    for name, expr in {
        "is_plain": is_plain,
        "spaced": collapsed,
        "masked": masked,
        "spelling": normalized,
    }.items():
        lines = with_column_evaluated_once(lines, name, expr)
    return lines


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return each non-blank line's normalized text (`spelling`), its hash (`shape`) and its parse tree `leaf`."""
    lines = docs.select(*build_identity_columns(), "text").selectExpr(
        *IDENTITY_COLUMNS, f"posexplode({_split_lines('text')}) AS (line_no, line)"
    )
    normalized = (
        _with_normalized_line(lines)
        .filter("spelling <> ''")
        .selectExpr("*", f"{_N_TOKENS} AS n_tokens")
    )
    hash_exprs = alias_exprs(
        leaf=f"xxhash64(n_tokens, {_token_prefix(leading_tokens)})",
        shape="xxhash64(spelling)",
    )
    return normalized.selectExpr(
        *IDENTITY_COLUMNS, "line_no", "n_tokens", "spelling", *hash_exprs
    )


def _count_shapes(parsed: DataFrame, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shapes of `leaves` with their number `n` of lines: those of ordinary leaves, by leaf, and those of hot ones.

    A leaf is hot if it holds more than one shuffle partition's share of the tokens, so there are fewer hot leaves than
    partitions. The others are broadcast by some bits of their hash; a few more leaves pass that, and do no harm.
    """
    n_partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tokens_per_partition = (
        leaves.agg(F.sum("n_tokens")).first()[0] or 0
    ) // n_partitions
    hot_leaves = F.broadcast(
        leaves.filter(f"n_tokens > {tokens_per_partition}").select("leaf")
    )
    filter_key = f"leaf & {2**_LEAF_FILTER_BITS - 1} AS mark"
    filtered = parsed.selectExpr("*", filter_key).join(
        F.broadcast(leaves.selectExpr(filter_key).distinct()), "mark", "left_semi"
    )
    candidates = materialize(filtered.select("leaf", "shape", "spelling"))
    subsets = candidates.join(hot_leaves, "leaf", "left_anti").repartition(
        "leaf"
    ), candidates.join(hot_leaves, "leaf", "left_semi")
    return tuple(
        subset.groupBy(*candidates.columns).agg(*columns(n="count(*)"))
        for subset in subsets
    )


def _mine_templates(
    regular_shapes: DataFrame,
    hot_shapes: DataFrame,
    leading_tokens: int,
    similarity: float,
) -> DataFrame:
    """Map each shape that can be generalized to a `template`, the hash of its constant tokens."""
    n_leading_constants = f"{leading_tokens} - {_count_char(_token_prefix(leading_tokens), _FIELD_PLACEHOLDER)}"
    size_exprs = alias_exprs(
        n_rest=f"{_N_TOKENS} - {leading_tokens}", n_leading=n_leading_constants
    )
    slot_exprs = alias_exprs(
        slot="xxhash64(leaf, place, token)",
        is_field=f"token = {literal(_FIELD_PLACEHOLDER)}",
    )
    aggregations = {"support": "sum(n)", "n_shapes": "count(*)"}

    def explode_tokens(shapes: DataFrame) -> DataFrame:
        tokens = shapes.selectExpr("*", *size_exprs).selectExpr(
            "*", "posexplode(split(spelling, ' ')) AS (place, token)"
        )
        return tokens.filter(f"place >= {leading_tokens}").selectExpr(
            "leaf", "shape", "n", "n_rest", "n_leading", *slot_exprs
        )

    def build_templates(token_support: DataFrame) -> DataFrame:
        """Keep the top `similarity` fraction of non-leading tokens by support, including ties.

        A shape that shares fewer tokens than that, or would be over half variable fields, remains its own template.
        """
        shared_tokens = token_support.filter("n_shapes > 1").groupBy(
            "leaf", "shape", "n_rest", "n_leading"
        )
        ranked = shared_tokens.agg(
            *columns(
                ranked="sort_array(collect_list(struct(support, slot, is_field)), false)"
            )
        )
        cutoff = f"get(ranked, greatest(1, CAST(ceil({similarity}BD * n_rest) AS int)) - 1).support"
        constants = f"filter(ranked, token -> token.support >= {cutoff} AND NOT token.is_field).slot"
        with_constants = with_column_evaluated_once(ranked, "kept", constants)
        is_mostly_constant = f"{cutoff} IS NOT NULL AND 2 * (n_leading + size(kept)) >= {leading_tokens} + n_rest"
        return with_constants.filter(is_mostly_constant).selectExpr(
            "leaf", "shape", "xxhash64(kept) AS template"
        )

    # Regular leaves are shuffled as whole lines and each counted in one task. Only hot leaves are shuffled by token.
    window_exprs = alias_exprs(
        **{
            name: f"{expr} OVER (PARTITION BY leaf, slot)"
            for name, expr in aggregations.items()
        }
    )
    hot_support = skew_safe_join(
        explode_tokens(hot_shapes),
        explode_tokens(hot_shapes).groupBy("slot").agg(*columns(**aggregations)),
        ["slot"],
        "inner",
    )
    return build_templates(
        explode_tokens(regular_shapes).selectExpr("*", *window_exprs)
    ).union(build_templates(hot_support))


def _find_recurring_lines(
    lines: DataFrame, templates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the line numbers to drop from each document."""
    matched = skew_safe_join(lines, templates, ["leaf", "shape"])
    lines = materialize(
        matched.selectExpr(
            *IDENTITY_COLUMNS,
            "line_no",
            "leaf",
            "coalesce(template, shape) AS template",
        )
    )
    doc_frequency = lines.groupBy("leaf", "template").agg(
        *columns(n_docs="count(DISTINCT doc_rank)", first="min(doc_rank)")
    )
    recurring = skew_safe_join(
        lines,
        doc_frequency.filter(f"n_docs >= {min_documents}"),
        ["leaf", "template"],
        "inner",
    )
    lines_to_drop = recurring.filter("doc_rank > first") if keep_first else recurring
    return lines_to_drop.groupBy(*IDENTITY_COLUMNS).agg(
        *columns(dropped="collect_set(line_no)")
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY_THRESHOLD,
    keep_first: bool = True,
) -> DataFrame:
    """Remove from `text` the lines whose template occurs in at least `min_documents` documents. All rows are kept.

    Adds `n_lines`, the original number of non-blank lines, and `n_dropped`, the number removed. Other lines, including
    blank ones, are unchanged. With `keep_first`, a template is retained in the first document that contains it, so
    heavily duplicated text is not lost entirely.

    Null text stays null, with counts of 0. Rows with the same id count as one document. All rows with a null id also
    count as one document, which sorts last.
    """
    parsed = _parse_lines(docs, leading_tokens)
    # The first pass keeps only hashes. The second recomputes text for leaves that can recur and have multiple shapes.
    lines = materialize(parsed.drop("spelling"))
    aggregations = columns(
        n_lines="count(*)", n_tokens="sum(n_tokens)", varied="min(shape) < max(shape)"
    )
    leaves = (
        lines.groupBy("leaf")
        .agg(*aggregations)
        .filter(f"n_lines >= {min_documents}")
        .persist()
    )
    try:
        templates = _mine_templates(
            *_count_shapes(parsed, leaves.filter("varied")), leading_tokens, similarity
        )
        lines_to_drop = _find_recurring_lines(
            skew_safe_join(lines, leaves, ["leaf"], "left_semi"),
            templates,
            min_documents,
            keep_first,
        )
    finally:
        leaves.unpersist()

    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), no -> lines[no])"
    result_expr = named_struct(
        text=f"IF(dropped IS NULL, doc.text, array_join({retained_lines}, {literal('\n')}))",
        n_lines=f"CAST(size(filter(lines, line -> line RLIKE {literal(f'[^{WHITESPACE_CHARS}]')})) AS bigint)",
        n_dropped="CAST(coalesce(array_size(dropped), 0) AS bigint)",
    )
    joined = skew_safe_join(
        docs.select(F.struct("*").alias("doc"), *build_identity_columns()),
        lines_to_drop,
        IDENTITY_COLUMNS,
    )
    temp_col = unused_column_name(docs)
    rewritten = joined.selectExpr(
        "doc.*",
        f"explode(array({let(result_expr, lines=_split_lines('doc.text'))})) AS {temp_col}",
    )
    return with_struct_fields(rewritten, F.col(temp_col)).drop(temp_col)
