"""Log template mining from token frequencies alone, based on the frequent template tree (Zhang et al., IWQoS 2017).

Among distinct messages of equal length, a template's constant tokens occur at their position more often than any of its
variables. A message's tokens, sorted by descending frequency, thus form a tree path whose prefix is the template.
Variables begin at nodes with high fan-out. The tree is never built: its nodes are hashes, counted by aggregation.

A rare template's constant tokens can be less frequent than its variables, in which case the tree splits it up. Such a
template is detected as a phrase instead: a set of tokens that occur in exactly the same messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracelake.functions.sql import (
    columns,
    with_column_evaluated_once,
    literal,
    alias_exprs,
    when,
)
from tracelake.functions.text import WHITESPACE, empty_if_null
from tracelake.session import checkpoint
from tracelake.skew import skew_safe_join

WILDCARD = "<*>"

# A node with more branches than this is followed by a variable.
MAX_BRANCHES = 3
# A token is part of a constant phrase if it has a single child node, shared by at least this many distinct messages.
MIN_PHRASE_MESSAGES = 3

_MESSAGE_ID = f"unhex(md5({empty_if_null('message')}))"
_DRAFT_ID = "unhex(md5(to_json(draft)))"


def _words(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per token. `word` is a hash of the token, its position and the message length."""
    tokens = messages.selectExpr(
        "message_id", "size(words) AS length", "posexplode(words) AS (pos, word)"
    )
    return tokens.selectExpr(
        "message_id", "length", "pos", "xxhash64(length, pos, word) AS word"
    )


def _build_tree_paths(messages: DataFrame) -> DataFrame:
    """Return one row per message token with its tree depth (`step`), its `node` and its parent node (`above`)."""
    tokens = _words(messages).selectExpr("*", "xxhash64(length) AS root")
    with_counts = skew_safe_join(tokens, tokens.groupBy("word").count(), ["word"])
    prefix_window = "OVER (PARTITION BY message_id ORDER BY count DESC, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    steps = with_counts.selectExpr(
        "*",
        *alias_exprs(
            step=f"row_number() {prefix_window}",
            node=f"root ^ bit_xor(word) {prefix_window}",
        ),
    )
    return steps.selectExpr("message_id", "pos", "step", "node", "node ^ word AS above")


def _find_variable_nodes(paths: DataFrame) -> DataFrame:
    """Return children of high-fan-out nodes, unless they have most of the parent's messages or start a phrase."""
    nodes = checkpoint(
        paths.filter("step > 1").groupBy("above", "node").agg(*columns(n="count(*)"))
    )
    parent_stats = nodes.groupBy("above").agg(
        *columns(n_branches="count(*)", n_above="sum(n)")
    )
    high_fanout_parents = parent_stats.filter(f"n_branches > {MAX_BRANCHES}")
    candidates = skew_safe_join(nodes, high_fanout_parents, ["above"], "inner").filter(
        "2 * n <= n_above"
    )
    phrase_nodes = parent_stats.filter(
        f"n_branches = 1 AND n_above >= {MIN_PHRASE_MESSAGES}"
    ).selectExpr("above AS node")
    return candidates.join(phrase_nodes, "node", "left_anti").selectExpr(
        "node", "true AS is_value"
    )


def _with_draft_templates(messages: DataFrame) -> DataFrame:
    """Add `draft`: the message's tokens, with the first variable on its tree path and all rarer tokens set to null."""
    paths = checkpoint(_build_tree_paths(messages))
    cutoffs = (
        skew_safe_join(paths, _find_variable_nodes(paths), ["node"])
        .groupBy("message_id")
        .agg(
            *columns(
                steps="sort_array(collect_list(struct(pos, step))).step",
                cut=f"min({when('is_value', 'step')})",
            )
        )
    )
    draft_expr = "transform(words, (word, pos) -> IF(steps[pos] >= cut, NULL, word))"
    return messages.join(cutoffs, "message_id", "left").selectExpr(
        "message_id", "words", *alias_exprs(draft=draft_expr)
    )


def _generalize_drafts(drafts: DataFrame) -> DataFrame:
    """Find at most one more variable position per draft, where the value was too frequent for the tree to detect.

    A position qualifies if drafts that match on all other tokens have many distinct tokens or a variable there.
    """
    hashes_expr = "transform(draft, (word, pos) -> xxhash64(size(draft), pos, word))"
    distinct_drafts = (
        drafts.select("draft")
        .distinct()
        .selectExpr("draft", *alias_exprs(hashes=hashes_expr))
    )
    summary_exprs = alias_exprs(
        whole="aggregate(hashes, 0L, (a, b) -> a ^ b)",
        n_fixed="size(array_compact(draft))",
    )
    positions = with_column_evaluated_once(
        distinct_drafts,
        "about",
        f"struct({_DRAFT_ID} AS draft_id, {', '.join(summary_exprs)})",
    ).selectExpr("about.*", "posexplode(arrays_zip(draft, hashes)) AS (pos, at)")
    positions = positions.selectExpr(
        "draft_id",
        "n_fixed",
        "pos",
        "at.draft IS NULL AS is_value",
        "whole ^ at.hashes AS rest",
    )
    context_stats = positions.groupBy("rest").agg(
        *columns(n_drafts="count(*)", has_value="max(is_value)")
    )
    variable_contexts = context_stats.filter(f"has_value OR n_drafts > {MAX_BRANCHES}")
    candidates = skew_safe_join(
        positions.filter("NOT is_value AND n_fixed > 2"),
        variable_contexts,
        ["rest"],
        "inner",
    )
    return candidates.groupBy("draft_id").agg(
        *columns(widened_at="max(struct(n_drafts, pos)).pos")
    )


def _find_phrases(messages: DataFrame) -> DataFrame:
    """For each message at least half covered by a phrase, return the phrase's message count and variable mask."""
    tokens = _words(messages)
    token_stats = tokens.groupBy("word").agg(
        *columns(n="count(*)", company="bit_xor(xxhash64(message_id))")
    )
    frequent_tokens = skew_safe_join(
        tokens, token_stats.filter(f"n > {MAX_BRANCHES}"), ["word"], "inner"
    )
    candidates = (
        frequent_tokens.groupBy("message_id", "length", "n", "company")
        .count()
        .filter("count > 1 AND 2 * count >= length")
    )
    best_phrases = checkpoint(
        candidates.groupBy("message_id").agg(*columns(phrase="max(struct(n, company))"))
    )
    cardinalities = (
        tokens.join(best_phrases, "message_id")
        .groupBy("phrase", "pos")
        .agg(*columns(n_words="count(DISTINCT word)"))
    )
    mask_expr = f"sort_array(collect_list(struct(pos, n_words > {MAX_BRANCHES} AS varies))).varies"
    variable_masks = cardinalities.groupBy("phrase").agg(*columns(by_phrase=mask_expr))
    return skew_safe_join(best_phrases, variable_masks, ["phrase"]).selectExpr(
        "message_id", "phrase.n AS n_phrase", "by_phrase"
    )


def _build_template_expr(mask_col: str) -> str:
    return f"array_join(transform(words, (word, pos) -> IF({mask_col}[pos], '{WILDCARD}', word)), ' ')"


def mine_templates(logs: DataFrame) -> DataFrame:
    """Return the template and variable values of each distinct `message` in `logs`, keyed by `message_id`."""
    tokens_expr = f"regexp_extract_all(message, {literal(f'[^{WHITESPACE}]+')}, 0)"
    distinct_messages = logs.selectExpr(
        *alias_exprs(message=empty_if_null("message"))
    ).distinct()
    messages = checkpoint(
        distinct_messages.selectExpr(
            *alias_exprs(message_id=_MESSAGE_ID, words=tokens_expr)
        )
    )
    drafts = checkpoint(_with_draft_templates(messages))
    generalized = skew_safe_join(
        drafts.selectExpr("*", *alias_exprs(draft_id=_DRAFT_ID)),
        _generalize_drafts(drafts),
        ["draft_id"],
    )
    tree_mask_exprs = alias_exprs(
        by_tree="transform(draft, (word, pos) -> word IS NULL OR pos <=> widened_at)"
    )
    tree_templates = checkpoint(
        generalized.selectExpr(
            "message_id",
            "words",
            *tree_mask_exprs,
            f"md5({_build_template_expr('by_tree')}) AS tree_id",
        )
    )

    # Use the tree-based or the phrase-based template, whichever covers more messages.
    with_counts = skew_safe_join(
        tree_templates, tree_templates.groupBy("tree_id").count(), ["tree_id"]
    )
    candidates = with_counts.join(_find_phrases(messages), "message_id", "left")
    templates = with_column_evaluated_once(
        candidates, "is_value", "IF(n_phrase > count, by_phrase, by_tree)"
    ).selectExpr(
        "message_id",
        *alias_exprs(
            template=_build_template_expr("is_value"),
            variables="filter(words, (word, pos) -> is_value[pos])",
        ),
    )
    output_exprs = alias_exprs(
        template_id="md5(template)",
        n_variables="size(variables)",
        variables_json="to_json(variables)",
    )
    return templates.selectExpr("message_id", "template", *output_exprs)


def assign_templates(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Replace each log's message with its template and variable values."""
    keyed_logs = logs.selectExpr("*", *alias_exprs(message_id=_MESSAGE_ID)).drop(
        "message"
    )
    return skew_safe_join(keyed_logs, templates, ["message_id"]).drop("message_id")


def build_template_catalogue(templated_logs: DataFrame) -> DataFrame:
    """Return each template with its log count and its lowest record id as an example."""
    usage_aggs = columns(n_logs="count(*)", example_record_id="min(record_id)")
    return templated_logs.groupBy("template_id", "template").agg(*usage_aggs)
