"""Test the quality rules against pure-Python reference metrics and labeled data."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    generate_text,
    word_ngrams,
    split_words,
)
from tracelake.llm import jobs
from tracelake.llm.quality import Rule, drop_low_quality, evaluate_quality

GOOD_TEXT = generate_text(1, 120)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeated_positions = {
        start + k
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference(spark):
    phrase = "a b c d e"
    boundary_texts = [
        f"{phrase} {generate_text(2, gap_words)} {phrase}" for gap_words in (39, 40)
    ]
    docs = [
        *enumerate([phrase, "a a a a a a", *boundary_texts, "x\nx\n \n \nx \n#<"]),
        *EDGE_CASE_DOCS,
    ]
    evaluated_df = evaluate_quality(
        documents(
            spark, docs, "words", "kept", "n_words", "c", "r", "failed", "body", "_"
        )
    )
    metrics_df = evaluated_df.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in docs
    )
    assert evaluated_df.filter(
        "kept IS NULL OR kept AND base_failed OR words <> 'words'"
    ).isEmpty()


def test_each_rule_rejects_only_its_target_defect(spark):
    words = GOOD_TEXT.split()
    lines = [" ".join(words[start : start + 12]) for start in range(0, 120, 12)]
    failing_texts = {
        "mean_word_length": " ".join(
            word * 4 if len(word) > 3 else word for word in words
        ),
        "symbol_ratio": GOOD_TEXT.replace("a", "a#"),
        "capital_ratio": " ".join(
            word.upper() if len(word) > 3 else word for word in words
        ),
        "letterless_word_ratio": " ".join(
            f"{word} {i}" for i, word in enumerate(words)
        ),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "doubled_word_ratio": " ".join(f"{word} {word}" for word in words),
        "duplicate_line_ratio": generate_text(1, 400) + "\nagain" * 4,
        "bullet_line_ratio": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_ratio": "... \n".join(lines),
    }
    rows = (
        evaluate_quality(
            documents(spark, enumerate([GOOD_TEXT, *failing_texts.values()]))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, row.failed_rules) for row in rows] == [
        (True, []),
        *((False, [name]) for name in failing_texts),
    ]


def test_skips_stop_word_rule_for_language_without_stop_word_list(spark):
    text = " ".join(word for word in GOOD_TEXT.split() if len(word) > 3)
    docs_df = spark.createDataFrame(
        [(text, lang) for lang in ("fi", "en", None)], "text string, lang string"
    )
    assert [row.lang for row in drop_low_quality(docs_df).collect()] == ["fi"]


def test_rules_are_configurable(spark):
    docs_df = documents(spark, [(1, GOOD_TEXT), (2, None)], "kept")
    assert to_multiset(
        drop_low_quality(docs_df, rules=[], stop_words={})
    ) == to_multiset([(1, GOOD_TEXT, "kept")])
    assert drop_low_quality(docs_df, [Rule("stop_word_ratio", low=0.26)]).isEmpty()
    assert drop_low_quality(docs_df, [Rule("stop_word_ratio", low=0.25)]).count() == 1
    with pytest.raises(ValueError, match="no such ratio"):
        evaluate_quality(docs_df, [Rule("charm")])


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_plan_is_single_scan_without_python_udf_or_shuffle(spark, sample_dir, capsys):
    jobs.quality_rules(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and not any(
        node in plan for node in ("Python", "Exchange", "Generate")
    )


def test_verdicts_match_labels(spark, sample_dir):
    labeled_df = jobs.quality_rules(spark, sample_dir).join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        labeled_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
        >= 0.99 * confusion_matrix.total()
    )
