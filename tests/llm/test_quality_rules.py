"""Tests for text statistics against a Python reference, and learned rules on held-out documents."""

import random
import re
from collections import Counter

import numpy as np

from millgauge.llm.decision_lists import Condition, Rule, learn_rules
from millgauge.llm.quality_rules import apply_rules, fit_rules
from millgauge.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    make_labelled_corpus,
    read_sample_rows,
    table,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        k + j
        for k, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("ab# \n", k=rng.randrange(400))) for _ in range(80)
    ]
    texts.append(
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=100_000))
    )
    actual = collect_by_id(
        apply_rules(
            with_conflicting_columns(documents(spark, texts), "n_words", "KEPT"), []
        )
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            actual[doc_id][name] for name in COUNT_COLUMNS
        ) == reference_counts(text)
        assert actual[doc_id].kept is not actual[doc_id].base_failed


def test_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "xyz"}
    true_labels = (features["x"] > 0.6) & (features["y"] <= 0.5) | (features["z"] > 0.9)
    rules = learn_rules(
        features, true_labels ^ (rng.random(4000) < 0.02), min_precision=0.7
    )
    predictions = np.any([rule.covers(features) for rule in rules], axis=0)
    assert np.mean(predictions == true_labels) > 0.98
    assert 2 <= len(rules) <= 8


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("n_words", ">", 3.0),)),
        Rule((Condition("n_words", ">", 1.0),)),
    ]
    actual = collect_by_id(
        apply_rules(documents(spark, ["a", "a b", "a b c d"]), rules)
    )
    assert [actual[k].rejected_by for k in range(3)] == [
        None,
        "n_words > 1.0",
        "n_words > 3.0",
    ]


def test_rules_generalize_and_run_without_python_workers_or_shuffles(spark):
    rules = fit_rules(*make_labelled_corpus(spark, seed=1, n=200))
    holdout_df, labels_df = make_labelled_corpus(spark, seed=2, n=200)
    result_df = apply_rules(holdout_df, rules)
    assert (
        result_df.join(labels_df, "doc_id").filter("kept = (quality = 1)").count()
        >= 196
    )
    assert not re.search(
        "Python|Arrow|Exchange", str(result_df._jdf.queryExecution().executedPlan())
    )


def test_unusable_labels_produce_no_rules(spark):
    documents_df = documents(spark, ["a", "b", None])
    for rows in (
        [],
        [(0, None), (None, 1), (1, 7)],
        [(0, 1), (0, 1), (2, 1)],
        [(0, 0), (0, 1)],
    ):
        assert (
            fit_rules(
                documents_df.union(documents_df),
                table(spark, rows, "doc_id long, quality int"),
            )
            == []
        )


def test_sample_corpus_verdicts_match_quality_labels(spark, medium_dir):
    actual = collect_by_id(quality_verdicts(spark, medium_dir))
    for row in read_sample_rows(medium_dir, "documents"):
        assert tuple(
            actual[row["doc_id"]][name] for name in COUNT_COLUMNS
        ) == reference_counts(row["text"])
    labelled_rows = [
        (actual[label["doc_id"]], label["quality"])
        for label in read_sample_rows(medium_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept == quality
                for row, quality in labelled_rows
                if not row.base_failed
            ]
        )
        > 0.98
    )
