"""Interpretable quality rules, learned from labelled documents and applied as Spark expressions.

Statistics and rule evaluation use only built-in functions: one pass over the texts, with no shuffle
and no Python worker. Training collects only the statistics of a bounded sample to the driver.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.llm.columns import let, text_or_empty, with_struct_fields
from millgauge.llm.decision_lists import Rule, first_matching_rule, learn_rules
from millgauge.llm.training import sample_labelled_documents

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Base checks: regardless of learned rules, reject too few words or too many in repeated n-grams.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# Features available to rules besides the word count, as (numerator, denominator) columns.
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _adjacent_duplicates(
    items: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the items of a sorted array that equal the previous or next item."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return are_equal(item, F.get(items, index - 1)) | are_equal(
            item, F.get(items, index + 1)
        )

    return F.filter(items, is_duplicate)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    Sorting strings is slow, so n-grams are first sorted as integer keys: a hash with the start
    index in the low bits. Only n-grams with matching hashes are then sorted by their text.
    """
    n_ngrams = F.size(words) - (WINDOW_WORDS - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + k) for k in range(WINDOW_WORDS)]

    def encode_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    sorted_keys = F.sort_array(
        F.transform(F.sequence(F.lit(0), n_ngrams - 1), encode_key)
    )
    candidates = let(
        sorted_keys,
        lambda x: _adjacent_duplicates(
            x, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
        ),
    )
    ngrams = F.sort_array(F.transform(candidates, decode_key))
    repeated = let(
        ngrams, lambda x: _adjacent_duplicates(x, lambda a, b: a["words"] == b["words"])
    )
    return F.when(
        n_ngrams > 1, let(F.sort_array(repeated["start"]), count_covered)
    ).otherwise(0)


def _text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(text)
            - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.length(text)
            - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add counts over the full ``text`` and the :data:`RATIOS` derived from them.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_lines``
    the non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, and
    ``n_repeat_words`` the words in any repeated trigram. All values are 0 for null or empty text.
    """
    ratios = {
        name: F.coalesce(F.try_divide(*pair), F.lit(0.0))
        for name, pair in RATIOS.items()
    }
    return with_struct_fields(documents, _text_counts(text_or_empty())).withColumns(
        ratios
    )


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    min_precision: float = 0.7,
) -> list[Rule]:
    """Learn rules that reject low-quality documents from up to ``max_documents`` labelled examples.

    Returns no rules unless both classes are present.
    """
    feature_names = ["n_words", *RATIOS]
    sample = with_statistics(
        sample_labelled_documents(documents, labels, max_documents)
    )
    rows = sorted(sample.select("draw", "is_good", *feature_names).collect())
    features = {
        name: np.array([row[name] for row in rows], float) for name in feature_names
    }
    return learn_rules(
        features, np.array([not row.is_good for row in rows], bool), min_precision
    )


def apply_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the statistics, ``base_failed``, ``rejected_by`` (the first matching rule) and ``kept``.

    Rows are evaluated independently, so duplicates get the same result. A null or empty text fails
    the base check on word count.
    """
    is_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    evaluated = with_statistics(documents).withColumns(
        {
            "base_failed": is_short | is_repetitive,
            "rejected_by": first_matching_rule(rules),
        }
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )
