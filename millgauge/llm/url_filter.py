"""Allow or block pages by URL using explicit rules, with a trained classifier as the fallback.

Names such as ``bestcasinobonus`` are segmented into words by the Viterbi algorithm under a unigram
model, and multinomial naive Bayes scores the host and path words. The vocabulary and model are
joined as DataFrames, so neither has a size limit. Each distinct name is segmented only once.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total
from millgauge.llm.batches import Columns, with_computed_columns
from millgauge.llm.columns import lower_ascii, text_or_empty
from millgauge.operators.joins import lookup
from millgauge.sources.folders import materialize, materialized

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LETTERS = 24

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LETTERS = "[a-z]+"

# Sum log-odds as decimals so the result does not depend on summation order.
_WEIGHT_TYPE = "decimal(18, 9)"


def _extract_host() -> Column:
    return lower_ascii(F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1))


def _extract_path() -> Column:
    return F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2)


def _extract_alpha_tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_LETTERS), 0)


def count_words(
    texts: DataFrame, seed_words: Iterable[str] = (), pseudocount: int = 100
) -> DataFrame:
    """Build a unigram vocabulary (``word``, ``n``) from the a-z tokens in ``text``.

    Each of the ``seed_words`` gets ``pseudocount`` extra occurrences, so it is included even if it
    never appears in the text.
    """
    observed_words = texts.select(
        F.explode(_extract_alpha_tokens(F.col("text"))).alias("word"),
        F.lit(1).alias("n"),
    )
    seed_word = F.explode(F.lit(list(seed_words)).cast("array<string>"))
    words = observed_words.union(
        texts.sparkSession.range(1, numPartitions=1).select(
            seed_word, F.lit(pseudocount)
        )
    )
    valid_words = words.filter(F.length("word") <= MAX_WORD_LETTERS)
    return valid_words.groupBy("word").agg(F.sum("n").alias("n"))


def segment_words(name: str, counts: Mapping[str, int], total_count: int) -> list[str]:
    """Split ``name`` into its most likely words. Unknown words are 10x less likely per letter."""

    def word_cost(word: str) -> float:
        if word in counts:
            return math.log(total_count + 2) - math.log(counts[word])
        return math.log(total_count + 2) + len(word) * math.log(10)

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(end - MAX_WORD_LETTERS, 0), end)
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end]), start) for start in starts
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _segment_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into ``words``, joining only the counts of its substrings."""
    total_count = vocabulary.agg(F.sum("n")).first()[0] or 0

    def segment_batch(lattices: pa.Array) -> Columns:
        rows = lattices.to_pylist()
        return [
            [
                segment_words(row["name"], dict(row["counts"]), total_count)
                for row in rows
            ]
        ]

    def build_substrings(n: Column, substring_fn: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(1), n), substring_fn)

    # Use a hash as the join key to limit shuffle size: names can be far longer than substrings.
    keyed_names = (
        names.select("name").distinct().withColumn("key", F.unhex(F.md5("name")))
    )
    suffixes = build_substrings(
        F.length("name"), lambda k: F.substring("name", k, F.lit(MAX_WORD_LETTERS))
    )
    prefixes = build_substrings(F.length("tail"), lambda k: F.left("tail", k))
    substrings = keyed_names.select(
        "key", F.explode(F.array_distinct(suffixes)).alias("tail")
    )
    substrings = substrings.select("key", F.explode(prefixes).alias("word"))
    counts = F.map_from_entries(F.collect_set(F.struct("word", "n"))).alias("counts")
    substring_counts = substrings.join(vocabulary, "word").groupBy("key").agg(counts)
    lattice = F.struct("name", F.coalesce("counts", F.create_map()).alias("counts"))
    segmented = with_computed_columns(
        keyed_names.join(substring_counts, "key", "left"),
        lattice,
        segment_batch,
        "words array<string>",
    )
    return segmented.select("name", "words")


@materialized
def url_tokens(pages: DataFrame, vocabulary: DataFrame, /) -> DataFrame:
    """Tokenize each distinct ``url`` into ``tokens`` of the form ``host:WORD`` and ``path:WORD``.

    URLs with no letters in the host or path are omitted. ``vocabulary`` is the output of
    :func:`count_words`.
    """
    parts_by_prefix = F.create_map(
        F.lit("host:"), _extract_host(), F.lit("path:"), _extract_path()
    )
    parts = (
        pages.select("url")
        .distinct()
        .select("url", F.explode(parts_by_prefix).alias("place", "part"))
    )
    names = materialize(
        parts.select(
            "url", "place", F.explode(_extract_alpha_tokens(parts.part)).alias("name")
        )
    )
    segmented = lookup(names, _segment_names(names, materialize(vocabulary)), "name")
    tokens = F.transform("words", lambda word: F.concat("place", word))
    return segmented.groupBy("url").agg(
        F.sort_array(F.flatten(F.collect_list(tokens))).alias("tokens")
    )


def label_by_topic(urls: DataFrame, blocked_words: Iterable[str]) -> DataFrame:
    """Add ``is_blocked`` to the output of :func:`url_tokens`, true if the host has a blocked word.

    This provides weak labels for training when no labelled examples are available.
    """
    blocked_tokens = F.lit([f"host:{word}" for word in blocked_words]).cast(
        "array<string>"
    )
    return urls.withColumn("is_blocked", F.arrays_overlap("tokens", blocked_tokens))


class UrlModel(NamedTuple):
    """The prior log-odds of blocking and the ``weight`` of each ``token``."""

    prior: float
    weights: DataFrame


def fit_url_model(examples: DataFrame) -> UrlModel:
    """Fit a naive Bayes model on the ``tokens`` and ``is_blocked`` columns of all examples.

    Smoothing adds two pseudocounts per token, split in proportion to class size. Add-one smoothing
    would bias rare words towards the minority class. Unlabelled rows are skipped, and the weights
    are empty unless both classes have tokens.
    """
    is_blocked = F.col("is_blocked")
    label_counts = (
        F.count_if(is_blocked).alias("blocked"),
        F.count_if(~is_blocked).alias("allowed"),
    )
    tokens = examples.select(F.explode("tokens").alias("token"), is_blocked).filter(
        is_blocked.isNotNull()
    )
    token_counts = materialize(tokens.groupBy("token").agg(*label_counts))
    n_blocked, n_allowed = examples.agg(*label_counts).first()
    class_sizes = token_counts.agg(total("blocked"), total("allowed")).first()
    log_blocked, log_allowed = (
        F.log1p(F.col(label) * (sum(class_sizes) / (2 * class_size or 1)))
        for label, class_size in zip(("blocked", "allowed"), class_sizes)
    )
    weights = token_counts.select(
        "token", (log_blocked - log_allowed).cast(_WEIGHT_TYPE).alias("weight")
    )
    return UrlModel(
        math.log((n_blocked + 1) / (n_allowed + 1)),
        weights.filter(F.lit(all(class_sizes))),
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def matches_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
        return host_matches & F.col("path").startswith(slash + path)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] == ALLOW, rule)
    )
    initial = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(matches_rule(rule), rule), sorted_rules, initial
    )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], urls: DataFrame, model: UrlModel
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    ``rules`` maps ``HOST/PATH`` to ``allow`` or ``block``. A rule matches by path prefix on its
    host and all subdomains. The longest match takes precedence, with ties going to ``block``.
    If no rule matches, the model scores the page's tokens in ``urls`` (the output of
    :func:`url_tokens`) and blocks it when the probability exceeds 0.5. A null URL, or one without
    ``://``, has an empty host and path and gets the prior, like any URL with no known tokens.
    Identical URLs always get the same verdict.
    """
    weighted_tokens = urls.select("url", F.explode("tokens").alias("token")).join(
        model.weights, "token"
    )
    url_scores = weighted_tokens.groupBy("url").agg(
        F.sum("weight").cast("double").alias("block_probability")
    )
    log_odds = model.prior + F.coalesce("block_probability", F.lit(0.0))
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(block_rules))
    is_blocked = is_blocked.otherwise(F.col("block_probability") > 0.5)
    return (
        pages.drop("block_probability")
        .join(materialize(url_scores), "url", "left")
        .withColumns({"host": _extract_host(), "path": _extract_path()})
        .withColumn("rule", _longest_matching_rule(rules))
        .withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))
        .withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
    )
