"""Tests for URL rules, word segmentation and the naive Bayes model. All hosts are fictitious."""

import math
import random
from itertools import pairwise, product

import pytest

from millgauge.llm import url_filter
from millgauge.llm.queries import url_verdicts
from tests.comparison import assert_rows
from tests.llm.corpora import (
    collect_by_id,
    with_conflicting_columns,
    documents,
    table,
    write_corpus,
)

CASES = [
    ("https://a.com/x?y#z", "a.com", "/x", "com/", "allow"),
    ("https://casino.example.com/de/", "casino.example.com", "/de/", "com/", "allow"),
    ("http://M.Example.COM/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
    (
        "x://www.example.com/en/",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://net/es/\n?u=http://a.com/", "net", "/es/\n", "net/es/", "block"),
    ("http://É.net/ES/", "É.net", "/ES/", None, "allow"),
    ("http://garden.com?/", "garden.com", "", None, "allow"),
    ("http://bestcasinopoker.org/", "bestcasinopoker.org", "/", None, "block"),
    ("http://gardenalphabets.org/", "gardenalphabets.org", "/", None, "allow"),
    ("://garden/" + "garden" * 900, "garden", "/" + "garden" * 900, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, tmp_path):
    urls = [case[0] for case in CASES] * 2
    html = [None, "<p>The best garden has alphabets.</p>"]
    pages = [(k, url, html[k % 2]) for k, url in enumerate(urls)]
    pages += [(-k, f"http://garden{k}.org/es/", "") for k in range(1, 30)]
    result_df = url_verdicts(spark, write_corpus(tmp_path, pages=pages)).filter(
        "page_id >= 0"
    )
    assert_rows(
        result_df.drop("block_probability"),
        [(k, *case[1:]) for k, case in enumerate(CASES * 2)],
    )


def test_viterbi_finds_most_likely_segmentation():
    rng = random.Random(17)
    counts = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.randint(1, 99)
        for _ in range(9)
    }

    def likelihood(words: list[str]) -> float:
        return math.prod(counts.get(word, 10.0 ** -len(word)) / 1002 for word in words)

    for name in ("".join(rng.choices("aabbc", k=9)) for _ in range(30)):
        segmentations = (
            [0, *filter(None, x), 9] for x in product(*((0, k) for k in range(1, 9)))
        )
        max_likelihood = max(
            likelihood([name[a:b] for a, b in pairwise(offsets)])
            for offsets in segmentations
        )
        words = url_filter.segment_words(name, counts, 1000)
        assert "".join(words) == name and math.isclose(
            likelihood(words), max_likelihood
        )


def test_naive_bayes_matches_hand_computed_probability_for_unseen_host(spark):
    examples = [
        (["host:win", "host:cash"], True),
        (["host:news"], False),
        (["host:news", "path:cash"], False),
        (["host:win"], None),
        (None, None),
    ]
    training_df = table(spark, examples, "tokens array<string>, is_blocked boolean")
    model = url_filter.fit_url_model(training_df)
    urls = [("http://cashwin/",), ("http://newsnews/cash",)]
    pages_df = with_conflicting_columns(
        table(spark, urls, "url string"), "host", "rule", "block_probability"
    )
    vocabulary = url_filter.count_words(documents(spark, ["Win cash, news!", None]))
    actual = collect_by_id(
        url_filter.classify_urls(
            pages_df, {}, url_filter.url_tokens(pages_df, vocabulary), model
        )
    )
    odds = (2 / 3) * ((1.8 / 5.2) / (1.2 / 7.8)) ** 2
    assert actual["http://cashwin/"].block_probability == pytest.approx(
        odds / (1 + odds)
    )
    assert [actual[url].verdict for (url,) in urls] == ["block", "allow"]
