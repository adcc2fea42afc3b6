"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from millgauge.llm import minhash, near_duplicates
from millgauge.llm.minhash import SimilarityConfig
from millgauge.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from millgauge.llm.queries import near_duplicate_components
from millgauge.statements import load_statement
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    replace_random_words,
    prose,
    make_documents_with_ids,
)


def brute_force_clusters(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets, width = [], similarity.shingle_words
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    groups = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.min_percent * len(
            left | right
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (k, len(shingle_sets[k]), group, k == group) for k, group in enumerate(groups)
    ]


@pytest.mark.parametrize(
    ("similarity", "block_documents"),
    [(SimilarityConfig(3, 85), 4), (SimilarityConfig(5, 80), 256)],
)
def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, similarity, block_documents
):
    rng = random.Random(5)
    base, chain = prose(rng, 120), [prose(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    cluster = [replace_random_words(rng, base, rng.randrange(7)) for _ in range(120)]
    long_text = prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *cluster,
        long_text,
        replace_random_words(rng, long_text, 50),
    ]
    texts += [prose(rng, 60) for _ in range(20)]
    rng.shuffle(texts)
    result_df = find_near_duplicate_groups(
        documents(spark, texts), similarity, block_documents
    )
    assert_rows(result_df, brute_force_clusters(texts, similarity))


def test_large_cluster_is_connected_without_cross_block_comparisons(spark):
    rng = random.Random(6)
    base = prose(rng, 400)
    cluster_df = documents(
        spark, [replace_random_words(rng, base, 1) for _ in range(600)]
    )
    with patch.object(
        near_duplicates, "_confirmed", wraps=near_duplicates._confirmed
    ) as confirmed_spy:
        result_df = find_near_duplicate_groups(cluster_df, block_documents=32)
    assert (
        result_df.filter("component_id = 0").count() == 600
        and confirmed_spy.call_count == 1
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{k}" for k in range(n))
        for prefix, n in zip("aabb", (20, 17, 20, 16))
    ]
    result_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(1, 85)
    )
    assert_rows(
        result_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_minhash_collisions_follow_binomial_distribution_and_meet_threshold():
    texts = [
        " ".join(f"{pair}-{k}" for k in range(n))
        for pair in range(3000)
        for n in (40, 34)
    ]
    signatures = minhash.minhash_signatures(
        minhash.shingle_sets(pa.array(texts), 1), 64
    ).values
    collisions = np.sum(
        np.equal(*signatures.reshape(-1, 2, 64).transpose(1, 0, 2)), axis=1
    )
    assert collisions.mean() == pytest.approx(64 * 0.85, abs=0.3)
    assert collisions.var() == pytest.approx(64 * 0.85 * 0.15, rel=0.15)
    assert collisions.min() >= SimilarityConfig(1, 85).min_collisions


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (-5, "a b c"),
        (-5, "a b c"),
        (2**62, "A b  c"),
        (None, "a b c"),
        (7, "x"),
        (7, "y"),
    ]
    input_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "kept", "component_id", "count"
    )
    expected = [(-5, 1, -5, True), (2**62, 1, -5, False), (7, 1, 7, True)]
    assert_rows(find_near_duplicate_groups(input_df), expected)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_sample_corpus_groups_match_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{Path(small_dir, 'documents.parquet')}'"
        )
        expected = conn.sql(load_statement("near_duplicate_components")).fetchall()
    assert_rows(near_duplicate_components(spark, small_dir), expected)
    assert not all(row[-1] for row in expected)
