"""End-to-end pipeline tests on a synthetic corpus with one case per stage, and on empty input."""

import random

import pytest

import corpus_pipeline
from millgauge.llm import bpe, queries
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    junk,
    prose,
    write_corpus,
)

CORPUS_QUERIES = [
    queries.quality_verdicts,
    queries.near_duplicate_components,
    queries.license_findings,
    queries.token_round_trip,
    queries.passage_removals,
    queries.quality_scores,
    queries.benchmark_leaks,
    queries.url_verdicts,
    corpus_pipeline.run,
]


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(19)
    clean = [prose(rng, 200) for _ in range(90)]
    benchmark_text = prose(rng, 18)
    unique_text = prose(rng, 180)
    stage_cases = [
        clean[0],
        replace_random_words(rng, clean[1], 1),
        f"{unique_text}\n{clean[2]}",
        f"{prose(rng, 90)} {benchmark_text}",
    ]
    texts = [*clean, *stage_cases, *(junk(rng, 100) for _ in range(40))]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(k, text, "xx", None, len(text)) for k, text in enumerate(texts)],
        labels=[(k, int(k < 94)) for k in range(0, len(texts), 2)],
        benchmark=[(0, benchmark_text)],
    )
    result_df = corpus_pipeline.run(spark, corpus_dir)
    actual = collect_by_id(bpe.decode(result_df, bpe.BytePairCodec.from_file()))
    assert {k: row.decoded for k, row in actual.items()} == dict(enumerate(clean)) | {
        92: f"{unique_text}\n"
    }
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in actual.values()
    )


def test_passage_removal_preserves_schema_and_updates_n_chars(spark, small_dir):
    documents_df = queries.read_corpus_table(spark, small_dir, "documents")
    result_df = corpus_pipeline.cut_repeats(spark, documents_df, small_dir)
    assert result_df.dtypes == documents_df.dtypes
    assert (
        result_df.filter("n_chars <> length(text)").isEmpty()
        and not result_df.subtract(documents_df).isEmpty()
    )


@pytest.mark.parametrize("query", CORPUS_QUERIES)
@pytest.mark.parametrize("n_rows", [0, 2], ids=["empty", "all null"])
def test_queries_handle_empty_or_all_null_corpus(spark, tmp_path, query, n_rows):
    rows = [(k,) for k in range(n_rows)]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=rows, benchmark=rows, pages=rows
    )
    assert len(query(spark, corpus_dir).collect()) == n_rows


@pytest.mark.parametrize("query", CORPUS_QUERIES[:-1])
def test_queries_handle_invalid_utf8(spark, tmp_path, query):
    corpus_dir = write_corpus(
        tmp_path, labels=[(0, 1)], benchmark=[(0, "one two three " * 5)]
    )
    # Synthetic text with deliberately invalid UTF-8.
    invalid_text_expr = "repeat('one two ' || string(X'FF20C3'), 20)"
    df = spark.range(2).selectExpr(
        "id AS doc_id", "id AS page_id", f"{invalid_text_expr} AS text"
    )
    df = df.selectExpr("*", "'http://' || text AS url", "text AS html")
    for name in ("documents", "pages"):
        df.write.mode("overwrite").parquet(f"{corpus_dir}/{name}.parquet")
    assert query(spark, corpus_dir).toArrow().num_rows == 2
