"""Tests for the CRF against brute-force enumeration, and for the classifier on held-out data."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from millgauge.llm import chain_crf
from millgauge.llm.line_quality import drop_low_quality, fit_line_model, score_quality
from millgauge.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    junk,
    make_labelled_corpus,
    prose,
    read_sample_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_line_model(*make_labelled_corpus(spark, seed=1, n=200))


@pytest.mark.parametrize("coupling", [-1.5, 0.0, 4.0])
def test_marginals_likelihood_and_gradient_match_brute_force(coupling):
    lengths = np.array([1, 7, 2])
    emissions = np.random.default_rng(2).normal(0, 3, 10)
    labellings = np.array(list(product([0.0, 1.0], repeat=10)))
    n_equal = np.delete(labellings[:, 1:] == labellings[:, :-1], [0, 7], axis=1).sum(
        axis=1
    )
    probs = np.exp(labellings @ emissions + coupling * n_equal)
    probs /= probs.sum()
    assert chain_crf.marginals(emissions, coupling, lengths) == pytest.approx(
        probs @ labellings
    )
    actual = chain_crf.log_likelihood(emissions, coupling, lengths, labellings[333])
    assert actual[0] == pytest.approx(np.log(probs[333]))
    assert actual[1] == pytest.approx(labellings[333] - probs @ labellings)
    assert actual[2] == pytest.approx(n_equal[333] - probs @ n_equal)


def test_mixed_document_score_is_weighted_by_line_bytes(spark, model):
    rng = random.Random(4)
    good, bad = prose(rng, 300), junk(rng, 200)
    (row,) = score_quality(documents(spark, [f"{good}\n{bad}"]), model).collect()
    assert row.score == pytest.approx(len(good) / len(good + bad), abs=0.06)
    assert row.line_scores[0] > 0.9 and row.line_scores[-1] < 0.1 and row.predicted == 0


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]
    input_df = with_conflicting_columns(documents(spark, texts), "score", "predicted")
    scores = [
        row.score
        for _, row in sorted(collect_by_id(score_quality(input_df, model)).items())
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores == pytest.approx(scores[::-1], abs=1e-12)
    clean_df = drop_low_quality(input_df, model)
    assert clean_df.dtypes == input_df.dtypes and clean_df.count() == sum(
        score >= 0.7 for score in scores
    )


def test_model_trained_without_labels_keeps_all_documents(spark):
    docs_df, labels_df = make_labelled_corpus(spark, seed=1, n=8)
    assert (
        drop_low_quality(docs_df, fit_line_model(docs_df, labels_df.limit(0))).count()
        == 8
    )


def test_held_out_labels_are_predicted_and_excluded_from_training(
    spark, medium_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(medium_dir, "labels")
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    actual = collect_by_id(quality_scores(spark, medium_dir))
    assert {doc_id for doc_id in labels if actual[doc_id].held_out} == held_out
    assert (
        np.mean([actual[doc_id].predicted == labels[doc_id] for doc_id in held_out])
        > 0.97
    )

    flipped = [
        (doc_id, quality ^ (doc_id in held_out)) for doc_id, quality in labels.items()
    ]
    rows = [tuple(row.values()) for row in read_sample_rows(medium_dir, "documents")]
    relabelled_dir = write_corpus(tmp_path, documents=rows, labels=flipped)
    assert collect_by_id(quality_scores(spark, relabelled_dir)) == actual
