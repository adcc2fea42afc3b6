"""Tests for suffix arrays and passage removal, checked against brute-force references."""

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millgauge.llm.queries import passage_removals
from millgauge.llm.repeated_passages import (
    deduplicate_passages,
    remove_repeated_passages,
)
from millgauge.llm.suffix_arrays import build_suffix_array
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    prose,
    read_sample_rows,
    make_documents_with_ids,
)
from tests.plans import work_done


def reference_passage_removal(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        windows = [data[k : k + width] for k in range(len(data) - width + 1)]
        removal_mask = bytearray(len(data))
        for start in (k for k, window in enumerate(windows) if window in seen):
            removal_mask[start : start + width] = b"\x01" * width
        seen.update(windows)
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.binary(max_size=90), min_size=1, max_size=4),
    st.lists(st.integers(0, 9)),
)
def test_suffix_array_matches_naive_sort(blocks, indices):
    data = b"".join(blocks[index % len(blocks)] * (1 + index // 4) for index in indices)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize(
    ("width", "shard_bytes", "sort_bytes"),
    [(50, 8 << 20, 1 << 20), (50, 9000, 500), (7, 9000, 4000)],
)
def test_removal_matches_reference_regardless_of_sharding(
    spark, width, shard_bytes, sort_bytes
):
    rng = random.Random(11)
    source, footer = prose(rng, 300), prose(rng, 12)

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([30, 45, 48, 50, 60, 400])]

    texts = [
        f"{sample_substring()}{prose(rng, 3)}{sample_substring()}" for _ in range(80)
    ]
    texts += [f"{prose(rng, 2)} {footer}{prose(rng, 2)}" for _ in range(120)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "x" * 49,
        "x" * 50,
        "ab" * 90,
        "ba" * 26,
        source,
        source,
    ]
    rng.shuffle(texts)
    actual = collect_by_id(
        remove_repeated_passages(
            documents(spark, texts), width, shard_bytes, sort_bytes
        )
    )
    for doc_id, (spans, kept_bytes) in enumerate(
        reference_passage_removal(texts, width)
    ):
        assert (actual[doc_id].removed_spans, actual[doc_id].kept_bytes) == (
            spans,
            kept_bytes,
        )


def test_deduplication_respects_utf8_boundaries_and_keeps_edge_case_rows(spark):
    passage = prose(random.Random(1), 20)
    rows = [
        (1, f"é{passage}é"),
        (1, f"é{passage}é"),
        (None, passage),
        (4, None),
        (5, " "),
    ]
    later_rows = [(2, f"a©{passage}èb"), (2, "another text"), (3, f"{passage}\n")]
    input_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows + later_rows), "removed_spans", "kept_text"
    )
    result_df = deduplicate_passages(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert_rows(
        result_df.select("doc_id", "text"), [*rows, (2, "ab"), (2, "another text")]
    )


def test_sample_corpus_removals_match_reference(spark, small_dir):
    rows = sorted(
        read_sample_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, reference_passage_removal([row["text"] for row in rows], 50)
        )
        for n_bytes in [len(row["text"].encode())]
    ]
    assert_rows(passage_removals(spark, small_dir), expected)


def test_identical_documents_do_not_shuffle_one_record_per_window(spark):
    texts = [prose(random.Random(5), 300)] * 200
    with work_done(spark) as metrics:
        actual = collect_by_id(
            remove_repeated_passages(documents(spark, texts), sort_bytes=20_000)
        )
    for doc_id, (spans, kept_bytes) in enumerate(reference_passage_removal(texts, 50)):
        assert (actual[doc_id].removed_spans, actual[doc_id].kept_bytes) == (
            spans,
            kept_bytes,
        )
    assert 0 < metrics["shuffleWriteRecords"] < 8 * len(texts)
