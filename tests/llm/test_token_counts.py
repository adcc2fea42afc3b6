"""Tests for per-document token counts in flat token files with known document lengths."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millgauge.llm.token_counts import count_tokens, list_token_files
from tests.comparison import assert_rows
from tests.llm.corpora import with_conflicting_columns, table

SEPARATOR_TOKEN_ID = 0x0101


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 3), (">u4", 1000)])
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    rng, expected = random.Random(7), []
    files = {
        "mixed.bin": ([0, 0, 2, 7000, *(rng.randrange(9) for _ in range(300))], 0),
        "open end 100%.bin": ([5], 4),
        "no separator.bin": ([], 9),
        "empty.bin": ([], 0),
    }
    for name, (lengths, n_trailing) in files.items():
        tokens = []
        for index, length in enumerate(lengths):
            expected.append((name, index, len(tokens), length, True))
            # A misaligned read across these two tokens would decode as the separator.
            tokens += [*rng.choices([0x0100, 0x0001], k=length), SEPARATOR_TOKEN_ID]
        if n_trailing:
            expected.append((name, len(lengths), len(tokens), n_trailing, False))
        (tmp_path / name).write_bytes(
            np.array(tokens + [1] * n_trailing, dtype).tobytes() + b"\x01"
        )
    (tmp_path / "notes.txt").write_text("not tokens")

    files_df = list_token_files(spark, str(tmp_path))
    invalid_df = table(
        spark, [(None, 8), ("nowhere", None)], "path string, length bigint"
    )
    input_df = with_conflicting_columns(
        files_df.union(files_df).union(invalid_df), "block", "ends"
    )
    result_df = count_tokens(input_df, SEPARATOR_TOKEN_ID, dtype, block_tokens)
    assert_rows(
        result_df.withColumn("path", F.substring_index("path", "/", -1)), expected
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert (
        count_tokens(
            list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID
        ).collect()
        == []
    )
