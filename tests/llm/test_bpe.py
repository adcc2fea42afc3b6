"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millgauge.llm import bpe
from millgauge.llm.queries import token_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    read_sample_rows,
    table,
    write_corpus,
)

FRAGMENTS = [
    "a",
    "aa",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "0",
    "=",
    "-",
    "é",
    "\x1c",
    "\x85",
    "the",
    "<|",
]
FRAGMENTS += ["'l", "l", "'re", "'r", "e", "d", "\u2003", "\t", "endoftext|>"]


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec.from_file()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text()).map(
            "".join
        )
    )
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == [library.encode(text).ids for text in texts]
    assert codec.decode(ids) == texts


def test_tokenization_matches_reference_across_unicode_versions(codec, library):
    code_points = [*range(0x3000), *range(0xA000, 0xAC00), *range(0x10000, 0x40000, 5)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert codec.encode(pa.array([text])).values.tolist() == library.encode(text).ids


def test_special_tokens_can_be_encoded_as_plain_text(spark, codec):
    input_df = with_conflicting_columns(
        documents(spark, ["a<|endoftext|>"]), "token_ids"
    )
    row = bpe.decode(bpe.encode(input_df, codec, match_special=False), codec).first()
    assert (
        codec.special_ids["<|endoftext|>"] not in row.token_ids
        and row.decoded == row.text
    )


def test_decoding_malformed_and_unknown_ids_matches_reference(spark, codec, library):
    id_lists = [[127], [172, 253, 64], [64, 99_999, 50_256], [], None, [64, None]]
    input_df = with_conflicting_columns(
        table(spark, enumerate(id_lists), "n int, token_ids array<int>"), "decoded"
    )
    actual = collect_by_id(bpe.decode(input_df, codec))
    for n, ids in enumerate(id_lists):
        assert actual[n].decoded == library.decode([*filter(None, ids or [])], False)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_corpus_digests_match_reference(spark, small_dir, tmp_path, library):
    texts = [
        row["text"] for row in read_sample_rows(small_dir, "documents")
    ] + EDGE_CASE_TEXTS * 2
    actual = collect_by_id(
        token_round_trip(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        ids = np.array(library.encode(text or "").ids, "<u4")
        digests = (sha256(ids).hexdigest(), sha256((text or "").encode()).hexdigest())
        assert actual[doc_id][1:] == (len(ids), *digests)
