"""Byte-level byte-pair encoding (BPE) and decoding, with merges vectorized across words."""

import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millgauge.llm.batches import Columns, with_computed_columns
from millgauge.llm.bpe_words import pretokenize
from millgauge.llm.columns import sanitize_utf8
from millgauge.llm.ragged import Ragged, find_sorted, lengths_to_offsets, spread

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Larger slices have a higher share of duplicate words, which are only encoded once.
ENCODE_SLICE_BYTES = 2 << 20
_NO_MERGE = np.iinfo(np.int32).max


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused code point from 256."""
    unused = iter(range(256, 512))
    return [
        c if c.isprintable() and c != " " else chr(next(unused))
        for c in map(chr, range(256))
    ]


class BytePairCodec:
    """A byte-level BPE tokenizer whose ids and decoded text match the tokenizers library."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        special_ids: Mapping[str, int],
    ):
        """``ids`` and ``merges`` (in rank order) use the byte mapping of ``tokenizer.json``."""
        byte_to_char = _bytes_to_unicode()
        merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(
            merge_ranks.get(x, -1) > rank
            for rank, pair in enumerate(merges)
            for x in pair
        ):
            raise ValueError("A merge comes before one that makes its parts.")
        keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        self._pair_ranks = np.argsort(keys).astype(np.int32)
        self._pair_keys = keys[self._pair_ranks]
        self._merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int32
        )
        self._byte_ids = np.array([ids[char] for char in byte_to_char], np.int32)
        self.special_ids = dict(special_ids)

        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, x))
            for x, i in ids.items()
            if x not in special_ids
        }
        id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
        token_bytes = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        self._token_bytes = Ragged.of_bytes(pa.array(token_bytes))

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a ``tokenizer.json`` file, defaulting to the vocabulary in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        model = config["model"]
        pretokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pretokenizer.get("type") == "ByteLevel"
            and not pretokenizer["add_prefix_space"]
        )
        if not is_supported or config["normalizer"] or model.get("end_of_word_suffix"):
            raise ValueError(f"{file} is not a plain byte-level vocabulary.")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(model["vocab"], merges, special_ids)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_known, indices = find_sorted(
            self._pair_keys, left.astype(np.int64) << 32 | right
        )
        ranks = np.full(len(left), _NO_MERGE, np.int32)
        ranks[is_known] = self._pair_ranks[indices[is_known]]
        return ranks

    def _merged(self, words: Ragged) -> Ragged:
        """Apply BPE to non-empty words, merging each word's lowest-ranked pair per iteration.

        ``ranks`` holds the merge rank of each symbol with its successor, and ``positions`` holds
        its index in ``words``. A word is dropped from both arrays once it has no merges left.
        """
        symbols = words.values.copy()
        keep_mask = np.ones(len(words.values), bool)
        positions = np.arange(len(symbols))
        ranks = Ragged(self._ranks(symbols, np.roll(symbols, -1)), words.offsets)
        while len(positions):
            ranks.values[ranks.ends - 1] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks.values, ranks.starts), ranks.lengths
            )
            is_active = min_ranks != _NO_MERGE

            # When occurrences of a pair overlap, as in "aaaa", merge every other one.
            starts, ends = ranks.runs(is_active & (ranks.values == min_ranks))
            merge_indices = spread(starts, ends - starts)[
                spread(0, ends - starts) % 2 == 0
            ]
            symbols[positions[merge_indices]] = self._merged_ids[
                ranks.values[merge_indices]
            ]
            keep_mask[positions[merge_indices + 1]] = is_active[merge_indices + 1] = (
                False
            )

            new_indices = lengths_to_offsets(is_active)
            positions = positions[is_active]
            ends = new_indices[ranks.ends[is_active[ranks.starts]]]
            ranks = Ragged(ranks.values[is_active], np.append(0, ends))
            for left in (new_indices[merge_indices] - 1, new_indices[merge_indices]):
                right = positions.take(left + 1, mode="wrap")
                ranks.values[left] = self._ranks(
                    symbols[positions[left]], symbols[right]
                )
        return Ragged(symbols, words.offsets).keep(keep_mask)

    def encode(self, texts: pa.Array, match_special: bool = True) -> Ragged:
        """Return the token ids of each text. Words are deduplicated before merging."""
        special_ids = (
            {x.encode(): i for x, i in self.special_ids.items()}
            if match_special
            else {}
        )
        data = Ragged.of_bytes(texts)
        words = pretokenize(data, special_ids)
        dict_encoded = words.to_binary().dictionary_encode()
        unique_words = Ragged.of_bytes(dict_encoded.dictionary)
        symbols = Ragged(self._byte_ids[unique_words.values], unique_words.offsets)
        keep_mask = np.ones(len(symbols.values), bool)
        for token, token_id in special_ids.items():
            if (word_index := dict_encoded.dictionary.index(token).as_py()) >= 0:
                symbols.values[symbols.starts[word_index]] = token_id
                keep_mask[symbols.starts[word_index] + 1 : symbols.ends[word_index]] = (
                    False
                )
        tokens = self._merged(symbols.keep(keep_mask)).take(
            dict_encoded.indices.to_numpy()
        )
        return tokens.joined(np.searchsorted(words.offsets, data.offsets))

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        valid_ids = ids.keep(
            (ids.values >= 0) & (ids.values < self._token_bytes.n_rows)
        )
        text_bytes = self._token_bytes.take(valid_ids.values).joined(valid_ids.offsets)
        return [
            text.decode(errors="replace") for text in text_bytes.to_binary().to_pylist()
        ]


def encode(
    df: DataFrame, codec: BytePairCodec, match_special: bool = True
) -> DataFrame:
    """Add ``token_ids`` by encoding each ``text`` in full. Null or empty text yields no tokens.

    No special tokens are inserted. A special token that appears in the text is encoded as its id,
    unless ``match_special`` is false. Does not require a shuffle.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        return [codec.encode(texts, match_special).to_lists()]

    schema = "token_ids array<int>"
    return with_computed_columns(
        df, sanitize_utf8(), encode_batch, schema, ENCODE_SLICE_BYTES
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped.
    """

    def decode_batch(ids: pa.Array) -> Columns:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return [
            codec.decode(
                Ragged(
                    ids.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
                )
            )
        ]

    return with_computed_columns(df, "token_ids", decode_batch, "decoded string")


def round_trip(df: DataFrame, codec: BytePairCodec, packed: bool = False) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two.

    If ``packed`` is true, ``token_ids`` is a binary column of little-endian 32-bit ids.
    """

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        packed_ids = Ragged(ids.values.astype("<u4").view(np.uint8), 4 * ids.offsets)
        return [packed_ids.to_binary() if packed else ids.to_lists(), codec.decode(ids)]

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_computed_columns(
        df, sanitize_utf8(), round_trip_batch, schema, ENCODE_SLICE_BYTES
    )
