"""Vectorized 64-bit hashing of words and sliding windows over batches of texts."""

import string
from collections.abc import Sequence

import numpy as np

from millgauge.llm.ragged import Ragged, lengths_to_offsets, spread

SPACE_BYTE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on every input bit."""
    mixed = values + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIX
    mixed ^= mixed >> 31
    return mixed


def hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` pseudorandom odd multipliers, deterministic across processes."""
    return mix(np.arange(count, dtype=np.uint64)) | 1


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span ``[start, end)``. Spans can have any length."""
    lengths = ends - starts
    n_lanes = (lengths >> 3) + 1
    byte_offsets = spread(0, n_lanes) << 3
    lanes = Ragged(
        sliding_uint64(data)[np.repeat(starts, n_lanes) + byte_offsets],
        lengths_to_offsets(n_lanes),
    )
    lanes.values[lanes.ends - 1] &= LOW_BYTE_MASKS[lengths & 7]
    lane_hashes = mix(lanes.values + byte_offsets.view(np.uint64) * _GOLDEN)
    return mix(lanes.sums(lane_hashes) + lengths.view(np.uint64))


def make_normalization_table(separators: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode("ascii"), to_chars.encode("ascii"))


WHITESPACE_TABLE = make_normalization_table(string.whitespace)
PUNCTUATION_TABLE = make_normalization_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


def word_hashes(texts: Ragged, table: bytes) -> Ragged:
    """Hash each text's words in order, using a ``table`` from :func:`make_normalization_table`."""
    normalized = np.frombuffer(texts.values.tobytes().translate(table), np.uint8)
    starts, ends = texts.runs(normalized != SPACE_BYTE)
    return Ragged(
        span_hashes(normalized, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def padded(
    words: Ragged, pad_width: int, pad_value: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened words with ``pad_width`` padding around each row, and the row starts."""
    starts = words.starts + pad_width * np.arange(1, words.n_rows + 1)
    flat = np.full(
        len(words.values) + pad_width * (words.n_rows + 1), pad_value, np.uint64
    )
    flat[spread(starts, words.lengths)] = words.values
    return flat, starts


def skipgram_hashes(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the word hashes at the ascending ``offsets`` from each position into one hash."""
    hashes = np.zeros(max(len(words) - offsets[-1], 0), np.uint64)
    multipliers = hash_multipliers(offsets[-1] + 1)
    for offset in offsets:
        hashes += words[offset : offset + len(hashes)] * multipliers[offset]
    return mix(hashes)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every ``width``-byte window. The high bits are best mixed.

    Doubling the window instead of rolling it gives the same polynomial in O(log width) passes.
    """
    symbols = data.astype(np.uint64)
    hashes, current_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * pow(_GOLDEN, current_width, 2**64)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * _GOLDEN + symbols[current_width:]
            current_width += 1
    return (hashes + 1) * _GOLDEN
