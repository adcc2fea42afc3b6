"""Suffix array construction for repetitive text using prefix-free parsing (Boucher et al., 2019).

The text is split wherever the rolling hash of a short window, the *trigger*, is divisible by a
fixed modulus. A *phrase* runs from one trigger to the end of the next. The distinct phrases form
the *dictionary*, and their sequence is the *parse*; for repetitive text both are far smaller than
the input. Because no phrase suffix is a proper prefix of another, text suffixes can be ordered by
phrase suffix, with ties broken by parse suffix.
"""

import numpy as np

from millgauge.llm.hashing import LOW_BYTE_MASKS, sliding_uint64, rolling_hashes
from millgauge.llm.ragged import Ragged, run_offsets, spread

TRIGGER_BYTES = 6
MEAN_PHRASE_BYTES = 24


def _suffix_ranks(keys: np.ndarray, depth: int, lengths: np.ndarray) -> np.ndarray:
    """Rank suffixes by prefix doubling. Equal suffixes get the same rank.

    ``keys`` orders the suffixes by their first ``depth`` symbols, and ``lengths`` holds their
    lengths. Each iteration sorts only the suffixes that are still tied.
    """
    ranks = np.empty(len(keys), np.int64)
    tied = slots = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[tied] = np.repeat(slots[group_offsets[:-1]], group_sizes)
        is_unresolved = np.repeat(group_sizes > 1, group_sizes) & (
            lengths[tied] >= depth
        )
        tied = tied[is_unresolved]
        slots = slots[is_unresolved]
        next_ranks = np.where(
            lengths[tied] > depth, ranks.take(tied + depth, mode="clip") + 1, 0
        )
        keys = ranks[tied] << 32 | next_ranks
        depth = 2 * depth
    return ranks


def _phrase_suffix_ranks(phrases: Ragged) -> np.ndarray:
    """Rank every suffix of every phrase. The initial sort key packs seven bytes and a length."""
    suffix_lengths = np.repeat(phrases.ends, phrases.lengths) - np.arange(
        len(phrases.values)
    )
    n_bytes = np.minimum(suffix_lengths, 7)
    keys = (
        sliding_uint64(phrases.values)[:-1] & LOW_BYTE_MASKS[n_bytes]
    ).byteswap() | n_bytes.view(np.uint64)
    return _suffix_ranks(keys, 7, suffix_lengths)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Supports up to 2**31 bytes."""
    is_trigger = (rolling_hashes(data, TRIGGER_BYTES) >> 40) % MEAN_PHRASE_BYTES == 0
    text = Ragged(
        data, np.concatenate([[0], np.flatnonzero(is_trigger[1:]) + 1, [len(data)]])
    )
    phrases = text.spans(text.starts, np.minimum(text.ends + TRIGGER_BYTES, len(data)))
    encoded = phrases.to_binary().dictionary_encode()
    dictionary = Ragged.of_bytes(encoded.dictionary)
    entry_starts = dictionary.starts[encoded.indices.to_numpy()]

    dictionary_ranks = _phrase_suffix_ranks(dictionary)
    next_phrase_ranks = dictionary_ranks[entry_starts[1:]]
    parse_ranks = _suffix_ranks(
        next_phrase_ranks, 1, np.arange(len(next_phrase_ranks), 0, -1)
    )
    phrase_suffix_ranks = dictionary_ranks[spread(entry_starts, text.lengths)]
    parse_suffix_ranks = np.repeat(np.append(parse_ranks, 0), text.lengths)
    return np.argsort(phrase_suffix_ranks << 32 | parse_suffix_ranks)


def group_equal_windows(texts: Ragged, width: int) -> Ragged:
    """Group the start positions of ``width``-byte windows, with one row per distinct window.

    Windows never cross text boundaries.
    """
    is_valid_start = np.zeros(len(texts.values), bool)
    is_valid_start[spread(texts.starts, np.maximum(texts.lengths - width + 1, 0))] = (
        True
    )
    suffix_array = build_suffix_array(texts.values)
    suffix_array = suffix_array[is_valid_start[suffix_array]]
    is_boundary = np.zeros(len(suffix_array) + 1, bool)
    packed_bytes = sliding_uint64(texts.values)
    is_boundary[[0, -1]] = True
    for offset in range(0, width, 8):
        chunks = (
            packed_bytes[offset:][suffix_array] & LOW_BYTE_MASKS[min(width - offset, 8)]
        )
        is_boundary[1:-1] |= chunks[1:] != chunks[:-1]
    return Ragged(suffix_array, np.flatnonzero(is_boundary))
