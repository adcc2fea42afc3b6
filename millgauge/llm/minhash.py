"""Shingling, MinHash signatures and in-task similarity comparison."""

from dataclasses import dataclass
from itertools import accumulate, count
from math import comb

import numpy as np
import pyarrow as pa

from millgauge.llm.hashing import (
    WHITESPACE_TABLE,
    mix,
    hash_multipliers,
    padded,
    skipgram_hashes,
    word_hashes,
)
from millgauge.llm.ragged import Ragged, find_sorted, lengths_to_offsets, spread


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Each text is represented by its distinct shingles of ``shingle_words`` words, with A-Z
    lowercased; a shorter text is a single shingle. Two sets match if their Jaccard similarity is at
    least ``min_percent`` percent. With signatures of ``n_coordinates`` values, the false negative
    rate is at most ``miss_probability`` at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_coordinates: int = 64
    miss_probability: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair."""
        n = self.n_coordinates
        threshold = self.min_percent / 100
        pmf = (comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n))
        return max(sum(tail <= self.miss_probability for tail in accumulate(pmf)), 1)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = word_hashes(Ragged.of_bytes(texts), WHITESPACE_TABLE)
    padded_words, starts = padded(words, shingle_words - 1)
    counts = np.maximum(words.lengths - (shingle_words - 1), words.lengths > 0)
    hashes = skipgram_hashes(padded_words, range(shingle_words))[spread(starts, counts)]
    shingles = Ragged(hashes, lengths_to_offsets(counts))
    for row in range(shingles.n_rows):
        shingles.row(row).sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[shingles.starts[counts > 0]] = True
    return shingles.keep(is_first_occurrence)


def fingerprints(sets: Ragged) -> Ragged:
    """Return a 16-byte fingerprint per set. Equal sets have equal fingerprints."""
    halves = np.column_stack([sets.sums(sets.values), sets.sums(mix(sets.values))])
    return Ragged(halves.view(np.uint8).ravel(), np.arange(sets.n_rows + 1) * 16)


def minhash_signatures(sets: Ragged, n_coordinates: int) -> Ragged:
    """Compute each set's signature: a 32-bit hash of its minimum shingle for each coordinate.

    An empty set has an empty signature.
    """
    is_nonempty = sets.lengths > 0
    starts = sets.starts[is_nonempty]
    minima = [
        np.minimum.reduceat(sets.values * m, starts)
        for m in hash_multipliers(n_coordinates)
    ]
    hashes = mix(np.column_stack(minima).ravel()).astype(np.int32)
    return Ragged(hashes, lengths_to_offsets(is_nonempty * n_coordinates))


def find_colliding_pairs(
    signatures: np.ndarray,
    is_earlier: np.ndarray,
    tile_offsets: np.ndarray,
    exclusion_keys: list[np.ndarray],
    min_collisions: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find row pairs within each tile that have at least ``min_collisions`` signature collisions.

    A pair is skipped if it matches on any of ``exclusion_keys``. It is also skipped if it collides
    in a coordinate flagged by ``is_earlier``, since that coordinate's posting list covers it.
    """
    tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    rows, pairs = np.arange(len(signatures)), [np.empty((2, 0), np.int64)]
    for gap in count(1):
        rows = rows[rows + gap < tile_ends[rows]]
        if not len(rows):
            break
        left = rows[
            np.all([key[rows] != key[rows + gap] for key in exclusion_keys], axis=0)
        ]
        collisions = signatures[left] == signatures[left + gap]
        is_first_collision = ~(collisions & is_earlier[left]).any(axis=1)
        left = left[is_first_collision & (collisions.sum(axis=1) >= min_collisions)]
        pairs.append(np.stack([left, left + gap]))
    left, right = np.concatenate(pairs, axis=1)
    return left, right


def find_spanning_edges(
    sets: Ragged, candidates: Ragged, groups: np.ndarray, min_percent: int
) -> list[tuple[int, int]]:
    """Verify candidates by Jaccard similarity and return a spanning forest over ``groups``.

    Rows in the same group, including groups merged here, are not compared, so a cluster of n
    near-duplicates costs about n comparisons.
    """
    groups = groups.copy()
    sizes = sets.lengths
    edges = []
    for row in np.flatnonzero(candidates.lengths):
        other_rows = candidates.row(row)
        other_rows = other_rows[groups[other_rows] != groups[row]]
        if not len(other_rows):
            continue
        other_sets = sets.take(other_rows)
        overlap = other_sets.sums(find_sorted(sets.row(row), other_sets.values)[0])
        is_similar = 100 * overlap >= min_percent * (
            sizes[row] + sizes[other_rows] - overlap
        )
        for group in set(groups[other_rows[is_similar]]):
            edges.append((groups[row], group))
            groups[groups == group] = groups[row]
    return edges
